"""Packing, counts and files against the tokenizers library on whole texts."""

import os
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from imbalab.llm import segments
from imbalab.llm.packing import pack_documents, pack_sizes
from imbalab.llm.token_counts import TokenCounter, count_tokens
from imbalab.llm.token_files import read_token_files, write_token_files
from imbalab.llm.token_ids import TextEncoder, encoder

PIECES = [*" \t\n\r\x0b\x0c\x1c\x1f\x85\xa0 　​abcDEF 019!?.,'\"éßΣς́한日🙂٣½", "'s", " <|endoftext|>", "  ", "\n\n"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 60))) for _ in range(3000)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_segment_ids_equal_ids_of_the_whole_text(name, texts, tokenizer_dir, monkeypatch):
    path = os.path.join(tokenizer_dir, name)
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(i, "<u4").tolist() for i in TextEncoder(path).encode(texts)] == want
    assert [np.frombuffer(i, "<u4").tolist() for i in encoder(path).encode([*texts, "x" * 3000 + " y"])][:-1] == want
    monkeypatch.setattr(segments, "WINDOW", 7)
    assert [np.frombuffer(i, "<u4").tolist() for i in TextEncoder(path).encode(texts)] == want


def test_ids_of_words_with_ends_equal_the_library(tokenizer_dir, monkeypatch):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    every = [f"a{chr(c)}b{chr(c)} \u0301{chr(c)}\u0323" for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    rng = random.Random(8)
    # Invented words.
    every += [" ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 14))) for _ in range(40)) for _ in range(500)]
    every += ["", " \n", "a\0b", "y" * 2500 + " \u03a3\u03a3", "x<|endoftext|>Y"]
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(every, add_special_tokens=False)]
    assert [np.frombuffer(i, "<u4").tolist() for i in encoder(path).encode(every)] == want
    monkeypatch.setattr(segments.windows, "__defaults__", (7,))
    assert [np.frombuffer(i, "<u4").tolist() for i in encoder(path).encode(every[-505:])] == want[-505:]


def test_counts_equal_the_library(texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert list(TokenCounter(path).count(texts)) == want


def test_counts_of_odd_documents(odd_docs, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [(r.doc_id, r.text or "") for r in odd_docs.collect()]
    want = [(i, len(t.encode()), n := len(tokenizer.encode(t, add_special_tokens=False).ids), n > 512) for i, t in rows]
    assert sorted(map(tuple, count_tokens(odd_docs, path).collect()), key=str) == sorted(want, key=str)
    assert count_tokens(no_docs, path).count() == 0


def best_bins(sizes, capacity):
    """Fewest bins by trying every partition of a few items."""
    if not sizes:
        return 0
    first, rest = sizes[0], sizes[1:]
    return 1 + min(best_bins([s for i, s in enumerate(rest) if i not in some], capacity)
                   for n in range(len(rest) + 1) for some in combinations(range(len(rest)), n) if first + sum(rest[i] for i in some) <= capacity)


def test_bins_are_valid_and_nearly_always_fewest():
    rng, more = random.Random(5), 0
    for _ in range(150):
        sizes = [rng.randint(1, 20) for _ in range(rng.randint(0, 8))]
        bins = pack_sizes(sizes, 20)
        assert sorted(i for b in bins for i in b) == list(range(len(sizes)))
        assert all(sum(sizes[i] for i in b) <= 20 for b in bins)
        more += len(bins) - best_bins(sizes, 20)
    assert 0 <= more <= 3


def test_packed_documents_are_whole_and_gapless(odd_docs, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    want = sorted(([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0] for r in odd_docs.collect()), key=str)
    rows = pack_documents(odd_docs, path, capacity=100).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length and (r.piece == 0 or r.length == 100)
        sequences[r.sequence_id].append((r.offset, r.length))
        if r.doc_id not in (None, 11):
            documents[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == np.cumsum([0, *(n for _, n in sorted(places))])[:-1].tolist()
        assert sum(n for _, n in places) <= 100
    assert sum(r.length for r in rows) == sum(map(len, want))
    assert len(sequences) <= -(-sum(map(len, want)) // 100) + 1
    for parts in documents.values():
        assert sum((p for _, p in sorted(parts)), []) in want
    assert pack_documents(no_docs, path).count() == 0


def test_token_files_round_trip(odd_docs, no_docs, tokenizer_dir, scratch_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    manifest = write_token_files(odd_docs, path, end_id=1, folder=scratch_dir)
    rows = sorted(read_token_files(manifest, scratch_dir).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in odd_docs.collect()), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in rows] == np.cumsum([0, *(len(r.ids) // 4 for r in rows)])[:-1].tolist()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for r in rows:
        if r.doc_id is not None:
            assert np.frombuffer(r.ids, "<u4").tolist() == [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
    files = sum(os.path.getsize(os.path.join(scratch_dir, f)) for f in os.listdir(scratch_dir) if f.endswith(".ids"))
    assert files == 2 * sum(len(r.ids) // 4 for r in rows)
    assert read_token_files(write_token_files(no_docs, path, 1, scratch_dir), scratch_dir).count() == 0
