"""Spelling variants, token alignment and inner products against plain versions of the same questions."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from imbalab.llm import alignment, spelling, top_products
from imbalab.llm.byte_level import byte_symbols

LETTERS = [chr(c) for c in (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))]


def plain_variants(texts, min_length, min_count, ratio):
    counts = Counter("".join(c.lower() if c.isascii() else c for c in run) for t in texts if t for run in re.findall("[A-Za-zÀ-ÿ]+", t))
    kept = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {}
    for w in kept:
        cuts = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        edits = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in LETTERS} | {a + c + b[1:] for a, b in cuts if b for c in LETTERS}
        near[w] = [e for e in edits if e in kept and e != w]
    form = {w: min(others, key=lambda o: (-kept[o], o), default=None) for w, others in near.items()}
    form = {w: f if f and kept[f] >= ratio * kept[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n, len(near[w]), kept.get(form[w]) or 0) for w, n in kept.items())


def variants(docs, **settings):
    found = spelling.spelling_variants(docs, **settings).na.fill("", ["form"]).na.fill(0, ["form_n"])
    return sorted(map(tuple, found.select("word", "form", "root", "n", "n_near", "form_n").collect()))


def test_spelling_variants_equal_a_search_of_all_edits(spark):
    # Words made up for the test: chains of forms, ties, accents, repeated letters and capitals.
    draw = np.random.default_rng(3)
    stems = ["balloon", "colour", "garçon", "naïveté", "zzzzzz", "ñandúes", "letters"]
    words = [w for stem in stems for w in [stem] * 60 + [stem[:-1]] * 9 + [stem.replace(stem[2], "e", 1)] * 9 + [stem + "s"] * 300 + [stem.upper()] * 2]
    words += ["".join(draw.choice(list("ab"), 7)) for _ in range(900)] + ["×÷×÷×÷"] * 6 + ["x" * 300] * 5 + ["x" * 299] * 40
    draw.shuffle(words)
    texts = [" ".join(words[i::40]) for i in range(40)] + [None, "", "123 !"]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string").repartition(3)
    got = variants(docs, min_length=6, min_count=5, ratio=5)
    assert got == plain_variants(texts, 6, 5, 5)
    assert any(form and root != form for _, form, root, *_ in got)


def test_spelling_variants_with_full_filters_and_odd_rows(spark, odd_docs, no_docs, monkeypatch):
    assert variants(no_docs) == []
    texts = [r.text for r in odd_docs.collect()]
    assert variants(odd_docs, min_length=1, min_count=1, ratio=2) == plain_variants(texts, 1, 1, 2)
    monkeypatch.setattr(spelling, "FILTER_BYTES", 64)  # so small that most edits look known
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 2)
    assert variants(odd_docs, min_length=1, min_count=1, ratio=2) == plain_variants(texts, 1, 1, 2)


def plain_alignment(texts, first, second):
    """Per text: ids of both sides by group, or None without tokens; and the number of documents of each pair of ids."""
    byte = {s: b for b, s in enumerate(byte_symbols())}
    found, pairs = [], Counter()
    for text in texts:
        ids = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        spelled = [bytes(byte.get(c, 0) for c in first.id_to_token(i)) for i in ids[0]], [
            bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(second.id_to_piece, ids[1])]
        if not text or any(b"".join(s) != (" " + text).encode() for s in spelled):
            found.append(None)
            continue
        ends = [np.cumsum([len(t) for t in s]) for s in spelled]
        cuts = np.intersect1d(*ends)
        groups = list(zip(*[[[i for i, e in zip(side, end) if a < e <= b] for a, b in zip([0, *cuts], cuts)] for side, end in zip(ids, ends)]))
        found.append(groups)
        pairs.update({(a, b) for left, right in groups for a in left for b in right})
    return found, pairs


@pytest.mark.parametrize("block_bytes", [50, 4 << 20])
def test_token_alignment_equals_a_plain_one(spark, odd_docs, no_docs, tokenizer_dir, monkeypatch, block_bytes):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
    files = os.path.join(tokenizer_dir, "byte_bpe_50k.json"), os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate(["<s> </s> <0x41> plain", "▁ is a mark", "ab" * 700, "the cat", "the cat sat", "1234567 \U0001f642\U0001f642"])], "doc_id long, text string")
    docs = odd_docs.filter("doc_id is null or doc_id != 13").unionByName(more, allowMissingColumns=True)
    rows = docs.select("doc_id", "text").collect()
    groups, pairs = plain_alignment([r.text for r in rows], first, second)
    most = Counter()
    for (a, _), n in pairs.items():
        most[a] = max(most[a], n)
    want = []
    for row, found in zip(rows, groups):
        links = [(a, b) for left, right in found or [] for a in left for b in right]
        spelled = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in found or [])
        want.append((row.doc_id, sum(len(g[0]) for g in found or []), sum(len(g[1]) for g in found or []), len(found or []), len(links),
                     sum(pairs[p] == most[p[0]] for p in links), sum(pairs[p] for p in links), spelled))
    got = alignment.rate_links(alignment.align_tokens(docs, *files))
    got = [tuple(r) for r in got.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert alignment.rate_links(alignment.align_tokens(no_docs, *files)).count() == 0


def plain_products(rows, k, scale):
    usable = [(i, v) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    width = max((len(v) for _, v in usable), default=0)
    whole = np.array([[math.floor(scale * c) for c in v] + [0] * (width - len(v)) for _, v in usable]).reshape(len(usable), width)
    found = []
    for at, (i, _) in enumerate(usable):
        if i is not None and i % 50 == 0:
            score = whole @ whole[at]
            others = sorted((j for j in range(len(usable)) if j != at), key=lambda j: (-score[j], usable[j][0] is None, usable[j][0] or 0))
            found += [(i, rank + 1, usable[j][0], int(score[j])) for rank, j in enumerate(others[:k])]
    return sorted(found, key=str)


def test_largest_products_equal_those_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(top_products, "BLOCK_ROWS", 100)
    monkeypatch.setattr(top_products, "QUERY_ROWS", 7)
    monkeypatch.setattr(top_products, "FIRST_STEP", 4)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(6, 5))
    rows = [(i, (centres[i % 6] + 0.05 * draw.normal(size=5)).tolist()) for i in range(600)]
    rows += [(1000 + i, [0.5] * 5) for i in range(400)]  # many ties
    rows += [(2000, None), (2050, [float("nan")] * 5), (2100, [1.0, None, 0.0, 0.0, 0.0]), (2150, []), (2200, [2.0]), (None, [9.0] * 5), (50, [1.0, 0.0, 0.0, 0.0, 0.0]), (2250, [0.0] * 5)]
    vectors = spark.createDataFrame([(*r, 1.0) for r in rows], "vec_id long, embedding array<double>, score double").repartition(4)

    def search(some):
        return sorted(map(tuple, top_products.top_products(some, F.col("vec_id") % 50 == 0, k=5, scale=256).collect()), key=str)

    assert search(vectors) == plain_products(rows, 5, 256)
    assert search(vectors.filter("vec_id in (50, 2200)")) == plain_products([r for r in rows if r[0] in (50, 2200)], 5, 256)
    assert search(vectors.limit(0)) == []


def test_products_are_found_when_blocks_are_spread_over_many_tasks(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=6).tolist()) for i in range(500)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = top_products.top_products(vectors, F.col("vec_id") % 50 == 0, k=5, scale=256).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, got), key=str) == plain_products(rows, 5, 256)


def test_far_cells_are_left_out_without_a_loss():
    draw = np.random.default_rng(2)
    vectors = np.round(draw.normal(size=(500, 4)) * 50)
    square = (vectors**2).sum(1).max()
    pivots = top_products.lengthened(vectors[:8], square)
    table = top_products._distances(top_products.lengthened(vectors, square), pivots).astype(np.float32).T
    for query in vectors[::25]:
        reach = top_products._distances(np.r_[query, 0.0][None], pivots)[0]
        products = vectors @ query
        want = np.lexsort((np.arange(500), -products))[:6]
        for least in (-np.inf, products[want[-1]]):
            best, found = top_products.search_block(query, reach, least, vectors, table, np.arange(500), square, 6)
            assert best.tolist() == want.tolist() and found.tolist() == products[want].tolist()
