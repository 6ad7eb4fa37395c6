"""Token ids of whole texts from a tokenizer file."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from imbalab.llm.byte_level import WORDS, byte_symbols, is_byte_level, word_end_pattern
from imbalab.llm.segments import SegmentCache, windows


class TextEncoder:
    """Encodes whole texts without added special tokens, as little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._cache = SegmentCache(self._encode_segments, b"".join)
        self.vocabulary_size = self._tokenizer.get_vocab_size(with_added_tokens=True)

    def _encode_segments(self, parts: list[str]) -> list[bytes]:
        found = []
        for i in range(0, len(parts), 10_000):
            many = parts[i : i + 10_000]
            encoded = self._tokenizer.encode(many, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4").tobytes()
            ends = 4 * np.searchsorted(np.array(encoded.word_ids, "i8"), np.arange(len(many)), side="right")
            found += [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
        return found

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text; none for an empty one."""
        return self._cache.combined(texts)


class ByteLevelEncoder:
    """The same for a byte-level BPE file, by a faster library with its vocabulary."""

    #: One word of so many characters is left to the tokenizers library, which takes such words better.
    _LONG_WORD = re.compile(r"\S{2000}|\s{2000}")

    def __init__(self, tokenizer_file: str, spec: dict):
        self._file = tokenizer_file
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = {s: bytes([b]) for b, s in enumerate(byte_symbols())}
        ranks = {b"".join(map(byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens=special)
        self.vocabulary_size = self._encoding.n_vocab

    @cached_property
    def _whole(self) -> TextEncoder:
        return TextEncoder(self._file)

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        for text in texts:
            if self._LONG_WORD.search(text):
                yield from self._whole.encode([text])
            else:
                yield self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


class WordEndEncoder:
    """The same for a lower-casing BPE file with word ends, by the faster library.

    Every word is followed by a zero byte that stands for its end.  A byte and
    this mark are merged before anything else, and the merges of the file follow
    in their order.
    """

    _LONG_WORD = 2000
    #: Texts with other characters go to the tokenizers library if they hold zero bytes or unassigned characters,
    #: or are not in normal form: it may know another version of Unicode.
    _RARE = re.compile("[^\x01-\u0530]")

    def __init__(self, tokenizer_file: str, spec: dict):
        self._file = tokenizer_file
        self._special = [t["content"] for t in spec["added_tokens"]]
        self._words = regex.compile(word_end_pattern(spec))
        vocabulary, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        byte = {s: bytes([b]) for b, s in enumerate(byte_symbols())}
        tokens = [*byte, *(s + end for s in byte), *(a + b for a, b in spec["model"]["merges"])]
        ranks = {b"".join(map(byte.__getitem__, t.removesuffix(end))) + b"\0" * t.endswith(end): i for i, t in enumerate(tokens)}
        self._ids = np.array([vocabulary[t] for t in tokens], "<u4")
        self._encoding = tiktoken.Encoding("word-ends", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.vocabulary_size = 1 + max(*vocabulary.values(), *(t["id"] for t in spec["added_tokens"]))

    @cached_property
    def _whole(self) -> TextEncoder:
        return TextEncoder(self._file)

    def _is_plain(self, text: str) -> bool:
        if any(s in text for s in self._special):
            return False
        if not self._RARE.search(text):
            return True
        return unicodedata.is_normalized("NFC", text) and not any(c == "\0" or unicodedata.category(c) == "Cn" for c in set(text))

    def _encode_plain(self, text: str) -> bytes:
        # A sigma at the end of a word is lowered like any other.
        words = self._words.findall(unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower())
        if not words:
            return b""
        if max(map(len, words)) >= self._LONG_WORD:
            return next(self._whole.encode([text]))
        return self._ids[self._encoding.encode_to_numpy("\0".join(words) + "\0")].tobytes()

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        for text in texts:
            if self._is_plain(text):
                yield b"".join(map(self._encode_plain, windows(text)))
            else:
                yield from self._whole.encode([text])


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> TextEncoder | ByteLevelEncoder | WordEndEncoder:
    """The encoder of this Python worker for a file; one thread, since Spark runs a task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    if is_byte_level(spec):
        return ByteLevelEncoder(tokenizer_file, spec)
    return WordEndEncoder(tokenizer_file, spec) if word_end_pattern(spec) else TextEncoder(tokenizer_file)
