"""Token counts of whole texts, without making token ids.

A byte-level BPE tokenizer starts from the bytes of a word and joins the
adjacent pair of lowest rank until none is left.  The number of tokens is the
number of bytes less the number of joins, so only the joins are simulated: a
heap gives the next pair, and a linked list keeps the neighbours.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imbalab.llm.byte_level import WORDS, byte_symbols, is_byte_level
from imbalab.llm.segments import SegmentCache

def count_joins(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many joins turn ``symbols`` into tokens."""
    n = len(symbols)
    symbols, after, before = list(symbols), list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i) for i in range(n - 1) if (r := ranks.get((symbols[i], symbols[i + 1]))) is not None]
    heapq.heapify(heap)
    joins = 0
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if symbols[i] is None or j == n or ranks.get((symbols[i], symbols[j])) != rank:
            continue  # the pair no longer exists
        symbols[i] += symbols[j]
        symbols[j] = None
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
        joins += 1
        for left, right in ((before[i], i), (i, after[i])):
            if left >= 0 and right < n and (r := ranks.get((symbols[left], symbols[right]))) is not None:
                heapq.heappush(heap, (r, left))
    return joins


class TokenCounter:
    """Counts the tokens that a byte-level BPE tokenizer file gives for a text.

    Strings of the file's special tokens inside a text count as one token each.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        if not is_byte_level(spec):
            raise ValueError("a byte-level BPE tokenizer without normalizer is needed")
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self._ranks = {(a, b): i for i, (a, b) in enumerate(merges)}
        self._symbols = byte_symbols()
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self._cache = SegmentCache(lambda parts: [self._count_segment(p) for p in parts], sum)

    def _count_segment(self, segment: str) -> int:
        if self._special is None or not (found := self._special.findall(segment)):
            return sum(map(self._count_word, WORDS.findall(segment)))
        return len(found) + sum(self._count_word(w) for part in self._special.split(segment) for w in WORDS.findall(part))

    def _count_word(self, word: str) -> int:
        symbols = [self._symbols[b] for b in word.encode()]
        return len(symbols) - count_joins(symbols, self._ranks)

    def count(self, texts: Iterable[str]) -> Iterator[int]:
        """The number of tokens of each text."""
        return self._cache.combined(texts)


@lru_cache(maxsize=2)
def _counter(tokenizer_file: str) -> TokenCounter:
    return TokenCounter(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Size of every whole text: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    A null or empty text has 0 bytes and 0 tokens.  Every row gives a row,
    repeated ones and those without an id too; an empty table gives none.
    Other columns are not read.
    """
    source = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_file)
        for batch in batches:
            texts = batch.column(1)
            tokens = pa.array(counter.count(t.as_py() for t in texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pc.binary_length(texts).cast(pa.int64()), tokens], ["doc_id", "n_bytes", "n_tokens"])

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
