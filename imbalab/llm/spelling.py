"""Spelling variants: words one edit apart, and the more frequent form that each one most likely stands for.

All texts are reduced to a vocabulary first.  Two words one edit apart either
have the same length, so replacing a letter of one by a later letter of the
alphabet gives the other, or one arises by deleting a letter of the other.  Every such
edit of every word is probed against Bloom filters of the vocabulary, one for
each word length, which all tasks hold.  Only edits that a filter
knows are spelled out and joined with the vocabulary, which removes the false
positives.

The filters take at most ``FILTER_BYTES``.  A vocabulary too large for them
gives more false positives, and the same result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imbalab.llm.staging import staged

#: What counts as a word, and the letters left when A to Z are in lower case.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)])
#: Different words that a task counts before it passes the counts on.
COUNTED_WORDS = 300_000

FILTER_BYTES = 64 << 20
BLOCK_BYTES, BITS_PER_WORD, PROBES = 64, 16, 6
#: Blocks of a filter that one task builds.
PART_BLOCKS = 1 << 14
#: Words of this length and above share a filter.
LONG = 64

_BASE, _MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_LETTER = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)


def count_words(docs: DataFrame, min_length: int, min_count: int, text_column: str = "text") -> DataFrame:
    """Words of all texts with at least so many letters and occurrences: ``word``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            long = {w: n for w, n in found.items() if len(w) >= min_length}
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # In UTF-8, lower() changes A to Z only.
                found.update(WORD.findall(text.as_py().encode().lower().decode()))
                if len(found) > COUNTED_WORDS:
                    yield counted()
        yield counted()

    texts = docs.select(F.col(f"`{text_column}`").cast("string").alias("text")).filter("text is not null")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(length, _BASE, np.uint64)], dtype=np.uint64)


def letters(words: pa.Array, length: int) -> np.ndarray:
    """The code points of words of one length, a row for each word."""
    return np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8).reshape(-1, length)


def fingerprints(codes: np.ndarray) -> np.ndarray:
    """A number for each word that is the sum of one term per letter, so that an edit changes it by little arithmetic."""
    return (_LETTER[codes] * _powers(codes.shape[1])[:-1]).sum(1, dtype=np.uint64)


def _bits(prints: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each fingerprint in a filter, and a number whose digits name the bits there."""
    mixed = (prints ^ (prints >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    bits = mixed * np.uint64(0xCA4BCAA75EC3F625)
    return ((mixed >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits ^ (bits >> np.uint64(29))


def _digits(bits: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
    at = (bits >> np.uint64(9 * probe)).astype(np.int64) & (8 * BLOCK_BYTES - 1)
    return at >> 3, (1 << (at & 7)).astype(np.uint8)


class WordFilters:
    """Blocked Bloom filters of words by length."""

    def __init__(self, blocks: dict[int, int]):
        self.blocks = {length: np.zeros(n * BLOCK_BYTES, np.uint8) for length, n in blocks.items()}

    def might_hold(self, prints: np.ndarray, length: int) -> np.ndarray:
        """Positions of the fingerprints that may be of words of this length; none of a known word is missing."""
        table = self.blocks.get(min(length, LONG))
        if table is None:
            return np.zeros(0, np.int64)
        block, bits = _bits(prints, len(table) // BLOCK_BYTES)
        left = np.arange(len(prints))
        for probe in range(PROBES):
            byte, bit = _digits(bits, probe)
            hit = (table[block * BLOCK_BYTES + byte] & bit) != 0
            left, block, bits = left[hit], block[hit], bits[hit]
        return left


def build_filters(words: DataFrame) -> WordFilters:
    """Filters of all ``word`` values, built in parts by the tasks."""
    length = F.least(F.length("word"), F.lit(LONG)).alias("length")
    counts = dict(words.groupBy(length).count().collect())
    share = min(1.0, FILTER_BYTES * 8 / (BITS_PER_WORD * max(1, sum(counts.values()))))
    blocks = {n: max(1, int(count * share * BITS_PER_WORD / 8 / BLOCK_BYTES)) for n, count in counts.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.utf8_length(batch.column(0)).to_numpy()
            for n in np.unique(lengths):
                shard = min(int(n), LONG)
                block, bits = _bits(fingerprints(letters(batch.column(0).filter(pa.array(lengths == n)), n)), blocks[shard])
                yield pa.RecordBatch.from_pydict({"length": np.full(len(block), shard), "part": block // PART_BLOCKS, "block": block % PART_BLOCKS, "bits": bits.view(np.int64)})

    def fill(key: tuple, table: pa.Table) -> pa.Table:
        n, part = (k.as_py() for k in key)
        filled = np.zeros(min(PART_BLOCKS, blocks[n] - part * PART_BLOCKS) * BLOCK_BYTES, np.uint8)
        for probe in range(PROBES):
            byte, bit = _digits(table.column("bits").to_numpy().view(np.uint64), probe)
            np.bitwise_or.at(filled, table.column("block").to_numpy() * BLOCK_BYTES + byte, bit)
        return pa.table({"length": [n], "part": [part], "filled": [filled.tobytes()]})

    placed = words.select("word").mapInArrow(place, "length long, part long, block long, bits long")
    filters = WordFilters(blocks)
    for n, part, filled in placed.groupBy("length", "part").applyInArrow(fill, "length long, part long, filled binary").collect():
        start = part * PART_BLOCKS * BLOCK_BYTES
        filters.blocks[n][start : start + len(filled)] = np.frombuffer(filled, np.uint8)
    return filters


def known_edits(words: pa.Array, length: int, filters: WordFilters) -> Iterator[tuple[int, str]]:
    """(number of the word, edited word) for every deletion and every later letter that the filters know."""
    codes = letters(words, length)
    terms, powers = _LETTER[codes] * _powers(length)[:-1], _powers(length)
    whole = terms.sum(1, dtype=np.uint64)
    before = np.zeros(len(codes), np.uint64)
    spelled = words.to_pylist()
    for i in range(length):
        # Deleting any letter of a row of equal ones gives the same word; the first one stands for all.
        some = np.flatnonzero(codes[:, i] != codes[:, i - 1]) if i else np.arange(len(codes))
        shorter = before[some] + (whole[some] - before[some] - terms[some, i]) * _INVERSE
        for k in some[filters.might_hold(shorter, length - 1)].tolist():
            yield k, spelled[k][:i] + spelled[k][i + 1 :]
        word, letter = np.nonzero(ALPHABET > codes[:, i, None])
        changed = whole[word] - terms[word, i] + (_LETTER[ALPHABET] * powers[i])[letter]
        for k in filters.might_hold(changed, length).tolist():
            w = spelled[word[k]]
            yield int(word[k]), f"{w[:i]}{chr(ALPHABET[letter[k]])}{w[i + 1:]}"
        before += terms[:, i]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every ordered pair of words one edit apart: ``word``, ``n``, ``near``, ``near_n``."""
    shared = vocabulary.sparkSession.sparkContext.broadcast(build_filters(vocabulary))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.utf8_length(batch.column("word")).to_numpy()
            for n in np.unique(lengths):
                own = batch.filter(pa.array(lengths == n))
                found = list(known_edits(own.column("word"), int(n), shared.value))
                rows = own.take(pa.array([k for k, _ in found], pa.int64()))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([edit for _, edit in found], pa.string())], ["word", "n", "near"])

    edits = vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, near string")
    pairs = edits.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    there, back = F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(there, back)))


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """Where the chain of forms from each ``word`` ends (``root``), if no chain has more than ``steps`` links."""
    reached = staged(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    for _ in range(math.ceil(math.log2(max(1, steps)))):  # every round doubles the links followed
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = staged(reached.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling-roots")
    return reached


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5, text_column: str = "text") -> DataFrame:
    """Group the spellings of words in whole texts.

    Words are runs of Latin letters, with A to Z in lower case; those with at
    least ``min_length`` letters and ``min_count`` occurrences take part.  Returns
    one row per word: ``word``, ``form`` (of the words exactly one inserted,
    deleted or replaced letter away the most frequent one, ties to the first in code-point
    order, if it occurs at least ``ratio`` times as often as the word), ``root``
    (the end of the chain of forms; the word itself if it has none), ``n``
    (occurrences), ``n_near`` (words one edit away) and ``form_n``.

    Null and empty texts hold no words, repeated rows count each time, and an
    empty table gives no rows.  Other columns are not read.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than the word, by a ratio of 2 or more")
    vocabulary = staged(count_words(docs, min_length, min_count, text_column), "spelling-vocabulary")
    most = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    best = near_words(vocabulary).groupBy("word", "n").agg(F.count("*").alias("n_near"), most.alias("best"))
    accepted = -F.col("best.less") >= ratio * F.col("n")
    near = staged(best.select("word", "n_near", F.when(accepted, F.col("best.near")).alias("form"), F.when(accepted, -F.col("best.less")).alias("form_n")), "spelling-forms")
    # Every form is at least `ratio` times as frequent as the word before it, which bounds the length of a chain.
    top = vocabulary.agg(F.max("n")).first()[0] or min_count
    roots = _roots(near.filter("form is not null"), int(math.log(top / min_count, ratio)) + 1)
    return vocabulary.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
