"""Aligning the tokens that two tokenizers give for the same texts.

Both tokenizers cut the bytes of a text into tokens.  Where a token of each
ends at the same byte, a group of tokens ends that both spell alike.  Tasks
work on blocks of documents as Arrow tables: token lists are flattened, sizes
summed within each document, ends joined by document and byte, and the tokens
of a group joined with each other.  Each block passes on its different
pairs of token ids with their numbers of documents.  Spark adds these up and
sends the sums back to the blocks that hold the pairs.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from imbalab.llm.byte_level import WORDS, byte_symbols, is_byte_level
from imbalab.llm.staging import staged

#: Bytes of text in a block, unless a single document is longer.
BLOCK_BYTES = 4 << 20


class ByteLevelTokens:
    """Ids of a byte-level BPE file for texts with a space in front; strings of special tokens are plain text."""

    #: One word of so many characters is left to the tokenizers library, which takes such words better.
    _LONG_WORD = re.compile(r"\S{2000}|\s{2000}")

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self._whole = Tokenizer.from_file(tokenizer_file)
        self._whole.encode_special_tokens = True
        spec = json.loads(self._whole.to_str())
        if not is_byte_level(spec):
            raise ValueError("a byte-level BPE tokenizer without normalizer is needed")
        special = {t["content"] for t in spec["added_tokens"]}
        byte = {s: bytes([b]) for b, s in enumerate(byte_symbols())}
        spelled = {i: t.encode() if t in special else b"".join(map(byte.__getitem__, t)) for t, i in self._whole.get_vocab().items()}
        ranks = {b"".join(map(byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self._words = tiktoken.Encoding("plain", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
        self.spelled = pa.array([spelled.get(i, b"") for i in range(max(spelled) + 1)], pa.binary())

    def encode(self, texts: list[str]) -> pa.ListArray:
        found = [self._whole.encode(" " + t, add_special_tokens=False).ids if self._LONG_WORD.search(t)
                 else self._words.encode_to_numpy(" " + t, allowed_special=set(), disallowed_special=()) for t in texts]
        return _lists(np.concatenate([np.zeros(0, np.int32), *found]).astype(np.int32), [len(f) for f in found])


class PieceTokens:
    """Ids of a sentencepiece model, which puts a space in front itself."""

    def __init__(self, tokenizer_file: str):
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file)
        ids = range(self._pieces.get_piece_size())
        self.spelled = pa.array([bytes([int(p[3:5], 16)]) if self._pieces.is_byte(i) else p.replace("▁", " ").encode()
                                 for i, p in zip(ids, self._pieces.id_to_piece(list(ids)), strict=True)], pa.binary())

    def encode(self, texts: list[str]) -> pa.ListArray:
        found = self._pieces.encode(texts, num_threads=1)
        return _lists(np.fromiter(chain.from_iterable(found), np.int32), [len(f) for f in found])


@lru_cache(maxsize=4)
def token_source(tokenizer_file: str) -> ByteLevelTokens | PieceTokens:
    """The tokenizer of this Python worker for a file: a ``.model`` of sentencepiece, or a byte-level BPE file."""
    return PieceTokens(tokenizer_file) if tokenizer_file.endswith(".model") else ByteLevelTokens(tokenizer_file)


def _lists(values: np.ndarray | pa.Array, sizes: list[int] | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(values))


def _spell_alike(ids: pa.ListArray, spelled: pa.Array, texts: pa.Array) -> pa.Array:
    """Whether the tokens of each text join to its bytes."""
    return pc.equal(pc.binary_join(pa.ListArray.from_arrays(ids.offsets, spelled.take(ids.values)), b""), texts)


def _tokens(ids: pa.ListArray, spelled: pa.Array, name: str) -> pa.Table:
    """A row per token: the key of its document and the last byte that it covers there, the id, and its position in the block."""
    document, flat = pc.list_parent_indices(ids).to_numpy(), pc.list_flatten(ids)
    ends = pc.cumulative_sum(pc.binary_length(spelled).cast(pa.int64()).take(flat)).to_numpy()
    before = np.r_[0, ends][ids.offsets.to_numpy()[:-1]]  # bytes of all earlier documents
    return pa.table({"document_end": (document.astype(np.int64) << 32) + ends - before[document], name: flat, f"{name}_at": np.arange(len(flat))})


def _join(left: pa.Table, right: pa.Table, key: str | list[str]) -> pa.Table:
    return left.join(right, key, join_type="inner", use_threads=False)


def _count(table: pa.Table, keys: list[str], into: str) -> pa.Table:
    return table.group_by(keys, use_threads=False).aggregate([([], "count_all")]).rename_columns([*keys, into])


def _ids_of(tokens: pa.Table, name: str, starts: np.ndarray, sizes: np.ndarray) -> pa.Table:
    """The different ids in some groups of tokens, with how often each group holds them."""
    group = np.repeat(np.arange(len(starts)), sizes)
    at = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes)
    return _count(pa.table({"kind": group, name: tokens.column(name).take(pa.array(at))}), ["kind", name], f"{name}_times")


def align_block(texts: pa.Array, first: ByteLevelTokens | PieceTokens, second: ByteLevelTokens | PieceTokens) -> tuple[pa.Table, pa.Table]:
    """Align the tokens of a block of texts.

    Returns a row per text (``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``groups``, ``pairs`` and ``times``: the numbers of its id pairs, and how
    often it links each) and the table of different id pairs (``a``, ``b``,
    ``documents``).
    """
    texts = pc.fill_null(texts, "")
    plain = texts.to_pylist()
    ids = first.encode(plain), second.encode(plain)
    whole = pc.binary_join_element_wise(" ", texts, "").cast(pa.binary())
    usable = pc.and_(pc.greater(pc.binary_length(texts), 0), pc.and_(*(_spell_alike(i, s.spelled, whole) for i, s in zip(ids, (first, second), strict=True))))
    usable = usable.to_numpy(zero_copy_only=False)
    ids = [_lists(np.asarray(i.values)[np.repeat(usable, i.value_lengths())], np.where(usable, i.value_lengths(), 0)) for i in ids]
    sides = {"a": _tokens(ids[0], first.spelled, "a"), "b": _tokens(ids[1], second.spelled, "b")}

    # Tokens that end at the same byte close a group on both sides, in the same order.
    common = _join(sides["a"].drop("a"), sides["b"].drop("b"), "document_end")
    ends = {name: np.sort(common.column(f"{name}_at").to_numpy()) + 1 for name in sides}
    sizes = {name: np.diff(np.r_[0, at]) for name, at in ends.items()}
    document = sides["a"].column("document_end").to_numpy()[ends["a"] - 1] >> 32
    n_groups = np.bincount(document, minlength=len(texts))
    spelled = pc.binary_join_element_wise(*(pc.binary_join(_lists(t.column(name).combine_chunks().cast(pa.string()), sizes[name]), ",") for name, t in sides.items()), "|")

    # Groups repeat like words do, so each kind of group is expanded into links once.
    kinds = spelled.dictionary_encode()
    kind, some = kinds.indices.to_numpy(), np.zeros(len(kinds.dictionary), np.int64)
    some[kind] = np.arange(len(kind))  # a group of each kind
    links = _join(*(_ids_of(t, name, ends[name][some] - sizes[name][some], sizes[name][some]) for name, t in sides.items()), "kind")
    pairs = _count(links, ["a", "b"], "kinds")
    links = _join(links, pairs.append_column("pair", pa.array(np.arange(len(pairs)), pa.int32())), ["a", "b"])
    held = _join(_count(pa.table({"document": document, "kind": kind.astype(np.int64)}), ["document", "kind"], "groups"), links, "kind")
    held = held.append_column("times", pc.multiply(held.column("groups"), pc.multiply(held.column("a_times"), held.column("b_times"))))
    held = held.group_by(["document", "pair"], use_threads=False).aggregate([("times", "sum")]).sort_by([("document", "ascending"), ("pair", "ascending")])
    document, pair, times = (held.column(c).to_numpy() for c in ("document", "pair", "times_sum"))
    n_pairs = np.bincount(document, minlength=len(texts))
    return pa.table({
        "n_a": pc.list_value_length(ids[0]).cast(pa.int64()), "n_b": pc.list_value_length(ids[1]).cast(pa.int64()), "n_groups": n_groups,
        "n_links": np.bincount(document, times, len(texts)).astype(np.int64), "groups": pc.binary_join(_lists(spelled, n_groups), ";"),
        "pairs": _lists(pair, n_pairs), "times": _lists(times, n_pairs),
    }), pa.table({"a": pairs.column("a"), "b": pairs.column("b"), "documents": np.bincount(pair, minlength=len(pairs))})


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in blocks of about ``BLOCK_BYTES`` of text (column 1)."""
    for batch in batches:
        before = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)) // BLOCK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(before)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if end > start:
                yield batch.slice(start, end - start)


def align_tokens(docs: DataFrame, first_file: str, second_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers over every whole text, with a space in front.

    Returns one row per document: ``doc_id``, ``n_a`` and ``n_b`` (tokens of
    the first and the second), ``n_groups``, ``n_links`` (pairs of tokens that
    share a group), ``groups`` (the ids in order, such as ``5,7|9;4|1,2`` for
    two groups), and the columns that :func:`rate_links` needs.

    Null and empty texts, and texts that the tokens of either side don't spell byte
    for byte, have no tokens.  Every row gives a row, repeated ones and those
    without an id too; an empty table gives none.  Other columns are not read.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = token_source(first_file), token_source(second_file)
        for number, batch in enumerate(_blocks(batches)):
            aligned, pairs = align_block(batch.column(1), first, second)
            rows = len(aligned)
            # The block's table of pairs travels with its first document.
            table = pa.ListArray.from_arrays(pa.array([0] + [len(pairs)] * rows, pa.int32()), pairs.to_struct_array().combine_chunks())
            block = pa.array(np.full(rows, (TaskContext.get().partitionId() << 32) + number))
            columns = [batch.column(0), *(c.combine_chunks() for c in aligned.columns), block, table]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *aligned.column_names, "block", "block_pairs"])

    source = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    return source.mapInArrow(align, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, groups string, "
                                    "pairs array<int>, times array<long>, block long, block_pairs array<struct<a: int, b: int, documents: long>>")


def rate_links(aligned: DataFrame) -> DataFrame:
    """Rate the links of aligned documents by how many documents hold their pair of ids.

    Adds ``n_best`` (links whose pair is the most common one of its first id,
    ties included) and ``count_sum`` (the numbers of documents, summed over all links) to the result
    of :func:`align_tokens`, whose columns for this purpose go; others stay.
    """
    aligned = staged(aligned, "aligned-tokens")
    held = aligned.select(F.col("block").alias("in_block"), F.posexplode("block_pairs").alias("pair", "ids")).select("in_block", "pair", "ids.*")
    totals = staged(held.groupBy("a", "b").agg(F.sum("documents").alias("count")), "token-pairs")
    top = totals.groupBy("a").agg(F.max("count").alias("top"))
    rated = held.join(totals.join(top, "a").select("a", "b", "count", (F.col("count") == F.col("top")).alias("best")), ["a", "b"])
    documents = aligned.drop("block_pairs")
    kept = [f for f in documents.schema.fields if f.name not in ("block", "pairs", "times")]

    def rate(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by("pair")
        lists = documents.column("pairs").combine_chunks()
        document, pair = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy()
        times = pc.list_flatten(documents.column("times")).to_numpy()
        sums = np.zeros((2, len(documents)), np.int64)
        np.add.at(sums[0], document, times * pairs.column("best").to_numpy()[pair])
        np.add.at(sums[1], document, times * pairs.column("count").to_numpy()[pair])
        return documents.select([f.name for f in kept]).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    schema = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    return documents.groupBy("block").cogroup(rated.select("in_block", "pair", "count", "best").groupBy("in_block")).applyInArrow(rate, schema)
