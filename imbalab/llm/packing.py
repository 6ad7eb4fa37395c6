"""Packing tokenized documents into sequences of fixed capacity.

Each task packs the documents it reads.  Sets of one to three pieces that
provably belong together in an optimal packing are fixed first (the dominance
criterion of Martello and Toth); best-fit decreasing places what is left.
Sequences that stay partly empty at the end of a task are opened again and
packed together with those of other tasks, so the number of sequences does not
depend on how the input is split.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imbalab.llm.staging import staged
from imbalab.llm.token_ids import encoder

#: Tokens that a task holds while it packs them.
WINDOW_TOKENS = 8_000_000
#: The same where sequences follow the order of the documents: those of one window mix.
ORDERED_TOKENS = 100_000


class _Shelves:
    """Items by whole-number size, with the sizes in stock as the bits of an integer."""

    def __init__(self):
        self.items, self.sizes = defaultdict(list), 0

    def put(self, size: int, item) -> None:
        self.items[size].append(item)
        self.sizes |= 1 << size

    def take(self, size: int):
        item = self.items[size].pop()
        if not self.items[size]:
            self.sizes ^= 1 << size
        return item

    def largest(self, most: int) -> int:
        """The largest size up to ``most``, or 0."""
        return (self.sizes & ((2 << most) - 1)).bit_length() - 1 if most > 0 and self.sizes & ((2 << most) - 1) else 0

    def smallest(self, least: int) -> int:
        """The smallest size from ``least`` on, or 0."""
        rest = self.sizes >> least
        return least + (rest & -rest).bit_length() - 1 if rest else 0

    def lightest(self, count: int, over: int = 0) -> list[int]:
        """The sizes of the ``count`` smallest items above ``over``."""
        found, size = [], self.smallest(over + 1)
        while size and len(found) < count:
            found += [size] * min(count - len(found), len(self.items[size]))
            size = self.smallest(size + 1)
        return found


def _dominating(shelves: _Shelves, room: int) -> list[int] | None:
    """Sizes that fill ``room`` beside a fixed item at least as well as any other choice, if provable.

    A choice is as good as another if each item of the other can be exchanged
    for one that is no smaller.
    """
    best = shelves.largest(room)
    light = shelves.lightest(3)
    if not best:
        return []
    if best == room or len(light) < 2 or light[0] + light[1] > room:
        return [best]
    if len(light) > 2 and sum(light) <= room:
        return None
    item = shelves.take(best)
    second = shelves.largest(room - best)
    shelves.put(best, item)
    above = shelves.lightest(2, over=second)
    if second and (len(above) < 2 or sum(above) > room):
        return [best, second]
    return None


def pack_sizes(sizes: list[int], capacity: int) -> list[list[int]]:
    """Put items of the given sizes (1 to ``capacity``) into few bins; returns the item numbers of each bin."""
    shelves, bins = _Shelves(), []
    for i, size in enumerate(sizes):
        shelves.put(size, i)
    fixed = True
    while fixed:
        fixed, size = False, shelves.largest(capacity)
        while size:
            item = shelves.take(size)
            partners = _dominating(shelves, capacity - size)
            if partners is None:
                shelves.put(size, item)
                size = shelves.largest(size - 1)
            else:
                bins.append([item, *map(shelves.take, partners)])
                fixed, size = True, shelves.largest(size)
    free = _Shelves()
    while size := shelves.largest(capacity):
        item, room = shelves.take(size), free.smallest(size)
        target = free.take(room) if room else []
        if not room:
            bins.append(target)
        target.append(item)
        if (room or capacity) > size:
            free.put((room or capacity) - size, target)
    return bins


PACKED = "doc_id {id}, piece int, start long, length long, ids binary, sequence_id long, offset long, open boolean"


def _pack(pieces: Iterator[tuple], capacity: int, first_sequence: int, window: int) -> Iterator[list[tuple]]:
    """Rows of packed pieces; what is not full moves on to the next window of pieces."""
    sequence, held, tokens, more = first_sequence, [], 0, True
    while more:
        piece = next(pieces, None)
        more = piece is not None
        if more:
            held.append(piece)
            tokens += piece[3]
        if tokens < window and more:
            continue
        rows, later = [], []
        for members in pack_sizes([p[3] for p in held], capacity):
            used = sum(held[i][3] for i in members)
            if more and used < capacity:
                later += [held[i] for i in members]
                continue
            offset = 0
            for i in members:
                rows.append((*held[i], sequence, offset, used < capacity))
                offset += held[i][3]
            sequence += 1
        # A window without full sequences cannot wait for ever: its pieces leave half of the window free at least.
        if more and sum(p[3] for p in later) > window // 2:
            for members in pack_sizes([p[3] for p in later], capacity):
                offset = 0
                for i in members:
                    rows.append((*later[i], sequence, offset, True))
                    offset += later[i][3]
                sequence += 1
            later = []
        held, tokens = later, sum(p[3] for p in later)
        yield rows


def _batches(rows: Iterator[list[tuple]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for many in rows:
        for i in range(0, len(many), 5000):
            columns = zip(*many[i : i + 5000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _arrow_schema(id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("doc_id", id_type), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                      ("sequence_id", pa.int64()), ("offset", pa.int64()), ("open", pa.bool_())])


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_file: str, capacity: int, end_id: int) -> Iterator[tuple]:
    """(doc_id, piece, start, length, ids) of every document; only the first piece may be shorter than the capacity."""
    encode, end = encoder(tokenizer_file).encode, np.array([end_id], "<u4").tobytes()
    for batch in batches:
        texts = (t.as_py() or "" for t in batch.column(1))
        for doc_id, ids in zip(batch.column(0).to_pylist(), encode(texts), strict=True):
            ids += end
            total = len(ids) // 4
            start, piece = 0, 0
            stop = total % capacity or capacity
            while start < total:
                yield doc_id, piece, start, stop - start, ids[4 * start : 4 * stop]
                start, stop, piece = stop, stop + capacity, piece + 1


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text", position: Column | None = None) -> DataFrame:
    """Tokenize documents and pack them into as few sequences of ``capacity`` tokens as possible.

    A document is its ids followed by ``end_id``.  Only a document longer than
    the capacity is cut; all its pieces but the first are then full sequences.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids
    of the document before it), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``sequence_id`` and ``offset`` (its place in the sequence;
    offsets of a sequence have no gaps).

    With ``position``, the sequences in order of their ids follow the documents
    in order of that column: only documents close to each other share a
    sequence.  Each task may then leave some sequences partly empty.

    A null or empty text is the end id alone.  Repeated rows and rows without
    an id are packed like any other.  An empty table gives no rows.  Other
    columns are not read, so their names do not matter.
    """
    source = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").cast("string").alias("text"), (F.lit(0) if position is None else position).alias("position"))
    if position is not None:
        source = source.repartitionByRange("position").sortWithinPartitions("position")
    source, window = source.drop("position"), WINDOW_TOKENS if position is None else ORDERED_TOKENS
    schema = PACKED.format(id=source.schema["doc_id"].dataType.simpleString())

    def first_pass(batches):
        batches = iter(batches)
        head = next(batches, None)
        if head is None:
            return
        rows = _pieces((b for part in ([head], batches) for b in part), tokenizer_file, capacity, end_id)
        yield from _batches(_pack(rows, capacity, TaskContext.get().partitionId() << 32, window), _arrow_schema(head.schema.field(0).type))

    def second_pass(batches):
        batches = iter(batches)
        head = next(batches, None)
        if head is None:
            return
        rows = (r for part in ([head], batches) for b in part for r in zip(*(c.to_pylist() for c in b.columns[:5]), strict=True))
        # Numbers below zero cannot meet those of the first pass.
        yield from _batches(_pack(rows, capacity, -(TaskContext.get().partitionId() + 1) << 32, window), _arrow_schema(head.schema.field(0).type))

    if position is not None:
        return source.mapInArrow(first_pass, schema).drop("open")
    packed = staged(source.mapInArrow(first_pass, schema), "packed")
    left = packed.filter("open")
    tokens = left.agg(F.sum("length")).first()[0] or 0
    again = left.repartition(tokens // WINDOW_TOKENS + 1, "sequence_id").mapInArrow(second_pass, schema)
    return packed.filter("not open").unionByName(again).drop("open")
