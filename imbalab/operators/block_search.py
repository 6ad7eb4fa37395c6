"""Exact nearest neighbours of distinct vectors, in blocks that are compared by matrix products.

Vectors are sorted by place and cut into blocks of equal size.  The distance to the k-th
nearest vector of its own block is how far a vector has to look.  It visits another
block only if the ball around that block's centre comes near enough; every visit
is one matrix product for many vectors at a time.

The first coordinate of a vector is the number of its group.  Vectors of
different groups never meet, and all groups are searched at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imbalab.sources.workspace import written

#: At most so many blocks, so that what tasks know about all blocks stays small.
MOST_BLOCKS = 4_096
#: Vectors that visit a block in one task.
VISITORS = 16_384
_SLACK = 1e-9


def group_number(columns: Sequence[str]) -> Column:
    """A number for each combination of values (null is one), exact as a double."""
    if not columns:
        return F.lit(0.0)
    return F.shiftright(F.xxhash64(*[F.col(c).isNull() for c in columns], *columns), 11).cast("double")


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows, up to rounding, as one matrix product."""
    return np.c_[-2 * x, (x * x).sum(1), np.ones(len(x))] @ np.c_[y, np.ones(len(y)), (y * y).sum(1)].T


def _reach(x: np.ndarray, k: int) -> np.ndarray:
    """A distance within which each row has ``k`` others; infinite if there are fewer."""
    reach = np.full(len(x), np.inf)
    if len(x) > k:
        slack = _SLACK * (1 + 4 * (x * x).sum(1).max())
        for i in range(0, len(x), 256):
            reach[i : i + 256] = np.sqrt(np.maximum(np.partition(squared_distances(x[i : i + 256], x), k, axis=1)[:, k], 0) + slack)
    return reach


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), -1)


def _form_blocks(k: int):
    """Turn each partition's vectors into one block per group, whose first row also tells its centre and size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        x = np.asarray(pc.list_flatten(table.column("_v").combine_chunks())).reshape(len(table), -1)
        cuts = np.r_[0, np.flatnonzero(np.diff(x[:, 0])) + 1, len(x)]
        for number, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            own = x[start:end, 1:]
            centre = own.mean(0)
            some = [None] * (end - start - 1)
            yield pa.RecordBatch.from_pydict({
                "_id": table.column("_id").slice(start, end - start).combine_chunks(), "at": pa.array([v.tobytes() for v in own], pa.binary()), "reach": _reach(own, k),
                "block": np.full(len(own), (TaskContext.get().partitionId() << 32) + number), "group": np.full(len(own), x[start, 0]),
                "centre": pa.array([centre.tobytes(), *some], pa.binary()), "radius": pa.array([float(np.sqrt(((own - centre) ** 2).sum(1).max())), *some], pa.float64())})

    return run


def nearest_rows(query: np.ndarray, reach: np.ndarray, home: np.ndarray, same: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, home row, distance) of the rows within the ``k`` smallest distances, ties included.  ``same`` is each query's own row, or -1."""
    sizes, count = (home * home).sum(1), len(home)
    slack = _SLACK * (1 + 4 * max((query * query).sum(1).max(), sizes.max()))
    # Of many rows only the nearest of each group is looked at first: the k-th smallest of these is no less than the k-th smallest of all.
    depth = 32 if count >= 256 * k else 1
    groups = -(-count // depth)
    at = np.zeros((home.shape[1] + 2, groups * depth))
    at[:-2, :count], at[-2], at[-1], at[-1, :count] = home.T, 1, 1e300, sizes
    found, step = [], max(32, min(256, 2**21 // count))
    for i in range(0, len(query), step):
        x = query[i : i + step]
        squares = np.c_[-2 * x, (x * x).sum(1), np.ones(len(x))] @ at
        own = np.flatnonzero(same[i : i + step] >= 0)
        squares[own, same[i : i + step][own]] = np.inf
        squares = squares.reshape(len(x), depth, groups)
        least = squares.min(1)
        limit = reach[i : i + step] ** 2
        if count > k:
            limit = np.minimum(limit, np.partition(least, k - 1, axis=1)[:, k - 1])
        limit = np.minimum(limit + 2 * slack, 1e299)
        a, group = np.nonzero(least <= limit[:, None])
        pick, row = np.nonzero(squares[a, :, group] <= limit[a, None])
        a, b = a[pick], row * groups + group[pick]
        exact = np.zeros(len(a))
        for one, other in zip(query.T, home.T, strict=True):
            exact += (one[a + i] - other[b]) ** 2
        found.append((a + i, b, np.sqrt(exact)))
    a, b, distance = (np.concatenate(f) for f in zip(*found, strict=True))
    order = np.lexsort((distance, a))
    a, b, distance = a[order], b[order], distance[order]
    first = np.searchsorted(a, a)
    kth = distance[np.minimum(first + k - 1, np.searchsorted(a, a, side="right") - 1)]
    keep = distance <= kth
    return a[keep], b[keep], distance[keep]


def nearest_vectors(vectors: DataFrame, order: Sequence[Column], k: int, block_rows: int) -> DataFrame:
    """For each distinct vector the others of its group within its ``k`` smallest distances: ``id1``, ``id2``, ``distCol``.

    ``vectors`` holds ``_id`` and ``_v``, the number of the group before the
    coordinates.  Vectors that are near in ``order`` form a block.
    """
    id_type = vectors.schema["_id"].dataType.simpleString()
    parts = min(MOST_BLOCKS, math.ceil(vectors.count() / block_rows)) or 1
    placed = vectors.select("_id", "_v", F.col("_v")[0].alias("_g"), *[c.alias(f"_o{i}") for i, c in enumerate(order)])
    sort = ["_g", *[f"_o{i}" for i in range(len(order))], "_id"]
    # Ranges can differ when a lost task runs again, so the blocks are written down.
    blocks = written(placed.repartitionByRange(parts, *sort).sortWithinPartitions(*sort).select("_id", "_v")
                     .mapInArrow(_form_blocks(k), f"_id {id_type}, at binary, reach double, block long, group double, centre binary, radius double"), "vector-blocks")
    # A group within one partition is one block.  Only those of larger groups are visited: two per partition at most.
    heads = blocks.where("centre is not null").select("group", "block", "centre", "radius")
    large = heads.join(heads.groupBy("group").count().where("count > 1").select("group"), "group").collect()
    others: dict[float, tuple] = {}
    for group in {h.group for h in large}:
        own = [h for h in large if h.group == group]
        others[group] = np.array([h.block for h in own]), np.array([np.frombuffer(h.centre) for h in own]), np.array([h.radius for h in own])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home, groups = batch.column("block").to_numpy(), batch.column("group").to_numpy()
            row, to = [np.arange(len(home))], [home]
            for group in np.intersect1d(groups, list(others)):
                numbers, centres, radii = others[group]
                own = np.flatnonzero(groups == group)
                x, reach = _matrix(batch.column("at").take(pa.array(own))), batch.column("reach").to_numpy()[own]
                slack = _SLACK * (1 + 4 * max((x * x).sum(1).max(), (centres * centres).sum(1).max()))
                away = np.sqrt(np.maximum(squared_distances(x, centres) - slack, 0)) - radii
                a, b = np.nonzero((away <= reach[:, None] * (1 + _SLACK) + _SLACK) & (home[own][:, None] != numbers))
                row.append(own[a])
                to.append(numbers[b])
            row = pa.array(np.concatenate(row))
            yield pa.RecordBatch.from_arrays([batch.column("_id").take(row), batch.column("at").take(row), batch.column("reach").take(row), pa.array(np.concatenate(to))], ["_id", "at", "reach", "to"])

    visits = written(blocks.select("_id", "at", "reach", "block", "group").mapInArrow(visit, f"_id {id_type}, at binary, reach double, to long"), "block-visits")
    crowd = visits.groupBy("to").agg(F.ceil(F.count("*") / VISITORS).alias("turns"))
    coming = visits.join(crowd, "to").select("to", F.pmod(F.xxhash64("_id"), "turns").alias("turn"), "_id", "at", "reach")
    at_home = blocks.join(crowd, F.col("block") == F.col("to")).select("block", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("during"), "_id", "at")

    def compare(queries: pa.Table, home: pa.Table) -> pa.Table:
        ids, own = queries.column("_id").combine_chunks(), home.column("_id").combine_chunks()
        if not len(ids) or not len(own):
            return pa.table({"id1": ids.slice(0, 0), "id2": own.slice(0, 0), "distCol": pa.array([], pa.float64())})
        same = pc.fill_null(pc.index_in(ids, own), -1).to_numpy()
        a, b, distance = nearest_rows(_matrix(queries.column("at")), queries.column("reach").to_numpy(), _matrix(home.column("at")), same, k)
        return pa.table({"id1": ids.take(pa.array(a)), "id2": own.take(pa.array(b)), "distCol": distance})

    return coming.groupBy("to", "turn").cogroup(at_home.groupBy("block", "during")).applyInArrow(compare, f"id1 {id_type}, id2 {id_type}, distCol double")
