"""Feature vectors, random-projection hashing and neighbour search.

Vectors are ``array<double>`` columns.  Random projections are drawn from a
seed on the driver (a few numbers per table) and embedded in the plan as
literals, so every executor hashes the same way and the plan is repeatable.

Exact k nearest neighbours are searched in blocks of distinct vectors
(:mod:`imbalab.operators.block_search`): rows that share a vector share their
neighbours, and the lists are copied back to rows afterwards.  The approximate
search compares only vectors of the same or nearby cells (:mod:`imbalab.operators.cell_search`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from imbalab.operators.block_search import group_number, nearest_vectors
from imbalab.operators.cell_search import near_vectors
from imbalab.sources.workspace import Scratch, written

_EPS = 1e-9
# Rows that meet as many others at a time in the search within a radius.
BLOCK_ROWS = 1_024


def assemble_features(
    df: DataFrame, columns: Sequence[str], label: str | None = None, key: str | None = None, out: str = "feature"
) -> DataFrame:
    """Pack ``columns`` (in order) into one ``array<double>``; drop incomplete rows.

    Rows with a null or NaN feature are left out.  Returns ``key``, ``label``
    (when given) and the feature array.
    """
    complete = F.lit(True)
    for c in columns:
        x = F.col(c).cast("double")
        complete = complete & x.isNotNull() & ~F.isnan(x)
    keep = [c for c in (key, label) if c]
    return df.where(complete).select(*keep, F.array(*[F.col(c).cast("double") for c in columns]).alias(out))


def disassemble_features(df: DataFrame, columns: Sequence[str], feature: str = "feature") -> DataFrame:
    """Unpack a feature array by position into named double columns, dropping it."""
    others = [c for c in df.columns if c != feature]
    return df.select(*others, *[F.col(feature)[i].alias(c) for i, c in enumerate(columns)])


def random_directions(dim: int, count: int, seed: int) -> np.ndarray:
    """``count`` random unit vectors of length ``dim`` drawn from ``seed``."""
    rng = np.random.default_rng(seed)
    v = rng.normal(size=(count, dim))
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _dot(vec: Column, direction: np.ndarray) -> Column:
    return sum((vec[i] * F.lit(float(w)) for i, w in enumerate(direction)), F.lit(0.0))


def distance(a: Column, b: Column, dim: int) -> Column:
    """Euclidean distance of two ``array<double>`` columns of length ``dim`` (unrolled)."""
    return F.sqrt(sum(((a[i] - b[i]) * (a[i] - b[i]) for i in range(dim)), F.lit(0.0)))


def lsh_hash(
    df: DataFrame, feature: str, dim: int, bucket_length: float, num_tables: int = 3, seed: int = 42
) -> DataFrame:
    """Euclidean LSH: ``hashes[t] = floor(x . r_t / bucket_length)`` for each table t."""
    dirs = random_directions(dim, num_tables, seed)
    hashes = F.array(*[F.floor(_dot(F.col(feature), d) / F.lit(float(bucket_length))) for d in dirs])
    return df.withColumn("hashes", hashes)


def similarity_join(df: DataFrame, key: str, feature: str, dim: int, radius: float, seed: int = 7) -> DataFrame:
    """Every ordered pair of different rows closer than ``radius``; both directions.

    Two random projections define a grid of cell width ``radius``; each row is
    matched only with rows in its own and the eight surrounding cells, which
    contain every pair within the radius.  Identical vectors (distance 0) are
    included.

    The rows of a cell are dealt into blocks, so no task compares a whole crowded
    cell.  Each pair of cells meets once, and each pair of blocks is one matrix product.
    """
    d1, d2 = random_directions(dim, 2, seed)
    w = float(radius)
    placed = df.select(
        F.col(key).alias("_id"),
        F.col(feature).alias("_v"),
        F.floor(_dot(F.col(feature), d1) / w).alias("_c1"),
        F.floor(_dot(F.col(feature), d2) / w).alias("_c2"),
    )
    pts = written(placed.where("_id is not null and _c1 is not null and _c2 is not null"), "radius-cells")
    ahead = F.array(*[F.struct(F.lit(i).alias("a"), F.lit(j).alias("b")) for i, j in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))])

    def sent_ahead(rows: DataFrame) -> DataFrame:
        """Rows for their own cell and for half of the surrounding ones; the other half sends its rows here."""
        moved = rows.withColumn("_o", F.explode(ahead))
        cell = {"_c1": F.col("_c1") + F.col("_o.a"), "_c2": F.col("_c2") + F.col("_o.b")}
        return moved.withColumns({**cell, "_own": (F.col("_o.a") == 0) & (F.col("_o.b") == 0)}).drop("_o")

    held = pts.groupBy("_c1", "_c2").agg(F.count(F.lit(1)).alias("_n"))
    coming = sent_ahead(held).groupBy("_c1", "_c2").agg(F.sum("_n").alias("_coming"))
    cells = held.join(coming, ["_c1", "_c2"]).select(
        "_c1", "_c2", F.ceil(F.col("_n") / BLOCK_ROWS).alias("_blocks"), F.ceil(F.col("_coming") / BLOCK_ROWS).alias("_turns")
    )
    cells = written(cells, "radius-blocks")

    def dealt(count: str) -> Column:
        return F.pmod(F.xxhash64("_id", "_v"), F.col(count))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    place = ["_c1", "_c2", "_block", "_turn"]
    visitors = sent_ahead(pts).join(cells, ["_c1", "_c2"]).withColumn("_turn", dealt("_turns")).withColumn("_block", every("_blocks"))
    home = pts.join(cells, ["_c1", "_c2"]).withColumn("_block", dealt("_blocks")).withColumn("_turn", every("_turns"))
    visitors, home = visitors.select(*place, "_id", "_v", "_own"), home.select(*place, F.col("_id").alias("_at_id"), F.col("_v").alias("_at"))
    id_type = pts.schema["_id"].dataType.simpleString()
    compared = visitors.groupBy(*place).cogroup(home.groupBy(*place))
    return compared.applyInArrow(_pairs_within(w), f"id1 {id_type}, id2 {id_type}, distCol double")


def _pairs_within(radius: float):
    """Compare visiting rows with those at home; within a cell each pair meets twice and counts when the smaller id visits."""

    def run(visitors: pa.Table, home: pa.Table) -> pa.Table:
        ids = pa.concat_arrays([visitors.column("_id").combine_chunks(), home.column("_at_id").combine_chunks()])
        count, found = len(visitors), [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        if count and len(home):
            x, y = (np.asarray(pc.list_flatten(c.combine_chunks()), dtype=float).reshape(len(c), -1) for c in (visitors.column("_v"), home.column("_at")))
            order = pc.rank(ids, tiebreaker="dense").to_numpy().astype(np.int64)
            own = visitors.column("_own").to_numpy()
            sizes, others = (x * x).sum(1), (y * y).sum(1)
            limit = radius**2 + _EPS * (1 + 4 * max(sizes.max(), others.max()))
            for i in range(0, count, 256):
                part = slice(i, i + 256)
                mine, theirs = order[:count][part, None], order[count:]
                pair = np.where(own[part, None], mine < theirs, mine != theirs)
                pair &= ~(sizes[part, None] + others - 2.0 * (x[part] @ y.T) > limit)
                a, b = np.nonzero(pair)
                exact = np.zeros(len(a))
                for one, other in zip(x[part].T, y.T, strict=True):
                    exact += (one[a] - other[b]) ** 2
                exact = np.sqrt(exact)
                near = exact < radius
                found.append((a[near] + i, b[near] + count, exact[near]))
        a, b, distance = (np.concatenate(f) for f in zip(*found, strict=True))
        both = np.concatenate([a, b]), np.concatenate([b, a])
        return pa.table({"id1": ids.take(pa.array(both[0])), "id2": ids.take(pa.array(both[1])), "distCol": np.concatenate([distance, distance])})

    return run


def _top_k(pairs: DataFrame, k: int, ties: bool = False) -> DataFrame:
    order = Window.partitionBy("id1").orderBy("distCol", "id2")
    if ties:
        # Every pair whose distance is within the k smallest, ties included.
        w = Window.partitionBy("id1").orderBy("distCol")
        return pairs.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") <= k).drop("_rk")
    return (
        pairs.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("id1", "id2", F.col("rank").cast("int").alias("rank"), "distCol")
    )


def knn_exact(
    df: DataFrame, key: str, feature: str, dim: int, k: int, slab_rows: int = 4096, seed: int = 11, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Each row's k nearest other rows (distance > 0), ties by smaller id; exact.

    Returns ``id1, id2, rank, distCol``.  A row with fewer than k rows at a
    positive distance gets all of them.  With ``group_cols`` only rows of the
    same group are neighbours (null is a group), and one search covers all groups.

    Rows sharing a vector share their neighbour list, so the search runs over
    distinct vectors (a vector repeated in a third of all rows is one point),
    in blocks of about ``slab_rows``.
    Each neighbour vector then offers its k smallest row ids (a per-partition
    group limit), each distinct vector keeps its k best rows by
    ``(distance, id)``, and the lists are copied to every row of the vector
    through a join that splits hot vectors into a bounded broadcast.
    """
    # The group's number stands before the coordinates, so equal vectors of two groups are different points.
    pts = df.select(F.col(key).alias("_id"), F.concat(F.array(group_number(group_cols)), F.col(feature)).alias("_v"))
    vectors = pts.groupBy("_v").agg(F.min("_id").alias("_vid"), F.count(F.lit(1)).alias("_cnt")).persist()
    across, along = (_dot(F.col("_v"), np.r_[0.0, d]) for d in random_directions(dim, 2, seed))
    rows, spread = vectors.agg(F.count(F.lit(1)), F.stddev_pop(across)).first()
    # Strips across one direction, sorted along another, make blocks that are compact in both.
    width = max(4.0 * (spread or 0.0) / math.ceil(math.sqrt(rows / slab_rows + 1)), 1e-12)
    near = nearest_vectors(vectors.select(F.col("_vid").alias("_id"), "_v"), [F.floor(across / width), along], k, slab_rows)
    return _expand_to_rows(pts, vectors, _top_k(near, k, ties=True), k)


def _expand_to_rows(pts: DataFrame, vectors: DataFrame, near: DataFrame, k: int) -> DataFrame:
    """Turn neighbour lists of distinct vectors into lists of rows.

    Each neighbour vector offers its k smallest row ids (a per-partition group
    limit), each vector keeps its k best rows by ``(distance, id)``, and the
    lists reach every row of the vector through a join that splits hot
    vectors into a bounded broadcast.
    """
    from imbalab.operators.joins import skew_split_join

    # Vectors held by more than 1% of the rows (at most 100 of them).
    total = vectors.agg(F.sum("_cnt")).first()[0] or 0
    hot = vectors.where(F.col("_cnt") > F.lit(max(1, total // 100))).select("_v", "_vid").collect()
    members = skew_split_join(pts, vectors.drop("_cnt"), "_v", how="inner", hot=[r["_v"] for r in hot])
    members = members.select("_id", "_vid")
    first_ids = Window.partitionBy("_vid").orderBy("_id")
    offered = members.withColumn("_n", F.row_number().over(first_ids)).where(F.col("_n") <= k).drop("_n")
    rows_of_near = near.join(offered, near["id2"] == offered["_vid"]).select(
        F.col("id1").alias("_u"), F.col("_id").alias("id2"), "distCol"
    )
    w = Window.partitionBy("_u").orderBy("distCol", "id2")
    lists = rows_of_near.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    lists = lists.select(F.col("_u").alias("_vid"), "id2", F.col("rank").cast("int").alias("rank"), "distCol")
    out = skew_split_join(members, lists, "_vid", how="inner", hot=[r["_vid"] for r in hot])
    return out.select(F.col("_id").alias("id1"), "id2", "rank", "distCol")


def knn_approx(
    df: DataFrame, key: str, feature: str, dim: int, k: int, slab_rows: int = 32_768, tables: int = 10, seed: int = 101
) -> DataFrame:
    """Approximate k nearest neighbours from cells of about ``slab_rows`` vectors.

    A vector is compared with its own cell and with those whose border is near
    (:mod:`imbalab.operators.cell_search`), so that nearly all neighbours are
    found however many cells there are.  Of ``tables`` random cell layouts the cheapest is used.
    The search runs over distinct vectors and the lists are expanded to rows as in
    :func:`knn_exact`, so repeated vectors neither crowd out real neighbours
    nor build a hot cell.  Distances are exact.  Returns ``id1, id2, rank, distCol``.
    """
    with Scratch(df.sparkSession) as scratch:
        rows = scratch.written(df.select(F.col(key).alias("_id"), F.col(feature).alias("_v")), "approx-rows")
        vectors = scratch.written(rows.groupBy("_v").agg(F.min("_id").alias("_id"), F.count(F.lit(1)).alias("_cnt")), "approx-vectors")
        # Two hashes of 64 bits stand for a vector where only equality counts.
        digest = F.array(F.xxhash64("_v"), F.xxhash64(F.lit(seed), "_v")).alias("_v")
        members = scratch.written(rows.select("_id", digest), "approx-members")
        scratch.discard(rows)
        groups = scratch.written(vectors.select(digest, F.col("_id").alias("_vid"), "_cnt"), "approx-groups")
        near = near_vectors(vectors, k, slab_rows, tables, seed, scratch)
        scratch.discard(vectors)
    return _expand_to_rows(members, groups, near, k)
