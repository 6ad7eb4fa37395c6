"""Exact search for the vectors with the largest inner products, by a table of distances to pivots.

With one more coordinate that brings all vectors to the same length, the
largest inner product belongs to the smallest distance.  The distances of all
vectors to a fixed number of pivots are computed once.  By the triangle
inequality, query and vector lie at least as far apart as their distances to
any pivot differ; the largest of these differences is the bound.  A query takes
vectors in the order of their bounds, and stops where no bound is low enough to
change its result.

Vectors are at home in the cell of their nearest pivot, and large cells are cut into
blocks.  Queries search their own cell first.  The results there exclude
other cells as a whole, and most vectors of the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from imbalab.llm.staging import staged

PIVOTS = 32
#: Vectors and queries that one task compares at a time.
BLOCK_ROWS, QUERY_ROWS = 32_768, 4_096
#: Vectors that a query takes first; every further step takes four times as many.
FIRST_STEP = 512


def _matrix(column: pa.Array | pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """One row for each binary value, all of the same size."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T, 0))


def lengthened(vectors: np.ndarray, square: float) -> np.ndarray:
    """The vectors with one more coordinate, so that each has the squared length ``square``."""
    return np.hstack([vectors, np.sqrt(np.maximum(square - (vectors**2).sum(1, keepdims=True), 0))])


def search_block(query: np.ndarray, reach: np.ndarray, least: float, vectors: np.ndarray, table: np.ndarray, order: np.ndarray, square: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and products of the ``k`` best vectors with products of ``least`` or more, ties to the smaller ``order``.

    ``reach`` holds the query's distances to the pivots, and ``table`` those of
    the vectors (a row for each pivot).
    """
    own = float(query @ query)
    slack = 1e-6 * np.sqrt(own + square) + 1e-6  # the table is in single precision

    def radius(product: float) -> float:
        """How far away a vector with this product is."""
        return np.sqrt(max(own + square - 2 * product, 0.0)) + slack if product > -np.inf else np.inf

    bound = np.zeros(len(vectors), np.float32)
    for distance, row in zip(reach, table, strict=True):
        np.maximum(bound, np.abs(row - distance), out=bound)
    near = np.flatnonzero(bound <= radius(least))
    near = near[np.argsort(bound[near])]
    best, products = np.zeros(0, np.int64), np.zeros(0)
    start, step = 0, FIRST_STEP
    while start < len(near) and bound[near[start]] <= radius(least):
        some = near[start : start + step]
        best, products = np.r_[best, some], np.r_[products, vectors[some] @ query]
        keep = np.lexsort((order[best], -products))[:k]
        keep = keep[products[keep] >= least]
        best, products = best[keep], products[keep]
        if len(best) == k:
            least = max(least, products[-1])
        start, step = start + step, 4 * step
    return best, products


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` other rows with the largest inner products.

    Components are multiplied by ``scale`` and rounded down, so that products
    are whole numbers; they must stay below 2^53 to be exact.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``, those without one last.  With fewer than ``k`` other
    rows, all are returned.

    Vectors that are null or hold null or non-finite components take no part.
    A shorter vector counts as filled up with zeros.  Repeated rows count one by
    one, and an empty table gives no rows.
    """
    vector = F.col("vector")
    rows = vectors.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), F.col(f"`{vector_column}`").cast("array<double>").alias("vector"))
    rows = rows.filter(F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))))
    rows = staged(rows.withColumn("vector", F.transform(vector, lambda v: F.floor(v * scale).cast("double"))).withColumn("row", F.monotonically_increasing_id()), "product-vectors")
    width, square = rows.agg(F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))).first()
    width, square = width or 0, square or 0.0
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))).alias("vector")
    # A fixed number of rows, the same ones in every run.
    chosen = rows.select(padded, F.xxhash64("vector", "id").alias("draw")).orderBy("draw", "vector").limit(PIVOTS).collect()
    pivots = lengthened(np.array([r["vector"] for r in chosen]).reshape(len(chosen), width), square)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.asarray(batch.column("vector").flatten()).reshape(batch.num_rows, width)
            table = _distances(lengthened(whole, square), pivots)
            reach = _distances(np.hstack([whole, np.zeros((len(whole), 1))]), pivots)
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row"), "id": batch.column("id"), "asks": batch.column("asks"), "cell": table.argmin(1),
                "whole": pa.array([v.tobytes() for v in whole], pa.binary()), "table": pa.array([t.tobytes() for t in table.astype(np.float32)], pa.binary()),
                "reach": pa.array([r.tobytes() if asks else None for r, asks in zip(reach, batch.column("asks").to_pylist(), strict=True)], pa.binary())})

    placed = staged(rows.select("row", "id", "asks", padded).mapInArrow(measure, "row long, id long, asks boolean, cell long, whole binary, table binary, reach binary"), "pivot-table")

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, table = batch.column("cell").to_numpy(), _matrix(batch.column("table"), np.float32).astype(float)
            for cell in np.unique(cells):
                own = table[cells == cell]
                yield pa.RecordBatch.from_pydict({"cell": np.full(len(pivots), cell), "pivot": np.arange(len(pivots)), "low": own.min(0), "high": own.max(0)})

    # One number for each cell, or each cell and pivot: both are bounded by PIVOTS.
    sizes = dict(placed.groupBy("cell").count().collect())
    span = np.full((2, PIVOTS, len(pivots)), np.nan)
    for cell, pivot, low, high in placed.select("cell", "table").mapInArrow(spans, "cell long, pivot long, low double, high double").groupBy("cell", "pivot").agg(F.min("low"), F.max("high")).collect():
        span[:, cell, pivot] = low, high
    groups = placed.filter("asks").count() // QUERY_ROWS + 1
    blocks = F.element_at(F.array(*[F.lit(sizes.get(c, 0) // BLOCK_ROWS + 1) for c in range(PIVOTS)]), F.col("cell").cast("int") + 1).cast("long")
    # Both sides of the search number blocks and groups as long: equal numbers of different types are dealt to different tasks.
    at_home = placed.select("cell", F.pmod(F.xxhash64("row"), blocks).alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"), "row", "id", "whole", "table")

    def compare(queries: pa.Table, home: pa.Table) -> pa.Table:
        rows, ids = home.column("row").to_numpy(), home.column("id")
        # Ids in order, missing ones last, and rows where ids repeat.
        order = np.empty(len(rows), np.int64)
        order[np.lexsort((rows, ids.fill_null(0).to_numpy(), ids.is_null().to_numpy()))] = np.arange(len(rows))
        found = []
        if len(queries) and len(rows):
            whole, table = _matrix(home.column("whole")).reshape(len(rows), width), _matrix(home.column("table"), np.float32).T.copy()
            asked = zip(queries.column("query").to_pylist(), _matrix(queries.column("asked")).reshape(len(queries), width), _matrix(queries.column("reach")), queries.column("least").to_pylist(), strict=True)
            for query, asking, reach, least in asked:
                # One more than needed, as the query itself may be among them.
                best, products = search_block(asking, reach, least, whole, table, order, square, k + 1)
                other = rows[best] != query
                found.append((np.full(other.sum(), query), best[other], products[other]))
        query, best, products = (np.concatenate([f[i] for f in found]) if found else np.zeros(0) for i in range(3))
        best = pa.array(best.astype(np.int64))
        return pa.table({"query": query.astype(np.int64), "row": home.column("row").take(best), "vec_id": ids.take(best), "score": products.astype(np.int64)})

    def search(visits: DataFrame) -> DataFrame:
        """The best rows for each query in each block of the cells that it visits."""
        spread = visits.select("cell", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.pmod(F.xxhash64("query"), F.lit(groups)).alias("group"), "query", "asked", "reach", "least")
        keys = ["cell", "block", "group"]
        return spread.groupBy(*keys).cogroup(at_home.groupBy(*keys)).applyInArrow(compare, "query long, row long, vec_id long, score long")

    best = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("vec_id").asc_nulls_last(), "row")

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)

    queries = placed.filter("asks").select(F.col("row").alias("query"), F.col("id").alias("query_id"), "cell", F.col("whole").alias("asked"), "reach")
    near = staged(ranked(search(queries.withColumn("least", F.lit(float("-inf"))))), "near-products")
    known = near.filter(F.col("rank") == k).select("query", F.col("score").cast("double").alias("least"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reach, least = _matrix(batch.column("reach")), batch.column("least").to_numpy()
            own = (_matrix(batch.column("asked")).reshape(len(reach), width) ** 2).sum(1)
            radius = np.where(least > -np.inf, np.sqrt(np.maximum(own + square - 2 * np.maximum(least, -square - own), 0)), np.inf)
            for cell in range(PIVOTS):
                if np.isnan(span[0, cell]).any():
                    continue
                bound = np.maximum(span[0, cell] - reach, reach - span[1, cell]).max(1)
                there = (bound <= radius + 1e-6 * np.sqrt(own + square) + 1e-6) & (batch.column("cell").to_numpy() != cell)
                some = batch.filter(pa.array(there))
                yield some.set_column(some.schema.get_field_index("cell"), "cell", pa.array(np.full(some.num_rows, cell)))

    others = queries.drop("query_id").join(known, "query", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf")))).select("query", "cell", "asked", "reach", "least")
    far = search(others.mapInArrow(visit, "query long, cell long, asked binary, reach binary, least double"))
    return ranked(near.drop("rank").unionByName(far)).join(queries.select("query", "query_id"), "query").select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
