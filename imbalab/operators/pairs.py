"""The global neighbour-pair rule: the first n pairs in (id1, distance, id2) order.

Candidates are ordered pairs of different rows with distance > 0.  Ordered by
``id1`` first, the first n pairs come from the smallest anchors: each anchor
contributes all of its candidates (every row with a different vector) until n
is reached, and the last anchor contributes its nearest ones.

So the job never forms all pairs.  An anchor has as many candidates as there
are rows with another vector, and a running total of these numbers in key order
tells how many pairs each anchor gives.  Only the anchors needed are compared
with the distinct vectors, in blocks, which is never more work than there are
pairs to return and rows in the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from imbalab.operators.joins import hot_keys, skew_split_join
from imbalab.operators.neighbors import distance

#: Anchors and vectors that one block compares.
BLOCK_ANCHORS, BLOCK_VECTORS = 256, 4_096


def with_total_before(df: DataFrame, order: list[str], amount: Column, into: str) -> DataFrame:
    """Add ``into``: the sum of ``amount`` over all earlier rows in ``order``, which must not tie.

    Rows are range-partitioned, so no task sorts the whole table; the sums of
    the partitions give each one its start.
    """
    parts = df.withColumn("_amount", amount.cast("double")).repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).persist()
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy("_part").agg(F.sum("_amount").alias("_sum"))
    starts = sums.select("_part", F.coalesce(F.sum("_sum").over(earlier.orderBy("_part")), F.lit(0.0)).alias("_start"))
    within = F.coalesce(F.sum("_amount").over(earlier.partitionBy("_part").orderBy(*order)), F.lit(0.0))
    return parts.join(F.broadcast(starts), "_part").withColumn(into, F.col("_start") + within).drop("_part", "_start", "_amount")


def nearest_pairs_global(df: DataFrame, key: str, feature: str, dim: int, n: int, strict: bool = False) -> DataFrame:
    """The first ``n`` candidate pairs in ``(id1, distCol, id2)`` order.

    Returns ``id1, k1, id2, k2, distCol``; all candidates if there are fewer,
    or an error with ``strict``.  Keys of any sortable type work, and any
    number of rows may share a vector.
    """
    points = df.select(F.col(key).alias("id2"), F.col(feature).alias("k2")).persist()
    m = points.count()
    vectors = points.groupBy("k2").agg(F.count(F.lit(1)).alias("_same")).persist()
    others = F.lit(m) - F.col("_same")
    if strict:
        available = vectors.agg(F.sum(F.col("_same").cast("double") * others)).first()[0] or 0
        if available < n:
            raise ValueError(f"{n} pairs are needed, but there are only {available:.0f}")

    hot = hot_keys(points, "k2")
    anchors = skew_split_join(points, vectors, "k2", "inner", hot=hot).select(
        F.col("id2").alias("id1"), F.col("k2").alias("k1"), others.alias("_cands")
    )
    anchors = with_total_before(anchors.where("_cands > 0"), ["id1"], F.col("_cands"), "_before").where(F.col("_before") < n)
    anchors = anchors.withColumn("_take", F.least("_cands", (F.lit(n) - F.col("_before")).cast("bigint"))).persist()

    blocks, slices = anchors.count() // BLOCK_ANCHORS + 1, vectors.count() // BLOCK_VECTORS + 1
    left = anchors.withColumn("_b", F.pmod(F.xxhash64("id1"), F.lit(blocks))).withColumn(
        "_s", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))
    )
    right = vectors.withColumn("_s", F.pmod(F.xxhash64("k2"), F.lit(slices))).withColumn(
        "_b", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    near = left.join(right, ["_b", "_s"]).withColumn("distCol", distance(F.col("k1"), F.col("k2"), dim))
    near = near.where("distCol > 0").select("id1", "k1", "k2", "distCol", "_take", "_cands")
    # A hot vector gives every anchor many pairs, so few anchors meet it and its side of the join stays small.
    pairs = skew_split_join(points, near, "k2", "inner", hot=hot)

    last = with_total_before(pairs.where("_take < _cands"), ["distCol", "id2"], F.lit(1), "_before")
    chosen = pairs.where("_take = _cands").unionByName(last.where("_before < _take").drop("_before"))
    return chosen.select("id1", "k1", "id2", "k2", "distCol")
