"""Exact order statistics of many groups by counting into ever finer buckets.

``percentile_approx`` keeps a sketch whose size grows with the accuracy asked
for, so an exact answer at large row counts would need a huge sketch, and it
mishandles NaN.  Here every value first falls into a bucket by its sign and
magnitude, and the buckets of each group are counted, which combines values
before the shuffle.  The bucket that holds a wanted rank is known from the
running counts.  Only its values are read again: they are put in order, or, if
they are too many for one task, counted into finer buckets first.

Buckets, ranks and results stay in DataFrames, so there may be any number of
groups.  The source is read twice.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from imbalab.operators.joins import join_groups
from imbalab.sources.workspace import written

#: Buckets for each doubling of the magnitude, and for each round after the first.
PER_DOUBLING, BINS = 32, 4_096
#: Different values of one bucket that a task puts in order.
ORDERED_VALUES = 1_000_000


def magnitude_bucket(x: Column) -> Column:
    """A whole number that never falls as ``x`` rises; NaN has the highest, infinity the one below."""
    size = F.floor(F.log2(F.abs(x)) * PER_DOUBLING) + 2_000 * PER_DOUBLING
    return (
        F.when(F.isnan(x), F.lit(1 << 40))
        .when(F.abs(x) == float("inf"), F.signum(x) * (1 << 39))
        .when(x == 0, F.lit(0))
        .otherwise(F.signum(x) * size)
        .cast("long")
    )


def _bin(x: Column, low: Column, high: Column) -> Column:
    """The place of ``x`` among ``BINS`` equal parts of the range from ``low`` to ``high``."""
    largest = F.lit(sys.float_info.max)
    x, low, high = (F.greatest(-largest, F.least(largest, c)) * 0.5 for c in (x, low, high))
    return F.least(F.lit(BINS - 1), F.floor(F.try_divide(x - low, high - low) * BINS)).cast("long")


def exact_quantiles(values: DataFrame, key_cols: Sequence[str], value_col: str, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles of ``value_col`` for every group: ``key_cols``, ``p`` and ``value``.

    Nulls are left out, and NaN ranks above every number.  The value is the one
    at rank ``max(1, ceil(p * n))`` of the group's n values.  A group without
    values gives no rows.  Null is a group like any other.
    """
    keys = list(key_cols)
    current = values.select(*keys, F.col(value_col).cast("double").alias("_x")).where("_x is not null")
    current = current.withColumn("_bucket", magnitude_bucket(F.col("_x")))
    measures = [F.count(F.lit(1)).alias("_held"), F.min("_x").alias("_low"), F.max("_x").alias("_high")]

    group, upto = Window.partitionBy(*keys), Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = current.groupBy(*keys, "_bucket").agg(*measures)
    counted = counted.withColumn("_upto", F.sum("_held").over(upto.partitionBy(*keys).orderBy("_bucket"))).withColumn("_all", F.sum("_held").over(group))
    asked = counted.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
    rank = F.greatest(F.lit(1), F.ceil(F.col("p") * F.col("_all") - 1e-12))

    def holding(buckets: DataFrame, wanted: Column) -> DataFrame:
        """The bucket of each group that holds the wanted rank, and the rank within it."""
        before = F.col("_upto") - F.col("_held")
        found = buckets.withColumn("_rank", wanted - before).where((F.col("_rank") > 0) & (F.col("_rank") <= F.col("_held")))
        return written(found.select(*keys, "p", "_bucket", "_rank", "_held", "_low", "_high"), "quantile-buckets")

    found = None
    buckets = holding(asked, rank)
    by_rank = [*keys, "p"]
    while True:
        # All values of a bucket are the same, or it has to be looked at more closely.
        known = buckets.where(F.col("_low") == F.col("_high")).select(*by_rank, F.col("_low").alias("value"))
        found = known if found is None else found.unionByName(known)
        open_ = buckets.where(F.col("_low") < F.col("_high"))
        most = open_.agg(F.max("_held")).first()[0]
        if most is None:
            return found
        inside = join_groups(current, open_.drop("_held"), [c for c in (*keys, "p", "_bucket") if c in current.columns])
        if most <= ORDERED_VALUES:
            counts = inside.groupBy(*by_rank, "_rank", "_x").agg(F.count(F.lit(1)).alias("_held"))
            counts = counts.withColumn("_upto", F.sum("_held").over(upto.partitionBy(*by_rank).orderBy("_x")))
            hit = (F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_held") < F.col("_rank"))
            return found.unionByName(counts.where(hit).select(*by_rank, F.col("_x").alias("value")))
        finer = _bin(F.col("_x"), F.col("_low"), F.col("_high"))
        current = written(inside.select(*by_rank, "_rank", "_x", finer.alias("_bucket")), "quantile-values")
        counted = current.groupBy(*by_rank, "_rank", "_bucket").agg(*measures)
        counted = counted.withColumn("_upto", F.sum("_held").over(upto.partitionBy(*by_rank).orderBy("_bucket"))).withColumnRenamed("_rank", "_wanted")
        buckets = holding(counted, F.col("_wanted"))
        current = current.drop("_rank")
