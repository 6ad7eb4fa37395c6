"""Repeated deliveries, exact copies of rows, and keys for tables that have none."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe_deliveries(
    df: DataFrame, key: str = "txn_id", order: str = "ingest_ts", count_col: str | None = "deliveries"
) -> DataFrame:
    """One row per ``key``: the delivery with the smallest ``order`` value.

    All columns are copied unchanged; ``count_col`` (if given) counts the
    deliveries of the key.  ``min`` over a struct led by ``order`` is a
    partial aggregate, so repeats are collapsed map-side before the shuffle on
    ``key``.
    """
    others = [c for c in df.columns if c not in (key, order)]
    aggs = [F.min(F.struct(order, *others)).alias("_first")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(key).agg(*aggs)
    cols = [F.col(key) if c == key else F.col(f"_first.{c}").alias(c) for c in df.columns]
    return out.select(*cols, *([count_col] if count_col else []))


def exact_duplicates(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Distinct rows that occur two or more times, with their number of copies.

    Grouping treats null as equal to null and NaN as equal to NaN.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) >= 2)


#: Copies of one row that a single task writes out.
COPIES_TOGETHER = 100_000


def row_digest(columns: Sequence[str]) -> Column:
    """A text that is the same for equal rows and differs for others, such as nulls in other columns."""
    return F.md5(F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns]), {"ignoreNullFields": "false"}))


def with_row_key(df: DataFrame, into: str = "row_key") -> DataFrame:
    """Give every row of a table without a key one of its own, in the column ``into``.

    The key is a digest of the row's content and its number among equal rows.
    The same rows get the same keys in any order and under any partitioning, so
    samples and splits by this key can be repeated.

    Equal rows are counted, which combines them before the shuffle, and written out
    again with their numbers; those of a very frequent row by many tasks.
    """
    counted = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    counted = counted.withColumn("_digest", row_digest(df.columns))
    few = counted.where(F.col("_copies") <= COPIES_TOGETHER).withColumn("_first", F.lit(0).cast("long"))
    many = counted.where(F.col("_copies") > COPIES_TOGETHER).withColumn("_first", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(COPIES_TOGETHER))))
    last = F.least("_copies", F.col("_first") + COPIES_TOGETHER)
    numbered = few.unionByName(many.repartition("_digest", "_first")).withColumn("_number", F.explode(F.sequence(F.col("_first") + 1, last)))
    return numbered.withColumn(into, F.concat_ws("-", "_digest", "_number")).select(*[F.col(f"`{c}`") for c in df.columns], into)
