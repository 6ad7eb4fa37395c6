"""Class filters, keyed samples and splits, class counts and row numbering.

Samples and splits draw a uniform number from a hash of (salt, key) instead of
a random generator, so the result does not depend on partitioning, row order
or task retries, and every delivery of a key falls on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from imbalab.functions.scalars import keyed_uniform


def filter_class(df: DataFrame, label: str, value) -> DataFrame:
    """Rows whose ``label`` equals ``value`` (null labels never match)."""
    return df.where(F.col(label) == F.lit(value))


def sample_by_key(df: DataFrame, key: str | Column, fraction: float, salt: str = "sample") -> DataFrame:
    """Bernoulli sample of about ``fraction`` of the rows, decided by the key."""
    return df.where(keyed_uniform(salt, key) < F.lit(float(fraction)))


def class_sizes(df: DataFrame, label: str) -> dict:
    """Row count per non-null label value (a small driver-side dict)."""
    rows = df.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    return {r[label]: r["count"] for r in rows}


def undersample_majority(
    df: DataFrame,
    label: str,
    key: str | Column,
    target: int = 2000,
    majority=0,
    salt: str = "under",
    majority_count: int | None = None,
) -> DataFrame:
    """Keep every non-majority row and a keyed share ``min(1, target / n)`` of the majority.

    Rows with a null label are dropped.  ``majority_count`` may be passed when
    the caller already knows the majority size; otherwise one small aggregate
    counts it.
    """
    n0 = majority_count
    if n0 is None:
        n0 = df.where(F.col(label) == F.lit(majority)).count()
    share = min(1.0, target / n0) if n0 else 1.0
    keep_major = (F.col(label) == F.lit(majority)) & (keyed_uniform(salt, key) < F.lit(share))
    keep_other = F.col(label).isNotNull() & (F.col(label) != F.lit(majority))
    return df.where(keep_other | keep_major)


def split_column(key: str | Column, train_fraction: float, salt: str = "123") -> Column:
    """``'train'`` when ``u(salt, key) < train_fraction``, else ``'test'``."""
    return F.when(keyed_uniform(salt, key) < F.lit(float(train_fraction)), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(
    df: DataFrame, key: str | Column, train_fraction: float = 0.8, salt: str = "123"
) -> tuple[DataFrame, DataFrame]:
    """Complementary keyed splits (training, test)."""
    u = keyed_uniform(salt, key)
    return df.where(u < F.lit(float(train_fraction))), df.where(u >= F.lit(float(train_fraction)))


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value (null as its own row) and which class is the minority.

    Fails unless exactly two non-null classes exist.  The minority is the
    class with fewer rows, ties going to the smaller value.  The grouped table
    has one row per class, so the ranking window is tiny.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).persist()
    labelled = counts.where(F.col(label).isNotNull())
    n_classes = labelled.limit(3).count()
    if n_classes != 2:
        counts.unpersist()
        raise ValueError(f"expected exactly two labelled classes in {label!r}, found {n_classes}")
    w = Window.orderBy(F.col(label).isNull(), "n", label)
    return counts.withColumn(
        "is_minority", (F.row_number().over(w) == 1) & F.col(label).isNotNull()
    ).select(label, "n", "is_minority")


def minority_class(df: DataFrame, label: str):
    """The smaller of exactly two classes (ties: smaller value); raises otherwise."""
    sizes = class_sizes(df, label)
    if len(sizes) != 2:
        raise ValueError(f"expected exactly two labelled classes in {label!r}, found {len(sizes)}")
    return min(sizes.items(), key=lambda kv: (kv[1], kv[0]))[0]


def row_index_by_class(df: DataFrame, label: str, key: str, index_col: str = "row_index") -> DataFrame:
    """Number rows from 1 within each label value in ascending ``key`` order.

    A window partitioned by the label would put a whole class (nearly all rows
    for the majority) in one task.  Instead the rows are range-partitioned by
    (label, key) and sorted within partitions; each partition counts its rows
    per label, a small running sum over those counts gives every
    (partition, label) its starting offset, and a row's index is that offset
    plus its position inside the partition.
    """
    sorted_df = (
        df.repartitionByRange(F.col(label), F.col(key))
        .sortWithinPartitions(label, key)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.persist()
    blocks = sorted_df.groupBy("_pid", label).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(label).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    cond = (sorted_df["_pid"] == offsets["_pid"]) & sorted_df[label].eqNullSafe(offsets[label])
    out = sorted_df.join(F.broadcast(offsets.select("_pid", label, "_offset", "_first")), cond).select(
        sorted_df["*"], offsets["_offset"], offsets["_first"]
    )
    idx = (F.col("_offset") + F.col("_mid") - F.col("_first") + F.lit(1)).cast("bigint")
    return out.withColumn(index_col, idx).drop("_pid", "_mid", "_offset", "_first")


def undersample_first_deliveries(
    df: DataFrame,
    key: str,
    order: str,
    label: str,
    target: int = 2000,
    majority=0,
    salt: str = "under",
) -> DataFrame:
    """Undersample the first delivery of each key without shuffling whole rows.

    The result equals :func:`undersample_majority` applied to the first
    delivery (smallest ``order``) of every key, with all columns unchanged.

    Only ``(key, order, label)`` is shuffled to find each key's first delivery
    and to count the majority class.  The wide rows are then pre-filtered to
    those that can be kept (a non-majority label, or a key drawn into the
    sample), which is every kept first delivery and little else, before a
    semi-join on ``(key, order)`` picks the first deliveries themselves.
    """
    firsts = (
        df.groupBy(key)
        .agg(F.min(F.struct(order, label)).alias("_f"))
        .select(key, F.col("_f")[order].alias(order), F.col("_f")[label].alias(label))
        .persist()
    )
    n0 = firsts.where(F.col(label) == F.lit(majority)).count()
    share = min(1.0, target / n0) if n0 else 1.0
    drawn = keyed_uniform(salt, key) < F.lit(share)
    other = F.col(label).isNotNull() & (F.col(label) != F.lit(majority))
    keep = firsts.where(other | ((F.col(label) == F.lit(majority)) & drawn)).select(key, order)
    candidates = df.where(other | drawn).join(keep, [key, order], "left_semi")
    # Rows equal in (key, order) are copies, so any one of them is the first delivery.
    out = candidates.groupBy(key).agg(F.min(F.struct(*[c for c in df.columns if c != key])).alias("_r"))
    return out.select(*[F.col(key) if c == key else F.col(f"_r.{c}").alias(c) for c in df.columns])
