"""SMOTE oversampling of the minority class.

Synthetic rows sit a fixed share ``gap`` of the way from a minority row to one
of its minority neighbours: ``a + (b - a) * gap``.  Neighbour pairs come either
from each row's k nearest minority rows (``selection="per_row"``, k =
``percent_over // 100``) or from the global rule that takes the first
``k * m`` pairs in ``(id1, distance, id2)`` order (``selection="global"``).
Everything is column arithmetic on arrays plus one ``distinct``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imbalab.operators.neighbors import assemble_features, disassemble_features, knn_exact
from imbalab.operators.pairs import nearest_pairs_global
from imbalab.operators.joins import join_groups
from imbalab.operators.sampling import minority_class
from imbalab.operators.setops import union_distinct
from imbalab.sources.workspace import written


def interpolate(a: Column, b: Column, gap: float) -> Column:
    """``a + (b - a) * gap`` element-wise on two vectors."""
    return F.zip_with(a, b, lambda x, y: x + (y - x) * F.lit(float(gap)))


def smote_pairs(
    minority: DataFrame, key: str, feature: str, dim: int, k: int, selection: str = "per_row", group_cols: Sequence[str] = ()
) -> DataFrame:
    """Neighbour pairs ``id1, k1, id2, k2`` among minority rows; with ``group_cols`` only within groups (``per_row``)."""
    if selection == "per_row":
        pairs = knn_exact(minority, key, feature, dim, k, group_cols=group_cols)
        vec = minority.select(F.col(key).alias("_id"), F.col(feature).alias("_v"))
        a = vec.withColumnRenamed("_id", "id1").withColumnRenamed("_v", "k1")
        b = vec.withColumnRenamed("_id", "id2").withColumnRenamed("_v", "k2")
        return pairs.join(a, "id1").join(b, "id2").select("id1", "k1", "id2", "k2")
    if selection == "global":
        return nearest_pairs_global(minority, key, feature, dim, k * minority.count()).select("id1", "k1", "id2", "k2")
    raise ValueError(f"unknown selection {selection!r}")


def smote_synthetic(
    packed: DataFrame,
    key: str,
    label: str,
    dim: int,
    minority,
    percent_over: int = 200,
    gap: float = 0.2,
    selection: str = "per_row",
) -> DataFrame:
    """Synthetic minority rows ``(anchor key, label, feature)`` from packed rows.

    ``packed`` holds ``key``, ``label`` and a complete ``feature`` array.
    """
    k = percent_over // 100
    label_type = packed.schema[label].dataType
    minority_rows = packed.where(F.col(label) == F.lit(minority))
    if k <= 0:
        return minority_rows.select(
            F.col(key).alias("anchor"), F.col(label), F.col("feature")
        ).where(F.lit(False))
    pairs = smote_pairs(minority_rows, key, "feature", dim, k, selection)
    return pairs.select(
        F.col("id1").alias("anchor"),
        F.lit(minority).cast(label_type).alias(label),
        interpolate(F.col("k1"), F.col("k2"), gap).alias("feature"),
    )


def smote_within_groups(
    rows: DataFrame, key: str, group: str, dim: int, percent_over: int = 200, gap: float = 0.2
) -> tuple[DataFrame, DataFrame]:
    """Oversample each group of minority rows (``key``, ``group``, ``feature``) from its own neighbours only.

    Returns two tables.  The first has a row per group: its ``rows``, the
    ``requested_pairs``, the ``usable_pairs`` (ordered pairs of rows with
    different vectors) and whether it is ``accepted``, that is, has as many as
    requested.  The second holds the distinct synthetic rows (``group``, ``feature``) of the accepted groups.

    Pairs are counted from the number of rows per vector, not listed.
    """
    k = percent_over // 100
    same = rows.groupBy(group, "feature").agg(F.count(F.lit(1)).alias("_same"))
    sizes = same.groupBy(group).agg(F.sum("_same").alias("rows"), F.sum(F.col("_same") * F.col("_same")).alias("_alike"))
    sizes = sizes.select(group, "rows", (k * F.col("rows")).alias("requested_pairs"), (F.col("rows") * F.col("rows") - F.col("_alike")).alias("usable_pairs"))
    sizes = written(sizes.withColumn("accepted", F.col("usable_pairs") >= F.col("requested_pairs")), "group-sizes")
    allowed = join_groups(rows, sizes.where("accepted").select(group), [group])
    if k <= 0:
        return sizes, allowed.select(group, "feature").where(F.lit(False))
    pairs = smote_pairs(allowed, key, "feature", dim, k, group_cols=[group])
    anchors = pairs.join(rows.select(F.col(key).alias("id1"), group), "id1")
    return sizes, anchors.select(group, interpolate(F.col("k1"), F.col("k2"), gap).alias("feature")).distinct()


def smote_oversample(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    percent_over: int = 200,
    gap: float = 0.2,
    selection: str = "per_row",
    dedupe: bool = True,
) -> DataFrame:
    """Add synthetic minority rows and return ``(label, features...)`` rows.

    Input rows need complete features.  There must be exactly two classes;
    the minority is the smaller (ties: smaller label).  ``percent_over`` is
    used in whole hundreds (150 acts as 100, 50 adds nothing).  With
    ``dedupe`` the result is distinct rows of input and synthetic rows.
    """
    dim = len(features)
    packed = assemble_features(df, features, label=label, key=key).persist()
    minor = minority_class(packed, label)
    synth = smote_synthetic(packed, key, label, dim, minor, percent_over, gap, selection)
    original = disassemble_features(packed.select(label, "feature"), features, "feature")
    synthetic = disassemble_features(synth.select(label, "feature"), features, "feature")
    return union_distinct(original, synthetic) if dedupe else original.unionByName(synthetic)
