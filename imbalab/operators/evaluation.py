"""Scoring predictions: confusion counts, accuracy and support-weighted F1.

Everything is computed from the confusion table, whose size is the number of
(true, predicted) combinations, so the per-class arithmetic runs on a handful
of rows after one map-side combined aggregate over the predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows per (label, prediction) combination that occurs: ``n``."""
    return df.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n"))


def weighted_f1_table(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: ``n``, ``accuracy`` and support-weighted ``weighted_f1``.

    For every class c present in ``label``: precision = true c / predicted c,
    recall = true c / actual c, F1 = 2PR / (P + R); ratios with a zero
    denominator are 0.  The weights are the class shares of ``label``.
    """
    conf = confusion_counts(df, label, prediction).select(
        F.col(label).cast("double").alias("_y"), F.col(prediction).cast("double").alias("_p"), "n"
    )
    actual = conf.groupBy("_y").agg(F.sum("n").alias("_support"))
    predicted = conf.groupBy(F.col("_p").alias("_y")).agg(F.sum("n").alias("_pred"))
    hits = conf.where(F.col("_y") == F.col("_p")).select("_y", F.col("n").alias("_tp"))
    per_class = (
        actual.join(predicted, "_y", "left")
        .join(hits, "_y", "left")
        .select("_y", "_support", F.coalesce("_pred", F.lit(0)).alias("_pred"), F.coalesce("_tp", F.lit(0)).alias("_tp"))
    )
    p = F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("_pred").cast("double")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("_support").cast("double")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))
    return per_class.agg(
        F.sum("_support").cast("bigint").alias("n"),
        (F.sum("_tp") / F.sum("_support")).alias("accuracy"),
        (F.sum(F.col("_support") * f1) / F.sum("_support")).alias("weighted_f1"),
    )


def weighted_f1(df: DataFrame, label: str, prediction: str) -> float:
    """Support-weighted F1 of ``prediction`` against ``label`` as a number."""
    return weighted_f1_table(df, label, prediction).first()["weighted_f1"]
