"""The whole fraud job: undersample, profile and save, correlate, find
neighbours, oversample, train, predict and score."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imbalab.functions.scalars import FEATURES_TXN
from imbalab.operators.correlation import corr_matrix
from imbalab.plans.card_analysis import CORR_VARS_TXN, undersampled_transactions
from imbalab.plans.card_profiles import profile_of
from imbalab.sources.sinks import write_parquet_replace
from imbalab.sources.workspace import job_dir

log = logging.getLogger(__name__)


def fraud_profile(spark: SparkSession, base_dir: str, undersampled: DataFrame | None = None) -> DataFrame:
    """Profile of class and the 29 features over the undersampled transactions."""
    rows = undersampled if undersampled is not None else undersampled_transactions(spark, base_dir)
    return profile_of(rows, ["class"], FEATURES_TXN)


def fraud_profile_job(spark: SparkSession, base_dir: str, undersampled: DataFrame | None = None) -> DataFrame:
    """Undersample, profile and save the profile, replacing the previous result."""
    return write_parquet_replace(fraud_profile(spark, base_dir, undersampled), job_dir(spark, "fraud-profile", base_dir))


def fraud_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run every step of the fraud job and report one row per step.

    Steps: undersample (written once as a table, so later steps read it
    instead of repeating the deduplication shuffle); profile and save;
    correlation matrix; first three neighbour pairs; SMOTE at 200% with
    unpacking; 80/20 split with training oversampled, boosted trees trained,
    held-out rows predicted and scored.
    """
    from imbalab.plans.boost_jobs import fraud_boost_predictions
    from imbalab.plans.neighbour_jobs import first_neighbour_pairs, oversample_rows

    under = write_parquet_replace(undersampled_transactions(spark, base_dir), job_dir(spark, "fraud-undersampled", base_dir))
    steps = [("undersampled_rows", float(under.count()))]
    profile = fraud_profile_job(spark, base_dir, under)
    steps.append(("profile_rows_saved", float(profile.count())))
    corr = corr_matrix(under, CORR_VARS_TXN)
    strongest = corr.select(F.abs(F.col("amount")).alias("a")).where(F.col("a") < 1).agg(F.max("a")).first()[0]
    steps.append(("max_abs_corr_with_amount", float(strongest) if strongest is not None else float("nan")))
    steps.append(("neighbour_pairs", float(first_neighbour_pairs(under, 3).count())))
    over = oversample_rows(under).persist()
    steps.append(("oversampled_rows", float(over.count())))
    steps.append(("oversampled_fraud_rows", float(over.where(F.col("class") == 1).count())))
    predictions, f1 = fraud_boost_predictions(spark, base_dir, under)
    steps.append(("test_rows", float(predictions.count())))
    steps.append(("test_weighted_f1", float(f1)))
    log.info("fraud job steps: %s", steps)
    return spark.createDataFrame(steps, "step string, value double")
