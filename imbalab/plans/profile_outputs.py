"""Saving the transaction profile: to a new Parquet folder, or appended as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from imbalab.operators.profile import PROFILE_SCHEMA
from imbalab.plans.card_profiles import profile_table_txn
from imbalab.sources.sinks import append_tsv, read_tsv, write_parquet_new
from imbalab.sources.workspace import fresh_dir


def save_profile_new_path(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Write the transaction profile to ``path`` (which must not exist) and read it back."""
    if not write_parquet_new(profile_table_txn(spark, base_dir), path):
        raise RuntimeError(f"profile folder {path} missing after write")
    return spark.read.parquet(path)


def profile_save_new_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transaction profile saved to a fresh folder and read back."""
    return save_profile_new_path(spark, base_dir, fresh_dir(spark, "profile"))


def append_profile_tsv(spark: SparkSession, base_dir: str, path: str, runs: int = 2) -> DataFrame:
    """Append the transaction profile ``runs`` times as tab-separated text; read it back."""
    profile = profile_table_txn(spark, base_dir).persist()
    for _ in range(runs):
        append_tsv(profile, path)
    profile.unpersist()
    return read_tsv(spark, path, PROFILE_SCHEMA)


def profile_tsv_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transaction profile appended twice to a fresh text folder and read back."""
    return append_profile_tsv(spark, base_dir, fresh_dir(spark, "profile-tsv"))
