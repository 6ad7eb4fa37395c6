"""Profiles and data-quality views of the card transactions and card holders."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imbalab.functions.scalars import FEATURES_TXN
from imbalab.operators.dedupe import dedupe_deliveries, exact_duplicates
from imbalab.operators.drift import distribution_drift
from imbalab.operators.joins import skew_split_join
from imbalab.operators.profile import (
    ContinuousMetric,
    DiscreteMetric,
    frequency_table,
    profile_continuous,
    profile_discrete,
    profile_table,
    sql_metric,
)
from imbalab.plans.oracle_sql import duck_bround3, duck_continuous_profile, duck_dedupe
from imbalab.sources.tables import read_table
from imbalab.sources.workspace import written

TXN_DISCRETE = ["class", "channel"]
#: Weeks are counted from this moment.
FIRST_WEEK = datetime.datetime(2026, 2, 1)
CARDHOLDER_TEXT = ["issuer_country", "segment", "age_band"]


def deduplicated_transactions(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The card transactions with repeated deliveries collapsed (first arrival kept).

    With ``columns`` only ``txn_id`` and those columns are read and shuffled.
    Deliveries equal in ``txn_id`` and ``ingest_ts`` are copies, so the first
    delivery's values do not depend on which other columns are carried.
    """
    txn = read_table(spark, base_dir, "card_txn")
    if columns is None:
        return dedupe_deliveries(txn).drop("deliveries")
    keep = ["txn_id", "ingest_ts"] + [c for c in columns if c not in ("txn_id", "ingest_ts")]
    out = dedupe_deliveries(txn.select(*keep), count_col=None)
    return out.select("txn_id", *[c for c in columns if c != "txn_id"])


def txn_dedupe_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per transaction: its first delivery plus the number of deliveries."""
    return dedupe_deliveries(read_table(spark, base_dir, "card_txn"))


def txn_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction rows stored two or more times with identical content."""
    return exact_duplicates(read_table(spark, base_dir, "card_txn"))


def profile_continuous_txn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thirteen statistics for each component and the amount over all stored rows."""
    return profile_continuous(read_table(spark, base_dir, "card_txn"), FEATURES_TXN)


def profile_discrete_txn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories, counts, shares and missing counts of class and channel."""
    return profile_discrete(read_table(spark, base_dir, "card_txn"), TXN_DISCRETE)


def profile_of(df: DataFrame, discrete: list[str], continuous: list[str]) -> DataFrame:
    """The combined 19-column profile of ``df``."""
    return profile_table(profile_discrete(df, discrete), profile_continuous(df, continuous))


def profile_table_txn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Combined profile of the stored transactions: class and channel, then 29 features."""
    return profile_of(read_table(spark, base_dir, "card_txn"), TXN_DISCRETE, FEATURES_TXN)


def class_conditional_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous profile of the features separately for each labelled class."""
    txn = deduplicated_transactions(spark, base_dir, FEATURES_TXN + ["class"]).where(F.col("class").isNotNull())
    return profile_continuous(txn, FEATURES_TXN, group_cols=["class"]).drop("_metricType_")


def tail_profile_txn(spark: SparkSession, base_dir: str) -> DataFrame:
    """The upper tail of each component and the amount, by two percentiles requested as name, function and number."""
    metrics = [sql_metric("p90", "percentile_approx", 0.9), sql_metric("p99", "percentile_approx", 0.99)]
    return profile_continuous(read_table(spark, base_dir, "card_txn"), FEATURES_TXN, metrics)


def feature_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each component and the amount have moved in each week since the first one."""
    txn = deduplicated_transactions(spark, base_dir, ["event_ts", *FEATURES_TXN])
    start = F.lit(FIRST_WEEK)
    week = (F.floor(F.timestamp_diff("SECOND", start, F.col("event_ts")) / (7 * 86_400)) + 1).cast("int")
    weekly = txn.where(F.col("event_ts") >= start).withColumn("week", week)
    return distribution_drift(weekly, "week", 1, FEATURES_TXN)


def holder_join_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of the transactions of each card-holder segment; cards without a known holder are a group of their own."""
    holders = read_table(spark, base_dir, "cardholder").select("card_id", "issuer_country", "segment", F.lit(True).alias("has_holder"))
    txn = deduplicated_transactions(spark, base_dir, ["card_id", "class", *FEATURES_TXN])
    joined = written(skew_split_join(txn, holders, "card_id").na.fill(False, ["has_holder"]), "holder-transactions")
    groups = ["has_holder", "segment"]
    discrete = profile_discrete(joined, ["issuer_country", "class"], group_cols=groups)
    return profile_table(discrete, profile_continuous(joined, FEATURES_TXN, group_cols=groups), groups)


def custom_continuous_metric_txn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean plus two caller-defined metrics: population deviation and zero count."""
    metrics = [
        "count",
        "mean",
        ContinuousMetric("stddevPop", F.stddev_pop),
        ContinuousMetric("zeroCount", lambda x: F.count_if(x == F.lit(0.0))),
    ]
    return profile_continuous(read_table(spark, base_dir, "card_txn"), FEATURES_TXN, metrics)


def frequency_table_cardholder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per card-holder text column and value: count, share, missing count and label."""
    return frequency_table(read_table(spark, base_dir, "cardholder"), CARDHOLDER_TEXT)


def custom_discrete_metric_cardholder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct and missing counts plus two caller-defined metrics over the frequency table."""
    metrics = [
        "countDistinct",
        "missingValuesDiscrete",
        DiscreteMetric("topShare", lambda f: F.max(f["Frequencies"])),
        DiscreteMetric(
            "singletons",
            lambda f: F.count_if(f["Category"].isNotNull() & (f["CountDiscrete"] == F.lit(1))),
        ),
    ]
    return profile_discrete(read_table(spark, base_dir, "cardholder"), CARDHOLDER_TEXT, metrics)


def cardholder_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of every card-holder attribute, discrete and continuous."""
    holders = read_table(spark, base_dir, "cardholder")
    discrete = CARDHOLDER_TEXT + ["has_chip", "opened_on"]
    return profile_of(holders, discrete, ["credit_limit", "prior_disputes"])


def profile_specimen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of the specimens: species as stored, and the four measurements."""
    spec = read_table(spark, base_dir, "specimen")
    return profile_of(spec, ["species"], ["sepal_length", "sepal_width", "petal_length", "petal_width"])




# Cross-check SQL (DuckDB, tables as views under their names).
PROFILE_CONTINUOUS_TXN_SQL = duck_continuous_profile("card_txn", FEATURES_TXN).replace(
    "\nFROM m LEFT JOIN", ", 'Continuous' AS _metricType_\nFROM m LEFT JOIN"
)
CLASS_CONDITIONAL_PROFILE_SQL = duck_continuous_profile(
    f"(SELECT * FROM {duck_dedupe()} WHERE class IS NOT NULL)", FEATURES_TXN, group="class"
)
TXN_DEDUPE_DELIVERIES_SQL = (
    "SELECT * EXCLUDE (_rn, _d), _d AS deliveries FROM (SELECT *, row_number() OVER (PARTITION BY txn_id "
    "ORDER BY ingest_ts) AS _rn, count(*) OVER (PARTITION BY txn_id) AS _d FROM card_txn) WHERE _rn = 1"
)
TXN_EXACT_DUPLICATES_SQL = "SELECT *, count(*) AS copies FROM card_txn GROUP BY ALL HAVING count(*) >= 2"


def cardholder_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile every card-holder attribute and save it, replacing any earlier result."""
    from imbalab.sources.sinks import write_parquet_replace
    from imbalab.sources.workspace import job_dir

    return write_parquet_replace(cardholder_profile(spark, base_dir), job_dir(spark, "cardholder-profile", base_dir))


def approx_quartiles(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per column with rank error at most ``n / accuracy``.

    One sketch aggregate per column in a single pass.  NaN ranks above every
    number: it enters the sketch as +inf and a +inf answer maps back to NaN
    when the column holds no real +inf.
    """
    structs = [F.struct(F.lit(c).alias("variableName"), F.col(c).cast("double").alias("_x")) for c in columns]
    x = F.col("_x")
    sketch = F.when(F.isnan(x), F.lit(float("inf"))).otherwise(x)
    agg = (
        df.select(F.inline(F.array(*structs)))
        .groupBy("variableName")
        .agg(
            F.percentile_approx(sketch, [0.25, 0.5, 0.75], accuracy).alias("_q"),
            F.count_if(x == F.lit(float("inf"))).alias("_inf"),
        )
    )

    def q(i: int):
        v = F.col("_q")[i]
        return F.when((v == F.lit(float("inf"))) & (F.col("_inf") == 0), F.lit(float("nan"))).otherwise(v)

    return agg.select("variableName", q(0).alias("p25"), q(1).alias("p50"), q(2).alias("p75"))


def approx_quartiles_txn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of the features over all stored transactions."""
    return approx_quartiles(read_table(spark, base_dir, "card_txn"), FEATURES_TXN)
FREQUENCY_TABLE_CARDHOLDER_SQL = f"""
WITH long AS (
  SELECT variable, value FROM (SELECT issuer_country, segment, age_band FROM cardholder)
  UNPIVOT INCLUDE NULLS (value FOR variable IN (issuer_country, segment, age_band))
),
c AS (SELECT variable, value, count(*) AS n FROM long GROUP BY ALL),
t AS (SELECT variable, sum(n) AS total FROM c GROUP BY variable)
SELECT variable, value AS Category, n AS CountDiscrete, {duck_bround3('n / total')} AS Frequencies,
  CASE WHEN value IS NULL OR value = 'NaN' OR value = ' ' THEN n ELSE 0 END AS NumMissVals,
  CASE WHEN value IS NULL THEN 'Null_Values' WHEN value = 'NaN' THEN 'NaN_Values' WHEN value = ' ' THEN 'Empty_Values'
       ELSE value END AS CategoryChange
FROM c JOIN t USING (variable)
"""
CUSTOM_CONTINUOUS_METRIC_TXN_SQL = f"""
WITH long AS (
  SELECT variableName, CAST(x AS DOUBLE) AS x
  FROM (SELECT {", ".join(FEATURES_TXN)} FROM card_txn) UNPIVOT INCLUDE NULLS (x FOR variableName IN ({", ".join(FEATURES_TXN)}))
),
m AS (
  SELECT variableName, count(x) AS cnt, avg(x) AS mean, avg(x) AS mu, count(*) FILTER (WHERE x = 0) AS zeros
  FROM long GROUP BY variableName
),
d AS (SELECT variableName, sqrt(avg(power(x - mu, 2))) AS sd FROM long JOIN m USING (variableName) GROUP BY variableName)
SELECT variableName, cnt AS count, {duck_bround3('mean')} AS mean, {duck_bround3('sd')} AS stddevPop,
  zeros AS zeroCount, 'Continuous' AS _metricType_
FROM m JOIN d USING (variableName)
"""
