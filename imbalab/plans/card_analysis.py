"""Correlation, sampling, class-balance and rule-scoring jobs over card transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imbalab.functions.scalars import FEATURES_TXN
from imbalab.operators.correlation import corr_matrix, corr_pairs, correlation_with, top_pairs
from imbalab.operators.evaluation import confusion_counts, weighted_f1_table
from imbalab.operators.sampling import (
    class_counts,
    filter_class,
    row_index_by_class,
    sample_by_key,
    split_column,
    undersample_first_deliveries,
)
from imbalab.plans.card_profiles import deduplicated_transactions
from imbalab.plans.oracle_sql import duck_corr_matrix, duck_corr_pairs, duck_dedupe, duck_uniform
from imbalab.sources.tables import read_table

CORR_VARS_TXN = FEATURES_TXN + ["class"]
SPECIMEN_MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def corr_pairs_txn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r for every ordered pair of the features and the class, diagonal included."""
    return corr_pairs(read_table(spark, base_dir, "card_txn"), CORR_VARS_TXN)


def corr_matrix_txn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Square correlation table of the features and the class, three decimals."""
    return corr_matrix(read_table(spark, base_dir, "card_txn"), CORR_VARS_TXN)


def top_correlated_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most strongly correlated distinct pairs of features and class."""
    return top_pairs(corr_pairs_txn(spark, base_dir), CORR_VARS_TXN, k=10)


def feature_class_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features ranked by the strength of their correlation with the fraud label."""
    return correlation_with(deduplicated_transactions(spark, base_dir, CORR_VARS_TXN), FEATURES_TXN, "class")


def corr_matrix_specimen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Square correlation table of the four specimen measurements."""
    return corr_matrix(read_table(spark, base_dir, "specimen"), SPECIMEN_MEASURES)


def filter_fraud_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored transaction rows labelled fraud, repeats kept."""
    return filter_class(read_table(spark, base_dir, "card_txn"), "class", 1)


def sample_fraction_txn(spark: SparkSession, base_dir: str) -> DataFrame:
    """A repeatable 10% sample of stored transactions, decided by transaction id."""
    return sample_by_key(read_table(spark, base_dir, "card_txn"), "txn_id", 0.1, salt="sample")


def train_test_split_txn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transaction's 80/20 split, decided by its id."""
    txn = deduplicated_transactions(spark, base_dir, ["class"])
    return txn.select("txn_id", "class", split_column("txn_id", 0.8, salt="123").alias("split"))


def split_class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and class shares in each split."""
    split = train_test_split_txn(spark, base_dir)
    counts = split.groupBy("split", "class").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("split").agg(F.sum("n").alias("_t"))
    return counts.join(F.broadcast(totals), "split").select(
        "split", "class", "n", (F.col("n") / F.col("_t")).alias("share")
    )


def class_counts_txn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions per class and the minority class; fails unless two classes exist."""
    return class_counts(deduplicated_transactions(spark, base_dir, ["class"]), "class")


def row_index_by_class_txn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position of each labelled transaction within its class in id order."""
    txn = deduplicated_transactions(spark, base_dir, ["class"]).where(F.col("class").isNotNull())
    return row_index_by_class(txn, "class", "txn_id")


def undersampled_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fraud transaction and a keyed share of genuine ones leaving about 2,000."""
    txn = read_table(spark, base_dir, "card_txn")
    return undersample_first_deliveries(txn, "txn_id", "ingest_ts", "class", target=2000, majority=0, salt="under")


def fraud_rate_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud count and rate per raw entry-mode value among labelled transactions."""
    txn = deduplicated_transactions(spark, base_dir, ["channel", "class"]).where(F.col("class").isNotNull())
    return txn.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("class") == 1).alias("frauds"),
    ).withColumn("fraud_rate", F.col("frauds") / F.col("n"))


def rule_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled transactions with the fixed one-feature rule: fraud when v14 < -4."""
    txn = deduplicated_transactions(spark, base_dir, ["class", "v14"]).where(F.col("class").isNotNull())
    pred = F.when(F.col("v14") < F.lit(-4.0), F.lit(1)).otherwise(F.lit(0))
    return txn.select("txn_id", "class", pred.alias("prediction"))


def confusion_counts_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """(true class, predicted class) counts of the one-feature rule."""
    return confusion_counts(rule_predictions(spark, base_dir), "class", "prediction")


def evaluate_weighted_f1_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Support-weighted F1 and accuracy of the one-feature rule."""
    return weighted_f1_table(rule_predictions(spark, base_dir), "class", "prediction")


def fraud_correlation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation matrix of features and class over the undersampled transactions."""
    return corr_matrix(undersampled_transactions(spark, base_dir), CORR_VARS_TXN)


# Cross-check SQL (DuckDB, tables as views under their names).
_DEDUP = duck_dedupe()
_LABELLED = f"(SELECT * FROM {_DEDUP} WHERE class IS NOT NULL)"
FILTER_FRAUD_ROWS_SQL = "SELECT * FROM card_txn WHERE class = 1"
SAMPLE_FRACTION_TXN_SQL = f"SELECT * FROM card_txn WHERE {duck_uniform('sample', 'txn_id')} < 0.1"
TRAIN_TEST_SPLIT_TXN_SQL = (
    f"SELECT txn_id, class, CASE WHEN {duck_uniform('123', 'txn_id')} < 0.8 THEN 'train' ELSE 'test' END AS split "
    f"FROM {_DEDUP}"
)
SPLIT_CLASS_BALANCE_SQL = (
    f"SELECT split, class, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share "
    f"FROM ({TRAIN_TEST_SPLIT_TXN_SQL}) GROUP BY split, class"
)
CLASS_COUNTS_TXN_SQL = (
    f"SELECT class, count(*) AS n, coalesce(class = (SELECT class FROM {_DEDUP} WHERE class IS NOT NULL "
    f"GROUP BY class ORDER BY count(*), class LIMIT 1), false) AS is_minority FROM {_DEDUP} GROUP BY class"
)
ROW_INDEX_BY_CLASS_TXN_SQL = (
    f"SELECT txn_id, class, row_number() OVER (PARTITION BY class ORDER BY txn_id) AS row_index FROM {_LABELLED}"
)
UNDERSAMPLED_TRANSACTIONS_SQL = (
    f"SELECT * FROM {_DEDUP} WHERE class = 1 OR (class = 0 AND {duck_uniform('under', 'txn_id')} < "
    f"least(1.0, 2000.0 / (SELECT count(*) FROM {_DEDUP} WHERE class = 0)))"
)
FRAUD_RATE_BY_CHANNEL_SQL = (
    f"SELECT channel, count(*) AS n, count(*) FILTER (WHERE class = 1) AS frauds, "
    f"(count(*) FILTER (WHERE class = 1)) / count(*) AS fraud_rate FROM {_LABELLED} GROUP BY channel"
)
_RULE = f"(SELECT class, CASE WHEN v14 < -4.0 AND NOT isnan(v14) THEN 1 ELSE 0 END AS prediction FROM {_LABELLED})"
CONFUSION_COUNTS_RULE_SQL = f"SELECT class, prediction, count(*) AS n FROM {_RULE} GROUP BY ALL"
EVALUATE_WEIGHTED_F1_RULE_SQL = f"""
WITH c AS (SELECT class AS y, prediction AS p, count(*) AS n FROM {_RULE} GROUP BY ALL),
k AS (
  SELECT y, sum(n) AS support,
    coalesce((SELECT sum(n) FROM c c2 WHERE c2.p = c1.y), 0) AS pred,
    coalesce((SELECT sum(n) FROM c c3 WHERE c3.p = c1.y AND c3.y = c1.y), 0) AS tp
  FROM c c1 GROUP BY y
),
f AS (
  SELECT *, CASE WHEN pred = 0 THEN 0 ELSE tp / pred END AS pr, CASE WHEN support = 0 THEN 0 ELSE tp / support END AS rc
  FROM k
)
SELECT CAST(sum(support) AS BIGINT) AS n, sum(tp) / sum(support) AS accuracy,
  sum(support * CASE WHEN pr + rc = 0 THEN 0 ELSE 2 * pr * rc / (pr + rc) END) / sum(support) AS weighted_f1
FROM f
"""
CORR_PAIRS_TXN_SQL = duck_corr_pairs("card_txn", CORR_VARS_TXN)
CORR_MATRIX_TXN_SQL = duck_corr_matrix("card_txn", CORR_VARS_TXN)
CORR_MATRIX_SPECIMEN_SQL = duck_corr_matrix("specimen", SPECIMEN_MEASURES)
FRAUD_CORRELATION_JOB_SQL = duck_corr_matrix(f"({UNDERSAMPLED_TRANSACTIONS_SQL})", CORR_VARS_TXN)
TOP_CORRELATED_PAIRS_SQL = f"""
WITH p AS ({CORR_PAIRS_TXN_SQL}),
pos AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(CORR_VARS_TXN))}) AS v(var, i)),
q AS (
  SELECT p.var1, p.var2, p.r, a.i AS i1, b.i AS i2 FROM p JOIN pos a ON p.var1 = a.var JOIN pos b ON p.var2 = b.var
  WHERE a.i < b.i AND p.r IS NOT NULL AND NOT isnan(p.r)
)
SELECT var1, var2, r, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY abs(r) DESC, i1, i2) AS rank FROM q
) WHERE rank <= 10
"""
FEATURE_CLASS_CORRELATION_SQL = f"""
WITH p AS ({duck_corr_pairs(_DEDUP, CORR_VARS_TXN)}),
pos AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(FEATURES_TXN))}) AS v(var, i))
SELECT var1 AS variableName, r, CAST(row_number() OVER (
  ORDER BY CASE WHEN r IS NULL THEN 2 WHEN isnan(r) THEN 1 ELSE 0 END, abs(r) DESC, i) AS INTEGER) AS strength_rank
FROM p JOIN pos ON p.var1 = pos.var WHERE var2 = 'class'
"""


def fraud_rate_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud count, rate and distinct cards per card-holder segment.

    Labelled deduplicated transactions are joined to the card holders on
    ``card_id``; cards with no holder form the null segment.  A single fleet
    card can carry a large share of all rows, so the join splits hot cards off
    into a bounded broadcast join.  Segments are taken as stored.
    """
    from imbalab.operators.joins import skew_split_join

    txn = deduplicated_transactions(spark, base_dir, ["card_id", "class"]).where(F.col("class").isNotNull())
    holders = read_table(spark, base_dir, "cardholder").select("card_id", "segment")
    joined = skew_split_join(txn, holders, "card_id", how="left")
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("class") == 1).alias("frauds"),
        F.countDistinct("card_id").alias("cards"),
    ).withColumn("fraud_rate", F.col("frauds") / F.col("n"))


FRAUD_RATE_BY_SEGMENT_SQL = (
    f"SELECT h.segment, count(*) AS n, count(*) FILTER (WHERE t.class = 1) AS frauds, "
    f"count(DISTINCT t.card_id) AS cards, (count(*) FILTER (WHERE t.class = 1)) / count(*) AS fraud_rate "
    f"FROM {_LABELLED} t LEFT JOIN cardholder h USING (card_id) GROUP BY h.segment"
)
