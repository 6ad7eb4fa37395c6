"""How cards are used over time: activity before each payment, its correlation with fraud, and a model that uses it."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imbalab.functions.scalars import FEATURES_TXN
from imbalab.operators.activity import recent_activity
from imbalab.operators.boosting import fit_boosted
from imbalab.operators.correlation import corr_matrix
from imbalab.operators.sampling import row_index_by_class, undersample_majority
from imbalab.plans.boost_jobs import PLAIN, complete_rows, score_transactions
from imbalab.plans.card_profiles import deduplicated_transactions
from imbalab.plans.oracle_sql import duck_corr_matrix, duck_dedupe
from imbalab.sources.workspace import written

BEHAVIOUR = ["n_1h", "amount_1h", "n_24h", "amount_24h"]
#: Payments from this moment on are predicted by a model of the earlier ones.
FORWARD_FROM = datetime.datetime(2026, 2, 22)


def card_velocity_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and amount of the same card's payments in the hour and the day before each payment."""
    txn = deduplicated_transactions(spark, base_dir, ["card_id", "event_ts", "amount"])
    return recent_activity(txn, "txn_id", "card_id", "event_ts", "amount", {"1h": 1, "24h": 24})


def behaviour_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of card behaviour with amount and fraud, over a request that names some columns the table lacks."""
    labels = deduplicated_transactions(spark, base_dir, ["amount", "class"])
    table = card_velocity_features(spark, base_dir).join(labels, "txn_id").select(*BEHAVIOUR, "amount", "class")
    return corr_matrix(table, ["class", "amount", "balance", "amount_24h", "n_24h", "Amount_1h", "n_1h"])


def forward_fraud_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn fraud from the first three weeks, and rank the payments of the last one for investigation.

    The model sees the components, the amount and the card's recent activity.
    Only training rows are undersampled.
    """
    columns = ["event_ts", "class", *FEATURES_TXN]
    labelled = complete_rows(deduplicated_transactions(spark, base_dir, columns).where("class is not null"), FEATURES_TXN)
    rows = written(labelled.join(card_velocity_features(spark, base_dir).drop("card_id"), "txn_id"), "forward-fraud")
    features = FEATURES_TXN + BEHAVIOUR
    train = undersample_majority(rows.where(F.col("event_ts") < F.lit(FORWARD_FROM)), "class", "txn_id", target=20_000)
    model = fit_boosted(train, features, "class", PLAIN)
    test = rows.where(F.col("event_ts") >= F.lit(FORWARD_FROM))
    scored = score_transactions(model, test, ["txn_id", "event_ts", "class"]).drop("prediction")
    order = F.struct((-F.col("prob_fraud")).alias("less"), "txn_id")
    ranked = row_index_by_class(scored.withColumns({"_all": F.lit(0), "_order": order}), "_all", "_order", "alert_rank")
    return ranked.drop("_all", "_order")


# Cross-check SQL (DuckDB, tables as views under their names).
_SPAN = "(PARTITION BY card_id ORDER BY event_ts RANGE BETWEEN INTERVAL {} HOUR PRECEDING AND CURRENT ROW EXCLUDE GROUP)"
CARD_VELOCITY_FEATURES_SQL = "SELECT txn_id, card_id, " + ", ".join(
    f"count(*) OVER {_SPAN.format(h)} AS n_{h}h, "
    f"coalesce(sum(CASE WHEN NOT isnan(amount) THEN amount END) OVER {_SPAN.format(h)}, 0) AS amount_{h}h" for h in (1, 24)
) + f" FROM {duck_dedupe()}"
_VARIABLES = ["n_1h", "n_24h", "amount_24h", "amount", "class"]
BEHAVIOUR_CORRELATION_SQL = duck_corr_matrix(
    f"(SELECT f.*, t.amount, t.class FROM ({CARD_VELOCITY_FEATURES_SQL}) f JOIN {duck_dedupe()} t USING (txn_id))", _VARIABLES)
