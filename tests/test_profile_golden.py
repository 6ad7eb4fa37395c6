"""Small hand-built tables with odd values: nulls, NaN, blanks, constants."""

import math

import pytest
from pyspark.sql import functions as F

from imbalab.operators.correlation import corr_pairs
from imbalab.operators.profile import (
    ContinuousMetric,
    frequency_table,
    profile_continuous,
    profile_discrete,
    profile_table,
)
from imbalab.operators.quantiles import exact_quantiles


@pytest.fixture()
def xyk(spark):
    rows = [(1.0, 2.0, 1.0), (2.0, 1.0, 1.0), (3.0, 4.0, 1.0), (4.0, 3.0, 1.0), (10.0, None, 1.0), (None, 7.0, 1.0)]
    return spark.createDataFrame(rows, "x double, y double, k double")


def test_continuous_profile_of_x(xyk):
    row = {r["variableName"]: r for r in profile_continuous(xyk, ["x", "k"]).collect()}["x"]
    assert (row["min"], row["max"], row["mean"], row["count"], row["missingValues"]) == (1.0, 10.0, 4.0, 5, 1)
    assert row["variance"] == 12.5 and row["standardDev"] == 3.536 and row["sum"] == 20.0
    assert row["skewness"] == 1.138 and row["kurtosis"] == -0.212
    assert (row["percentile25"], row["median"], row["percentile75"]) == (2.0, 3.0, 4.0)


def test_constant_column_has_null_shape_statistics(xyk):
    row = {r["variableName"]: r for r in profile_continuous(xyk, ["k"]).collect()}["k"]
    assert row["skewness"] is None and row["kurtosis"] is None and row["variance"] == 0.0


def test_nan_propagates_but_min_ignores_it(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (float("nan"),), (None,)], "v double")
    row = profile_continuous(df, ["v"]).first()
    assert row["count"] == 3 and row["missingValues"] == 2 and row["min"] == 1.0
    assert math.isnan(row["max"]) and math.isnan(row["mean"]) and math.isnan(row["sum"])
    # Sorted values 1, 2, NaN: ranks 1, 2, 3 for p = 0.25, 0.5, 0.75.
    assert row["percentile25"] == 1.0 and row["median"] == 2.0 and math.isnan(row["percentile75"])


def test_rounding_is_half_even(spark):
    df = spark.createDataFrame([(0.0625,), (0.0625,)], "v double")
    assert profile_continuous(df, ["v"], ["mean"]).first()["mean"] == 0.062


@pytest.mark.parametrize("ordered_values", [1, 100, 1_000_000])
def test_exact_quantiles_match_sorting(spark, monkeypatch, ordered_values):
    import random

    from imbalab.operators import quantiles

    monkeypatch.setattr(quantiles, "ORDERED_VALUES", ordered_values)
    monkeypatch.setattr(quantiles, "BINS", 8)

    rnd = random.Random(7)
    values = [round(rnd.gauss(0, 1), 2) for _ in range(3000)] + [5.0] * 1000
    df = spark.createDataFrame([(("a" if i % 3 else "b"), v) for i, v in enumerate(values)], "g string, x double")
    got = {(r["g"], r["p"]): r["value"] for r in exact_quantiles(df, ["g"], "x", [0.1, 0.5, 0.9]).collect()}
    for g in ("a", "b"):
        xs = sorted(v for i, v in enumerate(values) if ("a" if i % 3 else "b") == g)
        for p in (0.1, 0.5, 0.9):
            assert got[(g, p)] == xs[max(1, math.ceil(p * len(xs))) - 1]


def test_custom_metric_and_sql_function(xyk):
    from imbalab.operators.profile import sql_metric

    metrics = ["count", ContinuousMetric("zeros", lambda x: F.count_if(x == 0)), sql_metric("med", "median")]
    row = {r["variableName"]: r for r in profile_continuous(xyk, ["x"], metrics).collect()}["x"]
    assert row["count"] == 5 and row["zeros"] == 0 and row["med"] == 3.0


def test_discrete_profile_labels_and_missing(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), ("",), (" ",), ("NaN",), (None,)], "c string")
    row = profile_discrete(df, ["c"]).first()
    assert row["category"] == ["", " ", "NaN", "a", "b"]
    assert row["countDistinct"] == 5
    assert row["countByCategory"] == {"": 1, "Empty_Values": 1, "NaN_Values": 1, "Null_Values": 1, "a": 3, "b": 1}
    assert row["frequencies"]["a"] == 0.375 and row["frequencies"]["b"] == 0.125
    assert row["missingValuesDiscrete"] == 3


def test_discrete_integer_column_is_not_missing(spark):
    df = spark.createDataFrame([(0,), (0,), (1,)], "c int")
    assert profile_discrete(df, ["c"]).first()["missingValuesDiscrete"] == 0


def test_discrete_threshold_keeps_most_frequent(spark):
    df = spark.createDataFrame([("a",)] * 3 + [("b",)] * 2 + [("c",), ("d",)], "c string")
    row = profile_discrete(df, ["c"], threshold=2).first()
    assert row["category"] == ["a", "b"] and row["countDistinct"] == 4
    assert row["countByCategory"] == {"a": 3, "b": 2}


def test_coinciding_labels_add_up(spark):
    df = spark.createDataFrame([("Null_Values",), (None,)], "c string")
    assert profile_discrete(df, ["c"]).first()["countByCategory"] == {"Null_Values": 2}


def test_frequency_table_rows(spark):
    df = spark.createDataFrame([("FR",), ("fr",), (" FR",), (None,), (" ",)], "c string")
    rows = {r["Category"]: r for r in frequency_table(df, ["c"]).collect()}
    assert len(rows) == 5 and rows[None]["NumMissVals"] == 1 and rows[" "]["CategoryChange"] == "Empty_Values"
    assert rows["FR"]["Frequencies"] == 0.2 and rows["FR"]["NumMissVals"] == 0


def test_profile_table_schema(xyk):
    t = profile_table(profile_discrete(xyk, ["k"]), profile_continuous(xyk, ["x"]))
    assert len(t.columns) == 19 and t.count() == 2


def test_corr_pairs_drop_nulls_per_pair_and_null_for_constants(xyk):
    r = {(a, b): v for a, b, v in corr_pairs(xyk, ["x", "y", "k"]).collect()}
    assert abs(r[("x", "y")] - 0.6) < 1e-12 and r[("y", "x")] == r[("x", "y")]
    assert r[("x", "k")] is None and r[("k", "k")] is None and abs(r[("x", "x")] - 1.0) < 1e-12


def test_approx_quartiles_within_rank_error(spark):
    import random

    from imbalab.plans.card_profiles import approx_quartiles

    rnd = random.Random(3)
    xs = [rnd.gauss(0, 1) for _ in range(20000)] + [float("nan")] * 300
    df = spark.createDataFrame([(x,) for x in xs], "v double")
    row = approx_quartiles(df, ["v"]).first()
    ordered = sorted(x for x in xs if not math.isnan(x)) + [float("nan")] * 300
    n = len(ordered)
    for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        target = max(1, math.ceil(p * n))
        rank = ordered.index(row[name]) + 1
        assert abs(rank - target) <= 0.001 * n


def test_metrics_to_rows_reshapes_a_wide_aggregate(xyk):
    from imbalab.operators.profile import metrics_to_rows

    wide = xyk.agg(*[f(c).alias(f"{n}__{c}") for c in ("x", "y") for n, f in (("min", F.min), ("max", F.max))])
    rows = {r["variableName"]: (r["min"], r["max"]) for r in metrics_to_rows(wide, ["x", "y"], ["min", "max"]).collect()}
    assert rows == {"x": (1.0, 10.0), "y": (1.0, 7.0)}


@pytest.mark.parametrize("ordered_values", [1, 1_000_000])
def test_exact_quartiles_with_infinities(spark, monkeypatch, ordered_values):
    from imbalab.operators import quantiles

    monkeypatch.setattr(quantiles, "ORDERED_VALUES", ordered_values)
    monkeypatch.setattr(quantiles, "BINS", 16)
    values = [float("-inf")] * 3 + [float(i) for i in range(55)] + [float("inf")] * 3
    df = spark.createDataFrame([("a", v) for v in values], "k string, x double")
    found = {r["p"]: r["value"] for r in quantiles.exact_quantiles(df, ["k"], "x", [0.01, 0.25, 0.5, 0.99]).collect()}
    assert found == {0.01: float("-inf"), 0.25: 12.0, 0.5: 27.0, 0.99: float("inf")}


def test_quartiles_of_a_hundred_thousand_groups(spark):
    df = spark.range(400_000).select((F.col("id") % 100_000).alias("g"), (F.col("id") / 3).alias("x"))
    rows = profile_continuous(df, ["x"], ["count", "median"], group_cols=["g"])
    # Four values each: g, g + 100,000 and so on, by 3.  The second is the median.
    wrong = rows.where((F.col("count") != 4) | (F.abs(F.col("median") - (F.col("g") + 100_000) / 3) > 1e-3))
    assert rows.count() == 100_000 and wrong.count() == 0
