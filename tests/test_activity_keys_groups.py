"""Card activity, keys for tables without one, trees, and profiles and neighbours by group, against plain versions."""

import datetime
import math
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from imbalab.operators import block_search, dedupe
from imbalab.operators.correlation import corr_matrix
from imbalab.operators.drift import distribution_drift
from imbalab.operators.neighbors import knn_exact
from imbalab.operators.profile import profile_continuous, profile_discrete, sql_metric
from imbalab.plans import card_behaviour, card_profiles


@pytest.fixture()
def small_batches(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "7")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("name", ["card_velocity_features", "behaviour_correlation"])
def test_behaviour_jobs_match_cross_check_sql(spark, odd, name):
    assert assert_same_rows(getattr(card_behaviour, name)(spark, odd), getattr(card_behaviour, f"{name.upper()}_SQL"), odd) > 0


def test_correlation_leaves_out_unknown_columns(spark):
    df = spark.createDataFrame([(1.0, 2.0, 0.0), (2.0, 4.0, 1.0), (3.0, 7.0, 0.0)], "b double, a double, c double")
    with pytest.warns(UserWarning, match="A.*x"):
        table = corr_matrix(df, ["a", "A", "x", "b"])
    assert [r.variableName for r in table.collect()] == ["b", "a"] and table.columns == ["variableName", "b", "a"]
    with pytest.raises(ValueError, match="none of the requested"), pytest.warns(UserWarning):
        corr_matrix(df, ["A", "x"])


def test_forward_ranking_covers_the_last_week(spark, sf001):
    rows = sorted(card_behaviour.forward_fraud_job(spark, sf001).collect(), key=lambda r: r.alert_rank)
    assert [r.alert_rank for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.event_ts >= card_behaviour.FORWARD_FROM for r in rows)
    assert rows == sorted(rows, key=lambda r: (-r.prob_fraud, r.txn_id))


def test_row_keys_do_not_depend_on_partitions(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "COPIES_TOGETHER", 3)
    rows = [(1, None, "a"), (None, 1, "a")] * 5 + [(i % 4, i % 3, "x") for i in range(50)] + [(None, None, None)] * 7
    df = spark.createDataFrame(rows, "a int, b int, `c.d` string")
    one, two = (sorted(map(str, dedupe.with_row_key(d).collect())) for d in (df.repartition(3), df.repartition(7, "a")))
    assert one == two
    keyed = dedupe.with_row_key(df).collect()
    assert Counter(tuple(r)[:3] for r in keyed) == Counter(rows) and len({r.row_key for r in keyed}) == len(rows)
    assert dedupe.with_row_key(df.limit(0)).collect() == []


def test_discrete_profile_by_group(spark):
    draw = np.random.default_rng(2)
    rows = [(["g", "h", None][draw.integers(3)], ["x", "y", " ", "NaN", "Null_Values", None, ""][draw.integers(7)], int(draw.integers(40))) for _ in range(500)]
    df = spark.createDataFrame(rows, "part string, text string, number int").repartition(4)
    got = {(r.part, r.variableName): r for r in profile_discrete(df, ["text", "number"], threshold=10, group_cols=["part"]).collect()}
    assert len(got) == 6
    for part in ("g", "h", None):
        own = [r for r in rows if r[0] == part]
        text = got[part, "text"]
        labels = Counter({None: "Null_Values", " ": "Empty_Values", "NaN": "NaN_Values"}.get(r[1], r[1]) for r in own)
        assert text.countByCategory == labels and text.category == sorted({r[1] for r in own if r[1] is not None})
        assert text.frequencies == {k: pytest.approx(n / len(own), abs=6e-4) for k, n in labels.items()}
        assert text.missingValuesDiscrete == sum(r[1] in (None, " ", "NaN") for r in own)
        numbers = Counter(str(r[2]) for r in own)
        top = sorted(numbers, key=lambda v: (-numbers[v], v))[:10]
        assert got[part, "number"].countByCategory == {v: numbers[v] for v in top} and got[part, "number"].countDistinct == len(numbers)


def test_metrics_by_name_and_number(spark):
    values = [float(i) for i in range(1, 101)]
    df = spark.createDataFrame([(v, v if v <= 95 else float("nan"), v if v <= 95 else float("inf")) for v in values], "a double, b double, c double")
    metrics = [sql_metric("p90", "percentile_approx", 0.9), sql_metric("p99", "percentile_approx", 0.99), sql_metric("middle", "percentile", 0.5), sql_metric("total", "sum")]
    a, b, c = profile_continuous(df, ["a", "b", "c"], metrics).collect()
    assert tuple(a)[1:5] == (90.0, 99.0, 50.5, 5050.0)
    assert b.p90 == 90.0 and math.isnan(b.p99)
    assert c.p90 == 90.0 and c.p99 == float("inf")


def test_upper_tail_of_transactions(spark, odd):
    rows = spark.read.parquet(f"{odd}/card_txn.parquet").select("v5", "v9", "amount").toPandas()
    got = {r.variableName: r for r in card_profiles.tail_profile_txn(spark, odd).collect()}
    assert list(got)[:2] == ["v1", "v2"] and len(got) == 29
    stored = spark.read.parquet(f"{odd}/card_txn.parquet")
    for name in rows:
        values = sorted((r[0] for r in stored.select(name).where(F.col(name).isNotNull()).collect()), key=lambda v: (v != v, v))
        for p, value in ((0.9, got[name].p90), (0.99, got[name].p99)):
            rank, room = max(1, math.ceil(p * len(values))), math.ceil(0.001 * len(values))
            near = [round(v, 3) for v in values[max(0, rank - 1 - room) : rank + room]]
            assert any(v == pytest.approx(value, abs=1e-3) for v in near)


def test_holder_segments_cover_every_transaction(spark, odd):
    rows = card_profiles.holder_join_profile(spark, odd).collect()
    groups = Counter((r.has_holder, r.segment) for r in rows)
    assert set(groups.values()) == {31} and (False, None) in groups
    unknown = next(r for r in rows if not r.has_holder and r.variableName == "issuer_country")
    assert unknown.category == [] and set(unknown.countByCategory) == {"Null_Values"}
    known = card_profiles.deduplicated_transactions(spark, odd, ["v1"]).where("v1 is not null").count()
    assert sum(r["count"] for r in rows if r.variableName == "v1") == known


def test_neighbours_within_groups(spark, monkeypatch):
    monkeypatch.setattr(block_search, "VISITORS", 40)
    draw = np.random.default_rng(4)
    rows = [(i, ["big", "big", "big", "small", None][draw.integers(5)], [round(float(v), 1) for v in draw.normal(size=3)]) for i in range(400)]
    rows += [(1000 + i, "big", [0.5, 0.5, 0.5]) for i in range(100)] + [(2000, "alone", [0.0, 0.0, 0.0])]
    df = spark.createDataFrame(rows, "id long, part string, v array<double>").repartition(3)
    got = defaultdict(list)
    for r in knn_exact(df, "id", "v", 3, k=4, slab_rows=32, group_cols=["part"]).orderBy("id1", "rank").collect():
        got[r.id1].append((r.distCol, r.id2))
    for i, part, v in rows:
        others = []
        for j, other, w in rows:
            distance = math.sqrt(reduce(lambda total, pair: total + (pair[0] - pair[1]) ** 2, zip(v, w), 0.0))
            if other == part and distance > 0:
                others.append((distance, j))
        assert got[i] == sorted(others)[:4]


def test_drift_equals_plain_distances(spark):
    draw = np.random.default_rng(6)
    rows = [(int(w), *(None if draw.random() < 0.1 else float("nan") if draw.random() < 0.1 else round(float(draw.normal(w * shift)), 1) for shift in (0, 0.3)), 1.0 if w == 3 else None)
            for w in draw.integers(1, 5, 900)] + [(None, 0.0, 0.0, 0.0), (9, None, None, 2.0)]
    df = spark.createDataFrame(rows, "week int, a double, b double, c double").repartition(6)
    got = {(r.week, r.variableName): tuple(r)[2:] for r in distribution_drift(df, "week", 1, ["a", "b", "c"]).collect()}
    assert set(got) == {(w, c) for w in (2, 3, 4, 9) for c in "abc"}
    for (week, name), found in got.items():
        column = {w: [r["abc".index(name) + 1] for r in rows if r[0] == w] for w in (1, week)}
        one, other = (np.sort([v for v in column[w] if v is not None and v == v]) for w in (1, week))
        apart = None
        if len(one) and len(other):
            every = np.concatenate([one, other])
            apart = pytest.approx(np.abs(np.searchsorted(one, every, "right") / len(one) - np.searchsorted(other, every, "right") / len(other)).max())
        assert found == (len(other), pytest.approx(1 - len(other) / len(column[week])), apart)


def test_drift_is_counted_by_more_tasks_for_more_values(spark, monkeypatch, small_batches):
    from pyspark.sql.classic.dataframe import DataFrame

    from imbalab.operators import drift

    tasks, deal = [], DataFrame.repartitionByRange
    monkeypatch.setattr(drift, "VALUES_PER_TASK", 50, raising=False)
    monkeypatch.setattr(DataFrame, "repartitionByRange", lambda df, *by: tasks.append(by[0]) or deal(df, *by))
    # Half of the values are equal, so that one value fills many batches.
    df = spark.range(400).selectExpr("cast(id % 2 + 1 as int) as week", "if(id % 4 < 2, 0D, cast(id as double) * (id % 2 + 1)) as a")
    found = distribution_drift(df, "week", 1, ["a"]).collect()
    assert tasks == [8]
    one, other = (np.sort([0.0 if i % 4 < 2 else i * (i % 2 + 1.0) for i in range(w, 400, 2)]) for w in (0, 1))
    every = np.concatenate([one, other])
    apart = np.abs(np.searchsorted(one, every, "right") / 200 - np.searchsorted(other, every, "right") / 200).max()
    assert [tuple(r) for r in found] == [(2, "a", 200, 0.0, pytest.approx(apart))]
