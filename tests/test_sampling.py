"""Keyed samples and splits, class counts and row numbering."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from imbalab.operators.dedupe import dedupe_deliveries, exact_duplicates
from imbalab.operators.sampling import (
    class_counts,
    row_index_by_class,
    sample_by_key,
    train_test_split,
    undersample_majority,
)


@pytest.fixture()
def rows(spark):
    data = [(i, 1 if i % 50 == 0 else (None if i % 97 == 0 else 0)) for i in range(5000)]
    return spark.createDataFrame(data, "k bigint, y int")


def test_sample_does_not_depend_on_partitioning(rows):
    a = {r["k"] for r in sample_by_key(rows, "k", 0.1).collect()}
    b = {r["k"] for r in sample_by_key(rows.repartition(7, "y"), "k", 0.1).collect()}
    assert a == b and 350 < len(a) < 650


def test_split_is_complete_and_disjoint(rows):
    train, test = train_test_split(rows, "k", 0.8)
    tr = {r["k"] for r in train.collect()}
    te = {r["k"] for r in test.collect()}
    assert not tr & te and len(tr | te) == 5000


def test_undersample_keeps_minority_and_drops_null_labels(rows):
    out = undersample_majority(rows, "y", "k", target=1000)
    counts = {r["y"]: r["count"] for r in out.groupBy("y").count().collect()}
    assert counts[1] == 100 and None not in counts and 850 < counts[0] < 1150


def test_class_counts_and_minority(rows):
    got = {r["y"]: (r["n"], r["is_minority"]) for r in class_counts(rows, "y").collect()}
    assert got[1] == (100, True) and got[0][1] is False and got[None][1] is False
    with pytest.raises(ValueError):
        class_counts(rows.withColumn("y", F.col("k") % 3), "y")


def test_row_index_matches_window_with_many_partitions(rows, spark):
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        labelled = rows.where(F.col("y").isNotNull())
        got = {r["k"]: r["row_index"] for r in row_index_by_class(labelled, "y", "k").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    w = Window.partitionBy("y").orderBy("k")
    want = {r["k"]: r["ri"] for r in labelled.withColumn("ri", F.row_number().over(w)).collect()}
    assert got == want


def test_dedupe_keeps_first_delivery_and_counts(spark):
    data = [(1, 2, "b"), (1, 1, "a"), (1, 1, "a"), (2, 5, None)]
    df = spark.createDataFrame(data, "txn_id int, ingest_ts int, v string")
    got = {r["txn_id"]: (r["ingest_ts"], r["v"], r["deliveries"]) for r in dedupe_deliveries(df).collect()}
    assert got == {1: (1, "a", 3), 2: (5, None, 1)}
    dup = exact_duplicates(df).collect()
    assert len(dup) == 1 and dup[0]["copies"] == 2


def test_skew_split_join_equals_plain_join(spark):
    from imbalab.operators.joins import hot_keys, skew_split_join

    fact = spark.createDataFrame([(1, i) for i in range(300)] + [(k, k) for k in range(2, 40)] + [(None, 0), (99, 1)], "k int, v int")
    dim = spark.createDataFrame([(k, f"d{k}") for k in range(1, 40)], "k int, d string")
    assert hot_keys(fact, "k", 0.1) == [1]
    for how in ("left", "inner"):
        got = sorted(map(str, skew_split_join(fact, dim, "k", how=how, share=0.1).collect()))
        want = sorted(map(str, fact.join(dim, "k", how).collect()))
        assert got == want


def test_undersample_first_deliveries_equals_dedupe_then_undersample(spark):
    from imbalab.operators.sampling import undersample_first_deliveries

    rows = []
    for k in range(3000):
        cls = 1 if k % 40 == 0 else (None if k % 301 == 0 else 0)
        rows.append((k, 10, cls, float(k)))
        if k % 7 == 0:
            rows.append((k, 10, cls, float(k)))  # an exact copy
        if k % 11 == 0:
            # a later delivery whose class disagrees with the first one
            rows.append((k, 20, 1 if cls == 0 else 0, float(k) + 0.5))
    df = spark.createDataFrame(rows, "txn_id bigint, ingest_ts int, class int, v double")
    want = undersample_majority(dedupe_deliveries(df, count_col=None), "class", "txn_id", target=500)
    got = undersample_first_deliveries(df, "txn_id", "ingest_ts", "class", target=500)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_union_aligned_and_distinct(spark):
    from imbalab.operators.setops import union_aligned, union_distinct

    a = spark.createDataFrame([(1, [1.0, 2.0])], "k int, v array<double>")
    b = spark.createDataFrame([(1, [1.0, 2.0]), (2, [0.0, 0.0])], "k int, v array<double>")
    c = spark.createDataFrame([("x",)], "s string")
    assert union_aligned(a, c).where("s IS NULL").count() == 1 and union_aligned(a, c).count() == 2
    assert union_distinct(a, b).count() == 2
