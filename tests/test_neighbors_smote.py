"""Neighbour search and SMOTE against brute force on small hand-built rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from imbalab.operators.neighbors import (
    assemble_features,
    disassemble_features,
    knn_approx,
    knn_exact,
    lsh_hash,
    similarity_join,
)
from imbalab.operators.pairs import nearest_pairs_global
from imbalab.operators.smote import smote_oversample


def _brute(ids, x, k):
    out = {}
    for i, a in enumerate(ids):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        cand = sorted((d[j], ids[j]) for j in range(len(ids)) if d[j] > 0)
        out[a] = [b for _, b in cand[:k]]
    return out


@pytest.fixture()
def cloud(spark):
    rng = np.random.default_rng(3)
    x = np.round(np.concatenate([rng.normal(size=(150, 5)), rng.normal(5, 1, size=(50, 5))]), 2)
    x[10] = x[11]  # a repeated vector: distance 0 is never a neighbour
    ids = np.arange(1000, 1200)
    df = spark.createDataFrame([(int(i), [float(v) for v in row]) for i, row in zip(ids, x)], "id bigint, v array<double>")
    return df, ids, x


def test_knn_exact_matches_brute_force_with_many_cells(cloud):
    df, ids, x = cloud
    got = {}
    for r in knn_exact(df, "id", "v", 5, k=4, slab_rows=16).collect():
        got.setdefault(r["id1"], []).append((r["rank"], r["id2"]))
    want = _brute(ids, x, 4)
    assert {a: [b for _, b in sorted(v)] for a, v in got.items()} == want


def test_knn_approx_recall(cloud):
    df, ids, x = cloud
    want = {(a, b) for a, bs in _brute(ids, x, 3).items() for b in bs}
    got = {(r["id1"], r["id2"]) for r in knn_approx(df, "id", "v", 5, k=3, slab_rows=32, tables=10).collect()}
    assert len(got & want) / len(want) >= 0.9


def test_similarity_join_is_exact_and_symmetric(cloud):
    df, ids, x = cloud
    got = {(r["id1"], r["id2"]) for r in similarity_join(df, "id", "v", 5, radius=1.5).collect()}
    want = set()
    for i in range(len(ids)):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        want |= {(ids[i], ids[j]) for j in range(len(ids)) if j != i and d[j] < 1.5}
    assert got == want and all((b, a) in got for a, b in got)


def _first_pairs(ids, x, n):
    found = []
    for i in range(len(ids)):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        found += [(ids[i], float(d[j]), ids[j]) for j in range(len(ids)) if d[j] > 0]
    return sorted((a, b) for a, _, b in sorted(found)[:n])


def _global_pairs(df, dim, n, **options):
    return sorted((r["id1"], r["id2"]) for r in nearest_pairs_global(df, "id", "v", dim, n, **options).collect())


def test_global_pairs_match_sorted_brute_force(cloud):
    df, ids, x = cloud
    assert _global_pairs(df, 5, 250) == _first_pairs(ids, x, 250)


@pytest.mark.parametrize("kind", ["string", "bigint"])
def test_global_pairs_when_nearly_all_rows_share_a_vector(spark, kind):
    ids = [f"row-{i:03d}" if kind == "string" else 2**60 + i for i in range(300)]
    x = np.ones((300, 2))
    x[[7, 150]] = [[2.0, 1.0], [1.0, 4.0]]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, x, strict=True)], f"id {kind}, v array<double>")
    for n in (5, 450, 2_000):
        assert _global_pairs(df, 2, n) == _first_pairs(ids, x, n)
    with pytest.raises(ValueError, match="2000 pairs"):
        nearest_pairs_global(df, "id", "v", 2, 2_000, strict=True)


def test_lsh_hash_buckets(cloud):
    df, _, _ = cloud
    row = lsh_hash(df, "v", 5, bucket_length=2.0, num_tables=3).first()
    assert len(row["hashes"]) == 3


def test_assemble_drops_incomplete_and_round_trips(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0, 0), (2, None, 1.0, 1), (3, float("nan"), 1.0, 1)], "k int, a double, b double, y int")
    packed = assemble_features(df, ["a", "b"], label="y", key="k")
    assert packed.count() == 1
    back = disassemble_features(packed, ["a", "b"]).first()
    assert (back["a"], back["b"]) == (1.0, 2.0)


@pytest.fixture()
def golden(spark):
    # Minority rows (label 1) and majority rows (label 0) with a gap of 0.2.
    rows = [(1, 0.0, 0.0, 1), (2, 5.0, 0.0, 1), (3, 0.0, 10.0, 1), (4, 20.0, 20.0, 1)]
    rows += [(i, 100.0 + i, 100.0, 0) for i in range(5, 11)]
    return spark.createDataFrame(rows, "id bigint, f1 double, f2 double, label int")


def _synthetic(df):
    return sorted((r["f1"], r["f2"]) for r in df.collect() if r["label"] == 1 and (r["f1"], r["f2"]) not in
                  {(0.0, 0.0), (5.0, 0.0), (0.0, 10.0), (20.0, 20.0)})


@pytest.mark.parametrize(
    "selection,pct,count,synth",
    [
        ("global", 50, 10, []),
        ("global", 150, 14, [(0.0, 2.0), (1.0, 0.0), (4.0, 0.0), (4.0, 4.0)]),
        ("global", 200, 18, [(0.0, 2.0), (0.0, 8.0), (1.0, 0.0), (1.0, 8.0), (4.0, 0.0), (4.0, 2.0), (4.0, 4.0), (8.0, 4.0)]),
        ("per_row", 100, 14, [(0.0, 8.0), (1.0, 0.0), (4.0, 0.0), (16.0, 18.0)]),
    ],
)
def test_smote_golden(golden, selection, pct, count, synth):
    out = smote_oversample(golden, ["f1", "f2"], "label", "id", percent_over=pct, selection=selection)
    assert out.count() == count
    assert [tuple(round(v, 9) for v in p) for p in _synthetic(out)] == synth


def test_smote_repeated_majority_row_collapses(golden, spark):
    doubled = golden.unionByName(golden.where(F.col("id") == 5).withColumn("id", F.lit(99).cast("bigint")))
    assert smote_oversample(doubled, ["f1", "f2"], "label", "id", 100, selection="per_row").count() == 14


def test_smote_needs_two_classes(golden):
    three = golden.withColumn("label", F.when(F.col("id") == 10, 2).otherwise(F.col("label")))
    with pytest.raises(ValueError):
        smote_oversample(three, ["f1", "f2"], "label", "id").count()


def test_knn_exact_with_a_vector_repeated_in_a_third_of_rows(spark):
    rng = np.random.default_rng(8)
    x = np.round(rng.normal(size=(120, 4)), 1)
    x[:40] = x[0]  # one vector held by a third of all rows
    x[50:53] = x[50]
    ids = np.arange(500, 620)
    df = spark.createDataFrame([(int(i), [float(v) for v in row]) for i, row in zip(ids, x)], "id bigint, v array<double>")
    got = {}
    for r in knn_exact(df, "id", "v", 4, k=5, slab_rows=8).collect():
        got.setdefault(r["id1"], []).append((r["rank"], r["id2"], r["distCol"]))
    want = _brute(ids, x, 5)
    assert {a: [b for _, b, _ in sorted(v)] for a, v in got.items()} == want
    assert all(ranks == list(range(1, len(ranks) + 1)) for ranks in ([r for r, _, _ in sorted(v)] for v in got.values()))


def test_knn_approx_recall_with_repeated_vectors(spark):
    rng = np.random.default_rng(12)
    x = np.round(rng.normal(size=(300, 4)), 2)
    x[:100] = x[0]  # one vector held by a third of all rows
    ids = np.arange(300)
    df = spark.createDataFrame([(int(i), [float(v) for v in row]) for i, row in zip(ids, x)], "id bigint, v array<double>")
    want = {(a, b) for a, bs in _brute(ids, x, 3).items() for b in bs}
    got = {(r["id1"], r["id2"]) for r in knn_approx(df, "id", "v", 4, k=3, slab_rows=32, tables=10).collect()}
    assert len(got & want) / len(want) >= 0.9


def test_rows_of_one_crowded_cell_are_compared_in_blocks(spark, monkeypatch):
    from imbalab.operators import neighbors

    monkeypatch.setattr(neighbors, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(5)
    x = rng.normal(0, 0.05, (150, 3)) + 0.5
    x[10:20] = x[0]
    ids = [int(i) for i in np.r_[np.arange(140), np.arange(10)]]  # ten ids come twice
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, x, strict=True)] + [(None, x[0].tolist())], "id long, v array<double>")
    groups = []
    compare = neighbors._pairs_within
    monkeypatch.setattr(neighbors, "_pairs_within", lambda radius: groups.append(radius) or compare(radius))
    got = neighbors.similarity_join(df, "id", "v", 3, radius=0.1).collect()
    assert groups == [0.1]
    apart = np.sqrt(((x[:, None] - x) ** 2).sum(2))
    expected = sorted((ids[a], ids[b], round(apart[a, b], 9)) for a in range(150) for b in range(150) if ids[a] != ids[b] and apart[a, b] < 0.1)
    assert sorted((r.id1, r.id2, round(r.distCol, 9)) for r in got) == expected
