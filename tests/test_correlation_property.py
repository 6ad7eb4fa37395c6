"""Correlation against a pairwise numpy computation on random tables."""

import math

import numpy as np
import pytest

from imbalab.operators.correlation import corr_pairs


def _pairwise(cols, a, b):
    rows = [(x, y) for x, y in zip(cols[a], cols[b]) if x is not None and y is not None]
    if any(math.isnan(x) or math.isnan(y) for x, y in rows):
        return "nan"
    if len(rows) < 2:
        return None
    x = np.array([r[0] for r in rows])
    y = np.array([r[1] for r in rows])
    if x.min() == x.max() or y.min() == y.max():
        return None
    return float(np.corrcoef(x, y)[0, 1])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_corr_pairs_match_pairwise_numpy_across_partitions(spark, seed):
    rng = np.random.default_rng(seed)
    n = 400
    base = rng.normal(size=n)
    cols = {
        "a": [float(v) for v in base * 3 + 1e6],  # a large offset must not cancel the signal
        "b": [float(v) for v in base + rng.normal(size=n)],
        "c": [5.0] * n,  # constant
        "d": [float(v) for v in rng.normal(size=n)],
    }
    for name, share in (("b", 0.1), ("d", 0.3)):
        for i in rng.choice(n, int(n * share), replace=False):
            cols[name][i] = None
    if seed == 3:
        cols["d"][7] = float("nan")
    names = list(cols)
    df = spark.createDataFrame(list(zip(*[cols[c] for c in names])), ", ".join(f"{c} double" for c in names))
    got = {(r["var1"], r["var2"]): r["r"] for r in corr_pairs(df.repartition(13), names).collect()}
    for a in names:
        for b in names:
            want = _pairwise(cols, a, b)
            r = got[(a, b)]
            if want is None:
                assert r is None, (a, b, r)
            elif want == "nan":
                assert r is not None and math.isnan(r), (a, b, r)
            else:
                assert r is not None and abs(r - want) < 1e-9, (a, b, r, want)
                assert got[(b, a)] == r and abs(r) <= 1.0
