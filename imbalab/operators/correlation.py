"""Pearson correlation of many columns in one pass.

Every task folds its Arrow batches into per-pair co-moments with a few matrix
products (pairwise deletion: a pair uses the rows where both sides are
non-null), merging batches with Chan's parallel update so large offsets do not
cancel.  Each task then emits one row per ordered pair, so the shuffle carries
``tasks x d^2`` small rows whatever the data size, and a JVM-side ``aggregate``
over each pair's (bounded, sorted) partial rows merges them the same way.
A pair with fewer than two rows or a constant side gets null; NaN in a used
row gives NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from imbalab.functions.scalars import round3
from imbalab.operators.profile import select_existing

_STAT_SCHEMA = (
    "i int, j int, n double, mx double, my double, m2x double, m2y double, c double, "
    "nan double, lox double, hix double, loy double, hiy double"
)


def _pearson(y: Column, x: Column) -> Column:
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def _batch_moments(x: np.ndarray, valid: np.ndarray) -> dict[str, np.ndarray]:
    """Co-moments of every ordered column pair within one batch."""
    d = x.shape[1]
    num = valid & ~np.isnan(x)
    nanm = (valid & np.isnan(x)).astype(float)
    v = valid.astype(float)
    first = np.argmax(num, axis=0)
    shift = np.where(num.any(axis=0), x[first, np.arange(d)], 0.0)
    xs = np.where(num, x - shift, 0.0)
    n = v.T @ v
    sx = xs.T @ v
    with np.errstate(divide="ignore", invalid="ignore"):
        rel = np.where(n > 0, sx / np.where(n > 0, n, 1.0), 0.0)
    m2x = np.maximum((xs * xs).T @ v - sx * rel, 0.0)
    c = xs.T @ xs - sx * rel.T
    lo = np.empty((d, d))
    hi = np.empty((d, d))
    for j in range(d):
        used = num & valid[:, [j]]
        lo[:, j] = np.where(used, x, np.inf).min(axis=0)
        hi[:, j] = np.where(used, x, -np.inf).max(axis=0)
    mx = rel + shift[:, None]
    return {
        "n": n,
        "mx": mx,
        "my": mx.T.copy(),
        "m2x": m2x,
        "m2y": m2x.T.copy(),
        "c": c,
        "nan": nanm.T @ v + v.T @ nanm,
        "lox": lo,
        "hix": hi,
    }


def _merge(a: dict[str, np.ndarray], b: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    n = a["n"] + b["n"]
    with np.errstate(divide="ignore", invalid="ignore"):
        wb = np.where(n > 0, b["n"] / np.where(n > 0, n, 1.0), 0.0)
    dx = b["mx"] - a["mx"]
    dy = b["my"] - a["my"]
    cross = a["n"] * wb
    return {
        "n": n,
        "mx": a["mx"] + dx * wb,
        "my": a["my"] + dy * wb,
        "m2x": a["m2x"] + b["m2x"] + dx * dx * cross,
        "m2y": a["m2y"] + b["m2y"] + dy * dy * cross,
        "c": a["c"] + b["c"] + dx * dy * cross,
        "nan": a["nan"] + b["nan"],
        "lox": np.minimum(a["lox"], b["lox"]),
        "hix": np.maximum(a["hix"], b["hix"]),
    }


def _partition_moments(d: int):
    def run(batches):
        acc = None
        for rb in batches:
            if rb.num_rows == 0:
                continue
            x = np.empty((rb.num_rows, d))
            valid = np.empty((rb.num_rows, d), dtype=bool)
            for k in range(d):
                col = rb.column(k)
                valid[:, k] = ~np.asarray(col.is_null().to_numpy(zero_copy_only=False), dtype=bool)
                x[:, k] = col.fill_null(0.0).to_numpy(zero_copy_only=False)
            st = _batch_moments(x, valid)
            acc = st if acc is None else _merge(acc, st)
        if acc is None:
            return
        ii, jj = np.meshgrid(np.arange(d), np.arange(d), indexing="ij")
        cols = {"i": pa.array(ii.ravel().astype(np.int32)), "j": pa.array(jj.ravel().astype(np.int32))}
        for k in ("n", "mx", "my", "m2x", "m2y", "c", "nan", "lox", "hix"):
            cols[k] = pa.array(acc[k].ravel())
        cols["loy"], cols["hiy"] = (pa.array(acc[k].T.ravel()) for k in ("lox", "hix"))
        yield pa.RecordBatch.from_pydict(cols)

    return run


def _chan(acc: Column, s: Column) -> Column:
    n = acc["n"] + s["n"]
    wb = F.when(n > 0, s["n"] / n).otherwise(F.lit(0.0))
    dx = s["mx"] - acc["mx"]
    dy = s["my"] - acc["my"]
    cross = acc["n"] * wb
    return F.struct(
        n.alias("n"),
        (acc["mx"] + dx * wb).alias("mx"),
        (acc["my"] + dy * wb).alias("my"),
        (acc["m2x"] + s["m2x"] + dx * dx * cross).alias("m2x"),
        (acc["m2y"] + s["m2y"] + dy * dy * cross).alias("m2y"),
        (acc["c"] + s["c"] + dx * dy * cross).alias("c"),
    )


def corr_pairs_indexed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``i, j, r`` for every ordered pair of column positions."""
    cols = list(columns)
    d = len(cols)
    narrow = df.select(*[F.col(f"`{c}`").cast("double").alias(f"_c{k}") for k, c in enumerate(cols)])
    parts = narrow.mapInArrow(_partition_moments(d), _STAT_SCHEMA)
    zero = F.struct(*[F.lit(0.0).alias(k) for k in ("n", "mx", "my", "m2x", "m2y", "c")])
    merged = parts.groupBy("i", "j").agg(
        F.aggregate(
            F.sort_array(F.collect_list(F.struct("n", "mx", "my", "m2x", "m2y", "c"))), zero, _chan
        ).alias("s"),
        F.sum("nan").alias("nan"),
        F.min("lox").alias("lox"),
        F.max("hix").alias("hix"),
        F.min("loy").alias("loy"),
        F.max("hiy").alias("hiy"),
    )
    s = F.col("s")
    raw = F.try_divide(s["c"], F.sqrt(s["m2x"] * s["m2y"]))
    r = (
        F.when(F.col("nan") > 0, F.lit(float("nan")))
        .when((s["n"] < 2) | (F.col("lox") == F.col("hix")) | (F.col("loy") == F.col("hiy")), F.lit(None))
        .when(F.col("i") == F.col("j"), F.lit(1.0))
        .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), raw)))
    )
    # The upper triangle is computed once and mirrored, so r(a, b) == r(b, a) exactly.
    upper = merged.where(F.col("i") <= F.col("j")).select("i", "j", r.cast("double").alias("r"))
    lower = upper.where(F.col("i") < F.col("j")).select(F.col("j").alias("i"), F.col("i").alias("j"), "r")
    return upper.unionByName(lower)


def _names(cols: list[str], idx: str) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in cols]), F.col(idx) + 1)


def corr_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``var1, var2, r`` for every ordered pair, diagonal included; not rounded.

    Requested columns that the table lacks are left out with a warning; if it has none of them, that is an error.
    """
    cols = select_existing(df, columns, or_all=False)
    return corr_pairs_indexed(df, cols).select(
        _names(cols, "i").alias("var1"), _names(cols, "j").alias("var2"), "r"
    )


def corr_matrix(df: DataFrame, columns: Sequence[str], decimals_rounded: bool = True) -> DataFrame:
    """Square table: ``variableName`` plus one column per variable holding r.

    One row per variable, in table order; values rounded half to even at
    three decimals.  The pivot works on the ``d x d`` pair table only.
    Requested columns that the table lacks are left out with a warning; if it
    has none of them, that is an error.
    """
    cols = select_existing(df, columns, or_all=False)
    pairs = corr_pairs_indexed(df, cols)
    fmt = round3 if decimals_rounded else (lambda c: c)
    wide = pairs.groupBy("i").agg(
        *[F.max(F.when(F.col("j") == k, fmt(F.col("r")))).alias(c) for k, c in enumerate(cols)]
    )
    return wide.orderBy("i").select(_names(cols, "i").alias("variableName"), *cols)


def top_pairs(pairs: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` distinct pairs with the largest ``|r|``, ties by column position.

    Works on the (bounded) pair table, whose size depends only on the column
    count.
    """
    pos = {c: i for i, c in enumerate(columns)}
    p1 = F.element_at(F.create_map(*[x for c, i in pos.items() for x in (F.lit(c), F.lit(i))]), F.col("var1"))
    p2 = F.element_at(F.create_map(*[x for c, i in pos.items() for x in (F.lit(c), F.lit(i))]), F.col("var2"))
    usable = pairs.withColumn("_p1", p1).withColumn("_p2", p2).where(
        (F.col("_p1") < F.col("_p2")) & F.col("r").isNotNull() & ~F.isnan("r")
    )
    w = Window.orderBy(F.abs("r").desc(), "_p1", "_p2")
    return (
        usable.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("var1", "var2", "r", "rank")
    )


def correlation_with(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """r of each feature with ``target`` and its rank by strength.

    ``strength_rank`` orders by descending ``|r|``, ties by feature order; NaN
    ranks after every number and null last.  The table has one row per
    feature, so the ranking window is small.
    """
    feats = list(features)
    t = F.col(target).cast("double")
    agg = df.agg(*[_pearson(t, F.col(c).cast("double")).alias(f"_f{i}") for i, c in enumerate(feats)])
    rows = agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("variableName"), F.col(f"_f{i}").alias("r"), F.lit(i).alias("_pos"))
                    for i, c in enumerate(feats)
                ]
            )
        )
    )
    tier = F.when(F.col("r").isNull(), 2).when(F.isnan("r"), 1).otherwise(0)
    w = Window.orderBy(tier, F.abs(F.col("r")).desc(), "_pos")
    return rows.withColumn("strength_rank", F.row_number().over(w).cast("int")).select(
        "variableName", "r", "strength_rank"
    )
