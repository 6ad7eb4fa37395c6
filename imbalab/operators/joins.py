"""Equi-joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _literal(value):
    if isinstance(value, (list, tuple)):
        return F.array(*[F.lit(v) for v in value])
    return F.lit(value)


def hot_keys(df: DataFrame, key: str, share: float = 0.01) -> list:
    """Keys holding more than ``share`` of the rows (at most ``1 / share`` of them).

    One map-side combined count per key; only the few keys above the share
    reach the driver.
    """
    total = df.count()
    if total == 0:
        return []
    threshold = max(1, int(total * share))
    rows = df.groupBy(key).count().where(F.col("count") > threshold).select(key).collect()
    return [r[0] for r in rows if r[0] is not None]


def skew_split_join(
    fact: DataFrame, dim: DataFrame, key: str, how: str = "left", share: float = 0.01, hot: list | None = None
) -> DataFrame:
    """Join a large table to another on ``key``, splitting off its hot keys.

    Rows of the hot keys (each above ``share`` of ``fact``) join the matching
    ``dim`` rows by broadcast.  There are at most ``1 / share`` hot keys, and
    ``dim`` is unique per key, so the broadcast side is bounded.  The other
    rows use an ordinary shuffle join, so no task receives a hot key's rows
    as one group.  ``how`` is ``inner`` or ``left``.  ``hot`` may pass keys
    the caller already knows to be hot (at most ``1 / share`` of them).
    """
    if hot is None:
        hot = hot_keys(fact, key, share)
    if not hot:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(*[_literal(v) for v in hot])
    hot_side = fact.where(is_hot).join(F.broadcast(dim.where(is_hot)), key, how)
    cold_side = fact.where(~is_hot | F.col(key).isNull()).join(dim.where(~is_hot), key, how)
    return hot_side.unionByName(cold_side)


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join two tables with a row or more per group on their ``keys``, where null equals null."""
    other = right.select(*[F.col(k).alias(f"_right_{k}") if k in keys else F.col(k) for k in right.columns])
    same = [left[k].eqNullSafe(other[f"_right_{k}"]) for k in keys]
    return left.join(other, same, how).drop(*[f"_right_{k}" for k in keys])
