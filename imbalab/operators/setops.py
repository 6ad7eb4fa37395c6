"""Set operations on DataFrames with differing columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_aligned(a: DataFrame, b: DataFrame) -> DataFrame:
    """UNION ALL by column name; a column missing on one side is null there."""
    return a.unionByName(b, allowMissingColumns=True)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union by column name followed by whole-row deduplication (arrays included)."""
    return a.unionByName(b).distinct()
