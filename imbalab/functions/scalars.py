"""Scalar column expressions shared by the operators.

Everything here builds a JVM-side ``Column`` so it stays inside whole-stage
code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 28 anonymised components and the amount, in the order the feature
# vectors use them.
FEATURES_TXN = [f"v{i}" for i in range(1, 29)] + ["amount"]


def keyed_uniform(salt: str, key: Column | str) -> Column:
    """A repeatable uniform number in [0, 1) drawn from ``(salt, key)``.

    The first 8 hex digits of ``md5(salt + ':' + key)`` read as an unsigned
    32-bit integer and divided by 2**32.  The draw depends only on the key, so
    samples and splits do not change with partitioning, row order or retries,
    and different salts give independent draws for sampling, splitting and
    folds.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt + ":"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def round3(c: Column | str) -> Column:
    """Round half to even at three decimals (``bround``); NaN stays NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return F.bround(col, 3)


def label_missing(value: Column) -> Column:
    """Display label of a category value read as text.

    null becomes ``Null_Values``, NaN (or the text ``NaN``) ``NaN_Values``,
    a single space ``Empty_Values``; anything else is the value itself.
    """
    return (
        F.when(value.isNull(), F.lit("Null_Values"))
        .when(value == F.lit("NaN"), F.lit("NaN_Values"))
        .when(value == F.lit(" "), F.lit("Empty_Values"))
        .otherwise(value)
    )


def euclidean_distance(a: Column, b: Column) -> Column:
    """Euclidean distance between two equal-length ``array<double>`` columns."""
    sq = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x))
