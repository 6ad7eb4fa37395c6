"""Column-level helpers: keyed uniform draws, rounding, missing-value labels."""

from imbalab.functions.scalars import (
    FEATURES_TXN,
    euclidean_distance,
    keyed_uniform,
    label_missing,
    round3,
)

__all__ = ["FEATURES_TXN", "euclidean_distance", "keyed_uniform", "label_missing", "round3"]
