"""How far the distribution of each column has moved from one period to the others."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from imbalab.operators.joins import join_groups
from imbalab.operators.profile import unpivot_numeric
from imbalab.sources.workspace import written

#: Values that one task puts in order.
VALUES_PER_TASK = 1_000_000


def distribution_drift(df: DataFrame, period: str, baseline, columns: Sequence[str]) -> DataFrame:
    """Exact Kolmogorov-Smirnov distance of each column between every period and the baseline period.

    Returns one row per other period that has rows, and column: ``period``,
    ``variableName``, ``n`` (values), ``missing_share`` (null or NaN entries by
    rows) and ``ks``, the largest difference between the shares of values up to any number; null
    if either period has no values.  Rows without a period are left out.

    The values of each column are counted by period a batch of rows at a time, and the counts
    put in order across as many tasks as their number asks for, so no task holds more as the table grows.
    A task returns, for each column, only the sums over its range and the extremes of the
    difference within it; the sums of earlier ranges place them.
    What reaches the driver has one row per period and column.
    """
    values = unpivot_numeric(df.where(F.col(period).isNotNull()), columns, [period])
    sizes = written(values.groupBy(period, "variableName").agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("_miss")).alias("n")), "period-sizes")
    held = {(r[period], r.variableName): r.n for r in sizes.collect()}
    periods = sorted({p for p, _ in held} - {baseline})
    compared = [baseline, *periods]
    total = {c: np.array([held.get((p, c), 0) for p in compared]) for c in {c for _, c in held}}

    place = (F.array_position(F.array(*map(F.lit, compared)), F.col(period)) - 1).alias("place")
    wide = df.where(F.col(period).isin(compared)).select(place, *[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(0).to_numpy()
            for column in range(len(columns)):
                x = batch.column(column + 1).to_numpy(zero_copy_only=False).astype(float)
                there = ~np.isnan(x)
                value, which = np.unique(x[there] + 0.0, return_inverse=True)
                cells, n = np.unique(which * len(compared) + place[there], return_counts=True)
                yield pa.RecordBatch.from_pydict({"column": np.full(len(n), column), "x": value[cells // len(compared)], "place": cells % len(compared), "n": n})

    parts = max(1, math.ceil(sum(held.values()) / VALUES_PER_TASK))
    counted = wide.mapInArrow(count, "column long, x double, place long, n long")
    ordered = counted.repartitionByRange(parts, "column", "x").sortWithinPartitions("column", "x")

    def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}  # for each column: counts so far, lowest and highest difference
        last: dict[int, float] = {}

        def widen(state: np.ndarray, name: str, upto: np.ndarray) -> None:
            share = upto / np.maximum(total[name], 1)
            apart = share - share[:, :1]
            state[1:] = np.minimum(state[1], apart.min(0)), np.maximum(state[2], apart.max(0))

        for batch in batches:
            numbers, x, place, n = (c.to_numpy() for c in batch.columns)
            for column in np.unique(numbers):
                own = np.flatnonzero(numbers == column)
                state = seen.setdefault(column, np.zeros((3, len(compared))))
                counts = np.zeros((len(own) + 1, len(compared)))
                counts[0], counts[np.arange(1, len(own) + 1), place[own]] = state[0], n[own]
                upto = np.cumsum(counts, axis=0)
                # Counts are compared where a value is complete: before the next one begins.
                begins = x[own] != np.r_[last.get(column, np.nan), x[own][:-1]]
                if begins.any():
                    widen(state, columns[column], upto[:-1][begins])
                state[0], last[column] = upto[-1], x[own][-1]
        part = TaskContext.get().partitionId()
        for column, state in seen.items():
            name, size = columns[column], len(periods)
            widen(state, name, state[:1])
            share = state[0] / np.maximum(total[name], 1)
            yield pa.RecordBatch.from_pydict({"variableName": [name] * size, "number": np.arange(size), "part": np.full(size, part),
                                              "low": state[1, 1:], "high": state[2, 1:], "moved": (share - share[0])[1:]})

    ranges = ordered.mapInArrow(extremes, "variableName string, number long, part long, low double, high double, moved double")
    earlier = Window.partitionBy("variableName", "number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.withColumn("start", F.coalesce(F.sum("moved").over(earlier), F.lit(0.0)))
    farthest = F.max(F.greatest(F.abs(F.col("start") + F.col("low")), F.abs(F.col("start") + F.col("high")))).alias("ks")
    apart = placed.groupBy("variableName", "number").agg(F.least(farthest, F.lit(1.0)).alias("ks"))
    numbered = F.array_position(F.array(*map(F.lit, periods)), F.col(period)) - 1 if periods else F.lit(None).cast("long")
    others = sizes.where(F.col(period) != F.lit(baseline)).withColumn("number", numbered)
    base = sizes.where(F.col(period) == F.lit(baseline)).select("variableName", F.col("n").alias("base_n"))
    known = join_groups(join_groups(others, apart, ["variableName", "number"], "left"), base, ["variableName"], "left")
    return known.select(period, "variableName", "n", (1 - F.col("n") / F.col("rows")).alias("missing_share"), F.when((F.col("n") > 0) & (F.col("base_n") > 0), F.col("ks")).alias("ks"))
