"""Column profiles: continuous metrics, discrete metrics and the combined table.

A continuous profile is one grouped aggregate over an unpivoted view of the
columns (``variableName``, value), so the table is scanned once for all
moments, whatever the number of columns, and every partial aggregate is
combined map-side.  Exact quartiles come from :mod:`imbalab.operators.quantiles`,
which reads the columns twice more.

A discrete profile is built from a frequency table: one ``groupBy(variable,
value)`` over the unpivoted text values, again map-side combined, so a value
held by a third of all rows costs no more than any other.  Category lists and
maps keep at most ``threshold`` values per variable; the top values are picked
with a row-number limit that Spark applies per partition before the shuffle.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from imbalab.functions.scalars import label_missing, round3
from imbalab.operators.joins import join_groups
from imbalab.operators.quantiles import exact_quantiles

CONTINUOUS_METRICS = [
    "min",
    "max",
    "mean",
    "count",
    "missingValues",
    "standardDev",
    "variance",
    "sum",
    "skewness",
    "kurtosis",
    "percentile25",
    "median",
    "percentile75",
]
DISCRETE_METRICS = ["category", "countDistinct", "countByCategory", "frequencies", "missingValuesDiscrete"]
_QUANTILE_METRICS = {"percentile25": 0.25, "median": 0.5, "percentile75": 0.75}

# Column order and types of the combined profile table.
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("variableName", T.StringType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("count", T.LongType()),
        T.StructField("missingValues", T.LongType()),
        T.StructField("standardDev", T.DoubleType()),
        T.StructField("variance", T.DoubleType()),
        T.StructField("sum", T.DoubleType()),
        T.StructField("skewness", T.DoubleType()),
        T.StructField("kurtosis", T.DoubleType()),
        T.StructField("percentile25", T.DoubleType()),
        T.StructField("median", T.DoubleType()),
        T.StructField("percentile75", T.DoubleType()),
        T.StructField("category", T.ArrayType(T.StringType())),
        T.StructField("countDistinct", T.LongType()),
        T.StructField("countByCategory", T.MapType(T.StringType(), T.LongType())),
        T.StructField("frequencies", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("missingValuesDiscrete", T.LongType()),
    ]
)


@dataclass(frozen=True)
class ContinuousMetric:
    """A named aggregate over one column's values (``Column -> Column``)."""

    name: str
    build: Callable[[Column], Column]


@dataclass(frozen=True)
class DiscreteMetric:
    """A named aggregate over a variable's frequency-table rows.

    ``build`` receives the frequency-table columns ``Category`` (text value,
    null for null), ``CountDiscrete``, ``Frequencies`` and ``NumMissVals`` and
    returns an aggregate ``Column``.
    """

    name: str
    build: Callable[[dict[str, Column]], Column]


#: Aggregates that return the value at a rank, given as a share of all values.
_RANKED = {"percentile_approx", "approx_percentile"}


def sql_metric(name: str, function: str, number: float | None = None) -> ContinuousMetric:
    """A continuous metric calling any SQL aggregate by name, with the column and, if given, one number.

    NaN ranks above every number in approximate percentiles.
    """
    if number is None:
        return ContinuousMetric(name, lambda x: F.call_function(function, x))
    if function.lower() not in _RANKED:
        return ContinuousMetric(name, lambda x: F.call_function(function, x, F.lit(number)))

    def ranked(x: Column) -> Column:
        # The sketch can't order NaN, so it stands in as infinity, and the rank tells the two apart.
        highest = F.lit(float("inf"))
        value = F.call_function(function, F.when(F.isnan(x), highest).otherwise(x), F.lit(number))
        among_nan = F.greatest(F.lit(1), F.ceil(F.count(x) * number)) > F.count_if(~F.isnan(x))
        return F.when((value == highest) & among_nan, F.lit(float("nan"))).otherwise(value)

    return ContinuousMetric(name, ranked)


def select_existing(df: DataFrame, wanted: Sequence[str], or_all: bool = True) -> list[str]:
    """Requested columns that exist, in table order, matching case, with a warning of the others.

    When none of them exists every column is used, as a profile of the whole
    table is the natural fallback; without ``or_all`` that is an error.
    """
    unknown = [c for c in wanted if c not in df.columns]
    if unknown:
        warnings.warn(f"the table lacks the requested columns {unknown}", stacklevel=3)
    keep = [c for c in df.columns if c in set(wanted)]
    if not keep and not or_all:
        raise ValueError(f"none of the requested columns exists: {list(wanted)}")
    return keep or list(df.columns)


def _numeric_value(df: DataFrame, c: str) -> tuple[Column, Column]:
    """(value as double, missing predicate) for one column, chosen by its type."""
    dtype = df.schema[c].dataType
    col = F.col(f"`{c}`")
    if isinstance(dtype, T.StringType):
        x = F.expr(f"try_cast(`{c}` AS DOUBLE)")
        missing = col.isNull() | (col == F.lit("")) | (col == F.lit(" ")) | (x.isNotNull() & F.isnan(x))
        return x, missing
    x = col.cast("double")
    return x, x.isNull() | F.isnan(x)


def metrics_to_rows(
    wide: DataFrame,
    variables: Sequence[str],
    metrics: Sequence[str],
    column_of: Callable[[str, str], str] = lambda metric, variable: f"{metric}__{variable}",
) -> DataFrame:
    """Reshape one wide row of (metric, variable) results into one row per variable.

    ``wide`` holds a column ``column_of(metric, variable)`` for every pair.  The
    result has ``variableName`` and one column per metric, built with a
    single ``inline`` of one struct per variable, so the wide row is read once
    whatever the number of variables.
    """
    structs = [
        F.struct(F.lit(v).alias("variableName"), *[F.col(column_of(m, v)).alias(m) for m in metrics])
        for v in variables
    ]
    return wide.select(F.inline(F.array(*structs)))


def unpivot_numeric(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Long view ``(group_cols..., variableName, _x, _miss)`` of numeric columns."""
    structs = []
    for c in columns:
        x, miss = _numeric_value(df, c)
        structs.append(F.struct(F.lit(c).alias("variableName"), x.alias("_x"), miss.alias("_miss")))
    return df.select(*group_cols, F.inline(F.array(*structs)))


def _builtin_continuous(name: str, x: Column, miss: Column) -> Column:
    return {
        "min": F.min(x),
        "max": F.max(x),
        "mean": F.avg(x),
        "count": F.count(x),
        "missingValues": F.count_if(miss),
        "standardDev": F.stddev_samp(x),
        "variance": F.var_samp(x),
        "sum": F.sum(x),
        "skewness": F.skewness(x),
        "kurtosis": F.kurtosis(x),
    }[name]


def profile_continuous(
    df: DataFrame,
    columns: Sequence[str],
    metrics: Sequence[str | ContinuousMetric] = CONTINUOUS_METRICS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Continuous profile: one row per (group, variable) with the chosen metrics.

    Built-in metric names are those of ``CONTINUOUS_METRICS``; a
    ``ContinuousMetric`` adds a caller's aggregate.  Doubles are rounded half
    to even at three decimals; percentiles are exact (rank ``ceil(p * n)``,
    NaN above every number).  Adds ``_metricType_ = 'Continuous'``.
    """
    cols = select_existing(df, columns)
    groups = list(group_cols)
    keys = groups + ["variableName"]
    long = unpivot_numeric(df, cols, groups)
    x, miss = F.col("_x"), F.col("_miss")

    aggs: list[Column] = []
    names: list[str] = []
    for m in metrics:
        if isinstance(m, ContinuousMetric):
            aggs.append(m.build(x).alias(m.name))
            names.append(m.name)
        elif m in _QUANTILE_METRICS:
            names.append(m)
        else:
            aggs.append(_builtin_continuous(m, x, miss).alias(m))
            names.append(m)
    wanted_q = {m: p for m, p in _QUANTILE_METRICS.items() if m in names}
    moments = long.groupBy(*keys).agg(*aggs or [F.count(F.lit(1)).alias("_rows")])

    if wanted_q:
        quant = exact_quantiles(long, keys, "_x", sorted(set(wanted_q.values())))
        pivot = quant.groupBy(*keys).agg(
            *[F.max(F.when(F.col("p") == F.lit(p), F.col("value"))).alias(m) for m, p in wanted_q.items()]
        )
        moments = join_groups(moments, pivot, keys, "left")

    out = []
    for name in names:
        c = F.col(name)
        dtype = moments.schema[name].dataType
        out.append((round3(c) if isinstance(dtype, (T.DoubleType, T.FloatType)) else c).alias(name))
    return in_request_order(moments.select(*keys, *out, F.lit("Continuous").alias("_metricType_")), cols, groups)


def unpivot_text(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Long view ``(group_cols..., variable, value)`` of columns read as text.

    Booleans become ``true``/``false``, dates ``YYYY-MM-DD`` and numbers their
    usual text form, so class 0 reads ``0``.
    """
    structs = [F.struct(F.lit(c).alias("variable"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns]
    return df.select(*group_cols, F.inline(F.array(*structs)))


def in_request_order(profile: DataFrame, columns: Sequence[str], group_cols: Sequence[str]) -> DataFrame:
    """The rows of an ungrouped profile, one per variable, in the order of ``columns``."""
    if group_cols:
        return profile
    return profile.repartition(1).sortWithinPartitions(F.array_position(F.array(*map(F.lit, columns)), F.col("variableName")))


def _is_missing_text(value: Column) -> Column:
    return value.isNull() | (value == F.lit("NaN")) | (value == F.lit(" "))


def _value_counts(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]) -> DataFrame:
    return unpivot_text(df, columns, group_cols).groupBy(*group_cols, "variable", "value").agg(F.count(F.lit(1)).alias("CountDiscrete"))


def frequency_table(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group, variable and value (null being one value): counts, shares, missing, label.

    Columns ``group_cols..., variable, Category, CountDiscrete, Frequencies,
    NumMissVals, CategoryChange``.  Frequencies divide by the group's row count
    and are rounded half to even at three decimals.
    """
    counts = _value_counts(df, select_existing(df, columns), group_cols)
    # Every variable covers every row, so the sum of its counts is the row count.
    keys = [*group_cols, "variable"]
    totals = counts.groupBy(*keys).agg(F.sum("CountDiscrete").alias("_total"))
    value = F.col("value")
    return join_groups(counts, totals, keys).select(
        *keys,
        value.alias("Category"),
        "CountDiscrete",
        round3(F.col("CountDiscrete") / F.col("_total")).alias("Frequencies"),
        F.when(_is_missing_text(value), F.col("CountDiscrete")).otherwise(F.lit(0)).cast("bigint").alias("NumMissVals"),
        label_missing(value).alias("CategoryChange"),
    )


def _freq_columns() -> dict[str, Column]:
    return {
        "Category": F.col("Category"),
        "CountDiscrete": F.col("CountDiscrete"),
        "Frequencies": F.col("Frequencies"),
        "NumMissVals": F.col("NumMissVals"),
    }


def profile_discrete(
    df: DataFrame,
    columns: Sequence[str],
    metrics: Sequence[str | DiscreteMetric] = DISCRETE_METRICS,
    threshold: int = 1000,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Discrete profile: one row per (group, variable) with the chosen metrics.

    Values are read as text.  ``category`` lists the distinct non-null values
    in code-point order; ``countByCategory`` and ``frequencies`` map display
    labels (see :func:`imbalab.functions.label_missing`) to row counts and
    shares of the group's rows, adding labels that coincide.  Above ``threshold`` distinct values
    the list and maps keep the most frequent ones (ties by value); the
    distinct and missing counts still cover all values.  Adds
    ``_metricType_ = 'Discrete'``.
    """
    cols, groups = select_existing(df, columns), list(group_cols)
    keys = [*groups, "variable"]
    names = [m.name if isinstance(m, DiscreteMetric) else m for m in metrics]
    custom = [m.build(_freq_columns()).alias(m.name) for m in metrics if isinstance(m, DiscreteMetric)]
    counts = _value_counts(df, cols, groups)
    if custom:
        whole = frequency_table(df, cols, groups).withColumn("value", F.col("Category"))
    else:
        whole = counts
    whole = whole.groupBy(*keys).agg(
        F.count("value").alias("countDistinct"),
        F.sum(F.when(_is_missing_text(F.col("value")), F.col("CountDiscrete")).otherwise(0)).alias("missingValuesDiscrete"),
        F.sum("CountDiscrete").alias("_total"),
        *custom,
    )
    # Top values per variable; the row-number filter becomes a per-partition
    # group limit ahead of the shuffle, so no task sees all values of a column.
    # Null is counted apart and always stays.
    rank = Window.partitionBy(*keys, F.col("value").isNull()).orderBy(F.col("CountDiscrete").desc(), "value")
    kept = counts.withColumn("_r", F.row_number().over(rank)).where(F.col("_r") <= threshold)
    by_label = kept.groupBy(*keys, label_missing(F.col("value")).alias("_label")).agg(F.sum("CountDiscrete").alias("_n"), F.collect_list("value").alias("_values"))
    maps = by_label.groupBy(*keys).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("_label", "_n")))).alias("countByCategory"),
        F.sort_array(F.flatten(F.collect_list("_values"))).alias("category"),
    )
    joined = join_groups(whole, maps, keys).withColumn("frequencies", F.transform_values("countByCategory", lambda _, n: round3(n / F.col("_total"))))
    found = joined.select(*groups, F.col("variable").alias("variableName"), *names, F.lit("Discrete").alias("_metricType_"))
    return in_request_order(found, cols, groups)


def profile_table(discrete: DataFrame | None, continuous: DataFrame | None, group_cols: Sequence[str] = ()) -> DataFrame:
    """Stack discrete then continuous profile rows in the 19-column schema, after any group columns.

    Metrics a row does not have are typed nulls; ``_metricType_`` is dropped.
    """
    parts = []
    for part in (discrete, continuous):
        if part is None:
            continue
        sel = [F.col(g) for g in group_cols]
        for f in PROFILE_SCHEMA.fields:
            if f.name in part.columns:
                sel.append(F.col(f.name).cast(f.dataType).alias(f.name))
            else:
                sel.append(F.lit(None).cast(f.dataType).alias(f.name))
        parts.append(part.select(*sel))
    if not parts:
        raise ValueError("profile_table needs at least one profile")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
