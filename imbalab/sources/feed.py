"""The raw comma-separated card feed: readers, validation and quarantine.

The feed arrives as text lines ``(file_name, line_no, line)``.  Each file's
line 1 is its header.  Parsing is plain column expressions (``split``,
``transform``, ``rlike``) evaluated inside whole-stage code generation; the
only shuffle joins each line to its file's header on ``file_name``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of a feed record, in header order.
FEED_COLUMNS = ["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount", "Class"]
FEED_NUMERIC = FEED_COLUMNS[:-1]
# Schema of validated rows, for reading them back from storage.
VALIDATED_SCHEMA = (
    "file_name string, line_no bigint, valid boolean, reason string, "
    + ", ".join(f"{c} double" for c in FEED_NUMERIC)
    + ", Class int"
)
# A decimal number: optional sign, digits with optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _strip_quotes(f: Column) -> Column:
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.substring(f, F.lit(2), F.length(f) - F.lit(2))
    return F.when(quoted, inner).otherwise(f)


def _trim_blank(f: Column) -> Column:
    """Strip surrounding spaces, tabs and carriage returns."""
    return F.regexp_replace(f, r"^[ \t\r]+|[ \t\r]+$", "")


def split_fields(line: Column, trimmed: bool) -> Column:
    """Fields of a line split at every comma, cleaned; empty fields become null."""

    def clean(f: Column) -> Column:
        g = _strip_quotes(_trim_blank(f) if trimmed else f)
        return F.when(g == F.lit(""), F.lit(None).cast("string")).otherwise(g)

    return F.transform(F.split(line, ",", -1), clean)


def file_headers(lines: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Per file: its header line, header names and the position of each wanted column.

    ``_pos`` holds, for each of ``columns``, its 1-based position among the
    header names (0 when absent), so each data line needs only array lookups.
    """
    names = F.transform(F.split(F.col("line"), ",", -1), _strip_quotes)
    wanted = F.array(*[F.lit(c) for c in columns])
    return (
        lines.where(F.col("line_no") == 1)
        .select("file_name", F.col("line").alias("_header"), names.alias("_names"))
        .withColumn("_pos", F.transform(wanted, lambda c: F.array_position(F.col("_names"), c).cast("int")))
    )


def _data_lines(lines: DataFrame, columns: Sequence[str], trimmed: bool) -> DataFrame:
    """Data lines with ``_vals``: the wanted fields by header position (null if absent)."""
    data = lines.join(file_headers(lines, columns), "file_name", "left").where(
        (F.length("line") > 0) & ~F.col("line").eqNullSafe(F.col("_header"))
    )
    data = data.withColumn("_f", split_fields(F.col("line"), trimmed=trimmed))
    vals = F.transform(
        F.col("_pos"),
        lambda p: F.when((p > 0) & (p <= F.size(F.col("_f"))), F.element_at(F.col("_f"), F.greatest(p, F.lit(1)))),
    )
    return data.withColumn("_vals", vals)


def read_feed_strings(lines: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """One row per data line with every field as text, mapped by its file's header.

    Empty lines and lines equal to their file's header are skipped; fields
    keep their spaces; absent and empty fields are null; extra fields are
    dropped.
    """
    data = _data_lines(lines, columns, trimmed=False)
    return data.select(
        "file_name", "line_no", *[F.element_at("_vals", k + 1).alias(c) for k, c in enumerate(columns)]
    )


def validate_feed(lines: DataFrame, with_line: bool = False) -> DataFrame:
    """Typed transaction rows plus a validity flag and the first failing reason.

    Fields are stripped of surrounding blanks and then of one quote pair.  A
    line is valid when its field count equals its header's, each of Time,
    V1..V28 and Amount is empty, ``NaN`` or a decimal number, and Class is
    0 or 1.  Reasons: ``field_count``, ``bad_number``, ``bad_class``.
    Invalid rows carry null values.  ``with_line`` adds the text as ``line``.
    """
    data = _data_lines(lines, FEED_COLUMNS, trimmed=True)
    k = len(FEED_NUMERIC)
    numbers = F.slice("_vals", 1, k)
    cls = F.element_at("_vals", k + 1)
    ok_numbers = F.forall(numbers, lambda v: v.isNull() | (v == F.lit("NaN")) | v.rlike(NUMBER_PATTERN))
    ok_class = F.coalesce(cls.isin("0", "1"), F.lit(False))
    reason = (
        F.when(F.size("_f") != F.size("_names"), F.lit("field_count"))
        .when(~ok_numbers, F.lit("bad_number"))
        .when(~ok_class, F.lit("bad_class"))
    )
    checked = data.select("file_name", "line_no", "line", "_vals", reason.alias("reason")).withColumn(
        "valid", F.col("reason").isNull()
    )
    typed = checked.withColumn(
        "_num",
        F.when(F.col("valid"), F.transform(F.slice("_vals", 1, k), lambda v: v.try_cast("double"))),
    )
    return typed.select(
        "file_name",
        "line_no",
        "valid",
        "reason",
        *[F.element_at("_num", i + 1).alias(c) for i, c in enumerate(FEED_NUMERIC)],
        F.when(F.col("valid"), F.element_at("_vals", k + 1).cast("int")).alias("Class"),
        *(["line"] if with_line else []),
    )


def header_check(lines: DataFrame, validated: DataFrame | None = None) -> DataFrame:
    """Per file: line counts by kind, header fields and extra columns, invalid and repeated lines.

    A line repeats when it equals the line just before it; the previous line
    is found with an equi-join on ``(file_name, line_no - 1)`` rather than a
    window, so a very large file is not sorted in one task.
    """
    hdr = file_headers(lines)
    expected = F.array(*[F.lit(c) for c in FEED_COLUMNS])
    head = hdr.select(
        "file_name",
        F.size("_names").alias("header_fields"),
        (F.slice("_names", 1, len(FEED_COLUMNS)) == expected).alias("header_ok"),
        F.array_join(F.slice(F.col("_names"), F.lit(len(FEED_COLUMNS) + 1), F.size("_names")), ",").alias("extra_columns"),
    )
    prev = lines.select(
        "file_name", (F.col("line_no") + 1).alias("line_no"), F.col("line").alias("_prev")
    )
    marked = lines.join(hdr.select("file_name", "_header"), "file_name", "left").join(
        prev, ["file_name", "line_no"], "left"
    )
    after = F.col("line_no") > 1
    empty = F.length("line") == 0
    rep_header = after & ~empty & (F.col("line") == F.col("_header"))
    counts = marked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(after & empty).alias("empty_lines"),
        F.count_if(rep_header).alias("repeated_headers"),
        F.count_if(after & ~empty & ~rep_header).alias("data_lines"),
        F.count_if(~empty & F.col("line").eqNullSafe(F.col("_prev"))).alias("repeated_lines"),
    )
    if validated is None:
        validated = validate_feed(lines)
    invalid = validated.groupBy("file_name").agg(F.count_if(~F.col("valid")).alias("invalid_lines"))
    return (
        counts.join(head, "file_name", "left")
        .join(invalid, "file_name", "left")
        .select(
            "file_name",
            "n_lines",
            F.col("header_fields").cast("int").alias("header_fields"),
            "header_ok",
            "extra_columns",
            "empty_lines",
            "repeated_headers",
            "data_lines",
            F.coalesce("invalid_lines", F.lit(0)).cast("bigint").alias("invalid_lines"),
            "repeated_lines",
        )
    )


def write_validated(validated: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write valid rows as a typed table and invalid lines to a quarantine folder.

    Both are partitioned by ``file_name`` and written with dynamic partition
    overwrite, so rerunning over the same files replaces their partitions and
    never adds a line twice.  ``validated`` needs the column ``line``, which
    the quarantine keeps; it is persisted and reused.
    """
    good = f"{out_dir.rstrip('/')}/transactions"
    bad = f"{out_dir.rstrip('/')}/quarantine"
    # Evaluate the checks once: a filter on ``valid`` would otherwise be
    # pushed below the projection and re-run the field checks per filter.
    validated = validated.persist()
    (
        validated.where("valid")
        .drop("valid", "reason", "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .parquet(good)
    )
    (
        validated.where(~F.col("valid"))
        .select("file_name", "line_no", "line", "reason")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .parquet(bad)
    )
    return good, bad


def read_delimited(spark: SparkSession, path: str, infer_types: bool = True, sep: str = ",") -> DataFrame:
    """Read delimited text files with a header line.

    With ``infer_types`` the reader samples the data to choose column types;
    otherwise every field is text.
    """
    return spark.read.csv(path, header=True, inferSchema=infer_types, sep=sep)
