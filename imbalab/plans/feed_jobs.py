"""Jobs over the raw card feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imbalab.operators.profile import profile_continuous, profile_discrete, profile_table
from imbalab.operators.sampling import undersample_majority
from imbalab.sources.feed import FEED_COLUMNS, header_check, read_feed_strings, validate_feed, write_validated
from imbalab.sources.sinks import write_parquet_replace
from imbalab.sources.tables import read_table
from imbalab.sources.workspace import job_dir


def feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "card_feed_line")


def feed_read_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data line of the feed with its fields as text, mapped by its file's header."""
    return read_feed_strings(feed_lines(spark, base_dir))


def feed_validated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed feed rows with their validity and reason (no writes)."""
    return validate_feed(feed_lines(spark, base_dir))


def ingest_feed(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Validate the feed, write valid rows and quarantined lines under ``out_dir``.

    Returns the validated rows.  Rerunning over the same files replaces their
    partitions, so no line is written twice.
    """
    validated = validate_feed(feed_lines(spark, base_dir), with_line=True).persist()
    write_validated(validated, out_dir)
    return validated.drop("line")


def feed_validate_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the feed, writing typed rows and the quarantine to this input's own folder."""
    return ingest_feed(spark, base_dir, job_dir(spark, "feed", base_dir))


def feed_header_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed file: header check and counts of data, bad, empty and repeated lines."""
    return header_check(feed_lines(spark, base_dir))


def feed_profile(validated: DataFrame) -> DataFrame:
    """Profile of valid feed rows after keyed undersampling of genuine rows."""
    valid = validated.where("valid").drop("valid", "reason")
    key = F.concat_ws("#", F.col("file_name"), F.col("line_no").cast("string"))
    kept = undersample_majority(valid, "Class", key, target=2000, majority=0, salt="under")
    continuous = FEED_COLUMNS[1:-1]
    return profile_table(profile_discrete(kept, ["Class"]), profile_continuous(kept, continuous))


def feed_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine invalid feed lines, profile the undersampled valid rows and save the profile."""
    out = job_dir(spark, "feed-profile", base_dir)
    validated = ingest_feed(spark, base_dir, out)
    return write_parquet_replace(feed_profile(validated), f"{out}/profile")


def _duck_feed_fields(trimmed: bool) -> str:
    strip = "trim(f, ' ' || chr(9) || chr(13))" if trimmed else "f"
    unq = (
        f"list_transform(string_split(l.line, ','), lambda f: nullif(CASE WHEN length({strip}) >= 2 AND "
        f"starts_with({strip}, '\"') AND ends_with({strip}, '\"') THEN {strip}[2:-2] ELSE {strip} END, ''))"
    )
    return f"""
WITH h AS (
  SELECT file_name, line AS hdr, list_transform(string_split(line, ','), lambda f: CASE WHEN length(f) >= 2 AND
    starts_with(f, '"') AND ends_with(f, '"') THEN f[2:-2] ELSE f END) AS names
  FROM card_feed_line WHERE line_no = 1
),
d AS (
  SELECT l.file_name, l.line_no, {unq} AS fields, names
  FROM card_feed_line l JOIN h USING (file_name) WHERE length(l.line) > 0 AND l.line <> h.hdr
)"""


def _duck_pick(c: str) -> str:
    return f"CASE WHEN list_position(names, '{c}') <= len(fields) THEN fields[list_position(names, '{c}')] END"


# Cross-check SQL (DuckDB, tables as views under their names).
FEED_READ_STRINGS_SQL = (
    _duck_feed_fields(False)
    + "\nSELECT file_name, line_no, "
    + ", ".join(f"{_duck_pick(c)} AS {c}" for c in FEED_COLUMNS)
    + " FROM d"
)
_NUM_OK = " AND ".join(
    f"(({_duck_pick(c)}) IS NULL OR ({_duck_pick(c)}) = 'NaN' OR "
    f"regexp_full_match({_duck_pick(c)}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'))"
    for c in FEED_COLUMNS[:-1]
)
FEED_VALIDATED_SQL = (
    _duck_feed_fields(True)
    + f""",
r AS (
  SELECT *, CASE WHEN len(fields) <> len(names) THEN 'field_count' WHEN NOT ({_NUM_OK}) THEN 'bad_number'
    WHEN coalesce(({_duck_pick('Class')}) NOT IN ('0', '1'), true) THEN 'bad_class' END AS reason
  FROM d
)
SELECT file_name, line_no, reason IS NULL AS valid, reason, """
    + ", ".join(f"CASE WHEN reason IS NULL THEN CAST({_duck_pick(c)} AS DOUBLE) END AS {c}" for c in FEED_COLUMNS[:-1])
    + f", CASE WHEN reason IS NULL THEN CAST({_duck_pick('Class')} AS INTEGER) END AS Class FROM r"
)
FEED_VALIDATE_QUARANTINE_SQL = FEED_VALIDATED_SQL
FEED_HEADER_CHECK_SQL = f"""
WITH l AS (
  SELECT file_name, line_no, line, lag(line) OVER (PARTITION BY file_name ORDER BY line_no) AS prev,
    first_value(line) OVER (PARTITION BY file_name ORDER BY line_no) AS hdr
  FROM card_feed_line
),
h AS (
  SELECT file_name, list_transform(string_split(line, ','), lambda f: CASE WHEN length(f) >= 2 AND
    starts_with(f, '"') AND ends_with(f, '"') THEN f[2:-2] ELSE f END) AS names
  FROM card_feed_line WHERE line_no = 1
),
c AS (
  SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (WHERE line_no > 1 AND length(line) = 0) AS empty_lines,
    count(*) FILTER (WHERE line_no > 1 AND length(line) > 0 AND line = hdr) AS repeated_headers,
    count(*) FILTER (WHERE line_no > 1 AND length(line) > 0 AND line <> hdr) AS data_lines,
    count(*) FILTER (WHERE length(line) > 0 AND line = prev) AS repeated_lines
  FROM l GROUP BY file_name
),
v AS (SELECT file_name, count(*) FILTER (WHERE NOT valid) AS invalid_lines FROM ({FEED_VALIDATED_SQL}) GROUP BY file_name)
SELECT file_name, n_lines, CAST(len(names) AS INTEGER) AS header_fields,
  coalesce(names[1:{len(FEED_COLUMNS)}] = {"[" + ", ".join(f"'{c}'" for c in FEED_COLUMNS) + "]"}, false) AS header_ok,
  array_to_string(names[{len(FEED_COLUMNS) + 1}:], ',') AS extra_columns,
  empty_lines, repeated_headers, data_lines, coalesce(invalid_lines, 0) AS invalid_lines, repeated_lines
FROM c JOIN h USING (file_name) LEFT JOIN v USING (file_name)
"""
