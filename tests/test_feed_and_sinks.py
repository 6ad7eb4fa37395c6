"""Raw feed parsing, quarantine, header checks and the file sinks."""

import os

import pytest
from imbalab.sources.feed import FEED_COLUMNS, header_check, read_feed_strings, validate_feed, write_validated

HEADER = ",".join(f'"{c}"' for c in FEED_COLUMNS)


def _line(time="10", v="0.5", amount="12.5", cls='"0"', n=28):
    return ",".join([time] + [v] * n + [amount, cls])


@pytest.fixture()
def feed(spark):
    # Made-up feed lines for the test, with deliberately damaged lines.
    a = [
        HEADER,
        _line(),
        "",
        _line(time="123.0", v=" 1e-3 "),
        _line(v="n/a"),
        _line(cls='"2"'),
        _line(n=27),
        HEADER,
        _line(),
        _line(v="NaN", cls='"1"') + "\r",
        _line(v=""),
    ]
    b = [HEADER + ',"Currency"', _line() + ",EUR", _line()]
    rows = [("a.csv", i + 1, x) for i, x in enumerate(a)] + [("b.csv", i + 1, x) for i, x in enumerate(b)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_read_strings_keeps_text_and_drops_headers_and_empty_lines(feed):
    rows = {(r["file_name"], r["line_no"]): r for r in read_feed_strings(feed).collect()}
    assert len(rows) == 8 + 2
    assert rows[("a.csv", 4)]["V1"] == " 1e-3 " and rows[("a.csv", 2)]["Class"] == "0"
    assert rows[("a.csv", 7)]["Class"] is None and rows[("a.csv", 11)]["V1"] is None
    assert rows[("a.csv", 10)]["Class"] == '"1"\r'


def test_validation_reasons_and_values(feed):
    rows = {(r["file_name"], r["line_no"]): r for r in validate_feed(feed).collect()}
    assert rows[("a.csv", 4)]["valid"] and rows[("a.csv", 4)]["V1"] == 0.001 and rows[("a.csv", 4)]["Time"] == 123.0
    assert rows[("a.csv", 5)]["reason"] == "bad_number" and rows[("a.csv", 5)]["Time"] is None
    assert rows[("a.csv", 6)]["reason"] == "bad_class"
    assert rows[("a.csv", 7)]["reason"] == "field_count"
    assert rows[("a.csv", 10)]["valid"] and rows[("a.csv", 10)]["Class"] == 1
    assert rows[("a.csv", 11)]["valid"] and rows[("a.csv", 11)]["V1"] is None
    assert rows[("b.csv", 2)]["valid"] and rows[("b.csv", 3)]["reason"] == "field_count"


def test_header_check_counts(feed):
    rows = {r["file_name"]: r for r in header_check(feed).collect()}
    a, b = rows["a.csv"], rows["b.csv"]
    assert (a["n_lines"], a["empty_lines"], a["repeated_headers"], a["data_lines"]) == (11, 1, 1, 8)
    assert a["n_lines"] == 1 + a["empty_lines"] + a["repeated_headers"] + a["data_lines"]
    assert a["invalid_lines"] == 3 and a["header_ok"] and a["extra_columns"] == ""
    assert b["header_fields"] == 32 and b["extra_columns"] == "Currency" and b["header_ok"]


def test_rewriting_the_same_files_adds_nothing_twice(feed, spark, scratch_dir):
    validated = validate_feed(feed, with_line=True)
    for _ in range(2):
        good, bad = write_validated(validated, scratch_dir)
    assert spark.read.parquet(good).count() == validated.where("valid").count()
    assert spark.read.parquet(bad).count() == validated.where("NOT valid").count()


def test_number_before_a_line_terminator_is_quarantined(spark):
    from imbalab.sources.feed import FEED_COLUMNS, validate_feed

    # Made-up line: the first component ends with a next-line character.
    values = ["0", "1.5\x85", *["0.1"] * 28, '"0"']
    rows = [("f", 1, ",".join(f'"{c}"' for c in FEED_COLUMNS)), ("f", 2, ",".join(values))]
    got = validate_feed(spark.createDataFrame(rows, "file_name string, line_no long, line string")).collect()
    assert [(r.valid, r.reason) for r in got] == [(False, "bad_number")]


def test_jobs_over_two_folders_keep_apart(spark):
    from imbalab.sources.workspace import job_dir

    assert job_dir(spark, "profile", "/a/x") == job_dir(spark, "profile", "/a/x/") != job_dir(spark, "profile", "/a/y")
