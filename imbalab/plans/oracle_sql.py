"""Helpers that write DuckDB SQL text for cross-check queries kept beside the jobs.

The cross-check SQL states what a job returns in another engine's terms, so the
tests can compare the Spark plan with an independent computation.
"""

from __future__ import annotations


def duck_bround3(e: str) -> str:
    """DuckDB text rounding ``e`` half to even at three decimals, NaN kept."""
    d = f"CAST(CAST({e} AS VARCHAR) AS DECIMAL(38,20))"
    return (
        f"(CASE WHEN ({e}) IS NULL THEN NULL WHEN isnan({e}) OR isinf({e}) THEN ({e}) "
        f"ELSE CAST(CAST(CAST(CASE WHEN abs({d}) % 0.002 = 0.0005 THEN {d} - sign({d}) * 0.0005 "
        f"ELSE round({d}, 3) END AS DECIMAL(38,3)) AS VARCHAR) AS DOUBLE) END)"
    )


def duck_uniform(salt: str, key: str) -> str:
    """DuckDB text of the keyed uniform draw ``u(salt, key)``."""
    return f"(('0x' || substr(md5('{salt}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"


def duck_dedupe(table: str = "card_txn") -> str:
    """DuckDB text of the first delivery per transaction (a derived table)."""
    return (
        f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts) AS _rn "
        f"FROM {table}) WHERE _rn = 1)"
    )


def duck_continuous_profile(source: str, columns: list[str], group: str | None = None) -> str:
    """DuckDB text of the 13-metric continuous profile of ``columns`` in ``source``."""
    g = f"{group}, " if group else ""
    gsel = f"{group}, " if group else ""
    part = f"PARTITION BY {g}variableName"
    cols = ", ".join(columns)
    r = duck_bround3
    return f"""
WITH long AS (
  SELECT {gsel}variableName, CAST(x AS DOUBLE) AS x
  FROM (SELECT {gsel}{cols} FROM {source}) UNPIVOT INCLUDE NULLS (x FOR variableName IN ({cols}))
),
ranked AS (
  SELECT {gsel}variableName, x, row_number() OVER ({part} ORDER BY x) AS rn, count(*) OVER ({part}) AS n
  FROM long WHERE x IS NOT NULL
),
q AS (
  SELECT {gsel}variableName,
    max(CASE WHEN rn = greatest(1, ceil(0.25 * n)) THEN x END) AS p25,
    max(CASE WHEN rn = greatest(1, ceil(0.5 * n)) THEN x END) AS p50,
    max(CASE WHEN rn = greatest(1, ceil(0.75 * n)) THEN x END) AS p75
  FROM ranked GROUP BY ALL
),
mu AS (SELECT {gsel}variableName, avg(x) AS mu FROM long GROUP BY ALL),
cm AS (
  SELECT {gsel}variableName, avg(power(x - mu, 2)) AS c2, avg(power(x - mu, 3)) AS c3, avg(power(x - mu, 4)) AS c4
  FROM long JOIN mu USING ({g}variableName) GROUP BY ALL
),
m AS (
  SELECT {gsel}variableName, min(x) AS mn, max(x) AS mx, avg(x) AS mean, count(x) AS cnt,
    count(*) FILTER (WHERE x IS NULL OR isnan(x)) AS miss, stddev_samp(x) AS sd, var_samp(x) AS var, sum(x) AS s
  FROM long GROUP BY ALL
)
SELECT {gsel}m.variableName, {r('mn')} AS min, {r('mx')} AS max, {r('mean')} AS mean, cnt AS count,
  miss AS missingValues, {r('sd')} AS standardDev, {r('var')} AS variance, {r('s')} AS sum,
  {r('CASE WHEN c2 = 0 THEN NULL ELSE c3 / power(c2, 1.5) END')} AS skewness,
  {r('CASE WHEN c2 = 0 THEN NULL ELSE c4 / (c2 * c2) - 3 END')} AS kurtosis, {r('p25')} AS percentile25, {r('p50')} AS median,
  {r('p75')} AS percentile75
FROM m LEFT JOIN q USING ({g}variableName) LEFT JOIN cm USING ({g}variableName)
"""


def duck_corr_pairs(source: str, columns: list[str]) -> str:
    """DuckDB text of Pearson r for every ordered pair, nulls dropped per pair."""
    cols = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in columns)
    names = ", ".join(columns)
    return f"""
WITH t AS (SELECT row_number() OVER () AS _rid, {cols} FROM {source}),
long AS (SELECT _rid, var, x FROM t UNPIVOT INCLUDE NULLS (x FOR var IN ({names})))
SELECT a.var AS var1, b.var AS var2,
  CASE WHEN regr_sxx(b.x, a.x) * regr_syy(b.x, a.x) = 0 THEN NULL
       ELSE regr_sxy(b.x, a.x) / sqrt(regr_sxx(b.x, a.x) * regr_syy(b.x, a.x)) END AS r
FROM long a JOIN long b USING (_rid)
GROUP BY a.var, b.var
"""


def duck_corr_matrix(source: str, columns: list[str]) -> str:
    """DuckDB text of the square correlation table, rounded half to even."""
    pairs = duck_corr_pairs(source, columns)
    sel = ", ".join(f"max(CASE WHEN var2 = '{c}' THEN {duck_bround3('r')} END) AS {c}" for c in columns)
    return f"SELECT var1 AS variableName, {sel} FROM ({pairs}) GROUP BY var1"
