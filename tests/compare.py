"""Order-free comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("survey_responses", "indicator_facts", "indicator_payloads", "country_regions", "indicator_codes", "feed_pages")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def _close(a, b, tol, unit=None) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol, unit) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        if abs(a - b) <= tol * max(1.0, abs(a), abs(b)):
            return True
        # A mean within 1e-9 of a rounding tie may round either way: one unit apart.
        return unit is not None and isinstance(a, float) and abs(abs(a - b) - unit) <= 1e-9
    return a == b


def assert_same_rows(spark_df, expected_cols, expected_rows, tol=1e-9, columns_in_order=True, unit=None):
    got_cols = spark_df.columns
    if columns_in_order:
        assert got_cols == list(expected_cols), (got_cols, expected_cols)
    else:
        assert sorted(got_cols) == sorted(expected_cols), (got_cols, expected_cols)
    order = [got_cols.index(c) for c in expected_cols]
    got = [tuple(_norm(r[i]) for i in order) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected_rows]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e, tol, unit)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
