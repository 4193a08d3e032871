"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["homes", "rents", "area_codes", "listing_pages", "geocode_responses", "interest_rates",
          "index_close", "rate_downloads", "quote_feed"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def canon(rows):
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted((tuple(norm(x) for x in r) for r in rows),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def same_rows(df, con, sql: str):
    """Assert a DataFrame and a DuckDB query hold the same rows and column names."""
    rel = con.sql(sql)
    assert df.columns == rel.columns, (df.columns, rel.columns)
    got, exp = canon(df.collect()), canon(rel.fetchall())
    assert got == exp, (len(got), len(exp), [r for r in got if r not in exp][:3], [r for r in exp if r not in got][:3])
