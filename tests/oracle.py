"""Comparing a job's result with its SQL definition run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from geovisits.schemas import TABLES

TABLE_NAMES = sorted(TABLES)


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def diff(expected, got, digits: int = 9, show: int = 5) -> str:
    e, g = normalise(expected, digits), normalise(got, digits)
    if e == g:
        return ""
    missing = list((e - g).elements())[:show]
    extra = list((g - e).elements())[:show]
    return (
        f"expected {sum(e.values())} rows, got {sum(g.values())}; "
        f"missing {missing}; unexpected {extra}"
    )
