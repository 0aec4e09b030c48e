"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

from arrearage.schemas import SOURCE_NAMES


def norm(value):
    if value is None:
        return "\0null"
    if isinstance(value, Decimal):
        return "d:" + format(value.normalize(), "f")
    if isinstance(value, bool):
        return "b:" + str(value)
    if isinstance(value, (int, float)):
        return "d:" + format(Decimal(value).normalize(), "f")
    if isinstance(value, dt.datetime):
        return "t:" + value.isoformat()
    if isinstance(value, dt.date):
        return "t:" + value.isoformat()
    return "s:" + str(value)


def rows_of(df) -> list[tuple]:
    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SOURCE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, sorted(tuple(norm(v) for v in r) for r in cur.fetchall())


def assert_same(spark_df, folder: str, sql: str) -> None:
    names, expected = duckdb_rows(folder, sql)
    assert spark_df.columns == names
    got = rows_of(spark_df)
    missing = [r for r in expected if r not in set(got)][:5]
    extra = [r for r in got if r not in set(expected)][:5]
    assert got == expected, f"{len(got)} vs {len(expected)} rows; missing {missing}; extra {extra}"
