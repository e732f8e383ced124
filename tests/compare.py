"""Comparing a Spark result with the same question answered by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("quake_features", "raw_documents", "fetch_log", "known_sources", "known_types", "feed_responses", "cities")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    """Spark rows equal DuckDB rows (as multisets unless ``ordered``)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [
            tuple(_norm(v) for v in r) for r in expected
        ]
    else:
        g, e = normalised(got), normalised(expected)
        assert len(g) == len(e), (len(g), len(e))
        for a, b in zip(g, e):
            assert a == b, (a, b)
