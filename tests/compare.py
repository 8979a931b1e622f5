"""Helpers that run reference SQL in DuckDB and compare it with a DataFrame."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

from devpulse.sources.tables import ACTIVITY_TABLES

# Spark simple type names and the DuckDB type each must match.
SPARK_TO_DUCKDB = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
}


def duckdb_with_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in (*ACTIVITY_TABLES, "review_events"):
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """The DataFrame has the SQL result's columns, types and rows (any order)."""
    con = duckdb_with_tables(data_dir)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = rel.fetchall()
    types = [r[1] for r in con.execute(f"DESCRIBE {sql}").fetchall()]
    assert df.columns == names, (df.columns, names)
    spark_types = [SPARK_TO_DUCKDB.get(f.dataType.simpleString(), f.dataType.simpleString())
                   for f in df.schema.fields]
    assert spark_types == types, list(zip(names, spark_types, types))
    got = normalised_rows(df.collect())
    want = normalised_rows(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
