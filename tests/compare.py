"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("sales_history", "batch_files", "batch_lines", "feed_messages", "form_requests", "file_contract")

SPARK_TO_DUCK = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR",
                 "boolean": "BOOLEAN", "date": "DATE", "timestamp": "TIMESTAMP WITH TIME ZONE",
                 "binary": "BLOB", "array<string>": "VARCHAR[]", "array<double>": "DOUBLE[]"}


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    rel = con.sql(sql)
    return rel.columns, [str(t) for t in rel.types], rel.fetchall()


def _norm(v, places: int = 6):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def same_rows(spark_df, data_dir: str, sql: str) -> tuple[bool, str]:
    cols, types, duck_rows = duck(data_dir, sql)
    if cols != spark_df.columns:
        return False, f"columns differ: {spark_df.columns} vs {cols}"
    spark_types = [SPARK_TO_DUCK.get(f.dataType.simpleString(), f.dataType.simpleString())
                   for f in spark_df.schema.fields]
    if spark_types != types:
        return False, f"types differ: {spark_types} vs {types}"
    a = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return False, f"first difference: {x} vs {y}"
    return True, ""
