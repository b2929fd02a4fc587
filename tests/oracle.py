"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("collections", "tweet_lines", "tweet_stream", "score_lines",
          "relevance_store", "verdicts", "web_pages")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return "\x1f".join("\x00" if v is None else str(v) for v in value)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return _norm(value.tolist())
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, bool):
        return value
    return value


def normalise(rows, columns):
    out = []
    for row in rows:
        out.append(tuple(_norm(row[c]) for c in columns))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df):
    return [r.asDict() for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def assert_same(spark_df, con, sql, columns=None):
    columns = columns or spark_df.columns
    left = normalise(spark_rows(spark_df), columns)
    right = normalise(duck_rows(con, sql), columns)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    mismatches = [(a, b) for a, b in zip(left, right) if a != b]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
