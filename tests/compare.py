"""Comparing a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(data: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v))
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def spark_rows(df) -> list[tuple]:
    """Rows of a Spark DataFrame; timestamps read back in UTC."""
    out = []
    for r in df.collect():
        vals = []
        for v in r:
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                # Spark returns session-zone wall clock; sessions in tests use UTC.
                v = v.replace(tzinfo=dt.timezone.utc)
            if hasattr(v, "asDict"):
                v = v.asDict(recursive=True)
            if isinstance(v, list) and v and hasattr(v[0], "asDict"):
                v = [x.asDict(recursive=True) for x in v]
            vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = [tuple(_norm(v) for v in row) for row in rel.fetchall()]
    return cols, rows


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def assert_same(df, con, sql: str, check_columns: bool = True) -> int:
    cols, expected = duck_rows(con, sql)
    got = spark_rows(df)
    if check_columns:
        assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got_s, exp_s = sorted(got, key=_key), sorted(expected, key=_key)
    if got_s != exp_s:
        missing = [r for r in exp_s if r not in got_s][:5]
        extra = [r for r in got_s if r not in exp_s][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"missing {missing}; unexpected {extra}")
    return len(got)
