"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("product", "sku_sales", "calendar", "published_revenue", "product_feed", "build_requests")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def _cell(v):
    """A comparable form of one value; null and NaN both become None, since
    pandas cannot tell them apart in float columns."""
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        return int(v) if float(v).is_integer() else round(float(v), 4)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, dt.datetime):
        return _cell(pd.Timestamp(v))
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted((tuple(_cell(x) for x in rec) for rec in df[columns].itertuples(index=False, name=None)), key=repr)


def assert_same(spark_df, tables_dir: str, sql: str, ignore: tuple[str, ...] = ()) -> int:
    """Rows of ``spark_df`` equal the rows of ``sql`` as multisets (floats to 4 places)."""
    got = spark_df.toPandas()
    want = duck(tables_dir, sql)
    cols = [c for c in spark_df.columns if c not in ignore]
    assert list(want.columns) == list(spark_df.columns), (list(want.columns), spark_df.columns)
    a, b = rows(got, cols), rows(want, cols)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
    return len(a)
