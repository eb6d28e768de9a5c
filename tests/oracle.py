"""Order-insensitive comparison of a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if hasattr(v, "strftime"):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _rows(pdf: pd.DataFrame):
    out = []
    for rec in pdf.astype(object).itertuples(index=False):
        out.append(tuple(_norm(None if (not hasattr(x, "__len__") or isinstance(x, str)) and pd.isna(x) else x)
                         for x in rec))
    return sorted(out, key=repr)


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in ("invoice_lines", "recommend_requests"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.sql(sql).df()


def assert_same(df, data_dir: str, sql: str) -> None:
    got, want = df.toPandas(), run_sql(data_dir, sql)
    assert list(got.columns) == list(want.columns)
    assert _rows(got) == _rows(want)
