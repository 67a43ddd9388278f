"""Comparing a Spark result with DuckDB SQL over the same extracts."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

from wardstar.model import RAW_TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in [*RAW_TABLES, "ed_decision"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return con


def _when(v: dt.datetime) -> str:
    return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return _when(v.to_pydatetime())
    if isinstance(v, dt.datetime):
        return _when(v)
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if type(v).__module__ == "numpy":
        return v.item()
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b, rel=1e-6) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_same(spark_df, sql: str, root: str, rel: float = 1e-6) -> None:
    got_pdf = spark_df.toPandas()
    exp_pdf = duck(root).execute(sql).df()
    assert list(got_pdf.columns) == list(exp_pdf.columns), (list(got_pdf.columns), list(exp_pdf.columns))
    got, exp = rows(got_pdf), rows(exp_pdf)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), f"row differs:\n got {g}\n exp {e}"
