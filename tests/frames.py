"""Order-insensitive comparison of a Spark result with a pandas frame."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["invoice_lines", "stored_pages", "shop_responses", "category_trees", "holiday_responses"]


def _norm_value(v, digits: int):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float)):
        f = float(v)
        if abs(f) < 1e-9:
            return 0.0
        mag = math.floor(math.log10(abs(f)))
        return round(f, max(digits - 1 - mag, 0)) if mag < digits else float(f"{f:.{digits}g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm_value(v.asDict(), digits)
    return v


def normalized_rows(rows, columns, digits: int = 9):
    out = [tuple(_norm_value(r[c], digits) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def pandas_rows(pdf: pd.DataFrame):
    recs = pdf.to_dict("records")
    return recs


def assert_same_rows(spark_df, expected_pdf: pd.DataFrame, digits: int = 9):
    cols = list(spark_df.columns)
    assert [c.lower() for c in cols] == [c.lower() for c in expected_pdf.columns], \
        (cols, list(expected_pdf.columns))
    expected_pdf = expected_pdf.copy()
    expected_pdf.columns = cols
    got = normalized_rows(spark_rows(spark_df), cols, digits)
    want = normalized_rows(pandas_rows(expected_pdf), cols, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference:\n spark  {a}\n oracle {b}"


def duck(root: str):
    """DuckDB over the tables of one folder, each a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
