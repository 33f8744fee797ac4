"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ("enrollees", "primary_care", "hospital_claims", "secondary_codes", "membership_periods", "hospital_sites")


def duck(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if math.isnan(v):
            return None
        return str(int(v)) if v.is_integer() else repr(round(v, 6))
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return str(v.date()) if v == v.normalize() else str(v.to_pydatetime())
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        return str(v.date()) if v.time() == datetime.time() else str(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([_value(x) for x in v])
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    return str(v)


def canonical(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        out[c] = out[c].astype(object).map(_value)
    return out.sort_values(list(out.columns), na_position="first").reset_index(drop=True)


def assert_same_rows(spark_df, expected: pd.DataFrame, columns=None) -> None:
    got = spark_df.toPandas()
    if columns is not None:
        got, expected = got[list(columns)], expected[list(columns)]
    assert list(got.columns) == list(expected.columns)
    a, b = canonical(got), canonical(expected)
    if not a.equals(b):
        merged = a.merge(b, how="outer", indicator=True)
        diff = merged[merged["_merge"] != "both"]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; first differences:\n{diff.head(10).to_string()}")
