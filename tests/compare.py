"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = (
    "app_booking", "app_bookingmodificationlog", "app_bookingfare", "app_bookingassigndetail",
    "settlements_driverearning", "auth_user", "app_cancellationlog", "app_bookingsummary",
    "dispatch_broadcastbooking", "dispatch_incentivebookingbroadcast", "booking_impression",
    "dispatch_bookingarea", "dispatch_driverlocation",
)


def duckdb_rows(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return int(v)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in row) for row in df[columns].astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple(_sort_key(x) for x in r))


def _sort_key(x):
    if x is None:
        return (2, 0.0, "")
    if isinstance(x, (int, float)) and not isinstance(x, bool):
        return (0, round(float(x), 6), "")
    return (1, 0.0, str(x))


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Multiset equality of rows, columns matched by name and order."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    columns = list(got.columns)
    g, e = _rows(got, columns), _rows(expected, columns)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for i, (rg, re_) in enumerate(zip(g, e)):
        if not all(_same(x, y, rel) for x, y in zip(rg, re_)):
            raise AssertionError(f"row {i} differs:\n spark  {rg}\n duckdb {re_}")
