"""Helpers to compare a Spark result with the same analysis stated in SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb
import pandas as pd

INPUT_TABLES = ("patients", "encounters", "conditions", "medications", "vital_signs", "alert_events",
                "delivery_log", "csv_landing", "dx_codes", "care_routes", "discharges")


def sql_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in INPUT_TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}/**/*.parquet', union_by_name=true)"
                        if path.is_dir() else f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if hasattr(v, "item"):
        return _value(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    return v


def rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_value(v) for v in rec) for rec in frame[columns].astype(object).itertuples(index=False)]
    return sorted(out, key=repr)


def assert_same_rows(spark_frame: pd.DataFrame, sql_frame: pd.DataFrame) -> None:
    columns = list(spark_frame.columns)
    assert columns == list(sql_frame.columns), (columns, list(sql_frame.columns))
    left, right = rows(spark_frame, columns), rows(sql_frame, columns)
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from SQL"
    mismatched = [(a, b) for a, b in zip(left, right) if a != b]
    assert not mismatched, f"{len(mismatched)} rows differ, first: {mismatched[:3]}"
