"""Helpers of the tests: the table folders, and the comparison of a Spark
result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = ["sensor_readings", "fleet_vehicles", "landed_lines", "page_totals",
               "page_attempts", "task_messages"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_query(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.value // 1000)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return int(dt.datetime(v.year, v.month, v.day, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def normalise(pdf: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in pdf.astype(object).where(pdf.notna(), None).itertuples(index=False):
        rows.append(tuple(_norm_value(v) for v in rec))
    return rows


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((2, 0.0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((0, round(float(v), 6), ""))
        else:
            out.append((1, 0.0, str(v)))
    return tuple(out)


def rows_match(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} != {len(b)}"
    sa, sb = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for ra, rb in zip(sa, sb):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) and isinstance(vb, (float, int)):
                if not math.isclose(va, float(vb), rel_tol=rel, abs_tol=1e-9):
                    return False, f"{ra} != {rb}"
            elif isinstance(vb, float) and isinstance(va, int):
                if not math.isclose(float(va), vb, rel_tol=rel, abs_tol=1e-9):
                    return False, f"{ra} != {rb}"
            elif va != vb:
                return False, f"{ra} != {rb}"
    return True, ""


def spark_rows(df) -> list[tuple]:
    return normalise(df.toPandas())


def assert_same(df, sql: str, folder: str, rel: float = 1e-9) -> None:
    """The Spark DataFrame and the DuckDB SQL give the same multiset of rows
    (floating point compared to ``rel``)."""
    expected = duck_query(sql, folder)
    got = df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    ok, msg = rows_match(normalise(got), normalise(expected), rel)
    assert ok, msg
