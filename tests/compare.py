"""Compare a Spark result with a DuckDB reference result, row for row."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

EXPORTS = ("caregiver_file", "caregiver_reload", "carelog_file", "carelog_reload")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in EXPORTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        if isinstance(a, dt.datetime) != isinstance(b, dt.datetime):
            a = a.date() if isinstance(a, dt.datetime) else a
            b = b.date() if isinstance(b, dt.datetime) else b
        return a == b
    return a == b


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in frame[columns].itertuples(index=False)]


def _sort_key(row):
    return tuple((v is None, str(type(v)), str(v) if not isinstance(v, (int, float)) else v)
                 if not isinstance(v, (int, float)) or isinstance(v, bool)
                 else (False, "num", round(float(v), 6)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False,
                     rel: float = 1e-9, key: list[str] | None = None) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    cols = list(actual.columns)
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        if key:
            idx = [cols.index(k) for k in key]
            a = sorted(a, key=lambda r: tuple(str(r[i]) for i in idx))
            e = sorted(e, key=lambda r: tuple(str(r[i]) for i in idx))
        else:
            a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, va, ve in zip(cols, ra, re_):
            assert _same(va, ve, rel), f"row {i} column {c}: {va!r} != {ve!r}\n{ra}\n{re_}"
