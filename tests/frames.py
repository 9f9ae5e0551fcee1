"""Comparing query results as multisets of rows, with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

from gridledger.sources.tables import SCHEMAS


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if hasattr(value, "tolist"):
        return tuple(value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    return value


def _rows(records: list[tuple]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in records]

    def key(row):
        return tuple(
            (0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (2, str(v))
            for v in row
        )

    return sorted(rows, key=key)


def spark_rows(df) -> list[tuple]:
    return _rows([tuple(r) for r in df.collect()])


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, _rows(rel.fetchall())


def close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def diff_rows(left: list[tuple], right: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two sorted row lists; empty when they match."""
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} != {len(right)}")
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(close(x, y) for x, y in zip(a, b)):
            problems.append(f"row {i}: {a} != {b}")
            if len(problems) >= limit:
                break
    return problems
