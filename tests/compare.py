"""Comparing a Spark job's rows with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = ("input_tags", "limits_tags", "units", "issued", "recom_implemented", "advice_links", "gain_history", "tag_registry",
          "documents", "labels")


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "__float__") and not isinstance(v, (datetime, date)):
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 2):020.2f}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol + 1e-9 * abs(b)
    return a == b


def diff_rows(left: list[tuple], right: list[tuple], ordered: bool = False, tol: float = 1.01e-4) -> list[str]:
    """Differences between two row multisets (or sequences when ``ordered``); empty when equal."""
    left = [tuple(_norm(v) for v in r) for r in left]
    right = [tuple(_norm(v) for v in r) for r in right]
    if len(left) != len(right):
        return [f"row count {len(left)} != {len(right)}"]
    if not ordered:
        left = sorted(left, key=_sort_key)
        right = sorted(right, key=_sort_key)
    problems = []
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) > 5:
                break
    return problems
