"""Comparison helpers for tests."""

from __future__ import annotations

import math

import duckdb

TABLES = ["adlog", "adlog_lines", "app_dict_lines", "app_store"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the ad tables of ``data_dir`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), "" if x is None else str(_norm(x))) for x in row)


def same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> str | None:
    """None when the two multisets of rows agree (floats within ``rel``); else a message."""
    if len(actual) != len(expected):
        return f"row counts differ: {len(actual)} vs {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for x, y in zip(a, e):
        if len(x) != len(y):
            return f"widths differ: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return f"{x} vs {y}"
                    continue
                if math.isnan(u) or math.isnan(v):
                    if not (math.isnan(u) and math.isnan(v)):
                        return f"{x} vs {y}"
                    continue
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-9):
                    return f"{x} vs {y}"
            elif u != v:
                return f"{x} vs {y}"
    return None


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
