"""Stored test tables and comparison of results."""

from __future__ import annotations

import os

import duckdb

TABLES = ["orders_raw", "customers_raw", "customers_earlier_raw", "refunds_raw", "shop_lines", "text_lines", "documents"]


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_dir(), scale)


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir(scale)}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_rows(rows) -> list[tuple]:
    """Rows as sorted tuples, doubles rounded, so results compare as multisets."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)
