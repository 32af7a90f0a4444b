"""Order-insensitive comparison of a Spark result with DuckDB SQL."""

from __future__ import annotations

import math

import duckdb

TABLES = ("hospital_general", "complications_deaths", "feed_pages", "region_grants", "hospital_arrivals", "measure_arrivals")
# Generated surrogate keys: their values are open, so they are left out.
OPEN_COLUMNS = {"hospital_key", "diagnosis_key", "encounter_key"}


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def normalized(cols, rows, keep):
    idx = [cols.index(c) for c in keep]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=_sort_key)


def compare(df, folder: str, sql: str) -> tuple[bool, str]:
    """True when both sides hold the same rows (floats to a relative 1e-9)."""
    spark_cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    duck_cols, duck_rows = duckdb_rows(folder, sql)
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        return False, f"columns differ: {spark_cols} vs {duck_cols}"
    keep = [c for c in spark_cols if c not in OPEN_COLUMNS]
    a = normalized(spark_cols, spark_rows, keep)
    b = normalized(duck_cols, duck_rows, keep)
    if len(a) != len(b):
        return False, f"{len(a)} vs {len(b)} rows"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"first difference: spark {x} duckdb {y}"
    return True, f"{len(a)} rows match"
