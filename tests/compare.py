"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "movements", "providers", "workbook_rows", "municipalities", "activity_outline", "occupations",
    "movement_types", "tourism_activities", "indicators", "series_responses", "movement_snapshots", "provider_snapshots",
)


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _sort_key(row: tuple) -> tuple:
    return tuple((0, "") if v is None else (1, round(v, 2)) if isinstance(v, float) else (2, str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-5)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql: str) -> None:
    cols, expected = rows_of_sql(con, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = rows_of_spark(df)
    ce, cg = Counter(expected), Counter(got)
    if ce == cg:
        return
    # Floats may differ in the last digits (summation order): compare sorted rows with a tolerance.
    se, sg = sorted(expected, key=_sort_key), sorted(got, key=_sort_key)
    if len(se) == len(sg) and all(_close(a, b) for a, b in zip(se, sg)):
        return
    missing = list((ce - cg).elements())[:5]
    extra = list((cg - ce).elements())[:5]
    raise AssertionError(
        f"rows differ: {len(got)} vs {len(expected)} expected; missing {missing}; unexpected {extra}"
    )
