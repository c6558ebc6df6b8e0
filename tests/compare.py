"""Helpers that compare a Spark result with a DuckDB query as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["visits", "bookings", "visit_lines", "terms"]


def data_dir(scale: str) -> str:
    """Folder of one test scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or ``odd``.

    The root folder comes from ``TEST_DATA_DIR``; there is no default. The
    small copy with nulls and repeats sits next to the scales.
    """
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    return list(df.columns), Counter(tuple(_norm(v) for v in r) for r in rows)


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


def assert_same(df, con, sql: str, ordered_columns: bool = True) -> int:
    """Assert that ``df`` and ``sql`` return the same bag of rows; return the count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    if ordered_columns:
        assert s_cols == d_cols, (s_cols, d_cols)
    else:
        assert sorted(s_cols) == sorted(d_cols), (s_cols, d_cols)
        idx = [d_cols.index(c) for c in s_cols]
        d_rows = Counter({tuple(r[i] for i in idx): n for r, n in d_rows.items()})
    missing = d_rows - s_rows
    extra = s_rows - d_rows
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
    return sum(s_rows.values())
