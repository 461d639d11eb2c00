"""Comparison of a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime
import glob
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, f"{v:.9g}")
    if isinstance(v, (Decimal, int)):
        d = Decimal(v)
        return (3, "0" if d == 0 else format(d.normalize(), "f"))
    if isinstance(v, datetime.datetime):
        return (4, v.isoformat())
    if isinstance(v, datetime.date):
        return (5, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (6, repr([_norm(x) for x in v]))
    return (7, str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df: DataFrame, data_dir: str, sql: str, columns: list[str] | None = None) -> None:
    """The Spark result and the DuckDB result hold the same multiset of rows."""
    got_rows = [tuple(r) for r in df.collect()]
    cols, want_rows = duck(data_dir, sql)
    if columns is not None:
        assert df.columns == columns, (df.columns, columns)
    assert df.columns == cols, (df.columns, cols)
    got, want = normalized(got_rows), normalized(want_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if got != want:
        diff = [(a, b) for a, b in zip(got, want) if a != b][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
