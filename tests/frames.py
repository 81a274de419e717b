"""Helpers to compare Spark results with SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


class Result:
    """Rows and column names of a DuckDB query, as Python values."""

    def __init__(self, columns: list[str], records: list[tuple]):
        self.columns = columns
        self.records = records

    def __len__(self) -> int:
        return len(self.records)


def duck(data_dir: str | Path, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(records, places: int = 6) -> Counter:
    out = Counter()
    for rec in records:
        out[tuple(_norm(v, places) for v in rec)] += 1
    return out


def spark_rows(df, places: int = 6) -> Counter:
    return rows([tuple(r) for r in df.collect()], places)


def _close(x, y, tol: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, tol) for a, b in zip(x, y))
    return x == y


def diff(spark_df, expected: Result, places: int = 6, tol: float = 1e-9) -> tuple[Counter, Counter]:
    """Rows only in the Spark result and rows only in the expected result.

    Floats are compared after rounding; leftovers are paired again with a relative
    tolerance, so a value on a rounding edge does not count as a difference.
    """
    cols = spark_df.columns
    assert expected.columns == cols, (expected.columns, cols)
    a = spark_rows(spark_df, places)
    b = rows(expected.records, places)
    extra, missing = a - b, b - a
    if extra and missing and sum(extra.values()) <= 5000:
        pool = list(missing.elements())
        left = Counter()
        for row in extra.elements():
            for i, cand in enumerate(pool):
                if _close(row, cand, max(tol, 1.5 * 10.0 ** -places)):
                    pool.pop(i)
                    break
            else:
                left[row] += 1
        extra, missing = left, Counter(pool)
    return extra, missing
