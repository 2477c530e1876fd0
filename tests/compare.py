"""Helpers to compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    """Runs ``sql`` in DuckDB with one view per Parquet table of ``base_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def _exact_part(row) -> tuple:
    return tuple("<float>" if isinstance(v, float) else v for v in row)


def _float_part(row) -> tuple:
    return tuple(v for v in row if isinstance(v, float))


def _close(a: tuple, b: tuple, rel: float) -> bool:
    for x, y in zip(a, b):
        if math.isnan(x) or math.isnan(y):
            if not (math.isnan(x) and math.isnan(y)):
                return False
        elif not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
            return False
    return True


def same_with_tolerance(left: list[tuple], right: list[tuple], rel: float) -> bool:
    """Multiset equality where floats compare within a relative tolerance."""
    if len(left) != len(right):
        return False
    groups: dict = {}
    for side, rows in ((0, left), (1, right)):
        for row in rows:
            key = repr(_exact_part(row))
            groups.setdefault(key, ([], []))[side].append(_float_part(row))
    for a, b in groups.values():
        if len(a) != len(b):
            return False
        for x, y in zip(sorted(a), sorted(b)):
            if not _close(x, y, rel):
                return False
    return True


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, base_dir: str, digits: int = 9) -> None:
    """The Spark DataFrame and the SQL give the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, base_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    left, right = normalise(s_rows, 15), normalise(d_rows, 15)
    exact_l = [tuple(_norm(v, 17) for v in r) for r in s_rows]
    exact_r = [tuple(_norm(v, 17) for v in r) for r in d_rows]
    if not same_with_tolerance(exact_l, exact_r, 10.0 ** (1 - digits)):
        only_spark = list((left - right).elements())[:5]
        only_duck = list((right - left).elements())[:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows; "
            f"only in spark: {only_spark}; only in sql: {only_duck}"
        )
