"""Row-set comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime
import decimal
import math

from pyspark.sql import DataFrame

from tests.conftest import duck

REL_TOL = 1e-9


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=1e-9)
    return a == b


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = duck(data_dir).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str, ordered: bool = False) -> None:
    """Assert ``df`` has the same columns and rows as ``sql`` on DuckDB."""
    cols, expected = sql_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    actual = rows_of(df)
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    for a, e in zip(actual, expected):
        assert all(_same(x, y) for x, y in zip(a, e)), (a, e)
