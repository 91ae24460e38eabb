"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "entity_map",
    "signal_map",
    "plc_log_lines",
    "plc_extract",
    "history_lines",
    "tag_file_lines",
    "sensor_readings",
    "machine_events",
    "model_predictions",
    "tag_catalog",
    "plc_tree_lines",
    "csv_files",
    "csv_file_lines",
]


def data_folder(scale: str) -> str:
    """Folder of the tables at a scale, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, exact_floats=False):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v if exact_floats else float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, exact_floats) for x in v)
    return v


def norm_rows(rows, exact_floats=False) -> Counter:
    return Counter(tuple(_norm(x, exact_floats) for x in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _split(row):
    exact = tuple(x if not isinstance(x, float) else None for x in row)
    floats = tuple(x for x in row if isinstance(x, float))
    return exact, floats


def _same_within_tolerance(got: Counter, want: Counter) -> bool:
    """Multisets equal when floats may differ in their last bits."""
    groups: dict = {}
    for rows, sign in ((got, 1), (want, -1)):
        for row, n in rows.items():
            exact, floats = _split(row)
            groups.setdefault(exact, ([], []))[0 if sign == 1 else 1].extend([floats] * n)
    for a, b in groups.values():
        if len(a) != len(b):
            return False
        for x, y in zip(sorted(a), sorted(b)):
            if not all(math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-9) for p, q in zip(x, y)):
                return False
    return True


def assert_same_rows(df, folder: str, sql: str, columns: list[str] | None = None):
    """The DataFrame holds exactly the rows of the SQL, as a multiset."""
    cols, expected = duckdb_rows(folder, sql)
    if columns is not None:
        assert cols == columns, (cols, columns)
    assert df.columns == cols, (df.columns, cols)
    got_rows = spark_rows(df)
    got = norm_rows(got_rows)
    want = norm_rows(expected)
    if got != want and not _same_within_tolerance(norm_rows(got_rows, True), norm_rows(expected, True)):
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected;\n"
            f"unexpected: {extra}\nmissing: {missing}"
        )
