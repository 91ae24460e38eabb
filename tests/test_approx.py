"""Sketch-based queries stay within their stated error bounds."""

import math

import duckdb
import pytest

from plantline.plans import readings
from tests.helpers import data_folder


def rows(sql, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sensor_readings AS SELECT * FROM read_parquet('{folder}/sensor_readings.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_batches(spark, scale):
    folder = data_folder(scale)
    exact = dict(rows("SELECT entity, count(DISTINCT batch) FROM sensor_readings GROUP BY entity", folder))
    got = {r.entity: r.batches for r in readings.approx_distinct_batches(spark, folder).collect()}
    assert set(got) == set(exact)
    for e, n in exact.items():
        if n <= 100:
            assert got[e] == n
        else:
            assert abs(got[e] - n) <= 0.05 * n


def within_rank(sorted_values, value, target_rank, slack):
    lo = max(1, target_rank - slack)
    hi = min(len(sorted_values), target_rank + slack)
    return value in sorted_values[lo - 1:hi]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_value_quantiles(spark, scale):
    folder = data_folder(scale)
    groups = {}
    for e, s, v in rows("SELECT entity, signal, value FROM sensor_readings WHERE value IS NOT NULL", folder):
        groups.setdefault((e, s), []).append(v)
    got = readings.approx_value_quantiles(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.entity, r.signal)])
        n = len(vals)
        assert r["values"] == n
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert within_rank(vals, v, math.ceil(q * n), math.ceil(0.01 * n))


def test_approx_gap_threshold(spark):
    folder = data_folder("sf0.01")
    deltas = {}
    for e, d in rows(
        """SELECT entity, (time - lag(time) OVER (PARTITION BY entity ORDER BY time NULLS FIRST, source_file, line_no)) * 1000
           FROM sensor_readings""",
        folder,
    ):
        if d is not None:
            deltas.setdefault(e, []).append(d)
    got = readings.approx_gap_threshold(spark, folder).collect()
    assert {r.entity for r in got} == set(deltas)
    for r in got:
        vals = sorted(deltas[r.entity])
        n = len(vals)
        assert r.deltas == n and r.threshold_ns == 10 * r.median_delta_ns
        assert within_rank(vals, r.median_delta_ns, math.ceil(n / 2), math.ceil(0.01 * n))
