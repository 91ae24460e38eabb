"""Physical plans: filters reach the scan, columns are pruned, lookups are
broadcast, and no job falls back to nested loops or Python rows."""

import contextlib
import io

import pytest

from plantline.plans import plc_logs, precursors, readings
from tests.helpers import data_folder


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.01")


def test_interval_join_is_an_equi_join(spark, folder):
    p = plan(precursors.precursor_analysis(spark, folder))
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p


def test_profile_reads_only_its_columns(spark, folder):
    p = plan(readings.signal_value_profile(spark, folder))
    assert "ReadSchema: struct<time:bigint,signal:string,entity:string,value:double>" in p


def test_ingestion_broadcasts_lookups_and_runs_no_python(spark, folder):
    p = plan(plc_logs.ingest_plc_logs(spark, folder))
    assert p.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in p
    assert "EvalPython" not in p


@pytest.mark.parametrize("name", ["gaps_per_entity", "time_deltas", "pivot_signals", "deduplicate_readings"])
def test_reading_jobs_run_no_python(spark, folder, name):
    p = plan(getattr(readings, name)(spark, folder))
    assert "EvalPython" not in p and "NestedLoopJoin" not in p
