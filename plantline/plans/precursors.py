"""Jobs that measure how early warnings precede machine events.

Each function takes a Spark session and the folder holding the
``machine_events`` and ``model_predictions`` tables and returns a DataFrame;
``run_precursor_job`` also writes the detail and the summary as CSV.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from plantline.operators import precursors as P
from plantline.session import read_table, use_utc
from plantline.sinks.csv import write_csv


def _parts(spark: SparkSession, folder: str) -> P.PrecursorParts:
    use_utc(spark)
    events = read_table(spark, folder, "machine_events")
    preds = read_table(spark, folder, "model_predictions")
    return P.precursor_parts(P.inter_event_intervals(events), P.warnings(preds))


def inter_event_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Quiet intervals between consecutive events of each machine."""
    use_utc(spark)
    return P.inter_event_intervals(read_table(spark, folder, "machine_events"))


def precursor_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Each 'pre' warning with the event interval it falls in, full outer."""
    return P.precursor_detail(_parts(spark, folder))


def lead_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Lead-time summary per entity, labels and event time."""
    return P.lead_time_stats(P.precursor_detail(_parts(spark, folder)))


def lead_time_by_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine: intervals, detected, warnings, false alarms, mean first warning."""
    return P.lead_time_by_entity(_parts(spark, folder))


def missed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events that no warning preceded within their quiet interval."""
    return P.missed_events(_parts(spark, folder))


def unmatched_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Warnings inside no interval of their machine."""
    return P.unmatched_predictions(_parts(spark, folder))


def prediction_event_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F-score of the warnings per machine and overall."""
    return P.prediction_event_scores(P.lead_time_by_entity(_parts(spark, folder)))


def run_precursor_job(
    spark: SparkSession, folder: str, out: str, mode: str = "errorifexists"
) -> tuple[DataFrame, DataFrame]:
    """Write the detail rows and the event-time ordered summary as folders of
    header CSV parts, ``out/precursors`` and ``out/lead_time_stats``."""
    parts = _parts(spark, folder)
    detail = P.precursor_detail(parts)
    stats = P.lead_time_stats(detail)
    write_csv(detail, os.path.join(out, "precursors"), mode=mode)
    write_csv(stats, os.path.join(out, "lead_time_stats"), mode=mode)
    return detail, stats
