"""One narrow series from all plant sources, and what it shows before events."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.plans.plc_logs import ingest_plc_logs, plc_rejected_rows
from plantline.plans.readings import deduplicate_readings
from plantline.plans.tag_files import ingest_tag_files, rejected_lines
from plantline.plans.wide_history import prepare_wide_history, quarantine_rows
from plantline.session import read_table, use_utc
from plantline.sinks.csv import write_csv
from plantline.sinks.files import write_by_entity

HOURS_BEFORE = 6


def build_plant_series(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of PLC logs, per-tag exports and kiln history in one table.

    Of readings with equal entity, signal and time, the one with the smallest
    file path and line number stays, so a repeated export changes nothing.
    """
    plc = ingest_plc_logs(spark, folder).select(
        "entity", F.col("var_name").alias("signal"), "time", F.col("var_value").alias("value"),
        F.lit("plc").alias("source"), "file_path", "line_no",
    )
    tags = ingest_tag_files(spark, folder).select(
        "entity", "signal", F.col("timestamp").alias("time"), "value", F.lit("tag").alias("source"), "file_path", "line_no"
    )
    wide = prepare_wide_history(spark, folder)
    signals = [n for n, kind in wide.dtypes if kind == "double"]
    history = wide.unpivot(["entity", "time", "file_path", "line_no"], signals, "signal", "value").select(
        "entity", "signal", "time", "value", F.lit("history").alias("source"), "file_path", "line_no"
    )
    readings = plc.unionByName(tags).unionByName(history).where("value is not null and signal is not null")
    first = F.min(F.struct("file_path", "line_no", "value", "source")).alias("first")
    return readings.groupBy("entity", "signal", "time").agg(first).select(
        "entity", "signal", "time", "first.value", "first.source", "first.file_path", "first.line_no"
    )


def signals_before_events(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each signal in the hours before each kind of event, and its usual mean.

    Readings and events meet on the machine and a time bucket as long as the
    searched span, so a reading is compared with the events of two buckets.
    """
    use_utc(spark)
    span = HOURS_BEFORE * 3_600_000_000
    readings = deduplicate_readings(spark, folder).where("time is not null and signal is not null and value is not null")
    readings = readings.select(F.lower("entity").alias("machine"), "signal", "time", "value")
    usual = readings.groupBy("machine", "signal").agg(F.avg("value").alias("usual"))
    events = read_table(spark, folder, "machine_events").select(
        F.lower("entity").alias("machine"), F.unix_micros("time").alias("at"), F.col("value").alias("event")
    ).distinct()
    bucket = F.floor(F.col("at") / span)
    near = events.withColumn("bucket", F.explode(F.array(bucket - 1, bucket)))
    pairs = readings.withColumn("bucket", F.floor(F.col("time") / span)).join(near, ["machine", "bucket"]).where(
        (F.col("time") < F.col("at")) & (F.col("time") >= F.col("at") - span)
    )
    # by event first: few rows are left to count distinct events over
    by_event = pairs.groupBy("machine", "at", "event", "signal").agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n"))
    return by_event.join(usual, ["machine", "signal"]).groupBy("event", "signal").agg(
        F.count(F.lit(1)).alias("events"), F.sum("n").alias("readings"),
        (F.sum("total") / F.sum("n")).alias("mean_before"),
        (F.sum(F.col("usual") * F.col("n")) / F.sum("n")).alias("mean_usual"),
    )


# ---- the job that writes ------------------------------------------------------


def rejected_plant_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines of all three sources: ``source, file_path, line_no, line, reason``."""
    use_utc(spark)
    tags = rejected_lines(read_table(spark, folder, "tag_file_lines"), read_table(spark, folder, "signal_map"))
    parts = {"plc": plc_rejected_rows(spark, folder), "tag": tags, "history": quarantine_rows(spark, folder)}
    plc, tag, history = (
        rows.select(F.lit(source).alias("source"), "file_path", "line_no", "line", "reason") for source, rows in parts.items()
    )
    return plc.unionByName(tag).unionByName(history)


def run_series_job(spark: SparkSession, folder: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Join all plant sources and write under ``out``:

    * ``series/folder=<machine>/``: the readings of each machine (CSV);
    * ``rejected/``: the rejected lines of all sources with their reason (CSV).
    """
    series = build_plant_series(spark, folder)
    rejected = rejected_plant_lines(spark, folder)
    write_by_entity(series, os.path.join(out, "series"), "entity")
    write_csv(rejected, os.path.join(out, "rejected"))
    return series, rejected
