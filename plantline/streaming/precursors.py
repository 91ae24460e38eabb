"""Warnings matched to machine events while both arrive as streams.

Events and predictions land in two folders in any interleaving. One query
reads both and stores every micro-batch under its batch id. A detail row
(see ``plantline.operators.precursors``) can only be written once nothing
that arrives later can change it:

* with ``lateness`` set, input is taken to arrive at most that long after
  the newest time seen in both streams; an interval whose event time is
  older than that mark is then final, and its matched pairs and its
  missed-event row are written in the batch that passes the mark;
* everything else (newer intervals, warnings that match nothing, and whatever
  an event that came later than that has changed) is written by ``finish`` once
  both inputs are complete.

Rows are never retracted. The union of all written rows is the full detail; an
event later than ``lateness`` can only add to it what was written too early.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from plantline.operators import precursors as P
from plantline.session import use_utc
from plantline.streaming.common import BATCH_COLUMN, path_exists, read_batches, write_batch

EVENT_SCHEMA = "entity string, time timestamp, `end` timestamp, value string"
PREDICTION_SCHEMA = "entity string, time timestamp, value string"


def _stores(out: str) -> tuple[str, str, str, str]:
    return (
        os.path.join(out, "events"),
        os.path.join(out, "predictions"),
        os.path.join(out, "marks"),
        os.path.join(out, "emitted"),
    )


def start_precursor_matching(
    spark: SparkSession,
    events_landing: str,
    predictions_landing: str,
    out: str,
    checkpoint: str,
    lateness: dt.timedelta | None = None,
    label: str = "pre",
    available_now: bool = True,
) -> StreamingQuery:
    """Start matching streaming warnings to streaming events (see module)."""
    use_utc(spark)
    ev_path, pr_path, marks_path, emitted_path = _stores(out)
    events = spark.readStream.schema(EVENT_SCHEMA).parquet(events_landing).select(
        F.lit("event").alias("kind"), "entity", "time", "end", "value"
    )
    preds = spark.readStream.schema(PREDICTION_SCHEMA).parquet(predictions_landing).select(
        F.lit("prediction").alias("kind"), "entity", "time", F.lit(None).cast("timestamp").alias("end"), "value"
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("kind") == "event").drop("kind"), ev_path, batch_id)
        write_batch(
            batch.where(F.col("kind") == "prediction").drop("kind", "end"), pr_path, batch_id
        )
        if lateness is None:
            return
        ev = _read(spark, ev_path, EVENT_SCHEMA)
        pr = _read(spark, pr_path, PREDICTION_SCHEMA)
        newest = ev.agg(F.max("time")).collect()[0][0], pr.agg(F.max("time")).collect()[0][0]
        if newest[0] is None or newest[1] is None:
            return
        mark = min(newest) - lateness
        before = None
        if path_exists(spark, marks_path):
            prev = (
                spark.read.parquet(marks_path)
                .where(F.col(BATCH_COLUMN) < F.lit(batch_id))
                .agg(F.max("mark"))
                .collect()[0][0]
            )
            before = prev
        if before is not None and mark <= before:
            return
        final = _final_between(ev, pr, before, mark, label)
        write_batch(final, emitted_path, batch_id)
        mark_row = spark.createDataFrame([(mark,)], "mark timestamp")
        write_batch(mark_row, marks_path, batch_id)

    union = events.unionByName(preds)
    writer = union.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _final_between(ev: DataFrame, pr: DataFrame, before, mark, label: str) -> DataFrame:
    """Detail rows of the intervals whose event time is in (before, mark].

    Only the events after ``before`` are paired, plus, per machine, the
    events at its last time up to ``before`` (one of them precedes the first
    new interval); only the warnings that can fall in those intervals are
    read.
    """
    upto = ev.where(F.col("time") <= F.lit(mark))
    if before is None:
        window = upto
    else:
        last = (
            upto.where(F.col("time") <= F.lit(before))
            .groupBy("entity")
            .agg(F.max("time").alias("_last"))
        )
        tied = upto.join(last, "entity").where(F.col("time") == F.col("_last")).drop("_last")
        window = upto.where(F.col("time") > F.lit(before)).unionByName(tied)
    intervals = P.inter_event_intervals(window)
    if before is not None:
        intervals = intervals.where(F.col("e1") > F.lit(before))
    earliest = intervals.agg(F.min("e0")).collect()[0][0]
    warnings = P.warnings(pr, label).where(F.col("time") <= F.lit(mark))
    if earliest is not None:
        warnings = warnings.where(F.col("time") > F.lit(earliest))
    else:
        warnings = warnings.where(F.lit(False))
    parts = P.precursor_parts(intervals, warnings)
    return P.precursor_detail(parts).where(F.col("event_time").isNotNull())


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_batches(spark, path, schema).select(*[c.split()[0].strip("`") for c in schema.split(", ")])


def finish(spark: SparkSession, out: str, label: str = "pre") -> DataFrame:
    """Write the rows not written yet, once both inputs are complete, and
    return every detail row written by the stream."""
    use_utc(spark)
    ev_path, pr_path, _, emitted_path = _stores(out)
    detail = P.precursor_analysis(_read(spark, ev_path, EVENT_SCHEMA), _read(spark, pr_path, PREDICTION_SCHEMA), label)
    rest = detail
    if path_exists(spark, emitted_path):
        rest = detail.exceptAll(read_batches(spark, emitted_path, detail.schema).select(detail.columns))
    rest.write.mode("overwrite").parquet(os.path.join(out, "final"))
    return stream_detail(spark, out, detail.schema)


def stream_detail(spark: SparkSession, out: str, schema: StructType | None = None) -> DataFrame:
    """All detail rows written so far (early and final)."""
    _, _, _, emitted_path = _stores(out)
    reader = spark.read.schema(schema) if schema else spark.read
    final = reader.parquet(os.path.join(out, "final"))
    if path_exists(spark, emitted_path):
        final = read_batches(spark, emitted_path, final.schema).select(*P.DETAIL_COLUMNS).unionByName(
            final.select(*P.DETAIL_COLUMNS)
        )
    return final.select(*P.DETAIL_COLUMNS)
