"""Incremental jobs over a stream of narrow readings.

The readings arrive as a stream of ``time, signal, entity, value, batch,
source_file, line_no`` rows in file order, over any number of micro-batches
and restarts.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantline.operators import readings as R
from plantline.operators.series import join_null_safe, with_previous
from plantline.session import materialize, use_utc
from plantline.streaming.common import (
    BATCH_COLUMN,
    next_version,
    path_exists,
    read_batches,
    read_current,
    upsert,
    write_batch,
)

READING_SCHEMA = (
    "time bigint, signal string, entity string, value double, batch bigint, "
    "source_file string, line_no bigint"
)
READING_COLUMNS = ["time", "signal", "entity", "value", "batch", "source_file", "line_no"]

DAY_MICROS = R.MICROS_PER_DAY
NO_DAY = -1


def reading_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Readings landing as Parquet files."""
    reader = spark.readStream.schema(READING_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _day(time: str = "time"):
    return F.coalesce(F.floor(F.col(time) / F.lit(DAY_MICROS)), F.lit(NO_DAY)).cast("long")


def _start(stream: DataFrame, process, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---- first occurrence of every key ----------------------------------------------


def start_dedup(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    keys: Sequence[str] = R.DEFAULT_KEYS,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the first arrival of every (time, signal, entity, batch) key.

    Every key ever emitted is kept in an index partitioned by the day of its
    time, so a repeat arriving months later is still recognised, while a
    micro-batch only reads the index days its own keys fall on. Inside a
    micro-batch the row first in file order wins. Rows go to ``out/rows``.
    """
    keys = list(keys)

    def process(batch: DataFrame, batch_id: int) -> None:
        firsts = R.deduplicate_readings(batch.select(*READING_COLUMNS), keys).withColumn("_day", _day())
        index_path = os.path.join(out, "index")
        days = [r[0] for r in firsts.select("_day").distinct().collect()]
        fresh = firsts
        if days and path_exists(spark, index_path):
            index_schema = firsts.select(*keys, "_day").schema.add(BATCH_COLUMN, "long")
            seen = (
                spark.read.schema(index_schema).parquet(index_path)
                .where(F.col("_day").isin(days) & (F.col(BATCH_COLUMN) < F.lit(batch_id)))
                .select(*keys)
            )
            fresh = join_null_safe(firsts, seen, keys, "left_anti")
        write_batch(fresh.select(*READING_COLUMNS), os.path.join(out, "rows"), batch_id)
        write_batch(fresh.select(*keys, "_day"), index_path, batch_id, ("_day",))

    return _start(reading_stream(spark, landing, max_files), process, checkpoint, available_now)


def dedup_rows(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, os.path.join(out, "rows"), READING_SCHEMA + ", batch_id bigint").select(
        *READING_COLUMNS
    )


# ---- daily coverage kept up to date ------------------------------------------------


COVERAGE_KEYS = ["entity", "signal", "day"]


def start_daily_coverage(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep readings per (entity, signal, UTC day) with first and last time.

    A streaming aggregation holds the running counts (late rows count in
    their own day); each micro-batch emits the groups it changed, which
    replace their rows in the versioned table ``out/coverage``.
    """
    use_utc(spark)
    stream = reading_stream(spark, landing, max_files)
    agg = R.daily_signal_coverage(stream)

    def process(batch: DataFrame, batch_id: int) -> None:
        upsert(spark, os.path.join(out, "coverage"), batch.select(*COVERAGE_KEYS, "rows", "first_time", "last_time"),
               COVERAGE_KEYS)

    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def daily_coverage_table(spark: SparkSession, out: str) -> DataFrame:
    schema = "entity string, signal string, day date, rows bigint, first_time bigint, last_time bigint"
    from pyspark.sql.types import _parse_datatype_string

    return read_current(spark, os.path.join(out, "coverage"), _parse_datatype_string(schema))


# ---- silence alerts -----------------------------------------------------------------


ALERT_COLUMNS = ["source_file", "line_no", "entity", "time", "delta_ns"]
STORE_SCHEMA = "source_file string, line_no bigint, entity string, time bigint, batch_id bigint, _day bigint"
DAYS_SCHEMA = "entity string, _day bigint, batch_id bigint"


def start_gap_alerts(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    threshold_ns: int = 3_600_000_000_000,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Alert on every reading that follows a silence of at least
    ``threshold_ns`` on its machine, late rows included.

    Timed readings are kept in a store partitioned by day. For every machine
    a micro-batch touches, the span from its earliest to its latest new
    reading, widened to the stored neighbours on both sides, is recomputed,
    and the alerts of that span replace the earlier ones; an alert a late
    reading disproves disappears. Alerts live in the versioned table
    ``out/alerts``.
    """
    use_utc(spark)
    store = os.path.join(out, "store")
    days_root = os.path.join(out, "days")
    alerts_root = os.path.join(out, "alerts")

    def process(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("time").isNotNull()).select(
            "source_file", "line_no", "entity", "time", _day().alias("_day")
        )
        write_batch(new, store, batch_id, ("_day",))
        write_batch(new.select("entity", "_day").distinct(), days_root, batch_id)
        # a row per machine, which every later step reads
        spans = materialize(new.groupBy("entity").agg(F.min("time").alias("_lo"), F.max("time").alias("_hi")))
        # days with stored readings next to each touched span, from the small day index
        days = spark.read.schema(DAYS_SCHEMA).parquet(days_root).select("entity", "_day").distinct()
        around = (
            spans.join(days, "entity")
            .groupBy("entity")
            .agg(
                F.max(F.when(F.col("_day") < F.floor(F.col("_lo") / DAY_MICROS), F.col("_day"))).alias("_d0"),
                F.min(F.when(F.col("_day") > F.floor(F.col("_hi") / DAY_MICROS), F.col("_day"))).alias("_d1"),
                F.min(F.floor(F.col("_lo") / DAY_MICROS)).alias("_dlo"),
                F.max(F.floor(F.col("_hi") / DAY_MICROS)).alias("_dhi"),
            )
            .agg(
                F.min(F.coalesce("_d0", "_dlo")).alias("first_day"),
                F.max(F.coalesce("_d1", "_dhi")).alias("last_day"),
            )
            .collect()
        )
        if not around or around[0]["first_day"] is None:
            return
        first_day, last_day = around[0]["first_day"], around[0]["last_day"]
        stored = (
            spark.read.schema(STORE_SCHEMA).parquet(store)
            .where(F.col("_day").between(first_day, last_day))
            .drop(BATCH_COLUMN, "_day")
        )
        mine = stored.join(spans, "entity")
        # nearest stored neighbours outside the span bound the recomputation
        neighbours = mine.groupBy("entity").agg(
            F.max(F.when(F.col("time") < F.col("_lo"), F.col("time"))).alias("_prev"),
            F.min(F.when(F.col("time") > F.col("_hi"), F.col("time"))).alias("_next"),
        )
        bounds = spans.join(neighbours, "entity", "left").select(
            "entity",
            F.coalesce("_prev", "_lo").alias("_from"),
            F.coalesce("_next", "_hi").alias("_to"),
            "_lo",
        )
        bounds = materialize(bounds)  # else the store is read again for each use
        window = mine.drop("_lo", "_hi").join(bounds, "entity").where(
            (F.col("time") >= F.col("_from")) & (F.col("time") <= F.col("_to"))
        )
        paired = with_previous(
            window.select("source_file", "line_no", "entity", "time", "_lo", "_to"),
            by=["entity"], time="time", tiebreak=["source_file", "line_no"], carry=["time"], prefix="_p_",
        )
        recomputed = paired.where(F.col("time") >= F.col("_lo")).withColumn(
            "delta_ns", ((F.col("time") - F.col("_p_time")) * F.lit(1000)).cast("long")
        )
        fresh = recomputed.where(F.col("delta_ns") >= F.lit(threshold_ns)).select(*ALERT_COLUMNS)
        ranges = bounds.select("entity", "_lo", "_to")
        current = read_current(spark, alerts_root, fresh.schema)
        kept = current.join(ranges, "entity", "left").where(
            F.col("_lo").isNull() | (F.col("time") < F.col("_lo")) | (F.col("time") > F.col("_to"))
        ).select(*ALERT_COLUMNS)
        kept.unionByName(fresh).write.mode("errorifexists").parquet(next_version(spark, alerts_root))

    return _start(reading_stream(spark, landing, max_files), process, checkpoint, available_now)


def gap_alerts(spark: SparkSession, out: str) -> DataFrame:
    schema = "source_file string, line_no bigint, entity string, time bigint, delta_ns bigint"
    from pyspark.sql.types import _parse_datatype_string

    return read_current(spark, os.path.join(out, "alerts"), _parse_datatype_string(schema))
