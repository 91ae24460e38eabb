"""Jobs over the narrow ``sensor_readings`` table of a folder.

Each function takes a Spark session and the folder of tables and returns the
result DataFrame; the ``run_*`` jobs also write their outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.operators import gaps as G
from plantline.operators import readings as R
from plantline.session import materialize, read_table, use_utc
from plantline.sinks.csv import write_csv

# Names given to the time-shifted copies of the busiest machine.
REPLICA_NAMES = ("replica-1", "replica-2", "replica-3")

# One hour in nanoseconds: the band maximum of the interval filter.
HOUR_NS = 3_600_000_000_000


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "sensor_readings")


def signal_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, missing values, value range, mean and time span per machine signal."""
    return R.signal_value_profile(_readings(spark, folder))


def daily_signal_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per machine, signal and UTC day with first and last time."""
    return R.daily_signal_coverage(_readings(spark, folder))


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, start, end, duration and signal count per machine batch."""
    return R.batch_summary(_readings(spark, folder))


def entity_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and first and last time in file order per machine."""
    return R.entity_stats(_readings(spark, folder))


def busiest_entity(spark: SparkSession, folder: str) -> DataFrame:
    """The machine with the most rows."""
    return R.busiest_entity(_readings(spark, folder))


def deduplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per (time, signal, machine, batch), the first in file order."""
    return R.deduplicate_readings(_readings(spark, folder))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before and after removing repeated keys."""
    return R.duplicate_report(_readings(spark, folder))


def pivot_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Wide table: one row per (time, machine, batch), one column per signal."""
    return R.pivot_signals(_readings(spark, folder))


def extract_batch_table(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-marker signals pivoted per (machine, batch, time)."""
    return R.extract_batch_table(_readings(spark, folder))


def replicate_busiest_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Time-shifted copies of the busiest machine under new names."""
    return R.replicate_entity(_readings(spark, folder), REPLICA_NAMES)


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per machine signal."""
    return R.approx_value_quantiles(_readings(spark, folder))


def approx_distinct_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct batches per machine."""
    return R.approx_distinct_batches(_readings(spark, folder))


_DELTA_COLUMNS = ["source_file", "line_no", "entity", "time", "delta_ns"]


def _deltas(spark: SparkSession, folder: str) -> DataFrame:
    return G.time_deltas(_readings(spark, folder).select("source_file", "line_no", "entity", "time"))


def time_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Nanoseconds since the machine's previous reading, for every reading."""
    return _deltas(spark, folder).select(*_DELTA_COLUMNS)


def gap_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine: ten times the lower median sampling interval."""
    return G.gap_threshold(_deltas(spark, folder))


def gaps_per_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that end a gap longer than their machine's threshold."""
    # the deltas feed both the thresholds and the gap filter
    d = materialize(_deltas(spark, folder))
    return G.find_gaps(d, G.gap_threshold(d)).select(*_DELTA_COLUMNS, "threshold_ns")


def approx_gap_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine threshold from an approximate median interval."""
    return G.gap_threshold(_deltas(spark, folder), exact=False)


def approx_gaps_per_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that end a gap, with approximate per-machine thresholds."""
    d = materialize(_deltas(spark, folder))
    return G.find_gaps(d, G.gap_threshold(d, exact=False)).select(*_DELTA_COLUMNS)


def detect_sampling_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that end a gap when the whole table is one series."""
    r = _readings(spark, folder).select("source_file", "line_no", "entity", "time")
    d = materialize(G.time_deltas(r.where(F.col("time").isNotNull()), by=()))
    return G.find_gaps(d, G.gap_threshold(d, by=()), by=()).select(*_DELTA_COLUMNS)


def filter_gap_band(spark: SparkSession, folder: str, maximum_ns: int = HOUR_NS) -> DataFrame:
    """Sampling intervals between 20% and 80% of one hour."""
    return G.filter_gap_band(_deltas(spark, folder), maximum_ns).select(*_DELTA_COLUMNS)


def fill_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading plus interpolated stand-ins inside each series' gaps."""
    return G.fill_gaps(_readings(spark, folder))


def run_dedup_job(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> DataFrame:
    """Write the de-duplicated readings as one header CSV folder."""
    df = R.deduplicate_readings(_readings(spark, folder))
    write_csv(df, out, mode=mode)
    return df


def run_pivot_job(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> DataFrame:
    """Write the wide table as one header CSV folder."""
    df = R.pivot_signals(_readings(spark, folder))
    write_csv(df, out, mode=mode)
    return df


def run_batch_table_job(
    spark: SparkSession, folder: str, out: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write the batch-marker table as one header CSV folder."""
    df = R.extract_batch_table(_readings(spark, folder))
    write_csv(df, out, mode=mode)
    return df


def run_replication_job(
    spark: SparkSession,
    folder: str,
    out: str,
    names: Sequence[str] = REPLICA_NAMES,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write the copies as a narrow CSV with columns time, signal, entity, value."""
    df = R.replicate_entity(_readings(spark, folder), names)
    write_csv(df.select("time", "signal", "entity", "value"), out, mode=mode)
    return df
