"""Profiles, de-duplication and reshaping of a narrow reading series.

A narrow series has one reading per row: ``time`` (epoch microseconds),
``signal``, ``entity`` (the machine), ``value`` and usually ``batch``, plus
``source_file`` and ``line_no`` that give the file order. "First in file
order" always means the smallest ``(source_file, line_no)``.

Everything here is a grouped aggregate with map-side partial aggregation, so
one machine holding a large share of the rows only adds rows to partial
buffers, never a whole group to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILE_ORDER = ("source_file", "line_no")

DEFAULT_KEYS = ("time", "signal", "entity", "batch")

# Signal columns of the wide layout of the injection-molding and extrusion lines.
WIDE_SIGNALS = (
    "temp_zone1",
    "temp_zone2",
    "melt_pressure",
    "screw_rpm",
    "motor_current",
    "torque",
    "vacuum",
    "cooling_flow",
    "line_speed",
    "die_temp",
    "batch_start",
    "batch_end",
    "recipe_id",
    "operator_shift",
)

# Signals that mark production batches.
BATCH_MARKERS = ("batch_start", "batch_end", "recipe_id")

MICROS_PER_DAY = 86_400_000_000


def file_order(order: Sequence[str] = FILE_ORDER) -> Column:
    return F.struct(*[F.col(c) for c in order])


def signal_value_profile(readings: DataFrame) -> DataFrame:
    """Rows, missing values, value range and mean, and time span per
    (entity, signal)."""
    return readings.groupBy("entity", "signal").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def utc_day(micros: Column | str) -> Column:
    """Calendar day (UTC) of an epoch-microsecond time, independent of the
    session zone."""
    m = F.col(micros) if isinstance(micros, str) else micros
    return F.date_from_unix_date(F.floor(m / F.lit(MICROS_PER_DAY)).cast("int"))


def daily_signal_coverage(readings: DataFrame) -> DataFrame:
    """Readings per (entity, signal, UTC day) with first and last time."""
    return (
        readings.where(F.col("time").isNotNull())
        .groupBy("entity", "signal", utc_day("time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def batch_summary(readings: DataFrame) -> DataFrame:
    """Rows, start, end, duration, signal count and missing values per
    (entity, batch)."""
    out = readings.groupBy("entity", "batch").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.count_distinct("signal").alias("signals"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )
    return out.select(
        "entity",
        "batch",
        "rows",
        "start_time",
        "end_time",
        ((F.col("end_time") - F.col("start_time")) / F.lit(1_000_000.0)).alias("duration_s"),
        "signals",
        "null_values",
    )


def _line(order: Sequence[str]) -> Column:
    """Place of a row in its file; a missing one comes first."""
    return F.coalesce(F.col(order[-1]).cast("long"), F.lit(-(2**63)))


def entity_stats(readings: DataFrame, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Row count and the first and last time in file order per entity.

    First and last are the times of the timed rows that come first and last
    in file order, not the minimum and maximum time. Rows are first summed up per
    entity and file, which takes numbers only and so needs no sort; file names are
    compared between the sums.
    """
    files = list(order[:-1])
    timed = F.when(F.col("time").isNotNull(), _line(order))
    per_file = readings.groupBy("entity", *files).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min_by("time", timed).alias("_first"),
        F.min(timed).alias("_first_line"),
        F.max_by("time", timed).alias("_last"),
        F.max(timed).alias("_last_line"),
    )
    first = F.when(F.col("_first_line").isNotNull(), file_order([*files, "_first_line"]))
    last = F.when(F.col("_last_line").isNotNull(), file_order([*files, "_last_line"]))
    return per_file.groupBy("entity").agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
        F.min_by("_first", first).alias("first_time"),
        F.max_by("_last", last).alias("last_time"),
    )


def busiest_entity(readings: DataFrame, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """The entity with the most rows; a tie goes to the one seen first in
    file order. One row: entity, rows."""
    files = list(order[:-1])
    per_file = readings.groupBy("entity", *files).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(_line(order)).alias("_line")
    )
    counts = per_file.groupBy("entity").agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"), F.min(file_order([*files, "_line"])).alias("_first")
    )
    return counts.orderBy(F.col("rows").desc(), F.col("_first").asc()).limit(1).select("entity", "rows")


def deduplicate_readings(
    readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, order: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """One row per key, the first in file order; NULL keys equal each other.

    Done as a grouped ``min`` over (file order, other columns), which Spark
    pre-aggregates before the shuffle. Running it twice changes nothing.
    """
    cols = readings.columns
    rest = [c for c in cols if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_first")
    out = readings.groupBy(*keys).agg(best)
    return out.select(*[F.col(k) for k in keys], *[F.col("_first")[c].alias(c) for c in list(order) + rest]).select(
        *cols
    )


def duplicate_report(readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Rows before and after removing repeated keys (one row)."""
    per_key = readings.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    return per_key.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
    )


def pivot_signals(
    readings: DataFrame,
    signals: Sequence[str] = WIDE_SIGNALS,
    keys: Sequence[str] = ("time", "entity", "batch"),
    order: Sequence[str] = FILE_ORDER,
) -> DataFrame:
    """Narrow to wide: one row per key, one column per listed signal.

    A signal column takes the value of the group's first row (file order) of
    that signal, NULL value included; NULL when the group has none. Rows of
    other signals only create their group. Passing the signal list keeps the
    plan free of a pre-pass over the data and of oddly named columns.
    """
    firsts = [
        F.min_by("value", F.when(F.col("signal") == F.lit(s), file_order(order))).alias(s)
        for s in signals
    ]
    return readings.groupBy(*keys).agg(*firsts)


def extract_batch_table(
    readings: DataFrame, markers: Sequence[str] = BATCH_MARKERS, order: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Pick the batch-marker signals and pivot them to one row per
    (entity, batch, time)."""
    picked = readings.where(F.col("signal").isin(list(markers)) & F.col("time").isNotNull())
    return pivot_signals(picked, markers, keys=("entity", "batch", "time"), order=order)


def replicate_entity(
    readings: DataFrame,
    new_entities: Sequence[str],
    shift_micros: int = 100 * MICROS_PER_DAY,
    source: DataFrame | None = None,
    order: Sequence[str] = FILE_ORDER,
) -> DataFrame:
    """Time-shifted copies of one entity's series under new names.

    The source is the busiest entity unless ``source`` (a one-row frame with
    an ``entity`` column) is given. ``first`` and ``last`` are the times of
    its timed rows first and last in file order. Copy ``i`` (1-based
    position in ``new_entities``) moves ``t`` to ``t + i * shift``; when that
    passes ``last`` it is wrapped once to ``t' - last + first``. Only the
    copies are returned; rows with NULL time are skipped.
    """
    src = source if source is not None else busiest_entity(readings, order)
    # the source frame is a single row, so broadcasting it is bounded
    chosen = F.broadcast(src.select("entity"))
    rows = readings.join(chosen, "entity").where(F.col("time").isNotNull())
    bounds = entity_stats(rows, order).select(
        "entity", F.col("first_time").alias("_first"), F.col("last_time").alias("_last")
    )
    names = F.array(*[F.lit(n) for n in new_entities])
    copies = rows.join(F.broadcast(bounds), "entity").select(
        "*", F.posexplode(names).alias("_pos", "_name")
    )
    shifted = F.col("time") + (F.col("_pos") + 1) * F.lit(shift_micros)
    wrapped = F.when(shifted > F.col("_last"), shifted - F.col("_last") + F.col("_first")).otherwise(shifted)
    return copies.select(
        F.col("_name").alias("entity"),
        wrapped.alias("time"),
        "signal",
        "value",
        "batch",
        "source_file",
        "line_no",
    )


def approx_value_quantiles(
    readings: DataFrame, quantiles: Sequence[float] = (0.05, 0.5, 0.95), accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles of each (entity, signal)'s values.

    Each returned value is one of the group's values whose rank lies within
    ``n/accuracy`` of the exact rank; the sketch merges across tasks.
    """
    names = [f"p{int(round(q * 100)):02d}" for q in quantiles]
    out = (
        readings.where(F.col("value").isNotNull())
        .groupBy("entity", "signal")
        .agg(
            F.count(F.lit(1)).alias("values"),
            F.percentile_approx("value", list(quantiles), accuracy).alias("_q"),
        )
    )
    return out.select("entity", "signal", "values", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_batches(readings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct batches per entity from an HLL sketch.

    The sketch keeps exact coupons while it is small, so counts up to a few
    hundred are exact; beyond that the relative error is about
    ``1.04 / sqrt(2 ** lg_config_k)`` (0.8% by default).
    """
    return readings.groupBy("entity").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("batch", lg_config_k)).alias("batches")
    )
