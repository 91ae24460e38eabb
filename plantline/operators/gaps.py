"""Sampling intervals and sampling gaps of time series.

A reading *ends a gap* when the time since the previous reading of its
series is at least a threshold, by default ten times the series' (lower)
median sampling interval. Deltas are in nanoseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.operators.series import (
    DEFAULT_ROWS_PER_BUCKET,
    approx_median,
    join_null_safe,
    lower_median,
    with_previous,
)

DEFAULT_FACTOR = 10

# Stand-ins of a gap that are made together.
STAND_INS_AT_ONCE = 10_000


def time_deltas(
    df: DataFrame,
    by: Sequence[str] = ("entity",),
    time: str = "time",
    tiebreak: Sequence[str] = ("source_file", "line_no"),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    name: str = "delta_ns",
) -> DataFrame:
    """Add the nanoseconds since the previous reading of the same series.

    Rows are ordered by time (NULL times first), then ``tiebreak``. The delta
    is NULL on a series' first row, on rows with NULL time and on the row
    right after a NULL time (which is the first timed row). ``time`` is epoch
    microseconds or a timestamp.
    """
    timed = df.where(F.col(time).isNotNull())
    untimed = df.where(F.col(time).isNull()).withColumn(name, F.lit(None).cast("long"))
    is_ts = df.schema[time].dataType.typeName().startswith("timestamp")
    micros = (lambda c: F.unix_micros(F.col(c).cast("timestamp"))) if is_ts else (lambda c: F.col(c))
    paired = with_previous(
        timed, by=by, time=time, tiebreak=tiebreak, carry=[time], rows_per_bucket=rows_per_bucket,
        prefix="_prev_",
    )
    prev = f"_prev_{time}"
    delta = F.when(
        F.col(prev).isNotNull(), (micros(time) - micros(prev)) * F.lit(1000)
    ).cast("long")
    timed_out = paired.withColumn(name, delta).drop(prev, "has_prev")
    return timed_out.unionByName(untimed)


def gap_threshold(
    deltas: DataFrame,
    by: Sequence[str] = ("entity",),
    delta: str = "delta_ns",
    factor: int = DEFAULT_FACTOR,
    exact: bool = True,
) -> DataFrame:
    """Per series: the number of deltas, the median delta and the threshold.

    ``exact`` gives the lower median (the smallest delta with at least half
    of the deltas at or below it); otherwise an approximate median from a
    quantile sketch. Series without deltas give no row.
    """
    if exact:
        med = lower_median(deltas, by, delta, name="median_delta_ns")
    else:
        med = approx_median(deltas, by, delta).withColumnRenamed("median", "median_delta_ns")
    return med.select(
        *by,
        F.col("n").alias("deltas"),
        F.col("median_delta_ns").cast("long").alias("median_delta_ns"),
        (F.col("median_delta_ns") * F.lit(factor)).cast("long").alias("threshold_ns"),
    )


def find_gaps(
    deltas: DataFrame,
    thresholds: DataFrame,
    by: Sequence[str] = ("entity",),
    delta: str = "delta_ns",
) -> DataFrame:
    """Rows whose delta is at least their series' threshold: the rows that
    end a gap. Nothing is filled. The threshold table is one row per series."""
    t = thresholds.select(*by, "threshold_ns")
    if by:
        joined = join_null_safe(deltas, t, list(by))
    else:
        # a single threshold row: broadcasting it is bounded
        one = F.lit(1).alias("_one")
        joined = deltas.select("*", one).join(F.broadcast(t.select("*", one)), "_one").drop("_one")
    return joined.where(F.col(delta).isNotNull() & (F.col(delta) >= F.col("threshold_ns")))


def filter_gap_band(
    deltas: DataFrame, maximum_ns: int, lo: float = 0.2, hi: float = 0.8, delta: str = "delta_ns"
) -> DataFrame:
    """Keep deltas in ``[lo * maximum_ns, hi * maximum_ns]``, both ends
    included; ``maximum_ns`` is given, not computed."""
    return deltas.where(
        F.col(delta).isNotNull()
        & (F.col(delta) >= F.lit(lo * maximum_ns))
        & (F.col(delta) <= F.lit(hi * maximum_ns))
    )


def fill_gaps(
    readings: DataFrame,
    by: Sequence[str] = ("entity", "signal"),
    time: str = "time",
    value: str = "value",
    tiebreak: Sequence[str] = ("source_file", "line_no"),
    factor: int = DEFAULT_FACTOR,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Fill sampling gaps of each series with stand-in readings.

    A gap is found as in ``find_gaps`` with the series' exact median
    interval. Inside a gap, stand-ins are placed every median interval after
    the reading that opens it, strictly before the reading that closes it,
    with values interpolated linearly between the two readings. The output is
    ``by, time, value, filled``: every original timed reading (filled false)
    plus the stand-ins (filled true). Times are epoch microseconds.

    Long gaps are cut into stretches of ``STAND_INS_AT_ONCE`` stand-ins, which are
    dealt over the tasks, so a year of silence is not filled in one row.
    """
    base = readings.select(*by, time, value, *tiebreak).where(F.col(time).isNotNull())
    paired = with_previous(
        base, by=by, time=time, tiebreak=tiebreak, carry=[time, value], rows_per_bucket=rows_per_bucket,
        prefix="_p_",
    )
    paired = paired.withColumn("_d", (F.col(time) - F.col(f"_p_{time}")) * F.lit(1000))
    med = lower_median(paired.where(F.col("_d").isNotNull()), by, "_d", name="_med")
    gaps = (
        join_null_safe(paired, med.select(*by, "_med"), list(by))
        .where((F.col("_med") > 0) & (F.col("_d") >= F.col("_med") * F.lit(factor)))
    )
    step = (F.col("_med") / F.lit(1000)).cast("long")
    t0 = F.col(f"_p_{time}")
    v0 = F.col(f"_p_{value}")
    stretch = step * F.lit(STAND_INS_AT_ONCE)
    stretches = gaps.where(t0 + step < F.col(time)).select(
        *by,
        t0.alias("_t0"),
        F.col(time).alias("_t1"),
        v0.alias("_v0"),
        F.col(value).alias("_v1"),
        step.alias("_step"),
        F.explode(F.sequence(t0 + step, F.col(time) - F.lit(1), stretch)).alias("_start"),
    )
    tasks = readings.sparkSession.sparkContext.defaultParallelism
    end = F.least(F.col("_t1") - F.lit(1), F.col("_start") + F.col("_step") * F.lit(STAND_INS_AT_ONCE - 1))
    stand_in = stretches.repartition(tasks, *by, "_start").select(
        *by, "_t0", "_t1", "_v0", "_v1", F.explode(F.sequence("_start", end, F.col("_step"))).alias(time)
    )
    frac = (F.col(time) - F.col("_t0")) / (F.col("_t1") - F.col("_t0"))
    stand_in = stand_in.select(
        *by,
        F.col(time),
        (F.col("_v0") + (F.col("_v1") - F.col("_v0")) * frac).alias(value),
        F.lit(True).alias("filled"),
    )
    originals = base.select(*by, time, value, F.lit(False).alias("filled"))
    return originals.unionByName(stand_in)
