"""How early the model's warnings precede real machine events.

An *interval* is the quiet time before an event: from the end of the previous
event of the same machine to the start of this one. A warning (a prediction
with the chosen label) counts for an interval when it falls inside it,
``e0 < time <= e1``. The detail table keeps matched pairs, warnings that match
nothing (false alarms) and intervals that no warning matched (missed events),
as a full outer join would.

The join is done on (machine, block of time). Blocks are a day long, two days,
four and so on; an interval is cut into the fewest blocks that cover its days,
so ten years give tens of rows. A warning lies in one block of each length, and
an interval's blocks don't overlap, so each (warning, interval) pair is met
exactly once.
Unmatched rows are found by anti joins on the row values, so repeated rows
stay repeated without row ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.functions.cells import minutes_between
from plantline.operators.series import DEFAULT_ROWS_PER_BUCKET, with_previous
from plantline.session import materialize

# Length of the shortest time blocks of the interval join, in microseconds (one day).
DEFAULT_BUCKET_MICROS = 86_400_000_000

# Blocks are up to 2 ** LONGEST_BLOCK times as long, more than all time.
LONGEST_BLOCK = 62

DETAIL_COLUMNS = ["entity", "pred_time", "event_time", "minutes_before", "prediction", "event"]


def inter_event_intervals(
    events: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Pair each event with the previous event of the same exact entity.

    Events are ordered by time, then end, then label (NULLs first). Every
    event but the first of its entity gives ``entity, value, e0, e1``: the
    label of this event, the previous event's end and this event's time.
    """
    ev = events.select("entity", "time", "end", "value").where(
        F.col("time").isNotNull() & F.col("entity").isNotNull()
    )
    paired = with_previous(
        ev,
        by=["entity"],
        time="time",
        tiebreak=["end", "value"],
        carry=["end"],
        rows_per_bucket=rows_per_bucket,
    )
    return paired.where("has_prev").select(
        "entity", "value", F.col("prev_end").alias("e0"), F.col("time").alias("e1")
    )


def warnings(predictions: DataFrame, label: str = "pre") -> DataFrame:
    """Predictions whose label is exactly ``label`` (case matters)."""
    return predictions.where(F.col("value") == F.lit(label)).select("entity", "time", "value")


@dataclass
class PrecursorParts:
    """The pieces of the warning/interval full outer join."""

    matched: DataFrame  # one row per (warning, interval) pair
    lonely_warnings: DataFrame  # warnings that match no interval
    missed_intervals: DataFrame  # intervals that no warning matched
    warnings: DataFrame
    intervals: DataFrame


def time_blocks(first: str, last: str) -> Column:
    """The fewest blocks that cover the buckets from ``first`` to ``last``, and no others.

    Block ``_b`` of ``_length`` n holds the buckets from ``_b * 2**n`` to the next
    block. Of each length, only the outermost blocks inside the range can be
    needed: an odd one at its start, an even one at its end.
    """
    return F.expr(
        f"""
        filter(flatten(transform(
          transform(sequence(0, {LONGEST_BLOCK}), n -> struct(
            n, -shiftright(-{first}, n) AS low, shiftright({last} + 1, n) - 1 AS high)),
          s -> array(
            struct(s.n AS _length, if(s.low <= s.high AND s.low % 2 != 0, s.low, NULL) AS _b),
            struct(s.n AS _length, if(s.low <= s.high AND s.high % 2 = 0, s.high, NULL) AS _b))
        )), block -> block._b IS NOT NULL)
        """
    )


def precursor_parts(
    intervals: DataFrame, preds: DataFrame, bucket_micros: int = DEFAULT_BUCKET_MICROS
) -> PrecursorParts:
    """Match warnings to intervals on lower-cased entity and ``e0 < t <= e1``.

    The intervals and the matched pairs each feed several outputs, so they
    are written once to the shared checkpoint folder and read from there.
    """
    intervals = materialize(intervals)
    iv = intervals.select(
        F.col("entity").alias("i_entity"),
        F.col("value").alias("i_value"),
        "e0",
        "e1",
    )
    pr = preds.select(
        F.col("entity").alias("p_entity"),
        F.col("time").alias("p_time"),
        F.col("value").alias("p_value"),
    )
    b = F.lit(bucket_micros)
    # an interval can only match when e0 < e1
    cut = iv.where(F.col("e0") < F.col("e1")).withColumns(
        {"_from": F.floor(F.unix_micros("e0") / b), "_to": F.floor(F.unix_micros("e1") / b)}
    )
    iv_b = cut.select(*iv.columns, F.lower("i_entity").alias("_ek"), F.inline(time_blocks("_from", "_to")))
    lengths = [r["_length"] for r in iv_b.select("_length").distinct().collect()]  # LONGEST_BLOCK + 1 at most
    at = F.floor(F.unix_micros("p_time") / b)
    pr_b = pr.where(F.col("p_time").isNotNull()).select(
        "*",
        F.lower("p_entity").alias("_ek"),
        F.inline(
            F.array(*[F.struct(F.lit(n).alias("_length"), F.shiftright(at, n).alias("_b")) for n in sorted(lengths) or [0]])
        ),
    )
    matched = materialize(
        pr_b.join(iv_b, ["_ek", "_length", "_b"])
        .where((F.col("e0") < F.col("p_time")) & (F.col("p_time") <= F.col("e1")))
        .drop("_ek", "_length", "_b")
    )
    p_keys = ["p_entity", "p_time", "p_value"]
    i_keys = ["i_entity", "i_value", "e0", "e1"]
    hit_p = matched.select(*p_keys).distinct()
    hit_i = matched.select(*i_keys).distinct()
    lonely = _join_null_safe(pr, hit_p, p_keys, "left_anti")
    missed = _join_null_safe(iv, hit_i, i_keys, "left_anti")
    return PrecursorParts(matched, lonely, missed, pr, iv)


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on keys where NULL equals NULL; the right side's keys are dropped."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    return out if how in ("left_anti", "left_semi") else out.drop(*[f"_r_{k}" for k in keys])


def precursor_detail(parts: PrecursorParts) -> DataFrame:
    """The detail rows: matched pairs, lonely warnings and missed intervals."""
    m = parts.matched.select(
        F.upper(F.coalesce("p_entity", "i_entity")).alias("entity"),
        F.col("p_time").alias("pred_time"),
        F.col("e1").alias("event_time"),
        minutes_between("p_time", "e1").alias("minutes_before"),
        F.col("p_value").alias("prediction"),
        F.col("i_value").alias("event"),
    )
    lonely = parts.lonely_warnings.select(
        F.upper("p_entity").alias("entity"),
        F.col("p_time").alias("pred_time"),
        F.lit(None).cast("timestamp").alias("event_time"),
        F.lit(None).cast("double").alias("minutes_before"),
        F.col("p_value").alias("prediction"),
        F.lit(None).cast("string").alias("event"),
    )
    missed = parts.missed_intervals.select(
        F.upper("i_entity").alias("entity"),
        F.lit(None).cast("timestamp").alias("pred_time"),
        F.col("e1").alias("event_time"),
        F.lit(None).cast("double").alias("minutes_before"),
        F.lit(None).cast("string").alias("prediction"),
        F.col("i_value").alias("event"),
    )
    return m.unionByName(lonely).unionByName(missed)


def precursor_analysis(
    events: DataFrame,
    predictions: DataFrame,
    label: str = "pre",
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Pair each warning with the event interval it falls in (full outer)."""
    parts = precursor_parts(inter_event_intervals(events), warnings(predictions, label), bucket_micros)
    return precursor_detail(parts)


def lead_time_stats(detail: DataFrame) -> DataFrame:
    """Max, min and mean lead time per (entity, prediction, event, event_time).

    NULL keys form groups of their own; rows come ordered by event time with
    NULLs first.
    """
    return (
        detail.groupBy("entity", "prediction", "event", "event_time")
        .agg(
            F.max("minutes_before").alias("max_minutes_before"),
            F.min("minutes_before").alias("min_minutes_before"),
            F.avg("minutes_before").alias("avg_minutes_before"),
        )
        .orderBy(F.col("event_time").asc_nulls_first())
        .select(
            "entity",
            "prediction",
            "event",
            "event_time",
            "max_minutes_before",
            "min_minutes_before",
            "avg_minutes_before",
        )
    )


def missed_events(parts: PrecursorParts) -> DataFrame:
    """Intervals that no warning matched."""
    return parts.missed_intervals.select(
        F.upper("i_entity").alias("entity"),
        "e0",
        F.col("e1").alias("event_time"),
        F.col("i_value").alias("event"),
    )


def unmatched_predictions(parts: PrecursorParts) -> DataFrame:
    """Warnings that fall in no interval: the false alarms."""
    return parts.lonely_warnings.select(
        F.upper("p_entity").alias("entity"), F.col("p_time").alias("pred_time")
    )


def lead_time_by_entity(parts: PrecursorParts) -> DataFrame:
    """Per upper-cased machine: intervals, detected ones, warnings, false alarms
    and the mean over detected intervals of their earliest warning (largest
    lead time)."""
    i_keys = ["i_entity", "i_value", "e0", "e1"]
    p_keys = ["p_entity", "p_time", "p_value"]
    first_warning = parts.matched.groupBy(*i_keys).agg(
        F.max(minutes_between("p_time", "e1")).alias("_first")
    )
    iv = _join_null_safe(parts.intervals, first_warning, i_keys, "left")
    iv = iv.select(F.upper("i_entity").alias("entity"), "_first")
    per_iv = iv.groupBy("entity").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.count("_first").alias("detected"),
        F.avg("_first").alias("mean_first_warning_minutes"),
    )
    lonely_keys = parts.lonely_warnings.groupBy(*p_keys).agg(F.count(F.lit(1)).alias("_copies"))
    pr = _join_null_safe(parts.warnings, lonely_keys, p_keys, "left")
    per_pr = pr.select(
        F.upper("p_entity").alias("entity"),
        F.col("_copies").isNotNull().alias("_false"),
    ).groupBy("entity").agg(
        F.count(F.lit(1)).alias("predictions"), F.count_if("_false").alias("false_alarms")
    )
    out = per_iv.join(per_pr, "entity", "full")
    return out.select(
        "entity",
        F.coalesce("intervals", F.lit(0)).cast("bigint").alias("intervals"),
        F.coalesce("detected", F.lit(0)).cast("bigint").alias("detected"),
        F.coalesce("predictions", F.lit(0)).cast("bigint").alias("predictions"),
        F.coalesce("false_alarms", F.lit(0)).cast("bigint").alias("false_alarms"),
        "mean_first_warning_minutes",
    )


def prediction_event_scores(by_entity: DataFrame) -> DataFrame:
    """Precision, recall and F-score of the warnings, per machine and overall.

    precision = warnings inside an interval / all warnings; recall = intervals
    with at least one warning / all intervals; the F-score is their harmonic
    mean. The overall row has entity NULL.
    """
    totals = by_entity.agg(
        F.lit(None).cast("string").alias("entity"),
        F.sum("intervals").alias("intervals"),
        F.sum("detected").alias("detected"),
        F.sum("predictions").alias("predictions"),
        F.sum("false_alarms").alias("false_alarms"),
    )
    rows = by_entity.select("entity", "intervals", "detected", "predictions", "false_alarms").unionByName(
        totals
    )
    tp = F.col("predictions") - F.col("false_alarms")
    precision = F.when(F.col("predictions") > 0, tp / F.col("predictions"))
    recall = F.when(F.col("intervals") > 0, F.col("detected") / F.col("intervals"))
    rows = rows.select(
        "entity",
        F.col("predictions").cast("bigint").alias("predictions"),
        tp.cast("bigint").alias("true_alarms"),
        F.col("false_alarms").cast("bigint").alias("false_alarms"),
        F.col("intervals").cast("bigint").alias("intervals"),
        F.col("detected").cast("bigint").alias("detected"),
        precision.alias("precision"),
        recall.alias("recall"),
    )
    f = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    )
    return rows.withColumn("f_score", f)
