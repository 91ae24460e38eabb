"""Building blocks for ordered time series that stay balanced under skew.

A series is the set of rows sharing the key columns ``by`` (a machine, a
machine and signal, a tag, or the whole table when ``by`` is empty). Two
things are needed over series again and again: the previous row in time order
and the lower median of a value. A plain window or ``percentile_disc`` over
the series key would put a whole series into one task, and one machine may
hold a third of all rows, so both are done here in pieces of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from plantline.session import materialize

# Target number of rows per time bucket of a series (one sort task each).
DEFAULT_ROWS_PER_BUCKET = 2_000_000

# Relative rank accuracy of the sketch that brackets an exact median.
DEFAULT_MEDIAN_ACCURACY = 10_000

_SERIES = "_series"
_BUCKET = "_bucket"
_T = "_t"


def _keys(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, list(by)
    return df.withColumn(_SERIES, F.lit(0)), [_SERIES]


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; the right side's copies of
    the keys are dropped. Spark plans ``<=>`` keys as an equi-join."""
    renamed = {k: f"_rk_{i}" for i, k in enumerate(keys)}
    r = right.select(*[F.col(c).alias(renamed.get(c, c)) for c in right.columns])
    cond = None
    for k, rk in renamed.items():
        c = F.col(k).eqNullSafe(F.col(rk))
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi", "leftanti", "leftsemi"):
        return out
    return out.drop(*renamed.values())


def _as_long(df: DataFrame, time: str) -> Column:
    dtype = df.schema[time].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(time).cast("timestamp"))
    return F.col(time).cast("long")


def in_pieces(df: DataFrame, order: Sequence[str], rows_per_piece: int) -> DataFrame:
    """Cut ``df``, taken in ``order``, into numbered pieces of about equal size.

    Spark samples the rows to find where the pieces begin, so their size doesn't
    depend on how the values are spread: one wrong time or many equal ones change
    nothing, as long as later columns of ``order`` tell equal rows apart. Adds the
    piece's number and writes the result, which fixes the numbers.
    """
    pieces = max(1, -(-df.count() // rows_per_piece))
    return materialize(df.repartitionByRange(pieces, *order).withColumn(_BUCKET, F.spark_partition_id()))


def with_previous(
    df: DataFrame,
    by: Sequence[str],
    time: str,
    tiebreak: Sequence[str] = (),
    carry: Sequence[str] = (),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    prefix: str = "prev_",
) -> DataFrame:
    """Add the previous row's ``carry`` columns within each series.

    Rows are ordered by ``time`` and then the ``tiebreak`` columns, all
    ascending with NULLs first; ``time`` must not be NULL (filter such rows
    first). Adds ``<prefix><column>`` for every carried
    column and ``has_prev`` (False on a series' first row).

    Long series are cut into pieces of about ``rows_per_bucket`` rows (see
    ``in_pieces``); the window runs per series and piece. The first row of a
    piece takes its predecessor from a small table holding the last row of
    every piece of its series.
    """
    df, keys = _keys(df, by)
    t = _as_long(df, time)
    largest = df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    if largest <= rows_per_bucket:
        # every series fits one task: a plain window per series is enough
        order = [t] + [F.col(c) for c in tiebreak]
        w = Window.partitionBy(*keys).orderBy(*order)
        out = df.withColumns(
            {
                **{f"{prefix}{c}": F.lag(c).over(w) for c in carry},
                "has_prev": F.row_number().over(w) > 1,
            }
        )
        return out.drop(_SERIES) if not by else out
    rows = in_pieces(df.withColumn(_T, t), [*keys, _T, *tiebreak], rows_per_bucket)
    order = [F.col(_T)] + [F.col(c) for c in tiebreak]
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    rows = rows.withColumn("_rn", F.row_number().over(w)).withColumns(
        {f"_lag_{c}": F.lag(c).over(w) for c in carry}
    )
    carried = F.struct(*[F.col(c).alias(c) for c in carry]) if carry else F.struct(F.lit(True).alias("_x"))
    last = rows.groupBy(*keys, _BUCKET).agg(F.max_by(carried, F.struct(*order)).alias("_last"))
    last = last.select(
        *keys,
        _BUCKET,
        F.lag("_last").over(Window.partitionBy(*keys).orderBy(_BUCKET)).alias("_prev_last"),
    )
    out = join_null_safe(rows, last, [*keys, _BUCKET], "left")
    first = F.col("_rn") == 1
    out = out.withColumns(
        {
            **{
                f"{prefix}{c}": F.when(first, F.col("_prev_last")[c]).otherwise(F.col(f"_lag_{c}"))
                for c in carry
            },
            "has_prev": F.when(first, F.col("_prev_last").isNotNull()).otherwise(F.lit(True)),
        }
    )
    drop = ["_rn", "_prev_last", _BUCKET, _T] + [f"_lag_{c}" for c in carry]
    if not by:
        drop.append(_SERIES)
    return out.drop(*drop)


# Largest number of values a series may keep inside its median bracket
# before the bracket is narrowed once more.
DEFAULT_MAX_BAND = 5_000_000

# Quantile grid used to narrow a bracket that is still too wide.
DEFAULT_REFINE_GRID = 1_000


def lower_median(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    accuracy: int = DEFAULT_MEDIAN_ACCURACY,
    name: str = "median",
    max_band: int = DEFAULT_MAX_BAND,
    grid: int = DEFAULT_REFINE_GRID,
) -> DataFrame:
    """Exact lower median of ``value`` per series, with the count of values.

    The lower median is the smallest ``d`` with at least half of the values
    ``<= d``, i.e. the ``ceil(n/2)``-th smallest. NULL values are ignored.
    Returns ``by`` columns, ``n`` and ``name``; series without values give no
    row.

    A mergeable quantile sketch (rank error at most ``n/accuracy``) brackets
    the median between the values at ranks ``n/2 -+ 3n/accuracy``. One more
    grouped pass counts the values below the bracket in a single group and
    histograms the distinct values inside it; a running count over that small
    histogram finds the exact rank. A series so large that its bracket could
    hold more than ``max_band`` values first has the bracket narrowed by a
    grid of quantiles over the bracket's values. No task ever holds a whole
    series.
    """
    df, keys = _keys(df, by)
    vals = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    q_lo = max(0.0, 0.5 - 3.0 / accuracy)
    q_hi = min(1.0, 0.5 + 3.0 / accuracy)
    bounds = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", [q_lo, q_hi], accuracy).alias("_q"),
    )
    bounds = bounds.select(
        *keys,
        "n",
        F.ceil(F.col("n") / F.lit(2)).alias("_k"),
        F.col("_q")[0].alias("_lo"),
        F.col("_q")[1].alias("_hi"),
    )
    # a bracket holds at most about 8n/accuracy values
    wide = F.col("n") * F.lit(8) > F.lit(max_band * accuracy).cast("long")
    bounds = materialize(bounds.withColumn("_wide", wide))
    if not bounds.where("_wide").limit(1).collect():
        result = _rank_in_bracket(vals, bounds, keys, name)
    else:
        narrowed = _narrow(vals, bounds.where("_wide"), keys, accuracy, grid)
        result = _rank_in_bracket(vals, bounds.where(~F.col("_wide")), keys, name).unionByName(
            _rank_in_bracket(vals, narrowed, keys, name)
        )
    return result.drop(_SERIES) if not by else result


def _rank_in_bracket(vals: DataFrame, bounds: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The ``_k``-th smallest value of each series, known to lie in [lo, hi]."""
    b = bounds.select(*keys, "n", "_k", "_lo", "_hi")
    j = join_null_safe(vals, b, keys).where(F.col("_v") <= F.col("_hi"))
    # values below the bracket share the NULL bucket, which sorts first
    bucket = F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_b")
    hist = j.groupBy(*keys, "n", "_k", bucket).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(F.col("_b").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    hist = hist.withColumn("_cum", F.sum("_c").over(w))
    return (
        hist.where(F.col("_b").isNotNull() & (F.col("_cum") >= F.col("_k")))
        .groupBy(*keys, "n")
        .agg(F.min("_b").alias(name))
    )


def _narrow(vals: DataFrame, bounds: DataFrame, keys: list[str], accuracy: int, grid: int) -> DataFrame:
    """Narrow wide brackets with a grid of quantiles over their values.

    Grid points are accurate to a tenth of their spacing, so two points on
    each side of the target rank still enclose it; the new bracket holds
    about ``4 / grid`` of the old one.
    """
    b = bounds.select(*keys, "n", "_k", "_lo", "_hi")
    j = join_null_safe(vals, b, keys)
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    qs = [i / grid for i in range(grid + 1)]
    stats = j.groupBy(*keys).agg(
        F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
        F.count_if(inside).alias("_band"),
        F.percentile_approx(F.when(inside, F.col("_v")), qs, max(accuracy, 10 * grid)).alias("_grid"),
    )
    nb = join_null_safe(b, stats, keys)
    pos = (F.col("_k") - F.col("_below") - F.lit(1)) / F.col("_band") * F.lit(grid)
    lo_i = F.greatest(F.lit(0), F.floor(pos) - F.lit(2)).cast("int")
    hi_i = F.least(F.lit(grid), F.ceil(pos) + F.lit(2)).cast("int")
    return nb.select(
        *keys,
        "n",
        "_k",
        F.element_at("_grid", lo_i + F.lit(1)).alias("_lo"),
        F.element_at("_grid", hi_i + F.lit(1)).alias("_hi"),
    )


def preceding_total(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    name: str = "preceding",
) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the same series.

    Rows go by the columns of ``order``, which tell a series' rows apart, such as
    file and line. The table is cut into pieces along series and order; a running
    sum inside each piece is offset by the totals of the series' earlier pieces.
    No task sees more than one piece, and no window more than a row a piece,
    however many series, files or rows there are.
    """
    df, keys = _keys(df, by)
    rows = in_pieces(df, [*keys, *order], rows_per_bucket)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum(value).over(w), F.lit(0)))
    totals = rows.groupBy(*keys, _BUCKET).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, _BUCKET, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    out = join_null_safe(rows, offsets, [*keys, _BUCKET])
    out = out.withColumn(name, F.col("_offset") + F.col("_inside")).drop("_offset", "_inside", _BUCKET)
    return out.drop(_SERIES) if not by else out


def approx_median(df: DataFrame, by: Sequence[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per series from a mergeable quantile sketch.

    The returned value is one of the series' values whose rank is within
    ``n/accuracy`` of the middle. Returns ``by``, ``n`` and ``median``.
    """
    df, keys = _keys(df, by)
    out = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(value, 0.5, accuracy).alias("median"),
        )
    )
    return out.drop(_SERIES) if not by else out
