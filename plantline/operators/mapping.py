"""Attach machine and signal names from file names and mapping tables.

Mapping tables are small dimension tables. They are broadcast to the join
only after their size has been checked; a larger table takes a regular
shuffle join instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.functions.cells import capitalize_first, file_name, name_stem

# Largest lookup table (in rows) that is broadcast to joins.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark a lookup table for broadcast when it has at most ``max_rows`` rows.

    Counting a dimension table is cheap; a table over the bound is returned
    unchanged so the join shuffles instead of flooding every executor.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def build_entity_map(
    entity_map: DataFrame,
    file_col: str = "fichier",
    entity_col: str = "plc",
    order_col: str = "line_no",
) -> DataFrame:
    """File stem to machine lookup: ``stem, entity``.

    The stem is the lower-cased file stem; the machine name gets its first
    character upper-cased and the rest lower-cased. When a stem is listed
    more than once, the line with the largest ``order_col`` decides.
    """
    return entity_map.groupBy(F.lower(file_col).alias("stem")).agg(
        capitalize_first(F.max_by(entity_col, order_col)).alias("entity")
    )


def file_stem(path: Column | str, stop: str = "_") -> Column:
    """Lower-cased file name up to its last ``stop``; NULL without one."""
    return F.lower(name_stem(file_name(path), stop))


def attach_entity(
    df: DataFrame,
    lookup: DataFrame,
    file_col: str = "filename",
    name: str = "entity",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add the machine of every row from its source file name (left lookup).

    ``lookup`` is the output of ``build_entity_map``. Unknown stems and names
    without ``_`` give NULL.
    """
    m = lookup.select(F.col("stem").alias("_stem"), F.col("entity").alias(name))
    m = broadcast_if_small(m, max_broadcast_rows)
    return (
        df.withColumn("_stem", file_stem(file_col))
        .join(m, "_stem", "left")
        .drop("_stem")
    )


def require_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select ``names`` matching column names in any letter case; fail when
    one is missing."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [n for n in names if n.lower() not in by_lower]
    if missing:
        raise ValueError(f"missing columns {missing}; found {df.columns}")
    return df.select(*[F.col(by_lower[n.lower()]).alias(n) for n in names])


def validate_signal_map(signal_map: DataFrame, strict: bool = False) -> DataFrame:
    """Report (entity, tag) pairs listed more than once, even with the same
    signal: ``entity, tag, rows, signals`` (distinct signals, sorted).

    The map must have ``entity``, ``signal`` and ``tag`` columns in any order
    or case. With ``strict`` any repeated pair raises.
    """
    m = require_columns(signal_map, ["entity", "signal", "tag"])
    dup = (
        m.groupBy("entity", "tag")
        .agg(F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_set("signal")).alias("signals"))
        .where(F.col("rows") > 1)
    )
    if strict:
        found = dup.limit(5).collect()
        if found:
            raise ValueError(f"signal map repeats (entity, tag) pairs: {found}")
    return dup


def attach_entity_signal(
    readings: DataFrame,
    signal_map: DataFrame,
    tag_col: str = "tag",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join readings to every distinct map row of their tag (case-sensitive).

    A tag mapped for two machines gives two rows; an unmapped tag none.
    """
    m = require_columns(signal_map, ["entity", "signal", "tag"]).distinct()
    m = broadcast_if_small(m.withColumnRenamed("tag", "_tag"), max_broadcast_rows)
    return readings.join(m, readings[tag_col] == m["_tag"]).drop("_tag")
