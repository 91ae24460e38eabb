"""Typed reading of delimited text in a given dialect.

A dialect names the separator, the optional quote, where the header comes
from, the zone and layout of local times and a cell hook that rewrites raw
cells before conversion (the PLC dialect reads decimal commas this way).

Lines are split with native expressions, so a bad line never fails the job:
it is kept aside with the first reason that applies (``field_count``,
``bad_time``, ``bad_value``), and good plus rejected lines always add up to the
input.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.operators.mapping import broadcast_if_small
from plantline.functions.cells import (
    DAY_FIRST_FORMAT,
    decimal_comma_hook,
    except_columns,
    identity_hook,
    local_time_to_utc,
    split_quoted,
    strip_bom,
)

# Largest number of files whose header rows are broadcast to the line scan.
MAX_BROADCAST_FILES = 500_000

# A decimal number with a point, as cells look after the numeric hook.
POINT_NUMBER_PATTERN = r"^-?\d+(\.\d+)?([Ee][+-]0?\d+)?$"


@dataclass(frozen=True)
class Dialect:
    """How a family of delimited files is written."""

    sep: str = ","
    quote: str | None = None
    header: bool = True
    zone: str = "UTC"
    time_format: str = "yyyy-MM-dd HH:mm:ss"
    hook: Callable[[str | Column, Column], Column] = identity_hook
    null_tokens: tuple[str, ...] = ("",)
    header_names: tuple[str, ...] | None = field(default=None)
    any_case: bool = False  # header names match in any letter case


# Semicolon PLC logs: quoted text, decimal commas, day-first Paris time.
PLC_DIALECT = Dialect(
    sep=";",
    quote='"',
    header=True,
    zone="Europe/Paris",
    time_format=DAY_FIRST_FORMAT,
    hook=except_columns(("VarName", "TimeString"), decimal_comma_hook),
)

# Column types of the PLC log layout.
PLC_COLUMNS = {
    "VarName": "string",
    "TimeString": "timestamp",
    "VarValue": "double",
    "Validity": "double",
    "Time_ms": "double",
}


def evaluate_once(df: DataFrame, keep: Sequence[str], exprs: Mapping[str, Column]) -> DataFrame:
    """Select ``keep`` and the named expressions, computed once per row.

    The expressions are produced by a one-row generator, so a later filter on
    them (say, on the rejection reason) is not copied below them with every
    split, hook and conversion inlined a second time.
    """
    packed = F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))
    return df.select(*keep, F.inline(packed))


def with_fields(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Data lines with their ``_fields`` and their file's ``_header`` names.

    With ``dialect.header_names`` every line is data and the names are the
    declared ones; otherwise line 0 of each file is its header (byte-order
    mark and quotes removed) and the other lines are data.
    """
    fields = split_quoted(strip_bom("line"), dialect.sep, dialect.quote)
    if dialect.header_names is not None:
        names = F.array(*[F.lit(n) for n in dialect.header_names])
        return lines.select("*", fields.alias("_fields"), names.alias("_header"))
    headers = lines.where(F.col("line_no") == 0).select(
        F.col("file_path").alias("_hp"), (F.transform(fields, F.lower) if dialect.any_case else fields).alias("_header")
    )
    # one small row per file: broadcast after a size check, so the lines
    # are not shuffled by file; a huge file count falls back to a shuffle join
    headers = broadcast_if_small(headers, MAX_BROADCAST_FILES)
    data = lines.where(F.col("line_no") >= 1).select("*", fields.alias("_fields"))
    return data.join(headers, data["file_path"] == headers["_hp"], "left").drop("_hp")


def raw_cell(name: str, dialect: Dialect) -> Column:
    """The cell of column ``name`` as written; NULL where the line has none."""
    place = F.array_position("_header", name.lower() if dialect.any_case else name).cast("int")
    return F.when(place > 0, F.try_element_at("_fields", place))


def convert(c: Column, dtype: str, dialect: Dialect) -> Column:
    """Convert a hooked cell to ``dtype``; NULL when it does not convert."""
    if dtype == "string":
        return c
    if dtype == "timestamp":
        return local_time_to_utc(c, dialect.time_format, dialect.zone)
    if dtype in ("double", "float"):
        return F.when(c.rlike(POINT_NUMBER_PATTERN), c.try_cast(dtype))
    if dtype in ("bigint", "int", "smallint", "long", "short", "integer"):
        return F.when(c.rlike(r"^-?\d+$"), c.try_cast(dtype))
    if dtype == "boolean":
        return F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False))
    raise ValueError(f"unsupported type {dtype}")


def typed_lines(lines: DataFrame, columns: Mapping[str, str], dialect: Dialect) -> DataFrame:
    """Split, hook and convert every data line and say why a line fails.

    Returns the line columns, the converted ``columns`` and ``reason``: NULL
    for a good line, else the first of ``field_count`` (another width than
    the header), ``bad_time`` (a time cell that does not parse) and
    ``bad_value`` (any other non-empty cell that does not convert).

    Raw and hooked cells, converted values and failure flags are built in separate
    projections, so every expression stays small even for wide layouts and
    each cell is hooked and converted once.
    """
    if dialect.header_names is not None:
        return _typed_declared(lines, columns, dialect)
    df = with_fields(lines, dialect)
    names = list(columns)
    slot = {n: f"_c{i}" for i, n in enumerate(names)}
    conv = {n: f"_v{i}" for i, n in enumerate(names)}
    base = [c for c in lines.columns]
    width_ok = F.coalesce(F.size("_fields") == F.size("_header"), F.lit(False))
    df = df.select(*base, width_ok.alias("_width_ok"), *[raw_cell(n, dialect).alias(slot[n]) for n in names])
    tokens = list(dialect.null_tokens)
    hooked = [F.when(~F.col(slot[n]).isin(tokens), dialect.hook(n, F.col(slot[n]))).alias(slot[n]) for n in names]
    df = df.select(*base, "_width_ok", *hooked)
    df = df.select(
        *base,
        "_width_ok",
        *[F.col(slot[n]) for n in names],
        *[convert(F.col(slot[n]), t, dialect).alias(conv[n]) for n, t in columns.items()],
    )

    def failed(n: str) -> Column:
        return F.col(slot[n]).isNotNull() & F.col(conv[n]).isNull()

    times = [failed(n) for n, t in columns.items() if t == "timestamp"]
    others = [failed(n) for n, t in columns.items() if t not in ("timestamp", "string")]
    bad_time = F.array_contains(F.array(*times), True) if times else F.lit(False)
    bad_value = F.array_contains(F.array(*others), True) if others else F.lit(False)
    reason = (
        F.when(~F.col("_width_ok"), F.lit("field_count"))
        .when(bad_time, F.lit("bad_time"))
        .when(bad_value, F.lit("bad_value"))
    )
    return evaluate_once(df, base, {**{n: F.col(conv[n]) for n in names}, "reason": reason})


def _typed_declared(lines: DataFrame, columns: Mapping[str, str], dialect: Dialect) -> DataFrame:
    """``typed_lines`` for a declared header: every line is data and columns
    sit at fixed positions.

    Wide layouts (dozens of columns) are converted with array functions, one
    conversion per type over all cells, so the generated code stays small
    whatever the width. The hook is called with the name ``*``.
    """
    declared = list(dialect.header_names or ())
    pos = {n: declared.index(n) for n in columns}
    fields = split_quoted(strip_bom("line"), dialect.sep, dialect.quote)
    tokens = list(dialect.null_tokens)
    base = [c for c in lines.columns]
    df = lines.select(
        *base,
        (F.size(fields) == F.lit(len(declared))).alias("_width_ok"),
        F.transform(fields, lambda x: F.when(~x.isin(tokens), dialect.hook("*", x))).alias("_cells"),
    )
    array_types = sorted({t for t in columns.values() if t not in ("string", "timestamp")})

    def converter(t: str):
        return lambda x: convert(x, t, dialect)

    def cell_failed(z: Column) -> Column:
        return z["m"] & z["c"].isNotNull() & z["v"].isNull()

    df = df.select(
        "*", *[F.transform("_cells", converter(t)).alias(f"_arr_{t}") for t in array_types]
    )

    def at(arr: str, n: str) -> Column:
        return F.try_element_at(F.col(arr), F.lit(pos[n] + 1))

    values = {}
    for n, t in columns.items():
        if t == "string":
            values[n] = at("_cells", n)
        elif t == "timestamp":
            values[n] = convert(at("_cells", n), t, dialect)
        else:
            values[n] = at(f"_arr_{t}", n)
    times = [at("_cells", n).isNotNull() & values[n].isNull() for n, t in columns.items() if t == "timestamp"]
    bad_time = F.array_contains(F.array(*times), True) if times else F.lit(False)
    bad_value = F.lit(False)
    for t in array_types:
        # one pass over (cell, value, is-this-type) per line, even when the
        # check is inlined into a filter
        typed_at = {pos[n] for n, tt in columns.items() if tt == t}
        mask = F.array(*[F.lit(i in typed_at) for i in range(len(declared))])
        zipped = F.arrays_zip(
            F.col("_cells").alias("c"), F.col(f"_arr_{t}").alias("v"), mask.alias("m")
        )
        bad_value = bad_value | F.exists(zipped, cell_failed)
    reason = (
        F.when(~F.col("_width_ok"), F.lit("field_count"))
        .when(bad_time, F.lit("bad_time"))
        .when(bad_value, F.lit("bad_value"))
    )
    return evaluate_once(df, base, {**{n: values[n] for n in columns}, "reason": reason})


def scan_delimited(
    lines: DataFrame, columns: Mapping[str, str] = PLC_COLUMNS, dialect: Dialect = PLC_DIALECT
) -> DataFrame:
    """Typed rows of every data line that converts: ``file_path, line_no`` and
    the typed ``columns``. Lines that fail are left to ``quarantine``."""
    t = typed_lines(lines, columns, dialect)
    return t.where(F.col("reason").isNull()).select("file_path", "line_no", *columns)


def quarantine(
    lines: DataFrame, columns: Mapping[str, str] = PLC_COLUMNS, dialect: Dialect = PLC_DIALECT
) -> tuple[DataFrame, DataFrame]:
    """Split data lines into (good typed rows, rejected lines with reason)."""
    t = typed_lines(lines, columns, dialect)
    good = t.where(F.col("reason").isNull()).select("file_path", "line_no", *columns)
    bad = t.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")
    return good, bad


# Inference ranks: a higher type wins over a lower one in the same column.
TYPE_RANKS = {
    "double": 7,
    "float": 6,
    "bigint": 5,
    "int": 4,
    "smallint": 3,
    "boolean": 2,
    "timestamp": 1,
    "string": 0,
}

FLOAT_MAX = 3.4028235e38


def classify_cell(c: Column, dialect: Dialect) -> Column:
    """Rank of the narrowest type a (hooked, non-empty) cell belongs to."""
    decimal = c.rlike(r"^-?(\d+\.\d+([Ee][+-]?\d+)?|\d+[Ee][+-]?\d+)$")
    mantissa = F.regexp_replace(F.regexp_replace(c, r"[Ee].*$", ""), r"[-.]", "")
    digits = F.length(F.regexp_replace(mantissa, r"^0+", ""))
    as_double = c.try_cast("double")
    is_float = decimal & (digits <= 6) & (F.abs(as_double) <= F.lit(FLOAT_MAX))
    integer = c.rlike(r"^-?\d+$")
    as_long = c.try_cast("long")
    r = TYPE_RANKS
    return (
        F.when(is_float, F.lit(r["float"]))
        .when(decimal, F.lit(r["double"]))
        .when(integer & as_long.between(-32768, 32767), F.lit(r["smallint"]))
        .when(integer & as_long.between(-(2**31), 2**31 - 1), F.lit(r["int"]))
        .when(integer & as_long.isNotNull(), F.lit(r["bigint"]))
        .when(integer, F.lit(r["double"]))
        .when(c.isin("true", "false"), F.lit(r["boolean"]))
        .when(local_time_to_utc(c, dialect.time_format, dialect.zone).isNotNull(), F.lit(r["timestamp"]))
        .otherwise(F.lit(r["string"]))
    )


def infer_column_types(lines: DataFrame, dialect: Dialect = PLC_DIALECT) -> DataFrame:
    """Infer each file's column types from all its cells.

    Header names come from line 0; lines of another width are ignored; empty
    cells do not vote. A column takes the highest type seen (double > float >
    bigint > int > smallint > boolean > timestamp > string), so that integers
    leave a float column as it is; no votes gives string. Returns
    ``file_path, column, position, type`` with 0-based positions.
    """
    df = with_fields(lines, dialect).where(F.size("_fields") == F.size("_header"))
    cells = df.select(
        "file_path", F.posexplode(F.arrays_zip("_header", "_fields")).alias("position", "_c")
    ).select(
        "file_path",
        "position",
        F.col("_c._header").alias("_name"),
        F.col("_c._fields").alias("_raw"),
    )
    cells = cells.where(~F.col("_raw").isin(list(dialect.null_tokens)))
    cells = cells.select(
        "file_path", "position", classify_cell(dialect.hook(F.col("_name"), F.col("_raw")), dialect).alias("_rank")
    )
    r = TYPE_RANKS
    votes = cells.groupBy("file_path", "position").agg(F.max("_rank").alias("_top"))
    headers = lines.where(F.col("line_no") == 0).select(
        "file_path",
        F.posexplode(split_quoted(strip_bom("line"), dialect.sep, dialect.quote)).alias("position", "column"),
    )
    names = {v: k for k, v in r.items()}
    type_name = F.when(F.col("_top").isNull(), F.lit("string"))
    for rank, name in sorted(names.items()):
        type_name = type_name.when(F.col("_top") == rank, F.lit(name))
    out = headers.join(votes, ["file_path", "position"], "left")
    return out.select("file_path", "column", F.col("position").cast("int"), type_name.alias("type"))
