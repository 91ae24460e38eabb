"""Column expressions that clean raw text cells of plant exports.

All of them are built from Spark's native functions, so they stay inside
whole-stage code generation; none raises on a bad cell in ANSI mode.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain or decimal-comma number, optionally with an exponent:
# 12,5  -3  1,5E+02  1E+05  7.25
NUMBER_PATTERN = r"^-?\d+([.,]\d+)?([Ee][+-]0?\d+)?$"

# Time layouts of the exports.
DAY_FIRST_FORMAT = "dd.MM.yyyy HH:mm:ss"
MONTH_FIRST_FORMAT = "M/d/yyyy H:mm:ss"

BYTE_ORDER_MARK = "\ufeff"

# Characters that end a line for a pattern.
LINE_ENDS = ("\r", "\n", "\x85", "\u2028", "\u2029")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: Column | str) -> Column:
    """True when the whole cell is a (decimal-comma) number."""
    return _col(c).rlike(NUMBER_PATTERN)


def decimal_comma_number(c: Column | str) -> Column:
    """Read a decimal-comma number as a double; NULL for any other text.

    ``12,5`` is 12.5, ``-3`` is -3.0, ``1,5E+02`` is 150.0, ``1E+05`` is
    100000.0; text such as ``n/a``, an empty cell or surrounding spaces give
    NULL.
    """
    c = _col(c)
    return F.when(
        is_number_text(c), F.replace(c, F.lit(","), F.lit(".")).try_cast("double")
    )


# Any plain decimal number with optional sign, exponent and surrounding spaces.
PLAIN_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def comma_to_point_number(c: Column | str) -> Column:
    """Replace every comma by a point and read the result as a double.

    This is the permissive form used by the Parquet export: anything that is
    not a plain number after the replacement gives NULL.
    """
    pointed = F.replace(_col(c), F.lit(","), F.lit("."))
    return plain_number(pointed)


def plain_number(c: Column | str) -> Column:
    """A plain decimal or exponent number as a double; NULL for other text."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER_PATTERN), F.trim(c).try_cast("double"))


def plain_number_text(c: Column | str) -> Column:
    """A double in its shortest plain notation, with at least one decimal.

    ``78`` is ``78.0`` and 1.5E-7 is ``0.00000015``.
    """
    text = _col(c).cast("string")
    digits = F.regexp_replace(F.substring_index(text, "E", 1), r"[-.]|(?<=\.)0$", "")
    power = F.substring_index(text, "E", -1).try_cast("int")
    whole = F.rpad(digits, power + 1, "0")
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    sign = F.when(text.startswith("-"), "-").otherwise("")
    return F.when(text.contains("E"), F.concat(sign, F.when(power > 0, large).otherwise(small))).otherwise(text)


def normalize_decimals(df: DataFrame, columns: Sequence[str], suffix: str = "") -> DataFrame:
    """Convert decimal-comma text columns to doubles (NULL when not a number).

    With an empty ``suffix`` the columns are replaced; otherwise the numbers are
    added as ``<column><suffix>``.
    """
    return df.withColumns({f"{c}{suffix}": decimal_comma_number(c) for c in columns})


def local_time_to_utc(c: Column | str, fmt: str, zone: str) -> Column:
    """Read a local wall-clock text in ``zone`` and return the UTC instant.

    The zone travels with the text, so the result does not depend on the
    session zone. In the repeated autumn hour the earlier instant (summer time)
    is taken; a time inside the spring gap moves forward by the gap; text that
    is no valid time (day 31 of a 30-day month, hour 25) gives NULL.
    """
    c = _col(c)
    return F.try_to_timestamp(F.concat(c, F.lit(" " + zone)), F.lit(fmt + " VV"))


def parse_day_first_time(c: Column | str, zone: str = "Europe/Paris") -> Column:
    """``dd.MM.yyyy HH:mm:ss`` local time to a UTC instant."""
    return local_time_to_utc(c, DAY_FIRST_FORMAT, zone)


def parse_month_first_time(c: Column | str, zone: str = "Europe/Amsterdam") -> Column:
    """Unpadded ``M/d/yyyy H:mm:ss`` local time to a UTC instant."""
    return local_time_to_utc(c, MONTH_FIRST_FORMAT, zone)


def parse_iso_utc(c: Column | str) -> Column:
    """ISO-8601 time such as ``2023-10-27T19:30:37Z``; NULL when unreadable."""
    c = _col(c)
    return F.when(
        c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX")),
    )


def nullify_tokens(c: Column | str, tokens: Iterable[str] = ("null", "")) -> Column:
    """The exact tokens (by default ``null`` and the empty text) become NULL."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def replace_literals(c: Column | str, pairs: Sequence[tuple[str, str]]) -> Column:
    """Apply literal replace-all pairs in order, each on the previous result."""
    c = _col(c)
    for search, replacement in pairs:
        c = F.replace(c, F.lit(search), F.lit(replacement))
    return c


def strip_quotes(c: Column | str, quote: str = '"', once: bool = False) -> Column:
    """Remove quote characters around a value.

    By default every leading and trailing quote goes; with ``once`` at most one
    at each end.
    """
    c = _col(c)
    if once:
        q = "\\" + quote if quote in r"\^$.|?*+()[]{}" else quote
        return F.regexp_replace(c, f"^{q}|{q}$", "")
    return F.btrim(c, F.lit(quote))


def strip_bom(c: Column | str) -> Column:
    """Drop a leading byte-order mark."""
    c = _col(c)
    return F.when(c.startswith(BYTE_ORDER_MARK), F.substring(c, 2, 2**31 - 1)).otherwise(c)


def capitalize_first(c: Column | str) -> Column:
    """First character upper case, the rest lower case (not per word)."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def path_safe_name(c: Column | str) -> Column:
    """Lower case with ``/`` turned into ``_``: usable as a folder name."""
    return F.translate(F.lower(_col(c)), "/", "_")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole epoch seconds of ``end`` minus those of ``start``, over 60.

    Fractions of a second are dropped before subtracting.
    """
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))) / F.lit(60.0)


def composite_label(columns: Sequence[Column | str], sep: str) -> Column:
    """Join parts with ``sep``; NULL when any part is NULL."""
    parts: list[Column] = []
    for i, c in enumerate(columns):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c))
    return F.concat(*parts)


def file_name(path: Column | str) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def name_stem(name: Column | str, stop: str = "_") -> Column:
    """The name up to, not including, its last ``stop``; NULL without one."""
    name = _col(name)
    tail = F.substring_index(name, stop, -1)
    return F.when(
        F.instr(name, stop) > 0,
        F.substring(name, F.lit(1), F.length(name) - F.length(tail) - F.lit(len(stop))),
    )


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Turn ``(``, ``)`` and spaces in column names into ``_``."""
    return df.toDF(*[n.replace("(", "_").replace(")", "_").replace(" ", "_") for n in df.columns])


def apply_cell_hook(
    df: DataFrame, hook: Callable[[str, Column], Column], columns: Sequence[str] | None = None
) -> DataFrame:
    """Apply ``hook(name, cell)`` to every raw cell column, by column name.

    The hook returns a Column, so it may be any native expression or a
    vectorised ``pandas_udf``. Columns not listed are passed through.
    """
    chosen = set(df.columns if columns is None else columns)
    return df.select(*[hook(c, F.col(c)).alias(c) if c in chosen else F.col(c) for c in df.columns])


def identity_hook(name: str, cell: Column) -> Column:
    """The default cell hook: leaves the cell as it is."""
    return cell


def decimal_comma_hook(name: str, cell: Column) -> Column:
    """Numeric hook of the PLC dialect.

    A cell that is a number gets its comma read as a point, and an integer is
    written as a decimal (``3`` becomes ``3.0``); other text is untouched.
    """
    pointed = F.replace(cell, F.lit(","), F.lit("."))
    as_decimal = F.when(pointed.rlike(r"^-?\d+$"), F.concat(pointed, F.lit(".0"))).otherwise(pointed)
    return F.when(is_number_text(cell), as_decimal).otherwise(cell)


def except_columns(names: Sequence[str], hook: Callable[[Column], Column]) -> Callable:
    """A cell hook that leaves the columns ``names`` as they are.

    Hooks get a column's name as text, or as a column where it differs by row.
    """

    def hooked(name: str | Column, cell: Column) -> Column:
        if isinstance(name, str):
            return cell if name in names else hook(name, cell)
        return F.when(name.isin(list(names)), cell).otherwise(hook(name, cell))

    return hooked


def split_quoted(line: Column | str, sep: str = ";", quote: str | None = '"') -> Column:
    """Split a delimited line into its fields.

    With a quote character, separators inside quoted fields do not split, and
    the surrounding quotes of a field are removed (a doubled quote inside
    becomes one). Without one the line is split at every separator. Trailing
    empty fields are kept, so the field count is exact.
    """
    line = _col(line)
    sep_re = "\\" + sep if sep in r"\^$.|?*+()[]{}" else sep
    if quote is None:
        return F.split(line, sep_re, -1)
    q = "\\" + quote if quote in r"\^$.|?*+()[]{}" else quote
    # most lines have no separator inside quotes: cut them at every one, without a pattern
    pieces = F.split(line, sep_re, -1)
    one_line = ~functools.reduce(Column.__or__, [line.contains(end) for end in LINE_ENDS])
    even = F.forall(pieces, lambda f: (F.length(f) - F.length(F.replace(f, F.lit(quote), F.lit("")))) % 2 == 0)
    plain = F.transform(
        pieces,
        lambda f: F.when(
            f.startswith(quote) & f.endswith(quote) & (F.length(f) > 1),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit(quote * 2), F.lit(quote)),
        ).otherwise(f),
    )
    # a separator splits where the rest of the line holds an even number of
    # quotes; with an odd number in all, the line reads as if a quote opened it
    quotes = F.length(line) - F.length(F.replace(line, F.lit(quote), F.lit("")))
    opened = quotes % 2 == 1
    whole = F.concat(F.lit(sep), F.when(opened, F.lit(quote)).otherwise(F.lit("")), line)
    # each match takes one separator and its field, so the work is linear
    field = f"{sep_re}((?:[^{sep_re}{q}]++|{q}[^{q}]*+{q})*+)"
    found = F.regexp_extract_all(whole, F.lit(field), F.lit(1))
    raw = F.transform(
        found, lambda f, i: F.when(opened & (i == 0), F.substring(f, 2, 2**31 - 1)).otherwise(f)
    )
    unq = f"^{q}(.*){q}$"
    cut = F.transform(
        raw,
        lambda f: F.when(
            f.rlike(unq), F.replace(F.regexp_extract(f, unq, 1), F.lit(quote * 2), F.lit(quote))
        ).otherwise(f),
    )
    return F.when(one_line & even, plain).otherwise(cut)
