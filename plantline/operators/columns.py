"""Column selection, derived columns and row filters.

Small table-level helpers that the jobs share: picking columns by name in
any letter case or by position, adding derived columns without clobbering
source columns, and the filters on signals, labels and times.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def select_columns(df: DataFrame, names: Sequence[str | int], missing: str = "error") -> DataFrame:
    """Pick columns by name (any letter case) or by 0-based position.

    An unknown name or position raises with ``missing="error"`` and gives a
    NULL column with ``missing="null"``; a negative position always raises.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for n in names:
        if isinstance(n, int):
            if n < 0:
                raise ValueError(f"negative column position {n}")
            if n < len(df.columns):
                cols.append(F.col(df.columns[n]))
                continue
            if missing == "null":
                cols.append(F.lit(None).cast("string").alias(f"_{n}"))
                continue
            raise ValueError(f"no column at position {n}")
        found = by_lower.get(n.lower())
        if found is not None:
            cols.append(F.col(found))
        elif missing == "null":
            cols.append(F.lit(None).cast("string").alias(n))
        else:
            raise ValueError(f"no column named {n!r}")
    return df.select(*cols)


def add_derived_columns(df: DataFrame, derived: Mapping[str, Column], source: Sequence[str] | None = None) -> DataFrame:
    """Append computed or constant columns such as ``Entity_Signal``.

    A name that clashes (in any letter case) with a source column is an
    error; a derived column defined again is replaced in place. ``source``
    names the source columns when ``df`` already carries derived ones.
    """
    sources = {c.lower() for c in (source if source is not None else df.columns)}
    for name in derived:
        if not name:
            raise ValueError("a derived column needs a name")
        if name.lower() in sources:
            raise ValueError(f"derived column {name!r} clashes with a source column")
    return df.withColumns(dict(derived))


def keep_signals(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose signal is in the list (exact, case-sensitive)."""
    return df.where(F.col(column).isin(list(values)))


def filter_after(df: DataFrame, column: str, cutoff) -> DataFrame:
    """Rows strictly after ``cutoff`` (compared in the column's own type)."""
    return df.where(F.col(column) > F.lit(cutoff))


def filter_label(df: DataFrame, column: str, value: str, ignore_case: bool = False) -> DataFrame:
    """Rows equal to a label, exactly or ignoring letter case."""
    if ignore_case:
        return df.where(F.lower(F.col(column)) == F.lit(value.lower()))
    return df.where(F.col(column) == F.lit(value))


def ordered_report(df: DataFrame, by: Sequence[str], n: int | None = None) -> DataFrame:
    """Rows sorted ascending with NULLs first, optionally only the first ``n``
    (a top-n report; Spark keeps only n rows per task before the final sort)."""
    out = df.orderBy(*[F.col(c).asc_nulls_first() for c in by])
    return out.limit(n) if n is not None else out


def number_rows(df: DataFrame, by: Sequence[str], order: Sequence[str], name: str = "rownum") -> DataFrame:
    """1-based row number per group in the given order (for tables whose
    groups are small, such as event lists; long series use
    ``plantline.operators.series``)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))
