"""Whole-table sources: header CSV, Parquet, and concatenation of files
that share one header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.sinks.files import check_headers, file_sizes


def scan_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Header CSV with every column read as text (no type guessing)."""
    return spark.read.option("header", "true").option("inferSchema", "false").csv(paths)


def scan_parquet(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Parquet files; filters and column choices reach the scan."""
    return spark.read.parquet(*([paths] if isinstance(paths, str) else list(paths)))


def union_files(lines: DataFrame) -> DataFrame:
    """Data lines of files that share one header, in path and line order.

    Every file's header (line 0, byte-order mark removed) must equal the
    first file's; otherwise this fails naming both files and both headers.
    Returns ``file_path, line_no, line`` for the lines after the headers.
    """
    check_headers(file_sizes(lines))
    return lines.where(F.col("line_no") >= 1).orderBy("file_path", "line_no")


def union_frames(frames: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """UNION ALL of named frames with the same columns in the same order;
    a mismatch fails naming both frames and both column lists."""
    (first_name, out), rest = frames[0], frames[1:]
    for name, df in rest:
        if df.columns != out.columns:
            raise ValueError(f"columns of {name!r} {df.columns} differ from {first_name!r} {out.columns}")
        out = out.unionByName(df)
    return out
