"""Ingestion of one-file-per-tag historian exports.

Each exported file holds the readings of one historian tag as
``timestamp,value`` lines (ISO UTC times, plain or quoted numbers, error words
such as ``Bad``); the tag is only in the file name, either
``..._SOL_AN_<tag>_Values.csv`` or ``<tag>.csv``. The ingestion derives the tag,
drops a header line, keeps numeric readings and attaches the machine and
signal names of the tag from the signal map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.functions import cells as C
from plantline.functions.cells import file_name, parse_iso_utc, plain_number
from plantline.operators import mapping as M
from plantline.operators.gaps import find_gaps, gap_threshold
from plantline.operators.series import with_previous
from plantline.session import materialize, read_table, use_utc

# Header line of the exports that have one.
TAG_HEADER = "timestamp,value"

# Marker of historian export names; the tag starts 7 characters after it.
HISTORIAN_MARKER = "SOL_A"
HISTORIAN_SKIP = 7
HISTORIAN_SUFFIX = "_Values.csv"


def tag_from_name(
    path: Column | str,
    marker: str = HISTORIAN_MARKER,
    skip: int = HISTORIAN_SKIP,
    suffix: str = HISTORIAN_SUFFIX,
    plain_suffix: str = ".csv",
) -> Column:
    """The historian tag of an export file.

    When the name contains ``marker``, the tag runs from ``skip`` characters
    after the start of its first occurrence up to the following ``suffix``
    (NULL when there is none); otherwise it is the name before its first
    ``plain_suffix``. Case is kept.
    """
    name = file_name(path)
    start = F.instr(name, marker) + F.lit(skip)
    rest = F.substr(name, start)
    until = F.instr(rest, suffix)
    marked = F.when(until > 0, F.substr(rest, F.lit(1), until - F.lit(1)))
    return F.when(F.instr(name, marker) > 0, marked).otherwise(F.substring_index(name, plain_suffix, 1))


def data_lines(lines: DataFrame, header: str = TAG_HEADER) -> DataFrame:
    """Lines other than a line 0 equal to ``header``."""
    return lines.where(~((F.col("line_no") == 0) & (F.col("line") == F.lit(header))))


def raw_value(line: Column | str = "line") -> Column:
    """The text after the first ``,``; NULL when there is none."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(F.instr(c, ",") > 0, F.substr(c, F.instr(c, ",") + F.lit(1)))


def readings(lines: DataFrame) -> DataFrame:
    """Numeric readings of the export lines:
    ``file_path, line_no, timestamp, value, tag``.

    Lines with an unreadable time or a missing or non-numeric value are
    dropped.
    """
    d = data_lines(lines).select(
        "file_path",
        "line_no",
        parse_iso_utc(F.substring_index("line", ",", 1)).alias("timestamp"),
        plain_number(C.strip_quotes(raw_value("line"))).alias("value"),
        tag_from_name("file_path").alias("tag"),
    )
    return d.where(F.col("timestamp").isNotNull() & F.col("value").isNotNull())


def rejected_lines(lines: DataFrame, signal_map: DataFrame) -> DataFrame:
    """Data lines that give no reading of a mapped tag: ``file_path, line_no, line, reason``.

    ``reason`` is the first that applies: ``unmapped_tag`` (the whole file),
    ``bad_time`` or ``bad_value``.
    """
    mapped = M.broadcast_if_small(signal_map.where("tag is not null").select(F.col("tag").alias("_tag")).distinct())
    reason = (
        F.when(F.col("_tag").isNull(), F.lit("unmapped_tag"))
        .when(parse_iso_utc(F.substring_index("line", ",", 1)).isNull(), F.lit("bad_time"))
        .when(plain_number(C.strip_quotes(raw_value("line"))).isNull(), F.lit("bad_value"))
    )
    d = data_lines(lines).join(mapped, tag_from_name("file_path") == F.col("_tag"), "left")
    return d.select("file_path", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def sampling_gaps(rows: DataFrame, factor: int = 10) -> DataFrame:
    """Readings that end a sampling gap per tag; repeated timestamps of a tag
    keep the row with the smallest (file_path, line_no)."""
    firsts = (
        rows.groupBy("tag", "timestamp")
        .agg(F.min(F.struct("file_path", "line_no")).alias("_f"))
        .select("tag", "timestamp", "_f.file_path", "_f.line_no")
    )
    # parsed once: the series sizing and the window both read it
    firsts = materialize(firsts)
    paired = with_previous(firsts, by=["tag"], time="timestamp", carry=["timestamp"], prefix="_p_")
    deltas = paired.withColumn(
        "delta_ns",
        ((F.unix_micros("timestamp") - F.unix_micros("_p_timestamp")) * F.lit(1000)).cast("long"),
    ).drop("_p_timestamp")
    # the deltas feed the thresholds and the gap filter
    deltas = materialize(deltas)
    return find_gaps(deltas, gap_threshold(deltas, by=["tag"], factor=factor), by=["tag"]).select(
        "tag", "file_path", "line_no", "timestamp", "delta_ns", "threshold_ns"
    )


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "tag_file_lines")


def _signal_map(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "signal_map")


# ---- queries over a folder of tables ---------------------------------------


def ingest_tag_files(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric readings with tag, machine and signal from the signal map."""
    r = readings(_lines(spark, folder))
    return M.attach_entity_signal(r, _signal_map(spark, folder)).select(
        "file_path", "line_no", "timestamp", "value", "tag", "entity", "signal"
    )


def tag_file_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that end a sampling gap per tag."""
    return sampling_gaps(readings(_lines(spark, folder)))


def keep_numeric_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines whose value is a number, with that number."""
    d = data_lines(_lines(spark, folder)).select(
        "file_path", "line_no", plain_number(C.strip_quotes(raw_value("line"))).alias("value")
    )
    return d.where(F.col("value").isNotNull())


def strip_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Value text of every line with surrounding quotes removed, all or once."""
    raw = raw_value("line")
    return _lines(spark, folder).select(
        "file_path",
        "line_no",
        raw.alias("raw"),
        C.strip_quotes(raw).alias("value"),
        C.strip_quotes(raw, once=True).alias("once"),
    )


def signal_from_filename(spark: SparkSession, folder: str) -> DataFrame:
    """The historian tag of every export file."""
    files = _lines(spark, folder).select("file_path").distinct()
    return files.select("file_path", tag_from_name("file_path").alias("tag"))


def attach_entity_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line's raw value with each mapping of its tag."""
    d = data_lines(_lines(spark, folder)).select(
        "file_path", "line_no", tag_from_name("file_path").alias("tag"), raw_value("line").alias("raw_value")
    )
    return M.attach_entity_signal(d, _signal_map(spark, folder)).select(
        "file_path", "line_no", "tag", "raw_value", "entity", "signal"
    )


def validate_signal_map(spark: SparkSession, folder: str) -> DataFrame:
    """(entity, tag) pairs listed more than once in the signal map."""
    return M.validate_signal_map(_signal_map(spark, folder))


# ---- the job that writes ------------------------------------------------------


def run_ingest_job(
    spark: SparkSession,
    lines: DataFrame,
    signal_map: DataFrame | None,
    out: str,
    numeric_only: bool = True,
    mode: str = "errorifexists",
) -> DataFrame:
    """Ingest per-tag exports into a narrow Parquet table under ``out``.

    With a signal map, the map is validated first: repeated (entity, tag)
    pairs are written as a report next to the table (``<out>_signal_map_report``,
    CSV), not fatal; every reading then gets one row per mapping of its tag.
    Without a map, readings keep only their tag.
    """
    use_utc(spark)
    r = readings(lines) if numeric_only else data_lines(lines).select(
        "file_path", "line_no",
        parse_iso_utc(F.substring_index("line", ",", 1)).alias("timestamp"),
        plain_number(C.strip_quotes(raw_value("line"))).alias("value"),
        tag_from_name("file_path").alias("tag"),
    )
    if signal_map is not None:
        report = M.validate_signal_map(signal_map)
        report.withColumn("signals", F.array_join("signals", "|")).write.mode(mode).option(
            "header", "true"
        ).csv(out.rstrip("/") + "_signal_map_report")
        r = M.attach_entity_signal(r, signal_map)
    r.write.mode(mode).parquet(out)
    return r
