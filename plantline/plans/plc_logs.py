"""Ingestion of semicolon PLC log exports.

The logs arrive as a tree of CSV files, one per export and signal group,
written by the controllers in their own dialect: ``;`` separated, ``"``
quoted, decimal commas, day-first Paris local times and logger status rows
such as ``$RT_OFF$``. The ingestion keeps the files under ``Htc`` folders,
finds each file's machine from its name stem through the entity map, types
every line and splits the lines into kept rows, control rows and rejected
lines (with a reason), so that kept + control + rejected = all data lines.

The functions named after a query take ``(spark, folder)`` where the folder
holds the ``plc_log_lines`` (``file_path, line_no, line``) and ``entity_map``
tables; the ``run_*`` jobs write outputs.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.functions import cells as C
from plantline.functions.cells import composite_label, split_quoted, strip_bom
from plantline.operators import mapping as M
from plantline.operators.gaps import find_gaps, gap_threshold
from plantline.operators.series import with_previous
from plantline.session import materialize, read_table, store, use_utc
from plantline.sinks import files as S
from plantline.sinks.csv import CSV_OPTIONS, write_csv
from plantline.sources import delimited as D
from plantline.sources import lines as L

# Logger status rows that are dropped from the kept rows.
CONTROL_NAMES = ("$RT_OFF$", "$RT_DIS$")

# Literal replacements applied by the text rewrite job.
DEFAULT_REPLACEMENTS = (("$RT_", "CTRL_"), (";", ","))

KEPT_COLUMNS = [
    "entity",
    "entity_signal",
    "file_path",
    "line_no",
    "var_name",
    "time",
    "var_value",
    "validity",
    "time_ms",
]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "plc_log_lines")


def _lookup(spark: SparkSession, folder: str) -> DataFrame:
    return M.build_entity_map(read_table(spark, folder, "entity_map"))


@dataclass
class PlcIngest:
    """Outputs of one ingestion: kept rows, rejected lines, all classified lines."""

    rows: DataFrame
    rejected: DataFrame
    classified: DataFrame


def classify_plc_lines(
    lines: DataFrame, lookup: DataFrame, columns: Mapping[str, str] = D.PLC_COLUMNS, dialect: D.Dialect = D.PLC_DIALECT
) -> DataFrame:
    """Every data line of the selected files with entity, typed cells and
    ``status``: ``kept``, ``control`` or the rejection reason (``unmapped_file``,
    ``field_count``, ``bad_time``, ``bad_value``)."""
    picked = lines.where(L.selected("file_path"))
    with_entity = M.attach_entity(picked, lookup, file_col="file_path")
    typed = D.typed_lines(with_entity, columns, dialect)
    status = (
        F.when(F.col("entity").isNull(), F.lit("unmapped_file"))
        .when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("VarName").isin(list(CONTROL_NAMES)), F.lit("control"))
        .otherwise(F.lit("kept"))
    )
    return typed.withColumn("status", status).drop("reason")


def ingest(lines: DataFrame, lookup: DataFrame) -> PlcIngest:
    """Kept rows and rejected lines of a PLC log line table."""
    return split_by_status(classify_plc_lines(lines, lookup))


def split_by_status(c: DataFrame) -> PlcIngest:
    """Kept rows and rejected lines of classified lines."""
    rows = c.where(F.col("status") == "kept").select(
        "entity",
        composite_label(["entity", "VarName"], "_").alias("entity_signal"),
        "file_path",
        "line_no",
        F.col("VarName").alias("var_name"),
        F.col("TimeString").alias("time"),
        F.col("VarValue").alias("var_value"),
        F.col("Validity").alias("validity"),
        F.col("Time_ms").alias("time_ms"),
    )
    rejected = c.where(~F.col("status").isin("kept", "control")).select(
        "file_path", "line_no", "line", F.col("status").alias("reason")
    )
    return PlcIngest(rows, rejected, c)


def signal_coverage(rows: DataFrame) -> DataFrame:
    """Per (file, signal): first and last time in file order and row count."""
    return rows.groupBy("entity", "file_path", "var_name").agg(
        F.min_by("time", "line_no").alias("start"),
        F.max_by("time", "line_no").alias("end"),
        F.count(F.lit(1)).alias("count"),
    ).select(
        "entity",
        F.col("var_name").alias("signal"),
        "start",
        "end",
        "count",
        F.col("file_path").alias("file"),
    )


def start_collisions(coverage: DataFrame, strict: bool = False) -> DataFrame:
    """Signals whose coverage starts at the same time in more than one file,
    such as a repeated export. ``strict`` makes any such signal fail the job."""
    out = (
        coverage.groupBy("entity", "signal", "start")
        .agg(F.count(F.lit(1)).alias("files"), F.array_sort(F.collect_list("file")).alias("file_paths"))
        .where(F.col("files") > 1)
    )
    if strict:
        found = out.limit(5).collect()
        if found:
            raise ValueError(f"coverage starts collide: {found}")
    return out


def sampling_gaps(rows: DataFrame, factor: int = 10) -> DataFrame:
    """Readings that end a sampling gap per (entity, var_name).

    Repeated times of a series (repeated exports) keep the row with the
    smallest (file_path, line_no); the threshold is ``factor`` times the
    series' lower median interval.
    """
    series = ["entity", "var_name"]
    firsts = (
        rows.where(F.col("time").isNotNull())
        .groupBy(*series, "time")
        .agg(F.min(F.struct("file_path", "line_no")).alias("_f"))
        .select(*series, "time", "_f.file_path", "_f.line_no")
    )
    # parsed once: the series sizing and the window both read it
    firsts = materialize(firsts)
    paired = with_previous(firsts, by=series, time="time", carry=["time"], prefix="_p_")
    deltas = paired.withColumn(
        "delta_ns", ((F.unix_micros("time") - F.unix_micros("_p_time")) * F.lit(1000)).cast("long")
    )
    # the deltas feed the median sketch, the median band and the gap filter
    deltas = materialize(deltas.drop("_p_time"))
    thresholds = gap_threshold(deltas, by=series, factor=factor)
    return find_gaps(deltas, thresholds, by=series).select(
        "entity", "var_name", "file_path", "line_no", "time", "delta_ns", "threshold_ns"
    )


# ---- queries over a folder of tables ---------------------------------------


def ingest_plc_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Clean typed PLC rows tagged with machine and machine_signal."""
    return ingest(_lines(spark, folder), _lookup(spark, folder)).rows.select(*KEPT_COLUMNS)


def plc_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of selected files that are neither kept nor control rows."""
    return ingest(_lines(spark, folder), _lookup(spark, folder)).rejected


def plc_signal_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and signal: first and last time in file order, row count."""
    return signal_coverage(ingest(_lines(spark, folder), _lookup(spark, folder)).rows)


def find_start_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Signals whose coverage starts at the same time in two or more files."""
    return start_collisions(plc_signal_coverage(spark, folder))


def plc_sampling_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that end a sampling gap per machine and signal."""
    return sampling_gaps(ingest(_lines(spark, folder), _lookup(spark, folder)).rows)


def build_entity_map(spark: SparkSession, folder: str) -> DataFrame:
    """File stem to machine lookup, later lines overriding earlier ones."""
    return _lookup(spark, folder)


def scan_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Typed scan of every PLC log file in its dialect."""
    return D.scan_delimited(_lines(spark, folder), D.PLC_COLUMNS, D.PLC_DIALECT)


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Column types of every PLC log file, inferred from all its cells."""
    return D.infer_column_types(_lines(spark, folder), D.PLC_DIALECT)


def scan_tree(spark: SparkSession, folder: str) -> DataFrame:
    """The PLC log files to load, with name, export folder and line count."""
    return L.scan_tree(_lines(spark, folder))


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows of each PLC log file."""
    return L.count_rows(_lines(spark, folder))


def distinct_file_stems(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct file-name stems of the PLC log files."""
    return L.distinct_file_stems(_lines(spark, folder))


def replace_literals(
    spark: SparkSession, folder: str, pairs: Sequence[tuple[str, str]] = DEFAULT_REPLACEMENTS
) -> DataFrame:
    """Every PLC log line after literal search-and-replace pairs."""
    return L.replace_in_lines(_lines(spark, folder), pairs)


def parse_day_first_time(spark: SparkSession, folder: str) -> DataFrame:
    """The day-first Paris time of every PLC data line as a UTC instant."""
    lines = _lines(spark, folder).where(F.col("line_no") >= 1)
    fields = split_quoted(strip_bom("line"), ";", '"')
    return (
        lines.select("file_path", "line_no", fields.alias("_f"))
        .where(F.size("_f") >= 2)
        .select("file_path", "line_no", F.col("_f")[1].alias("time_text"))
        .withColumn("time", C.parse_day_first_time("time_text"))
    )


def split_by_size(spark: SparkSession, folder: str, max_bytes: int = 65536) -> DataFrame:
    """Part number of every data line when files are cut to ``max_bytes``."""
    return S.split_parts(_lines(spark, folder), max_bytes)


def compact_files(spark: SparkSession, folder: str, max_bytes: int = 1_000_000) -> DataFrame:
    """Part number of every file when whole files are packed to ``max_bytes``."""
    return S.compact_parts(_lines(spark, folder), max_bytes)


def apply_cell_hook(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw cell of the PLC logs after the decimal-comma hook.

    Returns ``file_path, line_no, position, cell, hooked`` for every cell of
    every data line, the hook being given the column name from the file's
    header.
    """
    df = D.with_fields(_lines(spark, folder), D.PLC_DIALECT)
    cells = df.select(
        "file_path", "line_no", "_header", F.posexplode("_fields").alias("position", "cell")
    )
    name = F.try_element_at("_header", F.col("position") + 1)
    return cells.withColumn("hooked", D.PLC_DIALECT.hook(name, F.col("cell"))).drop("_header")


# ---- jobs that write --------------------------------------------------------


def run_ingest_job(
    spark: SparkSession,
    lines: DataFrame,
    entity_map: DataFrame,
    out: str,
    strict: bool = False,
    mode: str = "errorifexists",
) -> PlcIngest:
    """Ingest PLC log lines and write every output under ``out``:

    * ``rows/``: kept rows as comma CSV per ``entity`` and source sub-folder
      (the export folder above ``Htc``), derived columns last;
    * ``rejected/``: rejected lines with their reason;
    * ``coverage/``: coverage statistics per file and signal;
    * ``collisions/``: signals starting at the same time in several files.

    Every line is parsed once; all outputs come from the classified lines, kept
    in the shared folder by status.
    """
    use_utc(spark)
    classified = store(classify_plc_lines(lines, M.build_entity_map(entity_map)), "plc-lines", ["status"])
    result = split_by_status(classified)
    rows = result.rows.withColumn("sub_folder", L.parent_folder("file_path", 2))
    ordered = rows.select(
        "file_path", "line_no", "var_name", "time", "var_value", "validity", "time_ms",
        "entity_signal", "entity", "sub_folder",
    )
    ordered.withColumn("entity_folder", S.safe_key("entity")).write.mode(mode).options(
        **CSV_OPTIONS
    ).partitionBy("entity_folder", "sub_folder").csv(os.path.join(out, "rows"))
    write_csv(result.rejected, os.path.join(out, "rejected"), mode=mode)
    coverage = signal_coverage(result.rows)
    write_csv(coverage, os.path.join(out, "coverage"), mode=mode)
    collisions = start_collisions(coverage, strict=strict)
    collisions.withColumn("file_paths", F.array_join("file_paths", "|")).write.mode(mode).options(
        **CSV_OPTIONS
    ).csv(os.path.join(out, "collisions"))
    return result


def run_split_job(lines: DataFrame, out: str, max_bytes: int = S.DEFAULT_MAX_BYTES) -> DataFrame:
    """Cut oversized files into parts of at most ``max_bytes``, header repeated."""
    parts = S.split_parts(lines, max_bytes)
    S.write_parts(lines, parts, out)
    return parts


def run_compact_job(lines: DataFrame, out: str, max_bytes: int = S.DEFAULT_MAX_BYTES) -> DataFrame:
    """Pack whole files into parts of about ``max_bytes`` with one header each."""
    parts = S.compact_parts(lines, max_bytes)
    S.write_compacted(lines, parts, out)
    return parts


def merge_coverage(
    spark: SparkSession,
    lines: DataFrame,
    entity_map: DataFrame,
    target: str,
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Ingest one batch of PLC files and upsert its coverage statistics into
    the maintained table at ``target``, keyed by (file, signal).

    A new key is inserted and an existing key replaced, so running a batch
    again changes nothing. Returns the new table and its start collisions
    (``strict`` fails the job on any).
    """
    from plantline.streaming.common import upsert

    use_utc(spark)
    cov = signal_coverage(ingest(lines, M.build_entity_map(entity_map)).rows)
    table = upsert(spark, target, cov, ["file", "signal"])
    return table, start_collisions(table, strict)
