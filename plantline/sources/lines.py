"""Raw export files as tables of lines.

Raw exports are read as text, one row per physical line:
``file_path, line_no, line`` with ``line_no`` counted from 0 (the header, when
there is one). Everything downstream (dialect parsing, quarantine, size-bounded
splitting) works on such a line table, whether it came from ``read_lines`` or
was already stored as one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantline.functions.cells import file_name

LINE_COLUMNS = ["file_path", "line_no", "line"]


def read_lines(
    spark: SparkSession,
    root: str | Sequence[str],
    suffix: str | None = None,
    recursive: bool = True,
) -> DataFrame:
    """Read text files under ``root`` as ``file_path, line_no, line``.

    Each line keeps its file and its 0-based position in it. Text sources
    carry no row index, so the position is rebuilt from the order of rows in
    each split of a file: rows are numbered inside their split (one split is
    read by one task, in file order), and each split is offset by the line
    counts of the earlier splits of its file, from a table with one row per
    split. A very large file is therefore numbered by many tasks, never by
    one.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    if suffix:
        reader = reader.option("pathGlobFilter", f"*{suffix}")
    paths = [root] if isinstance(root, str) else list(root)
    raw = reader.text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_uri"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    return number_lines(raw.withColumn("file_path", decoded_path("_uri")).drop("_uri"))


def read_tree(spark: SparkSession, root: str, suffix: str | None = None) -> DataFrame:
    """Walk the folder tree under ``root`` and read its files as lines.

    ``file_path`` is the path below ``root``, so that moving a tree changes nothing.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    whole = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath()
    below = F.split("file_path", rf"\Q{whole.rstrip('/')}/\E", 2)[1]
    return read_lines(spark, root, suffix).withColumn("file_path", below)


def decoded_path(uri: Column | str) -> Column:
    """A file path from the URL-encoded metadata path, keeping ``+`` as is."""
    u = F.col(uri) if isinstance(uri, str) else uri
    return F.url_decode(F.replace(F.regexp_replace(u, "^file:(//)?", ""), F.lit("+"), F.lit("%2B")))


def number_lines(raw: DataFrame) -> DataFrame:
    """``file_path, line_no, line`` from rows of ``file_path, _block`` (the
    start of the split that read the row), ``_id`` (increasing within a
    split, in file order) and ``line``.

    Rows are numbered inside their split, and each split is offset by the
    line counts of the earlier splits of its file (one row per split).
    """
    inside = Window.partitionBy("file_path", "_block").orderBy("_id")
    rows = raw.withColumn("_pos", F.row_number().over(inside) - 1)
    before = (
        Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = (
        rows.groupBy("file_path", "_block")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    return (
        rows.join(splits, ["file_path", "_block"])
        .withColumn("line_no", F.col("_offset") + F.col("_pos"))
        .select(*LINE_COLUMNS)
    )


def selected(
    path: Column | str,
    contains: str | None = "Htc",
    suffix: str = ".csv",
    exclude_suffixes: Sequence[str] = ("_signal.csv",),
) -> Column:
    """File selection rule: the path contains ``contains`` (case-sensitive),
    ends with ``suffix``, and its name ends with none of ``exclude_suffixes``."""
    p = F.col(path) if isinstance(path, str) else path
    cond = p.endswith(suffix)
    if contains:
        cond = cond & p.contains(contains)
    for ex in exclude_suffixes:
        cond = cond & ~file_name(p).endswith(ex)
    return cond


def parent_folder(path: Column | str, levels: int = 2) -> Column:
    """Name of the folder ``levels`` above the file; NULL if there is none."""
    p = F.col(path) if isinstance(path, str) else path
    parts = F.split(p, "/")
    idx = F.size(parts) - F.lit(levels)
    return F.when(idx >= 1, F.element_at(parts, idx))


def scan_tree(
    lines: DataFrame,
    contains: str | None = "Htc",
    suffix: str = ".csv",
    exclude_suffixes: Sequence[str] = ("_signal.csv",),
) -> DataFrame:
    """The files to load: ``file_path, file_name, sub_folder, lines``.

    ``sub_folder`` is the folder two levels above the file (the export folder
    above ``Htc``); ``lines`` counts every line, blank ones and the header
    included.
    """
    picked = lines.where(selected("file_path", contains, suffix, exclude_suffixes))
    return picked.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines")).select(
        "file_path",
        file_name("file_path").alias("file_name"),
        parent_folder("file_path", 2).alias("sub_folder"),
        "lines",
    )


def count_rows(lines: DataFrame, header: bool = True) -> DataFrame:
    """Data rows per file: physical lines, blank ones included, less one for
    the header."""
    n = F.count(F.lit(1)) - F.lit(1 if header else 0)
    return lines.groupBy("file_path").agg(n.alias("rows"))


def ensure_header(lines: DataFrame, header: str) -> DataFrame:
    """Lines of files with and without a header, as one table of data lines.

    A file's line 0 is dropped only when it equals ``header`` exactly; every
    other line is data and is returned unchanged.
    """
    return lines.where(~((F.col("line_no") == 0) & (F.col("line") == F.lit(header))))


def distinct_file_stems(lines: DataFrame, stop: str = "_", suffix: str = ".csv") -> DataFrame:
    """Distinct file-name stems (the name before its last ``stop``) of the
    files ending with ``suffix``; names without ``stop`` are skipped."""
    names = lines.select(file_name("file_path").alias("_name")).distinct()
    names = names.where(F.col("_name").endswith(suffix) & (F.instr("_name", stop) > 0))
    tail = F.substring_index("_name", stop, -1)
    stem = F.substring(F.col("_name"), F.lit(1), F.length("_name") - F.length(tail) - F.lit(len(stop)))
    return names.select(stem.alias("stem")).distinct()


def replace_in_lines(lines: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Apply literal search-and-replace pairs in order to every line."""
    from plantline.functions.cells import replace_literals

    return lines.select("file_path", "line_no", replace_literals("line", pairs).alias("line"))
