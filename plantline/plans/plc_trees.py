"""Whole trees of PLC exports whose files differ in their columns.

Controllers of different age export different columns, in an order and letter case
of their own. The job walks a tree, merges the headers of its files into one
schema, finds each file's machine and types every line by the rules of the PLC
logs. Written back, each file has its own columns again.
"""

from __future__ import annotations

import dataclasses
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.functions.cells import composite_label, except_columns, decimal_comma_hook, split_quoted, strip_bom
from plantline.operators.columns import add_derived_columns, select_columns
from plantline.operators.mapping import broadcast_if_small, build_entity_map
from plantline.plans.plc_logs import classify_plc_lines, signal_coverage, start_collisions
from plantline.session import read_table, store, use_utc
from plantline.sinks.csv import write_csv
from plantline.sinks.files import safe_key
from plantline.sources import delimited as D
from plantline.sources.lines import parent_folder, read_tree, selected

# Columns with a known meaning; all others are text.
KNOWN_COLUMNS = {**D.PLC_COLUMNS, "Unit": "string", "Operator": "string", "Remark": "string"}

# A tree with more different column names than this is no PLC export.
MOST_COLUMNS = 1000

DERIVED = ["Entity_Signal", "Entity"]


def _names(line: str = "line") -> Column:
    return split_quoted(strip_bom(line), D.PLC_DIALECT.sep, D.PLC_DIALECT.quote)


def merged_columns(lines: DataFrame) -> dict[str, str]:
    """Columns of all selected files with their types.

    The known ones come first; any other is text and spelled as in the first
    file, in path order, that has it.
    """
    headers = lines.where(selected("file_path") & (F.col("line_no") == 0))
    names = headers.select("file_path", F.explode(_names()).alias("name")).where("name <> ''")
    found = names.groupBy(F.lower("name").alias("key")).agg(F.min_by("name", "file_path").alias("name"))
    rows = found.orderBy("key").limit(MOST_COLUMNS + 1).collect()
    if len(rows) > MOST_COLUMNS:
        raise ValueError(f"more than {MOST_COLUMNS} different column names, such as {rows[-1]['name']!r}")
    known = {name.lower() for name in KNOWN_COLUMNS}
    return KNOWN_COLUMNS | {r["name"]: "string" for r in rows if r["key"] not in known}


def classify_tree(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every data line of the selected files with all columns of the tree, the
    derived ones and ``status`` (see ``classify_plc_lines``)."""
    columns = merged_columns(lines)
    texts = [name for name, kind in columns.items() if kind != "double"]
    dialect = dataclasses.replace(D.PLC_DIALECT, any_case=True, hook=except_columns(texts, decimal_comma_hook))
    classified = classify_plc_lines(lines.select("file_path", "line_no", "line"), lookup, columns, dialect)
    derived = {"Entity_Signal": composite_label(["entity", "VarName"], "_"), "_entity": F.col("entity")}
    out = add_derived_columns(classified, derived, source=list(columns)).drop("entity").withColumnRenamed("_entity", "Entity")
    return select_columns(out, ["file_path", "line_no", *columns, *DERIVED, "line", "status"])


def kept_rows(classified: DataFrame) -> DataFrame:
    """The kept lines of a tree: place, source columns, derived columns."""
    return classified.where("status = 'kept'").drop("line", "status")


def _csv_cell(df: DataFrame, name: str) -> Column:
    """A value as it stands in a comma CSV; NULL is empty."""
    kind = df.schema[name].dataType.typeName()
    text = F.date_format(name, "yyyy-MM-dd'T'HH:mm:ss'Z'") if kind == "timestamp" else F.col(name).cast("string")
    if kind == "string":
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when(text.rlike('[",]'), quoted).otherwise(text)
    return F.coalesce(text, F.lit(""))


def write_by_source(rows: DataFrame, lines: DataFrame, out: str) -> None:
    """Write one comma CSV per source file, with that file's columns and the derived ones last.

    Folders are the machine, the export folder above the file's own, and the file.
    """
    columns = [c for c in rows.columns if c not in ("file_path", "line_no")]
    keys = F.array(*[F.lit(c.lower()) for c in columns])
    headers = lines.where(F.col("line_no") == 0).select("file_path", F.concat(_names(), F.array(*map(F.lit, DERIVED))).alias("names"))
    known = F.filter("names", lambda n: F.array_contains(keys, F.lower(n)))
    values = rows.select("file_path", "line_no", "Entity", F.array(*[_csv_cell(rows, c) for c in columns]).alias("values"))
    body = values.join(broadcast_if_small(headers.withColumn("names", known), D.MAX_BROADCAST_FILES), "file_path").select(
        "file_path", "line_no", "Entity",
        F.array_join(F.transform("names", lambda n: F.element_at("values", F.array_position(keys, F.lower(n)).cast("int"))), ",").alias("text"),
    )
    heads = headers.join(rows.select("file_path", "Entity").distinct(), "file_path").select(
        "file_path", F.lit(0).cast("long").alias("line_no"), "Entity", F.array_join(known, ",").alias("text")
    )
    folders = ["machine", "export", "file"]
    (
        heads.unionByName(body)
        .withColumns(
            {
                "machine": safe_key("Entity"),
                "export": parent_folder("file_path", 2),
                "file": F.concat_ws("-", safe_key(F.substring_index("file_path", "/", -1)), F.hex(F.xxhash64("file_path"))),
            }
        )
        .repartition("file_path")
        .sortWithinPartitions(*folders, "line_no")
        .select(*folders, "text")
        .write.partitionBy(*folders)
        .text(out)
    )


def run_tree_job(spark: SparkSession, root: str, entity_map: DataFrame, out: str) -> DataFrame:
    """Load the tree of files under ``root`` and write every output under ``out``:

    * ``rows/``: each source file as a comma CSV of its own (see ``write_by_source``);
    * ``rejected/``: rejected lines with their reason;
    * ``coverage/``: first and last time and row count per file and signal;
    * ``collisions/``: signals that start at the same time in several files.

    Every line is parsed once. Returns the kept rows with the columns of all files.
    """
    use_utc(spark)
    lines = store(read_tree(spark, root, ".csv"), "tree-lines")
    classified = store(classify_tree(lines, build_entity_map(entity_map)), "tree-rows", ["status"])
    rows = kept_rows(classified)
    write_by_source(rows, lines, os.path.join(out, "rows"))
    rejected = classified.where(~F.col("status").isin("kept", "control"))
    write_csv(rejected.select("file_path", "line_no", "line", F.col("status").alias("reason")), os.path.join(out, "rejected"))
    coverage = signal_coverage(
        rows.select(F.col("Entity").alias("entity"), "file_path", "line_no", F.col("VarName").alias("var_name"), F.col("TimeString").alias("time"))
    )
    write_csv(coverage, os.path.join(out, "coverage"))
    collisions = start_collisions(coverage).withColumn("file_paths", F.array_join("file_paths", "|"))
    write_csv(collisions, os.path.join(out, "collisions"))
    return rows


def load_plc_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Kept rows of a tree that is stored as a table of lines."""
    use_utc(spark)
    lines = read_table(spark, folder, "plc_tree_lines")
    return kept_rows(classify_tree(lines, build_entity_map(read_table(spark, folder, "entity_map"))))
