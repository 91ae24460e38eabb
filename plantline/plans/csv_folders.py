"""Folders of CSV files whose layout is not known beforehand.

``csv_files`` lists the files with their separator and whether they have a
header; ``csv_file_lines`` holds their lines. Every file gets its own column
names and types, inferred from all its cells, and its cells are converted to
them. Files that can't be read and lines that don't fit are reported.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.functions.cells import local_time_to_utc, split_quoted, strip_bom
from plantline.operators.mapping import broadcast_if_small
from plantline.operators.series import DEFAULT_ROWS_PER_BUCKET, preceding_total
from plantline.session import materialize, read_table, use_utc
from plantline.sinks.csv import write_csv
from plantline.sinks.files import write_parts
from plantline.sources.delimited import MAX_BROADCAST_FILES, TYPE_RANKS, Dialect, classify_cell

PLAIN = Dialect(quote='"', time_format="yyyy-MM-dd'T'HH:mm:ss'Z'")

_INTEGERS = (TYPE_RANKS["smallint"], TYPE_RANKS["bigint"])


def _fields(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines with their file's properties and ``fields``, split at its separator."""
    separators = [r[0] for r in files.select("separator").distinct().collect()]  # a few characters
    line = F.when(F.col("line_no") == 0, strip_bom("line")).otherwise(F.col("line"))
    fields = F.lit(None).cast("array<string>")
    for separator in separators:
        fields = F.when(F.col("separator") == separator, split_quoted(line, separator, PLAIN.quote)).otherwise(fields)
    return lines.join(files, "file_path").withColumn("fields", fields)


def _headers(split: DataFrame, files: DataFrame) -> DataFrame:
    """One row per file: ``status``, ``names`` and the number of ``data_lines``."""
    first = F.max(F.when(F.col("line_no") == 0, F.col("fields")))
    seen = split.groupBy("file_path").agg(first.alias("first"), F.count(F.lit(1)).alias("lines"))
    lowered = F.transform("first", F.lower)
    bad = F.exists("first", lambda n: n == "") | (F.size(F.array_distinct(lowered)) < F.size("first"))
    numbered = F.transform("first", lambda _, i: F.concat(F.lit("Column_"), (i + 1).cast("string")))
    data_lines = F.coalesce("lines", F.lit(0)) - (F.col("has_header") & F.col("lines").isNotNull()).cast("int")
    return files.join(seen, "file_path", "left").select(
        "file_path",
        F.when(F.col("lines").isNull(), "empty")
        .when(F.col("has_header") & (F.col("lines") <= 1), "header_only")
        .when(F.col("has_header") & bad, "bad_header")
        .otherwise("loaded").alias("status"),
        F.when(F.col("has_header"), F.col("first")).otherwise(numbered).alias("names"),
        data_lines.cast("long").alias("data_lines"),
    )


def _fits(rank: Column, kind: Column) -> Column:
    """Whether a cell of type ``rank`` is a value of a column of type ``kind``."""
    whole = rank.between(*_INTEGERS)
    return (
        rank.isNull()
        | (rank == kind)
        | (whole & kind.between(*_INTEGERS))
        | (whole & (kind == TYPE_RANKS["float"]))
        | ((whole | (rank == TYPE_RANKS["float"])) & (kind == TYPE_RANKS["double"]))
    )


def _checked(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Files with status and names, and the data lines of those to load with ``kept``."""
    use_utc(spark)
    files = read_table(spark, folder, "csv_files").select("file_path", "separator", "has_header")
    split = _fields(read_table(spark, folder, "csv_file_lines").select("file_path", "line_no", "line"), files)
    headers = materialize(_headers(split, files))
    ranks = F.transform("fields", lambda c: F.when(c != "", classify_cell(c, PLAIN)))
    data = materialize(
        split.where((F.col("line_no") > 0) | ~F.col("has_header"))
        .join(headers.where("status = 'loaded'").select("file_path", "names"), "file_path")
        .select("file_path", "line_no", "line", "names", "fields", ranks.alias("ranks"))
    )
    wide = F.size("fields") == F.size("names")
    kinds = (
        data.where(wide).select("file_path", F.posexplode("ranks").alias("position", "rank"))
        .groupBy("file_path", "position")
        .agg(F.coalesce(F.max("rank"), F.lit(TYPE_RANKS["string"])).alias("kind"))
        .groupBy("file_path")  # one entry a column
        .agg(F.array_sort(F.collect_list(F.struct("position", "kind"))).alias("kinds"))
        .select("file_path", F.transform("kinds", lambda k: k["kind"]).alias("kinds"))
    )
    fitting = F.forall(F.zip_with("ranks", "kinds", _fits), lambda ok: ok)
    kept = F.coalesce(wide & fitting, F.lit(False))
    return headers, data.join(kinds, "file_path", "left").withColumn("kept", kept)


def load_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per cell of every line that fits its file's inferred types.

    The value stands in the column of its type; an empty cell leaves all null.
    """
    _, lines = _checked(spark, folder)
    cells = lines.where("kept").select(
        "file_path", "line_no", F.posexplode(F.arrays_zip("names", "fields", "kinds")).alias("position", "c")
    )
    text = F.when(F.col("c.fields") != "", F.col("c.fields"))
    kind = F.lit(None).cast("string")
    for name, rank in TYPE_RANKS.items():
        kind = F.when(F.col("c.kinds") == rank, name).otherwise(kind)
    cells = cells.select("file_path", "line_no", "position", F.col("c.names").alias("column"), kind.alias("type"), text.alias("cell"))
    of = F.col("type")
    cell = F.col("cell")
    return cells.select(
        "file_path", "line_no", "position", "column", "type",
        F.when(of.isin("smallint", "int", "bigint"), cell.try_cast("long")).alias("int_value"),
        F.when(of.isin("float", "double"), cell.try_cast("double")).alias("num_value"),
        F.when(of == "boolean", cell == "true").alias("bool_value"),
        F.when(of == "timestamp", local_time_to_utc(cell, PLAIN.time_format, PLAIN.zone)).alias("time_value"),
        F.when(of == "string", cell).alias("text_value"),
    )


def rejected_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines that loading leaves out, with the first reason that applies.

    A file whose header can't be used loses all of its lines.
    """
    headers, lines = _checked(spark, folder)
    reason = F.when(F.size("fields") == F.size("names"), "bad_value").otherwise("field_count")
    unusable = headers.where("status = 'bad_header'").select("file_path")
    lost = read_table(spark, folder, "csv_file_lines").where("line_no > 0").join(unusable, "file_path")
    return lines.where("not kept").select("file_path", "line_no", "line", reason.alias("reason")).unionByName(
        lost.select("file_path", "line_no", "line", F.lit("bad_header").alias("reason"))
    )


@dataclass
class JoinedFiles:
    """Files of each folder under one header."""

    rows: DataFrame  # chosen columns of every joined line, with its place and origin
    lines: DataFrame  # all fields of these lines, with ``folder`` and ``position``
    headers: DataFrame  # the header of each folder
    other_headers: DataFrame  # files left out for their header, with both headers
    rejected: DataFrame  # lines of joined files with another number of fields


def join_files(
    lines: DataFrame, files: DataFrame, columns: Sequence[str], rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> JoinedFiles:
    """Join the files of each folder under the header of its first usable file.

    A file with a header joins if its names are the same in the same order, one
    without if it has as many fields. ``columns`` are picked by name in any letter
    case; a folder without such a column has null there. They are added to
    ``folder``, ``position``, ``file_path`` and ``line_no`` and must not share a name.
    """
    taken = {"folder", "position", "file_path", "line_no"}
    lowered = [c.lower() for c in columns]
    if len(taken | set(lowered)) < len(taken) + len(lowered):
        raise ValueError(f"columns {list(columns)} repeat a name or clash with {sorted(taken)}")
    split = _fields(lines.select("file_path", "line_no", "line"), files)
    heads = _headers(split, files).join(files.select("file_path", "has_header"), "file_path")
    heads = materialize(heads.withColumn("folder", F.regexp_replace("file_path", "/?[^/]*$", "")))
    first = F.min_by("names", "file_path")
    common = heads.where("has_header and status = 'loaded'").groupBy("folder").agg(first.alias("header"))
    compared = heads.where("names is not null").join(common, "folder")
    same = F.when(F.col("has_header"), F.col("names") == F.col("header")).otherwise(F.size("names") == F.size("header"))
    joined = compared.where(same).select("file_path", "folder", "header")
    data = split.where((F.col("line_no") > 0) | ~F.col("has_header")).join(
        broadcast_if_small(joined, MAX_BROADCAST_FILES), "file_path"
    )
    fits = F.size("fields") == F.size("header")
    one = data.where(fits).select("folder", "file_path", "line_no", "line", "header", "fields", F.lit(1).alias("_one"))
    placed = preceding_total(one, ["folder"], ["file_path", "line_no"], "_one", rows_per_bucket, name="_before")
    placed = placed.withColumn("position", F.col("_before") + 1)

    def cell(name: str) -> Column:
        at = F.array_position(F.transform("header", F.lower), name.lower()).cast("int")
        return F.when(at > 0, F.nullif(F.try_element_at("fields", at), F.lit("")))

    return JoinedFiles(
        rows=placed.select("folder", "position", "file_path", "line_no", *[cell(c).alias(c.lower()) for c in columns]),
        lines=placed.select("folder", "position", "fields"),
        headers=common,
        other_headers=compared.where(~same).select("file_path", "folder", "names", "header"),
        rejected=data.where(~fits).select("file_path", "line_no", "line", F.lit("field_count").alias("reason")),
    )


def run_join_job(lines: DataFrame, files: DataFrame, columns: Sequence[str], out: str) -> JoinedFiles:
    """Join the files of each folder and write under ``out``:

    * ``folders/``: one comma-separated file per folder, the header once, lines in order;
    * ``other_headers/``: files left out for their header, with both headers;
    * ``rejected/``: lines of the wrong width.
    """
    result = join_files(lines, files, columns)

    def text(fields: str) -> Column:
        quoted = F.transform(fields, lambda c: F.when(c.rlike('[",]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c))
        return F.array_join(quoted, ",")

    whole = result.headers.select(F.col("folder").alias("file_path"), F.lit(0).cast("long").alias("line_no"), text("header").alias("line")).unionByName(
        result.lines.select(F.col("folder").alias("file_path"), F.col("position").alias("line_no"), text("fields").alias("line"))
    )
    one_part = whole.where("line_no > 0").select("file_path", "line_no", F.lit(1).alias("part"))
    write_parts(whole, one_part, os.path.join(out, "folders"))
    named = result.other_headers.withColumns({c: text(c) for c in ("names", "header")})
    write_csv(named, os.path.join(out, "other_headers"))
    write_csv(result.rejected, os.path.join(out, "rejected"))
    return result


def join_csv_files(
    spark: SparkSession, folder: str, columns: Sequence[str] = ("Taken_At", "VALUE", "reading", "pressure")
) -> DataFrame:
    """Chosen columns of the joined files of every folder, with each line's origin."""
    use_utc(spark)
    return join_files(read_table(spark, folder, "csv_file_lines"), read_table(spark, folder, "csv_files"), columns).rows


def csv_folder_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: whether it could be loaded, its columns and how many lines fit."""
    headers, lines = _checked(spark, folder)
    loaded = lines.groupBy("file_path").agg(F.count_if("kept").alias("loaded_lines"))
    count = F.coalesce("loaded_lines", F.lit(0)).cast("long")
    return headers.join(loaded, "file_path", "left").select(
        "file_path", "status",
        F.when(F.col("names").isNull(), 0).otherwise(F.size("names")).alias("columns"),
        count.alias("loaded_lines"), (F.col("data_lines") - count).alias("rejected_lines"),
    )
