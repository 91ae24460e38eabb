"""Removal of boilerplate lines that many sites share.

The spread of a line is the number of distinct sites it occurs on. One
HyperLogLog sketch per line hash, merged by aggregation, estimates it; lines
whose estimate lies near the threshold are counted exactly. Of a line spread
over ``min_sites`` sites or more, the first occurrence stays (smallest id, then
smallest text hash, then position) and every other one is removed, so no
content leaves the corpus altogether.

Everything runs on built-in column functions. Rows shuffled per line are a few
numbers; a line that a third of all documents hold is reduced to one sketch
per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Estimates of a sketch with 2^12 registers err by 1.6% (one standard error).
SKETCH_LOG2_REGISTERS = 12

# Lines within this share of the threshold are counted exactly.
NEAR_SHARE = 0.1


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_hashes(text: Column) -> Column:
    """Hash of each line without its outer blanks; null for a blank line."""
    return F.transform(
        _lines(text),
        lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))),
    )


def _occurrences(docs: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    """One row of numbers per non-blank line: owner, site, position, line hash."""
    text = F.col(text_col)
    hashed = docs.select(
        F.struct(
            F.col(id_col).alias("id"),
            F.xxhash64(text).alias("text_hash"),
            F.crc32(text).alias("text_crc"),
        ).alias("owner"),
        F.xxhash64(F.col(site_col)).alias("site"),
        _line_hashes(text).alias("lines"),
    )
    return hashed.select("owner", "site", F.posexplode("lines").alias("pos", "line")).where(
        F.col("line").isNotNull()
    )


def widespread_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    min_sites: int = 10,
) -> DataFrame:
    """Lines found on at least ``min_sites`` distinct sites.

    Returns ``line`` (hash), ``sites`` (estimated, or exact near the
    threshold) and ``first``, the occurrence that is to stay. A null site
    counts as one site of its own.
    """
    found = _occurrences(docs, id_col, text_col, site_col)
    spread = (
        found.groupBy("line")
        .agg(
            F.min("site").alias("low"),
            F.max("site").alias("high"),
            F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LOG2_REGISTERS))).alias("sites"),
            F.min(F.struct("owner", "pos")).alias("first"),
        )
        .where((F.col("low") != F.col("high")) | F.lit(min_sites <= 1))
        .where(F.col("sites") >= min_sites * (1 - NEAR_SHARE))
        .select("line", "sites", "first")
    )
    near = spread.where(F.col("sites") <= min_sites * (1 + NEAR_SHARE)).drop("sites")
    exact = (
        found.join(near.select("line"), "line", "left_semi")
        .groupBy("line")
        .agg(F.countDistinct("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return spread.where(F.col("sites") > min_sites * (1 + NEAR_SHARE)).unionByName(
        near.join(exact, "line").select("line", "sites", "first")
    )


def remove_widespread_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    min_sites: int = 10,
) -> DataFrame:
    """``docs`` without the repeated occurrences of lines that many sites share.

    Keeps every row and column and adds ``lines_removed`` (long), replacing a
    column of that name. Texts keep their other lines, in order. Null and
    empty texts stay as they are with 0 lines removed. Rows equal in id and
    text count as one owner and get the same result; a null id is a value like
    any other.
    """
    docs = docs.drop("lines_removed")
    spread = widespread_lines(docs, id_col, text_col, site_col, min_sites)
    removed = (
        _occurrences(docs, id_col, text_col, site_col)
        .join(spread, "line")
        .where(F.struct("owner", "pos") != F.col("first"))
        .select("owner", "pos")
        .distinct()
        .groupBy("owner")
        .agg(F.collect_set("pos").alias("gone"))
        .select(
            F.xxhash64("owner.id", "owner.text_hash", "owner.text_crc").alias("owner_key"),
            F.col("owner.text_hash").alias("owner_text"),
            "gone",
        )
    )
    text = F.col(text_col)
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).select(
        "doc",
        F.xxhash64(f"doc.{id_col}", F.xxhash64(f"doc.{text_col}"), F.crc32(f"doc.{text_col}")).alias("owner_key"),
        F.xxhash64(f"doc.{text_col}").alias("owner_text"),
    )
    joined = keyed.join(removed, ["owner_key", "owner_text"], "left").select("doc.*", F.col("gone").alias("lines_removed"))
    kept_lines = F.filter(_lines(text), lambda line, i: ~F.array_contains("lines_removed", i))
    cleaned = F.when(F.col("lines_removed").isNull(), text).otherwise(F.array_join(kept_lines, "\n"))
    return joined.withColumns(
        {
            text_col: cleaned,
            "lines_removed": F.coalesce(F.size("lines_removed"), F.lit(0)).cast("long"),
        }
    )
