"""Matching of two plant tag catalogs.

The ``tag_catalog`` table holds two catalogs side by side: ``left_tag,
left_description`` and ``right_tag, right_description``, in file order
``line_no``. The two sides name the same instruments differently (case,
separators, spacing, accents), so each entry is matched to its nearest
counterpart by edit distance.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.operators import matching as X
from plantline.session import read_table, use_utc
from plantline.sinks.csv import write_csv


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "tag_catalog")


def nearest_string(spark: SparkSession, folder: str) -> DataFrame:
    """Closest right tag of every distinct left tag, ignoring case."""
    cat = _catalog(spark, folder)
    sources = cat.select("left_tag").where(F.col("left_tag").isNotNull())
    ranked = X.ranked_candidates(cat, F.col("right_tag"))
    return X.nearest(sources, "left_tag", ranked, "text", "rank", ignore_case=True).withColumnRenamed(
        "source", "left_tag"
    )


def match_tag_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    """Both catalogs matched both ways by tag, description and both combined."""
    return X.match_catalogs(_catalog(spark, folder))


def run_match_job(spark: SparkSession, catalog: DataFrame, out: str, mode: str = "errorifexists") -> DataFrame:
    """Write each direction's matches as header CSV parts under ``out/<direction>``."""
    use_utc(spark)
    matches = X.match_catalogs(catalog)
    for direction in ("left_to_right", "right_to_left"):
        part = matches.where(F.col("direction") == direction).orderBy("line_no")
        write_csv(part, os.path.join(out, direction), mode=mode)
    return matches
