"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept:

1. ``identify_languages`` rejects documents in no language that the table's
   labels teach.
2. ``remove_boilerplate`` takes out lines that many sites repeat, and documents
   that consist of nothing else.
3. ``remove_near_duplicates`` keeps one document of each group.
4. ``remove_benchmark_leaks`` rejects documents that hold benchmark passages.
5. ``pack`` cuts the rest into sequences of 2048 tokens.

All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm import decontamination, language_id, line_dedup, near_duplicates, packing
from plantline.session import new_work_folder, read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that their labels teach."""
    return language_id.keep_identified(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated boilerplate; those that were nothing else go.

    A document that had no words before stays. ``n_chars`` follows the text.
    """
    cleaned = line_dedup.remove_widespread_lines(docs)
    emptied = (F.col("lines_removed") > 0) & (F.trim(F.regexp_replace("text", r"\s+", " ")) == "")
    return cleaned.where(~emptied).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest id."""
    classes = near_duplicates.near_duplicate_classes(docs)
    return docs.join(classes.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = decontamination.with_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, packing.default_ranks_path())


STAGES = [
    ("identify_languages", identify_languages),
    ("remove_boilerplate", remove_boilerplate),
    ("remove_near_duplicates", remove_near_duplicates),
    ("remove_benchmark_leaks", remove_benchmark_leaks),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each one's result as Parquet."""
    folder = new_work_folder(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
