"""Corpus jobs over a folder of tables.

Each function takes a Spark session and the folder and returns the job's
result for the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm import collocations, language_id, line_dedup, ngram_model, packing, sharding, toxicity
from plantline.llm.decontamination import with_leaks
from plantline.llm.encoders import vocabulary_path
from plantline.llm.near_duplicates import near_duplicate_classes
from plantline.llm.pivot_tables import simhash_classes
from plantline.llm.token_alignment import align_tokens, with_link_counts
from plantline.session import read_table


def _fold(folds: int) -> Column:
    """Fold of a document, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten sites or more share."""
    return line_dedup.remove_widespread_lines(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, numbered inside each."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32",
        F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens; one row per piece, its ids as a checksum."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), packing.default_ranks_path())
    return pieces.select(
        "doc_id", "start", F.col("length").cast("long").alias("length"),
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", F.col("offset").cast("long").alias("offset"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(_fold(5) != 0).select("doc_id", "toxic")
    model = toxicity.fit_toxicity_model(docs, labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the ids is never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_language_model(docs.where(_fold(4) != 2))
    return language_id.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document, and which one of each stays."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a tenth of the ids is never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = ngram_model.train(docs.where(_fold(10) != 0))
    return ngram_model.score(docs, model).select(
        "doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = with_leaks(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies lie in every document, and how usual their links are."""
    docs = read_table(spark, folder, "documents")
    aligned = align_tokens(docs, vocabulary_path("byte_bpe_50k.tiktoken"), vocabulary_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations.find_collocations(read_table(spark, folder, "documents"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the class of those near it."""
    return simhash_classes(read_table(spark, folder, "documents"))
