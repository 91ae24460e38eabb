"""Language identification from character n-grams.

A sparse multinomial logistic regression on TF-IDF weights of hashed character
n-grams. Document frequencies come from all training texts. The weights are
learned by follow-the-regularised-leader steps with an elastic-net penalty on a
bounded sample per language; a temperature fitted on a part of the sample that
the weights have not seen turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.samples import sample_per_label

ORDERS = (1, 2, 3)
BUCKET_BITS = 16
UNKNOWN = "und"

# Sampled documents per language, passes over them, and the share kept back
# for the temperature.
DOCS_PER_LANGUAGE = 1_000
PASSES = 2
CALIBRATION_SHARE = 0.2

# Step size, its damping, and the two parts of the penalty.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.002, 0.001

# TF-IDF weights of a text sum to this.
SCALE = 50.0

# Characters hashed at once; longer texts are read in steps of this size.
STEP = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row per bucket: each language's weight times the idf, then the idf."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all character n-grams of a text, in steps."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    for start in range(0, len(points), STEP):
        part = points[start : start + STEP + max(ORDERS) - 1]
        hashed = np.zeros(len(part), np.uint32)
        for n in range(1, max(ORDERS) + 1):
            hashed = (hashed[: len(part) - n + 1] + part[n - 1 :] + np.uint32(n)) * np.uint32(0x9E3779B1)
            hashed ^= hashed >> np.uint32(15)
            if n in ORDERS:
                yield (hashed[:STEP] * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS)


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of a task's texts that hold each bucket."""
    found = np.zeros(1 << BUCKET_BITS, np.int64)
    texts = 0
    for batch in batches:
        for text in batch.column("text"):
            held = np.zeros(1 << BUCKET_BITS, bool)
            for buckets in ngram_buckets(text.as_py()):
                held[buckets] = True
            found += held
            texts += 1
    used = np.flatnonzero(found)
    yield pa.record_batch(
        [pa.array([-1, *used.tolist()], pa.int32()), pa.array([texts, *found[used].tolist()], pa.int64())],
        names=["bucket", "docs"],
    )


def inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Smoothed idf of every bucket over all texts of ``docs``."""
    counted = (
        docs.where(F.col("text").isNotNull()).select("text")
        .mapInArrow(_count_documents, "bucket int, docs long")
        .groupBy("bucket").agg(F.sum("docs").alias("docs"))
        .toPandas()  # at most one row a bucket
    )
    known = dict(zip(counted["bucket"], counted["docs"]))
    total = known.pop(-1, 0)
    held = np.zeros(1 << BUCKET_BITS)
    held[list(known)] = list(known.values())
    return np.log((1 + total) / (1 + held)) + 0.1


def _features(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(1 << BUCKET_BITS)
    for buckets in ngram_buckets(text):
        counts += np.bincount(buckets, minlength=1 << BUCKET_BITS)
    used = np.flatnonzero(counts)
    weights = counts[used] * idf[used]
    return used, SCALE * weights / max(weights.sum(), 1e-9)


def _probabilities(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def training_sample(docs: DataFrame) -> DataFrame:
    """``text`` and ``lang`` of about ``DOCS_PER_LANGUAGE`` documents of each language.

    Documents are picked by ``doc_id``, if there is one, and text: copies of one
    text are so picked one by one, however many there are.
    """
    key = F.xxhash64(*[c for c in ("doc_id", "text") if c in docs.columns])
    labelled = docs.where(F.col("text").isNotNull()).select("text", "lang", key.alias("key"))
    return sample_per_label(labelled, "lang", DOCS_PER_LANGUAGE, "key").select("text", "lang")


def fit_language_model(docs: DataFrame) -> LanguageModel | None:
    """Learn from ``text`` and ``lang``; rows without either are left out.

    Returns None when no row has both.
    """
    labelled = docs.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = training_sample(docs).toPandas()
    if sample.empty:
        return None
    sample = sample.sort_values(["text", "lang"]).sample(frac=1.0, random_state=1)
    idf = inverse_document_frequencies(labelled)
    languages = tuple(sorted(sample["lang"].unique()))
    labels = sample["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy()
    texts = sample["text"].tolist()
    kept_back = max(1, int(len(texts) * CALIBRATION_SHARE)) if len(texts) > 1 else 0

    size = (1 << BUCKET_BITS) + 1  # the last row is the bias
    z, n = np.zeros((size, len(languages))), np.zeros((size, len(languages)))

    def weights(used: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[used]) * np.maximum(np.abs(z[used]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[used])) / ALPHA + L2)

    for _ in range(PASSES):
        for text, label in zip(texts[kept_back:], labels[kept_back:]):
            used, values = _features(text, idf)  # again in each pass, to hold one text's only
            used, values = np.append(used, size - 1), np.append(values, 1.0)
            current = weights(used)
            miss = _probabilities(values @ current)
            miss[label] -= 1
            step = values[:, None] * miss
            grown = n[used] + step**2
            z[used] += step - (np.sqrt(grown) - np.sqrt(n[used])) / ALPHA * current
            n[used] = grown

    learned = weights(np.arange(size))
    temperature = 1.0
    if kept_back:
        features = (_features(text, idf) for text in texts[:kept_back])
        scores = np.stack([v @ learned[u] + learned[-1] for u, v in features])
        tried = np.geomspace(0.1, 10, 60)
        at = np.arange(kept_back)
        loss = [-np.log(_probabilities(scores / t)[at, labels[:kept_back]] + 1e-12).mean() for t in tried]
        temperature = float(tried[int(np.argmin(loss))])
    table = np.column_stack([learned[:-1] * idf[:, None], idf]).astype(np.float32)
    return LanguageModel(languages, table, learned[-1], temperature)


def predict(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """Language and its probability; ``und`` and 0 without any letter."""
    if not text or not any(c.isalpha() for c in text):
        return UNKNOWN, 0.0
    sums = np.zeros(model.weights.shape[1])
    for buckets in ngram_buckets(text):
        sums += model.weights[buckets].sum(axis=0, dtype=np.float64)
    scores = SCALE * sums[:-1] / sums[-1] + model.bias
    chances = _probabilities(scores / model.temperature)
    best = int(np.argmax(chances))
    return model.languages[best], float(chances[best])


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` for each whole text.

    A null text or one without letters gets ``und`` and score 0, as does every
    text without a model. All rows and columns stay; columns of the two names
    are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def identified(texts: pa.Array) -> pa.Array:
        langs, scores = zip(*(predict(shared.value, text.as_py()) for text in texts))
        return pa.StructArray.from_arrays([pa.array(langs), pa.array(scores)], names=["lang", "score"])

    found = docs.withColumn("lang_pred", identified(F.col("text").cast("string")))
    return found.select(*docs.columns, F.col("lang_pred.lang").alias("lang_pred"), F.col("lang_pred.score").alias("lang_score"))


def keep_identified(docs: DataFrame, least_score: float = 0.3) -> DataFrame:
    """Only documents in a language that the table's own labels teach.

    Texts without letters and those that no language claims with
    ``least_score`` are rejected. Columns stay as they are.
    """
    found = identify_languages(docs, fit_language_model(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= least_score)).select(docs.columns)
