"""Toxic documents and the sentences that make them so.

Labels exist for whole documents only. A document is taken as toxic if any of
its sentences is: each sentence gets a probability from its letter groups, and
noisy-or combines them, ``1 - prod(1 - p)``. Fitting that to the documents'
labels teaches the sentence scores, which then point out the offending
sentences. Groups of four and five letters, blanks included, also catch
inflected and compound forms of an insult.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm import flat
from plantline.llm.samples import sample_per_label

# Sampled documents per label.
DOCS_PER_LABEL = 4_000

# Hashed letter groups; only those held by LEAST_DOCS sampled documents and
# among the FEATURES most telling ones get a weight.
GROUPS = (4, 5)
BUCKET_BITS = 20
LEAST_DOCS = 4
FEATURES = 3_000

# Steps of the fit, their size and the penalty on squared weights.
STEPS = 300
STEP_SIZE = 0.1
L2 = 1e-5

# Sentences at or above this are reported.
OFFENDING = 0.5

_OUTSIDE = 1 << BUCKET_BITS  # bucket of a group that would reach past its text
_PLAIN = np.array([ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)] + [*range(128, 256)], np.uint32)
_ENDS_SENTENCE = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per bucket, with a 0 for groups outside, and the bias of a sentence."""

    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class Sentences:
    """First byte, end and text of each sentence that has a letter or digit."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def split_sentences(data: np.ndarray, offsets: np.ndarray) -> Sentences:
    """Sentences end at a stop, a line's end or the text's end."""
    ends = np.union1d(np.flatnonzero(_ENDS_SENTENCE[data]) + 1, offsets[1:])
    ends = ends[ends > 0]
    starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
    if not len(data):
        return Sentences(starts[:0], starts[:0], starts[:0])
    worded = np.add.reduceat(_PLAIN[data] != 32, starts) > 0
    starts, ends = starts[worded], ends[worded]
    return Sentences(starts, ends, np.searchsorted(offsets, starts, side="right") - 1)


def group_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each size, the bucket of the letter group that starts at each byte."""
    plain = np.concatenate([_PLAIN[data], np.zeros(max(GROUPS), np.uint32)])
    hashed = np.zeros(len(data), np.uint32)
    for n in range(1, max(GROUPS) + 1):
        hashed = (hashed + plain[n - 1 : n - 1 + len(data)]) * np.uint32(0x9E3779B1)
        hashed ^= hashed >> np.uint32(15)
        if n in GROUPS:
            buckets = ((hashed * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)
            for back in range(1, n):
                buckets[np.maximum(offsets[1:] - back, offsets[:-1])[offsets[1:] > offsets[:-1]]] = _OUTSIDE
            yield buckets


def _chance(sums: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def _none_toxic(scores: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """Probability per text that none of its sentences is toxic."""
    return np.exp(np.bincount(text, weights=np.log1p(-np.minimum(scores, 1 - 1e-12)), minlength=count))


def _telling_buckets(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """Buckets whose share of toxic documents departs most from the usual one."""
    held = np.zeros((2, _OUTSIDE + 1))
    for text, label in zip(texts, toxic):
        data = np.frombuffer(text.encode(), np.uint8)
        for buckets in group_buckets(data, np.array([0, len(data)])):
            held[int(label), flat.distinct(buckets)] += 1
    # two sizes of group can share a bucket and count a text twice
    clean, bad = np.minimum(held / np.array([[(toxic == 0).sum()], [(toxic == 1).sum()]]), 1)
    spread = np.sqrt((clean * (1 - clean) / (toxic == 0).sum()) + (bad * (1 - bad) / (toxic == 1).sum()) + 1e-6)
    score = np.abs(bad - clean) / spread
    score[held.sum(axis=0) < LEAST_DOCS] = 0
    score[_OUTSIDE] = 0
    best = np.argsort(-score, kind="stable")[:FEATURES]
    return np.sort(best[score[best] > 0])


def fit_texts(texts: list[str], toxic: np.ndarray, importance: np.ndarray) -> ToxicityModel:
    """Fit the noisy-or of sentence scores to the texts' labels by gradient steps."""
    telling = _telling_buckets(texts, toxic)
    number = np.full(_OUTSIDE + 1, -1, np.int32)
    number[telling] = np.arange(len(telling))
    features, sentence, owner = [], [], []
    count = 0
    for i, text in enumerate(texts):
        data = np.frombuffer(text.encode(), np.uint8)
        offsets = np.array([0, len(data)])
        found = split_sentences(data, offsets)
        for buckets in group_buckets(data, offsets):
            at = np.flatnonzero(number[buckets] >= 0)
            features.append(number[buckets[at]])
            sentence.append(np.searchsorted(found.end, at, side="right") + count)
        owner.append(np.full(len(found.end), i))
        count += len(found.end)
    feature, within, text_of = map(np.concatenate, (features, sentence, owner))
    pairs = flat.distinct(within.astype(np.int64) * len(telling) + feature)  # once a sentence
    within, feature = pairs // len(telling), pairs % len(telling)
    within = np.minimum(within, count - 1)
    importance = importance / importance.sum()

    values = np.append(np.zeros(len(telling)), -5.0)
    slope, bend = np.zeros(len(values)), np.zeros(len(values))
    for step in range(1, STEPS + 1):
        scores = _chance(np.bincount(within, weights=values[feature], minlength=count) + values[-1])
        clean = _none_toxic(scores, text_of, len(texts))
        pull = importance * np.where(toxic == 1, -clean / np.maximum(1 - clean, 1e-6), 1.0)
        by_sentence = pull[text_of] * scores
        gradient = np.append(
            np.bincount(feature, weights=by_sentence[within], minlength=len(telling)) + L2 * values[:-1],
            by_sentence.sum(),
        )
        slope = 0.9 * slope + 0.1 * gradient
        bend = 0.99 * bend + 0.01 * gradient**2
        values = values - STEP_SIZE * slope / (1 - 0.9**step) / (np.sqrt(bend / (1 - 0.99**step)) + 1e-6)
    weights = np.zeros(_OUTSIDE + 1, np.float32)
    weights[telling] = values[:-1]
    return ToxicityModel(weights, float(values[-1]))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from the ``toxic`` labels (0 or 1) of a bounded sample of ``doc_id``.

    The labels are sampled first, so only the sample's texts leave their place.
    Returns None unless documents of both labels are found.
    """
    chosen = sample_per_label(labels.select("doc_id", "toxic"), "toxic", DOCS_PER_LABEL, key="doc_id")
    # about DOCS_PER_LABEL rows for each of two labels
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas()
    toxic = sample["toxic"].to_numpy(float)
    if not 0 < toxic.sum() < len(toxic):
        return None
    return fit_texts(sample["text"].tolist(), toxic, sample["weight"].to_numpy(float))


def score_texts(model: ToxicityModel, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
    """Score of each text, and its offending sentences with theirs."""
    data, offsets = flat.flat_bytes(texts)
    found = split_sentences(data, offsets)
    offending: list[list[dict]] = [[] for _ in range(len(texts))]
    if not len(found.start):
        return np.zeros(len(texts)), offending
    hits = []
    for buckets in group_buckets(data, offsets):
        at = np.flatnonzero(model.weights[buckets])
        hits.append((np.searchsorted(found.end, at, side="right").astype(np.int64) << BUCKET_BITS) + buckets[at])
    pairs = flat.distinct(np.concatenate(hits))  # once a sentence
    sentence, weights = pairs >> BUCKET_BITS, model.weights[pairs & (_OUTSIDE - 1)]
    inside = sentence < len(found.end)
    scores = _chance(np.bincount(sentence[inside], weights=weights[inside], minlength=len(found.end)) + model.bias)
    for i in np.flatnonzero(scores >= OFFENDING):
        words = data[found.start[i] : found.end[i]].tobytes().decode("utf-8", "replace")
        offending[found.text[i]].append({"sentence": words.strip(), "score": float(scores[i])})
    return 1 - _none_toxic(scores, found.text, len(texts)), offending


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Score each whole text; returns ``doc_id``, ``score`` and ``offending``.

    ``offending`` lists the sentences at or above 0.5 with their own scores, in
    order. A null or empty text, or one without words, scores 0 and has none,
    as does every text without a model. Rows with a null or repeated id are
    scored like any other.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    kind = "array<struct<sentence: string, score: double>>"
    if model is None:
        return rows.select("doc_id", F.lit(0.0).alias("score"), F.array().cast(kind).alias("offending"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    listed = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.text_slices(batches, "text"):
            scores, offending = score_texts(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array(offending, listed)],
                names=["doc_id", "score", "offending"],
            )

    return rows.mapInArrow(scored, f"doc_id long, score double, offending {kind}")
