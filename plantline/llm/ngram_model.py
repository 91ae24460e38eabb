"""Interpolated modified Kneser-Ney language model over word pairs.

Spark counts the pairs of neighbouring tokens of all training texts. Tasks sum
their own counts first, so a pair, however common, is shuffled once per few
million tokens. The counts are stored as sorted hash arrays that the scoring
workers map into memory.

Tokens are words, parted by white space with A-Z taken as a-z, and one end per
text, which also stands before its first word. A word is known by 64 bits of
hash where it is counted alone and by 32 where it is part of a pair.

The probability of a word after another is its discounted pair count plus what
the discounts left, spread by the number of different words it follows; what is
left there is spread evenly over the vocabulary and one unknown word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm import flat
from plantline.llm.hash_tables import count_keys, look_up, mapped_path, range_of, sum_by_key, write_range
from plantline.session import materialize, new_work_folder

END = np.uint64(0x9C0FFEE5EED5A1D7)

# A task sums its counts after so many tokens.
TOKENS_AT_ONCE = 3_000_000

# Text bytes whose pairs share one key range of the stored tables.
BYTES_PER_RANGE = 32_000_000

_COUNTS = "name string, part int, keys binary, values binary"
_SCHEMA = pa.schema([("name", pa.string()), ("part", pa.int32()), ("keys", pa.binary()), ("values", pa.binary())])

_HIGH = np.uint64(32)


@dataclass(frozen=True)
class KneserNeyModel:
    """Where the counts lie, their totals and the discounts for 1, 2 and more."""

    folder: str
    ranges: int
    tokens: int
    words: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_left_over: float


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each token, of the one before it, and each text's first token, with the end."""
    data, offsets = flat.flat_bytes(texts)
    starts, ends, first = flat.word_spans(data, offsets)
    tokens = np.insert(flat.word_hashes(data, starts, ends), first[1:], END)
    first = first + np.arange(len(first))
    return tokens, np.concatenate(([END], tokens[:-1])), first


def _pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return ((before >> _HIGH) << _HIGH) | (tokens >> _HIGH)


def _pack(keys: np.ndarray) -> bytes:
    """Upper and lower halves apart: sorted, the upper ones compress well."""
    return (keys >> _HIGH).astype(np.uint32).tobytes() + keys.astype(np.uint32).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    upper, lower = np.frombuffer(data, np.uint32).reshape(2, -1).astype(np.uint64)
    return (upper << _HIGH) | lower


def _by_range(name: str, keys: np.ndarray, counts: np.ndarray, ranges: int) -> Iterator[pa.RecordBatch]:
    numbers = range_of(keys, ranges)
    cuts = np.searchsorted(numbers, np.arange(ranges + 1))
    for part in np.flatnonzero(np.diff(cuts)).tolist():
        held = slice(cuts[part], cuts[part + 1])
        yield pa.RecordBatch.from_pylist(
            [{"name": name, "part": part, "keys": _pack(keys[held]), "values": counts[held].astype(np.uint32).tobytes()}],
            schema=_SCHEMA,
        )


def _count(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """Summed counts of a task's words and pairs."""
    words: list[np.ndarray] = []
    pairs: list[np.ndarray] = []

    def summed() -> Iterator[pa.RecordBatch]:
        for name, keys in (("words", words), ("pairs", pairs)):
            if keys:
                yield from _by_range(name, *count_keys(np.concatenate(keys)), ranges)
                keys.clear()

    for batch in flat.text_slices(batches, "text"):
        tokens, before, _ = token_hashes(batch.column("text"))
        words.append(tokens)
        pairs.append(_pair_keys(before, tokens))
        if sum(map(len, words)) >= TOKENS_AT_ONCE:
            yield from summed()
    yield from summed()


def _merge(table: pa.Table) -> tuple[str, int, np.ndarray, np.ndarray]:
    keys = np.concatenate([_unpack(k) for k in table.column("keys").to_pylist()])
    counts = np.concatenate([np.frombuffer(v, np.uint32) for v in table.column("values").to_pylist()])
    return table.column("name")[0].as_py(), table.column("part")[0].as_py(), *sum_by_key(keys, counts.astype(np.float64))


def _summary(name: str, part: int, counts: np.ndarray) -> dict:
    """Number of keys, their sum, and how many have a count of 1, 2, 3 and 4."""
    few = np.bincount(np.minimum(counts, 5).astype(int), minlength=5)[1:5]
    return {"name": f"{name} in all", "part": part, "keys": b"",
            "values": np.array([len(counts), counts.sum(), *few], np.float64).tobytes()}


def _store(table: pa.Table, folder: str, ranges: int) -> pa.Table:
    """Store one range of a table; returns its summary and, of pairs, what each word follows."""
    name, part, keys, counts = _merge(table)
    write_range(folder, name, part, keys, counts.astype(np.float32) if name == "pairs" else counts)
    out = [pa.RecordBatch.from_pylist([_summary(name, part, counts)], schema=_SCHEMA)]
    if name == "pairs":
        contexts = keys >> _HIGH
        starts = np.flatnonzero(np.concatenate(([True], contexts[1:] != contexts[:-1])))
        kinds = np.column_stack([counts, counts == 1, counts == 2, counts > 2]).astype(np.float64)
        write_range(folder, "contexts", part, contexts[starts] << _HIGH, np.add.reduceat(kinds, starts))
        out += _by_range("follows", *count_keys(keys << _HIGH), ranges)
    return pa.Table.from_batches(out)


def _discounts(few: np.ndarray) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts from how many counts are 1, 2, 3 and 4."""
    one, two, three, four = np.maximum(few, 1)
    share = one / (one + 2 * two)
    found = (1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three)
    return tuple(float(min(max(d, 0.05), i - 0.05)) for i, d in enumerate(found, 1))


def train(docs: DataFrame) -> KneserNeyModel:
    """Count the tokens of every ``text`` (null: an end only) into a model.

    The tables go to the shared folder, which must be mounted on every
    machine. Without rows the model knows no word.
    """
    spark = docs.sparkSession
    folder = mapped_path(new_work_folder(spark, "ngrams"))
    texts = docs.select(F.col("text").cast("string"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = math.ceil((size + 1) / BYTES_PER_RANGE)

    def store(table: pa.Table) -> pa.Table:
        return _store(table, folder, ranges)

    counted = texts.mapInArrow(lambda batches: _count(batches, ranges), _COUNTS)
    stored = materialize(counted.groupBy("name", "part").applyInArrow(store, _COUNTS))
    follows = stored.where("name = 'follows'").groupBy("name", "part").applyInArrow(store, _COUNTS)
    totals = {name: np.zeros(6) for name in ("words", "pairs", "follows")}
    for row in stored.where("name like '% in all'").union(follows).select("name", "values").collect():  # three a range
        totals[row["name"].removesuffix(" in all")] += np.frombuffer(row["values"])
    words, tokens = totals["words"][:2]
    known, pairs, *few = totals["follows"]
    word_discounts = _discounts(np.array(few))
    more = known - few[0] - few[1]
    left_over = np.dot(word_discounts, [few[0], few[1], more]) / pairs if pairs else 1.0
    return KneserNeyModel(
        folder, ranges, int(tokens), int(words), int(pairs), _discounts(totals["pairs"][2:]), word_discounts, float(left_over)
    )


def _discount(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return counts - np.array([0.0, *discounts])[np.minimum(counts, 3).astype(int)]


def _values(model: KneserNeyModel, name: str, keys: np.ndarray, width: int = 1) -> np.ndarray:
    order = np.argsort(keys)
    found = np.empty((len(keys), width))
    found[order] = look_up(model.folder, name, model.ranges, keys[order], width)
    return found


def token_scores(model: KneserNeyModel, tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Training count of each token and its probability after the one before."""
    own, place = np.unique(tokens, return_inverse=True)
    counts = _values(model, "words", own)[:, 0]
    follows = _values(model, "follows", (own >> _HIGH) << _HIGH)[:, 0]
    alone = _discount(follows, model.word_discounts) / max(model.pairs, 1) + model.word_left_over / (model.words + 1)
    contexts = _values(model, "contexts", (own >> _HIGH) << _HIGH, 4)
    start = _values(model, "contexts", np.array([(END >> _HIGH) << _HIGH], np.uint64), 4)
    at = np.searchsorted(own, before)
    at = np.where(at < len(own), at, 0)
    context = np.where((own[at] == before)[:, None], contexts[at], start)
    pairs = _discount(_values(model, "pairs", _pair_keys(before, tokens))[:, 0], model.pair_discounts)
    total = np.maximum(context[:, 0], 1)
    left = np.where(context[:, 0] > 0, context[:, 1:] @ np.array(model.pair_discounts) / total, 1.0)
    return counts[place], pairs / total + left * alone[place]


def score(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Score each whole text of ``doc_id``, ``text`` (null: empty).

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (log10 probability from single token counts, each plus 0.1)
    and ``score`` (log10 probability under the model); perplexity is
    ``10 ** (-score / n_tokens)``. Rows with a null or repeated id are scored
    like any other.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.text_slices(batches, "text"):
            tokens, before, first = token_hashes(batch.column("text"))
            counts, chances = token_scores(model, tokens, before)
            base = np.log10((counts + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
            sums = [np.add.reduceat(v, first[:-1]) for v in ((counts > 0).astype(np.int64), base, np.log10(chances))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first).astype(np.int64)), *map(pa.array, sums)],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scored, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
