"""Documents that hold passages of a benchmark, also reworded ones.

1. TF-IDF: how rare each word is, counted once over all documents.
2. A randomised SVD of the TF-IDF passages of all documents gives a latent space in
   which words that occur in the same company lie near each other.
3. Every document is read in windows as long as the benchmark's items. A window
   is a candidate for an item if their TF-IDF cosine reaches ``LEAST_COSINE``, as
   for copies, or their cosine in the latent space reaches ``LEAST_LATENT``, as for
   passages told in other words. Only windows with enough of the item's words to
   be a leak are compared; its rarer words are counted first, once per step of
   ``STRIDE`` words, and windows are sums of steps.
4. A candidate is a leak if its longest common subsequence with the item covers
   enough of the item's words; a looser match must also hold the item's answer.

The latent space has the ``VOCABULARY`` words that most documents hold, and every
passage of every document counts in it. The documents' words are hashed and written
once for that; each step of the decomposition then reads only their numbers. The
benchmark is taken in blocks of ``ITEMS_AT_ONCE`` items, which bounds what every
worker gets, however long the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantline.llm import flat
from plantline.llm.hash_tables import count_keys
from plantline.session import materialize, use_small_batches

ITEMS_AT_ONCE = 500

# The latent space: words in a passage, words and directions kept.
PASSAGE = 64
VOCABULARY = 20_000
DIRECTIONS = 48
POWER_STEPS = 3

# Words of the documents that one task multiplies, as each task gives a whole matrix.
WORDS_IN_PART = 20_000_000
# Matrices are summed in so many blocks of rows.
BLOCKS = 16
# Words counted together before their counts are passed on.
COUNTED_AT_ONCE = 500_000

# Windows start at every so many words and are a multiple of that long.
STRIDE = 8
# Steps whose scores are held at once.
STEPS_AT_ONCE = 8_000
# Words of candidates that are compared at once.
WORDS_AT_ONCE = 200_000

# Low enough for short items of common words, of which a reworded copy shares few telling ones.
LEAST_COSINE = 0.2

# Cosines of unrelated windows spread by about 1 / sqrt(DIRECTIONS) around 0.
LEAST_LATENT = 0.6

# A word weighs no more than one that a thousandth of the documents hold, so
# that the rare words around a passage don't drown it in a large corpus.
RAREST = 1e-3

# Words that more than this share of the documents hold tell passages of a
# language apart from nothing and weigh 0, unless they are all that an item has.
COMMONEST = 0.2
LEAST_WORDS = 5

# Most windows have an item's common words, so these are taken as held until a window has
# enough of the others; they stand for no more than this share of the words a leak needs.
TAKEN_AS_HELD = 0.75

# Share of an item's words in common order: enough alone, or with the answer.
COPIED = 0.8
REWORDED = 0.6
ANSWERED = 0.5

# The same where the latent space shows that other words say the same.
PARAPHRASED = 0.5
PARAPHRASE_ANSWERED = 0.75

_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

LEAKS = T.ArrayType(
    T.StructType(
        [T.StructField("item_id", T.LongType()), T.StructField("cosine", T.DoubleType()),
         T.StructField("common", T.DoubleType()), T.StructField("word", T.LongType())]
    )
)


@dataclass(frozen=True)
class Corpus:
    """What the documents tell about words: their rarity and their company."""

    known: np.ndarray  # distinct words of the benchmark and the latent space, in order
    held: np.ndarray  # documents that hold each
    texts: int  # all documents
    vocabulary: np.ndarray  # words of the latent space, in order
    latent: np.ndarray  # a row per word of it, then zeros

    def weights(self, words: np.ndarray) -> np.ndarray:
        """Idf of known words, then that of any other word."""
        held = np.append(self.held[_places(self.known, words)], 0)
        return np.clip(np.log((self.texts + 1) / (held + 0.5)), 0.1, -np.log(RAREST))


@dataclass(frozen=True)
class Items:
    """A block of benchmark items in order of length, ready to search for."""

    ids: list[int]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    known: np.ndarray  # distinct words of all items, in order
    weight: np.ndarray  # their idf, then that of any other word
    products: np.ndarray  # what each known word adds to a window's product with each item, then zeros
    times: np.ndarray  # a row per item: how often it has each known word, then 0
    holds: np.ndarray  # a row per known word: 1 for each item that has it and counts it first, then zeros
    needed: np.ndarray  # how many of these words a leak of each item has at least
    vocabulary: np.ndarray
    latent: np.ndarray
    vectors: np.ndarray  # each item in the latent space, of length 1 or 0


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, in small letters and without punctuation, and each text's first."""
    data, offsets = flat.flat_bytes(pc.utf8_lower(texts))
    starts, ends, first = flat.word_spans(data, offsets, _BETWEEN)
    return flat.word_hashes(data, starts, ends), first


def _places(known: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Place of each word among the known ones; their number for any other."""
    # hashes are spread evenly, so their first 16 bits lead close to the place
    counts = np.bincount((known >> np.uint64(48)).astype(np.int64), minlength=1 << 16)
    at = (np.cumsum(counts) - counts)[(words >> np.uint64(48)).astype(np.int64)]
    ended = np.append(known, np.uint64(2**64 - 1))
    for _ in range(counts.max()):
        at += ended[at] < words
    return np.where(ended[at] == words, at, len(known))


def _rows_of(column: pa.Array, kind: type | np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Numbers stored as binary values, all in one array, and each row's first."""
    data, offsets = flat.flat_bytes(column)
    return np.frombuffer(data.tobytes(), kind), offsets // np.dtype(kind).itemsize


def _stored(numbers: np.ndarray, first: np.ndarray) -> pa.Array:
    """The reverse of ``_rows_of``."""
    offsets = pa.py_buffer((first * numbers.itemsize).astype(np.int64))
    column = pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, offsets, pa.py_buffer(numbers.tobytes())])
    return column.cast(pa.binary())


def _hashed_texts(docs: DataFrame) -> DataFrame:
    """The hashes of each text's words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([_stored(*words_of(batch.column("text")))], names=["words"])

    return materialize(docs.select("text").mapInArrow(hashed, "words binary"))


def _document_counts(texts: DataFrame) -> DataFrame:
    """How many texts hold each word."""

    def summed(held: list[np.ndarray]) -> pa.RecordBatch:
        words, times = count_keys(np.concatenate([*held, np.zeros(0, np.uint64)]))
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times, pa.int64())], names=["word", "texts"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in flat.text_slices(batches, "words"):
            words, first = _rows_of(batch.column("words"), np.uint64)
            held += [flat.distinct(words[start:end]) for start, end in zip(first.tolist(), first[1:].tolist())]
            size += len(words)
            if size > COUNTED_AT_ONCE:
                yield summed(held)
                held, size = [], 0
        yield summed(held)

    return materialize(texts.mapInArrow(counted, "word long, texts long").groupBy("word").agg(F.sum("texts").alias("texts")))


def _weighted_passages(texts: DataFrame, vocabulary: np.ndarray, weight: np.ndarray) -> DataFrame:
    """All passages of each text: the numbers of their words, and 1 over the squared TF-IDF length.

    A passage has ``PASSAGE`` numbers; words that weigh nothing have the number after the last.
    """
    kind = np.min_scalar_type(len(vocabulary))
    weight = np.append(weight, 0)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.text_slices(batches, "words"):
            words, first = _rows_of(batch.column("words"), np.uint64)
            at = _places(vocabulary, words)
            sizes = np.diff(first)
            opens = np.concatenate(([0], np.cumsum(-(-sizes // PASSAGE))))
            numbers = np.full(opens[-1] * PASSAGE, len(vocabulary), kind)
            telling = np.flatnonzero(weight[at] > 0)
            place = (np.arange(len(words)) + np.repeat(opens[:-1] * PASSAGE - first[:-1], sizes))[telling]
            numbers[place] = at[telling]
            held, times = count_keys(place // PASSAGE * len(weight) + at[telling])
            squares = np.bincount(held // len(weight), (times * weight[held % len(weight)]) ** 2, minlength=opens[-1])
            shares = (1 / np.maximum(squares, 1e-12)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([_stored(numbers, opens * PASSAGE), _stored(shares, opens)], names=["words", "shares"])

    return materialize(texts.mapInArrow(cut, "words binary, shares binary"))


def _multiplied(passages: DataFrame, weight: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The passages' TF-IDF matrix, transposed, times the matrix itself, times ``vectors``.

    Every task multiplies its own passages, and the products are summed by blocks of rows.
    """
    kind = np.min_scalar_type(len(weight))
    table = np.vstack([vectors * weight[:, None], np.zeros(vectors.shape[1])]).astype(np.float32)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(table.T.shape)
        for batch in flat.text_slices(batches, "words"):
            numbers = _rows_of(batch.column("words"), kind)[0].reshape(-1, PASSAGE)
            shares = _rows_of(batch.column("shares"), np.float32)[0]
            places = np.zeros((len(numbers), table.shape[1]), np.float32)
            for i in range(0, len(numbers), 64):  # few enough for the processor's cache
                places[i : i + 64] = (np.ones((1, PASSAGE), np.float32) @ table.take(numbers[i : i + 64], axis=0))[:, 0]
            telling = np.flatnonzero(numbers.ravel() < len(weight))
            word, passage = numbers.ravel()[telling].astype(np.int64), telling // PASSAGE
            for sums, along in zip(total, np.ascontiguousarray((places * shares[:, None]).T)):
                sums += np.bincount(word, along[passage], minlength=len(table))
        blocks = [block.astype(np.float32).tobytes() for block in np.array_split(total.T[:-1], BLOCKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array(blocks, pa.binary())], names=["block", "sums"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, sums in zip(batch.column("block").to_pylist(), batch.column("sums")):
                totals[block] = totals.get(block, 0) + np.frombuffer(sums.as_buffer(), np.float32).astype(float)
        columns = [pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["block", "sums"])

    rows = passages.mapInArrow(products, "block int, sums binary").repartition(BLOCKS, "block").mapInArrow(summed, "block int, sums binary")
    blocks = dict(rows.collect())  # one matrix, however many passages there are
    total = np.concatenate([np.frombuffer(blocks[i], float) for i in range(BLOCKS)]) if blocks else np.zeros(vectors.size)
    return total.reshape(vectors.shape) * weight[:, None]


def _latent_space(passages: DataFrame, weight: np.ndarray) -> np.ndarray:
    """Place of each word in the latent space, times its idf; a last row of zeros.

    These are the first right singular vectors of the passages' TF-IDF matrix, over
    their singular values, so that no direction outweighs the others. They are found by
    subspace iteration; the last product also gives the values (Nystrom's method).
    """
    size = min(DIRECTIONS, len(weight))
    if not weight.any():
        return np.zeros((len(weight) + 1, 1), np.float32)
    product = np.random.Generator(np.random.PCG64(5)).standard_normal((len(weight), size))
    for _ in range(POWER_STEPS):
        basis = np.linalg.qr(product)[0]
        product = _multiplied(passages, weight, basis)
    core = basis.T @ product
    squares, turn = np.linalg.eigh((core + core.T) / 2)
    real = squares > 1e-4 * squares.max()
    vectors, values, _ = np.linalg.svd(product @ turn[:, real] / np.sqrt(squares[real]), full_matrices=False)
    return np.vstack([vectors / values * weight[:, None], np.zeros(real.sum())]).astype(np.float32)


def learn_corpus(docs: DataFrame, passages: DataFrame) -> Corpus:
    """Count the words of all documents, and fit the latent space on all their passages."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = flat.distinct(words_of(batch.column("text"))[0])
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64))], names=["word"])

    asked = passages.select("text").mapInArrow(distinct, "word long").distinct()
    texts = _hashed_texts(docs)
    counts = _document_counts(texts)
    # written first, as otherwise every partition sends its own most usual words to the driver
    usual = materialize(counts.where("texts > 1").orderBy(F.desc("texts"), "word").limit(VOCABULARY)).toPandas()
    held_too = counts.join(F.broadcast(asked), "word").toPandas()
    rows = pd.concat([usual, held_too, asked.withColumn("texts", F.lit(0).cast("long")).toPandas()]).drop_duplicates("word")
    known = rows["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    known, held = known[order], rows["texts"].to_numpy(np.int64)[order]
    vocabulary = np.sort(usual["word"].to_numpy(np.int64).view(np.uint64))
    counted = Corpus(known, held, texts.count(), vocabulary, np.zeros((len(vocabulary) + 1, 1), np.float32))
    weight = counted.weights(vocabulary)[:-1]
    weight[held[_places(known, vocabulary)] > COMMONEST * counted.texts] = 0
    if not weight.any():
        return counted
    # few parts, but enough for all cores
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, -(-_words_in(texts) // WORDS_IN_PART))
    return replace(counted, latent=_latent_space(_weighted_passages(texts.coalesce(parts), vocabulary, weight), weight))


def _words_in(texts: DataFrame) -> int:
    return (texts.agg(F.sum(F.octet_length("words"))).first()[0] or 0) // 8


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def prepare_items(corpus: Corpus, passages: DataFrame) -> Items | None:
    """Weights and vectors of a block of items; None if it has no words."""
    rows = passages.toPandas()  # ITEMS_AT_ONCE or little more
    sizes = np.diff(words_of(pa.array(rows["text"], pa.string()))[1])
    rows = rows.iloc[np.argsort(sizes, kind="stable")]
    words, first = words_of(pa.array(rows["text"], pa.string()))
    known = flat.distinct(words)
    if not len(known):
        return None
    weight = corpus.weights(known)
    own = [words[a:b] for a, b in zip(first, first[1:])]
    telling = corpus.held[_places(corpus.known, known)] <= COMMONEST * corpus.texts
    plain = [_places(known, w) for w in own]
    plain = [at for at in plain if telling[at].sum() < LEAST_WORDS]
    needed = np.isin(np.arange(len(known)), np.concatenate(plain)) if plain else np.zeros(len(known), bool)
    weight[:-1][~telling & ~needed] = 0
    times = np.zeros((len(known) + 1, len(own)), np.int32)
    vectors = np.zeros((len(own), corpus.latent.shape[1]), np.float32)
    for i, item in enumerate(own):
        np.add.at(times[:, i], _places(known, item), 1)
        vectors[i] = corpus.latent[_places(corpus.vocabulary, item)].sum(axis=0)
    norms = np.sqrt(weight**2 @ times)
    products = (times * weight[:, None] ** 2 / np.maximum(norms, 1e-12)).astype(np.float32)
    closing, ends = words_of(pa.array(rows["answer"], pa.string()))
    holds, least = _counted_first(times, corpus.held[_places(corpus.known, known)], telling)
    return Items(
        rows["item_id"].tolist(), own, [closing[a:b] for a, b in zip(ends, ends[1:])],
        known, weight, products, np.ascontiguousarray(times.T), holds, least, corpus.vocabulary, corpus.latent, _unit(vectors),
    )


def _counted_first(times: np.ndarray, held: np.ndarray, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of each item that are not taken as held, and how many of them a leak has at least."""
    least = np.ceil(min(PARAPHRASED, REWORDED) * times.sum(axis=0)).astype(np.int64)
    usual = np.flatnonzero(~telling)
    usual = usual[np.argsort(-held[usual], kind="stable")]
    taken = np.cumsum(times[usual], axis=0) <= TAKEN_AS_HELD * least
    holds = (times > 0).astype(np.uint8)
    holds[usual] *= ~taken
    return holds, least - (times[usual] * taken).sum(axis=0)


def common_in_order(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit for each word of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    left = full
    for word in b.tolist():
        matched = left & places.get(word, 0)
        left = ((left + matched) | (left - matched)) & full
    return len(a) - left.bit_count()


def _is_leak(items: Items, item: int, window: np.ndarray, latent: float) -> float | None:
    """Share of the item in the window if that makes it a leak."""
    own, answer = items.words[item], items.answers[item]
    share = common_in_order(own, window) / len(own)
    if share >= COPIED:
        return share
    if share < (PARAPHRASED if latent >= LEAST_LATENT else REWORDED):
        return None
    needed = ANSWERED if share >= REWORDED else PARAPHRASE_ANSWERED
    return share if common_in_order(answer, window) >= needed * len(answer) else None


def _step_sums(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of the table rows of each step's words."""
    sums = np.empty((len(at), rows.shape[1]), rows.dtype)
    for i in range(0, len(at), 256):  # few enough for the processor's cache
        part = rows.take(at[i : i + 256, 0], axis=0)
        for word in range(1, STRIDE):
            part += rows.take(at[i : i + 256, word], axis=0)
        sums[i : i + 256] = part
    return sums


def find_in_words(items: Items, words: np.ndarray, first: np.ndarray) -> list[list[dict]]:
    """Leaks in each text: item, cosine, common share and the window's first word.

    Texts are searched some thousand steps at a time, as each step has a score for
    every item. A longer text is cut into pieces that overlap by a whole window.
    """
    leaks: list[dict[int, dict]] = [{} for _ in range(len(first) - 1)]
    longest = -(-max(map(len, items.words), default=0) // STRIDE) + 2
    piece = STEPS_AT_ONCE * STRIDE
    parts: list[tuple[int, int, int]] = []
    size = 0

    def search() -> None:
        own = np.concatenate([words[start:end] for _, start, end in parts])
        bounds = np.cumsum([0, *(end - start for _, start, end in parts)])
        for (text, start, _), found in zip(parts, _find_at_once(items, own, bounds)):
            for item, leak in found.items():
                if leak["common"] > leaks[text].get(item, {"common": 0})["common"]:
                    leaks[text][item] = leak | {"word": leak["word"] + int(start - first[text])}

    for text in np.flatnonzero(np.diff(first)).tolist():
        for start in range(int(first[text]), int(first[text + 1]), piece):
            end = min(start + piece + longest * STRIDE, int(first[text + 1]))
            steps = (end - start) // STRIDE + longest
            if parts and size + steps > STEPS_AT_ONCE:
                search()
                parts, size = [], 0
            parts.append((text, start, end))
            size += steps
    if parts:
        search()
    return [sorted(found.values(), key=lambda leak: leak["item_id"]) for found in leaks]


def _candidates(items: Items, at: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Steps and items where the window, with a step on each side, may hold enough of the item's words.

    ``at`` has a row per step, and ``steps`` is the number of steps in each text. A word that
    the window repeats counts each time here, so no window with enough words is missed.
    """
    lengths = np.array([len(w) for w in items.words])
    spans = _spans(lengths)
    text = np.repeat(np.arange(len(steps)), steps)
    # empty steps before and between texts keep a window inside its own
    row = 1 + np.arange(len(text)) + text * int(spans.max())
    held = np.zeros((row[-1] + 1, len(lengths)), np.min_scalar_type(STRIDE * (int(spans.max()) + 2)))
    held[row] = _step_sums(items.holds, at)
    step_of = np.full(len(held), -1)
    step_of[row - 1] = np.arange(len(row))
    total, summed = held.copy(), 1
    found = []
    for span in np.unique(spans[lengths > 0]).tolist():
        # items are in order of length, so these and all longer ones stand together
        begin, end = np.searchsorted(spans, [span, span + 1])
        begin = max(begin, np.searchsorted(lengths, 1))
        for i in range(summed, min(span + 2, len(held))):  # from the shorter windows' sums
            total[:-i, begin:] += held[i:, begin:]
        summed = span + 2
        window, item = np.divmod(np.flatnonzero(total[:, begin:end] >= items.needed[begin:end].astype(held.dtype)), end - begin)
        found.append((step_of[window], begin + item))
    step, item = (np.concatenate(part) for part in zip(*found))
    real = step >= 0
    return step[real], item[real]


def _spans(lengths: np.ndarray) -> np.ndarray:
    """Steps in the window for items of some lengths."""
    return -(-(lengths + STRIDE // 2) // STRIDE)


def _each_word(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place from ``low`` to ``high``, with the number of its range."""
    sizes = high - low
    owner = np.repeat(np.arange(len(low)), sizes)
    return owner, np.arange(len(owner)) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)


def _cosines(items: Items, at: np.ndarray, low: np.ndarray, high: np.ndarray, item: np.ndarray) -> np.ndarray:
    """TF-IDF cosine of each window and its item."""
    pair, place = _each_word(low, high)
    sums = np.bincount(pair, items.products[at[place], item[pair]], minlength=len(low))
    squares = np.concatenate(([0], np.cumsum(items.weight[at] ** 2)))
    return sums / np.sqrt(np.maximum(squares[high] - squares[low], 1e-12))


def _shared_words(items: Items, at: np.ndarray, low: np.ndarray, high: np.ndarray, item: np.ndarray) -> np.ndarray:
    """How many words each window has in common with its item, repeats included."""
    pair, place = _each_word(low, high)
    own = items.times[item[pair], at[place]] > 0
    held, times = count_keys(pair[own] * len(items.weight) + at[place[own]])
    pair, word = np.divmod(held, len(items.weight))
    return np.bincount(pair, np.minimum(times, items.times[item[pair], word]), minlength=len(low))


def _likeness(items: Items, words: np.ndarray, own: np.ndarray, begin: np.ndarray, end: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Cosine in the latent space of each item and its window, from step ``begin`` to before ``end``.

    ``own`` has the places of each step's words, or the number of all words for none.
    """
    size = len(own) + 1
    read = np.flatnonzero(np.cumsum(np.bincount(begin, minlength=size) - np.bincount(end, minlength=size)))
    at = _places(items.vocabulary, words.take(own[read], mode="clip"))
    at[own[read] == len(words)] = len(items.vocabulary)
    sums = np.cumsum(_step_sums(items.latent, at), axis=0, dtype=float)
    sums = np.vstack([np.zeros(sums.shape[1]), sums])
    around = sums[np.searchsorted(read, end)] - sums[np.searchsorted(read, begin)]
    return np.einsum("ij,ij->i", around, items.vectors[item]) / np.maximum(np.linalg.norm(around, axis=1), 1e-12)


def _find_at_once(items: Items, words: np.ndarray, first: np.ndarray) -> list[dict[int, dict]]:
    """Leaks by item in each of some texts, none of them empty."""
    leaks: list[dict[int, dict]] = [{} for _ in range(len(first) - 1)]
    at = _places(items.known, words)
    steps = -(-np.diff(first) // STRIDE)
    text = np.repeat(np.arange(len(steps)), steps)
    starts = first[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps))
    # a text's last step may be short; the word that stands for none adds zeros
    own = starts[:, None] + np.arange(STRIDE)
    own[own >= first[text + 1][:, None]] = len(words)
    step, number = _candidates(items, np.append(at, len(items.known))[own], steps)
    lengths = np.array([len(w) for w in items.words])
    spans = _spans(lengths)
    last = np.cumsum(steps)[text]
    # few enough at once that their words fit in the processor's cache
    part = np.cumsum(spans[number] * STRIDE) // WORDS_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for begin, end in zip(cuts, cuts[1:]):
        at_step, item = step[begin:end], number[begin:end]
        # the words around the window count too, and must hold enough of the item's
        low = np.maximum(first[text[at_step]], starts[at_step] - STRIDE)
        high = np.minimum(first[text[at_step] + 1], starts[at_step] + (spans[item] + 1) * STRIDE)
        shared = _shared_words(items, at, low, high, item)
        near = np.flatnonzero(shared >= min(PARAPHRASED, REWORDED) * lengths[item])
        if not len(near):
            continue
        at_step, item, low, high, shared = at_step[near], item[near], low[near], high[near], shared[near]
        alike = _likeness(items, words, own, at_step, np.minimum(at_step + spans[item], last[at_step]), item)
        near = np.flatnonzero(shared >= np.where(alike >= LEAST_LATENT, PARAPHRASED, REWORDED) * lengths[item])
        at_step, item, low, high, alike = at_step[near], item[near], low[near], high[near], alike[near]
        owner = text[at_step]
        cosine = _cosines(items, at, starts[at_step], np.minimum(starts[at_step] + spans[item] * STRIDE, first[owner + 1]), item)
        for i in np.flatnonzero((cosine >= LEAST_COSINE) | (alike >= LEAST_LATENT)):
            share = _is_leak(items, item[i], words[low[i] : high[i]], alike[i])
            if share is not None and share > leaks[owner[i]].get(item[i], {"common": 0})["common"]:
                leaks[owner[i]][item[i]] = {
                    "item_id": items.ids[item[i]], "cosine": float(min(cosine[i], 1)),
                    "common": share, "word": int(low[i] - first[owner[i]]),
                }
    return leaks


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``leaks`` to each row of ``docs``: the benchmark items its ``text`` holds.

    ``benchmark`` has ``item_id``, ``text`` and, if known, ``answer``; without
    one, the last quarter of the item's text stands for it. An entry of
    ``leaks`` has the item's id, the cosine, the share of its words found in
    order and the number of the window's first word. Null and empty texts have
    no leaks, and items without words are in none. Rows and other columns stay;
    a column named ``leaks`` is replaced.
    """
    use_small_batches(docs.sparkSession)
    docs = docs.drop("leaks")
    text = F.col("text").cast("string")
    closing = F.expr("substring(text, 1 + int(length(text) * 3 / 4))")
    answer = F.coalesce(F.col("answer").cast("string"), closing) if "answer" in benchmark.columns else closing
    passages = materialize(
        benchmark.select(F.col("item_id").cast("long"), text.alias("text"), answer.alias("answer")).where("text is not null")
    )
    blocks = -(-passages.count() // ITEMS_AT_ONCE)
    corpus = learn_corpus(docs, passages) if blocks else None
    columns = docs.columns
    found = docs.withColumn("leaks", F.array().cast(LEAKS))
    for block in range(blocks):
        part = passages.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else passages
        items = prepare_items(corpus, part)
        if items is not None:
            found = _search(found, docs.sparkSession.sparkContext.broadcast(items))
    return found.select(*[F.col(f"`{c}`") for c in columns], "leaks")


def _search(docs: DataFrame, items) -> DataFrame:
    leaks = T.StructField("found", LEAKS)
    kind = pa.list_(
        pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("common", pa.float64()), ("word", pa.int64())])
    )

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.text_slices(batches, "text"):
            words, first = words_of(batch.column("text"))
            found = pa.array(find_in_words(items.value, words, first), kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, "found"])

    rows = docs.mapInArrow(searched, T.StructType([*docs.schema.fields, leaks]))
    return rows.withColumn("leaks", F.concat("leaks", "found")).drop("found")
