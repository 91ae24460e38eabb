"""Phrases whose words stand together more often than apart.

Phrases of two words and more are counted by sorting pointers to the places
where they begin:

1. A worker takes some hundred thousand places at a time and sorts them by their
   leading words with a three-way quicksort over one word after the other. Places
   that agree in their first words end up in one equal partition, whose size is
   the count of that phrase among these places.
2. The counts go to buckets by their two leading words. Where both of these are
   frequent, each phrase goes by all of its words instead, so that no bucket gets
   everything that follows a common pair. A phrase that is everywhere has one
   count a block by then.
3. Each bucket is sorted the same way, with the counts as weights. A partition
   that is not frequent enough is abandoned before its next word is looked at.

Words are known by a 64-bit hash that includes their language; the table of words
gives their text back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.llm import flat
from plantline.session import materialize

# Places that are sorted at once, and counts that a bucket holds about.
BLOCK = 1_000_000

# Partitions up to this size are finished by one sort.
SMALL = 50_000

# A word is frequent with more than ``BLOCK`` places and one in so many of all.
SHARES = 50_000

# Stands for the end of a piece while its words are sorted.
_END = np.uint64(1)

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _BREAKS.copy()
_BETWEEN[[0x20, 0x09]] = True

_LOWER = bytes(range(256)).translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123))))


def equal_partitions(words: np.ndarray, weights: np.ndarray, least: int = 1) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Count the phrases that begin the rows of ``words``, one column a depth.

    Yields a depth, for each phrase of so many words a row that begins with it,
    and its total weight where that is ``least`` or more. Zero is no word and
    ends a row.
    """
    depths = words.shape[1]
    waiting = [(np.arange(len(words)), 0)]
    while waiting:
        rows, depth = waiting.pop()
        if not len(rows) or weights[rows].sum() < least:
            continue
        column = words[rows, depth]
        if len(rows) > SMALL:
            pivot = np.partition(column[:: len(rows) // 101], 50)[50]
            equal = rows[column == pivot]
            waiting += [(rows[column < pivot], depth), (rows[column > pivot], depth)]
            total = weights[equal].sum()
            if pivot and total >= least:
                yield depth + 1, equal[:1], np.array([total])
                if depth + 1 < depths:
                    waiting.append((equal, depth + 1))
            continue
        rows = rows[np.lexsort([words[rows, d] for d in range(depths - 1, depth - 1, -1)])]
        opens = np.zeros(len(rows), bool)
        opens[0] = True
        for d in range(depth, depths):
            column = words[rows, d]
            opens[1:] |= column[1:] != column[:-1]
            starts = np.flatnonzero(opens)
            totals = np.add.reduceat(weights[rows], starts)
            frequent = (totals >= least) & (column[starts] != 0)
            yield d + 1, rows[starts[frequent]], totals[frequent]
            going_on = np.repeat(frequent, np.diff(np.append(starts, len(rows))))
            rows, opens = rows[going_on], opens[going_on]
            if not len(rows):
                break


def _word_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, starts, ends, texts, pieces and hashes of all words of a batch."""
    data, offsets = flat.flat_bytes(batch.column("text"))
    starts, ends, first = flat.word_spans(data, offsets, _BETWEEN)
    text = np.repeat(np.arange(batch.num_rows), np.diff(first))
    breaks = np.concatenate(([0], np.cumsum(_BREAKS[data])))
    piece = breaks[starts] + text  # grows at every break and at every text
    langs = batch.column("lang").dictionary_encode()
    names, spans = flat.flat_bytes(langs.dictionary)
    # mixed once more, or word x of language y would be word y of language x
    salts = flat.mix(flat.word_hashes(names, spans[:-1], spans[1:]))
    salt = salts[langs.indices.to_numpy()][text]
    hashes = flat.mix(flat.word_hashes(data, starts, ends) + salt)
    return data, starts, ends, text, piece, np.maximum(hashes, _END + np.uint64(1))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in flat.text_slices(batches, "text"):
        data, starts, ends, text, _, hashes = _word_runs(batch)
        words, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        lower = data.tobytes().translate(_LOWER)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("lang").take(pa.array(text[first])),
                pa.array([lower[s:e] for s, e in zip(starts[first].tolist(), ends[first].tolist())], pa.binary()).cast(pa.string()),
                pa.array(words.view(np.int64)),
                pa.array(counts),
            ],
            names=["lang", "word", "key", "n"],
        )


def _packed(words: np.ndarray, counts: np.ndarray) -> bytes:
    """Phrases and counts in one text of bytes, column after column."""
    return np.ascontiguousarray(np.column_stack([words, counts.astype(np.uint64)]).T).tobytes()


def _count_blocks(batches: Iterator[pa.RecordBatch], depth: int, buckets: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Distinct runs of words of each block of places with their counts, by bucket.

    ``whole`` tells runs that count for all phrases they begin with from those
    that are a phrase themselves; the latter begin with two ``frequent`` words.
    """

    def dealt(words: np.ndarray, counts: np.ndarray, leading: int, whole: bool) -> pa.RecordBatch:
        bucket = _phrase_hash(words[:, :leading]) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        opens = np.flatnonzero(np.diff(bucket[order], prepend=bucket[order[:1]] + np.uint64(1)))
        packed = [_packed(words[some], counts[some]) for some in np.split(order, opens[1:])] if len(order) else []
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[order[opens]].astype(np.int32)), pa.array([whole] * len(packed), pa.bool_()), pa.array(packed, pa.binary())],
            names=["bucket", "whole", "counts"],
        )

    def counted(places: np.ndarray) -> Iterator[pa.RecordBatch]:
        common = np.isin(places[:, 0], frequent) & np.isin(places[:, 1], frequent)
        ended = np.maximum(places[~common], _END)
        rows, totals = _of_length(equal_partitions(ended, np.ones(len(ended), np.int64)), depth)
        runs = ended[rows]
        runs[runs == _END] = 0
        yield dealt(runs, totals, 2, True)
        places = places[common]
        found = list(equal_partitions(places, np.ones(len(places), np.int64)))
        for length in range(2, depth + 1):
            rows, totals = _of_length(found, length)
            phrases = places[rows]
            phrases[:, length:] = 0
            yield dealt(phrases, totals, length, False)

    parts, size = [], 0
    for batch in flat.text_slices(batches, "text"):
        *_, piece, hashes = _word_runs(batch)
        places = np.zeros((len(hashes), depth), np.uint64)
        for d in range(depth):
            going_on = piece[d:] == piece[: max(0, len(piece) - d)]
            places[: max(0, len(piece) - d), d][going_on] = hashes[d:][going_on]
        parts.append(places[places[:, 1] != 0])
        size += len(parts[-1])
        if size >= BLOCK:
            places, parts, size = np.concatenate(parts), [], 0
            yield from counted(places)
    if size:
        yield from counted(np.concatenate(parts))


def _of_length(found: Iterable[tuple[int, np.ndarray, np.ndarray]], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and weights of the phrases of one length."""
    own = [(rows, totals) for n, rows, totals in found if n == length] or [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    return np.concatenate([rows for rows, _ in own]), np.concatenate([totals for _, totals in own])


def _phrase_hash(words: np.ndarray) -> np.ndarray:
    """One hash a row for its words up to the first zero; that of one word is the word."""
    found = words[:, 0].copy()
    for d in range(1, words.shape[1]):
        present = words[:, d] != 0
        found[present] = flat.mix(found[present]) + words[present, d]
    return found


def _merge_bucket(table: pa.Table, depth: int, least: int) -> pa.Table:
    """Frequent phrases of a bucket, with the hashes of all their parts."""
    columns: dict[str, list] = {name: [] for name in ("key", "words", "a", "firsts", "rests", "inner")}

    def add(phrases: np.ndarray, totals: np.ndarray) -> None:
        length = phrases.shape[1]

        def keys(spans: list[tuple[int, int]]) -> list:
            if not spans:
                return [[]] * len(phrases)
            return np.column_stack([_phrase_hash(phrases[:, s:e]) for s, e in spans]).view(np.int64).tolist()

        columns["key"] += _phrase_hash(phrases).view(np.int64).tolist()
        columns["words"] += phrases.view(np.int64).tolist()
        columns["a"] += totals.tolist()
        columns["firsts"] += keys([(0, k) for k in range(1, length)])
        columns["rests"] += keys([(k, length) for k in range(1, length)])
        columns["inner"] += keys([(s, s + n) for n in range(2, length) for s in range(length - n + 1)])

    for whole in (True, False):
        blocks = table.filter(pc.equal(table.column("whole"), whole)).column("counts")
        if not len(blocks):
            continue
        counted = np.concatenate([np.frombuffer(b.as_py(), np.uint64).reshape(depth + 1, -1).T for b in blocks])
        words, weights = np.ascontiguousarray(counted[:, :depth]), counted[:, depth].astype(np.int64)
        lengths = (words != 0).sum(axis=1)
        found = list(equal_partitions(words, weights, least)) if whole else []
        for length in range(2, depth + 1):
            own = words if whole else words[lengths == length]
            rows, totals = _of_length(found if whole else equal_partitions(own, weights[lengths == length], least), length)
            add(np.ascontiguousarray(own[rows][:, :length]), totals)
    several = pa.list_(pa.int64())
    kinds = {"key": pa.int64(), "a": pa.int64()}
    return pa.table({name: pa.array(values, kinds.get(name, several)) for name, values in columns.items()})


PHRASES = "key long, words array<long>, a long, firsts array<long>, rests array<long>, inner array<long>"


def _score(a: Column, left: Column, right: Column) -> Column:
    """Millionths of ``a * a / (left * right)``, rounded down; exact beyond 64 bits."""
    wide = "decimal(38,0)"
    product = F.lit(1_000_000).cast("decimal(7,0)") * (a.cast("decimal(15,0)") * a.cast("decimal(15,0)"))
    return F.floor(F.call_function("div", product.cast(wide), (left.cast("decimal(15,0)") * right.cast("decimal(15,0)")).cast(wide))).cast("long")


def find_collocations(
    docs: DataFrame, most_words: int = 3, least: int = 10, contained_percent: int = 50, top: int = 2000
) -> DataFrame:
    """The ``top`` collocations of each language of ``text``, ``lang``.

    Texts are taken with A-Z as a-z and cut at punctuation and line ends, words
    at blanks and tabs. A phrase of two to ``most_words`` words is a candidate if
    it occurs ``least`` times. It can be cut after each of its words but the last;
    ``score`` is ``a * a / (l * r)`` in millionths for the lowest-scoring cut (the
    first of equal ones), with the counts ``a`` of the phrase, ``l`` of what is
    before the cut and ``r`` of the rest. A candidate goes if a longer one holds
    it in ``contained_percent`` or more of its occurrences.

    Returns ``lang`` (null: ``und``), ``rank`` from 1 by score, count and phrase,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.
    Null and empty texts have no words, repeated rows count again, and an empty
    table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    words = materialize(
        texts.mapInArrow(_count_words, "lang string, word string, key long, n long")
        .groupBy("lang", "word").agg(F.first("key").alias("key"), F.sum("n").alias("n"))
    )
    per_language = words.groupBy("lang").agg(F.sum("n").alias("n"))
    total = words.agg(F.sum("n")).first()[0] or 0
    buckets = int(1 + 2 * total // BLOCK)
    frequent = words.where((F.col("n") > BLOCK) & (F.col("n") * SHARES > total)).select("key").toPandas()["key"]
    frequent = frequent.to_numpy(np.int64).view(np.uint64)
    phrases = materialize(
        texts.mapInArrow(lambda batches: _count_blocks(batches, most_words, buckets, frequent), "bucket int, whole boolean, counts binary")
        .groupBy("bucket")
        .applyInArrow(lambda table: _merge_bucket(table, most_words, least), PHRASES)
    )
    words = words.where(F.col("n") >= least)
    counts = words.select("key", "n").unionByName(phrases.select("key", F.col("a").alias("n")))

    cuts = phrases.select("key", "a", F.posexplode(F.arrays_zip("firsts", "rests")).alias("k", "cut")).select(
        "key", "a", "k", F.col("cut.firsts").alias("first"), F.col("cut.rests").alias("rest")
    )
    cuts = cuts.join(counts.select(F.col("key").alias("first"), F.col("n").alias("l")), "first")
    cuts = cuts.join(counts.select(F.col("key").alias("rest"), F.col("n").alias("r")), "rest")
    lowest = cuts.withColumn("score", _score(F.col("a"), F.col("l"), F.col("r"))).groupBy("key").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )
    holders = phrases.select(F.explode("inner").alias("key"), "a").groupBy("key").agg(F.max("a").alias("longer"))
    spelled = (
        phrases.select("key", F.posexplode("words").alias("place", "word_key"))
        .join(words.select(F.col("key").alias("word_key"), "lang", "word"), "word_key")
        .groupBy("key")
        .agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
        .select("key", "lang", F.array_join(F.transform("words", lambda w: w["word"]), " ").alias("phrase"))
    )
    alone = F.col("longer").isNull() | (100 * F.col("longer") < contained_percent * F.col("a"))
    candidates = phrases.select("key", "a").join(holders, "key", "left").where(alone).join(lowest, "key").join(spelled, "key")
    # the best of each part of a language first, as one may have most candidates
    parts = F.pmod(F.xxhash64("key"), F.lit(1 + phrases.count() // BLOCK))
    for groups in (["lang", parts], ["lang"]):
        order = Window.partitionBy(*groups).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        candidates = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return (
        candidates
        .join(F.broadcast(per_language), "lang")
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
