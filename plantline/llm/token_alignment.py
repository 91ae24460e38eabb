"""Alignment of two tokenizers' tokens over the same text, with counts of pairs.

A text is read by a byte-level vocabulary (A) and a piece vocabulary (B). Both
spell the same bytes, so their tokens part the text at common places into
groups: most often one token of each, else a few that overlap.

How many documents link a pair of ids tells how usual the link is. Tokens of A
that have a namesake in B, a token of the same bytes, are known beforehand.
Links to the namesake need no shuffle: their counts fit in one vector as long as
the vocabulary. Only the other, irregular pairs are counted by a grouping.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from plantline.llm import flat
from plantline.llm.encoders import byte_pairs, read_ranks
from plantline.llm.hot_keys import look_up
from plantline.session import materialize, new_work_folder

# An irregular pair is kept as one number, the id of A times this plus that of B.
PAIR = 1 << 32

ALIGNED = """
    doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string,
    same array<int>, same_links array<int>, other array<long>, other_links array<int>
"""


class Vocabularies:
    """Both tokenizers with the bytes of their tokens and the map of namesakes."""

    def __init__(self, ranks_path: str, pieces_path: str):
        self.a = byte_pairs(ranks_path)
        self.b = SentencePieceProcessor(model_file=pieces_path)
        ranks = read_ranks(ranks_path)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        pieces: dict[bytes, int] = {}
        for i in sorted(range(len(names)), key=self.b.is_byte):
            if not self.b.is_control(i) and not self.b.is_unknown(i):
                pieces.setdefault(self.b_bytes[i], i)
        self.namesakes = np.array([pieces.get(token, -1) for token in self.a_bytes])
        self.a_lengths = np.array([len(token) for token in self.a_bytes])
        self.b_lengths = np.array([len(token) for token in self.b_bytes])
        # an id as text, followed by what stands between it and the next one
        self.names = [f"{i}{mark}" for i in range(max(len(names), len(self.a_bytes))) for mark in ",|;"]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text by A and B; none where they don't spell the text."""
        none = np.zeros(0, np.int64)
        ids_a, ids_b = [], []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1) if texts else []):
            want = (" " + text).encode()
            a = self.a.encode(" " + text)
            spelled = (
                text
                and b"".join(map(self.b_bytes.__getitem__, b)) == want
                and b"".join(map(self.a_bytes.__getitem__, a.tolist())) == want
            )
            ids_a.append(a.astype(np.int64) if spelled else none)
            ids_b.append(np.array(b, np.int64) if spelled else none)
        return ids_a, ids_b


@functools.cache
def vocabularies(ranks_path: str, pieces_path: str) -> Vocabularies:
    """The two vocabularies, loaded once a process."""
    return Vocabularies(ranks_path, pieces_path)


def _per_text(ends: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """How many of the marked bytes each text has; texts end at ``ends``."""
    return np.diff(np.concatenate(([0], np.cumsum(marks)))[np.concatenate(([0], ends))])


def _lists(text: np.ndarray, values: np.ndarray, count: int, kind: pa.DataType) -> pa.Array:
    """One list a text of the values, which are in order of their text."""
    starts = np.searchsorted(text, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(starts), pa.array(values, kind))


def _align(batches: Iterator[pa.RecordBatch], ranks_path: str, pieces_path: str) -> Iterator[pa.RecordBatch]:
    both = vocabularies(ranks_path, pieces_path)
    for batch in flat.text_slices(batches, "text"):
        ids_a, ids_b = both.encode([text or "" for text in batch.column("text").to_pylist()])
        a, b = np.concatenate(ids_a), np.concatenate(ids_b)
        count = batch.num_rows
        n_a, n_b = (np.array([len(ids) for ids in each]) for each in (ids_a, ids_b))

        # mark the last byte of every token; where both mark one, a group ends
        last_a, last_b = np.cumsum(both.a_lengths[a]) - 1, np.cumsum(both.b_lengths[b]) - 1
        size = int(last_a[-1]) + 1 if len(a) else 0
        ends_a, ends_b = np.zeros(size, bool), np.zeros(size, bool)
        ends_a[last_a] = True
        ends_b[last_b] = True
        ends_both = ends_a & ends_b
        text_ends = np.concatenate(([0], last_a + 1))[np.cumsum(n_a)]

        # between two marks lies exactly one pair of overlapping tokens
        cuts = np.flatnonzero(ends_a | ends_b)
        before_a, before_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        link_a, link_b = a[before_a[cuts]], b[before_b[cuts]]
        text = np.searchsorted(text_ends, cuts, "right")
        namesake = both.namesakes[link_a] == link_b
        lists = []
        for chosen, pairs, width, kind in (
            (namesake, link_a, len(both.a_bytes), pa.int32()),
            (~namesake, link_a * len(both.b_bytes) + link_b, len(both.a_bytes) * len(both.b_bytes), pa.int64()),
        ):
            found, times = np.unique(text[chosen] * width + pairs[chosen], return_counts=True)
            ids = found % width
            if kind == pa.int64():
                ids = ids // len(both.b_bytes) * PAIR + ids % len(both.b_bytes)
            lists += [_lists(found // width, ids, count, kind), _lists(found // width, times, count, pa.int32())]

        # write each group's ids of A, then those of B
        group_ends = np.flatnonzero(ends_both)
        opens = np.concatenate(([0], group_ends[:-1] + 1)) if len(group_ends) else group_ends
        groups = np.cumsum(ends_both) - ends_both
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_b[opens][groups[last_a]]] = 3 * a + ends_both[last_a]
        order[np.arange(len(b)) + (before_a[group_ends] + 1)[groups[last_b]]] = 3 * b + 2 * ends_both[last_b]
        names = list(map(both.names.__getitem__, order.tolist()))
        stops = np.cumsum(n_a + n_b)
        written = ["".join(names[stop - n : stop])[:-1] for stop, n in zip(stops.tolist(), (n_a + n_b).tolist())]

        columns = [
            batch.column("doc_id"), pa.array(n_a), pa.array(n_b),
            pa.array(_per_text(text_ends, ends_both)), pa.array(_per_text(text_ends, ends_a | ends_b)),
            pa.array(written, pa.string()), *lists,
        ]
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "same", "same_links", "other", "other_links"]
        yield pa.RecordBatch.from_arrays(columns, names=names)


def align_tokens(docs: DataFrame, ranks_path: str, pieces_path: str) -> DataFrame:
    """Groups and links of the tokens of each document of ``doc_id``, ``text``.

    ``ranks_path`` names the byte-level vocabulary (A) and ``pieces_path`` the
    piece vocabulary (B), found on every worker. A text is read with a space
    before it, and names of special tokens in it as plain text.

    Returns a row per row: ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (pairs of
    overlapping tokens), ``groups`` (``a1,a2|b1;a3|b2,b3``), and the distinct
    linked pairs with how often the text has them: ``same`` are ids of A linked
    to their namesake, ``other`` all other pairs as ``a * PAIR + b``. A null or
    empty text, or one that B can't spell, has no tokens. Ids may be null or
    repeat; an empty table gives no rows.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _align(batches, ranks_path, pieces_path), ALIGNED
    )


def _count_namesakes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's documents link each id of A to its namesake."""
    counts = np.zeros(0, np.int64)
    for batch in batches:
        own = np.bincount(batch.column("same").flatten().to_numpy(), minlength=len(counts))
        own[: len(counts)] += counts
        counts = own
    ids = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], names=["a", "n"])


def _vector(table: DataFrame, value: str) -> np.ndarray:
    """Column ``value`` by ``a``, an id of A, as a vector; the vocabulary bounds its length."""
    rows = table.select(F.col("a").cast("long"), F.col(value).cast("long")).toPandas()
    vector = np.zeros(rows["a"].max() + 1 if len(rows) else 0, np.int64)
    vector[rows["a"]] = rows[value]
    return vector


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Say how usual the links of each aligned document are over all of them.

    Adds ``count_sum``, the number of documents that have the same pair, summed
    over the links, and ``n_best``, the links whose pair has the highest number
    of all pairs of its id of A. Columns that describe the pairs are dropped;
    the others stay as they are.
    """
    spark = aligned.sparkSession
    folder = new_work_folder(spark, "alignment")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    table = spark.read.parquet(folder)

    same = _vector(
        table.select("same").mapInArrow(_count_namesakes, "a long, n long").groupBy("a").agg(F.sum("n").alias("n")), "n"
    )
    others = table.select("_row", F.explode(F.arrays_zip("other", "other_links")).alias("p")).select(
        "_row", F.col("p.other").alias("pair"), F.col("p.other_links").alias("links")
    )
    counts = materialize(others.groupBy("pair").agg(F.count(F.lit(1)).alias("n")))
    a = F.shiftright("pair", 32)
    highest = _vector(counts.groupBy(a.alias("a")).agg(F.max("n").alias("n")), "n")
    best = np.zeros(max(len(same), len(highest)), np.int64)
    best[: len(same)] = same
    best[: len(highest)] = np.maximum(best[: len(highest)], highest)

    usual = pa.struct([("best", pa.int64()), ("total", pa.int64())])

    @F.arrow_udf("struct<best: long, total: long>")
    def weigh(ids: pa.Array, links: pa.Array) -> pa.Array:
        starts = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        flat_ids, times = ids.flatten().to_numpy(), links.flatten().to_numpy().astype(np.int64)
        n = same[flat_ids]
        sums = [np.diff(np.concatenate(([0], np.cumsum(v)))[starts]) for v in (times * (n == best[flat_ids]), times * n)]
        return pa.StructArray.from_arrays([pa.array(s) for s in sums], fields=list(usual))

    heads = spark.createDataFrame(list(enumerate(best.tolist())), "a long, highest long")
    counts = counts.join(F.broadcast(heads), a == F.col("a")).select(
        "pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("is_best")
    )
    irregular = look_up(others, counts, "pair").groupBy("_row").agg(
        F.sum(F.col("links") * F.col("is_best")).alias("_best"), F.sum(F.col("links") * F.col("n")).alias("_total")
    )
    kept = [c for c in aligned.columns if c not in ("same", "same_links", "other", "other_links")]
    none = F.lit(0)
    return (
        table.withColumn("_same", weigh("same", "same_links")).join(irregular, "_row", "left")
        .select(
            *kept,
            (F.col("_same.best") + F.coalesce("_best", none)).alias("n_best"),
            (F.col("_same.total") + F.coalesce("_total", none)).alias("count_sum"),
        )
    )
