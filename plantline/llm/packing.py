"""Harmonic packing of tokenized documents into training sequences.

Class ``k`` holds pieces that fill one ``k``-th of a sequence, so any ``k`` of
them make a full one and nobody needs to search for room. A document is cut to
fit: whole sequences first, then again and again the largest share that its
rest can fill. Three or four pieces take up a usual document, and a sequence
has fewer than ``k`` tokens of padding.

Workers fill the bins of every class on their own. Of a bin that a worker
leaves open, the pieces are numbered across all workers and go on filling bins;
what then remains, fewer than ``k`` pieces a class, is packed by decreasing
length.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantline.llm.encoders import BytePairs, byte_pairs, vocabulary_path
from plantline.session import new_work_folder

END_ID = 1

PIECES = """
    doc_id long, start long, length int, token_ids binary, doc_tokens long,
    per_sequence int, worker int, place long, sequence_id long, offset int
"""


def token_ids(encoding: BytePairs, text: str | None) -> np.ndarray:
    """Ids of the text (null: none), then the end id; little-endian, 32 bits."""
    return np.append(encoding.encode(text or "", special=True), END_ID).astype("<u4")


@functools.cache
def shares(rest: int, capacity: int) -> tuple[tuple[int, int], ...]:
    """Cut ``rest`` tokens into ``(length, k)``: pieces of which ``k`` fill a sequence."""
    cut = []
    while rest:
        k = -(-capacity // rest)
        while capacity // k > rest:
            k += 1
        length = capacity // k
        cut.append((length, capacity // length))
        rest -= length
    return tuple(cut)


def _fill(batches: Iterator[pa.RecordBatch], ranks_path: str, capacity: int) -> Iterator[pa.RecordBatch]:
    """Pieces of a task's documents; those of a bin left open have no sequence yet."""
    encoding = byte_pairs(ranks_path)
    worker = TaskContext.get().partitionId()
    opened: dict[int, list[tuple]] = defaultdict(list)
    filled = 0
    schema = pa.schema(
        [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32()), ("token_ids", pa.binary()),
         ("doc_tokens", pa.int64()), ("per_sequence", pa.int32()), ("worker", pa.int32()), ("place", pa.int64()),
         ("sequence_id", pa.int64()), ("offset", pa.int32())]
    )

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(schema)
        return pa.record_batch([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)

    ready: list[tuple] = []
    for docs in batches:
        for doc_id, text in zip(docs.column("doc_id").to_pylist(), docs.column("text")):
            ids = token_ids(encoding, text.as_py())
            whole = [(capacity, 1)] * (len(ids) // capacity)
            start = 0
            for length, k in (*whole, *shares(len(ids) % capacity, capacity)):
                piece = (doc_id, start, length, ids[start : start + length].tobytes(), len(ids), k, worker)
                start += length
                opened[k].append(piece)
                if len(opened[k]) == k:
                    number = (worker << 32) + filled
                    filled += 1
                    ready += [(*p, None, number, i * length) for i, p in enumerate(opened.pop(k))]
            if len(ready) > 2000:
                yield batch(ready)
                ready = []
    yield batch(ready)
    for pieces in opened.values():
        yield batch([(*p, i, None, None) for i, p in enumerate(pieces)])


def _fit(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack the last pieces by decreasing length, each where it first fits."""
    pieces = pieces.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
    used: list[int] = []
    first = 0
    bins, offsets = [], []
    for length in pieces["length"]:
        while first < len(used) and used[first] == capacity:
            first += 1
        at = next((i for i in range(first, len(used)) if used[i] + length <= capacity), len(used))
        if at == len(used):
            used.append(0)
        bins.append(at)
        offsets.append(used[at])
        used[at] += length
    return pieces.assign(sequence_id=[-1 - b for b in bins], offset=offsets)


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = 2048) -> DataFrame:
    """Pack ``doc_id``, ``text`` into sequences of at most ``capacity`` tokens.

    ``ranks_path`` names the tokenizer's file of ranks, found on every worker.
    Returns one row per piece: ``doc_id``, ``start`` (its document's tokens
    before it), ``length``, ``token_ids`` (binary, little-endian unsigned
    32-bit ids), ``doc_tokens``, ``sequence_id`` (unique, not gapless) and
    ``offset`` in that sequence. Each document ends with id 1, so a null or
    empty text has one token. Rows with an equal or null id are packed like
    any other; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_work_folder(spark, "pieces")
    (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(lambda batches: _fill(batches, ranks_path, capacity), PIECES)
        .write.parquet(folder)
    )
    pieces = spark.read.parquet(folder)
    columns = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
    left = pieces.where(F.col("sequence_id").isNull())
    earlier = Window.partitionBy("per_sequence").orderBy("worker")
    starts = (
        left.groupBy("per_sequence", "worker").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.sum("n").over(earlier) - F.col("n"))
        .withColumn("all", F.sum("n").over(Window.partitionBy("per_sequence")))
        .drop("n")
    )
    place = F.col("before") + F.col("place")
    number = F.floor(place / F.col("per_sequence"))
    left = left.join(starts, ["per_sequence", "worker"]).withColumns(
        {
            # workers' own numbers have a clear sign bit and bit 62
            "sequence_id": F.lit(1 << 62) + F.shiftleft(F.col("per_sequence").cast("long"), 44) + number,
            "offset": (F.pmod(place, F.col("per_sequence")) * F.col("length")).cast("int"),
            "last": number == F.floor(F.col("all") / F.col("per_sequence")),
        }
    )
    # fewer than k pieces of each class k: at most a sequence's worth a class
    last = left.where("last").select(columns).groupBy().applyInPandas(
        lambda rows: _fit(rows, capacity), left.select(columns).schema
    )
    return (
        pieces.where(F.col("sequence_id").isNotNull()).select(columns)
        .unionByName(left.where(~F.col("last")).select(columns))
        .unionByName(last)
    )


def default_ranks_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return vocabulary_path("byte_bpe_50k.tiktoken")
