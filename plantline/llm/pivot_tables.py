"""Near-duplicates by SimHash fingerprints, found with tables of pivot distances.

A fingerprint has 64 bits; documents whose fingerprints differ in few of them are
linked. By the triangle inequality, two fingerprints can't be nearer to each other
than their distances to any third one, a pivot, differ. Each task therefore works
out the distances of its fingerprints to many pivots first. It sorts by one of
them, so that only neighbours meet, and discards a pair as soon as its largest
difference is over the limit. The few survivors are compared bit by bit.

Distances to pivots say too little to send alike fingerprints to one task, as most
are about 32 from everything. Tasks get their fingerprints by equal bits instead:
cut into ``limit + 2`` spans, two fingerprints within the limit agree in two spans
at least. Documents with an equal fingerprint are one throughout.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from plantline.llm import flat
from plantline.llm.graphs import connected_components, join_parts
from plantline.llm.hot_keys import look_up
from plantline.session import materialize, new_work_folder

WORDS = 4
LIMIT = 4
SEED = 42

# Reference fingerprints; any will do, as long as all tasks have the same.
PIVOTS = np.random.Generator(np.random.PCG64(13)).integers(0, 2**64, size=24, dtype=np.uint64)

# Fingerprints that a task may take from one span, and in all.
BLOCK = 20_000
TASK = 400_000

# Pairs that a task looks at together.
_PAIRS = 2_000_000

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """SimHash of the runs of ``words`` words, repeats included; zero without words.

    Words are parted by white space, A-Z taken as a-z. A bit is one if more than
    half of the hashes have it. Fewer words make one run.
    """
    parts = (text or "").encode().translate(_LOWER).split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = (ends - [len(p) for p in parts]).tolist()
    ends = ends[min(words, len(parts)) - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for first in range(0, len(ends), 100_000):
        spans = zip(starts[first : first + 100_000], ends[first : first + 100_000])
        hashes = np.array([xxh64_intdigest(joined[s:e], SEED) for s, e in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in flat.text_slices(batches, "text"):
        found = np.array([fingerprint(text.as_py()) for text in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "bits"])


def _span_keys(bits: np.ndarray, limit: int) -> np.ndarray:
    """For each pair of spans a key of its bits, one column a pair."""
    cuts = np.linspace(0, 64, limit + 3).round().astype(int)
    masks = [((1 << int(e)) - 1) ^ ((1 << int(s)) - 1) for s, e in zip(cuts, cuts[1:])]
    pairs = [np.uint64(a | b) for a, b in itertools.combinations(masks, 2)]
    return np.column_stack([flat.mix(flat.mix(bits & mask) + np.uint64(i)) for i, mask in enumerate(pairs)])


def link_near(keys: np.ndarray, bits: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """For each fingerprint a row that it is connected with, the same for all of these.

    Only rows with an equal key are compared.
    """
    table = np.bitwise_count(bits[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    order = np.lexsort([table[:, 0], keys])
    keys, bits, table = keys[order], bits[order], table[order]
    part = np.arange(len(keys))
    left = part.copy()
    step = 0
    while len(left):
        step += 1
        # sorted rows: once the key changes or the first distance is too far, it stays so
        left = left[left + step < len(keys)]
        right = left + step
        left = left[(keys[left] == keys[right]) & (table[right, 0] - table[left, 0] <= limit)]
        for start in range(0, len(left), _PAIRS):
            a = left[start : start + _PAIRS]
            a = a[part[a] != part[a + step]]
            for pivot in range(1, len(PIVOTS)):
                a = a[np.abs(table[a, pivot] - table[a + step, pivot]) <= limit]
            a = a[np.bitwise_count(bits[a] ^ bits[a + step]) <= limit]
            join_parts(part, a, a + step)
    common = np.empty(len(keys), np.int64)
    common[order] = order[part]
    return common


def _link_task(table: pa.Table, limit: int) -> pa.Table:
    bits = table.column("bits").to_numpy()
    common = link_near(table.column("key").to_numpy(), bits.view(np.uint64), limit)
    apart = bits[common] != bits
    return pa.table({"a": bits[apart], "b": bits[common][apart]})


def near_fingerprints(fingerprints: DataFrame, limit: int = LIMIT) -> DataFrame:
    """``a`` and ``b``: links that connect all of ``bits`` within ``limit`` bits of each other.

    ``bits`` are distinct longs without nulls. Links that would only connect what
    is connected already are left out.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy()
            keys = _span_keys(bits.view(np.uint64), limit).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel()), pa.array(np.repeat(bits, keys.shape[1]))], names=["key", "bits"]
            )

    keyed = fingerprints.select("bits").mapInArrow(spread, "key long, bits long")
    sizes = materialize(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    tasks = 1 + total // TASK * 2
    # a key with many fingerprints is cut into blocks, and every two blocks meet in a task
    blocks = F.ceil(F.col("n") * 2 / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != F.col("block"))
    meetings = F.transform(
        others, lambda other: F.least("block", other).cast("long") * F.col("blocks") + F.greatest("block", other)
    )
    dealt = look_up(keyed, sizes, "key").withColumn("blocks", blocks).withColumn("block", block)
    small = F.col("n") <= BLOCK
    work = dealt.where(small).select(
        "key", "bits", F.pmod(F.xxhash64("key"), F.lit(tasks)).alias("task"), F.lit(-1).cast("long").alias("pair")
    ).unionByName(dealt.where(~small).select("key", "bits", F.col("key").alias("task"), F.explode(meetings).alias("pair")))
    return work.groupBy("task", "pair").applyInArrow(lambda table: _link_task(table, limit), "a long, b long")


def simhash_classes(docs: DataFrame, limit: int = LIMIT) -> DataFrame:
    """Class of each document of ``doc_id``, ``text`` under links of near fingerprints.

    Returns a row per row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that the document is connected with, its own
    included. Null, empty and blank texts have the fingerprint zero, which is
    linked like any other. A null id gets the component of its text, or null if
    only null ids have it. Equal ids may repeat; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_work_folder(spark, "simhash")
    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _fingerprints, "doc_id long, bits long"
    ).write.parquet(folder)
    marked = spark.read.parquet(folder)
    distinct = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")))
    classes = connected_components(near_fingerprints(distinct, limit)).withColumnRenamed("node", "bits")
    known = distinct.join(classes, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    least = known.groupBy("component").agg(F.min("first").alias("component_id"))
    known = materialize(known.join(least, "component").select("bits", "n", "component_id"))
    return look_up(marked, known, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
