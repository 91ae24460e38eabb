"""Near-duplicate documents by sketches, banding and exact verification.

A document is the set of its distinct five-word shingles. Documents whose sets
have a Jaccard similarity of 0.75 or more are linked.

1. Documents with equal sets are one from here on.
2. A similarity sketch of each set is cut into bands of five coordinates. Of
   the pairs at a similarity of 0.75, one in a million shares no band.
3. Documents connected by shared bands form a family; every link lies inside
   one. Families are small, but any size is allowed.
4. Inside a family, links are confirmed on the full sets. A large family is cut
   into blocks, and every pair of blocks is one task's work, so each pair of
   documents meets and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm import flat
from plantline.llm.graphs import connected_components
from plantline.llm.sketches import COORDINATES, sketch
from plantline.session import materialize

WORDS = 5
PERCENT = 75
BAND = 5

# Shingles that a block of a family, or a task of small families, may hold.
BLOCK_SHINGLES = 1_500_000


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingles of each text, as hashes.

    Words are parted by white space, A-Z taken as a-z. A text with fewer than
    five words has them all as its one shingle, one without words has none.
    """
    data, offsets = flat.flat_bytes(texts)
    starts, ends, first = flat.word_spans(data, offsets)
    words = flat.word_hashes(data, starts, ends)
    sets = []
    for start, end in zip(first, first[1:]):
        own = words[start:end]
        sets.append(flat.distinct(flat.ngram_hashes(own, max(1, min(WORDS, len(own)))) + np.uint64(min(WORDS, len(own)))))
    return sets


def _band_keys(elements: np.ndarray) -> np.ndarray:
    """A hash of each band of the set's sketch and the band's number."""
    bands = COORDINATES // BAND
    values = sketch(elements)[: bands * BAND].reshape(bands, BAND)
    keys = np.arange(bands, dtype=np.uint64)
    for i in range(BAND):
        keys = flat.mix(keys) + values[:, i]
    return flat.mix(keys).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in flat.text_slices(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        totals = [np.array([s.sum(), np.bitwise_xor.reduce(flat.mix(s))], np.uint64).view(np.int64) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([t[0] for t in totals], pa.int64()),
                pa.array([t[1] for t in totals], pa.int64()),
                pa.array([_band_keys(s) if len(s) else [] for s in sets], pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "sum", "xor", "bands"],
        )


def link_family(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the first set that it is connected with by links.

    Compares one set with all others at a time, through the lists of sets that
    hold each shingle. It can stop when the sets not yet compared are all
    connected, as no pair that could join two parts is left.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(np.concatenate(sets), kind="stable")
    shingles = np.concatenate(sets)[order]
    opens = np.concatenate(([True], shingles[1:] != shingles[:-1]))
    starts = np.append(np.flatnonzero(opens), len(shingles))
    number = np.empty(len(shingles), np.int64)
    number[order] = np.cumsum(opens) - 1
    holders = owner[order]
    first = np.cumsum(sizes) - sizes

    part = np.arange(len(sets))
    waiting = np.ones(len(sets), bool)
    while True:
        sizes_of_parts = np.bincount(part[waiting], minlength=len(sets))
        outside = np.flatnonzero(waiting & (part != np.argmax(sizes_of_parts)))
        if not len(outside):
            return part
        one = outside[0]
        waiting[one] = False
        own = number[first[one] : first[one] + sizes[one]]
        lengths = starts[own + 1] - starts[own]
        places = np.arange(lengths.sum()) + np.repeat(starts[own] - (np.cumsum(lengths) - lengths), lengths)
        shared = np.bincount(holders[places], minlength=len(sets))
        linked = 100 * shared >= PERCENT * (sizes + sizes[one] - shared)
        joined = np.isin(part, part[linked])
        part[joined] = part[joined].min()


def _link_group(table: pa.Table) -> pa.Table:
    """Links of the families in one group that connect what is connected."""
    table = table.combine_chunks().sort_by([("family", "ascending"), ("doc_id", "ascending")])
    ids = table.column("doc_id").to_numpy()
    family = table.column("family").to_numpy()
    sets = [s for b in flat.text_slices(table.select(["text"]).to_batches(), "text") for s in shingle_sets(b.column("text"))]
    cuts = np.flatnonzero(np.concatenate(([True], family[1:] != family[:-1], [True])))
    part = np.concatenate([start + link_family(sets[start:end]) for start, end in zip(cuts, cuts[1:])])
    apart = ids[part] != ids
    return pa.table({"a": ids[apart], "b": ids[part][apart]})


def _family_groups(members: DataFrame) -> DataFrame:
    """Deal families to groups of bounded size: ``family``, ``doc_id``, ``group``, ``pair``."""
    weights = materialize(members.groupBy("family").agg(F.sum("n_shingles").alias("weight")))
    small = F.col("weight") <= BLOCK_SHINGLES
    total = weights.where(small).agg(F.sum("weight")).first()[0] or 0
    bins = 1 + total // BLOCK_SHINGLES * 4
    blocks = F.ceil(F.col("weight") * 2 / BLOCK_SHINGLES).cast("int")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != F.col("block"))
    pairs = F.transform(
        others, lambda other: F.least("block", other).cast("long") * F.col("blocks") + F.greatest("block", other)
    )
    dealt = members.join(weights, "family").withColumn("blocks", blocks).withColumn("block", block)
    return dealt.where(small).select(
        "family", "doc_id", F.pmod(F.xxhash64("family"), F.lit(bins)).alias("group"), F.lit(-1).cast("long").alias("pair")
    ).unionByName(
        dealt.where(~small).select("family", "doc_id", F.col("family").alias("group"), F.explode(pairs).alias("pair"))
    )


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Class of each document of ``doc_id``, ``text`` under links of near-duplicates.

    Returns a row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id it is connected with, its own included) and ``kept`` (true
    for that smallest one). A null, empty or blank text has no shingles and is
    linked with nothing. A null id gets a null component and is kept. Rows with
    an equal id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = materialize(
        docs.mapInArrow(_describe, "doc_id long, n_shingles long, sum long, xor long, bands array<long>")
    )
    worded = described.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "sum", "xor"]
    firsts = materialize(worded.groupBy(*same).agg(F.min("doc_id").alias("first")))
    alone = worded.join(firsts.withColumnRenamed("first", "doc_id"), [*same, "doc_id"], "left_semi")

    banded = alone.select("doc_id", F.explode("bands").alias("band")).repartition("band")
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b <> last")
    families = connected_components(banded.join(shared, "band").select(F.col("doc_id").alias("a"), "b"))
    members = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    members = members.unionByName(members.select(F.col("family").alias("doc_id"), "family").distinct())
    members = members.join(alone.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")), "doc_id")
    links = (
        docs.join(_family_groups(members), "doc_id")
        .groupBy("group", "pair")
        .applyInArrow(_link_group, "a long, b long")
    )
    classes = connected_components(links).withColumnRenamed("node", "first")
    firsts = firsts.join(classes, "first", "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    found = described.drop("bands").join(firsts, same, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
