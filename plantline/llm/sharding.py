"""Shards of near-equal size from a k-d tree over document metadata.

The tree splits all rows again and again at the weighted median of the
dimension that is widest inside the node, until every leaf holds its share of
the bytes. Documents close in their metadata (language, source, length, age)
so end up in the same shard.

A median is found by aggregation only: sum the weight in equal steps of the
node's range, pick the step that holds the median, and look closer inside that
step. One pass serves all nodes of a level. Every row has its own coordinate,
as ties in a dimension are ordered by a hash of the row, so that even a value
that a third of all rows share can be split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.session import materialize

# A coordinate is the value's place in the range of its dimension (high bits)
# and a hash that orders equal values (low bits).
VALUE_BITS = 12
TIE_BITS = 24

# Steps that a node's range is cut into when looking for its median.
STEPS = 4096

# A step may hold this share of its node's weight before it is looked into.
TOLERANCE = 0.0005

# Rows that one task numbers at most, on average.
ROWS_PER_GROUP = 500_000


def _coordinates(rows: DataFrame, dimensions: dict[str, Column], key: Column) -> DataFrame:
    """Add the array ``at``: one integer coordinate per dimension."""
    names = [f"dim_{i}" for i in range(len(dimensions))]
    valued = rows.withColumns(dict(zip(names, [c.cast("double") for c in dimensions.values()])))
    ranges = materialize(
        valued.agg(*[f(n).alias(f"{n}_{f.__name__}") for n in names for f in (F.min, F.max)])
    )
    valued = valued.join(F.broadcast(ranges))  # one row
    scale = float(2**VALUE_BITS - 1)
    places = []
    for i, n in enumerate(names):
        low, high = F.col(f"{n}_min"), F.col(f"{n}_max")
        place = F.when(high > low, (F.col(n) - low) / (high - low) * scale).otherwise(0.0)
        tie = F.shiftrightunsigned(F.xxhash64(key, F.lit(i)), 64 - TIE_BITS)
        places.append(F.shiftleft(F.coalesce(place, F.lit(0.0)).cast("long"), TIE_BITS) + tie)
    return valued.withColumn("at", F.array(*places)).select(*rows.columns, "at")


def _median_steps(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Narrow each node's range ``[low, high)`` to the step that holds its split point."""
    width = F.greatest(F.ceil((F.col("high") - F.col("low")) / STEPS), F.lit(1))
    nodes = nodes.withColumn("width", width.cast("long"))
    here = F.element_at("at", F.col("dim"))
    sums = (
        rows.join(F.broadcast(nodes), "node")  # at most as many rows as shards
        .where((here >= F.col("low")) & (here < F.col("high")))
        .groupBy("node", F.floor((here - F.col("low")) / F.col("width")).alias("step"))
        .agg(F.sum("weight").alias("held"), F.count(F.lit(1)).alias("n"))
    )
    upto = Window.partitionBy("node").orderBy("step")  # at most STEPS + 1 rows a node
    found = (
        sums.withColumn("upto", F.sum("held").over(upto))
        .join(F.broadcast(nodes), "node")
        .where(F.col("below") + F.col("upto") >= F.col("goal"))
        .groupBy("node")
        .agg(F.min_by(F.struct("step", "held", "upto", "n"), "step").alias("s"))
    )
    start = F.col("low") + F.col("s.step") * F.col("width")
    return nodes.join(F.broadcast(found), "node").select(
        "node", "dim", "goal", "total",
        start.alias("low"),
        (start + F.col("width")).alias("high"),
        (F.col("below") + F.col("s.upto") - F.col("s.held")).alias("below"),
        F.col("s.held").alias("held"),
        F.col("s.n").alias("n"),
    )


def assign_shards(
    rows: DataFrame,
    key: Column,
    weight: Column,
    dimensions: dict[str, Column],
    shards: int,
) -> DataFrame:
    """Add ``shard`` (int, 0 to ``shards - 1``) with near-equal sums of ``weight``.

    ``key`` tells rows apart, ``weight`` is a positive number (null: 0) and
    ``dimensions`` are numeric columns; a null coordinate counts as the
    smallest. Rows equal in everything stay together. An empty table stays
    empty. ``rows`` should hold metadata only: it is read once per tree level.
    """
    own = rows.columns
    data = rows.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"),
                       F.coalesce(weight, F.lit(0)).cast("long").alias("weight"),
                       F.xxhash64(key).alias("key"),
                       *[c.alias(f"d{i}") for i, c in enumerate(dimensions.values())])
    data = _coordinates(data, {n: F.col(f"d{i}") for i, n in enumerate(dimensions)}, F.col("key"))
    data = materialize(
        data.select("row", "weight", "at", F.lit(0).alias("node"), F.lit(shards).alias("leaves"))
    )
    count = len(dimensions)
    for _ in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        spans = [F.struct((F.max(F.col("at")[i]) - F.min(F.col("at")[i])).alias("span"),
                          F.lit(i + 1).alias("dim"),
                          F.min(F.col("at")[i]).alias("low"),
                          (F.max(F.col("at")[i]) + 1).alias("high")) for i in range(count)]
        widest = F.greatest(*spans) if count > 1 else spans[0]
        nodes = materialize(
            data.where(F.col("leaves") > 1)
            .groupBy("node", "leaves")
            .agg(widest.alias("w"), F.sum("weight").alias("total"))
            .select("node", "w.dim", "w.low", "w.high", F.lit(0).cast("long").alias("below"), "total",
                    (F.col("total") * F.floor(F.col("leaves") / 2) / F.col("leaves")).alias("goal"))
        )
        open_step = (F.col("held") > F.col("total") * TOLERANCE) & (F.col("high") - F.col("low") > 1) & (F.col("n") > 1)
        while True:
            nodes = materialize(_median_steps(data, nodes))
            if nodes.where(open_step).isEmpty():
                break
            nodes = nodes.drop("held", "n")
        nearer_start = F.col("goal") - F.col("below") < F.col("below") + F.col("held") - F.col("goal")
        cuts = nodes.select("node", "dim", F.when(nearer_start, F.col("low")).otherwise(F.col("high")).alias("cut"))
        right = F.col("cut").isNotNull() & (F.element_at("at", F.col("dim")) >= F.col("cut"))
        half = F.floor(F.col("leaves") / 2).cast("int")
        # a node is named after its first leaf
        data = materialize(
            data.join(F.broadcast(cuts), "node", "left").select(
                "row", "weight", "at",
                F.when(right, F.col("node") + half).otherwise(F.col("node")).alias("node"),
                F.when(F.col("cut").isNull(), F.col("leaves"))
                .when(right, F.col("leaves") - half)
                .otherwise(half).alias("leaves"),
            )
        )
    return data.select("row.*", F.col("node").cast("int").alias("shard"))


def number_in_shard(rows: DataFrame, key: Column) -> DataFrame:
    """Add ``slot`` (long): gapless from 0 inside each ``shard``.

    Each shard is numbered in groups by a hash of ``key``, so no task sorts a
    whole shard; a group starts where the one before it ends.
    """
    groups = max(1, math.ceil(rows.count() / ROWS_PER_GROUP))
    keyed = rows.withColumn("part", F.pmod(F.xxhash64(key), F.lit(groups)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    inside = Window.partitionBy("shard", "part").orderBy(key)
    return (
        keyed.withColumn("slot", F.row_number().over(inside) - 1)
        .join(starts, ["shard", "part"])
        .select(*rows.columns, (F.col("slot") + F.col("start")).cast("long").alias("slot"))
    )


def shard_documents(docs: DataFrame, shards: int = 16, dimensions: Sequence[str] = ("lang", "source", "length", "age")) -> DataFrame:
    """Place documents into shards of near-equal bytes, close metadata together.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, null: none, plus 1
    for the record's end), ``text_crc32``, ``shard`` and ``slot``. Names of
    languages and sources are placed by hash, lengths by their logarithm.
    """
    place = {
        "lang": F.shiftrightunsigned(F.xxhash64("lang"), 32),
        "source": F.shiftrightunsigned(F.xxhash64("source"), 32),
        "length": F.log2("size"),
        "age": F.col("doc_id"),
    }
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    meta = docs.select("doc_id", "lang", "source", size.alias("size"),
                       F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = assign_shards(meta, F.struct("doc_id", "text_crc32"), F.col("size"),
                           {d: place[d] for d in dimensions}, shards)
    return number_in_shard(
        placed.select("doc_id", "size", "text_crc32", "shard"), F.struct("doc_id", "text_crc32")
    )
