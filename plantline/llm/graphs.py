"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.session import materialize


def join_parts(part: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows the same part, the smallest one that either has.

    ``part`` holds a row of the same part for each row, itself at first.
    """
    while True:
        one, other = part[a], part[b]
        apart = one != other
        if not apart.any():
            return
        np.minimum.at(part, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
        while (part[part] != part).any():
            part[:] = part[part]


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every node of a task's edges to the smallest it is connected with there."""
    edges = [(batch.column("a").to_numpy(), batch.column("b").to_numpy()) for batch in batches]
    if not edges:
        return
    a, b = (np.concatenate(side) for side in zip(*edges))
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    part = np.arange(len(nodes))
    join_parts(part, places[: len(a)], places[len(a) :])
    linked = part != np.arange(len(nodes))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[part[linked]])], names=["a", "b"])


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with.

    ``edges`` has two long columns ``a`` and ``b`` without nulls. Nodes without
    an edge to another node are left out. Tasks replace the edges they see by
    stars around the smallest node. Each round brings the links of every node
    together, so that a node in several stars joins them, and then points past
    centres that are themselves linked to a smaller node. Links to the same
    centre stay apart, so a component of any size is spread over all tasks.
    """
    pair = "a long, b long"
    edges = edges.where("a <> b").select("a", "b").mapInArrow(_stars, pair)
    before = None
    while True:
        stars = materialize(edges.repartition("a").mapInArrow(_stars, pair))
        centres = stars.select(F.col("a").alias("b"), F.col("b").alias("centre")).groupBy("b").agg(F.min("centre").alias("centre"))
        edges = materialize(stars.join(centres, "b", "left").select("a", F.coalesce("centre", "b").alias("b")))
        after = _state(edges)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
