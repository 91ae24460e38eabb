"""Context-triggered piecewise hashing of texts.

A rolling hash over seven bytes decides where a piece of the text ends, so an
edit moves only the boundaries near it. Each piece becomes one character of
the signature. The mean length of a piece, the block size, follows the text's
length; a fingerprint also has the signature at twice the block size, so texts
whose lengths differ by up to a factor of about two can still be compared.

Fingerprint: ``block size:signature:signature at twice the block size``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 7
LEAST_BLOCK = 3
SIGNATURE_LENGTH = 64
CHARACTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)

# Bytes hashed at once; a longer text is read in steps of this size.
STEP = 1 << 20

_BYTES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**32, size=256, dtype=np.uint32)
_FACTOR = np.uint32(0x9E3779B1)


def _rolling(data: np.ndarray, start: int, end: int) -> np.ndarray:
    """Hash of the ``WINDOW`` bytes that end at each place from ``start`` to ``end``."""
    values = np.zeros(end - start + WINDOW - 1, np.uint32)
    known = data[max(0, start - WINDOW + 1) : end]
    values[len(values) - len(known) :] = _BYTES[known]
    rolled = values[: end - start].copy()
    for i in range(1, WINDOW):
        rolled *= _FACTOR
        rolled += values[i : i + end - start]
    rolled ^= rolled >> np.uint32(15)
    rolled *= np.uint32(0x85EBCA6B)
    rolled ^= rolled >> np.uint32(13)
    return rolled


def fingerprint(text: str | None) -> str:
    """Fingerprint of a text; null counts as empty, whose signatures are empty."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    block = LEAST_BLOCK
    while block * SIGNATURE_LENGTH < len(data):
        block *= 2
    ends: list[np.ndarray] = []
    total = np.uint32(0)
    for start in range(0, len(data), STEP):
        rolled = _rolling(data, start, min(len(data), start + STEP))
        sums = np.cumsum(rolled, dtype=np.uint32) + total
        total = sums[-1]
        hits = np.flatnonzero(rolled % np.uint32(block) == block - 1)
        ends.append(np.stack([sums[hits], rolled[hits]]))
    found = np.concatenate(ends, axis=1) if ends else np.zeros((2, 0), np.uint32)

    def signature(marks: np.ndarray) -> str:
        if not len(data):
            return ""
        marks = np.append(marks, total) if not len(marks) or marks[-1] != total else marks
        pieces = np.diff(marks, prepend=np.uint32(0)) * _FACTOR
        return CHARACTERS[pieces >> np.uint32(26)].tobytes().decode()

    coarse = found[1] % np.uint32(2 * block) == 2 * block - 1
    return f"{block}:{signature(found[0])}:{signature(found[0][coarse])}"


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add the fingerprint of each text column; ``columns``: text to new name.

    The text columns are dropped, all other columns and every row stay. A new
    column replaces one of its name. Texts are read whole.
    """
    new = list(columns.values())
    kept = [c for c in docs.columns if c not in columns and c not in new]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept], F.lit(0).alias("_")).alias("kept"),
        *[F.col(f"`{c}`").cast("string").alias(f"text_{i}") for i, c in enumerate(columns)],
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [
                pa.array([fingerprint(t.as_py()) for t in batch.column(i + 1)], pa.string())
                for i in range(len(new))
            ]
            yield pa.record_batch([batch.column(0), *marks], names=["kept", *[f"mark_{i}" for i in range(len(new))]])

    schema = T.StructType([rows.schema["kept"], *[T.StructField(f"mark_{i}", T.StringType()) for i in range(len(new))]])
    return rows.mapInArrow(hashed, schema).select(
        *[F.col("kept").getField(c).alias(c) for c in kept],
        *[F.col(f"mark_{i}").alias(n) for i, n in enumerate(new)],
    )


def _alike(a: Column, b: Column) -> Column:
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest > 0, 1 - F.levenshtein(a, b) / longest).otherwise(F.lit(1.0))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    One less the share of signature characters to edit, at a block size that
    both have; 0 when they have none in common. Equal fingerprints give 1; a
    null fingerprint gives null.
    """
    x, y = F.split(a, ":"), F.split(b, ":")
    size_a, size_b = x[0].cast("long"), y[0].cast("long")
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(a == b, 1.0)
        .when((x[1] == "") | (y[1] == ""), 0.0)
        .when(size_a == size_b, F.greatest(_alike(x[1], y[1]), _alike(x[2], y[2])))
        .when(size_a == 2 * size_b, _alike(x[1], y[2]))
        .when(size_b == 2 * size_a, _alike(x[2], y[1]))
        .otherwise(0.0)
    )
