"""Texts of an Arrow batch as flat NumPy arrays.

The operations that read every word of a corpus work on whole batches: the
UTF-8 bytes of all texts in one array, with the places where texts and words
begin. Words are known by a 64-bit hash of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken together up to so many bytes; a longer text comes alone.
SLICE_BYTES = 1_000_000

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_PLACES = 64
_TABLE = np.random.Generator(np.random.PCG64(20)).integers(
    0, 2**64, size=_PLACES * 256, dtype=np.uint64
)

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly: equal values stay equal, near ones part."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def text_slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``SLICE_BYTES`` of ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts (null: none) and each text's start, with the end."""
    filled = pc.fill_null(texts, "").cast(pa.large_binary())
    _, starts, data = filled.buffers()
    offsets = np.frombuffer(starts, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(offsets), np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(
    data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and each text's first word, with the end.

    ``between`` marks the bytes that part words; a text's end parts them too.
    """
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~between[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = inside.copy()
    after[offsets] = False
    ends = np.flatnonzero(inside[:-1] & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of words, A-Z taken as a-z."""
    lengths = ends - starts
    # longest first, so that the words that have a letter at some place stand together
    order = np.argsort(-np.minimum(lengths, _PLACES + 1).astype(np.int8), kind="stable")
    starts, lengths = starts[order], lengths[order]
    long = int(np.count_nonzero(lengths > _PLACES))
    sums = np.zeros(len(starts), np.uint64)
    sums[:long] = _long_sums(data, starts[:long], lengths[:long])
    letters = _LOWER[data]
    reach = len(lengths) - np.cumsum(np.bincount(lengths[long:], minlength=_PLACES + 1))
    for place, end in enumerate(reach[:_PLACES].tolist()):
        if end == long:
            break
        sums[long:end] += _TABLE[place * 256 : (place + 1) * 256].take(letters.take(starts[long:end] + place))
    hashes = np.empty(len(starts), np.uint64)
    hashes[order] = mix(sums)
    return hashes


def _long_sums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What ``word_hashes`` mixes, for words of more than ``_PLACES`` bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    letters = _LOWER[data[place + np.repeat(starts, lengths)]]
    values = _TABLE[(place % _PLACES) * 256 + letters] * (2 * (place // _PLACES) + 1).astype(np.uint64)
    return np.add.reduceat(values, first)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words that start at each word; the last ``n - 1`` have none."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    found = words[: len(words) - n + 1]
    for i in range(1, n):
        found = mix(found) + words[i : len(words) - n + 1 + i]
    return mix(found)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values
