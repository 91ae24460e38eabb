"""Nearest texts by edit distance, inside one task.

Each text gets a signature of bits: how often it has each character, and which pairs
of neighbouring characters it has. One edit changes few of these bits, so the bits in
which two texts differ tell how many edits lie between them at least. The distance
itself is computed only where that bound does not rule a candidate out.
"""

from __future__ import annotations

import numpy as np

# Characters fall into classes; lower-case letters and digits have one each.
_CLASSES = 39
_MOST_COUNTED = 4
_PAIRS = 256

# Candidates whose distance is computed first, and then at once.
_FIRST = 32
_AT_ONCE = 256


class Texts:
    """Code points of many texts, end to end, with their signatures."""

    def __init__(self, texts: list[str]) -> None:
        self.lengths = np.array([len(t) for t in texts], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        owner = np.repeat(np.arange(len(texts)), self.lengths)
        counts = np.bincount(owner * _CLASSES + self.codes % _CLASSES, minlength=len(texts) * _CLASSES)
        held = counts.reshape(len(texts), 1, _CLASSES) > np.arange(_MOST_COUNTED)[:, None]
        self.characters = _packed(held.reshape(len(texts), -1))
        pairs = np.zeros((len(texts), _PAIRS), bool)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs[owner[inside], (self.codes[inside] * 37 + self.codes[inside + 1]) % _PAIRS] = True
        self.pairs = _packed(pairs)

    def text(self, i: int) -> np.ndarray:
        return self.codes[self.starts[i] : self.starts[i] + self.lengths[i]]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as columns of 64-bit words, so that a word of all texts lies together."""
    padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.ascontiguousarray(np.packbits(padded, axis=1).view(np.uint64).T)


def _missing(own: np.ndarray, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Bits that one text has and the other lacks, counted for the side with more of them."""
    differing = np.bitwise_count(others ^ own[:, None]).sum(axis=0, dtype=np.int64)
    return (differing + np.abs(sizes - int(np.bitwise_count(own).sum()))) // 2


def edit_distances(text: np.ndarray, others: Texts, chosen: np.ndarray) -> np.ndarray:
    """Levenshtein distance of a text to each of the ``chosen`` others."""
    lengths = others.lengths[chosen]
    place = np.arange(int(lengths.max(initial=0)))[:, None]
    inside = place < lengths
    codes = np.where(inside, others.codes[np.where(inside, others.starts[chosen] + place, 0)], -1) if len(place) else place
    # a row per length of the other text's beginning, less that length
    row = np.zeros((len(place) + 1, len(chosen)), np.int32)
    for code in text.tolist():
        following = row + 1
        np.minimum(following[1:], row[:-1] - (codes == code), out=following[1:])
        row = np.minimum.accumulate(following, axis=0)
    return row[lengths, np.arange(len(chosen))] + lengths


def nearest_texts(sources: list[str], candidates: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Place and distance of the nearest candidate of every source; the first of equals."""
    own, others = Texts(sources), Texts(candidates)
    order = np.arange(len(candidates))
    characters = np.bitwise_count(others.characters).sum(axis=0, dtype=np.int64)
    pairs = np.bitwise_count(others.pairs).sum(axis=0, dtype=np.int64)
    places, distances = np.zeros(len(sources), np.int64), np.zeros(len(sources), np.int64)
    for i in range(len(sources)):
        # an edit takes away one character, and with it two pairs
        least = np.maximum(
            _missing(own.characters[:, i], others.characters, characters),
            (_missing(own.pairs[:, i], others.pairs, pairs) + 1) // 2,
        )
        least = np.maximum(least, np.abs(others.lengths - own.lengths[i]))
        # distance and place in one number, which also settles ties
        bound = least * len(order) + order
        first = np.argpartition(bound, _FIRST)[:_FIRST] if len(order) > _FIRST else order
        best = int((edit_distances(own.text(i), others, first) * len(order) + first).min())
        left = np.flatnonzero(bound < best)
        left = left[np.argsort(bound[left])]
        for start in range(0, len(left), _AT_ONCE):
            some = left[start : start + _AT_ONCE]
            some = some[bound[some] < best]
            if not len(some):
                break
            best = min(best, int((edit_distances(own.text(i), others, some) * len(order) + some).min()))
        distances[i], places[i] = divmod(best, len(order))
    return places, distances
