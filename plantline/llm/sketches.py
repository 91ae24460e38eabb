"""Fast similarity sketches of sets.

A sketch has a fixed number of coordinates; two sets agree in a coordinate with
a probability equal to their Jaccard similarity. Round after round, a new hash
places every element of the set into one of the coordinates, and a coordinate
keeps the least value of the first round that reached it. Rounds go on until
every coordinate is filled; from round ``COORDINATES`` on, a round serves one
fixed coordinate, so twice as many rounds always do. A set of n elements takes
about ``n + t log t`` hashes for t coordinates, against ``n t`` for one minimum
per coordinate, and the share of equal coordinates is as concentrated around
the similarity.
"""

from __future__ import annotations

import numpy as np

from plantline.llm.flat import mix

COORDINATES = 256

# Hashes computed at once.
_BLOCK = 4096

_SEEDS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def sketch(elements: np.ndarray) -> np.ndarray:
    """Sketch of a set of 64-bit hashes; that of the empty set is all ones."""
    empty = np.uint64(2**64 - 1)
    filled = np.full(COORDINATES, empty)
    if not len(elements):
        return filled
    step = max(1, _BLOCK // len(elements))
    for first in range(0, 2 * COORDINATES, step):
        rounds = np.arange(first, min(first + step, 2 * COORDINATES))
        hashed = mix(elements[None, :] ^ _SEEDS[rounds][:, None])
        place = np.where(
            rounds[:, None] < COORDINATES, hashed & np.uint64(COORDINATES - 1), rounds[:, None] - COORDINATES
        ).astype(np.int64)
        value = (rounds[:, None].astype(np.uint64) << np.uint64(48)) | (hashed >> np.uint64(16))
        np.minimum.at(filled, place.ravel(), value.ravel())
        if not (filled == empty).any():
            break
    return filled
