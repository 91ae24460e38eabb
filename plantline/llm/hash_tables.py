"""Large tables of counts as sorted hash arrays, memory-mapped by workers.

A table is cut by ranges of its 64-bit keys; each range is a pair of NumPy
files, sorted keys and a row of values for each. Tasks write them to the shared
folder, and every worker maps them from there, so a machine's tasks share the
pages they touch and no copy is sent to anybody.
"""

from __future__ import annotations

import functools
import os
import uuid
from urllib.parse import urlparse

import numpy as np


def mapped_path(folder: str) -> str:
    """The folder as a path that workers can map files from."""
    place = urlparse(folder)
    if place.scheme not in ("", "file"):
        raise ValueError(f"{folder}: memory-mapped tables need a shared folder that is mounted on every machine")
    return place.path


def range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Number of the key range, from the top 32 bits."""
    return ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their rows of values."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[starts], np.add.reduceat(values[order], starts, axis=0)


def count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and how often each occurs."""
    keys = np.sort(keys)
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
    return keys[starts], np.diff(starts, append=len(keys))


def _write(path: str, array: np.ndarray) -> None:
    """Write whole or not at all, as a task may be run again or twice at once."""
    unfinished = f"{path}.{uuid.uuid4().hex}"
    with open(unfinished, "wb") as file:
        np.save(file, array)
    os.replace(unfinished, path)


def write_range(folder: str, name: str, number: int, keys: np.ndarray, values: np.ndarray) -> None:
    """Store one range of the table ``name``; ``keys`` are sorted and distinct."""
    os.makedirs(folder, exist_ok=True)
    _write(os.path.join(folder, f"{name}-{number}-keys.npy"), keys)
    _write(os.path.join(folder, f"{name}-{number}-values.npy"), values)


@functools.lru_cache(maxsize=20_000)
def _map(path: str) -> np.ndarray | None:
    return np.load(path, mmap_mode="r") if os.path.exists(path) else None


def look_up(folder: str, name: str, ranges: int, keys: np.ndarray, width: int) -> np.ndarray:
    """Values of sorted keys, ``width`` numbers each; zeros for unknown ones."""
    found = np.zeros((len(keys), width))
    numbers = range_of(keys, ranges)
    cuts = np.flatnonzero(np.concatenate(([True], numbers[1:] != numbers[:-1], [True]))) if len(keys) else []
    for start, end in zip(cuts, cuts[1:]):
        path = os.path.join(folder, f"{name}-{numbers[start]}")
        known, values = _map(f"{path}-keys.npy"), _map(f"{path}-values.npy")
        if known is None or not len(known):
            continue
        at = np.minimum(np.searchsorted(known, keys[start:end]), len(known) - 1)
        hit = known[at] == keys[start:end]
        found[start:end][hit] = values[at[hit]].reshape(-1, width)
    return found
