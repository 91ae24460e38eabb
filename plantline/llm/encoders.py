"""Tokenizers as workers use them: loaded once a process, for texts of any kind.

The byte-level vocabulary is read by the fast encoder. That one fails on very
long runs of white space, so texts that have such a run go to the vocabulary's
own library, which is slower and gives the same ids.
"""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np
import tiktoken

# How the vocabulary's tokenizer parts a text before merging bytes.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SPECIAL = {"<|endoftext|>": 50256}

_LONG_RUN = re.compile(r"\s{10000}")


def read_ranks(ranks_path: str) -> dict[bytes, int]:
    """Each token's bytes with its id."""
    with open(ranks_path, "rb") as lines:
        return {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}


class BytePairs:
    """The byte-level vocabulary in a file of base64 tokens and their ids.

    The same vocabulary lies beside it as ``.json``.
    """

    def __init__(self, ranks_path: str):
        self._fast = tiktoken.Encoding(
            "bpe", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens=SPECIAL
        )
        self._path = os.path.splitext(ranks_path)[0] + ".json"

    @functools.cached_property
    def _patient(self):
        from tokenizers import Tokenizer  # takes memory in every worker, for few texts

        return Tokenizer.from_file(self._path)

    def encode(self, text: str, special: bool = False) -> np.ndarray:
        """Ids of a text; ``special`` reads the names of special tokens in it as these."""
        if len(text) >= 10_000 and _LONG_RUN.search(text):
            self._patient.encode_special_tokens = not special
            return np.array(self._patient.encode(text, add_special_tokens=False).ids, np.uint32)
        allowed = "all" if special else set()
        return self._fast.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())

    def decode(self, ids: list[int]) -> str:
        """The text of some ids."""
        return self._fast.decode(ids)


@functools.cache
def byte_pairs(ranks_path: str) -> BytePairs:
    """The vocabulary of a file, loaded once a process."""
    return BytePairs(ranks_path)


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
