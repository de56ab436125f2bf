"""Byte-level BPE token ids from a file of ranks, encoded inside Spark tasks."""

from __future__ import annotations

import base64
import hashlib
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import tiktoken

#: Split pattern of the tokenizer that the rank files belong to.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space that is too long for the split pattern, which looks for its end again from every place in it.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


@dataclass(frozen=True)
class Tokenizer:
    """The content of a rank file (under a megabyte), so that tasks need no file of their own."""

    ranks: bytes

    @classmethod
    def load(cls, path: str) -> Tokenizer:
        with open(path, "rb") as file:
            return cls(file.read())

    @property
    def version(self) -> str:
        """Changes whenever the ranks do."""
        return hashlib.sha256(self.ranks).hexdigest()[:12]

    def _ids(self, text: str) -> list[int]:
        """A long run of white space is one piece, but for its last character, which goes with what follows."""
        encoding, ids, at = _encoding(self.ranks), [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += encoding.encode_ordinary(text[at : run.start()]) + encoding._encode_single_piece(text[run.start() : end])
            at = end
        return ids + encoding.encode_ordinary(text[at:])

    def encode(self, text: str | None) -> np.ndarray:
        return np.array(self._ids(text or ""), np.uint32)

    def count(self, text: str | None) -> int:
        return len(self._ids(text or ""))
