"""Encode many texts with a tokenizer, each distinct word only once.

The byte-level tokenizers here split a text before they merge letters, and never
across the places where :func:`pieces` cuts. So the ids of a text are those of its
pieces in a row, and a piece that came up before is looked up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from shelfwatch.llm.words import among, byte_values, hash_runs, utf8

REMEMBERED = 3_000_000
"""Pieces that a Python process remembers; beyond that it starts anew."""
RARE_SPACES = (rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
_SPACE, _PLAIN, _END = (np.isin(np.arange(256), list(c)) for c in (
    b" \t\n\x0b\x0c\r", b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", b".,"))


def pieces(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where pieces begin: words with the space before them, other white space, and a last full stop or comma."""
    n = len(data)
    edge = np.zeros(n + 1, bool)
    edge[at] = True
    space = np.concatenate([[False], _SPACE[data], [False]])
    before, here, after = space[:-2] & ~edge[:-1], space[1:-1], space[2:] & ~edge[1:]
    previous = np.concatenate([[0], data[:-1]]).astype(np.uint8)
    begin = edge[:-1] | (here & ~before) | (here & before & ~after & ~edge[1:]) | (~here & before & (previous != 0x20))
    # Bytes C3 80 to C3 BF are Latin letters, but for two signs.
    second = np.concatenate([[0], previous[:-1]]).astype(np.uint8)
    letter = _PLAIN[previous] | ((second == 0xC3) & (previous != 0x97) & (previous != 0xB7))
    begin |= _END[data] & letter & (after | edge[1:])
    return np.flatnonzero(begin)


class Encoder:
    """Ids of texts by ``encode``, a function from a list of strings to lists of ids.

    Texts that hold one of the tokenizer's ``added`` tokens, or rare white space, are encoded whole.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], fold_case: bool = False, added: list[str] = ()):
        self.encode, self.values, self.exact = encode, byte_values(b"", fold_case), byte_values(b"", False)
        self.special = re.compile(b"|".join([RARE_SPACES, *(re.escape(token.encode()) for token in added)]))
        self._forget()

    def _forget(self) -> None:
        self.known, self.place, self.size = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids, self.used = np.empty(1 << 16, np.uint32), 0

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        found = self.encode(texts)
        size = np.fromiter(map(len, found), np.int64, len(found))
        end = self.used + int(size.sum())
        while end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[self.used:end] = np.fromiter((i for ids in found for i in ids), np.uint32, end - self.used)
        at = np.searchsorted(self.known, hashes)
        self.place = np.insert(self.place, at, self.used + np.cumsum(size) - size)
        self.known, self.size, self.used = np.insert(self.known, at, hashes), np.insert(self.size, at, size), end

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where those of each text begin. A null text is empty."""
        data, at = utf8(texts)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        if len(self.known) > REMEMBERED:
            self._forget()
        start = pieces(data, at)
        raw = data.tobytes()
        if odd := {int(np.searchsorted(at, m.start(), "right")) - 1 for m in self.special.finditer(raw)}:
            inside = np.isin(np.searchsorted(at, start, "right") - 1, list(odd))  # such texts are one piece each
            start = np.union1d(start[~inside], at[list(odd)])
        end = np.append(start[1:], len(data))
        hashes = hash_runs(data, start, end, self.values)
        if odd:  # added tokens depend on case, so these texts have hashes of their own
            whole = np.searchsorted(start, at[list(odd)])
            hashes[whole] = ~hash_runs(data, start, end, self.exact)[whole]
        hashes, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(new := np.flatnonzero(~among(hashes, self.known))):
            self._learn(hashes[new], [raw[start[i]:end[i]].decode() for i in first[new]])
        found = np.searchsorted(self.known, hashes)[which]
        size = self.size[found]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.place[found] - total[:-1], size) + np.arange(total[-1])]
        return ids, total[np.searchsorted(start, at)]


@lru_cache(maxsize=2)
def tokenizer_encoder(path: str, fold_case: bool) -> Encoder:
    """Encoder of a file of the tokenizers library, kept by each Python process. ``fold_case``: it reads A-Z as a-z."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    return Encoder(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], fold_case, added)
