"""Words, lines and word windows of many texts at once, as 64-bit hashes.

Tasks that compare words do not need the words themselves. These helpers work on
the UTF-8 bytes of an Arrow column with numpy, so a text costs a few passes over
its bytes and never one Python object per word. Equal words always have equal
hashes; different ones collide with a probability of about 2**-60 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
GROUP_BYTES = 2_000_000
_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_FACTORS = np.random.default_rng(20).integers(1 << 62, 1 << 63, 64, np.uint64) | np.uint64(1)


class Tokens(NamedTuple):
    """Runs of bytes between separators: byte range, number of the text, hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text begins; nulls are empty texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts) or at[-1] == at[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def groups(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``GROUP_BYTES`` of text; a longer text stands alone."""
    _, at = utf8(batch.column(column))
    row = 0
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(at, at[row] + GROUP_BYTES, "right")) - 1)
        yield batch.slice(row, stop - row)
        row = stop


@lru_cache(maxsize=8)
def byte_values(separators: bytes, fold_case: bool) -> np.ndarray:
    """A random factor for each byte, 0 for separators."""
    values = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(separators)] = 0
    return values


@lru_cache(maxsize=4)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2 ** bits`` powers of the base of polynomial hashes, and their inverses."""
    def table(base: int) -> np.ndarray:
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return table(_BASE), table(pow(_BASE, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole result, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in ``known``, which is sorted and may be much longer."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def tokens(data: np.ndarray, at: np.ndarray, separators: bytes = SPACES, fold_case: bool = False) -> Tokens:
    """All runs of non-separator bytes. ``fold_case`` hashes A-Z as a-z."""
    values = byte_values(separators, fold_case)
    inside = values[data] != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = np.unique(at[(at > 0) & (at < len(data))])
    first[edges] |= inside[edges]
    last[edges - 1] |= inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Tokens(start, end, np.searchsorted(at, start, "right") - 1, hash_runs(data, start, end, values))


def hash_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start to its end; bytes between the runs must have the value 0."""
    hashes = np.empty(len(start), np.uint64)
    k = 0
    while k < len(start):
        stop = max(k + 1, int(np.searchsorted(start, start[k] + _PIECE)))
        span, local = data[start[k]:end[stop - 1]], start[k:stop] - start[k]
        power, inverse = powers(max(20, int(len(span)).bit_length()))
        hashes[k:stop] = np.add.reduceat(values[span] * power[:len(span)], local) * inverse[local]
        k = stop
    return mix(hashes + (end - start).astype(np.uint64))


def windows(words: Tokens, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every window of ``size`` words that lies in one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    total = words.hash[:n] * _FACTORS[0]
    for k in range(1, size):
        total += words.hash[k:n + k] * _FACTORS[k]
    first = np.flatnonzero(words.text[:n] == words.text[size - 1:])
    return first, mix(total[first])


def shingle_sets(words: Tokens, n_texts: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct windows of each text, sorted by text and hash, as (text, hash).

    A text with fewer words than ``size`` has its whole sequence as its one
    window; a text without words has none.
    """
    first, hashes = windows(words, size)
    text = words.text[first]
    count = np.bincount(words.text, minlength=n_texts)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        begin = np.searchsorted(words.text, short)
        whole = count[short].astype(np.uint64)
        for k in range(size - 1):
            there = count[short] > k
            whole[there] += words.hash[begin[there] + k] * _FACTORS[k + 32]
        text, hashes = np.concatenate([text, short]), np.concatenate([hashes, mix(whole)])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]
