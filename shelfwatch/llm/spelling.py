"""Group spelling variants: a word points to a much more frequent word that is one edit away.

Comparing all words with each other is out of the question, and so is a list of all
edits over the whole alphabet. Letters are therefore hashed to a few symbols. All
one-edit neighbours of the reduced words are generated and joined with the reduced
vocabulary; words that are one edit apart always meet there. The words themselves
then decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.bitmaps import build_bitmap, in_bitmap
from shelfwatch.llm.words import mix
from shelfwatch.session import cut_lineage

SYMBOLS = 8
"""Symbols that letters are hashed to: more of them give longer neighbourhoods and fewer chance meetings."""
COUNTED = 500_000
"""Distinct words that a task counts before it passes them on."""
KEYS_AT_ONCE = 2_000_000
LETTERS = "a-zÀ-ÿ"

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_VALUES = np.random.default_rng(12).integers(1 << 62, 1 << 63, SYMBOLS, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def lower_ascii(text: str) -> str:
    """The text with A-Z in lower case and all other letters as they are."""
    return text.encode().translate(_LOWER).decode()


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Runs of letters with their number, as (word, n); A-Z count as a-z."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, found = re.compile(f"[{LETTERS}]{{{min_length},}}"), Counter()

        def passed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found, pa.large_string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                found.update(words.findall(lower_ascii(text.as_py())))
                if len(found) > COUNTED:
                    yield passed_on()
                    found.clear()
        if found:
            yield passed_on()

    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _reduced(words: list[str]) -> np.ndarray:
    """Symbol values of words of equal length, a row for each word."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    return _VALUES[(letters * np.uint32(0x9E3779B1)) >> np.uint32(16) & np.uint32(SYMBOLS - 1)]


def _powers(length: int) -> np.ndarray:
    steps = np.full(length + 1, _BASE, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def word_keys(words: list[str]) -> np.ndarray:
    """A key for each word; words with the same reduced form share it."""
    keys = np.empty(len(words), np.uint64)
    for rows, values in _by_length(words):
        keys[rows] = mix((values * _powers(values.shape[1])[:-1]).sum(1, dtype=np.uint64))
    return keys


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, KEYS_AT_ONCE // (int(length + 1) * 2 * SYMBOLS))
        for at in range(0, len(rows), step):
            part = rows[at:at + step]
            yield part, _reduced([words[i] for i in part])


def neighbour_keys(values: np.ndarray) -> Iterator[np.ndarray]:
    """Keys of a reduced word and all its one-edit neighbours, for a matrix of words, some places at a time."""
    count, length = values.shape
    power, back = _powers(length + 1), np.uint64(pow(_BASE, -1, 1 << 64))
    before = np.zeros((count, length + 1), np.uint64)
    np.cumsum(values * power[:length], axis=1, out=before[:, 1:])
    whole = before[:, -1:]
    yield mix(whole)
    step = max(1, KEYS_AT_ONCE // (2 * SYMBOLS * count))
    for at in range(0, length + 1, step):
        stop = min(at + step, length + 1)
        here = before[:, at:stop]
        for new in _VALUES:
            yield mix(here + new * power[at:stop] + (whole - here) * np.uint64(_BASE))
        stop = min(stop, length)
        old = values[:, at:stop]
        yield mix(here[:, :stop - at] + (whole - before[:, at + 1:stop + 1]) * back)
        for new in _VALUES:
            yield mix(whole + (new - old) * power[at:stop])


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = word_keys(batch.column(0).to_pylist())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))], ["word", "n", "key"])


def _neighbourhoods(bitmap: np.ndarray):
    """Rows (word, key) for each key of a word's neighbourhood that may be some word's own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            for rows, values in _by_length(words):
                owners, found = [], []
                for keys in neighbour_keys(values):
                    row, place = np.nonzero(in_bitmap(bitmap, keys))
                    owners.append(row)
                    found.append(keys[row, place])
                owner, key = np.concatenate(owners), np.concatenate(found)
                order = np.lexsort((key, owner))
                owner, key = owner[order], key[order]
                new = np.append(True, (np.diff(owner) != 0) | (key[1:] != key[:-1]))[:len(key)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows[owner[new]])), pa.array(key[new].view(np.int64))], ["word", "key"])
    return run


def follow_forms(forms: DataFrame) -> DataFrame:
    """For each (word, form) the last form that the chain of forms leads to, as (word, root).

    Every round doubles the steps taken, so a chain of n forms needs about log2(n) rounds.
    """
    forms = cut_lineage(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not forms.where("moved").isEmpty():
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("next")).hint("merge")
        forms = cut_lineage(forms.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return forms.select("word", "root")


def group_spellings(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3,
                    ratio: int = 2) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) for every word of ``docs``.

    Words are maximal runs of the letters a-z and U+00C0 to U+00FF, with A-Z in lower
    case, of at least ``min_length`` letters that occur ``min_count`` times or more.
    Words are near if one inserted, deleted or replaced letter turns one into the
    other; ``n_near`` counts them. A word's ``form`` is the most frequent near word
    (ties: the first in code-point order) if it is at least ``ratio`` times as
    frequent, else null; ``ratio`` is above 1. ``root`` is where the forms lead to in
    the end, the word itself if it has none.

    Null and empty texts have no words, repeated rows count each time, other columns
    are ignored, and a table without words gives no rows.
    """
    words = cut_lineage(count_words(docs, text_col, min_length, min_count)
                        .mapInArrow(_keyed, "word string, n long, key long"), "vocabulary")
    maybe = words.select("word").mapInArrow(_neighbourhoods(build_bitmap(words, F.col("key"))), "word string, key long")
    # These tables grow with the vocabulary. Their files are several times smaller than their rows in memory, so Spark is told not to broadcast them.
    near = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "key").hint("merge")
    pairs = (maybe.join(near, "key").where(F.levenshtein("word", "near", 1) == 1)
             .select("word", "near", "near_n").distinct())  # a very long word may meet another one twice
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    found = words.select("word", "n").join(pairs.groupBy("word").agg(F.count("*").alias("n_near"), best).hint("merge"), "word", "left")
    frequent = -F.col("best.less") >= F.col("n") * ratio
    found = cut_lineage(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.near")).alias("form"),
                                     F.when(frequent, -F.col("best.less")).alias("form_n")), "forms")
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
