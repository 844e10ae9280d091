"""Quality rules for documents, and an isolation forest on their statistics."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.words import groups, mix, tokens, utf8, windows

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SAMPLE_ROWS = 20_000
TREES = 100
TREE_ROWS = 256
PRIOR_WORDS = 30


def _is(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOL, _CONTINUES = _is(SYMBOLS), _is(bytes(range(0x80, 0xC0)))
_SPACE, _CAPITAL, _MARK = _is(b" \t\n\x0b\x0c\r"), _is(bytes(range(65, 91))), _is(b"!?.,;:\"'()[]{}=+/\\_~^@-")


def text_statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ``COUNTS`` of each text, and the totals whose ratios to the words the forest looks at."""
    data, at = utf8(texts)
    n = len(texts)
    words = tokens(data, at)
    counted = [~(_SPACE | _CONTINUES)[data], _SYMBOL[data], _CAPITAL[data], _MARK[data]]
    chars, symbols, capitals, marks = (
        np.array([np.count_nonzero(c[a:b]) for a, b in zip(at, at[1:])], np.int64) for c in counted)
    n_words = np.bincount(words.text, minlength=n)

    lines = tokens(data, at, b"\n")
    full = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    keys = mix(lines.hash[full] + mix(lines.text[full].astype(np.uint64)))
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    dup_lines = np.bincount(lines.text[full][again], minlength=n)

    begin, found = windows(words, 5)
    _, which, times = np.unique(mix(found + mix(words.text[begin].astype(np.uint64))), return_inverse=True, return_counts=True)
    covers = np.zeros(len(words.hash) + 5, np.int64)
    repeated = begin[times[which] > 1]
    np.add.at(covers, repeated, 1)
    np.add.at(covers, repeated + 5, -1)
    repeat_words = np.bincount(words.text[np.cumsum(covers)[:len(words.hash)] > 0], minlength=n)
    return (np.column_stack([n_words, chars, symbols, dup_lines, repeat_words]),
            np.column_stack([chars, symbols, capitals, marks]))


def smoothed(totals: np.ndarray, n_words: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Totals for each word, drawn towards the usual values in short texts, where chance rules."""
    return (totals + PRIOR_WORDS * usual) / (n_words[:, None] + PRIOR_WORDS)


class IsolationForest:
    """Random splits of small samples; unusual rows end on short paths."""

    def __init__(self, rows: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.size = min(TREE_ROWS, len(rows))
        self.depth = int(np.ceil(np.log2(max(2, self.size))))
        nodes = 2 << self.depth
        self.feature = np.zeros((TREES, nodes), np.int64)
        self.split = np.full((TREES, nodes), np.inf)
        self.path = np.zeros((TREES, nodes))
        for tree in range(TREES):
            self._grow(tree, 1, 0, rows[rng.choice(len(rows), self.size, replace=False)], rng)

    @staticmethod
    def _rest(n: int) -> float:
        """Mean depth of a random tree over ``n`` rows."""
        return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else 1.0

    def _grow(self, tree: int, node: int, depth: int, rows: np.ndarray, rng: np.random.Generator) -> None:
        varied = np.flatnonzero(rows.min(0) < rows.max(0)) if len(rows) > 1 else []
        if depth == self.depth or not len(varied):
            self.path[tree, node] = depth + self._rest(len(rows))
            return
        feature = rng.choice(varied)
        split = rng.uniform(rows[:, feature].min(), rows[:, feature].max())
        self.feature[tree, node], self.split[tree, node], self.path[tree, node] = feature, split, -1
        below = rows[:, feature] <= split
        self._grow(tree, 2 * node, depth + 1, rows[below], rng)
        self._grow(tree, 2 * node + 1, depth + 1, rows[~below], rng)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; unusual rows are near 1."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                inner = path[node] < 0
                node = np.where(inner, 2 * node + (rows[every, feature[node]] > split[node]), node)
            total += path[node]
        return 2.0 ** (-total / TREES / max(self._rest(self.size), 1e-9))


class Detector(NamedTuple):
    """A forest, the usual ratios of good texts, and the score above which a text is rejected."""

    forest: IsolationForest
    usual: np.ndarray
    threshold: float

    def score(self, totals: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return self.forest.score(smoothed(totals, n_words, self.usual))


def fit_detector(docs: DataFrame, labels: DataFrame, max_good_loss: float = 0.005,
                 sample_rows: int = SAMPLE_ROWS) -> Detector | None:
    """Fit a forest on labelled documents and choose its threshold by their labels.

    This uses at most ``sample_rows`` labelled rows, picked by a hash of the id, and
    of these only texts that pass the plain rules. Among the scores that at most
    ``max_good_loss`` of the good rows exceed, the threshold is the one that
    separates good from bad best. Without good or without bad rows there is
    nothing to calibrate by, and the plain rules decide alone.
    """
    picked = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "quality").limit(sample_rows))
    known = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    rows = known.mapInArrow(_totals, "quality int, n_words long, totals array<long>").collect()
    good = np.array(sorted(r.quality for r in rows)) == 1
    if good.all() or not good.any():
        return None
    rows = np.array(sorted((r.quality, r.n_words, *r.totals) for r in rows), np.int64)
    n_words, totals = rows[:, 1], rows[:, 2:]
    usual = totals[good].sum(0) / n_words[good].sum()
    ratios = smoothed(totals, n_words, usual)
    forest = IsolationForest(ratios)
    score = forest.score(ratios)
    fine, bad = np.sort(score[good]), np.sort(score[~good])
    limits = np.unique(fine[int(np.ceil(len(fine) * (1 - max_good_loss))) - 1:])
    gain = np.searchsorted(fine, limits, "right") / len(fine) - np.searchsorted(bad, limits, "right") / len(bad)
    return Detector(forest, usual, float(limits[np.argmax(gain)]))


def _fail(counts: np.ndarray) -> np.ndarray:
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in groups(batch, 1):
            counts, totals = text_statistics(part.column(1))
            passed = ~_fail(counts)
            yield pa.RecordBatch.from_arrays(
                [part.column(2).cast(pa.int32()).filter(pa.array(passed)), pa.array(counts[passed, 0]),
                 pa.array(list(totals[passed]), pa.list_(pa.int64()))], ["quality", "n_words", "totals"])


def judge_quality(docs: DataFrame, labels: DataFrame, max_good_loss: float = 0.005, row_col: str = "doc_id") -> DataFrame:
    """Return (row_col, counts, base_failed, score, kept) for every row of ``docs``, where labels go by doc_id.

    The plain rules reject texts of fewer than ``MIN_WORDS`` words, null ones
    included, and texts in which more than ``MAX_REPEAT_PERCENT`` of the words are
    in repeated five-word windows. The forest rejects what is more unusual than
    its threshold. Repeated rows get equal results; other columns are ignored.
    """
    detector = fit_detector(docs, labels, max_good_loss)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in groups(batch, 1):
                counts, totals = text_statistics(part.column(1))
                failed = _fail(counts)
                score = detector.score(totals, counts[:, 0]) if detector else np.zeros(len(counts))
                unusual = score > detector.threshold if detector else np.zeros(len(counts), bool)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), *map(pa.array, counts.T.astype(np.int64)), pa.array(failed),
                     pa.array(score), pa.array(~failed & ~unusual)],
                    [row_col, *COUNTS, "base_failed", "score", "kept"])

    return docs.select(row_col, "text").mapInArrow(
        run, f"{row_col} long, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, score double, kept boolean")
