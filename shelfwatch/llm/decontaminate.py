"""Find benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, names and units are replaced by placeholders. Names
are known by their capital letter, so a second template keeps them as words; it
matches copies in other case. A
document that shares template windows with a benchmark item is then compared slot by
slot: in one occurrence of the item, each of its values should always be replaced by
the same value. Windows with another replacement than most don't count. Chance matches
between lists of numbers lose nearly all their windows that way, while a copy in
which two equal numbers were changed apart keeps enough. Questions too short for
a window are found by their whole sequence of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.bitmaps import build_bitmap, in_bitmap
from shelfwatch.llm.words import Tokens, groups, mix, powers, tokens, utf8, windows
from shelfwatch.session import cut_lineage

UNITS = ["mm", "cm", "m", "km", "inch", "inches", "ft", "feet", "yards", "mile", "miles", "mg", "g", "kg", "grams",
         "oz", "lb", "pounds", "ml", "l", "litres", "liters", "gallons", "s", "seconds", "min", "minutes", "h", "hours",
         "days", "weeks", "months", "years", "dollars", "euros", "cents", "percent", "degrees", "mph", "watts", "volts"]
WINDOW = 8
MIN_LITERALS = 4
"""Words besides placeholders that a window needs."""
SHORTEST = 3
"""Words of an item that is found by its whole sequence; shorter ones are common phrases."""
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))

_INNER = 0x7F
_SEPARATORS = bytes(c for c in range(0x80) if not chr(c).isalnum() and c != _INNER)
_DIGIT, _CAPITAL, _SMALL, _STOP, _POINT = (np.isin(np.arange(256), list(c)) for c in (
    b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b".!?:\n", b".,"))


def _whole_numbers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``utf8``, with points and commas inside numbers made part of them."""
    data, at = utf8(texts)
    digit = _DIGIT[data]
    if len(data) > 2:
        inner = np.flatnonzero(_POINT[data[1:-1]] & digit[:-2] & digit[2:]) + 1
        data = data.copy()
        data[inner] = _INNER
    return data, at


def _words(texts: pa.Array, data: np.ndarray, at: np.ndarray) -> Tokens:
    """Words at their places in the text, with the hashes of their lower case."""
    return tokens(data, at, _SEPARATORS)._replace(hash=tokens(*_whole_numbers(pc.utf8_lower(texts)), _SEPARATORS).hash)


def _sequences(words: Tokens, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every run of ``size`` words in one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    power, inverse = powers(max(20, len(words.hash).bit_length()))
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hash * power[:len(words.hash)], dtype=np.uint64)])
    hashes = mix((before[size:] - before[:n]) * inverse[:n] + np.uint64(size))
    inside = words.text[:n] == words.text[size - 1:]
    return words.text[:n][inside], hashes[inside]


def _whole_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (item, size, window): the number of words of each text and their hash as one sequence."""
    for batch in batches:
        for row in range(batch.num_rows):
            text = batch.column(1).slice(row, 1)
            words = _words(text, *_whole_numbers(text))
            size = len(words.hash)
            hashes = _sequences(words, size)[1] if size else np.empty(0, np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(hashes)), pa.array([size] * len(hashes), pa.int32()),
                                              pa.array(hashes.view(np.int64))], ["item", "size", "window"])


def _sequences_of(sizes: list[int], bitmap: np.ndarray):
    """Rows (id, window) of the runs of words with one of the sizes that may be in the bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in groups(batch, 1):
                words = _words(part.column(1), *_whole_numbers(part.column(1)))
                for size in sizes:
                    text, hashes = _sequences(words, size)
                    found = in_bitmap(bitmap, hashes)
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(text[found])), pa.array(hashes[found].view(np.int64))], ["id", "window"])
    return run


def _find_whole(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents (id, item, share) that hold the whole word sequence of an item, given as (item, size, window)."""
    sizes = [size for size, in items.select("size").distinct().collect()]  # lengths of short questions
    if not sizes:
        return docs.sparkSession.createDataFrame([], "id long, item long, share double")
    found = docs.mapInArrow(_sequences_of(sizes, build_bitmap(items, F.col("window"))), "id long, window long")
    return found.join(items, "window").select("id", "item", F.lit(1.0).alias("share")).distinct()


def template_windows(texts: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]]:
    """All words' values, and the windows of both templates: text, first word, hash; then which words are slots.

    The second template has names as words, and only windows with a name.
    """
    data, at = _whole_numbers(texts)
    digit = _DIGIT[data]
    words = _words(texts, data, at)
    n = len(words.hash)
    if n < WINDOW:
        return words.hash, []
    number = np.add.reduceat(digit.astype(np.int32), words.start) > 0
    follows = np.zeros(n, bool)
    follows[1:] = words.text[1:] == words.text[:-1]
    units = tokens(*utf8(pa.array(UNITS)), _SEPARATORS).hash
    unit = np.isin(words.hash, units) & follows & np.concatenate([[False], number[:-1]])
    stops = np.concatenate([[0], np.cumsum(_STOP[data], dtype=np.int32)])
    inside = np.zeros(n, bool)
    inside[1:] = stops[words.start[1:]] == stops[words.end[:-1]]
    second = data[np.minimum(words.start + 1, len(data) - 1)]
    name = _CAPITAL[data[words.start]] & _SMALL[second] & follows & inside
    name &= ~(number | unit)
    named = np.concatenate([[0], np.cumsum(name)])
    found = []
    for names in (True, False):
        slot = number | unit | name if names else number | unit
        template = np.select([number, unit, name & names], [NUMBER, UNIT, NAME], words.hash)
        first, hashes = windows(words._replace(hash=template), WINDOW)
        filled = np.concatenate([[0], np.cumsum(slot)])
        use = WINDOW - (filled[first + WINDOW] - filled[first]) >= MIN_LITERALS
        if not names:
            use &= named[first + WINDOW] > named[first]
        found.append((words.text[first[use]], first[use], hashes[use], slot))
    return words.hash, found


def _windows_of(bitmap: np.ndarray | None):
    """Rows (id, place, window, slots, names) of all texts, or only of windows that may be in the bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in groups(batch, 1):
                values, templates = template_windows(part.column(1))
                for names, (text, first, hashes, slot) in zip((True, False), templates):
                    if bitmap is not None:
                        found = in_bitmap(bitmap, hashes)
                        text, first, hashes = text[found], first[found], hashes[found]
                    slots = [values[f:f + WINDOW][slot[f:f + WINDOW]].view(np.int64) for f in first]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(text)), pa.array(first.astype(np.int64)),
                         pa.array(hashes.view(np.int64)), pa.array(slots, pa.list_(pa.int64())),
                         pa.array(np.full(len(first), names))], ["id", "place", "window", "slots", "names"])
    return run


def _template_rows(texts: DataFrame, bitmap: np.ndarray | None = None) -> DataFrame:
    return texts.mapInArrow(_windows_of(bitmap), "id long, place long, window long, slots array<long>, names boolean")


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", min_share: float = 0.5) -> DataFrame:
    """Return (id, item, share) for each document that holds at least ``min_share`` of an item's windows.

    Case and punctuation don't matter. Windows of ``WINDOW`` words need ``MIN_LITERALS``
    words besides placeholders; items without such a window are found where
    their whole sequence of words is, if it has ``SHORTEST`` words or more. Null and empty texts match
    nothing, repeated rows count once, and other columns are ignored.
    """
    questions, texts = (table.select(F.col(key).cast("long").alias("id"), F.col(text_col).alias("text"))
                        for table, key in ((benchmark, item_col), (docs, id_col)))
    items = cut_lineage(_template_rows(questions).withColumnRenamed("id", "item"), "templates")
    # An item's size is that of its first template; the second one only adds ways to match the same places.
    usual = items.where("names")
    whole = questions.mapInArrow(_whole_items, "item long, size int, window long").where(F.col("size") >= SHORTEST)
    whole = cut_lineage(whole.join(usual.select("item").distinct(), "item", "left_anti").distinct(), "short-items")
    items = items.join(usual.select("item", "place").distinct(), ["item", "place"], "left_semi")
    sizes = usual.groupBy("item").agg(F.count_distinct("place").alias("windows"))
    known = items.select("item", F.col("place").alias("item_place"), "window", F.col("slots").alias("item_slots"))
    found = _template_rows(texts, build_bitmap(items, F.col("window"))).drop("names").join(known, "window")
    # In one occurrence of an item, all windows are equally far from their place in the item.
    occurrence = ["id", "item", "shift"]
    pairs = F.arrays_zip(F.col("item_slots").alias("was"), F.col("slots").alias("now"))
    found = cut_lineage(found.select("id", "item", (F.col("place") - F.col("item_place")).alias("shift"), "item_place", pairs.alias("pairs")).distinct(),
                        "template-matches")
    votes = found.select(*occurrence, F.explode("pairs").alias("pair")).groupBy(*occurrence, "pair").agg(F.count("*").alias("n"))
    usual_pair = votes.groupBy(*occurrence, "pair.was").agg(F.max(F.struct("n", "pair")).alias("best"))
    agreed = usual_pair.groupBy(*occurrence).agg(F.collect_list("best.pair").alias("agreed"))
    one = found.join(agreed, occurrence, "left").where(F.forall("pairs", lambda pair: F.array_contains("agreed", pair)))
    share = F.count_distinct("item_place") / F.first("windows")
    shares = one.join(sizes, "item").groupBy("id", "item").agg(share.alias("share")).where(F.col("share") >= min_share)
    return shares.union(_find_whole(texts, whole)).withColumnsRenamed({"id": id_col, "item": item_col})
