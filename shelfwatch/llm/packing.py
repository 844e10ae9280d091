"""Pack tokenized documents into training sequences of fixed length with little waste."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.encoding import Encoder
from shelfwatch.llm.words import groups
from shelfwatch.session import cut_lineage


def plan_bins(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Pack ``counts[s]`` items of each size ``s`` by best-two-fit, as (number of equal bins, sizes).

    A bin is filled greedily, largest item first. Then its smallest item gives way
    to the two unpacked items that fill the gap better, if there are any. Equal
    bins are planned at once, so the work depends on the sizes, not on the items.
    """
    left = counts.astype(np.int64).copy()
    size = np.arange(capacity + 1)
    bins = []
    while left.any():
        gap, free, sizes = capacity, left.copy(), []
        while gap and (fits := np.flatnonzero(free[:gap + 1])).size:
            item = int(fits[-1])
            times = min(int(free[item]), gap // item)
            sizes += [item] * times
            free[item] -= times
            gap -= times * item
        if gap and len(sizes) > 1:
            smallest = sizes[-1]
            room = gap + smallest
            one = size[1:room][free[1:room] > 0]
            best_below = np.maximum.accumulate(np.where(free > 0, size, 0))
            two = best_below[room - one]
            alone = (two == one) & (free[one] < 2)
            two[alone] = best_below[one[alone] - 1]
            total = np.where(two > 0, one + two, 0)
            if len(total) and total.max() > smallest:
                k = int(total.argmax())
                sizes[-1:] = sorted((int(one[k]), int(two[k])), reverse=True)
        need = Counter(sizes)
        times = min(int(left[s]) // n for s, n in need.items())
        for s, n in need.items():
            left[s] -= times * n
        bins.append((times, sizes))
    return bins


def _slots(bins: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """For each size, the items (from 0) at which a new kind of bin begins: first item, first bin, items a bin, place."""
    slots: dict[int, list] = {}
    used: Counter = Counter()
    bin_ = 0
    for times, sizes in bins:
        place = 0
        for s, n in Counter(sizes).items():
            slots.setdefault(s, []).append((used[s], bin_, n, place))
            used[s] += times * n
            place += s * n
        bin_ += times
    return {s: np.array(x, np.int64) for s, x in slots.items()}


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are filled without gaps from offset 0. Only the number of pieces of
    each length reaches Spark's driver. Each piece finds its place by its number
    among those of its length, which is summed up over partitions, so a length
    that very many pieces share is no burden.
    """
    numbered = cut_lineage(pieces.withColumn("_part", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id()), "pieces")
    sizes = cut_lineage(numbered.groupBy("length", "_part").agg(F.count("*").alias("n")), "piece-lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    slots = _slots(plan_bins(counts, capacity))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_base"))
    own = F.row_number().over(Window.partitionBy("_part", "length").orderBy("_row")) - 1
    ranked = (numbered.withColumn("_own", own).join(bases, ["_part", "length"])
              .withColumn("_item", F.col("_base") + F.col("_own")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, item: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for size, rows in length.groupby(length).indices.items():
            table, number = slots[size], item.to_numpy()[rows]
            first, bin_, n, start = table[np.searchsorted(table[:, 0], number, "right") - 1].T
            out[rows] = np.column_stack([bin_ + (number - first) // n, start + (number - first) % n * size])
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return ranked.withColumn("_place", place("length", "_item")).select(*pieces.columns, "_place.*")


def tokenized_pieces(docs: DataFrame, encoder: Callable[[], Encoder], end_id: int, capacity: int,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text, add ``end_id``, and cut it: (id, piece, start, length, ids).

    Only texts longer than ``capacity`` are cut. Their first piece is the shorter
    one, so that the end of a text follows a full context. ``ids`` holds
    little-endian unsigned 32-bit integers. Null and empty texts are just the end
    id; repeated rows are all returned; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder()
        for batch in batches:
            for part in groups(batch, 1):
                ids, at = encode(part.column(1))
                rows, cuts = [], []
                for row, (a, b) in enumerate(zip(at, at[1:])):
                    whole = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    start = 0
                    for number in range(-(-len(whole) // capacity)):
                        stop = start + ((len(whole) - start - 1) % capacity + 1)
                        rows.append(row)
                        cuts.append((number, start, stop - start, whole[start:stop].tobytes()))
                        start = stop
                columns = list(zip(*cuts)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in columns[:3]),
                     pa.array(columns[3], pa.binary())], ["id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, piece long, start long, length long, ids binary").withColumnRenamed("id", id_col)
