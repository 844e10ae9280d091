"""Mine hard negatives: rows of another label that score high, but not too high, for an anchor.

Vectors are packed into an R-tree by sort-tile-recursive: cut into slabs by one
coordinate, each slab by the next one, and so on, down to leaves of bounded size. The
first two cuts are range partitions; the rest happens within a partition. A node's
bounding box gives an interval for each coordinate, and so bounds of the inner product
with an anchor. A search opens the most promising node first and passes over boxes
that lie outside the wanted scores or strictly below the last of the best rows so far.

Every block of anchors meets every tile of rows, so the search is exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.session import cut_lineage

TILE_ROWS = 8192
"""Rows of a tile, and anchors of a block."""
LEAF_ROWS = 512
FANOUT = 8
LARGEST = 1 << 24
"""Bound of scaled components, so that scores of up to 8192 of them fit into 64 bits."""
KEPT_WINDOWS = 50_000
"""Windows whose best rows a task keeps; beyond that it passes them on."""
_FOUND = ["anchor", "positive", "positive_score", "score", "id"]


def leaf_order(vectors: np.ndarray, first: int) -> np.ndarray:
    """Order rows by sort-tile-recursive from coordinate ``first`` on, so that each run of ``LEAF_ROWS`` is a leaf."""
    order = np.arange(len(vectors))
    todo = [(0, len(order), first)]
    while todo:
        start, stop, k = todo.pop()
        leaves = math.ceil((stop - start) / LEAF_ROWS)
        if leaves < 2 or not vectors.shape[1]:
            continue
        rest = vectors.shape[1] - k
        slabs = math.ceil(leaves ** (1 / rest)) if rest > 1 else leaves
        part = order[start:stop]
        order[start:stop] = part[np.argsort(vectors[part, min(k, vectors.shape[1] - 1)], kind="stable")]
        size = math.ceil(leaves / slabs) * LEAF_ROWS
        if rest > 1:
            todo += [(at, min(at + size, stop), k + 1) for at in range(start, stop, size)]
    return order


class Tree:
    """Bounding boxes over rows in leaf order; each level's boxes cover ``FANOUT`` of the level below."""

    def __init__(self, vectors: np.ndarray):
        starts = np.arange(0, len(vectors), LEAF_ROWS)
        self.rows = vectors.astype(np.float64 if _fits_double(vectors) else np.int64)
        self.levels = [(np.minimum.reduceat(self.rows, starts), np.maximum.reduceat(self.rows, starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), FANOUT)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def search(self, vector: np.ndarray, lows: np.ndarray, highs: np.ndarray, best: list[Best], allowed: np.ndarray,
               ids: np.ndarray) -> None:
        """Add the allowed rows to the best ones of each window of scores ``lows[w]`` to ``highs[w]``."""
        vector = vector.astype(self.rows.dtype)
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        last = np.array([b.last for b in best])
        queue: list[tuple[float, int, int]] = [(-math.inf, len(self.levels), 0)]
        while queue:
            bound, level, node = heapq.heappop(queue)
            if -bound < last.min():
                break
            if level == 0:
                here = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
                scores = self.rows[here] @ vector
                fits = allowed[here] & (scores >= np.maximum(lows, last)[:, None]) & (scores <= highs[:, None])
                for w in np.flatnonzero(fits.any(1)):
                    best[w].add(scores[fits[w]].astype(np.int64), ids[here][fits[w]])
                    last[w] = best[w].last
                continue
            low, high = (x[node * FANOUT:(node + 1) * FANOUT] for x in self.levels[level - 1])
            most, least = high @ up + low @ down, low @ up + high @ down
            open_ = ((most[:, None] >= np.maximum(lows, last)) & (least[:, None] <= highs)).any(1)
            for k in np.flatnonzero(open_):
                heapq.heappush(queue, (-float(most[k]), level - 1, node * FANOUT + int(k)))


class Best:
    """The best rows of one window so far: higher scores first, then smaller ids; copies of a row count once."""

    def __init__(self, count: int):
        self.count, self.last = count, -math.inf
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))
        scores, ids = scores[order], ids[order]
        copies = np.flatnonzero((ids[1:] == ids[:-1]) & (scores[1:] == scores[:-1]))
        if len(copies):
            scores, ids = np.delete(scores, copies), np.delete(ids, copies)
        self.scores, self.ids = scores[:self.count], ids[:self.count]
        if len(self.ids) == self.count:
            self.last = float(self.scores[-1])


def _fits_double(vectors: np.ndarray) -> bool:
    """Whether doubles hold all scores exactly."""
    return float(np.abs(vectors).max(initial=0)) ** 2 * vectors.shape[1] < 2**52


def _packed(width: int):
    """Pack rows (id, label, vector) into tiles of at most ``TILE_ROWS``, in leaf order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_ROWS):
                part = batch.slice(start, TILE_ROWS)
                vectors = np.zeros((part.num_rows, width), np.int32)
                vectors[np.arange(width) < part.column(2).value_lengths().to_numpy()[:, None]] = part.column(2).flatten().to_numpy()
                order = leaf_order(vectors, 2)
                ids, labels = (part.column(c).to_numpy()[order].astype("<i8").tobytes() for c in (0, 1))
                yield pa.RecordBatch.from_arrays([pa.array([tile]), *(pa.array([x], pa.binary()) for x in (ids, labels, vectors[order].astype("<i4").tobytes()))],
                                                 ["tile", "ids", "labels", "vectors"])
                tile += 1
    return run


def _searched(count: int, same: bool):
    """The best rows (anchor, positive, positive_score, score, id) of the same or of another label for each window of an anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int, int], Best] = {}

        def found() -> pa.RecordBatch:
            rows = [(*key, s, i) for key, b in best.items() for s, i in zip(b.scores.tolist(), b.ids.tolist())]
            best.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5, _FOUND)

        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels, vectors, anchors = (column[row].as_py() for column in batch.columns)
                ids, labels = np.frombuffer(ids, "<i8"), np.frombuffer(labels, "<i8")
                tree = Tree(np.frombuffer(vectors, "<i4").reshape(len(ids), -1))
                for a in anchors:
                    own = [best.setdefault((a["id"], w["positive"], w["positive_score"]), Best(count)) for w in a["windows"]]
                    lows, highs = (np.array([w[c] for w in a["windows"]], np.float64) for c in ("low", "high"))
                    allowed = (labels == a["label"]) & (ids != a["id"]) if same else labels != a["label"]
                    vector = np.zeros(tree.rows.shape[1])
                    vector[:len(a["vector"])] = a["vector"]
                    tree.search(vector, lows, highs, own, allowed, ids)
                if len(best) > KEPT_WINDOWS:
                    yield found()
        yield found()
    return run


def _search(tiles: DataFrame, anchors: DataFrame, slots: int, blocks: int, count: int, same: bool) -> DataFrame:
    """The ``count`` best rows of all tiles for each window of the anchors (id, label, vector, windows), with their rank.

    Tiles are dealt to slots, and every block of anchors visits every slot. The blocks
    are small before they are copied for the slots, and so must be kept from being broadcast.
    """
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    packed = anchors.groupBy(block).agg(F.collect_list(F.struct("id", "label", "vector", "windows")).alias("anchors"))
    visits = packed.select("anchors", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot")).hint("merge")
    slot = ((F.shiftright("tile", 32) + F.col("tile") % (1 << 32)) % slots).cast("int")
    met = visits.join(tiles.withColumn("slot", slot), "slot").select("ids", "labels", "vectors", "anchors")
    found = met.mapInArrow(_searched(count, same), ", ".join(f"{c} long" for c in _FOUND)).distinct()
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                        positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Scores are inner products of components scaled by ``scale`` and rounded down.
    An anchor's positives are its best rows of the same label, without itself. Its
    negatives for a positive are the best rows of other labels that score within
    ``band``, in percent of the positive's score. Equal scores go by the smaller id.

    Rows without an id, a label or a vector take no part, nor do those with a null, an
    infinite or not-a-number component, or one that reaches ``LARGEST`` after scaling.
    Shorter vectors count as filled up with zeros. Copies of a row count once, and other columns are ignored.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < LARGEST))
    rows = (rows.withColumn("_anchor", is_anchor).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                                                         F.col(vector_col).alias("vector"), "_anchor")
            .where("id is not null and label is not null").where(usable)
            .withColumn("label", F.xxhash64("label")).withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("int"))))
    rows = cut_lineage(rows, "vectors")
    n_rows, n_anchors, width = rows.agg(F.count("*"), F.count_if("_anchor"), F.max(F.size("vector"))).first()
    n_tiles = n_rows // TILE_ROWS + 1
    sizes = min(n_tiles, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))), n_anchors // TILE_ROWS + 1
    slabs = rows.repartitionByRange(math.ceil(math.sqrt(n_tiles)), F.get("vector", F.lit(0)), "id").withColumn("slab", F.spark_partition_id())
    sorted_ = slabs.repartitionByRange(n_tiles, "slab", F.get("vector", F.lit(1)), "id").select("id", "label", "vector")
    tiles = cut_lineage(sorted_.mapInArrow(_packed(width or 0), "tile long, ids binary, labels binary, vectors binary"), "tiles")

    anchors = rows.where("_anchor").drop("_anchor")
    every = F.array(F.struct(*[F.lit(v).cast("long").alias(c) for c, v in (("positive", 0), ("positive_score", 0), ("low", -(1 << 62)), ("high", 1 << 62))]))
    best = cut_lineage(_search(tiles, anchors.withColumn("windows", every), *sizes, positives, True), "positives")
    low, high = (F.col("score") * share / 100 for share in band)
    windows = best.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct(
        F.col("id").alias("positive"), F.col("score").alias("positive_score"), F.ceil(low).alias("low"), F.floor(high).alias("high"))).alias("windows"))
    found = _search(tiles, anchors.join(windows, "id"), *sizes, negatives, False)
    return found.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))
