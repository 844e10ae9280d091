"""Near-duplicate documents: an exact self-join on the Jaccard similarity of word n-grams.

Two documents link when their sets of n-grams overlap by at least ``min_percent``
of their union. The result names each document's group of directly or indirectly
linked documents. No link is missed, yet pairs within a group are never listed:

1. Documents with equal sets form one class; only classes are compared.
2. An n-gram that only one class has cannot be part of an overlap. Counting a
   part of all n-grams (the lowest hashes) already shows that most classes have
   too many of them to link with any other. Those are done.
3. The n-grams of the rest are ordered from rare to frequent. Linked classes
   share one of their first few (prefix filter), and each such n-gram names as
   its hub the class with the fewest n-grams of its own. Each class is compared
   with the hubs of its first n-grams. For this the order is cut into fragments
   (vertical partitioning): overlaps are counted for each fragment on its own
   and summed for each pair.
4. Jaccard distance obeys the triangle inequality. If one of two linked classes
   links with the hub, the distance of the other from the hub is at most twice
   the limit. So only classes in that ring around a hub are compared with the
   hub's neighbourhood, in blocks of bounded size; the few classes that are
   farther from the hub are compared among themselves and with the ring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.bitmaps import build_bitmap, in_bitmap
from shelfwatch.llm.components import connected_components
from shelfwatch.llm.words import groups, mix, shingle_sets, tokens, utf8
from shelfwatch.session import cut_lineage

COUNTED_FIRST = 0.4
"""Part of all n-grams, by hash, whose counts show which classes cannot link."""
FRAGMENT_COUNTS = [3, 9, 65]
"""Where the order of n-grams is cut: at these numbers of classes that have the n-gram."""
BLOCK_WEIGHT = 500_000
"""N-grams (and 250 for each class) on either side of a block of comparisons."""


def ngram_jaccard_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                       min_percent: int = 75) -> DataFrame:
    """Return (id, n_shingles, component_id) for every row of ``docs``.

    Words are runs of characters other than ASCII white space, with A-Z read as
    a-z. A text with fewer than ``n`` words has its whole sequence as its one
    n-gram. A null text or one without words has no n-grams and links with
    nothing. ``component_id`` is the smallest id of the row's group, its own if it
    has no links. Repeated rows link with each other and are all returned; other
    columns are ignored. ``min_percent`` is at least 50.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = cut_lineage(texts.mapInArrow(_sets(n), "id long, n int, class long, low array<long>"), "ngram-sets")
    linked = connected_components(_links(texts, sets, n, min_percent), "a", "b").withColumnRenamed("node", "class")
    placed = (sets.where("n > 0").select("id", "n", "class").join(linked, "class", "left")
              .select("id", "n", F.coalesce("component", "class").alias("component")))
    # Read back from a table, so that Spark can split the rows of a very large group between tasks.
    smallest = cut_lineage(placed.groupBy("component").agg(F.min("id").alias("component_id")), "group-ids")
    found = placed.join(smallest, "component").select("id", "n", "component_id")
    empty = sets.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return found.union(empty).select(F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
                                     "component_id")


def _per_text(batch: pa.RecordBatch, n: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """Row number, sorted set of n-gram hashes and class of each text."""
    words = tokens(*utf8(batch.column(1)), fold_case=True)
    text, hashes = shingle_sets(words, batch.num_rows, n)
    ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
    for row in range(batch.num_rows):
        own = hashes[ends[row]:ends[row + 1]]
        with np.errstate(over="ignore"):
            total = mix(np.array([mix(own).sum(dtype=np.uint64) + np.uint64(len(own))]))
        yield row, own, total.view(np.int64)[0]


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    flat = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def _sets(n: int):
    limit = np.uint64(int(COUNTED_FIRST * 2**64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in groups(batch, 1):
                found = [(len(own), kind, own[:np.searchsorted(own, limit)]) for _, own, kind in _per_text(part, n)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.array([x[0] for x in found], pa.int32()),
                     pa.array([x[1] for x in found], pa.int64()), _lists([x[2] for x in found])],
                    ["id", "n", "class", "low"])
    return run


def _full_sets(n: int, bitmap: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(2).to_numpy().view(np.uint64)
            wanted = batch.filter(pa.array(in_bitmap(bitmap, keys)))
            for part in groups(wanted, 1):
                found = list(_per_text(part, n))
                yield pa.RecordBatch.from_arrays([pa.array([x[2] for x in found], pa.int64()),
                                                  _lists([x[1] for x in found])], ["class", "grams"])
    return run


def _links(texts: DataFrame, sets: DataFrame, n: int, min_percent: int) -> DataFrame:
    """Links between classes, enough to connect every group."""
    least = F.ceil(F.col("n") * min_percent / 100)
    single = (sets.select("class", F.explode("low").alias("gram")).groupBy("gram")
              .agg(F.min("class").alias("class"), F.max("class").alias("other")).where("class = other")
              .groupBy("class").agg(F.count("*").alias("single")))
    classes = (sets.where("n > 0").groupBy("class", "n").agg(F.min("id").alias("id")).join(single, "class", "left")
               .where(F.coalesce("single", F.lit(0)) <= F.col("n") - least).select("class", "n", "id"))
    classes = cut_lineage(classes, "ngram-classes")
    bitmap = build_bitmap(classes, F.xxhash64("id"))
    full = (texts.withColumn("key", F.xxhash64("id")).mapInArrow(_full_sets(n, bitmap), "class long, grams array<long>")
            .join(classes.select("class", "n"), "class").dropDuplicates(["class"]))
    full = cut_lineage(full, "ngram-full")

    rows = full.select("class", "n", F.explode("grams").alias("gram"))
    shared = rows.groupBy("gram").agg(F.count("*").alias("among")).where("among > 1")
    order = F.array_sort(F.collect_list(F.struct("among", "gram")))
    members = (rows.join(shared, "gram").groupBy("class", "n").agg(order.alias("grams"))
               .withColumn("common", F.size("grams")).where(F.col("common") >= least))
    members = cut_lineage(members, "ngram-members")
    bounds = [0, *FRAGMENT_COUNTS, 1 << 60]
    fragments = members.select("class", "n", F.explode(F.array(*[
        F.struct(F.lit(k).alias("fragment"), _between(low, high).alias("grams"))
        for k, (low, high) in enumerate(zip(bounds, bounds[1:]))])).alias("piece")).select(
        "class", "n", "piece.*").where(F.size("grams") > 0)

    first = members.select("class", "n", "common", F.explode(F.slice(
        F.col("grams.gram"), F.lit(1), (F.col("common") - least + 1).cast("int"))).alias("gram"))
    hubs = (first.groupBy("gram").agg(F.max(F.struct(F.col("common") / F.col("n"), "class")).alias("best"),
                                      F.count("*").alias("among"))
            .where("among > 1").select("gram", F.col("best.class").alias("hub")))
    with_hub = first.join(hubs, "gram").where("class <> hub")
    to_hub = _overlaps(with_hub.select(F.col("class").alias("a"), F.col("hub").alias("b")).distinct(), fragments)
    ring = 2 * min_percent - 100
    near = cut_lineage(to_hub.where(_similar(ring)).withColumn("linked", _similar(min_percent)), "ngram-near")
    hub_links = near.where("linked").select("a", "b")
    around = _ring_links(near, fragments, min_percent)

    place = with_hub.join(near.select(F.col("a").alias("class"), F.col("b").alias("hub"), "linked"),
                          ["class", "hub"], "left").where("linked is null or not linked")
    far, rest = place.where("linked is null"), place
    one, two = (x.select("gram", *[F.col(c).alias(f"{c}_{s}") for c in ("class", "n", "common")])
                for x, s in ((far, "a"), (rest, "b")))
    at_most = F.least("common_a", "common_b")
    pairs = one.join(two, "gram").where(
        (F.col("class_a") != F.col("class_b"))
        & (at_most * 100 >= (F.col("n_a") + F.col("n_b") - at_most) * min_percent))
    pairs = pairs.select(F.least("class_a", "class_b").alias("a"), F.greatest("class_a", "class_b").alias("b")).distinct()
    far_links = _overlaps(pairs, fragments).where(_similar(min_percent)).select("a", "b")
    return hub_links.union(around).union(far_links)


def _between(low: int, high: int):
    """The part of the ordered n-grams that ``low`` up to ``high`` classes have."""
    return F.filter("grams", lambda g: (g.among >= low) & (g.among < high)).getField("gram")


def _similar(percent: int):
    return F.col("overlap") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("overlap")) * percent


def _overlaps(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """Count the overlap of each pair (a, b) fragment by fragment and sum it; pairs without any are left out."""
    a, b = (fragments.select(F.col("class").alias(s), F.col("n").alias(f"n_{s}"), "fragment",
                             F.col("grams").alias(f"grams_{s}")) for s in "ab")
    part = F.size(F.array_intersect("grams_a", "grams_b"))
    return (pairs.join(a, "a").join(b, ["b", "fragment"]).groupBy("a", "b", "n_a", "n_b")
            .agg(F.sum(part).alias("overlap")))


def _ring_links(near: DataFrame, fragments: DataFrame, min_percent: int) -> DataFrame:
    """Compare the classes in the ring around each hub with all that are near the hub."""
    size = F.col("n_a") + 250
    blocks = near.groupBy(F.col("b").alias("hub")).agg(
        F.ceil(F.sum(F.when(~F.col("linked"), size)) / BLOCK_WEIGHT).alias("ring_blocks"),
        F.ceil(F.sum(size) / BLOCK_WEIGHT).alias("blocks")).where("ring_blocks > 0")
    near = near.select(F.col("a").alias("class"), F.col("b").alias("hub"), "linked").join(blocks, "hub")
    own = lambda count: F.pmod(F.xxhash64("class"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    ring = near.where("not linked").select("hub", "class", F.lit(True).alias("ring"), own("ring_blocks").alias("i"),
                                           every("blocks").alias("j"))
    rest = near.select("hub", "class", F.lit(False).alias("ring"), own("blocks").alias("j"),
                       every("ring_blocks").alias("i")).select(ring.columns)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[rows.ring], rows[~rows.ring]
        a, b = left.drop_duplicates("class"), right.drop_duplicates("class")
        if a.empty or b.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        a_at, b_at = (pd.Series(range(len(x)), x["class"]) for x in (a, b))
        overlap = np.zeros((len(a), len(b)), np.int32)
        for fragment, mine in left.groupby("fragment"):
            other = right[right.fragment == fragment]
            if other.empty:
                continue
            gram = np.concatenate(other.grams.to_list())
            owner = np.repeat(b_at[other["class"]].to_numpy(), other.grams.map(len))
            order = np.argsort(gram, kind="stable")
            gram, owner = gram[order], owner[order]
            for row, grams in zip(a_at[mine["class"]], mine.grams):
                low, high = np.searchsorted(gram, grams), np.searchsorted(gram, grams, "right")
                count = high - low
                at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                overlap[row] += np.bincount(owner[at], minlength=len(b)).astype(np.int32)
        total = a.n.to_numpy()[:, None] + b.n.to_numpy()[None] - overlap
        linked = overlap * 100 >= total * min_percent
        return _spanning(a["class"].to_numpy(), b["class"].to_numpy(), linked)

    return (ring.union(rest).join(fragments, "class").groupBy("hub", "i", "j")
            .applyInPandas(compare, "a long, b long"))


def _spanning(a: np.ndarray, b: np.ndarray, linked: np.ndarray) -> pd.DataFrame:
    """As few of the links between rows ``a`` and columns ``b`` as keep them connected in the same way."""
    group = np.arange(len(b))
    links = []
    for row, others in zip(a, linked):
        met, where = np.unique(group[others], return_index=True)
        if len(met):
            links += [(row, x) for x in b[np.flatnonzero(others)[where]]]
            group[np.isin(group, met)] = met[0]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
