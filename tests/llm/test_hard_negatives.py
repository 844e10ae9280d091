"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from shelfwatch.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int, score int"


def expected(rows: list[tuple], anchor_every: int) -> set[tuple]:
    usable = {}
    for i, v, label, *_ in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = ([math.floor(float(np.float32(x)) * 256) for x in v], label)
    found = set()
    for a in [i for i in usable if i % anchor_every == 0]:
        vector, label = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (v, other) in usable.items() if i != a)
        for minus, p, _ in [x for x in scored if x[2] == label][:5]:
            fits = [(i, -s) for s, i, other in scored if other != label and -30 * minus <= -100 * s <= -90 * minus][:10]
            found |= {(a, p, rank, i, -minus, s) for rank, (i, s) in enumerate(fits, 1)}
    return found


def test_agrees_with_comparing_all_rows(spark, monkeypatch):
    monkeypatch.setattr(H, "TILE_ROWS", 300)  # so that there are several tiles and blocks
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 5))
    rows = [(i, [float(x) for x in np.float32(centres[i % 6] + rng.normal(size=5) * 0.4)], i % 5, "x", 1, 2) for i in range(900)]
    rows += [(i, [0.5, 0.25, 0.0, 1.0, -1.0], i % 3, None, None, None) for i in range(900, 1300)]  # one vector many times
    odd = [[math.nan] * 5, [math.inf, 0.0, 0.0, 0.0, 0.0], [None, 1.0, 1.0, 1.0, 1.0], None, [], [1.0], [0.0] * 5]
    rows += [(1300 + i, v, 1, None, 1, 1) for i, v in enumerate(odd)] + [(1400, [1.0] * 5, None, None, 1, 1), (None, [1.0] * 5, 1, None, 1, 1)]
    table = spark.createDataFrame(rows + rows[:50], SCHEMA).repartition(4)
    found = [tuple(r) for r in H.mine_hard_negatives(table, F.col("vec_id") % 20 == 0).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows, 20)


def test_blocks_of_anchors_are_not_broadcast(spark):
    """Each slot gets a copy of all anchors, which together need not fit into the driver's memory."""
    tiles = spark.range(9).selectExpr("id as tile", "binary('') as ids", "binary('') as labels", "binary('') as vectors")
    anchors = spark.range(9).selectExpr("id", "0L as label", "array(1) as vector", "array(struct(0L as positive, 0L as positive_score, 0L as low, 0L as high)) as windows")
    plan = H._search(tiles, anchors, 200, 1, 5, True)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_empty_table(spark):
    assert H.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).collect() == []


def test_boxes_are_passed_over():
    """Rows in tight clusters: a search must open only a few of the leaves."""
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.integers(-200, 200, (40, 3)), 512, axis=0) + rng.integers(-2, 3, (20480, 3))
    vectors = vectors[H.leaf_order(vectors, 0)]
    tree, opened = H.Tree(vectors), []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, slice):
                opened.append(at)
            return super().__getitem__(at)

    allowed = np.ones(len(vectors), bool).view(Counted)
    best = H.Best(7)
    anchor = vectors[99]
    tree.search(anchor, np.array([-np.inf]), np.array([np.inf]), [best], allowed, np.arange(len(vectors)))
    scores = vectors @ anchor
    assert best.scores.tolist() == sorted(scores, reverse=True)[:7]
    assert len(opened) < 10
