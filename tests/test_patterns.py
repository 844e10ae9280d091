"""Price levels and promotion cycles of made-up series, and product counts over ranges of days."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.operators.patterns import level_starts, price_shifts, promotion_cycles
from shelfwatch.plans.summaries import add_product_summaries, products_in_range
from shelfwatch.sources.tables import read_history_table
from test_market import _history


def day(n):
    return str(dt.date(2026, 1, 1) + dt.timedelta(n))


def cheapest_cut(prices, penalty):
    """The best of all ways to cut a series, by cost, number of levels and length of the first levels."""
    middle = lambda part: sorted(part)[(len(part) - 1) // 2]
    ways = []
    for cuts in range(len(prices)):
        for inner in combinations(range(1, len(prices)), cuts):
            starts = [0, *inner]
            parts = [prices[a:b] for a, b in zip(starts, [*inner, len(prices)])]
            cost = sum(abs(p - middle(part)) for part in parts for p in part) + penalty * middle(prices) * len(parts)
            ways.append((cost, len(parts), [-len(part) for part in parts], starts))
    return min(ways)[3]


@pytest.mark.parametrize("penalty", ["1", "0.25", "0", "2.5"])
def test_levels_cost_least_of_all_cuts(penalty):
    rng = random.Random(penalty)
    for _ in range(60):
        prices = [rng.choice([1, 2, 3, 4, 9]) for _ in range(rng.randint(1, 9))]
        assert level_starts(np.array(prices), Fraction(penalty)) == cheapest_cut(prices, Fraction(penalty)), prices


def test_promotions_stay_inside_their_level(spark):
    prices = [2.0] * 10 + [1.5] * 2 + [2.0] * 10 + [3.0] * 20
    rows = [{"product_id": "a", "day": day(i), "base_price": p} for i, p in enumerate(prices)]
    rows += [rows[0], {**rows[0], "product_id": "b", "base_price": 0.0}, {"product_id": "c", "day": day(3), "base_price": 4.15},
             {"product_id": "c", "day": day(4), "base_price": None}, {"product_id": "c", "day": day(5), "base_price": 9.0, "status": "HTTP_500"}]
    found = sorted((r.product_id, r.level_no, r.start_at[:10], r.end_at[:10], r.observations, r.level_price, r.change)
                   for r in price_shifts(_history(spark, rows)).collect())
    assert found == [("a", 1, day(0), day(21), 22, 2.0, None), ("a", 2, day(22), day(41), 20, 3.0, 0.5), ("c", 1, day(3), day(3), 1, 4.15, None)]


def test_next_promotion_follows_the_cycle(spark):
    # "a" is promoted every tenth day, "b" always, "c" never, and "d" is hardly known.
    rows = [{"product_id": p, "day": day(i), "clubcard_price_text": "€1" if p == "b" or p in "ad" and i % 10 == 0 else ["", None][i % 2]}
            for p, days in {"a": 65, "b": 65, "c": 65, "d": 18}.items() for i in range(days)]
    found = promotion_cycles(_history(spark, rows + rows[:5])).collect()
    assert [tuple(r) for r in found] == [("r1", "a", 10, 1.0, 55, dt.date(2026, 3, 2), dt.date(2026, 3, 12))]


def test_ranges_are_counted_from_summaries(spark, sf001, tmp_path):
    history, store = read_history_table(spark, sf001), str(tmp_path / "store")
    middle = dt.date(2026, 3, 15)
    add_product_summaries(history.where(F.col("obs_date") <= middle), store)
    before = {p.name for p in (tmp_path / "store").iterdir()}
    add_product_summaries(history.where(F.col("obs_date") >= middle), store)  # the middle day comes twice
    assert before < {p.name for p in (tmp_path / "store").iterdir()}
    for start, end in [(None, None), (middle, middle), (dt.date(2026, 2, 1), dt.date(2026, 4, 1)), (dt.date(2030, 1, 1), None)]:
        rows = history.where("status = 'OK'").where(F.col("obs_date").between(F.lit(start or dt.date(2000, 1, 1)), F.lit(end or dt.date(2999, 1, 1))))
        exact = dict(map(tuple, rows.groupBy("retailer").agg(F.countDistinct("product_id")).collect()))
        found = dict(map(tuple, products_in_range(spark, store, start, end).collect()))
        assert found.keys() == exact.keys() and all(abs(found[r] - exact[r]) <= 0.05 * exact[r] for r in exact)


def test_summaries_stay_close_with_many_products(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = spark.range(300_000).selectExpr("'OK' as status", "'r' as retailer", "date_add(date'2026-01-01', int(id % 3)) as obs_date",
                                           "string(id div 2) as product_id")
    add_product_summaries(rows, store)
    assert products_in_range(spark, store).first().products_estimate == pytest.approx(150_000, rel=0.05)
