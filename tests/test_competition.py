"""Matching products of different retailers, against a comparison of all products."""

from __future__ import annotations

import re

from shelfwatch import jobs
from shelfwatch.operators.competition import FIT, product_matches
from shelfwatch.operators.prices import newest_per, ok_rows
from shelfwatch.sources.tables import read_history_table
from test_market import _history


def expected(history, at_least):
    rows = [r for r in newest_per(ok_rows(history)).collect() if None not in (r.title, r.unit_price, *(r[c] for c in FIT))]
    words = {(r.retailer, r.product_id): {w.lower() for w in re.findall(r"[^\W\d_]+|\d+", r.title)} for r in rows}
    pairs = []
    for a in rows:
        for b in rows:
            brands = [x.brand.strip().lower() for x in (a, b) if x.brand not in (None, "Unknown")]
            if a.retailer < b.retailer and all(a[c] == b[c] for c in FIT) and len(set(brands)) < 2:
                one, two = words[a.retailer, a.product_id], words[b.retailer, b.product_id]
                if one and two and (alike := len(one & two) / len(one | two)) >= at_least:
                    pairs.append((-alike, a.product_id, b.product_id, a.retailer, b.retailer, a.unit_price, b.unit_price))
    taken, found = set(), set()
    for minus, pa, pb, ra, rb, ua, ub in sorted(pairs):
        if not {(ra, rb, pa, 0), (ra, rb, pb, 1)} & taken:
            taken |= {(ra, rb, pa, 0), (ra, rb, pb, 1)}
            found.add((ra, pa, rb, pb, -minus, ua, ub))
    return found


def test_matches_agree_with_comparing_all_products(spark, sf001):
    found = [tuple(r) for r in jobs.product_matches(spark, sf001).collect()]
    assert set(found) == expected(read_history_table(spark, sf001), 0.85) and len(found) == len(set(found))


def test_matching_is_one_to_one(spark):
    # Made-up products: (retailer, product, brand, title).
    cards = [("a", "1", "Acme", "Cola Zero Can 12 Pack 330 ml"), ("a", "2", None, "COLA zero can, 12 pack (330 ml)"), ("a", "3", " ACME ", "Cola Zero"),
             ("b", "8", "acme", "Cola Zero Can 12 Pack 330ml"), ("b", "9", "Unknown", "Cola Zero Can 12 Pack 330 ml new"), ("b", "7", "Other", "Cola Zero"),
             ("c", "1", "Acme", "(!)"), ("c", "2", "Acme", "Cola Zéro"), ("c", "3", None, "Cola Zero")]
    fixed = {"day": "2026-01-05", "sugar_class": "zero", "variant": "Zero Sugar", "container": "Can", "pack_count": 12, "total_litres": 3.96, "unit_price": 2.0}
    history = _history(spark, [{"retailer": r, "product_id": p, "brand": b, "title": t, **fixed} for r, p, b, t in cards])
    for at_least in (0.3, 0.5, 0.85, 1.0):
        found = {tuple(r) for r in product_matches(history, at_least).collect()}
        assert found == expected(history, at_least) and found


def test_products_of_one_title_are_not_compared_one_by_one(spark):
    # Made-up products: 20,000 of one title at each of two retailers would give 400 million pairs.
    history = _history(spark, [{"retailer": r, "product_id": "1", "brand": "Acme", "title": "Cola Zero Can 330 ml", "day": "2026-01-05", "sugar_class": "zero",
                                "variant": "Zero Sugar", "container": "Can", "pack_count": 1, "total_litres": 0.33, "unit_price": 2.0} for r in "ab"])
    many = history.drop("product_id").crossJoin(spark.range(20_000).selectExpr("lpad(id, 5, '0') as product_id")).select(*history.columns)
    found = product_matches(many)
    assert found.count() == 20_000 and found.where("product_a = product_b and similarity = 1").count() == 20_000
