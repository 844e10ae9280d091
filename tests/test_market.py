"""Inflation, promotions, pack sizes and search terms on small hand-worked histories and pages."""

from __future__ import annotations

import datetime as dt

import pytest
from shelfwatch.operators import market as M
from shelfwatch.plans import capture as CAP
from shelfwatch.schema import HISTORY_SCHEMA, PAGE_CAPTURES_SCHEMA


def _history(spark, rows):
    """Made-up history rows; ``day`` sets run, date and page time."""
    full = []
    for row in rows:
        day = dt.date.fromisoformat(row["day"])
        row = {"status": "OK", "retailer": "r1", "market": "IE", "obs_date": day, "run_id": day.toordinal(),
               "scraped_at": f"{day}T08:00:00+00:00", "ingested_at": dt.datetime(2026, 7, 1), **row}
        full.append(tuple(row.get(f.name) for f in HISTORY_SCHEMA.fields))
    return spark.createDataFrame(full, HISTORY_SCHEMA)


def test_price_index_compares_products_with_themselves(spark):
    rows = [("a", "2026-01-05", 1.0), ("a", "2026-01-05", 1.0), ("a", "2026-01-06", 3.0), ("b", "2026-01-05", 5.0),
            ("a", "2026-03-05", 4.0), ("new", "2026-03-05", 99.0), ("a", "2026-04-05", 0.0), ("b", "2026-04-05", 5.0),
            ("b", "2026-05-05", 10.0)]
    got = M.price_index(_history(spark, [{"product_id": p, "day": d, "base_price": x} for p, d, x in rows]))
    rows = sorted((r.month.month, r.products, r.matched, r.change, r.price_index) for r in got.collect())
    assert [r[:3] for r in rows] == [(1, 2, 0), (3, 2, 1), (4, 1, 0), (5, 1, 1)]
    assert [r[3] for r in rows] == [None, pytest.approx(2), None, pytest.approx(2)]
    assert [r[4] for r in rows] == [100, pytest.approx(200), None, None]


def test_promotions_against_earlier_prices(spark):
    rows = [("2026-01-01", 1.0, None), ("2026-01-02", 4.0, ""), ("2026-02-01", 3.0, "Half Price"),
            ("2026-02-02", 2.0, "Save 50c"), ("2026-02-03", 4.0, None), ("2026-02-04", 3.0, "Half Price"),
            ("2026-05-01", 4.0, None), ("2026-06-20", 4.0, "Half Price")]
    got = M.real_promotions(_history(spark, [
        {"product_id": "a", "day": d, "base_price": x, "clubcard_price_text": t} for d, x, t in rows]))
    assert sorted((r.start_at[:10], r.end_at[:10], r.observations, r.promo_price, r.prior_low, r.real_cut)
                  for r in got.collect()) == [
        ("2026-02-01", "2026-02-02", 2, 2.0, 4.0, 0.5), ("2026-02-04", "2026-02-04", 1, 3.0, 2.0, -0.5),
        ("2026-06-20", "2026-06-20", 1, 4.0, None, None)]


def test_larger_packs_against_the_smallest(spark):
    rows = [("small", 1.0, 2.0, None), ("large", 2.0, 1.0, None), ("dear", 3.0, 1.5, None), ("alone", 1.0, 9.0, "X"),
            ("free", 1.0, 0.0, None)]
    got = M.pack_size_saving(_history(spark, [
        {"product_id": p, "day": "2026-01-01", "total_litres": v, "unit_price": u, "brand": b, "base_price": 1.0}
        for p, v, u, b in rows]))
    assert {r.product_id: (r.entry_unit_price, r.saving, r.inverted) for r in got.collect()} == {
        "small": (2.0, 0.0, False), "large": (2.0, 0.5, False), "dear": (2.0, 0.25, True), "alone": (9.0, 0.0, False)}


def test_search_terms_by_what_only_they_find(spark, monkeypatch):
    pages = [(1, "cola", 200), (1, "cola", 200), (2, "zero", 200), (3, "tonic", None), (4, "lemon", 200)]
    fields = PAGE_CAPTURES_SCHEMA.fields
    captures = spark.createDataFrame([tuple(
        {"page_id": p, "retailer": "r1", "run_id": 1, "query": q, "http_status": s}.get(f.name) for f in fields)
        for p, q, s in pages], PAGE_CAPTURES_SCHEMA)
    cards = spark.createDataFrame(
        [("r1", 1, "cola", "A", "Cola, €1.00", None), ("r1", 1, "cola", "A", "Cola, €1.00", None),
         ("r1", 1, "cola", "B", "Cola, €1.00", None), ("r1", 1, "zero", "A", "Cola, €1.00", None),
         ("r1", 2, "zero", "B", "Cola, €1.00", None), ("r1", 1, "lemon", "C", "Cola", None)],
        "retailer string, run_id long, query string, sku string, label string, parse_error string").selectExpr(
            "*", "'' as brand")
    monkeypatch.setattr(CAP.X, "extract_with_errors", lambda pages: cards)
    shops = spark.createDataFrame([("r1", [], None)], "retailer string, brand_filter array<string>, max_skus_per_run int")
    got = {r["query"]: tuple(r)[2:] for r in CAP.search_term_yield(captures, shops).collect()}
    assert got == {"cola": (1, 0, 2, 1, 0.5), "zero": (1, 0, 2, 1, 0.5), "tonic": (1, 1, 0, 0, None),
                   "lemon": (1, 0, 0, 0, None)}
