"""Observations and pack sizes from single feed cards, and date ranges of a stored history.

All cards and rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfwatch.functions.quantities import unit_litres
from shelfwatch.operators.listings import build_observations
from shelfwatch.schema import FEED_CARDS_SCHEMA, HISTORY_SCHEMA
from shelfwatch.sources.tables import read_history


def test_fallbacks_of_observations(spark):
    cards = [{"label": "Cola Zero Cherry Can 12 Pack (330 ml), €9.00", "brand": "  Acme\t", "promo": "", "card_url": "/p/1"},
             {"label": "Cola, €2.00", "brand": " ", "card_url": ""}, {"label": "Cola ( ), €2.00"}]
    full = [{"card_id": i, "sku": f"s{i}", "page_url": "/search", "retailer": "r1", "scraped_at": "2026-06-01T08:00:00+00:00", **card} for i, card in enumerate(cards)]
    table = spark.createDataFrame([tuple(card.get(f.name) for f in FEED_CARDS_SCHEMA.fields) for card in full], FEED_CARDS_SCHEMA)
    first, bare, blank = build_observations(table, keep=("card_id",)).orderBy("card_id").collect()
    assert (first.brand, first.pack, first.source_url, first.clubcard_price_text) == ("Acme", "330 ml", "/p/1", "")
    assert (first.variant, first.sugar_class, first.container, first.is_flavoured) == ("Cherry", "zero", "Can", True)
    assert (first.pack_count, first.total_litres, first.base_price, first.unit_price) == (12, 3.96, 9.0, 2.27)
    assert (bare.brand, bare.pack, bare.source_url, bare.total_litres, bare.unit_price) == ("Unknown", "Unknown", "/search", None, None)
    assert (blank.brand, blank.pack, blank.source_url) == ("Unknown", "Unknown", "/search")
    assert {(r.status, r.unit_price_basis, r.deposit, r.sugar_g_per_serving) for r in (first, bare, blank)} == {("OK", "litre", None, None)}


def test_unit_sizes(spark):
    sizes = {"Cola (330 ml)": 0.33, "Cola 2L": 2.0, "Cola 2 L": 2.0, "Cola 0 ml": 0.0, "Cola 1.2.3 L": None, "Cola (1,5 L)": 5.0, "Cola 2 Litre": None,
             "Cola 33 cl": None, "Cola": None, "Cola 500ML 2 L": 0.5, "Cola 2 l_x 1 L": 1.0, "Cola .5 L": 0.5, "": None}
    names = spark.createDataFrame([(n,) for n in [*sizes, None]], "name string")
    assert {r.name: r.litres for r in names.select("name", unit_litres(F.col("name")).alias("litres")).collect()} == {**sizes, None: None}
