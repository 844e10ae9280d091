"""Card admission: brand list, priced cards, first sighting and the per-page cap.

The small card tables here are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwatch.operators import admission as A
from shelfwatch.plans import capture as CAP
from shelfwatch.sources import tables as TB

CARD_SCHEMA = ("card_id long, retailer string, market string, currency string, run_id long, query_index int, "
               "query string, page_url string, scraped_at string, card_index int, sku string, label string, "
               "brand string, promo string, card_url string")
RETAILER_SCHEMA = ("retailer string, name string, market string, currency string, store_ref string, "
                   "search_url string, search_queries array<string>, brand_filter array<string>, "
                   "max_skus_per_run int, delay_seconds array<int>")


def _cards(spark, pages, brand="Acme", price="€1.00"):
    rows, cid = [], 0
    for qi, skus in enumerate(pages):
        for ci, sku in enumerate(skus):
            label, b = f"Cola {sku}, {price}", brand
            if isinstance(sku, tuple):
                sku, label, b = sku
            rows.append((cid, "r", "IE", "EUR", 1, qi, "q", "u", "2026-06-01T08:00:00+00:00", ci, sku,
                         label, b, None, None))
            cid += 1
    return spark.createDataFrame(rows, CARD_SCHEMA)


def _retailers(spark, cap, brands=("Acme",)):
    return spark.createDataFrame([("r", "R", "IE", "EUR", "1", "u", ["q"], list(brands), cap, [3, 7])],
                                 RETAILER_SCHEMA)


def _admitted(spark, pages, cap, **kw):
    df = CAP.cap_per_page(_cards(spark, pages, **kw), _retailers(spark, cap))
    return [(r.query_index, r.sku) for r in df.orderBy("query_index", "card_index").collect()]


def test_cap_marks_the_next_card_seen(spark):
    pages = [["A", "B", "C", "D"], ["C", "D", "A", "E"]]
    assert _admitted(spark, pages, 2) == [(0, "A"), (0, "B"), (1, "D"), (1, "E")]


def test_no_cap_is_first_sighting(spark):
    pages = [["A", "B", "C", "D"], ["C", "D", "A", "E"]]
    assert _admitted(spark, pages, None) == [(0, "A"), (0, "B"), (0, "C"), (0, "D"), (1, "E")]


def test_unpriced_card_does_not_mark(spark):
    pages = [[("A", "Cola A", "Acme")], ["A"]]
    assert _admitted(spark, pages, 60) == [(1, "A")]


def test_brand_list_and_repeated_sku(spark):
    pages = [[("A", "Cola, €1.00", "ACME"), ("B", "Cola, €1.00", "Other"), ("C", "Cola, €1.00", None),
              ("A", "Cola, €2.00", "Acme")]]
    df = CAP.feed_observations(_cards(spark, pages), _retailers(spark, 60))
    assert [(r.product_id, r.base_price) for r in df.collect()] == [("A", 1.00)]


def test_tight_caps(spark):
    pages = [["A", "B", "C", "D"], ["C", "D", "A", "E"]]
    # Cap 1: B is marked and dropped, so the next page starts with C, and D is marked and dropped.
    assert _admitted(spark, pages, 1) == [(0, "A"), (1, "C")]
    assert _admitted(spark, pages, 0) == []


def test_marked_cards_stay_seen_on_later_pages(spark):
    pages = [["A", "B"], ["B", "C"], ["C", "D", "B"]]
    assert _admitted(spark, pages, 1) == [(0, "A"), (1, "C"), (2, "D")]


def test_admitted_skus_are_unique_per_run(spark, sf001):
    admitted = CAP.admit_cards(TB.read_page_captures(spark, sf001), TB.read_retailers(spark, sf001))
    assert admitted.groupBy("retailer", "run_id", "sku").count().where("count > 1").count() == 0


def test_brand_allowed_ignores_case_not_padding(spark):
    df = spark.createDataFrame([(" acme ", ["ACME"]), ("Acme", ["acme "]), (None, []), ("x", ["Y"])],
                               "brand string, brand_filter array<string>")
    got = [r[0] for r in df.select(A.brand_allowed(F.col("brand"), F.col("brand_filter"))).collect()]
    assert got == [True, False, True, False]
