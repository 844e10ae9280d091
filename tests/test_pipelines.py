"""Records and pages on their way to observation rows."""

from __future__ import annotations

import json

import pytest

from shelfwatch.operators import extract as X
from shelfwatch.plans import capture as CAP
from shelfwatch.schema import PAGE_CAPTURES_SCHEMA, RETAILERS_SCHEMA
from test_plans import plan_of


def _read(value, dtype):
    """JSON value (numbers kept as their text) read as a column type; (value, readable)."""
    if value is None:
        return None, True
    kind = dtype.simpleString()
    if kind == "string":
        if isinstance(value, bool):
            return ("true" if value else "false"), True
        return (value if isinstance(value, str) else None), isinstance(value, str)
    if kind == "boolean":
        ok = value is True or value is False or value in ("true", "false")
        return ((value is True or value == "true") if ok else None), ok
    if isinstance(value, bool) or not isinstance(value, str):
        return None, False
    try:
        number = json.loads(value)
    except ValueError:
        return None, False
    if isinstance(number, bool) or not isinstance(number, (int, float)) or number != number:
        return None, False
    number = float(number)
    if kind == "double":
        return number, True
    if number.is_integer() and abs(number) <= 2**31 - 1:
        return int(number), True
    return None, False


def _card(sku, label, brand="Acme"):
    """Made-up markup of one product card."""
    return (f'<div data-testid="ProductCardWrapper-{sku}"><p aria-hidden="true">{label}</p>'
            f'<span data-testid="ProductCardAQABrand">{brand}</span></div>')


@pytest.fixture(scope="module")
def observations(spark):
    """Two searches of one run, the second page delivered twice, and a page that timed out."""
    retailers = spark.createDataFrame(
        [("r1", "R", "IE", "EUR", "1", "u", ["cola"], ["acme"], None, [3, 7])], RETAILERS_SCHEMA)
    first = _card(1, "Cola (2 L), €2.00") + _card(2, "Cola Zero Can 12 Pack (330 ml), €9.00") + _card(3, "Cola, €1.00", "Other")
    second = _card(2, "Cola Zero Can 12 Pack (330 ml), €8.00") + _card(4, "Diet Cola (1 L)") + _card(5, "Cherry Cola (500 ml), €1.25")
    page = lambda i, html, status=200, error=None: (i, "r1", "IE", "EUR", 7, i, f"q{i}", f"u{i}", "2026-06-03T08:00:00+00:00",
                                                    status, error, html)
    pages = spark.createDataFrame([page(0, first), page(1, second), page(1, second), page(2, None, None, "Timeout")],
                                  PAGE_CAPTURES_SCHEMA)
    return CAP.scrape_observations_detailed(pages, retailers)


def test_pages_become_observations(observations):
    got = sorted((r.query_index, r.product_id, r.status, r.sugar_class, r.variant, r.container, r.pack, r.pack_count,
                  r.base_price, r.total_litres, r.unit_price) for r in observations.collect())
    assert got == [
        (0, "1", "OK", "full", "Original", "PET", "2 L", 1, 2.0, 2.0, 1.0),
        (0, "2", "OK", "zero", "Zero Sugar", "Can", "330 ml", 12, 9.0, 3.96, 2.27),
        (1, "5", "OK", "full", "Cherry", "PET", "500 ml", 1, 1.25, 0.5, 2.5),
        (2, "query:q2", "PARSE_ERROR:Timeout", "-", "-", "-", "-", 1, None, None, None)]


def test_listing_orders_by_class_and_price(observations):
    got = {r.position: r.product_id for r in CAP.run_listing(observations).collect()}
    assert got == {1: "1", 2: "5", 3: "2"}


def test_union_keeps_every_copy(spark, observations):
    stored = CAP.as_history_rows(observations.where("status = 'OK'"))
    both = CAP.union_observations(stored.unionByName(stored), observations)
    assert both.count() == 10 and both.where("product_id = '5'").count() == 3


def test_pages_are_parsed_without_a_shuffle_of_markup(spark, observations):
    pages = spark.createDataFrame([], PAGE_CAPTURES_SCHEMA)
    tree = plan_of(X.extract_cards(pages)).split("\n\n")[0]
    assert "MapInArrow" in tree and "Exchange" not in tree.split("MapInArrow")[1]
