"""Every query with an SQL definition returns the same rows as DuckDB on the sf0.01 tables."""

from __future__ import annotations

import pytest

from compare import duckdb_rows, norm, same_bag, spark_rows
from shelfwatch import jobs
from shelfwatch.operators import admission, competition, extract, history, listings, market, patterns, prices, reports
from shelfwatch.sources import tables

CASES = {
    "parse_labels": (jobs.parse_labels, listings.PARSED_LABELS_SQL),
    "filter_priced": (jobs.filter_priced, listings.PRICED_CARDS_SQL),
    "filter_brands": (jobs.filter_brands, admission.BRAND_ALLOWED_CARDS_SQL),
    "sugar_class": (jobs.sugar_class, listings.SUGAR_CLASS_SQL),
    "variant": (jobs.variant, listings.VARIANT_SQL),
    "flavour_flag": (jobs.flavour_flag, listings.FLAVOUR_FLAG_SQL),
    "container": (jobs.container, listings.CONTAINER_SQL),
    "pack_count": (jobs.pack_count, listings.PACK_COUNT_SQL),
    "first_seen": (jobs.first_seen, admission.FIRST_SEEN_CARDS_SQL),
    "scan_history": (jobs.scan_history, tables.HISTORY_ROWS_SQL),
    "scan_pages": (jobs.scan_pages, tables.PAGE_SIZES_SQL),
    "failure_rows": (jobs.failure_rows, extract.FAILED_PAGE_ROWS_SQL),
    "filter_ok": (jobs.filter_ok, prices.OK_ROWS_SQL),
    "filter_core_range": (jobs.filter_core_range, prices.CORE_ROWS_SQL),
    "latest_prices": (jobs.latest_prices, prices.LATEST_PRICES_SQL),
    "format_averages": (jobs.format_averages, prices.FORMAT_AVERAGES_SQL),
    "sugar_tax_spread": (jobs.sugar_tax_spread, prices.SUGAR_TAX_SPREAD_SQL),
    "retailer_spread": (jobs.retailer_spread, prices.RETAILER_SPREAD_SQL),
    "cross_retailer_comparison": (jobs.cross_retailer_comparison, prices.CROSS_RETAILER_SQL),
    "price_trend": (jobs.price_trend, prices.PRICE_TREND_SQL),
    "spread_by_day": (jobs.spread_by_day, prices.SPREAD_BY_DAY_SQL),
    "price_changes": (jobs.price_changes, history.PRICE_CHANGES_SQL),
    "price_episodes": (jobs.price_episodes, history.PRICE_EPISODES_SQL),
    "delisted_products": (jobs.delisted_products, history.DELISTED_PRODUCTS_SQL),
    "pack_aliases": (jobs.pack_aliases, history.PACK_ALIASES_SQL),
    "history_quality": (jobs.history_quality, history.HISTORY_QUALITY_SQL),
    "late_loads": (jobs.late_loads, history.LATE_LOADS_SQL),
    "promo_frequency": (jobs.promo_frequency, history.PROMO_FREQUENCY_SQL),
    "price_index": (jobs.price_index, market.PRICE_INDEX_SQL),
    "real_promotions": (jobs.real_promotions, market.REAL_PROMOTIONS_SQL),
    "pack_size_saving": (jobs.pack_size_saving, market.PACK_SIZE_SAVING_SQL),
    "price_leadership": (jobs.price_leadership, competition.PRICE_LEADERSHIP_SQL),
    "price_levels": (jobs.price_levels, competition.PRICE_LEVELS_SQL),
    "promotion_cycles": (jobs.promotion_cycles, patterns.PROMOTION_CYCLES_SQL),
    "kpis": (jobs.kpis, reports.KPIS_SQL),
    "freshness": (jobs.freshness, reports.FRESHNESS_SQL),
    "trend_coverage": (jobs.trend_coverage, reports.TREND_COVERAGE_SQL),
    "spread_ranking": (jobs.spread_ranking, reports.SPREAD_RANKING_SQL),
    "price_ladder": (jobs.price_ladder, reports.PRICE_LADDER_SQL),
}

# Queries whose row order is part of the result.
ORDERED = {"latest_prices", "sugar_tax_spread", "retailer_spread", "price_trend"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_definition(spark, sf001, name):
    job, sql = CASES[name]
    s_cols, s_rows = spark_rows(job(spark, sf001))
    d_cols, d_rows = duckdb_rows(sf001, sql)
    assert s_cols == d_cols
    ok, why = same_bag(s_rows, d_rows)
    assert ok, why
    if name in ORDERED:
        assert [tuple(norm(x) for x in r) for r in s_rows] == [tuple(norm(x) for x in r) for r in d_rows]


@pytest.mark.parametrize("name", ["latest_prices", "price_trend", "late_loads", "sugar_tax_spread",
                                  "parse_labels", "delisted_products"])
def test_results_do_not_depend_on_session_settings(spark, sf001, name):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        job, sql = CASES[name]
        ok, why = same_bag(spark_rows(job(spark, sf001))[1], duckdb_rows(sf001, sql)[1])
        assert ok, why
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
