"""Ready-to-run jobs over a folder of input tables.

Each job takes a session and the folder holding the tables
(``retailers``, ``page_captures``, ``feed_cards``, ``raw_records``,
``price_history``, one Parquet dataset each) and returns its result as a lazy
DataFrame. The operator functions they call take DataFrames, so the same
logic runs over any other source.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions import classify as C
from shelfwatch.functions import quantities as Q
from shelfwatch.operators import admission as A
from shelfwatch.operators import competition as CO
from shelfwatch.operators import extract as X
from shelfwatch.operators import history as H
from shelfwatch.operators import listings as L
from shelfwatch.operators import market as MK
from shelfwatch.operators import patterns as PT
from shelfwatch.operators import prices as P
from shelfwatch.operators import reports as R
from shelfwatch.plans import capture as CAP
from shelfwatch.plans import changes as CH
from shelfwatch.plans import export as EX
from shelfwatch.plans import ingest as ING
from shelfwatch.plans import merge as M
from shelfwatch.plans import storage as ST
from shelfwatch.plans import summaries as SU
from shelfwatch.session import new_work_dir
from shelfwatch.sources import records as REC
from shelfwatch.sources import tables as TB


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.read_history_table(spark, tables_dir)


def _cards(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Feed cards with only the given columns, which name the card, each card once."""
    return CAP.unique_cards(TB.read_feed_cards(spark, tables_dir).select(*(columns or "*")))


def _parsed_cards(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return L.with_parsed_labels(_cards(spark, tables_dir, "card_id", "label", *columns))


# -- sources ------------------------------------------------------------------

def scan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured pages, one row per capture, with the markup size instead of the markup."""
    pages = TB.read_page_captures(spark, tables_dir)
    return CAP.unique_pages(pages.withColumn("html_chars", F.char_length("html").cast("int")))


def scan_history(spark: SparkSession, tables_dir: str, start: dt.date | None = None,
                 end: dt.date | None = None) -> DataFrame:
    return TB.read_history_table(spark, tables_dir, start, end)


def conform_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return REC.conform(TB.read_raw_records(spark, tables_dir)).rows.select(*REC.CONFORMED_COLUMNS)


def quarantine_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the records that cannot be read, each once; in a fresh work folder unless given."""
    return ING.quarantine_records(spark, TB.read_raw_records(spark, tables_dir),
                                  out_dir or new_work_dir(spark, "quarantine"))


# -- feed-card listing jobs ------------------------------------------------------

def parse_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed_cards(spark, tables_dir).select("card_id", "name", "pack", "base_price")


def filter_priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.filter_priced(_parsed_cards(spark, tables_dir, "retailer", "run_id", "sku")).select(
        "card_id", "retailer", "run_id", "sku", "base_price")


def filter_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = _cards(spark, tables_dir, "card_id", "retailer", "run_id", "sku", "brand")
    kept = A.filter_brands(cards, TB.read_retailers(spark, tables_dir))
    return kept.select("card_id", "retailer", "run_id", "sku", "brand")


def sugar_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed_cards(spark, tables_dir).select("card_id", "name", C.sugar_class(F.col("name")).alias("sugar_class"))


def variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed_cards(spark, tables_dir).select("card_id", "name", C.variant(F.col("name")).alias("variant"))


def flavour_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed_cards(spark, tables_dir).select("card_id", "name",
                                                   C.is_flavoured(F.col("name")).alias("is_flavoured"))


def container(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed_cards(spark, tables_dir).select(
        "card_id", "name", C.container(F.col("name"), F.col("pack")).alias("container"))


def pack_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed_cards(spark, tables_dir).select("card_id", "name", Q.pack_count(F.col("name")).alias("pack_count"))


def unit_litres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed_cards(spark, tables_dir).select("card_id", "name",
                                                   Q.unit_litres(F.col("name")).alias("unit_litres"))


def total_litres(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = L.with_attributes(_parsed_cards(spark, tables_dir))
    return df.select("card_id", "name", "total_litres")


def unit_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = L.with_attributes(_parsed_cards(spark, tables_dir))
    return df.select("card_id", "name", "base_price", "unit_price")


def enrich_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.enrich_listings(_cards(spark, tables_dir, "card_id", "label"))


def build_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.build_observations(_cards(spark, tables_dir), "page_url", keep=("card_id",))


def first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAP.feed_first_seen(TB.read_feed_cards(spark, tables_dir), TB.read_retailers(spark, tables_dir))


def cap_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAP.cap_per_page(TB.read_feed_cards(spark, tables_dir), TB.read_retailers(spark, tables_dir))


def feed_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAP.feed_observations(TB.read_feed_cards(spark, tables_dir), TB.read_retailers(spark, tables_dir))


# -- page jobs --------------------------------------------------------------------

def extract_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.extract_cards(TB.read_page_captures(spark, tables_dir))


def failure_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.failure_rows(CAP.unique_pages(TB.read_page_captures(spark, tables_dir))).drop("query_index")


def admit_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAP.admit_cards(TB.read_page_captures(spark, tables_dir), TB.read_retailers(spark, tables_dir))


def scrape_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAP.scrape_observations(TB.read_page_captures(spark, tables_dir), TB.read_retailers(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = TB.read_page_captures(spark, tables_dir)
    obs = CAP.scrape_observations(pages, TB.read_retailers(spark, tables_dir))
    return CAP.run_summary_of(pages, obs)


def search_term_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAP.search_term_yield(TB.read_page_captures(spark, tables_dir), TB.read_retailers(spark, tables_dir))


def run_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    detailed = CAP.scrape_observations_detailed(TB.read_page_captures(spark, tables_dir),
                                                TB.read_retailers(spark, tables_dir))
    return CAP.run_listing(detailed)


def union_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = CAP.scrape_observations(TB.read_page_captures(spark, tables_dir), TB.read_retailers(spark, tables_dir))
    return CAP.union_observations(_history(spark, tables_dir), obs)


# -- history analytics ---------------------------------------------------------

def filter_ok(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.ok_rows(_history(spark, tables_dir))


def filter_core_range(spark: SparkSession, tables_dir: str, need_unit_price: bool = True) -> DataFrame:
    return P.core_rows(_history(spark, tables_dir), need_unit_price)


def latest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.latest_prices(_history(spark, tables_dir))


def format_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.format_averages(_history(spark, tables_dir))


def sugar_tax_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.sugar_tax_spread(_history(spark, tables_dir))


def retailer_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.retailer_spread(_history(spark, tables_dir))


def cross_retailer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.cross_retailer_comparison(_history(spark, tables_dir))


def spread_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.spread_by_day(_history(spark, tables_dir))


def price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.price_trend(_history(spark, tables_dir))


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.price_changes(_history(spark, tables_dir))


def price_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.price_episodes(_history(spark, tables_dir))


def delisted_products(spark: SparkSession, tables_dir: str, gap_days: int = 7) -> DataFrame:
    return H.delisted_products(_history(spark, tables_dir), gap_days)


def promo_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.promo_frequency(_history(spark, tables_dir))


def promo_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.promo_depth(_history(spark, tables_dir))


def history_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.history_quality(_history(spark, tables_dir))


def late_loads(spark: SparkSession, tables_dir: str, max_delay_hours: float = 24) -> DataFrame:
    return H.late_loads(_history(spark, tables_dir), max_delay_hours)


def pack_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.pack_aliases(_history(spark, tables_dir))


def enrichment_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.enrichment_audit(_history(spark, tables_dir))


def reenrich_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history with up-to-date attributes; to a fresh work folder unless given."""
    return ST.reenrich_history(spark, _history(spark, tables_dir), out_dir or new_work_dir(spark, "reenriched"))


def price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MK.price_index(_history(spark, tables_dir))


def real_promotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MK.real_promotions(_history(spark, tables_dir))


def pack_size_saving(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MK.pack_size_saving(_history(spark, tables_dir))


def product_matches(spark: SparkSession, tables_dir: str, min_similarity: float = 0.85) -> DataFrame:
    return CO.product_matches(_history(spark, tables_dir), min_similarity)


def price_leadership(spark: SparkSession, tables_dir: str, max_days: int = 14) -> DataFrame:
    return CO.price_leadership(_history(spark, tables_dir), TB.read_retailers(spark, tables_dir), max_days)


def price_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CO.price_levels(_history(spark, tables_dir), TB.read_retailers(spark, tables_dir))


def price_shifts(spark: SparkSession, tables_dir: str, penalty: float = 1) -> DataFrame:
    return PT.price_shifts(_history(spark, tables_dir), penalty)


def promotion_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PT.promotion_cycles(_history(spark, tables_dir))


def distinct_over_range(spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Summarise the history by day in the work folder, and answer from the summaries."""
    store = new_work_dir(spark, "product-summaries")
    SU.add_product_summaries(_history(spark, tables_dir), store)
    return SU.products_in_range(spark, store, start, end)


def approx_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.approx_distinct_products(_history(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.approx_price_quantiles(_history(spark, tables_dir))


def sample_history(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return TB.sample_history(spark, TB.table_path(tables_dir, "price_history"), fraction, seed)


# -- dashboard figures -----------------------------------------------------------

def kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist = _history(spark, tables_dir)
    return R.kpis(P.latest_prices(hist, sort=False), P.sugar_tax_spread(hist, sort=False))


def freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.freshness(P.latest_prices(_history(spark, tables_dir), sort=False))


def trend_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.trend_coverage(P.price_trend(_history(spark, tables_dir), sort=False))


def trend_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.trend_series(P.price_trend(_history(spark, tables_dir), sort=False))


def spread_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.spread_ranking(P.sugar_tax_spread(_history(spark, tables_dir), sort=False))


def price_ladder(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.price_ladder(P.latest_prices(_history(spark, tables_dir), sort=False))


# -- exports and the current-price table -----------------------------------------

def export_cube(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the dashboard record sets; output goes to a fresh work folder unless given."""
    return EX.export_cube(spark, _history(spark, tables_dir), out_dir or new_work_dir(spark, "cube"))


def export_cube_document(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return EX.export_cube_document(spark, _history(spark, tables_dir),
                                   out_dir or new_work_dir(spark, "cube-document"))


def current_prices_merge(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge newly loaded history rows into a current-price table (new table unless given)."""
    return M.merge_history(spark, _history(spark, tables_dir), table_dir or new_work_dir(spark, "current-prices"))


def history_changes(spark: SparkSession, tables_dir: str, feed_dir: str | None = None, table_dir: str | None = None) -> DataFrame:
    """What the recaptured pages change in the history; a current-price table follows the changes."""
    history = _history(spark, tables_dir)
    observations = CAP.scrape_observations(TB.read_recaptures(spark, tables_dir), TB.read_retailers(spark, tables_dir))
    table = M.CurrentPriceTable(spark, table_dir or new_work_dir(spark, "current-prices"))
    if table.progress() is None:
        table.merge(history)
    feed = CH.follow_recaptures(spark, history, observations, feed_dir or new_work_dir(spark, "history-changes"), table)
    return feed.select(*CH.CHANGE_COLUMNS)
