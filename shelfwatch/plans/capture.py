"""From captured pages or feed cards to observation rows.

Pages: read once, collapse repeated deliveries, parse markup into cards (the
only Python step), parse labels, admit cards run by run, enrich, and add one
placeholder row per failed page. Feed cards skip the markup step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators import admission as A
from shelfwatch.operators import extract as X
from shelfwatch.operators.common import global_position
from shelfwatch.operators.listings import build_observations_from_parsed, with_parsed_labels
from shelfwatch.schema import HISTORY_COLUMNS, OBSERVATION_COLUMNS
from shelfwatch.session import cut_lineage
from shelfwatch.sources.tables import collapse_copies

PAGE_ORDER = ["query_index", "page_id"]
PAGE_CARD_ORDER = ["card_index"]
FEED_PAGE_ORDER = ["query_index"]
FEED_CARD_ORDER = ["card_index", "card_id"]


def unique_pages(pages: DataFrame) -> DataFrame:
    """Collapse repeated deliveries of a capture (same page_id, identical row), without its markup."""
    return collapse_copies(pages.drop("html"))


def admit_page_cards(cards: DataFrame, retailers: DataFrame) -> DataFrame:
    """Admitted cards of extracted pages, with their parsed label fields."""
    parsed = with_parsed_labels(cards)
    eligible = A.eligible_cards(parsed, retailers)
    payload = [c for c in parsed.columns if c not in set(A.RUN_KEYS + ["sku"] + PAGE_ORDER + PAGE_CARD_ORDER)]
    return A.admit(eligible, PAGE_ORDER, PAGE_CARD_ORDER, payload)


ADMITTED_CARD_COLUMNS = ["page_id", "retailer", "run_id", "query_index", "scraped_at", "card_index", "sku",
                         "label", "brand", "promo", "card_url", "name", "pack", "base_price"]


def admit_cards(pages: DataFrame, retailers: DataFrame) -> DataFrame:
    """Cards extracted from successful pages and admitted by the run's rules."""
    cards = cut_lineage(X.extract_cards(pages), "cards")
    return admit_page_cards(cards, retailers).select(*ADMITTED_CARD_COLUMNS)


def search_term_yield(pages: DataFrame, retailers: DataFrame) -> DataFrame:
    """What each search term of a retailer finds, and how much of it no other term finds.

    A product counts once for each run and term. ``exclusive`` counts those that no
    other term of the same run found. Terms whose pages hold no eligible card stay, with zeros.
    """
    cards = with_parsed_labels(X.extract_with_errors(pages).where("parse_error is null"))
    found = (A.eligible_cards(cards, retailers).groupBy("retailer", "run_id", "sku")
             .agg(F.collect_set("query").alias("queries")))
    found = (found.select("retailer", F.explode("queries").alias("query"), (F.size("queries") == 1).alias("only"))
             .groupBy("retailer", "query").agg(F.count("*").alias("found"), F.count_if("only").alias("exclusive")))
    captured = collapse_copies(pages, ["page_id", "retailer", "query", "http_status"]).groupBy("retailer", "query").agg(
        F.count("*").alias("pages"),
        F.count_if(F.coalesce(F.col("http_status") != 200, F.lit(True))).alias("failed_pages"))
    return captured.join(found, ["retailer", "query"], "left").na.fill(0, ["found", "exclusive"]).withColumn(
        "exclusive_share", F.try_divide(F.col("exclusive").cast("double"), F.col("found").cast("double")))


def scrape_observations_detailed(pages: DataFrame, retailers: DataFrame) -> DataFrame:
    """Observation rows of captured pages with their page and card position.

    Columns: the 22 observation columns, ``run_id``, ``query_index``,
    ``page_id`` and ``card_index`` (NULL on failure rows).
    """
    extracted = cut_lineage(X.extract_with_errors(pages))
    return observations_from_extracted(unique_pages(pages), extracted, retailers)


def observations_from_extracted(pages: DataFrame, extracted: DataFrame, retailers: DataFrame) -> DataFrame:
    """Observation rows from page metadata and the cards already extracted from those pages."""
    cards = extracted.where(F.col("parse_error").isNull()).drop("parse_error")
    admitted = admit_page_cards(cards, retailers)
    ok = build_observations_from_parsed(admitted, "url", keep=("run_id", "query_index", "page_id", "card_index"))
    broken = extracted.where(F.col("parse_error").isNotNull())
    broken_rows = X.failure_observations(broken, F.concat(F.lit("PARSE_ERROR:"), F.col("parse_error")))
    failed = X.failure_rows(pages)
    cols = OBSERVATION_COLUMNS + ["run_id", "query_index", "page_id", "card_index"]
    fail_all = failed.unionByName(broken_rows).withColumn("card_index", F.lit(None).cast("int"))
    return ok.select(*cols).unionByName(fail_all.select(*cols))


def scrape_observations(pages: DataFrame, retailers: DataFrame) -> DataFrame:
    """One enriched OK row per admitted card and one placeholder row per failed page."""
    return scrape_observations_detailed(pages, retailers).select(*OBSERVATION_COLUMNS, "run_id", "query_index")


def unique_cards(feed: DataFrame) -> DataFrame:
    """Collapse repeated deliveries of a feed card (same card_id, identical row)."""
    return collapse_copies(feed)


def feed_eligible(feed: DataFrame, retailers: DataFrame) -> DataFrame:
    return A.eligible_cards(with_parsed_labels(unique_cards(feed)), retailers)


FEED_ADMISSION_COLUMNS = ["card_id", "retailer", "run_id", "query_index", "card_index", "sku", "label", "brand"]


def feed_first_seen(feed: DataFrame, retailers: DataFrame) -> DataFrame:
    """First eligible card per SKU and run, with no cap."""
    return A.first_seen(feed_eligible(feed.select(*FEED_ADMISSION_COLUMNS), retailers), FEED_PAGE_ORDER + FEED_CARD_ORDER, ["base_price"]) \
        .select("retailer", "run_id", "sku", "card_id", "query_index", "card_index", "base_price")


def feed_admitted(feed: DataFrame, retailers: DataFrame) -> DataFrame:
    eligible = feed_eligible(feed, retailers)
    payload = [c for c in eligible.columns
               if c not in set(A.RUN_KEYS + ["sku"] + FEED_PAGE_ORDER + FEED_CARD_ORDER + ["max_skus_per_run"])]
    return A.admit(eligible, FEED_PAGE_ORDER, ["card_index", "card_id"], payload)


def cap_per_page(feed: DataFrame, retailers: DataFrame) -> DataFrame:
    """Feed cards admitted with the per-page cap on new SKUs."""
    admitted = feed_admitted(feed.select(*FEED_ADMISSION_COLUMNS), retailers)
    return admitted.select("retailer", "run_id", "sku", "query_index", "card_index", "card_id")


def feed_observations(feed: DataFrame, retailers: DataFrame) -> DataFrame:
    """Observation rows from feed cards: label parsing, admission and enrichment as for pages."""
    admitted = feed_admitted(feed, retailers)
    obs = build_observations_from_parsed(admitted, "page_url", keep=("run_id", "query_index"))
    return obs.select(*OBSERVATION_COLUMNS, "run_id", "query_index")


def run_summary_of(pages: DataFrame, observations: DataFrame) -> DataFrame:
    """OK and total rows per run of the pages; a run may be published when it has an OK row."""
    runs = pages.groupBy("run_id").agg(F.min("retailer").alias("retailer"))
    counts = observations.groupBy("run_id").agg(
        F.count_if(F.col("status") == "OK").alias("ok_rows"), F.count(F.lit(1)).alias("total_rows"))
    df = runs.join(counts, "run_id", "left")
    return df.select("retailer", "run_id", F.coalesce("ok_rows", F.lit(0)).alias("ok_rows"),
                     F.coalesce("total_rows", F.lit(0)).alias("total_rows")) \
             .withColumn("publishable", F.col("ok_rows") > 0)


def run_listing(detailed: DataFrame) -> DataFrame:
    """Each run's OK rows by sugar class and price per litre (missing price as 0), numbered."""
    ok = detailed.where(F.col("status") == "OK")
    order = [F.col("sugar_class").asc_nulls_last(), F.coalesce(F.col("unit_price"), F.lit(0.0)).asc(),
             F.col("query_index").asc(), F.col("page_id").asc(), F.col("card_index").asc()]
    # Positions within a run without gathering the run into one task.
    return global_position(ok, order, "position", within=["run_id"]).select(
        "run_id", "product_id", "retailer", "position", "sugar_class", "variant", "pack_count", "pack",
        "base_price", "unit_price", "is_flavoured", "clubcard_price_text")


def obs_date_of(scraped_at) -> F.Column:
    """The observation day: the date written in the first 10 characters of the capture time."""
    return F.substring(scraped_at, 1, 10).try_cast("date")


def as_history_rows(observations: DataFrame, ingested_at=None) -> DataFrame:
    """Observation rows with the loading columns, ready to be stored."""
    ts = F.lit(None).cast("timestamp") if ingested_at is None else ingested_at
    return observations.select(*OBSERVATION_COLUMNS, obs_date_of(F.col("scraped_at")).alias("obs_date"),
                               F.col("run_id").cast("long").alias("run_id"), ts.alias("ingested_at"))


def union_observations(history: DataFrame, observations: DataFrame) -> DataFrame:
    """Bag union of stored history and new observation rows; nothing is merged."""
    return history.select(*HISTORY_COLUMNS).unionByName(as_history_rows(observations))
