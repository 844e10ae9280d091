"""Card admission: brand allow-list, priced cards, first sighting and the per-page cap.

A run sweeps its search pages in order and keeps a seen-set of SKUs. A card
that fails the brand or price test is skipped without marking its SKU. On each
page at most ``N`` new SKUs are admitted; the ``N+1``-th new SKU is marked seen
and dropped, and the rest of that page is not visited. Deduplicating first and
capping afterwards gives a different answer, so the cap is applied page by
page.

Distribution: admission starts from the first eligible card per
``(retailer, run_id, sku)``, one partially aggregated shuffle. If no page of a
run has more first sightings than the cap, the cap never binds and that is
the run's exact result (the seen-sets of the capped and uncapped sweeps stay
equal page by page). Only runs where the cap binds on some page are swept page
by page: step ``p`` ranks the not-yet-seen SKUs of every such run's ``p``-th
page and adds the marked ones to the seen-set. The number of steps is the
largest number of pages in one run (its search terms), not the data size;
each step touches only its own pages and is written out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.text import strip
from shelfwatch.session import cut_lineage, new_work_dir

RUN_KEYS = ["retailer", "run_id"]


def brand_allowed(brand: Column, brand_filter: Column) -> Column:
    """Case-insensitive exact allow-list test; an empty list allows every brand.

    The brand is stripped and NULL reads as ''; list entries are compared as
    they are, only lower-cased.
    """
    b = F.lower(F.coalesce(strip(brand), F.lit("")))
    listed = F.exists(brand_filter, lambda e: F.lower(e) == b)
    return F.coalesce(F.size(brand_filter) == 0, F.lit(True)) | F.coalesce(listed, F.lit(False))


def with_retailer_rules(cards: DataFrame, retailers: DataFrame) -> DataFrame:
    """Attach each card's retailer brand list and cap; cards of unknown retailers are dropped."""
    rules = retailers.select("retailer", "brand_filter", "max_skus_per_run")
    return cards.join(rules, "retailer")


def filter_brands(cards: DataFrame, retailers: DataFrame) -> DataFrame:
    df = with_retailer_rules(cards, retailers)
    return df.where(brand_allowed(F.col("brand"), F.col("brand_filter"))).drop("brand_filter", "max_skus_per_run")


def filter_priced(cards: DataFrame, price: str = "base_price") -> DataFrame:
    """Keep cards that show a price; a price of 0.00 counts."""
    return cards.where(F.col(price).isNotNull())


def eligible_cards(cards: DataFrame, retailers: DataFrame, price: str = "base_price") -> DataFrame:
    """Cards that pass the brand list and show a price, with the retailer's cap attached."""
    df = with_retailer_rules(cards, retailers)
    return df.where(brand_allowed(F.col("brand"), F.col("brand_filter")) & F.col(price).isNotNull()) \
             .drop("brand_filter")


def first_seen(eligible: DataFrame, order: list[str], payload: list[str]) -> DataFrame:
    """First eligible card per (retailer, run_id, sku) by ``order``; no cap.

    A min over a struct led by the order keys is a partially aggregated
    shuffle, so a very common SKU never lands whole in one task.
    """
    agg = eligible.groupBy(*RUN_KEYS, "sku").agg(F.min(F.struct(*order, *payload)).alias("_first"))
    return agg.select(*RUN_KEYS, "sku", *[F.col(f"_first.{c}").alias(c) for c in order + payload])


def _capped_admission(eligible: DataFrame, page_order: list[str], card_order: list[str],
                      payload: list[str], cap: str) -> DataFrame:
    spark = eligible.sparkSession
    # Sweep position of every page that has an eligible card, per run.
    pages = eligible.select(*RUN_KEYS, *page_order).distinct()
    pages = pages.withColumn(
        "_page_no", F.dense_rank().over(Window.partitionBy(*RUN_KEYS).orderBy(*page_order)) - 1)
    # Only a SKU's first card on a page can be visited: later copies are already seen.
    cards = eligible.join(pages, RUN_KEYS + page_order)
    firsts = cards.groupBy(*RUN_KEYS, "_page_no", "sku").agg(
        F.min(F.struct(*card_order, *page_order, cap, *payload)).alias("_c"))
    firsts = firsts.select(*RUN_KEYS, "_page_no", "sku",
                           *[F.col(f"_c.{c}").alias(c) for c in card_order + page_order + [cap] + payload])
    # Written once, partitioned by sweep position, so every step reads only its own pages.
    staged = new_work_dir(spark, "admission")
    firsts.write.partitionBy("_page_no").parquet(staged)
    firsts = spark.read.parquet(staged)
    n_steps = firsts.agg(F.max("_page_no")).first()[0]

    seen: DataFrame | None = None
    admitted_parts: list[DataFrame] = []
    limit = F.col(cap)
    for p in range(int(n_steps) + 1):
        page = firsts.where(F.col("_page_no") == p)
        fresh = page if seen is None else page.join(seen, RUN_KEYS + ["sku"], "left_anti")
        ranked = fresh.withColumn("_r", F.row_number().over(
            Window.partitionBy(*RUN_KEYS).orderBy(*card_order)))
        marked = ranked.where(limit.isNull() | (F.col("_r") <= F.greatest(limit + 1, F.lit(1))))
        step_dir = f"{staged}-step{p}"
        marked.write.parquet(step_dir)
        marked = spark.read.parquet(step_dir)
        admitted_parts.append(marked.where(limit.isNull() | (F.col("_r") <= limit)).drop("_r", "_page_no"))
        keys = marked.select(*RUN_KEYS, "sku")
        seen = keys if seen is None else seen.unionByName(keys)
    out = admitted_parts[0]
    for part in admitted_parts[1:]:
        out = out.unionByName(part)
    return out


def admit(eligible: DataFrame, page_order: list[str], card_order: list[str],
          payload: list[str], cap: str = "max_skus_per_run") -> DataFrame:
    """Admitted cards of every run: one row per (retailer, run_id, sku).

    ``eligible`` holds the cards that passed the brand and price tests, with
    the cap column. ``page_order`` orders the pages of a run and
    ``card_order`` the cards of a page; ``payload`` columns are carried
    through. The eligible cards are written once, since several steps read them.
    """
    order, carried = page_order + card_order, [cap] + payload
    eligible = cut_lineage(eligible.select(*RUN_KEYS, "sku", *order, *carried), "eligible")
    firsts = first_seen(eligible, order, carried)
    new_on_page = firsts.groupBy(*RUN_KEYS, *page_order).agg(F.count("*").alias("_new"), F.max(cap).alias("_cap"))
    binding = cut_lineage(new_on_page.where("_new > _cap").select(*RUN_KEYS).distinct(), "capped-runs")
    if binding.isEmpty():
        return firsts
    swept = _capped_admission(eligible.join(binding, RUN_KEYS, "left_semi"), page_order, card_order, payload, cap)
    return firsts.join(binding, RUN_KEYS, "left_anti").unionByName(swept.select(*firsts.columns))


# ---------------------------------------------------------------------------
# SQL definitions of the results (DuckDB dialect) over tables named after the inputs.

def _eligible_sql() -> str:
    from shelfwatch.operators.listings import PARSED_CARDS_CTE
    return f"""{PARSED_CARDS_CTE},
allowed AS (
  SELECT p.*, r.max_skus_per_run FROM parsed p JOIN retailers r USING (retailer)
  WHERE len(r.brand_filter) = 0
     OR list_contains(list_transform(r.brand_filter, lambda b: lower(b)),
                      lower(coalesce(regexp_replace(p.brand, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'), ''))))"""


BRAND_ALLOWED_CARDS_SQL = f"""WITH {_eligible_sql()}
SELECT card_id, retailer, run_id, sku, brand FROM allowed"""

FIRST_SEEN_CARDS_SQL = f"""WITH {_eligible_sql()}
SELECT retailer, run_id, sku, card_id, query_index, card_index, base_price FROM (
  SELECT *, row_number() OVER (PARTITION BY retailer, run_id, sku
                               ORDER BY query_index, card_index, card_id) AS rn
  FROM allowed WHERE base_price IS NOT NULL)
WHERE rn = 1"""
