"""Latest prices, the full-versus-zero sugar spread and the daily trend.

Distribution notes:

* The newest row per product is a ``row_number() == 1`` filter over a window
  partitioned by ``(retailer, product_id)``. Spark plans it as a partial
  top-1 before the shuffle and a final top-1 after it, so each map task sends
  at most one row per product and a hot product cannot overload one task.
* Format averages are sums of integer cents and counts: partial aggregation
  before the shuffle, exact and independent of partition order.
* The spread-by-day report never joins days to rows. Each product's latest
  eligible row changes only on days it is observed, so the job emits a +/-
  delta per (format, day) where a product's row starts or stops counting,
  runs a cumulative sum per format over its (few) change days, and expands
  each state to the observed days it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.money import (cents, exact_mean, rounded_gap, rounded_gap_pct,
                                        rounded_mean)

PRODUCT_KEYS = ["retailer", "product_id"]
FORMAT_KEYS = ["pack", "container", "pack_count"]

LATEST_COLUMNS = [
    "retailer", "product_id", "brand", "variant", "pack", "pack_count", "container",
    "sugar_class", "base_price", "unit_price", "total_litres", "is_flavoured",
    "clubcard_price_text", "scraped_at",
]

# The two compared sugar classes: the full-sugar side and the zero-sugar side.
FULL_CLASS = "full"
ZERO_CLASS = "zero"


def newest_first() -> list[Column]:
    """Order that puts a product's newest row first.

    Greatest ``scraped_at`` (ISO text, so text order is time order); ties go to
    the smallest price, then the smallest title, then the remaining latest
    columns, NULL last each time. Rows equal on all of these are identical in
    every reported column.
    """
    rest = ["brand", "variant", "pack", "pack_count", "container", "sugar_class",
            "unit_price", "total_litres", "is_flavoured", "clubcard_price_text"]
    return ([F.col("scraped_at").desc_nulls_last(), F.col("base_price").asc_nulls_last(),
             F.col("title").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest])


def newest_per(df: DataFrame, keys: list[str] = PRODUCT_KEYS) -> DataFrame:
    """The newest row per key, by :func:`newest_first`."""
    w = Window.partitionBy(*keys).orderBy(*newest_first())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def ok_rows(history: DataFrame) -> DataFrame:
    """Rows of successful captures; the status test is exact and case-sensitive."""
    return history.where(F.col("status") == "OK")


def core_rows(history: DataFrame, need_unit_price: bool = True) -> DataFrame:
    """OK rows of unflavoured products (NULL flag excluded), optionally with a price per litre."""
    df = ok_rows(history).where(F.col("is_flavoured") == F.lit(False))
    if need_unit_price:
        df = df.where(F.col("unit_price").isNotNull())
    return df


def latest_order() -> list[Column]:
    return [F.col("sugar_class").asc_nulls_last(), F.col("unit_price").asc_nulls_last(),
            F.col("retailer").asc_nulls_last(), F.col("product_id").asc_nulls_last()]


def latest_prices(history: DataFrame, sort: bool = True) -> DataFrame:
    """Newest OK row of every product at every retailer; products never expire."""
    df = newest_per(ok_rows(history)).select(*LATEST_COLUMNS)
    return df.orderBy(*latest_order()) if sort else df


def latest_eligible(history: DataFrame) -> DataFrame:
    """Each product's newest core row that has a price per litre.

    Filtering comes first, so a product whose newest row lacks a price per
    litre contributes an older row.
    """
    return newest_per(core_rows(history, need_unit_price=True))


def _side_sums(sugar: Column, price_cents: Column) -> list[Column]:
    full = sugar == FULL_CLASS
    zero = sugar == ZERO_CLASS
    return [
        F.sum(F.when(full, price_cents)).alias("_sum_full"),
        F.count(F.when(full, price_cents)).alias("_n_full"),
        F.sum(F.when(zero, price_cents)).alias("_sum_zero"),
        F.count(F.when(zero, price_cents)).alias("_n_zero"),
    ]


def format_sums(latest: DataFrame, keys: list[str]) -> DataFrame:
    """Cent sums and counts of each side per group of latest eligible rows."""
    return latest.groupBy(*keys).agg(*_side_sums(F.col("sugar_class"), cents(F.col("unit_price"))))


def format_averages(history: DataFrame) -> DataFrame:
    """Unrounded mean price per litre of each side per format; diet rows count on neither."""
    sums = format_sums(latest_eligible(history), FORMAT_KEYS)
    return sums.select(*FORMAT_KEYS,
                       exact_mean(F.col("_sum_full"), F.col("_n_full")).alias("full_per_litre"),
                       exact_mean(F.col("_sum_zero"), F.col("_n_zero")).alias("zero_per_litre"))


def spread_columns() -> list[Column]:
    sf, nf, sz, nz = (F.col(c) for c in ("_sum_full", "_n_full", "_sum_zero", "_n_zero"))
    return [
        rounded_mean(sf, nf).alias("full_per_litre"),
        rounded_mean(sz, nz).alias("zero_per_litre"),
        rounded_gap(sf, nf, sz, nz).alias("spread_per_litre"),
        rounded_gap_pct(sf, nf, sz, nz).alias("spread_pct"),
    ]


def spread_from_sums(sums: DataFrame, keys: list[str]) -> DataFrame:
    paired = sums.where((F.col("_n_full") > 0) & (F.col("_n_zero") > 0))
    return paired.select(*keys, *spread_columns())


SPREAD_COLUMNS = FORMAT_KEYS + ["full_per_litre", "zero_per_litre", "spread_per_litre", "spread_pct"]


def spread_order() -> list[Column]:
    return [F.col("pack_count").asc_nulls_last(), F.col("pack").asc_nulls_last(),
            F.col("container").asc_nulls_last()]


def sugar_tax_spread(history: DataFrame, sort: bool = True) -> DataFrame:
    """Full-versus-zero gap per format, in euros per litre and in percent of the zero price."""
    df = spread_from_sums(format_sums(latest_eligible(history), FORMAT_KEYS), FORMAT_KEYS)
    return df.orderBy(*spread_order()) if sort else df


def retailer_spread(history: DataFrame) -> DataFrame:
    """The spread computed separately for every retailer and format."""
    keys = ["retailer"] + FORMAT_KEYS
    df = spread_from_sums(format_sums(latest_eligible(history), keys), keys)
    return df.orderBy(F.col("retailer").asc_nulls_last(), *spread_order())


def cross_retailer_comparison(history: DataFrame) -> DataFrame:
    """Latest prices per litre of each format and sugar class, retailer by retailer."""
    keys = FORMAT_KEYS + ["sugar_class", "retailer"]
    latest = latest_eligible(history)
    agg = latest.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("products"),
        F.sum(cents(F.col("unit_price"))).alias("_s"),
        F.count("unit_price").alias("_n"),
        F.min("unit_price").alias("min_per_litre"),
        F.max("unit_price").alias("max_per_litre"),
    )
    return agg.select(*keys, "products", exact_mean(F.col("_s"), F.col("_n")).alias("mean_per_litre"),
                      "min_per_litre", "max_per_litre")


def spread_by_day(history: DataFrame) -> DataFrame:
    """The spread as it stood at the end of every day that has an OK row.

    For a day D the spread uses, per product, the newest eligible row among
    rows with ``obs_date <= D``.
    """
    eligible = core_rows(history, need_unit_price=True)
    # Newest eligible row per product and day: bounded by days per product.
    day_best = newest_per(eligible, PRODUCT_KEYS + ["obs_date"])
    # Rank a product's day-best rows newest first; the state as of a day is the
    # best-ranked row among days up to it.
    w_rank = Window.partitionBy(*PRODUCT_KEYS).orderBy(*newest_first(), F.col("obs_date").asc())
    ranked = day_best.withColumn("_rank", F.row_number().over(w_rank))
    w_run = Window.partitionBy(*PRODUCT_KEYS).orderBy("obs_date").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranked.withColumn("_best", F.min("_rank").over(w_run))
    state = ranked.where(F.col("_rank") == F.col("_best"))  # days where the product's row changes
    w_next = Window.partitionBy(*PRODUCT_KEYS).orderBy("obs_date")
    state = state.withColumn("_until", F.lead("obs_date").over(w_next))
    side = F.col("sugar_class")
    c = cents(F.col("unit_price"))
    starts = state.select(*FORMAT_KEYS, F.col("obs_date").alias("_day"), side.alias("_side"),
                          c.alias("_c"), F.lit(1).alias("_k"))
    stops = state.where(F.col("_until").isNotNull()).select(
        *FORMAT_KEYS, F.col("_until").alias("_day"), side.alias("_side"), (-c).alias("_c"), F.lit(-1).alias("_k"))
    deltas = starts.unionByName(stops).groupBy(*FORMAT_KEYS, "_day").agg(
        F.sum(F.when(F.col("_side") == FULL_CLASS, F.col("_c")).otherwise(0)).alias("_dsf"),
        F.sum(F.when(F.col("_side") == FULL_CLASS, F.col("_k")).otherwise(0)).alias("_dnf"),
        F.sum(F.when(F.col("_side") == ZERO_CLASS, F.col("_c")).otherwise(0)).alias("_dsz"),
        F.sum(F.when(F.col("_side") == ZERO_CLASS, F.col("_k")).otherwise(0)).alias("_dnz"),
    )
    w_cum = Window.partitionBy(*FORMAT_KEYS).orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    cum = deltas.select(
        *FORMAT_KEYS, "_day",
        F.sum("_dsf").over(w_cum).alias("_sum_full"), F.sum("_dnf").over(w_cum).alias("_n_full"),
        F.sum("_dsz").over(w_cum).alias("_sum_zero"), F.sum("_dnz").over(w_cum).alias("_n_zero"),
        F.lead("_day").over(Window.partitionBy(*FORMAT_KEYS).orderBy("_day")).alias("_next"),
    ).where((F.col("_n_full") > 0) & (F.col("_n_zero") > 0))
    # Every day with an OK row is a reporting day; there is one per calendar day at most.
    days = ok_rows(history).select(F.col("obs_date").alias("as_of")).distinct()
    last_day = days.agg(F.max("as_of")).first()[0]
    if last_day is None:
        return joined_empty(history)
    span_end = F.coalesce(F.date_sub(F.col("_next"), 1), F.lit(last_day))
    expanded = cum.where(F.col("_day") <= span_end).withColumn(
        "as_of", F.explode(F.sequence(F.col("_day"), span_end)))
    joined = expanded.join(days, "as_of")
    return joined.select("as_of", *FORMAT_KEYS, *spread_columns())


def joined_empty(history: DataFrame) -> DataFrame:
    """An empty spread-by-day result with the right columns."""
    sums = format_sums(latest_eligible(history.limit(0)), FORMAT_KEYS)
    return sums.select(F.lit(None).cast("date").alias("as_of"), *FORMAT_KEYS, *spread_columns()).limit(0)


def trend_date(scraped_at: Column) -> Column:
    """The calendar date written in the first 10 characters of the capture time."""
    return F.substring(scraped_at, 1, 10).try_cast("date")


TREND_KEYS = ["date", "variant", "pack", "pack_count"]


def price_trend(history: DataFrame, sort: bool = True) -> DataFrame:
    """Mean shelf price and price per litre per day, variant, pack and count over core rows.

    Every stored row counts, so repeated rows and several runs on one day add
    weight. Retailers, containers and sugar classes are pooled.
    """
    core = core_rows(history, need_unit_price=False).withColumn("date", trend_date(F.col("scraped_at")))
    agg = core.groupBy(*TREND_KEYS).agg(
        F.sum(cents(F.col("base_price"))).alias("_sb"), F.count("base_price").alias("_nb"),
        F.sum(cents(F.col("unit_price"))).alias("_su"), F.count("unit_price").alias("_nu"),
    )
    df = agg.select(*TREND_KEYS, exact_mean(F.col("_sb"), F.col("_nb")).alias("base_price"),
                    exact_mean(F.col("_su"), F.col("_nu")).alias("price_per_litre"))
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in TREND_KEYS]) if sort else df


# ---------------------------------------------------------------------------
# SQL definitions of the results (DuckDB dialect) over tables named after the inputs. Tests run
# these against the same Parquet files and compare with the Spark results.

_NEWEST_FIRST_SQL = """scraped_at DESC NULLS LAST, base_price ASC NULLS LAST, title ASC NULLS LAST,
    brand ASC NULLS LAST, variant ASC NULLS LAST, pack ASC NULLS LAST, pack_count ASC NULLS LAST,
    container ASC NULLS LAST, sugar_class ASC NULLS LAST, unit_price ASC NULLS LAST,
    total_litres ASC NULLS LAST, is_flavoured ASC NULLS LAST, clubcard_price_text ASC NULLS LAST"""

LATEST_PRICES_SQL = f"""
SELECT retailer, product_id, brand, variant, pack, pack_count, container, sugar_class, base_price,
       unit_price, total_litres, is_flavoured, clubcard_price_text, scraped_at
FROM (SELECT *, row_number() OVER (PARTITION BY retailer, product_id ORDER BY {_NEWEST_FIRST_SQL}) AS rn
      FROM price_history WHERE status = 'OK')
WHERE rn = 1
ORDER BY sugar_class NULLS LAST, unit_price NULLS LAST, retailer, product_id
"""

_LATEST_ELIGIBLE_SQL = f"""
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY retailer, product_id ORDER BY {_NEWEST_FIRST_SQL}) AS rn
    FROM price_history
    WHERE status = 'OK' AND unit_price IS NOT NULL AND is_flavoured = false)
  WHERE rn = 1)"""


def _sums_sql(keys: str, source: str = "latest") -> str:
    return f"""
SELECT {keys},
  sum(CASE WHEN sugar_class = 'full' THEN CAST(round(unit_price * 100) AS BIGINT) END)::HUGEINT AS sf,
  count(CASE WHEN sugar_class = 'full' THEN unit_price END)::HUGEINT AS nf,
  sum(CASE WHEN sugar_class = 'zero' THEN CAST(round(unit_price * 100) AS BIGINT) END)::HUGEINT AS sz,
  count(CASE WHEN sugar_class = 'zero' THEN unit_price END)::HUGEINT AS nz
FROM {source} GROUP BY {keys}"""


# Half-away-from-zero rounding of num / den on exact integers (den > 0).
def _round_ratio_sql(num: str, den: str) -> str:
    return (f"(CASE WHEN ({num}) < 0 THEN -1 ELSE 1 END) * "
            f"((2 * abs({num}) + ({den})) // (2 * ({den})))")


_SPREAD_COLUMNS_SQL = f"""
  {_round_ratio_sql('sf', 'nf')} / 100.0 AS full_per_litre,
  {_round_ratio_sql('sz', 'nz')} / 100.0 AS zero_per_litre,
  {_round_ratio_sql('sf * nz - sz * nf', 'nf * nz')} / 100.0 AS spread_per_litre,
  CASE WHEN sz <> 0 THEN {_round_ratio_sql('1000 * (sf * nz - sz * nf)', 'nf * sz')} / 10.0 END AS spread_pct"""

FORMAT_AVERAGES_SQL = f"""
WITH {_LATEST_ELIGIBLE_SQL}, sums AS ({_sums_sql('pack, container, pack_count')})
SELECT pack, container, pack_count,
  CASE WHEN nf > 0 THEN sf::DOUBLE / (nf * 100)::DOUBLE END AS full_per_litre,
  CASE WHEN nz > 0 THEN sz::DOUBLE / (nz * 100)::DOUBLE END AS zero_per_litre
FROM sums
"""

SUGAR_TAX_SPREAD_SQL = f"""
WITH {_LATEST_ELIGIBLE_SQL}, sums AS ({_sums_sql('pack, container, pack_count')})
SELECT pack, container, pack_count, {_SPREAD_COLUMNS_SQL}
FROM sums WHERE nf > 0 AND nz > 0
ORDER BY pack_count, pack, container
"""

RETAILER_SPREAD_SQL = f"""
WITH {_LATEST_ELIGIBLE_SQL}, sums AS ({_sums_sql('retailer, pack, container, pack_count')})
SELECT retailer, pack, container, pack_count, {_SPREAD_COLUMNS_SQL}
FROM sums WHERE nf > 0 AND nz > 0
ORDER BY retailer, pack_count, pack, container
"""

CROSS_RETAILER_SQL = f"""
WITH {_LATEST_ELIGIBLE_SQL}
SELECT pack, container, pack_count, sugar_class, retailer, count(*) AS products,
  sum(CAST(round(unit_price * 100) AS BIGINT))::DOUBLE / (count(unit_price) * 100)::DOUBLE AS mean_per_litre,
  min(unit_price) AS min_per_litre, max(unit_price) AS max_per_litre
FROM latest GROUP BY ALL
"""

PRICE_TREND_SQL = """
SELECT CAST(substr(scraped_at, 1, 10) AS DATE) AS date, variant, pack, pack_count,
  CASE WHEN count(base_price) > 0 THEN
    sum(CAST(round(base_price * 100) AS BIGINT))::DOUBLE / (count(base_price) * 100)::DOUBLE END AS base_price,
  CASE WHEN count(unit_price) > 0 THEN
    sum(CAST(round(unit_price * 100) AS BIGINT))::DOUBLE / (count(unit_price) * 100)::DOUBLE END
    AS price_per_litre
FROM price_history
WHERE status = 'OK' AND is_flavoured = false
GROUP BY 1, 2, 3, 4
ORDER BY date NULLS LAST, variant NULLS LAST, pack NULLS LAST, pack_count NULLS LAST
"""

# Brute force: every reporting day joined with every eligible row up to it.
SPREAD_BY_DAY_SQL = f"""
WITH days AS (SELECT DISTINCT obs_date AS as_of FROM price_history WHERE status = 'OK'),
eligible AS (SELECT * FROM price_history
             WHERE status = 'OK' AND unit_price IS NOT NULL AND is_flavoured = false),
as_of_rows AS (
  SELECT * FROM (
    SELECT d.as_of, e.*, row_number() OVER (PARTITION BY d.as_of, e.retailer, e.product_id
                                           ORDER BY {_NEWEST_FIRST_SQL}) AS rn
    FROM days d JOIN eligible e ON e.obs_date <= d.as_of)
  WHERE rn = 1),
sums AS ({_sums_sql('as_of, pack, container, pack_count', 'as_of_rows')})
SELECT as_of, pack, container, pack_count, {_SPREAD_COLUMNS_SQL}
FROM sums WHERE nf > 0 AND nz > 0
"""

OK_ROWS_SQL = "SELECT * FROM price_history WHERE status = 'OK'"

CORE_ROWS_SQL = """
SELECT * FROM price_history WHERE status = 'OK' AND is_flavoured = false AND unit_price IS NOT NULL
"""
