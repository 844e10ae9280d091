"""Analyses of the observation history beyond the three headline reports.

Per-product series use windows partitioned by ``(retailer, product_id)`` after
collapsing repeated rows to one per run, so a partition holds one row per run
of that product: its size grows with the number of days, not with the data.
Everything else is a partially aggregated ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions import classify as C
from shelfwatch.functions import quantities as Q
from shelfwatch.functions.labels import name_pack
from shelfwatch.functions.text import WS, non_empty, remove_white_space
from shelfwatch.operators.prices import ok_rows
from shelfwatch.sources.tables import collapse_copies

PRODUCT_KEYS = ["retailer", "product_id"]


def one_per_run(history: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, once per (run_id, product_id).

    Stored rows equal in run_id and product_id are copies of each other, so
    the distinct projected rows are exactly one per run and product.
    """
    return collapse_copies(history, columns)


SERIES_COLUMNS = ["retailer", "product_id", "run_id", "scraped_at", "base_price", "clubcard_price_text"]


def _priced_series(history: DataFrame) -> DataFrame:
    return one_per_run(ok_rows(history).where(F.col("base_price").isNotNull()), SERIES_COLUMNS)


def _series_order() -> list[Column]:
    return [F.col("scraped_at").asc(), F.col("run_id").asc()]


def price_changes(history: DataFrame) -> DataFrame:
    """Every shelf-price change of every product with old and new price and relative change."""
    w = Window.partitionBy(*PRODUCT_KEYS).orderBy(*_series_order())
    df = _priced_series(history).withColumn("old_price", F.lag("base_price").over(w))
    changed = df.where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("base_price")))
    return changed.select(
        "retailer", "product_id", "run_id", "scraped_at", "old_price",
        F.col("base_price").alias("new_price"),
        F.when(F.col("old_price") != 0,
               F.lit(100.0) * (F.col("base_price") - F.col("old_price")) / F.col("old_price")).alias("change_pct"),
    )


def price_episodes(history: DataFrame) -> DataFrame:
    """Maximal stretches of consecutive observations at one unchanged shelf price."""
    w = Window.partitionBy(*PRODUCT_KEYS).orderBy(*_series_order())
    df = _priced_series(history)
    df = df.withColumn("_new", F.coalesce(F.lag("base_price").over(w) != F.col("base_price"), F.lit(True)))
    df = df.withColumn("_episode", F.sum(F.col("_new").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    agg = df.groupBy(*PRODUCT_KEYS, "_episode").agg(
        F.min(F.struct("scraped_at", "run_id", "base_price")).alias("_first"),
        F.max(F.struct("scraped_at", "run_id")).alias("_last"),
        F.count(F.lit(1)).alias("observations"),
        F.max(non_empty(F.col("clubcard_price_text"))).alias("promoted"),
    )
    return agg.select(
        *PRODUCT_KEYS, F.col("_first.run_id").alias("first_run_id"),
        F.col("_first.base_price").alias("base_price"),
        F.col("_first.scraped_at").alias("start_at"), F.col("_last.scraped_at").alias("end_at"),
        "observations", "promoted",
    )


def delisted_products(history: DataFrame, gap_days: int = 7) -> DataFrame:
    """Products last seen more than ``gap_days`` before their retailer's last captured day."""
    ok = ok_rows(history)
    last_day = ok.groupBy("retailer").agg(F.max("obs_date").alias("_last_day"))
    products = ok.groupBy(*PRODUCT_KEYS).agg(F.max(F.struct("scraped_at", "obs_date")).alias("_l"))
    df = products.join(last_day, "retailer").select(
        *PRODUCT_KEYS, F.col("_l.scraped_at").alias("last_seen"),
        F.datediff(F.col("_last_day"), F.col("_l.obs_date")).alias("days_absent"))
    return df.where(F.col("days_absent") > gap_days)


def promo_frequency(history: DataFrame) -> DataFrame:
    """How often each product is seen on promotion, repeated rows counted once."""
    df = one_per_run(ok_rows(history), SERIES_COLUMNS)
    agg = df.groupBy(*PRODUCT_KEYS).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_if(non_empty(F.col("clubcard_price_text"))).alias("promoted"),
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
    )
    return agg.select(*PRODUCT_KEYS, "observations", "promoted",
                      (F.col("promoted") / F.col("observations")).alias("promo_share"),
                      "first_seen", "last_seen")


def history_quality(history: DataFrame) -> DataFrame:
    """Defect profile per retailer and day: failures, missing values, zero prices, repeats, runs.

    Rows are first counted per (run_id, product_id), the unit of repetition. Nearly
    every row has its own, so rows are spread by it before they are counted: counting
    them where they are read would hold a whole part of the input in memory.
    """
    ok = F.col("status") == "OK"
    parts = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    per_row = history.repartition(parts, "run_id", "product_id").groupBy("retailer", "obs_date", "run_id", "product_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.count_if(ok).alias("_ok"),
        F.count_if(ok & F.col("unit_price").isNull()).alias("_null_unit"),
        F.count_if(ok & F.col("is_flavoured").isNull()).alias("_null_flag"),
        F.count_if(ok & (F.col("base_price") == 0)).alias("_zero"),
    )
    agg = per_row.groupBy("retailer", "obs_date").agg(
        F.sum("_copies").alias("rows"),
        F.sum("_ok").alias("ok_rows"),
        F.sum("_null_unit").alias("null_unit_price"),
        F.sum("_null_flag").alias("null_flavour"),
        F.sum("_zero").alias("zero_price"),
        F.count(F.lit(1)).alias("_distinct"),
        F.countDistinct("run_id").alias("runs"),
    )
    return agg.select(
        "retailer", "obs_date", "rows", "ok_rows", (F.col("rows") - F.col("ok_rows")).alias("failure_rows"),
        "null_unit_price", "null_flavour", "zero_price",
        (F.col("rows") - F.col("_distinct")).alias("repeated_rows"), "runs",
    )


def capture_instant(scraped_at: Column) -> Column:
    """The capture time as an instant; the text carries its own UTC offset."""
    return F.try_to_timestamp(scraped_at, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def late_loads(history: DataFrame, max_delay_hours: float = 24) -> DataFrame:
    """Runs loaded more than ``max_delay_hours`` after their last page was captured."""
    # Comparing texts needs sorted rows, so the few different times of a run are found by hashing first.
    times = history.groupBy("run_id", "retailer", "scraped_at").agg(F.min("ingested_at").alias("ingested_at"))
    runs = times.groupBy("run_id").agg(
        F.min("retailer").alias("retailer"),
        F.max("scraped_at").alias("captured_at"),
        F.min("ingested_at").alias("loaded_at"),
    )
    delay = (F.unix_micros(F.col("loaded_at")) - F.unix_micros(capture_instant(F.col("captured_at")))) \
        / F.lit(3_600_000_000.0)
    df = runs.withColumn("delay_hours", delay)
    return df.where(F.col("delay_hours") > max_delay_hours).select(
        "run_id", "retailer", "captured_at", "loaded_at", "delay_hours")


def pack_aliases(history: DataFrame) -> DataFrame:
    """Pack texts that differ only in case or spacing and so split comparable formats."""
    df = ok_rows(history).where(F.col("pack").isNotNull())
    df = df.withColumn("normalised", F.lower(remove_white_space(F.col("pack"))))
    agg = df.groupBy("normalised").agg(F.array_sort(F.collect_set("pack")).alias("packs"),
                                       F.count(F.lit(1)).alias("rows"))
    return agg.where(F.size("packs") >= 2)


AUDITED_COLUMNS = ["container", "is_flavoured", "pack", "pack_count", "sugar_class",
                   "total_litres", "unit_price", "variant"]


def _with_title_attributes(df: DataFrame) -> DataFrame:
    """Add each audited attribute that depends on the title alone, under ``_d_<name>``."""
    title = F.col("title")
    df = df.withColumn("_pack", name_pack(title))
    df = df.withColumns({
        "_d_pack": F.coalesce(F.nullif(F.col("_pack"), F.lit("")), F.lit("Unknown")),
        "_d_sugar_class": C.sugar_class(title),
        "_d_variant": C.variant(title),
        "_d_is_flavoured": C.is_flavoured(title),
        "_d_container": C.container(title, F.col("_pack")),
        "_d_pack_count": Q.pack_count(title),
        "_unit": Q.unit_litres(title),
    })
    return df.withColumn("_d_total_litres", Q.total_litres(F.col("_unit"), F.col("_d_pack_count")))


def _with_current_attributes(df: DataFrame) -> DataFrame:
    """Add each audited attribute as the current rules give it for title and price, under ``_d_<name>``."""
    df = df if "_d_total_litres" in df.columns else _with_title_attributes(df)
    return df.withColumn("_d_unit_price", Q.unit_price(F.col("base_price"), F.col("_d_total_litres")))


def enrichment_audit(history: DataFrame) -> DataFrame:
    """Stored rows whose derived attributes differ from what the current rules give."""
    columns = ["run_id", "product_id", "retailer", "title", "base_price", *AUDITED_COLUMNS]
    rows = ok_rows(history).where(F.col("title").isNotNull()).select(*columns)
    # A product keeps its title from run to run, so the rules read each title once.
    titles = _with_title_attributes(rows.select("title").distinct())
    df = _with_current_attributes(rows.join(titles, "title"))
    flags = [F.when(~F.col(c).eqNullSafe(F.col(f"_d_{c}")), F.lit(c)) for c in AUDITED_COLUMNS]
    names = F.filter(F.array(*flags), lambda x: x.isNotNull())
    # Only mismatching rows are brought together. Exploding instead of filtering on the names
    # keeps the optimizer from working out every rule again for the filter.
    wrong = df.select(*columns, F.explode(F.filter(F.array(names), lambda found: F.size(found) > 0)).alias("_names")).distinct()
    return wrong.groupBy("run_id", "product_id", "retailer").agg(
        F.array_sort(F.flatten(F.collect_list("_names"))).alias("mismatched"))


def reenriched(history: DataFrame) -> DataFrame:
    """Every stored row, with the derived attributes of titled OK rows as the current rules give them."""
    titled = (F.col("status") == "OK") & F.col("title").isNotNull()
    current = {c: F.when(titled, F.col(f"_d_{c}")).otherwise(F.col(c)) for c in AUDITED_COLUMNS}
    return _with_current_attributes(history).withColumns(current).select(*history.columns)


def approx_distinct_products(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products per retailer and day (HyperLogLog++, relative error ``rsd``)."""
    return ok_rows(history).groupBy("retailer", "obs_date").agg(
        F.approx_count_distinct("product_id", rsd).cast("double").alias("products_estimate"))


def approx_price_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of price per litre per format and sugar class.

    ``percentile_approx`` keeps a bounded sketch per group, so a large group
    never needs sorting in one task; the rank error is at most n / accuracy.
    """
    keys = ["pack", "container", "pack_count", "sugar_class"]
    df = ok_rows(history).where(F.col("unit_price").isNotNull())
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("unit_price", [0.1, 0.5, 0.9], accuracy).alias("_q"))
    return agg.select(*keys, "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p90"))


# Promotion badge texts: "was €x now €y", "N for €y", "Buy N Get M Free", "Member Price €y", "Half Price",
# "N% off", "€x off", "Save €x", "Save Nc".
_AMOUNT = r"([0-9]+(?:[.,][0-9]{1,2})?)"
WAS_NOW_PATTERN = rf"(?iU)was[{WS}]*€[{WS}]?{_AMOUNT}.*now[{WS}]*€[{WS}]?{_AMOUNT}"
MULTIBUY_PATTERN = rf"(?iU)([0-9]+)[{WS}]*for[{WS}]*€[{WS}]?{_AMOUNT}"
SAVE_CENTS_PATTERN = rf"(?iU)save[{WS}]*([0-9]+)[{WS}]*c\b"
PERCENT_PATTERN = rf"(?iU)([0-9]+(?:\.[0-9]+)?)[{WS}]*%[{WS}]*off"
BUY_GET_PATTERN = rf"(?iU)buy[{WS}]*([0-9]+)[{WS}]*get[{WS}]*([0-9]+)[{WS}]*free"
MEMBER_PATTERN = rf"(?iU)(?:member|club(?:card)?)[{WS}]*price[{WS}]*€[{WS}]?{_AMOUNT}"
HALF_PRICE_PATTERN = r"(?iU)half[\s-]*price"
EURO_OFF_PATTERN = rf"(?iU)€[{WS}]?{_AMOUNT}[{WS}]*off"
SAVE_AMOUNT_PATTERN = rf"(?iU)save[{WS}]*€[{WS}]?{_AMOUNT}"


def _amount(text: Column, pattern: str, group: int) -> Column:
    m = F.regexp_extract(text, pattern, group)
    return F.when(m != "", F.regexp_replace(m, ",", ".").try_cast("double"))


BADGE_AMOUNTS = ["multibuy_n", "multibuy_total", "was", "now", "pct", "paid", "free", "member", "euro_off", "cents_off"]


def _badge_amounts(texts: DataFrame) -> DataFrame:
    """The amounts that each badge text states, NULL where it has none of that form."""
    t = F.col("clubcard_price_text")
    amounts = [
        _amount(t, MULTIBUY_PATTERN, 1), _amount(t, MULTIBUY_PATTERN, 2),
        _amount(t, WAS_NOW_PATTERN, 1), _amount(t, WAS_NOW_PATTERN, 2),
        F.coalesce(_amount(t, PERCENT_PATTERN, 1), F.when(t.rlike(HALF_PRICE_PATTERN), F.lit(50.0))),
        _amount(t, BUY_GET_PATTERN, 1), _amount(t, BUY_GET_PATTERN, 2), _amount(t, MEMBER_PATTERN, 1),
        F.coalesce(_amount(t, EURO_OFF_PATTERN, 1), _amount(t, SAVE_AMOUNT_PATTERN, 1)),
        _amount(t, SAVE_CENTS_PATTERN, 1) / F.lit(100.0)]
    return texts.select(t, *[amount.alias(name) for name, amount in zip(BADGE_AMOUNTS, amounts)])


def promo_depth(history: DataFrame) -> DataFrame:
    """Discount depth of each promoted observation relative to its shelf price.

    The badge text is read as one of the common forms; the promotional price
    per unit is compared with the shelf price of the same row. ``depth`` is
    the fraction saved (0.25 = 25% off), from 0 to 1. It is NULL, with the
    cause in ``no_depth_reason``, when the text has no known form, the shelf
    price is missing or zero, or the offer does not fit the shelf price, as when
    a multibuy costs more for each unit.
    """
    promoted = ok_rows(history).where(non_empty(F.col("clubcard_price_text")))
    df = one_per_run(promoted, SERIES_COLUMNS)
    # Many observations share a badge text, so each text is read once.
    df = df.join(_badge_amounts(promoted.select("clubcard_price_text").distinct()), "clubcard_price_text")
    price = F.col("base_price")
    multibuy_n, multibuy_total, was, now, pct, paid, free, member, euro_off, cents_off = map(F.col, BADGE_AMOUNTS)
    kind = (F.when(was.isNotNull() & now.isNotNull(), F.lit("was_now"))
            .when(multibuy_n.isNotNull() & multibuy_total.isNotNull(), F.lit("multibuy"))
            .when(paid.isNotNull() & free.isNotNull(), F.lit("buy_get_free"))
            .when(member.isNotNull(), F.lit("member_price"))
            .when(pct.isNotNull(), F.lit("percent_off"))
            .when(euro_off.isNotNull(), F.lit("amount_off"))
            .when(cents_off.isNotNull(), F.lit("amount_off")))
    promo_unit_price = (F.when(kind == "was_now", now)
                        .when(kind == "multibuy", F.try_divide(multibuy_total, multibuy_n))
                        .when(kind == "buy_get_free", F.try_divide(price * paid, paid + free))
                        .when(kind == "member_price", member)
                        .when(kind == "percent_off", price * (F.lit(1.0) - pct / F.lit(100.0)))
                        .when(kind == "amount_off", price - F.coalesce(euro_off, cents_off)))
    list_price = F.when(kind == "was_now", was).otherwise(price)
    saved = F.when(list_price > 0, (list_price - promo_unit_price) / list_price)
    reason = (F.when(kind.isNull(), "unknown form").when(saved.isNull(), "no shelf price")
              .when(~saved.between(0, 1), "offer does not fit shelf price"))
    return df.select(
        "retailer", "product_id", "run_id", "scraped_at", "base_price",
        F.col("clubcard_price_text").alias("promo_text"), kind.alias("promo_kind"),
        F.round(promo_unit_price, 2).alias("promo_unit_price"), F.when(reason.isNull(), saved).alias("depth"),
        reason.alias("no_depth_reason"))


# ---------------------------------------------------------------------------
# SQL definitions of the results (DuckDB dialect) over tables named after the inputs.

_PRICED_SERIES_SQL = """
series AS (
  SELECT DISTINCT ON (retailer, product_id, run_id) *
  FROM price_history WHERE status = 'OK' AND base_price IS NOT NULL)"""

PRICE_CHANGES_SQL = f"""
WITH {_PRICED_SERIES_SQL},
lagged AS (SELECT *, lag(base_price) OVER (PARTITION BY retailer, product_id ORDER BY scraped_at, run_id)
                     AS old_price FROM series)
SELECT retailer, product_id, run_id, scraped_at, old_price, base_price AS new_price,
       CASE WHEN old_price <> 0 THEN 100.0 * (base_price - old_price) / old_price END AS change_pct
FROM lagged WHERE old_price IS NOT NULL AND old_price <> base_price
"""

PRICE_EPISODES_SQL = f"""
WITH {_PRICED_SERIES_SQL},
flagged AS (
  SELECT *, CASE WHEN lag(base_price) OVER w IS NULL OR lag(base_price) OVER w <> base_price
                 THEN 1 ELSE 0 END AS is_new
  FROM series WINDOW w AS (PARTITION BY retailer, product_id ORDER BY scraped_at, run_id)),
numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY retailer, product_id ORDER BY scraped_at, run_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
  FROM flagged)
SELECT retailer, product_id, arg_min(run_id, (scraped_at, run_id)) AS first_run_id,
       arg_min(base_price, (scraped_at, run_id)) AS base_price,
       min(scraped_at) AS start_at, max(scraped_at) AS end_at, count(*) AS observations,
       bool_or(coalesce(length(clubcard_price_text) > 0, false)) AS promoted
FROM numbered GROUP BY retailer, product_id, episode
"""

DELISTED_PRODUCTS_SQL = """
WITH ok AS (SELECT * FROM price_history WHERE status = 'OK'),
last_day AS (SELECT retailer, max(obs_date) AS last_day FROM ok GROUP BY retailer),
products AS (SELECT retailer, product_id, max(scraped_at) AS last_seen,
                    arg_max(obs_date, scraped_at) AS last_obs FROM ok GROUP BY retailer, product_id)
SELECT p.retailer, p.product_id, p.last_seen, CAST(l.last_day - p.last_obs AS INTEGER) AS days_absent
FROM products p JOIN last_day l USING (retailer)
WHERE l.last_day - p.last_obs > 7
"""

PACK_ALIASES_SQL = """
SELECT lower(regexp_replace(pack, '[\\s\\p{Z}]', '', 'g')) AS normalised,
       list_sort(list_distinct(list(pack))) AS packs, count(*) AS rows
FROM price_history WHERE status = 'OK' AND pack IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT pack) >= 2
"""

HISTORY_QUALITY_SQL = """
WITH stored AS (
  SELECT retailer, obs_date, count(*) AS rows,
         count(*) FILTER (WHERE status = 'OK') AS ok_rows,
         count(*) FILTER (WHERE status IS DISTINCT FROM 'OK') AS failure_rows,
         count(*) FILTER (WHERE status = 'OK' AND unit_price IS NULL) AS null_unit_price,
         count(*) FILTER (WHERE status = 'OK' AND is_flavoured IS NULL) AS null_flavour,
         count(*) FILTER (WHERE status = 'OK' AND base_price = 0) AS zero_price,
         count(DISTINCT run_id) AS runs
  FROM price_history GROUP BY ALL),
uniq AS (SELECT retailer, obs_date, count(*) AS distinct_rows
         FROM (SELECT DISTINCT * FROM price_history) GROUP BY ALL)
SELECT s.retailer, s.obs_date, rows, ok_rows, failure_rows, null_unit_price, null_flavour, zero_price,
       rows - distinct_rows AS repeated_rows, runs
FROM stored s JOIN uniq u ON s.retailer IS NOT DISTINCT FROM u.retailer
                         AND s.obs_date IS NOT DISTINCT FROM u.obs_date
"""

LATE_LOADS_SQL = """
WITH runs AS (
  SELECT run_id, min(retailer) AS retailer, max(scraped_at) AS captured_at, min(ingested_at) AS loaded_at
  FROM price_history GROUP BY run_id)
SELECT run_id, retailer, captured_at, loaded_at,
       (epoch_us(loaded_at) - epoch_us(CAST(captured_at AS TIMESTAMPTZ))) / 3600000000.0 AS delay_hours
FROM runs
WHERE (epoch_us(loaded_at) - epoch_us(CAST(captured_at AS TIMESTAMPTZ))) / 3600000000.0 > 24
"""

PROMO_FREQUENCY_SQL = """
WITH once AS (SELECT DISTINCT ON (run_id, product_id) * FROM price_history WHERE status = 'OK')
SELECT retailer, product_id, count(*) AS observations,
       count(*) FILTER (WHERE length(clubcard_price_text) > 0) AS promoted,
       (count(*) FILTER (WHERE length(clubcard_price_text) > 0))::DOUBLE / count(*) AS promo_share,
       min(scraped_at) AS first_seen, max(scraped_at) AS last_seen
FROM once GROUP BY retailer, product_id
"""
