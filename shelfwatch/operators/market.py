"""What prices do to a shopper: inflation, promotions worth having, and savings of larger packs.

Windows are partitioned by product, whose rows grow with the days observed, or
run over groups that were aggregated to months or pack sizes before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.text import non_empty
from shelfwatch.operators.history import PRODUCT_KEYS, one_per_run
from shelfwatch.operators.prices import LATEST_PRICES_SQL, latest_prices, ok_rows

INDEX_GROUP = ["market", "sugar_class"]
LINE = ["retailer", "brand", "variant", "sugar_class"]


def price_index(history: DataFrame) -> DataFrame:
    """Monthly shelf-price inflation per market and sugar class, from products compared with themselves.

    ``change`` is the geometric mean, over the products that were also priced in
    the group's previous month with any price, of the new monthly mean price
    divided by the old one. ``price_index`` chains the changes from 100, and
    is NULL from a month on in which no product can be compared.
    """
    priced = one_per_run(ok_rows(history).where("base_price > 0"),
                         [*INDEX_GROUP, *PRODUCT_KEYS, "run_id", "obs_date", "base_price"])
    monthly = priced.groupBy(*INDEX_GROUP, *PRODUCT_KEYS, F.trunc("obs_date", "month").alias("month")).agg(
        F.avg("base_price").alias("price"))
    product = Window.partitionBy(*INDEX_GROUP, *PRODUCT_KEYS).orderBy("month")
    steps = monthly.select(*INDEX_GROUP, "month", F.lag("month").over(product).alias("since"),
                           F.log(F.col("price") / F.lag("price").over(product)).alias("step"))
    by_step = steps.groupBy(*INDEX_GROUP, "month", "since").agg(
        F.count("*").alias("n"), F.sum("step").alias("total"))
    months = by_step.groupBy(*INDEX_GROUP, "month").agg(
        F.sum("n").alias("products"), F.collect_list(F.struct("since", "n", "total")).alias("steps"))

    group = Window.partitionBy(*INDEX_GROUP).orderBy("month")
    months = months.withColumn("before", F.lag("month").over(group))
    from_before = F.get(F.filter("steps", lambda s: s.since == F.col("before")), F.lit(0))
    months = months.withColumn("found", from_before).withColumn("log_change", F.col("found.total") / F.col("found.n"))
    so_far = group.rowsBetween(Window.unboundedPreceding, 0)
    broken = F.count_if(F.col("before").isNotNull() & F.col("log_change").isNull()).over(so_far) > 0
    chained = F.lit(100.0) * F.exp(F.coalesce(F.sum("log_change").over(so_far), F.lit(0.0)))
    return months.select(*INDEX_GROUP, "month", "products", F.coalesce("found.n", F.lit(0)).alias("matched"),
                         F.exp("log_change").alias("change"), F.when(~broken, chained).alias("price_index"))


def real_promotions(history: DataFrame, days: int = 30) -> DataFrame:
    """Every promotion with the lowest price of the product in the ``days`` before it began.

    A promotion is a maximal stretch of consecutive observations with a badge.
    ``real_cut`` is the fraction saved against that earlier price, negative when the
    promotion was dearer and NULL when the product was not seen in those days.
    """
    series = one_per_run(ok_rows(history).where("base_price > 0"),
                         [*PRODUCT_KEYS, "run_id", "scraped_at", "obs_date", "base_price", "clubcard_price_text"])
    in_order = Window.partitionBy(*PRODUCT_KEYS).orderBy("scraped_at", "run_id")
    earlier_days = Window.partitionBy(*PRODUCT_KEYS).orderBy(F.unix_date("obs_date")).rangeBetween(-days, -1)
    same_day = (Window.partitionBy(*PRODUCT_KEYS, "obs_date").orderBy("scraped_at", "run_id")
                .rowsBetween(Window.unboundedPreceding, -1))
    promoted = F.coalesce(non_empty(F.col("clubcard_price_text")), F.lit(False))
    marked = series.withColumns({
        "promoted": promoted,
        "prior_low": F.least(F.min("base_price").over(earlier_days), F.min("base_price").over(same_day)),
        # Rows of one promotion have the same number of rows without a badge before them.
        "stretch": F.count_if(~promoted).over(in_order.rowsBetween(Window.unboundedPreceding, 0))})
    found = marked.where("promoted").groupBy(*PRODUCT_KEYS, "stretch").agg(
        F.min(F.struct("scraped_at", "run_id", "prior_low")).alias("first"), F.max("scraped_at").alias("end_at"),
        F.count("*").alias("observations"), F.min("base_price").alias("promo_price"))
    return found.select(
        *PRODUCT_KEYS, F.col("first.run_id").alias("first_run_id"), F.col("first.scraped_at").alias("start_at"),
        "end_at", "observations", "promo_price", F.col("first.prior_low").alias("prior_low"),
        (1 - F.col("promo_price") / F.col("first.prior_low")).alias("real_cut"))


def pack_size_saving(history: DataFrame) -> DataFrame:
    """Latest price per litre of every product against the smallest pack of its line.

    A line is one retailer's products of equal brand, variant and sugar class.
    ``inverted`` marks a product for which a smaller pack is cheaper per litre.
    """
    products = latest_prices(history, sort=False).where("unit_price > 0 and total_litres > 0").select(
        "retailer", "product_id", "brand", "variant", "sugar_class", "total_litres", "unit_price")
    sizes = products.groupBy(*LINE, "total_litres").agg(F.min("unit_price").alias("lowest"))
    by_size = Window.partitionBy(*LINE).orderBy("total_litres")
    sizes = sizes.select(
        *LINE, "total_litres", F.first("lowest").over(by_size).alias("entry_unit_price"),
        F.min("lowest").over(by_size.rowsBetween(Window.unboundedPreceding, -1)).alias("lowest_smaller"))
    p, s = products.alias("p"), sizes.alias("s")
    same = F.lit(True)
    for c in [*LINE, "total_litres"]:
        same = same & F.col(f"p.{c}").eqNullSafe(F.col(f"s.{c}"))
    return p.join(s, same).select(
        "p.*", "entry_unit_price", (1 - F.col("unit_price") / F.col("entry_unit_price")).alias("saving"),
        F.coalesce(F.col("lowest_smaller") < F.col("unit_price"), F.lit(False)).alias("inverted"))


# ---------------------------------------------------------------------------
# SQL definitions of the results (DuckDB dialect) over tables named after the inputs.

_POSITIVE_SERIES_SQL = """
series AS (SELECT DISTINCT ON (run_id, product_id) * FROM price_history WHERE status = 'OK' AND base_price > 0)"""

PRICE_INDEX_SQL = f"""
WITH RECURSIVE {_POSITIVE_SERIES_SQL},
monthly AS (SELECT market, sugar_class, retailer, product_id, CAST(date_trunc('month', obs_date) AS DATE) AS month,
                   avg(base_price) AS price FROM series GROUP BY ALL),
listed AS (SELECT market, sugar_class, month, count(*) AS products,
                  row_number() OVER (PARTITION BY market, sugar_class ORDER BY month) AS no,
                  lag(month) OVER (PARTITION BY market, sugar_class ORDER BY month) AS before
           FROM monthly GROUP BY market, sugar_class, month),
compared AS (
  SELECT l.market, l.sugar_class, l.month, l.no, l.products, count(old.price) AS matched,
         exp(avg(ln(new.price / old.price))) AS change
  FROM listed l
  JOIN monthly new ON new.market IS NOT DISTINCT FROM l.market AND new.sugar_class IS NOT DISTINCT FROM l.sugar_class
                  AND new.month = l.month
  LEFT JOIN monthly old ON old.market IS NOT DISTINCT FROM l.market
                       AND old.sugar_class IS NOT DISTINCT FROM l.sugar_class AND old.month = l.before
                       AND old.retailer = new.retailer AND old.product_id = new.product_id
  GROUP BY ALL),
chained AS (
  SELECT *, CAST(100 AS DOUBLE) AS price_index FROM compared WHERE no = 1
  UNION ALL
  SELECT c.*, p.price_index * c.change FROM chained p JOIN compared c
    ON c.no = p.no + 1 AND c.market IS NOT DISTINCT FROM p.market AND c.sugar_class IS NOT DISTINCT FROM p.sugar_class)
SELECT market, sugar_class, month, products, matched, change, price_index FROM chained
"""

REAL_PROMOTIONS_SQL = f"""
WITH {_POSITIVE_SERIES_SQL},
numbered AS (SELECT *, coalesce(clubcard_price_text, '') <> '' AS promoted,
                    row_number() OVER (PARTITION BY retailer, product_id ORDER BY scraped_at, run_id) AS no FROM series),
stretches AS (SELECT *, no - row_number() OVER (PARTITION BY retailer, product_id ORDER BY no) AS stretch
              FROM numbered WHERE promoted),
promotions AS (SELECT retailer, product_id, min(no) AS no, arg_min(run_id, no) AS first_run_id,
                      min(scraped_at) AS start_at, max(scraped_at) AS end_at, arg_min(obs_date, no) AS first_day,
                      count(*) AS observations, min(base_price) AS promo_price
               FROM stretches GROUP BY retailer, product_id, stretch)
SELECT p.retailer, p.product_id, first_run_id, start_at, end_at, observations, promo_price,
       min(n.base_price) AS prior_low, 1 - min(promo_price) / min(n.base_price) AS real_cut
FROM promotions p LEFT JOIN numbered n ON n.retailer = p.retailer AND n.product_id = p.product_id
                                      AND n.no < p.no AND n.obs_date >= p.first_day - 30
GROUP BY ALL
"""

PACK_SIZE_SAVING_SQL = f"""
WITH latest AS (SELECT * FROM ({LATEST_PRICES_SQL}) WHERE unit_price > 0 AND total_litres > 0),
compared AS (
  SELECT p.retailer, p.product_id, p.brand, p.variant, p.sugar_class, p.total_litres, p.unit_price,
         min(o.unit_price) FILTER (WHERE o.total_litres < p.total_litres) AS lowest_smaller,
         min((o.total_litres, o.unit_price)) AS entry
  FROM latest p JOIN latest o ON (p.retailer, p.brand, p.variant, p.sugar_class)
                 IS NOT DISTINCT FROM (o.retailer, o.brand, o.variant, o.sugar_class)
  GROUP BY ALL)
SELECT * EXCLUDE (lowest_smaller, entry), entry[2] AS entry_unit_price, 1 - unit_price / entry[2] AS saving,
       coalesce(lowest_smaller < unit_price, false) AS inverted
FROM compared
"""
