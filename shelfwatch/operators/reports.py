"""Dashboard figures computed from the latest prices, the spread and the trend.

All inputs are already aggregated (products, formats or trend points), and
every figure here is a global aggregate with partial combining, a small
window over formats, or a distributed total-order position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.text import non_empty
from shelfwatch.operators.common import global_position
from shelfwatch.operators.prices import latest_order

TIMES = "×"  # multiplication sign used in pack labels, as in "12× 330 ml Can"


def _count_prefix(pack_count: Column, sep: str) -> Column:
    return F.when(pack_count > 1, F.concat(pack_count.cast("string"), F.lit(TIMES + sep))).otherwise(F.lit(""))


def format_label(pack_count: Column, pack: Column, container: Column) -> Column:
    """``12× 330 ml Can``: the count appears only for multipacks."""
    return F.concat(_count_prefix(pack_count, " "), pack, F.lit(" "), container)


def series_label(variant: Column, pack_count: Column, pack: Column) -> Column:
    """``Original 12×330 ml``: the count appears only for multipacks."""
    return F.concat(variant, F.lit(" "), _count_prefix(pack_count, ""), pack)


def kpis(latest: DataFrame, spread: DataFrame) -> DataFrame:
    """Products tracked, mean positive spread, widest spread, formats compared, promoted products."""
    l_agg = latest.agg(
        F.count(F.lit(1)).alias("skus"),
        F.count_if(non_empty(F.col("clubcard_price_text"))).alias("promoted_skus"))
    s_agg = spread.agg(
        F.avg(F.when(F.col("spread_pct") > 0, F.col("spread_pct"))).alias("avg_positive_spread"),
        F.max("spread_pct").alias("max_spread"),
        F.count(F.lit(1)).alias("formats"))
    # Both sides are single-row global aggregates; an inner join on a constant pairs them.
    joined = l_agg.withColumn("_one", F.lit(1)).join(s_agg.withColumn("_one", F.lit(1)), "_one")
    return joined.select("skus", "avg_positive_spread", "max_spread", "formats", "promoted_skus")


def freshness(latest: DataFrame) -> DataFrame:
    """Products tracked and the capture time of the first row in latest-price order.

    The dashboard shows that first row's time, which need not be the newest;
    the newest time is reported alongside.
    """
    key = F.struct(*_null_last_key())
    agg = latest.agg(
        F.count(F.lit(1)).alias("skus_tracked"),
        F.min_by("scraped_at", key).alias("last_observation"),
        F.max("scraped_at").alias("newest_observation"))
    return agg.select("skus_tracked", "last_observation",
                      F.substring("last_observation", 1, 10).alias("last_updated"),
                      "newest_observation")


def _order_cols() -> list[Column]:
    return [F.col(c) for c in ("sugar_class", "unit_price", "retailer", "product_id")]


def _null_last_key() -> list[Column]:
    """Struct fields that sort like the latest-price order (NULL last) under ``min``."""
    fields = []
    for i, c in enumerate(_order_cols()):
        fields.append(c.isNull().alias(f"_n{i}"))
        fields.append(c.alias(f"_v{i}"))
    return fields


def trend_coverage(trend: DataFrame) -> DataFrame:
    """Days covered, whether a chart can be drawn, date range and shelf-price range."""
    agg = trend.agg(
        F.countDistinct("date").alias("days"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.min("base_price").alias("min_base_price"), F.max("base_price").alias("max_base_price"))
    return agg.select("days", (F.col("days") >= 2).alias("ready"), "first_date", "last_date",
                      "min_base_price", "max_base_price")


def trend_series(trend: DataFrame, min_days: int = 2) -> DataFrame:
    """One labelled, date-ordered series of (date, base_price) points per product format.

    A series holds one point per trend row of its label, so its length is
    bounded by the number of days. Empty when the trend covers fewer than
    ``min_days`` days.
    """
    n_days = trend.agg(F.countDistinct("date")).first()[0]
    labelled = trend.withColumn("label", series_label(F.col("variant"), F.col("pack_count"), F.col("pack")))
    grouped = labelled.groupBy("label").agg(
        F.array_sort(F.collect_list(F.struct("date", "base_price"))).alias("points"))
    out = grouped.select("label", "points", F.size("points").alias("n_points"))
    return out if n_days >= min_days else out.limit(0)


def spread_ranking(spread: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Formats by descending spread with a label, a positive flag and a relative bar size.

    Formats grow with the pack texts, so ranks are positions in a distributed order.
    """
    pct0 = F.coalesce(F.col("spread_pct"), F.lit(0.0))
    ranked = global_position(spread, [pct0.desc(), F.col("pack_count").asc_nulls_last(), F.col("pack").asc_nulls_last(),
                                      F.col("container").asc_nulls_last()], "rank")
    largest = ranked.agg(F.max(F.abs(pct0))).first()[0] or 0.0
    return ranked.select(
        "pack", "container", "pack_count", "full_per_litre", "zero_per_litre", "spread_per_litre",
        "spread_pct",
        format_label(F.col("pack_count"), F.col("pack"), F.col("container")).alias("label"),
        F.coalesce(F.col("spread_pct") > threshold, F.lit(False)).alias("positive"),
        (F.abs(pct0) / F.lit(max(largest, 1.0))).alias("relative_size"),
        "rank",
    )


def price_ladder(latest: DataFrame) -> DataFrame:
    """Unflavoured full and zero products with a price per litre, largest pack first.

    The rank is a distributed total-order position, since the number of
    products grows with the data.
    """
    kept = latest.where(F.col("unit_price").isNotNull()
                        & F.col("sugar_class").isin("full", "zero")
                        & ~F.coalesce(F.col("is_flavoured"), F.lit(False)))
    order = [F.coalesce(F.col("total_litres"), F.lit(0.0)).desc()] + latest_order()
    ranked = global_position(kept, order, "rank")
    label = series_label(F.col("variant"), F.col("pack_count"), F.col("pack"))
    return ranked.select("retailer", "product_id", "rank", label.alias("label"), "sugar_class",
                         "unit_price", "total_litres")


# ---------------------------------------------------------------------------
# SQL definitions of the results (DuckDB dialect) over tables named after the inputs.

def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes)


def _latest_cte() -> str:
    from shelfwatch.operators.prices import LATEST_PRICES_SQL
    return f"current AS ({LATEST_PRICES_SQL.split('ORDER BY sugar_class')[0]})"


def _spread_cte() -> str:
    from shelfwatch.operators.prices import SUGAR_TAX_SPREAD_SQL
    body = SUGAR_TAX_SPREAD_SQL.strip()
    assert body.startswith("WITH ")
    inner = body[len("WITH "):].split("ORDER BY pack_count")[0]
    ctes, _, select = inner.rpartition("\nSELECT")
    return ctes + ",\nspread AS (SELECT" + select + ")"


KPIS_SQL = _with(_latest_cte(), _spread_cte()) + """
SELECT (SELECT count(*) FROM current) AS skus,
       (SELECT avg(spread_pct) FILTER (WHERE spread_pct > 0) FROM spread) AS avg_positive_spread,
       (SELECT max(spread_pct) FROM spread) AS max_spread,
       (SELECT count(*) FROM spread) AS formats,
       (SELECT count(*) FILTER (WHERE length(clubcard_price_text) > 0) FROM current) AS promoted_skus
"""

FRESHNESS_SQL = _with(_latest_cte()) + """,
first_row AS (SELECT scraped_at FROM current
              ORDER BY sugar_class NULLS LAST, unit_price NULLS LAST, retailer, product_id LIMIT 1)
SELECT (SELECT count(*) FROM current) AS skus_tracked,
       (SELECT scraped_at FROM first_row) AS last_observation,
       substr((SELECT scraped_at FROM first_row), 1, 10) AS last_updated,
       (SELECT max(scraped_at) FROM current) AS newest_observation
"""


def _trend_cte() -> str:
    from shelfwatch.operators.prices import PRICE_TREND_SQL
    return f"trend AS ({PRICE_TREND_SQL.split('ORDER BY date')[0]})"


TREND_COVERAGE_SQL = _with(_trend_cte()) + """
SELECT count(DISTINCT date) AS days, count(DISTINCT date) >= 2 AS ready, min(date) AS first_date,
       max(date) AS last_date, min(base_price) AS min_base_price, max(base_price) AS max_base_price
FROM trend
"""

SPREAD_RANKING_SQL = _with(_spread_cte()) + """
SELECT pack, container, pack_count, full_per_litre, zero_per_litre, spread_per_litre, spread_pct,
       CASE WHEN pack_count > 1 THEN pack_count::VARCHAR || '× ' ELSE '' END || pack || ' ' || container AS label,
       coalesce(spread_pct > 0.05, false) AS positive,
       abs(coalesce(spread_pct, 0)) / greatest(max(abs(coalesce(spread_pct, 0))) OVER (), 1) AS relative_size,
       CAST(row_number() OVER (ORDER BY coalesce(spread_pct, 0) DESC, pack_count, pack, container) AS INTEGER)
         AS rank
FROM spread
"""

PRICE_LADDER_SQL = _with(_latest_cte()) + """
SELECT retailer, product_id,
       CAST(row_number() OVER (ORDER BY coalesce(total_litres, 0) DESC, sugar_class NULLS LAST,
                                        unit_price NULLS LAST, retailer, product_id) AS INTEGER) AS rank,
       variant || ' ' || CASE WHEN pack_count > 1 THEN pack_count::VARCHAR || '×' ELSE '' END || pack AS label,
       sugar_class, unit_price, total_litres
FROM current
WHERE unit_price IS NOT NULL AND sugar_class IN ('full', 'zero') AND NOT coalesce(is_flavoured, false)
"""
