"""Retailers against each other: the same product elsewhere, who moves prices first, and price levels."""

from __future__ import annotations

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.money import cents, exact_mean
from shelfwatch.functions.text import non_empty, strip
from shelfwatch.operators.history import PRODUCT_KEYS
from shelfwatch.operators.prices import LATEST_PRICES_SQL, latest_prices, newest_per, ok_rows
from shelfwatch.session import cut_lineage

FIT = ["sugar_class", "variant", "container", "pack_count", "total_litres"]
"""Attributes that are equal on packs of the same product."""
LINE = ["brand", *FIT]


def _filled(columns: list[str]) -> Column:
    return F.expr(" and ".join(f"{c} is not null" for c in columns))


MATCHES = ("retailer_a string, product_a string, retailer_b string, product_b string, similarity double, "
           "unit_price_a double, unit_price_b double")


def _one_to_one(rows: pd.DataFrame) -> pd.DataFrame:
    """Pair one retailer's products with those of each other retailer.

    The most similar products go first, then the smallest names, and products that are
    paired already are passed over. A row links two titles and lists the products of each,
    so products of one title are never compared one by one.
    """
    shops = defaultdict(lambda: ({}, {}, defaultdict(lambda: defaultdict(list))))
    for row in rows.itertuples(index=False):
        free_a, free_b, levels = shops[row.retailer_b]
        # The smallest name comes last, where it is taken from.
        if row.title_a not in free_a:
            free_a[row.title_a] = sorted(zip(row.products_a, row.prices_a), reverse=True)
        if row.title_b not in free_b:
            free_b[row.title_b] = sorted(zip(row.products_b, row.prices_b), reverse=True)
        levels[row.similarity][row.title_a].append(row.title_b)
    kept = []
    for retailer_b, (free_a, free_b, levels) in shops.items():
        for similarity in sorted(levels, reverse=True):
            partners = levels[similarity]
            waiting = [(free_a[title][-1][0], title) for title in partners if free_a[title]]
            heapq.heapify(waiting)
            while waiting:
                title = waiting[0][1]
                open_b = [free_b[other] for other in partners[title] if free_b[other]]
                if not open_b:
                    heapq.heappop(waiting)
                    continue
                product_a, price_a = free_a[title].pop()
                product_b, price_b = min(open_b, key=lambda products: products[-1][0]).pop()
                kept.append((rows.retailer_a.iloc[0], product_a, retailer_b, product_b, similarity, price_a, price_b))
                if free_a[title]:
                    heapq.heapreplace(waiting, (free_a[title][-1][0], title))
                else:
                    heapq.heappop(waiting)
    return pd.DataFrame(kept, columns=[column.split()[0] for column in MATCHES.split(", ")])


def _similar_titles(titles: DataFrame, min_similarity: float) -> DataFrame:
    """Every two titles that fit and share enough words, in both orders, each also with itself.

    Two such titles have one of their rarest words in common, so only those that share one are compared.
    """
    each = titles.select("title", F.explode("words").alias("word"))
    ranked = each.join(each.groupBy("word").agg(F.count("*").alias("n")), "word").groupBy("title").agg(
        F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked"))
    shared_at_least = F.ceil(F.size("ranked") * min_similarity - 1e-9)
    rarest = F.slice(F.col("ranked.word"), F.lit(1), (F.size("ranked") - shared_at_least + 1).cast("int"))
    keyed = titles.join(ranked, "title").withColumn("word", F.explode(rarest))
    a, b = (keyed.select(*FIT, "word", *[F.col(c).alias(f"{c}_{side}") for c in ("title", "brand", "words")]) for side in "ab")
    fits = F.coalesce(F.col("brand_a") == F.col("brand_b"), F.lit(True))
    similarity = F.size(F.array_intersect("words_a", "words_b")) / F.size(F.array_union("words_a", "words_b"))
    return (a.join(b, [*FIT, "word"]).where(fits).withColumn("similarity", similarity).where(F.col("similarity") >= min_similarity)
            .select(*FIT, "title_a", "title_b", "similarity").distinct())


def product_matches(history: DataFrame, min_similarity: float = 0.85) -> DataFrame:
    """The same product at different retailers, one to one, with its latest prices per litre.

    Products match if their attributes are equal, their brands don't contradict each
    other and their titles share at least ``min_similarity`` of their distinct words.
    Titles are compared once each, however many products carry them.
    """
    latest = newest_per(ok_rows(history)).where(_filled(["title", "unit_price", *FIT]))
    runs = F.regexp_extract_all("title", F.lit(r"\p{L}+|\p{Nd}+"), F.lit(0))
    brand = F.lower(strip(F.nullif("brand", F.lit("Unknown"))))
    rows = cut_lineage(latest.select("retailer", "product_id", "unit_price", *FIT, brand.alias("brand"),
                                     F.array_sort(F.array_distinct(F.transform(runs, F.lower))).alias("words")), "products")
    alike = [*FIT, "brand", "words"]
    titles = cut_lineage(rows.select(*alike).distinct().withColumn("title", F.monotonically_increasing_id()), "titles")
    same = [rows[c].eqNullSafe(titles[c]) for c in alike]
    held = cut_lineage(rows.join(titles, same).groupBy("retailer", "title").agg(
        F.collect_list(F.struct("product_id", "unit_price")).alias("held")), "held-titles")
    a, b = (held.select(F.col("retailer").alias(f"retailer_{side}"), F.col("title").alias(f"title_{side}"),
                        F.col("held.product_id").alias(f"products_{side}"), F.col("held.unit_price").alias(f"prices_{side}")) for side in "ab")
    met = _similar_titles(titles, min_similarity).join(a, "title_a").join(b, "title_b").where("retailer_a < retailer_b")
    return met.groupBy("retailer_a", *FIT).applyInPandas(_one_to_one, MATCHES)


def price_leadership(history: DataFrame, retailers: DataFrame, max_days: int = 14) -> DataFrame:
    """For each two retailers of a market, how often one follows the other's price moves, and after how many days.

    A move is a retailer's changing any price of a product line up or down on a day, promotions
    aside. It is followed if the other retailer moves the line the same way within ``max_days``
    days. Moves meet only the competitors that sell the line, each with its few days of moves.
    """
    # Copies of a row have its price and its place in the series, so they add no change.
    rows = ok_rows(history).where((F.col("base_price") > 0) & ~non_empty(F.col("clubcard_price_text")))
    before = F.lag("base_price").over(Window.partitionBy(*PRODUCT_KEYS).orderBy("scraped_at", "run_id"))
    moves = (rows.withColumn("direction", F.signum(F.col("base_price") - before)).where("direction <> 0").where(_filled(LINE))
             .select("retailer", *LINE, "direction", "obs_date").distinct())
    moves = cut_lineage(moves, "price-moves")
    markets = retailers.select("retailer", "market")
    sold = rows.where(_filled(LINE)).select("retailer", *LINE).distinct().join(markets, "retailer").withColumnRenamed("retailer", "follower")
    answers = moves.groupBy(F.col("retailer").alias("follower"), *LINE, "direction").agg(F.collect_set("obs_date").alias("days"))
    met = (moves.join(markets, "retailer").withColumnRenamed("retailer", "leader").join(sold, ["market", *LINE]).where("leader <> follower")
           .join(answers, ["follower", *LINE, "direction"], "left"))
    lag = F.datediff(F.array_min(F.filter("days", lambda day: day > F.col("obs_date"))), "obs_date")
    in_time = F.when(lag <= max_days, lag)
    return met.groupBy("leader", "follower").agg(F.count("*").alias("moves"), F.count(in_time).alias("followed"), F.avg(in_time).alias("mean_lag_days"))


DIMENSIONS = {"market": ["market"], "retailer": ["retailer"], "sugar_class": ["sugar_class"], "format": ["pack", "container", "pack_count"]}


def price_levels(history: DataFrame, retailers: DataFrame) -> DataFrame:
    """Mean latest price per litre by market, retailer, sugar class and format, with every subtotal.

    ``grouped_by`` names the dimensions of a row, which tells a missing value from a subtotal.
    """
    rows = latest_prices(history, sort=False).where("unit_price is not null").join(retailers.select("retailer", "market"), "retailer", "left")
    columns = [c for group in DIMENSIONS.values() for c in group]
    sets = [[]]
    for group in DIMENSIONS.values():
        sets += [[*chosen, *group] for chosen in sets]
    named = [F.when(F.grouping(group[0]) == 0, F.lit(name)) for name, group in DIMENSIONS.items()]
    price = cents(F.col("unit_price"))
    levels = rows.groupingSets([[F.col(c) for c in chosen] for chosen in sets], *columns).agg(
        F.array_compact(F.array(*named)).alias("grouped_by"), F.count("*").alias("products"), F.sum(price).alias("total"),
        F.min("unit_price").alias("min_per_litre"), F.max("unit_price").alias("max_per_litre")).where("products > 0")
    return levels.select("grouped_by", *columns, "products", exact_mean(F.col("total"), F.col("products")).alias("mean_per_litre"),
                         "min_per_litre", "max_per_litre")


# SQL definitions of the results (DuckDB dialect) over tables named after the inputs.
PRICE_LEVELS_SQL = f"""
WITH l AS (SELECT l.*, r.market FROM ({LATEST_PRICES_SQL}) l LEFT JOIN retailers r USING (retailer) WHERE unit_price IS NOT NULL)
SELECT list_filter([CASE WHEN grouping(market) = 0 THEN 'market' END, CASE WHEN grouping(retailer) = 0 THEN 'retailer' END,
                    CASE WHEN grouping(sugar_class) = 0 THEN 'sugar_class' END, CASE WHEN grouping(pack) = 0 THEN 'format' END],
                   lambda x: x IS NOT NULL) AS grouped_by,
       market, retailer, sugar_class, pack, container, pack_count, count(*) AS products,
       sum(CAST(round(unit_price * 100) AS BIGINT)) / 100.0 / count(*) AS mean_per_litre,
       min(unit_price) AS min_per_litre, max(unit_price) AS max_per_litre
FROM l GROUP BY CUBE (market, retailer, sugar_class, (pack, container, pack_count)) HAVING count(*) > 0
"""

PRICE_LEADERSHIP_SQL = """
WITH rows AS (SELECT DISTINCT * EXCLUDE (ingested_at) FROM price_history
              WHERE status = 'OK' AND base_price > 0 AND coalesce(clubcard_price_text, '') = ''),
lines AS (SELECT *, CASE WHEN brand IS NOT NULL AND variant IS NOT NULL AND sugar_class IS NOT NULL AND container IS NOT NULL
                          AND pack_count IS NOT NULL AND total_litres IS NOT NULL
                         THEN (brand, variant, sugar_class, container, pack_count, total_litres) END AS line,
                 lag(base_price) OVER (PARTITION BY retailer, product_id ORDER BY scraped_at, run_id) AS old_price FROM rows),
moves AS (SELECT DISTINCT retailer, line, obs_date, base_price > old_price AS up FROM lines
          WHERE old_price <> base_price AND line IS NOT NULL),
met AS (SELECT m.retailer AS leader, s.retailer AS follower,
               (SELECT min(f.obs_date) FROM moves f WHERE f.retailer = s.retailer AND f.line = m.line AND f.up = m.up
                AND f.obs_date > m.obs_date) - m.obs_date AS lag
        FROM moves m JOIN retailers a ON a.retailer = m.retailer
        JOIN (SELECT DISTINCT retailer, line FROM lines WHERE line IS NOT NULL) s ON s.line = m.line AND s.retailer <> m.retailer
        JOIN retailers b ON b.retailer = s.retailer AND b.market = a.market)
SELECT leader, follower, count(*) AS moves, count(*) FILTER (lag <= 14) AS followed,
       avg(lag) FILTER (lag <= 14) AS mean_lag_days
FROM met GROUP BY ALL
"""
