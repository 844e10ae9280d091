"""How each product's price and promotions run over time: lasting price levels and promotion cycles.

The days and runs of one product fit into one task, however large the history
is, so both jobs bring a product's series together in one row and settle it there.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.money import cents
from shelfwatch.functions.text import non_empty
from shelfwatch.operators.history import PRODUCT_KEYS, one_per_run
from shelfwatch.operators.prices import ok_rows

SHORTEST_CYCLE, LONGEST_CYCLE = 7, 56
LEAST_PAIRS = 14


def lower_median(values: np.ndarray) -> int:
    return int(np.sort(values)[(len(values) - 1) // 2])


def level_starts(prices: np.ndarray, penalty: Fraction) -> list[int]:
    """Where the levels of a series of cents begin, at the least total cost.

    A level costs its distances from its median, and ``penalty`` times the median
    of the series. Of equal costs the fewest levels win, then the longest first
    level, and so on. It never pays to cut between equal prices, so whole stretches
    of one price are placed. The median is the price with the least sum of
    distances, which running sums give for every price and stretch at once.
    """
    starts = np.flatnonzero(np.r_[True, prices[1:] != prices[:-1]])
    stretch, times, n = prices[starts], np.diff(np.r_[starts, len(prices)]), len(starts)
    away = np.abs(np.unique(prices)[:, None] - stretch) * times * penalty.denominator
    until = np.concatenate([np.zeros((len(away), 1), np.int64), np.cumsum(away, axis=1)], axis=1)
    level = lower_median(prices) * penalty.numerator
    # Costs are scaled so that the number of levels fits in below them and settles ties.
    best, following = np.zeros(n + 1, np.int64), np.zeros(n, np.int64)
    for i in range(n - 1, -1, -1):
        cost = ((until[:, i + 1:] - until[:, i:i + 1]).min(axis=0) + level) * (n + 1) + 1 + best[i + 1:]
        following[i] = n - np.argmin(cost[::-1])
        best[i] = cost.min()
    found, i = [], 0
    while i < n:
        found.append(int(starts[i]))
        i = following[i]
    return found


def price_shifts(history: DataFrame, penalty: float = 1) -> DataFrame:
    """The lasting price levels of each product; short promotions stay inside their level.

    A new level starts only if that brings the prices closer to their levels by more
    than ``penalty`` times the product's median price, summed over its observations.
    """
    weight = Fraction(str(penalty))

    def levels(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for product in frame.itertuples(index=False):
                starts, price = level_starts(product.cents, weight), None
                for number, (a, b) in enumerate(zip(starts, [*starts[1:], len(product.cents)]), 1):
                    before, price = price, lower_median(product.cents[a:b]) / 100
                    found.append((product.retailer, product.product_id, number, product.run_id[a], product.scraped_at[a],
                                  product.scraped_at[b - 1], b - a, price, None if before is None else price / before - 1))
            yield pd.DataFrame(found, columns=["retailer", "product_id", "level_no", "first_run_id", "start_at", "end_at",
                                               "observations", "level_price", "change"])

    rows = one_per_run(ok_rows(history).where("base_price > 0"), [*PRODUCT_KEYS, "run_id", "scraped_at", "base_price"])
    observed = F.struct("scraped_at", "run_id", cents(F.col("base_price")).cast("long").alias("cents"))
    series = rows.groupBy(*PRODUCT_KEYS).agg(F.array_sort(F.collect_list(observed)).alias("series"))
    return series.select(*PRODUCT_KEYS, "series.scraped_at", "series.run_id", "series.cents").mapInPandas(
        levels, "retailer string, product_id string, level_no int, first_run_id long, start_at string, end_at string, "
                "observations long, level_price double, change double")


def strongest_cycle(days: np.ndarray, promoted: np.ndarray) -> tuple[int, float, int] | None:
    """The distance in days at which promotion repeats best, with its correlation and number of pairs of days."""
    known, on = np.zeros((2, int(days.max() - days.min()) + 1), np.int64)
    known[days - days.min()], on[days - days.min()] = 1, promoted
    best = None
    for cycle in range(SHORTEST_CYCLE, min(LONGEST_CYCLE, len(known) - 1) + 1):
        n = int(known[:-cycle] @ known[cycle:])
        earlier, later, both = int(on[:-cycle] @ known[cycle:]), int(known[:-cycle] @ on[cycle:]), int(on[:-cycle] @ on[cycle:])
        spread = earlier * (n - earlier) * later * (n - later)
        if n >= LEAST_PAIRS and spread:
            strength = round((n * both - earlier * later) / spread ** 0.5, 6)
            if best is None or strength > best[1]:
                best = cycle, strength, n
    return best


def promotion_cycles(history: DataFrame) -> DataFrame:
    """How regularly each product is promoted, and when its next promotion is due.

    The cycle is the number of days, from one to eight weeks, after which being on
    promotion or not repeats most reliably. Products never or always promoted, and
    those with few known days, have none and are left out.
    """
    def cycles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(product.retailer, product.product_id, *cycle, product.day[product.promoted == 1].max(), product.day.max())
                     for product in frame.itertuples(index=False) if (cycle := strongest_cycle(product.day, product.promoted))]
            yield pd.DataFrame(found, columns=["retailer", "product_id", "cycle_days", "strength", "pairs", "last_promoted", "last_known"])

    days = ok_rows(history).groupBy(*PRODUCT_KEYS, F.unix_date("obs_date").alias("day")).agg(
        F.max(non_empty(F.col("clubcard_price_text")).cast("int")).alias("promoted"))
    series = days.groupBy(*PRODUCT_KEYS).agg(F.collect_list(F.struct("day", "promoted")).alias("series"))
    found = series.select(*PRODUCT_KEYS, "series.day", "series.promoted").mapInPandas(
        cycles, "retailer string, product_id string, cycle_days int, strength double, pairs long, last_promoted int, last_known int")
    ahead = F.expr("last_promoted + ((last_known - last_promoted) div cycle_days + 1) * cycle_days").cast("int")
    return found.select(*PRODUCT_KEYS, "cycle_days", "strength", "pairs", F.date_from_unix_date("last_promoted").alias("last_promoted"),
                        F.date_from_unix_date(ahead).alias("next_expected"))


PROMOTION_CYCLES_SQL = """
with days as (
    select retailer, product_id, obs_date::date as day, max(coalesce(clubcard_price_text, '') <> '')::int as promoted
    from price_history where status = 'OK' group by all),
strengths as (
    select a.retailer, a.product_id, (b.day - a.day)::int as cycle_days, count(*) as pairs,
           case when count(distinct a.promoted) = 2 and count(distinct b.promoted) = 2
                then round(corr(a.promoted, b.promoted), 6) end as strength
    from days a join days b on a.retailer = b.retailer and a.product_id = b.product_id and b.day - a.day between 7 and 56
    group by all having count(*) >= 14),
best as (
    select * from strengths where strength is not null
    qualify row_number() over (partition by retailer, product_id order by strength desc, cycle_days) = 1),
ends as (
    select retailer, product_id, max(day) filter (promoted = 1) as last_promoted, max(day) as last_known from days group by all)
select retailer, product_id, cycle_days, strength, pairs, last_promoted,
       last_promoted + (((last_known - last_promoted) // cycle_days + 1) * cycle_days)::int as next_expected
from best join ends using (retailer, product_id)
"""
