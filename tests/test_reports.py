"""Latest prices, spread, trend and dashboard figures on a small hand-written history.

The observation rows are made up for the test: one retailer, two days.
"""

from __future__ import annotations

import datetime as dt

import pytest

from shelfwatch.operators import prices as P
from shelfwatch.operators import reports as R
from shelfwatch.schema import HISTORY_SCHEMA

# product, day, variant, sugar_class, pack, container, base_price, total_litres, unit_price, flavoured, promo
ROWS = [
    ("P1", 1, "Original", "full", "2 L", "PET", 4.00, 2.0, 2.00, False, None),
    ("P1", 2, "Original", "full", "2 L", "PET", 4.20, 2.0, 2.10, False, None),
    ("P2", 2, "Zero Sugar", "zero", "2 L", "PET", 4.20, 2.0, 2.10, False, "2 for €6"),
    ("P3", 2, "Original", "full", "500 ml", "PET", 2.40, 0.5, 4.80, False, None),
    ("P4", 1, "Zero Sugar", "zero", "500 ml", "PET", 2.00, 0.5, 4.00, False, None),
    ("P4", 2, "Zero Sugar", "zero", "500 ml", "PET", 0.00, 0.5, None, False, ""),
    ("P5", 2, "Cherry", "full", "500 ml", "PET", 3.00, 0.5, 6.00, True, None),
    ("P6", 2, "Diet Coke", "diet", "500 ml", "PET", 1.90, 0.5, 3.80, False, None),
    ("P7", 2, "Original", "full", "500 ml", "Can", 2.00, 0.5, 4.00, False, None),
]


def history_rows(rows=ROWS, status="OK"):
    out = []
    for pid, day, variant, sugar, pack, cont, price, litres, upl, flav, promo in rows:
        ts = f"2026-06-0{day}T08:00:00+00:00"
        out.append((ts, "r1", "IE", "EUR", pid, "Acme", variant, sugar, pack, cont, f"Cola {pid}", price, upl,
                    "litre", promo, None, None, f"/p/{pid}", status, 1, litres, flav,
                    dt.date(2026, 6, day), 100 + day, dt.datetime(2026, 6, day, 9)))
    return out


@pytest.fixture(scope="module")
def history(spark):
    return spark.createDataFrame(history_rows(), HISTORY_SCHEMA)


def test_latest_prices_order(history):
    rows = P.latest_prices(history).collect()
    assert [r.product_id for r in rows] == ["P6", "P1", "P7", "P3", "P5", "P2", "P4"]
    assert all(r.scraped_at.startswith("2026-06-02") for r in rows)


def test_spread_uses_older_row_when_newest_lacks_price(history):
    rows = [tuple(r) for r in P.sugar_tax_spread(history).collect()]
    assert rows == [("2 L", "PET", 1, 2.10, 2.10, 0.0, 0.0), ("500 ml", "PET", 1, 4.80, 4.00, 0.80, 20.0)]


def test_trend_pools_containers(history):
    rows = [(r.date.day, r.variant, r.pack, r.base_price, r.price_per_litre) for r in P.price_trend(history).collect()]
    assert rows == [
        (1, "Original", "2 L", 4.00, 2.00), (1, "Zero Sugar", "500 ml", 2.00, 4.00),
        (2, "Diet Coke", "500 ml", 1.90, 3.80), (2, "Original", "2 L", 4.20, 2.10),
        (2, "Original", "500 ml", 2.20, 4.40), (2, "Zero Sugar", "2 L", 4.20, 2.10),
        (2, "Zero Sugar", "500 ml", 0.00, None),
    ]


def test_dashboard_figures(history):
    latest = P.latest_prices(history, sort=False)
    spread = P.sugar_tax_spread(history, sort=False)
    k = R.kpis(latest, spread).first()
    assert (k.skus, k.avg_positive_spread, k.max_spread, k.formats, k.promoted_skus) == (7, 20.0, 20.0, 2, 1)
    f = R.freshness(latest).first()
    assert f.last_updated == "2026-06-02" and f.skus_tracked == 7
    ranking = [(r.label, r.positive, r.relative_size, r.rank) for r in R.spread_ranking(spread).collect()]
    assert sorted(ranking, key=lambda x: x[3]) == [("500 ml PET", True, 1.0, 1), ("2 L PET", False, 0.0, 2)]
    ladder = sorted(R.price_ladder(latest).collect(), key=lambda r: r.rank)
    assert [r.product_id for r in ladder] == ["P1", "P2", "P7", "P3"]
    trend = P.price_trend(history, sort=False)
    c = R.trend_coverage(trend).first()
    assert (c.days, c.ready, c.min_base_price, c.max_base_price) == (2, True, 0.0, 4.2)
    day1, day2 = dt.date(2026, 6, 1), dt.date(2026, 6, 2)
    series = {r.label: ([tuple(p) for p in r.points], r.n_points) for r in R.trend_series(trend).collect()}
    assert series == {"Original 2 L": ([(day1, 4.0), (day2, 4.2)], 2), "Zero Sugar 2 L": ([(day2, 4.2)], 1),
                      "Original 500 ml": ([(day2, 2.2)], 1), "Zero Sugar 500 ml": ([(day1, 2.0), (day2, 0.0)], 2),
                      "Diet Coke 500 ml": ([(day2, 1.9)], 1)}
    assert R.trend_series(trend.where("date = date'2026-06-02'")).count() == 0


def test_series_of_multipacks_and_equal_days(spark):
    rows = [(2, "330 ml", 12, 9.0), (1, "330 ml", 12, 8.0), (2, "330 ml", 12, 7.0), (1, "2 L", 1, 2.0)]
    trend = spark.createDataFrame([(dt.date(2026, 6, d), "Original", pack, n, price) for d, pack, n, price in rows],
                                  "date date, variant string, pack string, pack_count int, base_price double")
    assert {r.label: [(p.date.day, p.base_price) for p in r.points] for r in R.trend_series(trend).collect()} == {
        "Original 12×330 ml": [(1, 8.0), (2, 7.0), (2, 9.0)], "Original 2 L": [(1, 2.0)]}


def test_spread_by_day_matches_spread_of_each_prefix(spark, history):
    by_day = {(r.as_of.day, r.pack, r.container): tuple(r)[4:] for r in P.spread_by_day(history).collect()}
    for day in (1, 2):
        prefix = history.where(f"obs_date <= date'2026-06-0{day}'")
        for r in P.sugar_tax_spread(prefix).collect():
            assert by_day.pop((day, r.pack, r.container)) == tuple(r)[3:]
    assert by_day == {}


def test_repeated_rows_do_not_change_latest(spark, history):
    doubled = history.unionByName(history)
    assert sorted(map(tuple, P.latest_prices(doubled).collect())) == sorted(map(tuple, P.latest_prices(history).collect()))
    assert P.sugar_tax_spread(doubled).collect() == P.sugar_tax_spread(history).collect()


def test_half_cent_rounds_away_from_zero(spark):
    # Two full products at 1.00 and 1.01 per litre: mean 1.005 rounds to 1.01.
    rows = [("A", 1, "Original", "full", "1 L", "PET", 1.00, 1.0, 1.00, False, None),
            ("B", 1, "Original", "full", "1 L", "PET", 1.01, 1.0, 1.01, False, None),
            ("C", 1, "Zero Sugar", "zero", "1 L", "PET", 1.00, 1.0, 1.00, False, None)]
    df = spark.createDataFrame(history_rows(rows), HISTORY_SCHEMA)
    r = P.sugar_tax_spread(df).first()
    assert (r.full_per_litre, r.zero_per_litre, r.spread_per_litre, r.spread_pct) == (1.01, 1.0, 0.01, 0.5)


def test_promotion_depth_forms(spark):
    # Badge texts made up for the test, each on a product priced 2.00.
    texts = ["Was €2.50 Now €2.00", "2 for €3.00", "Buy 1 Get 1 Free", "Member Price €1.50", "Half Price",
             "25% off", "Save €0.50", "Save 40c", "Gift inside"]
    rows = [(f"X{i}", 1, "Original", "full", "1 L", "PET", 2.00, 1.0, 2.00, False, t) for i, t in enumerate(texts)]
    from shelfwatch.operators import history as H
    df = spark.createDataFrame(history_rows(rows), HISTORY_SCHEMA)
    got = {r.promo_text: (r.promo_kind, None if r.depth is None else round(r.depth, 4))
           for r in H.promo_depth(df).collect()}
    assert got == {
        "Was €2.50 Now €2.00": ("was_now", 0.2), "2 for €3.00": ("multibuy", 0.25),
        "Buy 1 Get 1 Free": ("buy_get_free", 0.5), "Member Price €1.50": ("member_price", 0.25),
        "Half Price": ("percent_off", 0.5), "25% off": ("percent_off", 0.25), "Save €0.50": ("amount_off", 0.25),
        "Save 40c": ("amount_off", 0.2), "Gift inside": (None, None),
    }
