"""Physical plans keep the shapes the jobs are designed around."""

from __future__ import annotations

import contextlib
import io
import re

from shelfwatch import jobs
from shelfwatch.operators import competition


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def operators(df) -> list[str]:
    """The names of the plan's operators, from the scans upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan_of(df), re.MULTILINE)


def first(df, kind: str) -> int:
    return next(i for i, name in enumerate(operators(df)) if kind in name)


def test_latest_prices_limits_before_the_shuffle(spark, sf0001):
    plan = plan_of(jobs.latest_prices(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    text = plan_of(jobs.sugar_tax_spread(spark, sf0001))
    pushed = text.split("PushedFilters: ")[1].splitlines()[0]
    assert "EqualTo(status,OK)" in pushed and "IsNotNull(unit_price)" in pushed and "is_flavoured" in pushed
    scan = text.split("ReadSchema: ")[1].splitlines()[0]
    assert "source_url" not in scan and "ingested_at" not in scan


def test_no_python_outside_markup_parsing(spark, sf0001):
    for name in ("latest_prices", "sugar_tax_spread", "price_trend", "enrich_listings", "build_observations",
                 "conform_observations", "spread_by_day", "history_quality", "enrichment_audit"):
        text = plan_of(getattr(jobs, name)(spark, sf0001))
        assert "Python" not in text and "ArrowEval" not in text and "MapInArrow" not in text, name
    assert "MapInArrow" in plan_of(jobs.extract_cards(spark, sf0001))


def test_positions_within_groups_match_a_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from shelfwatch.operators.common import global_position
    # One large group and many small ones, with ties broken by the id.
    df = spark.range(0, 5000).select(F.when(F.col("id") % 10 < 7, F.lit(0)).otherwise(F.col("id") % 37).alias("g"),
                                     (F.col("id") * 7919 % 101).alias("v"), F.col("id"))
    order = [F.col("v").desc(), F.col("id").asc()]
    got = global_position(df, order, "pos", within=["g"])
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    flat = global_position(df, order, "pos")
    assert sorted(r.pos for r in flat.collect()) == list(range(1, 5001))


def test_price_leadership_stores_only_moves(spark, sf0001, monkeypatch):
    stored = []
    monkeypatch.setattr(competition, "cut_lineage", lambda df, purpose: stored.append(df) or df)
    jobs.price_leadership(spark, sf0001)
    assert stored and all("direction" in df.columns for df in stored)


def test_quality_spreads_rows_before_counting_them(spark, sf0001):
    quality = jobs.history_quality(spark, sf0001)
    assert first(quality, "Exchange") < first(quality, "Aggregate")


def test_late_loads_do_not_sort_the_rows_they_read(spark, sf0001):
    late = jobs.late_loads(spark, sf0001)
    assert first(late, "HashAggregate") < first(late, "Sort")


def test_audit_reads_each_title_once(spark, sf0001):
    assert any("Join" in name for name in operators(jobs.enrichment_audit(spark, sf0001)))


def test_badge_texts_are_read_once_each(spark, sf0001):
    assert any("Join" in name for name in operators(jobs.promo_depth(spark, sf0001)))


def test_price_levels_take_many_products_at_once(spark, sf0001):
    assert "MapInPandas" in operators(jobs.price_shifts(spark, sf0001))


def test_promotion_cycles_take_many_products_at_once(spark, sf0001):
    assert "MapInPandas" in operators(jobs.promotion_cycles(spark, sf0001))
