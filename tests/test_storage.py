"""Writing the history, exactly-once ingestion, exports and the current-price table.

Rows, records and pages here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import prices as P
from shelfwatch.plans import merge as M
from shelfwatch.schema import HISTORY_SCHEMA, OBSERVATION_COLUMNS, PAGE_CAPTURES_SCHEMA, RAW_RECORDS_SCHEMA
from shelfwatch.sources.tables import read_history
from test_reports import history_rows


@pytest.fixture()
def batch(spark):
    """The hand-written observations plus one failure row, as a batch of new observations."""
    hist = spark.createDataFrame(history_rows(), HISTORY_SCHEMA)
    ok = hist.select(*OBSERVATION_COLUMNS, "run_id")
    fail = ok.limit(1).withColumn("status", F.lit("HTTP_403")).withColumn("product_id", F.lit("query:cola"))
    return ok.unionByName(fail)


RECORD = {"scraped_at": "2026-06-01T08:00:00Z", "retailer": "r1", "market": "IE", "currency": "EUR",
          "product_id": "P1", "brand": "Acme", "variant": "Original", "sugar_class": "full", "pack": "2 L",
          "container": "PET", "title": "Cola (2 L)", "base_price": "4.15", "unit_price": 2.08,
          "unit_price_basis": "litre", "clubcard_price_text": None, "deposit": None,
          "sugar_g_per_serving": None, "source_url": "/p/1", "status": "OK", "pack_count": 1,
          "total_litres": 2.0, "is_flavoured": False, "extra": [1, 2]}


def _records(spark):
    t = dt.datetime(2026, 6, 2, 9)
    payloads = [
        (1, json.dumps(RECORD)),
        (2, json.dumps(dict(RECORD, product_id="P2", status="ok"))),
        (3, json.dumps(dict(RECORD, product_id="P3", base_price="n/a"))),
        (4, json.dumps(RECORD)[:40]),
        (5, "[1, 2]"),
        (6, json.dumps(dict(RECORD, product_id="P6é", is_flavoured=None), ensure_ascii=True)),
    ]
    rows = [(rid, 7, "test", t, p) for rid, p in payloads] + [(1, 7, "test", t, payloads[0][1])]
    return spark.createDataFrame(rows, RAW_RECORDS_SCHEMA)


def test_current_price_merge_equals_latest(spark, tmp_path):
    hist = spark.createDataFrame(history_rows(), HISTORY_SCHEMA)
    root = str(tmp_path / "current")
    merged = M.merge_history(spark, hist, root)
    expected = sorted(map(tuple, P.latest_prices(hist).collect()))
    assert sorted(map(tuple, merged.collect())) == expected
    # Resuming merges nothing new and keeps the table.
    assert sorted(map(tuple, M.merge_history(spark, hist, root).collect())) == expected


PAGE = ('<div data-testid="ProductCardWrapper-1"><p aria-hidden="true">Cola (2 L), €2.00</p>'
        '<span data-testid="ProductCardAQABrand">Acme</span></div>')


def test_merge_finds_rows_loaded_later_for_a_merged_run(spark, tmp_path):
    hist = spark.createDataFrame(history_rows(), HISTORY_SCHEMA).withColumn(
        "ingested_at", F.when(F.col("product_id") == "P1", F.timestamp_micros(F.lit(2_000_000))).otherwise(
            F.timestamp_micros(F.lit(1_000_000))))
    root = str(tmp_path / "current")
    M.merge_history(spark, hist.where("product_id <> 'P1'"), root)
    merged = M.merge_history(spark, hist, root)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, P.latest_prices(hist).collect()))


def test_merge_finds_loads_that_land_late_or_grow(spark, tmp_path):
    first, late, more = (F.col("product_id") == p for p in ("P2", "P1", "P3"))
    hist = spark.createDataFrame(history_rows(), HISTORY_SCHEMA).withColumn(
        "ingested_at", F.timestamp_micros(F.when(late | more, 1_000_000).otherwise(2_000_000)))
    root = str(tmp_path / "current")
    for landed in (first, first | late, first | late | more, F.lit(True)):
        merged = M.merge_history(spark, hist.where(landed), root)
        assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, P.latest_prices(hist.where(landed)).collect()))


def test_promotion_depth_is_a_fraction_or_has_a_reason(spark):
    from shelfwatch.operators.history import promo_depth
    row = history_rows()[0]
    names = [f.name for f in HISTORY_SCHEMA.fields]
    offers = [("2 for €3", 2.0), ("2 for €5", 2.0), ("Save €3", 2.0), ("25% off", 2.0), ("Fresh!", 2.0), ("25% off", 0.0)]
    rows = [tuple(dict(zip(names, row), product_id=str(i), clubcard_price_text=t, base_price=p, status="OK").values())
            for i, (t, p) in enumerate(offers)]
    got = promo_depth(spark.createDataFrame(rows, HISTORY_SCHEMA)).orderBy("product_id").collect()
    assert [(r.depth, r.no_depth_reason) for r in got] == [
        (0.25, None), (None, "offer does not fit shelf price"), (None, "offer does not fit shelf price"), (0.25, None),
        (None, "unknown form"), (None, "no shelf price")]


def test_work_folder_must_be_named_on_a_cluster():
    from types import SimpleNamespace

    from shelfwatch.session import work_root
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default),
                              sparkContext=SimpleNamespace(master="spark://host:7077"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(session)
