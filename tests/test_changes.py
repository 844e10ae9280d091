"""What recaptured runs change, and the current-price table that follows corrections. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shelfwatch.operators import prices as P
from shelfwatch.plans import merge as M
from shelfwatch.plans.changes import follow_recaptures
from shelfwatch.schema import HISTORY_SCHEMA, OBSERVATION_COLUMNS
from test_reports import history_rows


def latest(history):
    return sorted(map(repr, P.latest_prices(history).collect()))


def recaptured(history):
    """Run 102 captured again: P1 is dearer, P2 and P3 are gone, P9 is new; run 101 failed."""
    run = history.where("run_id = 102 and product_id not in ('P2', 'P3')").select(*OBSERVATION_COLUMNS, "run_id")
    run = run.withColumn("base_price", F.when(F.col("product_id") == "P1", 9.0).otherwise(F.col("base_price")))
    failed = run.limit(1).withColumns({"run_id": F.lit(101).cast("long"), "status": F.lit("HTTP_403")})
    return run.unionByName(run.where("product_id = 'P1'").withColumn("product_id", F.lit("P9"))).unionByName(failed)


def test_small_loads_write_small_parts(spark, tmp_path):
    row = history_rows()[0]
    def day(number, products):
        when = dt.datetime(2026, 6, number, 8)
        return spark.createDataFrame([(f"{when:%Y-%m-%dT%H:%M:%S}+00:00", *row[1:4], f"P{i}", *row[5:-3], when.date(), number, when) for i in products], HISTORY_SCHEMA)
    table = M.CurrentPriceTable(spark, str(tmp_path / "current"))
    table.merge(day(1, range(100)))
    table.merge(day(3, range(5)))
    table.merge(day(2, range(10)))  # late: only five products have nothing newer
    assert [part.rows for part in table.progress().parts] == [100, 5, 5]
    table.merge(day(4, range(60)))
    assert [part.rows for part in table.progress().parts] == [100] and len(os.listdir(f"{table.root}/parts")) == 5
    whole = day(1, range(100)).union(day(3, range(5))).union(day(2, range(10))).union(day(4, range(60)))
    assert sorted(map(repr, table.result().collect())) == latest(whole)
