"""Approximate distinct counts and quantiles stay within their stated error; sampling is reproducible."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shelfwatch.operators import history as H
from shelfwatch.sources import tables as TB


def test_distinct_products_within_five_percent(spark, sf001):
    hist = TB.read_history_table(spark, sf001)
    est = H.approx_distinct_products(hist)
    exact = hist.where("status = 'OK'").groupBy("retailer", "obs_date").agg(
        F.countDistinct("product_id").alias("exact"))
    rows = est.join(exact, ["retailer", "obs_date"], "full").collect()
    assert rows and all(abs(r.products_estimate - r.exact) <= 0.05 * r.exact for r in rows)


def test_quantiles_within_rank_band(spark, sf001):
    hist = TB.read_history_table(spark, sf001)
    keys = ["pack", "container", "pack_count", "sugar_class"]
    est = {tuple(r[k] for k in keys): r for r in H.approx_price_quantiles(hist).collect()}
    values = {}
    for r in hist.where("status = 'OK' AND unit_price IS NOT NULL").select(*keys, "unit_price").collect():
        values.setdefault(tuple(r[k] for k in keys), []).append(r.unit_price)
    assert set(est) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert est[key].n == n
        for q, got in ((0.1, est[key].p10), (0.5, est[key].p50), (0.9, est[key].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(r - target) <= 0.01 * n + 1 for r in ranks), (key, q)


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    path = TB.table_path(sf001, "price_history")
    key = "spark.sql.files.maxPartitionBytes"
    usual, found = spark.conf.get(key), []
    for size in ("100k", "1m", "128m"):
        spark.conf.set(key, size)
        found.append(sorted((r.run_id, r.product_id, r.scraped_at) for r in TB.sample_history(spark, path, 0.05, 7).collect()))
    spark.conf.set(key, usual)
    assert found[0] == found[1] == found[2]
    assert 0.03 < len(found[0]) / TB.read_history(spark, path).count() < 0.07
