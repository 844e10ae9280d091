"""Stored day summaries of the history that answer questions about any range of days.

A summary is a sketch of the products that a retailer listed on a day: at most
16 KB, however many there are. Sketches of several days merge into that of their
union, so a question reads the summaries and never the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators.prices import ok_rows

SKETCH_BITS = 14
"""2 ** 14 registers keep the standard error at 0.8%."""


def add_product_summaries(history: DataFrame, store: str) -> None:
    """Append a summary for each retailer and day of ``history`` to the folder ``store``.

    Summaries already there stay as they are. A day may be added to, by late rows, or
    twice, by a load that is repeated after a failure: its products still count once.
    """
    (ok_rows(history).groupBy("retailer", "obs_date").agg(F.hll_sketch_agg("product_id", F.lit(SKETCH_BITS)).alias("products"))
     .write.mode("append").parquet(store))


def products_in_range(spark: SparkSession, store: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """About how many distinct products each retailer listed from ``start`` to ``end``, both included."""
    days = spark.read.schema("retailer string, obs_date date, products binary").parquet(store)
    if start:
        days = days.where(F.col("obs_date") >= F.lit(start))
    if end:
        days = days.where(F.col("obs_date") <= F.lit(end))
    merged = days.groupBy("retailer").agg(F.hll_union_agg("products").alias("products"))
    return merged.select("retailer", F.hll_sketch_estimate("products").cast("double").alias("products_estimate"))
