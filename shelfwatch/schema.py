"""Declared schemas of the tables the engine reads and writes.

The observation fact table has 22 business columns in a fixed order, plus three
loading columns (``obs_date``, ``run_id``, ``ingested_at``) that drive
partitioning and incremental loads.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 observation columns, in their stored order, with their types.
OBSERVATION_FIELDS: list[tuple[str, T.DataType]] = [
    ("scraped_at", T.StringType()),
    ("retailer", T.StringType()),
    ("market", T.StringType()),
    ("currency", T.StringType()),
    ("product_id", T.StringType()),
    ("brand", T.StringType()),
    ("variant", T.StringType()),
    ("sugar_class", T.StringType()),
    ("pack", T.StringType()),
    ("container", T.StringType()),
    ("title", T.StringType()),
    ("base_price", T.DoubleType()),
    ("unit_price", T.DoubleType()),
    ("unit_price_basis", T.StringType()),
    ("clubcard_price_text", T.StringType()),
    ("deposit", T.DoubleType()),
    ("sugar_g_per_serving", T.DoubleType()),
    ("source_url", T.StringType()),
    ("status", T.StringType()),
    ("pack_count", T.IntegerType()),
    ("total_litres", T.DoubleType()),
    ("is_flavoured", T.BooleanType()),
]
OBSERVATION_COLUMNS: list[str] = [name for name, _ in OBSERVATION_FIELDS]

LOAD_FIELDS: list[tuple[str, T.DataType]] = [
    ("obs_date", T.DateType()),
    ("run_id", T.LongType()),
    ("ingested_at", T.TimestampType()),
]
HISTORY_FIELDS = OBSERVATION_FIELDS + LOAD_FIELDS
HISTORY_COLUMNS: list[str] = [name for name, _ in HISTORY_FIELDS]

# The history is laid out by day, then by run, so date-range reads prune
# directories and a run can be replaced on its own.
HISTORY_PARTITION_COLUMNS = ["obs_date", "run_id"]


def struct_of(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


OBSERVATION_SCHEMA = struct_of(OBSERVATION_FIELDS)
HISTORY_SCHEMA = struct_of(HISTORY_FIELDS)

RETAILERS_SCHEMA = struct_of([
    ("retailer", T.StringType()),
    ("name", T.StringType()),
    ("market", T.StringType()),
    ("currency", T.StringType()),
    ("store_ref", T.StringType()),
    ("search_url", T.StringType()),
    ("search_queries", T.ArrayType(T.StringType())),
    ("brand_filter", T.ArrayType(T.StringType())),
    ("max_skus_per_run", T.IntegerType()),
    ("delay_seconds", T.ArrayType(T.IntegerType())),
])

PAGE_CAPTURES_SCHEMA = struct_of([
    ("page_id", T.LongType()),
    ("retailer", T.StringType()),
    ("market", T.StringType()),
    ("currency", T.StringType()),
    ("run_id", T.LongType()),
    ("query_index", T.IntegerType()),
    ("query", T.StringType()),
    ("url", T.StringType()),
    ("scraped_at", T.StringType()),
    ("http_status", T.IntegerType()),
    ("fetch_error", T.StringType()),
    ("html", T.StringType()),
])

FEED_CARDS_SCHEMA = struct_of([
    ("card_id", T.LongType()),
    ("retailer", T.StringType()),
    ("market", T.StringType()),
    ("currency", T.StringType()),
    ("run_id", T.LongType()),
    ("query_index", T.IntegerType()),
    ("query", T.StringType()),
    ("page_url", T.StringType()),
    ("scraped_at", T.StringType()),
    ("card_index", T.IntegerType()),
    ("sku", T.StringType()),
    ("label", T.StringType()),
    ("brand", T.StringType()),
    ("promo", T.StringType()),
    ("card_url", T.StringType()),
])

RAW_RECORDS_SCHEMA = struct_of([
    ("record_id", T.LongType()),
    ("batch_id", T.LongType()),
    ("source", T.StringType()),
    ("received_at", T.TimestampType()),
    ("payload", T.StringType()),
])

# Columns of an extracted product card, before label parsing.
CARD_FIELDS: list[tuple[str, T.DataType]] = [
    ("card_index", T.IntegerType()),
    ("sku", T.StringType()),
    ("label", T.StringType()),
    ("brand", T.StringType()),
    ("promo", T.StringType()),
    ("card_url", T.StringType()),
]
