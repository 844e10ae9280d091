"""Readers for the engine's input tables, always with a declared schema.

Every reader takes the folder (or file) path as an argument. With a declared
schema Spark skips schema inference, and filters and column selections made
downstream are pushed into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import schema as S


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_retailers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(S.RETAILERS_SCHEMA).parquet(table_path(tables_dir, "retailers"))


def read_page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(S.PAGE_CAPTURES_SCHEMA).parquet(table_path(tables_dir, "page_captures"))


def read_recaptures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages captured again to correct runs that the history holds."""
    return spark.read.schema(S.PAGE_CAPTURES_SCHEMA).parquet(table_path(tables_dir, "recaptures"))


def read_feed_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(S.FEED_CARDS_SCHEMA).parquet(table_path(tables_dir, "feed_cards"))


def read_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(S.RAW_RECORDS_SCHEMA).parquet(table_path(tables_dir, "raw_records"))


REPLACED = "_replaced"
"""Folder beside a history's partitions that lists those whose older rows no longer count."""


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_history(spark: SparkSession, path: str, start: dt.date | None = None,
                 end: dt.date | None = None) -> DataFrame:
    """Read the observation history, optionally only the days from ``start`` to ``end``.

    ``path`` is either a single Parquet file or a dataset partitioned by
    ``obs_date`` and ``run_id``; in the latter case the date range prunes
    whole directories before any file is opened.
    """
    df = spark.read.schema(S.HISTORY_SCHEMA).parquet(path)
    replaced = read_if_stored(spark, f"{path}/{REPLACED}")
    if replaced is not None:
        # A run that was captured anew may have older rows under days that its new rows don't have.
        last = replaced.groupBy("obs_date", "run_id").agg(F.max("replaced_at").alias("replaced_at"))
        df = df.join(last, ["obs_date", "run_id"], "left").where(
            "replaced_at is null or ingested_at >= replaced_at").drop("replaced_at")
    if start is not None:
        df = df.where(F.col("obs_date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("obs_date") <= F.lit(end))
    return df.select(*S.HISTORY_COLUMNS)


def read_history_table(spark: SparkSession, tables_dir: str, start: dt.date | None = None,
                       end: dt.date | None = None) -> DataFrame:
    return read_history(spark, table_path(tables_dir, "price_history"), start, end)


def sample_history(spark: SparkSession, path: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample: each stored row is kept with probability ``fraction``.

    The choice depends on the seed, the name of the row's file and its place in
    it, so it is the same however Spark splits the files.
    """
    draw = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    picked = F.shiftrightunsigned(draw, 11) < int(fraction * 2**53)
    return spark.read.schema(S.HISTORY_SCHEMA).parquet(path).where(picked).select(*S.HISTORY_COLUMNS)


def collapse_copies(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Collapse repeated deliveries: rows that share their key are complete copies.

    Projecting first and taking ``distinct`` groups on the projected values
    only (a hash aggregate combined map-side), which is much cheaper than
    deduplicating on a key and carrying ``first()`` of every other column.
    """
    df = df if columns is None else df.select(*columns)
    return df.distinct()


# SQL definitions of the results (DuckDB dialect) over tables named after the inputs.
HISTORY_ROWS_SQL = "SELECT * FROM price_history"

PAGE_SIZES_SQL = """
SELECT page_id, retailer, market, currency, run_id, query_index, query, url, scraped_at, http_status,
       fetch_error, CAST(length(html) AS INTEGER) AS html_chars
FROM (SELECT DISTINCT ON (page_id) * FROM page_captures)
"""
