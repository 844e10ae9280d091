"""A current-price table kept up to date as history rows are loaded and corrected.

The table holds one row per (retailer, product_id): the newest one by the
latest-price rule. It is stored as a whole state and the changes since then, so a
small load writes a small part. A product's row in the newest part counts;
a row marked ``gone`` takes the product out. Once the changes make up half of the
table, a new whole state is written. A part counts from the moment
the progress record names it, so a stop leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.operators.prices import LATEST_COLUMNS, PRODUCT_KEYS, newest_per, ok_rows
from shelfwatch.session import cut_lineage
from shelfwatch.sources.tables import read_if_stored

PROGRESS_SCHEMA = "version int, parts array<struct<version: int, rows: bigint>>"
TABLE_COLUMNS = ["retailer", "product_id", "title"] + LATEST_COLUMNS[2:]
WHOLE_AGAIN = 0.5
"""Share of changes in the table from which it is written as a whole again."""


class CurrentPriceTable:
    """Current-price table under ``root`` with its progress records."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.progress_path = f"{self.root}/_progress"
        self.loads_path = f"{self.root}/_loads"

    def progress(self):
        """The newest progress record, or None."""
        records = read_if_stored(self.spark, self.progress_path)
        return None if records is None else records.orderBy(F.desc("version")).first()

    def rows(self) -> DataFrame | None:
        """The current rows with all table columns, or None for a new table."""
        last = self.progress()
        if last is None:
            return None
        parts = self.spark.read.parquet(*[f"{self.root}/parts/{part.version}" for part in last.parts])
        newest = Window.partitionBy(*PRODUCT_KEYS).orderBy(F.desc("version"))
        return (parts.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1 and not gone").select(*TABLE_COLUMNS))

    def _write(self, rows: DataFrame) -> int:
        """Add a part with the given rows; returns their number."""
        last = self.progress()
        version = last.version + 1 if last else 1

        def store(rows: DataFrame, version: int) -> int:
            path = f"{self.root}/parts/{version}"
            rows.withColumn("version", F.lit(version)).write.mode("overwrite").parquet(path)  # a part without a record is left from a stop
            return self.spark.read.parquet(path).count()

        def record(parts: list[tuple[int, int]]) -> None:
            self.spark.createDataFrame([(parts[-1][0], parts)], PROGRESS_SCHEMA).write.mode("append").parquet(self.progress_path)

        parts = [*(tuple(p) for p in last.parts)] if last else []
        n = store(rows, version)
        if n or not parts:
            parts.append((version, n))
            record(parts)
        if sum(n for _, n in parts[1:]) > WHOLE_AGAIN * parts[0][1]:
            record([(version + 1, store(self.rows().withColumn("gone", F.lit(False)), version + 1))])
        return n

    def merge(self, rows: DataFrame) -> None:
        """Merge OK observation rows; only those that are newer than the held ones are written."""
        new = cut_lineage(newest_per(ok_rows(rows)).select(*TABLE_COLUMNS), "newest-rows")
        held = self.rows()
        if held is not None:
            held = held.join(new.select(*PRODUCT_KEYS), PRODUCT_KEYS, "left_semi")
            both = held.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
            new = newest_per(both).where("_new").select(*TABLE_COLUMNS)
        self._write(new.withColumn("gone", F.lit(False)))

    def correct(self, products: DataFrame, history: DataFrame) -> None:
        """Find the rows of the given products (retailer, product_id) anew in ``history``, as after corrections."""
        products = cut_lineage(products.select(*PRODUCT_KEYS).distinct(), "corrected-products")
        found = newest_per(ok_rows(history).join(products, PRODUCT_KEYS, "left_semi")).select(*TABLE_COLUMNS, F.lit(True).alias("_found"))
        rows = products.join(found, PRODUCT_KEYS, "left").withColumn("gone", F.col("_found").isNull())
        self._write(rows.select(*TABLE_COLUMNS, "gone"))

    def result(self) -> DataFrame:
        """The current prices with the latest-price columns and keys."""
        held = self.rows()
        if held is None:
            return self.spark.createDataFrame([], self._empty_schema())
        return held.select(*LATEST_COLUMNS)

    def _empty_schema(self) -> str:
        return ("retailer string, product_id string, brand string, variant string, pack string, "
                "pack_count int, container string, sugar_class string, base_price double, "
                "unit_price double, total_litres double, is_flavoured boolean, "
                "clubcard_price_text string, scraped_at string")


def merge_history(spark: SparkSession, history: DataFrame, root: str) -> DataFrame:
    """Bring the table at ``root`` up to date with ``history``.

    The table keeps the number of rows merged for each load time. Loads that are new or have
    grown are merged: a load is stamped when it starts, so it may land after later
    ones were merged, and a stopped load is completed under its old time. Where a
    load has fewer rows than before, runs were replaced; products whose held row
    is no longer in the history are then found anew.
    """
    table = CurrentPriceTable(spark, root)
    now = history.groupBy("ingested_at").agg(F.count("*").alias("rows"))
    merged = read_if_stored(spark, table.loads_path)
    if merged is None:
        merged = spark.createDataFrame([], "ingested_at timestamp, rows bigint, version int")
    known = merged.groupBy(F.col("ingested_at").alias("known_at")).agg(F.max_by("rows", "version").alias("known_rows"))
    both = now.join(known, F.col("ingested_at").eqNullSafe(F.col("known_at")) & F.col("rows").isNotNull(), "full")
    changed = both.select(F.coalesce("ingested_at", "known_at").alias("ingested_at"), F.coalesce("rows", F.lit(0)).alias("rows"),
                          F.coalesce("known_rows", F.lit(0)).alias("before")).where("rows <> before")
    changed = cut_lineage(changed, "changed-loads")
    shrunk, grown = changed.agg(F.count_if(F.col("rows") < F.col("before")), F.count_if(F.col("rows") > F.col("before"))).first()
    if shrunk and (held := table.rows()) is not None:
        table.correct(held.subtract(ok_rows(history).select(*TABLE_COLUMNS)), history)
    if grown:
        times = changed.where("rows > before").select(F.col("ingested_at").alias("new_at"))
        table.merge(history.join(times, F.col("ingested_at").eqNullSafe(F.col("new_at")), "left_semi"))
    if shrunk or grown:
        # After a stop before this line the same loads are merged again, which changes nothing.
        version = table.progress().version
        changed.select("ingested_at", "rows", F.lit(version).alias("version")).write.mode("append").parquet(table.loads_path)
    return table.result()
