"""What recaptured runs change in the history, as a feed that other tables can follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators.prices import PRODUCT_KEYS
from shelfwatch.plans.merge import CurrentPriceTable
from shelfwatch.plans.storage import load_time, ok_history_rows
from shelfwatch.schema import HISTORY_COLUMNS
from shelfwatch.session import cut_lineage

ROW_KEYS = ["run_id", "product_id"]
COMPARED = [c for c in HISTORY_COLUMNS if c not in (*ROW_KEYS, "ingested_at")]
CHANGE_COLUMNS = [*ROW_KEYS, "retailer", "change", "changed_columns", "old_price", "new_price"]


def changes_between(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows by (run_id, product_id) that differ between two states of the history, with the whole ``old`` and ``new`` row.

    Repeated rows count once and load times are not compared. ``change`` is ``added``,
    ``removed`` or ``changed``.
    """
    old, new = (state.select(*ROW_KEYS, *COMPARED).distinct().select(*ROW_KEYS, F.struct(*COMPARED).alias(name))
                for state, name in ((before, "old"), (after, "new")))
    differ = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(COMPARED)]
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    rows = old.join(new, ROW_KEYS, "full").withColumn("changed_columns", F.when(both, F.array_compact(F.array(*differ))).otherwise(
        F.array().cast("array<string>")))
    return (rows.where(~both | (F.size("changed_columns") > 0))
            .select(*ROW_KEYS, F.coalesce("new.retailer", "old.retailer").alias("retailer"), change.alias("change"), "changed_columns",
                    F.col("old.base_price").alias("old_price"), F.col("new.base_price").alias("new_price"), "old", "new"))


def follow_recaptures(spark: SparkSession, history: DataFrame, observations: DataFrame, feed_path: str, table: CurrentPriceTable) -> DataFrame:
    """Write to ``feed_path`` what replacing the runs of ``observations`` changes, and correct ``table`` by it.

    Runs without an OK observation stay as they are, so only the others are compared.
    ``table`` holds the current prices of ``history`` and afterwards those of the corrected one.
    """
    new = cut_lineage(ok_history_rows(observations, load_time()), "recaptured")
    runs = new.select("run_id").distinct()
    changes_between(history.join(runs, "run_id", "left_semi"), new).write.parquet(feed_path)
    feed = spark.read.parquet(feed_path)
    products = feed.select("old.retailer", "product_id").union(feed.select("new.retailer", "product_id")).where("retailer is not null")
    table.correct(products.toDF(*PRODUCT_KEYS), history.join(runs, "run_id", "left_anti").unionByName(new))
    return feed
