"""Distribution helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    within: list[str] | None = None) -> DataFrame:
    """Add the 1-based position of every row in a total order, optionally within groups.

    Rows are range-partitioned on (group keys, sort keys) and sorted inside
    each partition, so even a group holding most rows is spread over many
    tasks. Row counts per (partition, group) are small; a running sum over
    them gives each partition's offset within its group. ``order`` must be a
    total order within a group.
    """
    from shelfwatch.session import cut_lineage
    within = within or []
    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = [F.col(c).asc_nulls_first() for c in within] + order
    ranged = df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
    ranged = cut_lineage(ranged.withColumn("_part", F.spark_partition_id()), "positions")
    counts = ranged.groupBy("_part", *within).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part", *within).orderBy(*order)))
    # One offset row per (partition, group): at most partitions x groups, far fewer than the rows.
    out = local.join(offsets, ["_part", *within])
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop("_part", "_offset", "_local")
