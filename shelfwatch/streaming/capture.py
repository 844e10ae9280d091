"""Continuous processing of page captures as they arrive.

Pages arrive late, out of order and twice, and a run's admission depends on
all of its pages. Each micro-batch therefore:

1. stages the batch, then drops pages already stored (by ``page_id``) and
   repeated deliveries;
2. extracts the cards of the new pages once and stores them, then stores the
   pages' metadata (the page store marks a page as done; a batch replayed
   after a stop re-extracts only pages not yet marked, and repeated cards are
   dropped on read);
3. re-admits every run with a page in the batch from all of that run's stored
   pages and cards, and replaces that run's rows: in the run-rows and
   run-summary tables, where the newest batch of a run counts, and in the history.

Progress lives in the stream checkpoint and the stores, so a restart neither
loses nor repeats work. The page and card stores are partitioned by groups of
runs, so a micro-batch reads only the groups it touches, and the number of
files follows the batches, not the runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import extract as X
from shelfwatch.plans.capture import observations_from_extracted, run_summary_of
from shelfwatch.plans.storage import keep_by_day, load_time, ok_history_rows, replace_stored_runs
from shelfwatch.schema import OBSERVATION_COLUMNS, PAGE_CAPTURES_SCHEMA
from shelfwatch.session import cut_lineage

PAGE_META = [f.name for f in PAGE_CAPTURES_SCHEMA.fields if f.name != "html"]
STORE_GROUPS = 16
"""Groups of runs in the page and card stores."""


def run_group() -> Column:
    """The group of a row's run, as the partition column ``run_group``."""
    return F.pmod(F.xxhash64(F.col("run_id").cast("long")), F.lit(STORE_GROUPS)).cast("int").alias("run_group")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


def _stored(spark: SparkSession, path: str, runs: DataFrame, groups: list[int]) -> DataFrame:
    """Rows of a store for the given runs only, read from the folders of their groups."""
    df = spark.read.parquet(path).where(F.col("run_group").isin(groups)).drop("run_group")
    return df.join(runs, "run_id", "left_semi")


@dataclass
class CaptureState:
    """Folders of the capture stream: stores, result tables and checkpoint."""

    root: str

    @property
    def pages(self) -> str:
        return f"{self.root}/pages"

    @property
    def cards(self) -> str:
        return f"{self.root}/cards"

    @property
    def run_rows(self) -> str:
        return f"{self.root}/run_rows"

    @property
    def summaries(self) -> str:
        return f"{self.root}/run_summary"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _add(rows: DataFrame, path: str) -> None:
    """Append rows to a store, about one file for each group of runs."""
    grouped = rows.withColumn("run_group", run_group()).hint("rebalance", "run_group")
    grouped.write.mode("append").partitionBy("run_group").parquet(path)


def process_page_batch(spark: SparkSession, batch: DataFrame, retailers: DataFrame, state: CaptureState,
                       history_path: str | None, epoch: int) -> None:
    """Handle one micro-batch of page captures (see the module notes)."""
    # Every run with a page in the batch is re-admitted, even when the page is
    # already stored: a batch replayed after a stop then still finishes its runs.
    staged_path = f"{state.root}/incoming/epoch={epoch}"
    batch.write.mode("overwrite").parquet(staged_path)
    batch = spark.read.parquet(staged_path)
    touched = batch.select("run_id").distinct()
    groups = [group for group, in touched.select(run_group()).distinct().collect()]
    if not groups:
        return
    new_pages = batch.distinct()
    stored = _read_or_none(spark, state.pages) is not None
    if stored:
        new_pages = new_pages.join(_stored(spark, state.pages, touched, groups).select("page_id"), "page_id", "left_anti")
    new_pages.write.mode("overwrite").parquet(f"{staged_path}-new")
    new_pages = spark.read.parquet(f"{staged_path}-new")
    extracted = X.extract_with_errors(new_pages).withColumn("_epoch", F.lit(epoch))
    _add(extracted, state.cards)
    _add(new_pages.select(*PAGE_META), state.pages)
    pages = _stored(spark, state.pages, touched, groups).distinct()
    cards = _stored(spark, state.cards, touched, groups).drop("_epoch").distinct()
    observations = cut_lineage(observations_from_extracted(pages, cards, retailers), "readmitted")
    run_rows = observations.where(F.col("status") == "OK").select(*OBSERVATION_COLUMNS, "run_id", "query_index")
    run_rows.write.mode("overwrite").parquet(f"{state.run_rows}/epoch={epoch}")
    if history_path is not None:
        replace_stored_runs(spark, ok_history_rows(observations, load_time()), history_path)
    run_summary_of(pages, observations).withColumn("_epoch", F.lit(epoch)) \
        .write.mode("append").parquet(state.summaries)


def run_capture_stream(spark: SparkSession, source: DataFrame, retailers: DataFrame, state_root: str,
                       history_path: str | None = None) -> CaptureState:
    """Consume every page capture available in ``source`` (a streaming DataFrame) and stop."""
    state = CaptureState(state_root)
    if history_path is not None:
        keep_by_day(spark, history_path)
    query = (source.writeStream
             .foreachBatch(lambda df, epoch: process_page_batch(spark, df, retailers, state, history_path, epoch))
             .option("checkpointLocation", state.checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return state


def page_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Page captures arriving as Parquet files in ``source_dir``, with a declared schema."""
    return (spark.readStream.schema(PAGE_CAPTURES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def captured_rows(spark: SparkSession, state: CaptureState) -> DataFrame:
    """The current OK rows of every run processed by the stream."""
    rows = _read_or_none(spark, state.run_rows)
    if rows is None:
        return spark.createDataFrame([], "run_id bigint").limit(0)
    newest = rows.groupBy("run_id").agg(F.max("epoch").alias("epoch"))
    return rows.join(newest, ["run_id", "epoch"], "left_semi").select(*OBSERVATION_COLUMNS, "run_id", "query_index")


def current_run_summary(spark: SparkSession, state: CaptureState) -> DataFrame:
    """Each run's counts as last recomputed by the stream."""
    s = spark.read.parquet(state.summaries)
    newest = s.groupBy("run_id").agg(F.max("_epoch").alias("_epoch"))
    return s.join(newest, ["run_id", "_epoch"]).dropDuplicates(["run_id"]).select(
        "retailer", "run_id", "ok_rows", "total_rows", "publishable")
