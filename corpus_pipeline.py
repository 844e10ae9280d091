"""Clean a corpus of documents and pack it into training sequences.

Each stage takes (spark, docs, tables) and returns what the next one works on. All
but the last return the columns of ``docs``; ``tables`` is the folder that holds the
labels and benchmark questions.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.decontaminate import find_benchmark_items
from shelfwatch.llm.encoding import tokenizer_encoder
from shelfwatch.llm.line_dedup import drop_site_boilerplate
from shelfwatch.llm.ngram_join import ngram_jaccard_join
from shelfwatch.llm.packing import pack, tokenized_pieces
from shelfwatch.llm.quality import judge_quality
from shelfwatch.session import cut_lineage


ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """Add a number that tells rows apart, also those without an id; repeated rows share theirs."""
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules and are not unusual by their statistics.

    Texts without ten words go, null ones included. Repeated rows share one fate.
    """
    rows = _numbered(docs)
    judged = judge_quality(rows, spark.read.parquet(f"{tables}/labels.parquet"), row_col=ROW)
    return rows.join(judged.where("not kept").select(ROW).distinct(), ROW, "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The same rows without the boilerplate lines of their site; null texts stay null."""
    return drop_site_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, and one of each repeated row.

    A document without an id stays only if no other one of its group has an id.
    Texts without words have no near-duplicates.
    """
    rows = _numbered(docs)
    groups = ngram_jaccard_join(rows, ROW).select(ROW, "component_id").distinct()
    ids = rows.groupBy(ROW).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    members = cut_lineage(groups.join(ids, ROW), "group-members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)).alias("first"))
    rest = members.join(first.select(f"first.{ROW}"), ROW, "left_anti").select(ROW)
    kept = rows.join(rest, ROW, "left_anti")
    repeated = members.where("copies > 1").select(ROW)
    if not repeated.isEmpty():
        kept = kept.join(repeated, ROW, "left_anti").unionByName(kept.join(repeated, ROW, "left_semi").dropDuplicates([ROW]))
    return kept.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark question; null and empty texts hold none."""
    rows = _numbered(docs)
    found = find_benchmark_items(rows, spark.read.parquet(f"{tables}/benchmark.parquet"), ROW)
    return rows.join(found.select(ROW).distinct(), ROW, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in sequences of 1024 tokens; a null text is an end token alone."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(tokenized_pieces(docs, partial(tokenizer_encoder, vocabulary, False), 2, 1024), 1024)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in ``tables``; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
