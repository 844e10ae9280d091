"""Corpus jobs over a folder of tables, each a function of (session, folder)."""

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
from shelfwatch.llm.secrets import secret_report
from shelfwatch.llm.token_counts import count_tokens, estimate_pieces
from shelfwatch.llm.token_files import read_token_files, write_token_files
from shelfwatch.llm.url_filter import judge_addresses
from shelfwatch.session import new_work_dir


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def site_line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the lines that their site repeats."""
    return drop_site_boilerplate(_table(spark, tables, "documents")).select("doc_id", "source", "text", "dropped_lines")


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document."""
    return secret_report(_table(spark, tables, "documents"))


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    return judge_quality(_table(spark, tables, "documents"), _table(spark, tables, "labels"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return ngram_jaccard_join(_table(spark, tables, "documents"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark questions, with the number of questions and the largest share of one."""
    found = find_benchmark_items(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return found.groupBy("doc_id").agg(F.count("*").alias("n_questions"), F.max("share").alias("largest_share"))


def unigram_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Words and tokens of every document, by the piece frequencies of all documents."""
    docs = _table(spark, tables, "documents")
    return count_tokens(docs, estimate_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether to keep each page, by its address."""
    return judge_addresses(_table(spark, tables, "pages"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = tokenized_pieces(_table(spark, tables, "documents"), partial(tokenizer_encoder, vocabulary, False), 2, 1024)
    return pack(pieces.select("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length",
                              F.crc32("ids").alias("ids_crc32")), 1024)


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document's token ids to binary files and index what they hold."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_work_dir(spark, "tokens")
    files = write_token_files(_table(spark, tables, "documents"), folder, partial(tokenizer_encoder, vocabulary, True), 1)
    return read_token_files(spark, files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
