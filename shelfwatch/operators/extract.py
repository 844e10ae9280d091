"""Card extraction from captured pages, and placeholder rows for failed pages.

Markup parsing is the one step that needs Python on the executors. It runs
with ``mapInArrow``: each task parses its own pages batch by batch and emits
Arrow record batches of cards, with no shuffle and no row-at-a-time UDF. Only
the columns the cards need cross into Python, and failed pages are filtered
out before that. Spark limits an Arrow batch by its rows, so markup crosses in
short pieces, one a row: a batch then stays small however long the pages are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

import shelfwatch
from shelfwatch.functions.html_cards import parse_cards

# Executors receive the engine's code with the task, so nothing needs installing.
cloudpickle.register_pickle_by_value(shelfwatch)

PAGE_PASS_THROUGH = ["page_id", "retailer", "market", "currency", "run_id", "query_index", "query",
                     "url", "scraped_at"]

EXTRACTED_SCHEMA = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("retailer", T.StringType()),
     T.StructField("market", T.StringType()), T.StructField("currency", T.StringType()),
     T.StructField("run_id", T.LongType()), T.StructField("query_index", T.IntegerType()),
     T.StructField("query", T.StringType()), T.StructField("url", T.StringType()),
     T.StructField("scraped_at", T.StringType()),
     T.StructField("card_index", T.IntegerType()), T.StructField("sku", T.StringType()),
     T.StructField("label", T.StringType()), T.StructField("brand", T.StringType()),
     T.StructField("promo", T.StringType()), T.StructField("card_url", T.StringType()),
     T.StructField("parse_error", T.StringType())])

PAGES_AT_ONCE = 100
"""Pages whose markup and cards a task holds as Python objects at a time."""

CHARS_AT_ONCE = 8_000_000
"""Characters of markup from which a task parses the pages that it holds, even if they are fewer."""

PIECE_CHARS = 1000
"""Characters of markup in one row on its way into Python."""

_ARROW_TYPES = {"page_id": pa.int64(), "run_id": pa.int64(), "query_index": pa.int32(),
                "card_index": pa.int32()}


def _cards_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.name for f in EXTRACTED_SCHEMA.fields]
    slices = (batch.slice(start, PAGES_AT_ONCE) for batch in batches for start in range(0, batch.num_rows, PAGES_AT_ONCE))
    for batch in slices:
        cols = {name: batch.column(name).to_pylist() for name in PAGE_PASS_THROUGH + ["html"]}
        out: dict[str, list] = {name: [] for name in names}
        for i, html in enumerate(cols["html"]):
            try:
                rows = parse_cards(html)
                error = None
            except Exception as exc:  # a page that cannot be parsed becomes a failure row
                rows = []
                error = type(exc).__name__
            emitted = [(j, *row, None) for j, row in enumerate(rows)]
            if error is not None:
                emitted = [(None, None, None, None, None, None, error)]
            for card in emitted:
                for name in PAGE_PASS_THROUGH:
                    out[name].append(cols[name][i])
                for name, value in zip(names[len(PAGE_PASS_THROUGH):], card):
                    out[name].append(value)
        arrays = [pa.array(out[n], type=_ARROW_TYPES.get(n, pa.string())) for n in names]
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def _whole_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put pages together from their pieces, which follow each other; ``piece`` counts them from 0."""
    names = PAGE_PASS_THROUGH + ["html"]
    pages: list[tuple] = []
    pieces: list[str] = []
    chars = 0

    def joined() -> pa.RecordBatch:
        columns = zip(names, zip(*pages))
        return pa.RecordBatch.from_arrays([pa.array(c, type=_ARROW_TYPES.get(n, pa.string())) for n, c in columns], names=names)

    page: tuple = ()
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            for number, piece, *columns in zip(*(part.column(c).to_pylist() for c in ["piece", "html", *PAGE_PASS_THROUGH])):
                if number == 0:
                    if pieces:
                        pages.append((*page, "".join(pieces)))
                    if len(pages) == PAGES_AT_ONCE or chars >= CHARS_AT_ONCE:
                        yield joined()
                        pages, chars = [], 0
                    page, pieces = tuple(columns), []
                pieces.append(piece)
                chars += len(piece)
    if pieces:
        pages.append((*page, "".join(pieces)))
        yield joined()


def _cards_of_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _cards_of_batches(_whole_pages(batches))


def successful_pages(pages: DataFrame) -> DataFrame:
    """Pages fetched with status 200 that carry markup."""
    return pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def page_pieces(pages: DataFrame) -> DataFrame:
    """The markup of each page in pieces that follow each other, counted from 0 in ``piece``."""
    pieces = F.regexp_extract_all("html", F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))
    return pages.select(*PAGE_PASS_THROUGH, F.posexplode(pieces).alias("piece", "html"))


def extract_with_errors(pages: DataFrame) -> DataFrame:
    """Cards of every successful page, plus one row with ``parse_error`` for a page that failed to parse.

    Pages are parsed where they are read, so markup is never shuffled. Copies of a
    page give equal rows, and these are dropped afterwards.
    """
    return page_pieces(successful_pages(pages)).mapInArrow(_cards_of_pieces, EXTRACTED_SCHEMA).distinct()


def extract_cards(pages: DataFrame) -> DataFrame:
    """One row per product card of every successful page, in document order per page."""
    cards = extract_with_errors(pages).where(F.col("parse_error").isNull())
    return cards.select("page_id", "retailer", "run_id", "query_index", "scraped_at", "card_index",
                        "sku", "label", "brand", "promo", "card_url")


FAILURE_PLACEHOLDER = "-"


def failure_status(http_status, fetch_error):
    """``HTTP_<code>`` for an answered page, else ``PARSE_ERROR:<exception name>``."""
    return F.when(http_status.isNotNull(), F.concat(F.lit("HTTP_"), http_status.cast("string"))) \
            .otherwise(F.concat(F.lit("PARSE_ERROR:"), F.coalesce(fetch_error, F.lit(""))))


def failure_observations(failed: DataFrame, status) -> DataFrame:
    """Placeholder observation rows for failed pages, with the given status column."""
    ph = F.lit(FAILURE_PLACEHOLDER)
    none_s = F.lit(None).cast("string")
    none_d = F.lit(None).cast("double")
    return failed.select(
        "page_id", "run_id", "query_index", "scraped_at", "retailer", "market", "currency",
        F.concat(F.lit("query:"), F.col("query")).alias("product_id"),
        ph.alias("brand"), ph.alias("variant"), ph.alias("sugar_class"), ph.alias("pack"),
        ph.alias("container"), none_s.alias("title"), none_d.alias("base_price"),
        none_d.alias("unit_price"), none_s.alias("unit_price_basis"),
        none_s.alias("clubcard_price_text"), none_d.alias("deposit"),
        none_d.alias("sugar_g_per_serving"), F.col("url").alias("source_url"),
        status.alias("status"), F.lit(1).alias("pack_count"), none_d.alias("total_litres"),
        F.lit(False).alias("is_flavoured"),
    )


def failure_rows(pages: DataFrame) -> DataFrame:
    """One placeholder observation per page whose status is not 200 (NULL included)."""
    failed = pages.where(F.coalesce(F.col("http_status") != 200, F.lit(True)))
    return failure_observations(failed, failure_status(F.col("http_status"), F.col("fetch_error")))


# SQL definitions of the results (DuckDB dialect) over tables named after the inputs.
FAILED_PAGE_ROWS_SQL = """
SELECT page_id, run_id, scraped_at, retailer, market, currency, 'query:' || query AS product_id,
       '-' AS brand, '-' AS variant, '-' AS sugar_class, '-' AS pack, '-' AS container,
       NULL::VARCHAR AS title, NULL::DOUBLE AS base_price, NULL::DOUBLE AS unit_price,
       NULL::VARCHAR AS unit_price_basis, NULL::VARCHAR AS clubcard_price_text, NULL::DOUBLE AS deposit,
       NULL::DOUBLE AS sugar_g_per_serving, url AS source_url,
       CASE WHEN http_status IS NOT NULL THEN 'HTTP_' || http_status::VARCHAR
            ELSE 'PARSE_ERROR:' || coalesce(fetch_error, '') END AS status,
       1 AS pack_count, NULL::DOUBLE AS total_litres, false AS is_flavoured
FROM (SELECT DISTINCT ON (page_id) * FROM page_captures)
WHERE http_status IS NULL OR http_status <> 200
"""
