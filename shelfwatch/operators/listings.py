"""Listing enrichment: from a product card to a typed observation row.

All derivations are native column expressions evaluated in one projection per
step, so a card table of any size is enriched in a single narrow stage with no
shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import classify as C
from shelfwatch.functions import quantities as Q
from shelfwatch.functions.labels import parse_label_columns
from shelfwatch.functions.text import strip
from shelfwatch.schema import OBSERVATION_COLUMNS

UNKNOWN = "Unknown"
UNIT_BASIS = "litre"


def with_parsed_labels(cards: DataFrame, label: str = "label") -> DataFrame:
    """Add ``name``, ``pack`` and ``base_price`` parsed from the label column."""
    return cards.withColumns(parse_label_columns(F.col(label)))


def with_attributes(df: DataFrame, name: str = "name", pack: str = "pack",
                    price: str = "base_price") -> DataFrame:
    """Add the derived product attributes and the price per litre.

    ``pack`` is the parsed pack text (NULL when the name has none); the
    container rule sees it before the ``Unknown`` fallback is applied.
    """
    n = F.col(name)
    df = df.withColumns({
        "sugar_class": C.sugar_class(n),
        "variant": C.variant(n),
        "is_flavoured": C.is_flavoured(n),
        "container": C.container(n, F.col(pack)),
        "pack_count": Q.pack_count(n),
        "_unit_litres": Q.unit_litres(n),
    })
    df = df.withColumn("total_litres", Q.total_litres(F.col("_unit_litres"), F.col("pack_count")))
    df = df.withColumn("unit_price", Q.unit_price(F.col(price), F.col("total_litres")))
    return df.drop("_unit_litres")


def pack_or_unknown(pack: Column) -> Column:
    return F.coalesce(F.nullif(pack, F.lit("")), F.lit(UNKNOWN))


def enrich_listings(cards: DataFrame) -> DataFrame:
    """Every card with its parsed label, attributes and price per litre; nothing is dropped."""
    df = with_attributes(with_parsed_labels(cards))
    return df.select(
        "card_id", "name", pack_or_unknown(F.col("pack")).alias("pack"), "base_price",
        "sugar_class", "variant", "is_flavoured", "container", "pack_count",
        "total_litres", "unit_price",
    )


def observation_columns(cards: DataFrame, page_url: str) -> list[Column]:
    """The 22 observation columns for enriched cards (``name``/``pack``/``base_price`` present).

    The brand is stripped and falls back to ``Unknown``; the link falls back
    to the search page address when it is missing or empty.
    """
    return [
        F.col("scraped_at"), F.col("retailer"), F.col("market"), F.col("currency"),
        F.col("sku").alias("product_id"),
        F.coalesce(F.nullif(strip(F.col("brand")), F.lit("")), F.lit(UNKNOWN)).alias("brand"),
        F.col("variant"), F.col("sugar_class"),
        pack_or_unknown(F.col("pack")).alias("pack"),
        F.col("container"),
        F.col("name").alias("title"),
        F.col("base_price"), F.col("unit_price"),
        F.lit(UNIT_BASIS).alias("unit_price_basis"),
        F.col("promo").alias("clubcard_price_text"),
        F.lit(None).cast("double").alias("deposit"),
        F.lit(None).cast("double").alias("sugar_g_per_serving"),
        F.coalesce(F.nullif(F.col("card_url"), F.lit("")), F.col(page_url)).alias("source_url"),
        F.lit("OK").alias("status"),
        F.col("pack_count"), F.col("total_litres"), F.col("is_flavoured"),
    ]


def build_observations(cards: DataFrame, page_url: str = "page_url",
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed OK observation per card, plus the ``keep`` columns in front."""
    df = with_attributes(with_parsed_labels(cards))
    cols = observation_columns(df, page_url)
    out = df.select(*[F.col(k) for k in keep], *cols)
    return out.select(*keep, *OBSERVATION_COLUMNS)


def build_observations_from_parsed(cards: DataFrame, page_url: str,
                                   keep: tuple[str, ...] = ()) -> DataFrame:
    """As :func:`build_observations` for cards whose label is already parsed."""
    df = with_attributes(cards)
    return df.select(*[F.col(k) for k in keep], *observation_columns(df, page_url))


# ---------------------------------------------------------------------------
# SQL definitions of the results (DuckDB dialect) over tables named after the inputs.

_STRIP_SQL = "regexp_replace({x}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"

PARSED_CARDS_CTE = f"""
cards AS (SELECT DISTINCT ON (card_id) * FROM feed_cards),
named AS (
  SELECT *, CASE WHEN contains(label, ',') THEN {_STRIP_SQL.format(x="split_part(label, ',', 1)")}
                 ELSE label END AS name,
         TRY_CAST(nullif(regexp_extract(label, '€[\\s\\p{{Z}}]?([0-9]+\\.[0-9]{{2}})', 1), '') AS DOUBLE)
           AS base_price
  FROM cards),
parsed AS (
  SELECT *, CASE WHEN regexp_matches(name, '\\(([^)]+)\\)')
                 THEN {_STRIP_SQL.format(x="regexp_extract(name, '\\(([^)]+)\\)', 1)")} END AS pack
  FROM named)"""

PARSED_LABELS_SQL = f"WITH {PARSED_CARDS_CTE}\nSELECT card_id, name, pack, base_price FROM parsed"

PRICED_CARDS_SQL = (f"WITH {PARSED_CARDS_CTE}\n"
                    "SELECT card_id, retailer, run_id, sku, base_price FROM parsed WHERE base_price IS NOT NULL")

SUGAR_CLASS_SQL = f"""WITH {PARSED_CARDS_CTE}
SELECT card_id, name,
  CASE WHEN contains(lower(name), 'zero') OR contains(lower(name), 'no sugar') THEN 'zero'
       WHEN contains(lower(name), 'diet') OR contains(lower(name), 'light') THEN 'diet'
       ELSE 'full' END AS sugar_class
FROM parsed"""

VARIANT_SQL = f"""WITH {PARSED_CARDS_CTE}
SELECT card_id, name,
  CASE WHEN contains(lower(name), 'cherry') THEN 'Cherry'
       WHEN contains(lower(name), 'vanilla') THEN 'Vanilla'
       WHEN contains(lower(name), 'zero') THEN 'Zero Sugar'
       WHEN contains(lower(name), 'diet') THEN 'Diet Coke'
       ELSE 'Original' END AS variant
FROM parsed"""

FLAVOUR_FLAG_SQL = f"""WITH {PARSED_CARDS_CTE}
SELECT card_id, name, contains(lower(name), 'cherry') OR contains(lower(name), 'vanilla') AS is_flavoured
FROM parsed"""

CONTAINER_SQL = f"""WITH {PARSED_CARDS_CTE}
SELECT card_id, name,
  CASE WHEN contains(lower(name || ' ' || coalesce(pack, '')), 'can') THEN 'Can'
       WHEN contains(lower(name || ' ' || coalesce(pack, '')), 'glass') THEN 'Glass'
       ELSE 'PET' END AS container
FROM parsed"""

PACK_COUNT_SQL = f"""WITH {PARSED_CARDS_CTE}
SELECT card_id, name,
  CASE WHEN regexp_matches(name, '(?i)twin[\\s\\p{{Z}}]*pack') THEN 2
       WHEN regexp_matches(name, '(?i)([0-9]+)[\\s\\p{{Z}}]*pack')
         THEN TRY_CAST(regexp_extract(name, '(?i)([0-9]+)[\\s\\p{{Z}}]*pack', 1) AS INTEGER)
       ELSE 1 END AS pack_count
FROM parsed"""
