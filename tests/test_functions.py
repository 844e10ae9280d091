"""Label parsing and listing enrichment on hand-written listings.

All rows here are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators.listings import with_attributes, with_parsed_labels

LABELS = [
    ("Cola Bottle (2 L), €4.15", "Cola Bottle (2 L)", 4.15, "2 L"),
    ("Cola (1,5 L), € 2.50", "Cola (1", 2.50, None),
    ("Cola (2 L) €4.15", "Cola (2 L) €4.15", 4.15, "2 L"),
    ("Cola (2 L), was €4.00 now €3.00", "Cola (2 L)", 4.00, "2 L"),
    ("Cola (2 L), €3", "Cola (2 L)", None, "2 L"),
    ("Cola (2 L), €1,299.00", "Cola (2 L)", None, "2 L"),
    ("Cola (New) (2 L), €2.999", "Cola (New) (2 L)", 2.99, "New"),
    ("", "", None, None),
    (" Cola Zero (500 ml)\t, € 1.20", "Cola Zero (500 ml)", 1.20, "500 ml"),
    ("Cola ( 330 ml ), €0.00", "Cola ( 330 ml )", 0.0, "330 ml"),
]


def test_parse_labels(spark):
    df = spark.createDataFrame([(i, l) for i, (l, *_rest) in enumerate(LABELS)], "card_id int, label string")
    got = {r.card_id: (r.name, r.base_price, r.pack) for r in with_parsed_labels(df).collect()}
    for i, (_, name, price, pack) in enumerate(LABELS):
        assert got[i] == (name, price, pack), LABELS[i]


# name, price -> sugar_class, variant, is_flavoured, pack, container, pack_count, total_litres, unit_price
ENRICHMENT = [
    ("Cola Bottle (2 L)", 4.15, "full", "Original", False, "2 L", "PET", 1, 2.0, 2.08),
    ("Cola Zero Sugar Can 12 Pack (330 ml)", 9.00, "zero", "Zero Sugar", False, "330 ml", "Can", 12, 3.96, 2.27),
    ("Diet Cola Twin Pack (1.75 L)", 5.00, "diet", "Diet Coke", False, "1.75 L", "PET", 2, 3.5, 1.43),
    ("Cola Zero Cherry (500 ml)", 2.10, "zero", "Cherry", True, "500 ml", "PET", 1, 0.5, 4.20),
    ("Cola Vanilla Glass 4pack (250ML)", 5.00, "full", "Vanilla", True, "250ML", "Glass", 4, 1.0, 5.00),
    ("Cola No Sugar (2 L)", 2.25, "zero", "Original", False, "2 L", "PET", 1, 2.0, 1.12),
    ("Cola Light (2 L)", 5.35, "diet", "Original", False, "2 L", "PET", 1, 2.0, 2.67),
    ("Mexican Cola Glass (355 ml)", 3.00, "full", "Original", False, "355 ml", "Can", 1, 0.355, 8.45),
    ("Cola 24 x 330ml", 15.00, "full", "Original", False, None, "PET", 1, 0.33, 45.45),
    ("Cola 2 Litre", 4.15, "full", "Original", False, None, "PET", 1, None, None),
    ("Cola Can 12-Pack (33 cl)", 9.00, "full", "Original", False, "33 cl", "Can", 1, None, None),
    ("Cola 0 Pack (1 L)", 2.00, "full", "Original", False, "1 L", "PET", 0, 0.0, None),
    ("Cola (1 L)", 0.00, "full", "Original", False, "1 L", "PET", 1, 1.0, None),
    ("Cola (0 ml)", 1.00, "full", "Original", False, "0 ml", "PET", 1, None, None),
    ("Cola (1.2.3 L)", 2.00, "full", "Original", False, "1.2.3 L", "PET", 1, None, None),
    ("Cola (2 L)", 4.15, "full", "Original", False, "2 L", "PET", 1, 2.0, 2.08),
    ("Cola zéro (1,5 L)", 3.00, "full", "Original", False, "1,5 L", "PET", 1, 5.0, 0.6),
    ("Cola TWINPACK 6 pack (1 L)", 3.00, "full", "Original", False, "1 L", "PET", 2, 2.0, 1.5),
    ("Cola Bottle (1.5\u00a0L)", 3.00, "full", "Original", False, "1.5\u00a0L", "PET", 1, 1.5, 2.0),
    ("Cola 6\u00a0Pack Can (330\u00a0ml)", 6.00, "full", "Original", False, "330\u00a0ml", "Can", 6, 1.98, 3.03),
]


def test_enrichment(spark):
    rows = [(i, name, float(price)) for i, (name, price, *_r) in enumerate(ENRICHMENT)]
    df = spark.createDataFrame(rows, "card_id int, name string, base_price double")
    df = df.withColumn("pack", F.regexp_extract("name", r"\(([^)]+)\)", 1))
    df = df.withColumn("pack", F.when(F.col("pack") != "", F.col("pack")))
    got = {r.card_id: r for r in with_attributes(df).collect()}
    for i, (name, _p, sugar, variant, flav, pack, cont, count, litres, upl) in enumerate(ENRICHMENT):
        r = got[i]
        assert (r.sugar_class, r.variant, r.is_flavoured, r.container, r.pack_count) == \
            (sugar, variant, flav, cont, count), name
        assert r.total_litres == (None if litres is None else pytest.approx(litres)), name
        assert r.unit_price == upl, name
