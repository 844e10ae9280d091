"""The enrichment audit names exactly the stored attributes that the title and price contradict."""

from __future__ import annotations

from shelfwatch.operators import history as H
from shelfwatch.schema import HISTORY_SCHEMA

STORED = {"status": "OK", "retailer": "r1", "title": "Cola Zero Can 12 Pack (330 ml)", "base_price": 9.0, "pack": "330 ml",
          "sugar_class": "zero", "variant": "Zero Sugar", "is_flavoured": False, "container": "Can", "pack_count": 12,
          "total_litres": 3.96, "unit_price": 2.27}


def test_audit_names_wrong_attributes(spark):
    rows = [dict(STORED, run_id=1, product_id="right"),
            dict(STORED, run_id=1, product_id="wrong", container="PET", pack_count=1),
            dict(STORED, run_id=1, product_id="missing", unit_price=None),
            dict(STORED, run_id=1, product_id="failed", status="HTTP_403", container="-")]
    hist = spark.createDataFrame([tuple(r.get(f.name) for f in HISTORY_SCHEMA.fields) for r in rows], HISTORY_SCHEMA)
    got = {r.product_id: r.mismatched for r in H.enrichment_audit(hist).collect()}
    assert got == {"wrong": ["container", "pack_count"], "missing": ["unit_price"]}
