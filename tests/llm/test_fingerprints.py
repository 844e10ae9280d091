"""Fingerprints against the same hashes' rule on small texts, and their power to tell edits from other texts."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from shelfwatch.llm.fingerprints import BAND, build_lexicon, fingerprint_texts, likeness

SCHEMA = "doc_id long, text string, fingerprint string, word string, term long"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", 3) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_lexicon_holds_the_band(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(400)], k=30)) for _ in range(300)] + [None, "", "W1, w1!"]
    having = {w: sum(w in (t or "").lower().replace(",", "").replace("!", "").split() for t in texts) for w in words}
    total = len(texts) - 1
    expected = {w for w, n in having.items() if n and BAND[0] <= math.log(total / n) <= BAND[1]}
    lexicon = build_lexicon(table(spark, texts))
    hashes = {r.h: r.w for r in spark.createDataFrame([(w,) for w in words], "w string").select("w", F.xxhash64("w").alias("h")).collect()}
    assert {hashes[r.term] for r in lexicon.collect()} == expected


def test_edits_are_told_from_other_texts(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(rng.choices(words, k=rng.choice([12, 80, 600]))) for _ in range(150)]
    def edited(text):
        cut = text.split()
        cut[0] = "changed"
        return " ".join(cut)
    docs = table(spark, texts)
    lexicon = build_lexicon(docs)
    own = fingerprint_texts(docs, lexicon).select("doc_id", "fingerprint")
    changed = fingerprint_texts(table(spark, [edited(t) for t in texts]), lexicon).select("doc_id", F.col("fingerprint").alias("edited"))
    other = own.select((F.col("doc_id") - 1).alias("doc_id"), F.col("fingerprint").alias("other"))
    found = own.join(changed, "doc_id").join(other, "doc_id").select(
        likeness(F.col("fingerprint"), F.col("edited")).alias("near"), likeness(F.col("fingerprint"), F.col("other")).alias("far"),
        likeness(F.col("fingerprint"), F.col("fingerprint")).alias("same")).collect()
    assert all(r.same == 1 for r in found) and all(0 <= r.far < r.near <= 1 for r in found)
    assert sum(r.near for r in found) / len(found) > 0.8 and sum(r.far for r in found) / len(found) < 0.1


def test_odd_rows(spark):
    # Made-up odd texts: none, empty, without words, copies, a very long one.
    long = " ".join(f"x{i}" for i in range(60_000))
    texts = ["a b c", "a b c", None, "", "...", "!!!", "a b c", long, "d"] + [f"word{i} other{i}" for i in range(20)]
    docs = table(spark, texts)
    rows = docs.union(docs.where("doc_id < 2")).union(spark.createDataFrame([(None, "a b c", "x", "y", 3)], SCHEMA))
    found = fingerprint_texts(rows, build_lexicon(docs))
    assert found.columns == ["doc_id", "word", "term", "fingerprint"]
    prints = {r.doc_id: r.fingerprint for r in found.collect()}
    assert found.count() == len(texts) + 3 and prints[None] is None
    assert prints[0] == prints[1] == prints[6] and prints[2] == prints[3]
    assert len({prints[i] for i in (0, 2, 4, 5, 7, 8)}) == 6 and len({len(p) for p in prints.values() if p}) == 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert fingerprint_texts(docs, build_lexicon(docs)).collect() == []
