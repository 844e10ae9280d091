"""The corpus pipeline over small tables with odd rows. All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline as C

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(n))


def _table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t) if t else None) for i, t in rows], SCHEMA)


def test_one_of_each_group_stays(spark):
    one, two = _text(1), _text(2)
    near = one.replace(one.split()[60], "changed")
    rows = [(1, one), (1, one), (2, one), (None, one), (3, near), (4, two), (None, _text(3)), (None, _text(3)), (5, None), (6, ""), (7, two + " x"), (8, _text(4))]
    left = C.keep_one_of_near_duplicates(spark, _table(spark, rows), "")
    assert left.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(((r.doc_id or 0, r.text) for r in left.collect()), key=str) == sorted(
        [(0, _text(3)), (1, one), (4, two), (5, None), (6, ""), (8, _text(4))], key=str)


def test_all_stages(spark, tmp_path):
    tables, question = str(tmp_path), _text(50, 30)
    texts = {i: _text(i) for i in range(100, 140)}
    rows = [*texts.items(), (1, texts[100]), (None, texts[101]), (None, "too short"), (2, None), (3, "bad " * 50), (None, f"{_text(7)} {question} {_text(8)}"), (4, _text(9) + " " + question)]
    _table(spark, rows).write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(100, 120)], "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    packed = C.run(spark, tables).collect()
    assert {r.doc_id for r in packed} == {1, *range(101, 140)}
    assert sum(r.length for r in packed) == sum(len(r.ids) // 4 for r in packed)


def test_empty_tables(spark, tmp_path):
    tables = str(tmp_path)
    _table(spark, [(1, "x")]).limit(0).write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    assert C.run(spark, tables).collect() == []
