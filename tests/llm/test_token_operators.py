"""Encoding, packing, token files, address rules and licences on small made-up rows."""

import os
import random
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm.encoding import tokenizer_encoder
from shelfwatch.llm.license_scan import scan_licenses
from shelfwatch.llm.packing import pack, plan_bins, tokenized_pieces
from shelfwatch.llm.token_files import read_token_files, write_token_files
from shelfwatch.llm.url_filter import judge_addresses, segment_names

VOCABULARIES = os.environ["TOKENIZER_DIR"]
BYTES, WORDS = (os.path.join(VOCABULARIES, f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
PARTS = ["a", "Bc", "'s", "é", "×", ".", ",", " ", "  ", "\n", "\t", "\xa0", "\u3000", "12", "İ", "Σ", "\u0301", "<|endoftext|>", "<|EndOfText|>", "<|startoftext|>", "-", "\x1c", "日本"]


def _texts(n, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(n)] + [None, "", "word. " * 700]


def _whole(path, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("encoder, path", [(partial(tokenizer_encoder, BYTES, False), BYTES), (partial(tokenizer_encoder, WORDS, True), WORDS)])
def test_pieces_encode_like_whole_texts(encoder, path):
    texts = _texts(3000)
    for _ in range(2):  # the second time from memory
        ids, at = encoder()(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == _whole(path, texts)


def test_packing_places_every_token_once(spark):
    texts = _texts(200) + ["x y z " * 5]
    rows = list(enumerate(texts)) + [(0, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as piece").repartition(5)
    placed = pack(tokenized_pieces(docs, partial(tokenizer_encoder, BYTES, False), 2, 64), 64).collect()
    whole = {i: ids + [2] for i, ids in enumerate(_whole(BYTES, texts))}
    assert sum(p.length for p in placed) == sum(len(whole[i]) for i, _ in rows)
    bins = {}
    for p in placed:
        assert np.frombuffer(p.ids, "<u4").tolist() == whole[p.doc_id][p.start:p.start + p.length]
        assert p.length == 64 or p.piece == 0
        bins.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(bins) <= 1.05 * sum(p.length for p in placed) / 64 + 1
    assert pack(tokenized_pieces(docs.limit(0), partial(tokenizer_encoder, BYTES, False), 2, 64), 64).count() == 0


def test_two_items_replace_the_smallest():
    counts = np.zeros(11, int)
    counts[[6, 3, 2]] = [1, 1, 2]  # greedy gives 6 + 3; 6 + 2 + 2 leaves no gap
    assert plan_bins(counts, 10) == [(1, [6, 2, 2]), (1, [3])]


def test_token_files_round_trip(spark, tmp_path):
    texts = _texts(300, 2)
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    folder = str(tmp_path / "tokens")
    files = write_token_files(docs, folder, partial(tokenizer_encoder, WORDS, True), 1)
    got = sorted(read_token_files(spark, files, folder).collect())
    start = 0
    for row, (i, ids) in zip(got, sorted(zip((i for i, _ in rows), _whole(WORDS, texts)))):
        ids = np.array(ids + [1], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, zlib.crc32(row.ids)) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(got) == len(rows)
    none = write_token_files(docs.limit(0), folder, partial(tokenizer_encoder, WORDS, True), 1)
    assert read_token_files(spark, none, folder).count() == 0


def test_longest_rule_decides(spark):
    urls = {"https://A.Example.ORG/en/12?q": ("a.example.org", "/en/12", "example.org/en/1", "block"),
            "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
            "x://example.org/es/": ("example.org", "/es/", "example.org/es/", "block"),
            "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
            "http://b.com/de/1#x": ("b.com", "/de/1", "com/de/", "block"), "http://b.com/fr/": ("b.com", "/fr/", "com/fr/", "allow"),
            "http://example.org": ("example.org", "", None, "allow"), "http://example.org?a/b://c/es/": ("example.org", "", None, "allow"),
            "no address": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "<p>casino win</p> <b>garden</b> news") for i, u in enumerate(urls)], "page_id long, url string, html string")
    labels = spark.createDataFrame([(0, False), (1, False), (2, True)], "page_id long, bad boolean")
    got = judge_addresses(pages, labels=labels).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == list(urls.values())
    assert judge_addresses(pages.limit(0), labels=labels).count() == 0


def test_words_in_names_decide_where_no_rule_fits(spark):
    # Made-up addresses: hosts with the word casino are bad.
    rows = [(i, f"http://{('casino' if i % 2 else 'garden') + w}.net/{i}", f"<p>casino garden {w}</p>")
            for i, w in enumerate(["win", "news", "club", "shop", "best", "home"] * 5)]
    labels = spark.createDataFrame([(i, bool(i % 2)) for i in range(20)], "page_id long, bad boolean")
    got = judge_addresses(spark.createDataFrame(rows, "page_id long, url string, html string"), labels=labels).collect()
    assert all((r.verdict == "block") == bool(r.page_id % 2) for r in got)
    counts = spark.createDataFrame([("casino", 50), ("win", 40), ("in", 90), ("as", 90)], "word string, count long")
    names = spark.createDataFrame([("casinowin",), ("zz",)], "name string")
    assert {r.name: r.words for r in segment_names(names, counts).collect()} == {"casinowin": ["casino", "win"], "zz": ["zz"]}


def test_rules_carry_over_to_hosts_that_they_do_not_name(spark):
    # Made-up addresses: the rules block one section of some hosts, and the same section is bad elsewhere.
    rng = random.Random(4)
    name = lambda: "".join(rng.choices("abcdefgh", k=6))
    rows = [(i, f"https://{name()}.{rng.choice(['com', 'net'])}/{'casino' if i % 3 == 0 else rng.choice(['news', 'garden'])}/{i}", "<p>x</p>")
            for i in range(300)]
    rows += [(rows[0][0], rows[0][1], None), (None, "https://" + "a" * 70 + ".net/casino/", "<p>" + "a" * 70 + "</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as bad", "'x' as word")
    rules = [("com/casino/", "block"), ("com/news/", "allow"), ("com/garden/", "allow")]
    got = judge_addresses(pages, rules).collect()
    held_out = [r for r in got if r.rule is None]
    assert len(got) == len(rows) and len(held_out) > 100
    assert all((r.verdict == "block") == r.path.startswith("/casino/") for r in held_out)
    assert {r.verdict for r in judge_addresses(pages, []).collect()} == {"allow"}


def test_files_take_their_own_licence_or_the_nearest_one(spark):
    rows = [("r/LICENSE", "Released under the MIT License."), ("r/a.py", "x = 1"), ("r/lib/COPYING", "Licensed under the Apache License, Version 2.0."),
            ("r/lib/deep/b.py", None), ("r/lib/c.py", "text\nLicensed under CC BY-NC 4.0.\nmore"), ("other/d.py", ""), ("e.py", "a licence to read"),
            (None, "Released under the MIT License."), ("r/a.py", "x = 1")]
    got = scan_licenses(spark.createDataFrame(rows, "path string, text string").selectExpr("*", "1 as line"))
    key = lambda x: (x[0], x[1] or "", x[2] or "")
    assert sorted(((r.path or "", r.license, r.found_in) for r in got.collect()), key=key) == sorted([
        ("r/LICENSE", "MIT", "r/LICENSE"), ("r/a.py", "MIT", "r"), ("r/a.py", "MIT", "r"), ("r/lib/COPYING", "Apache-2.0", "r/lib/COPYING"),
        ("r/lib/deep/b.py", "Apache-2.0", "r/lib"), ("r/lib/c.py", "CC-BY-NC-4.0", "r/lib/c.py"), ("other/d.py", None, None),
        ("e.py", None, None), ("", None, None)], key=key)
    assert scan_licenses(got.select("path", "license").limit(0).withColumnRenamed("license", "text")).count() == 0
