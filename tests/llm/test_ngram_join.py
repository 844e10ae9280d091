"""The n-gram join against comparing every pair of rows."""

import random

import pytest

from shelfwatch.llm.ngram_join import ngram_jaccard_join


def _words(text):
    out, word = [], ""
    for c in (text or "") + " ":
        if c in " \t\n\x0b\x0c\r":
            out, word = out + [word] * bool(word), ""
        else:
            word += c.lower() if c.isascii() else c
    return out


def _expected(rows):
    sets = []
    for _, text in rows:
        w = _words(text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return sorted((rows[i][0], len(sets[i]), min(rows[j][0] for j in range(len(rows)) if group[j] == group[i]))
                  for i in range(len(rows)))


def _near_copies(seed):
    """Made-up texts: edited copies of a few bases, some of which share a passage."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcde", k=rng.randint(1, 4)))
    passage = [word() for _ in range(40)]
    rows = []
    for base in range(6):
        text = [word() for _ in range(rng.choice([4, 30, 120]))] + passage * (base % 2)
        for _ in range(rng.choice([1, 5, 60])):
            copy = list(text)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows) * 7 % 1009, " ".join(copy)))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_those_of_all_pairs(spark, seed):
    rows = _near_copies(seed) + [(2001, None), (2002, ""), (2003, " \n\t"), (2004, "One  two"), (2005, "one\ntwo"),
                                 (2006, "É a b c d"), (2007, "é a b c d"), (2008, "one two three"), (2008, "one two three")]
    found = ngram_jaccard_join(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == _expected(rows)


def test_small_blocks_find_the_same_links(spark, monkeypatch):
    monkeypatch.setattr("shelfwatch.llm.ngram_join.BLOCK_WEIGHT", 2_000)
    rows = _near_copies(3)
    found = ngram_jaccard_join(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == _expected(rows)


def test_no_rows_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_jaccard_join(empty).count() == 0
    extra = spark.createDataFrame([(1, "a b", 5, 6), (2, "a b", 7, 8)], "doc_id long, text string, component long, n int")
    assert sorted(map(tuple, ngram_jaccard_join(extra).collect())) == [(1, 1, 1), (2, 1, 1)]
