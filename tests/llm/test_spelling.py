"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

from shelfwatch.llm.spelling import group_spellings, neighbour_keys, word_keys, _reduced


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts: list[str | None]) -> set[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate(lower)) if len(w) >= 5)
    n = {w: k for w, k in found.items() if k >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= 2 * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


def test_agrees_with_comparing_all_words(spark):
    rng = random.Random(4)
    letters = "abcÀéÿ÷"
    words = ["".join(rng.choices(letters, k=rng.randint(4, 7))) for _ in range(900)]
    long = "x" * 3000
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(900)], k=60)) for _ in range(250)]
    # Made-up odd rows: no text, other letters, upper case, very long words, signs between words.
    texts += [None, "", "  \n", "日本語 ΑΒΓΔΕ", "ABCAB-abcab_Abcab1abcabÉ", f"{long} {long}y {long}", f"{long}y {long}y\t{long}", texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, "w", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int").repartition(5)
    found = [tuple(r) for r in group_spellings(docs).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(texts)
    assert len({r[2] for r in found}) < len(found) and any(r[1] != r[2] for r in found if r[1])


def test_no_words(spark):
    empty = spark.createDataFrame([], "text string")
    assert group_spellings(empty).collect() == []


def test_neighbourhood_holds_every_edit():
    word = "kappéla"
    keys = {int(k) for block in neighbour_keys(_reduced([word])) for k in block.ravel()}
    edits = [word[:i] + word[i + 1:] for i in range(7)] + [word[:i] + "ö" + word[i:] for i in range(8)] + [word[:i] + "z" + word[i + 1:] for i in range(7)]
    assert {int(word_keys([e])[0]) for e in edits} <= keys
    assert int(word_keys(["kappelabc"])[0]) not in keys


def test_the_vocabulary_is_not_broadcast(spark):
    docs = spark.createDataFrame([("colour colour colour color color color color color color",)], "text string")
    assert "BroadcastHashJoin" not in group_spellings(docs)._jdf.queryExecution().toString()
