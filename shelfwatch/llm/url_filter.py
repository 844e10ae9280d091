"""Judge page addresses by rules, and where no rule fits by the words in them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.session import cut_lineage

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
         ("com/de/", "block")]
LONGEST_WORD = 63
"""Letters in a word; no part of a host name between two dots can be longer."""
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_address(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add host and path. Both are empty for a null address and one without ``://``."""
    rest = F.coalesce(F.regexp_extract(url_col, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), _CAPITALS, _CAPITALS.lower()),
        "path": F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)})


def matching_rule(rules: list[tuple[str, str]]) -> F.Column:
    """The longest rule, as (rule, verdict), that fits ``host`` or a parent domain and the start of ``path``."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit("/" + path))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def segment_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Split each distinct ``name`` into the most probable words, as (name, words).

    ``counts`` holds (word, count). All parts of all names are looked up in it by
    one join, so the word list may be of any size. A part that is no known word
    gets a probability that falls tenfold with each letter.
    """
    total = counts.agg(F.sum("count")).first()[0] or 1
    at = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start")
    parts = names.select("name", at).select("name", "start", F.explode(F.sequence(
        F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1))).alias("size"))
    parts = parts.withColumn("word", F.expr("substring(name, start, size)"))
    known = (parts.join(counts, "word").groupBy("name")
             .agg(F.collect_list(F.struct("start", "size", F.log(F.col("count") / total).alias("score"))).alias("known")))

    def best(name: str, known: list) -> list[str]:
        scores = {(k["start"] - 1, k["start"] - 1 + k["size"]): k["score"] for k in known}
        way = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            way.append(max((way[start][0] + scores.get((start, end), -math.log(total) - (end - start) * math.log(10)), start)
                           for start in range(max(0, end - LONGEST_WORD), end)))
        words, end = [], len(name)
        while end:
            words, end = [name[way[end][1]:end], *words], way[end][1]
        return words

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"name": frame.name_, "words": [
                best(n, k if k is not None else []) for n, k in zip(frame.name_, frame.known)]})

    return (names.join(known, "name", "left").withColumnRenamed("name", "name_")
            .mapInPandas(run, "name string, words array<string>"))


def judge_addresses(pages: DataFrame, rules: list[tuple[str, str]] = RULES, labels: DataFrame | None = None) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, score) for every row of ``pages``.

    The longest fitting rule decides. Otherwise the verdict is that of multinomial
    naive Bayes on the words of host and path: ``block`` if the score, the log-odds
    of a bad page, is positive. It is fitted on all pages that a rule decides, so
    that it carries the rules over to hosts that they do not name, or on the pages
    in ``labels`` (page_id, and ``bad`` true or false) if there are any. Names in hosts are split into words
    by their frequency in all page texts. Digits count as one word. Repeated rows
    get equal results, and an address without words gets the prior odds.
    """
    whole = split_address(pages.select("page_id", "url", "html"))
    pages = whole.select("page_id", "host", "path")
    text = F.lower(F.regexp_replace("html", r"(?s)<script.*?</script>|<style.*?</style>|<[^>]*>", " "))
    counts = (whole.select(F.explode(F.regexp_extract_all(text, F.lit("[a-z]+"), F.lit(0))).alias("word"))
              .where(F.length("word") <= LONGEST_WORD).groupBy("word").agg(F.count("*").alias("count")))
    addresses = cut_lineage(pages.groupBy("host", "path").agg(F.count("*").alias("pages")), "addresses")
    parts = F.split(F.regexp_replace("host", "[0-9]+", ".0."), r"[^\p{L}0]+")
    names = addresses.select("host").distinct().select("host", F.explode(parts).alias("name")).where("name <> ''")
    words = segment_names(names.select("name").distinct(), cut_lineage(counts, "word-counts"))
    by_host = cut_lineage(names.join(words, "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("words")),
                          "host-words")

    in_path = F.filter(F.split(F.regexp_replace(F.lower("path"), "[0-9]+", ".0."), r"[^\p{L}0]+"), lambda w: w != "")
    host_words = by_host.select("host", F.explode("words").alias("word"))
    path_words = addresses.select("path").distinct().select("path", F.explode(in_path).alias("word"))
    if labels is None:
        ruled = addresses.withColumn("found", matching_rule(rules)).where("found is not null")
        marked = ruled.select("host", "path", (F.col("found.verdict") == "block").alias("bad"), "pages")
    else:
        marked = (pages.join(labels.select("page_id", "bad").distinct(), "page_id")
                  .groupBy("host", "path", "bad").agg(F.count("*").alias("pages")))
    seen = (marked.groupBy("host", "bad").agg(F.sum("pages").alias("n")).join(host_words, "host").select("word", "bad", "n")
            .union(marked.groupBy("path", "bad").agg(F.sum("pages").alias("n")).join(path_words, "path")
                   .select("word", "bad", "n")))
    bad, good = F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)), F.sum(F.when(F.col("bad"), 0).otherwise(F.col("n")))
    model = cut_lineage(seen.groupBy("word").agg(bad.alias("bad"), good.alias("good")), "word-odds")
    sums = model.agg(F.sum("bad"), F.sum("good"), F.count("*")).first()
    fitted = {row.bad: row.n for row in marked.groupBy("bad").agg(F.sum("pages").alias("n")).collect()}
    prior = math.log((fitted.get(True, 0) + 1) / (fitted.get(False, 0) + 1))
    size = sums[2] + 1
    odds = model.select("word", (F.log((F.col("bad") + 1) / ((sums[0] or 0) + size))
                                 - F.log((F.col("good") + 1) / ((sums[1] or 0) + size))).alias("odds"))
    host_odds = host_words.join(odds, "word").groupBy("host").agg(F.sum("odds").alias("host_odds"))
    path_odds = path_words.join(odds, "word").groupBy("path").agg(F.sum("odds").alias("path_odds"))
    score = F.lit(prior) + F.coalesce("host_odds", F.lit(0.0)) + F.coalesce("path_odds", F.lit(0.0))
    judged = (pages.join(host_odds, "host", "left").join(path_odds, "path", "left")
              .select("page_id", "host", "path", matching_rule(rules).alias("found"), score.alias("score")))
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce(
        "found.verdict", F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score")
