"""Fingerprints of documents that survive edits (I-Match).

Words that most documents have say little about a text, and very rare ones are often
misspelled or made up. So only words within a band of inverse document frequency count: the
lexicon. A text's distinct lexicon words are sorted and hashed, once for each of several
random parts of the lexicon. An edit changes only the hashes of parts that hold a changed
word. The parts are of different density, so that short and long texts alike have
some with only a few of their words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.session import cut_lineage

BAND = (math.log(10), math.log(1000))
"""Inverse document frequency of lexicon words. A word of the lexicon is in one text of a thousand at least, so the
lexicon has at most a thousand times as many words as a mean text has, whatever the size of the corpus."""
PARTS = {2: 4, 4: 8, 6: 12, 8: 12, 10: 12}
"""Lexicon parts by density: ``PARTS[b]`` of them each hold one word in ``2 ** b``, chosen by bits of the word's hash."""
WIDTH = 4
EMPTY = "002A"
"""Spark's hash of an empty list, which stands for parts without a word of the text."""
DENSE = 0.001
"""Weight of a density at which every part holds words of the texts compared: there, one edit changes most hashes."""

_LENGTH = WIDTH * sum(PARTS.values())


def _terms(texts: DataFrame, *columns: str) -> DataFrame:
    """Hashes of the distinct words of each text, in lower case."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    return texts.select(*columns, F.explode(words).alias("word")).where("word <> ''").select(*columns, F.xxhash64("word").alias("term"))


def build_lexicon(docs: DataFrame, text_col: str = "text", band: tuple[float, float] = BAND) -> DataFrame:
    """The words, as hashes in ``term``, whose inverse document frequency over ``docs`` lies within ``band``."""
    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    total = texts.count()
    found = _terms(texts).groupBy("term").agg(F.count("*").alias("having"))
    return cut_lineage(found.where(F.log(total / F.col("having")).between(*band)).select("term"), "lexicon")


def fingerprint_texts(docs: DataFrame, lexicon: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace the text column of ``docs`` by its ``fingerprint``, a string of fixed length.

    Equal texts have equal fingerprints. A text without lexicon words is represented by
    a hash of the whole text; a null text counts as empty. Repeated rows get equal
    results, rows without an id get a null fingerprint, and a column
    ``fingerprint`` of the input is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = [c for c in docs.columns if c.lower() not in (text_col.lower(), id_col.lower(), "fingerprint")]
    texts = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text).alias("_text"), F.struct(*others).alias("_row") if others else F.lit(None).alias("_row"),
                        text.alias("text"))
    found = _terms(texts.where("_id is not null"), "_id", "_text").join(F.broadcast(lexicon), "term").groupBy("_id", "_text").agg(F.array_sort(F.collect_set("term")).alias("terms"))
    hashes, at = [], 0
    for bits, n in PARTS.items():
        part = f"shiftrightunsigned(t, {at}) & {(1 << bits) - 1}"
        # Few words are in any of the sparse parts, so those are picked out first.
        found = found.withColumn(f"in_{bits}", F.expr(f"filter(terms, t -> {part} < {n})"))
        hashes += [F.expr(f"xxhash64(filter(in_{bits}, t -> {part} = {k}))") for k in range(n)]
        at += bits
    joined = F.array_join(F.transform(F.array(*hashes), lambda h: F.lpad(F.hex(h.bitwiseAND((1 << 4 * WIDTH) - 1)), WIDTH, "0")), "")
    of_words = found.select("_id", "_text", F.nullif(joined, F.lit(EMPTY * (_LENGTH // WIDTH))).alias("words"))
    of_text = F.rpad(F.hex("_text"), _LENGTH, "0123456789ABCDEF")
    result = texts.drop("text").join(of_words, ["_id", "_text"], "left")
    return result.select(F.col("_id").alias(id_col), *[F.col(f"_row.`{c}`") for c in others],
                         F.when(F.col("_id").isNotNull(), F.coalesce("words", of_text)).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the share of equal hashes among parts with words of either text."""
    same, filled, at = F.lit(0.0), F.lit(0.0), 1
    for n in PARTS.values():
        places = F.array(*[F.lit(at + WIDTH * k) for k in range(n)])
        used = F.filter(places, lambda k: (F.substring(a, k, WIDTH) != EMPTY) | (F.substring(b, k, WIDTH) != EMPTY))
        equal = F.filter(used, lambda k: F.substring(a, k, WIDTH) == F.substring(b, k, WIDTH))
        weight = F.when(F.size(used) < n, 1.0).otherwise(DENSE)
        same, filled, at = same + F.size(equal) * weight, filled + F.size(used) * weight, at + WIDTH * n
    return same / filled
