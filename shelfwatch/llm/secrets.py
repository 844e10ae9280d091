"""Find credentials in texts: keywords first, patterns near them, then checksums."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.words import groups

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_KEY = re.compile(r"[0-9a-f]{24,}")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

KINDS = ["assign", "access", "hex", "checked"]
KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "checked": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"],
}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_ASCII_LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def checksum_holds(body: str, digits: str) -> bool:
    """Whether the last six characters of a token are the base-62 CRC-32 of its body."""
    value = 0
    for c in digits:
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(body.encode())


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_secrets(text: str, keywords: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """All spans (start, end, kind) in the order of start and kind.

    A pattern is only tried where one of its keywords begins. Matches of one kind
    don't overlap; a match that is too short still uses up its characters.
    """
    low = text.lower()
    if len(low) != len(text):
        low = text.translate(_ASCII_LOWER)
    spans = [(m.start(), m.end(), "hex") for m in HEX_KEY.finditer(text)]
    free = dict.fromkeys(KINDS, 0)
    for start, kind in sorted((last + 1 - size, kind) for last, (kind, size) in keywords.iter(low)):
        if start < free[kind]:
            continue
        pattern = {"assign": ASSIGNED, "access": ACCESS_KEY, "checked": CHECKED}[kind]
        if not (match := pattern.match(text, start)):
            continue
        free[kind] = match.end()
        if (len(match[2]) >= 6 if kind == "assign" else len(match[0]) >= 20 if kind == "access"
                else checksum_holds(*match.groups())):
            spans.append((start, match.end(), kind))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return the secrets of each row of ``docs`` as (id, spans).

    ``spans`` is an array of (start, end, kind) in code points, the end exclusive;
    kinds are ``assign`` (a value given to a name such as password), ``access``
    (cloud access key), ``hex`` (24 hexadecimal digits or more) and ``checked``
    (registry and code-host tokens whose built-in checksum is right). Null and
    empty texts have no spans; repeated rows are all returned.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keywords = _automaton()
        for batch in batches:
            for part in groups(batch, 1):
                found = [[dict(zip(("start", "end", "kind"), s)) for s in find_secrets(t or "", keywords)]
                         for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, kind)], ["id", "spans"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, "
                                  "spans array<struct<start: long, end: long, kind: string>>")
    return found.withColumnRenamed("id", id_col)


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts by kind, the spans as text, and a fingerprint of the spans of the first three kinds."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(kind):
        return F.filter("spans", lambda s: s.kind == kind)

    base = F.filter("spans", lambda s: s.kind != "checked")
    return scan_secrets(docs).select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"))
