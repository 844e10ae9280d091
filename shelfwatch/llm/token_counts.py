"""Count the tokens that a unigram vocabulary gives for each document."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.words import among, groups, tokens, utf8

REMEMBERED = 1_000_000
"""Words whose counts a task keeps; beyond that it starts anew."""
WORD_MARK = "▁"
UNKNOWN_PENALTY = 10.0


def estimate_pieces(docs: DataFrame, model_path: str, text_col: str = "text") -> dict[str, float]:
    """Log-probability of every piece of a sentencepiece vocabulary, by its use in all texts of ``docs``.

    Each word is split by the model's own merges and its pieces are counted, one
    extra for each piece, so that unused ones stay possible. Control and byte
    pieces are left out. Null and empty texts have no pieces.
    """
    from sentencepiece import SentencePieceProcessor
    with open(model_path, "rb") as file:
        content = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_proto=content)
        used, tally = np.zeros(model.vocab_size()), Counter()

        def settle() -> None:
            words = iter(tally)
            while some := list(islice(words, 10_000)):
                ids = model.encode(some, num_threads=1)
                times = np.repeat([tally[w] for w in some], [len(i) for i in ids])
                used[:] += np.bincount(np.fromiter(chain.from_iterable(ids), np.int64, len(times)), times, len(used))
            tally.clear()

        for batch in batches:
            for part in groups(batch, 0):
                data, at = utf8(part.column(0))
                words = tokens(data, at)
                _, first, times = np.unique(words.hash, return_index=True, return_counts=True)
                raw = data.tobytes()
                for i, n in zip(first, times.tolist()):
                    tally[raw[words.start[i]:words.end[i]].decode()] += n
                if len(tally) > REMEMBERED:
                    settle()
        settle()
        found = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(used[found].astype(np.int64))], ["piece", "n"])

    counts = docs.select(text_col).mapInArrow(run, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    used = {row.piece: row.n for row in counts.collect()}  # at most one row for each piece of the vocabulary
    model = SentencePieceProcessor(model_proto=content)
    plain = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = sum(used.get(i, 0) + 1 for i in plain)
    return {model.id_to_piece(i): math.log((used.get(i, 0) + 1) / total) for i in plain}


def count_pieces(words: Iterable[str], pieces: dict[str, float]) -> Iterator[int]:
    """The number of pieces in the most probable split of each word; ``words`` are sorted.

    Sorted words visit their trie depth first: what a word shares with the one
    before is a node whose forward scores are known, so each prefix is scored
    once. A character that no piece covers counts as its UTF-8 bytes. Of equally
    probable splits the one with fewer pieces counts.
    """
    longest = max(map(len, pieces), default=1)
    unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
    before, score, count = "", [0.0], [0]
    for word in words:
        shared = 0
        for a, b in zip(before, word):
            if a != b:
                break
            shared += 1
        del score[shared + 1:], count[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            last = word[end - 1]
            best, fewest = score[end - 1] + unknown, count[end - 1] + len(last.encode())
            for start in range(max(0, end - longest), end):
                found = pieces.get(word[start:end])
                if found is not None:
                    total = score[start] + found
                    if total > best or total == best and count[start] + 1 < fewest:
                        best, fewest = total, count[start] + 1
            score.append(best)
            count.append(fewest)
        before = word
        yield count[-1]


def count_tokens(docs: DataFrame, pieces: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, n_words, n_tokens) for every row of ``docs``.

    Words are runs of characters other than ASCII white space, each led by a word
    mark. Null and empty texts have no tokens; repeated rows are all returned;
    other columns are ignored. ``pieces`` is a vocabulary of fixed size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            for part in groups(batch, 1):
                data, at = utf8(part.column(1))
                words = tokens(data, at)
                hashes, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
                new = ~among(hashes, known)
                raw = data.tobytes()
                spelled = {raw[words.start[i]:words.end[i]].decode(): h for i, h in zip(first[new], hashes[new])}
                order = sorted(spelled)
                found = np.fromiter(count_pieces((WORD_MARK + w for w in order), pieces), np.int64, len(order))
                added = np.array([spelled[w] for w in order], np.uint64)
                by = np.argsort(added)
                place = np.searchsorted(known, added[by])
                known, counts = np.insert(known, place, added[by]), np.insert(counts, place, found[by])
                each = counts[np.searchsorted(known, hashes)][which] if len(hashes) else np.empty(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.bincount(words.text, minlength=part.num_rows).astype(np.int64)),
                     pa.array(np.bincount(words.text, each, part.num_rows).astype(np.int64))],
                    ["id", "n_words", "n_tokens"])
                if len(known) > REMEMBERED:
                    known, counts = known[:0], counts[:0]

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, n_words long, n_tokens long"
                            ).withColumnRenamed("id", id_col)
