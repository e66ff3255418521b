"""Removal of passages that already occur elsewhere, by hashing sliding runs of sentences.

A sentence ends at ``.``, ``!``, ``?`` or a line break.  One of more than twelve
words is cut where its words decide, so a passage without punctuation has
several pieces too, and the same ones wherever it stands in a sentence.  Every
run of consecutive sentences is hashed and compared over all documents.  The
first occurrence of a run stays, and every sentence inside a later one goes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.shingles import mixed
from starweave.llm.storage import stored

_LONGEST = 12
# A cut has at least this many words of its sentence on either side.
_BESIDE = 3
# Words that end neither a sentence nor a line, and one more word with the white space behind it.
_SENTENCE = re.compile(r"\s*(?:\S*[^\s.!?][^\S\n]++(?=\S))*+\S+\s*")
_WORD = re.compile(r"\s*\S+\s*")


def _cuts(sentences: list[list[str]]) -> list[list[int]]:
    """Where to cut each of the given long sentences, as numbers of words before the cut.

    A cut follows every word whose hash is smaller than those of the three
    words on either side.  Where that leaves more than twelve words, the
    smallest hash within reach of the last cut decides.
    """
    if not sentences:
        return []
    hashes = [-1] * _BESIDE
    for words in sentences:
        hashes += map(crc32, " ".join(words).encode().split(b" "))
        hashes += [-1] * _BESIDE
    h = np.array(hashes, np.int64)
    low = np.ones(len(h) - 2 * _BESIDE, bool)
    for i in range(2 * _BESIDE + 1):
        if i != _BESIDE:
            low &= h[_BESIDE : len(h) - _BESIDE] < h[i : len(h) - 2 * _BESIDE + i]
    # The -1 beside a sentence keep cuts away from its ends, and are not smaller than each other.
    places, out, start, k = [*(np.flatnonzero(low) + _BESIDE + 1).tolist(), len(h) + _LONGEST], [], _BESIDE, 0
    for words in sentences:
        end, last, cuts = start + len(words), start, []
        while last < end:
            following = min(places[k], end)
            while following - last > _LONGEST:
                reach = range(last + _BESIDE + 1, min(last + _LONGEST, following - _BESIDE) + 1)
                last = min(reversed(reach), key=lambda at: hashes[at - 1])
                cuts.append(last - start)
            last = following
            if last < end:
                cuts.append(last - start)
                k += 1
        out.append(cuts)
        start = end + _BESIDE
    return out


def _sentences(text: str) -> list[tuple[str, list[str], list[int]]]:
    """Every sentence with its words in lower case and the bounds of its pieces among them."""
    # In white space alone the pattern would start its search again at every character.
    found = [] if text.isspace() else _SENTENCE.findall(text)
    plain = [s.lower().split() for s in found]
    cuts = iter(_cuts([words for words in plain if len(words) > _LONGEST]))
    return [(s, w, [0, *next(cuts), len(w)] if len(w) > _LONGEST else [0, len(w)]) for s, w in zip(found, plain, strict=True)]


def split_sentences(text: str) -> list[str]:
    """The sentences of a text, long ones in pieces, with the white space behind them.

    Joined they give the text, unless it is only white space.
    """
    pieces = []
    for sentence, _, ends in _sentences(text):
        if len(ends) == 2:
            pieces.append(sentence)
        else:
            words = _WORD.findall(sentence)
            pieces += ["".join(words[a:b]) for a, b in pairwise(ends)]
    return pieces


def _run_hashes(pieces: list[list[str]], run: int, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of sentences, given as words, that has enough words; fewer sentences than ``run`` are one run."""
    digests = b"".join([blake2b(" ".join(p).encode(), digest_size=8).digest() for p in pieces])
    hashes, words = np.frombuffer(digests, np.uint64), np.array([len(p) for p in pieces])
    run = min(run, len(pieces))
    total, size = np.zeros(len(pieces) - run + 1, np.uint64), np.zeros(len(pieces) - run + 1, np.int64)
    for i in range(run):
        total = mixed(total + hashes[i : len(pieces) - run + 1 + i])
        size += words[i : len(pieces) - run + 1 + i]
    at = np.flatnonzero(size >= least_words)
    return at, total[at].view(np.int64)


def sentence_runs(docs: DataFrame, id_col: str, text_col: str, run: int, least_words: int) -> DataFrame:
    """``(id, at, run, again)`` for every run of sentences; ``again`` marks those that stand earlier in the same text."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0), []
            for row, text in enumerate(batch.column(1).to_pylist()):
                if pieces := [words[a:b] for _, words, ends in _sentences(text or "") for a, b in pairwise(ends)]:
                    at, hashes = _run_hashes(pieces, run, least_words)
                    again = np.ones(len(at), bool)
                    again[np.unique(hashes, return_index=True)[1]] = False
                    found.append((np.full(len(at), row), at, hashes, again))
            rows, at, hashes, again = (np.concatenate(c) for c in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 4
            columns = [ids.take(pa.array(rows)), pa.array(at, pa.int32()), pa.array(hashes), pa.array(again.astype(bool))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "at", "run", "again"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(runs, "id long, at int, run long, again boolean")


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = 3, least_words: int = 10
) -> DataFrame:
    """``(id_col, text_col, n_sentences, n_removed)`` per row: its text without repeated passages.

    A run of ``run`` consecutive sentences with at least ``least_words`` words
    is repeated when a document with a smaller id holds it too, or when it
    stands earlier in the same text.  Case and white space do not count.  A
    NULL text stays NULL and an empty one empty.  Rows that share an id should
    be made distinct first: what one of them repeats is removed from all.
    Other columns are ignored.
    """
    runs = stored(sentence_runs(docs, id_col, text_col, run, least_words), "sentence-runs")
    firsts = runs.groupBy("run").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    later = runs.join(firsts.select("run", "low"), "run", "left").where("again or id > low")
    starts = later.groupBy("id").agg(F.collect_set("at").alias("starts"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(starts, "id", "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, removed = [], [], []
            for text, starts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                total = sum(len(ends) - 1 for _, _, ends in _sentences(text or ""))
                gone = {i for at in starts or () for i in range(at, min(at + run, total))}
                texts.append("".join(p for i, p in enumerate(split_sentences(text)) if i not in gone) if gone else text)
                totals.append(total)
                removed.append(len(gone))
            columns = [batch.column(0), pa.array(texts, pa.string()), pa.array(totals, pa.int32()), pa.array(removed, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "text", "n_sentences", "n_removed"])

    kept = texts.mapInArrow(remove, "id long, text string, n_sentences int, n_removed int")
    return kept.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "n_sentences", "n_removed")
