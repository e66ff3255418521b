"""Text quality by perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model is over pairs of words.  The logarithm of a text's probability is a
sum with one weight for each of its words and pairs, so scoring is a join: the
words and pairs of all documents meet the model's weights in shards, and each
shard returns the sums of a whole piece of documents in one row.  Words and pairs that a large share of the
documents hold are weighed where the text is read.  A document is kept when its
perplexity is within what trusted documents of its language show that the model
has not seen.

Pairs and documents are joined with the model in a few parts, one after another,
so that only a part of what the joins exchange is on disk at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.near_duplicates import common_hashes
from starweave.llm.shingles import mixed, pieces, word_hashes
from starweave.llm.storage import stored, working_folder
from starweave.operators.keys import checked_broadcast

_SHARD_BYTES = 64_000_000
_PAIR_PARTS = 4
_TEXT_PARTS = 3
_TEXTS_AT_ONCE = 100
_PART_PAIRS = 1_000_000
_WORD = (1 << 32) - 1


def _pairs_and_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word pairs and words of each text as numbers, with the text's bounds as word 0.

    A word is a 31-bit hash.  A pair holds its first word in the upper half;
    words alone are negative.
    """
    for start in range(0, len(texts), _TEXTS_AT_ONCE):
        for hashes in word_hashes(texts.slice(start, _TEXTS_AT_ONCE)):
            words = np.zeros(len(hashes) + 2, np.int64)
            words[1:-1] = (hashes >> np.uint64(33)).astype(np.int64)
            yield words[:-1] << 32 | words[1:], -1 - words[1:]


def _gram_sets(texts: pa.Array) -> list[np.ndarray]:
    return [np.unique(np.concatenate(found)).view(np.uint64) for found in _pairs_and_words(texts)]


def pair_counts(texts: DataFrame, text_col: str) -> DataFrame:
    """``(pair, n)``: how often each word pair occurs in all texts, summed per batch before any exchange."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 0):
            found = [pairs for pairs, _ in _pairs_and_words(batch.column(0)) if len(pairs) > 1]
            pairs, n = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])

    return texts.select(text_col).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _with_discount(counts: DataFrame) -> DataFrame:
    """Add the discount of modified Kneser-Ney smoothing, which differs for counts of 1, 2 and more."""
    n = counts.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
    one, two, more = 0.5, 0.75, 0.9
    if all(n):
        y = n[0] / (n[0] + 2 * n[1])
        one, two, more = (min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))
    return counts.withColumn("discount", F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more))


def train_model(trusted: DataFrame, text_col: str = "text", folder: str | None = None) -> tuple[DataFrame, float]:
    """``(gram, weight)`` for every word and word pair of the trusted texts, and the log-probability of an unseen word.

    A text's log-probability is that of as many unseen words, plus the weights of all its words and pairs.
    The weights are stored in ``folder`` (default: the shared one).
    """
    with working_folder(trusted.sparkSession, "pairs") as scratch:
        pairs = _with_discount(stored(pair_counts(trusted, text_col), "pair-counts", scratch))
        first, second = F.shiftright("pair", 32), F.col("pair").bitwiseAND(F.lit(_WORD))
        # A word's own probability follows from how many different words it was seen behind.
        words = stored(pairs.groupBy(second.alias("word")).agg(F.count("*").alias("n")), "word-counts", scratch)
        words = _with_discount(words)
        total, freed, known = words.agg(F.sum("n"), F.sum("discount"), F.count("*")).first()
        if not known:
            return stored(words.select(F.col("word").alias("gram"), F.col("discount").alias("weight")), "weights", folder), 0.0
        unseen = freed / total / (known + 1)
        contexts = pairs.groupBy(first.alias("word")).agg(F.sum("n").alias("followed"), F.sum("discount").alias("freed"))
        words = words.select("word", ((F.col("n") - F.col("discount")) / total + unseen).alias("p"))
        words = words.join(contexts, "word").select("word", "p", "followed", (F.col("freed") / F.col("followed")).alias("rest"))
        words = stored(words, "words", scratch)
        before = words.select(F.col("word").alias("first"), "followed", "rest")
        own = (F.col("n") - F.col("discount")) / F.col("followed")
        weight = F.log1p(own / F.col("rest") / F.col("p")).alias("weight")
        of_words = F.log(F.col("p") / unseen * F.col("rest")).alias("weight")
        weights = [stored(words.select((-1 - F.col("word")).alias("gram"), of_words), "weights", folder)]
        parts = min(_PAIR_PARTS, pairs.count() // _PART_PAIRS + 1)
        for part in range(parts):
            # Words are hashes, so their remainders are even.
            of_part = F.col("word") % parts == part
            seen = pairs.withColumn("first", first).withColumn("word", second).where(of_part)
            seen = seen.join(words.select("word", "p").where(of_part), "word").join(before, "first")
            weights.append(stored(seen.select(F.col("pair").alias("gram"), weight), "weights", folder))
    return reduce(DataFrame.union, weights), float(np.log(unseen))


def _sharded(grams: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each shard with the places of its grams and their 32-bit names within it."""
    names = mixed(grams.view(np.uint64))
    shard = (names >> np.uint64(32)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.diff(shard[order].astype(np.int64), prepend=-1))
    for at in np.split(order, cuts[1:]) if len(cuts) else []:
        yield int(shard[at[0]]), at, names[at].astype(np.uint32)


def _weights_by_shard(shards: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = batch.column(1).to_numpy().astype(np.float32)
            rows = [(s, names.tobytes(), weights[at].tobytes()) for s, at, names in _sharded(batch.column(0).to_numpy(), shards)]
            yield pa.RecordBatch.from_pylist([dict(zip(("shard", "names", "weights"), r, strict=True)) for r in rows], _WEIGHTS)

    return deal


_WEIGHTS = pa.schema([("shard", pa.int64()), ("names", pa.binary()), ("weights", pa.binary())])
_BINARY = ("keys", "counts", "names", "sums")
_TEXTS = pa.schema([("shard", pa.int64()), ("piece", pa.int64()), *[(name, pa.binary()) for name in _BINARY]])


def _sum_in_shard(texts: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    """``(piece, keys, counts, sums)``: the summed weights of the grams in one shard, for the texts of every piece."""
    names, weights = np.frombuffer(b"".join(model["names"]), np.uint32), np.frombuffer(b"".join(model["weights"]), np.float32)
    order = np.argsort(names)
    names, weights = np.append(names[order], np.uint32(0)), np.append(weights[order], np.float32(0))
    out = []
    for piece, keys, counts, wanted, sums in texts[["piece", "keys", "counts", "names", "sums"]].itertuples(index=False):
        if sums is None:
            wanted, n = np.frombuffer(wanted, np.uint32), np.frombuffer(counts, np.int64)
            at = np.searchsorted(names[:-1], wanted)
            found = np.where(names[at] == wanted, weights[at], 0)
            totals = np.bincount(np.repeat(np.arange(len(n)), n), found, len(n))
            held = totals != 0
            keys, counts, sums = np.frombuffer(keys, np.int64)[held].tobytes(), None, totals[held].tobytes()
        out.append((piece, keys, counts, sums))
    return pd.DataFrame(out, columns=["piece", "keys", "counts", "sums"])


def _sum_of_piece(shards: pd.DataFrame) -> pd.DataFrame:
    """``(key, n, total)`` of the texts of one piece, from what every shard found."""
    keys = np.frombuffer(b"".join(shards["keys"]), np.int64)
    totals = np.frombuffer(b"".join(shards["sums"]), np.float64)
    n = [np.zeros(len(k) // 8, np.int64) if c is None else np.frombuffer(c, np.int64) for k, c in zip(shards["keys"], shards["counts"], strict=True)]
    texts, at = np.unique(keys, return_inverse=True)
    sums = {"n": np.bincount(at, np.concatenate(n), len(texts)).astype(np.int64), "total": np.bincount(at, totals, len(texts))}
    return pd.DataFrame({"key": texts} | sums)


def perplexity(docs: DataFrame, model: DataFrame, unseen: float, folder: str | None = None) -> DataFrame:
    """``(key, perplexity)`` per word for all texts of ``docs (key, text)`` that have words, stored in ``folder``.

    Rows that share a key must share their text; they give one row.
    """
    shards = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _SHARD_BYTES + 1
    common = pa.table({"gram": np.sort(common_hashes(docs, "text", _gram_sets).view(np.int64))})
    common = docs.sparkSession.createDataFrame(common).join(model, "gram", "left").fillna(0.0, "weight").orderBy("gram").toPandas()
    known = docs.sparkSession.sparkContext.broadcast((common["gram"].to_numpy(np.int64), common["weight"].to_numpy(np.float64)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, weights = known.value
        common, weights = np.append(common, 0), np.append(weights, 0.0)
        for batch in pieces(batches, 1):
            found = [(row, *grams) for row, grams in enumerate(_pairs_and_words(batch.column(1))) if len(grams[0]) > 1]
            if not found:
                continue
            keys = batch.column(0).to_numpy()[[row for row, _, _ in found]]
            n = np.array([len(pairs) for _, pairs, _ in found], np.int64)
            grams, text = np.concatenate([g for _, *both in found for g in both]), np.repeat(np.arange(len(n)), 2 * n)
            at = np.searchsorted(common[:-1], grams)
            here = (common[at] == grams) & (at < len(common) - 1)
            sums = np.bincount(text[here], weights[at[here]], len(n))
            piece = int(keys[0])
            rows = [(piece % shards, piece, keys.tobytes(), n.tobytes(), None, sums.tobytes())]
            grams, text = grams[~here], text[~here]
            for shard, places, names in _sharded(grams, shards):
                texts, counts = np.unique(text[places], return_counts=True)
                rows.append((shard, piece, keys[texts].tobytes(), counts.astype(np.int64).tobytes(), names.tobytes(), None))
            yield pa.RecordBatch.from_pylist([dict(zip(_TEXTS.names, r, strict=True)) for r in rows], _TEXTS)

    scores, parts = [], min(_TEXT_PARTS, shards)
    for part in range(parts):
        texts = docs.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == part)
        texts = texts.mapInArrow(deal, "shard long, piece long, keys binary, counts binary, names binary, sums binary")
        weights = model.mapInArrow(_weights_by_shard(shards), "shard long, names binary, weights binary")
        sums = texts.groupBy("shard").cogroup(weights.groupBy("shard"))
        sums = sums.applyInPandas(_sum_in_shard, "piece long, keys binary, counts binary, sums binary")
        sums = sums.groupBy("piece").applyInPandas(_sum_of_piece, "key long, n long, total double")
        sums = sums.groupBy("key").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        found = sums.select("key", F.exp(-(F.col("total") / F.col("n") + unseen)).alias("perplexity"))
        scores.append(stored(found, "scores", folder))
    return reduce(DataFrame.union, scores)


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    quantile: float = 0.995,
    slack: float = 1.2,
) -> DataFrame:
    """``(id_col, language_col, perplexity, threshold, keep)`` for every row.

    The model is trained on the rows whose id is in ``trusted_ids``, but for a
    tenth of them, chosen by id.  The threshold of a language is ``slack`` times
    the ``quantile`` of the perplexity of that tenth; a NULL language or one
    without such documents takes that of all of them.  NULL texts and texts
    without words have no perplexity and are not kept.  With no trusted text to
    compare with, every other document is.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(language_col).alias("language"))
    rows = rows.withColumn("key", F.xxhash64("id", "text"))
    trusted_ids = trusted_ids.select(F.col(id_col).alias("id")).distinct()
    held_out = F.pmod(F.xxhash64("id"), F.lit(10)) == 0
    # Texts are picked where they are read, unless the ids are too many to be sent there.
    trusted = rows.join(checked_broadcast(trusted_ids.where(~held_out))[0], "id", "left_semi")
    with working_folder(docs.sparkSession, "quality") as folder:
        model, unseen = train_model(trusted, folder=folder)
        scores = perplexity(rows.select("key", "text"), model, unseen, folder)
        scored = stored(rows.select("id", "language", "key").join(scores, "key", "left").drop("key"), "perplexity")
    good = scored.join(trusted_ids.where(held_out), "id", "left_semi").where("perplexity is not null")
    top = F.percentile_approx("perplexity", quantile, 10000) * slack
    overall = good.agg(top).first()[0]
    limits = good.where("language is not null").groupBy("language").agg(top.alias("own"))
    threshold = F.coalesce("own", F.lit(float("inf") if overall is None else overall))
    judged = scored.join(limits, "language", "left").withColumn("threshold", threshold)
    return judged.select(
        F.col("id").alias(id_col),
        F.col("language").alias(language_col),
        "perplexity",
        "threshold",
        F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)).alias("keep"),
    )
