"""Quality rules with limited risk: cutoffs that reject few good documents, proven on labelled ones.

Each rule scores a text by how much of it looks wrong, such as symbols or
repeated words.  Half of the documents labelled as good propose cutoffs at
several levels of strictness.  The other half tests them within each stratum,
such as a language, from the mildest level on: a level passes when so few good documents are rejected that, by the exact
binomial bound, the true share exceeds ``risk`` with at most the allowed
probability of error.  The first failure ends the sequence, so testing several
levels needs no correction; the error is divided by the number of strata.  Of
the levels that pass, the one that tells bad documents from good ones best is used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.llm.shingles import each_text, exact_word_hashes, pieces, runs_of
from starweave.llm.storage import stored
from starweave.operators.keys import lookup_key

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks", "n_echoes")
#: Shares of the good documents that a rule's cutoff may reject, from the mildest level to the strictest.
LEVELS = (0.0, 0.001, 0.002, 0.005, 0.01, 0.02, 0.05)
_RUN = 8

# What a byte of UTF-8 text counts as: white space or the rest of a character, letter, capital, symbol, other mark.
_NONE, _LETTER, _CAPITAL, _SYMBOL, _MARK = range(5)
_KIND = np.full(256, _MARK, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = _NONE
_KIND[0x80:0xC0] = _NONE
_KIND[0xC0:] = _KIND[ord("a") : ord("z") + 1] = _LETTER
_KIND[ord("A") : ord("Z") + 1] = _CAPITAL
_KIND[list(b"#*$%&|<>")] = _SYMBOL


def _repeated(words: np.ndarray) -> int:
    """Number of words in runs of eight that occur more than once."""
    if len(words) <= _RUN:
        return 0
    _, which, counts = np.unique(runs_of(words, _RUN), return_inverse=True, return_counts=True)
    twice = (counts > 1)[which].astype(np.int64)
    if not twice.any():
        return 0
    steps = np.zeros(len(words) + 1, np.int64)
    steps[: len(twice)] += twice
    steps[_RUN:] -= twice
    return int(np.count_nonzero(np.cumsum(steps)))


def _measure(data: np.ndarray) -> tuple[int, ...]:
    kinds = np.zeros(5, np.int64)
    for start in range(0, len(data), 1 << 20):
        kinds += np.bincount(_KIND[data[start : start + (1 << 20)]], minlength=5)
    lines = [line for line in data.tobytes().split(b"\n") if line.strip()]
    words = exact_word_hashes(data)
    echoes = int(np.count_nonzero(words[1:] == words[:-1]))
    chars = int(kinds[1:].sum())
    repeats = len(lines) - len(set(lines))
    return len(words), chars, int(kinds[_SYMBOL]), repeats, _repeated(words), len(lines), int(kinds[_CAPITAL]), int(kinds[_MARK]), echoes


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The other columns of ``docs`` with the ``MEASURES`` of each text; NULL counts as empty.

    Words are runs of characters other than ASCII white space.  ``n_dup_lines``
    counts lines with a word that equal an earlier one, ``n_repeat_words`` the
    words in runs of eight that occur again in the text, and ``n_echoes`` the
    words that equal the one before.
    """
    kept = [F.col(c) for c in docs.columns if c != text_col]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 0):
            found = np.array([_measure(data) for data in each_text(piece.column(0))], np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([*piece.columns[1:], *map(pa.array, found.T)], names=[*piece.schema.names[1:], *MEASURES])

    rows = docs.select(F.col(text_col), *kept)
    return rows.mapInArrow(measure, T.StructType([*rows.schema.fields[1:], *(T.StructField(m, T.LongType()) for m in MEASURES)]))


#: Each rule's score is one measure's share of another; a higher score is worse.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "echoes": ("n_echoes", "n_words"),
}


def _scores(rules: Mapping[str, tuple[str, str]]) -> Column:
    return F.array(*[F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)) for part, whole in rules.values()])


def at_most(k: int, n: int, share: float) -> float:
    """Probability of at most ``k`` hits in ``n`` draws that each hit with probability ``share``.

    1 is returned, which is never too small, when ``k`` is not below the expected number.
    """
    if k >= n * share:
        return 1.0
    log = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(share) + (n - k) * math.log1p(-share)
    total, term = 0.0, math.exp(log)
    while k >= 0 and term > total * 1e-17:
        total += term
        term *= k * (1 - share) / ((n - k + 1) * share)
        k -= 1
    return total


def controlled_cutoffs(
    labelled: DataFrame, stratum_col: str, good_col: str, half: Column, rules: Mapping[str, tuple[str, str]], risk: float = 0.05, error: float = 0.05
) -> DataFrame:
    """``(stratum_col, cutoffs)``: the largest score that each rule lets pass, in the order of ``rules``.

    Cutoffs are proposed by the good rows of all strata where ``half`` is true and
    tested in each stratum on all others.  With probability ``1 - error``, in no
    stratum do all rules together reject more than ``risk`` of the good documents.
    A stratum with too few labels to prove that has no row.  NULL is a stratum of
    its own.
    """
    scores = labelled.select(stratum_col, F.col(good_col).alias("good"), half.alias("half"), _scores(rules).alias("scores"))
    scores = stored(scores.where("good is not null"), "rule-scores")
    levels = F.array(*[F.lit(1 - level) for level in LEVELS])
    cuts = [F.percentile_approx(F.col("scores")[i], levels, 100_000) for i in range(len(rules))]
    found = scores.where("good and half").agg(*cuts).first()
    proposed = F.array(*[F.lit(list(cut or [0.0] * len(LEVELS))) for cut in found])

    def rejected(level: int) -> Column:
        return F.exists(F.zip_with("scores", proposed, lambda s, p: s > p[level]), lambda over: over)

    def counts(of: Column) -> Column:
        return F.array(*[F.count_if(of & rejected(level)) for level in range(len(LEVELS))])

    good = F.col("good")
    tests = scores.where("not half").groupBy(stratum_col).agg(
        counts(good).alias("wrong"), counts(~good).alias("caught"), F.count_if(good).alias("n_good"), F.count_if(~good).alias("n_bad")
    )
    tests = stored(tests, "rule-tests")
    allowed = error / max(tests.count(), 1)

    @F.pandas_udf("int")
    def best_level(wrong: pd.Series, caught: pd.Series, n_good: pd.Series, n_bad: pd.Series) -> pd.Series:
        best = []
        for errors, hits, good, bad in zip(wrong, caught, n_good, n_bad, strict=True):
            passed = 0
            while passed < len(LEVELS) and at_most(int(errors[passed]), int(good), risk) <= allowed:
                passed += 1
            gains = [hits[i] / max(bad, 1) - errors[i] / max(good, 1) for i in range(passed)]
            best.append(int(np.argmax(gains)) if gains else None)
        return pd.Series(best, dtype="Int32")

    chosen = tests.select(stratum_col, best_level("wrong", "caught", "n_good", "n_bad").alias("level")).where("level is not null")
    return chosen.select(stratum_col, F.transform(proposed, lambda p: p[F.col("level")]).alias("cutoffs"))


def judge_by_rules(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    good_col: str = "good",
    rules: Mapping[str, tuple[str, str]] = RULES,
    risk: float = 0.05,
    error: float = 0.05,
) -> DataFrame:
    """Every document with its ``MEASURES`` and ``passed``: whether no rule's score is above the cutoff of its stratum.

    ``labels`` has ``id_col`` and a boolean ``good_col``; an id that is labelled
    both ways is bad, and one without a label is ignored.  Documents of a stratum
    without proven cutoffs pass, and so do NULL and empty texts.  Repeated rows
    are judged alike, each in a row of its own.
    """
    measured = docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"), F.col(text_col).alias("text"))
    measured = stored(text_measures(measured), "text-measures")
    known = labels.select(F.col(id_col).alias("id"), F.col(good_col).alias("good")).where("id is not null and good is not null")
    known = known.groupBy("id").agg(F.bool_and("good").alias("good"))
    half = F.pmod(F.xxhash64("id"), F.lit(2)) == 0
    cutoffs = controlled_cutoffs(measured.join(known, "id"), "stratum", "good", half, rules, risk, error)
    judged = lookup_key(measured, stored(cutoffs, "rule-cutoffs"), ["stratum"], ["stratum"], "cutoffs", null_safe=True, how="left")
    above = F.exists(F.zip_with(_scores(rules), "cutoffs", lambda s, c: s > c), lambda over: over)
    passed = ~F.coalesce(above, F.lit(False))
    return judged.select(F.col("id").alias(id_col), F.col("stratum").alias(stratum_col), *MEASURES, passed.alias("passed"))
