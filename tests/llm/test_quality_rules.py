import collections
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from starweave.llm.jobs import rule_checked_documents
from starweave.llm.quality_rules import at_most, judge_by_rules, text_measures

WORDS = re.compile("[^\x20\x09-\x0d]+")
# Texts made up for the test.
ODD = [
    None,
    "",
    " \n\t ",
    "a",
    "a a a a a a a a",
    "a a a a a a a a a",
    "one two three four five six seven eight\n" * 2,
    "one two three four five six seven eight nine. Then one two three four five six seven eight again",
    "same\nsame\n\n \nsame \nsame\r\nSame",
    "# * $ % & | < > é ü   \U0001f600   x\x0by\x0cz",
    "One one ONE one one",
    "é" * 3000 + " " + "wörd " * 9,
]


def brute_force(text):
    """Words, their characters, symbols, repeated lines and words in repeated runs, read one by one."""
    text = text or ""
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = collections.Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(8)}
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def measured(spark, texts):
    rows = text_measures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in rows}


def test_measures_equal_those_counted_one_by_one(spark, sf_small):
    texts = ODD + [r[0] for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect()]
    assert measured(spark, texts) == {i: brute_force(t) for i, t in enumerate(texts)}


def test_a_text_of_many_megabytes(spark):
    text = "word " * 600_000 + "x" * 5_000_000
    assert measured(spark, [text])[0] == (600_001, 7_400_000, 0, 0, 600_000)


@pytest.mark.parametrize("n, share", [(1, 0.5), (60, 0.05), (500, 0.02)])
def test_binomial_bound_is_exact(n, share):
    for k in range(math.ceil(n * share)):
        exact = math.fsum(math.comb(n, i) * share**i * (1 - share) ** (n - i) for i in range(k + 1))
        assert at_most(k, n, share) == pytest.approx(exact, rel=1e-10)
    assert at_most(n, n, share) == 1.0


def test_bad_documents_are_rejected_and_good_ones_kept(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    judged = rule_checked_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    kept = {r["quality"]: r["kept"] for r in judged.where("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.99 and kept[0] < 0.05


def test_too_few_labels_prove_nothing(spark):
    rows = [(i, "en" if i < 600 else None, "plain words " * 5 if i % 2 else "### ### &&& " * 5, "clash") for i in range(620)]
    docs = spark.createDataFrame([*rows, (None, "en", None, "clash")], "doc_id long, lang string, text string, good string")
    labels = spark.createDataFrame([(i, i % 2 == 1) for i in range(620)] + [(3, None), (None, True), (5, True)], "doc_id long, good boolean")
    judged = judge_by_rules(docs, labels).groupBy("lang", F.col("doc_id") % 2).agg(F.collect_set("passed").alias("passed")).collect()
    found = {(r[0], r[1]): r["passed"] for r in judged}
    assert found == {("en", 0): [False], ("en", 1): [True], (None, 0): [True], (None, 1): [True], ("en", None): [True]}


def test_tables_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([], "doc_id long, good boolean")
    assert judge_by_rules(docs, labels).count() == 0
    assert judge_by_rules(spark.createDataFrame([(1, "en", "###")], docs.schema), labels).first()["passed"]
