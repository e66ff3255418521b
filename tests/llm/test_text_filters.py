"""Language, quality, secrets, repeated passages and URLs on small tables made for the tests."""

import random
import time

import pytest
from pyspark.sql import functions as F

from starweave.llm.language import family_of, identify_language, train_language_model
from starweave.llm.quality import classify_quality
from starweave.llm.repeated_passages import remove_repeated_passages, split_sentences
from starweave.llm.secrets import TOKEN, RandomStringModel, find_secrets, free_tokens, pattern_spans, redact_secrets, secret_spans, train_on_documents
from starweave.llm.url_templates import judge_urls

COMMON = {
    "en": "the of and to in is that it was for with his they this have from one had by word but not what all were",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus",
    "fr": "le de un être et à il avoir ne je son que se qui ce dans en du elle au pour pas vous par sur faire plus",
    "es": "el de que y a en un ser se no haber por con su para como estar tener le lo todo pero más hacer o poder",
}


def made_up_documents(n=60, seed=4):
    rng = random.Random(seed)
    return [(i, " ".join(rng.choices(COMMON[lang].split(), k=rng.randint(8, 60))), lang) for i, lang in enumerate(list(COMMON) * n)]


def test_language_of_held_out_texts(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs.where("doc_id % 3 <> 1"))
    odd = spark.createDataFrame([(9001, None, "en"), (9002, "12 !", None), (9003, "", None), (9004, "a", None)], docs.schema)
    found = {r["doc_id"]: r for r in identify_language(docs.where("doc_id % 3 = 1").union(odd), model).collect()}
    assert [found[i]["lang_pred"] for i in (9001, 9002, 9003)] == ["und"] * 3
    assert found[9004]["lang_pred"] in COMMON
    held_out = [r for r in rows if r[0] % 3 == 1]
    assert sum(found[i]["lang_pred"] == lang for i, _, lang in held_out) >= 0.98 * len(held_out)
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_language_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert identify_language(docs, train_language_model(docs)).first()["lang_pred"] == "und"
    assert family_of("pt-BR") == family_of("es") != family_of("de")


def test_quality_keeps_prose_and_rejects_noise(spark):
    rows = made_up_documents()
    rng = random.Random(1)
    noise = [(1000 + i, "".join(rng.choices("#$%&*|~XQZ019", k=200)), "en") for i in range(20)]
    docs = spark.createDataFrame([*rows, *noise, (2000, None, "en"), (2001, "", None), (2002, rows[0][1], None)], "doc_id long, text string, lang string")
    trusted = docs.where("doc_id < 200").select("doc_id", F.lit(1).alias("lang"))
    keep = {r["doc_id"]: r["keep"] for r in classify_quality(docs, trusted).collect()}
    assert sum(keep[i] for i, _, _ in rows) >= 0.97 * len(rows)
    assert not any(keep[i] for i, _, _ in noise) and not keep[2000] and not keep[2001] and keep[2002]
    assert classify_quality(docs.where("doc_id = 1"), trusted.limit(0)).first()["keep"]


def test_secret_spans(spark):
    # All credentials here are made up for the test.
    value, key = "deadbeef" * 3, "AKIA" + "Q7" * 8
    text = f"é Password: hunter22 and {key}, token=abc; API-key {value} x secret = '{value}'"
    ordinary = ["internationalization", "getElementsByTagName", "configurationProperties"] * 3
    model = RandomStringModel(["x7Gq9ZpL2vKd8RtW", "Zk3PqX9vLm2TnR7d", "q8WzR4tYp1XvB6nM"], ordinary)
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (3, "tokens: many; token: short")], "doc_id long, text string")
    found = [(r["doc_id"], [(s["kind"], text[s["start"] : s["end"]]) for s in r["spans"]]) for r in find_secrets(docs, model).collect()]
    assert found[0] == (1, [("assign", "Password: hunter22"), ("access", key), ("hex", value), ("assign", f"secret = '{value}"), ("hex", value)])
    assert [spans for _, spans in found[1:]] == [[], [], []]
    masked = [r["text"] for r in redact_secrets(docs, model).collect()]
    assert masked == ["é [secret] and [secret], token=abc; API-key [secret] x [secret]'", None, "", "tokens: many; token: short"]
    assert model.is_random("Xq7ZpR9vKt3Lm8Wd") and not model.is_random("configurationElements")


def test_random_tokens_beside_thousands_of_matches():
    # All credentials here are made up for the test.
    model = RandomStringModel(["x7Gq9ZpL2vKd8RtW", "Zk3PqX9vLm2TnR7d", "q8WzR4tYp1XvB6nM"], ["internationalization", "configurationProperties"])
    rng = random.Random(3)
    pieces = ("deadbeef" * 8, "token=Xq7ZpR9vKt3Lm8Wd", "Xq7ZpR9vKt3Lm8Wd", "AKIA" + "Q7" * 9, "Xq7ZpR9vKt3Lm8Wd" + "deadbeef" * 4, "configurationElements", "a")
    plain = lambda text: [m.span() for m in TOKEN.finditer(text) if all(m.end() <= a or m.start() >= b for a, b, _ in pattern_spans(text))]
    for _ in range(50):
        text = " ".join(rng.choices(pieces, k=30))
        assert [m.span() for m in free_tokens(text, pattern_spans(text))] == plain(text)
    started = time.monotonic()
    assert len(secret_spans("\n".join(["deadbeef" * 8, "Xq7ZpR9vKt3Lm8Wd"] * 50_000), model)) == 100_000
    assert time.monotonic() - started < 30


def test_rare_secrets_train_the_model(spark):
    # All credentials here are made up for the test.
    rng = random.Random(2)
    key = lambda: "".join(rng.choices("0123456789ABCDEF", k=32))
    plain = "the internationalization of configurationProperties by getElementsByTagName"
    rows = [(i, f"{plain} token={key()}" if i % 30 == 0 else plain) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for most_secrets in (1 << 16, 64):
        model = train_on_documents(docs, "doc_id", "text", sample=20, most_secrets=most_secrets)
        assert sum(model.is_random(key()) for _ in range(50)) >= 45
        assert not model.is_random("configurationElements")


def test_sentences_join_to_the_text():
    for text in ("One. Two?  Three", " a\n\nb \n c", "w " * 100 + "end.", "...", "x" * 5000):
        assert "".join(split_sentences(text)) == text
    assert max(len(p.split()) for p in split_sentences("w " * 100)) == 12


def test_a_million_spaces_have_no_sentence():
    started = time.monotonic()
    assert split_sentences(" \n" * 500_000) == []
    assert split_sentences(" " * 1_000_000 + "end. Next") == [" " * 1_000_000 + "end. ", "Next"]
    assert time.monotonic() - started < 30


def test_repeated_passages_stay_once(spark):
    rng = random.Random(8)
    prose = lambda n: "".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(9)) + ". " for _ in range(n))
    passage = prose(7)
    rows = [(1, prose(5) + passage + prose(5)), (2, passage + prose(4)), (3, prose(6)), (4, prose(3) + passage.upper() + passage), (5, None), (6, ""), (7, " \n")]
    found = {r["doc_id"]: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i in (1, 3, 5, 6, 7):
        assert found[i]["text"] == dict(rows)[i] and found[i]["n_removed"] == 0
    assert (found[2]["text"], found[2]["n_removed"]) == (rows[1][1].removeprefix(passage), 7)
    assert found[4]["n_removed"] == 14 and found[4]["text"] == rows[3][1].removesuffix(passage.upper() + passage)


def test_passage_without_punctuation_repeats_at_any_place(spark):
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage = words(60)
    rows = [(i, " ".join(words(20 + i) + passage + words(30))) for i in range(14)]
    found = {r["doc_id"]: r["text"] for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0] == rows[0][1]
    for i, text in rows[1:]:
        left = found[i].split()
        assert set(text.split()) - set(left) <= set(passage)
        assert len(set(passage) & set(left)) < 30


def test_passage_of_few_words_over_and_over_repeats():
    for period in range(1, 9):
        text = " ".join(f"w{i % period}" for i in range(120))
        assert len(set(split_sentences(text)) & set(split_sentences(f"one more {text}"))) > 0


RULES = (("allow", "org/"), ("block", "bad.org/x/"), ("block", "com/de/"), ("allow", "com/fr/"))


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("https://WWW.Bad.org/x/1?q", "www.bad.org", "/x/1", "bad.org/x/", "block"),
        ("http://notbad.org/x/1", "notbad.org", "/x/1", "org/", "allow"),
        ("http://a.com?x=/de/", "a.com", "", None, "allow"),
        ("a.com/de/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_rules(spark, url, host, path, rule, verdict):
    row = judge_urls(spark.createDataFrame([(1, url)], "page_id long, url string"), RULES).first()
    assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, rule, verdict)


def test_templates_learn_from_labels(spark):
    urls = [(f"http://a.net/{kind}/{i}", kind == "spam") for kind in ("spam", "news") for i in range(40)]
    rows = [(i, url, None if i % 4 == 0 else int(bad), bad) for i, (url, bad) in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, label int, bad boolean")
    found = judge_urls(pages, (), label=F.col("label")).collect()
    assert {r["page_id"]: r["verdict"] == "block" for r in found} == {i: bad for i, _, _, bad in rows}
    assert {r["template"] for r in found} == {"/spam", "/news"}
    assert judge_urls(pages.limit(0), RULES).collect() == []


def verdicts(spark, urls, label):
    pages = spark.createDataFrame([(i, url, int(bad)) for i, (url, bad) in enumerate(urls)], "page_id long, url string, bad int")
    found = {r["page_id"]: r["verdict"] == "block" for r in judge_urls(pages, (), label=label).collect()}
    return [found[i] for i in range(len(urls))]


def test_one_blocked_section_among_many(spark):
    urls = [(f"http://a.net/section-{'abcdefgh'[k % 8]}{'ijklmnop'[k // 8]}/{i}", k == 17) for k in range(60) for i in range(20)]
    assert verdicts(spark, urls, F.when(F.col("page_id") % 2 == 0, F.col("bad"))) == [bad for _, bad in urls]


def test_paths_that_differ_far_below_the_host(spark):
    names = [f"user-{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]
    urls = [(f"http://a.net/2024/05/{name}/{kind}/x", kind == "casino") for name in names for kind in ("casino", "recipes")]
    assert verdicts(spark, urls, F.when(F.col("page_id") % 3 == 0, F.col("bad"))) == [bad for _, bad in urls]


def test_hosts_without_labels_learn_from_others(spark):
    urls = [(f"http://{host}.net/{kind}/{i}", kind == "casino") for host in "abcd" for kind in ("casino", "recipes") for i in range(10)]
    assert verdicts(spark, urls, F.when(~F.col("url").startswith("http://d"), F.col("bad"))) == [bad for _, bad in urls]


def test_equal_paths_with_both_labels_end_the_tree(spark):
    urls = [(f"http://a.net/{'x/' * (i % 2)}same/path/", i % 3 == 0) for i in range(60)]
    assert verdicts(spark, urls, F.col("bad")) == [False] * 60
