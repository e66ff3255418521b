"""The corpus operators applied to the tables of a folder, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.contamination import find_contamination
from starweave.llm.impact_index import integer_vector, nearest_vectors
from starweave.llm.language import identify_language, train_language_model
from starweave.llm.near_duplicates import near_duplicate_groups
from starweave.llm.packing import pack_documents
from starweave.llm.quality import classify_quality
from starweave.llm.quality_rules import judge_by_rules
from starweave.llm.repeated_passages import remove_repeated_passages
from starweave.llm.secrets import find_secrets, spans_as_text, train_on_documents
from starweave.llm.storage import new_folder
from starweave.llm.url_templates import judge_urls
from starweave.llm.warc import capture_index, write_archives
from starweave.llm.whitening import whiten, whole_coordinates

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings, by inner product, of every embedding whose id is divisible by 50."""
    embeddings = _table(spark, folder, "embeddings").select("vec_id", integer_vector(F.col("embedding")).alias("vector"))
    return nearest_vectors(embeddings, embeddings.where(F.col("vec_id") % 50 == 0), k=5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled as good, and whether it is kept."""
    return classify_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels").where("quality = 1"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives into the shared folder and return the ordered index read back from them."""
    path = new_folder(spark, "archives")
    write_archives(_table(spark, folder, "pages"), path)
    index = capture_index(spark, path)
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return index.select(*first, *[c for c in index.columns if c not in first])


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents tokenized and packed into training sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer or _default_tokenizer())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a third of them, chosen by id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _table(spark, folder, "documents")
    model = train_language_model(docs.where(~held_out))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def passage_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document, or an earlier part of the same one, holds."""
    return remove_repeated_passages(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block every page's URL, by rule or else by the template of its path."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = _table(spark, folder, "documents")
    found = find_secrets(docs, train_on_documents(docs, "doc_id", "text"))
    kinds = ("assign", "access", "hex")
    counts = [F.size(F.array_remove("spans.kind", k)) for k in kinds]
    counts = [(F.size("spans") - n).cast("long").alias(f"n_{k}") for n, k in zip(counts, kinds, strict=True)]
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *counts, F.sha2(spans_as_text(base), 256).alias("base_sha256"), spans_as_text(F.col("spans")).alias("spans"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 8 widest whitened components of every embedding; ``deviation`` is NULL where a long can't hold it."""
    vector = whole_coordinates(F.col("embedding"), scale=1024, shift=100_000)
    found = whiten(_table(spark, folder, "embeddings").select("vec_id", vector.alias("vector")))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def rule_checked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What fixed rules and learned cutoffs say about every document's form."""
    labels = _table(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    judged = judge_by_rules(_table(spark, folder, "documents"), labels)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *measures, failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept"))
