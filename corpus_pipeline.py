"""Preparation of the document corpus for training, from language identification to packed sequences.

Every stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before it kept, and ``folder`` holds the other tables.  All stages but the last
return the columns of the documents.  Rows without a ``doc_id``, and different
texts that share one, are documents like any other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.llm.contamination import find_contamination
from starweave.llm.language import UNKNOWN, identify_language, train_language_model
from starweave.llm.near_duplicates import near_duplicate_groups
from starweave.llm.packing import pack_documents
from starweave.llm.secrets import redact_secrets, train_on_documents
from starweave.llm.storage import stored


def _with_key(docs: DataFrame) -> DataFrame:
    """Add ``key``, which only rows with the same id (or none) and the same text share."""
    return docs.withColumn("key", F.xxhash64("doc_id", "text"))


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a recognisable language; a missing language is filled in."""
    found = identify_language(docs, train_language_model(docs)).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates; one without an id only where none has any.

    Of rows that repeat both id and text, one stays.
    """
    keyed = _with_key(docs)
    groups = near_duplicate_groups(keyed, "key").groupBy("key").agg(F.min("component_id").alias("component_id"))
    ids = keyed.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    firsts = groups.join(ids, "key").groupBy("component_id").agg(F.min_by("key", order).alias("key"))
    row = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return keyed.join(firsts.select("key"), "key", "left_semi").withColumn("row", row).where("row = 1").select(*docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no window of ten words with the benchmark."""
    keyed = _with_key(docs)
    found = find_contamination(keyed, spark.read.parquet(f"{folder}/benchmark.parquet"), "key")
    return keyed.join(found.where("n_hit > 0").select("key"), "key", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their secrets masked."""
    masked = redact_secrets(docs, train_on_documents(docs, "doc_id", "text"))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 2048 tokens: where each piece of each document lies."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", identified),
    ("near duplicates", distinct),
    ("benchmark decontamination", uncontaminated),
    ("secret masking", without_secrets),
    ("sequence packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each stage's result is written and read again by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
