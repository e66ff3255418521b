"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.sources.store import shared_folder

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, label: str) -> str:
    """Path of a folder that does not exist yet, under ``spark.checkpoint.dir``."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Path of a new folder for tables that only this block needs; it is removed when the block ends.

    Within the block Spark also removes what a query shuffled as soon as the query
    ends, so that the steps of a large job do not add up on disk.
    """
    path = new_folder(spark, label)
    before = spark.conf.get(_REMOVE_SHUFFLES)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        yield path
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def stored(df: DataFrame, label: str, folder: str | None = None) -> DataFrame:
    """``df`` written once as Parquet, to a new folder in ``folder`` (default: the shared one), and read back.

    Later steps then neither recompute it nor depend on an executor that may
    be lost, and its rows can no longer change between two uses.
    """
    path = f"{folder}/{label}-{uuid.uuid4().hex}" if folder else new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mostly_with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose id is not in ``ids``, so that a join need not move them.

    The ids set bits in a table of 2 ** 24, held in 64-bit words: at most 2 ** 18 rows, whatever the number of ids.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 24))
    word, bit = F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, cast(pmod(xxhash64(id), 64) as int))")
    words = ids.select(word, bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    found = rows.withColumn("word", word).join(F.broadcast(words), "word")
    return found.where(F.col("bits").bitwiseAND(bit) != 0).drop("word", "bits")
