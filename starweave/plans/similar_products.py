"""Products that probably stand in the catalogue under several ids.

Two names at most two edits apart agree once at most two characters are deleted
from each.  All such shortened names are hashed and joined, so only names that share
one are compared.  These are few however large the catalogue is, unlike products that
share a word.  The cost grows with the square of a name's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.operators.components import connected_components
from starweave.operators.scd2 import current_rows
from starweave.sources.store import shared_folder

MOST_EDITS = 2


def compared_name(name: Column) -> Column:
    """Name without letter case, outer spaces and repeated spaces; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(name), " +", " ")), F.lit(""))


def _shortened(names: DataFrame) -> DataFrame:
    """``(id, hash)`` of each name and of what is left of it without one or two of its characters."""

    def without(place: Column) -> Column:
        return F.when(place == 0, F.col("name")).otherwise(F.concat(F.expr("left(name, place - 1)"), F.expr("substring(name, place + 1)")))

    # Place 0 deletes nothing.  A second deletion comes behind the first, so each two are deleted once.
    once = names.withColumn("place", F.explode(F.sequence(F.lit(0), F.length("name")))).withColumn("name", without(F.col("place")))
    behind = F.when((F.col("place") > 0) & (F.col("place") <= F.length("name")), F.sequence("place", F.length("name")))
    places = F.concat(F.array(F.lit(0)), F.coalesce(behind, F.array().cast("array<int>")))
    twice = once.withColumn("place", F.explode(places)).withColumn("name", without(F.col("place")))
    return twice.select("id", F.xxhash64("category", "name").alias("hash")).distinct()


def _sharing(short: DataFrame) -> DataFrame:
    """``(a, b)``, a below b, of all ids that share a hash."""
    # Spark expects the shortened names to take no more room than the names, so without the hint it broadcasts them all.
    one, other = (short.select("hash", F.col("id").alias(side)).hint("merge") for side in "ab")
    return one.join(other, "hash").where("a < b").select("a", "b").distinct()


def similar_products(history: DataFrame) -> DataFrame:
    """``(product_id_nk, group_id, product_key, product_name)`` of current products that resemble another one.

    Products link when they have the same category and names at most two edits
    apart (a character inserted, deleted or replaced), letter case and spacing
    aside.  Links chain, and ``group_id`` is the smallest id of a group.  A missing
    category or name links to nothing.
    """
    shared_folder(history.sparkSession)
    current = current_rows(history).select("product_id_nk", "product_key", "product_name", F.col("product_category").alias("category"))
    named = current.withColumn("name", compared_name(F.col("product_name"))).where("name is not null and category is not null")
    # Products of equal name are compared as one.
    names = named.groupBy("category", "name").agg(F.min("product_id_nk").alias("id"))
    # Small as they are, the names would lie in a few partitions, and each is shortened in hundreds of ways.
    names = names.repartition(int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id").checkpoint()
    equal = named.join(names, ["category", "name"]).select(F.col("product_id_nk").alias("a"), F.col("id").alias("b"))

    short = _shortened(names).checkpoint()
    pairs = _sharing(short)
    for side in "ab":
        pairs = pairs.join(names.select(F.col("id").alias(side), F.col("name").alias(f"name_{side}")), side)
    near = pairs.where(F.levenshtein("name_a", "name_b") <= MOST_EDITS).select("a", "b")

    groups = connected_components(equal.union(near)).withColumnsRenamed({"node": "product_id_nk", "component": "group_id"})
    return current.join(groups, "product_id_nk").select("product_id_nk", "group_id", "product_key", "product_name")
