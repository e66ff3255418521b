"""Benchmark passages inside training documents, found by winnowed fingerprints.

Of the neighbouring word runs in a window only the one with the smallest hash is a
fingerprint.  Two texts that share a passage of a full window share all runs
in it, and so the smallest, which makes one common fingerprint certain.  Where
fingerprints meet, the windows around them are compared word by word.  All steps
are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.storage import mostly_with_ids, stored
from starweave.operators.keys import checked_broadcast

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with only A-Z lower-cased; NULL has no words."""
    ascii_only = ~text.rlike(r"[^\x00-\x7F]")
    folded = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.filter(F.split(F.coalesce(folded, F.lit("")), _GAP), lambda w: w != "")


def _merged_with_later(first: Column, merge: Callable[[Column, Column], Column]) -> Callable[[Column], Column]:
    """Merge each value of an array with the one that stands as far behind it as ``first`` is from the start."""
    return lambda values: F.zip_with(values, F.slice(values, first, F.size(values)), merge)


def _sliding(values: Column, width: int, merge: Callable[[Column, Column], Column]) -> Column:
    """``merge`` over every ``width`` neighbouring values, doubling the span in each step; two spans may overlap."""
    span, out = 1, values
    while span < width:
        first = F.lit(min(span, width - span) + 1)
        out = _bound(out, _merged_with_later(first, merge))
        span += min(span, width - span)
    return _bound(out, lambda x: F.slice(x, F.lit(1), F.greatest(F.size(x) - width + 1, F.lit(0))))


def smallest_runs(words: Column, window: int) -> Column:
    """For every window of ``window`` words, the smallest hash of the runs of half its length in it."""
    width = (window + 1) // 2
    runs = _sliding(F.transform(words, lambda w: F.xxhash64(w)), width, lambda a, b: F.xxhash64(a, b))
    return _sliding(runs, window - width + 1, lambda a, b: F.least(a, b))


def fingerprints(rows: DataFrame, window: int) -> DataFrame:
    """``(id, hash, start)`` from ``(id, words)``: each smallest run, with the first window (from 1) that it stands for.

    Neighbouring windows mostly have the same smallest run.  Only a change
    gives a row, and one in as many windows as can share a run, so a row stands for no more than these.
    """
    group = window - (window + 1) // 2 + 1
    pairs = _bound(smallest_runs(F.col("words"), window), lambda low: F.arrays_zip(
        low.alias("hash"), F.concat(F.array(F.lit(None).cast("long")), low).alias("before")))
    # A plain posexplode would compute the array again to filter out empty ones.
    found = rows.select("id", F.posexplode_outer(pairs).alias("at", "low"))
    found = found.select("id", "at", "low.hash", "low.before")
    found = found.where(F.col("hash").isNotNull() & (~F.col("hash").eqNullSafe(F.col("before")) | (F.col("at") % group == 0)))
    return found.select("id", "hash", (F.col("at") + 1).alias("start"))


def _item_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """``(length, words, items)``: every distinct window of the benchmark with the ids of its items, as text."""
    rows = items.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    rows = rows.withColumn("length", F.least(F.size("words"), F.lit(window)))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("at")
    windows = rows.select("item", "length", "words", starts).select("item", "length", F.slice("words", F.col("at"), F.col("length")).alias("words"))
    return windows.groupBy("length", "words").agg(F.collect_set("item").alias("items"))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """``(id_col, n_words, n_hit, items)`` per row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a window of ``window``
    consecutive words of an item; an item of fewer words is one window.
    ``items`` lists the ids of items with an occurring window, as text and in text order.
    NULL texts and texts without words neither hit nor are hit.  Items that share an id count as one,
    and an item without id hits but is not listed.  Rows of ``docs`` may share an id or have none.
    """
    # Only rows with equal texts share this key, and these have equal hits.
    texts = docs.select(F.col(id_col).alias("row_id"), F.xxhash64(id_col, text_col).alias("id"), F.col(text_col).alias("text"))
    windows = stored(_item_windows(items, item_col, item_text_col, window), "benchmark-windows")
    places = None
    for length in sorted(r[0] for r in windows.select("length").distinct().collect()):
        marks = fingerprints(windows.where(F.col("length") == length).select(F.lit(0).alias("id"), "words"), length)
        marks, _ = checked_broadcast(marks.select("hash").distinct())
        found = fingerprints(texts.select("id", words_of(F.col("text")).alias("words")), length).join(marks, "hash")
        starts = F.sequence("start", F.col("start") + length - (length + 1) // 2)
        found = found.select("id", F.lit(length).alias("length"), F.explode(starts).alias("start"))
        places = found if places is None else places.union(found)
    counted = texts.select("row_id", "id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    if places is None:
        none = F.array().cast("array<string>")
        return counted.select(F.col("row_id").alias(id_col), "n_words", F.lit(0).cast("long").alias("n_hit"), none.alias("items"))
    places = stored(places.groupBy("id").agg(F.collect_set(F.struct("length", "start")).alias("places")), "benchmark-places")
    near = mostly_with_ids(texts, places).join(places, "id").select("id", words_of(F.col("text")).alias("all"), "places")
    near = near.select("id", F.explode_outer(_bound(F.col("all"), lambda w: F.transform("places", lambda p: F.struct(
        p["length"].alias("length"), p["start"].alias("start"), F.slice(w, p["start"], p["length"]).alias("words"))))).alias("w"))
    known, _ = checked_broadcast(windows, 200_000)
    hits = near.select("id", "w.*").join(known, ["length", "words"])
    covered = F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1)))
    hits = hits.groupBy("id").agg(
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    return counted.join(hits, "id", "left").select(
        F.col("row_id").alias(id_col),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
