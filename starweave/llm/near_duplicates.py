"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when their sets of distinct shingles have a Jaccard
similarity of at least ``percent`` / 100.  All pairs are never compared:

1. Documents with equal sets form one class; its smallest id stands for it.
2. A document can only link if at least ``percent`` % of its shingles occur in
   other classes.  Shingle hashes are dealt out to parts, and each part tells
   which of its shingles occur in several classes.  Shingles that a large share
   of the documents hold are found beforehand, so no part gathers their rows.
3. In an order of shingles from rare to common, two linked documents share one
   of the first few of their common shingles.  Those few tie the candidates
   into families, within which all links lie.
4. Every family is searched with a tree of bitmap signatures.  A large family
   is split into blocks; documents that a block leaves unconnected with the
   family's first document are compared with the family's other blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.shingles import mixed, pieces, shingle_sets
from starweave.llm.signature_tree import link_labels
from starweave.llm.storage import mostly_with_ids, stored
from starweave.operators.components import connected_components

_PART_SHINGLES = 4_000_000
_BLOCK_SHINGLES = 2_000_000
# What a document's bitmap adds to the size of a block, in shingles.
_BITMAP_WEIGHT = 250
# A shingle is common when it is in at least this share of the documents.
_COMMON_SHARE = 0.001
_COMMON = np.int64(31) << np.int64(58)


def _digest(values: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(mixed(np.uint64([np.bitwise_xor.reduce(mixed(values + np.uint64(7))) + np.uint64(len(values))]))[0].view(np.int64))


def set_sizes(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``(id, n, digest)``: every row's number of distinct shingles and a hash of its set, NULL when empty."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            sets = shingle_sets(batch.column(1), width)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_digest(s) if len(s) else None for s in sets], pa.int64()),
                ],
                names=["id", "n", "digest"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(sizes, "id long, n long, digest long")


def common_hashes(
    docs: DataFrame, text_col: str, sets: Callable[[pa.Array], list[np.ndarray]], share: float = _COMMON_SHARE
) -> np.ndarray:
    """All hashes that ``sets`` finds in at least ``share`` of the documents, rarest first.

    Each batch and each partition drops what is in less than a quarter of that
    share of its own documents, so at least half of a common hash's count
    remains, and half the share decides.  That leaves at most
    (2 * mean set size / ``share``) hashes, whatever the number of documents.
    """

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts, rows = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
        for batch in batches:
            rows += len(batch)
            hashes = np.concatenate([values[:0], *sets(batch.column(0))])
            hashes.sort()
            # A hash occurs ``least`` times where it stands again ``least - 1`` places further on.
            least = math.ceil(max(2, share * len(batch) / 4))
            last = hashes[least - 1 :]
            found = np.unique(last[last == hashes[: len(last)]])
            n = np.searchsorted(hashes, found, "right") - np.searchsorted(hashes, found)
            values, at = np.unique(np.concatenate([values, found]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, n]), len(values)).astype(np.int64)
        keep = counts >= share * rows / 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(values[keep].view(np.int64)), pa.array(counts[keep])], names=["shingle", "n"]
        )

    least = max(2, int(share * docs.count()))
    found = docs.select(F.col(text_col).alias("text")).mapInArrow(local, "shingle long, n long")
    found = found.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= least / 2)
    table = found.orderBy("n", "shingle").toPandas()
    return table["shingle"].to_numpy(np.int64).view(np.uint64)


def _dealt(docs: DataFrame, parts: int, common: np.ndarray, width: int) -> DataFrame:
    """Shingle hashes by part: per batch of documents their ids, set sizes, digests, and hashes in one byte string each.

    Negative parts carry common shingles, whose place in the order is known, and need no comparison.
    """
    known = docs.sparkSession.sparkContext.broadcast((np.sort(common), np.argsort(common)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ranks = known.value
        for batch in pieces(batches, 1):
            sets = shingle_sets(batch.column(1), width)
            n = np.array([len(s) for s in sets], np.int64)
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            digests = np.array([_digest(s) for s in sets], np.int64)
            values, rows = np.concatenate([hashes[:0], *sets]), np.repeat(np.arange(len(sets)), n)
            at = np.searchsorted(hashes, values)
            at[at == len(hashes)] = 0
            is_common = hashes[at] == values if len(hashes) else np.zeros(len(values), bool)
            part = (values >> np.uint64(32)) % np.uint64(parts)
            part = np.where(is_common, -1 - (ids[rows] % parts if len(rows) else 0), part.astype(np.int64))
            keys = np.where(is_common, _COMMON | ranks[at] if len(hashes) else 0, (values & np.uint64(2**32 - 1)).astype(np.int64))
            order = np.argsort(part, kind="stable")
            bounds = np.flatnonzero(np.diff(part[order], prepend=np.iinfo(np.int64).min))
            out = []
            for a, b in zip(bounds, [*bounds[1:], len(order)], strict=True):
                of = order[a:b]
                docs_here, counts = np.unique(rows[of], return_counts=True)
                kind = np.int64 if part[of[0]] < 0 else np.uint32
                out.append((int(part[of[0]]), *(x.astype(np.int64).tobytes() for x in (ids[docs_here], n[docs_here], digests[docs_here], counts)), keys[of].astype(kind).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in out], pa.binary() if k else pa.int64()) for k in range(6)],
                names=["part", "ids", "n", "digests", "counts", "keys"],
            )

    return docs.mapInArrow(deal, "part long, ids binary, n binary, digests binary, counts binary, keys binary")


def _joined_bytes(column: pd.Series, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _shared(buckets: int):
    """Send each document's shingles that other classes hold too to the document's bucket.

    They travel as numbers that sort from rare to common, in one row per part and bucket.
    """

    def select(pdf: pd.DataFrame) -> pd.DataFrame:
        part = int(pdf["part"].iloc[0])
        ids, n, digests, counts = (_joined_bytes(pdf[c]) for c in ("ids", "n", "digests", "counts"))
        row = np.repeat(np.arange(len(ids)), counts)
        if part < 0:
            keys = _joined_bytes(pdf["keys"])
        else:
            tokens = _joined_bytes(pdf["keys"], np.uint32)
            order = np.argsort(tokens, kind="stable")
            starts = np.flatnonzero(np.diff(tokens[order].astype(np.int64), prepend=-1))
            held = digests[row[order]]
            several = np.minimum.reduceat(held, starts) != np.maximum.reduceat(held, starts)
            size = np.diff(starts, append=len(order))
            keep = np.repeat(several, size)
            level = np.repeat(np.log2(size).astype(np.int64), size)[keep]
            at = order[keep]
            keys, row = (level << 58) | (np.int64(part) << 32) | tokens[at].astype(np.int64), row[at]
        bucket = mixed(ids[row].view(np.uint64)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order].astype(np.int64), prepend=-1))
        groups = np.split(order, cuts[1:]) if len(cuts) else []
        return pd.DataFrame(
            [(int(bucket[g[0]]), ids[row[g]].tobytes(), n[row[g]].tobytes(), keys[g].tobytes()) for g in groups],
            columns=["bucket", "ids", "n", "keys"],
        )

    return select


def _rarest(percent: int):
    """The few rarest shared shingles of each document that shares enough of them to link at all."""

    def select(pdf: pd.DataFrame) -> pd.DataFrame:
        ids, n, keys = (_joined_bytes(pdf[c]) for c in ("ids", "n", "keys"))
        order = np.lexsort((keys, ids))
        ids, n, keys = ids[order], n[order], keys[order]
        starts = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
        shared = np.diff(starts, append=len(ids))
        needed = -(-n[starts] * percent // 100)
        rows = np.flatnonzero(shared >= needed)
        few = [keys[starts[r] : starts[r] + shared[r] - needed[r] + 1] for r in rows]
        return pd.DataFrame({"id": ids[starts[rows]], "n": n[starts[rows]], "keys": few})

    return select


def candidate_families(docs: DataFrame, sizes: DataFrame, width: int, percent: int) -> DataFrame:
    """``(id, n, family)`` for one document of each class that may link with another class.

    ``docs`` has the columns id and text; ``sizes`` is the table of ``set_sizes``.
    """
    parts = (sizes.agg(F.sum("n")).first()[0] or 0) // _PART_SHINGLES + 1
    dealt = _dealt(docs, parts, common_hashes(docs, "text", partial(shingle_sets, width=width)), width)
    shared = dealt.groupBy("part").applyInPandas(_shared(parts), "bucket long, ids binary, n binary, keys binary")
    rarest = shared.groupBy("bucket").applyInPandas(_rarest(percent), "id long, n long, keys array<long>")
    first_of_class = sizes.groupBy("digest").agg(F.min("id").alias("id")).select("id")
    rarest = stored(rarest.join(first_of_class, "id", "left_semi"), "candidates")
    keys = rarest.select("id", F.explode("keys").alias("key"))
    lows = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    edges = keys.join(lows, "key").select(F.col("id").alias("a"), F.col("low").alias("b")).distinct()
    families = connected_components(edges).select(F.col("node").alias("id"), F.col("component").alias("family"))
    return rarest.select("id", "n").join(families, "id")


def _linked_in(width: int, percent: int):
    def labelled(pdf: pd.DataFrame) -> pd.DataFrame:
        sets = shingle_sets(pa.array(pdf["text"], pa.string()), width)
        labels = link_labels(sets, percent, pdf["label"].to_numpy(np.int64))
        return pdf[["id", "family", "block", "blocks", "label"]].assign(found=labels)

    return labelled


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 75,
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """``(id_col, n_shingles, component_id)`` per row: its set size and the smallest id it is linked to, over any number of links.

    A text of fewer than ``width`` words has one shingle of all its words.
    NULL texts and texts without words have no shingles and link with nothing,
    so their component is their own id.  Equal texts are linked.  Rows that
    share an id count as one document with several texts; a row without an id
    keeps a NULL component.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sizes = stored(set_sizes(docs, id_col, text_col, width), "set-sizes")
    filled = texts.where("id is not null and text is not null")
    families = stored(candidate_families(filled, sizes.where("id is not null and n > 0"), width, percent), "families")
    filled = mostly_with_ids(filled, families)

    blocks = families.groupBy("family").agg(F.ceil(F.sum(F.col("n") + _BITMAP_WEIGHT) / block_shingles).cast("int").alias("blocks"))
    members = families.join(blocks, "family").select(
        "id", "family", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block")
    )
    # The family's first document is in each of its blocks, so what links to it there is connected everywhere.
    first = F.sequence(F.lit(0), F.col("blocks") - 1)
    members = members.withColumn("block", F.explode(F.when(F.col("id") == F.col("family"), first).otherwise(F.array("block"))))
    with_text = members.join(filled, "id").withColumn("label", F.col("id"))
    schema = "id long, family long, block int, blocks int, label long, found long"
    search = _linked_in(width, percent)
    found = stored(with_text.groupBy("family", "block").applyInPandas(search, schema), "links")

    links = found.select(F.col("id").alias("a"), F.col("found").alias("b"))
    apart = found.where("blocks > 1 and found <> family")
    if apart.limit(1).count():
        split = found.join(apart.select("family").distinct(), "family", "left_semi").select("id", "family", "blocks", "block", F.col("found").alias("label"))
        others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
        rest = split.where("label <> family").select("id", "family", "blocks", F.col("block").alias("other"), "label", others.alias("block"))
        pairs = split.select("id", "family", "blocks", "block", "label", others).unionByName(rest).where("block <> other")
        pairs = pairs.join(filled, "id").groupBy("family", "block", "other").applyInPandas(search, schema)
        links = links.union(pairs.select("label", "found"))
    copies = sizes.where("digest is not null").groupBy("digest").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    copies = sizes.join(copies.where("low < high"), "digest").select(F.col("id").alias("a"), F.col("low").alias("b"))
    groups = connected_components(links.union(copies)).select(F.col("node").alias("id"), "component")
    return sizes.join(groups, "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
