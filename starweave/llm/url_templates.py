"""URL filter: fixed rules by host and path, and a tree of path templates per host for all other URLs.

The paths of a host form a tree of segments, in which numbers and identifiers are
wildcards.  Branches whose share of blocked URLs does not differ clearly from
that of their parent are merged, and the tree goes deeper where labels still
differ.  A template is blocked when its smoothed share of blocked URLs, among
those with a label, is high enough.  One more tree holds the paths of all hosts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.storage import stored
from starweave.operators.keys import DEFAULT_BROADCAST_ROWS, lookup_key

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Neither can be a host or a segment of a path.
_ALL_HOSTS, _ANY_OTHER = "/", "?"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host after the first ``://`` in lower case; empty for NULL and for URLs without it."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path between host and ``?``, ``#`` or the end; empty for NULL and for URLs without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """Verdict and text of the longest of ``rules`` that fits, both NULL if none does.

    A rule is ``(verdict, text)`` with a text such as ``example.org/en/``.  It
    fits its host and all subdomains when the path starts with the rule's path.
    """
    verdict = rule = F.lit(None).cast("string")
    for name, text in sorted(rules, key=lambda r: len(r[1])):
        at = text.index("/")
        fits = ((host == text[:at]) | host.endswith("." + text[:at])) & path.startswith(text[at:])
        verdict, rule = F.when(fits, name).otherwise(verdict), F.when(fits, text).otherwise(rule)
    return verdict, rule


def path_segments(path: Column) -> Column:
    """The segments of a whole path, with a wildcard for numbers, long hexadecimal strings and identifiers with digits."""
    variable = r"^[0-9]+([._-].*)?$|^[0-9a-fA-F-]{16,}$|[0-9]{3,}"
    return F.transform(F.split(F.ltrim(path, F.lit("/")), "/"), lambda s: F.when(s.rlike(variable), "*").otherwise(s))


def _attached(rows: DataFrame, nodes: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``rows`` with the node that has the same ``keys``, or NULL.

    A lookup among more nodes than can be broadcast reads its rows twice, so its result is
    written: a chain of lookups would otherwise double the work each time.
    """
    found = lookup_key(rows, nodes.withColumnRenamed("to", name), keys, keys, name, how="left")
    return found if nodes.count() <= DEFAULT_BROADCAST_ROWS else stored(found, "url-nodes")


def _descended(rows: DataFrame, branches: DataFrame, level: int) -> DataFrame:
    """``rows`` (tree, segments, at, ...) moved from their nodes to the children for segment ``level``; those at a leaf stay."""
    rows = rows.withColumns({"node": F.col("at.node"), "segment": F.coalesce(F.get("segments", F.lit(level)), F.lit(""))})
    rows = _attached(rows, branches.where("segment is not null"), ["tree", "node", "segment"], "own")
    rows = _attached(rows, branches.where("segment is null").drop("segment"), ["tree", "node"], "other")
    return rows.withColumn("at", F.coalesce("own", "other", "at")).drop("node", "segment", "own", "other")


def grow_trees(
    counts: DataFrame, whole: float, weight: float = 5.0, clear: float = 2.0, least_labels: int = 5
) -> tuple[DataFrame, list[DataFrame]]:
    """The roots of all trees, and their branches level by level, from ``counts`` (tree, segments, blocked, labelled).

    A child gets a branch of its own when it has ``least_labels`` labelled URLs and its share of
    blocked ones is more than ``clear`` standard deviations from its parent's.  All other children, however many, share
    one branch (segment NULL), and what lies below them is counted together.  A share
    includes ``weight`` URLs with the parent's share.  Only nodes with both labels and different
    paths below them are split, so the labels decide how deep a tree is.
    """
    sums = [F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled"), F.min("low").alias("low"), F.max("high").alias("high")]

    def node(name: Column, parent_share: Column) -> Column:
        share = (F.col("blocked") + weight * parent_share) / (F.col("labelled") + weight)
        mixed = (F.col("blocked") > 0) & (F.col("blocked") < F.col("labelled")) & (F.col("labelled") > least_labels)
        is_open = F.coalesce(mixed & (F.col("low") < F.col("high")), F.lit(False))
        return F.struct(name.alias("node"), "blocked", "labelled", share.alias("share"), is_open.alias("open")).alias("to")

    def with_rest(rows: DataFrame, level: int) -> DataFrame:
        rest = F.xxhash64(F.slice("segments", F.lit(level + 1), F.size("segments")))
        return rows.withColumns({"low": rest, "high": rest})

    roots = with_rest(counts, 0).groupBy("tree").agg(*sums).select("tree", node(F.lit(""), F.lit(whole)))
    roots = stored(roots, "url-roots")
    rows, levels, newest = _attached(counts, roots, ["tree"], "at"), [], roots
    while newest.where("to.open").limit(1).count():
        rows, level = rows.where("at.open"), len(levels)
        segment = F.coalesce(F.get("segments", F.lit(level)), F.lit("")).alias("segment")
        children = with_rest(rows, level + 1).groupBy("tree", F.col("at.node").alias("node"), segment)
        children = children.agg(F.min("at.share").alias("share"), *sums)
        expected = F.col("labelled") * F.col("share")
        differs = (F.col("labelled") >= least_labels) & (F.abs(F.col("blocked") - expected) > clear * F.sqrt(expected * (1 - F.col("share"))))
        # Every node gets this branch, as later URLs may have segments that none of the labelled ones has.
        similar = children.withColumns({c: F.when(~differs, F.col(c)) for c in ("blocked", "labelled", "low", "high")})
        similar = similar.groupBy("tree", "node").agg(F.min("share").alias("share"), *sums).fillna(0, ["blocked", "labelled"])
        branches = children.where(differs).unionByName(similar, allowMissingColumns=True)
        name = F.concat("node", F.lit("/"), F.coalesce("segment", F.lit(_ANY_OTHER)))
        newest = stored(branches.select("tree", "node", "segment", node(name, F.col("share"))), "url-branches")
        levels.append(newest)
        rows = _descended(rows, newest, level)
    return roots, levels


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    label: Column | None = None,
    weight: float = 5.0,
    least_share: float = 0.5,
) -> DataFrame:
    """``(id_col, host, path, rule, verdict, template, blocked_share)`` for every row.

    Rules decide where one fits.  Elsewhere the template decides: ``block`` when
    its smoothed share of blocked URLs is above ``least_share``, else ``allow``.
    The share counts the labelled URLs of the host's template, and ``weight`` URLs with the
    share that the path has over all hosts, which alone decides for a host without labels.
    Labels come from ``label`` (1 blocked, 0 allowed, NULL unknown); without it the URLs that a
    rule decides are the labelled ones.  NULL URLs and URLs without ``://``
    have an empty host and path and are judged like any other.  Repeated rows are each returned.
    """
    label = F.lit(None).cast("int") if label is None else label.cast("int")
    urls = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"), label.alias("label"))
    verdict, rule = matching_rule(F.col("host"), F.col("path"), rules)
    urls = urls.withColumns({"fixed": verdict, "rule": rule, "segments": path_segments(F.col("path"))})
    urls = urls.withColumn("label", F.coalesce("label", F.when(F.col("fixed").isNotNull(), (F.col("fixed") == "block").cast("int"))))

    counts = urls.where("label is not null").groupBy(F.col("host").alias("tree"), "segments")
    counts = stored(counts.agg(F.sum("label").alias("blocked"), F.count("label").alias("labelled")), "url-labels")
    whole = counts.agg((F.sum("blocked") + 0.5) / (F.sum("labelled") + 1)).first()[0]
    whole = 0.5 if whole is None else whole
    everywhere = counts.groupBy("segments").agg(F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled"))
    roots, levels = grow_trees(counts.unionByName(everywhere.withColumn("tree", F.lit(_ALL_HOSTS))), whole, weight)
    for tree, name in ((F.lit(_ALL_HOSTS), "anywhere"), (F.col("host"), "here")):
        urls = _attached(urls.withColumn("tree", tree), roots, ["tree"], "at")
        for level, branches in enumerate(levels):
            urls = _descended(urls, branches, level)
        urls = urls.withColumnRenamed("at", name).drop("tree")

    before = F.coalesce("anywhere.share", F.lit(whole))
    blocked, labelled = (F.coalesce(f"here.{c}", F.lit(0)) for c in ("blocked", "labelled"))
    judged = urls.withColumn("share", (blocked + weight * before) / (labelled + weight))
    learned = F.when(F.col("share") > least_share, "block").otherwise("allow")
    template = F.coalesce("here.node", "anywhere.node", F.lit(""))
    return judged.select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("fixed", learned).alias("verdict"), template.alias("template"), F.col("share").alias("blocked_share")
    )
