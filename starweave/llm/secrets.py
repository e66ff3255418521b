"""Secrets in texts: fixed patterns, and random-looking strings found by two Markov models.

Fixed patterns find assignments to names such as ``password``, access key ids
and long hexadecimal strings.  For all other long tokens, a Markov model of
the characters of known secrets is compared with one of ordinary tokens; a
token is a secret when the log-likelihood ratio favours the first clearly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
# A run of hexadecimal digits shorter than this is never reported, so only longer ones are searched for.
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "random")
SPAN_TYPE = "array<struct<kind: string, start: int, end: int>>"

_ALPHABET = 66
_CODES = np.full(128, _ALPHABET - 1, np.int64)
_CODES[[ord(c) for c in "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_"]] = np.arange(65)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every match of the fixed patterns; end is exclusive, in code points."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), "hex") for m in HEXADECIMAL.finditer(text)]
    return found


def free_tokens(text: str, spans: list[tuple[int, int, str]]) -> Iterator[re.Match[str]]:
    """The long tokens of a text that overlap none of ``spans``, found in one walk over both."""
    spans, at, reach = sorted(spans), 0, 0
    for token in TOKEN.finditer(text):
        while at < len(spans) and spans[at][0] < token.end():
            reach = max(reach, spans[at][1])
            at += 1
        if reach <= token.start():
            yield token


def _pairs(token: str) -> np.ndarray:
    codes = _CODES[np.frombuffer(token.encode("ascii"), np.uint8)]
    return codes[:-1] * _ALPHABET + codes[1:]


class RandomStringModel:
    """Character transitions of secrets against those of ordinary tokens, as log-likelihood ratios.

    ``least`` is the ratio per character from which a token counts as random.
    With samples of one class only, no token does.
    """

    def __init__(self, secrets: list[str], ordinary: list[str], least: float = 0.5):
        self.least = least if secrets and ordinary else np.inf
        logs = []
        for sample in (secrets, ordinary):
            counts = np.zeros(_ALPHABET**2)
            for token in sample:
                np.add.at(counts, _pairs(token), 1)
            counts = counts.reshape(_ALPHABET, _ALPHABET) + 0.1
            logs.append(np.log(counts / counts.sum(axis=1, keepdims=True)))
        self.ratio = (logs[0] - logs[1]).ravel()

    def is_random(self, token: str) -> bool:
        return len(token) > 1 and float(self.ratio[_pairs(token)].mean()) >= self.least


def secret_spans(text: str, model: RandomStringModel) -> list[tuple[int, int, str]]:
    """Pattern spans, and random-looking tokens that overlap none of them, by start and then kind."""
    found = pattern_spans(text)
    found += [(m.start(), m.end(), "random") for m in free_tokens(text, found) if model.is_random(m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def train_on_documents(docs: DataFrame, id_col: str, text_col: str, sample: int = 4000, most_secrets: int = 1 << 16) -> RandomStringModel:
    """Fit the model on the pattern matches of all documents and on the other long tokens of some.

    Secrets may be rare, so every document is searched for them.  Their hashes deal
    them into ``most_secrets`` groups, and one of each group is used: nearly all
    while they are few, an even sample otherwise.  The ordinary tokens are those of
    about ``sample`` documents, drawn by a hash of their ids.
    """
    share = min(1.0, sample / max(1, docs.count()))
    drawn = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int(share * (1 << 30))

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ordinary in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                spans = pattern_spans(text)
                for a, b, kind in spans:
                    match = ASSIGNMENT.match(text, a) if kind == "assign" else None
                    value = match[2].replace(".", "") if match else text[a:b]
                    rows.append((value, True))
                if ordinary:
                    rows += [(m[0], False) for m in free_tokens(text, spans)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.bool_())], names=["token", "secret"]
            )

    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"), drawn.alias("drawn"))
    found = texts.mapInArrow(labelled, "token string, secret boolean").withColumn("hash", F.xxhash64("token"))
    group = F.when(F.col("secret"), F.pmod("hash", F.lit(most_secrets))).otherwise(F.col("hash"))
    found = found.groupBy("secret", group.alias("group")).agg(F.min_by("token", "hash").alias("token"))
    found = found.select("token", "secret").toPandas().sort_values(["secret", "token"])
    return RandomStringModel(found["token"][found["secret"]].tolist(), found["token"][~found["secret"]].tolist())


def find_secrets(docs: DataFrame, model: RandomStringModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, spans)`` per row; spans are structs of kind, start and end (exclusive, in code points).

    A NULL or empty text has no spans.  Repeated rows are each returned, and other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [secret_spans(text or "", model) for text in batch.column(1).to_pylist()]
            spans = [[{"kind": k, "start": a, "end": b} for a, b, k in s] for s in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(search, f"id {rows.schema['id'].dataType.simpleString()}, spans {SPAN_TYPE}")
    return found.withColumnRenamed("id", id_col)


def redact_secrets(docs: DataFrame, model: RandomStringModel, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """The same rows and columns, with every secret in ``text_col`` replaced by ``mask``; NULL stays NULL."""
    at = docs.columns.index(text_col)

    def redacted(text: str | None) -> str | None:
        if text is None:
            return None
        out, done = [], 0
        for a, b, _ in secret_spans(text, model):
            if a >= done:
                out += [text[done:a], mask]
            done = max(done, b)
        return "".join([*out, text[done:]])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = pa.array([redacted(t) for t in batch.column(at).to_pylist()], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), column)

    return docs.mapInArrow(rewrite, docs.schema)


def spans_as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(parts, ",")
