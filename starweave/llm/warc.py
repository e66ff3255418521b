"""WARC archives of web pages, and the ordered index of their captures.

Records are written by Spark's text writer, which ends each with the two line
breaks that the format asks for, into gzip files.  Reading gives one index run per archive,
sorted by URL key and time.  The runs are dealt out by ranges of that order, and
each range merges its part of every run, so the index is in order as a whole.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.loser_tree import merge_runs
from starweave.llm.storage import stored

_END = "\r\n\r\n"
_START = "WARC/1.1\r\n"
_ID = "urn:page:"
INDEX_SCHEMA = (
    "url_key string, captured_at string, page_id long, record_type string, refers_to long, "
    "payload_digest string, payload_bytes long, url string, archive string"
)


def sha1_base32(text: Column) -> Column:
    """Upper-case base32 SHA-1 of a string's UTF-8 bytes."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(text), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _headers(*lines: tuple[str, Column]) -> Column:
    """Header lines; one with a NULL value is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in lines])


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", captured_at: Column | None = None, least_revisit_bytes: int = 0
) -> None:
    """Write one record per row into new gzip archives under ``path``, which must not exist.

    Of records with equal payloads of at least ``least_revisit_bytes`` bytes, the
    one with the largest id holds the payload and the others revisit it.  A NULL
    payload is empty.  ``captured_at`` defaults to as many seconds after 1970 as
    the id says, for pages of which only the order is known.  Line breaks in URLs are percent-encoded.
    """
    if captured_at is None:
        captured_at = F.timestamp_seconds(F.pmod(F.col(id_col), F.lit(250_000_000_000)))
    url = F.replace(F.replace(F.col(url_col), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"),
        url.alias("url"),
        F.date_format(F.coalesce(captured_at, F.timestamp_seconds(F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        sha1_base32(payload).alias("digest"),
    )
    holders = rows.where(F.col("size") >= least_revisit_bytes).groupBy("digest").agg(F.max("id").alias("holder"))
    rows = rows.join(holders, "digest", "left")
    revisit = F.col("holder").isNotNull() & ~F.col("holder").eqNullSafe(F.col("id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(_END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    name = lambda c: F.concat(F.lit(f"<{_ID}"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    headers = _headers(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", name(F.col("id"))),
        ("WARC-Date", F.col("date")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(revisit, name(F.col("holder")))),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length("block").cast("string")),
    )
    records = rows.withColumn("block", block).select(F.concat(F.lit(_START), headers, F.lit("\r\n"), F.col("block")).alias("value"))
    records.write.option("lineSep", _END).option("compression", "gzip").text(path)


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the top level down, then path and query; without scheme and in lower case."""
    try:
        parts = urlsplit((url or "").lower())
        host = ",".join(reversed((parts.netloc.rpartition("@")[2]).split(".")))
        return f"{host}){parts.path}" + (f"?{parts.query}" if parts.query else "")
    except ValueError:
        return (url or "").lower()


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in head.split(b"\r\n"))
    return {name.decode().lower(): value.strip().decode("utf-8", "replace") for name, _, value in lines}


def _page(name: str | None) -> int | None:
    number = (name or "").strip("<>").removeprefix(_ID)
    return int(number) if number else None


def _capture(head: bytes, block: bytes, archive: str) -> tuple:
    """Index entry of a record; its payload must have the digest that the record states."""
    fields = _fields(head)
    http, _, payload = block.partition(b"\r\n\r\n")
    digest, size = fields["warc-payload-digest"].removeprefix("sha1:"), int(_fields(http)["content-length"])
    if fields["warc-type"] == "response":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if (found, len(payload)) != (digest, size):
            raise ValueError(f"damaged record {fields['warc-record-id']} in {archive}")
    url = fields.get("warc-target-uri")
    return (
        url_key(url), fields["warc-date"], _page(fields["warc-record-id"]), fields["warc-type"],
        _page(fields.get("warc-refers-to")), digest, size, url, archive,
    )


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0


def _batch(entries: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in INDEX_SCHEMA.split(", ")]
    types = [pa.int64() if " long" in field else pa.string() for field in INDEX_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([e[k] for e in entries], t) for k, t in enumerate(types)], names=names)


def _index_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sorted run of index entries per archive.

    Pieces of an archive arrive in order.  A payload that holds the text
    between two records spans several pieces, which its stated length puts together again.
    """
    between, entries, last = (_END + _START).encode(), [], None
    head, block, length = b"", b"", 0
    for batch in batches:
        for piece, archive in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if archive != last:
                if entries:
                    yield _batch(sorted(entries, key=_order))
                entries, last, piece = [], archive, piece.removeprefix(_START.encode())
                head = b""
            if head:
                block += between + piece
            else:
                head, _, block = piece.partition(b"\r\n\r\n")
                length = int(_fields(head)["content-length"]) if head else 0
            if head and len(block) >= length:
                entries.append(_capture(head, block[:length], archive))
                head = b""
    if entries:
        yield _batch(sorted(entries, key=_order))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for entry in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            runs.setdefault(entry[-1], []).append((_order(entry), entry[-1], entry))
    # A run keeps its order on the way here; sorting one that is in order only reads it.
    merged, out = merge_runs(sorted(run, key=lambda e: e[0]) for _, run in sorted(runs.items())), []
    for _, _, entry in merged:
        out.append(entry)
        if len(out) == 10_000:
            yield _batch(out)
            out = []
    if out:
        yield _batch(out)


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Index of all archives under ``path`` in order of URL key, time and page, with the columns of ``INDEX_SCHEMA``.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, also for
    revisits.  A record whose payload does not match its digest raises an error.
    """
    pieces = spark.read.option("lineSep", _END + _START).text(path)
    pieces = pieces.select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_name").alias("archive"))
    runs = stored(pieces.mapInArrow(_index_runs, INDEX_SCHEMA), "index-runs")
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(_merged, INDEX_SCHEMA)
