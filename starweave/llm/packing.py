"""Packing of tokenized documents into sequences of fixed length for training.

Every document is tokenized once; a longer one than a sequence is cut.  The
counts of pieces per length, at most one per token of capacity, give the plan of
``packing_plan``.  Pieces are then numbered by length over the whole cluster, and
their number says which place of the plan they take.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starweave.llm.packing_plan import plan_sequences
from starweave.llm.storage import stored
from starweave.operators.keys import assign_keys

# How byte-level vocabularies of this kind split a text before merging.
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ENCODINGS: dict[str, tiktoken.Encoding] = {}
_TOKENIZERS: dict[str, Tokenizer] = {}


def read_vocabulary(path: str) -> dict:
    """Text, name, byte ranks and special tokens of a byte-level BPE file in the format of ``tokenizers``."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    content = json.loads(text)
    # Bytes without a visible character are written as the characters from 256 on.
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in content.get("added_tokens", ())}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}
    return {"text": text, "name": path, "mergeable_ranks": ranks, "special_tokens": special}


def _encoding(vocabulary: dict) -> tiktoken.Encoding:
    """The tokenizer, built once in each Python process."""
    if vocabulary["name"] not in _ENCODINGS:
        content = {k: v for k, v in vocabulary.items() if k != "text"}
        _ENCODINGS[vocabulary["name"]] = tiktoken.Encoding(pat_str=_SPLIT, **content)
    return _ENCODINGS[vocabulary["name"]]


def token_ids(text: str, vocabulary: dict) -> np.ndarray:
    """The token ids of a text.

    ``tiktoken`` is several times faster than ``tokenizers``, but refuses white space that
    runs on for about a million characters.  Such a text goes to ``tokenizers``.
    """
    try:
        return _encoding(vocabulary).encode_to_numpy(text, allowed_special="all").astype("<u4")
    except ValueError:
        name = vocabulary["name"]
        if name not in _TOKENIZERS:
            _TOKENIZERS[name] = Tokenizer.from_str(vocabulary["text"])
        return np.array(_TOKENIZERS[name].encode(text, add_special_tokens=False).ids, "<u4")


def token_pieces(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048, end_id: int = 0, keep_ids: bool = False
) -> DataFrame:
    """``(id_col, piece, start, length, ids_crc32)`` and, with ``keep_ids``, ``ids`` for every piece of every row.

    A document is its token ids and then ``end_id``; NULL counts as empty.  All
    pieces but the first are ``capacity`` long.  The checksum is over the ids as
    little-endian unsigned 32-bit numbers.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4")
        for batch in batches:
            rows, out = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = np.concatenate([token_ids(text or "", vocabulary.value), end])
                first = (len(ids) - 1) % capacity + 1
                for piece, stop in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, stop - capacity)
                    rows.append(row)
                    out.append((piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes()), ids[start:stop] if keep_ids else None))
            columns = [pa.array([p[k] for p in out], t) for k, t in enumerate((pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns.append(pa.array([p[4].astype(np.int32) for p in out], pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int32())), *columns], names=names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return rows.mapInArrow(tokenize, schema + ", ids array<int>" * keep_ids).withColumnRenamed("id", id_col)


def pack_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048, end_id: int = 0, keep_ids: bool = False
) -> DataFrame:
    """The columns of ``token_pieces``, then ``sequence_id`` and ``offset``: where each piece lies.

    Sequences are filled without gaps from offset 0 and hold at most ``capacity`` tokens.  An
    empty table gives an empty result; repeated rows are each packed.  Other columns are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer, id_col, text_col, capacity, end_id, keep_ids), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    next_of, total = {}, 0
    for length in sorted(counts):
        next_of[length], total = total, total + counts[length]
    places, sequences = [], 0
    for pattern in plan_sequences(counts, capacity):
        offset = 0
        for length, each in pattern.content:
            places.append((next_of[length], each, length, sequences, offset))
            next_of[length] += pattern.times * each
            offset += each * length
        sequences += pattern.times
    places = np.array(sorted(places), np.int64).reshape(-1, 5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch.column(0).to_numpy() - 1
            first, each, length, sequence, offset = places[np.searchsorted(places[:, 0], position, "right") - 1].T
            nth = position - first
            columns = [*batch.columns[1:], pa.array(sequence + nth // each), pa.array(offset + nth % each * length)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[1:], "sequence_id", "offset"])

    order = [F.col("length"), F.col(id_col), F.col("piece"), F.col("ids_crc32")]
    numbered = assign_keys(pieces, order, "_position")
    fields = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return numbered.mapInArrow(place, fields)
