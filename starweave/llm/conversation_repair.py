"""Repair of conversations whose turns are lost, blank, repeated, cut off or out of order.

Turns are sorted over the whole cluster, so a conversation of any length is spread
over tasks, and stored in bundles of bounded size.  What decides the edits is one
letter per turn (see ``role_repair``), so all later steps but the last move no text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.llm.role_repair import Grammar, beginning, cheapest, count_pairs, repaired
from starweave.llm.storage import stored

_SPACE = " \t\n\v\f\r"
_LEGAL = {"su", "ua", "au"}
_BUNDLE_TURNS, _BUNDLE_CHARS = 4096, 1_000_000
_BATCH_CHARS = 8_000_000
_ROUNDS = 12

_BUNDLE = (
    "whole boolean, letters string, marks array<binary>, illegal long, first_role string, last_role string,"
    " turns long, low long, high long, roles array<string>, texts array<string>"
)
_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _batched(rows: Iterator[tuple[int, dict]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows, each given with its number of characters, in record batches of bounded size."""
    waiting, size = [], 0
    for chars, row in rows:
        waiting.append(row)
        size += chars + 100
        if size > _BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(waiting, schema)
            waiting, size = [], 0
    yield pa.RecordBatch.from_pylist(waiting, schema)


def _letter(role: str, text: str) -> str:
    text = text.rstrip(_SPACE)
    if not text:
        return "b"
    letter = role[0] if role[:1] in ("s", "u", "a") else "o"
    return letter if text[-1] in ".!?" else letter.upper()


def _bundle(conversation: object, turns: list[tuple], whole: bool) -> tuple[int, dict]:
    """One row for some successive turns of a conversation."""
    turns = [turn for *turn, held in turns if held]
    letters, marks, seen = [], [], set()
    for _, role, text in turns:
        letter = _letter(role, text)
        mark = None if letter == "b" else hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        if mark in seen:
            letter, mark = "d", None
        elif mark:
            seen.add(mark)
        letters.append(letter)
        marks.append(mark)
    numbers = [turn for turn, _, _ in turns if turn is not None]
    roles = [role for _, role, _ in turns]
    row = {
        "conversation": conversation,
        "whole": whole,
        "letters": "".join(letters),
        "marks": None if whole else marks,
        "illegal": sum(a[:1] + b[:1] not in _LEGAL for a, b in pairwise(roles)),
        "first_role": roles[0][:1] if roles else None,
        "last_role": roles[-1][:1] if roles else None,
        "turns": len(set(numbers)),
        "low": min(numbers, default=None),
        "high": max(numbers, default=None),
        "roles": roles,
        "texts": [text for _, _, text in turns],
    }
    return sum(len(text) for _, _, text in turns), row


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict]]:
    """Sorted turns in bundles.  Only a bundle with other conversations on both sides is known to be ``whole``."""
    waiting, chars, conversation, fresh = [], 0, None, False
    for batch in batches:
        for of, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            other = of != conversation
            if waiting and (other or len(waiting) >= _BUNDLE_TURNS or chars >= _BUNDLE_CHARS):
                yield _bundle(conversation, waiting, whole=fresh and other)
                waiting, chars, fresh = [], 0, other
            conversation = of
            waiting.append(turn)
            chars += len(turn[2])
    if waiting:
        yield _bundle(conversation, waiting, whole=False)


def _sorted_bundles(turns: DataFrame) -> DataFrame:
    """All turns in stored bundles, numbered by ``place`` in the order of conversation, turn, role and text."""
    start = [F.substring(name, 1, 32) for name in ("role", "text")]
    # Equal turns have nothing left that tells them apart, and may be too many for one task.
    order = ["conversation", "turn", *start, F.xxhash64("role", "text"), "row"]
    rows = turns.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
    schema = T.StructType([rows.schema["conversation"], *T.StructType.fromDDL(_BUNDLE)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batched(_bundles(batches), arrow)

    arrow = _arrow_schema(schema)
    return stored(rows.mapInArrow(pack, schema).withColumn("place", F.monotonically_increasing_id()), "turn-bundles")


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def _role_sequences(bundles: DataFrame) -> DataFrame:
    """The bundles without texts, with turns marked that repeat one in an earlier bundle."""
    marks = bundles.where("not whole").select("conversation", "place", F.posexplode("marks").alias("at", "mark")).where("mark is not null")
    earlier = F.row_number().over(Window.partitionBy("conversation", "mark").orderBy("place"))
    again = marks.withColumn("number", earlier).where("number > 1").groupBy("place").agg(F.collect_list("at").alias("again"))
    letters = F.aggregate("again", F.col("letters"), lambda text, at: F.overlay(text, F.lit("d"), at + 1))
    found = bundles.drop("marks", "roles", "texts", "whole").join(again, "place", "left")
    return stored(found.withColumn("letters", F.coalesce(letters, "letters")).drop("again"), "role-sequences")


def _shared_grammar(sequences: DataFrame) -> Grammar:
    """Names for the pairs that are most frequent in all sequences; each round counts them over the whole cluster."""
    grammar = Grammar()
    different = stored(sequences.groupBy("letters").agg(F.count("*").alias("n")), "different-sequences")
    for _ in range(_ROUNDS):

        def count(batches: Iterator[pa.RecordBatch], grammar: Grammar = grammar) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, times = (column.to_pylist() for column in batch.columns)
                pairs = count_pairs(zip(map(grammar.shortened, texts), times, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(list(pairs), pa.string()), pa.array(list(pairs.values()), pa.int64())], ["pair", "n"])

        # At most as many rows as there are pairs of letters and names.
        found = different.mapInArrow(count, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1").collect()
        if not grammar.add({r["pair"]: r["n"] for r in found}):
            break
    return grammar


def _report(conversation: object, bundles: list[dict], grammar: Grammar) -> dict:
    """Faults and cheapest edits of one conversation."""
    letters = "".join(b["letters"] for b in bundles)
    held = [b for b in bundles if b["letters"]]
    dated = [b for b in held if b["turns"]]
    turns = sum(b["turns"] for b in dated) - sum(a["high"] == b["low"] for a, b in pairwise(dated))
    ways = beginning()
    for bundle in held:
        ways = grammar.follow(ways, bundle["letters"])
    cost, audit = cheapest(ways)
    return {
        "conversation": conversation,
        "gaps": dated[-1]["high"] - dated[0]["low"] + 1 - turns if dated else 0,
        "blank": letters.count("b"),
        "duplicate": letters.count("d"),
        "truncated": sum(map(str.isupper, letters)),
        "illegal": sum(b["illegal"] for b in held) + sum(a["last_role"] + b["first_role"] not in _LEGAL for a, b in pairwise(held)),
        "cost": cost,
        "audit": audit,
    }


def _reports(sequences: DataFrame, grammar: Grammar) -> DataFrame:
    schema = T.StructType([sequences.schema["conversation"], *T.StructType.fromDDL(_REPORT)])
    arrow = _arrow_schema(schema)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict]]:
        bundles: list[dict] = []
        for batch in batches:
            for bundle in batch.to_pylist():
                if bundles and bundle["conversation"] != bundles[0]["conversation"]:
                    report = _report(bundles[0]["conversation"], bundles, grammar)
                    yield len(report["audit"]), report
                    bundles = []
                bundles.append(bundle)
        if bundles:
            report = _report(bundles[0]["conversation"], bundles, grammar)
            yield len(report["audit"]), report

    together = sequences.repartition("conversation").sortWithinPartitions("conversation", "place")
    return stored(together.mapInArrow(lambda batches: _batched(judge(batches), arrow), schema), "conversation-reports")


def _repaired_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, str | None, str | None]]:
    """Report, role and text of every turn after the repair, and the report alone once a conversation is complete."""
    report, edits, state = None, iter(""), 0
    for batch in batches:
        for row in batch.to_pylist():
            if row["audit"] is None:
                for state, role, text in repaired(zip(row["roles"], row["texts"], strict=True), edits, state):
                    yield report, role, text
                continue
            if report:
                yield from _completed(report, edits, state)
            report, edits, state = row, iter(row["audit"]), 0
    if report:
        yield from _completed(report, edits, state)


def _completed(report: dict, edits: Iterator[str], state: int) -> Iterator[tuple[dict, str | None, str | None]]:
    """The turns that are inserted at the end, then the report alone."""
    for _ in edits:
        (state, role, text), *_ = repaired([("", "")], iter("I"), state)
        yield report, role, text
    yield report, None, None


class RepairedConversations:
    """Conversations with the cheapest edits that make them legal: ``reports()``, ``turns()`` and ``digests()``.

    A turn is blank without a character other than white space, a duplicate if its
    role and text stood earlier in the conversation, and truncated if it doesn't end
    with ``.``, ``!`` or ``?``.  Turns are taken by number, those without one first;
    turns that share a number go by role and text, by their first 32 characters and
    then in a fixed order.  A NULL role or text counts as empty.  A row without both
    is no turn, but its conversation is reported.  Turns with a NULL conversation
    form one of their own.  An empty table gives no rows.
    """

    def __init__(self, turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"):
        held = F.col(role_col).isNotNull() | F.col(text_col).isNotNull()
        role, text = (F.coalesce(F.col(column), F.lit("")) for column in (role_col, text_col))
        columns = {"conversation": F.col(id_col), "turn": F.col(turn_col).cast("long"), "role": role, "text": text, "held": held}
        self._id = id_col
        self._bundles = _sorted_bundles(turns.select(*[column.alias(name) for name, column in columns.items()]))
        sequences = _role_sequences(self._bundles)
        self._reports = _reports(sequences, _shared_grammar(sequences))

    def reports(self) -> DataFrame:
        """``(id, gaps, blank, duplicate, truncated, illegal, cost, audit)`` of every conversation."""
        return self._reports.withColumnRenamed("conversation", self._id)

    def _with_reports(self) -> DataFrame:
        """Each conversation's report, then its bundles in order."""
        reports = self._reports.withColumn("place", F.lit(-1).cast("long"))
        both = reports.unionByName(self._bundles.select("conversation", "place", "roles", "texts"), allowMissingColumns=True)
        return both.repartition("conversation").sortWithinPartitions("conversation", "place")

    def turns(self) -> DataFrame:
        """``(id, turn, role, text)`` of every turn after the repair, numbered from 0."""
        schema = T.StructType([self._reports.schema["conversation"], *T.StructType.fromDDL("turn long, role string, text string")])
        arrow = _arrow_schema(schema)

        def number(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict]]:
            turn = 0
            for report, role, text in _repaired_turns(batches):
                if role is None:
                    turn = 0
                    continue
                yield len(text), {"conversation": report["conversation"], "turn": turn, "role": role, "text": text}
                turn += 1

        rows = self._with_reports().mapInArrow(lambda batches: _batched(number(batches), arrow), schema)
        return rows.withColumnRenamed("conversation", self._id)

    def digests(self) -> DataFrame:
        """The reports with ``repaired_sha256``, the SHA-256 of all ``role:text``, joined by line feeds.

        Such a digest can only be taken in order, so one task reads all bundles of a conversation, one at a time.
        """
        schema = T.StructType([*self._reports.schema, T.StructField("repaired_sha256", T.StringType())])
        arrow = _arrow_schema(schema)

        def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict]]:
            sha, between = hashlib.sha256(), b""
            for report, role, text in _repaired_turns(batches):
                if role is None:
                    yield len(report["audit"]), {name: report.get(name) for name in arrow.names} | {"repaired_sha256": sha.hexdigest()}
                    sha, between = hashlib.sha256(), b""
                    continue
                sha.update(between + f"{role}:{text}".encode())
                between = b"\n"

        rows = self._with_reports().mapInArrow(lambda batches: _batched(digest(batches), arrow), schema)
        return rows.withColumnRenamed("conversation", self._id)
