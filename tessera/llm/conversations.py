"""Repair the turn structure of conversations with the cheapest edits.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn.  Rows may be kept, given another role
or deleted, and turns without text may be inserted, each at a cost.  Of all
edits of least cost, the sequence that comes first in ASCII order is applied.

The cost to finish from a row depends only on what was said last, one of four
states.  The dynamic programme runs backwards and stores these four costs at
every square root of a block's rows only; walking forwards, it computes one
stretch between two checkpoints at a time and picks the edits.

Rows are range-partitioned in conversation order, so that a conversation of any
length spreads over tasks.  Most lie inside one partition and are finished
there.  The others are cut into blocks.  A block is summed up by the cost from
each state at its start to each state at its end; chaining these small tables
backwards gives every block the costs behind it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .staging import staged

#: Cost of each edit; a kept or re-roled row whose text is cut off costs CUT_OFF more.
RE_ROLE, INSERT, DELETE, CUT_OFF = 2, 2, 3, 1

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, BRIEFED, ASKED, ANSWERED = range(4)
SPEAKER = ("user", "user", "assistant", "user")
SPOKEN = (ASKED, ASKED, ANSWERED, ASKED)
#: The state after keeping a row of a role, by the state before it; None where the row can't be kept.
KEPT = {"s": (BRIEFED, None, None, None), "u": (ASKED, ASKED, None, ASKED), "a": (None, None, ANSWERED, None), "o": (None,) * 4}
#: Row code of blank and repeated rows, which have to go. Other codes are the role's initial, in upper case if the text is cut off.
MUST_GO = "x"
NEVER = 1 << 50

#: A block holds at most this many rows and characters, or one longer row.
BLOCK_ROWS, BLOCK_CHARS = 4096, 1 << 22

RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
_COUNTS = "blank long, duplicate long, truncated long, illegal long, first string, last string, low long, high long, turns long"


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in range(3):
        costs = [min(c, INSERT + costs[SPOKEN[q]]) for q, c in enumerate(costs)]
    return costs


#: Costs behind the last row of a conversation.
FINISHED = _with_inserts([0, NEVER, NEVER, 0])


def _before(code: str, after: list[int]) -> list[int]:
    """Least cost from each state before a row, given the costs behind it."""
    costs = [DELETE + c for c in after]
    if code != MUST_GO:
        cut_off, kept = CUT_OFF * code.isupper(), KEPT[code.lower()]
        for q in range(4):
            costs[q] = min(costs[q], RE_ROLE + cut_off + after[SPOKEN[q]])
            if kept[q] is not None:
                costs[q] = min(costs[q], cut_off + after[kept[q]])
    return _with_inserts(costs)


def costs_through(codes: str, after: list[int]) -> list[int]:
    """Least cost from each state before a run of rows."""
    for code in reversed(codes):
        after = _before(code, after)
    return after


def cheapest_edits(codes: str, after: list[int], state: int) -> tuple[list[tuple[str, str]], int]:
    """The ASCII-least cheapest edits of a run of rows, each with the role due at its place, and the state behind it.

    Edits are Delete, Insert, Keep and Rerole by their initials.
    """
    stride = isqrt(len(codes)) + 1
    stretches = [codes[i:i + stride] for i in range(0, len(codes), stride)]
    checkpoints = [after]
    for stretch in reversed(stretches[1:]):
        checkpoints.append(costs_through(stretch, checkpoints[-1]))
    edits = []
    for stretch in stretches:
        vectors = [checkpoints.pop()]
        for code in reversed(stretch):
            vectors.append(_before(code, vectors[-1]))
        here = vectors.pop()
        for code in stretch:
            behind, cut_off = vectors.pop(), CUT_OFF * code.isupper()
            while here[state] != DELETE + behind[state] and here[state] == INSERT + here[SPOKEN[state]]:
                edits.append(("I", SPEAKER[state]))
                state = SPOKEN[state]
            kept = None if code == MUST_GO else KEPT[code.lower()][state]
            if here[state] == DELETE + behind[state]:
                edits.append(("D", ""))
            elif kept is not None and here[state] == cut_off + behind[kept]:
                edits.append(("K", ""))
                state = kept
            else:
                edits.append(("R", SPEAKER[state]))
                state = SPOKEN[state]
            here = behind
    return edits, state


@dataclass
class Block:
    """Consecutive rows of one conversation: a code for each, the rows that may stay, and counts."""

    codes: list[str] = field(default_factory=list)
    said: list[dict] = field(default_factory=list)
    chars: int = 0
    counts: dict = field(default_factory=lambda: {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "first": None, "last": None,
                                                  "low": None, "high": None, "turns": 0})

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        counts, initial = self.counts, role[:1]
        if fault:
            counts[fault] += 1
        if self.codes:
            counts["illegal"] += counts["last"] + initial not in ("su", "ua", "au")
        else:
            counts["first"] = initial
        counts["last"] = initial
        if turn is not None and turn != counts["high"]:
            counts["low"] = turn if counts["low"] is None else counts["low"]
            counts["high"] = turn
            counts["turns"] += 1
        if fault in ("blank", "duplicate"):
            self.codes.append(MUST_GO)
        else:
            code = initial if initial in ("s", "u", "a") else "o"
            self.codes.append(code.upper() if fault else code)
            self.said.append({"role": role, "text": text})
            self.chars += len(text)

    def full(self) -> bool:
        return len(self.codes) >= BLOCK_ROWS or self.chars >= BLOCK_CHARS


def _joined(a: dict, b: dict) -> dict:
    """Counts of two neighbouring blocks together."""
    both = {k: a[k] + b[k] for k in ("blank", "duplicate", "truncated", "illegal", "turns")}
    both["illegal"] += a["last"] + b["first"] not in ("su", "ua", "au")
    both["turns"] -= a["high"] is not None and a["high"] == b["low"]
    return both | {"first": a["first"], "last": b["last"], "low": b["low"] if a["low"] is None else a["low"],
                   "high": a["high"] if b["high"] is None else b["high"]}


def repaired(blocks: Iterable[tuple[str, list[dict], dict, list[int]]]) -> dict:
    """Result of one conversation from its blocks in order: codes, rows that may stay, counts, and the costs behind each."""
    state, total, cost, audit, digest, gap = START, None, None, [], hashlib.sha256(), b""
    for codes, said, counts, after in blocks:
        total = counts if total is None else _joined(total, counts)
        if cost is None:
            cost = costs_through(codes, after)[START]
        edits, state = cheapest_edits(codes, after, state)
        rows, left = iter(codes), iter(said)
        audit.append("".join(e for e, _ in edits))
        for edit, role in edits:
            row = {"role": role, "text": ""} if edit == "I" or next(rows) == MUST_GO else next(left)
            if edit != "D":
                digest.update(gap + f"{role or row['role']}:{row['text']}".encode())
                gap = b"\n"
    while FINISHED[state]:
        audit.append("I")
        digest.update(gap + f"{SPEAKER[state]}:".encode())
        state, gap = SPOKEN[state], b"\n"
    gaps = 0 if total["low"] is None else total["high"] - total["low"] + 1 - total["turns"]
    return {k: total[k] for k in ("blank", "duplicate", "truncated", "illegal")} | {
        "gaps": gaps, "cost": cost, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), 1024):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, 1024).columns), strict=True)


def _blocks(rows: Iterable[tuple]) -> Iterator[tuple[int, object, Block]]:
    """Cut sorted rows into blocks; yields each with its number within its conversation."""
    for conversation, own in groupby(rows, key=lambda r: r[0]):
        n, block = 0, Block()
        for _, turn, role, text, fault, copies in own:
            for copy in range(copies):
                if block.full():
                    yield n, conversation, block
                    n, block = n + 1, Block()
                block.add(turn, role, text, fault if copy == 0 or fault == "blank" else "duplicate")
        yield n, conversation, block


def _finish_or_cut(schema: pa.Schema):
    """Finish the conversations that lie inside a partition, and give the blocks of the others."""

    def finish(conversation, block):
        part = ("".join(block.codes), block.said, block.counts, FINISHED)
        return {"conv_id": conversation, "result": repaired([part])}

    def run(batches):
        number = TaskContext.get().partitionId() << 40

        def cut(conversation, block):
            nonlocal number
            number += 1
            codes = "".join(block.codes)
            through = [c for end in range(4) for c in costs_through(codes, [0 if q == end else NEVER for q in range(4)])]
            return {"conv_id": conversation, "block": number, "codes": codes, "said": block.said, "counts": block.counts, "through": through}

        def results():
            # The first and the last conversation of a partition may go on in its neighbours.
            held, seen = None, 0
            for n, conversation, block in _blocks(_rows(batches)):
                if held:
                    yield finish(*held) if n == 0 and seen > 1 else cut(*held)
                    held = None
                if n == 0:
                    held, seen = (conversation, block), seen + 1
                else:
                    yield cut(conversation, block)
            if held:
                yield cut(*held)

        yield from _batches(results(), schema)

    return run


def _batches(rows: Iterable[dict], schema: pa.Schema, size: int = 256) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _costs_behind(schema: pa.Schema):
    """Costs behind each block, from the blocks of each conversation in reverse order."""

    def results(batches):
        for _, own in groupby(_rows(batches), key=lambda r: r[0]):
            after = FINISHED
            for _, block, through in own:
                yield {"block": block, "after": after}
                after = [min(through[4 * end + q] + after[end] for end in range(4)) for q in range(4)]

    return lambda batches: _batches(results(batches), schema)


def _chain(schema: pa.Schema):
    def results(batches):
        for conversation, own in groupby(_rows(batches), key=lambda r: r[0]):
            yield {"conv_id": conversation} | repaired(r[2:] for r in own)

    return lambda batches: _batches(results(batches), schema)


def _schema(ddl: str) -> tuple[StructType, pa.Schema]:
    spark_schema = StructType.fromDDL(ddl)
    return spark_schema, to_arrow_schema(spark_schema)


def find_faults(rows: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies and the fault of the first copy.

    A row is ``blank`` without any character but white space, a ``duplicate``
    if its role and text came earlier in the conversation, and ``truncated`` if
    its text ends without a full stop, question or exclamation mark.
    """
    when, digest = F.struct(F.col("turn").isNotNull(), "turn"), F.md5("text")
    # Written first, so that its size decides how it is joined before any text moves.
    said_again = staged(rows.groupBy(F.col("conv_id").alias("_c"), F.col("role").alias("_r"), digest.alias("_d"))
                        .agg(F.min(when).alias("_first"), F.max(when).alias("_last")).where("_first < _last").drop("_last"))
    same = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")).withColumn("digest", digest)
    found = same.join(said_again, F.col("conv_id").eqNullSafe(F.col("_c")) & (F.col("role") == F.col("_r")) & (F.col("digest") == F.col("_d")), "left")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(when > F.col("_first"), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return found.select("conv_id", "turn", "role", "text", fault.alias("fault"), "copies", "digest")


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: counts of its faults, the cheapest edits and a digest of the repaired turns.

    ``rows`` has the columns conv_id, turn, role and text; others are ignored.
    Null roles and texts are read as one space.  Rows are taken by turn, nulls
    first; those of one turn by role, then by the first 256 characters of the
    text, then by its digest.  Rows without a conv_id form one conversation.
    ``conversations`` may list further ids in a column conv_id; those without a
    row have only zeros, no edits and the digest of an empty text.

    The digest of a conversation is computed by one task, which streams its blocks.
    """
    blank = F.lit(" ")
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"),
                       F.coalesce(F.col("role").cast("string"), blank).alias("role"), F.coalesce(F.col("text").cast("string"), blank).alias("text"))
    id_type = rows.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", "turn", "role", F.substring("text", 1, 256), "digest"]
    ordered = find_faults(rows).repartitionByRange(*order).sortWithinPartitions(*order).drop("digest")

    schema, arrow = _schema(f"conv_id {id_type}, result struct<{RESULT}>, block long, codes string, "
                            f"said array<struct<role string, text string>>, counts struct<{_COUNTS}>, through array<long>")
    parts = staged(ordered.mapInArrow(_finish_or_cut(arrow), schema))
    finished = parts.where("result is not null").select("conv_id", "result.*")

    cut = parts.where("block is not null")
    schema, arrow = _schema("block long, after array<long>")
    behind = (cut.select("conv_id", "block", "through").repartition("conv_id").sortWithinPartitions("conv_id", F.desc("block"))
              .mapInArrow(_costs_behind(arrow), schema))
    schema, arrow = _schema(f"conv_id {id_type}, {RESULT}")
    chained = (cut.join(behind, "block").select("conv_id", "block", "codes", "said", "counts", "after")
               .repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(_chain(arrow), schema))
    found = finished.unionByName(chained)
    if conversations is None:
        return found

    ids = conversations.select(F.col("conv_id").alias("_listed")).distinct()
    without = ids.join(found, F.col("_listed").eqNullSafe(F.col("conv_id")), "left_anti").select(F.col("_listed").alias("conv_id"))
    nothing = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    names = found.columns[1:]
    return found.unionByName(without.select("conv_id", *(nothing.get(c, F.lit(0).cast("long")).alias(c) for c in names)))
