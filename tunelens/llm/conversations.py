"""Repair of chat transcripts: the cheapest edits that give them a trainable structure.

A sound conversation is empty, or an optional system message followed by pairs
of a user's and an assistant's message.  Each conversation is one sorted stream
of rows, so its length is not bounded by memory.  A first pass runs backwards
and knows, for each of four situations a reader can be in, what repairing the
rest would cost; it leaves one byte on each row that says what to do there in
each situation.  A second pass runs forwards and follows these bytes.  Between
the passes Spark sorts the rows, and spills them to disk where it has to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

#: Situations: nothing read yet, after a system, a user's and an assistant's message.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The message that may follow in each situation, other than a system message.
FOLLOWS = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LEGAL_PAIRS = {"su", "ua", "au"}
#: Edits in the order in which ties are broken, with their costs.
EDITS = "DIKR"
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
#: What is left to pay in each situation when no rows are left.
AT_END = (0, 4, 2, 0)


def _before(costs: tuple[int, ...], role: int | None, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Costs in each situation before a row, from those after it, and the edits to choose there.

    Only differences between costs matter, so the least is always 0 and few
    different arguments occur.
    """
    options = []
    extra = int(fault == "truncated")
    for here in range(4):
        ways = {"D": COSTS["D"] + costs[here]}
        if fault not in ("blank", "duplicate"):
            ways["R"] = COSTS["R"] + extra + costs[FOLLOWS[here]]
            if role == FOLLOWS[here] or role == SYSTEM and here == START:
                ways["K"] = COSTS["K"] + extra + costs[role]
        options.append(ways)
    direct = [min(ways.values()) for ways in options]
    total = list(direct)
    total[USER] = min(direct[USER], COSTS["I"] + direct[ASSISTANT])
    total[ASSISTANT] = min(direct[ASSISTANT], COSTS["I"] + direct[USER])
    for here in (START, SYSTEM):
        total[here] = min(direct[here], COSTS["I"] + total[USER])
    chosen = 0
    for here, ways in enumerate(options):
        ways["I"] = COSTS["I"] + total[FOLLOWS[here]]
        best = min(edit for edit, cost in ways.items() if cost == total[here])
        chosen |= EDITS.index(best) << 2 * here
    least = min(total)
    return tuple(cost - least for cost in total), chosen


def _edits(conversations: DataFrame) -> DataFrame:
    """One row per edit, in order within each conversation, each conversation within one task."""
    text = F.coalesce("text", F.lit(""))
    # All later steps keep this partitioning: the texts are shuffled once.
    rows = conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"), "role",
                                text.alias("text")).repartition("conv_id")
    seen = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    rows = rows.withColumn("copy", F.row_number().over(seen)).withColumn(
        "fault",
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    key = conversations.schema["conv_id"]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = lru_cache(maxsize=1 << 16)(_before)
        now, costs, after = object(), AT_END, 0
        for batch in batches:
            choices, left = [], []
            for conv, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault")),
                                         strict=True):
                if conv != now:
                    now, costs, after = conv, AT_END, 0
                costs, chosen = before(costs, INITIALS.get((role or "")[:1]), fault)
                choices.append(chosen)
                left.append(after)
                after += 1
            yield pa.RecordBatch.from_arrays(
                [*batch.select(planned.names[:-2]).columns, pa.array(left, pa.int64()),
                 pa.array(choices, pa.int32())], names=planned.names)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, place = START, 0
        for batch in batches:
            source, edits, roles, places = [], [], [], []

            def add(row: int | None, edit: str, role: str | None) -> None:
                nonlocal place
                place += 1
                source.append(row)
                edits.append(edit)
                roles.append(role)
                places.append(place)

            convs = []
            for i, (conv, role, after, chosen) in enumerate(zip(
                    *(batch.column(c).to_pylist() for c in ("conv_id", "role", "after", "chosen")), strict=True)):
                while (edit := EDITS[chosen >> 2 * state & 3]) == "I":
                    state = FOLLOWS[state]
                    add(None, "I", ROLES[state])
                if edit == "D":
                    add(i, "D", None)
                else:
                    state = INITIALS[role[0]] if edit == "K" else FOLLOWS[state]
                    add(i, edit, role if edit == "K" else ROLES[state])
                if after == 0:
                    while state in (SYSTEM, USER):
                        state = FOLLOWS[state]
                        add(None, "I", ROLES[state])
                convs += [conv] * (len(edits) - len(convs))
                if after == 0:
                    state, place = START, 0
            rows = pa.array(source, pa.int64())
            text = batch.column("text").take(rows).fill_null("")
            yield pa.RecordBatch.from_arrays([
                pa.array(convs, batch.column("conv_id").type), pa.array(places, pa.int64()),
                pa.array(edits, pa.string()), batch.column("turn").take(rows), batch.column("role").take(rows),
                batch.column("fault").take(rows), pa.array(roles, pa.string()), text], names=followed.names)

    planned = StructType([key, StructField("turn", LongType()), StructField("role", StringType()),
                          StructField("text", StringType()), StructField("fault", StringType()),
                          StructField("after", LongType()), StructField("chosen", IntegerType())])
    followed = StructType([key, StructField("place", LongType()), StructField("edit", StringType()),
                           StructField("turn", LongType()), StructField("role", StringType()),
                           StructField("fault", StringType()), StructField("new_role", StringType()),
                           StructField("text", StringType())])
    return (
        rows.sortWithinPartitions("conv_id", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("copy"))
        .mapInArrow(plan, planned)
        .sortWithinPartitions("conv_id", F.desc("after"))
        .mapInArrow(follow, followed)
    )


def repaired_messages(conversations: DataFrame) -> DataFrame:
    """The messages of the repaired conversations: ``conv_id``, ``place``, ``role``, ``text``, ``edit``.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  A role counts by its
    first letter.  Messages are read by turn, null turns first and equal turns
    by role and text.  Keeping a message costs nothing, giving it the role
    of a user or an assistant 2, deleting it 3, inserting an empty message of
    either 2, and each truncated message that stays 1.  Blank messages and
    repeats of an earlier role and text are always deleted.  Of equally cheap
    repairs the one whose edits (D, I, K, R) sort first is taken.  ``place``
    grows along the conversation; a null text is blank, a null role fits
    nowhere, null ids are one conversation and other columns are ignored.
    """
    return _edits(conversations).where("edit != 'D'").select(
        "conv_id", "place", F.col("new_role").alias("role"), "text", "edit")


def repair_report(conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation, and the repair of :func:`repaired_messages`.

    One row per ``conv_id``: ``gaps``, turns missing between the first and the
    last; ``blank``, ``duplicate`` and ``truncated``, messages by their first
    fault; ``illegal``, neighbours whose roles don't follow each other;
    ``cost`` of the repair; ``audit``, its edits in order; and
    ``repaired_sha256``, the digest of its ``role:text`` lines.  An empty
    table gives no rows.
    """
    report = StructType([
        conversations.schema["conv_id"],
        *[StructField(c, LongType()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        StructField("audit", StringType()), StructField("repaired_sha256", StringType())])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            done = []
            columns = (batch.column(c).to_pylist() for c in (
                "conv_id", "place", "edit", "turn", "role", "fault", "new_role", "text"))
            for conv, place, edit, turn, role, fault, new_role, text in zip(*columns, strict=True):
                if place == 1:
                    if held:
                        done.append(held.row())
                    held = _Summary(conv)
                held.add(edit, turn, role, fault, new_role, text)
            yield pa.RecordBatch.from_pylist(done, schema=_arrow(batch, report))
        if held:
            yield pa.RecordBatch.from_pylist([held.row()], schema=_arrow(batch, report))

    return _edits(conversations).mapInArrow(summarise, report)


def _arrow(batch: pa.RecordBatch, report: StructType) -> pa.Schema:
    return pa.schema([("conv_id", batch.schema.field("conv_id").type),
                      *[(f.name, pa.int64() if isinstance(f.dataType, LongType) else pa.string())
                        for f in report.fields[1:]]])


class _Summary:
    """Running totals of one conversation."""

    def __init__(self, conv: object):
        self.conv = conv
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.first = self.last = self.initial = None
        self.turns, self.edits, self.digest, self.lines = 0, bytearray(), hashlib.sha256(), 0

    def add(self, edit, turn, role, fault, new_role, text) -> None:
        self.edits += edit.encode()
        self.counts["cost"] += COSTS[edit] + (fault == "truncated" and edit != "D")
        if edit != "I":
            initial = (role or " ")[:1]
            if self.initial is not None and self.initial + initial not in LEGAL_PAIRS:
                self.counts["illegal"] += 1
            self.initial = initial
            if fault:
                self.counts[fault] += 1
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.turns += 1
        if edit != "D":
            self.digest.update(("\n" if self.lines else "").encode() + f"{new_role}:{text}".encode())
            self.lines += 1

    def row(self) -> dict:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {"conv_id": self.conv, "gaps": gaps, **self.counts, "audit": self.edits.decode(),
                "repaired_sha256": self.digest.hexdigest()}
