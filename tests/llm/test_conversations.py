"""Conversation repair against a search of all edits; the chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

from tunelens.llm.conversations import repair_report, repaired_messages

SCHEMA = "conv_id long, turn long, role string, text string, place int, edit string"


def cheapest_repair(rows: list[tuple]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, edits and messages of the cheapest repair, found by trying all edits in order of cost."""
    faults, seen = [], set()
    for _, role, text in rows:
        solid = "".join((text or "").split(" "))
        faults.append("drop" if not solid or (role, text) in seen else "" if solid[-1] in ".!?" else "cut")
        seen.add((role, text))
    queue, done = [(0, "", 0, [])], set()
    while True:
        cost, edits, i, messages = heapq.heappop(queue)
        last = messages[-1][0][0] if messages else ""
        if i == len(rows) and last in ("", "a"):
            return cost, edits, messages
        if (i, last) in done:
            continue
        done.add((i, last))
        fits = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for role in ("user", "assistant"):
            if role[0] in fits:
                heapq.heappush(queue, (cost + 2, edits + "I", i, [*messages, (role, "")]))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(queue, (cost + 3, edits + "D", i + 1, messages))
            if faults[i] != "drop":
                extra = int(faults[i] == "cut")
                if role and role[0] in fits:
                    heapq.heappush(queue, (cost + extra, edits + "K", i + 1, [*messages, (role, text)]))
                for new in ("user", "assistant"):
                    if new[0] in fits:
                        heapq.heappush(queue, (cost + 2 + extra, edits + "R", i + 1, [*messages, (new, text)]))


def made_up_conversations() -> dict[int | None, list[tuple]]:
    rng = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", None]
    texts = ["Hello.", "Well?", "Yes", "", " ", None, "No!", "What now?  ", "It broke off"]
    found = {}
    for conv in [None, *range(60)]:
        turns = [rng.choice([None, *range(9)]) for _ in range(rng.randint(1, 9))]
        rows = [(t, rng.choice(roles), rng.choice(texts) if rng.random() < 0.6 else f"Line {rng.random()}.")
                for t in turns]
        found[conv] = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    return found


def test_repairs_are_the_cheapest_ones(spark):
    conversations = made_up_conversations()
    rows = [(conv, *row, 1, "x") for conv, found in conversations.items() for row in found]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    report = {r.conv_id: r for r in repair_report(table).collect()}
    messages = repaired_messages(table).orderBy("conv_id", "place").collect()
    assert report.keys() == conversations.keys()
    for conv, found in conversations.items():
        cost, edits, expected = cheapest_repair(found)
        got = report[conv]
        assert (got.cost, got.audit) == (cost, edits)
        assert [(m.role, m.text) for m in messages if m.conv_id == conv] == expected
        lines = "\n".join(f"{role}:{text}" for role, text in expected)
        assert got.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        turns = {t for t, _, _ in found if t is not None}
        assert got.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)


def test_long_conversation_spans_many_batches(spark):
    rows = [(1, t, ("user", "assistant")[t % 2], f"Message {t}.") for t in range(25_000) if t != 12_000]
    got = repair_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert (got.gaps, got.cost, got.illegal) == (1, 2, 1)
    assert got.audit == "K" * 12_000 + "I" + "K" * 12_999


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_report(none).count() == 0 and repaired_messages(none).count() == 0
