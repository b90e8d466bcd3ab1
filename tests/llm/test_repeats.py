"""Repeated passages against a search of all strings, on texts made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tunelens.llm import repeats

SCHEMA = "doc_id long, text string, spans int, kept string, core long"


def by_all_strings(texts: list[str | None], length: int) -> list[tuple[int, bytes]]:
    """Number of spans and remaining bytes of each text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[p:p + length] for t in data for p in range(len(t) - length + 1))
    found = []
    for t in data:
        cut = bytearray(len(t))
        for p in range(len(t) - length + 1):
            if seen[t[p:p + length]] > 1:
                cut[p:p + length] = b"\1" * length
        found.append(((b"\0" + cut).count(b"\0\1"), bytes(c for c, gone in zip(t, cut) if not gone)))
    return found


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("aeinorst é\n", k=n))
    shared, line = text(900), text(320)
    return [
        None, "", "short", "short", "x" * 1500, "ab" * 700, text(400), text(2000),
        *[text(rng.randint(0, 300)) + shared + text(rng.randint(0, 300)) for _ in range(12)],
        shared[:399] + text(50), shared[100:500] + text(50), text(50) + shared[:450], shared[250:], shared, shared,
        *[text(80) + line + text(200) for _ in range(6)],
        "twice " + line + text(60) + " " + line + text(60) + shared[200:700] + text(9) + shared[180:690],
        "日本語" * 200, "本語日" * 150,
    ]


@pytest.mark.parametrize("length", [300, 400])
@pytest.mark.parametrize("bucket", [3, 5_000])
def test_every_long_repeat_is_cut(spark, monkeypatch, length, bucket):
    monkeypatch.setattr(repeats, "BUCKET", bucket)  # a small one splits the shared passage's bucket
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 7, "k", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: (len(r.spans), bytes(r.kept)) for r in repeats.remove_repeats(docs, length).collect()}
    assert [got[i] for i in range(len(texts))] == by_all_strings(texts, length)


def test_null_and_repeated_ids_are_rows_of_their_own(spark):
    unique, copy = "".join(random.Random(1).choices("abcdef", k=600)), "".join(random.Random(2).choices("abcdef", k=600))
    rows = [(None, unique), (None, copy), (5, copy), (5, "other")]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_bytes, len(r.kept)) for r in got) == [
        ("5", 5, 5), ("5", 600, 0), ("None", 600, 0), ("None", 600, 600)]


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_passages_must_be_long_enough(spark):
    with pytest.raises(ValueError, match="272"):
        repeats.remove_repeats(spark.createDataFrame([], SCHEMA), 100)
