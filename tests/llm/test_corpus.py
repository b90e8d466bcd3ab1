"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import weakref
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunelens.llm import (
    ans_tokens,
    decontamination,
    exact_dedup,
    licences,
    mixing,
    quality,
    sharding,
    simhash,
    token_counts,
    toxicity,
)
from tunelens.llm.components import component_roots
from tunelens.llm.corpus import kept_in_worker
from tunelens.llm.licence_texts import LICENCES
from tunelens.sources.tables import output_dir

SCHEMA = "doc_id long, text string, source string, score int, digest string, shard int"
COMMON = "the of and to in that is was for it with as his on be at by had not are".split()


def made_up_texts(n: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    word = lambda: rng.choice(COMMON) if rng.random() < 0.4 else "".join(
        rng.choices("abcdefghilmnoprstuéß", k=rng.randint(3, 9)))
    return [" ".join(word() for _ in range(rng.randint(30, 90))).capitalize() + "." for _ in range(n)]


def tokenizer(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    """Odd rows and copies; the last three columns clash with names the operators use."""
    texts = made_up_texts(40)
    near = texts[3].split()
    near[5] = "altered"
    odd = [None, "", " ", "\n\t", "one", "Two words", "  double  spaces \n\n here ", "日本語 テキスト",
           "<|endoftext|> as text <s>", "x" * 3000, "word " * 2000, texts[0], texts[0],
           texts[1].replace(" ", "\n"), " ".join(near), "It's 3.5, isn't it?! 😀"]
    sources = ["b", "a", None, "c"]
    return [(i * 3, t, sources[i % 4], 1, "d", 2) for i, t in enumerate([*texts, *odd])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("n", [0, 1, 33, 8192, 70_001])
def test_coded_ids_come_back(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 60_000).astype("<u4")
    assert (ans_tokens.decode_frame(n, ans_tokens.encode_frame(ids)) == ids).all()


def test_damaged_block_is_noticed():
    ids = np.arange(1000, dtype="<u4") % 7
    frame = ans_tokens.encode_frame(ids)
    frame["block_crc32"] = bytes(4)
    with pytest.raises(ValueError, match="damaged"):
        ans_tokens.decode_frame(1000, frame)


def test_token_files_round_trip(spark, docs, none, rows):
    from tokenizers import Tokenizer

    file = tokenizer("byte_bpe_50k.json")
    for table, expected in ((docs, rows), (none, [])):
        path = output_dir(spark, "token_test")
        ans_tokens.write_tokens(table, path, file)
        at, encode = 0, Tokenizer.from_file(file).encode
        found = ans_tokens.read_tokens(spark, path).orderBy("doc_id").collect()
        assert len(found) == len(expected)
        for got, (doc_id, text, *_) in zip(found, sorted(expected, key=lambda r: r[0]), strict=True):
            ids = [*encode(text or "", add_special_tokens=False).ids, 0]
            assert (got.doc_id, got.start, got.n_tokens) == (doc_id, at, len(ids))
            assert np.frombuffer(got.ids, "<u4").tolist() == ids
            at += len(ids)


def test_few_kept_pieces_give_the_same_tokens():
    pieces = ans_tokens.PieceIds(tokenizer("byte_bpe_50k.json"), limit=50)
    for text in made_up_texts(40, seed=3):
        assert pieces.of(text) == pieces.encode(text)
        assert len(pieces) <= 50 and len(pieces.older) <= 50


def test_a_worker_keeps_only_the_value_asked_for_last():
    first = weakref.ref(kept_in_worker("first", Counter))
    assert kept_in_worker("first", Counter) is first()
    kept_in_worker("second", Counter)
    assert first() is None


def test_token_counts_equal_the_tokenizer(docs, none, rows):
    from sentencepiece import SentencePieceProcessor

    file = tokenizer("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=file)
    found = {r.doc_id: r for r in token_counts.token_counts(docs, file, limit=100).collect()}
    for doc_id, text, *_ in rows:
        n = len(model.encode(text or ""))
        assert (found[doc_id].n_tokens, found[doc_id].over_limit) == (n, n > 100), text
        assert found[doc_id].n_bytes == len((text or "").encode())
    assert token_counts.token_counts(none, file).count() == 0


def test_counter_forgets_states_without_changing_counts():
    counter = token_counts.TokenCounter(tokenizer("piece_bpe_32k.model"), most_states=50)
    texts = made_up_texts(30, seed=4)
    assert [int(counter.counts([t])[0]) for t in texts] == [len(counter.model.encode(t)) for t in texts]


def brute_fingerprint(text: str | None) -> int:
    from xxhash import xxh64_intdigest

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(docs, none, rows):
    prints = {r[0]: brute_fingerprint(r[1]) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    found = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in found} == {
        i: (prints[i], group[i]) for i in prints}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())
    assert simhash.near_duplicate_groups(none).count() == 0


def test_rows_are_dropped_one_by_one_whatever_their_ids(spark):
    a, b, c, d, e = made_up_texts(5, seed=8)
    table = spark.createDataFrame(
        [(1, a), (None, a), (None, b), (None, c), (None, c), (7, d), (7, d), (7, e)], "doc_id long, text string")
    kept = simhash.drop_near_duplicates(table)
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (None, b), (None, c), (7, d), (7, e)])
    benchmark = spark.createDataFrame([("x", a), ("y", d)], "item_id string, text string")
    clean = decontamination.drop_contaminated(table, benchmark)
    assert Counter(map(tuple, clean.collect())) == Counter([(None, b), (None, c), (None, c), (7, e)])


def test_near_pairs_send_no_cells_through_the_driver(spark, scratch_dir):
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(f"{scratch_dir}/prints")
    pairs = simhash.near_pairs(spark.read.parquet(f"{scratch_dir}/prints"))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_near_pairs_of_stored_fingerprints_join_by_shuffle(spark, scratch_dir):
    # Only stored rows have a known size, by which the planner would choose a broadcast.
    spark.createDataFrame([(0,), (1,), (-1,)], "fingerprint long").write.parquet(f"{scratch_dir}/few")
    pairs = simhash.near_pairs(spark.read.parquet(f"{scratch_dir}/few"), 4)
    assert "SortMergeJoin" in pairs._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in pairs.collect()] == [(0, 1)]


def test_near_duplicate_groups_send_no_rows_through_the_driver(spark):
    words = made_up_texts(40)
    docs = spark.createDataFrame(
        [(i, text + " " + more) for i, text in enumerate(words) for more in ("", "x")], "doc_id long, text string")
    # With this limit every broadcast fails.
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1")
    try:
        found = simhash.near_duplicate_groups(docs).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert len(found) == 80 and len({r.component_id for r in found}) < 80


def test_near_pairs_are_complete_and_reported_once(spark):
    rng = random.Random(1)
    values = {0, 2 ** 64 - 1, 2 ** 63}
    for _ in range(40):
        base = rng.getrandbits(64)
        values |= {base ^ sum(1 << b for b in rng.sample(range(64), k)) for k in range(7)}
    signed = [v - 2 ** 64 if v >= 2 ** 63 else v for v in values]
    found = simhash.near_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    expected = {(a, b) for a in signed for b in signed if a < b
                and ((a ^ b) % 2 ** 64).bit_count() <= 4}
    pairs = [tuple(r) for r in found.collect()]
    assert len(pairs) == len(set(pairs)) and set(pairs) == expected


def test_components_of_chain_ring_and_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 9)] + [(200, 201), (7, 7)]
    roots = {r.node: r.root for r in component_roots(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({roots[i] for i in range(61)}) == 1
    assert len({roots[100 + i] for i in range(9)}) == 1 and len(set(roots.values())) == 3


def test_cuckoo_index_inserts_deletes_and_grows():
    index, model, rng = exact_dedup.CuckooIndex(buckets=2), {}, random.Random(0)
    keys = [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(900)]
    for step in range(5000):
        key = rng.choice(keys)
        if rng.random() < 0.4:
            assert index.delete(key) == (model.pop(key, None) is not None)
        else:
            index.put(key, step)
            model[key] = step
        assert index.get(key) == model.get(key)
    assert dict(index.items()) == model and index.size == len(model)


def test_exact_duplicates_match_brute_force(docs, none, rows):
    normal = {r[0]: re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows}
    groups = defaultdict(list)
    for doc_id, text in normal.items():
        groups[text].append(doc_id)
    found = exact_dedup.duplicate_groups(docs).collect()
    assert {tuple(r) for r in found} == {
        (i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
        for i, t in normal.items()}
    assert exact_dedup.duplicate_groups(none).count() == 0


def test_targets_share_all_words_and_stop_at_the_limit(spark):
    sizes = spark.createDataFrame(
        [("a", 1000), ("b", 10), ("c", 290), (None, 50), ("e", 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # Of 1,350 words, b, e and null stop at 30, 0 and 150.  The other 1,170 go 1 : 3 to a and c,
    # so c would get 877.5; it stops at 870 and a takes what is left.
    assert found == pytest.approx({"a": 300.0, "b": 30.0, "c": 870.0, None: 150.0, "e": 0.0})


def test_mix_comes_near_its_targets(spark, docs, none, rows):
    texts = made_up_texts(600, seed=2)
    table = spark.createDataFrame(
        [(i, t, "large" if i % 3 else "small") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = mixing.mix(table).groupBy("source_size").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
    for r in found.collect():
        assert abs(r.taken - r.target) <= 50
    odd = mixing.mix(docs).collect()
    assert {r.doc_id: r.size for r in odd} == {r[0]: len((r[1] or "").split()) for r in rows if "　" not in (r[1] or "")}
    assert all(r.taken <= 3 * r.size for r in odd)
    assert sorted(odd) == sorted(mixing.mix(docs.repartition(5)).collect())
    times = Counter({r.doc_id: r.times for r in odd})
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +times
    assert mixing.mix(none).count() == 0


def test_shards_are_even_and_keep_copies_together(spark, docs, none, rows):
    texts = [t for i, t in enumerate(made_up_texts(500, seed=3)) for _ in range(1 + 3 * (i % 5 == 0))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sharding.assign_shards(table, shards=4).collect()
    load, slots, where = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 1, zlib.crc32(texts[r.doc_id].encode()))
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
        where[texts[r.doc_id]].add(r.shard)
    assert len(found) == len(texts) and max(load.values()) < 1.03 * min(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) > 1 for s in where.values()) <= 3
    assert sharding.assign_shards(docs).count() == len(rows)
    assert sharding.assign_shards(none).count() == 0


@pytest.mark.parametrize("text, most_shards", [
    ("CASE WHEN id % 3 = 0 THEN 'all' WHEN id % 3 = 1 THEN 'of three ' || id div 9 ELSE 'own ' || id END", 6),
    ("CASE WHEN id % 20 > 0 THEN 'of fifty ' || id % 1900 ELSE 'own ' || id END", 1)])
def test_common_copies_come_together(spark, text, most_shards):
    table = spark.range(95_000).select(F.col("id").alias("doc_id"), F.rpad(F.expr(text), 24, ".").alias("text"))
    found = sharding.assign_shards(table).join(table, "doc_id")
    load = [r["size"] for r in found.groupBy("shard").agg(F.sum("size").alias("size")).collect()]
    assert len(load) == 16 and max(load) < 1.03 * min(load)
    apart = found.groupBy("text").agg(F.count_distinct("shard").alias("n")).where("n > 1").collect()
    assert [r.n for r in apart] == [most_shards] * (most_shards > 1)


def test_contamination_matches_brute_force(spark, docs, none, rows):
    texts = {r[0]: r[1] for r in rows}
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [("long", " ".join(words(texts[6])[3:25])), ("again", texts[6].upper()), ("short", "two, WORDS!"),
             ("one", "one"), ("none", "?!"), ("null", None), (None, "double spaces here"), ("free", "not in any text at all")]
    benchmark = spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, doc_id int")
    found = {r.doc_id: r for r in decontamination.contamination(docs, benchmark).collect()}
    assert len(found) == len(rows)
    for doc_id, text in texts.items():
        own, hit, which = words(text), set(), set()
        for name, item in items:
            w = words(item)
            n = min(10, len(w))
            windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    which |= {name} - {None}
        r = found[doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(own), len(hit), len(which), bool(hit)), text
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(which)).encode()).hexdigest()
    assert decontamination.contamination(none, benchmark).count() == 0
    assert decontamination.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, r in found.items() if not r.contaminated}


def test_decontamination_stays_in_built_in_functions(docs):
    plan = decontamination.contamination(docs, docs.withColumnRenamed("doc_id", "item_id"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "Arrow" not in text


def test_licences_are_found_whole_and_by_line(spark, docs, none):
    mit = dict(LICENCES)["MIT"]
    table = spark.createDataFrame([
        (1, "Copyright (c) 2020 Made-up Owner\n\n" + mit.replace('"', "''").replace("\n", "\n  ").lower()),
        (2, mit + " And more."), (3, "A text.\nLicenced under the Apache License version 2.0\nMore."),
        (4, None), (5, ""), (6, "released under THE mit LICENCE."), (7, "Copyright 2020 Made-up Owner")],
        "doc_id long, text string")
    found = {r.doc_id: (r.licence, r.notices) for r in licences.find_licences(table).collect()}
    assert found == {1: ("MIT", []), 2: (None, []), 3: (None, ["Apache-2.0"]), 4: (None, []), 5: (None, []),
                     6: ("MIT", ["MIT"]), 7: (None, [])}
    assert licences.find_licences(docs).count() == docs.count()
    assert licences.find_licences(none).count() == 0


def test_full_texts_of_long_licences_are_found(spark):
    folder = Path(licences.__file__).with_name("licence_files")
    texts = {f.stem: f.read_text(encoding="utf-8") for f in folder.iterdir()}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(texts)
    rewrapped = {name: "\n".join(" ".join(line.split()) for line in text.replace("https:", "http:").split("\n"))
                 for name, text in texts.items()}
    terms = {name: texts[name].split("END OF TERMS")[0] for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0")}
    rows = [(name, text) for form in (texts, rewrapped, terms) for name, text in form.items()]
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r.licence for r in licences.find_licences(table).collect()}
    assert found == {i: name for i, (name, _) in enumerate(rows)}


ISC_FILE = """ISC License

Copyright (c) 2004-2010, Made-up Owner
All rights reserved.

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""
BSD_FILE = """BSD 3-Clause License

Copyright (c) 2019, Made-up Owner
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

* Redistributions of source code must retain the above copyright notice, this
  list of conditions and the following disclaimer.

* Redistributions in binary form must reproduce the above copyright notice,
  this list of conditions and the following disclaimer in the documentation
  and/or other materials provided with the distribution.

* Neither the name of Made-up Owner nor the names of its
  contributors may be used to endorse or promote products derived from
  this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
OWNER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""


def test_licence_files_are_found_as_published(spark):
    """The owners are made up; the wrapping is the usual one."""
    behind = lambda mark, text: "\n".join(f"{mark} {line}".rstrip() for line in text.split("\n"))
    two = re.sub(r"(?s)\* Neither.*?permission\.\n\n", "", BSD_FILE).replace("3-Clause", "2-Clause")
    untitled = lambda text: text.split("\n", 2)[2]
    expected = [
        (ISC_FILE, "ISC"), (behind("#", ISC_FILE), "ISC"), (behind(" *", untitled(ISC_FILE)), "ISC"),
        (BSD_FILE, "BSD-3-Clause"), (behind("//", BSD_FILE), "BSD-3-Clause"), (two, "BSD-2-Clause"),
        (untitled(two).replace("(c) 2019, ", ""), "BSD-2-Clause"),
        ("The MIT License (MIT)\n\nCopyright © 2020 Made-up Owner\n\n" + dict(LICENCES)["MIT"], "MIT"),
        (ISC_FILE.replace("copyright notice and", "notice and"), None),
        ("All rights reserved.", "LicenseRef-All-Rights-Reserved")]
    table = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(expected)], "doc_id long, text string")
    found = {r.doc_id: r for r in licences.find_licences(table).collect()}
    assert [found[i].licence for i in range(len(expected))] == [name for _, name in expected]
    assert found[0].notices == ["LicenseRef-All-Rights-Reserved"]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up insults mark toxic texts; texts in capitals with symbols are bad ones."""
    rng, rows = random.Random(5), []
    for i, text in enumerate(made_up_texts(900, seed=6)):
        toxic, bad = i % 5 == 0, i % 7 == 0
        words = text.split()
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["zorgface", "blarghead", "Snotwit"]))
        rows.append((i, " ".join(words) if not bad else " ".join(w.upper() + "!!" for w in words), int(toxic), int(not bad)))
    rows += [(1000, None, None, None), (1001, "", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    return table.select("doc_id", "text"), table.drop("text")


@pytest.mark.parametrize("judge, label, least", [
    (toxicity.toxicity, "toxic", 0.97), (quality.quality, "quality", 0.95)])
def test_held_out_accuracy(labelled, none, judge, label, least):
    docs, labels = labelled
    found = judge(docs, labels).join(labels, "doc_id").collect()
    assert len(found) == docs.count()
    assert all(0 <= r.score <= 1 and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    tested = [r.predicted == r[label] for r in found if r.held_out and r[label] is not None]
    assert sum(tested) / len(tested) >= least
    assert judge(none, labels).count() == 0
    assert judge(docs, labels.limit(0)).count() == docs.count()


def test_network_gradient_matches_differences():
    network, rng = toxicity.Network(), np.random.default_rng(0)
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    x, y = rng.normal(size=(6, 5, toxicity.INPUTS)), np.array([0.0, 1, 1, 0, 1])

    def loss() -> float:
        z = network.logits(x)
        return float(np.mean(np.log1p(np.exp(z)) - y * z))

    # The states are 32-bit numbers, which limits the precision of the differences.
    for name, slope in network.gradient(x, y).items():
        at = (0,) * slope.ndim
        kept = network.p[name][at]
        network.p[name][at] = kept + 1e-4
        above = loss()
        network.p[name][at] = kept - 1e-4
        assert (above - loss()) / 2e-4 == pytest.approx(slope[at], rel=1e-3, abs=1e-5)
        network.p[name][at] = kept


def test_sampling_order_spreads_documents_of_any_weight(spark):
    draws = spark.range(20_000).select(((F.col("id") + 0.5) / 20_000).alias("u"))
    for weight in (0.1, 0.3, 1.0):
        order = mixing.sampling_order(F.col("u"), F.lit(weight))
        slices = draws.groupBy(F.floor(order * 1024)).count().agg(F.max("count")).first()[0]
        assert slices < 0.02 * 20_000
        kept = draws.orderBy(order).limit(5).collect()
        assert [r.u for r in kept] == [r.u for r in draws.orderBy(F.desc("u")).limit(5).collect()]


def test_mix_of_mostly_empty_texts(spark):
    # Made-up documents: nine in ten have no text.
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source"),
        F.when(F.col("id") % 10 == 0, F.repeat(F.lit("word "), 4)).when(F.col("id") % 2 == 0, "").alias("text"))
    found = mixing.mix(docs)
    assert found.count() == 3000 and found.where("size = 0 AND taken > 0").isEmpty()
    for r in found.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect():
        assert abs(r.taken - r.target) <= 4
