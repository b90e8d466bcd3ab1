"""Feed parsing against Python's csv module run over each whole file."""

from __future__ import annotations

import csv
import io
import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tunelens.schema import CATALOG_COLUMNS, CATALOG_SCHEMA
from tunelens.sources import feed

INT_COLS = {f.name for f in CATALOG_SCHEMA.fields if f.dataType.simpleString() == "int"}
DBL_COLS = {f.name for f in CATALOG_SCHEMA.fields if f.dataType.simpleString() == "double"}


def _value(name, raw):
    if raw is None or raw == "":
        return None, False
    if name in INT_COLS:
        s = raw.strip(" ")
        body = s[1:] if s[:1] in "+-" else s
        if body.isdigit() and body.isascii():
            v = int(s)
            if -2**31 <= v < 2**31:
                return v, False
        return None, True
    if name in DBL_COLS:
        s = raw.strip(" ")
        try:
            if s.lower() in ("nan", "+nan", "-nan"):
                return float("nan"), False
            if any(ch in s for ch in "_xXpPdDfF") and s.lower().lstrip("+-") not in (
                    "inf", "infinity"):
                return None, True
            return float(s), False
        except ValueError:
            return None, True
    return raw, False


def brute_force(path: str):
    """Rows and quarantine entries from parsing each file's text with csv."""
    table = pq.read_table(path).to_pylist()
    files: dict[str, list] = {}
    for r in table:
        files.setdefault(r["feed_file"], []).append((r["line_no"], r["line"]))
    rows, bad = [], []
    for name, lines in files.items():
        lines.sort()
        text = "\n".join(line[:-1] if line.endswith("\r") else line for _, line in lines)
        records = list(csv.reader(io.StringIO(text, newline=""), strict=False))
        n = 0
        for fields in records[1:]:
            if not fields:
                continue
            n += 1
            out, first_bad = [], None
            for i, col in enumerate(CATALOG_COLUMNS):
                v, is_bad = _value(col, fields[i] if i < len(fields) else None)
                out.append(v)
                if is_bad and first_bad is None:
                    first_bad = col
            rows.append(tuple(out) + (name,))
            if len(fields) != 18:
                bad.append((name, n, len(fields), "field_count", None))
            elif first_bad:
                bad.append((name, n, 18, "bad_value", first_bad))
    return rows, bad


def _norm(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("chunk", [feed.DEFAULT_CHUNK_LINES, 7])
def test_load_and_quarantine_match_csv_module(spark, request, folder, chunk):
    tables = request.getfixturevalue(folder)
    path = f"{tables}/feed_lines.parquet"
    lines = spark.read.parquet(path)
    want_rows, want_bad = brute_force(path)
    got_rows = [_norm(r) for r in feed.load_feed(lines, chunk).collect()]
    assert sorted(got_rows, key=repr) == sorted([_norm(r) for r in want_rows], key=repr)
    got_bad = [tuple(r) for r in feed.quarantine_feed(lines, chunk).collect()]
    assert sorted(got_bad, key=repr) == sorted(want_bad, key=repr)


def test_audit_laws(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    audit = feed.audit_feed(lines).collect()
    assert sum(r["records"] for r in audit) == feed.load_feed(lines).count()
    assert all(r["clean"] >= 0 for r in audit)
    assert sum(r["lines"] for r in audit) == lines.count()


def test_quoted_fields_and_line_breaks(spark):
    # Made-up feed lines covering quoting, a split record and damage.
    header = ",".join(CATALOG_COLUMNS)
    body = [
        header,
        'Pop,"A, B","say ""hi"", ok",id1, 7 ,0.5,0.5,1000,0.5,0,C,0.1,-5,Major,0.1,NaN,4/4,0.2\r',
        '',
        'Rap,X,"two\r',
        'lines",id2,n/a,0.5,0.5,1000.5,0.5,0,C,0.1,-5,Major,0.1,120,4/4,0.2',
        'Rock,Y,short',
        header,
    ]
    lines = spark.createDataFrame(
        [("f.csv", i + 1, s) for i, s in enumerate(body)], "feed_file string, line_no long, line string")
    rows = feed.load_feed(lines, 2).orderBy("track_id").collect()
    assert len(rows) == 4
    first = [r for r in rows if r["track_id"] == "id1"][0]
    assert first["artist_name"] == "A, B" and first["track_name"] == 'say "hi", ok'
    assert first["popularity"] == 7 and math.isnan(first["tempo"])
    second = [r for r in rows if r["track_id"] == "id2"][0]
    assert second["track_name"] == "two\nlines"
    assert second["popularity"] is None and second["duration_ms"] is None
    bad = {r["record_no"]: r for r in feed.quarantine_feed(lines, 2).collect()}
    assert bad[2]["bad_column"] == "popularity"
    assert bad[3]["reason"] == "field_count" and bad[3]["fields"] == 3
    assert bad[4]["bad_column"] == "popularity"
    audit = feed.audit_feed(lines, 2).collect()[0]
    assert (audit["lines"], audit["blank_lines"], audit["records"], audit["header_repeats"]) == (
        7, 1, 4, 1)


def test_quotes_count_only_where_a_field_begins(spark):
    """Made-up lines with stray quotes parse as Python's csv reads them, at any chunk size."""
    rng = random.Random(3)
    parts = ["a", '7" single', '"x"', '"x, y"', '"say ""hi"""', '"two\nlines"', '"closed" then more', "",
             '"" ', '"a\n\nb"" c\n"', 'end"', '"x"y"z']
    files = {}
    for n in range(12):
        records = [",".join(rng.choice(parts) for _ in range(4)) for _ in range(30)]
        files[f"f{n}"] = "\n".join(["h1,h2,h3,h4", *records])
    files["long"] = 'h\n"' + "x" * 5000 + '""' * 3000 + '",1\nlast"one,2'
    lines = spark.createDataFrame(
        [(f, i, line) for f, text in files.items() for i, line in enumerate(text.split("\n"), 1)],
        "feed_file string, line_no long, line string")
    for size in (3, 1 << 16):
        rows = feed.assemble_records(lines, chunk_lines=size).select(
            "feed_file", "record_no",
            F.transform(feed.split_fields(F.col("text")), feed.unquote).alias("fields")).collect()
        for name, text in files.items():
            want = [r for r in csv.reader(io.StringIO(text, newline="")) if r][1:]
            got = [r.fields for r in sorted(rows, key=lambda r: r.record_no) if r.feed_file == name]
            assert got == want, name


def _cut_after_unclosed(text: str) -> tuple[str, str]:
    """The text up to the end of the line whose quote never closes, and the lines after it."""
    state, opened = "start", 0
    for i, ch in enumerate(text):
        if state == "inside":
            state = "quote" if ch == '"' else "inside"
        elif state == "quote" and ch == '"':
            state = "inside"
        elif state == "start" and ch == '"':
            state, opened = "inside", i
        else:
            state = "start" if ch in ",\n" else "text"
    end = text.find("\n", opened)
    return (text, "") if state != "inside" or end < 0 else (text[:end], text[end + 1:])


@pytest.mark.parametrize("size", [3, 1 << 16])
def test_quote_that_never_closes_costs_one_record(spark, size):
    """Made-up files that end within quotes: the lines after the open quote are read as usual."""
    rng = random.Random(5)
    plain = ["a,b", 'x,""', '"""",y', "", 'mid"" dle,1', '"" ,2', "c", '7"",3']
    quoted = ['"p, q",1', '"two\nlines",2', 'say "hi",3', *plain]
    opening = ['1,"never', '"never, ever', '"closed\nhere","but not here', '"",  "odd"" end,"']
    files = {"header": 'h1,"h2\na,b\n\nc,d', "last": 'h\na\n"b'}
    for n in range(16):
        files[f"f{n}"] = "\n".join(["h1,h2", *rng.choices(quoted, k=rng.randrange(12)), rng.choice(opening),
                                   *rng.choices(plain, k=rng.randrange(12))])
    lines = spark.createDataFrame(
        [(f, i, line) for f, text in files.items() for i, line in enumerate(text.split("\n"), 1)],
        "feed_file string, line_no long, line string")
    rows = feed.assemble_records(lines, chunk_lines=size).select(
        "feed_file", "record_no",
        F.transform(feed.split_fields(F.col("text")), feed.unquote).alias("fields")).collect()
    for name, text in files.items():
        want = [r for part in _cut_after_unclosed(text)
                for r in csv.reader(io.StringIO(part, newline="")) if r][1:]
        got = sorted((r.record_no, r.fields) for r in rows if r.feed_file == name)
        assert got == list(enumerate(want, 1)), name


def test_repeated_header_does_not_decide_the_types(spark):
    text = ["name,score,size", "a,1.5,3", "name,score,size", "b,2,4"]
    other = ["size,name,score", "5,c,3"]
    lines = spark.createDataFrame(
        [(f, i, line) for f, ls in (("f1", text), ("f2", other)) for i, line in enumerate(ls, 1)],
        "feed_file string, line_no long, line string")
    found = feed.load_feed_inferred(lines)
    assert [t for _, t in found.dtypes] == ["string", "double", "int"]
    assert sorted(map(tuple, found.collect())) == [
        ("a", 1.5, 3), ("b", 2.0, 4), ("c", 3.0, 5), ("name", None, None)]


def test_columns_of_later_files_are_kept(spark):
    text = {"f1": ["name,size", "a,3"], "f2": ["label,Size,,name", "x,4,?,b", "y,5"]}
    lines = spark.createDataFrame(
        [(f, i, line) for f, ls in text.items() for i, line in enumerate(ls, 1)],
        "feed_file string, line_no long, line string")
    found = feed.load_feed_inferred(lines)
    assert found.dtypes == [("name", "string"), ("size", "int"), ("label", "string"), ("_c2", "string")]
    assert set(map(tuple, found.collect())) == {
        ("a", 3, None, None), ("b", 4, "x", "?"), (None, 5, "y", None)}
