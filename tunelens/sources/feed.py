"""Parse delivered CSV feed files held as a table of lines.

A feed file arrives as rows ``(feed_file, line_no, line)``: its physical lines,
1-based, without their ``\\n``.  Line 1 is the header.  A trailing ``\\r`` ends
a line and is not data; blank lines are skipped.  A field in double quotes may
hold commas, line breaks and ``""`` for one quote, so one record can span
several lines.

A quote counts only where a field begins, as in ``"7"" single"``; in an unquoted
title such as ``Best of 7" singles`` it is text.  So a line read outside quotes
and the same line read inside them may end differently, and where records begin
depends on every line before.  Rather than ordering a whole file inside one
task (a single file may be a large share of all lines), each line becomes a
function from the state before it to the state after it, and a two-level prefix
scan composes these functions:

1. Lines are cut into fixed-size chunks of a file.  A window over each chunk
   computes, for both states the chunk may start in, the state before every
   line, where records begin and how many there are.
2. A window over the per-chunk summaries (one row per chunk) carries the
   state, the last record start and the record count from chunk to chunk.
3. The summaries are joined back to their lines, which fixes each line's
   record and each record's number within its file.

A quote that never closes would swallow the rest of its file.  Its record ends
with the line it opens on instead, and the lines after it are read as usual.
None of them can open another: up to the end of the file their quotes come in
pairs, which close what they open.

Only records that open a quoted line break gather their lines (a record
whose first line ends outside quotes ends there); fields are split with
built-in string functions: a comma split, with quoted pieces merged back by
a higher-order ``aggregate`` on records that contain quotes at all.  Values
are validated with patterns and cast with ``try_cast``; nothing runs in
Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelens.schema import CATALOG_COLUMNS, CATALOG_SCHEMA

DEFAULT_CHUNK_LINES = 1 << 16

_QUOTE = '"'
_BOM = "﻿"

# Valid text forms of numbers, with optional outer spaces.
INT_PATTERN = r"^ *[+-]?[0-9]+ *$"
DOUBLE_PATTERN = (r"^ *[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
                  r"|[Nn][Aa][Nn]|[Ii][Nn][Ff]([Ii][Nn][Ii][Tt][Yy])?) *$")


# Text within quotes, up to a quote that is not doubled.  All repeats are
# possessive: fields run to thousands of characters.
_INSIDE = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:,(?:"{_INSIDE}"[^,]*+|[^",][^,]*+|)(?=,|\z))*+'
# Lines that end within quotes: read from outside (with a comma before them), and from inside.
_OPENS = rf'(?s)\A{_FIELD},"{_INSIDE}\z'
_STAYS = rf'(?s)\A{_INSIDE}(?:"[^,]*+{_FIELD},"{_INSIDE})?+\z'
_UNCLOSED = rf'(?s)\A"{_INSIDE}\z'
_NO_END = rf'(?s)\A{_INSIDE}\z'


def _with_state(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add ``_from0`` and ``_from1``: the state before each row.

    ``_end0`` and ``_end1`` say whether a row ends within quotes (1) if read
    from outside and from inside them; the added columns say the same for all
    rows before it.  A row whose two ends agree fixes the state, whatever came
    before; one that swaps them flips it; the others keep it.
    """
    rows = Window.partitionBy(*keys).orderBy(order)
    flips = (F.col("_end0") > F.col("_end1")).cast("int")
    counted = df.withColumn("_flips", F.sum(flips).over(
        rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    fixed = F.when(F.col("_end0") == F.col("_end1"),
                   F.struct(F.col("_end0").alias("state"), F.col("_flips").alias("flips")))
    found = counted.withColumn("_fixed", F.last(fixed, ignorenulls=True).over(
        rows.rowsBetween(Window.unboundedPreceding, -1)))
    since = F.col("_flips") - flips - F.coalesce("_fixed.flips", F.lit(0))
    return found.withColumns({
        f"_from{e}": ((F.coalesce("_fixed.state", F.lit(e)) + since) % 2).cast("int") for e in (0, 1)
    }).drop("_flips", "_fixed")


def assemble_records(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES,
                     returns_end_lines: bool = True) -> DataFrame:
    """Group feed lines into CSV records.

    Returns ``(feed_file, record_start, record_no, text, n_lines)`` for every
    record after the header: ``record_start`` is its first line number,
    ``record_no`` its 1-based position among the file's data records and
    ``text`` its lines joined by ``\\n``.  Blank records are dropped.  Without
    ``returns_end_lines`` a ``\\r`` before a line break within quotes is data.
    A record whose last quote never closes ends with the line that opens it.
    """
    bare = F.regexp_replace("line", "\r$", "")
    base = lines.select(
        "feed_file", "line_no", (bare if returns_end_lines else F.col("line")).alias("text"),
        (bare != F.lit("")).alias("_filled"),
    ).withColumns({
        "_chunk": F.floor(F.col("line_no") / F.lit(chunk_lines)),
    }).withColumns({
        "_end0": F.concat(F.lit(","), "text").rlike(_OPENS).cast("int"),
        "_end1": F.col("text").rlike(_STAYS).cast("int"),
        "_data": F.col("_filled") & (F.col("line_no") > 1),
        "_pairs": (F.instr("text", _QUOTE) == 0) | F.col("text").rlike(_NO_END),
    })
    in_chunk = Window.partitionBy("feed_file", "_chunk").orderBy("line_no")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = _with_state(base, ["feed_file", "_chunk"], "line_no").withColumn(
        "_seen", F.count(F.when(F.col("_data"), F.lit(1))).over(upto))
    # For each state e the chunk might start in: does this line start a
    # record, the latest start so far, the data records so far, and does it
    # open the quote that it ends in.
    for e in (0, 1):
        start = F.col(f"_from{e}") == 0
        scanned = scanned.withColumns({
            f"_start{e}": start,
            f"_rs{e}": F.max(F.when(start, F.col("line_no"))).over(upto),
            f"_rc{e}": F.count(F.when(start & F.col("_data"), F.lit(1))).over(upto),
            f"_opens{e}": F.when(start, F.col("_end0") == 1).otherwise(
                (F.col("_end1") == 1) & ~F.col("_pairs")),
        })
    chunks = scanned.groupBy("feed_file", "_chunk").agg(
        *[F.max_by(F.when(F.col(f"_start{e}"), F.col("_end0")).otherwise(F.col("_end1")), "line_no")
          .alias(f"_end{e}") for e in (0, 1)],
        *[F.max(F.when(F.col(f"_start{e}"), F.col("line_no"))).alias(f"_ls{e}") for e in (0, 1)],
        *[F.count(F.when(F.col(f"_start{e}") & F.col("_data"), F.lit(1))).alias(f"_n{e}")
          for e in (0, 1)],
        *[F.max(F.when(F.col(f"_opens{e}"), F.struct("line_no", "_seen"))).alias(f"_open{e}")
          for e in (0, 1)],
        F.max("_seen").alias("_seen"),
    )
    by_file = Window.partitionBy("feed_file").orderBy("_chunk")
    before = by_file.rowsBetween(Window.unboundedPreceding, -1)
    whole_file = by_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    chunks = _with_state(chunks, ["feed_file"], "_chunk").withColumn("_e", F.col("_from0"))
    chunks = chunks.withColumns({
        "_ls": F.when(F.col("_e") == 0, F.col("_ls0")).otherwise(F.col("_ls1")),
        "_n": F.when(F.col("_e") == 0, F.col("_n0")).otherwise(F.col("_n1")),
        "_end": F.when(F.col("_e") == 0, F.col("_end0")).otherwise(F.col("_end1")),
        "_open": F.when(F.col("_e") == 0, F.col("_open0")).otherwise(F.col("_open1")),
        "_seen_before": F.coalesce(F.sum("_seen").over(before), F.lit(0)),
    })
    opened = F.when(F.col("_open").isNotNull(), F.struct(
        F.col("_open.line_no").alias("line"),
        (F.col("_open._seen") + F.col("_seen_before")).alias("seen")))
    chunks = chunks.select(
        "feed_file", "_chunk", "_e", "_seen_before",
        F.max("_ls").over(before).alias("_prev_start"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rec_before"),
        F.sum("_n").over(whole_file).alias("_rec_all"),
        # The quote that is still open where the file ends.
        F.when(F.last("_end").over(whole_file) == 1, F.max(opened).over(whole_file)).alias("_unclosed"),
    )
    even = F.col("_e") == 0
    freed = F.coalesce(F.col("line_no") > F.col("_unclosed.line"), F.lit(False))
    placed = scanned.join(chunks, ["feed_file", "_chunk"], "inner").select(
        "feed_file", "line_no", "text", "_data", "_end0",
        (freed | F.when(even, F.col("_start0")).otherwise(F.col("_start1"))).alias("_is_start"),
        F.when(freed, F.col("line_no")).otherwise(F.coalesce(
            F.when(even, F.col("_rs0")).otherwise(F.col("_rs1")), F.col("_prev_start")))
        .alias("record_start"),
        F.when(freed, F.col("_rec_all") + F.col("_seen_before") + F.col("_seen") - F.col("_unclosed.seen"))
        .otherwise(F.col("_rec_before") + F.when(even, F.col("_rc0")).otherwise(F.col("_rc1")))
        .alias("_ordinal"),
    )
    # A record whose first line ends outside quotes ends on that line; only
    # the rare records that open a quoted line break are gathered.
    whole = F.col("_is_start") & (F.col("_end0") == 0)
    single = placed.where(whole & F.col("_data")).select(
        "feed_file", "record_start", F.col("_ordinal").alias("record_no"), "text",
        F.lit(1).cast("bigint").alias("n_lines"))
    first = F.col("line_no") == F.col("record_start")
    spanning = placed.where(~whole).groupBy("feed_file", "record_start").agg(
        F.max(F.when(first, F.col("_data"))).alias("_data"),
        F.max(F.when(first, F.col("_ordinal"))).alias("record_no"),
        F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("_parts"),
        F.count(F.lit(1)).alias("n_lines"),
    ).where(F.col("_data")).select(
        "feed_file", "record_start", "record_no",
        F.array_join(F.transform("_parts", lambda p: p["text"]), "\n").alias("text"),
        "n_lines",
    )
    records = single.unionByName(spanning)
    return records if returns_end_lines else records.withColumn(
        "text", F.regexp_replace("text", "\r\\z", ""))


def split_fields(text: Column) -> Column:
    """The fields of one CSV record as an array of raw (still quoted) strings.

    Comma pieces are merged back from one that opens a quoted field to the one
    that closes it, so commas and line breaks inside quotes stay in their field.
    """
    pieces = F.split(text, ",", -1)
    init = F.struct(F.array().cast("array<string>").alias("acc"),
                    F.lit(None).cast("string").alias("cur"))

    def step(st, s):
        opens = s.rlike(_UNCLOSED)
        closes = ~s.rlike(_NO_END)
        joined = F.concat(st["cur"], F.lit(","), s)
        return F.when(
            st["cur"].isNull(),
            F.when(opens, F.struct(st["acc"].alias("acc"), s.alias("cur")))
            .otherwise(F.struct(F.concat(st["acc"], F.array(s)).alias("acc"),
                                F.lit(None).cast("string").alias("cur"))),
        ).otherwise(
            F.when(closes, F.struct(F.concat(st["acc"], F.array(joined)).alias("acc"),
                                 F.lit(None).cast("string").alias("cur")))
            .otherwise(F.struct(st["acc"].alias("acc"), joined.alias("cur"))))

    def finish(st):
        return F.when(st["cur"].isNull(), st["acc"]).otherwise(
            F.concat(st["acc"], F.array(st["cur"])))

    merged = F.aggregate(pieces, init, step, finish)
    return F.when(F.instr(text, _QUOTE) > 0, merged).otherwise(pieces)


def unquote(field: Column) -> Column:
    """A field's text without its enclosing quotes, with ``""`` as one quote.

    What follows the closing quote belongs to the field as it stands.
    """
    parts = rf'(?s)\A"({_INSIDE})"?+(.*)\z'
    inner = F.replace(F.regexp_extract(field, parts, 1), F.lit('""'), F.lit(_QUOTE))
    return F.when(field.startswith(_QUOTE),
                  F.concat(inner, F.regexp_extract(field, parts, 2))).otherwise(field)


def _typed(value: Column, dtype: T.DataType) -> Column:
    """One non-empty raw field as a value of a catalog column type, or NULL."""
    if isinstance(dtype, T.IntegerType):
        return F.when(value.rlike(INT_PATTERN), F.trim(value, F.lit(" ")).try_cast("int"))
    if isinstance(dtype, T.DoubleType):
        return F.when(value.rlike(DOUBLE_PATTERN),
                      F.trim(value, F.lit(" ")).try_cast("double"))
    return value


def parse_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed catalog rows from assembled records.

    Adds the 18 catalog columns (a missing or empty field is NULL, a field
    that is not a valid value of its type is NULL, fields beyond 18 are
    ignored) plus ``_fields`` (the record's field count) and ``_bad_column``
    (the first column, in schema order, whose non-empty value is invalid).
    The work is staged in three projections so each stays small enough for
    whole-stage code generation.
    """
    keep = keep or []
    split = records.select(
        *keep, F.transform(split_fields(F.col("text")), unquote).alias("_raw"))
    # The fields leave through a generator: its output cannot be inlined into
    # the expressions above it, so the split runs once per record even when
    # later filters are pushed down.
    fields = split.select(*keep, F.inline(F.array(F.struct(F.col("_raw").alias("_raw")))))
    raw = fields.select(
        *keep, F.size("_raw").cast("int").alias("_fields"),
        *[F.nullif(F.get(F.col("_raw"), i), F.lit("")).alias(f"_s{i}")
          for i in range(len(CATALOG_COLUMNS))])
    typed = raw.select(
        *keep, "_fields",
        *[F.col(f"_s{i}") for i, f in enumerate(CATALOG_SCHEMA.fields)
          if not isinstance(f.dataType, T.StringType)],
        *[_typed(F.col(f"_s{i}"), f.dataType).alias(f.name)
          for i, f in enumerate(CATALOG_SCHEMA.fields)])
    bad = None
    for i, f in enumerate(CATALOG_SCHEMA.fields):
        if isinstance(f.dataType, T.StringType):
            continue
        flag = F.when(F.col(f"_s{i}").isNotNull() & F.col(f.name).isNull(), F.lit(f.name))
        bad = flag if bad is None else F.coalesce(bad, flag)
    return typed.select(*keep, *CATALOG_COLUMNS, "_fields", bad.alias("_bad_column"))


def _failing() -> Column:
    """Whether a parsed record has a wrong field count or an invalid value."""
    return (F.col("_fields") != len(CATALOG_COLUMNS)) | F.col("_bad_column").isNotNull()


def load_feed(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES,
              returns_end_lines: bool = True) -> DataFrame:
    """Typed catalog rows of every feed file, damaged rows kept with NULLs."""
    rows = parse_records(assemble_records(lines, chunk_lines, returns_end_lines),
                         keep=["feed_file"])
    return rows.select(*CATALOG_COLUMNS, "feed_file")


def load_sound_feed(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Typed catalog rows of the records that ``quarantine_feed`` does not list."""
    rows = parse_records(assemble_records(lines, chunk_lines), keep=["feed_file"])
    return rows.where(~_failing()).select(*CATALOG_COLUMNS, "feed_file")


def quarantine_feed(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Records with other than 18 fields or an unparseable value, with the reason."""
    rows = parse_records(assemble_records(lines, chunk_lines),
                         keep=["feed_file", "record_no"])
    n = len(CATALOG_COLUMNS)
    return rows.where(_failing()).select(
        "feed_file", F.col("record_no").cast("bigint").alias("record_no"),
        F.col("_fields").alias("fields"),
        F.when(F.col("_fields") != n, F.lit("field_count")).otherwise(F.lit("bad_value"))
        .alias("reason"),
        F.when(F.col("_fields") == n, F.col("_bad_column")).alias("bad_column"),
    )


def audit_feed(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Per feed file: lines, blank lines, data records, repeated headers, quarantined, clean."""
    text = F.regexp_replace("line", "\r$", "")
    per_file = lines.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(text == F.lit("")).alias("blank_lines"),
    )
    headers = lines.where(F.col("line_no") == 1).select(
        "feed_file", F.regexp_replace(text, f"^{_BOM}", "").alias("_header"))
    records = assemble_records(lines, chunk_lines)
    rows = parse_records(records, keep=["feed_file", "text"])
    stats = (
        rows.join(headers, "feed_file", "left")
        .groupBy("feed_file")
        .agg(F.count(F.lit(1)).alias("records"),
             F.count_if(F.regexp_replace("text", f"^{_BOM}", "") == F.col("_header"))
             .alias("header_repeats"),
             F.count_if(_failing()).alias("quarantined"))
    )
    counts = ["records", "header_repeats", "quarantined"]
    return (
        per_file.join(stats, "feed_file", "left").fillna(0, subset=counts)
        .withColumn("clean", F.col("records") - F.col("quarantined"))
        .select("feed_file", "lines", "blank_lines", "records", "header_repeats",
                "quarantined", "clean")
    )


def physical_records(lines: DataFrame) -> DataFrame:
    """Every non-blank line after line 1 as its own record, as a line reader sees it."""
    text = F.regexp_replace("line", "\r$", "")
    return lines.where((F.col("line_no") > 1) & (text != F.lit(""))).select(
        "feed_file", "line_no", text.alias("text"))


def load_feed_strict(lines: DataFrame) -> DataFrame:
    """Parse each physical line with Spark's default CSV options and the fixed schema.

    A doubled quote is not an escape (the default escape is a backslash) and
    a quoted line break splits a record in two, as in a plain line-by-line
    CSV read.
    """
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CATALOG_SCHEMA.fields)
    parsed = physical_records(lines).select(
        "feed_file", F.from_csv("text", ddl, {"mode": "PERMISSIVE"}).alias("_r"))
    return parsed.select(*[F.col(f"_r.{c}").alias(c) for c in CATALOG_COLUMNS], "feed_file")


def _headers(lines: DataFrame) -> DataFrame:
    """The header line of each feed file."""
    return lines.where(F.col("line_no") == 1).select("feed_file", F.regexp_replace(
        F.regexp_replace("line", "\r$", ""), f"^{_BOM}", "").alias("_header"))


def load_feed_inferred(lines: DataFrame) -> DataFrame:
    """Parse physical lines with default CSV options and infer each column's type.

    The columns are those of all header lines, in the order of their first
    appearance, whatever their case; every file's fields are found by its own
    header, and a column that it lacks is NULL.  A column becomes ``int`` when every non-NULL
    value is an integer in range, else ``bigint``, else ``double``, else
    ``boolean``, else stays ``string``; the check is one distributed aggregate
    over all values.  A header line repeated inside a file has no part in the
    check; as a row it keeps only its text columns.
    """
    headers = _headers(lines).withColumn("_names", F.transform(
        F.split("_header", ","), lambda n, i: F.coalesce(
            F.nullif(F.trim(n), F.lit("")), F.concat(F.lit("_c"), i.cast("string")))))
    columns = headers.select("feed_file", F.posexplode("_names").alias("_at", "_name")).groupBy(
        F.lower("_name")).agg(F.min(F.struct("feed_file", "_at", "_name")).alias("_first"),
                              F.max("_at").alias("_last")).orderBy("_first").collect()
    names = [c["_first"]["_name"] for c in columns] or list(CATALOG_COLUMNS)
    width = max((c["_last"] + 1 for c in columns), default=len(names))
    ddl = ", ".join(f"_{i} string" for i in range(width))
    parsed = physical_records(lines).join(headers, "feed_file", "left").select(
        (F.col("text") == F.col("_header")).alias("_repeat"),
        F.transform("_names", F.lower).alias("_names"),
        F.from_csv("text", ddl, {"mode": "PERMISSIVE"}).alias("_r"))
    fields = F.array(*[F.col(f"_r._{i}") for i in range(width)])
    raw = parsed.select("_repeat", *[
        F.get(fields, F.coalesce(F.array_position("_names", F.lower(F.lit(n))) - 1, F.lit(i)).cast("int"))
        .alias(n) for i, n in enumerate(names)])
    kinds = ("int", "bigint", "double", "boolean")
    checks = []
    for i, n in enumerate(names):
        v = F.col(n)
        present = v.isNotNull()
        checks.append((F.count(v) > 0).alias(f"c{i}_any"))
        for kind in kinds:
            ok = F.trim(v, F.lit(" ")).try_cast(kind).isNotNull()
            if kind in ("int", "bigint"):
                ok = ok & v.rlike(INT_PATTERN)
            elif kind == "double":
                ok = ok & v.rlike(DOUBLE_PATTERN)
            checks.append(F.bool_and(~present | ok).alias(f"c{i}_{kind}"))
    verdict = raw.where(~F.coalesce("_repeat", F.lit(False))).agg(*checks).collect()[0].asDict()
    out = []
    for i, n in enumerate(names):
        kind = next((k for k in kinds if verdict[f"c{i}_any"] and verdict[f"c{i}_{k}"]),
                    "string")
        col = F.col(n) if kind == "string" else F.trim(F.col(n), F.lit(" ")).try_cast(kind)
        out.append(col.alias(n))
    return raw.select(*out)
