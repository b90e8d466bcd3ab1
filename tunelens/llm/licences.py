"""Known licences in documents, by the digest of their canonical text.

Licence texts are copied with other line breaks, quotes, spellings and owners.
The canonical text drops those differences, so equal licences have equal
digests and one hash join recognises them.  A document is looked up as a whole
and line by line: the first finds files that are a licence, the second finds
notices inside other texts.

Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.licence_texts import LICENCES, NOTICES, long_licences

#: Spellings folded into one, on lower-case text without punctuation.  They are
#: replaced wherever they stand, which is harmless as both sides are treated alike.
EQUIVALENT = [
    ("licence", "license"),
    ("sub licen", "sublicen"),
    ("non commercial", "noncommercial"),
    ("non infringement", "noninfringement"),
    ("copyright owner", "copyright holder"),
    ("isation", "ization"),
    ("ising", "izing"),
    ("ise", "ize"),
    ("our", "or"),
    ("dgement", "dgment"),
    ("https", "http"),
]
_YEAR = r"(?:19|20)\d\d\b|[\[<{]"
#: Words that follow "copyright" in running text, where a line break may put it first.
_NOT_AN_OWNER = (r"(?i:holders?|owners?|notices?|statements?|licen[sc]es?|laws?|acts?|treaty|treaties|"
                 r"protection|infringements?|interests?|rights?|and|or|in|on|of|to|is|as)\b")
#: A line that only says who owns the text or since when, also behind a comment mark.
OWNER_LINE = (
    r"(?m)^[^\p{L}\p{N}\n(©]*+(?:"
    r"(?i:(?:portions )?copyright)\b[^\S\n]*+[:,]?[^\S\n]*+"
    rf"(?:(?i:\(c\)|©)|(?i:by )(?=\p{{Lu}})|{_YEAR}|(?!{_NOT_AN_OWNER})\p{{Lu}})"
    rf"|(?i:\(c\))[^\S\n]*+(?:(?i:copyright)|{_YEAR})|©)[^\n]*$")
#: Lines of canonical text that some copies of a licence have and others lack.
OPTIONAL_LINE = (
    r"(?m)^(?:all rights reserved|(?:the )?(?:mit|expat|isc|zlib|0bsd|"
    r"(?:(?:new|modified|revized|simplified|[023] clause|zero clause) )?bsd(?: (?:[023]|zero) clause)?"
    r"(?: simplified| new or revized)?) license(?: (?:mit|expat|isc|zlib|0bsd))?)$")
#: The clause of BSD licences that names the owner.
ENDORSEMENT = r"neither the name of .{1,200}? nor the names of (?:its|their|any|other) contributors"


def canonical(text: Column) -> Column:
    """Lower-case words with single spaces, one line for each line that has any."""
    kept = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), OWNER_LINE, ""))
    kept = F.regexp_replace(kept, r"[^\p{L}\p{N}\n]+", " ")
    for spelling, usual in EQUIVALENT:
        kept = F.replace(kept, F.lit(spelling), F.lit(usual))
    return F.trim(F.regexp_replace(kept, r" ?\n[ \n]*", "\n"), F.lit(" \n"))


def _one_line(canonical_text: Column) -> Column:
    return F.translate(canonical_text, "\n", " ")


def whole_form(canonical_text: Column) -> Column:
    """One line without what differs between copies of a licence.

    A text of nothing but such lines stays as it is.
    """
    kept = F.trim(F.regexp_replace(_one_line(
        F.regexp_replace(canonical_text, OPTIONAL_LINE, "")), " +", " "))
    for spelling, usual in EQUIVALENT:
        if " " in spelling:  # a line break may have stood within
            kept = F.replace(kept, F.lit(spelling), F.lit(usual))
    kept = F.regexp_replace(kept, ENDORSEMENT, "neither the name of the owner nor of contributors")
    return F.when(kept == "", _one_line(canonical_text)).otherwise(kept)


def known_licences(spark: SparkSession) -> DataFrame:
    """The library's licences: ``licence``, ``text`` and ``whole`` (false for notices)."""
    whole = [*LICENCES, *long_licences()]
    names, texts = zip(*whole, *NOTICES, strict=True)
    return spark.createDataFrame(pa.table({
        "licence": names, "text": texts, "whole": [i < len(whole) for i in range(len(names))]}))


def find_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per ``doc_id`` with the licences its text is or names.

    ``known`` (``licence``, ``text``, ``whole``) defaults to the library's own.
    Returns ``doc_id``, ``text_digest`` (of the canonical text), ``licence``
    (that the whole text is, else null), ``notices`` (sorted licences named by
    a line) and ``notice_lines``.  Null and empty texts match nothing.  Rows
    that share ``doc_id`` and canonical text are reported as one.  If one
    canonical text has several names, the first in order counts.
    """
    table = known if known is not None else known_licences(docs.sparkSession)
    text = canonical(F.col("text"))
    names = table.select("licence", F.explode(F.array_distinct(F.array(
        F.sha2(whole_form(text), 256), F.sha2(_one_line(text), 256)))).alias("digest")
                         ).groupBy("digest").agg(F.min("licence").alias("known_as"))
    if known is None:
        names = F.broadcast(names)  # the library's list has a fixed length
    clean = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                        canonical(F.col("text")).alias("clean"))
    # The digests of the whole text come before the lines, else each line computes them again.
    lines = clean.select(
        "doc_id", "clean", F.sha2(_one_line(F.col("clean")), 256).alias("text_digest"),
        F.sha2(whole_form(F.col("clean")), 256).alias("whole_digest")).select(
        "doc_id", "text_digest", "whole_digest",
        F.posexplode(F.concat(F.array(F.col("clean")), F.split("clean", "\n"))).alias("nth", "line"))
    found = lines.withColumn("digest", F.when(F.col("line") != "", F.when(
        F.col("nth") == 0, F.col("whole_digest")).otherwise(F.sha2("line", 256)))).join(
        names, "digest", "left")
    is_line = (F.col("nth") > 0) & F.col("known_as").isNotNull()
    return found.groupBy("doc_id", "text_digest").agg(
        F.min(F.when(F.col("nth") == 0, F.col("known_as"))).alias("licence"),
        F.array_sort(F.collect_set(F.when(is_line, F.col("known_as")))).alias("notices"),
        F.count_if(is_line).alias("notice_lines"))
