"""Text predicates and normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove outer U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(c), F.lit(" "))


def has_text(c: str | Column, trim: bool = True) -> Column:
    """True when the value is non-NULL and not empty (after trimming spaces)."""
    v = trim_spaces(c) if trim else _col(c)
    return _col(c).isNotNull() & (v != F.lit(""))
