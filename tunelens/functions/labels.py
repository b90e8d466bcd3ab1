"""Cohort labels derived per row: hit band and mood quadrant."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunelens.functions.numeric import clean_double


def cut_case(genre: str | Column, cuts: Mapping[str, int]) -> Column:
    """A per-genre literal cut as one CASE expression; NULL for other genres.

    Small literal cut tables compile into the plan, so applying them needs no
    join at all.
    """
    g = F.col(genre) if isinstance(genre, str) else genre
    expr = None
    for name, value in cuts.items():
        expr = (F.when(g == F.lit(name), F.lit(value)) if expr is None
                else expr.when(g == F.lit(name), F.lit(value)))
    return expr if expr is not None else F.lit(None).cast("int")


def hit_band(score: str | Column, p75: str | Column, p90: str | Column,
             labels: tuple[str, str, str] = ("Hit", "Near Hit", "Other")) -> Column:
    """'Hit' at or above p90, 'Near Hit' in [p75, p90), 'Other' below p75.

    NULL when the score is NULL.
    """
    s = F.col(score) if isinstance(score, str) else score
    lo = F.col(p75) if isinstance(p75, str) else p75
    hi = F.col(p90) if isinstance(p90, str) else p90
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s >= hi, F.lit(labels[0]))
            .when(s >= lo, F.lit(labels[1]))
            .otherwise(F.lit(labels[2])))


def mood_quadrant(energy: str | Column = "energy", valence: str | Column = "valence",
                  cut: float = 0.5) -> Column:
    """Energy-valence quadrant; a value equal to the cut counts as high.

    NULL when either input is NULL or NaN.
    """
    e = clean_double(energy)
    v = clean_double(valence)
    return (F.when(e.isNull() | v.isNull(), F.lit(None).cast("string"))
            .when((e >= cut) & (v >= cut), F.lit("HAPPY-ENERGETIC"))
            .when(e >= cut, F.lit("DARK-ENERGETIC"))
            .when(v >= cut, F.lit("CHILL-HAPPY"))
            .otherwise(F.lit("SAD-CHILL")))
