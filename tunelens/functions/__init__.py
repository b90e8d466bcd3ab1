"""Column-expression helpers shared by the operators.

All helpers return Spark ``Column`` expressions built from built-in functions,
so they compile into whole-stage generated code; none is a Python UDF.
"""

from tunelens.functions.labels import cut_case, hit_band, mood_quadrant
from tunelens.functions.numeric import (
    clean_double,
    mean_double,
    rounded_mean,
    round_places,
)
from tunelens.functions.text import has_text, trim_spaces

__all__ = [
    "clean_double",
    "cut_case",
    "has_text",
    "hit_band",
    "mean_double",
    "rounded_mean",
    "mood_quadrant",
    "round_places",
    "trim_spaces",
]
