"""Bootstrap intervals of feature differences between hits and other tracks.

Redrawing a cohort's values with replacement and averaging them gives a mean
that varies in a known way: its variance, skewness and kurtosis follow from
those of the values.  A Cornish-Fisher expansion turns these into the interval's
ends, so one aggregate over the tracks replaces thousands of redraws.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.functions import clean_double, mean_double
from tunelens.operators.cohorts import Cuts, with_cuts
from tunelens.schema import AUDIO_FEATURES, DEFAULT_CUTS


def hit_contrast_intervals(u: DataFrame, cuts: Cuts = DEFAULT_CUTS, features: Sequence[str] = AUDIO_FEATURES,
                           level: float = 0.95) -> DataFrame:
    """Per genre and feature, the hit mean less the non-hit mean and its bootstrap interval.

    A feature without values in either cohort has no row.  The interval's ends
    are accurate from about a hundred values on, unless almost all are equal.
    """
    rows = with_cuts(u.where(F.col("popularity").isNotNull()), cuts).select(
        "genre", (F.col("popularity") >= F.col("p90")).alias("hit"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), clean_double(f).alias("value")) for f in features])),
    ).select("genre", "hit", "col.*").where(F.col("value").isNotNull())

    def known(c: Column) -> Column:
        """Equal values have no shape: 0 instead of NULL or NaN."""
        return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))

    cohorts = rows.groupBy("genre", "feature", "hit").agg(
        F.count("value").alias("n"), mean_double("value").alias("mean"), F.var_pop("value").alias("spread"),
        known(F.skewness("value")).alias("skew"), known(F.kurtosis("value")).alias("peak"))
    # Cumulants of the redrawn mean; those of the non-hits count negatively where odd.
    sign = F.when(F.col("hit"), 1.0).otherwise(-1.0)
    both = cohorts.groupBy("genre", "feature").agg(
        F.count("n").alias("cohorts"), F.sum(F.col("mean") * sign).alias("difference"),
        F.sum(F.col("spread") / F.col("n")).alias("k2"),
        F.sum(sign * F.col("skew") * F.pow("spread", F.lit(1.5)) / F.pow("n", F.lit(2.0))).alias("k3"),
        F.sum(F.col("peak") * F.pow("spread", F.lit(2.0)) / F.pow("n", F.lit(3.0))).alias("k4"),
    ).where("cohorts = 2")
    skew = known(F.try_divide("k3", F.pow("k2", F.lit(1.5))))
    peak = known(F.try_divide("k4", F.pow("k2", F.lit(2.0))))

    def end(z: float) -> Column:
        steps = (z + skew * ((z * z - 1) / 6) + peak * ((z ** 3 - 3 * z) / 24)
                 - skew * skew * ((2 * z ** 3 - 5 * z) / 36))
        return F.col("difference") + F.sqrt("k2") * steps

    z = NormalDist().inv_cdf((1 + level) / 2)
    return both.select("genre", "feature", "difference", F.least(end(-z), end(z)).alias("lower"),
                       F.greatest(end(-z), end(z)).alias("upper"))
