"""Numeric helpers: NaN handling, exact means and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c: str | Column) -> Column:
    """The value as a double, with NaN turned into NULL."""
    v = _col(c).cast("double")
    return F.when(~F.isnan(v), v)


# Exact decimal type used to sum doubles: a double converts through its
# shortest decimal form, so sums and means do not depend on summation order.
EXACT = "decimal(38,18)"


def exact_value(c: str | Column) -> Column:
    """The value (NaN as NULL) as an exact decimal."""
    return clean_double(c).try_cast(EXACT)


def _means(c: str | Column, when: Column | None) -> tuple[Column, Column, Column]:
    """Exact mean, plain double mean, and whether the exact one holds for all values."""
    plain, exact = clean_double(c), exact_value(c)
    if when is not None:
        plain, exact = F.when(when, plain), F.when(when, exact)
    mean = F.try_avg(exact)  # NULL if the sum or the mean has too many digits
    return mean, F.avg(plain), mean.isNotNull() & (F.count(exact) == F.count(plain))


def mean_double(c: str | Column, when: Column | None = None) -> Column:
    """Mean over non-NULL, non-NaN values (optionally of rows meeting ``when``).

    Summing exact decimals makes the mean independent of how rows are
    partitioned.  A group whose values, sum or mean are too large for an exact
    form, or infinite, gets the plain double mean of all its values.
    """
    exact, plain, fits = _means(c, when)
    return F.when(fits, exact.cast("double")).otherwise(plain)


def rounded_mean(c: str | Column, places: int, when: Column | None = None,
                 minus: Column | None = None) -> Column:
    """``mean_double`` rounded, less the mean of the rows meeting ``minus`` if given.

    The rounding sees the exact decimals, so a mean that lies on a rounding
    boundary always rounds the same way.
    """
    exact, plain, fits = _means(c, when)
    if minus is not None:
        exact_less, plain_less, fits_less = _means(c, minus)
        exact, plain, fits = exact - exact_less, plain - plain_less, fits & fits_less
    return F.when(fits, round_places(exact, places)).otherwise(round_places(plain, places))


def round_places(c: str | Column, places: int) -> Column:
    """Round half away from zero on the shortest decimal form (1.005 -> 1.01).

    Spark's ``round`` on a double goes through the value's shortest decimal
    representation, which is exactly the reporting rule.
    """
    col = _col(c)
    return F.round(col, places).cast("double")
