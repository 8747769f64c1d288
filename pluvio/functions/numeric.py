"""Rounding that is half away from zero on the decimal value.

Spark's ``round`` on a double first takes the double's shortest decimal
representation and rounds it half up (away from zero), so ``round(1.005, 2)``
is 1.01: the value as written, not its binary approximation.  Means must be
rounded on the *exact* decimal mean, which a double average cannot give
(115.15 / 3 in floating point is not 38.383...). ``exact_mean`` sums the
values as decimals and rounds with exact integral division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal scale used to sum measurements exactly. Payload values carry at
# most four decimals (coordinates); six leaves room and keeps sums far from
# the 38-digit limit.
SUM_SCALE = 6
SUM_TYPE = DecimalType(24, SUM_SCALE)


def round_half_away(col: Column, places: int) -> Column:
    """Round a double half away from zero on its decimal representation."""
    return F.round(col, places)


def exact_mean(col: Column, places: int) -> Column:
    """Aggregate: mean of the non-NULL values, rounded half away from zero.

    NULL when every value is NULL. The sum is exact in decimal; the rounded
    mean is ``sign(s) * floor((2|s|10^p + n) / 2n) / 10^p``, computed with
    Spark's exact integral division ``div``, so no intermediate rounding can
    manufacture a false half.
    """
    value = col.cast(SUM_TYPE)
    return rounded_mean(F.sum(value), F.count(value), places)


def rounded_mean(total: Column, n: Column, places: int) -> Column:
    """``total / n`` of a decimal sum and a count, rounded as in :func:`exact_mean`."""
    numerator = F.abs(total) * F.lit(2 * 10 ** places) + n
    scaled = F.call_function("div", numerator, n * F.lit(2))
    signed = F.when(total < 0, -scaled).otherwise(scaled)
    return (signed / F.lit(float(10 ** places))).cast("double")
