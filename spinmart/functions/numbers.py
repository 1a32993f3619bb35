"""Rounding to whole numbers, with ties rounded away from zero (HALF_UP)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER_TYPE = "decimal(18,0)"


def whole_decimal(number: Column) -> Column:
    """Round to `decimal(18,0)`, returning null on overflow."""
    return number.try_cast(WHOLE_NUMBER_TYPE)


def whole_double(number: Column) -> Column:
    """Round like `round(number)`, but without Spark's per-value decimal allocation."""
    rounded_half_even = F.rint(number)
    is_tie = F.abs(number - rounded_half_even) == 0.5
    return F.when(is_tie, number + F.signum(number) * 0.5).otherwise(rounded_half_even)
