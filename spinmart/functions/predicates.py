"""Helpers for combining predicates."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*column_names: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this is pushed down to Parquet."""
    return all_of(map(F.isnotnull, column_names))
