"""Helpers for the `faults` column, which lists a row's validation errors (empty if valid)."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spinmart.functions.predicates import any_of

VALIDATION_ERRORS_TYPE = (
    "array<struct<column_name: string, reason: string, raw_value: string>>"
)

MALFORMED = "malformed"
TOO_LONG = "too_long"
BAD_NUMBER = "bad_number"
BAD_VALUE = "bad_value"
NULL_VALUE = "null_value"


def validation_error(
    reason: str, column_name: str | None = None, raw_value: Column | None = None
) -> Column:
    """Build a record-level or column-level error struct for `collect_validation_errors`."""
    return F.struct(
        F.lit(column_name), F.lit(reason), F.lit(raw_value).alias("raw_value")
    )


def collect_validation_errors(checks: Sequence[tuple[Column, Column]]) -> Column:
    """Return the error of each `(condition, error)` pair whose condition is true, in order.

    Only the conditions are evaluated for valid rows, which are the vast majority.
    """
    has_errors = any_of(condition for condition, _ in checks)
    errors = F.array(*(F.when(condition, error) for condition, error in checks))
    return F.when(
        has_errors, F.array_compact(errors.cast(VALIDATION_ERRORS_TYPE))
    ).otherwise(F.array())


def has_validation_errors() -> Column:
    """Return true for rows with at least one validation error."""
    return F.size("faults") > 0
