"""Aggregate functions that are not built into Spark."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_if(column_name: str, condition: Column) -> Column:
    """Sum a column over rows matching `condition`, like `count_if` for pre-aggregated counts."""
    return F.sum(F.when(condition, F.col(column_name)).otherwise(0))
