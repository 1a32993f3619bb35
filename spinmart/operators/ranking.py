"""Top-N selection per group and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `rank_column`.

    Catalyst optimizes this pattern with a window group limit before the shuffle, so each task
    sends at most `n` rows per group and a skewed group never lands in one partition in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. Null is treated as a regular key value."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions for the columns, with nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key, sorting by all other columns so the result is deterministic."""
    value_columns = [name for name in df.columns if name != key]
    return first_per_group(df, [key], asc_nulls_last(*value_columns))
