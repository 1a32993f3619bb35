"""Row-level MERGE logic: determine which rows to insert and which to update."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return one row per key: the entire `source` row if present, otherwise the `target` row.

    The `action` column marks each row as 'inserted', 'updated' or 'unchanged'.
    """
    values = F.struct(*(name for name in target.columns if name != key))
    joined = target.select(key, values.alias("old")).join(
        source.select(key, values.alias("new")), key, "full"
    )
    merged = F.coalesce("new", "old")
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(merged.eqNullSafe(F.col("old")), "unchanged")
        .otherwise("updated")
    )
    return joined.select(key, merged.alias("row"), action.alias("action")).select(
        key, "row.*", "action"
    )


def missing_rows(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct `candidates` rows that are not in `stored`, using null-safe equality.

    Implements EXCEPT as one aggregation, so both sides are deduplicated before the only shuffle.
    """
    columns = candidates.columns
    combined = candidates.withColumn("_is_new", F.lit(True)).union(
        stored.select(*columns, F.lit(False))
    )
    grouped = combined.groupBy(*columns).agg(F.bool_and("_is_new").alias("_is_new"))
    return grouped.filter("_is_new").select(*columns)
