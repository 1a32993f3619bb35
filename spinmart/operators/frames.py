"""DataFrame utilities with no built-in Spark equivalent."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SCAN_NODES = set(
    "LogicalRelation LocalRelation Range Project Filter Generate Union".split()
)


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_variants(*variants: dict[str, object]) -> Column:
    """Return a generator expression that explodes each row into one row per variant in one scan.

    Every variant must map the same output column names to columns or literals.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return F.inline(F.array(*structs))


def select_with_pushdown_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select expensive columns while preventing downstream filters from recomputing them.

    Catalyst pushes filters below projections, duplicating an expression for each reference in the
    filter. Emitting the row from a generator blocks this predicate pushdown.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for `df`, based on file sizes, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether `df` is a shuffle-free scan, which is cheap and deterministically ordered."""

    def is_shuffle_free(node) -> bool:
        name, children = node.nodeName(), node.children()
        if name == "Join":
            return (
                "broadcast" in node.hint().rightHint().toString()
                and is_shuffle_free(node.left())
            )
        child_nodes = map(children.apply, range(children.size()))
        return name in _SCAN_NODES and all(map(is_shuffle_free, child_nodes))

    return is_shuffle_free(df._jdf.queryExecution().optimizedPlan())
