"""Read and overwrite individual partitions of a Parquet table."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spinmart.functions.clock import filing_day
from spinmart.operators.frames import empty_frame
from spinmart.storage import files

_SPLITS_PER_PARTITION = 8


def repartition_for_write(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance rows to write few files per partition without a single-task bottleneck.

    Salting spreads a hot partition over several splits, and Spark subdivides the large ones.
    """
    salted_df = rows.withColumn(
        "_share", F.spark_partition_id() % _SPLITS_PER_PARTITION
    )
    return salted_df.hint("rebalance", *partition_by, "_share").drop("_share")


def overwrite_with_empty(spark: SparkSession, path: str) -> None:
    """Truncate a Parquet table. The empty write is partitioned, so it leaves no data file."""
    empty_writer = empty_frame(spark, "part int, value int").write.partitionBy("part")
    empty_writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        path
    )


def overwrite_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition_col: str,
    values: Iterable,
) -> DataFrame:
    """Read the given top-level partitions without listing the files of any others."""
    folder_names = {f"{partition_col}={value}" for value in values} & set(
        files.list_child_names(spark, path)
    )
    if not folder_names:
        return empty_frame(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*(f"{path}/{name}" for name in sorted(folder_names)))


def get_partition_dates(rows: DataFrame, date_col: Column) -> list[date]:
    """Collect the sorted, distinct partition dates of `rows`: at most a century's worth of days."""
    return sorted(
        value for (value,) in rows.select(filing_day(date_col)).distinct().collect()
    )
