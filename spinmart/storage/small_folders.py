"""Write and scan Parquet tables with many small partitions.

File count dominates their cost rather than data size, so work is distributed by partition folder.
"""

import os
import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.operators.frames import estimate_size_bytes
from spinmart.storage import files
from spinmart.storage.partitions import overwrite_with_empty
from spinmart.storage.scratch import Scratch

NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
# Characters that Spark escapes as %XX in partition folder names.
ESCAPED_CHARS_PATTERN = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""

ROWS_PER_SPLIT = 100_000

_FOLDERS_PER_TASK = 5_000
_SCAN_BYTES_PER_TASK = 4 * 1024**2


def get_scan_task_count(spark: SparkSession, total_bytes: int) -> int:
    """Return the number of tasks to use for scanning `total_bytes` of small files."""
    return max(
        2 * spark.sparkContext.defaultParallelism, total_bytes // _SCAN_BYTES_PER_TASK
    )


def coalesce_by_size(df: DataFrame) -> DataFrame:
    """Coalesce a scan by its estimated size. Otherwise Spark starts a task for every few files."""
    return df.coalesce(get_scan_task_count(df.sparkSession, estimate_size_bytes(df)))


def overwrite(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    rows_per_share: int = ROWS_PER_SPLIT,
) -> None:
    """Overwrite a Parquet table partitioned by one or more columns.

    Partitions are spread evenly across tasks. Those over `rows_per_share` rows are split by salting.

    On a local or mounted disk, tasks write with Arrow to avoid Hadoop's overhead: a checksum file
    per data file, a `chmod` subprocess per file and folder unless the native library is available,
    and a commit in which a single process moves the folders into place sequentially.
    """
    spark = df.sparkSession
    with Scratch(spark, "folders") as scratch:
        staged_df = scratch.save(df).withColumn(
            "_folder", F.xxhash64(_partition_key(partition_by))
        )
        num_splits = F.ceil(F.count("*") / rows_per_share).alias("_shares")
        split_counts_df = scratch.save(staged_df.groupBy("_folder").agg(num_splits))
        num_tasks = (
            split_counts_df.count() // _FOLDERS_PER_TASK
            + staged_df.count() // rows_per_share
        )
        salt = F.pmod(F.xxhash64(*df.columns), "_shares")
        repartitioned_df = (
            staged_df.join(
                F.broadcast(split_counts_df.filter("_shares > 1")), "_folder", "left"
            )
            .repartition(
                max(spark.sparkContext.defaultParallelism, num_tasks), "_folder", salt
            )
            .select(df.columns)
        )
        if files.is_on_disk(spark, path):
            overwrite_with_empty(spark, path)
            _write_to_disk(
                repartitioned_df, files.to_local_path(spark, path), list(partition_by)
            )
        else:
            writer = repartitioned_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy(*partition_by).parquet(path)


def _partition_key(partition_by: Sequence[str]) -> Column:
    """Concatenate a row's partition values with NUL, which cannot appear in a folder name."""
    values = (F.nullif(F.col(name).cast("string"), F.lit("")) for name in partition_by)
    return F.concat_ws(
        "\0", *(F.coalesce(value, F.lit(NULL_PARTITION_NAME)) for value in values)
    )


def _write_to_disk(df: DataFrame, root: str, partition_by: list[str]) -> None:
    """Write one file per task and partition folder. A retried task overwrites its own files."""

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            key_runs = pc.run_end_encode(batch[0])
            data = batch.remove_column(0)
            start = 0
            for key, end in zip(
                key_runs.values.to_pylist(), key_runs.run_ends.to_pylist()
            ):
                yield key, data[start:end]
                start = end

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        file_name = f"part-{task_context.partitionId():05}.snappy.parquet"
        for key, keyed_batches in groupby(split_by_key(batches), itemgetter(0)):
            values = re.sub(
                ESCAPED_CHARS_PATTERN, lambda match: f"%{ord(match[0]):02X}", key
            ).split("\0")
            folder = "/".join([root, *map("=".join, zip(partition_by, values))])
            os.makedirs(folder.encode(), exist_ok=True)
            buffer = pa.BufferOutputStream()
            table = pa.Table.from_batches([batch for _, batch in keyed_batches])
            pq.write_table(table, buffer, store_schema=False, write_page_checksum=True)
            temp_path = f"{folder}/.{file_name}.{task_context.taskAttemptId()}".encode()
            with open(temp_path, "wb") as file:
                file.write(buffer.getvalue())
            os.replace(temp_path, f"{folder}/{file_name}".encode())
        yield from ()

    keyed_df = df.select(
        _partition_key(partition_by).alias("_key"), *df.drop(*partition_by).columns
    )
    keyed_df.sortWithinPartitions("_key").mapInArrow(
        write_batches, "nothing int"
    ).collect()
