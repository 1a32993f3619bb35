"""Read partitioned Parquet tables in time linear in the number of partitions.

Spark's partition discovery runs on the driver and is quadratic in the number of folders. Above
`MOST_DISCOVERED_FOLDERS`, tasks parse partition values from the file paths instead. In both cases,
filters on a partition column still skip the files of other partitions.
"""

import os
from collections.abc import Iterator
from itertools import accumulate, batched, islice
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from spinmart.session import default_settings
from spinmart.storage import files
from spinmart.storage.scratch import materialize
from spinmart.storage.small_folders import (
    NULL_PARTITION_NAME,
    coalesce_by_size,
    get_scan_task_count,
)

MOST_DISCOVERED_FOLDERS = 1_000

# Arrow loads each file fully into memory, so tables with larger files fall back to Spark's reader.
_LARGEST_WHOLE_FILE_BYTES = 32 * 1024**2
_ENTRIES_PER_BATCH = 10_000
_LISTING_TASKS_PER_CORE = 4


def read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet folder, partitioned or not, with columns in `schema` order."""
    if not files.has_glob_matches(spark, f"{files.escape_glob(path)}/*=*"):
        return spark.read.schema(schema).parquet(path)
    scan_fn = _scan_with_arrow if files.is_on_disk(spark, path) else _scan_with_spark
    return scan_fn(spark, path, schema).select(*schema.names)


def _scan_coalesced(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return coalesce_by_size(spark.read.schema(schema).parquet(path))


def _scan_with_spark(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan any file system with Spark, skipping partition discovery if there are many folders."""
    partition_cols = _discover_partition_columns(spark, path)
    # Given the table root, Spark would list each top-level folder's subtree in a single task.
    leaf_glob = files.escape_glob(path) + "/*=*" * len(partition_cols)
    if files.count_glob_matches(spark, leaf_glob) <= MOST_DISCOVERED_FOLDERS:
        return _scan_coalesced(spark, path, schema)
    num_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks),
        # Each scan task reads thousands of files, so per-file data locality does not help.
        "spark.sql.sources.ignoreDataLocality": "true",
    }
    with default_settings(spark, listing_conf):
        df = (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(leaf_glob)
        )
    file_path = _percent_decode(F.col("_metadata.file_path"))
    return coalesce_by_size(
        df.withColumns(_parse_partition_values(file_path, partition_cols, schema))
    )


def _discover_partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Infer the partition columns from the path of the first data file found in a partition."""
    root = files.absolute_path(spark, path)
    for file_path in files.list_files_recursive(spark, path):
        *folders, file_name = file_path.removeprefix(f"{root}/").split("/")
        if (
            folders
            and all("=" in folder for folder in folders)
            and not file_name.startswith((".", "_"))
        ):
            return _parse_partition_columns(root, os.path.dirname(file_path))
    return []


def _scan_with_arrow(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """List files on the executors and read them with Arrow to avoid Spark's per-file overhead."""
    root = files.to_local_path(spark, path)
    sample_folders = list(
        islice(_iter_data_folders(root.encode()), MOST_DISCOVERED_FOLDERS + 1)
    )
    if len(sample_folders) <= MOST_DISCOVERED_FOLDERS:
        return _scan_coalesced(spark, path, schema)
    partition_cols = max(
        (_parse_partition_columns(root, folder.decode()) for folder in sample_folders),
        key=len,
    )
    files_df = materialize(_list_files(spark, root, partition_cols), "file-list")
    total_bytes, max_file_bytes = (
        files_df.agg(F.sum("bytes"), F.max("bytes")).fillna(0).first()
    )
    if max_file_bytes > _LARGEST_WHOLE_FILE_BYTES:
        return _scan_with_spark(spark, path, schema)

    paths_df = files_df.select("path").repartition(
        get_scan_task_count(spark, total_bytes), "path"
    )
    # Going through an RDD drops the list's size estimate, which the planner would use for the table.
    paths_df = spark.createDataFrame(paths_df.rdd, "_path string", verifySchema=False)
    data_schema = StructType(
        [field for field in schema.toNullable() if field.name not in partition_cols]
    )
    partition_paths_df = paths_df.withColumns(
        _parse_partition_values(F.col("_path"), partition_cols, schema)
    )
    return partition_paths_df.select(
        *partition_cols, F.inline(_read_file_rows(F.col("_path"), data_schema))
    )


def _iter_data_folders(folder: bytes) -> Iterator[bytes]:
    """Lazily yield the partition folders that contain data files."""
    has_data_files = False
    with os.scandir(folder) as entries:
        for entry in entries:
            if b"=" in entry.name and entry.is_dir():
                yield from _iter_data_folders(entry.path)
            elif not entry.name.startswith((b".", b"_")):
                has_data_files = True
    if has_data_files:
        yield folder


def _list_files(spark: SparkSession, root: str, partition_by: list[str]) -> DataFrame:
    """List the `path` and `bytes` of each data file, repartitioning at every folder level."""

    def iter_entries(folder_batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for folder in (
            path for batch in folder_batches for path in batch["path"].to_pylist()
        ):
            is_leaf = folder.count("/") == root.count("/") + len(partition_by)
            with os.scandir(folder.encode()) as entries:
                for entry in entries:
                    if is_leaf and not entry.name.startswith((b".", b"_")):
                        yield {
                            "path": entry.path.decode(),
                            "bytes": entry.stat().st_size,
                        }
                    elif not is_leaf and b"=" in entry.name and entry.is_dir():
                        yield {"path": entry.path.decode(), "bytes": 0}

    def list_children(
        folder_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries in batched(iter_entries(folder_batches), _ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(entries))

    paths_df = spark.range(1, numPartitions=1).select(F.lit(root).alias("path"))
    for _ in partition_by:
        paths_df = paths_df.mapInArrow(list_children, "path string, bytes bigint")
        paths_df = paths_df.repartition(spark.sparkContext.defaultParallelism, "path")
    return paths_df.mapInArrow(list_children, "path string, bytes bigint").where(
        "bytes > 0"
    )


def _read_file_rows(path: Column, schema: StructType) -> Column:
    """Read a file's rows into an array column. Unlike `mapInArrow`, this allows filter pushdown."""
    arrow_schema = to_arrow_schema(schema)

    def read_parquet_file(file_path: str) -> pa.Table:
        with open(file_path.encode(), "rb") as file:
            buffer = pa.BufferReader(file.read())
        parquet_file = pq.ParquetFile(
            buffer, pre_buffer=False, coerce_int96_timestamp_unit="us"
        )
        return parquet_file.read(arrow_schema.names, use_threads=False)

    @F.arrow_udf(ArrayType(schema))
    def read_rows_udf(paths: pa.Array) -> pa.Array:
        tables = [read_parquet_file(file_path) for file_path in paths.to_pylist()]
        combined_table = pa.concat_tables(
            tables, promote_options="permissive"
        ).combine_chunks()
        offsets = list(accumulate(map(len, tables), initial=0))
        structs = combined_table.cast(arrow_schema).to_struct_array().combine_chunks()
        return pa.ListArray.from_arrays(offsets, structs)

    return read_rows_udf(path)


def _parse_partition_columns(root: str, folder: str) -> list[str]:
    return [
        unquote(segment.partition("=")[0])
        for segment in folder.split("/")[root.count("/") + 1 :]
    ]


def _parse_partition_values(
    file_path: Column, partition_cols: list[str], schema: StructType
) -> dict[str, Column]:
    values = {}
    for index, name in enumerate(partition_cols, -len(partition_cols) - 1):
        text = F.substring_index(F.element_at(F.split(file_path, "/"), index), "=", -1)
        values[name] = F.when(text != NULL_PARTITION_NAME, _percent_decode(text)).cast(
            schema[name].dataType
        )
    return values


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
