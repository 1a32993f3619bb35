"""Compact single-song files into a few large Parquet files to avoid small-file read overhead."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.plans.staging import SONG_GLOB
from spinmart.sources import feeds
from spinmart.sources.raw_store import Keys, RawStore
from spinmart.storage import files
from spinmart.storage.scratch import create_temp_folder

_SCHEMA = "file_path string, folder string, track_id string, size_bytes bigint, raw_text string"


def compact_song_files(
    spark: SparkSession, store: RawStore, target_path: str, glob: str = SONG_GLOB
) -> None:
    """Append files not yet in `target_path` verbatim, including empty and malformed ones."""
    files.make_folder(spark, target_path)
    existing_paths = read_packed(spark, target_path).select("file_path")
    documents = store.new_documents(Keys.matching(glob), existing_paths)
    file_name = F.substring_index("file_path", "/", -1)
    new_records = documents.select(
        "file_path",
        F.regexp_extract("file_path", r"(?s)/(.*)/", 1).alias("folder"),
        F.regexp_replace(file_name, r"\.json\z", "").alias("track_id"),
        F.octet_length("raw_record").cast("bigint").alias("size_bytes"),
        F.col("raw_record").alias("raw_text"),
    )
    new_records.hint("rebalance").write.mode("append").parquet(target_path)


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """Read the compacted files. Any load can consume them as the documents of a `PackedStore`."""
    return spark.read.schema(_SCHEMA).parquet(path)


def song_file_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all song files into a new folder and return the resulting rows."""
    target_path = f"{create_temp_folder(spark, 'compaction')}/song_files"
    compact_song_files(spark, feeds.raw_store(spark, data_dir), target_path)
    return read_packed(spark, target_path)
