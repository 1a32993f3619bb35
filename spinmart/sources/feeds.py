"""Readers for the Parquet tables in a data directory, each with an explicit schema.

A table `name` is stored as the file or directory `<data_dir>/name.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession

from spinmart.sources.raw_store import PackedStore
from spinmart.storage import files

SCHEMAS = {
    "listen_events": """
        artist string, auth string, firstname string, gender string, iteminsession bigint,
        lastname string, length double, level string, location string, method string, page string,
        registration double, sessionid bigint, song string, status bigint, ts bigint,
        useragent string, userid bigint, arrived_at timestamp_ntz""",
    "song_records": """
        song_id string, num_songs bigint, title string, artist_name string, artist_latitude double,
        year bigint, duration double, artist_id string, artist_longitude double,
        artist_location string, arrived_at timestamp_ntz""",
    "log_lines": "file_path string, line_no bigint, raw_line string",
    "song_files": "file_path string, raw_text string",
    "log_jsonpaths": "path_no bigint, json_path string",
    "past_songplays": """
        songplay_id bigint, start_time timestamp_ntz, user_id bigint, level string, song_id string,
        artist_id string, session_id bigint, location string, user_agent string""",
    "past_users": """
        user_id bigint, first_name string, last_name string, gender string, level string""",
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_stream(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read a table as a file stream, passing `options` such as `maxBytesPerTrigger` to Spark."""
    path = files.escape_glob(f"{data_dir}/{name}.parquet")
    if not files.is_folder(spark, f"{data_dir}/{name}.parquet"):
        # Spark can stream from a single file only when its path is a glob pattern.
        path = f"{files.escape_glob(data_dir)}/{{{name}.parquet}}"
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)


def listen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the activity log, parsed but not cleaned."""
    return read(spark, data_dir, "listen_events")


def song_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered song catalog records, parsed but not cleaned."""
    return read(spark, data_dir, "song_records")


def past_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the songplays fact table produced by previous warehouse loads."""
    return read(spark, data_dir, "past_songplays")


def past_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user dimension table produced by previous warehouse loads."""
    return read(spark, data_dir, "past_users")


def raw_store(spark: SparkSession, data_dir: str) -> PackedStore:
    """Return a store backed by the two tables that hold the raw JSON log and song files."""
    return PackedStore(
        read(spark, data_dir, "log_lines"), read(spark, data_dir, "song_files")
    )


def log_paths(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the JSONPath for each log staging column, in column order."""
    return [
        path for _, path in sorted(read(spark, data_dir, "log_jsonpaths").collect())
    ]
