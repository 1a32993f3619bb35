"""Bulk loads of raw JSON into typed staging tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.text import is_blank
from spinmart.models import hourly, warehouse
from spinmart.sources import feeds
from spinmart.sources.json_records import cast_and_validate_records
from spinmart.sources.raw_store import Keys, RawStore, render_key
from spinmart.storage.database import Database, Table

# Source file locations, relative to the raw store root.
LOG_PREFIX = "log_data"
SONG_PREFIX = "song_data"
LOG_GLOB = "log_data/*/*/*.json"
SONG_GLOB = "song_data/*/*/*/*.json"
MONTH_TEMPLATE = "log_data/{run.year:04d}/{run:%m}/"
DAY_TEMPLATE = "log_data/{run.year:04d}/{run:%m}/{ds}"

# One JSON path per staging column, in column order, or None to map JSON keys by name.
type Paths = Sequence[str] | None


def parse_records(
    records: DataFrame, table: Table, json_paths: Paths = None, clean: bool = False
) -> DataFrame:
    """Parse non-blank records into the table's schema, with validation errors in `faults`."""
    non_blank_df = records.filter(~is_blank(F.col("raw_record")))
    return cast_and_validate_records(non_blank_df, table.columns, json_paths, clean)


def append_logs(
    database: Database,
    store: RawStore,
    prefix: str,
    json_paths: Paths,
    strict: bool = False,
) -> None:
    """Append the log lines under a prefix to the warehouse event staging table."""
    table = warehouse.STAGING_EVENTS
    parsed_df = parse_records(store.lines(Keys.under(prefix)), table, json_paths)
    database.load(table, parsed_df, strict=strict)


def append_songs(
    database: Database,
    store: RawStore,
    prefix: str,
    strict: bool = False,
    json_paths: Paths = None,
) -> None:
    """Clean the song files under a prefix and append them to the warehouse song staging table."""
    table = warehouse.STAGING_SONGS
    parsed_df = parse_records(
        store.documents(Keys.under(prefix)), table, json_paths, clean=True
    )
    database.load(table, parsed_df, strict=strict)


def reload_logs(
    database: Database,
    store: RawStore,
    template: str,
    run_time: date,
    json_paths: Paths,
    strict: bool = False,
    load_id: str | None = None,
) -> None:
    """Overwrite hourly event staging with the logs under the prefix rendered for `run_time`."""
    table = hourly.STAGING_EVENTS
    parsed_df = parse_records(
        store.lines(Keys.under(render_key(template, run_time))), table, json_paths
    )
    database.load(table, parsed_df, replace=True, strict=strict, load_id=load_id)


def reload_songs(
    database: Database,
    store: RawStore,
    prefix: str,
    strict: bool = False,
    load_id: str | None = None,
    json_paths: Paths = None,
) -> None:
    """Overwrite hourly song staging with the files under a prefix. Text is not cleaned."""
    table = hourly.STAGING_SONGS
    parsed_df = parse_records(store.documents(Keys.under(prefix)), table, json_paths)
    database.load(table, parsed_df, replace=True, strict=strict, load_id=load_id)


def stage_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all log lines into an empty staging table and return it."""
    database = Database.temporary(spark, "staging")
    json_paths = feeds.log_paths(spark, data_dir)
    append_logs(database, feeds.raw_store(spark, data_dir), LOG_PREFIX, json_paths)
    return database.read(warehouse.STAGING_EVENTS)


def stage_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load all song files into an empty staging table and return it."""
    database = Database.temporary(spark, "staging")
    append_songs(database, feeds.raw_store(spark, data_dir), SONG_PREFIX)
    return database.read(warehouse.STAGING_SONGS)


def stage_songs_by_prefix(
    spark: SparkSession, data_dir: str, prefix: str = "song_data/A/A/A"
) -> DataFrame:
    """Reload hourly song staging from one key prefix and return it."""
    database = Database.temporary(spark, "staging")
    reload_songs(database, feeds.raw_store(spark, data_dir), prefix)
    return database.read(hourly.STAGING_SONGS)


def stage_log_slice(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (date(2018, 12, 12), date(2019, 1, 12)),
) -> DataFrame:
    """Overwrite hourly event staging with each run date's month and return the final load."""
    database = Database.temporary(spark, "staging")
    store = feeds.raw_store(spark, data_dir)
    json_paths = feeds.log_paths(spark, data_dir)
    for run_date in run_dates:
        reload_logs(database, store, MONTH_TEMPLATE, run_date, json_paths)
    return database.read(hourly.STAGING_EVENTS)
