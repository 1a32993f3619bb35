"""Incrementally load new files into the staging and fact tables, exactly once."""

from pyspark.sql import DataFrame, SparkSession

from spinmart.models import hourly
from spinmart.models.warehouse import STAGING_EVENTS
from spinmart.operators.frames import union_all
from spinmart.plans.staging import LOG_PREFIX, SONG_PREFIX, Paths, parse_records
from spinmart.sources import feeds
from spinmart.sources.raw_store import Keys, PackedStore
from spinmart.storage.database import Database, Table
from spinmart.streaming.batches import process_available_batches

LIVE_EVENTS = Table("live_events", {"file_path": "string", **STAGING_EVENTS.columns})
NEW_EVENTS = Table("new_events", hourly.STAGING_EVENTS.columns)
LIVE_SONGS = Table("live_songs", hourly.STAGING_SONGS.columns)


def stage_new_lines(database: Database, lines_df: DataFrame, json_paths: Paths) -> None:
    """Parse a stream of log lines into `LIVE_EVENTS`, quarantining invalid lines as its rejects."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_records(batch_df, STAGING_EVENTS, json_paths)
        database.load(LIVE_EVENTS, parsed_df, load_id=f"batch-{batch_id}")

    database.create(LIVE_EVENTS)
    process_available_batches(
        lines_df, database.notes_folder(LIVE_EVENTS, "checkpoint"), process_batch
    )


def stage_new_songs(
    database: Database, documents_df: DataFrame, json_paths: Paths = None
) -> DataFrame:
    """Parse a stream of song files into `LIVE_SONGS` exactly once and return the full table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_records(batch_df, LIVE_SONGS, json_paths)
        database.load(LIVE_SONGS, parsed_df, load_id=f"batch-{batch_id}")

    database.create(LIVE_SONGS)
    process_available_batches(
        documents_df, database.notes_folder(LIVE_SONGS, "checkpoint"), process_batch
    )
    return database.read(LIVE_SONGS)


def load_new_plays(database: Database, events: DataFrame, songs_df: DataFrame) -> None:
    """Join streamed plays to the song catalog and append them to the hourly load's fact table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        songplays_df = hourly.songplays(batch_df, songs_df)
        database.insert(hourly.SONGPLAYS, songplays_df, load_id=f"batch-{batch_id}")

    database.create(hourly.SONGPLAYS)
    process_available_batches(
        events, database.notes_folder(hourly.SONGPLAYS, "checkpoint"), process_batch
    )


def load_new_lines(
    database: Database, lines_df: DataFrame, json_paths: Paths, songs_df: DataFrame
) -> None:
    """Append the plays in a stream of raw log lines to the hourly load's fact table.

    This is the incremental version of the scheduled load: only new files are read. Each batch is
    staged in `NEW_EVENTS`, whose rejects accumulate the invalid lines of all batches.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"lines-{batch_id}"
        parsed_df = parse_records(batch_df, NEW_EVENTS, json_paths)
        database.load(NEW_EVENTS, parsed_df, replace=True, load_id=load_id)
        songplays_df = hourly.songplays(database.read(NEW_EVENTS), songs_df)
        database.insert(hourly.SONGPLAYS, songplays_df, load_id=load_id)

    database.create(NEW_EVENTS, hourly.SONGPLAYS)
    process_available_batches(
        lines_df,
        database.notes_folder(hourly.SONGPLAYS, "lines_checkpoint"),
        process_batch,
    )


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the activity log into an empty fact table and return the table."""
    database = Database.temporary(spark, "stream")
    events = feeds.read_stream(spark, data_dir, "listen_events")
    load_new_plays(database, events, feeds.song_records(spark, data_dir))
    return database.read(hourly.SONGPLAYS)


def stream_json_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the song files, stream the raw log lines into an empty fact table, and return it."""
    database = Database.temporary(spark, "stream")
    raw_store = PackedStore(
        document_table=feeds.read_stream(spark, data_dir, "song_files")
    )
    songs_df = stage_new_songs(database, raw_store.documents(Keys.under(SONG_PREFIX)))
    lines_df = _read_line_stream(spark, data_dir)
    json_paths = feeds.log_paths(spark, data_dir)
    load_new_lines(database, lines_df, json_paths, songs_df)
    return database.read(hourly.SONGPLAYS)


def stream_stage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log lines into staging and return each line's outcome: loaded or rejected."""
    database = Database.temporary(spark, "stream")
    stage_new_lines(
        database, _read_line_stream(spark, data_dir), feeds.log_paths(spark, data_dir)
    )
    return union_all(
        [
            database.read(LIVE_EVENTS).selectExpr(
                "file_path", "'loaded' AS outcome", "ts", "userid", "sessionid", "page"
            ),
            database.rejects(LIVE_EVENTS).selectExpr(
                "file_path", "'rejected' AS outcome", "raw_record AS raw_line"
            ),
        ]
    )


def _read_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_store = PackedStore(line_table=feeds.read_stream(spark, data_dir, "log_lines"))
    return raw_store.lines(Keys.under(LOG_PREFIX))
