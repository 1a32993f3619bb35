"""Warehouse load: stage all JSON input, then append to the fact table and four dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.models import warehouse as model
from spinmart.operators.frames import union_all
from spinmart.parallel import run_in_parallel
from spinmart.plans import staging
from spinmart.sources import feeds
from spinmart.sources.raw_store import RawStore
from spinmart.storage.database import Database, Table


def run(
    database: Database,
    store: RawStore,
    paths: staging.Paths,
    log_prefix: str = staging.LOG_PREFIX,
    song_prefix: str = staging.SONG_PREFIX,
    strict: bool = False,
    song_paths: staging.Paths = None,
) -> None:
    """Load the warehouse. All writes are appends, so call `reset` first for a full reload.

    Each table commits independently and is not rolled back if the job fails later. Invalid records
    are written to the table's rejects; with `strict`, they fail that table's load.
    """
    database.create(*model.TABLES)
    run_in_parallel(
        database.spark,
        lambda: staging.append_logs(database, store, log_prefix, paths, strict),
        lambda: staging.append_songs(database, store, song_prefix, strict, song_paths),
    )
    events = database.read(model.STAGING_EVENTS)
    song_records = database.read(model.STAGING_SONGS)

    def load_table(table: Table, df: DataFrame) -> None:
        database.insert(table, df, strict=strict)

    def load_fact_and_time_dimension() -> None:
        load_table(model.SONGPLAY, model.songplays(events, song_records))
        load_table(model.TIME, model.times(database.read(model.SONGPLAY)))

    run_in_parallel(
        database.spark,
        load_fact_and_time_dimension,
        lambda: load_table(model.USERS, model.users(events)),
        lambda: load_table(model.SONG, model.songs(song_records)),
        lambda: load_table(model.ARTIST, model.artists(song_records)),
    )


def reset(database: Database) -> DataFrame:
    """Drop and recreate all seven tables, returning row counts before and after. Idempotent."""
    counts_before = _count_rows(database)
    for table in model.TABLES:
        database.drop(table)
    database.create(*model.TABLES)
    return union_all(
        database.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.lit(len(database.read(table).columns)).alias("column_count"),
            F.lit(counts_before.get(table.name)).cast("bigint").alias("rows_before"),
            F.count("*").alias("rows_after"),
        )
        for table in model.TABLES
    )


def _count_rows(database: Database) -> dict[str, int]:
    counts = [
        database.read(table).agg(
            F.lit(table.name).alias("name"), F.count("*").alias("rows")
        )
        for table in model.TABLES
        if database.exists(table)
    ]
    return dict(union_all(counts).collect()) if counts else {}


def summarize_load(database: Database) -> DataFrame:
    """Count loaded and rejected rows per table, grouping rejects by first validation error."""
    first_error = F.col("faults")[0]
    error_columns = first_error.reason.alias("outcome"), first_error.column_name.alias(
        "column_name"
    )
    outcomes = []
    for table in model.TABLES:
        table_name = F.lit(table.name).alias("table_name")
        outcomes.append(
            database.read(table).select(table_name, F.lit("loaded").alias("outcome"))
        )
        outcomes.append(database.rejects(table).select(table_name, *error_columns))
    grouped = union_all(outcomes).groupBy("table_name", "outcome", "column_name")
    return grouped.agg(F.count("*").alias("row_count"))


def restore_table(database: Database, table: Table, df: DataFrame) -> None:
    """Insert previously loaded rows unchanged, preserving their surrogate keys."""
    database.insert(table, df, list(table.columns))


def warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load into an empty warehouse and return the fact table."""
    database = Database.temporary(spark, "warehouse")
    run(database, feeds.raw_store(spark, data_dir), feeds.log_paths(spark, data_dir))
    return database.read(model.SONGPLAY)


def warehouse_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load into an empty warehouse and count loaded and rejected rows per table."""
    database = Database.temporary(spark, "warehouse")
    run(database, feeds.raw_store(spark, data_dir), feeds.log_paths(spark, data_dir))
    return summarize_load(database)


def warehouse_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a warehouse seeded with historical songplays and users, and report the row counts."""
    database = Database.temporary(spark, "warehouse")
    restore_table(database, model.SONGPLAY, feeds.past_songplays(spark, data_dir))
    restore_table(database, model.USERS, feeds.past_users(spark, data_dir))
    return reset(database)


def warehouse_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append title-matched events with new keys to the historical fact table and return it."""
    database = Database.temporary(spark, "warehouse")
    restore_table(database, model.SONGPLAY, feeds.past_songplays(spark, data_dir))
    events = feeds.listen_events(spark, data_dir)
    database.insert(
        model.SONGPLAY, model.songplays(events, _clean_records(spark, data_dir))
    )
    return database.read(model.SONGPLAY)


def warehouse_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate an empty user dimension from the activity log and return it."""
    database = Database.temporary(spark, "warehouse")
    columns = ["user_id", "first_name", "last_name", "gender", "level"]
    database.insert(
        model.USERS, model.users(feeds.listen_events(spark, data_dir)), columns
    )
    return database.read(model.USERS)


def warehouse_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate an empty song dimension from the cleaned catalog and return it."""
    database = Database.temporary(spark, "warehouse")
    database.insert(model.SONG, model.songs(_clean_records(spark, data_dir)))
    return database.read(model.SONG)


def warehouse_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate an empty artist dimension from the cleaned catalog and return it."""
    database = Database.temporary(spark, "warehouse")
    database.insert(model.ARTIST, model.artists(_clean_records(spark, data_dir)))
    return database.read(model.ARTIST)


def warehouse_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate an empty time dimension from the restored historical fact table and return it."""
    database = Database.temporary(spark, "warehouse")
    restore_table(database, model.SONGPLAY, feeds.past_songplays(spark, data_dir))
    database.insert(model.TIME, model.times(database.read(model.SONGPLAY)))
    return database.read(model.TIME)


def _clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.clean_records(feeds.song_records(spark, data_dir))
