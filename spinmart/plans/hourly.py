"""Scheduled load: reload staging, append to the fact and dimensions, then run quality checks."""

from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.models import hourly as model
from spinmart.parallel import run_in_parallel
from spinmart.plans import staging
from spinmart.quality import assertions
from spinmart.sources import feeds
from spinmart.sources.raw_store import RawStore, render_key
from spinmart.storage.database import Database, Table
from spinmart.storage.ledger import Ledger

DIMENSIONS = tuple(
    table.name for table in model.STAR_TABLES if table is not model.SONGPLAYS
)
KEY_CHECKS = {
    table.name: [assertions.no_nulls(table.key)] for table in model.STAR_TABLES
}


def run(
    database: Database,
    store: RawStore,
    paths: staging.Paths,
    run_time: datetime,
    log_template: str = staging.LOG_PREFIX,
    song_template: str = staging.SONG_PREFIX,
    *,
    song_paths: staging.Paths = None,
    replace: Collection[str] = (),
    checks: assertions.Suite = KEY_CHECKS,
    strict: bool = False,
) -> DataFrame:
    """Execute one scheduled run. Both source prefixes may be templates rendered with `run_time`.

    The `DIMENSIONS` listed in `replace` are overwritten; all other star tables are appended to.
    Each new `run_time` appends again. A retry with the same `run_time` reloads staging to pick up
    corrected files, skips the star tables it already loaded (even if they have changed since), and
    overwrites its partial loads of the others.

    Returns the report for `checks`, or raises `CheckFailed` with that report. Failed checks do not
    roll back the loads.
    """
    if unknown := set(replace) - set(DIMENSIONS):
        raise ValueError(f"{sorted(unknown)} are not among the dimensions {DIMENSIONS}")
    spark = database.spark
    run_id = f"{run_time:%Y%m%dT%H%M%S}"
    song_prefix = render_key(song_template, run_time)
    database.create(*model.TABLES)
    run_in_parallel(
        spark,
        lambda: staging.reload_logs(
            database, store, log_template, run_time, paths, strict, run_id
        ),
        lambda: staging.reload_songs(
            database, store, song_prefix, strict, run_id, song_paths
        ),
    )
    events = database.read(model.STAGING_EVENTS)
    song_records = database.read(model.STAGING_SONGS)

    def load_table(
        table: Table, transform: Callable[..., DataFrame], *inputs: DataFrame
    ) -> None:
        options = {
            "replace": table.name in replace,
            "strict": strict,
            "load_id": run_id,
        }
        ledger = Ledger(spark, database.notes_folder(table, "runs"))
        ledger.once(
            run_id, lambda: database.insert(table, transform(*inputs), **options)
        )

    load_table(model.SONGPLAYS, model.songplays, events, song_records)
    run_in_parallel(
        spark,
        lambda: load_table(model.USERS, model.users, events),
        lambda: load_table(model.SONGS, model.songs, song_records),
        lambda: load_table(model.ARTISTS, model.artists, song_records),
        lambda: load_table(model.TIME, model.times, database.read(model.SONGPLAYS)),
    )
    tables = {table.name: database.read(table) for table in model.TABLES}
    return assertions.enforce_checks(
        {name: tables[name] for name in checks}, checks, tables
    )


def seed_from_warehouse_fact(database: Database, fact: DataFrame) -> None:
    """Seed the scheduled fact table from a warehouse fact table, keeping its keys as strings."""
    database.insert(model.SONGPLAYS, fact, load_id="warehouse")


def hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw files into empty tables in a single run and return the fact table."""
    database = Database.temporary(spark, "hourly")
    store = feeds.raw_store(spark, data_dir)
    paths = feeds.log_paths(spark, data_dir)
    run(database, store, paths, datetime.now())
    return database.read(model.SONGPLAYS)


def hourly_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all play events (user, song and time) into an empty fact table and return it."""
    database = Database.temporary(spark, "hourly")
    database.insert(model.SONGPLAYS, _build_songplays(spark, data_dir))
    return database.read(model.SONGPLAYS)


def hourly_users_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append users from play events to the historical user dimension and return the full table."""
    database = Database.temporary(spark, "hourly")
    database.insert(model.USERS, feeds.past_users(spark, data_dir))
    database.insert(model.USERS, model.users(feeds.listen_events(spark, data_dir)))
    return database.read(model.USERS)


def hourly_songs_replace(
    spark: SparkSession, data_dir: str, first_load_before: str = "2018-11-01"
) -> DataFrame:
    """Load the song dimension as of an earlier date, then overwrite it from the full catalog."""
    database = Database.temporary(spark, "hourly")
    song_records = feeds.song_records(spark, data_dir)
    initial_records = song_records.filter(
        F.col("arrived_at") < F.lit(first_load_before).cast("timestamp_ntz")
    )
    database.insert(model.SONGS, model.songs(initial_records))
    database.insert(model.SONGS, model.songs(song_records), replace=True)
    return database.read(model.SONGS)


def hourly_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate an empty artist dimension from the catalog and return it."""
    database = Database.temporary(spark, "hourly")
    database.insert(model.ARTISTS, model.artists(feeds.song_records(spark, data_dir)))
    return database.read(model.ARTISTS)


def hourly_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append plays to the historical fact table, then build the time dimension from all rows."""
    database = Database.temporary(spark, "hourly")
    seed_from_warehouse_fact(database, feeds.past_songplays(spark, data_dir))
    database.insert(model.SONGPLAYS, _build_songplays(spark, data_dir))
    database.insert(model.TIME, model.times(database.read(model.SONGPLAYS)))
    return database.read(model.TIME)


def _build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.songplays(
        feeds.listen_events(spark, data_dir), feeds.song_records(spark, data_dir)
    )
