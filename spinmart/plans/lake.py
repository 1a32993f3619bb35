"""Data lake load: transform JSON files into five Parquet tables and SQL views.

The song and log pipelines can run independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.models import lake as model
from spinmart.models.events import plays
from spinmart.operators.frames import union_all
from spinmart.operators.joins import lookup_join
from spinmart.parallel import run_in_parallel
from spinmart.plans.staging import LOG_GLOB, SONG_GLOB
from spinmart.sources import feeds
from spinmart.sources.json_records import read_objects
from spinmart.sources.raw_store import Keys, RawStore
from spinmart.storage.lake import Lake
from spinmart.storage.partitions import repartition_for_write
from spinmart.storage.scratch import Scratch, create_temp_folder

SONG_PARTITION_COLUMNS = ("year", "artist_id")

_MONTH_PARTITION_COLUMNS = ("year", "month")


def run(
    lake: Lake,
    store: RawStore,
    *,
    songs: bool = True,
    logs: bool = True,
    song_glob: str = SONG_GLOB,
    log_glob: str = LOG_GLOB,
    song_folders: Sequence[str] = SONG_PARTITION_COLUMNS,
    by_month: bool = False,
) -> None:
    """Overwrite the tables of the song pipeline, the log pipeline, or both, parsing JSON once.

    With `by_month`, the time and play tables are partitioned by year and month. The default
    `song_folders` create nearly one partition per song, so partition large catalogs by year only.
    """
    spark = lake.spark
    with Scratch(spark, "lake-input") as scratch:
        song_records = scratch.save(read_songs(store, song_glob))

        def process_song_data() -> None:
            write_songs(lake, song_records, song_folders)
            lake.replace(model.ARTIST_TABLE, model.artists(song_records))

        def process_log_data() -> None:
            play_events = scratch.save(read_plays(store, log_glob))
            run_in_parallel(
                spark,
                lambda: lake.replace(model.USERS_TABLE, model.users(play_events)),
                lambda: write_times(lake, play_events, by_month),
                lambda: write_songplays(lake, play_events, song_records, by_month),
            )

        pipelines = {process_song_data: songs, process_log_data: logs}
        run_in_parallel(
            spark, *(pipeline for pipeline, enabled in pipelines.items() if enabled)
        )


def read_songs(store: RawStore, glob: str = SONG_GLOB) -> DataFrame:
    """Read song files with the declared schema, skipping any that are not JSON objects."""
    return read_objects(store.documents(Keys.matching(glob)), model.SONG_FIELDS)


def read_plays(
    store: RawStore, glob: str = LOG_GLOB, keys: Sequence[str] = tuple(model.LOG_FIELDS)
) -> DataFrame:
    """Read play events with `page` and the fields in `keys`, skipping non-JSON-object lines."""
    fields = {key: model.LOG_FIELDS[key] for key in ("page", *keys)}
    return plays(read_objects(store.lines(Keys.matching(glob)), fields))


def write_songs(
    lake: Lake, song_records: DataFrame, folders: Sequence[str] = SONG_PARTITION_COLUMNS
) -> None:
    """Overwrite the song table, partitioned by year and artist by default."""
    lake.replace(
        model.SONG_TABLE, model.songs(song_records), folders, many_folders=True
    )


def write_times(lake: Lake, play_events: DataFrame, by_month: bool = False) -> None:
    """Overwrite the time table, sorted in ascending order within and across files."""
    folders = _MONTH_PARTITION_COLUMNS if by_month else ()
    # Break ties by input partition ID so that a skewed timestamp can span several tasks.
    times = model.times(play_events).withColumn("origin", F.spark_partition_id())
    sorted_times = times.orderBy(*folders, "start_time", "origin").drop("origin")
    lake.replace(model.TIME_TABLE, sorted_times, folders)


def write_songplays(
    lake: Lake, play_events: DataFrame, song_records: DataFrame, by_month: bool = False
) -> None:
    """Overwrite the play table. Each write task generates surrogate keys from its own range."""
    fact = model.songplays(play_events, song_records)
    fact = (
        repartition_for_write(fact, *_MONTH_PARTITION_COLUMNS)
        if by_month
        else fact.drop(*_MONTH_PARTITION_COLUMNS)
    )
    fact_with_ids = fact.select(
        F.monotonically_increasing_id().alias("songplay_id"), "*"
    )
    lake.replace(
        model.SONGPLAYS_TABLE,
        fact_with_ids,
        _MONTH_PARTITION_COLUMNS if by_month else (),
    )


def count_rows_and_keys(lake: Lake) -> DataFrame:
    """Count the rows, distinct keys and null keys in each of the five stored tables."""
    return union_all(
        lake.read(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
            F.count_if(F.isnull(key)).alias("null_keys"),
        )
        for name, key in model.KEYS.items()
    )


def lake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both pipelines in a new lake and return each table's row and key counts."""
    lake = _create_temp_lake(spark)
    run(lake, feeds.raw_store(spark, data_dir))
    return count_rows_and_keys(lake)


def lake_song_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the song pipeline in a new lake and return the stored songs joined to their artists."""
    lake = _create_temp_lake(spark)
    run(lake, feeds.raw_store(spark, data_dir), logs=False)
    songs = lake.read(model.SONG_TABLE)
    artists = lake.read(model.ARTIST_TABLE)
    artist_columns = artists.drop("artist_id").columns
    return lookup_join(songs, artists, ["artist_id"], "left").select(
        *songs.columns, *artist_columns
    )


def lake_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the log pipeline in a new lake and return the play table."""
    lake = _create_temp_lake(spark)
    run(lake, feeds.raw_store(spark, data_dir), songs=False)
    return lake.read(model.SONGPLAYS_TABLE)


def lake_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user table from the JSON logs and return it with lowercase column names."""
    lake = _create_temp_lake(spark)
    play_events = read_plays(feeds.raw_store(spark, data_dir), keys=model.USER_KEYS)
    lake.replace(model.USERS_TABLE, model.users(play_events))
    users = lake.read(model.USERS_TABLE)
    return users.toDF(*map(str.lower, users.columns))


def lake_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted time table from the activity log and return it."""
    lake = _create_temp_lake(spark)
    write_times(lake, plays(feeds.listen_events(spark, data_dir)))
    return lake.read(model.TIME_TABLE)


def lake_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the song table from the parsed catalog, partitioned by year, and return it."""
    lake = _create_temp_lake(spark)
    write_songs(lake, feeds.song_records(spark, data_dir), folders=["year"])
    return lake.read(model.SONG_TABLE)


def lake_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist table, one row per artist ID, from the parsed catalog and return it."""
    lake = _create_temp_lake(spark)
    lake.replace(model.ARTIST_TABLE, model.artists(feeds.song_records(spark, data_dir)))
    return lake.read(model.ARTIST_TABLE)


def lake_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the unpartitioned play table from the parsed feeds, using exact matching."""
    lake = _create_temp_lake(spark)
    play_events = plays(feeds.listen_events(spark, data_dir))
    write_songplays(lake, play_events, feeds.song_records(spark, data_dir))
    return lake.read(model.SONGPLAYS_TABLE)


def lake_songplays_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the play table from the parsed feeds, partitioned by year and month."""
    lake = _create_temp_lake(spark)
    play_events = plays(feeds.listen_events(spark, data_dir))
    write_songplays(
        lake, play_events, feeds.song_records(spark, data_dir), by_month=True
    )
    return lake.read(model.SONGPLAYS_TABLE)


def _create_temp_lake(spark: SparkSession) -> Lake:
    return Lake(spark, create_temp_folder(spark, "lake"))
