"""Export a denormalized play table for analysts, tolerating duplicate or missing dimension keys."""

from pyspark.sql import DataFrame, SparkSession

from spinmart.models import warehouse as model
from spinmart.operators.joins import lookup_join
from spinmart.operators.ranking import deduplicate_by_key
from spinmart.parallel import run_in_parallel
from spinmart.plans.warehouse import restore_table
from spinmart.sources import feeds
from spinmart.storage.database import Database
from spinmart.storage.lake import Lake
from spinmart.storage.scratch import Scratch

WIDE_TABLE = "wide_plays"

# Columns that each dimension contributes to the wide table.
_DIMENSION_COLUMNS = (
    (model.USERS, "first_name, last_name, gender"),
    (model.SONG, "title, year AS release_year, duration"),
    (
        model.ARTIST,
        "name AS artist_name, location AS artist_location, "
        "lattitude AS artist_latitude, longitude AS artist_longitude",
    ),
    (model.TIME, "hour, day, week, month, year, weekday"),
)


def export_plays(database: Database, target: Lake) -> DataFrame:
    """Overwrite `WIDE_TABLE` with one row per warehouse fact row, and return it.

    Dimensions are deduplicated by key, keeping the row that sorts first. Unmatched fact rows get
    nulls in that dimension's columns.
    """
    database.create(*(table for table in model.TABLES if not database.exists(table)))
    wide_plays = database.read(model.SONGPLAY)
    with Scratch(database.spark, "export") as scratch:
        for table, select_list in _DIMENSION_COLUMNS:
            dimension = database.read(table).selectExpr(
                table.key, *select_list.split(", ")
            )
            deduplicated = scratch.save(deduplicate_by_key(dimension, table.key))
            columns = [*wide_plays.columns, *deduplicated.columns[1:]]
            wide_plays = lookup_join(
                wide_plays, deduplicated, [table.key], "left"
            ).select(columns)
        target.replace(WIDE_TABLE, wide_plays)
    return target.read(WIDE_TABLE)


def star_play_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the historical fact table to all four dimensions and return the stored wide table."""
    database = Database.temporary(spark, "export")
    fact = feeds.past_songplays(spark, data_dir)
    song_records = model.clean_records(feeds.song_records(spark, data_dir))
    run_in_parallel(
        spark,
        lambda: restore_table(database, model.SONGPLAY, fact),
        lambda: restore_table(database, model.USERS, feeds.past_users(spark, data_dir)),
        lambda: database.insert(model.SONG, model.songs(song_records)),
        lambda: database.insert(model.ARTIST, model.artists(song_records)),
        lambda: database.insert(model.TIME, model.times(fact)),
    )
    return export_plays(database, Lake(spark, f"{database.location}/export"))
