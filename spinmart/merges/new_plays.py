"""Idempotent merge of plays into the warehouse fact table, so replayed logs add no duplicates."""

from pyspark.sql import DataFrame, SparkSession

from spinmart.functions.clock import date_of
from spinmart.functions.predicates import all_not_null
from spinmart.models.events import plays
from spinmart.models.matching import RECORD_FIELDS, MatchRule, match_songs
from spinmart.models.warehouse import SONGPLAY, select_fact_columns
from spinmart.operators.upsert import missing_rows
from spinmart.plans.warehouse import restore_table
from spinmart.sources import feeds
from spinmart.storage.database import Database
from spinmart.storage.partitions import get_partition_dates


def merge_plays(database: Database, events: DataFrame, records: DataFrame) -> None:
    """Append plays that have an exact catalog match and are not yet in the fact table. Idempotent.

    The fact table scan is pruned to the months in `events`, and only matching days are shuffled.
    """
    database.create(SONGPLAY)
    play_events = plays(events, "ts", "userid")
    valid_records = records.filter(all_not_null("song_id", "artist_id"))
    songs = valid_records.select(*RECORD_FIELDS, "song_id", "artist_id").distinct()
    candidates = select_fact_columns(
        match_songs(play_events, songs, MatchRule.EXACT, "inner")
    )

    existing = database.read_days(
        SONGPLAY, get_partition_dates(play_events, date_of("ts"))
    )
    database.insert(SONGPLAY, missing_rows(candidates, existing))


def fact_merge_new_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge an overlapping activity log into the existing fact table and return the full table."""
    database = Database.temporary(spark, "merge")
    restore_table(database, SONGPLAY, feeds.past_songplays(spark, data_dir))
    merge_plays(
        database,
        feeds.listen_events(spark, data_dir),
        feeds.song_records(spark, data_dir),
    )
    return database.read(SONGPLAY)
