"""A play table whose unmatched rows are backfilled from late-arriving catalog records.

Plays matched at load time share one partition, which a backfill never reads. The few unmatched
plays are partitioned by arrival date, and a backfill rewrites only partitions with new matches.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.clock import filing_day
from spinmart.functions.numbers import whole_double
from spinmart.functions.predicates import all_not_null
from spinmart.models.events import plays
from spinmart.models.matching import EVENT_FIELDS, RECORD_FIELDS, MatchRule, match_songs
from spinmart.operators.ranking import first_per_group, asc_nulls_last
from spinmart.sources import feeds
from spinmart.storage.merge_table import MergeTable
from spinmart.storage.scratch import create_temp_folder

_SCHEMA = """
    session_id bigint, user_id bigint, ts bigint, song string, artist string, length double,
    song_id string, artist_id string, loaded_at timestamp_ntz, repaired_at timestamp_ntz,
    on_load string"""
_MATCHED = "matched"


def play_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the play table at `path`, which has one row per play."""
    return MergeTable(spark, path, _SCHEMA, "on_load")


def load_plays(table: MergeTable, events: DataFrame, records: DataFrame) -> None:
    """Append each play once, with the catalog's song and artist IDs as of the play's arrival."""
    is_available = F.col("record.arrived_at") <= F.col("arrived_at")
    unmatched_partition = F.concat(F.lit("unmatched-"), filing_day(F.col("arrived_at")))
    table.append(
        _with_earliest_match(plays(events), records).select(
            F.col("sessionid").alias("session_id"),
            F.col("userid").alias("user_id"),
            "ts",
            *EVENT_FIELDS,
            F.when(is_available, F.col("record.song_id")).alias("song_id"),
            F.when(is_available, F.col("record.artist_id")).alias("artist_id"),
            F.col("arrived_at").alias("loaded_at"),
            F.lit(None).cast("timestamp_ntz").alias("repaired_at"),
            F.when(is_available, _MATCHED)
            .otherwise(unmatched_partition)
            .alias("on_load"),
        )
    )


def repair(table: MergeTable, records: DataFrame) -> None:
    """Backfill song and artist IDs for unmatched plays whose catalog record has since arrived."""
    is_pending = F.isnull("repaired_at")
    column_mapping = {
        "song_id": "song_id",
        "artist_id": "artist_id",
        "repaired_at": "arrived_at",
    }
    backfill_columns = {
        target: F.when(is_pending, F.col("record")[source]).otherwise(F.col(target))
        for target, source in column_mapping.items()
    }
    pending_plays = _read_unmatched_on_load(table).filter(
        is_pending & all_not_null(*EVENT_FIELDS)
    )
    pending_keys = pending_plays.select("on_load", *EVENT_FIELDS).distinct()
    affected_partitions = (
        _with_earliest_match(pending_keys, records)
        .filter(all_not_null("record"))
        .select("on_load")
    )
    table.merge(
        uuid4().hex,
        [partition for (partition,) in affected_partitions.distinct().collect()],
        lambda existing: _with_earliest_match(existing, records)
        .withColumns(backfill_columns)
        .drop("record"),
    )


def _read_unmatched_on_load(table: MergeTable) -> DataFrame:
    return table.read().filter(F.col("on_load") != _MATCHED)


def _with_earliest_match(play_events: DataFrame, records: DataFrame) -> DataFrame:
    """Add a `record` struct with the earliest match under `MatchRule.ROUNDED`, or null if none."""
    attributes = ("arrived_at", "song_id", "artist_id")
    rounded = records.filter(all_not_null(*RECORD_FIELDS)).withColumn(
        "duration", whole_double(F.col("duration"))
    )
    earliest = first_per_group(rounded, RECORD_FIELDS, asc_nulls_last(*attributes))
    earliest = earliest.withColumn("record", F.struct(*attributes))
    return match_songs(
        play_events, earliest, MatchRule.ROUNDED, "left", ["record"], repeats=False
    )


def late_song_rematch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load plays as of arrival, backfill from the full catalog and return the backfilled rows."""
    table = play_table(spark, create_temp_folder(spark, "plays"))
    records = feeds.song_records(spark, data_dir)
    load_plays(table, feeds.listen_events(spark, data_dir), records)
    repair(table, records)
    return (
        _read_unmatched_on_load(table)
        .filter(all_not_null("repaired_at"))
        .drop(*EVENT_FIELDS, "on_load")
    )
