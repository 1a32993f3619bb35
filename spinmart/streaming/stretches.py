"""Sessionize each user's plays into listening sessions (stretches), split at gaps over 30 minutes."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spinmart.functions.clock import (
    MINUTE_MS,
    date_of,
    filing_day,
    period_index,
    timestamp_of,
)
from spinmart.models.events import plays, song_seconds
from spinmart.sources import feeds
from spinmart.storage.merge_table import MergeTable
from spinmart.storage.partitions import get_partition_dates
from spinmart.storage.scratch import create_temp_folder
from spinmart.streaming.batches import expand_dates, process_available_batches

INACTIVITY_GAP_MS = 30 * MINUTE_MS

_SCHEMA = """
    user_id bigint, started_at timestamp_ntz, last_play_at timestamp_ntz, plays bigint,
    song_seconds double, midnights int, day date"""


def keep_stretches(events: DataFrame, folder: str) -> DataFrame:
    """Maintain and return a table of listening sessions in `folder`, partitioned by start date.

    A late-arriving play can extend an existing session at either end, or merge two sessions.
    """
    table = MergeTable(
        events.sparkSession, f"{folder}/stretches", _SCHEMA, "day", rows_move=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            f"batch-{batch_id}",
            _find_affected_partitions(
                table, get_partition_dates(batch_df, date_of("ts"))
            ),
            lambda existing_df: _merge_partial_sessions(
                existing_df.drop("midnights", "day").unionByName(
                    _preaggregate_plays(batch_df)
                )
            ),
        )

    plays_df = plays(events, "userid", "ts").select(
        F.col("userid").alias("user_id"), "ts", "length"
    )
    process_available_batches(plays_df, f"{folder}/checkpoint", process_batch)
    return table.read().drop("midnights", "day")


def _find_affected_partitions(table: MergeTable, dates: Sequence[date]) -> list[date]:
    """Return the start dates of all sessions that a play on one of `dates` could affect.

    Sessions that cross at most one midnight start on a nearby date. Longer ones are rare, and
    Parquet statistics locate them without a full scan.
    """
    if not dates:
        return []
    end_date = filing_day(F.col("last_play_at"))
    overlaps_dates = F.exists(
        F.lit(list(dates)), lambda day: day.between(F.col("day"), end_date + 1)
    )
    long_sessions_df = table.read().filter((F.col("midnights") > 1) & overlaps_dates)
    return sorted(
        {
            *expand_dates(dates, before=2, after=1),
            *get_partition_dates(long_sessions_df, F.col("day")),
        }
    )


def _preaggregate_plays(plays_df: DataFrame) -> DataFrame:
    """Aggregate plays into partial sessions by 30-minute bucket: at most 48 per user per day."""
    return (
        plays_df.groupBy(
            "user_id", period_index("ts", INACTIVITY_GAP_MS).alias("half_hour")
        )
        .agg(
            timestamp_of(F.min("ts")).alias("started_at"),
            timestamp_of(F.max("ts")).alias("last_play_at"),
            F.count("*").alias("plays"),
            song_seconds(),
        )
        .drop("half_hour")
    )


def _merge_partial_sessions(partial_sessions_df: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    previous_end = F.max("last_play_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("started_at") > previous_end + timedelta(
        milliseconds=INACTIVITY_GAP_MS
    )
    session_start = F.min("started_at")
    session_end = F.max("last_play_at")
    return (
        partial_sessions_df.withColumn("follows_silence", is_new_session)
        .withColumn("stretch", F.count_if("follows_silence").over(user_window))
        .groupBy("user_id", "stretch")
        .agg(
            session_start.alias("started_at"),
            session_end.alias("last_play_at"),
            F.sum("plays").alias("plays"),
            F.sum("song_seconds").alias("song_seconds"),
            F.datediff(session_end, session_start).alias("midnights"),
            filing_day(session_start).alias("day"),
        )
        .drop("stretch")
    )


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the activity log and return every user's listening sessions, including open ones."""
    events = feeds.read_stream(spark, data_dir, "listen_events")
    return keep_stretches(events, create_temp_folder(spark, "stretches"))
