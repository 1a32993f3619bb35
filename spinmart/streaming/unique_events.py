"""Streaming deduplication of redelivered events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.clock import date_of, filing_day
from spinmart.operators.joins import lookup_join
from spinmart.operators.upsert import missing_rows
from spinmart.sources import feeds
from spinmart.storage.partitions import get_partition_dates
from spinmart.storage.scratch import Scratch, create_temp_folder
from spinmart.streaming.batches import DailyLog, process_available_batches


def keep_unique_events(events: DataFrame, folder: str) -> DataFrame:
    """Append each distinct event once to a table in `folder`, and return that table.

    A duplicate has the same event time as the original, so only that day's partition is searched,
    however late it arrives. Stored rows include a hash, and only those whose hash also appears in
    the batch are compared in full.
    """
    spark = events.sparkSession
    events_df = events.drop("arrived_at")
    events_df = events_df.withColumn("row_hash", F.xxhash64(*events_df.columns))
    event_log = DailyLog(
        spark, f"{folder}/events", events_df.schema.toNullable().toDDL()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_date = date_of("ts")
        existing_df = event_log.before(
            batch_id, get_partition_dates(batch_df, event_date)
        )
        with Scratch(spark, "row-hashes") as scratch:
            if not existing_df.isEmpty():
                batch_hashes = scratch.save(batch_df.select("row_hash").distinct())
                matched_hashes = existing_df.select("row_hash").join(
                    batch_hashes, "row_hash", "left_semi"
                )
                existing_df = lookup_join(
                    existing_df, scratch.save(matched_hashes.distinct()), ["row_hash"]
                )
            event_log.write(
                missing_rows(batch_df, existing_df).withColumn(
                    "day", filing_day(event_date)
                ),
                batch_id,
            )

    process_available_batches(events_df, f"{folder}/checkpoint", process_batch)
    return event_log.read().drop("row_hash")


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the activity log and return the deduplicated events."""
    events = feeds.read_stream(spark, data_dir, "listen_events")
    return keep_unique_events(events, create_temp_folder(spark, "unique-events"))
