"""Daily play totals per artist, updated incrementally one batch at a time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.clock import date_of, filing_day
from spinmart.models.events import plays, song_seconds
from spinmart.sources import feeds
from spinmart.storage.merge_table import MergeTable
from spinmart.storage.scratch import Scratch, create_temp_folder

_SCHEMA = """
    play_date date, artist string, plays bigint, song_seconds double, deliveries int,
    last_arrived_at timestamp_ntz, day date"""


def totals_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the daily totals table at `path`, partitioned by day."""
    return MergeTable(spark, path, _SCHEMA, "day")


def apply_deliveries(
    totals: MergeTable, events: DataFrame, batch_id_col: Column
) -> None:
    """Merge the batches in `events` into the totals table in batch ID order.

    `batch_id_col` assigns each event to a batch. Each batch must be complete, because a batch ID
    that has already been merged is skipped. The events are read once, regardless of batch count.
    """
    increments = (
        plays(events, "ts", "artist")
        .withColumn("delivery", batch_id_col.cast("string"))
        .groupBy("delivery", date_of("ts").alias("play_date"), "artist")
        .agg(
            F.count("*").alias("plays"),
            song_seconds(),
            F.lit(1).alias("deliveries"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .withColumn("day", filing_day(F.col("play_date")))
    )
    with Scratch(events.sparkSession, "deliveries") as scratch:
        increments = scratch.save(increments.sortWithinPartitions("delivery"))
        days_by_batch = (
            increments.groupBy("delivery").agg(F.collect_set("day")).collect()
        )
        for batch_id, days in sorted(days_by_batch):
            _merge_delivery(
                totals,
                batch_id,
                days,
                increments.filter(F.col("delivery") == batch_id).drop("delivery"),
            )


def _merge_delivery(
    totals: MergeTable, batch_id: str, days: Sequence[date], increments: DataFrame
) -> None:
    def add_increments(existing: DataFrame) -> DataFrame:
        return (
            existing.unionByName(increments)
            .groupBy("day", "play_date", "artist")
            .agg(
                F.sum("plays").alias("plays"),
                F.sum("song_seconds").alias("song_seconds"),
                F.sum("deliveries").cast("int").alias("deliveries"),
                F.max("last_arrived_at").alias("last_arrived_at"),
            )
        )

    totals.merge(batch_id, days, add_increments)


def daily_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the daily totals from the activity log, batched by arrival month."""
    totals = totals_table(spark, create_temp_folder(spark, "daily-totals"))
    arrival_month = F.trunc(F.col("arrived_at").cast("date"), "month")
    apply_deliveries(totals, feeds.listen_events(spark, data_dir), arrival_month)
    return totals.read().drop("day")
