"""Running totals in Spark's state store, with their changes upserted into Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.clock import (
    HOUR_MS,
    partition_month,
    floored_timestamp,
    timestamp_of,
)
from spinmart.functions.predicates import all_of, all_not_null
from spinmart.models.events import (
    SUBMIT_UPGRADE_PAGE,
    is_play,
    latest_level,
    is_page,
    plays,
    song_seconds,
)
from spinmart.operators.ranking import first_per_group
from spinmart.sources import feeds
from spinmart.storage.merge_table import MergeTable
from spinmart.storage.scratch import Scratch, create_temp_folder
from spinmart.streaming.batches import process_available_batches

BATCHES_PER_COMPACTION = 24

_USER_SCHEMA = """
    user_id bigint, level string, first_seen timestamp_ntz, last_seen timestamp_ntz, plays bigint,
    upgrades bigint, batch_id bigint, layer int"""
_BASE_LAYER = -1


def keep_hourly_plays(events: DataFrame, folder: str) -> DataFrame:
    """Maintain and return a table of play totals per hour and level in `folder`."""
    totals_df = (
        plays(events, "ts")
        .groupBy(
            floored_timestamp("ts", HOUR_MS).alias("hour_start"),
            F.coalesce("level", F.lit("unknown")).alias("level"),
        )
        .agg(F.count("*").alias("plays"), song_seconds())
    )
    month = partition_month(F.col("hour_start"))
    return _run_update_aggregation(
        totals_df, ["hour_start", "level"], "month", month, folder
    )


def keep_user_state(
    events: DataFrame, folder: str, batches_per_compaction: int = BATCHES_PER_COMPACTION
) -> DataFrame:
    """Maintain per-user totals in a table in `folder` and return the result of `read_user_state`.

    The level comes from the latest event time, so late data cannot revert it. Each batch writes
    only changed users to one delta layer of a ring buffer, and the batch that fills the buffer
    compacts it into a base layer. `batches_per_compaction` must not change for an existing table.
    """
    user_totals_df = (
        events.filter(all_not_null("userid", "ts"))
        .groupBy(F.col("userid").alias("user_id"))
        .agg(
            latest_level(),
            timestamp_of(F.min("ts")).alias("first_seen"),
            timestamp_of(F.max("ts")).alias("last_seen"),
            F.count_if(is_play()).alias("plays"),
            F.count_if(is_page(SUBMIT_UPGRADE_PAGE)).alias("upgrades"),
        )
    )
    spark = events.sparkSession
    table = _user_table(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        layer = batch_id % batches_per_compaction
        metadata_cols = {
            "batch_id": F.lit(batch_id).cast("bigint"),
            "layer": F.lit(layer),
        }
        table.replace(batch_df.withColumns(metadata_cols))
        if layer == batches_per_compaction - 1:
            compacted_df = _latest_users(table).withColumn("layer", F.lit(_BASE_LAYER))
            table.merge(f"batch-{batch_id}", [_BASE_LAYER], lambda _: compacted_df)

    process_available_batches(
        user_totals_df, f"{folder}/checkpoint", process_batch, mode="update"
    )
    return read_user_state(spark, folder)


def read_user_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest row per user, by batch ID, from the table written by `keep_user_state`."""
    return _latest_users(_user_table(spark, folder)).drop("batch_id", "layer")


def _user_table(spark: SparkSession, folder: str) -> MergeTable:
    return MergeTable(spark, f"{folder}/totals", _USER_SCHEMA, "layer")


def _latest_users(table: MergeTable) -> DataFrame:
    return first_per_group(table.read(), ["user_id"], [F.desc("batch_id")])


def _run_update_aggregation(
    totals_df: DataFrame,
    key_cols: Sequence[str],
    partition_col: str,
    partition_expr: Column,
    folder: str,
) -> DataFrame:
    """Run a streaming aggregation in update mode. `partition_expr` must have bounded cardinality."""
    spark = totals_df.sparkSession
    output_df = totals_df.withColumn(partition_col, partition_expr)
    schema = output_df.schema.toNullable().toDDL()
    table = MergeTable(spark, f"{folder}/totals", schema, partition_col)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark, "changes") as scratch:
            updates_df = scratch.save(batch_df)

            def upsert(existing_df: DataFrame) -> DataFrame:
                join_condition = all_of(
                    existing_df[name].eqNullSafe(updates_df[name]) for name in key_cols
                )
                return existing_df.join(
                    updates_df, join_condition, "left_anti"
                ).unionByName(updates_df)

            affected_partitions = [
                value
                for (value,) in updates_df.select(partition_col).distinct().collect()
            ]
            table.merge(f"batch-{batch_id}", affected_partitions, upsert)

    process_available_batches(
        output_df, f"{folder}/checkpoint", process_batch, mode="update"
    )
    return table.read().drop(partition_col)


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the activity log and return the final play counts per hour and level."""
    events = feeds.read_stream(spark, data_dir, "listen_events")
    return keep_hourly_plays(events, create_temp_folder(spark, "hourly-plays"))


def stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the activity log and return each user's final level and totals."""
    events = feeds.read_stream(spark, data_dir, "listen_events")
    return keep_user_state(events, create_temp_folder(spark, "user-state"))
