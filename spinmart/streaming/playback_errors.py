"""Join errors to the plays shortly before them, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.clock import (
    MINUTE_MS,
    date_of,
    filing_day,
    period_index,
    timestamp_of,
)
from spinmart.functions.predicates import all_not_null
from spinmart.models.events import ERROR_PAGE, is_play, is_page
from spinmart.operators.joins import lookup_join
from spinmart.sources import feeds
from spinmart.storage import files
from spinmart.storage.partitions import get_partition_dates, overwrite_partitions
from spinmart.storage.scratch import Scratch, create_temp_folder
from spinmart.streaming.batches import DailyLog, expand_dates, process_available_batches

LOOK_BACK_MS = 5 * MINUTE_MS

_LINK_SCHEMA = """
    session_id bigint, error_at timestamp_ntz, status bigint, played_at timestamp_ntz,
    song string, artist string"""


def keep_error_links(events: DataFrame, folder: str) -> DataFrame:
    """Maintain and return a table in `folder` linking errors to plays in the prior five minutes.

    Each link is appended by the batch that contains the later-arriving of its two events.
    """
    spark = events.sparkSession
    links_path = f"{folder}/links"
    plays_and_errors_df = events.filter(
        all_not_null("sessionid", "ts") & (is_play() | is_page(ERROR_PAGE))
    ).select("sessionid", "ts", "page", "status", "song", "artist")
    event_log = DailyLog(spark, f"{folder}/events", plays_and_errors_df.schema.toDDL())
    files.make_folder(spark, links_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_date = date_of("ts")
        history_df = event_log.before(
            batch_id,
            expand_dates(get_partition_dates(batch_df, event_date), before=1, after=1),
        )
        combined_df = history_df.withColumn("is_new", F.lit(False)).union(
            batch_df.select("*", F.lit(True))
        )
        with Scratch(spark, "errors") as scratch:
            # Errors are rare. Materialize them so the planner sees their size and avoids shuffling plays.
            links_df = _join_errors_to_plays(
                combined_df, scratch.save(combined_df.filter(is_page(ERROR_PAGE)))
            )
            output_df = links_df.hint("rebalance").withColumn(
                "batch_id", F.lit(batch_id)
            )
            overwrite_partitions(output_df, links_path, "batch_id")
        event_log.write(batch_df.withColumn("day", filing_day(event_date)), batch_id)

    process_available_batches(
        plays_and_errors_df, f"{folder}/checkpoint", process_batch
    )
    return spark.read.schema(_LINK_SCHEMA).parquet(links_path).drop("batch_id")


def _join_errors_to_plays(events: DataFrame, errors_df: DataFrame) -> DataFrame:
    """Join on session and five-minute bucket, so long sessions compare only nearby events."""
    time_bucket = period_index("ts", LOOK_BACK_MS)
    plays_df = events.filter(is_play()).drop("status").withColumn("period", time_bucket)
    errors_df = errors_df.select(
        "sessionid",
        F.explode(F.array(time_bucket - 1, time_bucket)).alias("period"),
        F.col("ts").alias("error_ts"),
        "status",
        F.col("is_new").alias("is_new_error"),
    )
    return (
        lookup_join(plays_df, errors_df, ["sessionid", "period"], repeats=True)
        .filter(F.col("is_new") | F.col("is_new_error"))
        .filter((F.col("error_ts") - F.col("ts")).between(0, LOOK_BACK_MS))
        .select(
            F.col("sessionid").alias("session_id"),
            timestamp_of("error_ts").alias("error_at"),
            "status",
            timestamp_of("ts").alias("played_at"),
            "song",
            "artist",
        )
    )


def stream_errors_after_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the activity log and return each error with the plays shortly before it."""
    events = feeds.read_stream(spark, data_dir, "listen_events")
    return keep_error_links(events, create_temp_folder(spark, "error-links"))
