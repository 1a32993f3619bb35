"""The most played songs of sliding 24-hour windows that start every six hours."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spinmart.functions.clock import (
    DAY_MS,
    HOUR_MS,
    date_of,
    filing_day,
    period_index,
    timestamp_of,
)
from spinmart.models.events import plays
from spinmart.operators.frames import explode_variants
from spinmart.operators.ranking import top_per_group
from spinmart.sources import feeds
from spinmart.storage import files
from spinmart.storage.partitions import (
    get_partition_dates,
    repartition_for_write,
    overwrite_partitions,
)
from spinmart.storage.scratch import Scratch, create_temp_folder
from spinmart.streaming.batches import DailyLog, expand_dates, process_available_batches

SLOT_MS = 6 * HOUR_MS
SLOTS_PER_WINDOW = DAY_MS // SLOT_MS

_COUNTS_SCHEMA = "slot bigint, song string, artist string, count bigint"
_RANKING_SCHEMA = "window_start timestamp_ntz, trend_rank int, song string, artist string, plays bigint"


def keep_trending_songs(events: DataFrame, folder: str, places: int = 5) -> DataFrame:
    """Maintain a table of each window's top songs in `folder`, and return that table.

    Plays are aggregated once per six-hour slot. Each micro-batch uses those counts to recompute
    the rankings of the day partitions whose windows it affects.
    """
    spark = events.sparkSession
    ranking_path = f"{folder}/ranking"
    counts_log = DailyLog(spark, f"{folder}/counts", _COUNTS_SCHEMA)
    files.make_folder(spark, ranking_path)
    slot_day = date_of(F.try_multiply("slot", F.lit(SLOT_MS)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark, "slot-counts") as scratch:
            batch_counts = scratch.save(
                batch_df.groupBy("slot", "song", "artist").count()
            )
            counts_log.write(
                batch_counts.withColumn("day", filing_day(slot_day)), batch_id
            )

            window_days = expand_dates(
                get_partition_dates(batch_counts, slot_day), before=1, after=0
            )
            prior_counts = counts_log.before(
                batch_id, expand_dates(window_days, before=0, after=1)
            )
            prior_counts = prior_counts.groupBy("slot", "song", "artist").agg(
                F.sum("count").alias("count")
            )
            ranked_df = _rank_windows(batch_counts.unionByName(prior_counts), places)
            affected_df = ranked_df.filter(F.col("day").isin(window_days))
            overwrite_partitions(
                repartition_for_write(affected_df, "day"), ranking_path, "day"
            )

    plays_df = plays(events, "ts", "song", "artist")
    slot_plays_df = plays_df.select(
        period_index("ts", SLOT_MS).alias("slot"), "song", "artist"
    )
    process_available_batches(slot_plays_df, f"{folder}/checkpoint", process_batch)
    return spark.read.schema(_RANKING_SCHEMA).parquet(ranking_path).drop("day")


def _window_totals(slot_counts: DataFrame) -> DataFrame:
    """Sum each song's `plays` for every window it appears in; `slot` is the window's first slot.

    The counts are shuffled once, by song, and each window is summed forward from its earliest
    count row. A song has only one or two rows per slot, however often it is played.
    """
    song_window = Window.partitionBy("song", "artist").orderBy("slot")
    forward_sums = {
        f"_plays_{offset}": F.sum("count").over(song_window.rangeBetween(0, offset))
        for offset in range(SLOTS_PER_WINDOW)
    }
    summed_df = slot_counts.withColumns(
        {**forward_sums, "_previous": F.lag("slot").over(song_window)}
    )
    windows = (
        {"slot": F.col("slot") + offset - (SLOTS_PER_WINDOW - 1), "plays": F.col(name)}
        for offset, name in enumerate(forward_sums)
    )
    totals_df = summed_df.select(
        "song", "artist", "_previous", explode_variants(*windows)
    )
    is_earliest = F.isnull("_previous") | (F.col("_previous") < F.col("slot"))
    return totals_df.filter(is_earliest).drop("_previous")


def _rank_windows(slot_counts: DataFrame, places: int) -> DataFrame:
    totals_df = _window_totals(slot_counts)
    window_start = timestamp_of(F.try_multiply("slot", F.lit(SLOT_MS)))
    order_by = [F.desc("plays"), "song", "artist"]
    top_songs_df = top_per_group(totals_df, ["slot"], order_by, places, "trend_rank")
    return top_songs_df.withColumns(
        {"window_start": window_start, "day": filing_day(window_start)}
    ).drop("slot")


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the activity log and return the five most played songs of every window."""
    events = feeds.read_stream(spark, data_dir, "listen_events")
    return keep_trending_songs(events, create_temp_folder(spark, "trending"))
