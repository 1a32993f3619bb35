"""Approximate aggregates using mergeable sketches, with bounded memory regardless of group size.

Distinct listener counts use theta sketches, which are exact for small groups, support
intersection, and are insensitive to row order and duplicates.

Each task emits one partial sketch per group. These are merged in two stages so that a single task
does not receive all the sketches for a hot key.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.clock import (
    date_of,
    partition_month,
    month_start,
    format_month,
    week_of,
)
from spinmart.functions.predicates import all_not_null
from spinmart.models.events import plays
from spinmart.operators.frames import explode_variants
from spinmart.sources import feeds
from spinmart.storage.merge_table import MergeTable
from spinmart.storage.partitions import get_partition_dates
from spinmart.storage.scratch import Scratch, create_temp_folder

# Each sketch retains 2**14 hashes (128 KB), giving a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Counters in the heavy-hitter sketch. Each count's error is under 0.01% of total plays.
SONG_COUNTERS = 40_000

_MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    return (F.spark_partition_id() % _MERGE_BUCKETS).alias("branch")


def _build_user_sketches(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the row count (`rows`) and a theta sketch of user ids (`users`) for each group."""
    bucketed = events.select(*keys, _merge_bucket(), "userid")
    key_cols = bucketed.columns[: len(keys)]
    return (
        bucketed.groupBy(*key_cols, "branch")
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg("userid", SKETCH_BITS).alias("users"),
        )
        .groupBy(*key_cols)
        .agg(
            F.sum("rows").alias("rows"),
            F.theta_union_agg("users", SKETCH_BITS).alias("users"),
        )
    )


def estimate_monthly_artist_listeners(events: DataFrame) -> DataFrame:
    """Return exact play counts and approximate distinct listeners per artist and month."""
    play_events = plays(events, "artist", "userid", "ts")
    return _build_user_sketches(
        play_events, "artist", month_start("ts").alias("month")
    ).select(
        "artist",
        format_month(F.col("month")).alias("play_month"),
        F.col("rows").alias("plays"),
        F.theta_sketch_estimate("users").alias("listeners"),
    )


def get_daily_sketch_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the table at `path` that stores one active-user sketch per day."""
    return MergeTable(spark, path, "day date, users binary, month date", "month")


def merge_daily_sketches(
    sketch_table: MergeTable, events: DataFrame, batch_id: str
) -> None:
    """Merge a batch of events into the daily sketches. Safe for late and duplicate rows."""
    daily_sketches = _build_user_sketches(
        events.filter(all_not_null("userid", "ts")), date_of("ts").alias("day")
    )
    updates = daily_sketches.select(
        "day", "users", partition_month(F.col("day")).alias("month")
    )
    sketch_union = F.theta_union_agg("users", SKETCH_BITS).alias("users")
    with Scratch(events.sparkSession, "sketches") as scratch:
        updates = scratch.save(updates)
        sketch_table.merge(
            batch_id,
            get_partition_dates(updates, F.col("month")),
            lambda existing: existing.unionByName(updates)
            .groupBy("day", "month")
            .agg(sketch_union),
        )


def roll_up_users(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into daily, weekly, monthly and all-time active user estimates."""
    day = F.col("day")
    periods = explode_variants(
        {"grain": "day", "period": day},
        {"grain": "week", "period": F.trunc(day, "week")},
        {"grain": "month", "period": F.trunc(day, "month")},
        {"grain": "all", "period": None},
    )
    return (
        sketches.select(periods, day, "users")
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min(day)).alias("period_start"),
            F.count("*").cast("int").alias("active_days"),
            F.theta_sketch_estimate(F.theta_union_agg("users", SKETCH_BITS)).alias(
                "users"
            ),
        )
        .drop("period")
    )


def estimate_session_length_quantiles(events: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 session length by session start week."""
    sessions = (
        events.filter(all_not_null("sessionid") & (F.col("ts") > 0))
        .groupBy("sessionid")
        .agg(
            week_of(F.min("ts")).alias("week_start"),
            (F.max("ts") - F.min("ts")).alias("ms"),
        )
    )
    quantiles = F.percentile_approx("ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return sessions.groupBy("week_start").agg(
        F.count("*").alias("sessions"),
        *(
            quantiles[i].alias(name)
            for i, name in enumerate(("p50_ms", "p90_ms", "p99_ms"))
        ),
    )


def find_heavy_hitter_songs(events: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find songs estimated to have at least `min_share` of plays, in one pass and fixed memory."""
    # The sketch takes a single string. Length-prefix the title so the composite key is unambiguous.
    song_key = F.concat_ws(":", F.length("song"), F.concat("song", "artist"))
    merged_sketch = F.expr(f"approx_top_k_combine(counters, {SONG_COUNTERS})")
    global_sketch = (
        plays(events, "song", "artist")
        .select(song_key.alias("pair"), _merge_bucket())
        .groupBy("branch")
        .agg(
            F.expr(f"approx_top_k_accumulate(pair, {SONG_COUNTERS})").alias("counters"),
            F.count("*").alias("plays"),
        )
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("counters"), F.sum("plays").alias("total_plays"))
    )
    max_heavy_hitters = F.lit(min(int(1 / min_share) + 1, SONG_COUNTERS))
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("counters"), max_heavy_hitters
    )
    length_prefix = F.substring_index("item", ":", 1)
    title_and_artist = F.substr("item", F.length(length_prefix) + 2)
    title_length = length_prefix.cast("int")
    return (
        global_sketch.select(F.inline(top_k), "total_plays")
        .filter(F.col("count") >= F.col("total_plays") * min_share)
        .select(
            F.left(title_and_artist, title_length).alias("song"),
            F.substr(title_and_artist, title_length + 1).alias("artist"),
            F.col("count").alias("plays"),
            "total_plays",
        )
    )


def estimate_audience_overlaps(events: DataFrame, top_n: int = 50) -> DataFrame:
    """Estimate shared listeners for each pair of the `top_n` most played artists.

    Intersects per-artist sketches to avoid a self-join on listeners.
    """
    play_events = plays(events, "artist", "userid")
    top_artists = (
        play_events.groupBy("artist")
        .count()
        .orderBy(F.desc("count"), "artist")
        .limit(top_n)
    )
    sketches = _build_user_sketches(
        play_events.join(F.broadcast(top_artists), "artist", "left_semi"), "artist"
    )
    audiences = sketches.agg(
        F.array_sort(F.collect_list(F.struct("artist", "users"))).alias("all")
    )

    def estimate_overlap(a: Column, b: Column) -> Column:
        shared = F.theta_sketch_estimate(F.theta_intersection(a.users, b.users))
        return F.struct(
            a.artist.alias("artist_a"),
            b.artist.alias("artist_b"),
            shared.alias("shared_listeners"),
        )

    def estimate_subsequent_overlaps(a: Column, index: Column) -> Column:
        return F.transform(
            F.slice("all", index + 2, top_n), lambda b: estimate_overlap(a, b)
        )

    return audiences.select(
        F.inline(F.flatten(F.transform("all", estimate_subsequent_overlaps)))
    )


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's distinct listeners per month."""
    return estimate_monthly_artist_listeners(feeds.listen_events(spark, data_dir))


def approx_active_user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches and roll them up to longer periods without rescanning the log."""
    sketch_table = get_daily_sketch_table(
        spark, create_temp_folder(spark, "daily-users")
    )
    merge_daily_sketches(
        sketch_table, feeds.listen_events(spark, data_dir), "whole-log"
    )
    return roll_up_users(sketch_table.read())


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly p50, p90 and p99 session length."""
    return estimate_session_length_quantiles(feeds.listen_events(spark, data_dir))


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter songs that skew the fact table join."""
    return find_heavy_hitter_songs(feeds.listen_events(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise audience overlap among the 50 most played artists."""
    return estimate_audience_overlaps(feeds.listen_events(spark, data_dir))
