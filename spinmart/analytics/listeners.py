"""Per-listener and per-session summaries.

Window functions run over each user's active days rather than raw events, so window partition size
is bounded by the date range even for the most active users.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spinmart.functions.clock import date_of, timestamp_of
from spinmart.functions.predicates import all_not_null
from spinmart.models.events import is_play, plays, song_seconds
from spinmart.operators.ranking import first_per_group
from spinmart.sources import feeds


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return each session's user, start and end times, activity counts and entry and exit pages."""
    sort_key = F.struct("ts", "iteminsession", "page")
    return (
        events.filter(all_not_null("sessionid", "ts"))
        .groupBy(F.col("sessionid").alias("session_id"))
        .agg(
            F.min("userid").alias("user_id"),
            timestamp_of(F.min("ts")).alias("started_at"),
            timestamp_of(F.max("ts")).alias("ended_at"),
            F.count("*").alias("row_count"),
            F.count_if(is_play()).alias("plays"),
            F.count_distinct(F.when(is_play(), F.col("artist"))).alias("artists"),
            F.min(sort_key)["page"].alias("entry_page"),
            F.max(sort_key)["page"].alias("exit_page"),
        )
    )


def summarize_listeners(events: DataFrame) -> DataFrame:
    """Return each listener's totals, longest streak of consecutive active days and top artist."""
    play_events = plays(events, "userid", "ts").withColumnRenamed("userid", "user_id")
    daily_totals = play_events.groupBy("user_id", date_of("ts").alias("day")).agg(
        F.count("*").alias("plays"), song_seconds()
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    is_consecutive = F.datediff("day", F.lag("day").over(user_window)).eqNullSafe(1)
    streak = F.datediff("day", F.max("streak_start").over(user_window)) + 1
    totals = (
        daily_totals.withColumn("streak_start", F.when(~is_consecutive, F.col("day")))
        .withColumn("streak", streak)
        .groupBy("user_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("song_seconds").alias("song_seconds"),
            F.count("*").cast("int").alias("active_days"),
            F.max("streak").alias("longest_streak"),
        )
    )

    artist_counts = (
        play_events.filter(all_not_null("artist")).groupBy("user_id", "artist").count()
    )
    top_artists = first_per_group(
        artist_counts, ["user_id"], [F.desc("count"), "artist"]
    )
    return totals.join(
        top_artists.toDF("user_id", "top_artist", "top_artist_plays"), "user_id", "left"
    ).fillna({"top_artist_plays": 0})


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session in the activity log."""
    return summarize_sessions(feeds.listen_events(spark, data_dir))


def user_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's listening activity."""
    return summarize_listeners(feeds.listen_events(spark, data_dir))
