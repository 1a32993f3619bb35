"""Rankings of songs and artists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.clock import week_of
from spinmart.models.events import plays
from spinmart.models.matching import RECORD_FIELDS, MatchRule, match_songs
from spinmart.operators.joins import lookup_join
from spinmart.operators.ranking import top_per_group
from spinmart.sources import feeds
from spinmart.storage.scratch import materialize


def build_weekly_chart(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's most played songs with their overall rank in the previous week.

    To avoid fully sorting each week, the previous rank is computed by counting the songs that
    ranked at least as high. Distinct listeners are counted only for charted songs.
    """
    chart_keys = ["week_start", "song", "artist"]
    play_events = plays(events, "ts", "song", "artist").withColumn(
        "week_start", week_of("ts")
    )
    counts = materialize(
        play_events.groupBy(*chart_keys).agg(F.count("*").alias("plays")),
        "weekly-plays",
    )
    order_by = [F.desc("plays"), "song", "artist"]
    chart = materialize(
        top_per_group(counts, chart_keys[:1], order_by, top_n, "chart_rank"), "chart"
    )

    listeners = (
        lookup_join(play_events, chart.select(*chart_keys), chart_keys)
        .groupBy(*chart_keys)
        .agg(F.count_distinct("userid").alias("listeners"))
    )

    sort_key = F.struct((-F.col("plays")).alias("fewer_plays"), "song", "artist")
    prev_counts = counts.withColumn("week_start", F.date_add("week_start", 7))
    charted_prev_counts = lookup_join(
        prev_counts, chart.select(*chart_keys), chart_keys
    )
    prev_sort_keys = materialize(
        charted_prev_counts.select("week_start", sort_key.alias("mark")), "chart-marks"
    )
    prev_ranks = (
        lookup_join(prev_counts, prev_sort_keys, ["week_start"])
        .filter(sort_key <= F.col("mark"))
        .groupBy("week_start", "mark.song", "mark.artist")
        .agg(F.count("*").alias("previous_rank"))
    )
    return (
        chart.join(listeners, chart_keys)
        .join(prev_ranks, chart_keys, "left")
        .select(
            "week_start",
            "chart_rank",
            "song",
            "artist",
            "plays",
            "listeners",
            "previous_rank",
        )
    )


def rank_artists_by_location(
    events: DataFrame, records: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the most played catalog artists for each listener location.

    A play counts once per distinct artist id among its exactly matching catalog records.
    """
    song_artists = (
        records.filter(F.col("artist_id") != "")
        .select(*RECORD_FIELDS, "artist_id")
        .distinct()
    )
    plays_with_location = plays(events).filter(F.col("location") != "")
    totals = (
        match_songs(
            plays_with_location, song_artists, MatchRule.EXACT, "inner", ["artist_id"]
        )
        .groupBy("location", "artist_id", "artist", "userid")
        .count()
        .groupBy("location", "artist_id")
        .agg(
            F.min("artist").alias("artist_name"),
            F.sum("count").alias("plays"),
            F.count_distinct("userid").alias("listeners"),
        )
    )
    order_by = [F.desc("plays"), "artist_id"]
    return top_per_group(totals, ["location"], order_by, top_n, "artist_rank").select(
        "location", "artist_rank", "artist_id", "artist_name", "plays", "listeners"
    )


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most played songs of each week."""
    return build_weekly_chart(feeds.listen_events(spark, data_dir))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most played catalog artists in each listener location."""
    return rank_artists_by_location(
        feeds.listen_events(spark, data_dir), feeds.song_records(spark, data_dir)
    )
