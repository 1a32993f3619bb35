"""Multidimensional aggregates of plays and listeners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.clock import (
    date_of,
    hour_of_day,
    month_start,
    format_month,
    zero_based_weekday,
)
from spinmart.models.events import FREE, PAID, plays, song_seconds
from spinmart.sources import feeds


def build_play_cube(events: DataFrame) -> DataFrame:
    """Build a cube of play metrics over month, level, gender and location.

    `rolled_up` is the grouping id bitmask: month = 8, level = 4, gender = 2, location = 1. Plays
    are pre-aggregated per listener so that far fewer rows are expanded into the 16 grouping sets.
    """
    user_dims = ("level", "gender", "location")
    per_listener = (
        plays(events)
        .groupBy(month_start("ts").alias("month"), *user_dims, "userid")
        .agg(F.count("*").alias("plays"), song_seconds())
        .withColumn("play_month", format_month(F.col("month")))
    )
    cube = per_listener.cube("play_month", *user_dims).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("plays").alias("plays"),
        F.count_distinct("userid").alias("listeners"),
        F.sum("song_seconds").alias("song_seconds"),
    )
    return cube.select(
        "rolled_up", "play_month", *user_dims, "plays", "listeners", "song_seconds"
    )


def count_plays_by_hour_of_week(events: DataFrame) -> DataFrame:
    """Count plays and listeners for all 168 hours of the week, zero-filling hours with no plays."""
    hourly_counts = (
        plays(events, "ts")
        .groupBy(
            zero_based_weekday(date_of("ts")).alias("weekday"),
            hour_of_day("ts").alias("hour"),
        )
        .agg(
            F.count("*").alias("plays"),
            F.count_if(F.col("level") == FREE).alias("free_plays"),
            F.count_if(F.col("level") == PAID).alias("paid_plays"),
            F.count_distinct("userid").alias("listeners"),
        )
    )
    hour_spine = events.sparkSession.range(0, 7 * 24, numPartitions=1).select(
        (F.col("id") / 24).cast("int").alias("weekday"),
        (F.col("id") % 24).cast("int").alias("hour"),
    )
    return hour_spine.join(hourly_counts, ["weekday", "hour"], "left").fillna(0)


def play_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the OLAP cube of plays and listeners."""
    return build_play_cube(feeds.listen_events(spark, data_dir))


def listening_by_hour_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report free and paid listening activity by weekday and hour."""
    return count_plays_by_hour_of_week(feeds.listen_events(spark, data_dir))
