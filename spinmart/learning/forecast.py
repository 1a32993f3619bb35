"""A seasonal forecast of plays per hour."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spinmart.functions.clock import (
    HOUR_MS,
    date_of,
    hour_of_day,
    is_weekend,
    midnight_ms,
    period_index,
    timestamp_of,
)
from spinmart.models.events import FREE, PAID, has_known_level, plays
from spinmart.sources import feeds

RECENT_HOURS = 14 * 24


def forecast_plays(
    events: DataFrame, train_start: date, start: date, end: date
) -> DataFrame:
    """Forecast hourly plays per level for `[start, end)`, training on `[train_start, start)`.

    The forecast is the mean of the last two training weeks, scaled by a seasonal index per hour
    of day and weekday/weekend over the full training period. Hours without plays count as zero.
    """
    first_hour, split_hour, end_hour = (
        midnight_ms(day) // HOUR_MS for day in (train_start, start, end)
    )
    hourly_counts = (
        plays(events)
        .filter(
            has_known_level()
            & F.col("ts").between(first_hour * HOUR_MS, end_hour * HOUR_MS - 1)
        )
        .groupBy("level", period_index("ts", HOUR_MS).alias("hour"))
        .agg(F.count("*").alias("actual_plays"))
    )
    time_spine = events.sparkSession.range(
        first_hour, end_hour, numPartitions=1
    ).select(F.explode(F.lit([FREE, PAID])).alias("level"), F.col("id").alias("hour"))

    hour = F.col("hour")
    ms = hour * HOUR_MS
    train_plays = F.when(hour < split_hour, F.col("actual_plays"))
    level_window = Window.partitionBy("level")
    seasonal_window = Window.partitionBy(
        "level", is_weekend(date_of(ms)), hour_of_day(ms)
    )
    recent_mean = F.avg(F.when(hour >= split_hour - RECENT_HOURS, train_plays)).over(
        level_window
    )
    seasonal_index = F.try_divide(
        F.avg(train_plays).over(seasonal_window), F.avg(train_plays).over(level_window)
    )
    return (
        time_spine.join(hourly_counts, ["level", "hour"], "left")
        .fillna({"actual_plays": 0})
        .withColumn(
            "forecast_plays", F.coalesce(recent_mean * seasonal_index, F.lit(0.0))
        )
        .filter(hour >= split_hour)
        .select(
            "level",
            timestamp_of(ms).alias("hour_start"),
            "actual_plays",
            "forecast_plays",
        )
    )


def play_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last two weeks of January 2019, to size hourly loads and detect missing data."""
    events = feeds.listen_events(spark, data_dir)
    return forecast_plays(
        events, date(2018, 11, 1), date(2019, 1, 18), date(2019, 2, 1)
    )
