"""Operational metrics: peak concurrency and error rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.clock import SECOND_MS, date_of, period_index, timestamp_of
from spinmart.functions.predicates import all_not_null
from spinmart.models.events import is_play, plays
from spinmart.operators.frames import explode_variants
from spinmart.operators.ordered import with_running_total
from spinmart.sources import feeds
from spinmart.storage.scratch import materialize

FIRST_ERROR_STATUS = 400

# Cap on play length, in seconds, to prevent overflow. Exceeds the gap between any two timestamps.
_MAX_TIME_MS = 2e16

# The running total is computed in blocks of 2**16 seconds (about 18 hours).
_BLOCK_BITS = 16


def daily_peaks(events: DataFrame) -> DataFrame:
    """Return each day's peak concurrent plays and the first second at which the peak occurs.

    Start and end deltas are pre-aggregated per second before the shuffle, so the running total
    scales with the time range, not the play count. Out-of-range timestamps fall under a null date.
    """
    start = period_index("ts", SECOND_MS)
    end = start + F.ceil(F.least("length", F.lit(_MAX_TIME_MS)))
    deltas = (
        plays(events, "ts")
        .filter(F.col("length") > 0)
        .select(
            explode_variants(
                {"second": start, "change": 1}, {"second": end, "change": -1}
            )
        )
        .groupBy("second")
        .agg(
            F.sum("change").alias("net"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
    )
    deltas = materialize(deltas, "seconds")
    second = F.col("second")
    block = F.shiftright(second, _BLOCK_BITS)
    concurrency = with_running_total(deltas, [], block, [second], F.col("net"), "plays")
    epoch_ms = F.try_multiply(second, F.lit(SECOND_MS))
    return (
        concurrency.filter(F.col("starts") > 0)
        .groupBy(date_of(epoch_ms).alias("play_date"))
        .agg(
            F.max("plays").alias("peak_plays"),
            timestamp_of(F.max_by(epoch_ms, F.struct("plays", -second))).alias(
                "peak_at"
            ),
            F.sum("starts").alias("plays_started"),
        )
    )


def errors_by_platform(events: DataFrame) -> DataFrame:
    """Count daily requests and errors by platform (the user agent's first parenthesized token)."""
    parsed_platform = F.regexp_extract("useragent", r"\A[^(]*+\(([^;)]*+)[;)]", 1)
    platform = F.coalesce(F.nullif(parsed_platform, F.lit("")), F.lit("unknown"))
    is_error = F.col("status") >= FIRST_ERROR_STATUS
    return (
        events.filter(all_not_null("ts"))
        .groupBy(date_of("ts").alias("event_date"), platform.alias("platform"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_play()).alias("plays"),
            F.count_if(is_error).alias("errors"),
            (F.count_if(is_error) / F.count("*")).alias("error_rate"),
            F.count_distinct(F.when(is_error, F.col("userid"))).alias("affected_users"),
        )
    )


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily peak concurrent plays for capacity planning."""
    return daily_peaks(feeds.listen_events(spark, data_dir))


def platform_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily traffic and error rates by client platform."""
    return errors_by_platform(feeds.listen_events(spark, data_dir))
