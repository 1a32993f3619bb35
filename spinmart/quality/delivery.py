"""Delivery quality reports for the activity log: late, missing and duplicate events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.clock import DAY_MS, HOUR_MS, date_of, epoch_ms
from spinmart.functions.predicates import all_not_null
from spinmart.operators.ordered import lower_median
from spinmart.sources import feeds

# Sentinel for a day or delay that overflows its type.
_MAX_LONG = 2**63 - 1

_BLOCK_BITS = 5
_BLOCK_SIZE = 1 << _BLOCK_BITS


def arrival_delays(events: DataFrame) -> DataFrame:
    """Compute ingestion latency statistics per event date.

    Includes every row with a non-null `ts`. Out-of-range timestamps are grouped under a null
    `event_date`.
    """
    delay = F.col("delay")
    latency_ms = F.try_subtract(epoch_ms(F.col("arrived_at")), "ts")
    delays = events.filter(all_not_null("ts")).select(
        F.coalesce(F.unix_date(date_of("ts")), F.lit(_MAX_LONG)).alias("day"),
        F.when(
            all_not_null("arrived_at"), F.coalesce(latency_ms, F.lit(_MAX_LONG))
        ).alias("delay"),
    )
    counts = delays.groupBy("day").agg(
        F.count("*").alias("row_count"),
        F.count_if(delay < 0).alias("early_rows"),
        F.count_if(delay > HOUR_MS).alias("late_hour_rows"),
        F.count_if(delay > DAY_MS).alias("late_day_rows"),
        F.max(delay).alias("max_delay_ms"),
    )
    medians = lower_median(delays, ["day"], "delay", "median_delay_ms")
    event_date = F.date_from_unix_date(F.col("day").try_cast("int")).alias("event_date")
    return counts.join(medians, "day").select(
        event_date, *counts.columns[1:], "median_delay_ms"
    )


def find_incomplete_sessions(events: DataFrame) -> DataFrame:
    """Find sessions with missing or duplicate item numbers between 0 and the session's maximum.

    Item numbers are aggregated into 32-bit bitmaps, avoiding a sort regardless of session length.
    The last item in a block also emits a placeholder for the next block, so a gap is detected even
    if that entire block is missing.
    """
    item = F.col("iteminsession")
    bitmap = F.col("bits")
    bit_offset = (item % _BLOCK_SIZE).cast("int")
    block_offsets = F.sequence(F.lit(0), (bit_offset == _BLOCK_SIZE - 1).cast("int"))
    is_source_row = F.col("step") == 0
    bitmask = F.call_function("shiftleft", is_source_row.cast("bigint"), bit_offset)
    blocks = (
        events.filter(all_not_null("sessionid") & (item >= 0))
        .select(
            F.col("sessionid").alias("session_id"),
            item,
            F.explode(block_offsets).alias("step"),
        )
        .groupBy(
            "session_id",
            (F.shiftright(item, _BLOCK_BITS) + F.col("step")).alias("block"),
        )
        .agg(
            F.bit_or(bitmask).alias("bits"),
            F.count_if(is_source_row).alias("rows"),
            F.max(item).alias("last"),
        )
    )

    gap_offset = F.bit_count(bitmap.bitwiseAND(F.bitwise_not(bitmap + 1)))
    gap_item = F.try_add(F.try_multiply("block", F.lit(_BLOCK_SIZE)), gap_offset)
    earliest_gap = F.min(F.when(gap_offset < _BLOCK_SIZE, gap_item))
    first_missing = F.when(F.min("block") > 0, 0).otherwise(earliest_gap)
    last_item = F.max("last")
    distinct_count = F.sum(F.bit_count(bitmap))
    return (
        blocks.groupBy("session_id")
        .agg(
            last_item.alias("last_item"),
            (last_item - distinct_count + 1).alias("missing_items"),
            F.when(first_missing < last_item, first_missing).alias("first_missing"),
            (F.sum("rows") - distinct_count).alias("extra_rows"),
        )
        .filter((F.col("missing_items") > 0) | (F.col("extra_rows") > 0))
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion latency, to decide how long to wait for late-arriving events."""
    return arrival_delays(feeds.listen_events(spark, data_dir))


def session_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing and duplicate events from the item numbers within each session."""
    return find_incomplete_sessions(feeds.listen_events(spark, data_dir))
