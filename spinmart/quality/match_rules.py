"""Comparison of song matching rules by unmatched plays and join fan-out."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spinmart.functions.aggregates import sum_if
from spinmart.functions.clock import date_of
from spinmart.functions.predicates import all_not_null
from spinmart.models.events import plays
from spinmart.models.matching import (
    EVENT_FIELDS,
    RECORD_FIELDS,
    MatchRule,
    build_join_keys,
)
from spinmart.operators.frames import explode_variants, union_all
from spinmart.operators.joins import ROWS_PER_SALT, salted_join
from spinmart.sources import feeds

_ROUNDED_KEY = ["_title", "_artist", "_seconds"]

# Caps the size of the broadcast hot key list. Any song outside the list accounts for less than
# 1 / _MAX_HOT_KEYS of all plays and is matched without salting.
_MAX_HOT_KEYS = 10_000


def compare_rules(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Count the plays matching zero, one or multiple song records, per rule and day.

    Both sides are pre-aggregated, so play-record pairs are never materialized and a hot key
    reduces to one row per day. Each row gets a match count column per rule, and is unpivoted to
    one row per rule only for the final aggregation.
    """
    matched_df = _with_title_matches(
        _count_exact_and_rounded_matches(plays(events), song_records), song_records
    )
    by_rule = explode_variants(
        *(
            {"match_rule": rule.value, "matches": F.col(rule.value)}
            for rule in MatchRule
        )
    )
    match_count = F.coalesce("matches", F.lit(0))
    return (
        matched_df.select(by_rule, "play_date", "count")
        .groupBy("match_rule", "play_date")
        .agg(
            F.sum("count").alias("plays"),
            sum_if("count", match_count == 0).alias("unmatched"),
            sum_if("count", match_count == 1).alias("matched_once"),
            sum_if("count", match_count > 1).alias("matched_many"),
            F.sum(F.col("count") * match_count).alias("pairs"),
        )
        .withColumn(
            "play_date", F.coalesce(F.col("play_date").cast("string"), F.lit("unknown"))
        )
    )


def _count_exact_and_rounded_matches(
    plays_df: DataFrame, song_records: DataFrame
) -> DataFrame:
    """Return daily play counts with exact and rounded match counts (null if unmatched).

    Equal lengths round to the same value, so one shuffle of both sides on the rounded key covers
    both rules.
    """
    daily_df = plays_df.groupBy(date_of("ts").alias("play_date"), *EVENT_FIELDS).count()
    play_counts = daily_df.select(
        *_build_all_join_keys(daily_df, EVENT_FIELDS), "play_date", "count"
    )
    record_counts = (
        song_records.filter(all_not_null(*RECORD_FIELDS))
        .groupBy(*RECORD_FIELDS)
        .agg(F.count("*").alias("records"))
        .select(*_build_all_join_keys(song_records, RECORD_FIELDS), "records")
    )
    window = Window.partitionBy(*_ROUNDED_KEY, "_salt").orderBy("_length")
    exact_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    rounded_window = window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    matched_df = _with_salt(union_all([play_counts, record_counts]), plays_df).select(
        "_title",
        "play_date",
        "count",
        F.sum("records").over(exact_window).alias(MatchRule.EXACT.value),
        F.sum("records").over(rounded_window).alias(MatchRule.ROUNDED.value),
    )
    return matched_df.filter(all_not_null("count"))


def _with_salt(combined_df: DataFrame, plays_df: DataFrame) -> DataFrame:
    """Add `_salt` to spread a hot key's plays across buckets and replicate its records to each.

    Daily aggregation does not reduce skew when a song's plays all differ slightly in length. Hot
    keys are identified by hash; a collision is harmless and only salts the other song as well.
    """
    song_hash = F.hash(*_ROUNDED_KEY).alias("_song")
    hot_keys = (
        plays_df.select(*_build_all_join_keys(plays_df, EVENT_FIELDS))
        .groupBy(song_hash)
        .agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), "_song")
        .limit(_MAX_HOT_KEYS)
    )
    joined_df = combined_df.select("*", song_hash).join(
        F.broadcast(hot_keys), "_song", "left"
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    play_salt = F.array(F.pmod(F.xxhash64("_length", "play_date"), num_salts))
    all_salts = F.sequence(F.lit(0), num_salts - 1)
    return joined_df.withColumn(
        "_salt",
        F.explode(F.when(all_not_null("count"), play_salt).otherwise(all_salts)),
    )


def _with_title_matches(play_counts: DataFrame, song_records: DataFrame) -> DataFrame:
    """Add the title match count (null if unmatched). Any number of artists may share a title."""
    titles = song_records.withColumns(
        build_join_keys(song_records, RECORD_FIELDS, MatchRule.TITLE)
    )
    title_counts = titles.groupBy("_title").agg(
        F.count("*").alias(MatchRule.TITLE.value)
    )
    return salted_join(play_counts, title_counts, ["_title"], "left")


def _build_all_join_keys(df: DataFrame, fields: Sequence[str]) -> list[Column]:
    rounded_length = build_join_keys(df, fields, MatchRule.ROUNDED)["_length"]
    keys = {**build_join_keys(df, fields, MatchRule.EXACT), "_seconds": rounded_length}
    return [key.alias(name) for name, key in keys.items()]


def join_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the title, exact and rounded match rules for each day of the activity log."""
    return compare_rules(
        feeds.listen_events(spark, data_dir), feeds.song_records(spark, data_dir)
    )
