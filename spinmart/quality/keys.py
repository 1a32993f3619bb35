"""Key integrity reports for a star schema: null, duplicate and orphan keys."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.faults import has_validation_errors
from spinmart.functions.predicates import all_not_null
from spinmart.models import hourly
from spinmart.models.events import plays
from spinmart.operators.frames import explode_variants, union_all
from spinmart.sources import feeds
from spinmart.storage.database import Database, StrictLoadError, Table

logger = logging.getLogger(__name__)


def null_keys(df: DataFrame, *tables: Table) -> DataFrame:
    """Count null keys for each table in a single pass over their shared source DataFrame."""
    null_counts = [
        F.count_if(F.isnull(table.key)).alias(table.name) for table in tables
    ]
    counts = df.agg(F.count("*").alias("row_count"), *null_counts)
    results = [
        {"table_name": t.name, "key_column": t.key, "nulls": F.col(t.name)}
        for t in tables
    ]
    return counts.select(explode_variants(*results), "row_count").select(
        "table_name",
        "key_column",
        "row_count",
        F.col("nulls").alias("null_keys"),
        (F.col("nulls") == 0).alias("passed"),
    )


def find_duplicate_keys(df: DataFrame, *tables: Table) -> DataFrame:
    """Find duplicate keys for each table in a single pass over their shared source DataFrame."""
    keys = [
        {"table_name": t.name, "key_value": F.col(t.key).cast("string")} for t in tables
    ]
    return (
        df.select(explode_variants(*keys))
        .filter(all_not_null("key_value"))
        .groupBy("table_name", "key_value")
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def find_orphan_keys(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Find foreign key values in the fact table that are missing from their dimension.

    Both sides are reduced to one row per key value before the anti join.
    """
    join_keys = ["column_name", "key_value"]
    variants = {
        n: {"column_name": n, "key_value": F.col(n).cast("string")} for n in dimensions
    }
    fact_keys = (
        fact_df.select(explode_variants(*variants.values()), "start_time")
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("fact_rows"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
        )
    )
    dim_keys = union_all(
        df.select(explode_variants(variants[name])) for name, df in dimensions.items()
    )
    return fact_keys.join(dim_keys.distinct(), join_keys, "left_anti")


def null_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null keys each hourly star schema table would have if no rows were rejected."""
    events = feeds.listen_events(spark, data_dir)
    song_records = feeds.song_records(spark, data_dir)
    return union_all(
        [
            null_keys(hourly.users(events), hourly.USERS),
            null_keys(hourly.songs(song_records), hourly.SONGS),
            null_keys(hourly.artists(song_records), hourly.ARTISTS),
            null_keys(
                hourly.songplays(events, song_records), hourly.SONGPLAYS, hourly.TIME
            ),
        ]
    )


def not_null_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict fact table load of all plays and return those that violate NOT NULL."""
    table = hourly.SONGPLAYS
    null_song_keys = dict.fromkeys(("song_id", "artist_id"), F.lit(None).cast("string"))
    unmatched_df = plays(feeds.listen_events(spark, data_dir)).withColumns(
        null_song_keys
    )
    fact_df = hourly.fact_rows(unmatched_df, "iteminsession", "ts", "song")
    validated_df = fact_df.withColumn("faults", table.null_faults())
    try:
        Database.temporary(spark, "guard").load(table, validated_df, strict=True)
    except StrictLoadError as exc:
        logger.info("%s", exc)
    null_columns = F.array_join("faults.column_name", ",").alias("null_columns")
    return validated_df.filter(has_validation_errors()).select(
        "sessionid", "iteminsession", "ts", "userid", "song", null_columns
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate values that would violate the hourly star schema's declared primary keys."""
    events = feeds.listen_events(spark, data_dir)
    song_records = feeds.song_records(spark, data_dir)
    fact_df = hourly.songplays(
        events.filter(all_not_null("sessionid", "ts", "userid")), song_records
    )
    return union_all(
        [
            find_duplicate_keys(fact_df, hourly.SONGPLAYS, hourly.TIME),
            find_duplicate_keys(hourly.users(events), hourly.USERS),
            find_duplicate_keys(hourly.songs(song_records), hourly.SONGS),
        ]
    )


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List user, song and artist IDs in historical songplays missing from the users or catalog."""
    song_records = feeds.song_records(spark, data_dir)
    return find_orphan_keys(
        feeds.past_songplays(spark, data_dir),
        {
            "user_id": feeds.past_users(spark, data_dir),
            "song_id": song_records,
            "artist_id": song_records,
        },
    )
