"""Data profiling of the parsed feeds before loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.aggregates import sum_if
from spinmart.functions.clock import date_of, datetime_text
from spinmart.functions.predicates import any_of
from spinmart.functions.text import TEXT_WIDTH, is_blank
from spinmart.models.events import PLAY_PAGE, plays
from spinmart.operators.frames import union_all
from spinmart.operators.ranking import asc_nulls_last, top_per_group
from spinmart.sources import feeds


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts per column, plus string length statistics.

    A single scan unpivots the table into `(column, value)` pairs, which are partially aggregated
    before the shuffle. Each data type has its own value column, so nothing is cast to string.
    """
    dtypes = dict(df.dtypes)
    value_columns = {
        dtype: f"slot_{n}"
        for n, dtype in enumerate(dict.fromkeys(["string", *dtypes.values()]))
    }
    stack_args = ", ".join(
        ", ".join(
            [
                str(index),
                *(f"`{name}`" if t == dtype else f"NULL::{t}" for t in value_columns),
            ]
        )
        for index, (name, dtype) in enumerate(dtypes.items())
    )
    stacked_df = df.selectExpr(f"stack({len(dtypes)}, {stack_args})").toDF(
        "number", *value_columns.values()
    )
    value_counts = stacked_df.groupBy(*stacked_df.columns).count()
    zero_counts = df.sparkSession.range(0, len(dtypes), numPartitions=1).select(
        F.col("id").cast("int").alias("number"), F.lit(0).alias("count")
    )

    has_value = any_of(map(F.isnotnull, value_columns.values()))
    string_value = F.col(value_columns["string"])
    byte_length = F.octet_length(string_value)
    is_string = F.lit(list(dtypes.values()))[F.col("number")] == "string"
    return (
        union_all([value_counts, zero_counts])
        .groupBy("number")
        .agg(
            F.lit([name.lower() for name in dtypes])[F.col("number")].alias(
                "column_name"
            ),
            F.sum("count").alias("row_count"),
            sum_if("count", ~has_value).alias("null_count"),
            F.count_if(has_value).alias("distinct_count"),
            F.when(is_string, sum_if("count", is_blank(string_value))).alias(
                "blank_count"
            ),
            F.when(is_string, sum_if("count", byte_length > TEXT_WIDTH)).alias(
                "too_long_count"
            ),
            F.max(byte_length).cast("bigint").alias("max_bytes"),
        )
        .drop("number")
    )


def count_pages(events: DataFrame) -> DataFrame:
    """Count rows per distinct `page` value and flag whether it passes the play filter."""
    return events.groupBy("page").agg(
        F.count("*").alias("row_count"),
        F.count("song").alias("rows_with_song"),
        F.count_if(F.isnull("userid")).alias("rows_without_user"),
        F.col("page").eqNullSafe(PLAY_PAGE).alias("is_play"),
    )


def get_earliest_plays(events: DataFrame, limit: int = 5) -> DataFrame:
    """Return the earliest plays by client timestamp. Each task keeps only its local top N."""
    sort_order = asc_nulls_last("ts", "sessionid", "userid", "song")
    earliest_df = plays(events, "ts").orderBy(*sort_order).limit(limit)
    return top_per_group(earliest_df, [], sort_order, limit, "row_no").select(
        "row_no",
        datetime_text("ts").alias("start_time"),
        date_of("ts").cast("string").alias("start_date"),
        F.col("sessionid").alias("session_id"),
        F.col("userid").alias("user_id"),
        "song",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the activity log and the song catalog."""
    return union_all(
        profile_columns(feeds.read(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("listen_events", "song_records")
    )


def page_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages in the activity log with their row counts."""
    return count_pages(feeds.listen_events(spark, data_dir))


def earliest_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the five earliest plays to help spot invalid client timestamps."""
    return get_earliest_plays(feeds.listen_events(spark, data_dir))
