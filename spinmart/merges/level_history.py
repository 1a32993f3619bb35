"""Each user's subscription level history, as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.clock import timestamp_of
from spinmart.functions.predicates import all_not_null
from spinmart.models.events import FREE, PAID, has_known_level
from spinmart.operators.ordered import (
    TIME_BLOCK,
    with_next,
    with_previous,
    with_running_total,
    with_time_block,
)
from spinmart.sources import feeds
from spinmart.storage.database import Database, Table
from spinmart.storage.scratch import materialize

LEVEL_HISTORY = Table(
    "user_level_history",
    {
        "user_id": "bigint",
        "version_no": "int",
        "level": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
    required=("user_id",),
)


def build_level_history(events: DataFrame) -> DataFrame:
    """Return one row per user and continuous period at a level. Ties on `ts` resolve to paid."""
    user_key, is_paid = ["userid"], F.col("is_paid")
    valid_events = events.filter(all_not_null("userid", "ts") & has_known_level())
    levels_by_ts = (
        with_time_block(valid_events, user_key, "ts")
        .groupBy("userid", TIME_BLOCK, "ts")
        .agg(F.bool_or(F.col("level") == PAID).alias("is_paid"))
    )
    lagged = with_previous(levels_by_ts, user_key, ["ts"], is_paid, "was_paid")
    changes = materialize(
        lagged.filter(~is_paid.eqNullSafe(F.col("was_paid"))), "level-changes"
    )

    periods = with_next(changes, user_key, ["ts"], F.col("ts"), "next_ts")
    versioned = with_running_total(
        periods, user_key, F.col(TIME_BLOCK), ["ts"], F.lit(1), "version_no"
    )
    return versioned.select(
        "userid",
        F.col("version_no").cast("int"),
        F.when(is_paid, PAID).otherwise(FREE),
        timestamp_of("ts"),
        timestamp_of("next_ts"),
        F.isnull("next_ts"),
    ).toDF(*LEVEL_HISTORY.columns)


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the level history from the activity log, store it and return it."""
    database = Database.temporary(spark, "history")
    periods = build_level_history(feeds.listen_events(spark, data_dir))
    database.insert(LEVEL_HISTORY, periods, replace=True)
    return database.read(LEVEL_HISTORY)
