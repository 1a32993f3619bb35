"""User segmentation by listening time patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.clock import date_of, hour_of_day, is_weekend
from spinmart.learning.vectors import with_cluster
from spinmart.models.events import plays
from spinmart.sources import feeds
from spinmart.storage.scratch import materialize

DAY_PARTS = ("night", "morning", "afternoon", "evening")


def segment_listeners(
    events: DataFrame, num_segments: int = 6, min_plays: int = 10
) -> DataFrame:
    """Return daypart and weekend play shares and a k-means label for users meeting `min_plays`."""
    day_part = F.floor(hour_of_day("ts") / 6)
    share_conditions = {
        f"{name}_share": day_part == i for i, name in enumerate(DAY_PARTS)
    }
    share_conditions["weekend_share"] = is_weekend(date_of("ts"))
    user_features = (
        plays(events, "userid", "ts")
        .groupBy(F.col("userid").alias("user_id"))
        .agg(
            F.count("*").alias("plays"),
            *(
                (F.count_if(condition) / F.count("*")).alias(name)
                for name, condition in share_conditions.items()
            ),
        )
        .filter(F.col("plays") >= min_plays)
        .drop("plays")
    )
    user_features = materialize(user_features.sortWithinPartitions("user_id"), "habits")
    return with_cluster(
        user_features,
        F.array(*share_conditions),
        num_segments,
        "segment",
        iterations=30,
    )


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into six segments by when they listen."""
    return segment_listeners(feeds.listen_events(spark, data_dir))
