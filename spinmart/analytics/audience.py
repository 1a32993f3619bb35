"""Audience growth, retention and conversion metrics.

Window functions run over each user's active days or weeks rather than raw events, so window
partition size is bounded by the date range even for the most active users.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spinmart.functions.aggregates import sum_if
from spinmart.functions.clock import HOUR_MS, date_of, week_of
from spinmart.functions.predicates import all_not_null
from spinmart.models.events import (
    FREE,
    PAID,
    SUBMIT_UPGRADE_PAGE,
    UPGRADE_PAGE,
    is_play,
    is_page,
    plays,
)
from spinmart.operators.joins import lookup_join
from spinmart.sources import feeds
from spinmart.storage.scratch import materialize

WEEK_DAYS = 7
MONTH_DAYS = 28


def active_users(events: DataFrame) -> DataFrame:
    """Return exact daily, 7-day, 28-day and new listener counts for each date with plays.

    Each active day starts an interval that ends by the user's next active day, so a user is counted
    at most once per date. Intervals are pre-aggregated by start and length before being exploded.
    """
    user_days = (
        plays(events, "userid", "ts")
        .select("userid", date_of("ts").alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("userid").orderBy("day")
    days_to_next = F.datediff(F.lead("day").over(user_window), "day")
    interval_counts = (
        user_days.select(
            "day",
            F.least(days_to_next, F.lit(MONTH_DAYS)).alias("span"),
            F.lag("day").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("day", "span", "is_new")
        .count()
    )
    day_offset = F.col("age")
    return (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
        )
        .groupBy(F.date_add("day", day_offset).alias("activity_date"))
        .agg(
            sum_if("count", day_offset == 0).alias("daily_users"),
            sum_if("count", day_offset < WEEK_DAYS).alias("weekly_users"),
            F.sum("count").alias("monthly_users"),
            sum_if("count", (day_offset == 0) & F.col("is_new")).alias("new_users"),
        )
        .filter(F.col("daily_users") > 0)
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute the share of each weekly sign-up cohort that plays songs, by week since sign-up."""
    user_weeks = (
        events.filter(all_not_null("userid"))
        .groupBy("userid", F.when(is_play(), week_of("ts")).alias("active_week"))
        .agg(F.min("registration").alias("registration"))
    )
    user_window = Window.partitionBy("userid")
    cohort_activity = user_weeks.select(
        "active_week",
        week_of(F.min("registration").over(user_window)).alias("cohort_week"),
        (F.row_number().over(user_window.orderBy("active_week")) == 1).alias(
            "is_first"
        ),
    )
    week_no = (F.datediff("active_week", "cohort_week") / WEEK_DAYS).cast("int")
    return (
        cohort_activity.filter(all_not_null("cohort_week"))
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(
            F.count("*").alias("active_users"),
            F.count_if("is_first").alias("cohort_users"),
        )
        .withColumn(
            "cohort_users",
            F.sum("cohort_users").over(Window.partitionBy("cohort_week")),
        )
        .filter(F.col("week_no") >= 0)
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def compute_weekly_funnel(events: DataFrame) -> DataFrame:
    """Compute the strictly ordered weekly funnel: free play, upgrade page, upgrade, paid play."""
    valid_events = events.filter(all_not_null("userid", "ts"))
    level = F.col("level")
    listeners = (
        plays(valid_events)
        .groupBy("userid")
        .agg(
            F.min(F.when(level == FREE, F.col("ts"))).alias("started"),
            F.max(F.when(level == PAID, F.col("ts"))).alias("last_paid_play"),
        )
        .filter(all_not_null("started"))
    )
    listeners = materialize(listeners, "funnel")
    views = materialize(
        _first_page_visit_after(
            valid_events, UPGRADE_PAGE, listeners, "started", "viewed"
        ),
        "funnel",
    )
    upgrades = _first_page_visit_after(
        valid_events, SUBMIT_UPGRADE_PAGE, views, "viewed", "submitted"
    )

    hours_to_upgrade = (F.col("submitted").cast("double") - F.col("started")) / HOUR_MS
    return (
        listeners.join(views, "userid", "left")
        .join(upgrades, "userid", "left")
        .groupBy(week_of("started").alias("start_week"))
        .agg(
            F.count("*").alias("free_listeners"),
            F.count("viewed").alias("viewed_upgrade"),
            F.count("submitted").alias("submitted_upgrade"),
            F.count_if(F.col("last_paid_play") > F.col("submitted")).alias(
                "played_paid"
            ),
            F.avg(hours_to_upgrade).alias("mean_hours_to_upgrade"),
        )
    )


def _first_page_visit_after(
    events: DataFrame, page: str, users: DataFrame, after_col: str, output_col: str
) -> DataFrame:
    """Return the timestamp of each user's first visit to `page` strictly after `after_col`."""
    visits = lookup_join(
        events.filter(is_page(page)), users.select("userid", after_col), ["userid"]
    )
    return (
        visits.filter(F.col("ts") > F.col(after_col))
        .groupBy("userid")
        .agg(F.min("ts").alias(output_col))
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, rolling 7-day and rolling 28-day active listeners per day."""
    return active_users(feeds.listen_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly listener retention by sign-up cohort."""
    return compute_cohort_retention(feeds.listen_events(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the free-to-paid conversion funnel by week of first free play."""
    return compute_weekly_funnel(feeds.listen_events(spark, data_dir))
