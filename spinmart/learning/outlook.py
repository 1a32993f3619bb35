"""Churn and upgrade prediction for the four weeks after a cutoff date.

Both models are logistic regressions trained on earlier snapshots whose four-week label windows
have closed, so no data from the cutoff onward leaks into features, training labels or scores.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.aggregates import sum_if
from spinmart.functions.clock import DAY_MS, midnight_ms, period_index
from spinmart.functions.predicates import all_not_null
from spinmart.models.events import (
    FREE,
    PAID,
    SUBMIT_UPGRADE_PAGE,
    UPGRADE_PAGE,
    is_page,
)
from spinmart.sources import feeds
from spinmart.storage.scratch import materialize

CUTOFF = date(2019, 1, 4)
PERIOD_DAYS = 28

# How many days before the cutoff the training snapshots are taken.
_TRAINING_LAGS = (PERIOD_DAYS, PERIOD_DAYS + 4, PERIOD_DAYS + 8)


def predict_churn(events: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Return the churn probability and actual outcome for each recently active user."""
    users = _build_user_snapshots(events, cutoff).withColumn(
        "churned", F.col("later_rows") == 0
    )
    missed_visits = F.col("idle_days") * F.col("recent_days") / PERIOD_DAYS
    features = [
        "idle_days",
        "recent_days",
        "last_week_days",
        "recent_rows",
        missed_visits,
    ]
    return _train_and_score(users, features, "churned").select(
        "user_id", "recent_rows", "churned", "score"
    )


def predict_upgrades(events: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Return the upgrade probability and actual outcome for users last seen on the free tier."""
    users = _build_user_snapshots(events, cutoff).filter("is_free")
    users = users.withColumn("upgraded", F.col("later_upgrades") > 0)
    features = ["idle_days", "recent_days", "upgrade_views", "earlier_upgrades"]
    return _train_and_score(users, features, "upgraded").select(
        "user_id", "upgraded", "score"
    )


def _build_user_snapshots(events: DataFrame, cutoff: date) -> DataFrame:
    """Build snapshots as of `lag` days before the cutoff for users active in the prior period."""
    level, ts = F.col("level"), F.col("ts")
    daily_activity = (
        events.filter(all_not_null("userid", "ts"))
        .groupBy(
            F.col("userid").alias("user_id"), period_index("ts", DAY_MS).alias("day")
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_page(UPGRADE_PAGE)).alias("views"),
            F.count_if(is_page(SUBMIT_UPGRADE_PAGE)).alias("upgrades"),
            F.max(F.when(level == FREE, ts)).alias("last_free"),
            F.max(F.when(level == PAID, ts)).alias("last_paid"),
        )
    )
    days_ago = midnight_ms(cutoff) // DAY_MS - F.col("lag") - F.col("day")
    is_past = days_ago >= 1
    is_recent = days_ago.between(1, PERIOD_DAYS)
    in_label_window = days_ago.between(1 - PERIOD_DAYS, 0)
    last_free_ts, last_paid_ts = (
        F.max(F.when(is_recent, F.col(name))) for name in ("last_free", "last_paid")
    )
    snapshots = (
        daily_activity.withColumn("lag", F.explode(F.lit([0, *_TRAINING_LAGS])))
        .groupBy("user_id", "lag")
        .agg(
            sum_if("rows", is_recent).alias("recent_rows"),
            F.count_if(is_recent).alias("recent_days"),
            F.count_if(days_ago.between(1, 7)).alias("last_week_days"),
            F.min(F.when(is_past, days_ago)).alias("idle_days"),
            sum_if("views", is_past).alias("upgrade_views"),
            sum_if("upgrades", is_past).alias("earlier_upgrades"),
            F.coalesce(last_free_ts > last_paid_ts, last_free_ts.isNotNull()).alias(
                "is_free"
            ),
            sum_if("rows", in_label_window).alias("later_rows"),
            sum_if("upgrades", in_label_window).alias("later_upgrades"),
        )
    )
    return materialize(snapshots.filter(F.col("recent_rows") > 0), "snapshots")


def _train_and_score(
    snapshots: DataFrame, feature_cols: Sequence[Column | str], label_col: str
) -> DataFrame:
    """Train on log-transformed `feature_cols` from earlier snapshots, then score the latest."""
    train_df = snapshots.filter(F.col("lag") > 0)
    scoring_df = snapshots.filter(F.col("lag") == 0)
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if num_positives in (0, num_examples):
        return scoring_df.withColumn(
            "score", F.lit((num_positives + 1) / (num_examples + 2))
        )

    features = [F.log1p(column) for column in feature_cols]
    examples = train_df.select(
        array_to_vector(F.array(*features)), F.col(label_col).cast("double")
    )
    estimator = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-5)
    model = estimator.fit(examples.toDF("features", "label"))
    log_odds = (
        sum(x * float(w) for x, w in zip(features, model.coefficients))
        + model.intercept
    )
    # Round off floating-point noise, which depends on the order in which task results are summed.
    return scoring_df.withColumn("score", F.round(1 / (1 + F.exp(-log_odds)), 6))


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which recently active users will be inactive for the next four weeks."""
    return predict_churn(feeds.listen_events(spark, data_dir))


def upgrade_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which free-tier users are likely to upgrade within four weeks."""
    return predict_upgrades(feeds.listen_events(spark, data_dir))
