"""Anomaly detection for shared or automated accounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, period_index
from spinmart.models.events import plays
from spinmart.sources import feeds
from spinmart.storage.scratch import materialize

SLOT_MS = 10 * MINUTE_MS

# Accounts scoring above this are flagged, and their plays are down-weighted proportionally.
ANOMALY_THRESHOLD = 5.0

# Maps each signal to a floor on its standard deviation, for when nearly all accounts are alike.
SIGNALS = {
    "parallel_share": 0.02,
    "split_location_share": 0.02,
    "hours_per_day": 0.5,
    "plays_per_hour": 4.0,
    "repeat_share": 0.1,
}

# Smooth the shares by adding this many normal time slots to every account, so a short history
# cannot look extreme by chance.
_PRIOR_SLOTS = 12

# The z-score of the 90th percentile of a normal distribution.
_P90_Z_SCORE = 1.2816


def score_accounts(events: DataFrame) -> DataFrame:
    """Return one row per user with their signals, `score`, main `reason` and `chart_weight`.

    Plays from multiple sessions or locations in a ten-minute slot indicate sharing. Long daily
    listening, high play rates and repeats of one song indicate automation. Each signal becomes a
    robust z-score, centered on the median and clipped at zero, and the score is their L2 norm.
    """
    accounts = materialize(_compute_signals(events), "account-signals")
    signal_quantiles = accounts.agg(
        *(F.percentile_approx(name, [0.5, 0.9]) for name in SIGNALS)
    ).first()

    z_scores = {}
    for (name, min_stddev), quantiles in zip(SIGNALS.items(), signal_quantiles):
        median, p90 = quantiles or (0.0, 0.0)
        stddev = max((p90 - median) / _P90_Z_SCORE, min_stddev)
        z_scores[name] = F.greatest((F.col(name) - median) / stddev, F.lit(0.0))
    top_signal = F.greatest(
        *(
            F.struct(z.alias("excess"), F.lit(name).alias("signal"))
            for name, z in z_scores.items()
        )
    )

    score = F.col("score")
    return accounts.withColumn(
        "score", F.sqrt(sum(z * z for z in z_scores.values()))
    ).withColumns(
        {
            "is_abnormal": score > ANOMALY_THRESHOLD,
            "reason": F.when(score > ANOMALY_THRESHOLD, top_signal["signal"]),
            "chart_weight": ANOMALY_THRESHOLD
            / F.greatest(score, F.lit(ANOMALY_THRESHOLD)),
        }
    )


def _compute_signals(events: DataFrame) -> DataFrame:
    location_hash = F.when(F.col("location") != "", F.xxhash64("location")).alias(
        "place"
    )
    track_hash = F.xxhash64("song", "artist").alias("track")
    distinct_plays = (
        plays(events, "userid", "ts")
        .select("userid", "ts", "sessionid", location_hash, track_hash)
        .distinct()
    )

    def has_multiple_values(column_name: str) -> Column:
        return F.min(column_name) < F.max(column_name)

    slots = distinct_plays.groupBy(
        "userid", period_index("ts", SLOT_MS).alias("slot")
    ).agg(
        F.count("*").alias("plays"),
        has_multiple_values("sessionid").alias("is_parallel"),
        has_multiple_values("place").alias("is_split"),
        ((F.count("*") > 1) & ~has_multiple_values("track")).alias("is_repeat"),
    )
    smoothed_slot_count = F.count("*") + _PRIOR_SLOTS
    active_hours = F.count("*") * (SLOT_MS / HOUR_MS)
    active_days = F.count_distinct(F.floor(F.col("slot") / (DAY_MS // SLOT_MS)))
    return slots.groupBy(F.col("userid").alias("user_id")).agg(
        F.sum("plays").alias("plays"),
        (F.count_if("is_parallel") / smoothed_slot_count).alias("parallel_share"),
        (F.count_if("is_split") / smoothed_slot_count).alias("split_location_share"),
        (active_hours / (active_days + 1)).alias("hours_per_day"),
        (F.sum("plays") / active_hours).alias("plays_per_hour"),
        (F.count_if("is_repeat") / smoothed_slot_count).alias("repeat_share"),
    )


def abnormal_listener_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts for signs of sharing or automation, so that charts can down-weight them."""
    return score_accounts(feeds.listen_events(spark, data_dir))
