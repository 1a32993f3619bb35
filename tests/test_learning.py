"""Test that models recover patterns in synthetic data without leaking post-cutoff data."""

from collections import Counter, defaultdict
from datetime import date
from random import Random

import numpy as np
import pytest

from spinmart.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from spinmart.learning import outlook
from spinmart.learning.anomalies import score_accounts
from spinmart.learning.forecast import forecast_plays
from spinmart.learning.recommendations import recommend, song_recommendations
from spinmart.learning.scenes import detect_communities
from spinmart.learning.segments import segment_listeners
from tests.awkward_data import generate_edge_case_events
from tests.brute_force import pairwise_roc_auc
from tests.support import (
    append_to_table,
    make_event,
    create_events_df,
    ms,
    collect_sorted_rows,
)

START, CUTOFF = ms("2018-11-01"), ms("2019-01-04")
NUM_GENRES = 4


def generate_genre_fan_events(start_ms: int, seed: int) -> list[dict]:
    """Generate plays where each user favors one genre. Artist names start with the genre ID."""
    rng, rows = Random(seed), []
    for user_id in range(240):
        for play_index in range(25):
            genre = (
                user_id % NUM_GENRES
                if rng.random() < 0.9
                else rng.randrange(NUM_GENRES)
            )
            song_index = int(rng.triangular(0, 60, 0))
            song_fields = {
                "artist": f"{genre}-{song_index % 12}",
                "song": f"Song {song_index}",
            }
            rows.append(
                make_event(
                    userid=user_id,
                    sessionid=user_id,
                    ts=start_ms + play_index * 200_000,
                    **song_fields,
                )
            )
    return rows


def group_plays_by_user(rows):
    songs_by_user = defaultdict(set)
    for row in rows:
        if row["page"] == "NextSong" and None not in (
            row["userid"],
            row["song"],
            row["artist"],
        ):
            songs_by_user[row["userid"]].add((row["song"], row["artist"]))
    return songs_by_user


def test_recommendations_beat_popularity_baseline_without_leakage(spark, tmp_path):
    train_events = generate_genre_fan_events(START, 1)
    holdout_events = generate_genre_fan_events(CUTOFF, 2)
    append_to_table(tmp_path, "listen_events", train_events)
    recommendations = collect_sorted_rows(song_recommendations(spark, str(tmp_path)))
    append_to_table(tmp_path, "listen_events", holdout_events)
    assert (
        collect_sorted_rows(song_recommendations(spark, str(tmp_path)))
        == recommendations
    )

    train_songs = group_plays_by_user(train_events)
    holdout_songs = group_plays_by_user(holdout_events)
    listener_counts = Counter(song for songs in train_songs.values() for song in songs)
    baseline_hits = 0
    for user_id in train_songs:
        popular_songs = [
            song
            for song, _ in listener_counts.most_common()
            if song not in train_songs[user_id]
        ]
        baseline_hits += len(holdout_songs[user_id] & set(popular_songs[:10]))
    assert len(recommendations) == 10 * len(train_songs)
    assert (
        sum(
            (song, artist) in holdout_songs[user_id]
            for user_id, _, song, artist, _ in recommendations
        )
        > 2 * baseline_hits
    )


def test_recommends_up_to_ten_unplayed_songs_per_user_by_descending_score(spark):
    rows = generate_edge_case_events(40)
    catalog = set().union(*group_plays_by_user(rows).values())
    for user_id, num_unplayed in [(100, 0), (101, 3)]:
        rows += [
            make_event(userid=user_id, song=s, artist=a)
            for s, a in sorted(catalog)[num_unplayed:]
        ]
    recommendations = collect_sorted_rows(recommend(create_events_df(spark, rows)))
    for user_id, played_songs in group_plays_by_user(rows).items():
        user_recs = [row for row in recommendations if row[0] == user_id]
        assert [row[1] for row in user_recs] == list(
            range(1, min(10, len(catalog - played_songs)) + 1)
        )
        assert len({row[2:4] for row in user_recs} & (catalog - played_songs)) == len(
            user_recs
        )
        assert [row[4] for row in user_recs] == sorted(
            (row[4] for row in user_recs), reverse=True
        )


def test_detected_communities_match_synthetic_genres(spark):
    rows = generate_genre_fan_events(START, 1) + [
        make_event(artist=None),
        make_event(userid=None, artist="Unheard"),
    ]
    assignments = collect_sorted_rows(detect_communities(create_events_df(spark, rows)))
    assert len(assignments) == 12 * NUM_GENRES
    assert (
        len({(artist[0], community) for artist, _, community, _, _ in assignments})
        == NUM_GENRES
    )
    assert all(
        size == 12 and top_artist[0] == artist[0]
        for artist, _, _, size, top_artist in assignments
    )


def generate_churn_and_upgrade_events() -> list[dict]:
    """Generate events where users churn on a random day and upgrade page visitors tend to upgrade."""
    rng = Random(4)
    rows = generate_edge_case_events(50)
    for user_id in range(100, 700):
        pages = ["NextSong"] * 12 + (["Upgrade"] * 4 + ["Submit Upgrade"]) * (
            user_id % 3 == 0
        )
        for day in range(min(rng.randrange(5, 150), 92)):
            if rng.random() < 0.4:
                rows.append(
                    make_event(
                        userid=user_id, ts=START + day * DAY_MS, page=rng.choice(pages)
                    )
                )
    return rows


@pytest.mark.parametrize("predict", [outlook.predict_churn, outlook.predict_upgrades])
def test_outcomes_are_predicted_without_leakage(spark, predict):
    rows = generate_churn_and_upgrade_events()
    predictions = collect_sorted_rows(predict(create_events_df(spark, rows)))
    positive_scores, negative_scores = (
        [row[-1] for row in predictions if row[-2] == label] for label in (True, False)
    )
    assert pairwise_roc_auc(positive_scores, negative_scores) > 0.8
    assert all(0 <= row[-1] <= 1 for row in predictions)

    pre_cutoff_df = create_events_df(
        spark, [row for row in rows if (row["ts"] or 0) < CUTOFF]
    )
    assert collect_sorted_rows(predict(pre_cutoff_df), "user_id", "score") == [
        (row[0], row[-1]) for row in predictions
    ]


def test_time_windows_include_start_and_exclude_end(spark):
    window_ms = 28 * DAY_MS
    upgrade_fields = {"page": "Submit Upgrade"}
    rows = [
        make_event(userid=1, ts=CUTOFF - window_ms - 1),
        *[make_event(userid=2, ts=CUTOFF - window_ms)] * 2,
        make_event(userid=2, ts=CUTOFF + window_ms, **upgrade_fields),
        make_event(userid=3, ts=CUTOFF - 2),
        make_event(userid=3, ts=CUTOFF - 1, level="Paid"),
        make_event(userid=3, ts=CUTOFF, **upgrade_fields),
        *(
            make_event(userid=4, ts=CUTOFF - 1, level=level)
            for level in ("free", "paid")
        ),
        make_event(userid=5, ts=CUTOFF - 1, level=None),
    ]
    events_df = create_events_df(spark, rows)
    churn_rows = collect_sorted_rows(outlook.predict_churn(events_df).drop("score"))
    assert churn_rows == [(2, 2, True), (3, 2, False), (4, 2, True), (5, 1, True)]
    assert collect_sorted_rows(outlook.predict_upgrades(events_df).drop("score")) == [
        (2, False),
        (3, True),
    ]


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark):
    rng = Random(5)
    rows = [make_event(userid=-1)] * 9 + [make_event(userid=-2, ts=START)] * 10
    for user_id in range(200):
        for _ in range(20):
            hour = user_id % 4 * 6 + 3 if rng.random() < 0.8 else rng.randrange(24)
            midnight_ms = START + rng.randrange(7) * DAY_MS
            rows.append(make_event(userid=user_id, ts=midnight_ms + hour * HOUR_MS))
    assignments = collect_sorted_rows(segment_listeners(create_events_df(spark, rows)))
    assert len(assignments) == 201 and assignments[0][:6] == (
        -2,
        1.0,
        0.0,
        0.0,
        0.0,
        0.0,
    )

    features = np.array(assignments)[:, 1:6]
    labels = np.array(assignments)[:, 6].astype(int)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(6)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (features - centroids[labels]).var(axis=0).sum() < 0.2 * features.var(
        axis=0
    ).sum()


def test_forecast_captures_daily_seasonality_without_leakage(spark):
    evening_events = [
        make_event(ts=START + day * DAY_MS + 20 * HOUR_MS) for day in range(28)
    ] * 3
    non_training_events = [
        make_event(ts=START - 1),
        make_event(ts=ms("2018-11-29 05:59")),
        make_event(ts=None),
    ] * 50
    date_bounds = date(2018, 11, 1), date(2018, 11, 29), date(2018, 12, 6)
    forecast = collect_sorted_rows(
        forecast_plays(
            create_events_df(spark, evening_events + non_training_events), *date_bounds
        )
    )
    assert len(forecast) == 2 * 7 * 24 and sum(row[2] for row in forecast) == 50
    for level, hour_start, _, predicted_plays in forecast:
        assert predicted_plays == pytest.approx(
            3 if (level, hour_start.hour) == ("free", 20) else 0
        )


def test_anomaly_detection_flags_only_shared_and_automated_accounts(spark):
    rng = Random(6)

    def generate_plays(
        user_id, session_id, plays_per_day, interval_ms=4 * MINUTE_MS, **overrides
    ):
        return [
            make_event(
                userid=user_id,
                sessionid=session_id,
                ts=START + day * DAY_MS + i * interval_ms,
            )
            | {"song": str(rng.random()), **overrides}
            for day in range(4)
            for i in range(plays_per_day)
        ]

    rows = [
        row
        for user_id in range(100)
        for row in generate_plays(user_id, user_id, rng.randint(3, 25))
    ]
    rows += generate_plays(-1, 1, 20) + generate_plays(-1, 2, 20)
    rows += generate_plays(-2, 3, 350)
    rows += generate_plays(-3, 4, 120, interval_ms=30_000)
    rows += generate_plays(-4, 5, 25, song="Always this")
    rows += [make_event(userid=100)] * 500
    scored_df = score_accounts(create_events_df(spark, rows))
    assert collect_sorted_rows(
        scored_df.filter("is_abnormal"), "user_id", "reason"
    ) == [
        (-4, "repeat_share"),
        (-3, "plays_per_hour"),
        (-2, "hours_per_day"),
        (-1, "parallel_share"),
    ]
    assert scored_df.filter("is_abnormal = (chart_weight = 1)").isEmpty()
