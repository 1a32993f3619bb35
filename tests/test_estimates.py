"""Tests for sketch estimates against exact counts, well below and well above sketch capacity."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from spinmart.analytics import estimates
from spinmart.functions.clock import DAY_MS
from tests.awkward_data import generate_edge_case_events
from tests.support import (
    assert_same_rows,
    make_event,
    create_events_df,
    ms,
    collect_sorted_rows,
)

USERS = 120_000


@pytest.fixture
def crowd(spark):
    """Build events where every n-th user plays artist n twice on November n, for n from 1 to 3."""
    n, user_id = F.col("n"), F.col("id")
    return (
        spark.range(USERS)
        .withColumn("n", F.explode(F.lit([1, 1, 2, 2, 3, 3])))
        .filter(user_id % n == 0)
        .select(
            F.lit("NextSong").alias("page"),
            user_id.alias("userid"),
            n.cast("string").alias("artist"),
            (ms("2018-10-31") + n * DAY_MS).alias("ts"),
        )
    )


def approx_count(count):
    return pytest.approx(count, rel=0.03)


def test_monthly_listeners_are_within_tolerance_and_ignore_duplicates(crowd):
    estimated = collect_sorted_rows(estimates.estimate_monthly_artist_listeners(crowd))
    assert estimated == [
        (str(n), "2018-11", 2 * USERS // n, approx_count(USERS / n)) for n in (1, 2, 3)
    ]
    deduplicated = collect_sorted_rows(
        estimates.estimate_monthly_artist_listeners(crowd.distinct().repartition(3))
    )
    assert [row[3] for row in deduplicated] == [row[3] for row in estimated]


def test_sketches_from_overlapping_batches_count_each_user_once(spark, crowd, tmp_path):
    sketch_table = estimates.get_daily_sketch_table(spark, str(tmp_path))
    estimates.merge_daily_sketches(
        sketch_table, crowd.filter("userid < 80000"), "first"
    )
    estimates.merge_daily_sketches(
        sketch_table, crowd.filter("userid > 40000"), "second"
    )
    assert sketch_table.read().count() == 3
    assert collect_sorted_rows(estimates.roll_up_users(sketch_table.read())) == [
        ("all", date(2018, 11, 1), 3, approx_count(USERS)),
        *(("day", date(2018, 11, n), 1, approx_count(USERS / n)) for n in (1, 2, 3)),
        ("month", date(2018, 11, 1), 3, approx_count(USERS)),
        ("week", date(2018, 10, 29), 3, approx_count(USERS)),
    ]


def test_large_overlaps_are_within_tolerance(crowd):
    assert collect_sorted_rows(estimates.estimate_audience_overlaps(crowd)) == [
        ("1", "2", approx_count(USERS / 2)),
        ("1", "3", approx_count(USERS / 3)),
        ("2", "3", approx_count(USERS / 6)),
    ]


def test_small_overlaps_are_exact_for_top_artists(spark):
    rows = (
        generate_edge_case_events(100) + [make_event(artist="Loner", userid=1000)] * 50
    )
    plays = [
        r
        for r in rows
        if r["page"] == "NextSong" and None not in (r["artist"], r["userid"])
    ]
    play_counts = Counter(row["artist"] for row in plays)
    listeners = defaultdict(set)
    for row in plays:
        listeners[row["artist"]].add(row["userid"])
    top_artists = sorted(
        sorted(play_counts, key=lambda artist: (-play_counts[artist], artist))[:5]
    )
    expected = [
        (a, b, len(listeners[a] & listeners[b]))
        for a, b in combinations(top_artists, 2)
    ]
    assert_same_rows(
        estimates.estimate_audience_overlaps(create_events_df(spark, rows), 5), expected
    )


def test_quantiles_are_within_rank_error_tolerance(spark):
    session_id = F.col("id")
    start = F.lit(ms("2018-11-07"))
    timestamps = F.explode(F.array(F.lit(0), start, start + session_id))
    events_df = spark.range(1, 100_001).select(
        session_id.alias("sessionid"), timestamps.alias("ts")
    )
    ranks = (pytest.approx(rank, abs=50) for rank in (50_000, 90_000, 99_000))
    expected = [(date(2018, 11, 5), 100_000, *ranks)]
    assert (
        collect_sorted_rows(estimates.estimate_session_length_quantiles(events_df))
        == expected
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    frequent = {("3:ab", "c"): 9_000, ("3:a", "bc"): 700, ("", "𝄞"): 650}
    infrequent = {("light", "x"): 290}
    plays_df = spark.range(300_000).select(F.col("id").cast("string"), F.lit("x"))
    for (song, artist), count in (frequent | infrequent).items():
        plays_df = plays_df.union(spark.range(count).select(F.lit(song), F.lit(artist)))
    events_df = (
        plays_df.toDF("song", "artist")
        .withColumn("page", F.lit("NextSong"))
        .repartition(2)
    )

    total = 300_000 + sum((frequent | infrequent).values())
    tolerance = total / 10_000
    expected = [
        (*song, pytest.approx(n, abs=tolerance), total)
        for song, n in sorted(frequent.items())
    ]
    assert collect_sorted_rows(estimates.find_heavy_hitter_songs(events_df)) == expected
