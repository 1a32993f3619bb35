"""Tests for the shuffle cost of activity log reports. All songs and sessions are synthetic."""

from functools import partial
from math import nan
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart import plain_sql
from spinmart.analytics.sequences import find_top_next_songs
from spinmart.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from spinmart.models.events import build_song_transitions
from spinmart.operators import joins
from spinmart.quality import match_rules
from spinmart.quality.match_rules import compare_rules
from spinmart.sources import feeds
from spinmart.streaming import trending
from tests.support import (
    assert_same_rows,
    append_to_table,
    make_event,
    create_events_df,
    create_local_df,
    record,
    create_records_df,
    collect_sorted_rows,
    run_sql,
)


class ShuffleStats(NamedTuple):
    rows: int
    texts: int


def collect_shuffle_stats(df: DataFrame) -> list[ShuffleStats]:
    """Execute `df` and return each shuffle's row and string field counts, largest first."""

    def walk_plan(node):
        name, children = node.nodeName(), node.children()
        if name == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            yield ShuffleStats(
                records_written, node.schema().catalogString().count(":string")
            )
        elif name == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(children.size()):
            yield from walk_plan(children.apply(index))

    df.collect()
    return sorted(walk_plan(df._jdf.queryExecution().executedPlan()), reverse=True)


def test_plays_are_deduplicated_and_sorted_in_one_shuffle(spark):
    rows = [
        make_event(sessionid=n % 3, ts=n * MINUTE_MS, song=f"Song {n}")
        for n in range(300)
    ]
    largest, *others = shuffles = collect_shuffle_stats(
        build_song_transitions(create_events_df(spark, rows))
    )
    assert largest.rows == len(rows)
    assert sum(shuffle.rows for shuffle in others) < len(rows) / 5
    assert {shuffle.texts for shuffle in shuffles} == {2}


def test_transitions_ignore_duplicate_and_incomplete_plays(spark):
    session_plays = [
        (-1, "A"),
        (0, ""),
        (0, "A"),
        (2 * HOUR_MS, "A"),
        (9 * HOUR_MS, ""),
    ]
    rows = [make_event(ts=ts, song=song) for ts, song in session_plays] * 3
    incomplete_rows = [
        make_event(**{"ts": 1, column: None})
        for column in ("sessionid", "ts", "song", "artist", "page")
    ]
    expected = [
        ("", "Ann", 1, "A", "Ann", 1, 1.0),
        ("A", "Ann", 1, "", "Ann", 2, 2 / 3),
        ("A", "Ann", 2, "A", "Ann", 1, 1 / 3),
    ]
    single_play_session = [make_event(sessionid=11, ts=1)] * 2
    assert_same_rows(
        find_top_next_songs(
            create_events_df(spark, rows + incomplete_rows + single_play_session)
        ),
        expected,
    )
    assert (
        collect_sorted_rows(
            find_top_next_songs(create_events_df(spark, incomplete_rows))
        )
        == []
    )


@pytest.fixture
def in_one_plan(monkeypatch):
    """Disable materialization of join inputs so their shuffles appear in the result's plan."""
    monkeypatch.setattr(joins, "_scannable", lambda df: df)


def test_plays_and_records_are_not_shuffled_once_per_rule(spark, in_one_plan):
    titles = [f"Song {n}" for n in range(100)]
    plays = [
        make_event(song=title, ts=day * DAY_MS) for title in titles for day in range(5)
    ]
    records_df = create_records_df(spark, [record(title=title) for title in titles])
    shuffles = collect_shuffle_stats(
        compare_rules(create_events_df(spark, plays), records_df)
    )
    input_row_count = len(plays) + len(titles)
    assert shuffles[0].rows <= input_row_count
    assert sum(shuffle.rows for shuffle in shuffles) < 3 * input_row_count


@pytest.fixture(params=["plain", "salted"])
def each_join_plan(request, monkeypatch):
    if request.param == "salted":
        request.getfixturevalue("without_broadcasts")
        monkeypatch.setattr(
            match_rules, "salted_join", partial(joins.salted_join, rows_per_salt=2)
        )
        monkeypatch.setattr(match_rules, "ROWS_PER_SALT", 1)


def test_rules_count_duplicates_and_never_match_null_keys(spark, each_join_plan):
    shared_keys = [("A", "Ann", 152.5)] * 2 + [("", "", nan)]
    shared_keys += [(None, "Ann", 152.5), ("A", None, 152.5), ("A", "Ann", None)]
    play_keys = shared_keys + [
        ("A", "Ann", 153.0),
        ("A", "Bo", 152.5),
        ("B", "Bo", -0.0),
        ("B", "Bo", -0.4),
    ]
    record_keys = shared_keys + [
        ("A", "Ann", 153.4),
        ("A", "Ann", 152.4),
        ("B", "Bo", 0.0),
        ("C", "Bo", 1.0),
    ]
    rows = [
        make_event(song=song, artist=artist, length=length)
        for song, artist, length in play_keys
    ]
    events_df = create_events_df(
        spark, [*rows, make_event(song="D", ts=None), make_event(page="Home", ts=0)]
    )
    records_df = create_records_df(
        spark, [record(title=t, artist_name=a, duration=d) for t, a, d in record_keys]
    )
    expected = [
        ("title", "2018-11-11", 10, 1, 3, 6, 39),
        ("exact", "2018-11-11", 10, 6, 2, 2, 6),
        ("rounded", "2018-11-11", 10, 4, 3, 3, 12),
        *((rule, "unknown", 1, 1, 0, 0, 0) for rule in ("title", "exact", "rounded")),
    ]
    assert_same_rows(compare_rules(events_df, records_df), expected)
    expected_unmatched = [
        (rule, day, count, count, 0, 0, 0) for rule, day, count, *_ in expected
    ]
    assert_same_rows(
        compare_rules(events_df, create_records_df(spark, [])), expected_unmatched
    )
    assert (
        collect_sorted_rows(compare_rules(create_events_df(spark, []), records_df))
        == []
    )


def test_join_salts_skewed_song_with_distinct_play_lengths(spark, in_one_plan):
    num_plays, num_salts = 3 * joins.ROWS_PER_SALT, 3
    lengths_df = spark.range(num_plays).select(
        (200 + F.col("id") / num_plays / 4).alias("length")
    )
    events_df = lengths_df.crossJoin(
        create_events_df(spark, [make_event()]).drop("length")
    )
    comparison_df = compare_rules(
        events_df, create_records_df(spark, [record(duration=200.0)])
    )
    assert collect_shuffle_stats(comparison_df)[0].rows == num_plays + num_salts
    expected = [("exact", 1), ("rounded", num_plays), ("title", num_plays)]
    assert collect_sorted_rows(comparison_df, "match_rule", "pairs") == expected


def test_slot_counts_are_not_shuffled_once_per_window(spark):
    counts = [(slot, f"Song {n}", "Ann", n) for slot in (0, 4) for n in range(1, 2_001)]
    slot_counts_df = create_local_df(
        spark, "slot bigint, song string, artist string, count bigint", counts
    )
    largest, *others = collect_shuffle_stats(
        trending._rank_windows(slot_counts_df, places=5)
    )
    assert largest.rows == len(counts)
    assert sum(shuffle.rows for shuffle in others) < len(counts) / 5


def test_trends_aggregate_across_gaps_duplicates_and_batches_without_plays(
    spark, tmp_path
):
    slots = {"A": [-1, 0, 0, 2, 5, 9, 14], "": [0, 3, 3, 4], "B": [-9, 1, 2, 3, 4, 5]}
    rows = [
        make_event(song=song, ts=slot * trending.SLOT_MS)
        for song in slots
        for slot in slots[song]
    ]
    incomplete_rows = [
        make_event(**{column: None}) for column in ("ts", "song", "artist", "page")
    ]
    late_rows = [*rows[::2], make_event(song="A", artist="", ts=-1)]
    for batch in (incomplete_rows, rows + incomplete_rows, late_rows):
        append_to_table(tmp_path, "listen_events", batch)
    events_df = feeds.read_stream(
        spark, str(tmp_path), "listen_events", maxFilesPerTrigger=1
    )
    trends_df = trending.keep_trending_songs(events_df, str(tmp_path / "out"))
    assert_same_rows(
        trends_df,
        run_sql(tmp_path, plain_sql.render_statement("stream_trending_songs")),
    )
