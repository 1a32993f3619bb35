"""Compare graph queries that have no SQL equivalent with brute-force implementations."""

from collections import Counter
from itertools import combinations, pairwise
from operator import itemgetter
from random import Random

from spinmart.analytics.sequences import compute_song_pagerank
from spinmart.catalog.identities import group_artists, group_recordings
from spinmart.models import events
from tests import brute_force
from tests.awkward_data import generate_edge_case_events, generate_edge_case_records
from tests.brute_force import normalize_text
from tests.support import (
    assert_same_rows,
    make_event,
    create_events_df,
    record,
    create_records_df,
)


def test_artists_are_grouped_transitively_by_shared_name(spark):
    artist_ids = [f"C{i}" for i in Random(1).sample(range(40), 40)]
    chained_rows = [
        record(artist_id=artist_id, artist_name=name)
        for i, artist_id in enumerate(artist_ids)
        for name in (f"Él {i}", f" ÉL\t{i + 1}")
    ]
    blank_names = [None, "", " "] * 2
    unnamed_rows = [
        record(artist_id=f"U{i}", artist_name=name)
        for i, name in enumerate(blank_names)
    ]
    rows = chained_rows + unnamed_rows + generate_edge_case_records(12)

    artist_names = {
        (row["artist_id"], normalize_text(row["artist_name"]))
        for row in rows
        if row["artist_id"]
    }
    edges = [
        (a, b)
        for (a, name_a), (b, name_b) in combinations(artist_names, 2)
        if name_a and name_a == name_b
    ]
    component_by_id = brute_force.components(
        {artist_id for artist_id, _ in artist_names}, edges
    )
    component_sizes = Counter(component_by_id.values())
    name_counts = Counter(
        root
        for root, _ in {(component_by_id[a], name) for a, name in artist_names if name}
    )
    expected = [
        (a, root, component_sizes[root], name_counts[root])
        for a, root in component_by_id.items()
    ]
    assert_same_rows(group_artists(create_records_df(spark, rows)), expected)


def test_recordings_are_grouped_transitively_by_similar_duration(spark):
    rng = Random(2)
    rows = generate_edge_case_records(120) + [
        record(song_id=f"D{i}", title="Drift", duration=rng.randrange(-20, 200) / 4)
        for i in range(70)
    ]

    def is_same_recording(a, b):
        text_matches = [
            "" != normalize_text(a[field]) == normalize_text(b[field])
            for field in ("title", "artist_name")
        ]
        durations = a["duration"], b["duration"]
        return (
            all(text_matches)
            and None not in durations
            and max(durations) - min(durations) <= 1
        )

    rows_with_id = [row for row in rows if row["song_id"]]
    pairs = combinations(rows_with_id, 2)
    edges = [(a["song_id"], b["song_id"]) for a, b in pairs if is_same_recording(a, b)]
    component_by_id = brute_force.components(
        {row["song_id"] for row in rows_with_id}, edges
    )
    component_sizes = Counter(component_by_id.values())
    expected = [
        (song_id, root, component_sizes[root])
        for song_id, root in component_by_id.items()
    ]
    assert_same_rows(group_recordings(create_records_df(spark, rows)), expected)


def test_songs_are_ranked_by_twenty_iterations_of_pagerank(spark):
    rows = [*generate_edge_case_events(), make_event(song="Heard alone", sessionid=99)]
    get_play_fields = itemgetter("sessionid", "ts", "song", "artist")
    plays = {get_play_fields(row) for row in rows if row["page"] == "NextSong"}
    plays = sorted(play for play in plays if None not in play)
    transitions = [(a[2:], b[2:]) for a, b in pairwise(plays) if a[0] == b[0]]
    scores = brute_force.pagerank(
        {play[2:] for play in plays}, Counter(transitions), 20
    )
    incoming_counts = Counter(song for _, song in transitions)
    expected = [(*song, score, incoming_counts[song]) for song, score in scores.items()]
    assert_same_rows(compute_song_pagerank(create_events_df(spark, rows)), expected)


def test_pagerank_sort_input_has_only_bigint_columns(
    spark, monkeypatch, without_broadcasts
):
    input_dtypes = []
    original_with_next = events.with_next

    def spy_with_next(df, *args):
        input_dtypes.extend(dtype for _, dtype in df.dtypes)
        return original_with_next(df, *args)

    monkeypatch.setattr(events, "with_next", spy_with_next)
    rows = [make_event(song=song) for song in ("𝄞", "b", "\uffff", "B", "b")]
    ranked_df = compute_song_pagerank(create_events_df(spark, rows), iterations=1)
    assert set(input_dtypes) == {"bigint"}
    expected = [("B", 0), ("b", 1), ("\uffff", 1), ("𝄞", 1)]
    assert_same_rows(ranked_df.select("song", "incoming"), expected)
