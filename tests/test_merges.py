"""Test merge idempotency, failure recovery and handling of late-arriving data."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from spinmart.merges import (
    daily_totals,
    dimensions,
    double_loads,
    late_songs,
    new_plays,
)
from spinmart.models.warehouse import SONGPLAY, USERS
from spinmart.plans.warehouse import reset, restore_table
from spinmart.sources import feeds
from spinmart.sources.raw_store import FileStore
from spinmart.storage import merge_table
from tests.small_service import BAD_SONG, write_service
from tests.support import (
    Stop,
    assert_same_rows,
    list_data_files,
    make_event,
    create_events_df,
    create_local_df,
    ms,
    record,
    create_records_df,
    collect_sorted_rows,
    make_song_json,
    fail_at_move,
    stopping,
)


def test_merge_plays_assigns_higher_surrogate_keys_and_is_idempotent(
    spark, database, data_root
):
    data_dir = str(data_root / "sf0.001")
    existing_df = feeds.past_songplays(spark, data_dir)
    source_dfs = feeds.listen_events(spark, data_dir), feeds.song_records(
        spark, data_dir
    )
    restore_table(database, SONGPLAY, existing_df)
    new_plays.merge_plays(database, *source_dfs)
    merged_rows = collect_sorted_rows(database.read(SONGPLAY))
    existing_rows = collect_sorted_rows(existing_df)
    assert merged_rows[: len(existing_rows)] == existing_rows and len(
        merged_rows
    ) > len(existing_rows)
    new_plays.merge_plays(database, *source_dfs)
    assert collect_sorted_rows(database.read(SONGPLAY)) == merged_rows


def latest(spark, *events):
    return dimensions.get_latest_users(create_events_df(spark, events))


def test_upsert_is_idempotent(spark, database):
    users_df = latest(spark, make_event(ts=2, level="paid"), make_event(ts=1))
    for action in ("inserted", "unchanged"):
        merged_df = dimensions.upsert_table(database, USERS, users_df)
        assert collect_sorted_rows(merged_df, "user_id", "level", "action") == [
            (1, "paid", action)
        ]


@pytest.fixture(params=[1, 2])
def stopped_upsert(request, spark, database):
    """Insert users 1 and 2, then interrupt an upsert of user 3."""
    database.insert(USERS, latest(spark, make_event(userid=1), make_event(userid=2)))
    with fail_at_move(request.param):
        dimensions.upsert_table(database, USERS, latest(spark, make_event(userid=3)))


def test_read_after_interrupted_upsert_returns_existing_users_without_changing_files(
    database, stopped_upsert
):
    files_before = list_data_files(database.location)
    assert collect_sorted_rows(database.attach()["users"], "user_id")[:2] == [
        (1,),
        (2,),
    ]
    assert list_data_files(database.location) == files_before


def test_insert_after_interrupted_upsert_is_preserved_on_retry(
    spark, database, stopped_upsert
):
    database.insert(USERS, latest(spark, make_event(userid=50)))
    dimensions.upsert_table(database, USERS, latest(spark, make_event(userid=3)))
    assert collect_sorted_rows(database.read(USERS), "user_id") == [
        (1,),
        (2,),
        (3,),
        (50,),
    ]


def test_reset_after_interrupted_upsert_leaves_no_stale_rows(
    spark, database, stopped_upsert
):
    reset(database)
    assert not list_data_files(database.location)
    dimensions.upsert_table(database, USERS, latest(spark, make_event(userid=9)))
    assert collect_sorted_rows(database.read(USERS), "user_id") == [(9,)]


@pytest.mark.parametrize("move", [1, 2])
def test_interrupted_deduplication_can_be_retried(spark, database, move):
    def make_play(songplay_id, level):
        return (
            songplay_id,
            datetime(2018, 10, 1),
            1,
            level,
            "S1",
            "A1",
            None,
            None,
            None,
        )

    rows = [
        make_play(4, None),
        make_play(2, None),
        make_play(9, None),
        make_play(3, "free"),
    ]
    restore_table(
        database,
        SONGPLAY,
        create_local_df(spark, feeds.SCHEMAS["past_songplays"], rows),
    )
    with fail_at_move(move):
        double_loads.deduplicate_songplays(database)
    for _ in range(2):
        double_loads.deduplicate_songplays(database)
        assert collect_sorted_rows(database.read(SONGPLAY)) == [
            make_play(2, None),
            make_play(3, "free"),
        ]
        removed_df = database.read(double_loads.REMOVED_DUPLICATES)
        assert collect_sorted_rows(removed_df, "songplay_id", "kept_id") == [
            (4, 2),
            (9, 2),
        ]


def test_catalog_merge_prefers_last_file_and_records_rejects(spark, database, tmp_path):
    revised_file = {"song_data/Z/Z/Z/T1.json": make_song_json(title="Alpha (Revised)")}
    store = FileStore(spark, str(write_service(tmp_path, BAD_SONG, revised_file)))
    existing_df = create_records_df(
        spark, [record(), record(song_id="S0", title="Old")]
    )
    database.insert(dimensions.CATALOG, dimensions.get_latest_songs(existing_df))
    dimensions.merge_song_files(database, store)
    assert collect_sorted_rows(
        database.read(dimensions.CATALOG), "song_id", "title"
    ) == [
        ("S0", "Old"),
        ("S1", "Alpha (Revised)"),
        ("S2", "Alpha"),
        ("S3", "Beta"),
    ]
    assert collect_sorted_rows(
        database.rejects(dimensions.DELIVERED_SONGS), "file_path"
    ) == [(*BAD_SONG,)]


def test_repair_backfills_only_unmatched_plays_once(spark, tmp_path):
    table = late_songs.play_table(spark, str(tmp_path))
    arrived_at = datetime(2019, 1, 1)
    unmatched_event = make_event(song="Never", arrived_at=datetime(2018, 12, 1))
    plays_df = create_events_df(
        spark,
        [
            make_event(),
            make_event(song="Late"),
            make_event(song="Late"),
            unmatched_event,
        ],
    )
    late_songs.load_plays(table, plays_df, create_records_df(spark, [record()]))
    unaffected_files = list_data_files(tmp_path) - list_data_files(
        tmp_path / "on_load=unmatched-2018-11-11"
    )

    for song_id in ("S7", "S6"):
        late_record = record(song_id=song_id, title="Late", arrived_at=arrived_at)
        late_songs.repair(
            table,
            create_records_df(spark, [record(song_id="S0"), late_record, late_record]),
        )
        assert collect_sorted_rows(table.read(), "song", "song_id", "repaired_at") == [
            ("Alpha", "S1", None),
            ("Late", "S7", arrived_at),
            ("Late", "S7", arrived_at),
            ("Never", None, None),
        ]
    assert len(unaffected_files) == 2 and unaffected_files < list_data_files(tmp_path)


def test_late_batch_updates_only_its_date_partition(spark, tmp_path):
    table = daily_totals.totals_table(spark, str(tmp_path))
    day1_event = make_event(ts=ms("2018-11-01"))
    day2_event = make_event(ts=ms("2018-11-02"), length=-1.0)
    daily_totals.apply_deliveries(
        table, create_events_df(spark, [day1_event, day2_event]), F.lit("a")
    )
    unaffected_files = list_data_files(tmp_path / "day=2018-11-02")
    for _ in range(2):
        daily_totals.apply_deliveries(
            table, create_events_df(spark, [day1_event]), F.lit("b")
        )
    assert_same_rows(
        table.read().select("play_date", "plays", "song_seconds", "deliveries"),
        [(date(2018, 11, 1), 2, 305.8, 2), (date(2018, 11, 2), 1, 0.0, 1)],
    )
    assert (
        unaffected_files
        and list_data_files(tmp_path / "day=2018-11-02") == unaffected_files
    )


def test_retry_after_post_write_failure_does_not_double_count(spark, tmp_path):
    table = daily_totals.totals_table(spark, str(tmp_path))
    events_df = create_events_df(spark, [make_event(userid=1), make_event(userid=2)])
    original_overwrite = merge_table.overwrite_partitions

    def overwrite_then_fail(*args):
        original_overwrite(*args)
        raise Stop

    with stopping(merge_table, "overwrite_partitions", overwrite_then_fail):
        daily_totals.apply_deliveries(table, events_df, F.col("userid"))
    daily_totals.apply_deliveries(table, events_df, F.col("userid"))
    assert collect_sorted_rows(table.read(), "plays", "deliveries") == [(2, 2)]
