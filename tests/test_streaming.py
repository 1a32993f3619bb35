"""Tests that streaming results match a full batch run, regardless of micro-batch boundaries."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter
from spinmart.sources import feeds
from spinmart.sources.raw_store import FileStore
from spinmart.streaming import loads, stretches, totals, unique_events
from tests.small_service import BAD_LOG, write_service
from tests.support import (
    LOG_PATHS,
    Stop,
    list_data_files,
    append_to_table,
    make_event,
    ms,
    collect_sorted_rows,
    stopping,
    write_files,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that appends event files and runs a job, one new file per micro-batch."""

    def append_and_run(job, *batches):
        for rows in batches:
            append_to_table(tmp_path / "in", "listen_events", rows)
        data_dir = str(tmp_path / "in")
        events_df = feeds.read_stream(
            spark, data_dir, "listen_events", maxFilesPerTrigger=1
        )
        return job(events_df, str(tmp_path / "out"))

    return append_and_run


def fail_before_commit():
    """Fail a stream between writing and committing a micro-batch, so that Spark replays it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise Stop

        return original_foreach_batch(writer, write_then_fail)

    return stopping(DataStreamWriter, "foreachBatch", patched_foreach_batch)


def test_small_batch_writes_only_changed_users(run, tmp_path):
    run(totals.keep_user_state, [make_event(userid=user_id) for user_id in range(500)])
    files_before = list_data_files(tmp_path / "out")
    state_df = run(totals.keep_user_state, [make_event(userid=7)])
    assert state_df.count() == 500 and collect_sorted_rows(
        state_df.filter("plays = 2"), "user_id"
    ) == [(7,)]
    changed_files = list_data_files(tmp_path / "out") ^ files_before
    assert sum(pq.read_metadata(path).num_rows for path, _ in changed_files) == 1


def test_small_batch_is_deduplicated_against_only_matching_stored_events(
    run, monkeypatch
):
    run(
        unique_events.keep_unique_events,
        [make_event(userid=user_id) for user_id in range(500)],
    )
    compared_counts = []
    original_missing_rows = unique_events.missing_rows

    def missing_rows_spy(batch_df, stored_df):
        compared_counts.append(stored_df.count())
        return original_missing_rows(batch_df, stored_df)

    monkeypatch.setattr(unique_events, "missing_rows", missing_rows_spy)
    deduplicated_df = run(
        unique_events.keep_unique_events, [make_event(userid=7), make_event(userid=500)]
    )
    assert deduplicated_df.count() == 501 and compared_counts == [1]


def test_late_play_merges_multi_day_session_window_with_the_next(run):
    start_ms = ms("2018-11-01")
    end_ms = ms("2018-11-06 23:30")
    continuous_plays = [
        make_event(ts=ts, length=1.0)
        for ts in range(start_ms, end_ms + 1, stretches.INACTIVITY_GAP_MS)
    ]
    unmerged_df = run(
        stretches.keep_stretches,
        [*continuous_plays, make_event(ts=ms("2018-11-07 00:30"), length=1.0)],
    )
    assert unmerged_df.count() == 2
    merged_df = run(
        stretches.keep_stretches, [make_event(ts=ms("2018-11-07"), length=None)]
    )
    assert collect_sorted_rows(merged_df) == [
        (1, datetime(2018, 11, 1), datetime(2018, 11, 7, 0, 30), 290, 289.0)
    ]


def test_each_log_line_is_staged_or_quarantined_exactly_once(spark, database, tmp_path):
    def stage_and_count():
        lines_df = FileStore(spark, str(tmp_path)).line_stream("log_data")
        loads.stage_new_lines(database, lines_df, LOG_PATHS)
        return (
            database.read(loads.LIVE_EVENTS).count(),
            database.rejects(loads.LIVE_EVENTS).count(),
        )

    write_service(tmp_path)
    assert stage_and_count() == (7, 0)
    write_files(tmp_path, BAD_LOG)
    with fail_before_commit():
        stage_and_count()
    assert stage_and_count() == (7, 2)
    assert set(
        collect_sorted_rows(database.rejects(loads.LIVE_EVENTS), "file_path")
    ) == {(*BAD_LOG,)}
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
