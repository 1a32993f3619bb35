"""End-to-end tests for the load jobs, from JSON files on disk to stored tables."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from spinmart.models import warehouse as warehouse_model
from spinmart.models.events import plays
from spinmart.plans import backfill, compaction, hourly, lake, staging, warehouse
from spinmart.sources.raw_store import FileStore, Keys, PackedStore
from spinmart.storage.database import Database, StrictLoadError
from spinmart.storage.lake import Lake
from tests.awkward_data import generate_edge_case_events
from tests.small_service import ANONYMOUS_PLAY, BAD_LOG, FILES, write_service
from tests.support import (
    LOG_PATHS,
    Stop,
    assert_same_rows,
    list_data_files,
    create_events_df,
    make_log_line,
    get_physical_plan,
    collect_sorted_rows,
    stopping,
    write_files,
)

NOON = datetime(2018, 12, 31, 12)
ONE = datetime(2018, 12, 31, 13)


@pytest.fixture
def root(tmp_path):
    return write_service(tmp_path / "bucket")


@pytest.fixture
def store(spark, root):
    return FileStore(spark, str(root))


def count_table_rows(database, *table_names):
    return [
        database.spark.table(f"{database.name}.`{name}`").count()
        for name in table_names
    ]


def fail_after_write(target_table):
    """Simulate a job failure after a table's rows are written but before the load is recorded."""
    original_load = Database.load

    def load_then_fail(self, table, *args, **kwargs):
        original_load(self, table, *args, **kwargs)
        if table is target_table:
            raise Stop

    return stopping(Database, "load", load_then_fail)


class TestStaging:
    def test_rejects_include_file_path_raw_record_and_reason(
        self, database, store, root
    ):
        write_service(root, BAD_LOG)
        staging.append_logs(database, store, "log_data", LOG_PATHS)
        rejects_df = database.rejects(warehouse_model.STAGING_EVENTS)
        ((path, text),) = BAD_LOG.items()
        assert count_table_rows(database, "staging_events") == [7]
        assert_same_rows(
            rejects_df.select("file_path", "raw_record", F.inline("faults")),
            [
                (path, "{bad", None, "malformed", None),
                (path, text.splitlines()[1], "userid", "bad_number", "guest"),
            ],
        )

    def test_reload_stages_only_the_requested_month(self, database, store):
        for run_date, expected_count in [
            (date(2018, 11, 1), 3),
            (date(2018, 12, 1), 4),
            (date(2019, 1, 1), 0),
        ]:
            staging.reload_logs(
                database, store, staging.MONTH_TEMPLATE, run_date, LOG_PATHS
            )
            assert count_table_rows(database, "staging_events") == [expected_count]


class TestWarehouse:
    STAR = ("songplay", "users", "song", "artist", "time")

    def test_second_run_appends_with_new_surrogate_keys(self, database, store):
        warehouse.run(database, store, LOG_PATHS, strict=True)
        assert count_table_rows(database, *self.STAR) == [6, 4, 3, 3, 4]
        first_run_rows = collect_sorted_rows(database.read(warehouse_model.SONGPLAY))
        warehouse.run(database, store, LOG_PATHS)
        all_rows = collect_sorted_rows(database.read(warehouse_model.SONGPLAY))
        assert (
            all_rows[:6] == first_run_rows and len({row[0] for row in all_rows}) == 12
        )

    def test_loaded_tables_survive_failure_and_reset_clears_them(self, database, store):
        with fail_after_write(warehouse_model.SONGPLAY):
            warehouse.run(database, store, LOG_PATHS)
        assert count_table_rows(database, *self.STAR) == [6, 4, 3, 3, 0]
        assert ("songplay", 9, 6, 0) in collect_sorted_rows(warehouse.reset(database))
        assert {row[2:] for row in collect_sorted_rows(warehouse.reset(database))} == {
            (0, 0)
        }
        warehouse.run(database, store, LOG_PATHS)
        assert count_table_rows(database, *self.STAR) == [6, 4, 3, 3, 4]

    @pytest.mark.parametrize("last_statement", ["DROP TABLE", "CREATE TABLE"])
    def test_interrupted_reset_can_be_retried(self, spark, database, last_statement):
        database.insert(warehouse_model.USERS, spark.range(3), ["user_id"])
        original_sql = spark.sql

        def execute_then_fail(statement):
            original_sql(statement)
            if statement.startswith(last_statement):
                raise Stop

        with stopping(spark, "sql", execute_then_fail):
            warehouse.reset(database)
        assert (
            collect_sorted_rows(warehouse.reset(database), "rows_after") == [(0,)] * 7
        )

    def test_strict_mode_aborts_at_table_with_invalid_rows(self, database, store, root):
        write_service(root, BAD_LOG)
        with pytest.raises(StrictLoadError, match="staging_events"):
            warehouse.run(database, store, LOG_PATHS, strict=True)
        assert count_table_rows(database, "staging_events", "songplay") == [0, 0]


class TestHourly:
    STAR = ("songplays", "users", "songs", "artists", "time")

    def test_new_run_appends_or_replaces_dimensions(self, database, store):
        hourly.run(database, store, LOG_PATHS, NOON)
        assert count_table_rows(database, *self.STAR) == [6, 3, 3, 3, 6]
        hourly.run(database, store, LOG_PATHS, ONE)
        assert count_table_rows(database, "staging_events", *self.STAR) == [
            7,
            12,
            6,
            6,
            6,
            18,
        ]
        single_day_args = datetime(2018, 11, 12), staging.DAY_TEMPLATE
        hourly.run(
            database, store, LOG_PATHS, *single_day_args, replace=hourly.DIMENSIONS
        )
        assert count_table_rows(database, "staging_events", *self.STAR) == [
            3,
            15,
            2,
            3,
            3,
            15,
        ]

    def test_retry_after_later_overwrite_adds_no_rows(self, database, store):
        hourly.run(database, store, LOG_PATHS, NOON)
        hourly.run(database, store, LOG_PATHS, ONE, replace=["users", "time"])
        hourly.run(database, store, LOG_PATHS, NOON)
        assert count_table_rows(database, *self.STAR) == [12, 3, 6, 6, 12]
        with pytest.raises(ValueError, match="songplays"):
            hourly.run(database, store, LOG_PATHS, ONE, replace=["songplays"])

    def test_anonymous_play_fails_strict_load_or_is_quarantined(
        self, database, store, root
    ):
        write_service(root, ANONYMOUS_PLAY)
        with pytest.raises(StrictLoadError, match="songplays"):
            hourly.run(database, store, LOG_PATHS, NOON, strict=True)
        assert count_table_rows(database, *self.STAR) == [0] * 5
        hourly.run(database, store, LOG_PATHS, NOON)
        assert count_table_rows(
            database, "songplays", "songplays_rejects", "users_rejects"
        ) == [6, 1, 1]

    def test_retry_reads_corrected_source_file(self, database, store, root):
        write_service(root, ANONYMOUS_PLAY)
        with pytest.raises(StrictLoadError):
            hourly.run(database, store, LOG_PATHS, NOON, strict=True)
        write_files(root, dict.fromkeys(ANONYMOUS_PLAY, make_log_line()))
        hourly.run(database, store, LOG_PATHS, NOON, strict=True)
        assert count_table_rows(database, "songplays", "songplays_rejects") == [7, 0]


class TestBackfill:
    DATES = backfill.date_range(date(2018, 11, 12), date(2018, 12, 31))
    RUNS = [(date(2018, 11, 12), 3, 0, 3, 3), (date(2018, 12, 31), 4, 2, 3, 2)]

    def test_dates_load_independently_and_idempotently_in_any_order(
        self, database, store, root
    ):
        write_service(root, BAD_LOG)
        backfill.run(database, store, LOG_PATHS, self.DATES[-1:])
        assert collect_sorted_rows(database.read(backfill.RUNS)) == self.RUNS[1:]
        for _ in range(2):
            backfill.run(database, store, LOG_PATHS, self.DATES)
        assert collect_sorted_rows(database.read(backfill.RUNS)) == self.RUNS
        assert count_table_rows(database, "songplays", "backfill_events_rejects") == [
            6,
            2,
        ]

    def test_template_must_render_a_distinct_key_per_date(self, database, store):
        with pytest.raises(ValueError, match="several dates"):
            backfill.run(database, store, LOG_PATHS, self.DATES, staging.MONTH_TEMPLATE)


class TestLake:
    def test_rerun_replaces_tables_and_views(self, spark, store, tmp_path):
        target_lake = Lake(spark, str(tmp_path / "lake"))
        for _ in range(2):
            lake.run(target_lake, store)
            assert collect_sorted_rows(lake.count_rows_and_keys(target_lake)) == [
                ("artist_table", 2, 2, 0),
                ("song_table", 3, 3, 0),
                ("songplays_table", 6, 6, 0),
                ("time_table", 5, 4, 0),
                ("users_table", 3, 2, 0),
            ]
        assert (tmp_path / "lake/song_table.parquet/year=0/artist_id=A1").is_dir()
        titles_query = (
            "SELECT DISTINCT title FROM songplays_table JOIN song_table USING (song_id)"
        )
        assert collect_sorted_rows(spark.sql(titles_query)) == [("Alpha",), ("Beta",)]
        assert spark.table("users_table").columns[:2] == ["userId", "firstName"]

    def test_logs_only_run_supports_partition_pruning_by_month(
        self, spark, store, tmp_path
    ):
        lake.run(Lake(spark, str(tmp_path / "lake")), store, songs=False, by_month=True)
        assert not (tmp_path / "lake/song_table.parquet").exists()
        for table_name, expected_count in [("songplays_table", 3), ("time_table", 2)]:
            december_df = spark.table(table_name).filter("month = 12")
            assert december_df.count() == expected_count
            assert "PartitionFilters: [isnotnull(month" in get_physical_plan(
                december_df
            )

    @pytest.mark.parametrize("by_month", [False, True])
    def test_time_table_is_written_sorted_by_start_time(
        self, spark, tmp_path, by_month
    ):
        plays_df = plays(create_events_df(spark, generate_edge_case_events()), "ts")
        lake.write_times(Lake(spark, str(tmp_path)), plays_df, by_month)
        paths = sorted(path for path, _ in list_data_files(tmp_path))
        for directory in {path.parent for path in paths}:
            parts = [
                pq.ParquetFile(path).read()
                for path in paths
                if path.parent == directory
            ]
            start_times = [
                ts for part in parts for ts in part["start_time"].to_pylist()
            ]
            assert start_times and start_times == sorted(start_times)


def test_compaction_is_incremental_and_output_can_be_staged(
    spark, database, store, root, tmp_path
):
    target_path = str(tmp_path / "packed")
    compaction.compact_song_files(spark, store, target_path)
    new_files = {"song_data/B/B/B/T9.json": "", "song_data/A/A/A/T [8]+%41.json": "{}"}
    # Write an invalid checksum so that rereading the already compacted file would fail the test.
    write_files(
        root, {**new_files, "song_data/A/A/A/.T1.json.crc": "crc\0\0\0\2\0none"}
    )
    for _ in range(2):
        compaction.compact_song_files(spark, store, target_path)
    with pytest.raises(Exception, match="Checksum|FAILED_READ_FILE"):
        store.documents(Keys.under("song_data")).collect()

    compacted_df = compaction.read_packed(spark, target_path)
    song_files = {
        path: text
        for path, text in (FILES | new_files).items()
        if path.startswith("song_data")
    }
    assert_same_rows(compacted_df.select("file_path", "raw_text"), song_files.items())
    assert ("B/B/B", "T9", 0) in collect_sorted_rows(
        compacted_df, "folder", "track_id", "size_bytes"
    )
    staging.append_songs(
        database, PackedStore(document_table=compacted_df), "song_data"
    )
    assert count_table_rows(database, "staging_songs") == [5]
