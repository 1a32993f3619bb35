import json
import re
import shlex

import pytest

from spinmart.cli import main
from tests.small_service import BAD_LOG, write_service
from tests.support import (
    list_data_files,
    append_to_table,
    make_event,
    record,
    collect_sorted_rows,
    make_song_json,
    write_files,
)


@pytest.fixture
def run(spark, database, tmp_path):
    """Return a CLI runner that fills in placeholders with the test's paths and database."""
    write_service(tmp_path / "raw", BAD_LOG)
    append_to_table(
        tmp_path / "feeds", "listen_events", [make_event(), make_event(userid=2)]
    )
    append_to_table(tmp_path / "feeds", "song_records", [record()])
    placeholders = {
        "raw": f"--input {tmp_path}/raw",
        "paths": f"--path-list {tmp_path}/raw/paths.json",
        "feeds": f"--data-dir {tmp_path}/feeds",
        "database": f"--database {database.name}",
        "output": f"--output {tmp_path}/out",
    }
    return lambda line: main(shlex.split(line.format(**placeholders)), spark)


@pytest.mark.parametrize(
    "line, table, rows",
    [
        ("warehouse {raw} {paths} {database} --logs log_data/2018/12", "songplay", 2),
        ("reset {database}", "songplay", 0),
        ("hourly {raw} {paths} {database} --run-time 2019-01-12T10:00", "songplays", 6),
        (
            "hourly {raw} {database} --run-time 2019-01-12 --replace time users",
            "songs",
            3,
        ),
        ("repair-plays {database}", "songplay_removed", 0),
        ("backfill {raw} {paths} {database} --first 2018-11-12", "songplays", 3),
        ("merge-plays {feeds} {database}", "songplay", 2),
        ("merge-users {feeds} {database}", "users", 2),
        ("merge-songs {raw} {database}", "catalog", 3),
        ("stream-staging {raw} {paths} {database}", "live_events", 7),
        ("stream-logs {raw} {paths} {database}", "songplays", 6),
        ("stream-fact {feeds} {database}", "songplays", 2),
    ],
)
def test_commands_populate_database_tables(spark, database, run, line, table, rows):
    assert run(line) == 0
    assert spark.table(f"{database.name}.{table}").count() == rows


@pytest.mark.parametrize(
    "line, folder, rows",
    [
        (
            "lake {raw} {output} --only songs --song-folders year",
            "song_table.parquet/year=2004",
            2,
        ),
        ("compact {raw} {output}", "", 4),
        ("merge-totals {feeds} {output} --delivery monday", "", 1),
        ("stream user-state {feeds} {output}", "totals", 2),
        ("query page_inventory {feeds} {output}", "", 1),
    ],
)
def test_commands_write_plain_parquet(spark, tmp_path, run, line, folder, rows):
    assert run(line) == 0
    assert spark.read.parquet(f"{tmp_path}/out/{folder}").count() == rows


def test_rejected_load_and_failed_check_exit_with_code_one(database, tmp_path, run):
    assert run("warehouse {raw} {paths} {database} --strict") == 1
    for expected, exit_code in [(0, 0), (7, 1)]:
        check = {"sql": "SELECT count(*) FROM {table}", "expected": expected}
        suite = {f"{database.name}.staging_events": [check]}
        (tmp_path / "suite.json").write_text(json.dumps(suite))
        assert run(f"check {tmp_path}/suite.json") == exit_code


def test_checks_resolve_tables_in_fresh_catalog(database, tmp_path, run):
    assert run("merge-users {feeds} {database}") == 0
    checks = [
        {
            "sql": "SELECT max(level) FROM {table} WHERE level RLIKE '[a-z]{4}'",
            "expected": "free",
        },
        {
            "sql": f"SELECT avg(user_id) FROM {database.name}_fresh.users",
            "expected": 1.5,
        },
    ]
    (tmp_path / "suite.json").write_text(json.dumps({"users": checks}))
    fresh_db_args = f"--database {database.name}_fresh --location {database.location}"
    assert run(f"check {tmp_path}/suite.json {fresh_db_args}") == 0


def test_compare_supports_lake_built_from_compacted_songs_and_raw_logs(
    spark, tmp_path, run
):
    assert run(f"compact {{raw}} --output {tmp_path}/packed") == 0
    write_files(
        tmp_path / "raw",
        {"song_data/Z/Z/Z/T9.json": make_song_json(song_id="Not packed")},
    )
    assert (
        run(f"lake {{raw}} --packed-songs {tmp_path}/packed --output {tmp_path}/lake")
        == 0
    )
    assert run("warehouse {raw} {paths} {database}") == 0
    assert run(f"compare {{database}} --lake {tmp_path}/lake {{output}}") == 0
    diff_df = spark.read.parquet(f"{tmp_path}/out").filter("table_name = 'song'")
    assert collect_sorted_rows(diff_df) == [("song", "Not packed", 1, 0, 0)]


def test_export_overwrites_previous_output(spark, tmp_path, run):
    assert run("merge-plays {feeds} {database}") == 0
    for _ in range(2):
        assert run("export {database} {output}") == 0
    assert spark.read.parquet(f"{tmp_path}/out/wide_plays.parquet").count() == 2


def test_streaming_logs_stages_each_song_file_once(spark, database, tmp_path, run):
    assert run("stream-logs {raw} {paths} {database}") == 0
    staged_files = list_data_files(f"{database.location}/live_songs")
    write_files(
        tmp_path / "raw", {"song_data/Z/Z/Z/T9.json": make_song_json(song_id="S9")}
    )
    assert run("stream-logs {raw} {paths} {database}") == 0
    assert spark.table(f"{database.name}.live_songs").count() == 5
    assert staged_files < list_data_files(f"{database.location}/live_songs")


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("warehouse_job ") for line in lines)
    assert all(line.endswith(".") for line in lines)
