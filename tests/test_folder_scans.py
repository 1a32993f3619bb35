"""Tests for reading tables with too many partitions for Spark to discover efficiently."""

import pytest
from pyspark.sql import functions as F

from spinmart.operators.joins import fits_broadcast
from spinmart.storage import files, folder_scans
from spinmart.storage.lake import Lake
from spinmart.storage.small_folders import NULL_PARTITION_NAME
from tests.support import (
    assert_same_rows,
    create_local_df,
    get_physical_plan,
    collect_sorted_rows,
    write_files,
)


@pytest.fixture(params=["disk", "disk with a large file", "elsewhere"])
def reopen(request, spark, monkeypatch):
    """Return a table reader that lowers the discovery limit to simulate many partitions."""

    def open_table(lake, table_name):
        monkeypatch.setattr(folder_scans, "MOST_DISCOVERED_FOLDERS", 2)
        monkeypatch.setattr(
            files, "is_on_disk", lambda *_: request.param != "elsewhere"
        )
        if request.param == "disk with a large file":
            monkeypatch.setattr(folder_scans, "_LARGEST_WHOLE_FILE_BYTES", 1)
        df = Lake(spark, lake.root).read(table_name)
        assert ("ArrowEvalPython" in get_physical_plan(df)) == (request.param == "disk")
        return df

    return open_table


@pytest.mark.parametrize("many_folders", [True, False])
def test_rows_and_schema_match_partition_discovery(
    spark, tmp_path, reopen, many_folders
):
    ids = [
        "a/b=c%20",
        "a+b c",
        "a\n",
        "a\0",
        "#?[*]{\\",
        "007",
        "_a",
        ".",
        " ",
        "Å𝄞",
        "",
        None,
    ]
    ids += ["x" * 300, NULL_PARTITION_NAME]
    rows = [(text, year, text, year and 0.5) for text in ids for year in (None, -1, -1)]
    rows = create_local_df(
        spark, "id string, year bigint, path string, duration double", rows
    )
    rows = rows.withColumn("added", F.timestamp_micros(F.lit(1_541_031_983_958_123)))
    lake = Lake(spark, str(tmp_path / "year=1 + 50%"))
    lake.replace("odd", rows, ["year", "id"], many_folders)

    expected_df = lake.read("odd")
    actual_df = reopen(lake, "odd")
    assert actual_df.schema == expected_df.schema
    assert_same_rows(actual_df, collect_sorted_rows(expected_df))


def test_partition_filter_prunes_other_partitions(spark, tmp_path, reopen):
    source_df = spark.range(6).selectExpr(
        "id", "id % 2 AS year", "concat('A', id) AS artist"
    )
    lake = Lake(spark, str(tmp_path))
    lake.replace("pruned", source_df, ["year", "artist"], many_folders=True)
    for file in tmp_path.glob("pruned.parquet/year=0/*/part-*"):
        # Corrupt the file so that any attempt to read it fails.
        file.write_text("not Parquet")

    stored_df = reopen(lake, "pruned")
    assert collect_sorted_rows(stored_df.filter("artist = 'A1'")) == [(1, 1, "A1")]
    assert collect_sorted_rows(stored_df.filter("year = 1"), "id") == [(1,), (3,), (5,)]
    with pytest.raises(Exception, match="Parquet"):
        stored_df.collect()


def test_short_file_list_does_not_make_large_table_broadcastable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folder_scans, "MOST_DISCOVERED_FOLDERS", 2)
    lake = Lake(spark, str(tmp_path))
    lake.replace(
        "tall", spark.range(30_000).selectExpr("id", "id % 3 AS part"), ["part"], True
    )
    assert spark.table("tall").distinct().count() == 30_000
    assert not fits_broadcast(spark.table("tall"))


def test_skewed_year_partition_is_listed_by_artist_on_any_file_system(
    spark, tmp_path, monkeypatch
):
    source_df = spark.range(140).selectExpr(
        "id", "greatest(id - 100, 0) AS year", "id AS artist"
    )
    Lake(spark, str(tmp_path)).replace(
        "uneven", source_df, ["year", "artist"], many_folders=True
    )
    monkeypatch.setattr(folder_scans, "MOST_DISCOVERED_FOLDERS", 2)
    monkeypatch.setattr(files, "is_on_disk", lambda *_: False)

    original_conf = spark.conf.getAll
    stored_df = Lake(spark, str(tmp_path)).read("uneven")
    # Spark parallelizes file listing across a scan's root paths, but lists each in a single task.
    assert "InMemoryFileIndex(140 paths)" in get_physical_plan(stored_df)
    assert spark.conf.getAll == original_conf
    assert_same_rows(stored_df, collect_sorted_rows(source_df))


def test_hidden_files_and_empty_directories_do_not_affect_rows_or_columns(
    spark, tmp_path, reopen
):
    source_df = spark.range(4).selectExpr(
        "id", "0 AS year", "concat('A', id) AS artist"
    )
    lake = Lake(spark, str(tmp_path))
    lake.replace("untidy", source_df, ["year", "artist"], many_folders=True)
    # Simulate files left behind by an interrupted writer or other tools.
    leftover_files = [
        "_temporary/0/year=0/artist=B/part-0",
        *(f"year={n}/.keep" for n in range(30)),
    ]
    write_files(
        tmp_path / "untidy.parquet", dict.fromkeys(leftover_files, "not Parquet")
    )
    (tmp_path / "untidy.parquet/year=0/artist=gone").mkdir()
    assert_same_rows(reopen(lake, "untidy"), collect_sorted_rows(source_df))
