"""Tests for tables with many small partitions."""

import re

import pytest
from pyspark.sql import functions as F

from spinmart.plans import lake as lake_plan
from spinmart.storage import files, small_folders
from spinmart.storage.lake import Lake
from tests.support import (
    assert_same_rows,
    create_local_df,
    get_physical_plan,
    record,
    create_records_df,
    collect_sorted_rows,
)


def list_partition_dirs(table_path):
    return sorted(
        str(path.parent.relative_to(table_path)) for path in table_path.rglob("part-*")
    )


def test_song_partitions_have_one_file_each_and_share_scan_tasks(
    spark, tmp_path, tiny_splits
):
    parallelism = spark.sparkContext.defaultParallelism
    rows = [
        record(song_id=f"S{n}", artist_id=f"A{n // 3}") for n in range(15 * parallelism)
    ]
    lake = Lake(spark, str(tmp_path))
    lake_plan.write_songs(lake, create_records_df(spark, rows))

    assert (
        len([*tmp_path.glob("song_table.parquet/year=*/artist_id=*/*")])
        == 5 * parallelism
    )
    songs_df = lake.read("song_table")
    assert songs_df.rdd.getNumPartitions() <= 2 * parallelism
    expected = [(row["song_id"], row["artist_id"]) for row in rows]
    assert_same_rows(songs_df.select("song_id", "artist_id"), expected)
    filtered_plan = get_physical_plan(songs_df.filter("artist_id = 'A1'"))
    assert re.search(r"PartitionFilters: \[[^]]*artist_id#\d+ = A1", filtered_plan)


@pytest.mark.parametrize("is_on_disk", [True, False])
def test_partition_dirs_and_rows_match_standard_write(
    spark, tmp_path, monkeypatch, is_on_disk
):
    ids = [
        f"a{chr(code)}"
        for code in (0, 1, 10, *range(31, 48), *range(58, 65), *range(91, 97))
    ]
    ids += [
        "{|}~\x7f",
        "007",
        " ",
        "",
        None,
        "x" * 300,
        small_folders.NULL_PARTITION_NAME,
    ]
    ids += ["Å𝄞"] * is_on_disk
    rows = [(value, year, value, 0.5) for value in ids for year in (None, -1, -1)]
    rows = create_local_df(
        spark, "id string, year bigint, title string, duration double", rows
    )
    lake = Lake(spark, str(tmp_path / "a lake"))
    lake.replace("plain", rows.coalesce(1), ["year", "id"])

    monkeypatch.setattr(files, "is_on_disk", lambda *_: is_on_disk)
    for df in (rows.limit(1).withColumn("id", F.lit("replaced")), rows):
        lake.replace("many", df, ["year", "id"], many_folders=True)
    actual_path, expected_path = (
        tmp_path / "a lake" / f"{name}.parquet" for name in ("many", "plain")
    )
    assert list_partition_dirs(actual_path) == list_partition_dirs(expected_path)
    assert_same_rows(lake.read("many"), collect_sorted_rows(lake.read("plain")))


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(1_000).withColumn(
        "artist", F.greatest(F.col("id") - 997, F.lit(0))
    )
    small_folders.overwrite(df, str(tmp_path / "songs"), ["artist"], rows_per_share=100)
    *skewed_dirs, first_small_dir, second_small_dir = list_partition_dirs(
        tmp_path / "songs"
    )
    assert len(skewed_dirs) > 2 and (first_small_dir, second_small_dir) == (
        "artist=1",
        "artist=2",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "songs")), collect_sorted_rows(df)
    )
