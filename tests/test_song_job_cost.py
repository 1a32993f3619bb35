"""Tests for the cost of reading the lake song job's output when it has many partitions."""

from spinmart.plans.lake import lake_song_job, run
from spinmart.sources import feeds
from spinmart.storage.lake import Lake
from tests.many_artists import write_artist_feeds, collect_with_max_stage_tasks
from tests.support import collect_sorted_rows


def test_song_artist_join_avoids_one_task_per_partition_dir(
    spark, tmp_path, tiny_splits
):
    num_artists = write_artist_feeds(spark, tmp_path)
    rows, max_tasks = collect_with_max_stage_tasks(lake_song_job(spark, str(tmp_path)))
    assert (
        len({row.artist_id for row in rows if row.name}) == num_artists
        and max_tasks < num_artists / 2
    )


def test_large_song_view_does_not_hold_partition_listing_on_driver(spark, tmp_path):
    num_artists = write_artist_feeds(spark, tmp_path, at_least=1_100)
    songs_df = lake_song_job(spark, str(tmp_path))
    assert not any(
        "/artist_id=" in file for file in spark.table("song_table").inputFiles()
    )
    matched_pairs = sorted(
        (row.song_id, row.artist_id) for row in songs_df.collect() if row.name
    )
    assert matched_pairs == sorted((f"S{n}", f"A{n}") for n in range(num_artists))


def test_mounted_filesystem_adds_no_per_partition_overhead(spark, tmp_path, mounted):
    num_artists = write_artist_feeds(spark, tmp_path, at_least=1_100)
    run(
        Lake(spark, f"{mounted}/a lake"),
        feeds.raw_store(spark, str(tmp_path)),
        logs=False,
    )

    assert (
        len([*tmp_path.glob("a lake/song_table.parquet/year=*/artist_id=*/*")])
        == num_artists
    )
    songs_df = spark.table("song_table")
    assert not any("/artist_id=" in file for file in songs_df.inputFiles())
    expected = sorted((f"S{n}", f"A{n}") for n in range(num_artists))
    assert collect_sorted_rows(songs_df, "song_id", "artist_id") == expected
