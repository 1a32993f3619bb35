"""Test the cost of reconciling a warehouse with a lake that has many song partitions."""

from spinmart.quality.migration import lake_migration_check
from tests.many_artists import write_artist_feeds, collect_with_max_stage_tasks


def test_migration_check_avoids_one_task_per_song_partition(
    spark, tmp_path, tiny_splits
):
    num_artists = write_artist_feeds(spark, tmp_path)
    song_diff_df = lake_migration_check(spark, str(tmp_path)).filter(
        "table_name = 'song'"
    )
    rows, max_stage_tasks = collect_with_max_stage_tasks(song_diff_df)
    assert rows == [] and max_stage_tasks < num_artists / 2


def test_migration_check_avoids_driver_side_partition_index_for_large_catalog(
    spark, tmp_path
):
    write_artist_feeds(spark, tmp_path, at_least=1_100)
    song_diff_df = lake_migration_check(spark, str(tmp_path)).filter(
        "table_name = 'song'"
    )
    assert not any("/artist_id=" in file for file in song_diff_df.inputFiles())
    assert song_diff_df.collect() == []
