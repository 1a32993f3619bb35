"""Test physical plan properties that only affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from spinmart.models import lake, warehouse
from spinmart.models.events import plays, build_song_transitions
from spinmart.operators.joins import ROWS_PER_SALT
from spinmart.plans.staging import parse_records
from spinmart.sources import feeds
from spinmart.sources.raw_store import Keys
from tests.support import LOG_PATHS, make_event, create_events_df, get_physical_plan


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("model", [warehouse, lake])
def test_fact_plans_prune_columns_and_salt_large_catalog_join(
    spark, data_dir, without_broadcasts, model
):
    replicate_expr = F.explode(F.array_repeat("ts", 2 * ROWS_PER_SALT))
    hot_key_df = (
        create_events_df(spark, [make_event()])
        .withColumn("copy", replicate_expr)
        .drop("copy")
    )
    plays_df = plays(feeds.listen_events(spark, data_dir).union(hot_key_df))
    plan = get_physical_plan(
        model.songplays(plays_df, feeds.song_records(spark, data_dir))
    )
    assert "EqualTo(page,NextSong)" in plan and "_salt" in plan
    assert not re.search("firstname|artist_location|arrived_at", plan)
    assert not re.search("Python|Cartesian|NestedLoop|Window", plan)


def test_json_is_parsed_once_despite_downstream_filters(spark, data_dir):
    lines_df = feeds.raw_store(spark, data_dir).lines(Keys.under("log_data/2019"))
    parsed_df = parse_records(lines_df, warehouse.STAGING_EVENTS, LOG_PATHS)
    plan = get_physical_plan(
        parsed_df.filter("size(faults) = 0 AND page = 'NextSong' AND ts > 0")
    )
    assert plan.count("from_json") == 1
    assert "StringStartsWith(file_path,log_data/2019)" in plan


def test_only_time_bucket_boundary_rows_are_shuffled_by_session(spark, data_dir):
    transitions_df = build_song_transitions(feeds.listen_events(spark, data_dir))
    transitions_df.collect()
    final_plan = get_physical_plan(transitions_df).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan
    session_shuffle_subplan = re.split(
        r"hashpartitioning\(sessionid#\d+L, \d+\)", final_plan
    )[1]
    assert re.search(r"Filter \(isnull\(next#\d+\) OR ", session_shuffle_subplan)
