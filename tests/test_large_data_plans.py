"""Test that join queries return the same rows under the physical plans used at scale."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from spinmart import plain_sql
from spinmart.operators import joins
from spinmart.queries import all_queries
from tests.awkward_data import write_edge_case_data
from tests.support import assert_same_rows, run_sql

JOIN_QUERIES = """
    hourly_songplays warehouse_songplays lake_songplays fact_merge_new_plays late_song_rematch
    fact_double_load_repair star_play_export fuzzy_song_match artist_co_listening song_skip_rates
    weekly_song_chart late_arrival_report""".split()


def test_results_match_sql_with_broadcast_disabled_and_salting_forced(
    spark, tmp_path, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(
        joins, "salted_join", partial(joins.salted_join, rows_per_salt=2)
    )
    write_edge_case_data(tmp_path)

    def assert_matches_sql(query_name):
        actual = all_queries()[query_name](spark, str(tmp_path)).toArrow()
        if not plain_sql.has_statement(query_name):
            actual = actual.drop_columns("songplay_id")
            query_name = f"{query_name}_without_ids"
        assert_same_rows(
            actual, run_sql(tmp_path, plain_sql.render_statement(query_name))
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(assert_matches_sql, JOIN_QUERIES))
