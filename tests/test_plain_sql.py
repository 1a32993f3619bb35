"""Compare each query that has a SQL equivalent with the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spinmart import plain_sql
from spinmart.queries import all_queries
from spinmart.sources.feeds import SCHEMAS
from tests.awkward_data import write_edge_case_data, write_extreme_data
from tests.support import LOG_PATHS, assert_same_rows, append_to_table, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if plain_sql.has_statement(name)]
SURROGATE_KEY_QUERIES = [
    name for name in QUERIES if plain_sql.has_statement(f"{name}_without_ids")
]
QUERIES_WITHOUT_SQL = [
    name for name in QUERIES if name not in QUERIES_WITH_SQL + SURROGATE_KEY_QUERIES
]
REPORT_QUERIES = [
    name
    for name in QUERIES
    if QUERIES[name].__module__.startswith("spinmart.analytics")
]
DATA_SETS = ["sample", "awkward", "empty"]


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    data_dirs = {
        name: tmp_path_factory.mktemp(name) for name in ("awkward", "extreme", "empty")
    }
    write_edge_case_data(data_dirs["awkward"])
    write_extreme_data(data_dirs["extreme"])
    json_path_rows = [
        {"path_no": i, "json_path": path} for i, path in enumerate(LOG_PATHS)
    ]
    for table in SCHEMAS:
        append_to_table(
            data_dirs["empty"],
            table,
            json_path_rows if table == "log_jsonpaths" else [],
        )
    return data_dirs | {"sample": data_root / "sf0.01"}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(data_set, name):
        return QUERIES[name](spark, str(folders[data_set])).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = [(params["data_set"], params["name"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folders, data_set, name):
    expected = run_sql(folders[data_set], plain_sql.render_statement(name))
    actual = results[data_set, name].result()
    assert_same_rows(actual, expected)
    assert actual.schema.types == expected.schema.types
    assert data_set == "empty" or expected.num_rows > 0


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("name", SURROGATE_KEY_QUERIES)
def test_fact_table_matches_reference_sql_and_has_unique_surrogate_keys(
    results, folders, data_set, name
):
    fact_table = results[data_set, name].result()
    expected = run_sql(
        folders[data_set], plain_sql.render_statement(f"{name}_without_ids")
    )
    assert_same_rows(fact_table.drop_columns("songplay_id"), expected)
    keys = fact_table["songplay_id"].to_pylist()
    assert len(set(keys)) == len(keys) and all(key >= 0 for key in keys)


@pytest.mark.parametrize("data_set", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_reference_sql_accept_empty_input(results, data_set, name):
    expected_row_count = 2 * 14 * 24 if name == "play_volume_forecast" else 0
    assert results[data_set, name].result().num_rows == expected_row_count


@pytest.mark.parametrize("data_set", ["extreme"])
@pytest.mark.parametrize(
    "name", [*REPORT_QUERIES, "late_arrival_report", "fuzzy_song_match"]
)
def test_extreme_values_do_not_overflow(results, data_set, name):
    assert results[data_set, name].result().num_rows > 0
