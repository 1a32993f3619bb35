from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from spinmart.analytics.traffic import daily_peaks, errors_by_platform
from spinmart.quality import assertions
from spinmart.quality.assertions import (
    Check,
    CheckFailed,
    has_rows,
    no_nulls,
    no_duplicates,
)
from spinmart.quality.delivery import arrival_delays, find_incomplete_sessions
from tests.support import (
    make_event,
    create_events_df,
    create_local_df,
    collect_sorted_rows,
)


@pytest.fixture
def tables(spark):
    return {
        "nothing": create_local_df(spark, "id bigint", []),
        "users": create_local_df(spark, "id bigint", [(1,), (1,), (None,)]),
    }


def test_evaluate_reports_all_checks_and_enforce_raises_first_failure(tables):
    suite = {
        "nothing": [no_nulls("id")],
        "users": [has_rows(), no_nulls("id"), no_duplicates("id")],
    }
    assert collect_sorted_rows(assertions.evaluate_checks(tables, suite)) == [
        ("nothing", 0, "0", "0", True, False),
        ("users", 0, "1", "1", True, False),
        ("users", 1, "0", "1", False, True),
        ("users", 2, "0", "2", False, False),
    ]
    with pytest.raises(CheckFailed, match="check 1 of table users measured 1, not 0"):
        assertions.enforce_checks(tables, suite)


def test_checks_can_reference_other_tables(tables):
    orphan_check = Check("SELECT count(*) FROM {table} ANTI JOIN {users} USING (id)", 0)
    assertions.enforce_checks(
        tables, {"nothing": [orphan_check], "users": [Check("SELECT true, 5", 1)]}
    )


@pytest.mark.parametrize(
    "sql", ["SELECT id FROM {table}", "SELECT max(id) FROM {table}", "SELECT 0.4"]
)
def test_empty_null_and_fractional_results_do_not_equal_zero(tables, sql):
    with pytest.raises(CheckFailed):
        assertions.enforce_checks(
            {"nothing": tables["nothing"]}, {"nothing": [Check(sql, 0)]}
        )


def test_checks_support_arbitrary_sql_and_scalar_types(tables):
    cases = [
        ("SELECT count(*) FROM {table} WHERE 'abcd' RLIKE '^[a-z]{4}$'", 3, True),
        ("SELECT '{other} {} }{'", "{other} {} }{", True),
        ("SELECT max(id) * 1.5 FROM {table}", 1.5, True),
        ("SELECT 1.5", 1, False),
        ("SELECT '1'", 1, False),
        ("SELECT 1", "one", False),
        ("SELECT 1 < 2", True, True),
        ("SELECT DATE '2018-11-12'", date(2018, 11, 12), True),
        ("SELECT DATE '2018-11-12'", "soon", False),
        ("SELECT TIMESTAMP_NTZ '2018-11-12 10:00'", datetime(2018, 11, 12, 10), True),
        ("SELECT NULL", None, True),
        ("SELECT NULL", "paid", False),
        ("SELECT 0", None, False),
    ]
    suite = {"users": [Check(sql, expected) for sql, expected, _ in cases]}
    report = assertions.evaluate_checks({"users": tables["users"]}, suite).collect()
    assert [row.passed for row in report] == [should_pass for *_, should_pass in cases]
    assert report[3].actual == "1.5"


@pytest.mark.parametrize(
    "report, count",
    [
        (arrival_delays, "row_count"),
        (errors_by_platform, "requests"),
        (daily_peaks, "plays_started"),
    ],
)
def test_daily_reports_count_events_with_extreme_timestamps(spark, report, count):
    timestamps = [86_400_000, 10**16, 1_541_894_400 * 10**9, -(2**63)]
    report_df = report(
        create_events_df(spark, [make_event(ts=ts) for ts in timestamps])
    )
    daily_counts_df = report_df.select(F.unix_date(report_df[0]), count)
    assert collect_sorted_rows(daily_counts_df) == [
        (None, 2),
        (1, 1),
        (10**16 // 86_400_000, 1),
    ]


def test_table_without_checks_raises_error(tables):
    with pytest.raises(ValueError, match="nothing"):
        assertions.evaluate_checks(tables, {"users": [has_rows()]})


def test_detects_session_gaps_at_and_beyond_bitmap_boundaries(spark):
    sessions = {
        1: range(64),
        2: [*range(32), 64],
        3: [40, 41],
        4: [*range(31), 32, 32],
        5: [0, 2**63 - 1],
        6: [*range(32), 31],
    }
    rows = [
        make_event(sessionid=s, iteminsession=n)
        for s, items in sessions.items()
        for n in items
    ]
    assert collect_sorted_rows(
        find_incomplete_sessions(create_events_df(spark, rows))
    ) == [
        (2, 64, 32, 32, 0),
        (3, 41, 40, 0, 0),
        (4, 32, 1, 31, 1),
        (5, 2**63 - 1, 2**63 - 2, 1, 0),
        (6, 31, 0, None, 1),
    ]
