from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from spinmart.functions import clock, numbers, text
from tests.support import create_local_df, ms


def apply(spark, kind, values, column_fn):
    df = create_local_df(spark, f"value {kind}", [(value,) for value in values])
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def test_seconds_are_truncated_for_timestamps_and_floored_for_strings(spark):
    epoch_millis = [1541990258796, -1500, None]
    assert apply(spark, "bigint", epoch_millis, clock.timestamp_to_second) == [
        datetime(2018, 11, 12, 2, 37, 38),
        datetime(1969, 12, 31, 23, 59, 59),
        None,
    ]
    assert apply(spark, "bigint", epoch_millis, clock.datetime_text) == [
        "2018-11-12 02:37:38",
        "1969-12-31 23:59:58",
        None,
    ]


def test_out_of_range_epoch_returns_null(spark):
    for column_fn in (
        clock.timestamp_of,
        clock.date_of,
        clock.datetime_text,
        clock.week_of,
    ):
        assert apply(spark, "bigint", [2**63 - 1, -(2**63)], column_fn) == [None, None]


def test_timestamp_in_session_timezone_dst_gap_is_preserved(spark):
    dst_gap_time = datetime(2018, 3, 11, 2, 30, 0, 1999)
    assert apply(spark, "timestamp_ntz", [dst_gap_time], clock.epoch_ms) == [
        ms("2018-03-11 02:30") + 1
    ]


def test_time_dimension_uses_iso_week_and_calendar_year_at_year_end(spark):
    def make_time_parts_fn(sunday_index):
        return lambda timestamp: F.array(
            *clock.time_dimension_columns(timestamp, sunday_index)
        )

    monday = [datetime(2018, 12, 31, 23)]
    assert apply(spark, "timestamp_ntz", monday, make_time_parts_fn(0)) == [
        [23, 31, 1, 12, 2018, 1]
    ]
    assert apply(spark, "timestamp_ntz", monday, make_time_parts_fn(1)) == [
        [23, 31, 1, 12, 2018, 2]
    ]


def test_null_and_out_of_range_partition_dates_are_clamped(spark):
    timestamps = [
        None,
        datetime(1970, 1, 1),
        datetime(2018, 5, 6, 7),
        datetime(9999, 1, 1),
    ]
    assert apply(spark, "timestamp_ntz", timestamps, clock.filing_day) == [
        date(2000, 1, 1),
        date(2000, 1, 1),
        date(2018, 5, 6),
        date(2099, 12, 31),
    ]


def test_rounds_half_away_from_zero(spark):
    values = [0.5, 1.5, 2.5, -2.5, 0.49999999999999994, 152.4, 152.6, 2.0**52 - 0.5]
    expected = [Decimal(value).quantize(Decimal(1), ROUND_HALF_UP) for value in values]
    assert apply(spark, "double", values, numbers.whole_double) == expected
    assert apply(spark, "double", [*values, 1e18], numbers.whole_decimal) == [
        *expected,
        None,
    ]


def test_cleaning_nulls_blanks_and_truncates_at_code_point_boundaries(spark):
    values = [
        "",
        " \t\r\n\v\f",
        "\N{NO-BREAK SPACE}",
        " x ",
        "€" * 100,
        "a" + "𝄞" * 64,
        "b" * 256,
    ]
    expected = [
        None,
        None,
        "\N{NO-BREAK SPACE}",
        " x ",
        "€" * 85,
        "a" + "𝄞" * 63,
        "b" * 256,
    ]
    assert apply(spark, "string", values, text.cleaned) == expected


def test_normalization_lowercases_and_collapses_whitespace(spark):
    assert apply(spark, "string", ["\tÉL  Mø\n", " "], text.folded) == ["él mø", ""]
