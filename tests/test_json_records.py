"""Test JSON parsing and type casting. All corrupt records here are synthetic."""

import json
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from spinmart.quality.raw_input import infer_fields
from spinmart.sources.json_records import (
    cast_and_validate_records,
    filter_json_objects,
    read_objects,
)
from tests.support import assert_same_rows, create_local_df, collect_sorted_rows


def records(spark, *raw_records):
    return create_local_df(
        spark, "raw_record string", [(text,) for text in raw_records]
    )


def load_values(spark, kind, tokens, **options):
    """Cast each JSON token to type `kind` and return its value or validation error."""
    raw_df = records(
        spark, *(f'{{"other": {{"v": [9.90]}}, "v" : {token} }}' for token in tokens)
    )
    validated_rows = cast_and_validate_records(raw_df, {"v": kind}, **options).collect()
    return [tuple(row.faults[0][1:]) if row.faults else row.v for row in validated_rows]


def is_json_object(text):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) != len(pairs):
            raise ValueError
        return dict(pairs)

    try:
        return isinstance(
            json.loads(
                text, object_pairs_hook=reject_duplicate_keys, parse_constant=int
            ),
            dict,
        )
    except ValueError:
        return False


def test_object_filter_matches_strict_json_parser(spark):
    rng = Random(5)
    base_json = '{"a": 1.5, "b": {"a": [true, null], "c": "x\\n"}, "c": "{"}'
    raw_records = {"{}", "[]", "null", "", "{} {}", "{},{}", '{},{"":"0"}]', "{}]"}
    raw_records |= {'{"a":NaN}', "{'a':1}"}
    raw_records |= {
        '{"a":1,"\\u0061":2}',
        '{"a":[{"b":1,"b":2}]}',
        '{"a":1,}',
        "\f{}",
        '{"a":"\t"}',
    }
    while len(raw_records) < 3000:
        text = base_json
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *'{}[],:"\\ab0-e '])
            text = text[:offset] + inserted + text[offset + rng.randint(0, 1) :]
        raw_records.add(text)
    valid_df = filter_json_objects(records(spark, *raw_records)).select("raw_record")
    assert_same_rows(
        valid_df, [(text,) for text in raw_records if is_json_object(text)]
    )


def test_int_cast_accepts_quoted_values_and_rejects_fractions_and_overflow(spark):
    valid_cases = {
        "7": 7,
        '"-7"': -7,
        '"-0"': 0,
        '""': None,
        "null": None,
        "2147483647": 2**31 - 1,
    }
    assert load_values(spark, "int", valid_cases) == list(valid_cases.values())
    invalid_tokens = ["2.0", "1e3", "2147483648", '" 7"', '"+7"', '"007"', '" "']
    invalid_tokens += ["true", "[ 1 ]", '{"a": 1.0}']
    assert load_values(spark, "int", invalid_tokens) == [
        ("bad_number", token.strip('"')) for token in invalid_tokens
    ]


def test_double_cast_accepts_only_finite_json_numbers(spark):
    assert load_values(spark, "double", ["1.5", '"1e2"', "3", "-2E-1"]) == [
        1.5,
        100.0,
        3.0,
        -0.2,
    ]
    invalid_tokens = [
        '"NaN"',
        '"Infinity"',
        '"1.5d"',
        '".5"',
        '"1."',
        "1e999",
        '"1e999"',
        '"0x10"',
    ]
    assert load_values(spark, "double", invalid_tokens) == [
        ("bad_number", token.strip('"')) for token in invalid_tokens
    ]


def test_decimal_cast_rounds_and_rejects_overflow(spark):
    assert load_values(
        spark, "decimal(18,0)", ["152.5", '"-2.5"', "1.5e12", "1e-400", "1e18"]
    ) == [
        Decimal(153),
        Decimal(-3),
        Decimal(1_500_000_000_000),
        Decimal(0),
        ("bad_number", "1e18"),
    ]


def test_extreme_exponents_do_not_fail_the_load(spark):
    tokens = ['"1e-999999999"', '"0e999999999"', '"25e-001"', '"1e999999999"']
    assert load_values(spark, "decimal(18,0)", tokens) == [
        0,
        0,
        3,
        ("bad_number", "1e999999999"),
    ]


def test_string_cast_preserves_raw_json_of_non_string_values(spark):
    tokens = [
        "1.50",
        "1e3",
        "1e999",
        "-1e999",
        "12",
        "true",
        '[1,  "]"]',
        '{ "a" : [{}] }',
    ]
    assert load_values(spark, "string", tokens) == tokens
    assert load_values(spark, "string", ['"1.50"', '"[\\u00e9]"', '" "']) == [
        "1.50",
        "[é]",
        " ",
    ]


@pytest.mark.parametrize("depth", [1, 17, 40])
def test_raw_json_is_preserved_in_and_after_nested_values(spark, depth):
    nested_json = "[ " * depth + '2.50e1, "}"' + " ]" * depth
    tokens = ["1.50", "2.50e1", "-0", "0", nested_json]
    raw_df = records(
        spark, *(f'{{"ignored": {nested_json}, "v":\n{token}\t}}' for token in tokens)
    )
    assert [
        row.v for row in cast_and_validate_records(raw_df, {"v": "string"}).collect()
    ] == tokens
    errors_df = cast_and_validate_records(raw_df, {"v": "int"}).select(
        F.explode("faults.raw_value")
    )
    assert [value for (value,) in errors_df.collect()] == [
        "1.50",
        "2.50e1",
        nested_json,
    ]


def test_oversized_strings_are_rejected_unless_cleaning_is_enabled(spark):
    tokens = [f'"{"€" * 100}"', f'"{"a" * 256}"', '" "']
    assert load_values(spark, "string", tokens) == [
        ("too_long", "€" * 100),
        "a" * 256,
        " ",
    ]
    assert load_values(spark, "string", tokens, clean=True) == [
        "€" * 85,
        "a" * 256,
        None,
    ]
    assert load_values(spark, "int", ['" "'], clean=True) == [None]


def test_key_matching_is_case_sensitive_and_order_independent(spark):
    raw_df = records(spark, '{"extra": 0, "b": 2, "A": 1}')
    assert collect_sorted_rows(
        cast_and_validate_records(raw_df, {"a": "int", "b": "int"}), "a", "b"
    ) == [(None, 2)]


def test_json_paths_map_to_columns_by_position(spark):
    raw_df = records(spark, '{"a": {"b": [5, 6, null]}, "c.d": 7, "e": 8}')
    json_paths = [
        "$['a']['b'][1]",
        "$.a.b[2]",
        "$['c.d']",
        "$.e",
        "$.nope",
        "no path",
        "$.a.b[*]",
    ]
    columns = {f"c{i}": "int" for i in range(len(json_paths))}
    actual = collect_sorted_rows(
        cast_and_validate_records(raw_df, columns, json_paths), *columns, "faults"
    )
    assert actual == [(6, None, 7, 8, None, None, None, [])]


def test_json_path_count_mismatch_raises(spark):
    with pytest.raises(ValueError, match="1 paths for 2 columns"):
        cast_and_validate_records(records(spark), {"a": "int", "b": "int"}, ["$.a"])


def test_reports_one_error_per_invalid_column_or_malformed_record(spark):
    validated_df = cast_and_validate_records(
        records(spark, '{"a":"x","b":1.5}', "{bad"), {"a": "int", "b": "int"}
    )
    assert [
        [tuple(error) for error in row.faults] for row in validated_df.collect()
    ] == [
        [("a", "bad_number", "x"), ("b", "bad_number", "1.5")],
        [(None, "malformed", None)],
    ]


def test_permissive_read_nulls_mistyped_numeric_values(spark):
    raw_df = records(
        spark,
        '{"id": 7, "n": 7, "x": 7, "note": "7"}',
        '{"id": "7", "n": "7", "x": "\\u0037"}',
        '{"id": "", "n": 7.0, "x": true}',
        "[1]",
    )
    typed_df = read_objects(raw_df, {"id": "string", "n": "bigint", "x": "double"})
    assert_same_rows(typed_df, [("7", 7, 7.0), ("7", None, None), ("", None, None)])


def test_inferred_types_fit_all_values(spark):
    raw_df = records(
        spark,
        '{"i": 1, "f": 1, "big": 9223372036854775808, "m": 1, "n": null}',
        '{"b": true, "a": [], "s": {}}',
        '{"i": null, "f": 1.0, "m": "1", "I": 1e2}',
    )
    assert_same_rows(
        infer_fields(raw_df),
        [
            ("i", "bigint", 2, 1),
            ("I", "double", 1, 0),
            ("f", "double", 2, 0),
            ("big", "double", 1, 0),
            ("m", "string", 2, 0),
            ("n", "string", 1, 1),
            ("b", "boolean", 1, 0),
            ("a", "array", 1, 0),
            ("s", "struct", 1, 0),
        ],
    )
