"""Parse raw JSON text into typed columns.

Each record is parsed once into a map of keys to string values, and the columns are extracted from
that map. There are two modes. `cast_and_validate_records` is strict, for bulk loads, and reports
every value that is invalid for its column. `read_objects` is permissive, for the data lake, and
returns null for such values.

This code runs for every raw line, so regular expressions and re-parsing of the raw text are
guarded by cheap predicates that are false for typical values.
"""

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.faults import (
    BAD_NUMBER,
    MALFORMED,
    TOO_LONG,
    validation_error,
    collect_validation_errors,
)
from spinmart.functions.predicates import any_of
from spinmart.functions.text import TEXT_WIDTH, cleaned, is_blank
from spinmart.operators.frames import select_with_pushdown_barrier
from spinmart.storage import files

_PATH_STEP = r"(?:\.([^.\[\]*]+)|\['([^']*)'\])"
_TOP_LEVEL_PATH = re.compile(rf"\${_PATH_STEP}")
_NESTED_PATH = re.compile(rf"\${_PATH_STEP}(?:{_PATH_STEP}|\[[0-9]+\])+")

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MANTISSA = r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?"
_ORDINARY_NUMBER = _MANTISSA + r"(?:[eE][+-]?[0-9]{1,2})?\z"
_LARGE_EXPONENT_NUMBER = _MANTISSA + r"[eE][+-]?[0-9]{3,}\z"

# Matches a JSON string, a single structural character, or the text between them.
_TOKEN = r"""["](?:[^"\\]++|\\.)*+"|[\[\]{},:]|[^"\[\]{},:]++"""


def read_path_list(spark: SparkSession, path: str) -> list[str]:
    """Read the paths from a JSONPaths file of the form `{"jsonpaths": ["$['artist']", ...]}`."""
    text = files.read_text_file(spark, path)
    if text is None:
        raise FileNotFoundError(path)
    return json.loads(text)["jsonpaths"]


def with_members(df: DataFrame, expected_keys: Sequence[str] = ()) -> DataFrame:
    """Parse `raw_record` into a `members` map, null unless it is one object with unique keys.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the
    text is parsed as the first element of an array whose second element is a sentinel holding the
    text's hash. Records with exactly `expected_keys`, in order, skip the top-level duplicate check.
    """
    sentinel = F.xxhash64("raw_record").cast("string")
    array_text = F.concat(
        F.lit("["), "raw_record", F.lit(',{"":"'), sentinel, F.lit('"}]')
    )
    items = F.from_json(array_text, "array<map<string, string>>", _STRICT_JSON)

    members = F.get("_items", 0)
    is_fully_parsed = F.get("_items", 1)[""] == sentinel
    keys = F.map_keys(members)
    expected = F.lit(list(dict.fromkeys(expected_keys))).cast("array<string>")
    has_unique_keys = (keys == expected) | (
        F.size(F.array_distinct(keys)) == F.size(keys)
    )
    is_flat = ~F.substr("raw_record", F.lit(2)).contains("{")
    has_unique_nested_keys = is_flat | F.try_parse_json("raw_record").isNotNull()
    valid_members = F.when(
        is_fully_parsed & has_unique_keys & has_unique_nested_keys, members
    )
    parsed_df = df.withColumn("_items", items)
    return parsed_df.select(*df.columns, valid_members.alias("members"))


def filter_json_objects(df: DataFrame) -> DataFrame:
    """Return the records that are valid JSON objects, with their `members` map."""
    parsed_df = with_members(df)
    return select_with_pushdown_barrier(parsed_df, *parsed_df.columns).filter(
        F.isnotnull("members")
    )


def read_objects(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Return one row per JSON object, with a column for each of `fields` (case-sensitive).

    Numeric fields accept only unquoted JSON numbers, and integer fields accept only integers.
    """
    sources = [
        _ColumnSource(name, data_type, f"$['{name}']")
        for name, data_type in fields.items()
    ]
    values = [
        (
            source.spelled()
            if source.is_text
            else F.when(~source.is_quoted(), F.col(source.name))
        )
        for source in sources
    ]
    needs_quote_check = any_of(
        source.may_be_quoted() for source in sources if not source.is_text
    )
    extracted_df = _extract_fields(filter_json_objects(df), sources)
    typed_df = extracted_df.withColumn(
        "_variant", F.when(needs_quote_check, F.try_parse_json("raw_record"))
    )
    return select_with_pushdown_barrier(typed_df, *values).toDF(*fields)


def cast_and_validate_records(
    df: DataFrame,
    columns: Mapping[str, str],
    paths: Sequence[str] | None = None,
    clean: bool = False,
) -> DataFrame:
    """Add the typed `columns` and a `faults` column of validation errors to each record.

    `paths` map to columns by position; by default, each column reads the key of the same name.
    Keys are case-sensitive. Missing keys, JSON nulls and unsupported paths produce null.
    Numbers may be quoted, and '' is null in a numeric column. With `clean`, blank strings become
    null and oversized strings are truncated; otherwise an oversized string is a validation error.
    """
    paths = [f"$['{name}']" for name in columns] if paths is None else list(paths)
    if len(paths) != len(columns):
        raise ValueError(
            f"the path list has {len(paths)} paths for {len(columns)} columns"
        )

    sources = [
        _ColumnSource(name, data_type, path)
        for (name, data_type), path in zip(columns.items(), paths)
    ]
    values = []
    checks = [(F.isnull("members"), validation_error(MALFORMED))]
    for source in sources:
        name, text = source.name, source.spelled()
        if not source.is_text:
            values.append(name)
            has_value = ~is_blank(source.text) if clean else source.text != ""
            checks.append(
                (F.isnull(name) & has_value, validation_error(BAD_NUMBER, name, text))
            )
        elif clean:
            values.append(cleaned(text).alias(name))
        else:
            values.append(text.alias(name))
            checks.append(
                (
                    F.octet_length(text) > TEXT_WIDTH,
                    validation_error(TOO_LONG, name, text),
                )
            )

    expected_keys = [source.key for source in sources if source.key is not None]
    extracted_df = _extract_fields(with_members(df, expected_keys), sources)
    return select_with_pushdown_barrier(
        extracted_df,
        *df.columns,
        *values,
        collect_validation_errors(checks).alias("faults"),
    )


class _ColumnSource:
    """Maps a JSONPath in a record to a typed output column."""

    def __init__(self, name: str, kind: str, path: str):
        key_match = _TOP_LEVEL_PATH.fullmatch(path)
        self.name, self.kind, self.path = name, kind, path
        self.key = key_match[key_match.lastindex] if key_match else None
        self.is_text = kind == "string"
        self.text_name = f"_text_{name}"
        self.text = F.col(self.text_name)

    def lookup(self) -> Column:
        """Extract the value as text: strings unescaped, other types as serialized by the parser."""
        if self.key is not None:
            return F.col("members")[self.key]
        if _NESTED_PATH.fullmatch(self.path):
            json_type = self._json_type(F.try_parse_json("raw_record"))
            has_value = F.isnotnull("members") & (json_type != "VOID")
            return F.when(has_value, F.get_json_object("raw_record", self.path))
        return F.lit(None).cast("string")

    def number(self) -> Column:
        """Cast the text to the column type, or return null unless it is a JSON number that fits."""
        number = self.text.try_cast(self.kind)
        if self.kind in ("int", "bigint"):
            # A cast also accepts ' 7', '+7' and '007'. Valid JSON integers round-trip unchanged.
            return F.when(
                (number.cast("string") == self.text) | (self.text == "-0"), number
            )
        # Rounding 1e-999999999 as a decimal would take a billion digits, so cast via double.
        number = F.when(self.text.rlike(_ORDINARY_NUMBER), number).when(
            self.text.rlike(_LARGE_EXPONENT_NUMBER),
            self.text.try_cast("double").try_cast(self.kind),
        )
        return (
            F.when(F.abs(number) < float("inf"), number)
            if self.kind == "double"
            else number
        )

    def may_be_quoted(self) -> Column:
        """Check whether the raw value could be a JSON string, plain or Unicode-escaped."""
        raw = F.col("raw_record")
        is_escaped = raw.contains("\\u00") & raw.rlike(r"\\u00(?:[23]|[46]5)")
        return self.text.isNotNull() & (
            raw.contains(F.concat(self.text, F.lit('"'))) | is_escaped
        )

    def is_quoted(self) -> Column:
        """Check whether a numeric-looking value is a string in the record's `_variant`."""
        return self.may_be_quoted() & (self._json_type(F.col("_variant")) == "STRING")

    def may_be_respelled(self) -> Column:
        """Check whether the text could be a number, array or object normalized by the parser."""
        text = self.text
        may_be_float = text.between("-", ":") & text.contains(".") | text.endswith(
            'Infinity"'
        )
        return (
            may_be_float | (text == "0") | text.startswith("[") | text.startswith("{")
        )

    def spelled(self) -> Column:
        """Return the value as text, preserving the raw literal for top-level non-string values."""
        return (
            self.text
            if self.key is None
            else F.coalesce(F.col("_spelled")[self.key], self.text)
        )

    def _json_type(self, variant: Column) -> Column:
        return F.schema_of_variant(F.variant_get(variant, self.path, "variant"))


def _extract_fields(df: DataFrame, sources: list[_ColumnSource]) -> DataFrame:
    """Add the sources' text and numeric columns, plus raw literals in `_spelled` where needed."""
    numeric_columns = {
        source.name: source.number() for source in sources if not source.is_text
    }
    needs_raw_literals = any_of(
        (
            source.may_be_respelled()
            if source.is_text
            else numeric_columns[source.name].isNull() & (source.text != "")
        )
        for source in sources
    )
    text_df = df.withColumns({source.text_name: source.lookup() for source in sources})
    keys = [source.key for source in sources if source.key is not None]
    return text_df.withColumns(
        {
            **numeric_columns,
            "_spelled": F.when(needs_raw_literals, _extract_raw_literals(keys)),
        }
    )


def _extract_raw_literals(keys: list[str]) -> Column:
    """Extract the numbers, arrays and objects under `keys` verbatim: 1.50, not the parser's 1.5.

    A single pass over the record's tokens tracks nesting depth and the offsets of top-level values.
    """

    def consume_token(state: Column, token: Column) -> Column:
        is_top_level = state.depth == 1
        ends_value = is_top_level & token.isin(",", "}")
        key = F.get(F.map_keys("members"), state.member)
        raw_value = F.substr("raw_record", state.start, state.at - state.start)
        value = F.trim(raw_value, F.lit(" \t\n\r"))
        should_capture = (
            ends_value & key.isin(keys) & ~value.startswith('"') & (value != "null")
        )
        updated_literals = F.map_concat(state.found, F.create_map(key, value))
        depth_delta = token.isin("[", "{").cast("int") - token.isin("]", "}").cast(
            "int"
        )
        return F.struct(
            (state.at + F.length(token)).alias("at"),
            (state.depth + depth_delta).alias("depth"),
            (state.member + ends_value.cast("int")).alias("member"),
            F.when(is_top_level & (token == ":"), state.at + 1)
            .otherwise(state.start)
            .alias("start"),
            F.when(should_capture, updated_literals)
            .otherwise(state.found)
            .alias("found"),
        )

    initial_state = "struct(1 at, 0 depth, 0 member, 1 start, CAST(map() AS map<string, string>) found)"
    tokens = F.regexp_extract_all("raw_record", F.lit(_TOKEN), 0)
    return F.aggregate(
        tokens, F.expr(initial_state), consume_token, lambda state: state.found
    )
