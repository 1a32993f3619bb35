"""SQL data quality checks that compare query results with expected values."""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from numbers import Number

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NullType, NumericType

from spinmart.operators.frames import union_all
from spinmart.sources import feeds


class CheckFailed(ValueError):
    """Raised when a check returns an unexpected value. `report` holds all check results."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


@dataclass(frozen=True)
class Check:
    """A SQL query and the scalar value expected in the first column of its first row.

    In `sql`, `{table}` refers to the table being checked and `{name}` to any other supplied table.
    All other braces are literal. Numbers are compared by value, with true treated as 1, and never
    match strings. Expected dates and timestamps may be given as strings. An expected value of
    None matches a null or an empty result.
    """

    sql: str
    expected: object


Suite = Mapping[str, Sequence[Check]]


def parse_suite(suite_json: str) -> Suite:
    """Parse a check suite from JSON of the form `{"users": [{"sql": "...", "expected": 0}]}`."""
    return {
        name: [Check(**check) for check in checks]
        for name, checks in json.loads(suite_json).items()
    }


def no_nulls(column: str) -> Check:
    """Build a check that the column contains no nulls."""
    return Check(f"SELECT count(*) FROM {{table}} WHERE `{column}` IS NULL", 0)


def no_duplicates(column: str) -> Check:
    """Build a check that the column's distinct count equals the row count. Nulls also fail it."""
    return Check(f"SELECT count(*) - count(DISTINCT `{column}`) FROM {{table}}", 0)


def has_rows() -> Check:
    """Build a check that the table is not empty."""
    return Check("SELECT CAST(EXISTS (SELECT 1 FROM {table}) AS INT)", 1)


def evaluate_checks(
    tables: Mapping[str, DataFrame],
    suite: Suite,
    reference_tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Evaluate all tables' checks in one query, returning one row per check even if some fail.

    The `expected` and `actual` columns are strings. Checks may also query `reference_tables`,
    which are not validated themselves.
    """
    tables_without_checks = [name for name in tables if not suite.get(name)]
    if tables_without_checks or not tables:
        raise ValueError(f"there are no checks for the tables {tables_without_checks}")

    indexed_checks = [
        (name, index, check)
        for name in tables
        for index, check in enumerate(suite[name])
    ]
    results_df = union_all(
        _evaluate_check(
            {**(reference_tables or {}), **tables, "table": tables[name]}, check
        ).select(
            F.lit(position).alias("position"),
            F.lit(name).alias("table_name"),
            F.lit(index).alias("check_index"),
            "*",
        )
        for position, (name, index, check) in enumerate(indexed_checks)
    )
    # There is one row per check, so collect_list is bounded by the size of the suite.
    aggregated_df = results_df.agg(
        F.array_sort(F.collect_list(F.struct("*"))).alias("checks"),
        F.min(F.when(~F.col("passed"), F.col("position"))).alias("first_failed"),
    )
    return (
        aggregated_df.select(F.inline("checks"), "first_failed")
        .withColumn(
            "first_failure", F.col("position").eqNullSafe(F.col("first_failed"))
        )
        .drop("position", "first_failed")
    )


def enforce_checks(
    tables: Mapping[str, DataFrame],
    suite: Suite,
    reference_tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run the checks eagerly and return a materialized report unaffected by later loads.

    Raises `CheckFailed` with the table name and check index of the first failure in suite order.
    """
    lazy_report_df = evaluate_checks(tables, suite, reference_tables)
    results = lazy_report_df.toArrow()
    report_df = lazy_report_df.sparkSession.createDataFrame(
        results, lazy_report_df.schema
    )
    for result in results.to_pylist():
        if result["first_failure"]:
            message = "check {check_index} of table {table_name} measured {actual}, not {expected}"
            raise CheckFailed(message.format(**result), report_df)
    return report_df


def _evaluate_check(tables: Mapping[str, DataFrame], check: Check) -> DataFrame:
    """Evaluate one check and return a single row with `expected`, `actual` and `passed`."""
    placeholder_aliases = {
        f"{{{name}}}": f"t{index}" for index, name in enumerate(tables)
    }
    template = re.sub(
        "|".join([*map(re.escape, placeholder_aliases), "[{}]"]),
        lambda match: (
            f"{{{placeholder_aliases[match[0]]}}}"
            if match[0] in placeholder_aliases
            else match[0] * 2
        ),
        check.sql,
    )
    tables_by_alias = dict(zip(placeholder_aliases.values(), tables.values()))
    result_df = tables["table"].sparkSession.sql(template, **tables_by_alias)
    result_df = result_df.toDF(
        *(f"cell_{index}" for index in range(len(result_df.columns)))
    )
    actual = F.first("cell_0")
    expected = check.expected
    return result_df.limit(1).agg(
        F.lit(None if expected is None else str(expected))
        .cast("string")
        .alias("expected"),
        actual.cast("string").alias("actual"),
        _equals(actual, result_df.schema[0].dataType, expected).alias("passed"),
    )


def _equals(actual: Column, kind: DataType, expected: object) -> Column:
    if expected is None:
        return actual.isNull()
    is_numeric = isinstance(kind, NumericType | BooleanType)
    if kind == NullType() or isinstance(expected, Number) != is_numeric:
        return F.lit(False)
    if is_numeric:
        numeric_actual = actual.cast("int") if kind == BooleanType() else actual
        return numeric_actual.eqNullSafe(
            int(expected) if isinstance(expected, bool) else expected
        )
    # Cast from a string so timestamps compare consistently in any session time zone.
    typed_expected = F.lit(
        expected if isinstance(expected, bytes) else str(expected)
    ).try_cast(kind)
    return actual.isNotNull() & actual.eqNullSafe(typed_expected)


STORED_TABLE_SUITE: Suite = {
    "past_users": [no_nulls("user_id"), no_duplicates("user_id")],
    "song_records": [no_nulls("song_id"), no_nulls("artist_id")],
    "past_songplays": [no_nulls("songplay_id"), no_nulls("start_time"), has_rows()],
}


def quality_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the key columns of the stored users, song catalog and songplay fact tables."""
    tables = {name: feeds.read(spark, data_dir, name) for name in STORED_TABLE_SUITE}
    count_columns = {
        name: F.col(name).cast("bigint") for name in ("expected", "actual")
    }
    return evaluate_checks(tables, STORED_TABLE_SUITE).withColumns(count_columns)
