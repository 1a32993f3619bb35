"""Reports on raw JSON input: load errors, file audits, schema inference and schema drift."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.aggregates import sum_if
from spinmart.functions.faults import has_validation_errors
from spinmart.functions.text import is_blank
from spinmart.models.events import is_play
from spinmart.models.warehouse import STAGING_EVENTS, STAGING_SONGS
from spinmart.operators.frames import union_all
from spinmart.operators.joins import lookup_join
from spinmart.plans.staging import (
    LOG_GLOB,
    LOG_PREFIX,
    SONG_GLOB,
    SONG_PREFIX,
    parse_records,
)
from spinmart.sources import feeds
from spinmart.sources.json_records import cast_and_validate_records, filter_json_objects
from spinmart.sources.raw_store import Keys, RawStore
from spinmart.storage.database import Database, Table
from spinmart.storage.scratch import materialize

LOAD_ERRORS = Table(
    "load_errors",
    dict.fromkeys(
        ("dataset", "file_path", "column_name", "reason", "raw_value", "raw_record"),
        "string",
    ),
)


def load_errors(
    store: RawStore,
    json_paths: Sequence[str],
    log_prefix: str = LOG_PREFIX,
    song_prefix: str = SONG_PREFIX,
) -> DataFrame:
    """Return one row per validation error for each record that warehouse staging would reject."""
    lines = store.lines(Keys.under(log_prefix))
    documents = store.documents(Keys.under(song_prefix))
    parsed_datasets = {
        "log": parse_records(lines, STAGING_EVENTS, json_paths),
        "song": parse_records(documents, STAGING_SONGS, clean=True),
    }
    return union_all(
        df.select(
            F.lit(name).alias("dataset"), "file_path", F.inline("faults"), "raw_record"
        )
        for name, df in parsed_datasets.items()
    )


def audit_files(lines: DataFrame, json_paths: Sequence[str]) -> DataFrame:
    """Return skipped, rejected and loaded line counts and the timestamp range per log file."""
    validated_df = cast_and_validate_records(
        lines, STAGING_EVENTS.columns, json_paths
    ).withColumns(
        {"skipped": is_blank(F.col("raw_record")), "loaded": ~has_validation_errors()}
    )
    is_skipped = F.col("skipped")
    is_loaded = F.col("loaded")
    return validated_df.groupBy("file_path").agg(
        F.count("*").alias("total_lines"),
        F.count_if(is_skipped).alias("skipped_lines"),
        F.count_if(~is_skipped & ~is_loaded).alias("rejected_lines"),
        F.count_if(is_loaded).alias("loaded_lines"),
        F.count_if(is_loaded & is_play()).alias("plays"),
        F.min(F.when(is_loaded, F.col("ts"))).alias("min_ts"),
        F.max(F.when(is_loaded, F.col("ts"))).alias("max_ts"),
    )


def infer_fields(records: DataFrame) -> DataFrame:
    """Infer a type for each top-level JSON field that is compatible with all of its values."""
    objects_df = filter_json_objects(records).select(
        F.try_parse_json("raw_record").alias("json")
    )
    fields_df = objects_df.lateralJoin(
        records.sparkSession.tvf.variant_explode(F.col("json").outer())
    )
    # A three-letter prefix identifies the JSON type, regardless of precision or nested schema.
    by_type = fields_df.groupBy(
        "key", F.left(F.schema_of_variant("value"), F.lit(3)).alias("kind")
    )
    is_null = F.col("kind") == "VOI"

    def all_types_in(*type_prefixes: str) -> Column:
        return F.bool_and(F.when(~is_null, F.col("kind").isin(*type_prefixes)))

    inferred_type = (
        F.when(all_types_in("BIG"), "bigint")
        .when(all_types_in("BIG", "DEC", "DOU"), "double")
        .when(all_types_in("BOO"), "boolean")
        .when(all_types_in("ARR"), "array")
        .when(all_types_in("OBJ"), "struct")
        .otherwise("string")
    )
    return (
        by_type.count()
        .groupBy(F.col("key").alias("field_name"))
        .agg(
            inferred_type.alias("inferred_type"),
            F.sum("count").alias("present_records"),
            sum_if("count", is_null).alias("null_records"),
        )
    )


def detect_schema_drift(lines: DataFrame, json_paths: Sequence[str]) -> DataFrame:
    """Report missing and unexpected fields per file, relative to the expected JSON paths."""
    field_names = {
        match[1]
        for path in json_paths
        if (match := re.fullmatch(r"\$\['([^']*)'\]", path))
    }
    schema_counts = (
        filter_json_objects(lines)
        .groupBy("file_path", F.map_keys("members").alias("keys"))
        .count()
    )
    schema_counts = materialize(schema_counts, "key-shapes")

    expected = F.lit(sorted(field_names)).cast("array<string>")
    drifted_fields = F.concat(
        F.array_except(expected, "keys"), F.array_except("keys", expected)
    )
    drift_type = F.when(F.array_contains(expected, F.col("field_name")), "missing")
    drift_counts = (
        schema_counts.select(
            "file_path", F.explode(drifted_fields).alias("field_name"), "count"
        )
        .groupBy("file_path", "field_name")
        .agg(
            drift_type.otherwise("unexpected").alias("drift"),
            F.sum("count").alias("affected_lines"),
        )
    )
    file_totals = schema_counts.groupBy("file_path").agg(
        F.sum("count").alias("object_lines")
    )
    return lookup_join(drift_counts, file_totals, ["file_path"])


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the validation errors for each rejected log line and song file."""
    database = Database.temporary(spark, "errors")
    errors = load_errors(
        feeds.raw_store(spark, data_dir), feeds.log_paths(spark, data_dir)
    )
    database.insert(LOAD_ERRORS, errors)
    return database.read(LOAD_ERRORS)


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each log file's line count with the rows that staging would load."""
    lines = feeds.raw_store(spark, data_dir).lines(Keys.under(LOG_PREFIX))
    return audit_files(lines, feeds.log_paths(spark, data_dir))


def json_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the log and song file schemas from all records, without sampling."""
    store = feeds.raw_store(spark, data_dir)
    datasets = {
        "log": store.lines(Keys.matching(LOG_GLOB)),
        "song": store.documents(Keys.matching(SONG_GLOB)),
    }
    return union_all(
        infer_fields(records).select(F.lit(name).alias("dataset"), "*")
        for name, records in datasets.items()
    )


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log files with schema drift: missing fields load as null, unmapped ones are dropped."""
    lines = feeds.raw_store(spark, data_dir).lines(Keys.under(""))
    return detect_schema_drift(lines, feeds.log_paths(spark, data_dir))
