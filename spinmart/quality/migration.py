"""Data reconciliation for migrating analysts from the warehouse to the data lake."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.models import lake as lake_model
from spinmart.models import warehouse as model
from spinmart.operators.frames import union_all
from spinmart.parallel import run_in_parallel
from spinmart.plans import lake as lake_plan
from spinmart.plans import warehouse
from spinmart.sources import feeds
from spinmart.storage.database import Database
from spinmart.storage.lake import Lake
from spinmart.storage.scratch import create_temp_folder

# (warehouse table, corresponding lake table, key column used to group differences)
TABLE_MAPPINGS = (
    (model.SONGPLAY, lake_model.SONGPLAYS_TABLE, "session_id"),
    (model.USERS, lake_model.USERS_TABLE, "user_id"),
    (model.SONG, lake_model.SONG_TABLE, "song_id"),
    (model.ARTIST, lake_model.ARTIST_TABLE, "artist_id"),
    (model.TIME, lake_model.TIME_TABLE, "start_time"),
)


def diff_warehouse_and_lake(database: Database, lake: Lake) -> DataFrame:
    """Return warehouse, lake and common row counts for each key whose rows differ.

    Surrogate keys are ignored, empty strings are treated as null, and comparisons are null-safe.
    Neither side is modified.
    """
    warehouse_tables, reports = database.attach(), []
    for table, lake_table, key in TABLE_MAPPINGS:
        columns, lake_df = table.supplied_columns, lake.read(lake_table)
        lake_columns = {_normalize_column_name(name): name for name in lake_df.columns}
        report = _find_mismatched_keys(
            warehouse_tables[table.name]
            .select(*map(_to_lake_format, columns))
            .toDF(*columns),
            lake_df.select(
                *(lake_columns[_normalize_column_name(name)] for name in columns)
            ).toDF(*columns),
            key,
        )
        reports.append(report.select(F.lit(table.name).alias("table_name"), "*"))
    return union_all(reports)


def _normalize_column_name(name: str) -> str:
    return name.lower().replace("_", "").replace("lattitude", "latitude")


def _to_lake_format(name: str) -> Column:
    if name in ("user_id", "start_time"):
        return F.col(name).cast("string")
    return F.col(name) + 1 if name == "weekday" else F.col(name)


def _find_mismatched_keys(
    warehouse_df: DataFrame, lake_df: DataFrame, key: str
) -> DataFrame:
    """Diff using two aggregations instead of a join, avoiding skew from hot keys or duplicates."""
    combined_df = warehouse_df.withColumn("in_lake", F.lit(False)).union(
        lake_df.withColumn("in_lake", F.lit(True))
    )
    empty_to_null = {
        name: F.nullif(name, F.lit(""))
        for name, dtype in combined_df.dtypes
        if dtype == "string"
    }
    row_counts = (
        combined_df.withColumns(empty_to_null)
        .groupBy(*warehouse_df.columns)
        .agg(
            F.count_if(~F.col("in_lake")).alias("ours"),
            F.count_if("in_lake").alias("theirs"),
        )
    )
    return (
        row_counts.groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(
            F.sum("ours").alias("warehouse_rows"),
            F.sum("theirs").alias("lake_rows"),
            F.sum(F.least("ours", "theirs")).alias("common_rows"),
        )
        .filter(F.col("common_rows") < F.greatest("warehouse_rows", "lake_rows"))
    )


def lake_migration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and the lake from the same files and list the keys whose rows differ."""
    database = Database.temporary(spark, "migration")
    lake = Lake(spark, create_temp_folder(spark, "lake"))
    store = feeds.raw_store(spark, data_dir)
    run_in_parallel(
        spark,
        lambda: warehouse.run(database, store, feeds.log_paths(spark, data_dir)),
        lambda: lake_plan.run(lake, store),
    )
    return diff_warehouse_and_lake(database, lake)
