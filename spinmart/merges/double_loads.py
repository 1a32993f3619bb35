"""Deduplication of plays that repeated loads appended to the warehouse fact table under new IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.models.warehouse import SONGPLAY
from spinmart.operators.joins import lookup_join
from spinmart.plans.warehouse import restore_table
from spinmart.sources import feeds
from spinmart.storage.database import Database, Table
from spinmart.storage.scratch import Scratch

REMOVED_DUPLICATES = Table(
    "songplay_removed", {**SONGPLAY.columns, "kept_id": "bigint"}
)


def deduplicate_songplays(database: Database) -> None:
    """Deduplicate fact rows that differ only by ID, keeping the lowest ID.

    Duplicates are written to `REMOVED_DUPLICATES` exactly once, before the fact table is
    overwritten, so an interrupted run loses no rows and is safe to retry. The fact table is not
    rewritten if it has no duplicates.
    """
    database.create(SONGPLAY, REMOVED_DUPLICATES)
    fact = database.read(SONGPLAY).withColumn(
        "play", F.struct(*SONGPLAY.supplied_columns)
    )
    # Grouping by the struct is null-safe, and duplicates are pre-aggregated before the shuffle.
    play_counts = fact.groupBy("play").agg(
        F.min(SONGPLAY.key).alias("kept_id"), F.count("*").alias("rows")
    )
    with Scratch(database.spark, "double-loads") as scratch:
        duplicate_groups = scratch.save(play_counts.filter("rows > 1").drop("rows"))
        if duplicate_groups.isEmpty():
            return
        joined = lookup_join(fact, duplicate_groups, ["play"], "left")
        is_duplicate = F.coalesce(F.col(SONGPLAY.key) > F.col("kept_id"), F.lit(False))
        new_duplicates = joined.filter(is_duplicate).join(
            database.read(REMOVED_DUPLICATES), SONGPLAY.key, "left_anti"
        )
        database.insert(
            REMOVED_DUPLICATES, new_duplicates.select(*REMOVED_DUPLICATES.columns)
        )
        columns = list(SONGPLAY.columns)
        database.insert(
            SONGPLAY,
            joined.filter(~is_duplicate).select(columns),
            columns,
            replace=True,
        )


def fact_double_load_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the existing fact table and return both the retained and the removed rows."""
    database = Database.temporary(spark, "repair")
    restore_table(database, SONGPLAY, feeds.past_songplays(spark, data_dir))
    deduplicate_songplays(database)
    retained = database.read(SONGPLAY).selectExpr(
        "*", "false AS removed", "songplay_id AS kept_id"
    )
    return retained.unionByName(
        database.read(REMOVED_DUPLICATES).withColumn("removed", F.lit(True))
    )
