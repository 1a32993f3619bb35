"""Execute a series of scheduled runs and retries, reporting the state of the tables after each."""

from collections.abc import Collection, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.models.hourly import STAGING_SONGS, TABLES
from spinmart.operators.frames import union_all
from spinmart.plans import hourly, staging
from spinmart.quality.assertions import Check, CheckFailed, Suite, no_nulls
from spinmart.sources import feeds
from spinmart.sources.raw_store import RawStore
from spinmart.storage.database import Database


class RunAttempt(NamedTuple):
    """A run and the dimensions it overwrites. Reusing an earlier `run_time` makes it a retry."""

    run_time: datetime
    replace: Collection[str] = ()


MONTHLY_ATTEMPTS = (
    RunAttempt(datetime(2018, 11, 12), ["time"]),
    RunAttempt(datetime(2018, 12, 12), ["time"]),
    RunAttempt(datetime(2019, 1, 12), ["time", "songs", "artists"]),
    RunAttempt(datetime(2018, 12, 12), ["time"]),
)
MONTHLY_CHECKS: Suite = {
    "users": [Check("SELECT max(level) FROM {table}", "paid")],
    "songs": [
        Check("SELECT try_divide(count(DISTINCT struct(*)), count(*)) FROM {table}", 1)
    ],
    "artists": [no_nulls("artistid")],
    "time": [
        Check("SELECT count(*) - (SELECT count(*) FROM {songplays}) FROM {table}", 0)
    ],
    "songplays": [
        Check("SELECT count_if(playid NOT RLIKE '^[0-9a-f]{32}$') FROM {table}", 0)
    ],
}


def run_attempts(
    database: Database,
    store: RawStore,
    paths: staging.Paths,
    attempts: Sequence[RunAttempt],
    checks: Suite,
    **options,
) -> DataFrame:
    """Run the attempts in order, even if checks fail. `options` are passed to `hourly.run`.

    Returns each `attempt`'s check report, with its `run_date` and each table's `row_count` after
    that attempt.
    """
    checked_tables = [table for table in TABLES if table.name in checks]
    reports = []
    for attempt_number, (run_time, replace) in enumerate(attempts, 1):
        try:
            report = hourly.run(
                database,
                store,
                paths,
                run_time,
                replace=replace,
                checks=checks,
                **options,
            )
        except CheckFailed as error:
            report = error.report
        row_counts = {
            table.name: database.read(table).count() for table in checked_tables
        }
        row_count_map = F.map_from_arrays(
            F.lit(list(row_counts)), F.lit(list(row_counts.values()))
        )
        metadata_columns = {
            "attempt": F.lit(attempt_number),
            "run_date": F.lit(run_time.date()),
            "row_count": row_count_map[F.col("table_name")].cast("bigint"),
        }
        reports.append(report.withColumns(metadata_columns))
    return union_all(reports)


def scheduled_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three monthly loads and a late retry; return row counts and check results for each."""
    history = run_attempts(
        Database.temporary(spark, "schedule"),
        feeds.raw_store(spark, data_dir),
        feeds.log_paths(spark, data_dir),
        MONTHLY_ATTEMPTS,
        MONTHLY_CHECKS,
        log_template=staging.MONTH_TEMPLATE,
        song_paths=[f"$['{name}']" for name in STAGING_SONGS.columns],
    )
    is_text = F.col("expected").try_cast("double").isNull()
    return history.select(
        "attempt",
        "run_date",
        "table_name",
        "row_count",
        F.when(is_text, F.col("actual")).alias("actual_text"),
        F.when(~is_text, F.col("actual").try_cast("double")).alias("actual_number"),
        "passed",
    )
