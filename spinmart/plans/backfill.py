"""Backfill the scheduled fact table by date, from templated source keys.

Each date is a separate load that can be rerun or resumed independently. Dates are still processed
in batches, so the catalog is joined once per batch rather than once per date. The backfill uses
its own staging tables and does not modify those of the scheduled runs.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from itertools import batched, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.models import hourly as model
from spinmart.operators.frames import union_all
from spinmart.plans import staging
from spinmart.sources import feeds
from spinmart.sources.raw_store import Keys, RawStore, render_key
from spinmart.storage.database import ACCEPTED, REJECTED, Database, LoadBatch, Table
from spinmart.storage.partitions import repartition_for_write

DATES_PER_PASS = 100

EVENTS = Table(
    "backfill_events", {"run_date": "string", **model.STAGING_EVENTS.columns}
)
SONGS = Table("backfill_songs", model.STAGING_SONGS.columns)
_COUNT_COLUMNS = ("staged_rows", "rejected_lines", "fact_rows", "matched_rows")
RUNS = Table(
    "backfill_runs", {"run_date": "date", **dict.fromkeys(_COUNT_COLUMNS, "bigint")}
)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return every date from `start_date` to `end_date`, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def run(
    database: Database,
    store: RawStore,
    paths: staging.Paths,
    dates: Sequence[date],
    template: str = staging.DAY_TEMPLATE,
    song_prefix: str = staging.SONG_PREFIX,
    dates_per_pass: int = DATES_PER_PASS,
    song_paths: staging.Paths = None,
) -> None:
    """Load the log files for each date not yet recorded in `RUNS`, then record the date.

    Dates with no input lines are not recorded, so a later backfill checks for their files again.
    """
    prefixes = {day: render_key(template, day) for day in dates}
    for prefix, next_prefix in pairwise(sorted(prefixes.values())):
        if next_prefix.startswith(prefix):
            raise ValueError(
                f"{template!r} gives the files under {next_prefix!r} to several dates"
            )

    database.create(RUNS)
    pending = _get_pending_prefixes(database, prefixes)
    if not pending:
        return
    songs = staging.parse_records(
        store.documents(Keys.under(song_prefix)), SONGS, song_paths
    )
    database.load(SONGS, songs, replace=True, load_id="latest")
    for batch in batched(sorted(pending.items()), dates_per_pass):
        run_dates = [day.isoformat() for day, _ in batch]
        _load_dates(
            database, _read_lines_with_run_date(store, dict(batch)), paths, run_dates
        )
        _record_runs(database, run_dates)

    # Dates with only blank lines are not recorded yet. Re-read just the unrecorded dates' files.
    if unrecorded := _get_pending_prefixes(database, pending):
        blank_dates = (
            _read_lines_with_run_date(store, unrecorded).select("run_date").distinct()
        )
        database.insert(
            RUNS, blank_dates.withColumns(dict.fromkeys(_COUNT_COLUMNS, F.lit(0)))
        )


def _get_pending_prefixes(
    database: Database, prefixes: Mapping[date, str]
) -> dict[date, str]:
    recorded_dates = {
        day for (day,) in database.read(RUNS).select("run_date").collect()
    }
    return {
        day: prefix for day, prefix in prefixes.items() if day not in recorded_dates
    }


def _read_lines_with_run_date(
    store: RawStore, prefixes: Mapping[date, str]
) -> DataFrame:
    """Read the lines under each date's prefix and add `run_date` as a string column."""
    keys = Keys.under(*prefixes.values())
    run_dates = [day.isoformat() for day in prefixes]
    date_by_prefix = F.map_from_arrays(F.lit(list(keys.prefixes)), F.lit(run_dates))
    run_date = date_by_prefix[keys.prefix_of(F.col("file_path"))]
    return store.lines(keys).withColumn("run_date", run_date)


def _load_dates(
    database: Database, lines: DataFrame, paths: staging.Paths, run_dates: Sequence[str]
) -> None:
    """Stage the lines and load their plays. Persisted loads use their run date as the load ID."""
    load_batch = LoadBatch(run_dates, F.col("run_date"))
    parsed_events = staging.parse_records(lines, model.STAGING_EVENTS, paths)
    database.load(EVENTS, parsed_events, replace=True, load_id=load_batch)

    plays = model.songplays(database.read(EVENTS), database.read(SONGS), "run_date")
    checked_plays = repartition_for_write(plays, "run_date").withColumn(
        "faults", model.SONGPLAYS.null_faults()
    )
    database.load(model.SONGPLAYS, checked_plays, load_id=load_batch)


def _record_runs(database: Database, run_dates: Sequence[str]) -> None:
    """Insert each date's stored row counts into `RUNS`."""
    rejected = database.read_loads(EVENTS, run_dates, REJECTED)
    fact = database.read_loads(model.SONGPLAYS, run_dates, ACCEPTED)
    count_inputs = [
        database.read(EVENTS).selectExpr("run_date", "1 AS staged_rows"),
        rejected.selectExpr("run_date", "1 AS rejected_lines"),
        fact.selectExpr(
            "load_id AS run_date", "1 AS fact_rows", "songid AS matched_rows"
        ),
    ]
    database.insert(
        RUNS,
        union_all(count_inputs).groupBy("run_date").agg(*map(F.count, _COUNT_COLUMNS)),
    )


def dated_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty fact table for every date in the log file names and return `RUNS`."""
    database = Database.temporary(spark, "backfill")
    store = feeds.raw_store(spark, data_dir)
    file_date = F.regexp_extract("file_path", r"/(\d{4}-\d\d-\d\d)", 1).try_cast("date")
    file_paths = (
        store.lines(Keys.under(staging.LOG_PREFIX)).select("file_path").distinct()
    )
    date_rows = (
        file_paths.filter(F.year(file_date) > 0).select(file_date).distinct().collect()
    )
    run(
        database, store, feeds.log_paths(spark, data_dir), [day for (day,) in date_rows]
    )
    return database.read(RUNS)
