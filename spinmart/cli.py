"""Load, merge, check and query the listening data."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.merges import daily_totals, dimensions, double_loads, new_plays
from spinmart.models.warehouse import USERS
from spinmart.plans import (
    backfill,
    compaction,
    export,
    hourly,
    lake,
    staging,
    warehouse,
)
from spinmart.quality import migration
from spinmart.quality.assertions import CheckFailed, Suite, parse_suite, enforce_checks
from spinmart.queries import all_queries
from spinmart.session import build_session
from spinmart.sources import feeds
from spinmart.sources.json_records import read_path_list
from spinmart.sources.raw_store import FileStore, MixedStore, PackedStore, RawStore
from spinmart.storage.database import Database, StrictLoadError
from spinmart.storage.lake import Lake
from spinmart.streaming import (
    loads,
    playback_errors,
    stretches,
    totals,
    trending,
    unique_events,
)

logger = logging.getLogger("spinmart")

LIVE_TABLES = {
    "unique-events": unique_events.keep_unique_events,
    "hourly-plays": totals.keep_hourly_plays,
    "user-state": totals.keep_user_state,
    "trending-songs": trending.keep_trending_songs,
    "stretches": stretches.keep_stretches,
    "error-links": playback_errors.keep_error_links,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return 1 if a strict load or a data quality check fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30} {inspect.getdoc(query)}")
        return 0
    try:
        args.run(spark or build_session(f"spinmart {args.command}"), args)
    except (StrictLoadError, CheckFailed) as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_raw_store(spark: SparkSession, args: Namespace) -> RawStore:
    store = (
        feeds.raw_store(spark, args.input)
        if args.packed
        else FileStore(spark, args.input)
    )
    if not args.packed_songs:
        return store
    songs = compaction.read_packed(spark, args.packed_songs)
    return MixedStore(store, PackedStore(document_table=songs))


def _load_paths(spark: SparkSession, path_list: str | None) -> staging.Paths:
    return read_path_list(spark, path_list) if path_list else None


def _load_suite(path: str) -> Suite:
    return parse_suite(Path(path).read_text(encoding="utf-8"))


def _get_database(spark: SparkSession, args: Namespace) -> Database:
    return Database(spark, args.database, args.location)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a data directory and show the first rows or write the full result."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Stage the JSON files and append to the warehouse fact and dimension tables."""
    database = _get_database(spark, args)
    paths = _load_paths(spark, args.path_list)
    store = _build_raw_store(spark, args)
    song_paths = _load_paths(spark, args.song_path_list)
    warehouse.run(
        database, store, paths, args.logs, args.songs, args.strict, song_paths
    )
    warehouse.summarize_load(database).orderBy("table_name", "outcome").show(100)


def _reset_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Drop and recreate the seven warehouse tables."""
    warehouse.reset(_get_database(spark, args)).show()


def _load_lake(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the data lake's Parquet tables from the JSON files."""
    lake.run(
        Lake(spark, args.output),
        _build_raw_store(spark, args),
        songs=args.only != "logs",
        logs=args.only != "songs",
        song_glob=args.song_glob,
        log_glob=args.log_glob,
        song_folders=args.song_folders,
        by_month=args.by_month,
    )


def _run_hourly_load(spark: SparkSession, args: Namespace) -> None:
    """Run one scheduled load: reload staging, populate the star schema and run the checks."""
    hourly.run(
        _get_database(spark, args),
        _build_raw_store(spark, args),
        _load_paths(spark, args.path_list),
        args.run_time,
        log_template=args.logs,
        song_template=args.songs,
        song_paths=_load_paths(spark, args.song_path_list),
        replace=hourly.DIMENSIONS if args.replace == [] else args.replace or (),
        checks=args.checks,
        strict=args.strict,
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the scheduled fact table over a date range, skipping dates already loaded."""
    backfill.run(
        _get_database(spark, args),
        _build_raw_store(spark, args),
        _load_paths(spark, args.path_list),
        backfill.date_range(args.first, args.last or args.first),
        template=args.template,
        song_prefix=args.songs,
        song_paths=_load_paths(spark, args.song_path_list),
    )


def _compact_songs(spark: SparkSession, args: Namespace) -> None:
    """Compact song files into Parquet, skipping those already compacted."""
    compaction.compact_song_files(spark, _build_raw_store(spark, args), args.output)


def _export_plays(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the denormalized export of plays joined to users, songs, artists and times."""
    export.export_plays(_get_database(spark, args), Lake(spark, args.output))


def _compare_warehouse_to_lake(spark: SparkSession, args: Namespace) -> None:
    """Write the keys whose rows differ between a warehouse and a lake to a new directory."""
    mismatches = migration.diff_warehouse_and_lake(
        _get_database(spark, args), Lake(spark, args.lake)
    )
    mismatches.write.parquet(args.output)


def _repair_plays(spark: SparkSession, args: Namespace) -> None:
    """Move plays duplicated by repeated loads out of the warehouse fact table."""
    double_loads.deduplicate_songplays(_get_database(spark, args))


def _merge_plays(spark: SparkSession, args: Namespace) -> None:
    """Insert plays that are missing from the warehouse fact table."""
    events = feeds.listen_events(spark, args.data_dir)
    song_records = feeds.song_records(spark, args.data_dir)
    new_plays.merge_plays(_get_database(spark, args), events, song_records)


def _merge_users(spark: SparkSession, args: Namespace) -> None:
    """Upsert each user's latest name and level into the warehouse users table."""
    latest_users = dimensions.get_latest_users(
        feeds.listen_events(spark, args.data_dir)
    )
    dimensions.upsert_table(_get_database(spark, args), USERS, latest_users).groupBy(
        "action"
    ).count().show()


def _merge_songs(spark: SparkSession, args: Namespace) -> None:
    """Upsert the song files into the catalog."""
    merged = dimensions.merge_song_files(
        _get_database(spark, args), _build_raw_store(spark, args), args.songs
    )
    merged.groupBy("action").count().show()


def _merge_totals(spark: SparkSession, args: Namespace) -> None:
    """Merge one named delivery of events into the daily totals per artist."""
    events = feeds.listen_events(spark, args.data_dir)
    table = daily_totals.totals_table(spark, args.output)
    daily_totals.apply_deliveries(table, events, F.lit(args.delivery))


def _stream_staging(spark: SparkSession, args: Namespace) -> None:
    """Parse and stage the log files that have arrived since the last run."""
    lines = _read_line_stream(spark, args)
    paths = _load_paths(spark, args.path_list)
    loads.stage_new_lines(_get_database(spark, args), lines, paths)


def _stream_logs(spark: SparkSession, args: Namespace) -> None:
    """Stage new song files, then load new log files into the scheduled fact table."""
    database = _get_database(spark, args)
    paths = _load_paths(spark, args.path_list)
    songs = FileStore(spark, args.input).document_stream(args.songs)
    song_records = loads.stage_new_songs(
        database, songs, _load_paths(spark, args.song_path_list)
    )
    loads.load_new_lines(database, _read_line_stream(spark, args), paths, song_records)


def _read_line_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return FileStore(spark, args.input).line_stream(
        args.logs, maxBytesPerTrigger=args.batch_bytes
    )


def _stream_fact(spark: SparkSession, args: Namespace) -> None:
    """Load the events that have arrived since the last run into the scheduled fact table."""
    song_records = feeds.song_records(spark, args.data_dir)
    loads.load_new_plays(
        _get_database(spark, args), _read_event_stream(spark, args), song_records
    )


def _stream_live_table(spark: SparkSession, args: Namespace) -> None:
    """Update a live table with the events that have arrived since the last run."""
    LIVE_TABLES[args.table](_read_event_stream(spark, args), args.output)


def _read_event_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    read_options = {"maxBytesPerTrigger": args.batch_bytes}
    return feeds.read_stream(spark, args.data_dir, "listen_events", **read_options)


def _run_checks(spark: SparkSession, args: Namespace) -> None:
    """Run a suite of SQL checks on catalog tables and fail on the first mismatch."""
    db_tables = _get_database(spark, args).attach() if args.database else {}
    tables = {
        name: db_tables[name] if name in db_tables else spark.table(name)
        for name in args.suite
    }
    enforce_checks(tables, args.suite, db_tables).show(truncate=40)


_OPTIONS = {
    "name": {
        "choices": list(all_queries()),
        "metavar": "QUERY",
        "help": "see the list command",
    },
    "table": {"choices": list(LIVE_TABLES)},
    "suite": {
        "type": _load_suite,
        "help": 'JSON like {"users": [{"sql": "...", "expected": 0}]}',
    },
    "--checks": {
        "type": _load_suite,
        "default": hourly.KEY_CHECKS,
        "help": "a suite, as for check",
    },
    "--input": {"required": True, "help": "root folder of the raw JSON files"},
    "--packed": {
        "action": "store_true",
        "help": "the input is a data folder of packed files",
    },
    "--packed-songs": {"help": "read the songs from this output of compact"},
    "--lake": {"required": True, "help": "folder of the lake's tables"},
    "--data-dir": {"required": True, "help": "folder of the Parquet feeds"},
    "--output": {"required": True, "help": "folder to write to"},
    "--database": {"required": True, "help": "database in Spark's catalog"},
    "--location": {"help": "folder of the database, unless a metastore knows it"},
    "--path-list": {
        "help": "JSON file that maps log keys to columns; by default, their names do"
    },
    "--song-path-list": {"help": "the same for the keys of song files"},
    "--logs": {"default": staging.LOG_PREFIX, "help": "key prefix of the log files"},
    "--songs": {"default": staging.SONG_PREFIX, "help": "key prefix of the song files"},
    "--strict": {
        "action": "store_true",
        "help": "refuse a load that holds a faulty row",
    },
    "--only": {"choices": ["songs", "logs"], "help": "run one half alone"},
    "--song-glob": {"default": staging.SONG_GLOB},
    "--log-glob": {"default": staging.LOG_GLOB},
    "--song-folders": {
        "nargs": "*",
        "default": lake.SONG_PARTITION_COLUMNS,
        "metavar": "COLUMN",
    },
    "--by-month": {
        "action": "store_true",
        "help": "partition plays and times by year and month",
    },
    "--run-time": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "names the run",
    },
    "--replace": {
        "nargs": "*",
        "choices": hourly.DIMENSIONS,
        "help": "all, if none is named",
    },
    "--first": {"required": True, "type": date.fromisoformat},
    "--last": {"type": date.fromisoformat, "help": "by default the first date"},
    "--template": {
        "default": staging.DAY_TEMPLATE,
        "help": "key prefix of one date's logs",
    },
    "--delivery": {
        "required": True,
        "help": "a name that was merged before is skipped",
    },
    "--batch-bytes": {
        "type": int,
        "default": 2**40,
        "help": "input size of one micro-batch",
    },
}

_RAW_OPTIONS = "--input --packed --packed-songs"
_TARGET_OPTIONS = "--database --location"
_PATH_OPTIONS = "--path-list --song-path-list"
_COMMANDS = {
    "query": (_run_query, "name --data-dir"),
    "warehouse": (
        _load_warehouse,
        f"{_RAW_OPTIONS} {_TARGET_OPTIONS} {_PATH_OPTIONS} --logs --songs --strict",
    ),
    "reset": (_reset_warehouse, _TARGET_OPTIONS),
    "lake": (
        _load_lake,
        f"{_RAW_OPTIONS} --output --only --song-glob --log-glob --song-folders --by-month",
    ),
    "hourly": (
        _run_hourly_load,
        f"{_RAW_OPTIONS} {_TARGET_OPTIONS} {_PATH_OPTIONS} --run-time --logs --songs --replace --checks --strict",
    ),
    "backfill": (
        _backfill,
        f"{_RAW_OPTIONS} {_TARGET_OPTIONS} {_PATH_OPTIONS} --first --last --template --songs",
    ),
    "compact": (_compact_songs, f"{_RAW_OPTIONS} --output"),
    "export": (_export_plays, f"{_TARGET_OPTIONS} --output"),
    "compare": (_compare_warehouse_to_lake, f"{_TARGET_OPTIONS} --lake --output"),
    "repair-plays": (_repair_plays, _TARGET_OPTIONS),
    "merge-plays": (_merge_plays, f"--data-dir {_TARGET_OPTIONS}"),
    "merge-users": (_merge_users, f"--data-dir {_TARGET_OPTIONS}"),
    "merge-songs": (_merge_songs, f"{_RAW_OPTIONS} {_TARGET_OPTIONS} --songs"),
    "merge-totals": (_merge_totals, "--data-dir --output --delivery"),
    "stream-staging": (
        _stream_staging,
        f"--input {_TARGET_OPTIONS} --path-list --logs --batch-bytes",
    ),
    "stream-logs": (
        _stream_logs,
        f"--input {_TARGET_OPTIONS} {_PATH_OPTIONS} --logs --songs --batch-bytes",
    ),
    "stream-fact": (_stream_fact, f"--data-dir {_TARGET_OPTIONS} --batch-bytes"),
    "stream": (_stream_live_table, "table --data-dir --output --batch-bytes"),
    "check": (_run_checks, "suite --location"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("spinmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.choices["query"].add_argument(
        "--output", help="new folder for the result, as Parquet"
    )
    subparsers.choices["check"].add_argument(
        "--database", help="database of the suite's tables"
    )
    return parser
