"""Typed Parquet tables in a Spark catalog database, with NOT NULL checks and rejects tables.

Every table `t` has a companion table `t_rejects` for invalid rows. The two share a directory:

    <database>/t/outcome=accepted/load_id=<id>/part-*.parquet      the table t
    <database>/t/outcome=rejected/load_id=<id>/part-*.parquet      the table t_rejects

A single partitioned write populates both, so a load reads its input once and caches nothing.
Previous loads are never rewritten, and retrying a load with the same ID overwrites the earlier
attempt, including its rejects. Concurrent writers to the same table are not supported.

A full refresh is written to a staging partition and, once complete, moved to `outcome=ready`. Only
then is the table truncated and the load moved in. If the swap is interrupted, readers see the ready
load, and the next writer completes the move.
"""

import atexit
import json
import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.clock import filing_day, partition_month
from spinmart.functions.faults import (
    BAD_VALUE,
    VALIDATION_ERRORS_TYPE,
    NULL_VALUE,
    validation_error,
    collect_validation_errors,
    has_validation_errors,
)
from spinmart.operators.frames import empty_frame
from spinmart.storage import files, scratch
from spinmart.storage.partitions import (
    overwrite_partitions,
    overwrite_with_empty,
    read_partitions,
)

logger = logging.getLogger(__name__)

ACCEPTED = "accepted"
REJECTED = "rejected"
_INCOMING = "incoming"
_READY = "ready"

_REJECT_DETAILS = {
    "file_path": "string",
    "raw_record": "string",
    "faults": VALIDATION_ERRORS_TYPE,
}


class StrictLoadError(ValueError):
    """Raised when a strict load finds an invalid row. The target table is left unchanged."""


@dataclass(frozen=True)
class Table:
    """A table definition.

    `required` columns must not be null. `key` is the declared primary key, which is verified by the
    data quality checks but not enforced on load. With `identity`, the database generates the key.
    `filed_by` names the timestamp column used to partition each load by month, for `read_days`.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    key: str | None = None
    identity: bool = False
    filed_by: str | None = None

    @property
    def supplied_columns(self) -> list[str]:
        """The columns supplied by the caller, excluding any generated identity key."""
        return [
            name for name in self.columns if not (self.identity and name == self.key)
        ]

    def null_faults(self, *extra_checks: tuple[Column, Column]) -> Column:
        """Build a `faults` column from `extra_checks`, then null checks on the required columns."""
        null_checks = [
            (F.isnull(name), validation_error(NULL_VALUE, name))
            for name in self.required
        ]
        return collect_validation_errors([*extra_checks, *null_checks])


class LoadBatch(NamedTuple):
    """Multiple loads in a single write: their `ids`, and a column giving each row's load ID."""

    ids: Sequence[str]
    of_row: Column


def _columns_for_outcome(table: Table, outcome: str) -> Mapping[str, str]:
    return (
        {**table.columns, **_REJECT_DETAILS} if outcome == REJECTED else table.columns
    )


def _to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def _check_cast(name: str) -> tuple[Column, Column]:
    input_value = F.col(f"_given_{name}")
    return F.isnull(name) & input_value.isNotNull(), validation_error(
        BAD_VALUE, name, input_value.cast("string")
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Database:
    """A database in the session's catalog, created if it does not exist.

    Tables have explicit locations, so a session without a metastore can recover the data written
    by previous sessions when it is given the same `location`.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(f"not a database name: {name!r}")
        location = location and files.qualify_path(spark, location)
        location_clause = f" LOCATION {_quote_sql_string(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{location_clause}")
        self.spark = spark
        self.name = name
        self.location = unquote(spark.catalog.getDatabase(name).locationUri)
        if location and files.qualify_path(spark, self.location) != location:
            raise ValueError(
                f"the database {name} lies at {self.location}, not at {location}"
            )

    @classmethod
    def temporary(cls, spark: SparkSession, prefix: str) -> "Database":
        """Create an empty database in scratch space that is dropped when the application exits."""
        database = cls(
            spark, f"{prefix}_{uuid4().hex}", scratch.create_temp_folder(spark, prefix)
        )

        @atexit.register
        def drop_from_metastore() -> None:
            if spark.sparkContext._jsc is not None:
                spark.sql(f"DROP DATABASE IF EXISTS `{database.name}` CASCADE")

        return database

    def create(self, *tables: Table) -> None:
        """Create missing tables and finish any interrupted refresh. Current rows are preserved."""
        for table in tables:
            self._register(table)
            self._finish_replacing(table)

    def attach(self) -> dict[str, DataFrame]:
        """Register every table at the database location and return their DataFrames by name."""
        dfs_by_name = {}
        for name in files.list_child_names(self.spark, self.location):
            schema_path = self.notes_folder(Table(name, {}), "columns.json")
            if schema_json := files.read_text_file(self.spark, schema_path):
                self._register(table := Table(name, json.loads(schema_json)))
                dfs_by_name[name] = self.read(table)
        return dfs_by_name

    def drop(self, table: Table) -> None:
        """Drop a table if it exists, along with its data, rejects, metadata and staged loads."""
        if self.exists(table):
            outcomes = (_READY, _INCOMING, REJECTED, ACCEPTED)
            folders = [self._folder(table, outcome) for outcome in outcomes]
            for folder in (*folders, self.notes_folder(table, "")):
                if files.count_children(self.spark, folder):
                    overwrite_with_empty(self.spark, folder)
            self._refresh(table)
            for outcome in (ACCEPTED, REJECTED):
                self.spark.sql(f"DROP TABLE {self._name(table, outcome)}")

    def exists(self, table: Table) -> bool:
        """Check whether the table exists, registering data left by sessions without a metastore."""
        if files.has_glob_matches(self.spark, self._pattern(table, "*", "load_id=*")):
            self._register(table)
        return self._is_registered(table)

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows."""
        if ready_paths := self._ready_loads(table):
            return self._read_paths(table, ready_paths)
        return self.spark.table(self._name(table, ACCEPTED))

    def rejects(self, table: Table) -> DataFrame:
        """Read the table's rejected rows, with their validation errors in `faults`."""
        return self.spark.table(self._name(table, REJECTED))

    def read_loads(
        self, table: Table, load_ids: Sequence[str], outcome: str
    ) -> DataFrame:
        """Read the accepted or rejected rows of the given loads, including their `load_id`."""
        schema = f"{_to_ddl(_columns_for_outcome(table, outcome))}, load_id string"
        folder = self._folder(
            table, self._current(table) if outcome == ACCEPTED else outcome
        )
        return read_partitions(self.spark, folder, schema, "load_id", load_ids)

    def read_days(self, table: Table, days: Sequence[date]) -> DataFrame:
        """Read the rows where the `filing_day` of the `filed_by` column is in `days`.

        Lists only the matching month partitions, plus any files inserted directly through SQL.
        """
        months = ",".join(sorted({day.replace(day=1).isoformat() for day in days}))
        paths = self._entries(
            table, self._current(table), "part-*", f"*/filed={{{months}}}"
        )
        df = self._read_paths(table, paths)
        return df.filter(filing_day(F.col(table.filed_by)).isin(list(days)))

    def notes_folder(self, table: Table, subpath: str) -> str:
        """Return a metadata path for tracking load state. Only dropping the table clears it."""
        return f"{self._folder(table)}/_notes/{subpath}"

    def insert(
        self,
        table: Table,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        *,
        replace: bool = False,
        strict: bool = False,
        load_id: str | None = None,
    ) -> None:
        """Insert rows with the semantics of `INSERT INTO table (columns) SELECT ...`.

        The columns of `df` map by position to `columns` (by default, all non-generated columns)
        and are cast to the declared types. Omitted columns get null, or a new identity value. Rows
        with a failed cast or a null in a required column are rejected. See `load` for the
        remaining options.
        """
        columns = list(columns or table.supplied_columns)
        if (
            not len(df.columns)
            == len(columns)
            == len(set(columns) & set(table.columns))
        ):
            raise ValueError(f"cannot bind {df.columns} to {columns} of {table.name}")
        self.create(table)
        cast_exprs = [
            f"TRY_CAST({f'`{name}`' if name in columns else 'NULL'} AS {data_type}) AS `{name}`"
            for name, data_type in table.columns.items()
        ]
        input_df = df.toDF(*columns)
        cast_columns = [
            n
            for n, data_type in input_df.dtypes
            if table.columns[n] not in (data_type, "string")
        ]
        typed_df = input_df.selectExpr(
            *cast_exprs, *(f"`{name}` AS `_given_{name}`" for name in cast_columns)
        )
        if table.identity and table.key not in columns:
            typed_df = typed_df.withColumn(table.key, self._new_identity(table))
        validated_df = typed_df.withColumn(
            "faults", table.null_faults(*map(_check_cast, cast_columns))
        )
        self.load(table, validated_df, replace=replace, strict=strict, load_id=load_id)

    def load(
        self,
        table: Table,
        validated_df: DataFrame,
        *,
        replace: bool = False,
        strict: bool = False,
        load_id: str | LoadBatch | None = None,
    ) -> None:
        """Load a DataFrame containing the table's columns, matched by name, and `faults`.

        Invalid rows go to the rejects table. With `strict`, any invalid row raises
        `StrictLoadError` before the table is modified. With `replace`, the input overwrites the
        table and may itself be derived from it. Existing rows are preserved if the load fails, and
        previous rejects are kept.

        Passing a `load_id` (letters, digits, '-' and '_') makes the load idempotent.
        """
        self.create(table)
        resolved_id = load_id if isinstance(load_id, str) else uuid4().hex
        batch = (
            load_id
            if isinstance(load_id, LoadBatch)
            else LoadBatch([resolved_id], F.lit(resolved_id))
        )
        if not all(
            re.fullmatch(r"[\w-]+", identifier, re.ASCII) for identifier in batch.ids
        ):
            raise ValueError(f"not names for loads: {batch.ids}")

        if strict and not validated_df.filter(has_validation_errors()).isEmpty():
            self._write(
                table, validated_df.filter(has_validation_errors()), batch, _INCOMING
            )
            raise StrictLoadError(
                f"refused to load {table.name}; see {self._name(table, REJECTED)}"
            )
        self._write(table, validated_df, batch, _INCOMING if replace else ACCEPTED)
        if replace:
            staging_path = f"{self._folder(table, _INCOMING)}/load_id={_INCOMING}"
            files.make_folder(self.spark, staging_path)
            files.move(
                self.spark,
                staging_path,
                f"{self._folder(table, _READY)}/load_id={resolved_id}",
            )
            self._finish_replacing(table)
        logger.info(
            "%s %s.%s", "replaced" if replace else "appended to", self.name, table.name
        )

    def _name(self, table: Table, outcome: str) -> str:
        suffix = "_rejects" if outcome == REJECTED else ""
        return f"`{self.name}`.`{table.name}{suffix}`"

    def _is_registered(self, table: Table) -> bool:
        name = self._name(table, ACCEPTED)
        catalog = self.spark.catalog
        if not catalog.tableExists(name):
            return False
        if not catalog.tableExists(self._name(table, REJECTED)):
            raise ValueError(
                f"{name} has no rejects table, so something else created it"
            )
        return True

    def _folder(self, table: Table, outcome: str | None = None) -> str:
        folder = f"{self.location}/{table.name}"
        return f"{folder}/outcome={outcome}" if outcome else folder

    def _pattern(self, table: Table, outcome: str, entry_glob: str) -> str:
        return (
            f"{files.escape_glob(self._folder(table))}/outcome={outcome}/{entry_glob}"
        )

    def _ready_loads(self, table: Table) -> list[str]:
        return self._entries(table, _READY, "load_id=*")

    def _current(self, table: Table) -> str:
        return _READY if self._ready_loads(table) else ACCEPTED

    def _register(self, table: Table) -> None:
        if not self._is_registered(table):
            schema_path = self.notes_folder(table, "columns.json")
            files.write_text_if_absent(
                self.spark, schema_path, json.dumps(dict(table.columns))
            )
            self._create(table, REJECTED)
            self._create(table, ACCEPTED)

    def _create(self, table: Table, outcome: str) -> None:
        folder = self._folder(table, outcome)
        columns = _columns_for_outcome(table, outcome)
        files.make_folder(self.spark, folder)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name(table, outcome)} ({_to_ddl(columns)}) "
            f"USING parquet OPTIONS (recursiveFileLookup true) LOCATION {_quote_sql_string(folder)}"
        )

    def _entries(self, table: Table, outcome: str, *patterns: str) -> list[str]:
        globs = (self._pattern(table, outcome, pattern) for pattern in patterns)
        return [path for glob in globs for path in files.matches(self.spark, glob)]

    def _read_paths(self, table: Table, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, _to_ddl(table.columns))
        reader = self.spark.read.schema(_to_ddl(table.columns)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*map(files.escape_glob, paths))

    def _finish_replacing(self, table: Table) -> None:
        accepted_path = self._folder(table, ACCEPTED)
        for ready_path in self._ready_loads(table):
            if files.count_children(self.spark, accepted_path):
                overwrite_with_empty(self.spark, accepted_path)
            files.move(
                self.spark,
                ready_path,
                f"{accepted_path}/{ready_path.rpartition('/')[2]}",
            )
            self._refresh(table)

    def _new_identity(self, table: Table) -> Column:
        """Generate unique surrogate keys above all existing ones, with a separate range per task.

        Each stored load is scanned once for its maximum key. A marker file records the high-water
        mark so that later loads can skip the scan.
        """
        folder = self._folder(table, ACCEPTED)
        marker_folder = self.notes_folder(table, "keys")
        markers = [
            re.fullmatch(r"(.*) below (\d+)", n)
            for n in files.list_child_names(self.spark, marker_folder)
        ]
        upper_bounds = {marker[1]: int(marker[2]) for marker in markers if marker}
        unscanned_loads = {
            version: f"{folder}/{name}"
            for name, modified_at in files.get_modification_times(
                self.spark, folder
            ).items()
            if not name.startswith("_")
            and (version := f"{name} of {modified_at}") not in upper_bounds
        }
        next_key = max(upper_bounds.values(), default=0)
        if unscanned_loads:
            (max_key,) = (
                self._read_paths(table, [*unscanned_loads.values()])
                .agg(F.max(table.key))
                .first()
            )
            next_key = max(next_key, 0 if max_key is None else max_key + 1)
        for version in unscanned_loads:
            files.write_text_if_absent(
                self.spark, f"{marker_folder}/{version} below {next_key}"
            )
        return F.monotonically_increasing_id() + next_key

    def _write(
        self, table: Table, validated_df: DataFrame, batch: LoadBatch, destination: str
    ) -> None:
        """Write valid rows to `destination` and the rest to rejects, overwriting prior attempts."""
        is_invalid = has_validation_errors()
        valid_batch = (
            batch
            if destination == ACCEPTED
            else LoadBatch([_INCOMING], F.lit(_INCOMING))
        )
        partition_columns = {
            "outcome": F.when(is_invalid, REJECTED).otherwise(destination),
            "load_id": F.when(is_invalid, batch.of_row).otherwise(valid_batch.of_row),
        }
        if table.filed_by:
            partition_columns["filed"] = F.when(
                ~is_invalid, partition_month(F.col(table.filed_by))
            )
        reject_columns = [
            n
            for n in _REJECT_DETAILS
            if n in validated_df.columns and n not in table.columns
        ]
        output_df = validated_df.select(
            *table.columns,
            *(F.when(is_invalid, F.col(name)).alias(name) for name in reject_columns),
            *(value.alias(name) for name, value in partition_columns.items()),
        )

        file_glob = "*/part-*" if table.filed_by else "part-*"
        previous_files = {
            path.rpartition("/")[0]: path
            for outcome, ids in ((destination, valid_batch.ids), (REJECTED, batch.ids))
            for path in self._entries(
                table, outcome, f"load_id={{{','.join(ids)}}}/{file_glob}"
            )
        }
        overwrite_partitions(output_df, self._folder(table), *partition_columns)
        # Spark overwrites only the partitions this attempt has rows for, so clear any stale ones.
        for folder, file in previous_files.items():
            if files.exists(self.spark, file):
                overwrite_with_empty(self.spark, folder)
        self._refresh(table)

    def _refresh(self, table: Table) -> None:
        # `spark.catalog.refreshTable` would eagerly relist every file; this defers it until a read.
        session_state = self.spark._jsparkSession.sessionState()
        for outcome in (ACCEPTED, REJECTED):
            identifier = session_state.sqlParser().parseTableIdentifier(
                self._name(table, outcome)
            )
            session_state.catalog().refreshTable(identifier)
