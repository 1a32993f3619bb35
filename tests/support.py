"""Test data builders and result comparison helpers. All people and songs are fictional."""

import json
import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from spinmart.sources.feeds import SCHEMAS
from spinmart.storage import files

LOG_KEYS = """
    artist auth firstName gender itemInSession lastName length level location method page
    registration sessionId song status ts userAgent userId""".split()
LOG_PATHS = [f"$['{key}']" for key in LOG_KEYS]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def ms(moment: str) -> int:
    """Convert an ISO timestamp, interpreted as UTC, to epoch milliseconds."""
    return round(datetime.fromisoformat(moment).replace(tzinfo=UTC).timestamp() * 1000)


def make_event(**overrides) -> dict:
    """Build a `listen_events` row, by default a play of the song in `record()`."""
    return {
        "page": "NextSong",
        "song": "Alpha",
        "artist": "Ann",
        "length": 152.9,
        "level": "free",
        "sessionid": 10,
        "userid": 1,
        "ts": ms("2018-11-11"),
        "arrived_at": datetime(2018, 11, 11, 1),
    } | overrides


def record(**overrides) -> dict:
    """Build a `song_records` row."""
    return default_song_fields() | {"arrived_at": datetime(2018, 10, 1)} | overrides


def default_song_fields() -> dict:
    return {
        "song_id": "S1",
        "title": "Alpha",
        "artist_id": "A1",
        "artist_name": "Ann",
        "duration": 152.9,
        "year": 2004,
    }


def make_song_json(**overrides) -> str:
    """Build the JSON content of a song file."""
    return json.dumps(default_song_fields() | overrides)


def make_log_line(**overrides) -> str:
    """Build a JSON log line, by default a play of the song in `make_song_json()`."""
    play = {key: make_event().get(key.lower()) for key in LOG_KEYS} | {"userId": "1"}
    return json.dumps(play | overrides)


def create_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(list(rows), schema)


def create_events_df(spark, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table("listen_events", rows), SCHEMAS["listen_events"]
    )


def create_records_df(spark, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table("song_records", rows), SCHEMAS["song_records"]
    )


def create_local_df(spark, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples as a local relation, so reads need no Python worker."""
    columns = [column.split() for column in schema.split(",")]
    row_dicts = [
        {name: value for (name, _), value in zip(columns, row)} for row in rows
    ]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, arrow_schema), schema)


def append_to_table(data_dir: Path, name: str, rows: Iterable[dict]) -> None:
    """Append the rows to a table in `data_dir` as one new Parquet file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_files(root: Path, contents_by_path: Mapping[str, str]) -> None:
    for path, text in contents_by_path.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())


def list_data_files(directory: Path | str) -> set[tuple[Path, int]]:
    """Return the path and modification time of each Parquet part file under a local directory."""
    paths = Path(str(directory).removeprefix("file:")).rglob("part-*.parquet")
    return {(path, path.stat().st_mtime_ns) for path in paths}


class Stop(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(owner, name: str, replacement):
    """Patch `owner.name` with `replacement` and assert that the block fails with `Stop`."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, replacement)
        with pytest.raises((Stop, StreamingQueryException)) as exc_info:
            yield
    assert exc_info.type is Stop or "Stop" in str(exc_info.value)


def fail_at_move(call_number: int):
    """Fail an overwrite at a file move: before it is staged (1) or after truncation (2)."""
    original_move, call_counter = files.move, count(1)

    def move_or_fail(*args):
        if next(call_counter) == call_number:
            raise Stop
        original_move(*args)

    return stopping(files, "move", move_or_fail)


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_glob}'"
            )
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, nulls first."""
    result = result.select(list(columns)) if columns else result
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match as multisets, with a float tolerance as summation order may vary."""
    if isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names
        expected = collect_sorted_rows(expected)
    actual = collect_sorted_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_close, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        return (
            (0,)
            if value is None
            else (1, round(value, 6) if type(value) is float else value)
        )

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def _close(a, b) -> bool:
    if type(a) is float and type(b) is float:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
