"""Generators for a small dataset with many ties, nulls, duplicates and boundary values.

All of the data, including the corrupted JSON, is synthetic.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import LOG_KEYS, LOG_PATHS, append_to_table, make_event, ms, record

TITLES = [
    "Alpha",
    "alpha",
    " Alpha\t",
    "Alpa",
    "Beta",
    "",
    " ",
    "é",
    "é",
    "𝄞",
    "～",
    "€" * 100,
]
ARTISTS = ["Ann", "ANN", "Ann  Lee", "ann lee", "Bo", "", "𝄞", "～"]
LENGTHS = [152.4, 152.5, 152.9, 153.5, 154.5, 0.0, -0.0, -2.5, 0.4, 100_000.0]
USERS = [0, 1, 2, 3, 4, 5, -7, 2**62]
SESSION_IDS = [7, 7, 7, 7, 7, 0, 1, 2, 3, 4, 5, 6, -1, 2**62]
PAGES = ["NextSong"] * 12 + [
    "nextsong",
    "NextSong ",
    "Error",
    "Upgrade",
    "Submit Upgrade",
    "Home",
]
LEVELS = ["free", "free", "paid", "paid", "Paid", "unknown", ""]
USER_AGENTS = [
    "A/1 (Box 7; rev 2)",
    "A/1 ( box )",
    "A/1 ()(x)",
    "A/1 (open",
    "A/1",
    "a;(b\nc)",
    "",
]
ARTIST_IDS = [
    "A1",
    "A2",
    "007",
    "a/b=c%20",
    "",
    " ",
    "Å",
    "x" * 300,
    "__HIVE_DEFAULT_PARTITION__",
]
BASE_TIMESTAMPS_MS = [
    0,
    *map(ms, ["2018-03-11 02:30", "2018-11-04 01:30", "2018-12-24", "2018-12-31"]),
]
OFFSETS_MS = [
    0,
    0,
    1,
    -1,
    -1500,
    999,
    76_250,
    300_000,
    300_001,
    1_800_000,
    3_600_001,
    86_400_000,
]
ARRIVAL_TIMES = [
    datetime(2018, 3, 11, 2, 30, 0, 999),
    datetime(2018, 11, 4, 1, 30),
    datetime(2018, 12, 31, 23, 59, 59, 999_999),
]
LOG_FILES = [
    "log_data/2018/12/2018-12-31-events.json",
    "log_data/2018/12/2018-12-31-events2.json",
    "log_data/2019/01/2019-01-01-events.json",
    "log_data/2019/01/2019-01-02-events.json.bak",
    "log_data/2019/01/2018-12-30-events.json",
    "log_data/2019/02/2019-02-30-events.json",
    "log_data_old/2018/12/2018-12-01-events.json",
    "other/2018/12/2018-12-01-events.json",
]
SONG_FOLDERS = [
    "song_data/A/A/A",
    "song_data/A/A/A_retry",
    "song_data/A/B/C",
    "song_data_old/A/A/A",
]


def _random_value_or_null(rng: Random, values):
    return None if rng.random() < 0.06 else rng.choice(values)


def _generate_row_with_duplicates(rng: Random, fields: dict[str, list]) -> list[dict]:
    """Sample a row from each field's candidate values and return one or two copies of it."""
    row = {name: _random_value_or_null(rng, values) for name, values in fields.items()}
    return [
        row | {"arrived_at": rng.choice(ARRIVAL_TIMES)}
        for _ in range(rng.choice([1, 1, 2]))
    ]


def generate_edge_case_events(count: int = 900, seed: int = 1) -> list[dict]:
    rng, rows = Random(seed), []
    for _ in range(count):
        fields = {
            "song": TITLES,
            "artist": ARTISTS,
            "length": LENGTHS,
            "userid": USERS,
            "sessionid": SESSION_IDS,
            "iteminsession": [-1, *range(12), 31, 32, 64],
            "page": PAGES,
            "level": LEVELS,
            "firstname": ["Kim"],
            "lastname": ["Oak", "oak"],
            "gender": ["F"],
            "location": ["Elm, XY", "Ash, XY", ""],
            "useragent": USER_AGENTS,
            "status": [200, 399, 400],
            "registration": [
                timestamp_ms + 0.5 for timestamp_ms in BASE_TIMESTAMPS_MS[1:]
            ],
            "ts": [rng.choice(BASE_TIMESTAMPS_MS) + rng.choice(OFFSETS_MS)],
        }
        rows += _generate_row_with_duplicates(rng, fields)
    rng.shuffle(rows)
    return rows


def generate_edge_case_records(count: int = 400, seed: int = 2) -> list[dict]:
    rng, rows = Random(seed), []
    for _ in range(count):
        fields = {
            "song_id": ["", " ", *(f"S{index}" for index in range(count // 2))],
            "title": TITLES,
            "artist_name": ARTISTS,
            "duration": LENGTHS,
            "artist_id": ARTIST_IDS,
            "artist_location": ["Elm", "", " \t", "é" * 129],
            "artist_latitude": [-0.5, -2.5, 2.5, 90.0, 90.5],
            "artist_longitude": [-180.0, 0.49999, 10.0, 181.0],
            "year": [0, -5, 1999, 2000],
            "num_songs": [1],
        }
        rows += _generate_row_with_duplicates(rng, fields)
    return rows


def _to_noisy_json(rng: Random, fields: dict, indent: int | None = None) -> str:
    numeric_keys = [
        key for key, value in fields.items() if isinstance(value, (int, float))
    ]
    for key in rng.sample(
        numeric_keys, min(len(numeric_keys), rng.choice([0, 0, 0, 1, 2]))
    ):
        fields[key] = rng.choice(
            [str(fields[key]), "", " ", "x", 2.5, 2**40, True, "007", [1]]
        )
    if rng.random() < 0.1:
        key = rng.choice(list(fields))
        fields[key.upper()] = fields.pop(key)
    text = json.dumps(fields, ensure_ascii=rng.random() < 0.5, indent=indent)
    corrupted = [
        "",
        " \t",
        "null",
        f"[{text}]",
        text[:40],
        text + " x",
        text[:-1] + ',"a":1,"a":2}',
    ]
    return rng.choice(
        [*corrupted, f" {text} ", text[:-1] + ',"more":{"ts":1}}', *[text] * 40]
    )


def _generate_log_lines(rng: Random, events: list[dict]):
    yield {
        "file_path": "log_data/2019/01/2019-01-05-events.json",
        "line_no": 1,
        "raw_line": "",
    }
    for line_no, row in enumerate(events, 1):
        text = _to_noisy_json(rng, {key: row.get(key.lower()) for key in LOG_KEYS})
        yield {"file_path": rng.choice(LOG_FILES), "line_no": line_no, "raw_line": text}


def _generate_song_files(rng: Random, records: list[dict]):
    for index, row in enumerate(records):
        fields = {key: value for key, value in row.items() if key != "arrived_at"}
        text = _to_noisy_json(rng, fields, indent=rng.choice([None, 2]))
        yield {
            "file_path": f"{rng.choice(SONG_FOLDERS)}/T{index}.json",
            "raw_text": text,
        }


def _generate_past_songplays(events: list[dict], records: list[dict]):
    """Yield fact table rows that overlap the events and include ids missing from the catalog."""
    valid_events = [
        row for row in events if row["userid"] is not None and row["ts"] is not None
    ]
    songs_by_key = {
        (row["title"], row["artist_name"], row["duration"]): row for row in records
    }
    for index, row in enumerate(valid_events[:200]):
        song = songs_by_key.get((row["song"], row["artist"], row["length"]), {})
        yield {
            "songplay_id": 3 * index,
            "start_time": datetime(1970, 1, 1)
            + timedelta(seconds=int(row["ts"] / 1000)),
            "user_id": row["userid"],
            "level": row["level"],
            "song_id": song.get("song_id") or "gone",
            "artist_id": song.get("artist_id") or "gone",
            "session_id": row["sessionid"],
            "location": row["location"],
            "user_agent": row["useragent"],
        }


def write_edge_case_data(data_dir: Path) -> None:
    rng = Random(3)
    events = generate_edge_case_events()
    records = generate_edge_case_records()
    paths = [
        {"path_no": 10 * index, "json_path": path}
        for index, path in enumerate(LOG_PATHS)
    ]
    users = [
        {
            "user_id": user_id,
            "first_name": "Kim",
            "last_name": last_name,
            "gender": "F",
            "level": "paid",
        }
        for user_id in (1, 2, 2, 3, 99)
        for last_name in ("Oak", None)
    ]
    append_to_table(data_dir, "listen_events", events[::2])
    append_to_table(data_dir, "listen_events", events[1::2])
    append_to_table(data_dir, "song_records", records)
    append_to_table(data_dir, "log_jsonpaths", reversed(paths))
    append_to_table(data_dir, "log_lines", _generate_log_lines(rng, events))
    append_to_table(
        data_dir,
        "song_files",
        _generate_song_files(rng, generate_edge_case_records(250, seed=4)),
    )
    append_to_table(
        data_dir, "past_songplays", _generate_past_songplays(events, records)
    )
    append_to_table(data_dir, "past_users", users)


def write_extreme_data(data_dir: Path) -> None:
    """Write the edge-case data plus rows with numeric values at the limits of their types."""
    write_edge_case_data(data_dir)
    extreme_ints = [2**63 - 1, -(2**63), 2**53 + 1, 9 * 10**15, -9 * 10**15]
    extreme_floats = [1.7e308, -1e300]
    events = [
        make_event(**{column: value}, page=page)
        for page in set(PAGES)
        for columns, values in [
            (("ts", "sessionid", "userid", "iteminsession", "status"), extreme_ints),
            (("length", "registration"), extreme_floats),
        ]
        for column in columns
        for value in values
    ]
    records = [record(year=year) for year in extreme_ints]
    records += [
        record(duration=value, artist_latitude=value) for value in extreme_floats
    ]
    append_to_table(data_dir, "listen_events", events)
    append_to_table(data_dir, "song_records", records)
