"""Two days of synthetic music service data as JSON files, with intentionally invalid records."""

import json
from pathlib import Path

from tests.support import LOG_PATHS, make_log_line, make_song_json, write_files

_BETA = {"song": "Beta", "length": 100.25}
_BETA_FILE = make_song_json(
    song_id="S3", title="Beta", duration=100.25, artist_location="Lyon"
)

FILES = {
    "paths.json": json.dumps({"jsonpaths": LOG_PATHS}),
    "song_data/A/A/A/T1.json": make_song_json(artist_location="", year=0),
    # Same title, different artist.
    "song_data/A/A/B/T2.json": make_song_json(
        song_id="S2", artist_id="A2", artist_name="Bo"
    ),
    # Duplicate delivery of the same record.
    "song_data/A/B/C/T3.json": _BETA_FILE,
    "song_data/A/B/C/T4.json": _BETA_FILE.replace(", ", ",\n"),
    "log_data/2018/11/2018-11-12-events.json": "\n".join(
        [
            # Two plays in the same second, and one whose duration matches only after rounding.
            make_log_line(ts=1541894400100),
            make_log_line(ts=1541894400900),
            make_log_line(ts=1541990258796, level="paid", sessionId=583, length=153.2),
        ]
    ),
    "log_data/2018/12/2018-12-31-events.json": "\n".join(
        [
            make_log_line(ts=1546214400000, userId="2", sessionId=20, **_BETA),
            make_log_line(
                ts=1546214460000, userId=2, sessionId=20, song="Not in the catalog"
            ),
            "",
            make_log_line(ts=1546214520000, userId="", page="Home", song=None),
            make_log_line(ts=1546214580000, userId="3", page="Error", **_BETA),
        ]
    ),
}
BAD_LOG = {
    "log_data/2018/12/2018-12-31-events2.json": "{bad\n" + make_log_line(userId="guest")
}
ANONYMOUS_PLAY = {"log_data/2018/12/2018-12-31-events3.json": make_log_line(userId="")}
BAD_SONG = {"song_data/A/A/A/T5.json": make_song_json(year="unknown")}


def write_service(root: Path, *extra_files: dict[str, str]) -> Path:
    for contents_by_path in (FILES, *extra_files):
        write_files(root, contents_by_path)
    return root
