"""A synthetic song catalog with many more artists than the Spark session has cores."""

from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame

from tests.support import LOG_PATHS, append_to_table, make_log_line, make_song_json


def write_artist_feeds(spark, data_dir: Path, at_least: int = 0) -> int:
    """Write the raw feeds, with one song per artist, and return the number of artists."""
    num_artists = max(at_least, 20 + 5 * spark.sparkContext.defaultParallelism)
    texts = [
        make_song_json(song_id=f"S{n}", artist_id=f"A{n}") for n in range(num_artists)
    ]
    songs = [
        {"file_path": f"song_data/A/B/C/{n}.json", "raw_text": t}
        for n, t in enumerate(texts)
    ]
    log_row = {
        "file_path": "log_data/2018/11/events.json",
        "line_no": 1,
        "raw_line": make_log_line(),
    }
    paths = [{"path_no": n, "json_path": path} for n, path in enumerate(LOG_PATHS, 1)]
    for name, rows in (
        ("song_files", songs),
        ("log_lines", [log_row]),
        ("log_jsonpaths", paths),
    ):
        append_to_table(data_dir, name, rows)
    return num_artists


def collect_with_max_stage_tasks(df: DataFrame) -> tuple[list, int]:
    """Collect `df` and return its rows and the maximum task count of any stage involved."""
    sc = df.sparkSession.sparkContext
    job_group_id = uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        rows = df.collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return rows, max(stage.numTasks for stage in stages if stage)
