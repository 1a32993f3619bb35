from datetime import date, datetime

import pytest

from spinmart.sources.raw_store import FileStore, Keys, PackedStore, render_key
from tests.support import (
    assert_same_rows,
    create_local_df,
    collect_sorted_rows,
    write_files,
)

FILES = {
    "log_data/y.json": "y",
    "log_data/2018/11/x.json": "x1\n\nx3",
    "log_data/2018/11/x.json.bak": "bak",
    "log_data/2018/12/a+b %41[1].json": "odd name",
    "log_data_old/z.json": "z",
    "song_data/A/empty.json": "",
    "song_data/A/two lines.json": "one\r\ntwo\n",
}


@pytest.fixture(params=["files", "packed"])
def store(request, spark, tmp_path):
    if request.param == "files":
        write_files(tmp_path / "the bucket", FILES)
        return FileStore(spark, str(tmp_path / "the bucket"))
    lines = [(path, line) for path, text in FILES.items() for line in text.splitlines()]
    return PackedStore(
        create_local_df(spark, "file_path string, raw_line string", lines),
        create_local_df(spark, "file_path string, raw_text string", FILES.items()),
    )


def texts(records_df):
    return [text for (text,) in collect_sorted_rows(records_df, "raw_record")]


def test_prefix_matches_as_literal_string_not_directory(store):
    all_log_lines = ["", "bak", "odd name", "x1", "x3", "y", "z"]
    assert texts(store.lines(Keys.under("log_data"))) == all_log_lines
    assert texts(store.lines(Keys.under("log_data/2018/11/x.json."))) == ["bak"]
    assert texts(store.lines(Keys.under("log_data/2018/12/a+b %41["))) == ["odd name"]


def test_supports_multiple_prefixes_of_different_lengths(store):
    assert texts(store.lines(Keys.under("log_data/y", "log_data_old/", "gone"))) == [
        "y",
        "z",
    ]


def test_glob_wildcard_does_not_match_path_separator(store):
    assert texts(store.lines(Keys.matching("log_data/*.json"))) == ["y"]
    assert texts(store.lines(Keys.matching("log_data/*/*/*.json"))) == [
        "",
        "odd name",
        "x1",
        "x3",
    ]


def test_returns_no_rows_when_no_files_match(spark, store):
    assert texts(store.lines(Keys.under("log_data/2030/"))) == []
    known_paths_df = create_local_df(spark, "file_path string", [])
    for prefix in ("nothing", "nothing/"):
        assert texts(store.new_documents(Keys.under(prefix), known_paths_df)) == []


def test_new_documents_preserve_paths_and_contents(spark, store):
    known_file, *new_files = FILES.items()
    documents_df = store.new_documents(
        Keys.under(""), create_local_df(spark, "file_path string", [known_file[:1]])
    )
    assert_same_rows(documents_df, new_files)


def test_key_templates_render_from_date_or_datetime():
    assert (
        render_key("logs/{run:%Y/%m}/{ds}", date(2018, 1, 2))
        == "logs/2018/01/2018-01-02"
    )
    assert (
        render_key("logs/{ds}/{run:%H}", datetime(2018, 1, 2, 3))
        == "logs/2018-01-02/03"
    )
    assert (
        render_key("{execution_date.month:02d}/{ds_nodash}", date(2018, 1, 2))
        == "01/20180102"
    )
