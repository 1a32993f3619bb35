import os
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from spinmart.storage import files, merge_table, scratch
from spinmart.storage.database import Database, StrictLoadError, Table
from spinmart.storage.lake import Lake
from spinmart.storage.merge_table import MergeTable
from tests.support import (
    Stop,
    assert_same_rows,
    list_data_files,
    create_local_df,
    collect_sorted_rows,
    fail_at_move,
    stopping,
    write_files,
)

PEOPLE = Table("people", {"id": "bigint", "name": "string"}, required=("id",))
VISITS = Table(
    "visits", {"number": "bigint", "name": "string"}, key="number", identity=True
)


def people(spark, *rows):
    return create_local_df(spark, "a bigint, b string", rows)


def test_insert_binds_columns_by_position_and_casts_to_schema(spark, database):
    database.insert(
        PEOPLE,
        create_local_df(spark, "id bigint, name string", [(7, "1")]),
        ["name", "id"],
    )
    database.insert(PEOPLE, create_local_df(spark, "x bigint", [(2,)]), ["id"])
    assert collect_sorted_rows(spark.sql(f"SELECT * FROM {database.name}.people")) == [
        (1, "7"),
        (2, None),
    ]
    for columns in (["id"], ["id", "age"], ["id", "id"]):
        with pytest.raises(ValueError, match="cannot bind"):
            database.insert(PEOPLE, people(spark), columns)


def test_append_preserves_existing_files_and_quarantines_null_ids(spark, database):
    people_df = people(spark, (1, "a"), (None, "b"))
    database.insert(PEOPLE, people_df)
    files_before = list_data_files(database.location)
    database.insert(PEOPLE, people_df)
    assert files_before < list_data_files(database.location)
    assert collect_sorted_rows(database.read(PEOPLE)) == [(1, "a")] * 2
    faults_df = database.rejects(PEOPLE).select("name", F.inline("faults"))
    assert collect_sorted_rows(faults_df) == [("b", "id", "null_value", None)] * 2


def test_overwrite_preserves_earlier_rejects_and_can_empty_table(spark, database):
    database.insert(PEOPLE, people(spark, (1, "a"), (None, "b")))
    database.insert(PEOPLE, people(spark, (2, "c")), replace=True)
    assert collect_sorted_rows(database.read(PEOPLE)) == [(2, "c")]
    database.insert(PEOPLE, people(spark), replace=True)
    assert collect_sorted_rows(database.read(PEOPLE)) == []
    assert collect_sorted_rows(database.rejects(PEOPLE), "name") == [("b",)]


def test_overwrite_can_read_from_target_table(spark, database):
    database.insert(PEOPLE, people(spark, (1, "a"), (1, "a")))
    database.insert(PEOPLE, database.read(PEOPLE).distinct(), replace=True)
    assert collect_sorted_rows(database.read(PEOPLE)) == [(1, "a")]


def test_failed_overwrite_preserves_existing_rows(spark, database):
    database.insert(PEOPLE, people(spark, (1, "a")))
    failing_df = spark.range(1).select("id", F.raise_error("stopped").cast("string"))
    with pytest.raises(SparkRuntimeException, match="stopped"):
        database.insert(PEOPLE, failing_df, replace=True)
    assert collect_sorted_rows(database.read(PEOPLE)) == [(1, "a")]


def test_uncommitted_rows_are_excluded_from_next_load(spark, database):
    with fail_at_move(1):
        database.insert(PEOPLE, people(spark, (1, "a")), replace=True)
    database.insert(PEOPLE, people(spark), replace=True)
    assert collect_sorted_rows(database.read(PEOPLE)) == []


def test_rows_that_fail_to_cast_are_rejected(spark, database):
    table = Table("albums", {"title": "string", "year": "int"})
    albums_df = create_local_df(
        spark, "title string, year string", [("a", "2004"), ("b", "soon")]
    )
    database.insert(table, albums_df)
    with pytest.raises(StrictLoadError):
        database.insert(table, albums_df, replace=True, strict=True)
    assert collect_sorted_rows(database.read(table)) == [("a", 2004)]
    faults_df = database.rejects(table).select(F.inline("faults"))
    assert collect_sorted_rows(faults_df) == [("year", "bad_value", "soon")] * 2


@pytest.mark.parametrize("replace", [False, True])
def test_failed_strict_load_leaves_table_unchanged(spark, database, replace):
    database.insert(PEOPLE, people(spark, (0, "a")), strict=True)
    with pytest.raises(StrictLoadError, match="people_rejects"):
        database.insert(
            PEOPLE, people(spark, (2, "b"), (None, "c")), replace=replace, strict=True
        )
    assert collect_sorted_rows(database.read(PEOPLE)) == [(0, "a")]
    assert collect_sorted_rows(database.rejects(PEOPLE), "name") == [("c",)]


def test_reusing_load_id_overwrites_previous_attempt(spark, database):
    for load_id, row in [("one", (1, "a")), ("two", (2, "b")), ("one", (1, "again"))]:
        database.insert(PEOPLE, people(spark, row), load_id=load_id)
    assert collect_sorted_rows(database.read(PEOPLE)) == [(1, "again"), (2, "b")]


def test_retried_load_removes_rows_and_rejects_of_previous_attempt(spark, database):
    table = Table("moments", {"at": "timestamp_ntz"}, required=("at",), filed_by="at")
    for ts in (None, datetime(2018, 11, 1), datetime(2018, 12, 1), None):
        database.insert(
            table, create_local_df(spark, "at timestamp_ntz", [(ts,)]), load_id="one"
        )
        assert collect_sorted_rows(database.read(table)) + collect_sorted_rows(
            database.rejects(table), "at"
        ) == [(ts,)]


def test_each_load_is_scanned_for_max_key_only_once(spark, database):
    visits_df = spark.range(0, 5, numPartitions=1).select(F.lit("visit"))
    database.insert(VISITS, visits_df, load_id="first")
    database.insert(VISITS, visits_df, load_id="second")
    for path, _ in list_data_files(
        f"{database.location}/visits/outcome=accepted/load_id=first"
    ):
        # Corrupt the file so that reading it would fail the test.
        path.write_text("not Parquet")
    database.insert(VISITS, visits_df, load_id="third")
    third_load_df = database.read_loads(VISITS, ["third"], "accepted")
    assert collect_sorted_rows(third_load_df, "number") == [
        (key,) for key in range(10, 15)
    ]


def test_identity_keys_are_unique_stable_and_increasing(spark, database):
    database.insert(VISITS, spark.range(0, 50, numPartitions=4).select(F.lit("old")))
    first_load_rows = collect_sorted_rows(database.read(VISITS))
    database.insert(VISITS, spark.range(0, 50, numPartitions=4).select(F.lit("new")))
    all_rows = collect_sorted_rows(database.read(VISITS))
    assert all_rows[:50] == first_load_rows and first_load_rows[0][0] == 0
    assert len({key for key, _ in all_rows}) == 100


def test_read_days_prunes_other_month_partitions(spark, database):
    table = Table("moments", {"at": "timestamp_ntz"}, filed_by="at")
    timestamps = [
        datetime(2018, 11, 30),
        datetime(2018, 12, 1, 5),
        datetime(2018, 12, 2),
    ]
    database.insert(
        table, create_local_df(spark, "at timestamp_ntz", [(ts,) for ts in timestamps])
    )
    spark.sql(
        f"INSERT INTO {database.name}.moments VALUES (TIMESTAMP_NTZ '2018-12-01 06:00')"
    )
    for path, _ in list_data_files(database.location):
        if "2018-11" in path.parent.name:
            # Corrupt the file so that reading it would fail the test.
            path.write_text("not Parquet")
    rows = collect_sorted_rows(database.read_days(table, [date(2018, 12, 1)]))
    assert rows == [(datetime(2018, 12, 1, 5),), (datetime(2018, 12, 1, 6),)]


def test_new_database_reads_and_drops_existing_data_at_its_location(spark, database):
    database.insert(PEOPLE, people(spark, (1, "a"), (None, "b")))
    new_database = Database(spark, f"{database.name}_later", database.location)
    assert new_database.exists(PEOPLE) and collect_sorted_rows(
        new_database.read(PEOPLE)
    ) == [(1, "a")]
    new_database.drop(PEOPLE)
    new_database.drop(PEOPLE)
    assert not new_database.exists(PEOPLE)
    new_database.create(PEOPLE)
    assert (
        new_database.read(PEOPLE).isEmpty() and new_database.rejects(PEOPLE).isEmpty()
    )


def test_drop_preserves_files_not_written_by_a_load(spark, tmp_path):
    write_files(tmp_path, {"people/readme.txt": "keep"})
    database = Database(spark, "annotated", str(tmp_path))
    database.insert(PEOPLE, people(spark, (1, "a")))
    database.drop(PEOPLE)
    assert (tmp_path / "people/readme.txt").exists() and database.attach() == {}


def test_database_location_is_fixed_at_creation(spark, tmp_path):
    location = tmp_path / "it's here"
    Database(spark, "placed", os.path.relpath(location)).insert(
        PEOPLE, people(spark, (1, "a"))
    )
    assert list_data_files(location) and collect_sorted_rows(
        Database(spark, "placed").read(PEOPLE)
    ) == [(1, "a")]
    with pytest.raises(ValueError, match="lies at"):
        Database(spark, "placed", str(tmp_path / "elsewhere"))


def test_externally_created_table_cannot_be_dropped_or_modified(spark, database):
    spark.range(1).write.saveAsTable(f"{database.name}.people")
    for operation in (
        database.drop,
        lambda table: database.insert(table, people(spark)),
    ):
        with pytest.raises(ValueError, match="something else"):
            operation(PEOPLE)
    assert collect_sorted_rows(spark.table(f"{database.name}.people")) == [(0,)]


def test_non_empty_strings_round_trip_as_lake_partition_values(spark, tmp_path):
    ids = [
        "A1",
        "007",
        "a/b=c%20",
        " ",
        "Å",
        "x" * 300,
        "__HIVE_DEFAULT_PARTITION__",
        "__other__",
    ]
    df = create_local_df(
        spark, "id string, n bigint", [(value, 1) for value in [*ids, "", None]]
    )
    Lake(spark, str(tmp_path)).replace("by_id", df, ["id"])
    assert_same_rows(spark.table("by_id"), [(value, 1) for value in [*ids, None, None]])
    assert (tmp_path / "by_id.parquet" / "id=A1").is_dir()


def test_parquet_reader_recovers_partition_values_that_fit_directory_names(
    spark, tmp_path
):
    ids = [
        "x" * 252,
        "/" * 84,
        "__other__",
        *["Aé"] * files.supports_non_ascii_names(spark, str(tmp_path)),
    ]
    lake = Lake(spark, str(tmp_path))
    lake.replace(
        "fit",
        create_local_df(spark, "n bigint, id string", [(1, value) for value in ids]),
        ["id"],
    )
    assert_same_rows(
        spark.read.parquet(lake.path("fit")), [(1, value) for value in ids]
    )

    lake.replace(
        "unfit",
        create_local_df(spark, "n bigint, id string", [(1, "a"), (1, "x" * 253)]),
        ["id"],
    )
    stored_df = spark.read.parquet(lake.path("unfit"))
    assert collect_sorted_rows(stored_df, "id", "unfiled_id") == [
        (None, "x" * 253),
        ("a", None),
    ]


def test_lake_overwrites_its_own_failed_write_but_not_unrelated_directories(
    spark, tmp_path
):
    write_files(tmp_path, {"theirs.parquet/notes.txt": "keep"})
    with pytest.raises(FileExistsError):
        Lake(spark, str(tmp_path)).replace("theirs", spark.range(1))
    assert (tmp_path / "theirs.parquet/notes.txt").exists()

    failing_df = spark.range(1).select(
        F.raise_error("stopped").cast("string").alias("text")
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        Lake(spark, str(tmp_path)).replace("ours", failing_df)
    Lake(spark, str(tmp_path)).replace("ours", spark.range(1))
    assert collect_sorted_rows(Lake(spark, str(tmp_path)).read("ours")) == [(0,)]


def create_counts_table(spark, path, **options):
    return MergeTable(spark, str(path), "n bigint, part string", "part", **options)


def add_one(stored):
    return stored.withColumn("n", F.col("n") + 1)


def test_merge_step_is_idempotent_and_rewrites_only_target_partitions(spark, tmp_path):
    table = create_counts_table(spark, tmp_path)
    table.append(create_local_df(spark, "n bigint, part string", [(1, "a"), (1, "b")]))
    files_before = list_data_files(tmp_path / "part=b")
    for step in ("first", "second", "first"):
        table.merge(step, ["a"], add_one)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [
        (1, "b"),
        (3, "a"),
    ]
    assert list_data_files(tmp_path / "part=b") == files_before


@pytest.mark.parametrize("published_rows", [0, 1, 2])
def test_merge_interrupted_during_publish_completes_on_retry(
    spark, tmp_path, published_rows
):
    table = create_counts_table(spark, tmp_path)
    table.append(create_local_df(spark, "n bigint, part string", [(1, "a"), (1, "b")]))
    original_overwrite = merge_table.overwrite_partitions

    def partially_overwrite_then_fail(df, *args):
        original_overwrite(df.limit(published_rows), *args)
        raise Stop

    with stopping(merge_table, "overwrite_partitions", partially_overwrite_then_fail):
        table.merge("step", ["a", "b"], add_one)
    create_counts_table(spark, tmp_path).merge("step", ["a", "b"], add_one)
    assert collect_sorted_rows(table.read()) == [(2, "a"), (2, "b")]


def test_merge_removes_moved_rows_from_source_partition(spark, tmp_path):
    table = create_counts_table(spark, tmp_path, rows_move=True)
    table.append(create_local_df(spark, "n bigint, part string", [(1, "a")]))
    table.merge(
        "move", ["a", "b", "c"], lambda stored: stored.withColumn("part", F.lit("b"))
    )
    assert collect_sorted_rows(table.read()) == [(1, "b")]


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    materialized_df = scratch.materialize(spark.range(3), "kept")
    with scratch.Scratch(spark, "brief") as scratch_space:
        (path,) = scratch_space.save(spark.range(0, 3, numPartitions=1)).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in path
    assert not files.exists(spark, path)
    assert materialized_df.count() == 3


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))
