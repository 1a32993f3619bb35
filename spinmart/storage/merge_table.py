"""Crash-safe merges into Parquet tables, without data loss or duplicates.

A merge derives new rows from existing ones, so an interrupted in-place overwrite would destroy its
own input. The new rows are written to a write-ahead journal first and published from there.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spinmart.operators.frames import empty_frame
from spinmart.storage import files
from spinmart.storage.ledger import Ledger
from spinmart.storage.partitions import (
    repartition_for_write,
    overwrite_partitions,
    read_partitions,
)


class Journal:
    """A write-ahead journal that stages the latest merge result and ensures it is published.

    `publish` receives the step's rows and the partitions that they replace. It must be idempotent,
    since a step that is interrupted while publishing is published again by the next run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        publish: Callable[[DataFrame, list[str]], None],
    ):
        self._spark = spark
        self._schema = schema
        self._publish = publish
        self._rows = f"{folder}/rows"
        self._note = f"{self._rows}/_step.json"
        self._published = Ledger(spark, f"{folder}/published")

    def rows(self) -> DataFrame:
        """Read the rows staged by the latest step."""
        return self._spark.read.schema(self._schema).parquet(self._rows)

    def recover(self) -> None:
        """Publish the latest step if it is fully staged but not yet published."""
        manifest_json = files.read_text_file(self._spark, self._note)
        if manifest_json is not None:
            manifest = json.loads(manifest_json)
            self._published.once(
                manifest["step"],
                lambda: self._publish(self.rows(), manifest["replaces"]),
            )

    def apply(
        self, step: str, build_fn: Callable[[], DataFrame], replaces: Sequence = ()
    ) -> None:
        """Stage and publish the result of `build_fn`, unless this step was already applied."""
        self.recover()
        if step in self._published:
            return
        build_fn().write.mode("overwrite").parquet(self._rows)
        manifest = {"step": step, "replaces": [str(value) for value in replaces]}
        files.write_text_if_absent(self._spark, self._note, json.dumps(manifest))
        self.recover()


class MergeTable:
    """A plain Parquet table at `path` whose merges rewrite only the affected partitions.

    `schema` includes the partition column. Set `rows_move` if a merge can leave a partition empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str,
        rows_move: bool = False,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition_by = partition_by
        self._rows_move = rows_move
        self._journal = Journal(spark, f"{path}/_journal", schema, self._publish)

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the whole table or the given partitions, recovering any interrupted merge first."""
        self._journal.recover()
        if partitions is not None:
            return self._read_partitions(partitions)
        if not files.exists(self._spark, self._path):
            return empty_frame(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(self._path)

    def append(self, df: DataFrame) -> None:
        """Append rows without reading or rewriting existing data."""
        self._journal.recover()
        df.write.mode("append").partitionBy(self._partition_by).parquet(self._path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, which must not be derived from this table."""
        self._journal.recover()
        overwrite_partitions(df, self._path, self._partition_by)

    def merge(
        self, step: str, partitions: Sequence, change: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite `partitions` by applying `change` to their rows, once per `step` name."""
        if partitions:
            self._journal.apply(
                step, lambda: change(self._read_partitions(partitions)), partitions
            )

    def _read_partitions(self, values: Sequence) -> DataFrame:
        return read_partitions(
            self._spark, self._path, self._schema, self._partition_by, values
        )

    def _publish(self, df: DataFrame, replaces: list[str]) -> None:
        partition_col = self._partition_by
        output_df = (
            repartition_for_write(df, partition_col) if len(replaces) > 1 else df
        )
        overwrite_partitions(output_df, self._path, partition_col)
        if self._rows_move:
            written_values = {
                str(value) for (value,) in df.select(partition_col).distinct().collect()
            }
            stale_partitions = {
                f"{partition_col}={value}" for value in set(replaces) - written_values
            }
            for name in stale_partitions & set(
                files.list_child_names(self._spark, self._path)
            ):
                df.drop(partition_col).limit(0).write.mode("overwrite").parquet(
                    f"{self._path}/{name}"
                )
