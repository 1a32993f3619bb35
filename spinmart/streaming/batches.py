"""Run streams in micro-batches that can be replayed after a failure."""

from collections.abc import Callable, Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.session import default_settings
from spinmart.storage import files
from spinmart.storage.partitions import (
    repartition_for_write,
    overwrite_partitions,
    read_partitions,
)

# Use the RocksDB state store with changelog checkpointing, unless the session overrides these.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
    mode="append",
) -> None:
    """Run `process_batch` on all input that is new since the last checkpoint, then stop.

    After a failure Spark replays the last batch with the same batch ID, so `process_batch` must be
    idempotent.
    """
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_path
    )
    with default_settings(stream_df.sparkSession, _STATE_SETTINGS):
        query = writer.foreachBatch(process_batch).trigger(availableNow=True).start()
    query.awaitTermination()


def expand_dates(dates: Iterable[date], before: int, after: int) -> list[date]:
    """Return the sorted, distinct dates from `before` days before to `after` days after each date."""
    return sorted(
        {
            day + timedelta(offset)
            for day in dates
            for offset in range(-before, after + 1)
        }
    )


class DailyLog:
    """An append-only Parquet table, partitioned by `day` and then by `batch_id`."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, day date, batch_id bigint"
        files.make_folder(spark, path)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any earlier attempt with the same batch ID."""
        output_df = repartition_for_write(df, "day").withColumn(
            "batch_id", F.lit(batch_id)
        )
        overwrite_partitions(output_df, self._path, "day", "batch_id")

    def before(self, batch_id: int, dates: Iterable[date]) -> DataFrame:
        """Read the rows for `dates` that were written by batches before `batch_id`."""
        df = read_partitions(self._spark, self._path, self._schema, "day", dates)
        return df.filter(F.col("batch_id") < batch_id).drop("day", "batch_id")

    def read(self) -> DataFrame:
        """Read all rows, without the partition columns."""
        return (
            self._spark.read.schema(self._schema)
            .parquet(self._path)
            .drop("day", "batch_id")
        )
