"""Scratch space in the cluster's shared checkpoint folder.

Intermediate results are materialized there as Parquet. This truncates their lineage, tolerates
executor loss, and gives the planner accurate size statistics.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spinmart.storage import files


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="spinmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a unique temporary folder that is deleted when the application exits."""
    folder = files.qualify_path(
        spark, f"{checkpoint_root(spark)}/{prefix}-{uuid4().hex}"
    )
    fs, hadoop_path = files.get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def _write_and_read_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to Parquet and read it back. The files are kept until the application exits."""
    spark = df.sparkSession
    return _write_and_read_back(spark, df, f"{create_temp_folder(spark, prefix)}/rows")


class Scratch:
    """A context manager that stores intermediate results and deletes them on exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = create_temp_folder(spark, prefix)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        fs, hadoop_path = files.get_fs_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize `df` in the scratch folder and return the stored copy."""
        return _write_and_read_back(self._spark, df, f"{self._folder}/{uuid4().hex}")
