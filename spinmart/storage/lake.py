"""A folder of Parquet tables that are fully overwritten and registered as SQL views.

Some strings are invalid as partition folder names: those over 255 bytes including the column name
and escapes, those containing NUL, Spark's reserved null partition name, and non-ASCII strings on a
local disk with a non-UTF-8 locale. Only tables with such values get an `unfiled_<column>` fallback
column to hold them, and those rows go to the null partition. Views restore the original values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spinmart.storage import files, folder_scans, small_folders
from spinmart.storage.small_folders import ESCAPED_CHARS_PATTERN, NULL_PARTITION_NAME

_MAX_NAME_BYTES = 255
_UNPARTITIONED_PREFIX = "unfiled_"


class Lake:
    """Reads and writes the tables stored at `<root>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._written: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return the path of a table's folder."""
        return f"{self.root}/{name}.parquet"

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        many_folders: bool = False,
    ) -> None:
        """Overwrite a table and register it as a view. In a partition column, '' becomes null.

        Set `many_folders` if most partitions may contain only a few rows.
        """
        self._claim(name)
        for column, dtype in df.dtypes:
            if column in partition_by and dtype == "string":
                is_invalid = self._is_unfit(column)
                if not df.filter(is_invalid).isEmpty():
                    valid_value, invalid_value = (
                        F.when(cond, F.col(column))
                        for cond in (~is_invalid, is_invalid)
                    )
                    df = df.withColumns(
                        {
                            column: valid_value,
                            _UNPARTITIONED_PREFIX + column: invalid_value,
                        }
                    )
        if many_folders and partition_by:
            small_folders.overwrite(df, self.path(name), partition_by)
        else:
            writer = df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy(*partition_by).parquet(self.path(name))
        files.write_text_if_absent(
            self.spark, self._schema_note(name), df.schema.toDDL()
        )
        self._written[name] = self._open(name)
        self._written[name].createOrReplaceTempView(name)

    def read(self, name: str) -> DataFrame:
        """Read a table, preserving the column order and types it was written with."""
        return self._written[name] if name in self._written else self._open(name)

    def _is_unfit(self, column: str) -> Column:
        value = F.col(column)
        name_bytes = (
            len(column)
            + 1
            + F.octet_length(value)
            + 2 * F.regexp_count(value, F.lit(ESCAPED_CHARS_PATTERN))
        )
        invalid_chars = (
            r"\x00"
            if files.supports_non_ascii_names(self.spark, self.root)
            else r"[^\x01-\x7f]"
        )
        return (
            (name_bytes > _MAX_NAME_BYTES)
            | value.rlike(invalid_chars)
            | (value == NULL_PARTITION_NAME)
        )

    def _claim(self, name: str) -> None:
        """Mark the table's folder as owned by the lake, so unrelated data is never overwritten."""
        marker_path = f"{self.root}/_tables/{name}"
        if not files.exists(self.spark, marker_path):
            if files.exists(self.spark, self.path(name)):
                raise FileExistsError(
                    f"{self.path(name)} was not written by a lake load"
                )
            files.write_text_if_absent(self.spark, marker_path)

    def _open(self, name: str) -> DataFrame:
        ddl = files.read_text_file(self.spark, self._schema_note(name))
        if ddl is None:
            raise FileNotFoundError(f"{self.path(name)} holds no finished table")
        schema = StructType.fromDDL(ddl)
        df = folder_scans.read(self.spark, self.path(name), schema)
        for column in schema.names:
            if (fallback_col := _UNPARTITIONED_PREFIX + column) in schema.names:
                # Use a union rather than coalesce to preserve partition pruning on the column.
                restored_df = df.filter(F.isnull(column)).withColumn(
                    column, F.col(fallback_col)
                )
                df = (
                    df.filter(F.isnotnull(column)).union(restored_df).drop(fallback_col)
                )
        return df

    def _schema_note(self, name: str) -> str:
        return f"{self.path(name)}/_schema.ddl"
