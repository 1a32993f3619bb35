"""Column helpers shared by the text operators."""

import json
import string
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def sanitize_text(text: Column | str) -> Column:
    """Replace null with '' and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter where or how often it is used."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def packed(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack each row into an `input` struct and add `temp_cols`, avoiding column name collisions."""
    columns = (value.alias(name) for name, value in temp_cols.items())
    return df.select(F.struct("*").alias("input"), *columns)


def unpack_rows(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the rows passed to `packed` and add `result_cols`, replacing same-named columns."""
    input_cols = {
        name: F.col("input")[name] for name in df.schema["input"].dataType.names
    }
    columns = {
        name.lower(): col.alias(name)
        for name, col in (input_cols | result_cols).items()
    }
    return df.select(*columns.values())


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame of literals. Unlike `createDataFrame`, starts no Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(row_type)))
    )
