"""A durable record of completed steps, so that a retry can skip them."""

from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import SparkSession

from spinmart.storage import files


class Ledger:
    """Tracks completed steps with one empty marker file per step."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def __contains__(self, step: str) -> bool:
        return files.exists(self._spark, self._entry(step))

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Run `action` unless the step is marked complete. A crash before marking causes a rerun."""
        if step not in self:
            action()
            files.write_text_if_absent(self._spark, self._entry(step))

    def _entry(self, step: str) -> str:
        return f"{self._folder}/{quote(step, safe='')}.done"
