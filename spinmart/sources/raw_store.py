"""Read raw text from object storage, selecting files by key prefix or glob.

A store returns `(file_path, raw_record)` rows, one per line or one per file, with paths relative
to its root. `FileStore` reads from a file system; `PackedStore` reads files packed into tables.
Every job accepts either, or a `MixedStore` that combines them.
"""

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.operators.frames import empty_frame, union_all
from spinmart.storage import files
from spinmart.storage.scratch import materialize

RECORD_SCHEMA = "file_path string, raw_record string"

# A directory with more entries than this is listed in one pass instead of split by sub-prefix.
_MAX_BRANCHES = 100


def render_key(template: str, run_time: date) -> str:
    """Render a key template, such as `log_data/{run:%Y/%m}/{ds}`, for a run's date or datetime.

    `{run}` and its alias `{execution_date}` are `run_time` itself, and support attribute access and
    `strftime` formats. `{ds}` is the date as 'YYYY-MM-DD', and `{ds_nodash}` as 'YYYYMMDD'.
    """
    run_date = run_time.isoformat()[:10]
    return template.format(
        run=run_time,
        execution_date=run_time,
        ds=run_date,
        ds_nodash=run_date.replace("-", ""),
    )


@dataclass(frozen=True)
class Keys:
    """Selects files whose path starts with one of `prefixes` and matches `regex`, if given."""

    prefixes: tuple[str, ...]
    regex: str | None = None

    @classmethod
    def under(cls, *prefixes: str) -> "Keys":
        """Plain string prefixes, not folders: `log_data` also covers `log_data_old/`."""
        return cls(prefixes)

    @classmethod
    def matching(cls, glob: str) -> "Keys":
        """Select by a glob pattern in which `*` matches any text without a slash."""
        literals = glob.split("*")
        return cls(
            (literals[0],), r"\A" + "[^/]*".join(map(re.escape, literals)) + r"\z"
        )

    def prefix_of(self, path: Column) -> Column:
        """Return the prefix matching `path`, or null. Costs one set lookup per prefix length."""
        candidates = [
            F.substring(path, 1, length)
            for length in sorted(set(map(len, self.prefixes)))
        ]
        return F.coalesce(
            *(
                F.when(candidate.isin(*self.prefixes), candidate)
                for candidate in candidates
            )
        )

    def covers(self, path: Column) -> Column:
        """Check whether `path` is selected. The common prefix filter is pushed down to the scan."""
        is_selected = path.startswith(os.path.commonprefix(self.prefixes))
        if len(self.prefixes) > 1:
            is_selected &= self.prefix_of(path).isNotNull()
        return is_selected & path.rlike(self.regex) if self.regex else is_selected


class RawStore(Protocol):
    """Interface for reading raw text records."""

    def lines(self, keys: Keys) -> DataFrame:
        """Return one record per line of the selected files."""

    def documents(self, keys: Keys) -> DataFrame:
        """Return one record per selected file. Zero-byte files may be omitted."""

    def new_documents(self, keys: Keys, known_files_df: DataFrame) -> DataFrame:
        """Return one record per selected file whose `file_path` is not in `known_files_df`.

        Zero-byte files are included.
        """


@dataclass(frozen=True)
class PackedStore:
    """Files stored as rows: logs as `(file_path, raw_line)`, others as `(file_path, raw_text)`."""

    line_table: DataFrame | None = None
    document_table: DataFrame | None = None

    def lines(self, keys: Keys) -> DataFrame:
        return self._records(self.line_table, "raw_line", keys)

    def documents(self, keys: Keys) -> DataFrame:
        return self._records(self.document_table, "raw_text", keys)

    def new_documents(self, keys: Keys, known_files_df: DataFrame) -> DataFrame:
        return self.documents(keys).join(known_files_df, "file_path", "left_anti")

    @staticmethod
    def _records(df: DataFrame, text_column: str, keys: Keys) -> DataFrame:
        selected_df = df.filter(keys.covers(F.col("file_path")))
        return selected_df.select("file_path", F.col(text_column).alias("raw_record"))


@dataclass(frozen=True)
class MixedStore:
    """Reads lines from one store and whole files from another, e.g. raw logs and packed songs."""

    line_store: RawStore
    document_store: RawStore

    def lines(self, keys: Keys) -> DataFrame:
        return self.line_store.lines(keys)

    def documents(self, keys: Keys) -> DataFrame:
        return self.document_store.documents(keys)

    def new_documents(self, keys: Keys, known_files_df: DataFrame) -> DataFrame:
        return self.document_store.new_documents(keys, known_files_df)


@dataclass(frozen=True)
class FileStore:
    """Reads files under `root` on any Hadoop file system, listing only the selected prefixes."""

    spark: SparkSession
    root: str

    def lines(self, keys: Keys) -> DataFrame:
        return self._records(self._scan(keys, whole_files=False), keys)

    def documents(self, keys: Keys) -> DataFrame:
        return self._records(self._scan(keys, whole_files=True), keys)

    def new_documents(self, keys: Keys, known_files_df: DataFrame) -> DataFrame:
        """List one sub-prefix at a time and read only the new files."""
        dfs = [
            self._new_documents(branch_keys, known_files_df)
            for branch_keys in self._branches(keys)
        ]
        return union_all([empty_frame(self.spark, RECORD_SCHEMA), *dfs])

    def line_stream(
        self, prefix: str, whole_files: bool = False, **options: str
    ) -> DataFrame:
        """Stream the files arriving under a prefix; the streaming equivalent of `lines`."""
        reader = self.spark.readStream.options(recursiveFileLookup=True, **options)
        return self._records(
            reader.text(self._pattern(prefix), whole_files), Keys.under(prefix)
        )

    def document_stream(self, prefix: str) -> DataFrame:
        """Stream the files arriving under a prefix; the streaming equivalent of `documents`."""
        return self.line_stream(prefix, whole_files=True)

    def _branches(self, keys: Keys) -> Iterator[Keys]:
        """Split each directory prefix into sub-prefixes by the first character of its entries."""
        for prefix in keys.prefixes:
            folder = f"{self.root.rstrip('/')}/{prefix}"
            if (
                folder.endswith("/")
                and files.count_children(self.spark, folder) <= _MAX_BRANCHES
            ):
                first_chars = {
                    name[0] for name in files.list_child_names(self.spark, folder)
                } - set("._")
                yield from (
                    Keys((prefix + char,), keys.regex) for char in sorted(first_chars)
                )
            else:
                yield Keys((prefix,), keys.regex)

    def _new_documents(self, keys: Keys, known_files_df: DataFrame) -> DataFrame:
        scan_df = self._scan(keys, whole_files=True)
        is_selected = keys.covers(F.col("file_path"))
        if scan_df is None:
            return self._records(None, keys)
        listed_files_df = (
            files.input_files(scan_df)
            .select("value", self._relative("value"))
            .filter(is_selected)
        )
        known_files_df = known_files_df.filter(is_selected)
        new_files_df = materialize(
            listed_files_df.join(known_files_df, "file_path", "left_anti"), "new-files"
        )
        if new_files_df.isEmpty():
            return self._records(None, keys)
        if not known_files_df.isEmpty():
            scan_df = files.read_whole_files(new_files_df.select(_decode_uri("value")))
        records_df = materialize(self._records(scan_df, keys), "new-files")
        # Spark lists zero-byte files but assigns them to no task, so recover them from the listing.
        empty_files_df = new_files_df.join(records_df, "file_path", "left_anti")
        return records_df.union(empty_files_df.select("file_path", F.lit("")))

    def _pattern(self, prefix: str) -> str:
        """Build a glob matching a directory prefix exactly, or all names with any other prefix."""
        full_prefix = f"{self.root.rstrip('/')}/{prefix}"
        return files.escape_glob(full_prefix) + (
            "" if full_prefix.endswith("/") else "*"
        )

    def _scan(self, keys: Keys, whole_files: bool) -> DataFrame | None:
        paths = [
            files.escape_glob(path)
            for prefix in keys.prefixes
            for path in files.matches(self.spark, self._pattern(prefix))
        ]
        if not paths:
            return None
        return self.spark.read.text(
            paths, wholetext=whole_files, recursiveFileLookup=True
        )

    def _records(self, scan_df: DataFrame | None, keys: Keys) -> DataFrame:
        if scan_df is None:
            return empty_frame(self.spark, RECORD_SCHEMA)
        records_df = scan_df.select(
            self._relative("_metadata.file_path"), F.col("value").alias("raw_record")
        )
        return records_df.filter(keys.covers(F.col("file_path")))

    def _relative(self, uri_column: str) -> Column:
        path = _decode_uri(F.regexp_replace(uri_column, r"\A[^/]*:(//[^/]*)?", ""))
        root = files.absolute_path(self.spark, self.root).rstrip("/") + "/"
        return F.substr(path, F.lit(len(root) + 1)).alias("file_path")


def _decode_uri(uri: Column | str) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
