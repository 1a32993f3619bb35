"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_GLOB_CHARACTER = r"([\\*?\[\]{}])"


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Check whether `path` is an existing directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that Hadoop treats the path literally."""
    return re.sub(_GLOB_CHARACTER, r"\\\1", text)


def has_glob_matches(spark: SparkSession, pattern: str) -> bool:
    """Check whether a Hadoop glob matches at least one file or directory."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories matching a Hadoop glob."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories matching a Hadoop glob."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` with its scheme and host, resolved against the working directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of `path`, without scheme or host."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def resolve_path(spark: SparkSession, path: str) -> str:
    """Resolve `path` to its underlying file system, through any mount table such as ViewFs."""
    fs, hadoop_path = get_fs_and_path(spark, qualify_path(spark, path))
    if hadoop_path.isRoot() or fs.exists(hadoop_path):
        return fs.resolvePath(hadoop_path).toString()
    return f"{resolve_path(spark, hadoop_path.getParent().toString()).rstrip('/')}/{hadoop_path.getName()}"


def list_files_recursive(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the absolute paths of all files in a directory and its subdirectories."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    statuses = fs.listFiles(hadoop_path, True)
    while statuses.hasNext():
        yield statuses.next().getPath().toUri().getPath()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def count_children(spark: SparkSession, folder: str) -> int:
    """Count a directory's direct children, returning 0 if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return len(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else 0


def input_files(df: DataFrame) -> DataFrame:
    """Return a DataFrame's input file URIs in a `value` column. The list stays in the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )


def read_whole_files(paths: DataFrame) -> DataFrame:
    """Read each file in the first column of `paths` as one row. The path list stays in the JVM."""
    spark = paths.sparkSession
    escaped_df = paths.select(F.regexp_replace(paths[0], _GLOB_CHARACTER, r"\\$1"))
    path_dataset = getattr(escaped_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(
        spark.read.option("wholetext", True)._jreader.text(path_dataset.collect()),
        spark,
    )


def get_modification_times(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the modification time of each directory entry, keyed by name."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return {
        s.getPath().getName(): s.getModificationTime()
        for s in fs.listStatus(hadoop_path)
    }


def is_on_disk(spark: SparkSession, path: str) -> bool:
    """Check whether `path` is on a local or mounted disk, directly or through a mount table."""
    fs, _ = get_fs_and_path(spark, resolve_path(spark, path))
    return fs.getUri().getScheme() == "file"


def to_local_path(spark: SparkSession, path: str) -> str:
    """Convert a Hadoop path on a local or mounted disk to an operating system path."""
    return absolute_path(spark, resolve_path(spark, path))


def supports_non_ascii_names(spark: SparkSession, path: str) -> bool:
    """Check whether names under `path` can be non-ASCII. This is locale-dependent on local disk."""
    encoding = spark._jvm.System.getProperty("sun.jnu.encoding")
    return not is_on_disk(spark, path) or encoding == "UTF-8"


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory within the same file system. The destination must not exist."""
    (fs, source), (_, target) = get_fs_and_path(spark, path), get_fs_and_path(
        spark, new_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not move {path} to {new_path}")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def write_text_if_absent(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a small text file, leaving any existing file unchanged."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        return
    temp_path = hadoop_path.suffix(f".{uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not write {path}")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
