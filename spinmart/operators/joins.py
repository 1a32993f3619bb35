"""Equi-joins for large tables with skewed join keys."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.functions.predicates import all_not_null
from spinmart.operators.frames import estimate_size_bytes, is_plain_scan
from spinmart.storage.scratch import materialize

ROWS_PER_SALT = 100_000

# Caps both the broadcast list of hot keys and the salt count per key. A key that exceeds the list
# limit produces less than 1 / _MAX_SPLITS of the output rows and is joined without salting.
_MAX_SPLITS = 10_000

# Keys are counted by a 96-bit hash, which keeps the hot key list small regardless of key length.
_FINGERPRINT_COLUMNS = ["_hash64", "_hash32"]


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the session's broadcast threshold."""
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= conf.autoBroadcastJoinThreshold()


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    repeats: bool = False,
) -> DataFrame:
    """Perform a skew-tolerant inner or left join, equivalent to `rows.join(lookup, on, how)`.

    The lookup is broadcast if it is known to be small. Otherwise the hot keys are salted. Set
    `repeats=True` unless the lookup is known to have only a few rows per key.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how, repeats)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    repeats: bool = False,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a shuffle join, salting each hot key in proportion to its output row count.

    Hot keys are detected by an eager, pre-aggregated pass over the key columns. Salting is
    two-dimensional: each side is distributed over its own salts and replicated over the other's.

    A side whose keys are counted is materialized first, unless it is a plain scan, so it is
    computed only once. Salts are then derived from row position in the files. This spreads even
    identical rows within one file and stays deterministic when a task is retried after an executor
    loss.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how!r}")
    if any(dict(rows.dtypes)[name] != dict(lookup.dtypes)[name] for name in on):
        raise TypeError(f"the keys {on} must have the same types on both sides")

    rows, lookup = _scannable(rows), _scannable(lookup) if repeats else lookup
    fingerprint = dict(zip(_FINGERPRINT_COLUMNS, [F.xxhash64(*on), F.hash(*on)]))
    left = rows.withColumns(fingerprint)
    right = lookup.filter(all_not_null(*on)).withColumns(fingerprint)
    salt_counts = materialize(
        _compute_salt_counts(left, right if repeats else None, rows_per_salt),
        "hot-keys",
    )
    if salt_counts.isEmpty():
        return rows.join(lookup, list(on), how)

    def add_salts(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        num_salts, num_replicas = (
            F.coalesce(f"{name}_salts", F.lit(1)) for name in (salt_col, replica_col)
        )
        return (
            df.join(F.broadcast(salt_counts), _FINGERPRINT_COLUMNS, "left")
            .withColumn(
                salt_col, F.pmod(F.hash(F.monotonically_increasing_id()), num_salts)
            )
            .withColumn(replica_col, F.explode(F.sequence(F.lit(0), num_replicas - 1)))
        )

    salt_cols = ["_left", "_right"]
    left = add_salts(left, "_left", "_right").select(
        *rows.columns, *salt_cols, "_right_salts"
    )
    right = add_salts(right, "_right", "_left").select(*lookup.columns, *salt_cols)
    joined = left.join(
        right.withColumn("_matched", F.lit(True)), [*on, *salt_cols], how
    )
    # A key salted on the lookup side always has a match, so drop replicas that hit an empty bucket.
    should_keep = F.col("_matched") | (F.coalesce("_right_salts", F.lit(1)) == 1)
    return joined.filter(should_keep).drop(*salt_cols, "_right_salts", "_matched")


def _scannable(rows: DataFrame) -> DataFrame:
    return rows if is_plain_scan(rows) else materialize(rows, "join-side")


def _compute_salt_counts(
    left: DataFrame, right: DataFrame | None, rows_per_salt: int
) -> DataFrame:
    """Return each side's salt count for the keys with the most input or output rows."""
    key_hashes = left.select(*_FINGERPRINT_COLUMNS, F.lit(True).alias("is_left"))
    if right is not None:
        key_hashes = key_hashes.union(right.select(*_FINGERPRINT_COLUMNS, F.lit(False)))
    left_count = F.greatest(F.count_if("is_left"), F.lit(1.0))
    right_count = F.greatest(F.count_if(~F.col("is_left")), F.lit(1.0))
    right_salts = F.least(F.ceil(right_count / rows_per_salt), F.lit(_MAX_SPLITS))
    left_salts = F.least(
        F.ceil(left_count * right_count / right_salts / rows_per_salt),
        F.lit(_MAX_SPLITS),
    )
    return (
        key_hashes.groupBy(*_FINGERPRINT_COLUMNS)
        .agg(
            (left_count * right_count).alias("work"),
            left_salts.cast("int").alias("_left_salts"),
            right_salts.cast("int").alias("_right_salts"),
        )
        .filter(F.col("work") > rows_per_salt)
        .orderBy(F.desc("work"), *_FINGERPRINT_COLUMNS)
        .limit(_MAX_SPLITS)
        .drop("work")
    )


@contextmanager
def pinned(rows: DataFrame, on: Sequence[str]) -> Iterator[DataFrame]:
    """Prepare `rows` for repeated joins on the same keys: broadcast if small, else partition and cache."""
    if fits_broadcast(rows):
        yield F.broadcast(rows)
        return
    cached = rows.repartition(*on).sortWithinPartitions(*on).persist()
    try:
        # The planner only uses a cache's partitioning once the cache is materialized.
        cached.count()
        yield cached
    finally:
        cached.unpersist()
