"""Dimension upserts that keep one current row per key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.predicates import all_not_null
from spinmart.functions.text import is_blank
from spinmart.models.warehouse import SONG, STAGING_SONGS, USERS
from spinmart.operators.ranking import (
    first_per_group,
    deduplicate_by_key,
    asc_nulls_last,
)
from spinmart.operators.upsert import upsert
from spinmart.plans.staging import SONG_PREFIX, parse_records
from spinmart.sources import feeds
from spinmart.sources.raw_store import Keys, RawStore
from spinmart.storage.database import Database, Table
from spinmart.storage.scratch import materialize

CATALOG = Table("catalog", SONG.columns, required=("song_id",), key="song_id")
DELIVERED_SONGS = Table(
    "delivered_songs", {"file_path": "string", **STAGING_SONGS.columns}
)


def upsert_table(database: Database, table: Table, updates: DataFrame) -> DataFrame:
    """Upsert `updates` (one row per key) and return the table's rows with an `action` column.

    Existing rows are deduplicated by key, keeping the first in ascending sort order. An interrupted
    merge leaves either the original rows or the merged rows.
    """
    database.create(table)
    existing = deduplicate_by_key(database.read(table), table.key)
    merged = materialize(
        upsert(existing, updates.toDF(*table.columns).to(existing.schema), table.key),
        "merge",
    )
    database.insert(table, merged.drop("action"), replace=True)
    return merged


def get_latest_users(events: DataFrame) -> DataFrame:
    """Return each user's name, gender and level from their latest event."""
    attributes = ("firstname", "lastname", "gender", "level")
    order_by = [
        F.desc("ts"),
        F.desc_nulls_last("iteminsession"),
        *asc_nulls_last(*attributes),
    ]
    latest = first_per_group(
        events.filter(all_not_null("userid", "ts")), ["userid"], order_by
    )
    return latest.select("userid", *attributes)


def get_latest_songs(records: DataFrame) -> DataFrame:
    """Return the latest record for each song by arrival time."""
    attributes = [name for name in CATALOG.columns if name != CATALOG.key]
    order_by = [F.desc("arrived_at"), *asc_nulls_last(*attributes)]
    valid_records = records.filter(~is_blank(F.col("song_id")))
    return first_per_group(valid_records, ["song_id"], order_by).select(
        *CATALOG.columns
    )


def merge_song_files(
    database: Database, store: RawStore, prefix: str = SONG_PREFIX
) -> DataFrame:
    """Upsert the song files under `prefix` into the catalog, using each song's last file by path.

    Files that fail schema validation are kept as rejects of `DELIVERED_SONGS`.
    """
    parsed = parse_records(
        store.documents(Keys.under(prefix)), STAGING_SONGS, clean=True
    )
    database.load(DELIVERED_SONGS, parsed, replace=True)
    staged = database.read(DELIVERED_SONGS).filter(~is_blank(F.col("song_id")))
    deduplicated = first_per_group(staged, ["song_id"], [F.desc("file_path")])
    return upsert_table(database, CATALOG, deduplicated.select(*CATALOG.columns))


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's latest name and level into the existing user dimension."""
    database = Database.temporary(spark, "merge")
    database.insert(USERS, feeds.past_users(spark, data_dir))
    return upsert_table(
        database, USERS, get_latest_users(feeds.listen_events(spark, data_dir))
    )


def catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming song files into the current catalog."""
    database = Database.temporary(spark, "merge")
    database.insert(CATALOG, get_latest_songs(feeds.song_records(spark, data_dir)))
    return merge_song_files(database, feeds.raw_store(spark, data_dir))
