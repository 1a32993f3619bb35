"""Matching of events to catalog records by song attributes, since events have no song ID."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from spinmart.functions.numbers import whole_double
from spinmart.operators.joins import lookup_join

EVENT_FIELDS = ("song", "artist", "length")
RECORD_FIELDS = ("title", "artist_name", "duration")


class MatchRule(StrEnum):
    """The fields used to join events to catalog records. Nulls never match."""

    TITLE = "title"
    """Match on title only."""
    EXACT = "exact"
    """Match on title, artist name and duration."""
    ROUNDED = "rounded"
    """Match on title, artist name and duration rounded to whole seconds."""


def build_join_keys(
    df: DataFrame, fields: Sequence[str], rule: MatchRule
) -> dict[str, Column]:
    """Return the named join key expressions for `rule` from title, artist and duration `fields`."""
    title, artist, length = map(F.col, fields)
    if rule is MatchRule.TITLE:
        return {"_title": title}
    if rule is MatchRule.ROUNDED:
        is_double = df.schema[fields[2]].dataType == DoubleType()
        length = whole_double(length) if is_double else F.round(length)
    return {"_title": title, "_artist": artist, "_length": length}


def match_songs(
    events: DataFrame,
    records: DataFrame,
    rule: MatchRule,
    how: str,
    record_columns: Sequence[str] = ("song_id", "artist_id"),
    repeats: bool = True,
) -> DataFrame:
    """Join each event to all matching catalog records, adding their `record_columns`.

    Handles skew from both popular songs and heavily duplicated records, and supports catalogs of
    any size. Set `repeats=False` if the records are unique on the rule's join keys.
    """
    join_keys = build_join_keys(records, RECORD_FIELDS, rule)
    lookup = records.withColumns(join_keys).select(*join_keys, *record_columns)
    keyed_events = events.withColumns(build_join_keys(events, EVENT_FIELDS, rule))
    return lookup_join(keyed_events, lookup, list(join_keys), how, repeats).drop(
        *join_keys
    )
