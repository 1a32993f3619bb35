"""Play counts by release decade and artist location."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spinmart.models.events import has_known_level, plays
from spinmart.models.matching import EVENT_FIELDS, RECORD_FIELDS, MatchRule, match_songs
from spinmart.operators.joins import lookup_join
from spinmart.operators.ranking import first_per_group
from spinmart.sources import feeds

UNKNOWN_DECADE = -1


def compute_decade_distribution(events: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each level's plays by release decade, using the earliest year among exact matches."""
    records_with_year = records.filter(F.col("year") > 0)
    releases = records_with_year.groupBy(*RECORD_FIELDS).agg(
        F.min("year").alias("year")
    )
    song_counts = (
        plays(events).filter(has_known_level()).groupBy("level", *EVENT_FIELDS).count()
    )
    decade = F.coalesce(F.col("year") - F.col("year") % 10, F.lit(UNKNOWN_DECADE))
    return (
        match_songs(
            song_counts, releases, MatchRule.EXACT, "left", ["year"], repeats=False
        )
        .groupBy("level", decade.alias("decade"))
        .agg(F.sum("count").alias("plays"))
        .withColumn(
            "play_share",
            F.col("plays") / F.sum("plays").over(Window.partitionBy("level")),
        )
    )


def count_plays_by_origin_cell(
    songplays: DataFrame, records: DataFrame, cell_degrees: int = 10
) -> DataFrame:
    """Aggregate songplays by the grid cell containing the artist's latest valid coordinates."""
    latitude = F.col("artist_latitude")
    longitude = F.col("artist_longitude")
    valid_locations = records.filter(
        latitude.between(-90, 90) & longitude.between(-180, 180)
    )
    latest_locations = first_per_group(
        valid_locations, ["artist_id"], [F.desc("arrived_at"), latitude, longitude]
    )
    cell_corner = [
        (F.floor(coord / cell_degrees) * cell_degrees).cast("int")
        for coord in (latitude, longitude)
    ]
    cells = latest_locations.select("artist_id", *cell_corner).toDF(
        "artist_id", "cell_latitude", "cell_longitude"
    )
    return (
        lookup_join(songplays, cells, ["artist_id"])
        .groupBy("cell_latitude", "cell_longitude")
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("artist_id").alias("artists"),
            F.count_distinct("user_id").alias("listeners"),
        )
    )


def release_decade_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of free and paid plays by release decade."""
    return compute_decade_distribution(
        feeds.listen_events(spark, data_dir), feeds.song_records(spark, data_dir)
    )


def artist_origin_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate historical songplays by artist location on a 10-degree grid."""
    return count_plays_by_origin_cell(
        feeds.past_songplays(spark, data_dir), feeds.song_records(spark, data_dir)
    )
