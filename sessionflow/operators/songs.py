"""Song statistics: enrichment with profiles, per-song aggregates, top-k.

A song is the pair ``(track_id, track_name)`` compared exactly, so one id under
two spellings is two songs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.text import country_list

SONG_KEYS = ["track_id", "track_name"]


def enrich_with_country(plays: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left-join plays to every profile row of their listener.

    Repeated profile rows multiply plays; a listener without a profile (or a
    null listener) gets a null country. The join is left to the optimizer:
    both sides may be large, and adaptive execution broadcasts the profiles at
    run time only when they prove small.
    """
    return plays.join(profiles.select("user_id", "country"), "user_id", "left")


def song_stats(enriched: DataFrame) -> DataFrame:
    """Per song: ``plays`` (rows), ``distinct_users`` (non-null), ``countries``.

    Countries are the distinct non-null values, sorted and comma-joined, '' when
    none. All three share one aggregation.
    """
    return enriched.groupBy(*SONG_KEYS).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("distinct_users"),
        country_list(F.collect_set("country")).alias("countries"),
    )


def song_order() -> list[Column]:
    """Most plays first, then track name (nulls first), then track id."""
    return [F.col("plays").desc(), F.col("track_name").asc_nulls_first(), F.col("track_id").asc_nulls_first()]


def top_songs(stats: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most played songs in :func:`song_order`."""
    return stats.orderBy(*song_order()).limit(n).select(
        "track_id", "track_name", "plays", "distinct_users", "countries"
    )


def top_songs_preview(top: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a top-songs list, in the same order."""
    return top.orderBy(*song_order()).limit(n)


def summarize_top_songs(top: DataFrame) -> DataFrame:
    """One row: total, mean (2 decimals, half up), max and min plays; mean listeners."""
    return top.agg(
        F.sum("plays").cast("long").alias("total_plays"),
        F.round(F.avg("plays"), 2).cast("double").alias("avg_plays_per_song"),
        F.max("plays").cast("long").alias("max_plays"),
        F.min("plays").cast("long").alias("min_plays"),
        F.round(F.avg("distinct_users"), 2).cast("double").alias("avg_users_per_song"),
    )


def song_play_counts(plays: DataFrame) -> DataFrame:
    """Rows per song over typed plays."""
    return plays.groupBy(*SONG_KEYS).agg(F.count(F.lit(1)).alias("plays"))


def song_distinct_listeners(plays: DataFrame) -> DataFrame:
    """Distinct non-null listeners per song (0 when only null listeners)."""
    return plays.groupBy(*SONG_KEYS).agg(F.count_distinct("user_id").alias("distinct_users"))


def song_country_lists(enriched: DataFrame) -> DataFrame:
    """Sorted, comma-joined distinct countries per song."""
    return enriched.groupBy(*SONG_KEYS).agg(country_list(F.collect_set("country")).alias("countries"))
