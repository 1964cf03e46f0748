"""Normalisation of the raw inputs into typed plays and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.time import parse_play_time


def typed_plays(raw: DataFrame) -> DataFrame:
    """Rename the play columns and parse start times, keeping every row.

    Text is passed through unchanged; an invalid time becomes null.
    """
    return raw.select(
        F.col("userid").alias("user_id"),
        parse_play_time("timestamp").alias("start_time"),
        F.col("traid").alias("track_id"),
        F.col("traname").alias("track_name"),
    )


def drop_untracked_plays(plays: DataFrame) -> DataFrame:
    """Drop plays without a track id (before sessionizing, so they never bridge a gap)."""
    return plays.where(F.col("track_id").isNotNull())


def normalize_plays(raw: DataFrame) -> DataFrame:
    """Typed plays ``(user_id, start_time, track_id, track_name)`` with a track id."""
    return drop_untracked_plays(typed_plays(raw))


def normalize_profiles(raw: DataFrame) -> DataFrame:
    """Profiles reduced to ``(user_id, country)``; every row kept, text unchanged."""
    return raw.select(F.col("userid").alias("user_id"), F.col("country"))
