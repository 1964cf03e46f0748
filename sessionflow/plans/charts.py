"""Weekly song charts, yearly reviews per listener, and the song catalogue."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sessionflow.functions.time import parse_play_time, utc_date
from sessionflow.operators import prepare, songs
from sessionflow.operators.sessions import sessionize
from sessionflow.operators.topk import top_k_per_group
from sessionflow.plans.quality_reports import rejection_reason
from sessionflow.session import job_path, use_utc
from sessionflow.sources import store, tables

CHART_LENGTH = 10


def accepted_plays(raw: DataFrame) -> DataFrame:
    """Raw play rows that fail no rule, repeats included."""
    return raw.where(rejection_reason().isNull())


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played songs of every week, with their chart history.

    Only the charts themselves, ten rows a week, reach the windows over a
    song's history.
    """
    use_utc(spark)
    plays = prepare.normalize_plays(accepted_plays(tables.read_play_keys(spark, data_dir)))
    week = F.trunc(utc_date("start_time"), "week").alias("week")
    counts = plays.groupBy(week, *songs.SONG_KEYS).agg(F.count(F.lit(1)).alias("plays"))
    charts = top_k_per_group(counts, ["week"], songs.song_order(), CHART_LENGTH, songs.SONG_KEYS)
    history = Window.partitionBy(*songs.SONG_KEYS).orderBy("week")
    was_last_week = F.lag("week").over(history) == F.date_sub("week", 7)
    return charts.select(
        "week",
        "rank",
        *songs.SONG_KEYS,
        "plays",
        F.when(was_last_week, F.lag("rank").over(history)).alias("previous_rank"),
        F.min("rank").over(history).alias("peak_rank"),
        F.row_number().over(history).cast("long").alias("weeks_on_chart"),
    )


def _most_played(plays: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Per listener and year, the values of ``columns`` with most plays; ties go
    to the smallest values."""
    counts = plays.groupBy("userid", "year", *columns).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("userid", "year").agg(F.min(F.struct(-F.col("n"), *columns)).alias(name), F.sum("n").alias("plays"))


def listener_year_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favourites, discoveries, streaks and the longest session per listener and year."""
    use_utc(spark)
    raw = accepted_plays(tables.read_plays(spark, data_dir))
    day = utc_date(parse_play_time("timestamp"))
    plays = raw.select("userid", "artname", "traid", "traname", day.alias("day"), F.year(day).alias("year"))
    key = ["userid", "year"]

    artists = _most_played(plays, ["artname"], "artist")
    tracks = _most_played(plays, ["traname", "traid"], "track").drop("plays")
    found = plays.groupBy("userid", "artname").agg(F.min("year").alias("year")).groupBy(*key).agg(F.count(F.lit(1)).alias("new_artists"))

    # Consecutive days share the difference between the date and its row number.
    in_order = Window.partitionBy(*key).orderBy("day")
    days = plays.select(*key, "day").distinct().withColumn("run", F.unix_date("day") - F.row_number().over(in_order))
    streaks = days.groupBy(*key, "run").agg(F.count(F.lit(1)).alias("length"))
    active = streaks.groupBy(*key).agg(F.sum("length").alias("active_days"), F.max("length").alias("longest_streak"))

    sessions = sessionize(prepare.normalize_plays(raw)).groupBy(F.col("user_id").alias("userid"), "session_id")
    sizes = sessions.agg(F.year(utc_date(F.min("start_time"))).alias("year"), F.count_distinct("track_id").alias("size"))
    longest = sizes.groupBy(*key).agg(F.max("size").alias("longest_session"))

    joined = artists.join(tracks, key).join(active, key).join(found, key, "left").join(longest, key, "left")
    return joined.select(
        *key,
        "plays",
        F.col("artist.artname").alias("top_artist"),
        F.col("track.traid").alias("top_track_id"),
        F.col("track.traname").alias("top_track_name"),
        F.coalesce("new_artists", F.lit(0)).alias("new_artists"),
        "active_days",
        "longest_streak",
        "longest_session",
    )


@F.pandas_udf(StringType())
def _composed(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def _spelling_key(name: str) -> Column:
    """Equal for spellings that differ in case, outer spaces or composition."""
    return F.trim(F.lower(_composed(F.col(name))))


def song_catalogue(raw: DataFrame) -> DataFrame:
    """One row per song, whatever its spellings and track ids.

    Plays without a track id count as well. A song goes by its most frequent
    spelling; among equally frequent ones the smallest.
    """
    keyed = raw.select("userid", "artname", "traid", "traname", _spelling_key("artname").alias("_artist"), _spelling_key("traname").alias("_title"))
    track_id = F.when(F.col("traid") != "", F.col("traid"))
    found = keyed.withColumn("traid", track_id).groupBy("_artist", "_title").agg(
        F.mode("artname", True).alias("artist"),
        F.mode("traname", True).alias("title"),
        F.count_distinct("traid").alias("track_ids"),
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("traid").isNull()).alias("plays_without_id"),
        F.count_distinct("userid").alias("listeners"),
    )
    return found.drop("_artist", "_title")


def build_song_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue of all songs in the play log as a table."""
    catalogue = song_catalogue(tables.read_plays(spark, data_dir))
    path = store.write_snapshot(catalogue, job_path(spark, data_dir, "tables", "song_catalogue"))
    return spark.read.schema(catalogue.schema).parquet(path)
