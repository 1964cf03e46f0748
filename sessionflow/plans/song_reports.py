"""Reports over the whole play log: songs, artists, listeners, days, countries.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.time import parse_play_time, utc_date, utc_month
from sessionflow.operators import prepare, songs
from sessionflow.operators import quality as Q
from sessionflow.operators.heavy_hitters import heavy_hitters
from sessionflow.operators.topk import top_k_per_group
from sessionflow.session import use_utc
from sessionflow.sources import tables


def _plays(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return prepare.normalize_plays(tables.read_play_keys(spark, data_dir))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = prepare.normalize_profiles(tables.read_profile_keys(spark, data_dir))
    return songs.enrich_with_country(_plays(spark, data_dir), profiles)


def plays_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play with its listener's country (one row per matching profile row)."""
    return _enriched(spark, data_dir).select("user_id", "start_time", "track_id", "track_name", "country")


def song_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play count of every song."""
    return songs.song_play_counts(_plays(spark, data_dir))


def song_distinct_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listeners of every song."""
    return songs.song_distinct_listeners(_plays(spark, data_dir))


def song_country_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted, comma-joined countries of every song's listeners."""
    return songs.song_country_lists(_enriched(spark, data_dir))


def top_songs_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 most played songs of the whole log with listeners and countries."""
    return songs.top_songs(songs.song_stats(_enriched(spark, data_dir)), 10)


def top_songs_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's 10 most played songs (salted top-k, exact)."""
    counts = (
        _enriched(spark, data_dir)
        .where(F.col("country").isNotNull())
        .groupBy("country", "track_id", "track_name")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    ranked = top_k_per_group(counts, ["country"], songs.song_order(), 10, ["track_id", "track_name"])
    return ranked.select("country", F.col("rank").cast("int").alias("rank"), "track_id", "track_name", "plays")


def artist_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners and tracks per artist name over every raw row."""
    raw = tables.read_plays(spark, data_dir)
    return raw.groupBy("artname").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("userid").alias("distinct_users"),
        F.count_distinct("traid").alias("distinct_tracks"),
    )


def _timed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    raw = tables.read_play_keys(spark, data_dir)
    return raw.select("userid", parse_play_time("timestamp").alias("start")).where(F.col("start").isNotNull())


def daily_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listeners and plays per UTC day (all rows with a valid time)."""
    return _timed_rows(spark, data_dir).groupBy(utc_date("start").alias("play_date")).agg(
        F.count_distinct("userid").alias("listeners"), F.count(F.lit(1)).alias("plays")
    )


def approx_daily_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: HyperLogLog++ estimate of listeners (bounded memory), exact plays."""
    return _timed_rows(spark, data_dir).groupBy(utc_date("start").alias("play_date")).agg(
        F.approx_count_distinct("userid", 0.01).alias("approx_listeners"), F.count(F.lit(1)).alias("plays")
    )


def monthly_plays_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per listener country and UTC month."""
    timed = _enriched(spark, data_dir).where(F.col("start_time").isNotNull())
    return timed.groupBy("country", utc_month("start_time").alias("month")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def top_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 listeners with the most rows and their share of all rows."""
    raw = tables.read_play_keys(spark, data_dir)
    counts = raw.groupBy("userid").agg(F.count(F.lit(1)).alias("plays"))
    total = raw.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("plays").desc(), F.col("userid").asc_nulls_first()).limit(10)
    return top.select("userid", "plays", (F.col("plays") / total).cast("double").alias("share"))


def approx_song_distinct_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per song: estimated distinct listeners, with a standard error below 2%.

    The sketch of a song with few listeners stays small, which most songs need.
    """
    return _plays(spark, data_dir).groupBy(*songs.SONG_KEYS).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 12)).alias("approx_users")
    )


def approx_heavy_hitter_songs(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Songs holding at least ``share`` of all plays, with over-estimated counts.

    Mergeable Misra-Gries summaries keep at most ``1 / (share / 2)`` counters
    per task; every song at or above ``share`` is found, every estimate lies
    between the true count and the true count plus half the share of all
    plays, and no song below half the share is listed.
    """
    hits = heavy_hitters(_plays(spark, data_dir), songs.SONG_KEYS, share, share / 2)
    return hits.select(*songs.SONG_KEYS, F.col("est").alias("est_plays"))


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention by first-play cohort.

    A listener's cohort is the UTC month of their first play with a plausible time; for every
    later month in which they played, they count as retained ``months_since``
    months after joining. Activity is reduced to distinct (listener, month)
    pairs before the join, so no listener's plays are gathered in one task.
    """
    plausible = F.col("start").between(F.lit(Q.EARLIEST_PLAY), F.lit(Q.LATEST_PLAY))
    timed = _timed_rows(spark, data_dir).where(F.col("userid").isNotNull() & plausible)
    active = timed.select("userid", utc_month("start").alias("month")).distinct()
    cohorts = active.groupBy("userid").agg(F.min("month").alias("cohort_month"))
    joined = active.join(cohorts, "userid")
    months = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return joined.groupBy("cohort_month", months.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("listeners")
    )
