"""Reports over sessionized plays.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Plays are
the play-log rows with a track id; sessions split a listener's plays at more
than 20 minutes (1200 whole seconds) between play starts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow import schemas
from sessionflow.functions.time import epoch_seconds, parse_play_time
from sessionflow.operators import prepare
from sessionflow.operators import sessions as S
from sessionflow.operators import songs
from sessionflow.plans import flagship
from sessionflow.session import use_utc, job_path
from sessionflow.sources import store, tables

GAP_CHOICES = (300, 600, 1200, 1800, 3600, 86400)


def _plays(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return prepare.normalize_plays(tables.read_play_keys(spark, data_dir))


def _labelled(spark: SparkSession, data_dir: str, gap_seconds: int = S.DEFAULT_GAP_SECONDS) -> DataFrame:
    return S.sessionize(_plays(spark, data_dir), gap_seconds)


def _session_rows(labelled: DataFrame) -> DataFrame:
    """One row per session: owner, first and last start, plays, distinct tracks."""
    return labelled.groupBy("user_id", "session_id").agg(
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("track_id").alias("tracks_count"),
    )


def normalize_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed plays: renamed columns, strictly parsed start times, track id present."""
    return _plays(spark, data_dir)


def normalize_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener profiles reduced to (user_id, country), every row kept."""
    return prepare.normalize_profiles(tables.read_profile_keys(spark, data_dir))


def sessionize_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play labelled with its session; stored as a table and read back."""
    labelled = _labelled(spark, data_dir)
    path = store.write_snapshot(labelled, job_path(spark, data_dir, "tables", "session_plays"))
    return spark.read.parquet(path)


def session_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per play: previous start, whether it opens a session, running session number."""
    return S.session_boundaries(_plays(spark, data_dir)).select(
        "user_id", "start_time", "track_id", "track_name", "prev_start", "is_new_session", "session_seq"
    )


def session_track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tracks of every session."""
    return S.session_track_counts(_labelled(spark, data_dir))


def rank_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sessions in one total order (most distinct tracks, then session id)."""
    return S.rank_sessions(S.session_track_counts(_labelled(spark, data_dir)))


def top_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 longest sessions."""
    return S.top_sessions(S.session_track_counts(_labelled(spark, data_dir)), flagship.N_SESSIONS)


def top_session_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play of the 50 longest sessions with the session's track count."""
    use_utc(spark)
    return flagship.top_session_plays_of(tables.read_play_keys(spark, data_dir))


def distinct_session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, listeners and plays in the sessionized log (one row)."""
    return _labelled(spark, data_dir).agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("plays"),
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One descriptive row per session, stored as the session table."""
    rows = _session_rows(_labelled(spark, data_dir)).select(
        "session_id",
        "user_id",
        "first_start",
        "last_start",
        "plays",
        "tracks_count",
        (epoch_seconds("last_start") - epoch_seconds("first_start")).alias("span_seconds"),
    )
    path = store.write_snapshot(rows, job_path(spark, data_dir, "tables", "sessions"))
    return spark.read.parquet(path)


def user_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener: sessions, plays, longest session, mean distinct tracks."""
    return _session_rows(_labelled(spark, data_dir)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("plays").cast("long").alias("plays"),
        F.max("tracks_count").alias("max_tracks"),
        F.avg("tracks_count").alias("avg_tracks"),
    )


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and plays per distinct-track count."""
    return _session_rows(_labelled(spark, data_dir)).groupBy("tracks_count").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("plays").cast("long").alias("plays")
    )


def longest_session_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's session with the most distinct tracks (ties: smallest id).

    A min over (-tracks_count, session_id) is an ordinary aggregate, so a
    listener with very many sessions is combined map-side, not sorted.
    """
    counts = _labelled(spark, data_dir).groupBy("user_id", "session_id").agg(
        F.count_distinct("track_id").alias("tracks_count")
    )
    best = counts.groupBy("user_id").agg(F.min(F.struct((-F.col("tracks_count")).alias("neg"), "session_id")).alias("b"))
    return best.select("user_id", F.col("b.session_id").alias("session_id"), (-F.col("b.neg")).alias("tracks_count"))


def session_gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, largest session and plays per session for several gaps.

    One sort of the plays carries a session counter per gap; the per-session
    figures of all gaps then come from one aggregation over the plays stacked
    once per gap, grouped by listener first so no further shuffle is needed.
    Listeners with very many plays are counted apart, by many tasks.
    """
    return gap_figures(_plays(spark, data_dir), list(GAP_CHOICES))


def _session_figures(boundaries: DataFrame, gaps: list[int]) -> DataFrame:
    counters = [F.struct(F.lit(g).cast("long").alias("gap"), F.col(f"session_seq_{g}").alias("seq")) for g in gaps]
    stacked = boundaries.select("user_id", "track_id", F.explode(F.array(*counters)).alias("s"))
    return stacked.groupBy("user_id", F.col("s.gap").alias("gap_seconds"), F.col("s.seq").alias("seq")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("track_id").alias("t")
    )


def gap_figures(plays: DataFrame, gaps: list[int], **skew) -> DataFrame:
    """Per gap (two or more), the sessions of typed plays and their sizes."""
    per_session = reduce(DataFrame.unionByName, [_session_figures(part, gaps) for part in S.boundary_parts(plays, gaps, **skew)])
    return per_session.groupBy("gap_seconds").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.max("t").alias("max_tracks"),
        (F.sum("n") / F.count(F.lit(1))).cast("double").alias("avg_plays"),
    )


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of distinct tracks per session.

    ``percentile_approx`` keeps a bounded sketch per task (relative rank error
    1/accuracy) and returns actual values.
    """
    counts = S.session_track_counts(_labelled(spark, data_dir))
    q = F.percentile_approx("tracks_count", [0.5, 0.9, 0.99], 10000)
    return counts.agg(q.alias("q")).select(
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def song_stats_in_top_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners and countries of every song in the 50 longest sessions."""
    use_utc(spark)
    chosen = flagship.top_session_plays_of(tables.read_play_keys(spark, data_dir))
    return flagship.song_stats_of(chosen, tables.read_profile_keys(spark, data_dir))


def _top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return flagship.top_songs_of(tables.read_play_keys(spark, data_dir), tables.read_profile_keys(spark, data_dir))


def top_songs_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, mean, largest and smallest plays and mean listeners of the top songs."""
    return songs.summarize_top_songs(_top_songs(spark, data_dir))


def top_songs_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most played of the top songs."""
    return songs.top_songs_preview(_top_songs(spark, data_dir))


def top_artists_in_longest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 artists played most within the 50 longest sessions."""
    use_utc(spark)
    raw = spark.read.schema(schemas.RAW_PLAYS).parquet(tables.table_path(data_dir, "plays"))
    plays = raw.select(
        F.col("userid").alias("user_id"),
        parse_play_time("timestamp").alias("start_time"),
        F.col("traid").alias("track_id"),
        F.col("traname").alias("track_name"),
        "artname",
    ).where(F.col("track_id").isNotNull())
    labelled = S.sessionize(plays)
    chosen = S.top_sessions(S.session_track_counts(labelled), flagship.N_SESSIONS)
    in_top = labelled.join(F.broadcast(chosen.select("session_id")), "session_id", "left_semi")
    stats = in_top.groupBy("artname").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_distinct("track_id").alias("distinct_tracks"),
    )
    return stats.orderBy(F.col("plays").desc(), F.col("artname").asc_nulls_first()).limit(10)
