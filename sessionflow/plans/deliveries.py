"""Jobs and reports for the late delivery of plays.

The stored play table is the original play log plus one appended part per
later delivery (see :mod:`sessionflow.sources.store`). A delivery's part holds
only rows that no other part (nor the original log) already has, so merging a
delivery again adds nothing and a rerun after a stop rewrites the same part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow import schemas
from sessionflow.functions.time import parse_play_time
from sessionflow.operators import deliveries as D
from sessionflow.operators import prepare
from sessionflow.operators import sessions as S
from sessionflow.operators import songs
from sessionflow.plans import flagship
from sessionflow.session import use_utc, job_path
from sessionflow.sources import buckets, store, tables
from sessionflow.sources.scratch import Scratch
from sessionflow.sources.tsv import read_tsv, write_tsv

LATE_DELIVERY = "late_plays"


def merge_delivery(spark: SparkSession, base: DataFrame, delivery: DataFrame, table_dir: str, name: str) -> DataFrame:
    """Append the new rows of ``delivery`` to the stored play table as part ``name``.

    Returns the merged log: the base log and every committed part.
    """
    others = store.read_parts(spark, table_dir, schemas.RAW_PLAYS, exclude=(name,))
    existing = base.select(*D.PLAY_COLUMNS).unionByName(others.select(*D.PLAY_COLUMNS))
    store.write_part(D.new_rows(delivery, existing), table_dir, name)
    return base.select(*D.PLAY_COLUMNS).unionByName(store.read_parts(spark, table_dir, schemas.RAW_PLAYS))


def merge_late_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The play log with the late delivery merged in, no row delivered twice."""
    table_dir = job_path(spark, data_dir, "tables", "plays_merged")
    plays = tables.read_plays(spark, data_dir)
    return merge_delivery(spark, plays, tables.read_late_plays(spark, data_dir), table_dir, LATE_DELIVERY)


def dedupe_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per play with its earliest arrival; stored as a table."""
    out = store.write_snapshot(D.dedupe_plays(tables.read_plays(spark, data_dir)), job_path(spark, data_dir, "tables", "plays_deduped"))
    return spark.read.schema(schemas.RAW_PLAYS).parquet(out)


def _new_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.new_rows(tables.read_late_plays(spark, data_dir), tables.read_plays(spark, data_dir))


def late_listeners_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener: new rows in the late delivery and the oldest play among them."""
    use_utc(spark)
    new = _new_late_rows(spark, data_dir).where(F.col("userid").isNotNull())
    return new.groupBy("userid").agg(
        F.count(F.lit(1)).alias("new_rows"), F.min(parse_play_time("timestamp")).alias("oldest_start")
    )


def arrival_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per arrival-delay bucket over both deliveries (valid times only)."""
    both = tables.read_plays(spark, data_dir).unionByName(tables.read_late_plays(spark, data_dir))
    start = parse_play_time("timestamp")
    lag = (F.unix_micros("received_at") - F.unix_micros(start)) / F.lit(1_000_000.0)
    bucket = (
        F.when(lag < 0, "negative")
        .when(lag < 60, "under_1m")
        .when(lag < 3600, "under_1h")
        .when(lag < 86400, "under_1d")
        .when(lag < 604800, "under_7d")
        .otherwise("later")
    )
    return both.where(start.isNotNull()).groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


def top_songs_after_late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship over both deliveries, exact repeated rows counted once.

    Overwrites the previous result file and returns what was written.
    """
    use_utc(spark)
    both = D.distinct_rows(tables.read_plays(spark, data_dir).unionByName(tables.read_late_plays(spark, data_dir)))
    result = flagship.top_songs_of(both, tables.read_profile_keys(spark, data_dir))
    out = job_path(spark, data_dir, "reports", "top_songs_after_late_delivery")
    write_tsv(result, out, single_file=True)
    return read_tsv(spark, out, schemas.TOP_SONGS)


def session_table(labelled: DataFrame) -> DataFrame:
    """One row per session: owner, first and last start, plays, distinct tracks."""
    return labelled.groupBy("user_id", "session_id").agg(
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("track_id").alias("tracks_count"),
    ).select("session_id", "user_id", "first_start", "last_start", "plays", "tracks_count")


def _same_listener(rows: DataFrame, listeners: DataFrame, how: str) -> DataFrame:
    return rows.join(listeners, rows["user_id"].eqNullSafe(listeners["user_id"]), how)


def replace_sessions(spark: SparkSession, plays: DataFrame, new: DataFrame, table_dir: str) -> DataFrame:
    """Bring the stored session table up to date with the plays that are ``new``
    beside the log ``plays``; return the sessions of the listeners who have any.

    The table is bucketed by listener, so only the buckets of these listeners are
    rewritten. The first run stores the sessions of everybody.
    """
    scratch = Scratch(spark, "touched-listeners")
    # Finding the new plays takes the whole log; it is done once.
    new = scratch.keep(new)
    touched = scratch.keep(new.where(F.col("traid").isNotNull()).select(F.col("userid").alias("user_id")).distinct())
    typed = prepare.normalize_plays(plays.select(*D.PLAY_COLUMNS).unionByName(new))
    if buckets.exists(spark, table_dir):
        fresh = session_table(S.sessionize(_same_listener(typed, touched, "left_semi")))
        change = lambda stored: _same_listener(stored, touched, "left_anti").unionByName(fresh)
        buckets.update(spark, table_dir, schemas.SESSION_TABLE, "user_id", touched, change)
    else:
        # There are at most as many sessions as plays.
        buckets.create(spark, session_table(S.sessionize(typed)), table_dir, "user_id", buckets.buckets_for(plays.count()))
    stored = buckets.read_keys(spark, table_dir, schemas.SESSION_TABLE, "user_id", touched)
    return _same_listener(stored, touched, "left_semi")


def resessionize_after_late_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the sessions of listeners touched by the late delivery and replace
    them in the stored session table; return them."""
    use_utc(spark)
    table_dir = job_path(spark, data_dir, "tables", "sessions_by_listener")
    return replace_sessions(spark, tables.read_plays(spark, data_dir), _new_late_rows(spark, data_dir), table_dir)


def incremental_song_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song play counts kept current by adding only newly delivered plays.

    The stored counts table has one part per delivery: the original log's
    counts and, per later delivery, the counts of its new rows only. Current
    counts are the sum over parts; rewriting a delivery's part replaces it, so
    a restart never counts a delivery twice.
    """
    counts_dir = job_path(spark, data_dir, "tables", "song_play_counts")
    plays = tables.read_plays(spark, data_dir)
    if not store.has_part(spark, counts_dir, "plays"):
        store.write_part(_counts(plays), counts_dir, "plays")
    new = _new_late_rows(spark, data_dir)
    store.write_part(_counts(new), counts_dir, LATE_DELIVERY)
    parts = store.read_parts(spark, counts_dir, schemas.SONG_COUNTS)
    return parts.groupBy(*songs.SONG_KEYS).agg(F.sum("plays").cast("long").alias("plays"))


def _counts(raw: DataFrame) -> DataFrame:
    return (
        raw.where(F.col("traid").isNotNull())
        .groupBy(F.col("traid").alias("track_id"), F.col("traname").alias("track_name"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )

