"""Streaming jobs over the play log.

The play log arrives in ``received_at`` order. Jobs whose result must not
drop late plays keep exact running aggregates (no watermark) and publish them
through per-batch parts. Sessions are published the same way and corrected when
late plays change them; only the windowed sessions use a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow import schemas
from sessionflow.functions.time import epoch_seconds, parse_play_time, utc_date, utc_hour_start
from sessionflow.operators import songs
from sessionflow.operators.deliveries import new_plays
from sessionflow.operators.topk import top_k_per_group
from sessionflow.sources import store
from sessionflow.sources.scratch import Scratch, removed_after
from sessionflow.streaming.common import batch_part, compact, latest_per_key, part_writer, play_stream, run_available

# Song counts ---------------------------------------------------------------

SONG_COUNT_SCHEMA = schemas.SONG_COUNTS


def song_play_counts_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str, trigger: dict | None = None, files_per_batch: int = 1):
    """Running play counts per song; each batch commits the counts it changed."""
    counts = (
        play_stream(spark, source_dir, files_per_batch)
        .where(F.col("traid").isNotNull())
        .groupBy(F.col("traid").alias("track_id"), F.col("traname").alias("track_name"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(part_writer(table_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_song_play_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return latest_per_key(spark, table_dir, SONG_COUNT_SCHEMA, songs.SONG_KEYS)


def stream_song_play_counts(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    run_available(song_play_counts_stream(spark, source_dir, f"{work_dir}/table", f"{work_dir}/checkpoint", files_per_batch=files_per_batch))
    return current_song_play_counts(spark, f"{work_dir}/table")


# Daily listeners -----------------------------------------------------------

_DAILY_SCHEMA = T.StructType(
    [T.StructField("play_date", T.DateType()), T.StructField("userid", T.StringType()), T.StructField("plays", T.LongType())]
)


def stream_daily_active_listeners(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Running listeners and plays per UTC day.

    Distinct counts are not incremental, so the stream keeps exact per
    (day, listener) play counts; the daily figures are a cheap aggregate of them.
    """
    s = play_stream(spark, source_dir, files_per_batch)
    per_user_day = (
        s.select("userid", parse_play_time("timestamp").alias("start"))
        .where(F.col("start").isNotNull())
        .groupBy(utc_date("start").alias("play_date"), "userid")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    q = (
        per_user_day.writeStream.outputMode("update")
        .foreachBatch(part_writer(f"{work_dir}/table"))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    cur = latest_per_key(spark, f"{work_dir}/table", _DAILY_SCHEMA, ["play_date", "userid"])
    return cur.groupBy("play_date").agg(
        F.count("userid").alias("listeners"), F.sum("plays").cast("long").alias("plays")
    )


# Hourly top songs ----------------------------------------------------------

_HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("plays", T.LongType()),
    ]
)


def stream_hourly_top_songs(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Per UTC hour of play time, the three most played songs."""
    s = play_stream(spark, source_dir, files_per_batch)
    counts = (
        s.select(
            utc_hour_start(parse_play_time("timestamp")).alias("window_start"),
            F.col("traid").alias("track_id"),
            F.col("traname").alias("track_name"),
        )
        .where(F.col("track_id").isNotNull() & F.col("window_start").isNotNull())
        .groupBy("window_start", "track_id", "track_name")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(part_writer(f"{work_dir}/table"))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    cur = latest_per_key(spark, f"{work_dir}/table", _HOURLY_SCHEMA, ["window_start", "track_id", "track_name"])
    ranked = top_k_per_group(cur, ["window_start"], songs.song_order(), 3, ["track_id", "track_name"])
    return ranked.select("window_start", F.col("rank").cast("int"), "track_id", "track_name", "plays")


# Late-play alerts ----------------------------------------------------------


def stream_late_play_alerts(spark: SparkSession, source_dir: str, work_dir: str, max_delay_seconds: int = 86400, files_per_batch: int = 1) -> DataFrame:
    """Plays that arrive more than a day after they started (stateless)."""
    s = play_stream(spark, source_dir, files_per_batch)
    start = parse_play_time("timestamp")
    lag_us = F.unix_micros("received_at") - F.unix_micros(start)
    alerts = s.where(start.isNotNull() & (lag_us > F.lit(max_delay_seconds * 1_000_000))).select(
        "userid",
        start.alias("start"),
        "received_at",
        F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lag_seconds"),
    )
    q = (
        alerts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{work_dir}/alerts")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    return spark.read.schema(alerts.schema).parquet(f"{work_dir}/alerts")


# Deduplication -------------------------------------------------------------

def _forward_new_plays(table_dir: str):
    """Commit each batch's plays that no other batch has forwarded. A batch that
    runs again after a stop replaces its own part."""

    def forward(batch: DataFrame, epoch_id: int) -> None:
        part = batch_part(epoch_id)
        forwarded = store.read_parts(batch.sparkSession, table_dir, schemas.RAW_PLAYS, exclude=(part,))
        store.write_part(new_plays(batch, forwarded), table_dir, part)

    return forward


def stream_dedupe_plays(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Forward each play once, at its first arrival, with the earliest arrival time.

    Plays arrive in the order of ``received_at``, so the first batch that holds
    a play holds its earliest arrival.
    """
    q = (
        play_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(_forward_new_plays(f"{work_dir}/plays"))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    return store.read_parts(spark, f"{work_dir}/plays", schemas.RAW_PLAYS)


# Sessions ------------------------------------------------------------------

SESSION_OUT = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("plays", T.LongType()),
        T.StructField("tracks_count", T.LongType()),
    ]
)
SESSION_KEY = ["user_id", "session_start"]
# Plays as the session job keeps them: equal ones counted, starts in seconds.
_KEPT_PLAYS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("day", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("traid", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)
_DAY = 86400
# Batches after which the published changes are folded into one part.
_COMPACT_EVERY = 50


def _used_plays(raw: DataFrame) -> DataFrame:
    start = epoch_seconds(parse_play_time("timestamp"))
    used = raw.select(F.col("userid").alias("user_id"), F.floor(start / _DAY).alias("day"), start.alias("start"), "traid").dropna()
    return used.groupBy("user_id", "day", "start", "traid").agg(F.count(F.lit(1)).alias("n"))


def changed_sessions(fresh: DataFrame, published: DataFrame, gap_seconds: int) -> DataFrame:
    """Where new plays change the published sessions of their listeners.

    ``(user_id, first, last, old_start)``: the bounds of each new, longer or united
    session, once for every published session in it and once for its new plays
    (``old_start`` null).
    """
    mine = published.join(fresh.select("user_id").distinct(), "user_id", "left_semi")
    seconds = epoch_seconds("session_start")
    known = mine.select("user_id", seconds.alias("first"), (epoch_seconds("session_end") - gap_seconds).alias("last"), F.col("session_start").alias("old_start"))
    added = fresh.groupBy("user_id", "start").agg(F.lit(None).cast("timestamp").alias("old_start"))
    spans = known.unionByName(added.select("user_id", F.col("start").alias("first"), F.col("start").alias("last"), "old_start"))
    in_order = Window.partitionBy("user_id").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first") - reached <= gap_seconds, 0).otherwise(1)
    numbered = spans.withColumn("opens", opens).withColumn("session", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    whole = Window.partitionBy("user_id", "session")
    grown = numbered.select(
        "user_id", F.min("first").over(whole).alias("first"), F.max("last").over(whole).alias("last"), "old_start", F.max(F.col("old_start").isNull()).over(whole).alias("changed")
    )
    return grown.where("changed").drop("changed")


def _publish_sessions(plays_dir: str, sessions_dir: str, gap_seconds: int):
    """Keep each batch's plays and commit the sessions that they change.

    A session is counted from the kept plays between its bounds. Both parts of a
    batch depend on earlier batches only, so a batch that runs again after a stop
    replaces what it wrote.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        spark, part = batch.sparkSession, batch_part(epoch_id)
        fresh = spark.read.schema(_KEPT_PLAYS).parquet(store.write_part(_used_plays(batch), plays_dir, part))
        published = latest_per_key(spark, sessions_dir, SESSION_OUT, SESSION_KEY, before=epoch_id).where("plays > 0")
        changes = Scratch(spark, "session-changes").keep(changed_sessions(fresh, published, gap_seconds))

        bounds = changes.select("user_id", "first", "last").distinct()
        # A session is met once per day that it touches. A listener has few sessions
        # a day, since they lie at least the gap apart.
        days = F.explode(F.sequence(F.floor(F.col("first") / _DAY), F.floor(F.col("last") / _DAY)))
        kept = store.read_parts(spark, plays_dir, _KEPT_PLAYS)
        members = kept.join(bounds.withColumn("day", days), ["user_id", "day"]).where(F.col("start").between(F.col("first"), F.col("last")))
        counted = members.groupBy("user_id", "first", "last").agg(F.sum("n").alias("plays"), F.count_distinct("traid").alias("tracks_count"))
        rows = counted.select("user_id", F.timestamp_seconds("first").alias("session_start"), F.timestamp_seconds(F.col("last") + gap_seconds).alias("session_end"), "plays", "tracks_count")

        nothing = [F.lit(None).cast("timestamp").alias("session_end"), *[F.lit(0).cast("long").alias(c) for c in ("plays", "tracks_count")]]
        moved = changes.where(epoch_seconds("old_start") != F.col("first")).select("user_id", F.col("old_start").alias("session_start"), *nothing)
        store.write_part(rows.unionByName(moved).withColumn("_batch", F.lit(epoch_id).cast("long")), sessions_dir, part)
        if epoch_id % _COMPACT_EVERY == _COMPACT_EVERY - 1:
            compact(spark, sessions_dir, SESSION_OUT, SESSION_KEY, before=epoch_id)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        with removed_after():
            merge(batch, epoch_id)

    return publish


def sessions_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str, gap_seconds: int = 1200, trigger: dict | None = None, files_per_batch: int = 1):
    """Publish listening sessions while the play stream runs.

    After each batch the table holds the sessions of all plays so far. A play may
    arrive at any time after its start; the session that it extends, or the
    sessions that it joins, are replaced. Read them with :func:`current_sessions`.
    """
    return (
        play_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(_publish_sessions(f"{table_dir}/plays", f"{table_dir}/sessions", gap_seconds))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The sessions as published by the newest batch."""
    return latest_per_key(spark, f"{table_dir}/sessions", SESSION_OUT, SESSION_KEY).where("plays > 0")


def stream_sessionize_plays(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Sessions of the play stream at a 20-minute gap, late plays included."""
    run_available(sessions_stream(spark, source_dir, f"{work_dir}/table", f"{work_dir}/checkpoint", files_per_batch=files_per_batch))
    return current_sessions(spark, f"{work_dir}/table")


def stream_sessions_with_watermark(spark: SparkSession, source_dir: str, work_dir: str, delay: str = "1 hour", files_per_batch: int = 1) -> DataFrame:
    """Native session windows over play time with an event-time watermark.

    State stays small: a session whose end falls behind the watermark (the
    newest play time seen minus ``delay``) is emitted and its state dropped,
    and a play that arrives after its session was closed is dropped as too
    late. A play that claims to start more than ``delay`` after it was received
    has a wrong clock; it would move the watermark past all real plays, so it is
    set aside in the table ``implausible`` and belongs to no session.
    """
    received = play_stream(spark, source_dir, files_per_batch)
    ahead = parse_play_time("timestamp") > F.col("received_at") + F.expr(f"INTERVAL {delay}")
    aside = (
        received.where(ahead)
        .writeStream.format("parquet")
        .option("path", f"{work_dir}/implausible")
        .option("checkpointLocation", f"{work_dir}/implausible_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(aside)
    s = received.where(~F.coalesce(ahead, F.lit(False)))
    used = s.select(
        F.col("userid").alias("user_id"), parse_play_time("timestamp").alias("start"), "traid"
    ).where(F.col("user_id").isNotNull() & F.col("traid").isNotNull() & F.col("start").isNotNull())
    sessions = (
        used.withWatermark("start", delay)
        .groupBy("user_id", F.session_window("start", "1200 seconds").alias("w"))
        .agg(F.count(F.lit(1)).alias("plays"), F.size(F.collect_set("traid")).alias("tracks_count"))
        .select(
            "user_id",
            F.col("w.start").alias("session_start"),
            F.col("w.end").alias("session_end"),
            "plays",
            F.col("tracks_count").cast("long"),
        )
    )
    q = (
        sessions.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{work_dir}/sessions")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    return spark.read.schema(SESSION_OUT).parquet(f"{work_dir}/sessions")
