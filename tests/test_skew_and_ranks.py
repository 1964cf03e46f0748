import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessionflow.functions.time import epoch_seconds
from sessionflow.operators import hot_keys
from sessionflow.operators.deliveries import distinct_rows
from sessionflow.operators.graph import transitions
from sessionflow.operators.hot_keys import split_hot_keys
from sessionflow.operators.ordered import with_next
from sessionflow.operators.quality import ValidationError
from sessionflow.operators.sessions import rank_sessions, session_boundaries
from sessionflow.plans.jobs import stage_sessions
from sessionflow.plans.quality_reports import triage_plays


def test_ranks_of_many_sessions_are_unique(spark, tmp_path):
    counts = spark.range(300_000).select(F.format_string("u%d:1", "id").alias("session_id"), (F.xxhash64("id") % 40).alias("tracks_count"))
    rank_sessions(counts).write.parquet(str(tmp_path / "ranks"))
    ranks = spark.read.parquet(str(tmp_path / "ranks"))
    assert ranks.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (300_000, 1, 300_000)


def hot_plays(spark):
    """Made-up plays: one busy listener with stray times in 1970 and 2099."""
    start = F.when(F.col("id") == 0, 5).when(F.col("id") == 1, 4_080_000_000).otherwise(1_650_000_000 + F.col("id") * 701 % 9_000_000)
    track = F.format_string("t%03d", F.col("id") % 97)
    return spark.range(20_000).select(F.lit("busy").alias("user_id"), F.timestamp_seconds(start).alias("start_time"), track.alias("track_id"), track.alias("track_name"))


def test_stray_times_do_not_fill_one_chunk(spark):
    _, hot = split_hot_keys(hot_plays(spark), "user_id", epoch_seconds("start_time"), 5000, 1000)
    sizes = [r["count"] for r in hot.groupBy("_chunk").count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) <= 1100 and len(sizes) >= 18


def test_chunked_sessions_equal_the_plain_path(spark):
    plays = hot_plays(spark).unionByName(hot_plays(spark).limit(50).withColumn("start_time", F.lit(None).cast("timestamp")))
    plain = session_boundaries(plays).drop("prev_start")
    split = session_boundaries(plays, hot_rows=5000, chunk_rows=1000).drop("prev_start")
    assert plain.exceptAll(split).isEmpty() and split.exceptAll(plain).isEmpty()


def rows_of_largest_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_chunks_of_a_hot_listener_are_sorted_in_many_tasks(spark):
    split = session_boundaries(hot_plays(spark), hot_rows=5000, chunk_rows=1000)
    assert rows_of_largest_task(split) < 10_000


def test_tasks_grow_with_the_chunks_of_a_hot_listener(spark):
    """Forty chunks, five times as many as the session has shuffle tasks."""
    split = session_boundaries(hot_plays(spark), hot_rows=5000, chunk_rows=500)
    assert rows_of_largest_task(split) < 2000


def test_ordinary_listeners_of_a_large_log_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "TASK_ROWS", 500)
    plays = hot_plays(spark).withColumn("user_id", F.concat(F.lit("u"), F.hash("start_time") % 1000))
    assert rows_of_largest_task(session_boundaries(plays)) < 1500


def test_plays_that_compress_well_are_not_sorted_in_one_task(spark, monkeypatch):
    """A log for fewer tasks than the session's shuffle tasks, of few bytes."""
    monkeypatch.setattr(hot_keys, "TASK_ROWS", 10_000)
    plays = hot_plays(spark).withColumn("user_id", F.concat(F.lit("u"), F.hash("start_time") % 1000))
    assert rows_of_largest_task(session_boundaries(plays)) < 4000


def test_repeated_rows_of_a_large_log_are_found_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "TASK_ROWS", 500)
    plays = hot_plays(spark).withColumn("track_name", F.when(F.col("track_id") > "t050", F.col("track_name")))
    once = distinct_rows(plays.unionByName(plays))
    assert rows_of_largest_task(once) < 1500
    assert once.count() == plays.distinct().count()


def test_transitions_of_a_large_log_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "TASK_ROWS", 500)
    follows = spark.range(20_000).select(F.lit(0).alias("is_new_session"), F.col("id").alias("prev_track_id"), (F.col("id") % 7).alias("track_id"), (F.col("id") % 11).alias("session_id"))
    assert rows_of_largest_task(transitions(follows, 20_000)) < 1000


def test_next_row_of_a_hot_key_over_years(spark):
    t = F.timestamp_seconds(1_500_000_000 + F.col("id") * 100_000)
    df = spark.range(3000).select(F.lit("k").alias("key"), t.alias("t"), F.col("id").alias("tie"))
    rows = with_next(df, "key", "t", "tie", ["tie"], hot_rows=1000, chunk_rows=1_000_000).collect()
    assert all(r.next_tie == (r.tie + 1 if r.tie < 2999 else None) for r in rows) and len(rows) == 3000


RAW = "userid string, timestamp string, artid string, artname string, traid string, traname string, received_at timestamp"


def test_quarantine_without_bad_rows(spark, tmp_path):
    good = ("u", "2021-01-01T00:00:00Z", "a", "A", "00000000-0000-0000-0000-000000000000", "T", dt.datetime(2021, 1, 1))
    clean, rejected = str(tmp_path / "clean"), str(tmp_path / "rejected")
    triage_plays(spark.createDataFrame([good], RAW), clean, rejected)
    assert spark.read.parquet(clean).columns == ["user_id", "start_time", "track_id", "track_name"]
    assert spark.read.parquet(rejected).count() == 0 and spark.read.parquet(clean).count() == 1


def test_strict_staging_raises_before_writing(spark, tmp_path):
    bad = spark.createDataFrame([(None, "2021-01-01T00:00:00Z", "t", "T")], "userid string, timestamp string, traid string, traname string")
    profiles = spark.createDataFrame([("u", "France")], "userid string, country string")
    with pytest.raises(ValidationError):
        stage_sessions(spark, bad, profiles, str(tmp_path / "p"), str(tmp_path / "q"), strict=True)
    assert not (tmp_path / "p").exists()
