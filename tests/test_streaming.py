"""Streaming jobs on small made-up play files written in arrival order."""

import datetime as dt
import time

from pyspark.sql import functions as F

from sessionflow import schemas
from sessionflow.operators.deliveries import new_plays
from sessionflow.streaming import plays as P
from sessionflow.streaming import profiles as PR
from sessionflow.streaming.common import run_available
from tests.helpers import UTC

T0 = dt.datetime(2023, 5, 1, tzinfo=UTC)


def ts(seconds):
    return (T0 + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%SZ")


def arrived(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def write_slice(spark, folder, i, rows):
    spark.createDataFrame(rows, schemas.RAW_PLAYS).coalesce(1).write.parquet(f"{folder}/slice={i:04d}")
    time.sleep(1.1)


def play(user, start_s, track, arrive_s, name="N"):
    # Made-up listener, artist and track values.
    return (user, ts(start_s), "art", "Artist", track, name, arrived(arrive_s))


def test_song_counts_resume_from_checkpoint_without_double_counting(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    write_slice(spark, src, 0, [play("u", 0, "a", 1), play("u", 10, "a", 11), play("v", 0, "b", 12)])
    run_available(P.song_play_counts_stream(spark, src, f"{work}/t", f"{work}/c"))
    write_slice(spark, src, 1, [play("w", 0, "a", 20), (None, "junk", None, "x", None, None, arrived(21))])
    run_available(P.song_play_counts_stream(spark, src, f"{work}/t", f"{work}/c"))
    run_available(P.song_play_counts_stream(spark, src, f"{work}/t", f"{work}/c"))
    got = {(r.track_id, r.plays) for r in P.current_song_play_counts(spark, f"{work}/t").collect()}
    assert got == {("a", 3), ("b", 1)}


def test_dedupe_keeps_the_first_arrival_once(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    write_slice(spark, src, 0, [play("u", 0, "a", 5), play("u", 0, "a", 3), play("u", 0, "b", 4)])
    write_slice(spark, src, 1, [play("u", 0, "a", 50), play("u", 0, "c", 60)])
    out = P.stream_dedupe_plays(spark, src, work)
    got = sorted((r.traid, r.received_at.astimezone(UTC)) for r in out.collect())
    assert got == [("a", arrived(3)), ("b", arrived(4)), ("c", arrived(60))]


def sessions_of(spark, table):
    found = P.current_sessions(spark, table).collect()
    return sorted((r.user_id, r.session_start.astimezone(UTC), r.session_end.astimezone(UTC), r.plays, r.tracks_count) for r in found)


def test_sessions_are_published_early_and_corrected(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(P, "_COMPACT_EVERY", 2)
    src, table, checkpoint = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "checkpoint")
    session = lambda user, first, last, plays, tracks: (user, arrived(first), arrived(last + 1200), plays, tracks)
    run = lambda: run_available(P.sessions_stream(spark, src, table, checkpoint))

    write_slice(spark, src, 0, [play("u", 0, "a", 10), play("u", 2000, "b", 2010), play("v", 90000, "d", 90001), (None, ts(0), None, "x", "a", None, arrived(9))])
    run()
    assert sessions_of(spark, table) == [session("u", 0, 0, 1, 1), session("u", 2000, 2000, 1, 1), session("v", 90000, 90000, 1, 1)]

    # Joins both sessions of u and starts v's earlier, the day before.
    write_slice(spark, src, 1, [play("u", 1000, "a", 95000), play("u", 1000, "a", 95000), play("v", 89000, "d", 95001)])
    run()
    expected = [session("u", 0, 2000, 4, 2), session("v", 89000, 90000, 2, 1)]
    assert sessions_of(spark, table) == expected

    write_slice(spark, src, 2, [play("v", 86300, "e", 95002), play("v", 87500, "f", 95002), play("v", 88700, "f", 95002), play("w", 1, "d", 95003)])
    run()
    expected = [expected[0], session("v", 86300, 90000, 5, 3), session("w", 1, 1, 1, 1)]
    assert sessions_of(spark, table) == expected

    # The stream stopped after writing the last batch and runs it again.
    again = spark.read.schema(schemas.RAW_PLAYS).parquet(f"{src}/slice=0002")
    P._publish_sessions(f"{table}/plays", f"{table}/sessions", 1200)(again, 2)
    assert sessions_of(spark, table) == expected
    write_slice(spark, src, 3, [play("u", 3201, "a", 95004), play("w", 1201, "d", 95004)])
    run()
    assert sessions_of(spark, table) == [expected[0], session("u", 3201, 3201, 1, 1), expected[1], session("w", 1, 1201, 2, 1)]


def test_older_change_arriving_later_is_ignored(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    # Made-up profiles and changes.
    listeners = spark.createDataFrame(
        [("p", "m", 30, "Chile", "Jan 1, 2010"), ("q", "f", None, "Peru", None)], schemas.RAW_LISTENERS
    )
    changes = [
        [(2, "p", "delete", None, None, None, arrived(200))],
        [(1, "p", "upsert", "m", 31, "Chile", arrived(100)), (3, "q", "upsert", "f", 40, "Peru", arrived(50))],
    ]
    for i, rows in enumerate(changes):
        spark.createDataFrame(rows, schemas.PROFILE_UPDATES).coalesce(1).write.parquet(f"{src}/slice={i:04d}")
        time.sleep(1.1)
    out = PR.stream_profile_upserts(spark, listeners, src, work)
    assert sorted(tuple(r) for r in out.collect()) == [("q", "f", 40, "Peru")]


def test_late_alerts_are_stateless_and_exact(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    write_slice(spark, src, 0, [play("u", 0, "a", 86400), play("u", 0, "b", 86401), play("u", 5, "c", 10)])
    out = P.stream_late_play_alerts(spark, src, work)
    assert [(r.userid, r.lag_seconds) for r in out.collect()] == [("u", 86401)]
    assert out.where(F.col("start").isNull()).count() == 0


def test_compaction_keeps_the_latest_values(spark, tmp_path):
    from sessionflow.streaming.common import compact

    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    write_slice(spark, src, 0, [play("u", 0, "a", 1), play("v", 0, "b", 2)])
    run_available(P.song_play_counts_stream(spark, src, f"{work}/t", f"{work}/c"))
    write_slice(spark, src, 1, [play("w", 0, "a", 20)])
    run_available(P.song_play_counts_stream(spark, src, f"{work}/t", f"{work}/c"))
    assert compact(spark, f"{work}/t", P.SONG_COUNT_SCHEMA, ["track_id", "track_name"]) is not None
    write_slice(spark, src, 2, [play("x", 0, "b", 30)])
    run_available(P.song_play_counts_stream(spark, src, f"{work}/t", f"{work}/c"))
    got = {(r.track_id, r.plays) for r in P.current_song_play_counts(spark, f"{work}/t").collect()}
    assert got == {("a", 2), ("b", 2)}


def test_watermark_sessions_drop_late_plays(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    write_slice(spark, src, 0, [play("u", 0, "a", 1), play("u", 600, "b", 601)])
    write_slice(spark, src, 1, [play("v", 100000, "c", 100001)])
    # This batch runs with the watermark (newest play time minus one hour) past
    # u's session, so the session is emitted and its state dropped.
    write_slice(spark, src, 2, [play("x", 100050, "g", 100051)])
    # Arrives after u's session was closed: dropped as too late.
    write_slice(spark, src, 3, [play("u", 1000, "d", 100052), play("w", 100100, "e", 100101)])
    write_slice(spark, src, 4, [play("w", 200000, "f", 200001)])
    out = P.stream_sessions_with_watermark(spark, src, work, delay="1 hour")
    got = sorted((r.user_id, r.plays, r.tracks_count, r.session_start.astimezone(UTC)) for r in out.collect())
    assert got == [
        ("u", 2, 2, arrived(0)),
        ("v", 1, 1, arrived(100000)),
        ("w", 1, 1, arrived(100100)),
        ("x", 1, 1, arrived(100050)),
    ]


def test_dedupe_shuffles_forwarded_plays_as_digests_only(spark):
    rows = [("u", "t", "a", "b", None, "x", arrived(9)), ("u", "t", "a", "b", "x", None, arrived(5)), ("u", "t", "ab", "", "x", None, arrived(2)), ("u", "t", "ab", "", "x", None, arrived(1))]
    batch = spark.createDataFrame(rows, schemas.RAW_PLAYS)
    forwarded = spark.createDataFrame([("u", "t", "a", "b", "x", None, arrived(0))], schemas.RAW_PLAYS)
    found = new_plays(batch, forwarded)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(_digest") == plan.count("Exchange ") == 2
    assert sorted((r.artid, r.received_at.astimezone(UTC)) for r in found.collect()) == [("a", arrived(9)), ("ab", arrived(1))]


def test_a_batch_takes_the_given_number_of_files(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    for i in range(4):
        write_slice(spark, src, i, [play("u", 0, "a", 9 - i)])
    out = P.stream_dedupe_plays(spark, src, work, files_per_batch=4)
    assert [r.received_at.astimezone(UTC) for r in out.collect()] == [arrived(6)]
