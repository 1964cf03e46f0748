"""Sessionization rules on small hand-built plays (made-up listeners and tracks)."""

import pytest
from pyspark.sql import functions as F

from sessionflow import schemas
from sessionflow.operators import sessions as S
from sessionflow.operators import songs
from sessionflow.plans.session_reports import gap_figures
from tests.helpers import at

CHUNKED = {"hot_rows": 1, "chunk_rows": 1}


def plays_df(spark, rows):
    return spark.createDataFrame(rows, schemas.PLAYS)


def labels(df):
    order = [F.col("start_time").asc_nulls_first(), F.col("track_id").asc_nulls_first()]
    return [r.session_id for r in df.orderBy(*order).collect()]


@pytest.mark.parametrize("skew", [{}, CHUNKED])
def test_gap_of_exactly_the_limit_continues(spark, skew):
    df = plays_df(spark, [("u", at(0), "a", "A"), ("u", at(1200), "b", "B"), ("u", at(2401), "c", "C")])
    assert labels(S.sessionize(df, **skew)) == ["u:1", "u:1", "u:2"]


@pytest.mark.parametrize("skew", [{}, CHUNKED])
def test_session_has_no_maximum_length(spark, skew):
    df = plays_df(spark, [("u", at(t), f"t{t}", "x") for t in (0, 1000, 2000, 3000)])
    assert set(labels(S.sessionize(df, **skew))) == {"u:1"}


def test_fractions_are_dropped_before_the_gap(spark):
    import datetime as dt

    late = at(1200) + dt.timedelta(milliseconds=500)
    df = plays_df(spark, [("u", at(0), "a", "A"), ("u", late, "b", "B")])
    assert labels(S.sessionize(df)) == ["u:1", "u:1"]


@pytest.mark.parametrize("skew", [{}, CHUNKED])
def test_equal_times_share_a_session(spark, skew):
    df = plays_df(spark, [("u", at(0), "a", "A"), ("u", at(5000), "b", "B"), ("u", at(5000), "c", "C")])
    assert labels(S.sessionize(df, **skew)) == ["u:1", "u:2", "u:2"]


@pytest.mark.parametrize("skew", [{}, CHUNKED])
def test_null_times_are_sessions_of_their_own(spark, skew):
    df = plays_df(spark, [("u", None, "a", "A"), ("u", None, "b", "B"), ("u", at(0), "c", "C")])
    assert labels(S.sessionize(df, **skew)) == ["u:1", "u:2", "u:3"]


def test_null_listener_sessions_are_plain_numbers(spark):
    df = plays_df(spark, [(None, at(0), "a", "A")])
    assert labels(S.sessionize(df)) == ["1"]


def test_listeners_are_independent(spark):
    df = plays_df(
        spark,
        [("user1", at(0), "t1", "T1"), ("user1", at(900), "t2", "T2"), ("user1", at(2400), "t3", "T3"), ("user2", at(3600), "t4", "T4")],
    )
    got = {(r.track_id, r.session_id) for r in S.sessionize(df).collect()}
    assert got == {("t1", "user1:1"), ("t2", "user1:1"), ("t3", "user1:2"), ("t4", "user2:1")}


def test_ties_break_on_the_session_id_as_text(spark):
    counts = spark.createDataFrame([("u:2", 3), ("u:10", 3), ("v:1", 1)], "session_id string, tracks_count long")
    assert [r.session_id for r in S.top_sessions(counts, 1).collect()] == ["u:10"]


def test_longest_means_most_distinct_tracks(spark):
    rows = [("u", at(i), "a", "A") for i in range(3)] + [("v", at(0), "b", "B"), ("v", at(1), "c", "C")]
    counts = S.session_track_counts(S.sessionize(plays_df(spark, rows)))
    assert [r.session_id for r in S.top_sessions(counts, 2).collect()] == ["v:1", "u:1"]


def test_one_id_under_two_names_is_one_track_two_songs(spark):
    rows = [("u", at(0), "a", "X"), ("u", at(10), "a", "Y")]
    labelled = S.sessionize(plays_df(spark, rows))
    assert S.session_track_counts(labelled).collect()[0].tracks_count == 1
    assert songs.song_play_counts(labelled).count() == 2


def test_rank_is_total_and_gapless(spark):
    counts = spark.createDataFrame(
        [(f"s{i}", i % 7) for i in range(500)], "session_id string, tracks_count long"
    ).repartition(5)
    got = sorted((r.rank, r.tracks_count, r.session_id) for r in S.rank_sessions(counts).collect())
    expect = sorted(((-c, s) for s, c in ((f"s{i}", i % 7) for i in range(500))))
    assert [r[0] for r in got] == list(range(1, 501))
    assert [(-r[1], r[2]) for r in got] == expect


def test_chunked_sessions_equal_plain_ones(spark, data_root):
    from sessionflow.operators.prepare import normalize_plays
    from sessionflow.sources.tables import read_play_keys

    plays = normalize_plays(read_play_keys(spark, f"{data_root}/odd"))
    cols = ["user_id", "start_time", "track_id", "track_name", "prev_start", "is_new_session", "session_seq"]
    plain = S.session_boundaries(plays).select(*cols)
    chunked = S.session_boundaries(plays, hot_rows=200, chunk_rows=50).select(*cols)
    assert plain.exceptAll(chunked).isEmpty() and chunked.exceptAll(plain).isEmpty()


def test_sessionizing_keeps_rows_and_respects_the_gap(spark, data_root):
    from sessionflow.functions.time import epoch_seconds
    from sessionflow.operators.prepare import normalize_plays
    from sessionflow.sources.tables import read_play_keys

    plays = normalize_plays(read_play_keys(spark, f"{data_root}/odd"))
    b = S.session_boundaries(plays)
    assert b.count() == plays.count()
    gap = epoch_seconds("start_time") - epoch_seconds("prev_start")
    assert b.where((F.col("is_new_session") == 0) & (gap > 1200)).isEmpty()
    assert b.where((F.col("is_new_session") == 1) & (gap <= 1200)).isEmpty()


def test_chunked_next_rows_equal_plain_ones(spark, data_root):
    from sessionflow.operators.profiles import profile_history
    from sessionflow.sources.tables import read_profile_updates

    from tests.helpers import bag

    changes = read_profile_updates(spark, f"{data_root}/odd")
    plain = profile_history(changes).collect()
    chunked = profile_history(changes, hot_rows=1, chunk_rows=1).collect()
    assert bag(plain) == bag(chunked)


def test_chunked_next_rows_on_a_hot_key(spark):
    import datetime as dt

    from sessionflow.operators.ordered import with_next

    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("k", base + dt.timedelta(seconds=s), i) for i, s in enumerate([0, 0, 5, 100, 3600, 3601, 90000])]
    df = spark.createDataFrame(rows, "key string, t timestamp, tie long")
    got = {r.tie: r.next_tie for r in with_next(df, "key", "t", "tie", ["tie"], hot_rows=2, chunk_rows=2).collect()}
    assert got == {0: 1, 1: 2, 2: 3, 3: 4, 4: 5, 5: 6, 6: None}


def test_sessions_do_not_depend_on_row_order_or_partitions(spark, data_root):
    from sessionflow.operators.prepare import normalize_plays
    from sessionflow.sources.tables import read_play_keys
    from tests.helpers import bag

    plays = normalize_plays(read_play_keys(spark, f"{data_root}/odd"))
    a = S.sessionize(plays).collect()
    shuffled = plays.orderBy(F.rand(seed=3)).repartition(11)
    b = S.sessionize(shuffled, hot_rows=500, chunk_rows=100).collect()
    assert bag(a) == bag(b)


def test_longest_sessions_of_no_plays_and_of_the_missing_listener(spark):
    schema = "user_id string, start_time timestamp, track_id string, track_name string"
    assert S.longest_session_plays(spark.createDataFrame([], schema)).count() == 0
    plays = spark.createDataFrame([(None, at(0), "a", "A"), (None, at(60), "b", "B"), ("u", at(0), "a", "A"), ("v", None, "c", None)], schema)
    found = S.longest_session_plays(plays, 1).collect()
    assert sorted((r.session_id, r.user_id, r.track_id, r.tracks_count) for r in found) == [("1", None, "a", 2), ("1", None, "b", 2)]
    assert S.longest_session_plays(plays, 3).count() == 4


def test_gap_figures_of_hot_listeners_equal_plain_ones(spark):
    # Made-up plays: most are of one listener, some have no time or no listener.
    plays = spark.range(3000).selectExpr(
        "CASE WHEN id % 5 < 3 THEN 'hot' WHEN id % 7 > 0 THEN 'u' || id % 11 END AS user_id",
        "CASE WHEN id % 50 > 0 THEN timestamp_seconds(1600000000 + pmod(hash(id), 900000)) END AS start_time",
        "'t' || pmod(hash(id, 1), 40) AS track_id",
        "'n' AS track_name",
    )
    plain, chunked = (sorted(map(tuple, gap_figures(plays, [300, 86400], **skew).collect())) for skew in ({}, {"hot_rows": 200, "chunk_rows": 50}))
    assert plain == chunked


def test_no_listener_is_sorted_whole_beyond_a_million_plays():
    assert S.DEFAULT_CHUNK_ROWS <= S.DEFAULT_HOT_ROWS <= 1_000_000
