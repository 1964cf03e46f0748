"""The staging and report jobs write only when their checks pass."""

import datetime as dt

import pytest

from sessionflow import schemas
from sessionflow.plans import jobs, profiles, schedule
from sessionflow.sources.tsv import read_tsv
from tests.helpers import UTC


def raw_plays(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_PLAY_KEYS)


def raw_profiles(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_LISTENER_KEYS)


# Made-up listeners, tracks and countries.
CLEAN = [("u1", "2021-01-01T00:00:00Z", "t1", "One"), ("u1", "2021-01-01T00:10:00Z", "t2", "Two"),
         ("u2", "2021-01-02T00:00:00Z", "t1", "One")]
PROFILES = [("u1", "Chile"), ("u2", "Peru")]


def test_staging_writes_on_clean_input_and_keeps_it_on_failure(spark, tmp_path):
    plays_out, profiles_out = str(tmp_path / "plays"), str(tmp_path / "profiles")
    rep = jobs.stage_sessions(spark, raw_plays(spark, CLEAN), raw_profiles(spark, PROFILES), plays_out, profiles_out)
    rows = rep.collect()
    assert len(rows) == 20 and all(r.passed for r in rows)
    staged = read_tsv(spark, plays_out, schemas.SESSION_PLAYS)
    assert staged.count() == 3

    # Made-up bad input: a null listener and an unparsable time.
    bad = CLEAN + [(None, "N/A", "t3", "Three")]
    rep = jobs.stage_sessions(spark, raw_plays(spark, bad), raw_profiles(spark, PROFILES), plays_out, profiles_out)
    failed = {(r.table_name, r.rule, r.column_name) for r in rep.collect() if not r.passed}
    assert ("plays", "not_null", "user_id") in failed and ("plays", "not_null", "start_time") in failed
    assert read_tsv(spark, plays_out, schemas.SESSION_PLAYS).count() == 3


def test_report_job_publishes_twice_and_refuses_missing_input(spark, tmp_path):
    plays_out, profiles_out = str(tmp_path / "plays"), str(tmp_path / "profiles")
    jobs.stage_sessions(spark, raw_plays(spark, CLEAN), raw_profiles(spark, PROFILES), plays_out, profiles_out)
    out, copy = str(tmp_path / "top"), str(tmp_path / "copy")
    result = jobs.publish_report(spark, plays_out, profiles_out, out, copy, n_songs=2)
    assert result.written
    first = sorted(tuple(r) for r in read_tsv(spark, out, schemas.TOP_SONGS).collect())
    assert first == sorted(tuple(r) for r in read_tsv(spark, copy, schemas.TOP_SONGS).collect())
    assert first == [("t1", "One", 2, 2, "Chile,Peru"), ("t2", "Two", 1, 1, "Chile")]
    assert result.summary.collect()[0].total_plays == 3
    try:
        jobs.publish_report(spark, str(tmp_path / "absent"), profiles_out, out, copy)
    except ValueError:
        pass
    else:
        raise AssertionError("a missing staged folder must be refused")


def test_report_job_writes_nothing_when_a_check_fails(spark, tmp_path):
    plays_out, profiles_out = str(tmp_path / "plays"), str(tmp_path / "profiles")
    jobs.stage_sessions(spark, raw_plays(spark, CLEAN), raw_profiles(spark, PROFILES), plays_out, profiles_out)
    out, copy = str(tmp_path / "top"), str(tmp_path / "copy")
    result = jobs.publish_report(spark, plays_out, profiles_out, out, copy, n_songs=10)
    assert not result.written
    assert not (tmp_path / "top").exists() and not (tmp_path / "copy").exists()
    assert {r.rule for r in result.report.collect() if not r.passed} == {"row_count"}


def test_session_times_survive_staging(spark, tmp_path):
    plays_out, profiles_out = str(tmp_path / "plays"), str(tmp_path / "profiles")
    jobs.stage_sessions(spark, raw_plays(spark, CLEAN), raw_profiles(spark, PROFILES), plays_out, profiles_out)
    times = sorted(r.start_time.astimezone(UTC) for r in read_tsv(spark, plays_out, schemas.SESSION_PLAYS).collect())
    assert times[0] == dt.datetime(2021, 1, 1, tzinfo=UTC)


def test_report_tasks_stop_at_the_first_failed_check(spark, tmp_path):
    plays = spark.createDataFrame([(None, "2021-01-01T00:00:00Z", "t", "Song")], "userid string, timestamp string, traid string, traname string")
    owners = spark.createDataFrame([("u", "Chile")], "userid string, country string")
    with pytest.raises(schedule.RunFailed, match="task validate.*user_id not_null") as failure:
        schedule.run_report_tasks(spark, plays, owners, str(tmp_path / "out"))
    assert failure.value.results == [("validate", "failed", 1, 1), ("compute", "skipped", None, None), ("post_process", "skipped", None, None)]
    assert not (tmp_path / "out").exists()


def test_report_tasks_stage_and_publish(spark, tmp_path):
    rows = [("u", f"2021-01-01T00:{i:02d}:00Z", f"t{i}", f"Song {i}") for i in range(10)]
    plays = spark.createDataFrame(rows, "userid string, timestamp string, traid string, traname string")
    owners = spark.createDataFrame([("u", "Chile")], "userid string, country string")
    results = schedule.run_report_tasks(spark, plays, owners, str(tmp_path / "out"))
    assert results == [(task, "done", 0, 0) for task in ("validate", "compute", "post_process")]
    assert list((tmp_path / "out" / "top_songs").glob("*.csv"))


def test_profile_batches_give_one_table_in_either_order(spark, tmp_path):
    base = spark.createDataFrame([("a", "f", 20, "Peru", None), ("b", "m", 30, "Peru", None), ("c", None, None, None, None)], schemas.RAW_LISTENERS)
    day = [dt.datetime(2024, 1, d, tzinfo=UTC) for d in (1, 2, 3)]
    older = [(1, "a", "upsert", "f", 21, "Chile", day[0]), (2, "b", "delete", None, None, None, day[2])]
    newer = [(3, "a", "upsert", "f", 22, "Cuba", day[1]), (4, "b", "upsert", "m", 31, "Cuba", day[1]), (5, "d", "upsert", None, None, None, day[0])]
    batches = [spark.createDataFrame(rows, schemas.PROFILE_UPDATES) for rows in (older, newer)]
    for name, order in (("forwards", batches), ("backwards", batches[::-1])):
        for batch in order:
            table = profiles.merge_profile_changes(spark, base, batch, str(tmp_path / name))
        assert sorted(table.collect()) == [("a", "f", 22, "Cuba"), ("c", None, None, None), ("d", None, None, None)]
