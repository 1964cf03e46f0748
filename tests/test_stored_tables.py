"""Stored tables in buckets, and erasing listeners from everything stored."""

import datetime as dt

from pyspark.sql import functions as F

from sessionflow import schemas
from sessionflow.operators.profiles import STATE_SCHEMA
from sessionflow.plans import deliveries, erasure, profiles, session_reports, song_reports
from sessionflow.session import job_path
from sessionflow.sources import buckets, store, tables
from tests.helpers import UTC, bag

SCHEMA = schemas.T.StructType([schemas.T.StructField("name", schemas.T.StringType()), schemas.T.StructField("n", schemas.T.LongType())])


def rows_of(spark, table):
    return sorted(map(tuple, buckets.read(spark, table, SCHEMA).collect()), key=str)


def test_an_update_rewrites_only_the_buckets_of_its_keys(spark, tmp_path):
    table = str(tmp_path / "table")
    assert not buckets.exists(spark, table) and rows_of(spark, table) == []
    start = [(None, 0), ("", 1), *[(f"name {i}", i) for i in range(100)], ("name 7", 8)]
    buckets.create(spark, spark.createDataFrame(start, SCHEMA), table, "name", 16)
    assert rows_of(spark, table) == sorted(start, key=str)

    before = buckets.versions(spark, table)
    one = spark.createDataFrame([("name 7", 70)], SCHEMA)
    buckets.update(spark, table, SCHEMA, "name", one, lambda stored: stored.where("name IS NULL OR name <> 'name 7'").unionByName(one))
    after = buckets.versions(spark, table)
    assert len(before) == len(after) == 16 and sum(before[b] != after[b] for b in before) == 1
    expected = [row for row in start if row[0] != "name 7"] + [("name 7", 70)]
    assert rows_of(spark, table) == sorted(expected, key=str)

    # A null key has a bucket too, and a bucket may end without rows.
    buckets.update(spark, table, SCHEMA, "name", spark.createDataFrame([(None, 0)], SCHEMA), lambda stored: stored.where("name IS NOT NULL"))
    assert rows_of(spark, table) == sorted([row for row in expected if row[0] is not None], key=str)
    buckets.update(spark, table, SCHEMA, "name", spark.createDataFrame(start, SCHEMA), lambda stored: stored.where("false"))
    assert rows_of(spark, table) == [] and set(buckets.versions(spark, table)) == set(range(16))
    buckets.update(spark, table, SCHEMA, "name", one, lambda stored: stored.unionByName(one))
    assert rows_of(spark, table) == [("name 7", 70)]


def test_an_unfinished_update_never_shows(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    buckets.create(spark, spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA), table, "name", 4)

    def stop(*_):
        raise InterruptedError

    monkeypatch.setattr(store, "write_snapshot", stop)
    try:
        buckets.update(spark, table, SCHEMA, "name", spark.createDataFrame([("a", 0)], SCHEMA), lambda stored: stored.withColumn("n", F.lit(9).cast("long")))
    except InterruptedError:
        pass
    assert rows_of(spark, table) == [("a", 1), ("b", 2)]


def test_one_changed_profile_rewrites_one_bucket(spark, tmp_path):
    table = str(tmp_path / "profiles")
    base = spark.createDataFrame([(f"u{i}", "f", 20, "Peru", None) for i in range(50)], schemas.RAW_LISTENERS)
    change = lambda *row: spark.createDataFrame([(*row, dt.datetime(2024, 1, row[0], tzinfo=UTC))], schemas.PROFILE_UPDATES)
    profiles.merge_profile_changes(spark, base, change(1, "u1", "delete", None, None, None), table)
    before = buckets.versions(spark, table)
    merged = profiles.merge_profile_changes(spark, base, change(2, "u2", "upsert", "f", 21, "Cuba"), table)
    after = buckets.versions(spark, table)
    assert sum(before[b] != after[b] for b in before) == 1
    assert merged.count() == 49 and merged.where("userid = 'u2'").collect() == [("u2", "f", 21, "Cuba")]


def test_a_second_delivery_replaces_only_the_sessions_of_its_listeners(spark, tmp_path):
    table = str(tmp_path / "sessions")
    played = lambda user, minute, track="t": (user, f"2023-05-01T00:{minute:02d}:00Z", "a", "Artist", track, "Song", dt.datetime(2023, 5, 2, tzinfo=UTC))
    frame = lambda rows: spark.createDataFrame(rows, schemas.RAW_PLAYS)
    log = [played(f"u{i}", 0) for i in range(40)] + [played(None, 0)]
    found = deliveries.replace_sessions(spark, frame(log), frame([played("u1", 50), played("u2", 5, None)]), table)
    assert sorted((r.user_id, r.plays) for r in found.collect()) == [("u1", 1), ("u1", 1)]
    before = buckets.versions(spark, table)
    found = deliveries.replace_sessions(spark, frame(log + [played("u1", 50)]), frame([played("u1", 30), played(None, 10)]), table)
    assert sorted(((r.user_id, r.plays) for r in found.collect()), key=str) == [("u1", 1), ("u1", 2), (None, 2)]
    after = buckets.versions(spark, table)
    assert 1 <= sum(before[b] != after[b] for b in before) <= 2
    assert buckets.read(spark, table, schemas.SESSION_TABLE).count() == 42


def test_deleted_listeners_leave_every_stored_table(spark, data_root, tmp_path):
    # A copy of the tables, so that the stored tables of other tests stay as they are.
    source, folder = f"{data_root}/sf0.001", str(tmp_path / "tables")
    for name in ("plays", "late_plays", "listeners", "profile_updates"):
        spark.read.parquet(tables.table_path(source, name)).write.parquet(tables.table_path(folder, name))
    jobs = [session_reports.sessionize_plays, deliveries.merge_late_plays, deliveries.resessionize_after_late_plays, profiles.apply_profile_updates, profiles.profile_history]
    for job in jobs:
        job(spark, folder)
    stored = job_path(spark, folder, "tables")
    sessions = lambda: buckets.read(spark, f"{stored}/sessions_by_listener", schemas.SESSION_TABLE)
    before, current = sessions(), bag(profiles.stored_profiles(spark, f"{stored}/profiles").collect())

    report = erasure.erase_deleted_listeners(spark, folder)
    gone = {r.userid for r in report.collect()}
    assert gone and erasure.clean_tables(spark, folder)
    deleted = spark.createDataFrame([(u,) for u in gone], "userid string")
    assert erasure.erase_from_stored_tables(spark, stored, deleted) == []

    left = sessions()
    assert bag(left.collect()) == bag(r for r in before.collect() if r.user_id is None or r.user_id.strip(" ") not in gone)
    assert left.count() < before.count()
    labelled = store.read_snapshot(spark, f"{stored}/session_plays", session_reports.sessionize_plays(spark, source).schema)
    assert labelled.where(F.trim("user_id").isin(gone)).isEmpty() and not labelled.isEmpty()
    # Deletions stay, so that an old change can't bring a profile back.
    assert bag(profiles.stored_profiles(spark, f"{stored}/profiles").collect()) == current
    kept = buckets.read(spark, f"{stored}/profiles", STATE_SCHEMA).where(F.trim("userid").isin(gone))
    assert not kept.isEmpty() and kept.where("op <> 'delete' OR gender IS NOT NULL OR age IS NOT NULL OR country IS NOT NULL").isEmpty()
    assert erasure.superseded_folders(spark, stored)

    # Every report runs on the cleaned tables; everybody else's plays are unchanged.
    clean = erasure.clean_tables(spark, folder)
    listeners = {r.userid for r in song_reports.top_listeners(spark, clean).collect()}
    assert listeners and not {u.strip(" ") for u in listeners if u} & gone
    kept_plays = [r for r in tables.read_plays(spark, source).collect() if r.userid is None or r.userid.strip(" ") not in gone]
    assert bag(tables.read_plays(spark, clean).collect()) == bag(kept_plays)
