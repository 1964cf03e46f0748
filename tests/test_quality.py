"""Data-quality rules: boundaries, and that every rule can fail."""

import datetime as dt

from pyspark.sql import types as T

from sessionflow import schemas
from sessionflow.operators import quality as Q
from tests.helpers import UTC


def violations(df, rules):
    return {(r.rule, r.column_name): r.violations for r in Q.report(df, "t", rules).collect()}


def test_range_counts_both_sides_inclusive(spark):
    lo, hi = dt.datetime(2000, 1, 1, tzinfo=UTC), dt.datetime(2030, 1, 1, tzinfo=UTC)
    sec = dt.timedelta(seconds=1)
    rows = [(t,) for t in (lo, hi, lo - sec, hi + sec, None)]
    df = spark.createDataFrame(rows, "start_time timestamp")
    assert violations(df, [Q.in_range("start_time", Q.EARLIEST_PLAY, Q.LATEST_PLAY)])[("range", "start_time")] == 2


def test_length_ignores_nulls(spark):
    rows = [("",), ("a",), ("x" * 500,), ("x" * 501,), (None,)]
    df = spark.createDataFrame(rows, "track_name string")
    assert violations(df, [Q.length_between("track_name", 1, 500)])[("length", "track_name")] == 2


def test_single_line_rule(spark):
    rows = [("",), (" ",), ("a\nb",), ("a\n",), (None,)]
    df = spark.createDataFrame(rows, "track_id string")
    assert violations(df, [Q.single_line("track_id")])[("regex", "track_id")] == 2


def test_type_row_count_and_missing_column(spark):
    df = spark.createDataFrame([(1,)], "plays int")
    got = violations(df, [Q.has_type("plays", T.LongType()), Q.row_count(10), Q.not_null("absent")])
    assert got == {("type", "plays"): 1, ("row_count", None): 1, ("not_null", "absent"): 1}


def test_max_sessions_warns(spark):
    df = spark.createDataFrame([(f"s{i}",) for i in range(51)], "session_id string")
    rep = Q.report(df, "t", [Q.max_distinct("session_id", 50)]).collect()[0]
    assert (rep.severity, rep.violations, rep.passed) == ("warn", 1, False)
    Q.enforce(Q.report(df, "t", [Q.max_distinct("session_id", 50)]))


def test_every_play_rule_can_fail(spark):
    # Made-up bad plays: each row breaks at least one rule.
    rows = [
        (None, dt.datetime(1999, 1, 1, tzinfo=UTC), "", "x" * 501),
        ("u", None, None, None),
        ("u", dt.datetime(2021, 1, 1, tzinfo=UTC), "a\nb", ""),
    ]
    df = spark.createDataFrame(rows, schemas.PLAYS)
    rep = Q.report(df, "plays", Q.play_rules()).collect()
    assert all(r.violations > 0 for r in rep if r.rule != "type")
    retyped = df.withColumn("start_time", df["start_time"].cast("string"))
    assert [r.violations for r in Q.report(retyped, "plays", [Q.play_rules()[5]]).collect()] == [1]


def test_enforce_raises_on_errors(spark):
    df = spark.createDataFrame([(None,)], "user_id string")
    try:
        Q.enforce(Q.report(df, "t", [Q.not_null("user_id")]))
    except Q.ValidationError as e:
        assert "user_id" in str(e)
    else:
        raise AssertionError("expected a validation error")
