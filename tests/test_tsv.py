"""Lossless tab-separated staging."""

import datetime as dt

import pytest

from sessionflow import schemas
from sessionflow.sources import tsv
from sessionflow.sources.tsv import read_tsv, write_tsv
from tests.helpers import UTC

# Made-up awkward strings for the round trip.
AWKWARD = [" lead", "trail ", "a\tb", "line\nbreak", "crlf\r\nx", 'quo"te', '"', "a,b", "", None,
           "Кириллица かな", "\\N", "\\", "x\\y", '""', "  ", "\n", "Åland"]


def test_awkward_strings_survive(spark, tmp_path):
    rows = [(v, f"s{i}", dt.datetime(2021, 1, 1, 0, 0, i, tzinfo=UTC), v, v, i) for i, v in enumerate(AWKWARD)]
    df = spark.createDataFrame(rows, schemas.SESSION_PLAYS).repartition(3)
    write_tsv(df, str(tmp_path / "staged"))
    back = read_tsv(spark, str(tmp_path / "staged"), schemas.SESSION_PLAYS)
    assert back.schema == schemas.SESSION_PLAYS
    assert df.exceptAll(back).isEmpty() and back.exceptAll(df).isEmpty()


def test_overwrite_replaces_the_folder(spark, tmp_path):
    out = str(tmp_path / "o")
    write_tsv(spark.createDataFrame([("a", "x")], schemas.PROFILES), out)
    write_tsv(spark.createDataFrame([("b", "y")], schemas.PROFILES), out, single_file=True)
    assert [tuple(r) for r in read_tsv(spark, out, schemas.PROFILES).collect()] == [("b", "y")]


def test_raw_export_is_read_by_header_names(spark, tmp_path):
    from sessionflow.sources.tsv import read_raw_tsv

    # Made-up export lines: columns in file order, one name with a stray quote.
    path = tmp_path / "plays.tsv"
    path.write_text(
        "traname\tuserid\tplayer\ttimestamp\tartid\tartname\ttraid\n"
        "Song \"live\tu1\tweb\t2021-01-01T00:00:00Z\ta1\tArtist\tt1\n"
        "Other\tu2\tweb\t2021-01-01T00:05:00Z\t\t Band \tt2\n",
        encoding="utf-8",
    )
    df = read_raw_tsv(spark, str(path), schemas.RAW_PLAYS_TEXT.fieldNames(), quote=None)
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [
        ("u1", "2021-01-01T00:00:00Z", "a1", "Artist", "t1", 'Song "live'),
        ("u2", "2021-01-01T00:05:00Z", None, " Band ", "t2", "Other"),
    ]
    with pytest.raises(ValueError, match="country"):
        read_raw_tsv(spark, str(path), ["userid", "country"])


def test_a_file_without_quoted_breaks_is_split(spark, tmp_path):
    from sessionflow.sources.tsv import read_raw_tsv

    # Made-up names; some are quoted because they hold a tab or a quote.
    names = ["plain", '"with\ttab"', '"a ""quoted"" word"', ""]
    lines = [f"u{i}\t{names[i % 4]}" for i in range(20_000)]
    expected = [(f"u{i}", ["plain", "with\ttab", 'a "quoted" word', None][i % 4]) for i in range(20_000)]
    split, whole = tmp_path / "split.tsv", tmp_path / "whole.tsv"
    split.write_text("\n".join(["userid\tname", *lines]) + "\n", encoding="utf-8")
    whole.write_text("\n".join(["userid\tname", *lines, 'last\t"two\nlines"']) + "\n", encoding="utf-8")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        found = read_raw_tsv(spark, str(split), ["userid", "name"])
        assert found.rdd.getNumPartitions() > 3
        assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
        found = read_raw_tsv(spark, str(whole), ["userid", "name"])
        assert found.rdd.getNumPartitions() == 1
        assert sorted(map(tuple, found.collect()), key=str) == sorted([*expected, ("last", "two\nlines")], key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_long_parts_are_cut_into_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tsv, "FILE_ROWS", 10)
    rows = spark.range(0, 35, 1, 1).selectExpr("string(id) AS a")
    for single, files in ((False, 4), (True, 1)):
        write_tsv(rows, str(tmp_path / "t"), single_file=single)
        assert len(list((tmp_path / "t").glob("part-*"))) == files
        assert read_tsv(spark, str(tmp_path / "t"), rows.schema).count() == 35
