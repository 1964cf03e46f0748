"""The three batch jobs of the session pipeline, and the staging round trip.

1. :func:`validate_inputs` - check the raw play log and profiles, write nothing.
2. :func:`stage_sessions` - check, sessionize, keep the plays of the longest
   sessions, re-check, and stage plays and profiles as tab-separated folders.
3. :func:`publish_report` - read the staged folders, check, rank the top songs,
   check the result, write it twice and summarise.

A job writes only when no rule of severity ``error`` fails, so a failed check
leaves earlier output untouched. Small intermediate results are checkpointed
to the shared folder so that checks and writes do not recompute them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sessionflow import schemas
from sessionflow.operators import prepare, songs
from sessionflow.operators import quality as Q
from sessionflow.plans import flagship
from sessionflow.plans.quality_reports import raw_input_report
from sessionflow.session import use_utc, job_path, work_root
from sessionflow.sources import tables
from sessionflow.sources.tsv import read_staged, read_tsv, write_tsv


def validate_inputs(raw_plays: DataFrame, raw_profiles: DataFrame) -> DataFrame:
    """Report on the typed plays and profiles (ten rule rows)."""
    return raw_input_report(raw_plays, raw_profiles)


def stage_sessions(
    spark: SparkSession,
    raw_plays: DataFrame,
    raw_profiles: DataFrame,
    plays_out: str,
    profiles_out: str,
    gap_seconds: int = 1200,
    n_sessions: int = flagship.N_SESSIONS,
    strict: bool = False,
) -> DataFrame:
    """Check inputs, keep the plays of the longest sessions, re-check, stage.

    Returns the twenty-row report. Both folders are overwritten whole, and only
    when no error rule fails. With ``strict`` a failed error rule raises
    :class:`~sessionflow.operators.quality.ValidationError`, for inputs before
    any session is made.
    """
    work_root(spark)
    input_report = validate_inputs(raw_plays, raw_profiles).checkpoint()
    if strict:
        Q.enforce(input_report)
    chosen = flagship.top_session_plays_of(raw_plays, gap_seconds, n_sessions).checkpoint()
    session_report = Q.report(chosen, "session_plays", Q.session_play_rules(n_sessions))
    rep = Q.union_reports(input_report, session_report).checkpoint()
    if strict:
        Q.enforce(rep)
    if not Q.failed_errors(rep):
        write_tsv(chosen, plays_out)
        write_tsv(prepare.normalize_profiles(raw_profiles), profiles_out)
    return rep


@dataclass
class PublishResult:
    """What the report job produces: its checks, the songs and the summaries."""

    report: DataFrame
    top_songs: DataFrame
    summary: DataFrame
    preview: DataFrame
    written: bool


def publish_report(
    spark: SparkSession,
    plays_dir: str,
    profiles_dir: str,
    out_path: str,
    copy_path: str,
    n_songs: int = flagship.N_SONGS,
    strict: bool = False,
) -> PublishResult:
    """Rank the top songs of staged session plays and publish them.

    Fails with ValueError if a staged folder is missing or empty. Writes the
    songs as one tab-separated file with a header to ``out_path`` and a second
    copy to ``copy_path``, only when no error rule fails. With ``strict`` a failed
    error rule raises instead of returning.
    """
    work_root(spark)
    plays, profiles = read_staged(spark, plays_dir, profiles_dir, schemas.SESSION_PLAYS, schemas.PROFILES)
    staged = Q.union_reports(
        Q.report(plays, "session_plays", Q.staged_play_rules()),
        Q.report(profiles, "profiles", Q.profile_rules()),
    )
    top = songs.top_songs(songs.song_stats(songs.enrich_with_country(plays, profiles)), n_songs).checkpoint()
    rep = Q.union_reports(staged, Q.report(top, "top_songs", Q.top_song_rules(n_songs))).checkpoint()
    if strict:
        Q.enforce(rep)
    written = not Q.failed_errors(rep)
    if written:
        write_tsv(top, out_path, single_file=True)
        write_tsv(top, copy_path, single_file=True)
    return PublishResult(rep, top, songs.summarize_top_songs(top), songs.top_songs_preview(top), written)


def stage_top_session_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging job over the input tables; returns its check report."""
    use_utc(spark)
    return stage_sessions(
        spark,
        tables.read_play_keys(spark, data_dir),
        tables.read_profile_keys(spark, data_dir),
        job_path(spark, data_dir, "staged", "session_plays"),
        job_path(spark, data_dir, "staged", "profiles"),
    )


def staged_roundtrip_session_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the top-session plays as tab-separated text and read them back."""
    use_utc(spark)
    chosen = flagship.top_session_plays_of(tables.read_play_keys(spark, data_dir))
    out = job_path(spark, data_dir, "staged", "roundtrip_session_plays")
    write_tsv(chosen, out)
    return read_tsv(spark, out, schemas.SESSION_PLAYS)
