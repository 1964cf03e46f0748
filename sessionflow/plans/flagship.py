"""The flagship question and its building steps.

Split each listener's plays into sessions at gaps of more than 20 minutes, take
the 50 longest sessions (most distinct tracks), and list the 10 songs played
most in them with their listener counts and countries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow import schemas
from sessionflow.operators import sessions as S
from sessionflow.operators import songs
from sessionflow.operators.prepare import normalize_plays, normalize_profiles
from sessionflow.session import use_utc, job_path
from sessionflow.sources import tables
from sessionflow.sources.tsv import read_tsv, write_tsv

N_SESSIONS = 50
N_SONGS = 10


def top_session_plays_of(raw_plays: DataFrame, gap_seconds: int = S.DEFAULT_GAP_SECONDS, n_sessions: int = N_SESSIONS, **skew) -> DataFrame:
    """Every play of the ``n_sessions`` longest sessions of a raw play log."""
    return S.longest_session_plays(normalize_plays(raw_plays), n_sessions, gap_seconds, **skew)


def song_stats_of(session_plays: DataFrame, raw_profiles: DataFrame) -> DataFrame:
    """Per-song plays, listeners and countries over plays of chosen sessions.

    The profiles are joined whole: the table is small next to the play log.
    Adaptive execution broadcasts it when it is small and otherwise sort-merges,
    splitting a hot listener's partition.
    """
    return songs.song_stats(songs.enrich_with_country(session_plays, normalize_profiles(raw_profiles)))


def top_songs_of(raw_plays: DataFrame, raw_profiles: DataFrame, gap_seconds: int = S.DEFAULT_GAP_SECONDS, n_sessions: int = N_SESSIONS, n_songs: int = N_SONGS, **skew) -> DataFrame:
    """The whole question, from raw tables to the top songs."""
    chosen_plays = top_session_plays_of(raw_plays, gap_seconds, n_sessions, **skew)
    return songs.top_songs(song_stats_of(chosen_plays, raw_profiles), n_songs)


def _flagship(spark: SparkSession, data_dir: str, gap_seconds: int, name: str) -> DataFrame:
    use_utc(spark)
    raw_plays = tables.read_play_keys(spark, data_dir)
    raw_profiles = tables.read_profile_keys(spark, data_dir)
    result = top_songs_of(raw_plays, raw_profiles, gap_seconds)
    out = job_path(spark, data_dir, "reports", name)
    write_tsv(result, out, single_file=True)
    return read_tsv(spark, out, schemas.TOP_SONGS)


def top_songs_in_longest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 songs in the 50 longest sessions (20-minute gap).

    Reads the play log and profiles with declared text schemas, writes the ten
    rows as one tab-separated file with a header (overwriting, so a rerun after
    a stop leaves one complete result) and returns what was written.
    """
    return _flagship(spark, data_dir, S.DEFAULT_GAP_SECONDS, "top_songs_in_longest_sessions")


def top_songs_in_longest_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship with a 24-hour session gap."""
    return _flagship(spark, data_dir, 86400, "top_songs_in_longest_daily_sessions")
