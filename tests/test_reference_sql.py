"""Every exactly defined report equals its DuckDB reference SQL on the dirty
tables (nulls, repeats, repeated keys) and on the smallest scale."""

import pytest

from sessionflow.plans import (
    charts,
    deliveries,
    erasure,
    fact_table,
    flagship,
    graphs,
    jobs,
    monitoring,
    payouts,
    profiles,
    quality_reports,
    session_reports,
    song_reports,
)
from sessionflow.plans import reference_sql as R
from tests.helpers import bag, duck_rows

CASES = {
    "top_songs_in_longest_sessions": (flagship.top_songs_in_longest_sessions, R.TOP_SONGS_IN_LONGEST_SESSIONS),
    "top_songs_in_longest_daily_sessions": (flagship.top_songs_in_longest_daily_sessions, R.TOP_SONGS_IN_LONGEST_DAILY_SESSIONS),
    "normalize_plays": (session_reports.normalize_plays, R.NORMALIZE_PLAYS),
    "normalize_profiles": (session_reports.normalize_profiles, R.NORMALIZE_PROFILES),
    "sessionize_plays": (session_reports.sessionize_plays, R.SESSIONIZE_PLAYS),
    "session_boundaries": (session_reports.session_boundaries, R.SESSION_BOUNDARIES),
    "session_track_counts": (session_reports.session_track_counts, R.SESSION_TRACK_COUNTS),
    "rank_sessions": (session_reports.rank_sessions, R.RANK_SESSIONS),
    "top_sessions": (session_reports.top_sessions, R.TOP_SESSIONS),
    "top_session_plays": (session_reports.top_session_plays, R.TOP_SESSION_PLAYS),
    "distinct_session_count": (session_reports.distinct_session_count, R.DISTINCT_SESSION_COUNT),
    "session_summary": (session_reports.session_summary, R.SESSION_SUMMARY),
    "user_session_stats": (session_reports.user_session_stats, R.USER_SESSION_STATS),
    "session_length_histogram": (session_reports.session_length_histogram, R.SESSION_LENGTH_HISTOGRAM),
    "longest_session_per_user": (session_reports.longest_session_per_user, R.LONGEST_SESSION_PER_USER),
    "session_gap_sensitivity": (session_reports.session_gap_sensitivity, R.SESSION_GAP_SENSITIVITY),
    "song_stats_in_top_sessions": (session_reports.song_stats_in_top_sessions, R.SONG_STATS_IN_TOP_SESSIONS),
    "top_songs_summary": (session_reports.top_songs_summary, R.TOP_SONGS_SUMMARY),
    "top_songs_preview": (session_reports.top_songs_preview, R.TOP_SONGS_PREVIEW),
    "top_artists_in_longest_sessions": (session_reports.top_artists_in_longest_sessions, R.TOP_ARTISTS_IN_LONGEST_SESSIONS),
    "plays_with_country": (song_reports.plays_with_country, R.PLAYS_WITH_COUNTRY),
    "song_play_counts": (song_reports.song_play_counts, R.SONG_PLAY_COUNTS),
    "song_distinct_listeners": (song_reports.song_distinct_listeners, R.SONG_DISTINCT_LISTENERS),
    "song_country_lists": (song_reports.song_country_lists, R.SONG_COUNTRY_LISTS),
    "top_songs_overall": (song_reports.top_songs_overall, R.TOP_SONGS_OVERALL),
    "top_songs_by_country": (song_reports.top_songs_by_country, R.TOP_SONGS_BY_COUNTRY),
    "artist_play_counts": (song_reports.artist_play_counts, R.ARTIST_PLAY_COUNTS),
    "daily_active_listeners": (song_reports.daily_active_listeners, R.DAILY_ACTIVE_LISTENERS),
    "monthly_plays_by_country": (song_reports.monthly_plays_by_country, R.MONTHLY_PLAYS_BY_COUNTRY),
    "top_listeners": (song_reports.top_listeners, R.TOP_LISTENERS),
    "listener_retention": (song_reports.listener_retention, R.LISTENER_RETENTION),
    "validate_raw_inputs": (quality_reports.validate_raw_inputs, R.VALIDATE_RAW_INPUTS),
    "validate_top_songs": (quality_reports.validate_top_songs, R.VALIDATE_TOP_SONGS),
    "unparsable_timestamps": (quality_reports.unparsable_timestamps, R.UNPARSABLE_TIMESTAMPS),
    "quarantine_bad_plays": (quality_reports.quarantine_bad_plays, R.QUARANTINE_BAD_PLAYS),
    "track_name_variants": (quality_reports.track_name_variants, R.TRACK_NAME_VARIANTS),
    "listeners_without_profile": (quality_reports.listeners_without_profile, R.LISTENERS_WITHOUT_PROFILE),
    "conflicting_profiles": (quality_reports.conflicting_profiles, R.CONFLICTING_PROFILES),
    "duplicate_play_report": (quality_reports.duplicate_play_report, R.DUPLICATE_PLAY_REPORT),
    "dedupe_plays": (deliveries.dedupe_plays, R.DEDUPE_PLAYS),
    "merge_late_plays": (deliveries.merge_late_plays, R.MERGE_LATE_PLAYS),
    "late_listeners_report": (deliveries.late_listeners_report, R.LATE_LISTENERS_REPORT),
    "arrival_lag_histogram": (deliveries.arrival_lag_histogram, R.ARRIVAL_LAG_HISTOGRAM),
    "top_songs_after_late_delivery": (deliveries.top_songs_after_late_delivery, R.TOP_SONGS_AFTER_LATE_DELIVERY),
    "resessionize_after_late_plays": (deliveries.resessionize_after_late_plays, R.RESESSIONIZE_AFTER_LATE_PLAYS),
    "incremental_song_play_counts": (deliveries.incremental_song_play_counts, R.INCREMENTAL_SONG_PLAY_COUNTS),
    "apply_profile_updates": (profiles.apply_profile_updates, R.APPLY_PROFILE_UPDATES),
    "profile_history": (profiles.profile_history, R.PROFILE_HISTORY),
    "build_song_catalogue": (charts.build_song_catalogue, R.BUILD_SONG_CATALOGUE),
    "weekly_song_chart": (charts.weekly_song_chart, R.WEEKLY_SONG_CHART),
    "listener_year_review": (charts.listener_year_review, R.LISTENER_YEAR_REVIEW),
    "erase_deleted_listeners": (erasure.erase_deleted_listeners, R.ERASE_DELETED_LISTENERS),
    "build_play_fact_table": (fact_table.build_play_fact_table, R.BUILD_PLAY_FACT_TABLE),
    "monthly_artist_payouts": (payouts.monthly_artist_payouts, R.MONTHLY_ARTIST_PAYOUTS),
    "monitor_play_arrivals": (monitoring.monitor_play_arrivals, R.MONITOR_PLAY_ARRIVALS),
    "track_transitions": (graphs.track_transitions, R.TRACK_TRANSITIONS),
    "stage_top_session_plays": (jobs.stage_top_session_plays, R.STAGE_TOP_SESSION_PLAYS),
    "staged_roundtrip_session_plays": (jobs.staged_roundtrip_session_plays, R.STAGED_ROUNDTRIP_SESSION_PLAYS),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    fn, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    df = fn(spark, data_dir)
    cols, expected = duck_rows(data_dir, sql)
    assert df.columns == cols
    assert bag(df.collect()) == bag(expected)


def test_reruns_are_idempotent(spark, data_root):
    data_dir = f"{data_root}/odd"
    for fn in (deliveries.merge_late_plays, deliveries.incremental_song_play_counts, profiles.apply_profile_updates):
        first = bag(fn(spark, data_dir).collect())
        assert bag(fn(spark, data_dir).collect()) == first
