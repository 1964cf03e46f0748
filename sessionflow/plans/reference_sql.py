"""Reference SQL for the exactly defined reports, written for DuckDB over views
named after the input tables (``plays``, ``late_plays``, ``listeners``,
``profile_updates``). The tests run these next to the Spark jobs and compare
the results; they document each report's meaning in a second language.

Shared fragments are plain CTE text; every constant is a complete query.
"""

_TIME_OK = "regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')"


def _parse(c: str) -> str:
    ok = _TIME_OK.format(c=c)
    return f"CASE WHEN {ok} THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ') END"


# One line of at least one character, a single final line break allowed.
_SINGLE_LINE = "regexp_full_match({c}, '[^\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]+(\\r\\n|[\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}])?')"

TYPED = f"""typed AS (
  SELECT userid AS user_id, {_parse('"timestamp"')} AS start_time,
         traid AS track_id, traname AS track_name
  FROM plays WHERE traid IS NOT NULL
)"""

_ORDER = "start_time ASC NULLS FIRST, track_id ASC NULLS FIRST, track_name ASC NULLS FIRST"


def _sessions(gap: int = 1200, source: str = "typed") -> str:
    return f"""bounds AS (
  SELECT *, lag(start_time) OVER (PARTITION BY user_id ORDER BY {_ORDER}) AS prev_start FROM {source}
), flagged AS (
  SELECT *, CASE WHEN prev_start IS NULL OR start_time IS NULL
                   OR epoch(start_time)::BIGINT - epoch(prev_start)::BIGINT > {gap} THEN 1 ELSE 0 END AS is_new_session
  FROM bounds
), numbered AS (
  SELECT *, sum(is_new_session) OVER (PARTITION BY user_id ORDER BY {_ORDER}
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS session_seq
  FROM flagged
), labelled AS (
  SELECT *, concat_ws(':', user_id, CAST(session_seq AS VARCHAR)) AS session_id FROM numbered
)"""


SESSIONS = _sessions()

_COUNTS = """counts AS (
  SELECT session_id, count(DISTINCT track_id)::BIGINT AS tracks_count FROM labelled GROUP BY session_id
), chosen AS (
  SELECT * FROM counts ORDER BY tracks_count DESC, session_id ASC LIMIT 50
), chosen_plays AS (
  SELECT session_id, user_id, start_time, track_id, track_name, tracks_count
  FROM labelled JOIN chosen USING (session_id)
)"""

_COUNTRIES = (
    "coalesce(array_to_string(list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)), ','), '')"
)

_SONG_STATS = f"""song_stats AS (
  SELECT track_id, track_name, count(*)::BIGINT AS plays,
         count(DISTINCT user_id)::BIGINT AS distinct_users, {_COUNTRIES} AS countries
  FROM chosen_plays LEFT JOIN (SELECT userid AS user_id, country FROM listeners) p USING (user_id)
  GROUP BY track_id, track_name
), top_songs AS (
  SELECT * FROM song_stats ORDER BY plays DESC, track_name ASC NULLS FIRST, track_id ASC NULLS FIRST LIMIT 10
)"""


def _flagship(gap: int = 1200, source_cte: str = TYPED) -> str:
    return f"WITH {source_cte}, {_sessions(gap)}, {_COUNTS}, {_SONG_STATS}\n"


TOP_SONGS_IN_LONGEST_SESSIONS = _flagship() + "SELECT * FROM top_songs"
TOP_SONGS_IN_LONGEST_DAILY_SESSIONS = _flagship(86400) + "SELECT * FROM top_songs"
SONG_STATS_IN_TOP_SESSIONS = _flagship() + "SELECT * FROM song_stats"
TOP_SONGS_PREVIEW = _flagship() + (
    "SELECT * FROM top_songs ORDER BY plays DESC, track_name ASC NULLS FIRST, track_id ASC NULLS FIRST LIMIT 5"
)
TOP_SONGS_SUMMARY = _flagship() + """SELECT sum(plays)::BIGINT AS total_plays,
  round(avg(plays), 2)::DOUBLE AS avg_plays_per_song, max(plays)::BIGINT AS max_plays,
  min(plays)::BIGINT AS min_plays, round(avg(distinct_users), 2)::DOUBLE AS avg_users_per_song
FROM top_songs"""

_MERGED_DISTINCT = f"""typed AS (
  SELECT userid AS user_id, {_parse('"timestamp"')} AS start_time, traid AS track_id, traname AS track_name
  FROM (SELECT DISTINCT * FROM (SELECT * FROM plays UNION ALL SELECT * FROM late_plays))
  WHERE traid IS NOT NULL
)"""
TOP_SONGS_AFTER_LATE_DELIVERY = _flagship(1200, _MERGED_DISTINCT) + "SELECT * FROM top_songs"

NORMALIZE_PLAYS = f"WITH {TYPED} SELECT * FROM typed"
NORMALIZE_PROFILES = "SELECT userid AS user_id, country FROM listeners"
SESSIONIZE_PLAYS = (
    f"WITH {TYPED}, {SESSIONS} SELECT user_id, start_time, track_id, track_name, session_id FROM labelled"
)
SESSION_BOUNDARIES = f"""WITH {TYPED}, {SESSIONS}
SELECT user_id, start_time, track_id, track_name, prev_start, is_new_session::INTEGER AS is_new_session, session_seq
FROM labelled"""
SESSION_TRACK_COUNTS = f"WITH {TYPED}, {SESSIONS}, {_COUNTS} SELECT * FROM counts"
RANK_SESSIONS = f"""WITH {TYPED}, {SESSIONS}, {_COUNTS}
SELECT session_id, tracks_count, row_number() OVER (ORDER BY tracks_count DESC, session_id ASC)::INTEGER AS rank
FROM counts"""
TOP_SESSIONS = f"WITH {TYPED}, {SESSIONS}, {_COUNTS} SELECT * FROM chosen"
TOP_SESSION_PLAYS = f"WITH {TYPED}, {SESSIONS}, {_COUNTS} SELECT * FROM chosen_plays"
DISTINCT_SESSION_COUNT = f"""WITH {TYPED}, {SESSIONS}
SELECT count(DISTINCT session_id)::BIGINT AS sessions, count(DISTINCT user_id)::BIGINT AS users,
       count(*)::BIGINT AS plays FROM labelled"""

_PER_SESSION = """per_session AS (
  SELECT session_id, any_value(user_id) AS user_id, min(start_time) AS first_start, max(start_time) AS last_start,
         count(*)::BIGINT AS plays, count(DISTINCT track_id)::BIGINT AS tracks_count
  FROM labelled GROUP BY session_id
)"""
SESSION_SUMMARY = f"""WITH {TYPED}, {SESSIONS}, {_PER_SESSION}
SELECT session_id, user_id, first_start, last_start, plays, tracks_count,
       (epoch(last_start)::BIGINT - epoch(first_start)::BIGINT) AS span_seconds
FROM per_session"""
USER_SESSION_STATS = f"""WITH {TYPED}, {SESSIONS}, {_PER_SESSION}
SELECT user_id, count(*)::BIGINT AS sessions, sum(plays)::BIGINT AS plays, max(tracks_count)::BIGINT AS max_tracks,
       avg(tracks_count)::DOUBLE AS avg_tracks
FROM per_session GROUP BY user_id"""
SESSION_LENGTH_HISTOGRAM = f"""WITH {TYPED}, {SESSIONS}, {_PER_SESSION}
SELECT tracks_count, count(*)::BIGINT AS sessions, sum(plays)::BIGINT AS plays FROM per_session GROUP BY tracks_count"""
LONGEST_SESSION_PER_USER = f"""WITH {TYPED}, {SESSIONS}, {_PER_SESSION}, ranked AS (
  SELECT user_id, session_id, tracks_count,
         row_number() OVER (PARTITION BY user_id ORDER BY tracks_count DESC, session_id ASC) AS r
  FROM per_session
)
SELECT user_id, session_id, tracks_count FROM ranked WHERE r = 1"""


def _gap_row(gap: int) -> str:
    return f"""SELECT {gap}::BIGINT AS gap_seconds, count(*)::BIGINT AS sessions, max(t)::BIGINT AS max_tracks,
       (sum(n) / count(*))::DOUBLE AS avg_plays
FROM (WITH {TYPED}, {_sessions(gap)} SELECT session_id, count(*) AS n, count(DISTINCT track_id) AS t
      FROM labelled GROUP BY session_id)"""


SESSION_GAP_SENSITIVITY = "\nUNION ALL\n".join(_gap_row(g) for g in (300, 600, 1200, 1800, 3600, 86400))

_ENRICHED = f"""{TYPED}, enriched AS (
  SELECT t.*, l.country FROM typed t LEFT JOIN listeners l ON l.userid = t.user_id
)"""
PLAYS_WITH_COUNTRY = f"WITH {_ENRICHED} SELECT user_id, start_time, track_id, track_name, country FROM enriched"
SONG_PLAY_COUNTS = f"WITH {TYPED} SELECT track_id, track_name, count(*)::BIGINT AS plays FROM typed GROUP BY ALL"
SONG_DISTINCT_LISTENERS = (
    f"WITH {TYPED} SELECT track_id, track_name, count(DISTINCT user_id)::BIGINT AS distinct_users FROM typed GROUP BY ALL"
)
SONG_COUNTRY_LISTS = f"WITH {_ENRICHED} SELECT track_id, track_name, {_COUNTRIES} AS countries FROM enriched GROUP BY ALL"
TOP_SONGS_OVERALL = f"""WITH {_ENRICHED}
SELECT track_id, track_name, count(*)::BIGINT AS plays, count(DISTINCT user_id)::BIGINT AS distinct_users,
       {_COUNTRIES} AS countries
FROM enriched GROUP BY track_id, track_name
ORDER BY plays DESC, track_name ASC NULLS FIRST, track_id ASC NULLS FIRST LIMIT 10"""
TOP_SONGS_BY_COUNTRY = f"""WITH {_ENRICHED}, c AS (
  SELECT country, track_id, track_name, count(*)::BIGINT AS plays FROM enriched WHERE country IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY country
            ORDER BY plays DESC, track_name ASC NULLS FIRST, track_id ASC NULLS FIRST)::INTEGER AS rank FROM c
)
SELECT country, rank, track_id, track_name, plays FROM r WHERE rank <= 10"""
ARTIST_PLAY_COUNTS = """SELECT artname, count(*)::BIGINT AS plays, count(DISTINCT userid)::BIGINT AS distinct_users,
       count(DISTINCT traid)::BIGINT AS distinct_tracks
FROM plays GROUP BY artname"""

_TIMED = f"""timed AS (
  SELECT userid, {_parse('"timestamp"')} AS start FROM plays
)"""
DAILY_ACTIVE_LISTENERS = f"""WITH {_TIMED}
SELECT CAST(start AS DATE) AS play_date, count(DISTINCT userid)::BIGINT AS listeners, count(*)::BIGINT AS plays
FROM timed WHERE start IS NOT NULL GROUP BY ALL"""
MONTHLY_PLAYS_BY_COUNTRY = f"""WITH {_ENRICHED}
SELECT country, CAST(date_trunc('month', start_time) AS DATE) AS month, count(*)::BIGINT AS plays,
       count(DISTINCT user_id)::BIGINT AS listeners
FROM enriched WHERE start_time IS NOT NULL GROUP BY ALL"""
TOP_LISTENERS = """SELECT userid, count(*)::BIGINT AS plays, (count(*) / (SELECT count(*) FROM plays))::DOUBLE AS share
FROM plays GROUP BY userid ORDER BY plays DESC, userid ASC NULLS FIRST LIMIT 10"""

VALIDATE_RAW_INPUTS = f"""WITH {TYPED}
SELECT table_name, rule, column_name, severity, violations::BIGINT AS violations, violations = 0 AS passed
FROM (VALUES
  ('plays', 'not_null', 'user_id', 'error', (SELECT count(*) FROM typed WHERE user_id IS NULL)),
  ('plays', 'not_null', 'start_time', 'error', (SELECT count(*) FROM typed WHERE start_time IS NULL)),
  ('plays', 'not_null', 'track_id', 'error', (SELECT count(*) FROM typed WHERE track_id IS NULL)),
  ('plays', 'not_null', 'track_name', 'error', (SELECT count(*) FROM typed WHERE track_name IS NULL)),
  ('plays', 'regex', 'track_id', 'error',
     (SELECT count(*) FROM typed WHERE track_id IS NOT NULL AND NOT {_SINGLE_LINE.format(c='track_id')})),
  ('plays', 'type', 'start_time', 'error', 0),
  ('plays', 'range', 'start_time', 'error', (SELECT count(*) FROM typed
     WHERE start_time < TIMESTAMP '2000-01-01 00:00:00' OR start_time > TIMESTAMP '2030-01-01 00:00:00')),
  ('plays', 'length', 'track_name', 'error',
     (SELECT count(*) FROM typed WHERE length(track_name) < 1 OR length(track_name) > 500)),
  ('profiles', 'not_null', 'user_id', 'error', (SELECT count(*) FROM listeners WHERE userid IS NULL)),
  ('profiles', 'not_null', 'country', 'error', (SELECT count(*) FROM listeners WHERE country IS NULL))
) v(table_name, rule, column_name, severity, violations)"""

VALIDATE_TOP_SONGS = _flagship() + """SELECT table_name, rule, column_name, severity, violations::BIGINT AS violations,
       violations = 0 AS passed FROM (VALUES
  ('top_songs', 'not_null', 'track_id', 'error', (SELECT count(*) FROM top_songs WHERE track_id IS NULL)),
  ('top_songs', 'not_null', 'track_name', 'error', (SELECT count(*) FROM top_songs WHERE track_name IS NULL)),
  ('top_songs', 'not_null', 'plays', 'error', (SELECT count(*) FROM top_songs WHERE plays IS NULL)),
  ('top_songs', 'not_null', 'distinct_users', 'error', (SELECT count(*) FROM top_songs WHERE distinct_users IS NULL)),
  ('top_songs', 'type', 'plays', 'error', 0),
  ('top_songs', 'type', 'distinct_users', 'error', 0),
  ('top_songs', 'range', 'plays', 'error', (SELECT count(*) FROM top_songs WHERE plays < 1)),
  ('top_songs', 'range', 'distinct_users', 'error', (SELECT count(*) FROM top_songs WHERE distinct_users < 1)),
  ('top_songs', 'length', 'track_id', 'error', (SELECT count(*) FROM top_songs WHERE length(track_id) < 1)),
  ('top_songs', 'length', 'track_name', 'error',
     (SELECT count(*) FROM top_songs WHERE length(track_name) < 1 OR length(track_name) > 500)),
  ('top_songs', 'row_count', NULL, 'error', CASE WHEN (SELECT count(*) FROM top_songs) = 10 THEN 0 ELSE 1 END)
) v(table_name, rule, column_name, severity, violations)"""

UNPARSABLE_TIMESTAMPS = f"""SELECT "timestamp" AS raw_value, count(*)::BIGINT AS rows FROM plays
WHERE "timestamp" IS NOT NULL AND ({_parse('"timestamp"')}) IS NULL GROUP BY ALL"""

def _triaged(source: str = "plays") -> str:
    return f"""t AS (SELECT *, {_parse('"timestamp"')} AS st FROM {source}), triaged AS (
  SELECT *, CASE WHEN userid IS NULL THEN 'null_user'
                 WHEN st IS NULL THEN 'bad_timestamp'
                 WHEN st < TIMESTAMP '2000-01-01 00:00:00' OR st > TIMESTAMP '2030-01-01 00:00:00' THEN 'out_of_range'
                 WHEN traid IS NULL THEN 'null_track'
                 WHEN NOT {_SINGLE_LINE.format(c='traid')} THEN 'bad_track_id'
                 WHEN traname IS NULL OR length(traname) < 1 OR length(traname) > 500 THEN 'bad_track_name'
            END AS reason FROM t)"""


_TRIAGED = _triaged()
QUARANTINE_BAD_PLAYS = f"""WITH {_TRIAGED}
SELECT userid, "timestamp", artid, artname, traid, traname, received_at, reason FROM triaged WHERE reason IS NOT NULL"""

TRACK_NAME_VARIANTS = """SELECT traid, list_sort(list(DISTINCT traname) FILTER (WHERE traname IS NOT NULL)) AS names,
       count(*)::BIGINT AS plays
FROM plays WHERE traid IS NOT NULL GROUP BY traid HAVING count(DISTINCT traname) >= 2"""
LISTENERS_WITHOUT_PROFILE = """SELECT userid, count(*)::BIGINT AS plays FROM plays
WHERE userid IS NOT NULL AND userid NOT IN (SELECT userid FROM listeners) GROUP BY userid"""
CONFLICTING_PROFILES = """SELECT userid, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions FROM (
  SELECT userid, gender, age, country, registered, count(*) AS n FROM listeners GROUP BY ALL
) GROUP BY userid HAVING count(*) >= 2"""
DUPLICATE_PLAY_REPORT = """WITH e AS (
  SELECT userid, "timestamp", artid, artname, traid, traname, received_at, count(*) AS n FROM plays GROUP BY ALL
), s AS (
  SELECT userid, "timestamp", artid, artname, traid, traname, sum(n) AS n, count(*) AS d7 FROM e
  GROUP BY userid, "timestamp", artid, artname, traid, traname
)
SELECT userid, sum(n)::BIGINT AS rows, (sum(n) - sum(d7))::BIGINT AS exact_repeats,
       (sum(d7) - count(*))::BIGINT AS resends
FROM s GROUP BY userid"""
DEDUPE_PLAYS = """SELECT userid, "timestamp", artid, artname, traid, traname, min(received_at) AS received_at
FROM plays GROUP BY userid, "timestamp", artid, artname, traid, traname"""

_NEW_LATE = """new_late AS (
  SELECT DISTINCT * FROM late_plays l
  WHERE NOT EXISTS (SELECT 1 FROM plays p WHERE p.userid IS NOT DISTINCT FROM l.userid
     AND p."timestamp" IS NOT DISTINCT FROM l."timestamp" AND p.artid IS NOT DISTINCT FROM l.artid
     AND p.artname IS NOT DISTINCT FROM l.artname AND p.traid IS NOT DISTINCT FROM l.traid
     AND p.traname IS NOT DISTINCT FROM l.traname AND p.received_at IS NOT DISTINCT FROM l.received_at)
)"""
MERGE_LATE_PLAYS = f"WITH {_NEW_LATE} SELECT * FROM plays UNION ALL SELECT * FROM new_late"
INCREMENTAL_SONG_PLAY_COUNTS = f"""WITH {_NEW_LATE}, merged AS (SELECT * FROM plays UNION ALL SELECT * FROM new_late)
SELECT traid AS track_id, traname AS track_name, count(*)::BIGINT AS plays FROM merged WHERE traid IS NOT NULL GROUP BY ALL"""
LATE_LISTENERS_REPORT = f"""WITH {_NEW_LATE}
SELECT userid, count(*)::BIGINT AS new_rows, min({_parse('"timestamp"')}) AS oldest_start
FROM new_late WHERE userid IS NOT NULL GROUP BY userid"""
ARRIVAL_LAG_HISTOGRAM = f"""WITH a AS (
  SELECT received_at, {_parse('"timestamp"')} AS st FROM (SELECT * FROM plays UNION ALL SELECT * FROM late_plays)
), l AS (
  SELECT (epoch_us(received_at) - epoch_us(st)) / 1e6 AS lag FROM a WHERE st IS NOT NULL
)
SELECT CASE WHEN lag < 0 THEN 'negative' WHEN lag < 60 THEN 'under_1m' WHEN lag < 3600 THEN 'under_1h'
            WHEN lag < 86400 THEN 'under_1d' WHEN lag < 604800 THEN 'under_7d' ELSE 'later' END AS bucket,
       count(*)::BIGINT AS rows
FROM l GROUP BY bucket"""
RESESSIONIZE_AFTER_LATE_PLAYS = f"""WITH {_NEW_LATE}, merged AS (SELECT * FROM plays UNION ALL SELECT * FROM new_late),
merged_typed AS (
  SELECT userid AS user_id, {_parse('"timestamp"')} AS start_time, traid AS track_id, traname AS track_name
  FROM merged WHERE traid IS NOT NULL
), {_sessions(1200, 'merged_typed')}, touched AS (
  SELECT DISTINCT userid FROM new_late WHERE traid IS NOT NULL
)
SELECT session_id, any_value(user_id) AS user_id, min(start_time) AS first_start, max(start_time) AS last_start,
       count(*)::BIGINT AS plays, count(DISTINCT track_id)::BIGINT AS tracks_count
FROM labelled WHERE user_id IN (SELECT userid FROM touched WHERE userid IS NOT NULL)
   OR (user_id IS NULL AND EXISTS (SELECT 1 FROM touched WHERE userid IS NULL))
GROUP BY session_id"""

_LATEST_CHANGE = """changes AS (
  SELECT DISTINCT * FROM profile_updates
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY userid ORDER BY updated_at DESC, change_id DESC) AS r
                 FROM changes) WHERE r = 1
)"""
APPLY_PROFILE_UPDATES = f"""WITH {_LATEST_CHANGE}
SELECT userid, gender, age, country FROM latest WHERE op = 'upsert'
UNION ALL
SELECT DISTINCT userid, gender, age, country FROM listeners WHERE userid NOT IN (SELECT userid FROM changes)"""
PROFILE_HISTORY = """WITH changes AS (SELECT DISTINCT * FROM profile_updates)
SELECT userid, change_id, op, gender, age, country, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to,
       (lead(change_id) OVER w IS NULL AND op = 'upsert') AS is_current
FROM changes WINDOW w AS (PARTITION BY userid ORDER BY updated_at, change_id)"""

TRACK_TRANSITIONS = f"""WITH {TYPED}, {SESSIONS}, pairs AS (
  SELECT session_id, lag(track_id) OVER (PARTITION BY session_id ORDER BY {_ORDER}) AS from_track,
         track_id AS to_track,
         row_number() OVER (PARTITION BY session_id ORDER BY {_ORDER}) AS r
  FROM labelled
)
SELECT from_track, to_track, count(*)::BIGINT AS transitions, count(DISTINCT session_id)::BIGINT AS sessions
FROM pairs WHERE r > 1 GROUP BY from_track, to_track"""

STREAM_LATE_PLAY_ALERTS = f"""WITH a AS (SELECT userid, {_parse('"timestamp"')} AS start, received_at FROM plays)
SELECT userid, start, received_at, floor((epoch_us(received_at) - epoch_us(start)) / 1e6)::BIGINT AS lag_seconds
FROM a WHERE start IS NOT NULL AND (epoch_us(received_at) - epoch_us(start)) / 1e6 > 86400"""
STREAM_HOURLY_TOP_SONGS = f"""WITH u AS (
  SELECT date_trunc('hour', {_parse('"timestamp"')}) AS window_start, traid AS track_id, traname AS track_name
  FROM plays WHERE traid IS NOT NULL
), c AS (
  SELECT window_start, track_id, track_name, count(*)::BIGINT AS plays FROM u WHERE window_start IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY window_start
            ORDER BY plays DESC, track_name ASC NULLS FIRST, track_id ASC NULLS FIRST)::INTEGER AS rank FROM c
)
SELECT window_start, rank, track_id, track_name, plays FROM r WHERE rank <= 3"""
STREAM_SESSIONIZE_PLAYS = f"""WITH u AS (
  SELECT userid AS user_id, {_parse('"timestamp"')} AS start, traid FROM plays WHERE userid IS NOT NULL AND traid IS NOT NULL
), g AS (
  SELECT *, CASE WHEN epoch(start) - epoch(lag(start) OVER (PARTITION BY user_id ORDER BY start)) <= 1200 THEN 0 ELSE 1 END AS o
  FROM u WHERE start IS NOT NULL
), s AS (
  SELECT *, sum(o) OVER (PARTITION BY user_id ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM g
)
SELECT user_id, min(start) AS session_start, max(start) + INTERVAL 1200 SECOND AS session_end,
       count(*)::BIGINT AS plays, count(DISTINCT traid)::BIGINT AS tracks_count
FROM s GROUP BY user_id, n"""


def _rule_rows(table: str, source: str, rules: list[tuple[str, str | None, str, str]]) -> str:
    """VALUES rows (table, rule, column, severity, violations) from (rule, column, severity, predicate)."""
    rows = []
    for rule, column, severity, expr in rules:
        col = "NULL" if column is None else f"'{column}'"
        rows.append(f"('{table}', '{rule}', {col}, '{severity}', ({expr}))")
    return ",\n  ".join(rows)


def _count(source: str, where: str) -> str:
    return f"SELECT count(*) FROM {source} WHERE {where}"


_PLAY_RULES = [
    ("not_null", "user_id", "error", _count("{s}", "user_id IS NULL")),
    ("not_null", "start_time", "error", _count("{s}", "start_time IS NULL")),
    ("not_null", "track_id", "error", _count("{s}", "track_id IS NULL")),
    ("not_null", "track_name", "error", _count("{s}", "track_name IS NULL")),
    ("regex", "track_id", "error", _count("{s}", f"track_id IS NOT NULL AND NOT {_SINGLE_LINE.format(c='track_id')}")),
    ("type", "start_time", "error", "0"),
    ("range", "start_time", "error", _count(
        "{s}", "start_time < TIMESTAMP '2000-01-01 00:00:00' OR start_time > TIMESTAMP '2030-01-01 00:00:00'")),
    ("length", "track_name", "error", _count("{s}", "length(track_name) < 1 OR length(track_name) > 500")),
]


def _fill(rules, source):
    return [(r, c, sev, e.replace("{s}", source)) for r, c, sev, e in rules]


_SESSION_PLAY_RULES = _fill(_PLAY_RULES, "chosen_plays") + [
    ("not_null", "session_id", "error", _count("chosen_plays", "session_id IS NULL")),
    ("max_sessions", "session_id", "warn",
     "SELECT CASE WHEN count(DISTINCT session_id) > 50 THEN 1 ELSE 0 END FROM chosen_plays"),
]
_PROFILE_RULES = [
    ("not_null", "user_id", "error", _count("listeners", "userid IS NULL")),
    ("not_null", "country", "error", _count("listeners", "country IS NULL")),
]

STAGE_TOP_SESSION_PLAYS = f"""WITH {TYPED}, {SESSIONS}, {_COUNTS}
SELECT table_name, rule, column_name, severity, violations::BIGINT AS violations, violations = 0 AS passed
FROM (VALUES
  {_rule_rows('plays', 'typed', _fill(_PLAY_RULES, 'typed'))},
  {_rule_rows('profiles', 'listeners', _PROFILE_RULES)},
  {_rule_rows('session_plays', 'chosen_plays', _SESSION_PLAY_RULES)}
) v(table_name, rule, column_name, severity, violations)"""
STAGED_ROUNDTRIP_SESSION_PLAYS = TOP_SESSION_PLAYS

TOP_ARTISTS_IN_LONGEST_SESSIONS = f"""WITH typed AS (
  SELECT userid AS user_id, {_parse('"timestamp"')} AS start_time, traid AS track_id, traname AS track_name, artname
  FROM plays WHERE traid IS NOT NULL
), {SESSIONS}, {_COUNTS}
SELECT artname, count(*)::BIGINT AS plays, count(DISTINCT user_id)::BIGINT AS distinct_users,
       count(DISTINCT track_id)::BIGINT AS distinct_tracks
FROM labelled WHERE session_id IN (SELECT session_id FROM chosen)
GROUP BY artname ORDER BY plays DESC, artname ASC NULLS FIRST LIMIT 10"""

LISTENER_RETENTION = f"""WITH {_TIMED}, active AS (
  SELECT DISTINCT userid, CAST(date_trunc('month', start) AS DATE) AS month FROM timed
  WHERE start BETWEEN TIMESTAMP '2000-01-01' AND TIMESTAMP '2030-01-01' AND userid IS NOT NULL
), cohorts AS (SELECT userid, min(month) AS cohort_month FROM active GROUP BY userid)
SELECT cohort_month,
       ((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month))::INTEGER AS months_since,
       count(*)::BIGINT AS listeners
FROM active JOIN cohorts USING (userid) GROUP BY ALL"""

_ACCEPTED = f"{_TRIAGED}, accepted AS (SELECT * FROM triaged WHERE reason IS NULL)"
WEEKLY_SONG_CHART = f"""WITH {_ACCEPTED}, counts AS (
  SELECT CAST(date_trunc('week', st) AS DATE) AS week, traid AS track_id, traname AS track_name, count(*)::BIGINT AS plays
  FROM accepted GROUP BY ALL
), charts AS (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY plays DESC, track_name, track_id)::INTEGER AS rank
  FROM counts QUALIFY rank <= 10
)
SELECT c.week, c.rank, c.track_id, c.track_name, c.plays, any_value(last.rank) AS previous_rank,
       min(upto.rank) AS peak_rank, count(DISTINCT upto.week)::BIGINT AS weeks_on_chart
FROM charts c JOIN charts upto ON upto.track_id = c.track_id AND upto.track_name = c.track_name AND upto.week <= c.week
LEFT JOIN charts last ON last.track_id = c.track_id AND last.track_name = c.track_name AND last.week = c.week - 7
GROUP BY c.week, c.rank, c.track_id, c.track_name, c.plays"""

LISTENER_YEAR_REVIEW = f"""WITH {_ACCEPTED}, typed AS (
  SELECT userid AS user_id, st AS start_time, traid AS track_id, traname AS track_name FROM accepted
), {SESSIONS}, p AS (
  SELECT userid, year(st)::INTEGER AS year, CAST(st AS DATE) AS day, artname, traid, traname FROM accepted
), artists AS (
  SELECT userid, year, artname, count(*) AS n FROM p GROUP BY ALL
), tracks AS (
  SELECT userid, year, traid, traname, count(*) AS n FROM p GROUP BY ALL
), runs AS (
  SELECT userid, year, day - row_number() OVER (PARTITION BY userid, year ORDER BY day)::INTEGER AS run
  FROM (SELECT DISTINCT userid, year, day FROM p)
), streaks AS (
  SELECT userid, year, count(*) AS days FROM runs GROUP BY userid, year, run
), sizes AS (
  SELECT user_id AS userid, year(min(start_time))::INTEGER AS year, count(DISTINCT track_id) AS size FROM labelled GROUP BY user_id, session_id
)
SELECT userid, year, a.plays, a.top_artist, t.top_track_id, t.top_track_name, a.new_artists, s.active_days, s.longest_streak, l.longest_session
FROM (SELECT userid, year, sum(n)::BIGINT AS plays, first(artname ORDER BY n DESC, artname) AS top_artist,
             count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM artists e WHERE e.userid = x.userid AND e.artname = x.artname AND e.year < x.year))::BIGINT AS new_artists
      FROM artists x GROUP BY userid, year) a
JOIN (SELECT userid, year, first(traid ORDER BY n DESC, traname, traid) AS top_track_id,
             first(traname ORDER BY n DESC, traname, traid) AS top_track_name FROM tracks GROUP BY userid, year) t USING (userid, year)
JOIN (SELECT userid, year, sum(days)::BIGINT AS active_days, max(days)::BIGINT AS longest_streak FROM streaks GROUP BY userid, year) s USING (userid, year)
LEFT JOIN (SELECT userid, year, max(size)::BIGINT AS longest_session FROM sizes GROUP BY userid, year) l USING (userid, year)"""

BUILD_SONG_CATALOGUE = """WITH keyed AS (
  SELECT *, trim(lower(nfc_normalize(artname)), ' ') AS a, trim(lower(nfc_normalize(traname)), ' ') AS t FROM plays
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY a, t, artname) AS na, count(*) OVER (PARTITION BY a, t, traname) AS nt FROM keyed
)
SELECT first(artname ORDER BY na DESC, artname) AS artist, first(traname ORDER BY nt DESC, traname) AS title,
       count(DISTINCT nullif(traid, ''))::BIGINT AS track_ids, count(*)::BIGINT AS plays,
       count(*) FILTER (WHERE coalesce(traid, '') = '')::BIGINT AS plays_without_id, count(DISTINCT userid)::BIGINT AS listeners
FROM counted GROUP BY a, t"""

ERASE_DELETED_LISTENERS = """WITH latest AS (
  SELECT trim(userid, ' ') AS userid, op FROM profile_updates
  QUALIFY row_number() OVER (PARTITION BY trim(userid, ' ') ORDER BY updated_at DESC, change_id DESC) = 1
)
SELECT userid, (SELECT count(*) FROM listeners r WHERE trim(r.userid, ' ') = d.userid)::BIGINT AS profiles,
       (SELECT count(*) FROM plays r WHERE trim(r.userid, ' ') = d.userid)::BIGINT AS plays,
       (SELECT count(*) FROM late_plays r WHERE trim(r.userid, ' ') = d.userid)::BIGINT AS late_plays
FROM latest d WHERE op = 'delete'"""

_BOTH = "(SELECT * FROM plays UNION ALL SELECT * FROM late_plays)"

BUILD_PLAY_FACT_TABLE = f"""WITH {_triaged(_BOTH)}, facts AS (
  SELECT userid, st AS start_time, artid, artname, traid, traname, min(received_at) AS received_at
  FROM triaged WHERE reason IS NULL GROUP BY ALL
), changes AS (SELECT DISTINCT * FROM profile_updates), dated AS (
  SELECT f.userid, f.start_time, max(struct_pack(u := c.updated_at, i := c.change_id)).i AS change_id
  FROM (SELECT DISTINCT userid, start_time FROM facts) f JOIN changes c ON c.userid = f.userid AND c.updated_at <= f.start_time
  GROUP BY ALL
), raw AS (
  SELECT userid, CASE WHEN count(DISTINCT gender) = 1 AND count(gender) = count(*) THEN min(gender) END AS gender,
         CASE WHEN count(DISTINCT age) = 1 AND count(age) = count(*) THEN min(age) END AS age,
         CASE WHEN count(DISTINCT country) = 1 AND count(country) = count(*) THEN min(country) END AS country
  FROM listeners GROUP BY userid
)
SELECT f.*, d.change_id,
       CASE WHEN d.change_id IS NULL THEN r.gender WHEN c.op <> 'delete' THEN c.gender END AS gender,
       CASE WHEN d.change_id IS NULL THEN r.age WHEN c.op <> 'delete' THEN c.age END AS age,
       CASE WHEN d.change_id IS NULL THEN r.country WHEN c.op <> 'delete' THEN c.country END AS country
FROM facts f LEFT JOIN dated d USING (userid, start_time) LEFT JOIN changes c ON c.change_id = d.change_id
LEFT JOIN raw r ON r.userid = f.userid"""

MONTHLY_ARTIST_PAYOUTS = f"""WITH {_triaged(_BOTH)}, once AS (
  SELECT userid, st, artid, artname, traid, traname, min(received_at) AS received_at FROM triaged
  WHERE reason IS NULL OR reason NOT IN ('null_user', 'bad_timestamp', 'out_of_range') GROUP BY ALL
), dated AS (
  SELECT date_trunc('month', st)::DATE AS month, userid, artname,
         received_at < date_trunc('month', st) + INTERVAL 1 MONTH AS in_time FROM once
), units AS (
  SELECT *, 1.0::DOUBLE / count(*) OVER (PARTITION BY month, userid) AS unit,
         CASE WHEN in_time THEN 1.0::DOUBLE / count(*) FILTER (WHERE in_time) OVER (PARTITION BY month, userid) ELSE 0 END AS first_unit
  FROM dated
)
SELECT month, artname, count(*)::BIGINT AS plays, count(DISTINCT userid)::BIGINT AS listeners,
       sum(first_unit)::DOUBLE AS first_units, sum(unit)::DOUBLE AS units FROM units GROUP BY month, artname"""

MONITOR_PLAY_ARRIVALS = f"""WITH {_TRIAGED}, numbered AS (
  SELECT *, received_at::DATE AS arrival_date,
         row_number() OVER (PARTITION BY userid, "timestamp", artid, artname, traid, traname ORDER BY received_at) AS copy
  FROM triaged
), counted AS (
  SELECT arrival_date, count(*)::BIGINT AS plays, count(reason)::BIGINT AS rejected, count(*) FILTER (WHERE copy > 1)::BIGINT AS resent,
         count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(st) > 86400000000)::BIGINT AS late
  FROM numbered GROUP BY arrival_date
), days AS (
  SELECT unnest(generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY))::DATE AS arrival_date FROM counted
), daily AS (
  SELECT arrival_date, coalesce(plays, 0) AS plays, coalesce(rejected, 0) AS rejected, coalesce(resent, 0) AS resent,
         coalesce(late, 0) AS late FROM days LEFT JOIN counted USING (arrival_date)
), based AS (
  SELECT d.arrival_date, median(b.plays)::DOUBLE AS usual_plays, sum(b.plays) AS base_plays, sum(b.rejected) AS base_rejected
  FROM daily d JOIN daily b ON b.arrival_date BETWEEN d.arrival_date - 28 AND d.arrival_date - 1
  GROUP BY d.arrival_date HAVING count(*) = 28
)
SELECT arrival_date, plays, rejected, resent, late, usual_plays, plays < usual_plays / 2 AS low_volume,
       CASE WHEN plays > 0 AND base_plays > 0 THEN rejected * base_plays > 2 * base_rejected * plays END AS high_rejects
FROM daily LEFT JOIN based USING (arrival_date)"""
