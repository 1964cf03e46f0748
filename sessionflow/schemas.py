"""Declared schemas of every table the library reads or writes.

Raw inputs are declared rather than inferred so that a file with an
unexpected type fails loudly instead of being silently re-typed.
"""

from pyspark.sql import types as T

_S = T.StringType()

# Raw play log as the listeners' players submit it.
RAW_PLAYS = T.StructType(
    [
        T.StructField("userid", _S),
        T.StructField("timestamp", _S),
        T.StructField("artid", _S),
        T.StructField("artname", _S),
        T.StructField("traid", _S),
        T.StructField("traname", _S),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# The text columns of the play log, as a tab-separated export carries them.
RAW_PLAYS_TEXT = T.StructType([f for f in RAW_PLAYS.fields if f.name != "received_at"])

# The columns the session jobs read from the play log: all text.
RAW_PLAY_KEYS = T.StructType(
    [RAW_PLAYS[c] for c in ("userid", "timestamp", "traid", "traname")]
)

RAW_LISTENERS = T.StructType(
    [
        T.StructField("userid", _S),
        T.StructField("gender", _S),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", _S),
        T.StructField("registered", _S),
    ]
)

# The columns the session jobs read from the listener profiles: all text.
RAW_LISTENER_KEYS = T.StructType([RAW_LISTENERS["userid"], RAW_LISTENERS["country"]])

PROFILE_UPDATES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("userid", _S),
        T.StructField("op", _S),
        T.StructField("gender", _S),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", _S),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# Typed plays after normalisation.
PLAYS = T.StructType(
    [
        T.StructField("user_id", _S),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("track_id", _S),
        T.StructField("track_name", _S),
    ]
)

# Plays of the chosen sessions, as staged between jobs.
SESSION_PLAYS = T.StructType(
    [
        T.StructField("session_id", _S),
        T.StructField("user_id", _S),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("track_id", _S),
        T.StructField("track_name", _S),
        T.StructField("tracks_count", T.LongType()),
    ]
)

PROFILES = T.StructType([T.StructField("user_id", _S), T.StructField("country", _S)])

TOP_SONGS = T.StructType(
    [
        T.StructField("track_id", _S),
        T.StructField("track_name", _S),
        T.StructField("plays", T.LongType()),
        T.StructField("distinct_users", T.LongType()),
        T.StructField("countries", _S),
    ]
)

REPORT = T.StructType(
    [
        T.StructField("table_name", _S),
        T.StructField("rule", _S),
        T.StructField("column_name", _S),
        T.StructField("severity", _S),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

SONG_COUNTS = T.StructType(
    [
        T.StructField("track_id", _S),
        T.StructField("track_name", _S),
        T.StructField("plays", T.LongType()),
    ]
)

# One row per listening session.
SESSION_TABLE = T.StructType(
    [
        T.StructField("session_id", _S),
        T.StructField("user_id", _S),
        T.StructField("first_start", T.TimestampType()),
        T.StructField("last_start", T.TimestampType()),
        T.StructField("plays", T.LongType()),
        T.StructField("tracks_count", T.LongType()),
    ]
)

PROFILE_TABLE = T.StructType(
    [
        T.StructField("userid", _S),
        T.StructField("gender", _S),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", _S),
    ]
)
