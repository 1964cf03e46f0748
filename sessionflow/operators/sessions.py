"""Sessionization: split each listener's plays at an inactivity gap.

A listener's plays are ordered by ``start_time`` (nulls first), then
``track_id`` and ``track_name`` so that the order is repeatable. A play opens a
session when it is the listener's first, when it or its predecessor has no
time, or when more than ``gap_seconds`` whole seconds passed since the
predecessor's start. ``session_seq`` counts the listener's sessions from 1 and
``session_id`` is ``<user_id>:<session_seq>`` (just the number for the null
listener). Null listeners are one listener.

Skew. A plain window partitioned by listener sorts each listener in one task,
and one listener may hold a large share of all plays. Listeners above
``hot_rows`` plays are therefore cut into time chunks of about ``chunk_rows``
plays, each sorted in its own task; a small per-chunk summary carries the last
play of the previous chunk and a session-number offset across chunk borders
(a parallel prefix sum). Everyone else is one chunk, so the summary has about
one row per listener. The summary join keys equal the window's partitioning,
so the plays are shuffled once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.time import epoch_seconds
from sessionflow.operators.hot_keys import split_hot_keys
from sessionflow.operators.positions import with_position
from sessionflow.sources.scratch import held

DEFAULT_GAP_SECONDS = 1200
# A listener with more plays than this is cut into time chunks.
DEFAULT_HOT_ROWS = 500_000
# Target plays per chunk of a hot listener.
DEFAULT_CHUNK_ROWS = 250_000

ORDER_COLS = ("start_time", "track_id", "track_name")
_KEYS = ["_u", "_un", "_chunk", "_sub"]


def _opens(prev_start: Column, start: Column, gap_seconds: int) -> Column:
    gap = epoch_seconds(start) - epoch_seconds(prev_start)
    return F.when(prev_start.isNull() | start.isNull() | (gap > F.lit(gap_seconds)), 1).otherwise(0)


def _chunk_keys() -> dict[str, Column]:
    """Window keys for hot listeners' plays. Untimed plays come first; they are
    split by the first two characters of the track id, which keeps their
    (track_id, track_name) order."""
    untimed = F.col("start_time").isNull()
    keys = [
        F.coalesce(F.col("user_id"), F.lit("")),
        F.col("user_id").isNull(),
        F.when(untimed, -1).otherwise(F.col("_chunk")),
        F.when(untimed, F.coalesce(F.substring("track_id", 1, 2), F.lit(""))).otherwise(""),
    ]
    return dict(zip(_KEYS, keys))


def _seq_name(gap: int, gaps: list[int]) -> str:
    return "session_seq" if len(gaps) == 1 else f"session_seq_{gap}"


def _new_name(gap: int, gaps: list[int]) -> str:
    return "is_new_session" if len(gaps) == 1 else f"is_new_session_{gap}"


def _plain_boundaries(plays: DataFrame, gaps: list[int], keep_prev_track: bool) -> DataFrame:
    """One window per listener: for listeners small enough to sort in one task."""
    w = Window.partitionBy("user_id").orderBy(*[F.col(c).asc_nulls_first() for c in ORDER_COLS])
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = plays.select("*", F.lag("start_time").over(w).alias("prev_start"), F.lag("track_id").over(w).alias("_prev_track"))
    cols = [*plays.columns, "prev_start"]
    for gap in gaps:
        new = _opens(F.col("prev_start"), F.col("start_time"), gap).cast("int")
        out = out.withColumn(_new_name(gap, gaps), new)
        out = out.withColumn(_seq_name(gap, gaps), F.sum(_new_name(gap, gaps)).over(running).cast("long"))
        cols += [_new_name(gap, gaps), _seq_name(gap, gaps)]
    if keep_prev_track:
        return out.select(*cols, F.col("_prev_track").alias("prev_track_id"))
    return out.select(*cols)


def _chunked_boundaries(base: DataFrame, columns: list[str], gaps: list[int], keep_prev_track: bool) -> DataFrame:
    """Chunked windows plus a per-chunk summary, for hot listeners."""
    w = Window.partitionBy(*_KEYS).orderBy(*[F.col(c).asc_nulls_first() for c in ORDER_COLS])
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = base.select(
        "*",
        F.lag("start_time").over(w).alias("_lprev"),
        F.lag("track_id").over(w).alias("_lprev_track"),
        F.row_number().over(w).alias("_rn"),
    )
    for i, gap in enumerate(gaps):
        local = local.withColumn(f"_lnew{i}", _opens(F.col("_lprev"), F.col("start_time"), gap))
        local = local.withColumn(f"_lcum{i}", F.sum(f"_lnew{i}").over(running))

    # One row per chunk: its first start, its last play and its local opens.
    summary = local.groupBy(*_KEYS).agg(
        F.min("start_time").alias("_first"),
        F.max(F.struct(*[F.col(c) for c in ORDER_COLS])).alias("_last"),
        *[F.sum(f"_lnew{i}").alias(f"_opens{i}") for i in range(len(gaps))],
    )
    ws = Window.partitionBy("_u", "_un").orderBy("_chunk", "_sub")
    summary = summary.select(
        *_KEYS,
        F.lag(F.col("_last.start_time")).over(ws).alias("_cprev"),
        F.lag(F.col("_last.track_id")).over(ws).alias("_cprev_track"),
        F.col("_first"),
        *[F.col(f"_opens{i}") for i in range(len(gaps))],
        F.lag(F.lit(1)).over(ws).isNull().alias("_is_first_chunk"),
    )
    for i, gap in enumerate(gaps):
        summary = summary.withColumn(
            f"_fopen{i}",
            F.when(F.col("_is_first_chunk"), 1).otherwise(_opens(F.col("_cprev"), F.col("_first"), gap)),
        )
        summary = summary.withColumn(
            f"_offset{i}",
            F.coalesce(
                F.sum(F.col(f"_opens{i}") - 1 + F.col(f"_fopen{i}")).over(ws.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
    summary = summary.select(
        *_KEYS, "_cprev", "_cprev_track", *[c for i in range(len(gaps)) for c in (f"_fopen{i}", f"_offset{i}")]
    )

    out = local.join(summary, _KEYS, "inner")
    first = F.col("_rn") == 1
    cols = [*[F.col(c) for c in columns], F.when(first, F.col("_cprev")).otherwise(F.col("_lprev")).alias("prev_start")]
    for i, gap in enumerate(gaps):
        cols.append(F.when(first, F.col(f"_fopen{i}")).otherwise(F.col(f"_lnew{i}")).cast("int").alias(_new_name(gap, gaps)))
        cols.append(
            (F.col(f"_offset{i}") + F.col(f"_lcum{i}") - 1 + F.col(f"_fopen{i}")).cast("long").alias(_seq_name(gap, gaps))
        )
    if keep_prev_track:
        cols.append(F.when(first, F.col("_cprev_track")).otherwise(F.col("_lprev_track")).alias("prev_track_id"))
    return out.select(*cols)


def boundary_parts(
    plays: DataFrame,
    gaps: list[int],
    hot_rows: int = DEFAULT_HOT_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    keep_prev_track: bool = False,
) -> list[DataFrame]:
    """The boundaries of :func:`multi_gap_boundaries`, those of ordinary listeners
    and, where there are any, those of hot ones apart.

    A listener is wholly in one part. The first one is partitioned by listener, so
    figures per session need no further shuffle if they are made part by part.
    """
    ordinary, hot = split_hot_keys(plays, "user_id", epoch_seconds("start_time"), hot_rows, chunk_rows, _chunk_keys())
    plain = _plain_boundaries(ordinary, gaps, keep_prev_track)
    if hot is None:
        return [plain]
    return [plain, _chunked_boundaries(hot, plays.columns, gaps, keep_prev_track)]


def multi_gap_boundaries(plays: DataFrame, gaps: list[int], *skew, **options) -> DataFrame:
    """Session boundaries for several gaps from one sort of the plays.

    The predecessor does not depend on the gap, so one window carries an
    ``is_new_session_<gap>`` flag and a ``session_seq_<gap>`` counter per gap
    (plain ``is_new_session`` and ``session_seq`` when one gap is given).
    Plays of ordinary listeners take one window per listener; plays of hot
    listeners, where there are any, take the chunked path.
    """
    return reduce(DataFrame.unionByName, boundary_parts(plays, gaps, *skew, **options))


def session_boundaries(
    plays: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    hot_rows: int = DEFAULT_HOT_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    keep_prev_track: bool = False,
) -> DataFrame:
    """Add ``prev_start``, ``is_new_session`` and ``session_seq`` to typed plays.

    With ``keep_prev_track`` also ``prev_track_id``, the predecessor's track.
    """
    return multi_gap_boundaries(plays, [gap_seconds], hot_rows, chunk_rows, keep_prev_track)


def session_key(user_id, session_seq) -> Column:
    """``<user_id>:<session_seq>``; just the number for the null listener."""
    return F.concat_ws(":", user_id, session_seq.cast("string"))


def sessionize(
    plays: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    hot_rows: int = DEFAULT_HOT_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    keep_prev_track: bool = False,
) -> DataFrame:
    """Typed plays plus ``session_id``; every row kept, repeats included."""
    b = session_boundaries(plays, gap_seconds, hot_rows, chunk_rows, keep_prev_track)
    extra = ["prev_track_id", "is_new_session"] if keep_prev_track else []
    return b.select(*plays.columns, session_key(F.col("user_id"), F.col("session_seq")).alias("session_id"), *extra)


def session_sizes(sessions: DataFrame) -> DataFrame:
    """Distinct track ids per session, keeping the owner when known:
    ``(user_id, session_id, tracks_count)`` (or without ``user_id``)."""
    keys = ["user_id", "session_id"] if "user_id" in sessions.columns else ["session_id"]
    return sessions.groupBy(*keys).agg(F.count_distinct("track_id").alias("tracks_count"))


def session_track_counts(sessions: DataFrame) -> DataFrame:
    """Distinct track ids per session: ``(session_id, tracks_count)``."""
    return session_sizes(sessions).select("session_id", "tracks_count")


def session_order() -> list[Column]:
    """Longest first (distinct tracks), then session id in binary order."""
    return [F.col("tracks_count").desc(), F.col("session_id").asc()]


def rank_sessions(counts: DataFrame) -> DataFrame:
    """Total order of all sessions: ``rank`` 1, 2, ... without gaps.

    The order is range-partitioned once and stored, so the ranks are unique
    whatever the number of sessions.
    """
    placed = with_position(counts.select("session_id", "tracks_count"), session_order())
    return placed.select("session_id", "tracks_count", (F.col("position") + 1).cast("int").alias("rank"))


def top_sessions(counts: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` longest sessions; ties at the cut are not kept beyond ``n`` rows."""
    return counts.orderBy(*session_order()).limit(n)


def longest_session_plays(plays: DataFrame, n: int = 50, gap_seconds: int = DEFAULT_GAP_SECONDS, **skew) -> DataFrame:
    """Every play of the ``n`` longest sessions with the session's ``tracks_count``.

    The plays are sorted once, to find the sessions. A listener's sessions don't
    overlap, so a session's plays are then picked from the unsorted log by listener
    and time, with the ``n`` chosen sessions broadcast. A play without a time is a
    session of its own and comes from the list itself.
    """
    spans = [
        part.groupBy("user_id", "session_seq").agg(
            F.count_distinct("track_id").alias("tracks_count"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
            F.min(F.struct("track_id", "track_name")).alias("one"),
        )
        for part in boundary_parts(plays, [gap_seconds], **skew)
    ]
    named = reduce(DataFrame.unionByName, spans).withColumn("session_id", session_key(F.col("user_id"), F.col("session_seq")))
    chosen = held(top_sessions(named.drop("session_seq"), n))
    listed = F.broadcast(chosen.where(F.col("first_start").isNotNull()).withColumnRenamed("user_id", "_owner"))
    # The scan skips other listeners' plays before their times are parsed.
    owners = {row.user_id for row in chosen.select("user_id").collect()}
    theirs = F.col("user_id").isin(*(owners - {None}))
    plays = plays.where(theirs | F.col("user_id").isNull() if None in owners else theirs)
    within = plays["user_id"].eqNullSafe(listed["_owner"]) & plays["start_time"].between(listed["first_start"], listed["last_start"])
    columns = ["session_id", "user_id", "start_time", "track_id", "track_name", "tracks_count"]
    untimed = chosen.where(F.col("first_start").isNull()).select("session_id", "user_id", F.col("first_start").alias("start_time"), "one.*", "tracks_count")
    return plays.join(listed, within).select(*columns).unionByName(untimed)
