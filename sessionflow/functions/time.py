"""Strict play-time parsing and UTC calendar helpers.

A play time is valid only when the text is exactly ``yyyy-MM-ddTHH:mm:ssZ`` and
names a real instant: no fractions, offsets, other layouts or surrounding
spaces, and no impossible dates such as 2023-02-29. The pattern check rejects
the layouts the date parser would tolerate; the parser (strict resolver,
``try_`` variant) rejects impossible dates and yields null instead of failing.

The ``X`` pattern letter reads the trailing ``Z`` as the UTC offset, so the
parsed instant does not depend on the session time zone. The calendar helpers
below work from epoch seconds for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of a valid play time.
PLAY_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
# Parser pattern for the same layout; X turns the literal Z into UTC.
PLAY_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_play_time(raw) -> Column:
    """Timestamp for a strictly formatted play time, else null."""
    raw = _col(raw)
    return F.when(raw.rlike(PLAY_TIME_PATTERN), F.try_to_timestamp(raw, F.lit(PLAY_TIME_FORMAT)))


def is_strict_play_time(raw) -> Column:
    """True when the text is a valid play time; null stays null."""
    return parse_play_time(raw).isNotNull()


def epoch_seconds(ts) -> Column:
    """Whole seconds since the epoch (fractions dropped)."""
    return F.unix_seconds(_col(ts))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / 86400).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_hour_start(ts) -> Column:
    """The first instant of the UTC clock hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(epoch_seconds(ts) / 3600) * 3600)
