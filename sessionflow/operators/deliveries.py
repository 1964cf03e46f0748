"""Operators for repeated, re-sent and late-delivered plays.

Rows are compared on all columns with nulls equal and text exact. To look up
rows in a large table, only their digests are shuffled: the first 128 bits of
SHA-256, for which no two different inputs with the same digest are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.operators.hot_keys import deal

PLAY_COLUMNS = ["userid", "timestamp", "artid", "artname", "traid", "traname", "received_at"]
PLAY_KEY = [c for c in PLAY_COLUMNS if c != "received_at"]


def row_digest(cols: list[str]) -> Column:
    """16 bytes that are equal for rows equal in ``cols``, nulls included."""
    texts = [F.unix_micros(c).cast("string") if c == "received_at" else F.col(c) for c in cols]
    # The length before each value keeps ("ab", "c") and ("a", "bc") apart.
    spelt = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.substring(F.unhex(F.sha2(F.concat(*spelt), 256)), 1, 16)


def distinct_rows(rows: DataFrame) -> DataFrame:
    """One of each kind of equal rows, found in more tasks for a larger table."""
    return deal(rows, rows.count(), *rows.columns).distinct()


def not_in(rows: DataFrame, existing: DataFrame, cols: list[str]) -> DataFrame:
    """One of each kind of ``rows`` equal in ``cols`` that ``existing`` has no equal of,
    with its smallest ``received_at``. Both sides are shuffled once."""
    others = [F.min("received_at").alias("received_at")] if "received_at" not in cols else []
    dealt = rows.withColumn("_digest", row_digest(cols)).repartition("_digest")
    kinds = dealt.groupBy("_digest", *cols).agg(*others) if others else dealt.select("_digest", *cols).distinct()
    known = existing.select(row_digest(cols).alias("_digest"))
    return kinds.join(known, "_digest", "left_anti").select(*PLAY_COLUMNS)


def new_rows(delivery: DataFrame, existing: DataFrame) -> DataFrame:
    """Distinct rows of ``delivery`` with no equal row in ``existing``."""
    return not_in(delivery, existing, PLAY_COLUMNS)


def new_plays(delivery: DataFrame, existing: DataFrame) -> DataFrame:
    """Like :func:`dedupe_plays`, without the plays that ``existing`` holds,
    whenever they arrived."""
    return not_in(delivery, existing, PLAY_KEY)


def dedupe_plays(raw: DataFrame) -> DataFrame:
    """One row per play (equal on the six content columns), earliest arrival kept."""
    return raw.groupBy(*PLAY_KEY).agg(F.min("received_at").alias("received_at"))
