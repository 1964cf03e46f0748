"""Data-quality rules evaluated as Spark aggregates.

All rules of one table are computed in a single aggregation over the table,
then unpivoted into a report with one row per rule::

    table_name, rule, column_name, severity, violations bigint, passed boolean

Fine print: bounds are inclusive; only ``not_null`` counts a null as a
violation; one violation fails a rule; a rule on a missing column reports one
violation. Table-level rules (``type``, ``row_count``, ``max_distinct``) report
0 or 1.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from sessionflow import schemas
from sessionflow.functions.text import SINGLE_LINE_PATTERN, length_outside

ERROR = "error"
WARN = "warn"


@dataclass(frozen=True)
class Rule:
    """One check. ``measure`` maps the table to an aggregate violation count."""

    rule: str
    column_name: str | None
    measure: Callable[[DataFrame], Column]
    severity: str = ERROR
    needs_column: bool = True


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def not_null(column: str, severity: str = ERROR) -> Rule:
    return Rule("not_null", column, lambda df: _count_if(F.col(column).isNull()), severity)


def matches(column: str, pattern: str, severity: str = ERROR) -> Rule:
    """Non-null values that do not match a (Java) regular expression."""
    return Rule("regex", column, lambda df: _count_if(~F.col(column).rlike(pattern)), severity)


def single_line(column: str, severity: str = ERROR) -> Rule:
    """Values not wholly one line of at least one character."""
    return matches(column, SINGLE_LINE_PATTERN, severity)


def has_type(column: str, data_type: DataType, severity: str = ERROR) -> Rule:
    """1 unless the column has the given Spark type; needs no scan."""

    def measure(df: DataFrame) -> Column:
        ok = column in df.columns and df.schema[column].dataType == data_type
        return F.lit(0 if ok else 1).cast("long")

    return Rule("type", column, measure, severity)


def _bound(value):
    if isinstance(value, _dt.datetime):
        v = value if value.tzinfo else value.replace(tzinfo=_dt.timezone.utc)
        return F.timestamp_seconds(F.lit(int(v.timestamp())))
    return F.lit(value)


def in_range(column: str, low=None, high=None, severity: str = ERROR) -> Rule:
    """Non-null values outside [low, high]; naive datetimes are read as UTC."""

    def measure(df: DataFrame) -> Column:
        c = F.col(column)
        cond = F.lit(False)
        if low is not None:
            cond = cond | (c < _bound(low))
        if high is not None:
            cond = cond | (c > _bound(high))
        return _count_if(cond)

    return Rule("range", column, measure, severity)


def length_between(column: str, low: int | None = None, high: int | None = None, severity: str = ERROR) -> Rule:
    """Non-null values whose character length lies outside [low, high]."""
    return Rule("length", column, lambda df: _count_if(length_outside(column, low, high)), severity)


def row_count(n: int, severity: str = ERROR) -> Rule:
    """1 unless the table has exactly ``n`` rows."""
    return Rule(
        "row_count", None, lambda df: F.when(F.count(F.lit(1)) == n, 0).otherwise(1).cast("long"), severity, False
    )


def max_distinct(column: str, n: int, rule: str = "max_sessions", severity: str = WARN) -> Rule:
    """1 if the column holds more than ``n`` distinct values (null counts as one)."""

    def measure(df: DataFrame) -> Column:
        distinct = F.count_distinct(F.col(column)) + F.max(F.col(column).isNull().cast("int"))
        return F.when(F.coalesce(distinct, F.lit(0)) > n, 1).otherwise(0).cast("long")

    return Rule(rule, column, measure, severity)


def report(df: DataFrame, table_name: str, rules: list[Rule]) -> DataFrame:
    """Evaluate every rule in one aggregation; one report row per rule."""
    aggs = []
    for i, r in enumerate(rules):
        if r.needs_column and r.column_name not in df.columns:
            aggs.append(F.lit(1).cast("long").alias(f"_v{i}"))
        else:
            aggs.append(r.measure(df).alias(f"_v{i}"))
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(r.rule).alias("rule"),
                F.lit(r.column_name).cast("string").alias("column_name"),
                F.lit(r.severity).alias("severity"),
                F.coalesce(F.col(f"_v{i}"), F.lit(0)).cast("long").alias("violations"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return counts.select(F.inline(rows)).select(
        "table_name", "rule", "column_name", "severity", "violations", (F.col("violations") == 0).alias("passed")
    )


def union_reports(*reports: DataFrame) -> DataFrame:
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def failed_errors(rep: DataFrame) -> list:
    """Failed rules of severity error (the report is a handful of rows)."""
    return rep.where((F.col("severity") == ERROR) & ~F.col("passed")).collect()


class ValidationError(RuntimeError):
    """Raised by :func:`enforce`; ``failed`` holds the report rows of the failed rules."""

    def __init__(self, message: str, failed: list):
        super().__init__(message)
        self.failed = failed


def enforce(rep: DataFrame) -> None:
    """Raise :class:`ValidationError` listing the failed error rules."""
    bad = failed_errors(rep)
    if bad:
        summary = "; ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.violations}" for r in bad)
        raise ValidationError(f"data-quality check failed: {summary}", bad)


# The project's rule sets. Play times must lie between these instants (UTC).
EARLIEST_PLAY = _dt.datetime(2000, 1, 1, tzinfo=_dt.timezone.utc)
LATEST_PLAY = _dt.datetime(2030, 1, 1, tzinfo=_dt.timezone.utc)
MAX_NAME_LENGTH = 500


def play_rules() -> list[Rule]:
    """Rules for typed plays."""
    return [
        not_null("user_id"),
        not_null("start_time"),
        not_null("track_id"),
        not_null("track_name"),
        single_line("track_id"),
        has_type("start_time", schemas.PLAYS["start_time"].dataType),
        in_range("start_time", EARLIEST_PLAY, LATEST_PLAY),
        length_between("track_name", 1, MAX_NAME_LENGTH),
    ]


def session_play_rules(max_sessions: int = 50) -> list[Rule]:
    """Rules for the plays of the chosen sessions."""
    return play_rules() + [not_null("session_id"), max_distinct("session_id", max_sessions)]


def staged_play_rules() -> list[Rule]:
    return [not_null("user_id"), not_null("track_id"), not_null("track_name"), not_null("session_id")]


def profile_rules() -> list[Rule]:
    return [not_null("user_id"), not_null("country")]


def top_song_rules(n_songs: int = 10) -> list[Rule]:
    long_type = schemas.TOP_SONGS["plays"].dataType
    return [
        not_null("track_id"),
        not_null("track_name"),
        not_null("plays"),
        not_null("distinct_users"),
        has_type("plays", long_type),
        has_type("distinct_users", long_type),
        in_range("plays", 1),
        in_range("distinct_users", 1),
        length_between("track_id", 1),
        length_between("track_name", 1, MAX_NAME_LENGTH),
        row_count(n_songs),
    ]
