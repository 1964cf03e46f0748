"""Applying the profile change feed.

A change's order is ``updated_at`` then ``change_id``; identical redelivered
rows (same ``change_id``) count once. The latest change of a listener decides:
an ``upsert`` is the listener's full new profile, a ``delete`` removes it.
The stored table keeps the version of every row, so an older change that arrives
in a later batch never overwrites a newer one, and applying a feed twice, or out
of order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow import schemas
from sessionflow.operators.ordered import with_next

PROFILE_COLUMNS = ["userid", "gender", "age", "country"]

# Profiles with the version that made each row; a deletion stays as a row of its own.
STATE_SCHEMA = T.StructType(
    schemas.PROFILE_TABLE.fields
    + [
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("change_id", T.LongType()),
        T.StructField("op", T.StringType()),
    ]
)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change id (redelivered copies are identical)."""
    return changes.dropDuplicates(["change_id"])


def latest_changes(changes: DataFrame) -> DataFrame:
    """The latest change per listener, as an aggregate (combined map-side)."""
    order_key = F.struct("updated_at", "change_id", "op", "gender", "age", "country")
    latest = changes.groupBy("userid").agg(F.max(order_key).alias("c"))
    return latest.select(
        "userid",
        F.col("c.op").alias("op"),
        F.col("c.gender").alias("gender"),
        F.col("c.age").alias("age"),
        F.col("c.country").alias("country"),
        F.col("c.updated_at").alias("updated_at"),
        F.col("c.change_id").alias("change_id"),
    )


def initial_state(listeners: DataFrame) -> DataFrame:
    """Distinct raw profiles, with no version yet."""
    return listeners.select(*PROFILE_COLUMNS).distinct().select(
        *PROFILE_COLUMNS,
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(None).cast("long").alias("change_id"),
        F.lit(None).cast("string").alias("op"),
    )


def merge_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a batch of changes to the versioned profile state."""
    incoming = latest_changes(changes).select(*PROFILE_COLUMNS, "updated_at", "change_id", "op")
    touched = incoming.select("userid")
    current = state.join(touched, "userid", "left_semi")
    stored_version = current.groupBy("userid").agg(F.max(F.struct("updated_at", "change_id")).alias("v"))
    newer = incoming.join(stored_version, "userid", "left").where(
        F.col("v").isNull() | F.col("v.updated_at").isNull() | (F.struct("updated_at", "change_id") > F.col("v"))
    ).drop("v")
    replaced = newer.select("userid")
    kept = state.join(replaced, "userid", "left_anti")
    return kept.unionByName(newer)


def current_profiles(state: DataFrame) -> DataFrame:
    """Visible profiles: unchanged listeners and those whose latest change is an upsert."""
    return state.where(F.col("op").isNull() | (F.col("op") == "upsert")).select(*PROFILE_COLUMNS)


def profile_history(changes: DataFrame, **skew) -> DataFrame:
    """Validity interval of every captured profile version.

    A listener with very many changes is ordered in time chunks rather than
    in one task (see :mod:`sessionflow.operators.ordered`).
    """
    hist = with_next(distinct_changes(changes), "userid", "updated_at", "change_id", ["updated_at", "change_id"], **skew)
    return hist.select(
        "userid",
        "change_id",
        "op",
        "gender",
        "age",
        "country",
        F.col("updated_at").alias("valid_from"),
        F.col("next_updated_at").alias("valid_to"),
        (F.col("next_change_id").isNull() & (F.col("op") == "upsert")).alias("is_current"),
    )


def shared_profiles(listeners: DataFrame, columns: list[str]) -> DataFrame:
    """One row per listener: each value that all its rows share, null where they differ."""
    shared = [
        F.when((F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c)), F.min(c)).alias(c) for c in columns
    ]
    return listeners.groupBy("userid").agg(*shared)


def profile_versions(listeners: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """Every version of every profile with the time in which it was valid.

    A listener's raw profile holds until its first change (``valid_from`` and
    ``change_id`` null); a deletion leaves a version without values.
    """
    captured = profile_history(changes).select(
        "userid", "valid_from", "valid_to", "change_id", *[F.when(F.col("op") != "delete", F.col(c)).alias(c) for c in columns]
    )
    first = changes.groupBy("userid").agg(F.min("updated_at").alias("valid_to"))
    raw = shared_profiles(listeners, columns).join(first, "userid", "left").select(
        "userid", F.lit(None).cast("timestamp").alias("valid_from"), "valid_to", F.lit(None).cast("long").alias("change_id"), *columns
    )
    return raw.unionByName(captured)
