"""Jobs over the listener profiles and their change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators import profiles as P
from sessionflow.session import job_path
from sessionflow.sources import buckets, store, tables


def stored_profiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current profiles of a stored table."""
    return P.current_profiles(buckets.read(spark, table_dir, P.STATE_SCHEMA))


def merge_profile_changes(spark: SparkSession, base_profiles: DataFrame, changes: DataFrame, table_dir: str) -> DataFrame:
    """Merge a batch of changes into the stored profile table; return its profiles.

    The table starts as the distinct raw profiles and is bucketed by listener, so a
    merge rewrites only the buckets of the listeners in the batch. Batches may come in
    any order, and a rerun changes nothing.
    """
    merged = lambda stored: P.merge_changes(stored, changes)
    if buckets.exists(spark, table_dir):
        buckets.update(spark, table_dir, P.STATE_SCHEMA, "userid", changes, merged)
    else:
        size = buckets.buckets_for(base_profiles.count())
        buckets.create(spark, merged(P.initial_state(base_profiles)), table_dir, "userid", size)
    return stored_profiles(spark, table_dir)


def apply_profile_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listener profiles after the whole change feed."""
    return merge_profile_changes(
        spark,
        tables.read_listeners(spark, data_dir),
        tables.read_profile_updates(spark, data_dir),
        job_path(spark, data_dir, "tables", "profiles"),
    )


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of every profile version; stored as the history table."""
    hist = P.profile_history(tables.read_profile_updates(spark, data_dir))
    path = store.write_snapshot(hist, job_path(spark, data_dir, "tables", "profile_history"))
    return spark.read.parquet(path)
