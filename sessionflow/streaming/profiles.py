"""The profile change feed applied as a stream: each micro-batch is merged into
the stored profile table like a batch of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow import schemas
from sessionflow.plans.profiles import merge_profile_changes, stored_profiles
from sessionflow.streaming.common import file_stream, run_available


def profile_upserts_stream(spark: SparkSession, listeners: DataFrame, source_dir: str, table_dir: str, checkpoint: str, trigger: dict | None = None):
    """Merge each micro-batch of the change feed into the stored profile table."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_profile_changes(spark, listeners, batch, table_dir)

    changes = file_stream(spark, source_dir, schemas.PROFILE_UPDATES)
    return (
        changes.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def stream_profile_upserts(spark: SparkSession, listeners: DataFrame, source_dir: str, work_dir: str) -> DataFrame:
    run_available(profile_upserts_stream(spark, listeners, source_dir, f"{work_dir}/table", f"{work_dir}/checkpoint"))
    return stored_profiles(spark, f"{work_dir}/table")
