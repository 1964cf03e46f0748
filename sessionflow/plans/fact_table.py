"""The reporting table: each play once, with the listener's profile of that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.time import parse_play_time
from sessionflow.operators import deliveries as D
from sessionflow.operators import profiles as P
from sessionflow.plans.quality_reports import rejection_reason
from sessionflow.session import job_path, use_utc
from sessionflow.sources import store, tables

PROFILE = ["gender", "age", "country"]


def play_facts(plays: DataFrame, listeners: DataFrame, changes: DataFrame) -> DataFrame:
    """Accepted plays, repeats and re-sent copies counted once, each with the
    profile that was valid when it started and the change that made it.

    The versions of a listener's profile don't overlap, so a play meets at most
    one of them. Plays without a known profile keep nulls.
    """
    facts = D.dedupe_plays(plays.where(rejection_reason().isNull())).select(
        "userid", parse_play_time("timestamp").alias("start_time"), "artid", "artname", "traid", "traname", "received_at"
    )
    versions = P.profile_versions(listeners, changes, PROFILE).withColumnRenamed("userid", "_owner")
    valid = (
        (F.col("userid") == F.col("_owner"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("start_time")))
        & (F.col("valid_to").isNull() | (F.col("start_time") < F.col("valid_to")))
    )
    return facts.join(versions, valid, "left").select(*facts.columns, "change_id", *PROFILE)


def build_play_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both deliveries as one reporting table, stored as a new version."""
    use_utc(spark)
    plays = tables.read_plays(spark, data_dir).unionByName(tables.read_late_plays(spark, data_dir))
    facts = play_facts(plays, tables.read_listeners(spark, data_dir), tables.read_profile_updates(spark, data_dir))
    path = store.write_snapshot(facts, job_path(spark, data_dir, "tables", "play_facts"))
    return spark.read.schema(facts.schema).parquet(path)
