"""Dividing subscriptions among artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.functions.time import parse_play_time, utc_month
from sessionflow.operators import deliveries as D
from sessionflow.plans.quality_reports import rejection_reason
from sessionflow.session import use_utc
from sessionflow.sources import tables

# A play earns its artist money even if its track is unknown or badly named.
_UNPAID = ["null_user", "bad_timestamp", "out_of_range"]


def artist_payouts(plays: DataFrame) -> DataFrame:
    """Per month and artist: plays, listeners and units of subscription.

    A listener pays one unit in each month with a play, shared among the artists
    in proportion to the plays. ``first_units`` is the statement made at the
    month's end, from the plays received by then; ``units`` restates it with the
    plays that came later.

    Plays are first counted per month, listener and artist, so a listener's
    total is taken over artists, not over plays.
    """
    used = plays.where(~F.coalesce(rejection_reason(), F.lit("")).isin(_UNPAID))
    month = utc_month(parse_play_time("timestamp"))
    in_time = F.col("received_at") < F.add_months("month", 1).cast("timestamp")
    counts = (
        D.dedupe_plays(used)
        .withColumn("month", month)
        .groupBy("month", "userid", "artname")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_if(in_time).alias("first_plays"))
    )
    listener = Window.partitionBy("month", "userid")
    shares = counts.select(
        "month",
        "artname",
        "plays",
        (F.col("plays") / F.sum("plays").over(listener)).alias("share"),
        F.try_divide("first_plays", F.sum("first_plays").over(listener)).alias("first_share"),
    )
    return shares.groupBy("month", "artname").agg(
        F.sum("plays").alias("plays"),
        F.count(F.lit(1)).alias("listeners"),
        F.coalesce(F.sum("first_share"), F.lit(0.0)).alias("first_units"),
        F.sum("share").alias("units"),
    )


def monthly_artist_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's subscriptions divided among artists, late plays included."""
    use_utc(spark)
    return artist_payouts(tables.read_plays(spark, data_dir).unionByName(tables.read_late_plays(spark, data_dir)))
