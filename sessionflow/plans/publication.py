"""Publishing play log and profiles for outside research, without identities.

Listeners get pseudonyms, and a profile that fewer than five listeners share is
made coarser or left out.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sessionflow.operators.profiles import shared_profiles
from sessionflow.plans.quality_reports import rejection_reason
from sessionflow.session import job_path, use_utc
from sessionflow.sources import tables
from sessionflow.sources.scratch import Scratch
from sessionflow.sources.tsv import read_tsv, write_tsv

FEWEST_SHARING = 5
PUBLIC_PLAYS = StructType([StructField(c, StringType()) for c in ("userid", "timestamp", "artid", "artname", "traid", "traname")])
PUBLIC_PROFILES = StructType([StructField(c, StringType()) for c in ("userid", "gender", "country")])


def _pseudonym(key: bytes):
    """A keyed hash of a listener's id, as digits.

    The key lives in this run's tasks only: neither plans nor files hold it, so
    nobody can compute the pseudonyms later. A task that runs again gives the
    same ones.
    """

    @F.pandas_udf("string")
    def pseudonym(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: f"user_{int.from_bytes(hmac.digest(key, i.encode('utf-8'), hashlib.sha256)[:16])}")

    return pseudonym


def coarser_profiles(profiles: DataFrame, fewest: int = FEWEST_SHARING) -> DataFrame:
    """For each (gender, country) pair, the pair to publish in its place.

    Pairs of fewer than ``fewest`` listeners lose their country; pairs still rarer
    than that lose their gender; pairs that are rare even then are left out. This
    works on one row per pair, not on the listeners.
    """
    pairs = profiles.groupBy("gender", "country").agg(F.count(F.lit(1)).alias("n"))
    first = pairs.withColumn("public_country", F.when(F.col("n") >= fewest, F.col("country")))
    sharing = F.sum("n").over(Window.partitionBy("gender", "public_country"))
    second = first.withColumn("_n", sharing).withColumn("public_gender", F.when(F.col("_n") >= fewest, F.col("gender")))
    left = F.sum("n").over(Window.partitionBy("public_gender", "public_country"))
    return second.withColumn("_n", left).where(F.col("_n") >= fewest).select("gender", "country", "public_gender", "public_country")


def publish_plays(plays: DataFrame, listeners: DataFrame, plays_dir: str, profiles_dir: str, fewest: int = FEWEST_SHARING) -> None:
    """Write the accepted plays and their listeners' profiles as tab-separated text."""
    accepted = plays.where(rejection_reason().isNull())
    known = shared_profiles(listeners, ["gender", "country"])
    scratch = Scratch(plays.sparkSession, "publication")
    people = scratch.keep(accepted.select("userid").distinct().join(known, "userid", "left"))
    public = coarser_profiles(people, fewest).withColumnsRenamed({"gender": "_gender", "country": "_country"})
    same = people["gender"].eqNullSafe(public["_gender"]) & people["country"].eqNullSafe(public["_country"])
    pseudonym = _pseudonym(secrets.token_bytes(32))
    published = people.join(public, same).select(
        pseudonym("userid").alias("userid"), F.col("public_gender").alias("gender"), F.col("public_country").alias("country")
    )
    write_tsv(published, profiles_dir)
    # Only profiles without gender and country can still be too rare, so fewer than
    # ``fewest`` listeners are left out, and the plays need no shuffle.
    left_out = people.join(public, same, "left_anti").select("userid")
    mine = accepted.join(F.broadcast(left_out), "userid", "left_anti")
    write_tsv(mine.select(pseudonym("userid").alias("userid"), "timestamp", "artid", "artname", "traid", "traname"), plays_dir)


def publish_anonymous_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the play log into a new folder; return what it holds per listener."""
    use_utc(spark)
    out = job_path(spark, data_dir, "published", uuid.uuid4().hex)
    plays_dir, profiles_dir = f"{out}/plays", f"{out}/profiles"
    publish_plays(tables.read_plays(spark, data_dir), tables.read_listeners(spark, data_dir), plays_dir, profiles_dir)
    counts = read_tsv(spark, plays_dir, PUBLIC_PLAYS).groupBy("userid").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("traid").alias("tracks")
    )
    profiles = read_tsv(spark, profiles_dir, PUBLIC_PROFILES)
    return profiles.join(counts, "userid").select(F.col("userid").alias("listener"), "gender", "country", "plays", "tracks")
