"""Data-quality reports and the raw-data triage reports.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sessionflow import schemas
from sessionflow.functions.text import SINGLE_LINE_PATTERN
from sessionflow.functions.time import parse_play_time
from sessionflow.operators import prepare
from sessionflow.operators import quality as Q
from sessionflow.plans import flagship
from sessionflow.session import use_utc, job_path
from sessionflow.sources import tables

PLAY_COLUMNS = ["userid", "timestamp", "artid", "artname", "traid", "traname", "received_at"]
QUARANTINE = StructType([*schemas.RAW_PLAYS.fields, StructField("reason", StringType())])


def raw_input_report(raw_plays: DataFrame, raw_profiles: DataFrame) -> DataFrame:
    """Ten rule rows: eight on the typed plays, two on the profiles."""
    plays = prepare.normalize_plays(raw_plays)
    profiles = prepare.normalize_profiles(raw_profiles)
    return Q.union_reports(Q.report(plays, "plays", Q.play_rules()), Q.report(profiles, "profiles", Q.profile_rules()))


def validate_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the typed plays and the profiles; write nothing."""
    use_utc(spark)
    return raw_input_report(tables.read_play_keys(spark, data_dir), tables.read_profile_keys(spark, data_dir))


def validate_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the flagship's top songs against the result rules."""
    use_utc(spark)
    top = flagship.top_songs_of(tables.read_play_keys(spark, data_dir), tables.read_profile_keys(spark, data_dir))
    return Q.report(top, "top_songs", Q.top_song_rules(flagship.N_SONGS))


def unparsable_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null raw time values that fail the strict format, with counts."""
    raw = tables.read_play_keys(spark, data_dir)
    bad = raw.where(F.col("timestamp").isNotNull() & parse_play_time("timestamp").isNull())
    return bad.groupBy(F.col("timestamp").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))


def rejection_reason():
    """The first rule a raw play row fails, or null when it is accepted."""
    start = parse_play_time("timestamp")
    lo = F.timestamp_seconds(F.lit(int(Q.EARLIEST_PLAY.timestamp())))
    hi = F.timestamp_seconds(F.lit(int(Q.LATEST_PLAY.timestamp())))
    name_len = F.length("traname")
    return (
        F.when(F.col("userid").isNull(), "null_user")
        .when(start.isNull(), "bad_timestamp")
        .when((start < lo) | (start > hi), "out_of_range")
        .when(F.col("traid").isNull(), "null_track")
        .when(~F.col("traid").rlike(SINGLE_LINE_PATTERN), "bad_track_id")
        .when(F.col("traname").isNull() | (name_len < 1) | (name_len > Q.MAX_NAME_LENGTH), "bad_track_name")
    )


def triage_plays(raw: DataFrame, clean_dir: str, quarantine_dir: str) -> None:
    """Write every raw row exactly once: accepted rows as typed plays to
    ``clean_dir``, rejected rows with their reason to ``quarantine_dir``."""
    tagged = raw.withColumn("reason", rejection_reason())
    prepare.normalize_plays(tagged.where(F.col("reason").isNull())).write.mode("overwrite").parquet(clean_dir)
    tagged.where(F.col("reason").isNotNull()).select(*PLAY_COLUMNS, "reason").write.mode("overwrite").parquet(quarantine_dir)


def quarantine_bad_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the log into a table of accepted plays and a quarantine; return the
    quarantine, which is empty when every row is accepted."""
    use_utc(spark)
    clean, rejected = (job_path(spark, data_dir, "tables", name) for name in ("clean_plays", "quarantined_plays"))
    triage_plays(tables.read_plays(spark, data_dir), clean, rejected)
    return spark.read.schema(QUARANTINE).parquet(rejected)


def track_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track ids seen under two or more names, with the names and all their plays."""
    raw = tables.read_play_keys(spark, data_dir).where(F.col("traid").isNotNull())
    per_id = raw.groupBy("traid").agg(
        F.array_sort(F.collect_set("traname")).alias("names"), F.count(F.lit(1)).alias("plays")
    )
    return per_id.where(F.size("names") >= 2)


def listeners_without_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners with plays but no profile row (exact id match)."""
    raw = tables.read_play_keys(spark, data_dir).where(F.col("userid").isNotNull())
    counts = raw.groupBy("userid").agg(F.count(F.lit(1)).alias("plays"))
    known = tables.read_profile_keys(spark, data_dir).select("userid")
    return counts.join(known, "userid", "left_anti")


def conflicting_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners with two or more differing profile versions."""
    listeners = tables.read_listeners(spark, data_dir)
    versions = listeners.groupBy("userid", "gender", "age", "country", "registered").agg(F.count(F.lit(1)).alias("n"))
    per_user = versions.groupBy("userid").agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return per_user.where(F.col("versions") >= 2)


def duplicate_play_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener: rows, exact repeats and re-sent copies."""
    raw = tables.read_plays(spark, data_dir)
    six = [c for c in PLAY_COLUMNS if c != "received_at"]
    exact = raw.groupBy(*PLAY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    plays = exact.groupBy(*six).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("d7"))
    per_user = plays.groupBy("userid").agg(
        F.sum("n").cast("long").alias("rows"), F.sum("d7").cast("long").alias("d7"), F.count(F.lit(1)).alias("d6")
    )
    return per_user.select(
        "userid",
        "rows",
        (F.col("rows") - F.col("d7")).alias("exact_repeats"),
        (F.col("d7") - F.col("d6")).alias("resends"),
    )

