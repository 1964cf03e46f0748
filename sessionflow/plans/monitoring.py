"""Daily metrics of the arriving play log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.functions.time import parse_play_time, utc_date
from sessionflow.operators import deliveries as D
from sessionflow.plans.quality_reports import rejection_reason
from sessionflow.session import job_path, use_utc
from sessionflow.sources import store, tables

BASE_DAYS = 28
_LATE_MICROS = 86_400 * 1_000_000


def arrival_metrics(plays: DataFrame) -> DataFrame:
    """Per UTC day of arrival: rows, rejected rows, re-sent rows and late rows,
    with a warning for few rows or many rejected ones.

    A day is compared with the 28 days before it: ``low_volume`` if it has less
    than half their median, ``high_rejects`` if its share of rejected rows is more
    than double theirs. Days without arrivals count as days with no rows. The
    windows run over one row per day, after all counting is done.
    """
    late = F.unix_micros("received_at") - F.unix_micros(parse_play_time("timestamp")) > _LATE_MICROS
    day = utc_date("received_at").alias("arrival_date")
    rows = plays.groupBy(day).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(rejection_reason().isNotNull()).alias("rejected"),
        F.count_if(late).alias("late"),
    )
    firsts = D.dedupe_plays(plays).groupBy(day).agg(F.count(F.lit(1)).alias("firsts"))
    span = rows.agg(F.min("arrival_date").alias("a"), F.max("arrival_date").alias("b"))
    days = span.select(F.explode(F.sequence("a", "b")).alias("arrival_date"))
    daily = days.join(rows, "arrival_date", "left").join(firsts, "arrival_date", "left").na.fill(0)

    base = Window.orderBy("arrival_date").rowsBetween(-BASE_DAYS, -1)
    known = F.count(F.lit(1)).over(base) == BASE_DAYS
    usual_rejects = F.try_divide(F.sum("rejected").over(base), F.sum("plays").over(base))
    return daily.select(
        "arrival_date",
        "plays",
        "rejected",
        (F.col("plays") - F.col("firsts")).alias("resent"),
        "late",
        F.when(known, F.percentile("plays", F.lit(0.5)).over(base)).alias("usual_plays"),
        F.when(known, usual_rejects).alias("_usual_rejects"),
    ).select(
        "arrival_date", "plays", "rejected", "resent", "late", "usual_plays",
        (F.col("plays") < F.col("usual_plays") / 2).alias("low_volume"),
        (F.try_divide("rejected", "plays") > 2 * F.col("_usual_rejects")).alias("high_rejects"),
    )


def monitor_play_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The play log's daily arrival metrics, stored as a new version of their table."""
    use_utc(spark)
    metrics = arrival_metrics(tables.read_plays(spark, data_dir))
    path = store.write_snapshot(metrics, job_path(spark, data_dir, "tables", "arrival_metrics"))
    return spark.read.schema(metrics.schema).parquet(path)
