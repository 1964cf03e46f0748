"""Loading raw tab-separated deliveries into tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow import schemas
from sessionflow.sources import store
from sessionflow.sources.tsv import read_raw_tsv


def load_deliveries(spark: SparkSession, deliveries: dict[str, str], listeners: str, plays_table: str, profiles_table: str) -> DataFrame:
    """Load play files and listener profiles, columns matched by header name.

    ``deliveries`` maps each delivery's name to its folder of play files. All
    headers are checked before anything is written. Returns the loaded plays,
    text as delivered, each row with the name of its ``delivery``.
    """
    columns = schemas.RAW_PLAYS_TEXT.fieldNames()
    parts = [read_raw_tsv(spark, path, columns).select(F.lit(name).alias("delivery"), *columns) for name, path in deliveries.items()]
    profiles = read_raw_tsv(spark, listeners, schemas.RAW_LISTENERS.fieldNames())
    store.write_snapshot(profiles, profiles_table)
    path = store.write_snapshot(reduce(DataFrame.unionByName, parts), plays_table)
    return spark.read.parquet(path)
