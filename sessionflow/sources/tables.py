"""Parquet readers for the input tables, each with a declared schema.

A declared schema also prunes: the scan reads only the named columns.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sessionflow import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def _read(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw play log, all seven columns."""
    return _read(spark, data_dir, "plays", schemas.RAW_PLAYS)


def read_late_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second delivery of plays, same layout as the play log."""
    return _read(spark, data_dir, "late_plays", schemas.RAW_PLAYS)


def read_play_keys(spark: SparkSession, data_dir: str, name: str = "plays") -> DataFrame:
    """The four text columns the session jobs use: userid, timestamp, traid, traname."""
    return _read(spark, data_dir, name, schemas.RAW_PLAY_KEYS)


def read_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listener profiles."""
    return _read(spark, data_dir, "listeners", schemas.RAW_LISTENERS)


def read_profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two text columns the session jobs use from the profiles: userid, country."""
    return _read(spark, data_dir, "listeners", schemas.RAW_LISTENER_KEYS)


def read_profile_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile change feed."""
    return _read(spark, data_dir, "profile_updates", schemas.PROFILE_UPDATES)
