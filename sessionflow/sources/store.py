"""Stored tables that jobs update between runs.

A stored table is a folder of named parts. Each write of a part goes to a new
attempt folder ``<table>/<part>/<stamp>-<token>``; the attempt becomes visible
only once Spark's job commit has written its ``_SUCCESS`` marker, and readers
take the newest committed attempt of every part. A write that stops half way
therefore never shows, a rerun simply commits a newer attempt, and nothing is
deleted. Old attempts are left for a retention job to remove.

* Replacing a whole table: one part (``snapshot``) rewritten per run.
* Appending deliveries: one part per delivery; rewriting a delivery's part is
  idempotent because its content is computed from the other parts only.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted (none when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether the write of the folder ``path`` has finished."""
    fs, hpath = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    return fs.exists(hpath)


def part_attempts(spark: SparkSession, table_dir: str, part: str) -> list[str]:
    """Committed attempt folders of one part, oldest first."""
    base = f"{table_dir.rstrip('/')}/{part}"
    return [f"{base}/{a}" for a in subfolders(spark, base) if is_committed(spark, f"{base}/{a}")]


def committed_parts(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """Newest committed attempt folder of every part of a stored table."""
    out = {}
    for part in subfolders(spark, table_dir):
        attempts = part_attempts(spark, table_dir, part)
        if attempts:
            out[part] = attempts[-1]
    return out


def new_version() -> str:
    """A folder name of its own that sorts by time."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def write_part(df: DataFrame, table_dir: str, part: str) -> str:
    """Write ``df`` as a new attempt of ``part`` and return its folder."""
    path = f"{table_dir.rstrip('/')}/{part}/{new_version()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_parts(spark: SparkSession, table_dir: str, schema: StructType, parts: list[str] | None = None, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Union of the newest committed attempts of the chosen parts (all by default)."""
    found = committed_parts(spark, table_dir)
    names = [p for p in (parts if parts is not None else sorted(found)) if p in found and p not in exclude]
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[found[p] for p in names])


def has_part(spark: SparkSession, table_dir: str, part: str) -> bool:
    return bool(part_attempts(spark, table_dir, part))


SNAPSHOT = "snapshot"


def write_snapshot(df: DataFrame, table_dir: str) -> str:
    """Replace a whole stored table by a new committed snapshot."""
    return write_part(df, table_dir, SNAPSHOT)


def read_snapshot(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The newest committed snapshot (empty when none exists)."""
    return read_parts(spark, table_dir, schema, parts=[SNAPSHOT])
