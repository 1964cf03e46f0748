"""Stored tables in buckets, for updates that touch few keys.

Rows are divided by a hash of one key column. An update reads and writes only the
buckets that hold its keys; the others keep their files. The list of buckets, a small
stored table of its own, names the version of each and is replaced last, so an update
that stops half way never shows and readers always see whole updates. One job at a
time may update a table. Earlier versions stay for a retention job to remove.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from sessionflow.sources import store

# A bucket is written by one task, so its rows must fit one.
ROWS_PER_BUCKET = 1_000_000
LEAST_BUCKETS = 16

_LIST = StructType([StructField("bucket", IntegerType()), StructField("version", StringType())])


def buckets_for(rows: int) -> int:
    """How many buckets a table that starts from ``rows`` rows gets."""
    return max(LEAST_BUCKETS, -(-rows // ROWS_PER_BUCKET))


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def versions(spark: SparkSession, table_dir: str) -> dict[int, str | None]:
    """The version that each bucket was last written in (None: it has no rows)."""
    listed = store.read_snapshot(spark, f"{table_dir}/buckets", _LIST)
    return {row.bucket: row.version for row in listed.collect()}


def exists(spark: SparkSession, table_dir: str) -> bool:
    return store.has_part(spark, f"{table_dir}/buckets", store.SNAPSHOT)


def _folder(table_dir: str, version: str, bucket: int) -> str:
    return f"{table_dir}/rows/{version}/_bucket={bucket}"


def _read(spark: SparkSession, table_dir: str, schema: StructType, chosen: dict[int, str | None]) -> DataFrame:
    folders = [_folder(table_dir, version, b) for b, version in chosen.items() if version]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """All rows of the table (none when it does not exist)."""
    return _read(spark, table_dir, schema, versions(spark, table_dir))


def stored_schema(spark: SparkSession, table_dir: str) -> StructType:
    """The schema that the rows were written with (no columns when there are none)."""
    for bucket, version in versions(spark, table_dir).items():
        if version:
            return spark.read.parquet(_folder(table_dir, version, bucket)).schema
    return StructType([])


def superseded(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of earlier versions, which no new reader opens."""
    used = {b: version for b, version in versions(spark, table_dir).items() if version}
    current = {_folder(table_dir, version, b) for b, version in used.items()}
    newest = max(used.values(), default="")
    old = []
    for version in store.subfolders(spark, f"{table_dir}/rows"):
        # A newer folder than any in use belongs to an update under way.
        if version <= newest:
            stored = [f"{table_dir}/rows/{version}/{b}" for b in store.subfolders(spark, f"{table_dir}/rows/{version}")]
            old += [folder for folder in stored if folder not in current]
    return old + store.part_attempts(spark, f"{table_dir}/buckets", store.SNAPSHOT)[:-1]


def read_keys(spark: SparkSession, table_dir: str, schema: StructType, key: str, keys: DataFrame) -> DataFrame:
    """The rows of the buckets that hold ``keys``, a table with the column ``key``."""
    known = versions(spark, table_dir)
    return _read(spark, table_dir, schema, {b: known[b] for b in _touched(keys, key, len(known))})


def _touched(keys: DataFrame, key: str, buckets: int) -> list[int]:
    # At most one row per bucket reaches the driver.
    return [row.b for row in keys.select(_bucket(key, buckets).alias("b")).distinct().collect()] if buckets else []


def _write(spark: SparkSession, rows: DataFrame, table_dir: str, key: str, known: dict[int, str | None], touched: list[int]) -> None:
    version = store.new_version()
    folder = f"{table_dir}/rows/{version}"
    rows.withColumn("_bucket", _bucket(key, len(known))).repartition("_bucket").write.partitionBy("_bucket").parquet(folder)
    filled = set(store.subfolders(spark, folder))
    written = {b: version if f"_bucket={b}" in filled else None for b in touched}
    listed = spark.createDataFrame(sorted((known | written).items()), _LIST).coalesce(1)
    store.write_snapshot(listed, f"{table_dir}/buckets")


def create(spark: SparkSession, rows: DataFrame, table_dir: str, key: str, buckets: int) -> None:
    """Store ``rows`` as a new table, or in place of all rows of an existing one."""
    _write(spark, rows, table_dir, key, dict.fromkeys(range(buckets)), list(range(buckets)))


def update(spark: SparkSession, table_dir: str, schema: StructType, key: str, keys: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the buckets that hold ``keys`` by what ``change`` makes of their rows.

    ``change`` gets all rows of these buckets and may alter, add or leave out rows of
    the given keys only.
    """
    known = versions(spark, table_dir)
    touched = _touched(keys, key, len(known))
    if touched:
        current = _read(spark, table_dir, schema, {b: known[b] for b in touched})
        _write(spark, change(current), table_dir, key, known, touched)
