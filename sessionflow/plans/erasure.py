"""Erasing what is stored about listeners who deleted their profile."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.operators.profiles import latest_changes
from sessionflow.session import job_path
from sessionflow.sources import buckets, store, tables
from sessionflow.sources.scratch import Scratch

# Columns that name the listener of a row in stored tables.
LISTENER_COLUMNS = ("userid", "user_id")
PROFILE_VALUES = ("gender", "age", "country")


def deleted_listeners(changes: DataFrame) -> DataFrame:
    """Listeners whose latest change is a deletion, without outer spaces."""
    latest = latest_changes(changes.withColumn("userid", F.trim("userid")))
    return latest.where(F.col("op") == "delete").select("userid")


def _of_listeners(rows: DataFrame, listeners: DataFrame, key: str, how: str) -> DataFrame:
    gone = listeners.select(F.col("userid").alias("_gone"))
    return rows.join(gone, F.trim(rows[key]) == gone["_gone"], how)


def without_listeners(rows: DataFrame, listeners: DataFrame, key: str = "userid") -> DataFrame:
    """Rows of everybody else; rows without a listener belong to nobody and stay.

    In tables of profile changes (with the column ``op``) the deletions stay, without
    profile values: they keep an older change that arrives later from bringing the
    profile back.
    """
    others = _of_listeners(rows, listeners, key, "left_anti")
    if "op" not in rows.columns:
        return others
    deletions = _of_listeners(rows, listeners, key, "left_semi").where("op = 'delete'")
    emptied = [F.lit(None).cast(f.dataType).alias(f.name) if f.name in PROFILE_VALUES else f.name for f in rows.schema]
    return others.unionByName(deletions.select(*emptied))


def _to_erase(rows: DataFrame, listeners: DataFrame, key: str) -> DataFrame:
    """The rows that :func:`without_listeners` leaves out or empties."""
    held = _of_listeners(rows, listeners, key, "left_semi")
    if "op" not in rows.columns:
        return held
    filled = [F.col(c).isNotNull() for c in PROFILE_VALUES if c in rows.columns]
    return held.where(reduce(Column.__or__, filled, ~F.col("op").eqNullSafe("delete")))


def erase_from_stored_tables(spark: SparkSession, folder: str, listeners: DataFrame) -> list[str]:
    """Remove ``listeners`` from every stored table in ``folder``; return the names
    of the tables that held any of them.

    Only the parts and buckets that hold such rows are rewritten. Earlier versions of
    them still hold the rows until a retention job removes their folders, which
    :func:`superseded_folders` lists.
    """
    held = []
    for name in store.subfolders(spark, folder):
        table_dir = f"{folder.rstrip('/')}/{name}"
        bucketed = buckets.exists(spark, table_dir)
        parts = {"": ""} if bucketed else store.committed_parts(spark, table_dir)
        for part, path in parts.items():
            rows = buckets.read(spark, table_dir, buckets.stored_schema(spark, table_dir)) if bucketed else spark.read.parquet(path)
            key = next((c for c in LISTENER_COLUMNS if c in rows.columns), None)
            if key is None:
                continue
            found = _to_erase(rows, listeners, key).select(key)
            if found.isEmpty():
                continue
            held.append(name)
            if bucketed:
                buckets.update(spark, table_dir, rows.schema, key, found, lambda stored, key=key: without_listeners(stored, listeners, key))
            else:
                store.write_part(without_listeners(rows, listeners, key), table_dir, part)
    return sorted(set(held))


def superseded_folders(spark: SparkSession, folder: str) -> list[str]:
    """Folders under the stored tables in ``folder`` that no later reader opens.

    A retention job removes them once no running job reads them any more.
    """
    old = []
    for name in store.subfolders(spark, folder):
        table_dir = f"{folder.rstrip('/')}/{name}"
        if buckets.exists(spark, table_dir):
            old += buckets.superseded(spark, table_dir)
        else:
            for part in store.committed_parts(spark, table_dir):
                old += store.part_attempts(spark, table_dir, part)[:-1]
    return old


# Written last: a folder of input tables that has it is complete.
_LAST_TABLE = "profile_updates"


def clean_tables(spark: SparkSession, data_dir: str) -> str | None:
    """The newest complete copy of the tables in ``data_dir`` without deleted
    listeners, a folder that every job can read (None before the first erasure)."""
    root = job_path(spark, data_dir, "without_deleted_listeners")
    copies = [f"{root}/{version}" for version in store.subfolders(spark, root)]
    complete = [c for c in copies if store.is_committed(spark, tables.table_path(c, _LAST_TABLE))]
    return complete[-1] if complete else None


def erase_deleted_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase listeners who deleted their profile; return how many rows each had.

    The delivered tables are written anew without them, as a folder that every job of
    this library can read (:func:`clean_tables` names it), and the tables that other
    jobs stored from the same deliveries lose their rows. A run that stops half way is
    mended by the next, since each table changes as a whole.
    """
    deleted = Scratch(spark, "deleted-listeners").keep(deleted_listeners(tables.read_profile_updates(spark, data_dir)))
    delivered = {
        "profiles": ("listeners", tables.read_listeners(spark, data_dir)),
        "plays": ("plays", tables.read_plays(spark, data_dir)),
        "late_plays": ("late_plays", tables.read_late_plays(spark, data_dir)),
    }
    clean = f"{job_path(spark, data_dir, 'without_deleted_listeners')}/{store.new_version()}"
    for name, rows in delivered.values():
        without_listeners(rows, deleted).write.parquet(tables.table_path(clean, name))
    without_listeners(tables.read_profile_updates(spark, data_dir), deleted).write.parquet(tables.table_path(clean, _LAST_TABLE))
    erase_from_stored_tables(spark, job_path(spark, data_dir, "tables"), deleted)

    def counted(column: str, rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.trim("userid").alias("userid")).agg(F.count(F.lit(1)).alias(column))

    counts = [counted(column, rows) for column, (_, rows) in delivered.items()]
    return reduce(lambda report, c: report.join(c, "userid", "left"), counts, deleted).na.fill(0, list(delivered))
