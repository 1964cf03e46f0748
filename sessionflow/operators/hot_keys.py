"""Cut the rows of keys that hold very many of them into chunks of time.

Some key (a listener, or the missing one) may hold a large share of a table,
more than one task can sort. Its rows are counted per hour, and consecutive
hours are put together into chunks of about the wanted number of rows. An hour
with more rows than that is cut by the second, so stray times far from the rest
don't matter: a chunk exceeds its target by less than an hour's rows, or is one
second.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.sources.scratch import Scratch

_HOUR = 3600
# Chunk numbers leave room for the seconds of an hour.
_STEP = 4096
# Rows that one task sorts or groups, about.
TASK_ROWS = 500_000
_TASKS_PER_CHUNK = 4


def _shuffle_tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal a table of about ``rows`` rows by ``keys`` if it has more than the session's
    shuffle tasks should take; Spark deals smaller ones where it needs to."""
    tasks = math.ceil(rows / TASK_ROWS)
    return df.repartition(tasks, *keys) if tasks > _shuffle_tasks(df) else df


def _spread(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Deal rows to at least ``tasks`` tasks, which stay apart.

    Plays compress to few bytes, so adaptive execution, which looks at bytes, would
    give a task over a million of them; it leaves a given number of tasks.
    """
    return df.repartition(max(tasks, _shuffle_tasks(df)), *keys)


def split_hot_keys(
    df: DataFrame, key: str, seconds: Column, hot_rows: int, chunk_rows: int, parts: dict[str, Column] | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ordinary keys, and those of keys with more than ``hot_rows``
    rows with a number ``_chunk`` that grows with ``seconds``; None where there
    are no such keys. Rows without a time come with the first chunk.

    Hot rows are dealt to tasks by key and ``_chunk``, or by the columns ``parts``,
    which are added to them and may be made from ``_chunk``.

    The hot keys are listed by the driver: each has more than ``hot_rows`` rows, so
    there are at most ``rows / hot_rows`` of them. The other rows are dealt by key if
    they are more than one task should sort.
    """
    spark = df.sparkSession
    counts = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    rows, keys = counts.agg(F.sum("_n"), F.collect_list(F.when(F.col("_n") > hot_rows, F.struct("_key", "_n")))).first()
    tasks = math.ceil((rows or 0) / TASK_ROWS)
    if not keys:
        return _spread(df, tasks, key) if tasks > 1 else df, None
    chunks = sum(math.ceil(k["_n"] / chunk_rows) for k in keys)
    hot = F.broadcast(spark.createDataFrame([(k["_key"],) for k in keys], counts.select("_key").schema))
    known = df[key].eqNullSafe(hot["_key"])
    mine = df.join(hot, known, "left_semi").withColumn("_hour", F.coalesce(F.floor(seconds / _HOUR), F.lit(-(1 << 40))))
    before = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = mine.groupBy(F.col(key).alias("_key"), "_hour").agg(F.count(F.lit(1)).alias("_n"))
    number = F.floor(F.coalesce(F.sum("_n").over(before), F.lit(0)) / chunk_rows)
    numbers = Scratch(spark, "hot-keys").keep(hours.select("_key", F.col("_hour").alias("_at"), number.alias("_number"), (F.col("_n") > chunk_rows).alias("_full")))
    second = F.when(F.col("_full") & seconds.isNotNull(), seconds - F.col("_hour") * _HOUR + 1).otherwise(0)
    chunked = mine.join(numbers, mine[key].eqNullSafe(numbers["_key"]) & (F.col("_hour") == F.col("_at")))
    chunked = chunked.select(*df.columns, (F.col("_number") * _STEP + second).alias("_chunk")).withColumns(parts or {})
    # There are more tasks than chunks, since the hash of their keys puts some together.
    chunked = _spread(chunked, _TASKS_PER_CHUNK * chunks, *(parts or [key, "_chunk"]))
    ordinary = df.join(hot, known, "left_anti")
    return _spread(ordinary, tasks, key) if tasks > 1 else ordinary, chunked
