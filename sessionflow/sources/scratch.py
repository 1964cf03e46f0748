"""Tables written between the steps of one job.

A job that uses an intermediate result several times, or that iterates, writes
it once as Parquet under the shared work folder and reads it back. Unlike a
cached or local checkpoint copy, such a table survives the loss of any
executor, cuts the lineage, and gives every later use the very same rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sessionflow.session import work_path

# Folders made by this process and not yet removed, one list per open `removed_after`.
_made: list[list[tuple[SparkSession, str]]] = []


def _remove(spark: SparkSession, path: str) -> None:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


@contextmanager
def removed_after() -> Iterator[None]:
    """Remove the intermediate tables that jobs make inside a ``with`` block.

    A job's result is read from them, so write it within the block::

        with removed_after():
            report(spark, folder).write.parquet(out)
    """
    _made.append([])
    try:
        yield
    finally:
        for spark, path in _made.pop():
            _remove(spark, path)


def held(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and held by the driver. Only for tables with a
    small bound on their rows, such as the first ``n`` of an order."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


# Parquet looks at the size of what it has gathered every hundred rows only, and a
# reader unpacks up to 4096 rows of a row group at once. For rows of megabytes both
# would take gigabytes, so their size is looked at after every row.
_LARGE_ROWS = {"parquet.block.size": 1 << 25, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}


class Scratch:
    """Intermediate tables of one job, each in a new folder of its own."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._root = work_path(spark, "sessionflow", "scratch", f"{job}-{uuid.uuid4().hex}")
        self._made = 0
        if _made:
            _made[-1].append((spark, self._root))

    def write(self, df: DataFrame, large_rows: bool = False) -> tuple[DataFrame, str]:
        """Write ``df`` and return the stored table with its folder. ``large_rows`` says
        that single rows may take megabytes."""
        self._made += 1
        path = f"{self._root}/{self._made}"
        df.write.options(**_LARGE_ROWS if large_rows else {}).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path), path

    def keep(self, df: DataFrame, large_rows: bool = False) -> DataFrame:
        """Write ``df`` and return the stored table."""
        return self.write(df, large_rows)[0]

    def drop(self, path: str) -> None:
        """Remove a folder that :meth:`write` of this object returned."""
        if not path.startswith(self._root + "/"):
            raise ValueError(f"not a folder of this job: {path}")
        _remove(self._spark, path)
