"""Sources, sinks and drivers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sessionflow import schemas
from sessionflow.sources import store


def file_stream(spark: SparkSession, source_dir: str, schema: StructType, max_files_per_trigger: int = 1) -> DataFrame:
    """Read a folder of Parquet files as a stream, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )


def play_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The play log as a stream in arrival order."""
    return file_stream(spark, source_dir, schemas.RAW_PLAYS, max_files_per_trigger)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def batch_part(epoch_id: int) -> str:
    return f"batch={epoch_id:012d}"


def part_writer(table_dir: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function committing each micro-batch as its own part.

    A replayed batch (same ``epoch_id``) commits a newer attempt of the same
    part, which replaces the earlier one for readers.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        out = transform(batch, epoch_id) if transform else batch
        store.write_part(out.withColumn("_batch", F.lit(epoch_id).cast("long")), table_dir, batch_part(epoch_id))

    return write


def _with_batch(schema: StructType) -> StructType:
    return StructType(schema.fields + [schemas.T.StructField("_batch", schemas.T.LongType())])


def _latest(parts: DataFrame, schema: StructType, keys: list[str]) -> DataFrame:
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = parts.groupBy(*keys).agg(F.max(F.struct("_batch", *values)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], F.col("_v._batch").alias("_batch"))


def _readable_parts(spark: SparkSession, table_dir: str, before: int | None) -> list[str]:
    """The newest compaction and the batch parts written after it, of batches
    ``before`` the given one only."""
    numbers = {p: int(p.split("=")[1]) for p in store.committed_parts(spark, table_dir)}
    known = {p: n for p, n in numbers.items() if before is None or n < before}
    compactions = sorted(p for p in known if p.startswith("compacted="))
    upto = known[compactions[-1]] if compactions else -1
    return compactions[-1:] + sorted(p for p, n in known.items() if p.startswith("batch=") and n > upto)


def latest_per_key(spark: SparkSession, table_dir: str, schema: StructType, keys: list[str], before: int | None = None) -> DataFrame:
    """For a table of per-batch updates, the newest value of every key, as it was
    ``before`` a batch if one is given.

    Reads the newest compaction (if any) and only the batches after it.
    """
    parts = store.read_parts(spark, table_dir, _with_batch(schema), parts=_readable_parts(spark, table_dir, before))
    return _latest(parts, schema, keys).drop("_batch")


def compact(spark: SparkSession, table_dir: str, schema: StructType, keys: list[str], before: int | None = None) -> str | None:
    """Fold the committed batches into one ``compacted=<last batch>`` part.

    Later reads skip every batch up to that one; the job can run while the
    stream keeps writing, since it only reads committed parts. A batch that may
    still run again must not be folded in: name it in ``before``.
    """
    names = _readable_parts(spark, table_dir, before)
    if not names or names[-1].startswith("compacted="):
        return None
    parts = store.read_parts(spark, table_dir, _with_batch(schema), parts=names)
    return store.write_part(_latest(parts, schema, keys), table_dir, names[-1].replace("batch=", "compacted="))
