"""Gapless numbering without sorting everything, or one hot group, in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.sources.scratch import Scratch

# monotonically_increasing_id keeps the row number inside a partition in its
# lower 33 bits and the partition number above them.
_ROW_BITS = 33


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the row's position 0, 1, 2, ... in the total order ``order``.

    The rows are range-partitioned on the order and sorted per range. The
    sorted table is stored once, so that the sizes of the ranges and the rows'
    places inside them come from the same partitioning; a position is the place
    inside the range plus the sizes of the earlier ranges (one row per range).
    """
    ordered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    stored = Scratch(df.sparkSession, "positions").keep(ordered)
    ranged = stored.withColumn("_range", F.shiftright("_pos", _ROW_BITS))
    offsets = _offsets(ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size")), [], "_range")
    place = F.col("_offset") + F.col("_pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return ranged.join(F.broadcast(offsets), "_range").select(*df.columns, place.alias(name))


def _offsets(sizes: DataFrame, groups: list[str], part: str) -> DataFrame:
    before = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(*groups, part, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))


def number_in_groups(df: DataFrame, group: str, tie: list[str], name: str, buckets: int = 64) -> DataFrame:
    """Number the rows of every ``group`` 0, 1, 2, ... in a repeatable order.

    Each group is dealt into ``buckets`` parts by a hash of the ``tie`` columns,
    so a group that holds most rows is still numbered in many tasks; a row's
    number is its place in its part plus the sizes of the group's earlier
    parts. Rows equal in all ``tie`` columns share a part. ``df`` is read twice
    and must give the same rows each time.
    """
    parted = df.withColumn("_part", F.pmod(F.xxhash64(*tie), F.lit(buckets)).cast("int"))
    offsets = _offsets(parted.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_size")), [group], "_part")
    w = Window.partitionBy(group, "_part").orderBy(*tie)
    placed = parted.withColumn("_place", F.row_number().over(w) - 1)
    return placed.join(offsets, [group, "_part"]).select(*df.columns, (F.col("_offset") + F.col("_place")).cast("long").alias(name))
