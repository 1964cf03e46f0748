"""Dense integer ids for distinct values, without a single-task global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.operators.positions import with_position


def dense_ids(values: DataFrame, col: str, id_col: str = "id") -> DataFrame:
    """Map each distinct non-null value of ``col`` to 0, 1, 2, ... (in value order)."""
    return with_position(values.select(col).where(F.col(col).isNotNull()).distinct(), [F.col(col)], id_col)
