"""The next row in time order within a key, without sorting a hot key in one task.

Keys with more than ``hot_rows`` rows are cut into time chunks of about
``chunk_rows`` rows; each chunk is sorted in its own task, and the last row of
a chunk takes its successor from a one-row-per-chunk summary of the chunks'
first rows. Other keys take one plain window each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.operators.hot_keys import split_hot_keys

DEFAULT_HOT_ROWS = 4_000_000
DEFAULT_CHUNK_ROWS = 1_000_000


def with_next(
    df: DataFrame,
    key: str,
    time_col: str,
    tie_col: str,
    values: list[str],
    hot_rows: int = DEFAULT_HOT_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add ``next_<v>`` for each of ``values``: the value on the key's next row
    in (``time_col``, ``tie_col``) order, null on the last row.

    ``time_col`` is a non-null timestamp; ``key`` is non-null.
    """
    ordinary, chunked = split_hot_keys(df, key, F.unix_seconds(time_col), hot_rows, chunk_rows)
    order = [F.col(time_col), F.col(tie_col)]
    nexts = [f"next_{v}" for v in values]

    w = Window.partitionBy(key).orderBy(*order)
    plain = ordinary.select(*df.columns, *[F.lead(v).over(w).alias(n) for v, n in zip(values, nexts)])

    if chunked is None:
        return plain
    wc = Window.partitionBy(key, "_chunk").orderBy(*order)
    chunked = chunked.select(
        *df.columns,
        "_chunk",
        F.lead(F.lit(1)).over(wc).isNull().alias("_last"),
        *[F.lead(v).over(wc).alias(n) for v, n in zip(values, nexts)],
    )
    first_row = F.struct(
        F.col(time_col).alias("_t"), F.col(tie_col).alias("_k"), *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)]
    )
    firsts = chunked.groupBy(key, "_chunk").agg(F.min(first_row).alias("_first"))
    ws = Window.partitionBy(key).orderBy("_chunk")
    following = firsts.select(key, "_chunk", F.lead("_first").over(ws).alias("_following"))
    chunked = chunked.join(following, [key, "_chunk"]).select(
        *df.columns,
        *[
            F.when(F.col("_last"), F.col(f"_following._v{i}")).otherwise(F.col(n)).alias(n)
            for i, n in enumerate(nexts)
        ],
    )
    return plain.unionByName(chunked)
