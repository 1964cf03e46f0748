"""Frequent items with bounded memory: mergeable Misra-Gries summaries.

A Misra-Gries summary with ``k`` counters over ``m`` items undercounts every
item by at most ``m / (k + 1)`` and holds every item more frequent than that.
Summaries merge by adding counters and subtracting the ``(k+1)``-th largest,
with the same bound over the combined items. Each task folds its rows in
Arrow batches into one summary (memory: ``k`` counters plus one batch); the
per-task summaries are summed and reduced once more.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _reduce(counts: pd.DataFrame, keys: list[str], k: int) -> pd.DataFrame:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest, drop the rest."""
    if len(counts) <= k:
        return counts
    cut = counts["n"].nlargest(k + 1).iloc[-1]
    kept = counts.assign(n=counts["n"] - cut)
    return kept[kept["n"] > 0]


def _summarize(keys: list[str], k: int):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.DataFrame({**{c: pd.Series(dtype="object") for c in keys}, "n": pd.Series(dtype="int64")})
        for batch in batches:
            counts = batch.groupby(keys, dropna=False, sort=False).size().rename("n").reset_index()
            merged = pd.concat([summary, counts], ignore_index=True)
            merged = merged.groupby(keys, dropna=False, sort=False)["n"].sum().reset_index()
            summary = _reduce(merged, keys, k)
        yield summary.astype({"n": "int64"})

    return fold


def misra_gries(df: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Merged summary ``(*keys, n)`` with at most ``k`` counters.

    ``n`` undercounts an item by at most ``rows / (k + 1)``.
    """
    schema = ", ".join([f"`{c}` string" for c in keys] + ["n long"])
    partial = df.select(*keys).mapInPandas(_summarize(keys, k), schema)
    summed = partial.groupBy(*keys).agg(F.sum("n").alias("n"))
    cut = summed.orderBy(F.col("n").desc()).limit(k + 1)
    cut_value = cut.agg(F.when(F.count(F.lit(1)) > k, F.min("n")).otherwise(F.lit(0))).scalar()
    return summed.select(*keys, (F.col("n") - cut_value).alias("n")).where(F.col("n") > 0)


def heavy_hitters(df: DataFrame, keys: list[str], share: float, slack: float) -> DataFrame:
    """Items holding at least ``share`` of the rows, with ``est`` in
    [true count, true count + ``slack`` x rows]; none below ``share - slack``.
    """
    k = int(1 / slack)
    total = df.agg(F.count(F.lit(1))).scalar()
    summary = misra_gries(df, keys, k - 1)
    bound = total / F.lit(k)
    est = F.floor(F.col("n") + bound).cast("long")
    return summary.select(*keys, est.alias("est")).where(F.col("est") >= total * F.lit(share))
