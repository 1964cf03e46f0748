"""Track graphs built from sessions.

Iterative jobs cut their lineage with reliable checkpoints in the session's
checkpoint folder, so a lost executor recomputes at most a few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.operators.components import connected_components
from sessionflow.operators.hot_keys import deal


def transitions(labelled_with_prev: DataFrame, plays: int = 0) -> DataFrame:
    """Counts of one track directly following another within a session.

    Input: sessionized plays carrying ``prev_track_id`` and ``is_new_session``;
    every play that does not open a session follows its predecessor. ``plays`` is about
    the number of its rows, so that a large log is grouped in more tasks.
    """
    pairs = labelled_with_prev.where(F.col("is_new_session") == 0).select(
        F.col("prev_track_id").alias("from_track"), F.col("track_id").alias("to_track"), "session_id"
    )
    return deal(pairs, plays, "from_track", "to_track").groupBy("from_track", "to_track").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("session_id").alias("sessions")
    )


def coplay_components(memberships: DataFrame) -> DataFrame:
    """Connected components of tracks linked by a common session.

    ``memberships`` holds ``(session_id, track_id)`` pairs. Each track is linked
    to the smallest track of its session, which connects the same tracks as
    linking all pairs would. ``component`` is the smallest track id of a
    component and ``size`` the number of its tracks.
    """
    first = memberships.groupBy("session_id").agg(F.min("track_id").alias("first"))
    labels = connected_components(memberships.join(first, "session_id").select("track_id", "first").distinct())
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("track_id"), "component", "size")


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-5,
    max_iterations: int = 300,
) -> DataFrame:
    """PageRank with dangling-node mass spread evenly over all nodes.

    ``nodes``: ``node``; ``edges``: ``src, dst, weight`` (no self loops needed).
    Solves r(b) = (1-d)/n + d * (sum_a r(a) w(a,b)/W(a) + dangling/n), with
    ranks summing to 1. Stops when no node's rank changes by more than the share
    ``tol`` of itself, and fails if that takes over ``max_iterations`` rounds.

    The rank table (one row per node) is checkpointed every iteration, and the
    dangling mass and the change are read from it in one small aggregate, so
    no iteration's plan contains the previous ones.
    """
    edges = edges.checkpoint()
    nodes = nodes.select("node").distinct().checkpoint()
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    norm = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p")).checkpoint()
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    ranks = nodes.join(has_out, "node", "left").select(
        "node", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank")
    ).checkpoint()
    dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).collect()[0][0]
    for _ in range(max_iterations):
        flow = (
            norm.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        base = (1 - damping) / n + damping * dangling / n
        new = ranks.join(flow.withColumnRenamed("dst", "node"), "node", "left").select(
            "node",
            "has_out",
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old"),
        ).checkpoint()
        dangling, delta = new.agg(
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)),
            F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")),
        ).collect()[0]
        ranks = new.drop("_old")
        if delta is None or delta < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {delta:.2g} of themselves after {max_iterations} rounds")
