"""Track graphs from listening sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.operators import graph, prepare
from sessionflow.operators import sessions as S
from sessionflow.session import use_utc, work_root
from sessionflow.sources import tables


def _labelled_with_prev(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return S.sessionize(prepare.normalize_plays(tables.read_play_keys(spark, data_dir)), keep_prev_track=True)


def track_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often one track directly follows another within a session."""
    return graph.transitions(_labelled_with_prev(spark, data_dir), tables.read_play_keys(spark, data_dir).count())


def track_coplay_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of tracks played in a common session."""
    work_root(spark)
    labelled = S.sessionize(prepare.normalize_plays(tables.read_play_keys(spark, data_dir)))
    return graph.coplay_components(labelled.select("session_id", "track_id"))


def track_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of tracks over the weighted next-track graph (self-transitions left out)."""
    work_root(spark)
    labelled = _labelled_with_prev(spark, data_dir)
    edges = (
        graph.transitions(labelled, tables.read_play_keys(spark, data_dir).count())
        .where(F.col("from_track") != F.col("to_track"))
        .select(F.col("from_track").alias("src"), F.col("to_track").alias("dst"), F.col("transitions").cast("double").alias("weight"))
    )
    nodes = labelled.select(F.col("track_id").alias("node"))
    return graph.pagerank(nodes, edges).select(F.col("node").alias("track_id"), "rank")
