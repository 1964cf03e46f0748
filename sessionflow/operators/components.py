"""Connected components of a graph given as a table of links.

Alternating star contraction: a *large star* step links every larger
neighbour of a node to the smallest node it knows, a *small star* step does
the same for the smaller neighbours. Both keep the components unchanged, and
the graph shrinks to one star per component in a number of rounds that grows
with the logarithm of its size, whatever the numbering of a long chain.
A node's neighbours are only ever reduced to their minimum and joined back, so
no neighbourhood is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.sources.scratch import Scratch


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _least_neighbour(both).select("a", F.least("a", "m").alias("m"))
    return both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = _least_neighbour(links)
    moved = links.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node named in ``links``.

    ``links`` has two columns of one orderable type; direction, repeats and
    self links do not matter, links with a null end are ignored. ``component``
    is the smallest node reachable. Runs until nothing changes.
    """
    scratch = Scratch(links.sparkSession, "components")
    a, b = (F.col(f"`{c}`") for c in links.columns)
    known = links.select(a.alias("a"), b.alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    loops = known.where(F.col("a") == F.col("b")).select("a")
    edges = known.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, path = scratch.write(edges)
    mark = _fingerprint(edges)
    while mark[0]:
        stepped, new_path = scratch.write(_small_star(_large_star(edges)))
        new_mark = _fingerprint(stepped)
        scratch.drop(path)
        edges, path = stepped, new_path
        if new_mark == mark:
            break
        mark = new_mark
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    alone = loops.unionByName(edges.select(F.col("b").alias("a"))).select(F.col("a").alias("node"), F.col("a").alias("component"))
    return members.unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free checksums of a link table."""
    h = F.xxhash64("a", "b")
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(F.shiftright(h, 20))).first()
    return tuple(row)
