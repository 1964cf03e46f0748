"""Nearest neighbours by largest inner product.

How much a query sees is given as a number of curves and the share of the
vectors seen on each. If together these come to all vectors or more, as by
default, every query is compared with every vector, which costs no more and
misses nothing. Vectors spread evenly in many dimensions, as test embeddings
are, have no small neighbourhoods and need that.

Vectors with few effective dimensions can do with a smaller share. Their
directions are projected onto a few random axes and put in the order of a
Hilbert curve through the projections, once for each of several shifted
curves; directions close to each other mostly lie close on some curve. A query
is compared, on the original vectors, with the blocks around its own place.
The longest vectors win by inner product far from their own direction too, so
every query is compared with all of those. The best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.vectors import VEC_ID, matrix, of_one_length, unit_rows, usable
from sessionflow.operators.positions import with_position
from sessionflow.sources.scratch import Scratch

NEIGHBOURS = 20
CURVES = 4
SHARE = 0.5
_AXES = 4
_BITS = 10
# Vectors in a block; small tables are cut finer, so that several tasks share them.
_BLOCK = 16_384
_LEAST_BLOCK = 2048
# Queries, on average, that are compared with a block in one task.
_QUERIES = 16_384
# Share of the vectors, the longest, that every query is compared with.
_LONGEST = 0.05


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of integer ``cells`` (row, axis), by
    turning each level's quadrant upright before reading off its bits."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(len(x)):
            high = (x[axis] >> level & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(high, below, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turned
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level & 1)
    return key


def _with_keys(known: DataFrame, curves: int) -> DataFrame:
    """Each vector once per curve with its ``key`` there, and those marked
    ``long`` once more under the number ``curves``. ``n`` is a vector's length."""
    kind = dict(known.dtypes)[VEC_ID]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in of_one_length(batches):
            unit, keys = unit_rows(matrix(batch.column("v"))), []
            for curve in range(curves):
                rng = np.random.default_rng(curve)
                axes = np.linalg.qr(rng.normal(size=(unit.shape[1], min(_AXES, unit.shape[1]))))[0]
                spread = (unit @ axes) * np.sqrt(unit.shape[1]) / 8 + 0.5 + rng.uniform(-0.06, 0.06, axes.shape[1])
                cells = np.clip(spread * (1 << _BITS), 0, (1 << _BITS) - 1).astype(np.int64)
                keys.append((batch, hilbert_keys(cells, _BITS)))
            long = batch.filter(batch.column("long"))
            keys.append((long, np.zeros(long.num_rows, np.int64)))
            for curve, (part, key) in enumerate(keys):
                columns = [part.column(c) for c in (VEC_ID, "v", "n")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(key), curve, np.int32)), pa.array(key)], [VEC_ID, "v", "n", "curve", "key"])

    return known.select(VEC_ID, "v", "n", "long").mapInArrow(run, f"{VEC_ID} {kind}, v array<double>, n int, curve int, key long")


def _mark_longest(known: DataFrame) -> DataFrame:
    """Mark as ``long`` the share of ``_LONGEST`` with the largest norms among
    the vectors of each length ``n``."""
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    # Equal norms differ by rounding only, and none of them is to count as longer.
    most = known.groupBy("n").agg((F.percentile_approx(norm, 1 - _LONGEST) * (1 + 1e-6)).alias("most"))
    return known.join(F.broadcast(most), "n").withColumn("long", norm > F.col("most"))


def best_of(queries: np.ndarray, own: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per query the ``k`` rows of largest inner product, ties to smaller ids,
    without the query's own row: their ids and products."""
    for start in range(0, len(queries), 256):
        part = queries[start : start + 256]
        products = part @ rows.T
        products[own[start : start + 256, None] == ids] = -np.inf
        edge = np.partition(products, max(0, products.shape[1] - k), axis=1)[:, max(0, products.shape[1] - k)]
        for query, found, least in zip(part, products, edge):
            near = np.flatnonzero((found >= least - 1e-9 * max(1.0, abs(least))) & (found > -np.inf)) if np.isfinite(least) else np.flatnonzero(found > -np.inf)
            exact = (rows[near] * query).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:k]
            yield ids[near][order], exact[order]


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, curves: int = CURVES, share: float = SHARE) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for every row where ``is_query``
    (an expression over ``vec_id``) holds, the ``k`` nearest other rows found.

    Nearness is the inner product in double precision. Vectors that are null,
    zero or hold null or non-finite components take no part, and only vectors of
    one length are compared; identifiers are whole numbers, and repeated rows of
    one identifier count once.
    """
    scratch = Scratch(vectors.sparkSession, "neighbours")
    known = scratch.keep(usable(vectors).dropDuplicates([VEC_ID]).withColumn("n", F.size("v")))
    size = min(_BLOCK, max(_LEAST_BLOCK, known.count() // 64))
    if curves * share >= 1:
        curves, marked = 0, known.withColumn("long", F.lit(True))
    else:
        marked = _mark_longest(known)
    placed = with_position(_with_keys(marked, curves), [F.col(c) for c in ("n", "curve", "key", VEC_ID)], "at")
    held = scratch.keep(placed.groupBy("n", "curve").agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("count")))
    at = F.col("at") - F.col("start")
    placed = placed.join(F.broadcast(held), ["n", "curve"]).select(VEC_ID, "v", "n", "curve", "count", at.alias("at"), F.floor(at / size).alias("block"))
    seen = F.greatest(F.lit(1), F.floor(F.col("count") * share))
    first = F.least(F.greatest(F.col("at") - F.floor(seen / 2), F.lit(0)), F.col("count") - seen)
    blocks = F.sequence(F.floor(first / size), F.floor((first + seen - 1) / size))
    placed = scratch.keep(placed)
    near = placed.where(is_query & (F.col("curve") < curves))
    near = near.select(*[F.col(c).alias(c) for c in (VEC_ID, "v", "n", "curve")], F.explode(blocks).alias("block"))
    queries = known.where(is_query)
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("count") - 1) / size))).alias("block")
    longest = F.broadcast(held.where(F.col("curve") == curves))
    asked = near.unionByName(queries.join(longest, "n").select(VEC_ID, "v", "n", "curve", everywhere))
    # Queries are dealt into parts, and every block meets each part on its own.
    parts = max(1, -(-queries.count() // _QUERIES))
    asked = asked.withColumn("part", F.pmod(F.xxhash64(VEC_ID), F.lit(parts)).cast("int"))
    met = placed.select(VEC_ID, "v", "n", "curve", "block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not queries.num_rows or not rows.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "found": pa.array([], found_type)})
        own, ids = queries.column(VEC_ID).to_numpy(), rows.column(VEC_ID).to_numpy()
        sides = [matrix(t.column("v").combine_chunks()) for t in (queries, rows)]
        near, products = zip(*best_of(sides[0], own, sides[1], ids, k))
        ends = np.cumsum([0, *map(len, near)]).astype(np.int32)
        best = pa.StructArray.from_arrays([pa.array(-np.concatenate(products)), pa.array(np.concatenate(near), pa.int64())], fields=list(found_type.value_type))
        return pa.table({"query_id": pa.array(own, pa.int64()), "found": pa.ListArray.from_arrays(pa.array(ends), best, type=found_type)})

    found_type = pa.list_(pa.struct([("away", pa.float64()), ("vec_id", pa.int64())]))
    found = (
        asked.groupBy("n", "curve", "block", "part")
        .cogroup(met.groupBy("n", "curve", "block", "part"))
        .applyInArrow(compare, "query_id long, found array<struct<away: double, vec_id: long>>")
    )
    merged = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))), 1, k)
    ranked = found.groupBy("query_id").agg(merged.alias("found")).select("query_id", F.posexplode("found").alias("place", "f"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("f.vec_id").alias("vec_id"), (-F.col("f.away")).alias("score"))
