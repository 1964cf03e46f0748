"""Near-duplicate embeddings by cosine similarity.

Equal vectors are first taken together as one with a weight. The signs of a
vector's products with random hyperplanes give it one code per table; vectors
with a common code are compared exactly; only vectors of one length share codes. The number of tables follows from the
number of vectors, so that a pair at the threshold is missed with a stated
small probability at any size. A code that many vectors share is compared in
parts of bounded size, every part with every other. Linked vectors form
connected components; links are counted, never listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.operators.components import connected_components
from sessionflow.sources.scratch import Scratch

VEC_ID, VECTOR = "vec_id", "embedding"
THRESHOLD = 0.9
# Probability of missing a pair just at the threshold.
MISSED = 0.002
# Vectors compared with each other in one call, and aimed at per code.
_PART = 2048
_PER_CODE = 256
_MOST_SIGNS = 40


def as_doubles(vector: Column) -> Column:
    """The vector in double precision; null if it has null, infinite or NaN
    components, if all are zero, or if it is null itself."""
    wide = vector.cast("array<double>")
    odd = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd & F.exists(wide, lambda x: x != 0), F.transform(wide, lambda x: x + F.lit(0.0)))


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, v)`` of the vectors that can be compared, of any length."""
    return vectors.select(vectors[VEC_ID].alias(VEC_ID), as_doubles(vectors[VECTOR]).alias("v")).where(F.col("v").isNotNull())


def of_one_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows again in batches whose vectors ``v`` are equally long."""
    for batch in batches:
        lengths = pc.list_value_length(batch.column("v"))
        for n in lengths.unique():
            yield batch.filter(pc.equal(lengths, n))


def tables_for(count: int, threshold: float, missed: float) -> tuple[int, int]:
    """Signs per code and number of tables for ``count`` vectors."""
    signs = min(_MOST_SIGNS, max(6, ceil(log2(max(1, count / _PER_CODE)))))
    agree = (1 - acos(threshold) / pi) ** signs
    return signs, ceil(log(missed) / log(1 - agree))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as rows."""
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _with_codes(distinct: DataFrame, signs: int, tables: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in of_one_length(batches):
            unit = unit_rows(matrix(batch.column("v")))
            planes = np.random.default_rng(signs).normal(size=(unit.shape[1], tables * signs))
            bits = (unit @ planes > 0).reshape(len(unit), tables, signs)
            # Above the signs stands the length, so only equally long vectors meet.
            codes = bits @ (1 << np.arange(signs, dtype=np.int64)) + (unit.shape[1] << _MOST_SIGNS)
            listed = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, tables, dtype=np.int32), codes.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, listed], ["owner", "weight", "v", "codes"])

    kind = dict(distinct.dtypes)["owner"]
    return distinct.select("owner", "weight", "v").mapInArrow(run, f"owner {kind}, weight long, v array<double>, codes array<long>")


def _local_components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member number of each of ``count`` members' components."""
    label = np.arange(count)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _links(coded: DataFrame, threshold: float) -> DataFrame:
    """``(owner, linked, joined)``: weights of the vectors found similar to
    ``owner`` in one comparison, and the owner its component there goes by.
    A pair counts in the first table that it shares a code in."""
    places = coded.select("owner", F.posexplode("codes").alias("table", "code"))
    full = places.groupBy("table", "code").count().where(F.col("count") > _PART)
    full = full.select("table", "code", F.ceil(F.col("count") / _PART).cast("int").alias("parts"))
    rows = coded.select("*", F.posexplode("codes").alias("table", "code")).join(full, ["table", "code"], "left")
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("owner"), parts).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    rows = rows.withColumn("x", F.least("own", "other")).withColumn("y", F.greatest("own", "other"))
    kind = dict(coded.dtypes)["owner"]

    def compare(held: pa.Table) -> pa.Table:
        unit, codes = unit_rows(matrix(held.column("v").combine_chunks())), np.asarray(held.column("codes").combine_chunks().flatten()).reshape(held.num_rows, -1)
        own, table = held.column("own").to_numpy(), held.column("table")[0].as_py()
        weight = held.column("weight").to_numpy()
        found = []
        for start in range(0, len(unit), 512):
            a, b = np.nonzero(unit[start : start + 512] @ unit.T >= threshold)
            a += start
            new = (a < b) & ((own[a] != own[b]) | (held.column("x")[0].as_py() == held.column("y")[0].as_py()))
            a, b = a[new], b[new]
            fresh = ~(codes[a, :table] == codes[b, :table]).any(axis=1)
            found.append((a[fresh], b[fresh]))
        a, b = (np.concatenate(f) for f in zip(*found))
        linked = np.bincount(a, weight[b], len(unit)) + np.bincount(b, weight[a], len(unit))
        some = np.flatnonzero(linked)
        owners = held.column("owner")
        joined = owners.take(pa.array(_local_components(len(unit), a, b)[some]))
        return pa.table({"owner": owners.take(pa.array(some)), "linked": pa.array(linked[some].astype(np.int64)), "joined": joined})

    many = rows.select("owner", "weight", "v", "codes", "table", "code", "own", "x", "y")
    return many.groupBy("table", "code", "x", "y").applyInArrow(compare, f"owner {kind}, linked long, joined {kind}")


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD, missed: float = MISSED) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per row of ``vectors``.

    ``n_links`` counts the other vectors linked directly, equal ones included;
    ``component_id`` is the smallest identifier reachable over links. Vectors
    that cannot be compared link with nothing.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    known = scratch.keep(usable(vectors))
    distinct = known.groupBy("v").agg(F.min(VEC_ID).alias("owner"), F.count(F.lit(1)).alias("weight"))
    signs, tables = tables_for(known.count(), threshold, missed)
    coded = scratch.keep(_with_codes(distinct, signs, tables))
    links = scratch.keep(_links(coded, threshold))
    parts = connected_components(links.select("owner", "joined")).select(F.col("node").alias("owner"), "component")
    counts = links.groupBy("owner").agg(F.sum("linked").alias("linked"))
    classes = coded.select("v", "owner", "weight").join(counts, "owner", "left").join(parts, "owner", "left")
    classes = classes.select("v", (F.col("weight") - 1 + F.coalesce("linked", F.lit(0))).alias("n"), F.coalesce("component", "owner").alias("c"))
    rows = vectors.select(vectors[VEC_ID].alias(VEC_ID), as_doubles(vectors[VECTOR]).alias("v")).join(classes, "v", "left")
    component = F.coalesce("c", VEC_ID)
    return rows.select(VEC_ID, F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col(VEC_ID) == component).alias("kept"))
