"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits: the majority of the bits of the hashes of a text's
word shingles. Documents whose fingerprints differ in at most ``max_bits``
bits are linked, and linked documents form components.

Finding the links: fingerprints are first made distinct, so copies cost
nothing. For each a table of Hamming distances to fixed reference
fingerprints is computed once. Two fingerprints ``d`` bits apart differ by at
most ``d`` in their distance to any reference, so pairs with a larger
difference in any coordinate are discarded, and the exact distance verifies
the rest. Only fingerprints that agree in two of ``max_bits + 2`` blocks of
bits meet at all; every linked pair does, because its differing bits touch at
most ``max_bits`` blocks. No fingerprint has more than a fixed number of
others that close, so the links stay in proportion to the fingerprints.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.common import ID, known_text
from sessionflow.operators.components import connected_components
from sessionflow.sources.scratch import Scratch

SHINGLE_WORDS = 3
MAX_BITS = 2
REFERENCES = 16
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_SLAB = 1 << 16


def fingerprint_of(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as an unsigned number; zero for a text without words.

    A-Z are lower-cased; words are runs of anything but ASCII white space; a
    text with fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, _SLAB):
        part = words[start : start + _SLAB + shingle_words - 1]
        runs = zip(*[part[k:] for k in range(shingle_words)]) if len(words) >= shingle_words else [part]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs), np.uint64)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a (signed) long."""

    @F.pandas_udf("long")
    def of(column: pd.Series) -> pd.Series:
        made = np.fromiter((fingerprint_of(t, shingle_words) for t in column), np.uint64, len(column))
        return pd.Series(made.view(np.int64))

    return of(text)


def _blocks(count: int) -> list[int]:
    edges = [64 * i // count for i in range(count + 1)]
    return [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of owners whose fingerprints differ in at most
    ``max_bits`` bits. ``prints``: distinct ``fp`` (long) with their ``owner``."""
    rng = np.random.default_rng(64)
    references = rng.integers(-(2**63), 2**63 - 1, REFERENCES)
    distance = [F.bit_count(F.col("fp").bitwiseXOR(F.lit(int(r)))).cast("long") for r in references]
    tables = [reduce(lambda t, d: F.shiftleft(t, 8).bitwiseOR(d), distance[k : k + 8]).alias(f"t{k // 8}") for k in range(0, REFERENCES, 8)]
    names = [f"t{k}" for k in range(REFERENCES // 8)]
    masks = [_signed(x | y) for x, y in combinations(_blocks(max_bits + 2), 2)]
    keys = F.array(*[F.struct(F.lit(i).alias("band"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)])
    rows = prints.select("fp", "owner", *tables).select("fp", "owner", *names, F.explode(keys).alias("k"))
    rows = rows.select("fp", "owner", *names, "k.band", "k.key")
    x, y = rows.alias("x"), rows.alias("y")
    near = (F.col("x.band") == F.col("y.band")) & (F.col("x.key") == F.col("y.key")) & (F.col("x.fp") < F.col("y.fp"))
    for name in names:
        for k in range(8):
            a, b = (F.shiftright(F.col(f"{s}.{name}"), 8 * k).bitwiseAND(F.lit(255)) for s in "xy")
            near = near & (F.abs(a - b) <= max_bits)
    near = near & (F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= max_bits)
    return x.join(y, near).select(F.col("x.owner").alias("a"), F.col("y.owner").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fp, component_id)``, one row per row of ``docs``.

    ``component_id`` is the smallest identifier reachable over links, the
    document's own included. Null and empty texts have fingerprint zero and are
    linked like any other; a null identifier owns nothing.
    """
    made = docs.select(docs[ID].alias(ID), fingerprint(known_text(docs), shingle_words).alias("fp"))
    prints = Scratch(docs.sparkSession, "simhash").keep(made)
    owners = prints.groupBy("fp").agg(F.min(ID).alias("owner"))
    parts = connected_components(near_fingerprints(owners, max_bits)).select(F.col("node").alias("owner"), "component")
    named = owners.join(parts, "owner", "left").select("fp", F.coalesce("component", "owner").alias("component_id"))
    return prints.join(named, "fp").select(ID, "fp", "component_id")


def as_hex(fp: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents, all columns, without near-duplicates of another: each
    component of fingerprints keeps exactly one row, that of its smallest
    identifier. A null identifier comes after all others.

    Rows are told apart by a number of their own, so repeated rows, null
    identifiers and texts that share an identifier are rows like any other.
    """
    scratch = Scratch(docs.sparkSession, "one-per-group")
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    made = docs.select(row, fingerprint(known_text(docs), shingle_words).alias("fp"), F.monotonically_increasing_id().alias("number"))
    rows = scratch.keep(made)
    doc_id = F.col(f"row.{ID}")
    place = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias(ID), "fp", "number")
    firsts = scratch.keep(rows.groupBy("fp").agg(F.min(place).alias("first")))
    parts = connected_components(near_fingerprints(firsts.select("fp", F.col("fp").alias("owner")), max_bits))
    grouped = firsts.join(parts.select(F.col("node").alias("fp"), "component"), "fp", "left")
    kept = grouped.groupBy(F.coalesce("component", "fp")).agg(F.min("first").alias("first")).select("first.number")
    return rows.join(kept, "number", "left_semi").select("row.*")
