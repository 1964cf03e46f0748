"""Deal documents into shards of nearly equal size, equal texts together.

Equal texts form one atomic group; the groups are ordered by a hash of the
text. The smallest capacity at which the ordered groups fit into the wanted
number of contiguous shards is found by binary search with a greedy check, and
the order is cut there, each cut as close to an even share as that capacity
allows. A group larger than an even share takes a shard of its own first.

The search works on sizes summed over ranges of the hash. Only ranges that a
cut may fall into are summed again in finer steps, down to single groups, so
the driver holds some ten thousand sums however many groups there are.
Only DataFrame functions are used.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.common import ID, known_text
from sessionflow.operators.positions import number_in_groups
from sessionflow.sources.scratch import Scratch

OVERHEAD_BYTES = 16
_KEY_BITS = 63
_FIRST_BITS = 14
_MORE_BITS = 4
# Rows of one shard numbered in one task.
_ROWS_PER_PART = 500_000


class _Ranges:
    """Sizes of consecutive hash ranges; a range of one group cannot be cut."""

    def __init__(self, groups: DataFrame):
        self._groups = groups
        self._bits = _FIRST_BITS
        self._rows = self._measure(None)
        self._index()

    def _measure(self, spans: list[tuple[int, int]] | None) -> list[tuple[int, int, int]]:
        chosen = self._groups
        if spans is not None:
            chosen = chosen.where(" OR ".join(f"key BETWEEN {a} AND {b}" for a, b in spans))
        part = F.shiftright("key", _KEY_BITS - self._bits)
        sums = chosen.groupBy(part.alias("part")).agg(F.min("key"), F.sum("size"), F.count(F.lit(1)))
        return [tuple(r)[1:] for r in sums.collect()]

    def _index(self) -> None:
        self._rows.sort()
        self.keys = [r[0] for r in self._rows]
        self.whole = [r[2] == 1 for r in self._rows]
        self.at = [0]
        for r in self._rows:
            self.at.append(self.at[-1] + r[1])
        self.total = self.at[-1]

    def find(self, offset: int) -> int:
        """The range that holds byte ``offset`` of the order."""
        return min(bisect_right(self.at, offset) - 1, len(self.keys) - 1)

    def refine(self, pieces: set[int]) -> None:
        """Measure the ranges numbered in ``pieces`` again in finer steps."""
        pieces = {i for i in pieces if not self.whole[i]}
        self._bits = min(_KEY_BITS, self._bits + _MORE_BITS)
        spans: list[tuple[int, int]] = []
        ends = [*[k - 1 for k in self.keys[1:]], (1 << _KEY_BITS) - 1]
        for i in sorted(pieces):
            if spans and spans[-1][1] == self.keys[i] - 1:
                spans[-1] = (spans[-1][0], ends[i])
            else:
                spans.append((self.keys[i], ends[i]))
        self._rows = [r for i, r in enumerate(self._rows) if i not in pieces] + self._measure(spans)
        self._index()

    def reach(self, capacity: int, shards: int, divisible: bool) -> tuple[list[int], bool]:
        """Greedy cuts at ``capacity`` and whether everything fits. Ranges of
        several groups count as freely divisible, or else as one group."""
        cuts, offset = [], 0
        for _ in range(shards):
            target = offset + capacity
            if target >= self.total:
                return cuts + [self.total] * (shards - len(cuts)), True
            i = self.find(target)
            offset = max(offset, target if divisible and not self.whole[i] else self.at[i])
            cuts.append(offset)
        return cuts, False

    def least(self, shards: int, divisible: bool) -> int:
        """Smallest capacity at which the greedy check succeeds."""
        low, high = -(-self.total // shards), max(self.total, 1)
        while low < high:
            middle = (low + high) // 2
            if self.reach(middle, shards, divisible)[1]:
                high = middle
            else:
                low = middle + 1
        return low


def _smallest_capacity(ranges: _Ranges, shards: int) -> int:
    while True:
        low, high = ranges.least(shards, True), ranges.least(shards, False)
        if low == high:
            return low
        first, last = ranges.reach(low, shards, False)[0], ranges.reach(high, shards, True)[0]
        ranges.refine({i for a, b in zip(first, last) for i in range(ranges.find(a), ranges.find(b) + 1)})


def _even_cuts(ranges: _Ranges, shards: int, capacity: int) -> list[int]:
    """Numbers of the ranges that open shards 1, 2, ..., none over capacity."""
    while True:
        unsure: set[int] = set()

        def ceiling(offset: int) -> int:
            i = ranges.find(offset)
            if ranges.at[i] >= offset:
                return ranges.at[i]
            unsure.add(i)
            return ranges.at[i + 1]

        earliest, end = [], ranges.total
        for _ in range(shards - 1):
            end = ceiling(max(0, end - capacity))
            earliest.append(end)
        cuts, before = [], 0
        for k, least in enumerate(reversed(earliest), 1):
            wish = max(least, min(ranges.total * k // shards, before + capacity))
            i = ranges.find(wish)
            if ranges.at[i] < wish:
                unsure.add(i)
            above = ranges.at[min(i + 1, len(ranges.keys))]
            near = above if above - wish < wish - ranges.at[i] and above <= before + capacity else ranges.at[i]
            before = max(near, least, before)
            cuts.append(before)
        if all(ranges.whole[i] for i in unsure):
            return [bisect_right(ranges.at, c) - 1 for c in cuts]
        ranges.refine(unsure)


def shard_documents(docs: DataFrame, shards: int, overhead: int = OVERHEAD_BYTES) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every document.

    ``size`` is the UTF-8 length plus ``overhead``; a null text counts as no
    bytes, like an empty one. ``slot`` numbers each shard's documents from 0.
    Rows are never merged: a repeated row has a slot of its own.
    """
    scratch = Scratch(docs.sparkSession, "sharding")
    text = known_text(docs)
    rows = scratch.keep(
        docs.select(
            docs[ID].alias(ID),
            (F.octet_length(text) + overhead).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - _KEY_BITS).alias("key"),
        )
    )
    groups = scratch.keep(rows.groupBy("key").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")))
    total, count = groups.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()

    alone, left = [], shards
    for key, size in groups.orderBy(F.desc("size"), "key").select("key", "size").limit(shards - 1).collect():
        if size * left < total or left == 1:
            break
        alone.append(key)
        total, left = total - size, left - 1
    rest = groups.where(~F.col("key").isin(alone)) if alone else groups

    ranges = _Ranges(rest)
    opened = []
    if ranges.total and left > 1:
        cuts = _even_cuts(ranges, left, _smallest_capacity(ranges, left))
        opened = [ranges.keys[i] if i < len(ranges.keys) else 1 << _KEY_BITS for i in cuts]
    opened = [k for k in opened if k < 1 << _KEY_BITS]
    steps = [f"WHEN key = {k} THEN {left + i}" for i, k in enumerate(alone)] + [f"WHEN key < {k} THEN {i}" for i, k in enumerate(opened)]
    shard = F.expr(f"CASE {' '.join(steps)} ELSE {len(opened)} END") if steps else F.lit(0)
    buckets = max(64, -(-count // (shards * _ROWS_PER_PART)))
    dealt = rows.select(ID, "size", "text_crc32", shard.cast("int").alias("shard"))
    return number_in_groups(dealt, "shard", [ID, "size", "text_crc32"], "slot", buckets)
