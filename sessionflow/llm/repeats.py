"""Find and remove byte strings of a minimum length that occur more than once.

The corpus is too large for one suffix array, so equal strings are first
brought together. Every window of ``least`` bytes is named by its anchor: the
smallest hash among the shorter grams inside it. Neighbouring windows mostly
share it, so a text falls into segments of windows with one anchor, and equal
windows always have the same one, wherever they stand. Segments whose anchor
occurs once cannot hold a repeat and are dropped; byte-identical segments count
as one with copies.

What is left is indexed anchor by anchor. A suffix array of the segments gives
their Burrows-Wheeler transform. Extending strings backwards breadth-first over
it yields the common prefix of neighbouring suffixes in increasing length;
the search stops at ``least``, and suffixes still undivided then start a
repeated string. An anchor with too many different segments for one index, such
as a notice that is just too short to count in a hundred thousand pages, has its
windows dealt out by their content instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.llm.common import ID, TEXT, replace_text, texts, with_columns_of
from sessionflow.sources.scratch import Scratch

LEAST_BYTES = 400
GRAM_BYTES = 200
# Windows of a long text that are looked at together.
_SLAB = 1 << 20
# Bytes of segments that are indexed together.
_INDEXED = 1 << 20
# Most bytes of one anchor's segments that are indexed, for which a task needs about
# a quarter of a GB. Beyond that they are counted window by window, so that a
# passage with very many surroundings spreads over many tasks.
_CROWDED = 1 << 21
_PARTS = 64

_RANDOM = np.random.default_rng(400)
_BYTE_HASH = _RANDOM.integers(0, 2**64 - 1, 256, np.uint64)
_BASE = int(_RANDOM.integers(0, 2**63)) * 2 + 1
_SEGMENT = ["anchor", "content", "windows"]


def _powers(base: int, count: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(count, base & (2**64 - 1), np.uint64))])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class _Grams:
    """Hashes of any stretch of a text from running sums of its bytes' hashes."""

    def __init__(self) -> None:
        self._up, self._down = _powers(_BASE, 0), _powers(1, 0)

    def load(self, data: np.ndarray) -> None:
        if len(self._up) <= len(data):
            count = max(2 * len(self._up), len(data))
            self._up, self._down = _powers(_BASE, count), _powers(pow(_BASE, -1, 2**64), count)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_HASH[data] * self._up[: len(data)])])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return _mixed((self._sums[end] - self._sums[start]) * self._down[start])


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    upto = np.minimum.accumulate(rows, axis=1).ravel()
    since = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(since[:count], upto[width - 1 : width - 1 + count])


def segments_of(data: np.ndarray, grams: _Grams, least: int, gram: int) -> tuple[np.ndarray, ...]:
    """The segments of a text of at least ``least`` bytes: anchor, hash of the
    content, first window, number of windows, and whether the anchor occurs in
    the segment more than once."""
    grams.load(data)
    count, width = len(data) - least + 1, least - gram + 1
    hashes = grams.of(slice(0, len(data) - gram + 1), slice(gram, None))
    anchors = _sliding_least(hashes, width)
    start = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    end = np.append(start[1:], count)
    own = anchors[start]
    values, named = np.unique(own, return_inverse=True)
    small = np.flatnonzero(hashes <= values[-1])
    place = np.minimum(np.searchsorted(values, hashes[small]), len(values) - 1)
    met = values[place] == hashes[small]
    keys = np.sort(place[met] * len(data) + small[met])
    times = np.searchsorted(keys, named * len(data) + end + width - 1) - np.searchsorted(keys, named * len(data) + start)
    return own, grams.of(start, end + least - 1), start, end - start, times > 1


def _scan(documents: DataFrame, least: int, gram: int) -> DataFrame:
    """The segments of all texts."""
    fields = [documents.schema[ID], T.StructField("text_key", T.LongType())]
    fields += [T.StructField(c, T.LongType()) for c in ("anchor", "content", "start", "windows")]
    schema = T.StructType([*fields, T.StructField("again", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = _Grams()
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(2)):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                for first in range(0, len(data) - least + 1, _SLAB):
                    anchor, content, start, windows, again = segments_of(data[first : first + _SLAB + least - 1], grams, least, gram)
                    found.append((anchor.view(np.int64), content.view(np.int64), start + first, windows, again))
                    rows.append(np.full(len(start), row))
            if found:
                at = pa.array(np.concatenate(rows))
                columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), *columns], schema.names)

    return documents.select(ID, "text_key", F.col("text").cast("binary")).mapInArrow(run, schema)


def _suffix_ranks(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array and its inverse, by sorting prefixes of doubled length."""
    n, step = len(symbols), 4
    padded = np.concatenate([symbols.astype(np.uint64) + np.uint64(1), np.zeros(step, np.uint64)])
    key = np.zeros(n, np.uint64)
    for k in range(step):
        key = (key << np.uint64(9)) | padded[k : k + n]
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])]).astype(np.uint64)
        if rank[order[-1]] == n - 1:
            return order, rank.astype(np.int64)
        key = (rank + np.uint64(1)) << np.uint64(32)
        if step < n:
            key[: n - step] |= rank[step:] + np.uint64(1)
        step *= 2


def undivided_suffixes(symbols: np.ndarray, least: int) -> np.ndarray:
    """For every position of ``symbols``: whether the ``least`` symbols from it
    on also start elsewhere.

    Between neighbours in suffix order that have the symbol ``c`` before them,
    the strings extended by ``c`` divide one level after anything between the
    two does. So each level's divisions give the next level's.
    """
    n = len(symbols)
    order, rank = _suffix_ranks(symbols)
    before = symbols[order - 1].astype(np.int64)
    target = rank[order - 1]
    by_symbol = np.argsort(before.astype(np.int16), kind="stable")
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    # The previous place with the same symbol before it, while undivided from it.
    previous, waiting = np.zeros(n, np.int64), np.zeros(n, bool)
    previous[by_symbol[1:]], waiting[by_symbol[1:]] = by_symbol[:-1], same
    pending = np.flatnonzero(waiting)
    divided = np.zeros(n + 1, bool)
    first = symbols[order]
    fresh = np.flatnonzero(first[1:] != first[:-1]) + 1
    divided[0] = divided[n] = True
    divided[fresh] = True
    for _ in range(1, least):
        if not len(fresh):
            break
        # Places up to the next division are all that a new one can divide.
        known = np.flatnonzero(divided)
        sizes = known[np.searchsorted(known, fresh, "right")] - fresh
        if sizes.sum() < len(pending):
            division = np.repeat(fresh, sizes)
            place = division + np.arange(len(division)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            hit = place[waiting[place] & (previous[place] < division)]
        else:
            pending = pending[waiting[pending]]
            marks = np.zeros(n + 1, np.int32)
            marks[fresh] = 1
            marks = np.cumsum(marks)
            hit = pending[marks[pending] > marks[previous[pending]]]
        waiting[hit] = False
        fresh = np.sort(target[hit])
        fresh = fresh[~divided[fresh]]
        divided[fresh] = True
    repeated = np.empty(n, bool)
    repeated[order] = ~divided[:-1] | ~divided[1:]
    return repeated


def repeated_windows(parts: list[bytes], least: int) -> list[list[tuple[int, int]]]:
    """For each part: runs ``(first, end)`` of starts of ``least`` bytes that
    also start elsewhere in the parts."""
    sizes = np.array([len(p) for p in parts])
    ends = np.cumsum(sizes + 1)
    symbols = np.zeros(int(ends[-1]), np.int16)
    for part, end in zip(parts, ends):
        symbols[end - 1 - len(part) : end - 1] = np.frombuffer(part, np.uint8).astype(np.int16) + 1
    repeated = undivided_suffixes(symbols, least)
    out = []
    for size, end in zip(sizes, ends):
        own = repeated[end - 1 - size : max(end - least, end - 1 - size)]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], own.astype(np.int8), [0]])))
        out.append([(int(a), int(b)) for a, b in edges.reshape(-1, 2)])
    return out


def _indexed(pieces: DataFrame, least: int) -> DataFrame:
    """Runs of repeated windows in segments that share an anchor with others.
    ``pieces``: the columns of a segment and its ``bytes``."""
    run_type = T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([*[T.StructField(c, T.LongType()) for c in _SEGMENT], T.StructField("runs", run_type)])

    def search(held: list[tuple]) -> pa.RecordBatch:
        runs = repeated_windows([h[3] for h in held], least)
        some = [(*h[:3], [{"first": a, "end": b} for a, b in r]) for h, r in zip(held, runs) if r]
        types = [pa.int64()] * 3 + [pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))]
        return pa.RecordBatch.from_arrays([pa.array([s[k] for s in some], t) for k, t in enumerate(types)], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if size > _INDEXED and row[0] != held[-1][0]:
                    yield search(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield search(held)

    return pieces.select(*_SEGMENT, "bytes").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, schema)


def _counted(pieces: DataFrame, least: int) -> DataFrame:
    """As :func:`_indexed`, for anchors with very many different segments. Their
    windows are dealt out by a hash of their whole content and counted.

    A window in very many segments is counted in parts. Where a part holds it
    once, one row of every part tells whether it stands in another.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.col("windows") - 1)
    hashes = F.transform(starts, lambda x: F.xxhash64(F.substring("bytes", (x + 1).cast("int"), F.lit(least))))
    windows = pieces.select(*_SEGMENT, F.posexplode(hashes).alias("first", "window")).withColumn("part", F.pmod("content", F.lit(_PARTS)))
    part = Window.partitionBy("window", "part")
    nth = F.row_number().over(part.orderBy(*_SEGMENT, "first"))
    marked = windows.select("*", F.count(F.lit(1)).over(part).alias("alike"), nth.alias("nth"))
    parts = F.count(F.lit(1)).over(Window.partitionBy("window"))
    lone = marked.where("nth = 1").withColumn("parts", parts).where("alike = 1 AND parts > 1").drop("parts")
    run = F.struct(F.col("first").cast("long").alias("first"), (F.col("first") + 1).cast("long").alias("end"))
    return marked.where("alike > 1").unionByName(lone).groupBy(*_SEGMENT).agg(F.collect_list(run).alias("runs"))


def repeated_spans(docs: DataFrame, least: int = LEAST_BYTES, gram: int = GRAM_BYTES) -> DataFrame:
    """``(doc_id, text_key, spans)``: for every document with repeated strings
    the byte ranges ``(start, end)`` that they cover, which may overlap."""
    documents = texts(docs)
    scratch = Scratch(docs.sparkSession, "repeats")
    every, path = scratch.write(_scan(documents, least, gram))
    anchors = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("times"), F.max("again").alias("twice")).where("times > 1 OR twice")
    segments = scratch.keep(every.join(anchors.select("anchor"), "anchor"))
    scratch.drop(path)

    kinds = segments.groupBy(*_SEGMENT).agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(ID, "text_key", "start")).alias("at"), F.max("again").alias("again")
    )
    sizes = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.sum(F.col("windows") + (least - 1)).alias("bytes"))
    kinds = scratch.keep(kinds.join(sizes, "anchor"))

    crowded = ((F.col("kinds") > 1) & (F.col("bytes") > _CROWDED)).alias("crowded")
    asked = kinds.where("kinds > 1 OR (again AND copies = 1)")
    asked = asked.select(f"at.{ID}", "at.text_key", F.struct(*_SEGMENT, F.col("at.start").alias("start"), crowded).alias("ask"))
    asked = asked.groupBy(ID, "text_key").agg(F.collect_list("ask").alias("asks"))
    wanted = asked.select(F.col(ID).alias("_id"), F.col("text_key").alias("_key"), "asks")
    held = documents.join(wanted, documents[ID].eqNullSafe(F.col("_id")) & (documents["text_key"] == F.col("_key")))
    data = F.col("text").cast("binary")
    names = [*_SEGMENT, "crowded"]
    cut = F.transform("asks", lambda a: F.struct(*[a[c].alias(c) for c in names], F.substring(data, a["start"] + 1, a["windows"] + (least - 1)).alias("bytes")))
    # Repeated rows of a document give its segments once.
    pieces = scratch.keep(held.dropDuplicates([ID, "text_key"]).select(F.explode(cut).alias("piece")).select("piece.*"))
    found = _indexed(pieces.where("NOT crowded"), least).unionByName(_counted(pieces.where("crowded"), least))

    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), F.col("windows").alias("end")))
    copied = kinds.where("copies > 1").select(*_SEGMENT, whole.alias("runs"))
    runs = found.unionByName(copied)
    spans = F.transform("runs", lambda r: F.struct((F.col("start") + r["first"]).alias("start"), (F.col("start") + r["end"] + (least - 1)).alias("end")))
    covered = segments.join(runs, _SEGMENT).select(ID, "text_key", spans.alias("spans"))
    return covered.groupBy(ID, "text_key").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted, disjoint and separate byte ranges covering the same bytes."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def cut_out(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``data`` without the bytes of disjoint sorted ``spans``."""
    starts, ends = [0, *[e for _, e in spans]], [*[s for s, _ in spans], len(data)]
    return b"".join([data[a:b] for a, b in zip(starts, ends)])


def _with_spans(docs: DataFrame, least: int, gram: int) -> DataFrame:
    """Whole documents with their covered byte ranges, null where there are none."""
    return with_columns_of(docs, repeated_spans(docs, least, gram), ["spans"])


def _ranges(column: pd.Series) -> Iterator[list[tuple[int, int]] | None]:
    return (None if spans is None else merged([(s["start"], s["end"]) for s in spans]) for spans in column)


def repeat_report(docs: DataFrame, least: int = LEAST_BYTES, gram: int = GRAM_BYTES) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` per document.

    Every byte inside a string of ``least`` bytes that also starts anywhere
    else counts as removed, in all its places. Texts are UTF-8 bytes; a null
    text is empty; a repeated row repeats all its strings.
    """

    @F.pandas_udf("n_removed long, n_spans long, kept_sha256 string")
    def remove(data: pd.Series, spans: pd.Series) -> pd.DataFrame:
        found = []
        for text, cut in zip(data, _ranges(spans)):
            if cut is None:
                found.append((0, 0, None))
            else:
                found.append((sum(b - a for a, b in cut), len(cut), hashlib.sha256(cut_out(text, cut)).hexdigest()))
        return pd.DataFrame(found, columns=["n_removed", "n_spans", "kept_sha256"])

    rows = _with_spans(docs, least, gram)
    text = F.coalesce(F.col(f"row.{TEXT}"), F.lit(""))
    touched = F.when(F.col("spans").isNotNull(), text.cast("binary"))
    done = rows.select(F.col(f"row.{ID}").alias(ID), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"), remove(touched, "spans").alias("r"))
    return done.select(ID, "n_bytes", "r.n_removed", "r.n_spans", F.coalesce("r.kept_sha256", "whole").alias("kept_sha256"))


def remove_repeats(docs: DataFrame, least: int = LEAST_BYTES, gram: int = GRAM_BYTES) -> DataFrame:
    """The documents, all columns, without their repeated strings. A character
    that a cut goes through is dropped whole."""

    @F.pandas_udf("string")
    def remove(data: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if c is None else cut_out(t, c).decode("utf-8", "ignore") for t, c in zip(data, _ranges(spans))], dtype=object)

    rows = _with_spans(docs, least, gram)
    touched = F.when(F.col("spans").isNotNull(), F.col(f"row.{TEXT}").cast("binary"))
    rows = rows.withColumn("left", remove(touched, "spans"))
    return replace_text(rows, docs.columns, F.coalesce("left", f"row.{TEXT}"))
