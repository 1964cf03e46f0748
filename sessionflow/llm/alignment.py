"""Align the tokens that two tokenizers make of the same texts.

A byte-level tokenizer (A) and a sentence-piece one (B) cut a text at different
places. Where both cut, the text falls into groups; inside a group, every token
of A is linked with the tokens of B that it overlaps. How many documents hold a
pair of identifiers linked tells how well the two belong together.

Most groups are one token of either side with the same bytes. An array made
once from the vocabularies gives for each identifier of A the one of B with the
same bytes, so such pairs are counted in a vector as long as A's vocabulary, one
per task. Only other pairs go through a shuffle, each once per block of
documents: the blocks keep their documents' links, and the counts come back to
them.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.llm.common import ID, in_place_order, known_text
from sessionflow.sources.scratch import Scratch

# Characters of text in a block, about. A single text may be longer.
_BLOCK = 1 << 23
# Stretches between spaces that are aligned together, about.
_SLAB = 1 << 17
# Stretches whose tokens a worker remembers; beyond that it starts afresh.
_REMEMBERED = 800_000
# The same for the characters in them: without spaces, a stretch is a whole text.
_REMEMBERED_CHARS = 1 << 24
_GAP = re.compile(r"(?<=\S) ")
_SPACE = "▁"


def byte_level_symbols() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: printable
    Latin-1 characters stand for themselves, the other bytes for those from
    U+0100 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenPair:
    """Both tokenizers, the bytes of their tokens, and A's twins in B.

    A text is cut before every single space that follows a visible character.
    Neither tokenizer has a token that goes over such a place, so the stretches
    between are encoded one by one, each once, and remembered.
    """

    def __init__(self, definition: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_str(definition)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=pieces)
        symbols = byte_level_symbols()
        # Special tokens are spelt plainly; no text is ever encoded to them.
        self._bytes_a = [bytes(symbols.get(c, 63) for c in self._a.id_to_token(i) or "") for i in range(self._a.get_vocab_size())]
        names = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._bytes_b = [bytes([int(n[3:5], 16)]) if self._b.is_byte(i) else n.replace(_SPACE, " ").encode() for i, n in enumerate(names)]
        self._cuts = not any(re.search(f"[^{_SPACE}]{_SPACE}", n) for n in names)
        self._lone_space = np.array([self._b.piece_to_id(_SPACE)], np.int32)

        self.lengths_a = np.array([len(x) for x in self._bytes_a])
        self.lengths_b = np.array([len(x) for x in self._bytes_b])
        proper = {x: i for i, x in enumerate(self._bytes_b) if not self._b.is_control(i) and not self._b.is_unknown(i)}
        self.twins = np.array([proper.get(x, -1) for x in self._bytes_a])
        self._known: dict[str, tuple[bytes, bytes] | None] = {}
        self._chars = 0

    def _learn(self, stretches: list[str]) -> None:
        ids_a = [e.ids for e in self._a.encode_batch_fast([" " + s for s in stretches], add_special_tokens=False)]
        ids_b = self._b.encode(stretches, num_threads=1)
        for stretch, a, b in zip(stretches, ids_a, ids_b):
            b = b if stretch else self._lone_space
            spelt = (" " + stretch).encode()
            same = b"".join([self._bytes_a[i] for i in a]) == spelt == b"".join([self._bytes_b[i] for i in b])
            self._known[stretch] = (np.array(a, np.int32).tobytes(), np.array(b, np.int32).tobytes()) if same else None

    def tokens(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]] | None:
        """The identifiers of A and B for a space and the text, in parts that
        end at the same byte; None if the tokens of either don't give the text back."""
        stretches = _GAP.split(text) if self._cuts else [text]
        if len(self._known) > _REMEMBERED or self._chars > _REMEMBERED_CHARS:
            self._known.clear()
            self._chars = 0
        if new := set(stretches).difference(self._known):
            self._chars += sum(map(len, new))
            self._learn(list(new))
        found = list(map(self._known.__getitem__, stretches))
        if None in found:
            return None
        parts = (found[i : i + _SLAB] for i in range(0, len(found), _SLAB))
        return (tuple(np.frombuffer(b"".join([p[k] for p in part]), np.int32) for k in (0, 1)) for part in parts)


class _Spelling:
    """Texts like ``a1,a2|b1;a3|b2,b3`` from identifiers."""

    def __init__(self, count: int):
        self._table = [f"{i}{mark}".encode() for i in range(count) for mark in ",|;"]

    def spell(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> list[bytes]:
        """Each identifier with the mark after it, group by group."""
        last_a, last_b = (np.append(g[1:] != g[:-1], True) for g in (group_a, group_b))
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        codes = np.concatenate([3 * a + last_a, 3 * b + 2 * last_b])[order]
        return list(map(self._table.__getitem__, codes.tolist()))


class _Block:
    """The alignments of some documents, gathered slab by slab."""

    def __init__(self, pair: TokenPair, spelling: _Spelling):
        self._pair, self._spelling = pair, spelling
        self._sizes: list[np.ndarray] = []
        self._links: list[tuple[np.ndarray, np.ndarray]] = []
        self._digests: list = []
        self._held: list[tuple[int, np.ndarray, np.ndarray]] = []
        self._waiting = 0
        self.chars = 0

    def __len__(self) -> int:
        return len(self._digests)

    def add(self, text: str) -> None:
        row = len(self._digests)
        self._digests.append(None)
        self.chars += len(text)
        for a, b in (text and self._pair.tokens(text)) or ():
            self._held.append((row, a, b))
            self._waiting += len(a)
            if self._waiting > _SLAB:
                self._align()

    def _align(self) -> None:
        """Groups and links of the held tokens. Parts end at the same byte on
        both sides, so they are aligned as one long text."""
        if not self._held:
            return
        rows, parts_a, parts_b = zip(*self._held)
        self._held, self._waiting = [], 0
        a, b = np.concatenate(parts_a).astype(np.int64), np.concatenate(parts_b).astype(np.int64)
        end_a, end_b = np.cumsum(self._pair.lengths_a[a]), np.cumsum(self._pair.lengths_b[b])
        first = np.searchsorted(end_b, end_a - self._pair.lengths_a[a], "right")
        last = np.searchsorted(end_b, end_a)
        common = end_a[end_b[last] == end_a]
        group_a, group_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)

        many = last - first + 1
        upto = np.cumsum(many)
        other = np.arange(upto[-1]) - np.repeat(upto - many - first, many)
        row_a = np.repeat(rows, [len(p) for p in parts_a])
        codes = np.repeat(a, many) * len(self._pair.lengths_b) + b[other]
        keys = np.repeat(row_a, many) * (len(self._pair.lengths_a) * len(self._pair.lengths_b)) + codes
        self._links.append(np.unique(keys, return_counts=True))

        sizes = [np.array([len(p) for p in parts]) for parts in (parts_a, parts_b)]
        ends = np.cumsum(sizes[0] + sizes[1])
        groups = np.diff(np.append(0, group_a[np.cumsum(sizes[0]) - 1] + 1))
        self._sizes.append(np.column_stack([rows, *sizes, groups]))

        spelt = self._spelling.spell(a, b, group_a, group_b)
        for row, start, end in zip(rows, np.append(0, ends).tolist(), ends.tolist()):
            if self._digests[row] is None:
                self._digests[row] = hashlib.sha256()
            else:
                self._digests[row].update(b";")
            self._digests[row].update(b"".join(spelt[start:end])[:-1])

    def finish(self) -> dict[str, np.ndarray | list]:
        """Per document its sizes and digest; and its links as places in the
        block's list of distinct pairs, with how often each occurs."""
        self._align()
        n = len(self._digests)
        sizes = np.concatenate(self._sizes or [np.zeros((0, 4), np.int64)])
        totals = [np.bincount(sizes[:, 0], sizes[:, k], n).astype(np.int64) for k in (1, 2, 3)]
        keys = np.concatenate([k for k, _ in self._links]) if self._links else np.zeros(0, np.int64)
        times = np.concatenate([t for _, t in self._links]) if self._links else np.zeros(0, np.int64)
        # A long document's links come from several slabs.
        order = np.argsort(keys, kind="stable")
        keys, times = keys[order], times[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        keys, times = keys[starts], np.add.reduceat(times, starts) if len(starts) else times
        row, code = np.divmod(keys, len(self._pair.lengths_a) * len(self._pair.lengths_b))
        codes, place, held_by = np.unique(code, return_inverse=True, return_counts=True)
        return {
            "totals": [*totals, np.bincount(row, times, n).astype(np.int64)],
            "digests": [d.hexdigest() if d else "" for d in self._digests],
            "row_ends": np.searchsorted(row, np.arange(n), "right"),
            "codes": codes,
            "places": place.astype(np.int32),
            "times": times.astype(np.int32),
            "held_by": held_by.astype(np.int64),
        }


_SIZES = ("n_a", "n_b", "n_groups", "n_links")
_LONGS = ("row_ends", "codes", "held_by", "twin_counts")


def _listed(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _blocks(docs: DataFrame, definition: str, pieces: bytes) -> DataFrame:
    """Blocks of aligned documents. A task's last row holds no documents but
    ``twin_counts``: for each identifier of A, how many documents link it to its twin."""
    shared = docs.sparkSession.sparkContext.broadcast((definition, pieces))
    kinds = {ID: docs.schema[ID].dataType} | dict.fromkeys(_SIZES, T.LongType()) | {"groups_sha256": T.StringType()}
    doc = T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])
    schema = T.StructType(
        [T.StructField("docs", T.ArrayType(doc))]
        + [T.StructField(c, T.ArrayType(T.LongType())) for c in _LONGS]
        + [T.StructField(c, T.ArrayType(T.IntegerType())) for c in ("places", "times")]
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenPair(*shared.value)
        spelling = _Spelling(max(len(pair.lengths_a), len(pair.lengths_b)))
        twin_counts = np.zeros(len(pair.lengths_a), np.int64)
        nothing, none = pa.array([], pa.int64()), None

        def row(ids: pa.Array, found: dict) -> pa.RecordBatch:
            nonlocal none
            a, b = np.divmod(found["codes"], len(pair.lengths_b))
            twin = pair.twins[a] == b
            twin_counts[a[twin]] += found["held_by"][twin]
            held_by = np.where(twin, 0, found["held_by"])
            columns = [ids, *map(pa.array, found["totals"]), pa.array(found["digests"], pa.string())]
            docs = pa.StructArray.from_arrays(columns, doc.names)
            none = docs.slice(0, 0)
            lists = [pa.array(found["row_ends"], pa.int64()), pa.array(found["codes"]), pa.array(held_by), nothing, pa.array(found["places"]), pa.array(found["times"])]
            return pa.RecordBatch.from_arrays([_listed(docs), *map(_listed, lists)], schema.names)

        for batch in batches:
            start, block = 0, _Block(pair, spelling)
            for text in batch.column(1):
                block.add(text.as_py())
                if block.chars >= _BLOCK:
                    yield row(batch.column(0).slice(start, len(block)), block.finish())
                    start, block = start + len(block), _Block(pair, spelling)
            if len(block):
                yield row(batch.column(0).slice(start), block.finish())
        if twin_counts.any():
            empty = pa.array([], pa.int32())
            lists = [nothing, nothing, nothing, pa.array(twin_counts), empty, empty]
            yield pa.RecordBatch.from_arrays([_listed(none), *map(_listed, lists)], schema.names)

    return docs.select(docs[ID].alias(ID), known_text(docs).alias("text")).mapInArrow(align, schema)


def _vector(rows: DataFrame, length: int) -> np.ndarray:
    """``(a, n)`` rows, at most one per identifier of A, as an array."""
    vector = np.zeros(length, np.int64)
    for a, n in rows.collect():
        vector[a] = n
    return vector


def token_alignment(docs: DataFrame, tokenizer_path: str, pieces_path: str) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``.

    A encodes a space and the text, B the text, to which it adds a space itself.
    A link's count is the number of documents that hold its pair of identifiers
    linked. ``n_best`` counts the links whose count is the highest of their token of
    A, ties included; ``count_sum`` adds up the counts of all links. The digest is of
    the groups, written ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that the tokens of either side don't give
    back byte by byte, have no tokens: zeros and an empty digest. Repeated rows
    are documents of their own.
    """
    with open(tokenizer_path, encoding="utf-8") as f, open(pieces_path, "rb") as g:
        definition, pieces = f.read(), g.read()
    pair = TokenPair(definition, pieces)
    n_a, n_b = len(pair.lengths_a), len(pair.lengths_b)
    scratch = Scratch(docs.sparkSession, "alignment")
    stored = scratch.keep(_blocks(docs, definition, pieces).withColumn("block", F.monotonically_increasing_id()), large_rows=True)

    # Both vectors have one number per identifier of A, whatever the corpus.
    twins = stored.select(F.posexplode("twin_counts").alias("a", "n")).where("n > 0").groupBy("a").agg(F.sum("n").alias("n"))
    twin_counts = _vector(twins, n_a)

    blocks = stored.where(F.size("docs") > 0)
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("codes", "held_by")).alias("place", "p")).where("p.held_by > 0")
    everywhere = F.sum("p.held_by").over(Window.partitionBy("p.codes"))
    counted = scratch.keep(pairs.select("block", "place", "p.codes", everywhere.alias("n")))
    most = _vector(counted.groupBy(F.floor(F.col("codes") / n_b).alias("a")).agg(F.max("n").alias("n")), n_a)
    vectors = docs.sparkSession.sparkContext.broadcast((twin_counts, np.maximum(most, twin_counts)))

    back = counted.groupBy("block").agg(in_place_order("n").alias("counts"))
    held = blocks.join(back, "block", "left")
    doc = stored.schema["docs"].dataType.elementType
    schema = T.StructType([T.StructField("doc", doc), T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twin_counts, most = vectors.value
        for batch in batches:
            for docs, ends, codes, held_by, places, times, counts in zip(*batch.columns):
                own = codes.values.to_numpy()
                count = twin_counts[own // n_b]
                if counts.is_valid:
                    count[held_by.values.to_numpy() > 0] = counts.values.to_numpy()
                best = count == most[own // n_b]
                at, often = places.values.to_numpy(), times.values.to_numpy().astype(np.int64)
                edges = np.concatenate([[0], ends.values.to_numpy()])
                sums = [np.diff(np.concatenate([[0], np.cumsum(often * x[at])])[edges]) for x in (best, count)]
                yield pa.RecordBatch.from_arrays([docs.values, *map(pa.array, sums)], schema.names)

    columns = ["docs", "row_ends", "codes", "held_by", "places", "times", "counts"]
    found = held.select(*columns).mapInArrow(judge, schema)
    return found.select(f"doc.{ID}", *[f"doc.{c}" for c in _SIZES], "n_best", "count_sum", "doc.groups_sha256")
