"""Byte-level byte-pair encoding with a given table of merge ranks.

A text is split by a pattern, and each match is encoded on its own: the
adjacent pair with the lowest rank is merged until no pair has one. The pairs
wait in a queue made for long matches: one bucket per merge rank holds the
positions of its pairs in a linked list of parts, and a two-level bitmap over
the ranks finds the lowest bucket in use by its first set bit. An entry whose
pair has changed meanwhile is skipped when it comes up. The cost of a match is
thus nearly in proportion to its length.

Words are short and many, so all new words of a run of texts share one such
queue over arrays. Its buckets each hold a range of ranks, and taking the lowest
bucket merges the pair with the lowest rank of every word in it at once.
"""

from __future__ import annotations

import base64
import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.llm.common import ID, known_text

# The public split pattern for this kind of vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space by the Unicode property, as the encoding libraries take it.
_SPACE = r"\t-\r \x85\xa0  -     　"
# Parts of texts whose ids a worker remembers; beyond that it starts afresh.
_CACHED = 400_000
# Longer parts have a queue of their own and are not worth remembering.
_LONG = 64
# Bytes of texts whose new words are merged together.
_RUN = 1 << 24
# The bitmap's lower level has one word per so many ranks.
_LEAF_BITS = 8
_LEAF_MASK = (1 << _LEAF_BITS) - 1
# The shared queue has one bucket per so many ranks.
_BUCKET_BITS = 10
# Above every rank: a part that forms no known pair with the next one.
_NO_PAIR = 1 << 30


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of ``<base64> <rank>``."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}


def merge_parts(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one match of the split pattern."""
    if piece in ranks:
        return [ranks[piece]]
    size, rank_of = len(piece), ranks.get
    # The linked list of parts: where the next and the previous part start.
    after, before = list(range(1, size + 2)), list(range(-1, size + 1))
    # The rank of the pair that a part forms with the next one, if it has one.
    waiting: list[int | None] = [None] * size
    buckets: dict[int, list[int]] = {}
    leaves: dict[int, int] = {}
    top = 0
    changed = range(size)
    while True:
        for i in changed:
            j = after[i]
            waiting[i] = rank = rank_of(piece[i : after[j]]) if j < size else None
            if rank is None:
                continue
            if rank in buckets:
                heappush(buckets[rank], i)
            else:
                buckets[rank] = [i]
                leaf = rank >> _LEAF_BITS
                leaves[leaf] = leaves.get(leaf, 0) | 1 << (rank & _LEAF_MASK)
                top |= 1 << leaf
        while top:
            leaf = (top & -top).bit_length() - 1
            bits = leaves[leaf]
            rank = (leaf << _LEAF_BITS) + (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            i = heappop(bucket)  # the leftmost
            if not bucket:
                del buckets[rank]
                leaves[leaf] = bits = bits & (bits - 1)
                if not bits:
                    top &= top - 1
            if waiting[i] == rank:
                break
        else:
            break
        gone = after[i]
        after[i] = following = after[gone]
        before[following] = i
        waiting[gone] = None
        changed = (i, before[i]) if i else (i,)
    out, i = [], 0
    while i < size:
        out.append(ranks[piece[i : after[i]]])
        i = after[i]
    return out


class _Pairs:
    """The ranks of two tokens' joined bytes, for arrays of tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        found = []
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                left, right = ranks.get(token[:k]), ranks.get(token[k:])
                if left is not None and right is not None:
                    found.append((left << 32 | right, rank))
        self._keys, self._ranks = np.array(sorted(found), np.int64).reshape(-1, 2).T.copy()
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs, and ``_NO_PAIR`` where there is none."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, wanted), len(self._keys) - 1)
        return np.where(self._keys[at] == wanted, self._ranks[at], _NO_PAIR)


def merge_words(words: list[bytes], pairs: _Pairs) -> list[tuple[int, ...]]:
    """Token ids of many short matches, as ``merge_parts`` gives for each."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    word = np.repeat(np.arange(len(words)), lengths)
    size, ends = len(word), np.cumsum(lengths)
    # One more place, without a token, stands before and after every word.
    token = np.append(pairs.of_byte[np.frombuffer(b"".join(words), np.uint8)], _NO_PAIR)
    after, before = np.arange(1, size + 2), np.arange(-1, size)
    after[ends - 1] = before[ends - lengths] = size
    waiting = np.full(size + 1, _NO_PAIR)
    alive = np.ones(size, bool)
    lowest = np.full(len(words), np.iinfo(np.int64).max)
    buckets: dict[int, list[np.ndarray]] = defaultdict(list)
    used = 0
    changed = np.arange(size)
    while True:
        waiting[changed] = ranks = pairs.rank(token[changed], token[after[changed]])
        changed, bucket = changed[ranks < _NO_PAIR], ranks[ranks < _NO_PAIR] >> _BUCKET_BITS
        for b in np.flatnonzero(np.bincount(bucket)).tolist():
            buckets[b].append(changed[bucket == b])
            used |= 1 << b
        if not used:
            break
        b = (used & -used).bit_length() - 1
        at = np.concatenate(buckets.pop(b))
        at = at[waiting[at] >> _BUCKET_BITS == b]
        # The lowest rank of each word goes first, and of equal ones the leftmost.
        order = waiting[at] << 32 | at
        np.minimum.at(lowest, word[at], order)
        left = at[order != lowest[word[at]]]
        taken = np.unique(word[at])
        first = lowest[taken] & 0xFFFFFFFF
        lowest[taken] = np.iinfo(np.int64).max
        if len(left):
            buckets[b].append(left)
        else:
            used &= used - 1
        gone = after[first]
        token[first] = waiting[first]
        after[first] = following = after[gone]
        before[following] = first
        waiting[gone], alive[gone] = _NO_PAIR, False
        changed = np.concatenate([first, before[first]])
        changed = changed[changed < size]
    ids = tuple(token[:size][alive].tolist())
    stops = np.cumsum(np.bincount(word[alive], minlength=len(words))).tolist()
    return [ids[a:b] for a, b in zip([0, *stops], stops)]


class ByteEncoder:
    """Encodes and decodes arrays of whole texts with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks, self._pairs = ranks, _Pairs(ranks)
        token_of = {i: t for t, i in ranks.items()}
        self._tokens = pa.array([token_of.get(i) for i in range(max(token_of) + 1)], pa.binary())
        pattern = pattern.replace(r"[^\s", f"[^{_SPACE}").replace(r"\S", f"[^{_SPACE}]").replace(r"\s", f"[{_SPACE}]")
        self._split = regex.compile(pattern).findall
        self._known: dict[bytes, tuple[int, ...]] = {}

    def _chunks(self, texts: pa.Array) -> pa.ListArray:
        """Parts of each text whose encodings follow each other: a single space
        always opens a match, unless more white space or nothing follows it."""
        uneven = pc.match_substring_regex(texts, rf"\A(?: |\z)| (?:[{_SPACE}]|\z)")
        # No UTF-8 text has this byte.
        marked = pc.replace_substring(texts.filter(pc.invert(uneven)).cast(pa.binary()), b" ", b"\xff ")
        chunks = pc.split_pattern(marked, b"\xff")
        if not pc.any(uneven).as_py():
            return chunks
        others = [[m.encode("utf-8") for m in self._split(t)] for t in texts.filter(uneven).to_pylist()]
        places = np.argsort(np.argsort(uneven.to_numpy(zero_copy_only=False), kind="stable"))
        return pa.concat_arrays([chunks, pa.array(others, chunks.type)]).take(pa.array(places))

    def _merged(self, chunks: list[bytes]) -> dict[bytes, tuple[int, ...]]:
        """The ids of chunks met for the first time."""
        split = [tuple([m.encode("utf-8") for m in self._split(c.decode("utf-8"))]) for c in chunks]
        matches = list(set().union(*split))
        ids = {m: (self._ranks[m],) for m in matches if m in self._ranks}
        ids |= {m: tuple(merge_parts(m, self._ranks)) for m in matches if m not in ids and len(m) >= _LONG}
        words = [m for m in matches if m not in ids]
        if words:
            ids |= zip(words, merge_words(words, self._pairs))
        return {c: ids[own[0]] if len(own) == 1 else tuple([i for m in own for i in ids[m]]) for c, own in zip(chunks, split)}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text."""
        chunks, known = self._chunks(texts), self._known
        coded = chunks.values.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [c for c in distinct if c not in known]
        known |= self._merged(new)
        ids = [known[c] for c in distinct]
        for c in new:
            if len(c) >= _LONG:
                del known[c]
        if len(known) > _CACHED:
            known.clear()
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        flat = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])
        of_chunks = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)).take(coded.indices)
        return pa.ListArray.from_arrays(of_chunks.offsets.take(chunks.offsets), of_chunks.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each text's token ids stand for."""
        return _joined(ids, self._tokens.take(ids.flatten()), b"")


def _joined(like: pa.ListArray, values: pa.Array, between: str | bytes) -> pa.Array:
    """``values``, grouped as the lists of ``like`` are, joined to one value each."""
    ends = np.cumsum([0, *pc.list_value_length(like).to_pylist()], dtype=np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), values), between)


@lru_cache(maxsize=1)
def _encoder(content: bytes, pattern: str = SPLIT_PATTERN) -> ByteEncoder:
    """One encoder for all tasks of a worker process."""
    return ByteEncoder(read_ranks(content), pattern)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Identifiers and texts, so many at a time that their ids fit in memory."""
    for batch in batches:
        run = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(), dtype=np.int64) // _RUN
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(run)]
        for start, end in pairwise(cuts):
            part = batch.slice(start, end - start)
            if len(part):
                yield part.column(0), part.column(1)


def _broadcast_ranks(df: DataFrame, ranks_path: str):
    with open(ranks_path, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``(doc_id, ids)``: token ids of every text; none for a null or empty one."""
    content = _broadcast_ranks(docs, ranks_path)
    schema = T.StructType([T.StructField(ID, docs.schema[ID].dataType), T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value, pattern)
        for doc_id, text in _runs(batches):
            yield pa.RecordBatch.from_arrays([doc_id, encoder.encode(text)], schema.names)

    return docs.select(docs[ID].alias(ID), known_text(docs).alias("text")).mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``(doc_id, text)`` from ``(doc_id, ids)``; ids that end inside a
    character give a replacement character there, and null ids no text."""
    content = _broadcast_ranks(encoded, ranks_path)
    schema = T.StructType([T.StructField(ID, encoded.schema[ID].dataType), T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value)
        for batch in batches:
            texts = [b.decode("utf-8", "replace") for b in encoder.decode(batch.column(1)).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], schema.names)

    return encoded.select(ID, F.coalesce("ids", F.array().cast("array<int>")).alias("ids")).mapInArrow(run, schema)


def encoding_digests(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: a check of encoding
    and decoding that moves no ids. Null texts count as empty."""
    content = _broadcast_ranks(docs, ranks_path)
    schema = T.StructType(
        [
            T.StructField(ID, docs.schema[ID].dataType),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids_sha256", T.StringType()),
            T.StructField("decoded_sha256", T.StringType()),
        ]
    )

    def sha256(column: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(v).hexdigest() for v in column.cast(pa.binary()).to_pylist()], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value, pattern)
        for doc_id, text in _runs(batches):
            ids = encoder.encode(text)
            written = _joined(ids, ids.flatten().cast(pa.string()), ",")
            counts = pc.list_value_length(ids).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([doc_id, counts, sha256(written), sha256(encoder.decode(ids))], schema.names)

    return docs.select(docs[ID].alias(ID), known_text(docs).alias("text")).mapInArrow(run, schema)
