"""Pack tokenised documents into as few fixed-length sequences as possible.

A document is its token ids followed by one end id. Only documents longer than
a sequence are cut, into full pieces and a rest. What decides the packing is
how many pieces there are of each length, at most ``capacity`` numbers, so the
driver plans with those counts whatever the size of the corpus:

* The longest pieces left open sequences. Sums of one, two and three available
  lengths are indexed, and where one equals a sequence's gap exactly, as many
  sequences as the counts allow are filled with it at once.
* Where no sum fits exactly, the gap takes the longest piece that fits, and
  what remains of it is looked up again.

Every piece then finds its place from its length and its number among the
pieces of that length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized, normalize

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.llm.common import ID, known_text
from sessionflow.operators.positions import number_in_groups
from sessionflow.sources.scratch import Scratch

CAPACITY = 4096
END_ID = 1
# Words whose ids a worker remembers; beyond that it starts afresh.
_CACHED_WORDS = 800_000
# Separators that Python's split() takes for white space and the tokenizer doesn't.
_SPLIT_ONLY = "\x1c\x1d\x1e\x1f"


class WordTokens:
    """Token ids of whole texts, as little-endian unsigned 32-bit numbers.

    The vocabulary lower-cases, drops white space and never joins over it, so
    each word is encoded once and remembered. Plain words of letters go
    straight to the tokenizer's merge model, everything else through the whole
    tokenizer.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._spelt = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if word.isalpha():
            spelt = word if word.isascii() else self._spelt(word)[0][0]
            ids = array("I", [t.id for t in self._model.tokenize(spelt)]).tobytes()
        elif word[-1] in ".," and word[:-1].isalpha():
            ids = self._remembered(word[:-1]) + self._remembered(word[-1])
        else:
            return self._encode(word)
        return ids

    def _remembered(self, word: str) -> bytes:
        if (ids := self._known.get(word)) is None:
            ids = self._known[word] = self._word(word)
        return ids

    def ids(self, text: str) -> bytes:
        """The ids of ``text``, exactly as the tokenizer gives them."""
        lower = normalize("NFC", text).lower()
        if "\u03a3" in text or any(c in text for c in _SPLIT_ONLY) or not is_normalized("NFC", lower):
            return self._encode(text)
        if len(self._known) > _CACHED_WORDS:
            self._known.clear()
        words, known = lower.split(), self._known
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return b"".join(map(known.__getitem__, words))


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` and, if asked for, the
    piece's token ``ids`` as little-endian unsigned 32-bit numbers.

    A null or empty text is one piece that holds the end id alone.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    fields = [T.StructField(ID, docs.schema[ID].dataType), T.StructField("piece", T.IntegerType())]
    fields += [T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32")]
    fields += [T.StructField("ids", T.BinaryType())] * with_ids
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(definition.value)
        for batch in batches:
            rows, starts, parts = [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = tokens.ids(text.as_py()) + end
                for start in range(0, len(ids), step):
                    rows.append(row)
                    starts.append(start // 4)
                    parts.append(ids[start : start + step])
            at = np.array(starts, np.int64)
            columns = [
                batch.column(0).take(pa.array(rows, pa.int64())),
                pa.array((at // capacity).astype(np.int32)),
                pa.array(at),
                pa.array([len(p) // 4 for p in parts], pa.int64()),
                pa.array([zlib.crc32(p) for p in parts], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(parts, pa.binary())] * with_ids, [f.name for f in fields])

    return docs.select(docs[ID].alias(ID), known_text(docs).alias("text")).mapInArrow(cut, T.StructType(fields))


class _Lengths:
    """Counts of unplaced pieces by length, with an index of pair sums."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        self._spent = 0
        self._index()

    def _index(self) -> None:
        there = (self.left > 0).astype(np.float32)
        size = 2 * len(there)
        self._pairs = np.fft.irfft(np.fft.rfft(there, size) ** 2, size) > 0.5

    def take(self, lengths: tuple[int, ...], wanted: int) -> int:
        """Use up to ``wanted`` sets of ``lengths``; how many there were."""
        n = min(wanted, *(int(self.left[x]) // lengths.count(x) for x in lengths))
        for x in lengths:
            self.left[x] -= n
            self._spent += not self.left[x]
        if self._spent > 100:  # until then, entries for spent lengths are checked when met
            self._spent = 0
            self._index()
        return n

    def _pair(self, total: int) -> tuple[int, int] | None:
        low = np.flatnonzero(self.left[1 : total // 2 + 1]) + 1
        low = low[self.left[total - low] > (2 * low == total)]
        return (total - int(low[0]), int(low[0])) if len(low) else None

    def exactly(self, total: int) -> tuple[int, ...] | None:
        """One, two or three available lengths that sum to ``total``."""
        if self.left[total]:
            return (total,)
        if pair := self._pair(total):
            return pair
        first = np.flatnonzero(self.left[: total - 1])
        for x in first[self._pairs[total - first]][::-1]:
            self.left[x] -= 1
            pair = self._pair(total - int(x))
            self.left[x] += 1
            if pair:
                return (int(x), *pair)
        return None

    def longest(self, limit: int) -> int:
        """The longest available length up to ``limit``, or 0."""
        fits = np.flatnonzero(self.left[: limit + 1])
        return int(fits[-1]) if len(fits) else 0


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """How to fill sequences from ``counts[length]`` pieces of each length: the
    lengths put into a sequence, in order, and how many sequences get them."""
    lengths, plan = _Lengths(np.asarray(counts, np.int64)), []
    while first := lengths.longest(capacity):
        opened = [((first,), lengths.take((first,), int(lengths.left[first])))]
        while opened:
            held, n = opened.pop()
            gap = capacity - sum(held)
            more = gap and (lengths.exactly(gap) or ((best,) if (best := lengths.longest(gap)) else None))
            if not more:
                plan.append((held, n))
                continue
            taken = lengths.take(more, n)
            if n > taken:
                opened.append((held, n - taken))
            opened.append((held + more, taken))
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece``,
    ``length`` (1 to ``capacity``) and ``ids_crc32``. ``pieces`` is read more
    than once and must be a stored table."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    taken, slots, sequence = np.zeros(capacity + 1, np.int64), [], 0
    for held, n in plan_sequences(counts, capacity):
        offset = 0
        for length in held:
            slots.append((length, taken[length], sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    places = pieces.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        t = places.value
        keys = (t[:, 0] << 48) + t[:, 1]
        row = t[np.searchsorted(keys, (length.to_numpy(np.int64) << 48) + number.to_numpy(np.int64), "right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + number.to_numpy() - row[:, 1], "offset": row[:, 3]})

    numbered = number_in_groups(pieces, "length", [ID, "piece", "ids_crc32"], "number", buckets=max(8, int(counts.sum()) // 4_000_000))
    placed = numbered.withColumn("place", place("length", "number"))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Tokenise and pack ``docs``: the columns of :func:`token_pieces` with each
    piece's ``sequence_id`` and its ``offset`` there."""
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id, with_ids)
    return pack(Scratch(docs.sparkSession, "packing").keep(pieces), capacity)
