"""How text filters interact: what each removes, in every order of applying them.

Five filters judge a document (see :data:`FILTERS`). Which documents a filter
removes depends on the filters before it, so the audit counts all 120 orders.

Word counts come from a sparse document-term matrix. Tasks turn their texts into
shards of compressed rows over a word list of their own; the distinct words of
all shards get numbers, and each shard's list is translated with one row per
word, however often the word stands in its texts. A row's sum is the number of
words in a document, its number of entries that of distinct words.

Since a filter's decision doesn't depend on the order, documents are first
counted by the set of filters they fail; only these counts are spread over the
orders.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.llm.common import ID, in_place_order, known_text
from sessionflow.operators.ids import dense_ids
from sessionflow.sources.scratch import Scratch

# What makes a document fail each filter.
FILTERS = {
    "A": "fewer than 200 words",
    "B": "fewer than half of its words are distinct",
    "C": "more than 2% of its characters are capitals A to Z",
    "D": "holds one of # $ % & * |",
    "E": "its text is that of a document with a smaller identifier",
}
LEAST_WORDS = 200
ORDERS = ["".join(p) for p in permutations(FILTERS)]
# Bytes of text whose words share one list. A single text may be longer.
_SHARD = 1 << 24
# A long text is split into words in parts of about this size.
_PART = 1 << 20
_SPACE = re.compile(rb"[\t-\r ]")


def _words(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text (runs of anything but ASCII white space), in parts."""
    start = 0
    while start < len(data):
        cut = _SPACE.search(data, start + _PART)
        end = cut.start() if cut else len(data)
        yield data[start:end].split()
        start = end


def _shards(rows: DataFrame) -> DataFrame:
    """Shards of documents with their own word lists. ``rows``: ``doc``, a
    struct that is passed on, and ``text`` in bytes."""
    lists = {"words": T.StringType(), "row_ends": T.LongType(), "places": T.IntegerType(), "counts": T.IntegerType()}
    fields = [T.StructField("docs", T.ArrayType(rows.schema["doc"].dataType))]
    schema = T.StructType(fields + [T.StructField(name, T.ArrayType(kind)) for name, kind in lists.items()])

    def listed(values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, entries, known, size = [], [], defaultdict(), 0
        known.default_factory = known.__len__

        def shard() -> pa.RecordBatch:
            words = pa.array(list(known), pa.binary()).cast(pa.string())
            places, counts = (np.concatenate([e[k] for e in entries]).astype(np.int32) for k in (0, 1))
            ends = np.cumsum([len(e[0]) for e in entries])
            return pa.RecordBatch.from_arrays([listed(pa.concat_arrays(docs)), *[listed(pa.array(x)) for x in (words, ends, places, counts)]], schema.names)

        for batch in batches:
            start = 0
            for row, text in enumerate(batch.column(1)):
                data = text.as_py()
                found = [np.fromiter(map(known.__getitem__, w), np.int64, len(w)) for w in _words(data)]
                entries.append(np.unique(np.concatenate(found) if found else np.zeros(0, np.int64), return_counts=True))
                size += len(data)
                if size >= _SHARD:
                    docs.append(batch.column(0).slice(start, row + 1 - start))
                    yield shard()
                    docs, entries, size, start = [], [], 0, row + 1
                    known.clear()
            docs.append(batch.column(0).slice(start))
        if entries:
            yield shard()

    return rows.select("doc", "text").mapInArrow(cut, schema)


def term_matrix(rows: DataFrame) -> DataFrame:
    """The document-term matrix of ``rows`` (``doc``, ``text`` in bytes) in
    compressed sparse rows, one shard per row.

    ``docs`` names the shard's documents. Entries of document ``i`` end at
    ``row_ends[i]``; each has the word's number in ``columns``, the same in all
    shards, and how often it occurs in ``counts``.
    """
    scratch = Scratch(rows.sparkSession, "terms")
    shards = scratch.keep(_shards(rows).withColumn("shard", F.monotonically_increasing_id()))
    words = shards.select("shard", F.posexplode("words").alias("place", "word"))
    numbers = words.join(dense_ids(words, "word", "number"), "word")
    numbers = numbers.groupBy("shard").agg(in_place_order("number").alias("numbers"))
    columns = F.transform("places", lambda p: F.get("numbers", p))
    return shards.join(numbers, "shard", "left").select("docs", "row_ends", columns.alias("columns"), "counts")


def _row_totals(matrix: DataFrame) -> DataFrame:
    """``doc`` with its row's sum ``words`` and number of entries ``distinct``."""
    doc = matrix.schema["docs"].dataType.elementType
    schema = T.StructType([T.StructField("doc", doc), T.StructField("words", T.LongType()), T.StructField("distinct", T.LongType())])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, ends, counts in zip(*(c for c in batch.columns)):
                edges = np.concatenate([[0], ends.values.to_numpy()])
                upto = np.concatenate([[0], np.cumsum(counts.values.to_numpy(), dtype=np.int64)])
                yield pa.RecordBatch.from_arrays([docs.values, pa.array(np.diff(upto[edges])), pa.array(np.diff(edges))], schema.names)

    return matrix.select("docs", "row_ends", "counts").mapInArrow(total, schema)


def _judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, A, B, C, D, E, good, toxic, n)``: documents counted by the
    filters they fail and by their labels."""
    text = known_text(docs)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]", ""))
    doc = F.struct(
        docs[ID].alias("id"),
        F.coalesce(docs["source"].cast("string"), F.lit("")).alias("part"),
        (100 * capitals.cast("long") > 2 * F.length(text)).alias("C"),
        text.rlike("[#$%&*|]").alias("D"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    rows = _row_totals(term_matrix(docs.select(doc.alias("doc"), text.cast("binary").alias("text"))))
    judged = rows.select("doc.*", (F.col("words") < LEAST_WORDS).alias("A"), (100 * F.col("distinct") < 50 * F.col("words")).alias("B"))

    marks = labels.groupBy(labels[ID].alias("id")).agg(*[F.coalesce(F.max(labels[c]) == 1, F.lit(False)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))])
    judged = judged.join(marks, "id", "left").na.fill(False, ["good", "toxic"])

    # Only the smallest identifier with a text passes E. Copies are counted
    # before they meet, so a text with very many of them is a few rows.
    kind = ["digest", "part", "A", "B", "C", "D", "good", "toxic"]
    named = judged.groupBy(*kind, "id").agg(F.count(F.lit(1)).alias("n"))
    name = F.struct(F.col("id").isNull().alias("unnamed"), F.col("id").alias("id"))
    copies = named.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct(name.alias("name"), "n")).alias("first"))
    least = F.min("first.name").over(Window.partitionBy("digest"))
    passing = F.when(F.col("first.name") == least, F.col("first.n")).otherwise(0)
    by_text = copies.select(*kind[1:], "n", passing.alias("passing"))
    split = F.explode(F.array(F.struct(F.lit(False).alias("E"), F.col("passing").alias("n")), F.struct(F.lit(True).alias("E"), (F.col("n") - F.col("passing")).alias("n"))))
    counted = by_text.select(*kind[1:], split.alias("s")).select(*kind[1:], "s.*").where("n > 0")
    return counted.groupBy("part", *FILTERS, "good", "toxic").agg(F.sum("n").alias("n"))


def _spread(counted: DataFrame) -> DataFrame:
    """Counts by failed filters, over every order and step."""
    rows = counted.withColumn("filter_order", F.explode(F.split(F.lit(",".join(ORDERS)), ",")))
    failed = [F.when(F.col(f), F.instr("filter_order", f)) for f in FILTERS]
    rows = rows.withColumn("gone_at", F.coalesce(F.least(*failed), F.lit(len(FILTERS) + 1)))
    rows = rows.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    fails = F.coalesce(*[F.when(letter == f, F.col(f)) for f in FILTERS])
    return rows.withColumns({"fails": fails, "n_failed": sum(F.col(f).cast("int") for f in FILTERS)})


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, per source.

    One row per ``part`` (a source; a null one is the empty string),
    ``filter_order`` and ``step``, with counts of documents: ``kept`` after the
    step; ``removed`` by it; ``redundant``, failing its filter but removed before;
    ``unique_fails``, failing this filter alone; ``good_lost`` and ``toxic_lost``,
    removed by it and labelled so; and ``shapley``, what the filter removes summed
    over all orders.

    Null texts are empty. A null identifier is larger than all others. Repeated
    rows count each; at the smallest identifier of a text none of them fails E.
    An empty table has no parts and gives no rows. ``labels`` may lack documents
    or repeat them; a document is good or toxic if any of its labels says so.
    """
    removed = F.col("gone_at") == F.col("step")

    def count(condition: Column, name: str, times: Column | int = 1) -> Column:
        return F.sum(F.when(condition, F.col("n") * times).otherwise(0)).cast("long").alias(name)

    return _spread(_judged(docs, labels)).groupBy("part", "filter_order", "step").agg(
        count(F.col("gone_at") > F.col("step"), "kept"),
        count(removed, "removed"),
        count(F.col("fails") & (F.col("gone_at") < F.col("step")), "redundant"),
        count(F.col("fails") & (F.col("n_failed") == 1), "unique_fails"),
        count(removed & F.col("good"), "good_lost"),
        count(removed & F.col("toxic"), "toxic_lost"),
        # Each failed filter comes first in an equal share of the orders.
        count(F.col("fails"), "shapley", (len(ORDERS) / F.greatest("n_failed", F.lit(1))).cast("long")),
    )
