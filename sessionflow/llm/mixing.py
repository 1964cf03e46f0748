"""Mix sources to target weights, by weighted fair queueing.

The mix is a stream of documents that holds ``share`` times all words. Each
source gets words in proportion to its weight, but no source is read more than
``most_passes`` times; what a source can't take is shared among the others.

A source's documents are shuffled by a hash and queue for the stream, pass after
pass. A document finishes at a virtual time: the words of its source up to its
end, divided by the source's target. All sources therefore advance evenly, and
at time one each has given its target and the budget is spent. Ordering all
documents by finish time gives the mix; a document still under way at the end
is cut there.

Running sums within a source are taken over hash ranges, so a source that holds
most documents is summed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.llm.common import ID, known_text
from sessionflow.operators.positions import with_position
from sessionflow.sources.scratch import Scratch

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_PASSES = 2
# Documents of a source that one task sums up, about.
_RANGE_ROWS = 1_000_000


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_passes: int = MOST_PASSES) -> DataFrame:
    """``(source, source_size, target)`` for ``sources`` with ``source`` and
    ``source_size``.

    Sources in binary order, a null one last, have the ``weights`` in turn. All
    get the same number of words per unit of weight, except those that would
    pass ``most_passes`` times their size and stop there. Each round finds the
    sources that stop and shares what they leave, until there are no more.
    """
    scratch = Scratch(sources.sparkSession, "targets")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    placed = with_position(sources, [F.col("source").asc_nulls_last()], "place")
    queued = scratch.keep(placed.select("source", "source_size", weight.alias("weight"), (most_passes * F.col("source_size")).alias("most")))
    budget = share * (queued.agg(F.sum("source_size")).first()[0] or 0)
    rate, full = 0.0, None
    while True:
        stopped = F.col("most") <= rate * F.col("weight")
        n, held, left = queued.agg(F.count_if(stopped), F.sum(F.when(stopped, F.col("most"))), F.sum(F.when(~stopped, F.col("weight")))).first()
        if n == full or not left:
            break
        rate, full = (budget - (held or 0)) / left, n
    return queued.select("source", "source_size", F.least(F.col("most").cast("double"), rate * F.col("weight")).alias("target"))


def _queued(sized: DataFrame, ranges: int) -> DataFrame:
    """Add ``before``: the words of the source ahead of a document in its queue."""
    parted = sized.withColumn("_range", F.pmod(F.shiftright("ticket", 20), F.lit(ranges)))
    upto = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = parted.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
    offsets = sums.select(F.col("source").alias("_source"), F.col("_range").alias("_of"), F.coalesce(F.sum("_sum").over(upto), F.lit(0)).alias("_offset"))
    ahead = Window.partitionBy("source", "_range").orderBy("ticket", ID, "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = parted.withColumn("_ahead", F.coalesce(F.sum("size").over(ahead), F.lit(0)))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_of"))
    return placed.join(offsets, same).select(*sized.columns, (F.col("_offset") + F.col("_ahead")).alias("before"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_passes: int = MOST_PASSES, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The documents with their sources' targets, and the mix.

    The first table has a row per row of ``docs``: ``row`` (its number), ``doc_id``,
    ``size`` in words, ``source``, ``source_size`` and ``target``. The second is the
    mix: ``position`` from 0, ``row``, ``pass`` (from 0) and ``words``, which is less
    than the document's size only for the last document of a source.

    Words are runs of anything but ASCII white space; a null text has none and
    is never taken. The order depends on identifiers, texts and ``seed`` alone, so
    a rerun gives the same mix; equal rows may change places.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    text = known_text(docs)
    size = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    ticket = F.xxhash64(docs[ID], text, F.lit(seed))
    sized = scratch.keep(docs.select(docs[ID].alias(ID), docs["source"].alias("source"), size.alias("size"), ticket.alias("ticket"), F.monotonically_increasing_id().alias("row")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = scratch.keep(source_targets(sources, weights, share, most_passes))
    named = targets.select(F.col("source").alias("_source"), "source_size", "target")
    whole = sized.join(named, sized["source"].eqNullSafe(named["_source"])).drop("_source")

    ranges = max(8, sized.count() // _RANGE_ROWS)
    wanted = F.round("target").cast("long")
    passes = _queued(whole.where("size > 0"), ranges).withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most_passes - 1))))
    start = F.col("before") + F.col("pass") * F.col("source_size")
    given = passes.withColumn("words", F.least(F.col("size"), wanted - start)).where("words > 0")
    finish = (start + F.col("words")) / F.col("target")
    stream = given.select("row", "pass", "words", "ticket", finish.alias("finish"))
    mix = with_position(stream, [F.col(c) for c in ("finish", "ticket", "pass", "row")])
    return whole.drop("ticket"), mix.select("position", "row", "pass", "words")


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, positions)`` per document:
    the words the mix takes from it, repeats counted, and where they stand."""
    whole, mix = mix_documents(docs, **options)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list("position")).alias("positions"))
    found = whole.join(taken, "row", "left")
    return found.select(ID, "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), F.coalesce("positions", F.array().cast("array<long>")).alias("positions"))
