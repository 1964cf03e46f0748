"""From raw documents to packed training sequences.

Toxic documents go, then passages of lines seen before, near-copies of another
document, and long strings that stand in several places; what is left is packed
into sequences of tokens. Each stage works on all that the stage before it kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sessionflow.llm import lines, packing, repeats, simhash, toxicity
from sessionflow.llm.queries import TOXIC_FROM, vocabulary
from sessionflow.sources.scratch import Scratch
from sessionflow.sources.tables import table_path

# Fifty words, with the spaces between them, seldom have fewer bytes.
PASSAGE_BYTES = 200
ANCHOR_BYTES = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scoring below the threshold of the toxicity lexicon."""
    lexicon = toxicity.fit(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(toxicity.toxicity(docs["text"], lexicon) < TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of three lines or more that occurred earlier."""
    return lines.remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of about 50 words that also stand elsewhere."""
    return repeats.remove_repeats(docs, PASSAGE_BYTES, ANCHOR_BYTES)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids with their places in training sequences."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), with_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("repeated strings", drop_repeated_strings),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each stored before the next."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
