"""The operators applied to whole tables of a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm import alignment, bpe, filters, lines, mixing, neighbours, packing, quality, repeats, sharding, simhash, toxicity, vectors
from sessionflow.llm.common import held_out
from sessionflow.sources.tables import table_path

SHARDS = 40
TOXIC_FROM = 0.3
GOOD_FROM = 0.7
# Every vector whose identifier this divides is a query of the search.
QUERY_STEP = 20


def vocabulary(name: str) -> str:
    """A file in the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, copies together."""
    dealt = sharding.shard_documents(_table(spark, data_dir, "documents"), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", simhash.as_hex(F.col("fp")).alias("fingerprint"), "component_id")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without passages of three lines or more seen earlier."""
    return lines.line_report(_table(spark, data_dir, "documents"))


def _judged(docs: DataFrame, score: Column, least: float) -> DataFrame:
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity by a lexicon learned from the labels."""
    docs = _table(spark, data_dir, "documents")
    lexicon = toxicity.fit(docs, _table(spark, data_dir, "labels"))
    return _judged(docs, toxicity.toxicity(docs["text"], lexicon), TOXIC_FROM)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality by a byte-level network trained on the labels."""
    docs = _table(spark, data_dir, "documents")
    net = quality.fit(docs, _table(spark, data_dir, "labels"))
    return _judged(docs, quality.quality(docs["text"], net), GOOD_FROM)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as tokens, packed into sequences of 4096."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in strings of 400 bytes found elsewhere."""
    return repeats.repeat_report(_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's links at a cosine of 0.9 and its group of near-duplicates."""
    return vectors.near_duplicates(_table(spark, data_dir, "embeddings"))


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of their decoding."""
    return bpe.encoding_digests(_table(spark, data_dir, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove at each step of each of their 120 orders."""
    return filters.filter_audit(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of the sources to target weights takes."""
    return mixing.mix_report(_table(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document."""
    return alignment.token_alignment(_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
