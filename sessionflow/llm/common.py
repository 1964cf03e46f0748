"""Helpers shared by the text operators."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ID, TEXT = "doc_id", "text"


def known_text(docs: DataFrame) -> Column:
    """The text, a null one as empty."""
    return F.coalesce(docs[TEXT], F.lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, text_key)``: null texts as empty, and a hash of the text.

    Identifier and hash together name a document, so that two texts under one
    identifier are kept apart; rows equal in both are one document.
    """
    text = known_text(docs)
    return docs.select(docs[ID].alias(ID), text.alias(TEXT), F.xxhash64(text).alias("text_key"))


def with_columns_of(docs: DataFrame, found: DataFrame, names: list[str]) -> DataFrame:
    """Left-join columns of ``found``, keyed by ``(doc_id, text_key)``, to whole
    documents. The documents come back as one struct ``row``, so no name of
    theirs can clash with the new columns."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    key = F.xxhash64(F.coalesce(F.col(f"row.{TEXT}"), F.lit("")))
    rows = rows.withColumn("_key", key)
    found = found.select(F.col(ID).alias("_found_id"), F.col("text_key").alias("_found_key"), *names)
    same = F.col(f"row.{ID}").eqNullSafe(F.col("_found_id")) & (F.col("_key") == F.col("_found_key"))
    return rows.join(found, same, "left").select("row", *names)


def replace_text(rows: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """Unpack ``row`` again with ``text`` in place of the old text, and with
    ``n_chars``, where there is such a column, counted anew."""
    new = {TEXT: text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in columns])


def in_place_order(name: str) -> Column:
    """Aggregate: the values of ``name`` as an array in the order of ``place``."""
    return F.transform(F.sort_array(F.collect_list(F.struct("place", name))), lambda v: v[name])


def held_out(doc_id: Column) -> Column:
    """True for the quarter of identifiers whose labels no model learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int) -> pd.DataFrame:
    """Whole texts with their 0/1 ``label`` to fit a small model on.

    At most ``per_class`` documents of either label and ``max_chars``
    characters in all, taken in the order of a hash of the identifier, so that
    the choice doesn't depend on how the tables are laid out. A text longer than
    a hundredth of ``max_chars`` is left out, so that none takes the place of
    many others. Held-out identifiers and rows without a label are never read.
    Raises ``ValueError`` if no text of either label is left, unless there are no
    documents at all: then the sample is empty.
    """
    order = F.xxhash64(ID)
    usable = labels.where(~held_out(labels[ID])).select(labels[ID].alias(ID), labels[label].cast("int").alias("label"))
    chosen = [usable.where(F.col("label") == v).orderBy(order, ID).limit(per_class) for v in (0, 1)]
    found = docs.select(docs[ID].alias(ID), known_text(docs).alias(TEXT)).join(F.broadcast(chosen[0].unionByName(chosen[1])), ID)
    found = found.where(F.length(TEXT) <= max_chars // 100)
    upto = Window.orderBy(order, ID).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sized = found.withColumn("upto", F.sum(F.length(TEXT)).over(upto)).where(F.col("upto") <= max_chars)
    sample = sized.orderBy(order, ID).select(TEXT, "label").toPandas()
    if (missing := {0, 1} - set(sample["label"])) and not docs.isEmpty():
        raise ValueError(f"no text to learn from with {label} = {min(missing)}")
    return sample
