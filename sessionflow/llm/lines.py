"""Remove passages of three or more lines that occurred earlier in the corpus.

Every run of three consecutive lines is hashed; blank lines are passed over
and outer spaces of a line do not count. A window found more than once is kept
where it occurs first (smallest document, then position) and marked
everywhere else; marked windows that overlap are merged, and the lines they
cover are removed. Each removed line therefore still stands somewhere
earlier. Single repeated lines and texts of fewer than three lines are left
alone. Only DataFrame functions are used.

Null and empty texts are returned as they are. Equal rows count as one
document, so a repeated row loses nothing to its own copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.llm.common import ID, replace_text, texts, with_columns_of
from sessionflow.sources.scratch import Scratch

WINDOW_LINES = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def line_windows(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, window, first, last)``: the hash of each run of
    three lines with the positions of its outer lines."""
    marks = F.transform(
        _lines(F.col("text")), lambda line, i: F.struct(i.alias("at"), F.xxhash64(F.trim(line)).alias("h"), (F.trim(line) != "").alias("full"))
    )
    kept = texts(docs).select(ID, "text_key", F.filter(marks, lambda m: m["full"]).alias("marks"))
    n = F.greatest(F.size("marks") - (WINDOW_LINES - 1), F.lit(0))
    runs = F.arrays_zip(*[F.slice("marks", F.lit(k + 1), n).alias(f"l{k}") for k in range(WINDOW_LINES)])
    return kept.select(ID, "text_key", F.explode(runs).alias("run")).select(
        ID,
        "text_key",
        F.xxhash64(*[F.col(f"run.l{k}.h") for k in range(WINDOW_LINES)]).alias("window"),
        F.col("run.l0.at").alias("first"),
        F.col(f"run.l{WINDOW_LINES - 1}.at").alias("last"),
    )


def _kept_ranges(windows: DataFrame) -> DataFrame:
    """Per document with marked windows: the line ranges before and between
    the removed runs, and the last removed line."""
    place = F.struct(ID, "text_key", "first")
    firsts = windows.groupBy("window").agg(F.min(place).alias("origin"), F.max(place).alias("latest"))
    repeated = firsts.where(F.col("latest") > F.col("origin")).select("window", "origin")
    marked = windows.join(repeated, "window").where(place > F.col("origin"))
    earlier = Window.partitionBy(ID, "text_key").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.max("last").over(earlier) + 1, F.lit(0))
    gaps = marked.select(ID, "text_key", "first", "last", start.alias("start"))
    gap = F.when(F.col("first") > F.col("start"), F.struct(F.col("start"), (F.col("first") - F.col("start")).alias("n")))
    return gaps.groupBy(ID, "text_key").agg(F.sort_array(F.collect_set(gap)).alias("ranges"), F.max("last").alias("removed_to"))


def _deduplicated(docs: DataFrame) -> DataFrame:
    windows = Scratch(docs.sparkSession, "line-windows").keep(line_windows(docs))
    rows = with_columns_of(docs, _kept_ranges(windows), ["ranges", "removed_to"])
    lines = _lines(F.col("row.text"))
    tail = F.slice(lines, F.col("removed_to") + 2, F.size(lines))
    between = F.flatten(F.transform("ranges", lambda r: F.slice(lines, r["start"] + 1, r["n"])))
    return rows.withColumn("kept", F.when(F.col("removed_to").isNotNull(), F.concat(between, tail)))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents, all columns, without lines of passages seen earlier."""
    text = F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(F.array_join("kept", "\n"))
    return replace_text(_deduplicated(docs), docs.columns, text)


def line_report(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_lines, n_removed, text)``: each document's lines, how many
    were removed, and the text that remains."""
    lines = F.when(F.coalesce(F.col("row.text"), F.lit("")) == "", 0).otherwise(F.size(_lines(F.col("row.text"))))
    text = F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(F.array_join("kept", "\n"))
    removed = F.when(F.col("kept").isNull(), 0).otherwise(F.size(_lines(F.col("row.text"))) - F.size("kept"))
    return _deduplicated(docs).select(F.col(f"row.{ID}").alias(ID), lines.alias("n_lines"), removed.alias("n_removed"), text.alias("text"))
