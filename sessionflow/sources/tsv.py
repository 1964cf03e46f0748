"""Tab-separated text with a header, written and read back losslessly.

A plain CSV read loses information: it may trim outer spaces and it splits
values at line breaks. The options here
keep every string as written: outer spaces are kept, values with tabs,
quotes or line breaks are quoted (quotes doubled), and the reader accepts
quoted line breaks. A null is written as ``\\N`` and an empty string as
``""``. So that no text value can be mistaken for the null token, a value
that starts with a backslash is written with one more leading backslash,
which the reader removes. Timestamps carry microseconds and an explicit
offset.

Files with quoted line breaks cannot be split by a reader, so a writer keeps
the DataFrame's partitioning and cuts long parts into several files, unless one
file is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def _escape(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def _unescape(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = F.when(c.startswith("\\"), c.substr(F.lit(2), F.length(c))).otherwise(c).alias(f.name)
        cols.append(c)
    return df.select(*cols)

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
NULL_TOKEN = "\\N"

_COMMON = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "encoding": "UTF-8",
    "nullValue": NULL_TOKEN,
}

_WRITE = {
    **_COMMON,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "emptyValue": '""',
}

_READ = {
    **_COMMON,
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "emptyValue": "",
}


# Rows of a file at most; one task reads a whole file.
FILE_ROWS = 500_000


def write_tsv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite folder ``path`` with ``df`` as tab-separated text with a header.

    ``single_file`` funnels the rows through one task; use it only for small
    results such as a report.
    """
    out = _escape(df.coalesce(1) if single_file else df)
    out.write.mode("overwrite").options(**_WRITE, maxRecordsPerFile=0 if single_file else FILE_ROWS).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read tab-separated text written by :func:`write_tsv` with a declared schema.

    The header must name the schema's columns; they are matched by name.
    """
    return _unescape(spark.read.schema(schema).options(**_READ).csv(path))


def has_quoted_breaks(spark: SparkSession, path: str, quote: str) -> bool:
    """Whether a quoted value may run over a line's end: the first line of such a
    value has an odd number of quotes. The lines are read by many tasks."""
    lines = spark.read.text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit(quote)))
    return not lines.where(quotes % 2 == 1).isEmpty()


def read_raw_tsv(spark: SparkSession, path: str, columns: list[str], quote: str | None = '"') -> DataFrame:
    """Read an external tab-separated export with a header as text columns.

    ``columns`` are found by their names in the header, whatever their order;
    other columns are ignored, and ValueError names those that are missing. All
    files of ``path`` must share one header. An empty field is null.

    ``quote=None`` turns quoting off, so that an unbalanced quote inside a name
    does not swallow the following fields.

    A file whose values may hold line breaks is read by a single task. The lines
    are therefore looked through first, and files without such values are split.
    """
    whole_files = quote is not None and has_quoted_breaks(spark, path, quote)
    reader = spark.read.option("sep", "\t").option("header", "true").option("enforceSchema", "false").option("encoding", "UTF-8")
    reader = reader.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    reader = reader.option("quote", quote or "").option("escape", quote or "\0").option("multiLine", str(whole_files).lower())
    found = reader.csv(path)
    missing = [c for c in columns if c not in found.columns]
    if missing:
        raise ValueError(f"no column {', '.join(missing)} in the header of {path}")
    return found.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns])


def _exists_with_data(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not name.startswith("_") and not name.startswith(".") and status.getLen() > 0:
            return True
    return False


def read_staged(spark: SparkSession, plays_path: str, profiles_path: str, plays_schema: StructType, profiles_schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Read staged session plays and profiles; ValueError if a folder is missing or empty."""
    if not plays_path or not profiles_path:
        raise ValueError("both staged folders must be given")
    for p in (plays_path, profiles_path):
        if not _exists_with_data(spark, p):
            raise ValueError(f"staged folder is missing or empty: {p}")
    return read_tsv(spark, plays_path, plays_schema), read_tsv(spark, profiles_path, profiles_schema)
