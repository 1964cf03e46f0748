"""Session settings and the shared work folder.

Jobs that store tables or checkpoints put them under the folder the cluster
names in ``spark.checkpoint.dir``. Only when that setting is absent (a local
run or a test) does the library create a private folder and name it there.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings the library relies on: UTC wall-clock for dates and hours, and
# adaptive execution to coalesce small shuffles and split skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "sessionflow") -> SparkSession:
    """A local session for development and tests, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; dates and hours in reports are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Read from ``spark.checkpoint.dir``; when unset, a new private folder is
    created and made the session's checkpoint folder, so that later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sessionflow-"))
        root = spark.sparkContext.getCheckpointDir()
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    root = work_root(spark)
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


def dataset_key(data_dir: str) -> str:
    """A short stable name for an input folder, so that stored tables built
    from different inputs never mix in the shared work folder."""
    import hashlib

    clean = data_dir.rstrip("/")
    tail = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in clean.rsplit("/", 1)[-1])[:40]
    return f"{tail}-{hashlib.sha1(clean.encode('utf-8')).hexdigest()[:10]}"


def job_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A path for state or output derived from the tables in ``data_dir``."""
    return work_path(spark, "sessionflow", dataset_key(data_dir), *parts)
