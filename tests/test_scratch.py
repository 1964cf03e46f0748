"""Work folders: a plain session without settings, and tables removed after use."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sessionflow.session import work_path
from sessionflow.sources.scratch import Scratch, removed_after

README = Path(__file__).parent.parent / "README.md"


def test_readme_example_runs_without_spark_settings(tmp_path, data_root):
    code = README.read_text().split("python - <<'EOF'\n")[1].split("\nEOF")[0].replace("/path/to/tables", f"{data_root}/sf0.001")
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": str(README.parent), "TMPDIR": str(tmp_path)}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "track_name" in done.stdout


def test_intermediate_tables_are_removed(spark, tmp_path):
    folder = Path(work_path(spark, "sessionflow", "scratch").removeprefix("file:"))
    before = set(folder.glob("*")) if folder.exists() else set()
    outer = Scratch(spark, "kept").keep(spark.range(3))
    with removed_after():
        stored = Scratch(spark, "job").keep(spark.range(5))
        stored.write.parquet(f"{tmp_path}/out")
        assert len(set(folder.glob("*")) - before) == 2
    assert spark.read.parquet(f"{tmp_path}/out").count() == 5 and outer.count() == 3
    assert [p.name.split("-")[0] for p in set(folder.glob("*")) - before] == ["kept"]


def test_large_rows_are_stored_in_small_groups(spark):
    rows = spark.range(0, 40, 1, 1).select("id", F.expr("transform(sequence(1, 500000), i -> xxhash64(id, i))").alias("numbers"))
    stored, path = Scratch(spark, "large-rows").write(rows, large_rows=True)
    (file,) = Path(path.removeprefix("file:")).glob("*.parquet")
    meta = pq.ParquetFile(file).metadata
    assert max(meta.row_group(i).num_rows for i in range(meta.num_row_groups)) <= 16
    assert stored.agg(F.sum(F.size("numbers"))).collect()[0][0] == 40 * 500_000
