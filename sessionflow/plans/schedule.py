"""The three report tasks in order, as a scheduler runs them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.operators import quality as Q
from sessionflow.plans.charts import accepted_plays
from sessionflow.plans.jobs import publish_report, stage_sessions, validate_inputs
from sessionflow.session import job_path, use_utc, work_root
from sessionflow.sources import tables

RUN_LOG = "run string, task string, status string, failed_rules long, violations long"


class RunFailed(RuntimeError):
    """A task's check failed. ``results`` holds ``(task, status, failed rules,
    violations)`` of every task, the skipped ones included."""

    def __init__(self, task: str, cause: Q.ValidationError, results: list[tuple]):
        super().__init__(f"task {task}: {cause}")
        self.results = results


def run_report_tasks(spark: SparkSession, plays: DataFrame, profiles: DataFrame, out_dir: str) -> list[tuple]:
    """Check the inputs, stage the longest sessions, publish their top songs.

    Raises :class:`RunFailed` at the first task with a failed error rule; that
    task and the later ones write nothing.
    """
    work_root(spark)
    staged = f"{out_dir}/session_plays", f"{out_dir}/profiles"
    tasks = {
        "validate": lambda: Q.enforce(validate_inputs(plays, profiles).checkpoint()),
        "compute": lambda: stage_sessions(spark, plays, profiles, *staged, strict=True),
        "post_process": lambda: publish_report(spark, *staged, f"{out_dir}/top_songs", f"{out_dir}/top_songs_copy", strict=True),
    }
    results: list[tuple] = []
    for name, task in tasks.items():
        try:
            task()
        except Q.ValidationError as failure:
            results.append((name, "failed", len(failure.failed), sum(r["violations"] for r in failure.failed)))
            results += [(later, "skipped", None, None) for later in list(tasks)[len(results) :]]
            raise RunFailed(name, failure, results) from failure
        results.append((name, "done", 0, 0))
    return results


def scheduled_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tasks over the log as received and over its accepted rows; one row per
    run and task."""
    use_utc(spark)
    plays, profiles = tables.read_play_keys(spark, data_dir), tables.read_profile_keys(spark, data_dir)
    inputs = {"raw": (plays, profiles), "clean": (accepted_plays(plays), profiles.where(F.col("country").isNotNull()))}
    log = []
    for run, given in inputs.items():
        try:
            results = run_report_tasks(spark, *given, job_path(spark, data_dir, "scheduled", run))
        except RunFailed as failure:
            results = failure.results
        log += [(run, *result) for result in results]
    return spark.createDataFrame(log, RUN_LOG)
