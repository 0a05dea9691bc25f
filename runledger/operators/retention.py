"""Which runs may leave the live history, and which rows of the other tables go with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.names import trimmed

RUN_TABLES = ("task_attempts", "task_results", "uploads", "clusters", "cluster_steps")
HISTORY_TABLES = ("dag_runs", *RUN_TABLES, "step_polls", "log_lines")
FINAL_STATES = ("success", "failed")
# <name>/<task>/<date>T00:00:00+00:00/<file>
_LOG_PATH = r"(?s)\A(.*)/[^/]*/(\d{4}-\d{2}-\d{2})T00:00:00\+00:00/[^/]*\z"


def finished_before(runs: DataFrame, before: str) -> DataFrame:
    """Runs of dates before ``before`` that have ended, without each workflow's latest: ``run_id``, ``archived_ds``."""
    latest = runs.groupBy("workflow_id").agg(F.max(F.struct("ds", "run_id")).alias("l")).select(F.col("l.run_id"))
    old = runs.where(F.col("state").isin(*FINAL_STATES) & (F.col("ds") < F.lit(before).cast("date")))
    return old.join(latest, "run_id", "left_anti").select("run_id", F.col("ds").alias("archived_ds"))


def archived_log_days(runs: DataFrame, workflows: DataFrame, old: DataFrame) -> DataFrame:
    """Log folders (``name``, ``archived_ds``) whose runs are all archived; workflows of one name share a folder."""
    named = runs.select("run_id", "workflow_id", "ds").join(
        workflows.select("workflow_id", trimmed(F.col("dag_name")).alias("name")), "workflow_id")
    flagged = named.join(old, "run_id", "left").groupBy("name", "ds").agg(
        F.bool_and(F.col("archived_ds").isNotNull()).alias("all_old"))
    return flagged.where("all_old").select("name", F.col("ds").alias("archived_ds"))


def with_archive_day(tables: dict[str, DataFrame], workflows: DataFrame, before: str) -> dict[str, DataFrame]:
    """Every history table with ``archived_ds``: the date under which a row is archived, null if it stays."""
    old = finished_before(tables["dag_runs"], before)
    out = {t: tables[t].join(old, "run_id", "left") for t in ("dag_runs", *RUN_TABLES)}
    steps = tables["cluster_steps"].join(old, "run_id").groupBy("step_id").agg(F.min("archived_ds").alias("archived_ds"))
    out["step_polls"] = tables["step_polls"].join(steps, "step_id", "left")
    days = archived_log_days(tables["dag_runs"], workflows, old)
    lines = tables["log_lines"].withColumn("name", F.regexp_extract("log_path", _LOG_PATH, 1)).withColumn(
        "archived_ds", F.regexp_extract("log_path", _LOG_PATH, 2).try_cast("date"))
    gone = days.withColumn("_gone", F.lit(True))
    out["log_lines"] = (lines.join(gone, ["name", "archived_ds"], "left").drop("name").withColumn(
        "archived_ds", F.when(F.col("_gone"), F.col("archived_ds"))).drop("_gone"))
    return {t: df.select(*tables[t].columns, "archived_ds") for t, df in out.items()}
