"""Integrity jobs: references across the run history that point at nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runledger.operators.integrity import orphan_report
from runledger.sources.tables import read_table

ORPHAN_REFERENCES_SQL = """SELECT 'dag_runs.workflow_id' AS "check", count(*) AS n_rows FROM dag_runs d
  WHERE NOT EXISTS (SELECT 1 FROM workflows w WHERE w.workflow_id = d.workflow_id)
UNION ALL SELECT 'task_attempts.run_id', count(*) FROM task_attempts a
  WHERE NOT EXISTS (SELECT 1 FROM dag_runs r WHERE r.run_id = a.run_id)
UNION ALL SELECT 'task_results.run_id', count(*) FROM task_results t
  WHERE NOT EXISTS (SELECT 1 FROM dag_runs r WHERE r.run_id = t.run_id)
UNION ALL SELECT 'uploads.run_id', count(*) FROM uploads u
  WHERE NOT EXISTS (SELECT 1 FROM dag_runs r WHERE r.run_id = u.run_id)
UNION ALL SELECT 'clusters.run_id', count(*) FROM clusters c
  WHERE c.run_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dag_runs r WHERE r.run_id = c.run_id)
UNION ALL SELECT 'cluster_steps.run_id', count(*) FROM cluster_steps s
  WHERE s.run_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dag_runs r WHERE r.run_id = s.run_id)
UNION ALL SELECT 'cluster_steps.job_flow_id', count(*) FROM cluster_steps s
  WHERE NOT EXISTS (SELECT 1 FROM clusters c WHERE c.job_flow_id = s.job_flow_id)
UNION ALL SELECT 'step_polls.step_id', count(*) FROM step_polls p
  WHERE NOT EXISTS (SELECT 1 FROM cluster_steps s WHERE s.step_id = p.step_id)"""


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Rows across the run history whose reference points at nothing, per check (zero included)."""
    def t(name, col):
        return read_table(spark, root, name, [col])

    runs = t("dag_runs", "run_id")
    return orphan_report([
        ("dag_runs.workflow_id", t("dag_runs", "workflow_id"), "workflow_id", t("workflows", "workflow_id"),
         "workflow_id"),
        ("task_attempts.run_id", t("task_attempts", "run_id"), "run_id", runs, "run_id"),
        ("task_results.run_id", t("task_results", "run_id"), "run_id", runs, "run_id"),
        ("uploads.run_id", t("uploads", "run_id"), "run_id", runs, "run_id"),
        ("clusters.run_id", t("clusters", "run_id"), "run_id", runs, "run_id", True),
        ("cluster_steps.run_id", t("cluster_steps", "run_id"), "run_id", runs, "run_id", True),
        ("cluster_steps.job_flow_id", t("cluster_steps", "job_flow_id"), "job_flow_id", t("clusters", "job_flow_id"),
         "job_flow_id"),
        ("step_polls.step_id", t("step_polls", "step_id"), "step_id", t("cluster_steps", "step_id"), "step_id"),
    ])


JOBS = ["orphan_references"]
