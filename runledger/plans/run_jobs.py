"""Jobs over whole runs: durations against the recent norm, merged histories, and the archive of old runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.names import normal_name
from runledger.operators.attempts import seconds_between
from runledger.operators.retention import HISTORY_TABLES, with_archive_day
from runledger.operators.sequences import with_previous
from runledger.session import fresh_location
from runledger.sinks.archive import ArchivedTables
from runledger.sources.tables import read_table

SLOW_RUNS_SQL = """WITH r AS (
  SELECT run_id, workflow_id, started_at, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s
  FROM dag_runs WHERE state = 'success' AND ended_at IS NOT NULL),
u AS (SELECT *, median(duration_s) OVER (PARTITION BY workflow_id ORDER BY started_at, run_id
                                         ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS usual_s FROM r)
SELECT run_id, workflow_id, duration_s, usual_s, CASE WHEN usual_s <> 0 THEN duration_s / usual_s END AS slowdown FROM u"""

_TRIMMED_SQL = r"regexp_replace(dag_name, '^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$', '', 'g')"

MERGED_RUN_HISTORY_SQL = f"""WITH n AS (
  SELECT r.*, lower({_TRIMMED_SQL}) AS norm_name, coalesce(r.state = 'success', false) AS good
  FROM dag_runs r JOIN workflows w USING (workflow_id))
SELECT norm_name, ds, arg_max(run_id, (good, started_at, run_id)) AS run_id,
       arg_max(workflow_id, (good, started_at, run_id)) AS workflow_id, bool_or(good) AS is_done,
       count(*) FILTER (good) AS n_success, count(DISTINCT workflow_id) FILTER (good) AS n_copies
FROM n GROUP BY norm_name, ds"""

_BY_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, o.ds, count(*) AS n_rows FROM {t} JOIN old o USING (run_id) GROUP BY o.ds"
    for t in ("task_attempts", "task_results", "uploads", "clusters", "cluster_steps"))

ARCHIVE_OLD_RUNS_SQL = f"""WITH last AS (SELECT arg_max(run_id, (ds, run_id)) AS run_id FROM dag_runs GROUP BY workflow_id),
old AS (SELECT run_id, ds FROM dag_runs WHERE ds < DATE '2025-11-01' AND state IN ('success', 'failed')
        AND run_id NOT IN (SELECT run_id FROM last)),
days AS (SELECT {_TRIMMED_SQL} AS name, r.ds FROM dag_runs r JOIN workflows USING (workflow_id) LEFT JOIN old o USING (run_id)
         GROUP BY 1, 2 HAVING bool_and(o.run_id IS NOT NULL)),
paths AS (SELECT regexp_extract(log_path, '^(.*)/[^/]*/([0-9-]+)T00:00:00\\+00:00/[^/]*$', ['name', 'ds']) AS p FROM log_lines)
SELECT 'dag_runs' AS table_name, ds, count(*) AS n_rows FROM old GROUP BY ds
UNION ALL {_BY_RUN_SQL}
UNION ALL SELECT 'step_polls', o.ds, count(*) FROM step_polls p JOIN cluster_steps s USING (step_id)
          JOIN old o ON o.run_id = s.run_id GROUP BY o.ds
UNION ALL SELECT 'log_lines', d.ds, count(*) FROM paths JOIN days d ON d.name = p.name AND CAST(d.ds AS VARCHAR) = p.ds
          GROUP BY d.ds"""


def slow_runs(spark: SparkSession, root: str, n_before: int = 10) -> DataFrame:
    """Each successful run's duration against the median of its workflow's ``n_before`` successful runs before it."""
    runs = read_table(spark, root, "dag_runs", ["run_id", "workflow_id", "state", "started_at", "ended_at"])
    done = runs.where("state = 'success' AND ended_at IS NOT NULL").select(
        "run_id", "workflow_id", "started_at", seconds_between("ended_at", "started_at").alias("duration_s"))
    before = with_previous(done, ["workflow_id"], ["started_at", "run_id"], "duration_s", n_before, "before",
                           chunk_expr=F.to_date("started_at"))
    ordered, size = F.array_sort("before"), F.size("before")
    middle = (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2
    out = before.withColumn("usual_s", F.when(size > 0, middle))
    return out.select("run_id", "workflow_id", "duration_s", "usual_s",
                      F.when(F.col("usual_s") != 0, F.col("duration_s") / F.col("usual_s")).alias("slowdown"))


def merged_run_history(spark: SparkSession, root: str) -> DataFrame:
    """One valid run per date for all copies of a workflow, and how often the date was processed."""
    names = read_table(spark, root, "workflows", ["workflow_id", "dag_name"]).select(
        "workflow_id", normal_name(F.col("dag_name")).alias("norm_name"))
    runs = read_table(spark, root, "dag_runs", ["run_id", "workflow_id", "ds", "state", "started_at"]).withColumn(
        "good", F.coalesce(F.col("state") == "success", F.lit(False)))
    valid = F.max(F.struct("good", "started_at", "run_id", "workflow_id"))
    return runs.join(names, "workflow_id").groupBy("norm_name", "ds").agg(
        valid.alias("v"), F.count_if("good").alias("n_success"),
        F.count_distinct(F.when(F.col("good"), F.col("workflow_id"))).alias("n_copies")).select(
        "norm_name", "ds", "v.run_id", "v.workflow_id", F.col("v.good").alias("is_done"), "n_success", "n_copies")


def archive_old_runs(spark: SparkSession, root: str, location: str | None = None, before: str = "2025-11-01") -> DataFrame:
    """Move finished runs of dates before ``before``, and all that belongs to them, into the archive at ``location``.

    The tables below ``root`` are the live history until the first move; from
    then on the live tables at ``location`` are. Returns the rows moved by
    table and day.
    """
    tables = ArchivedTables(spark, location or fresh_location(spark, "archive"),
                            {t: read_table(spark, root, t) for t in HISTORY_TABLES})
    workflows = read_table(spark, root, "workflows", ["workflow_id", "dag_name"])
    return tables.move(lambda live: with_archive_day(live, workflows, before))


JOBS = ["slow_runs", "merged_run_history", "archive_old_runs"]
