"""Attempt jobs: retry outcomes, durations, failures and flaky tasks from task-attempt reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators import attempts as A
from runledger.operators.slots import open_levels, usage_by_hour
from runledger.session import ensure_utc
from runledger.sources.tables import read_table

# The report that speaks for each try, and each task run's budget and delay.
TRIES_CTE_SQL = """rep AS (SELECT DISTINCT * FROM task_attempts),
tr AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY attempt_id
                               ORDER BY (ended_at IS NOT NULL) DESC, reported_at DESC) AS rn
  FROM rep) WHERE rn = 1)"""

OUTCOMES_CTE_SQL = f"""{TRIES_CTE_SQL},
mr AS (SELECT run_id, task_id, max(retries) AS mx FROM task_attempts GROUP BY run_id, task_id),
t AS (SELECT tr.*, coalesce(mr.mx, w.default_retries, 1) + 1 AS budget,
             coalesce(w.retry_delay_s, 300) AS delay_s
      FROM tr JOIN mr USING (run_id, task_id) LEFT JOIN workflows w USING (workflow_id)),
f AS (SELECT run_id, task_id, min(try_number) FILTER (WHERE ok) AS first_ok FROM t GROUP BY run_id, task_id),
c AS (SELECT t.* FROM t JOIN f USING (run_id, task_id)
      WHERE t.try_number <= t.budget AND (f.first_ok IS NULL OR t.try_number <= f.first_ok)),
pairs AS (SELECT run_id, task_id, max(workflow_id) AS workflow_id, max(budget) AS budget,
                 max(delay_s) AS delay_s FROM t GROUP BY run_id, task_id),
agg AS (SELECT run_id, task_id, bool_or(ok) AS any_ok, max(try_number) AS top_try,
               count(DISTINCT try_number) AS tries_used FROM c GROUP BY run_id, task_id),
top AS (SELECT c.run_id, c.task_id, max(c.ended_at) AS ended_at, bool_or(c.ended_at IS NULL) AS open
        FROM c JOIN agg USING (run_id, task_id) WHERE c.try_number = agg.top_try GROUP BY c.run_id, c.task_id),
outcomes AS (
  SELECT p.run_id, p.task_id, p.workflow_id,
    CASE WHEN coalesce(agg.any_ok, false) THEN 'succeeded'
         WHEN agg.top_try IS NOT NULL AND top.ended_at IS NULL THEN 'running'
         WHEN agg.top_try >= p.budget THEN 'exhausted' ELSE 'retry_due' END AS outcome,
    CAST(coalesce(agg.tries_used, 0) AS INTEGER) AS tries_used,
    top.ended_at + to_seconds(p.delay_s) AS due_at
  FROM pairs p LEFT JOIN agg USING (run_id, task_id) LEFT JOIN top USING (run_id, task_id))"""

ATTEMPT_OUTCOMES_SQL = f"""WITH {OUTCOMES_CTE_SQL}
SELECT run_id, task_id, outcome, tries_used,
       CASE WHEN outcome = 'retry_due' THEN due_at END AS next_try_at
FROM outcomes"""

RETRY_SUMMARY_SQL = f"""WITH {OUTCOMES_CTE_SQL}
SELECT workflow_id, count(*) FILTER (WHERE outcome = 'succeeded') AS n_succeeded,
       count(*) FILTER (WHERE outcome = 'exhausted') AS n_exhausted,
       count(*) FILTER (WHERE outcome = 'running') AS n_running,
       count(*) FILTER (WHERE outcome = 'retry_due') AS n_retry_due,
       count(*) FILTER (WHERE tries_used > 1) AS n_retried
FROM outcomes GROUP BY workflow_id"""

TASK_DURATIONS_SQL = f"""WITH {TRIES_CTE_SQL},
d AS (SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS dur FROM tr WHERE ended_at IS NOT NULL)
SELECT workflow_id, task_id, count(*) AS n_tries, count(*) FILTER (WHERE NOT ok) AS n_failed,
       avg(dur) AS mean_s, max(dur) AS max_s, round(sum(dur), 6) AS total_s
FROM d GROUP BY workflow_id, task_id"""

FIRST_FAILURE_PER_RUN_SQL = f"""WITH {TRIES_CTE_SQL}
SELECT run_id, task_id, try_number, ended_at FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ended_at, attempt_id) AS k
  FROM tr WHERE NOT ok) WHERE k = 1"""

FLAKY_TASKS_SQL = f"""WITH {TRIES_CTE_SQL},
per AS (SELECT workflow_id, task_id, run_id, min(try_number) FILTER (WHERE NOT ok) AS ff,
               max(try_number) FILTER (WHERE ok) AS lo
        FROM tr GROUP BY workflow_id, task_id, run_id)
SELECT workflow_id, task_id, count(*) AS n_task_runs, count(*) FILTER (WHERE lo > ff) AS n_recovered,
       (count(*) FILTER (WHERE lo > ff)) / count(*) AS flaky_share
FROM per GROUP BY workflow_id, task_id"""

HOST_FAILURE_RATES_SQL = f"""WITH {TRIES_CTE_SQL}
SELECT hostname, count(*) AS n_tries, count(*) FILTER (WHERE NOT ok) AS n_failed,
       (count(*) FILTER (WHERE NOT ok)) / count(*) AS failure_rate
FROM tr WHERE ended_at IS NOT NULL GROUP BY hostname"""

RETRY_DELAY_VIOLATIONS_SQL = f"""WITH {TRIES_CTE_SQL},
j AS (SELECT t.run_id, t.task_id, t.try_number, t.started_at, p.ended_at AS prev_end,
             coalesce(w.retry_delay_s, 300) AS delay_s
      FROM tr t JOIN tr p ON p.run_id = t.run_id AND p.task_id = t.task_id AND p.try_number = t.try_number - 1
      LEFT JOIN workflows w ON w.workflow_id = t.workflow_id
      WHERE t.try_number > 1 AND p.ended_at IS NOT NULL)
SELECT run_id, task_id, try_number,
       (epoch_us(prev_end) + delay_s * 1000000 - epoch_us(started_at)) / 1e6 AS early_s
FROM j WHERE epoch_us(started_at) < epoch_us(prev_end) + delay_s * 1000000"""

RETRY_CHAINS_SQL = f"""WITH {TRIES_CTE_SQL}
SELECT t.run_id, t.task_id, t.try_number, t.started_at, t.ended_at, t.ok,
       (epoch_us(t.started_at) - epoch_us(p.ended_at)) / 1e6 AS wait_s
FROM tr t LEFT JOIN tr p ON p.run_id = t.run_id AND p.task_id = t.task_id AND p.try_number = t.try_number - 1
                         AND p.ended_at IS NOT NULL"""

STUCK_RUNS_SQL = """SELECT r.run_id, r.workflow_id, r.state, a.last_report_at
FROM dag_runs r LEFT JOIN (SELECT run_id, max(reported_at) AS last_report_at FROM task_attempts GROUP BY run_id) a
  USING (run_id)
WHERE r.state IN ('running', 'queued')
  AND (a.last_report_at IS NULL OR a.last_report_at < TIMESTAMPTZ '2025-12-31 18:00:00+00')"""


SLOT_USAGE_BY_HOUR_SQL = """WITH t AS (
  SELECT arg_max({'a': epoch_us(started_at), 'b': epoch_us(ended_at)}, reported_at) AS r
  FROM task_attempts WHERE ended_at IS NOT NULL GROUP BY attempt_id),
held AS (SELECT r.a AS a, r.b AS b FROM t WHERE r.b > r.a),
ev AS (SELECT a AS us, 1 AS d FROM held UNION ALL SELECT b, -1 FROM held
       UNION ALL SELECT unnest(range(min(a) // 3600000000 * 3600000000, max(b), 3600000000)), 0 FROM held),
g AS (SELECT us, sum(d) AS d FROM ev GROUP BY us),
s AS (SELECT us, sum(d) OVER (ORDER BY us) AS level, lead(us) OVER (ORDER BY us) - us AS width FROM g)
SELECT make_timestamp(us // 3600000000 * 3600000000) AS hour_start, sum(level * width) / 1e6 AS busy_s, max(level) AS peak,
       coalesce(sum(width) FILTER (level >= 32), 0) / 1e6 AS full_s
FROM s WHERE level > 0 GROUP BY 1"""


def tries(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """The report that speaks for each try."""
    ensure_utc(spark)
    return A.latest_reports(read_table(spark, root, "task_attempts", columns))


def finished_tries(spark: SparkSession, root: str, columns) -> DataFrame:
    """The end report of each try that has ended, with its duration."""
    ensure_utc(spark)
    return A.finished(read_table(spark, root, "task_attempts", columns))


def attempt_outcomes_frame(spark: SparkSession, root: str) -> DataFrame:
    t = tries(spark, root, ["attempt_id", "run_id", "workflow_id", "task_id", "try_number", "retries",
                            "ended_at", "ok", "reported_at"])
    wf = read_table(spark, root, "workflows", ["workflow_id", "default_retries", "retry_delay_s"])
    return A.retry_outcomes(t, wf)


def attempt_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each task run: succeeded, exhausted, running or due for retry under its budget."""
    return attempt_outcomes_frame(spark, root).select("run_id", "task_id", "outcome", "tries_used", "next_try_at")


def retry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per workflow: task runs by retry outcome and those that needed more than one try."""
    return A.outcome_counts(attempt_outcomes_frame(spark, root))


def task_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per workflow and task: finished tries, failures, mean, longest and total duration."""
    t = finished_tries(spark, root, ["attempt_id", "workflow_id", "task_id", "started_at", "ended_at", "ok",
                                     "reported_at", "retries"])
    return t.groupBy("workflow_id", "task_id").agg(
        F.count(F.lit(1)).alias("n_tries"), F.count(F.when(~F.col("ok"), 1)).alias("n_failed"),
        F.avg("duration_s").alias("mean_s"), F.max("duration_s").alias("max_s"),
        F.round(F.sum("duration_s"), 6).alias("total_s"))  # a sum of whole microseconds


def duration_percentiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of try durations per task name.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    returns values that occur in the group, with rank error at most
    ``n / accuracy``.
    """
    t = finished_tries(spark, root, ["attempt_id", "task_id", "started_at", "ended_at", "reported_at", "retries"])
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    out = t.groupBy("task_id").agg(F.count(F.lit(1)).alias("n_tries"), q.alias("q"))
    return out.select("task_id", "n_tries", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"),
                      F.col("q")[2].alias("p99_s"))


def first_failure_per_run(spark: SparkSession, root: str) -> DataFrame:
    """For each run, its first failed try by (ended_at, attempt_id)."""
    t = tries(spark, root, ["attempt_id", "run_id", "task_id", "try_number", "ended_at", "ok", "reported_at",
                            "retries"])
    # A try without a known end sorts after every try with one.
    first = F.min(F.struct(F.col("ended_at").isNull().alias("open"), "ended_at", "attempt_id", "task_id",
                           "try_number"))
    out = t.where(~F.col("ok")).groupBy("run_id").agg(first.alias("f"))
    return out.select("run_id", "f.task_id", "f.try_number", "f.ended_at")


def flaky_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Tasks ranked by how often a failed try is followed by a successful retry in the same run."""
    t = tries(spark, root, ["attempt_id", "run_id", "workflow_id", "task_id", "try_number", "ok", "ended_at",
                            "reported_at", "retries"])
    return A.recovered_runs(t).orderBy(F.desc("flaky_share"), F.desc("n_recovered"), "workflow_id", "task_id")


def host_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Each worker host's finished tries and failure rate."""
    t = finished_tries(spark, root, ["attempt_id", "hostname", "started_at", "ended_at", "ok",
                                     "reported_at", "retries"])
    out = t.groupBy("hostname").agg(F.count(F.lit(1)).alias("n_tries"),
                                    F.count(F.when(~F.col("ok"), 1)).alias("n_failed"))
    return out.withColumn("failure_rate", F.col("n_failed") / F.col("n_tries"))


def retry_delay_violations(spark: SparkSession, root: str) -> DataFrame:
    """Retries that started before the retry delay after the previous try had passed."""
    t = tries(spark, root, ["attempt_id", "run_id", "workflow_id", "task_id", "try_number", "started_at",
                            "ended_at", "reported_at", "retries"])
    wf = read_table(spark, root, "workflows", ["workflow_id", "default_retries", "retry_delay_s"])
    return A.early_retries(t, wf)


def retry_chains(spark: SparkSession, root: str) -> DataFrame:
    """Every try of every task run with the wait since the previous try ended, for retry-delay tuning."""
    t = tries(spark, root, ["attempt_id", "run_id", "task_id", "try_number", "started_at", "ended_at", "ok",
                            "reported_at", "retries"])
    return A.retry_waits(t)


def stuck_runs(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2026, 1, 1),
               silent_hours: int = 6) -> DataFrame:
    """Runs marked running or queued that have reported nothing for ``silent_hours``."""
    ensure_utc(spark)
    runs = read_table(spark, root, "dag_runs", ["run_id", "workflow_id", "state"])
    runs = runs.where(F.col("state").isin("running", "queued"))
    last = (read_table(spark, root, "task_attempts", ["run_id", "reported_at"])
            .groupBy("run_id").agg(F.max("reported_at").alias("last_report_at")))
    cutoff = F.lit((as_of - dt.timedelta(hours=silent_hours)).isoformat(sep=" ")).cast("timestamp")
    out = runs.join(last, "run_id", "left")
    return (out.where(F.col("last_report_at").isNull() | (F.col("last_report_at") < cutoff))
            .select("run_id", "workflow_id", "state", "last_report_at"))


def slot_usage_by_hour(spark: SparkSession, root: str, limit: int = 32) -> DataFrame:
    """Per hour: slot-seconds that tries held, the most slots held at once, and seconds with ``limit`` or more held."""
    t = A.finished(read_table(spark, root, "task_attempts", ["attempt_id", "started_at", "ended_at", "reported_at", "retries"]))
    return usage_by_hour(open_levels(t, "started_at", "ended_at"), limit)


JOBS = ["slot_usage_by_hour", "attempt_outcomes", "retry_summary", "task_durations", "duration_percentiles_approx",
        "first_failure_per_run", "flaky_tasks", "host_failure_rates", "retry_delay_violations", "retry_chains", "stuck_runs"]
