"""Cluster jobs: steps, their order and blocking, cluster outcomes, costs and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions import paths as PT
from runledger.functions.status import FAILED, SUCCEEDED, WAITING
from runledger.operators import polls as P
from runledger.operators import steps as S
from runledger.operators.lookups import pick_or_override
from runledger.plans.status_jobs import step_verdict_cte
from runledger.session import ensure_utc, fresh_location
from runledger.sinks.tables import replace_table
from runledger.sources.tables import read_table

# Steps joined with their verdicts (a step never polled is waiting).
_SUBMITTED_SQL = f"""WITH {step_verdict_cte()},
submitted AS (
  SELECT cs.*, coalesce(v.verdict, 'waiting') AS verdict, v.decided_at, v.first_seen_at
  FROM cluster_steps cs LEFT JOIN step_verdict v
    ON cs.job_flow_id = v.job_flow_id AND cs.step_id = v.step_id)"""

CLUSTER_RUN_OUTCOMES_SQL = f"""{_SUBMITTED_SQL},
per AS (SELECT job_flow_id, count(*) AS n_steps,
               count(*) FILTER (WHERE verdict = 'succeeded') AS n_succeeded,
               count(*) FILTER (WHERE verdict = 'failed') AS n_failed,
               count(*) FILTER (WHERE verdict = 'waiting') AS n_waiting
        FROM submitted GROUP BY job_flow_id)
SELECT c.job_flow_id, coalesce(n_steps, 0) AS n_steps, coalesce(n_succeeded, 0) AS n_succeeded,
       coalesce(n_failed, 0) AS n_failed, coalesce(n_waiting, 0) AS n_waiting,
       CASE WHEN coalesce(n_failed, 0) > 0 THEN 'failed' WHEN coalesce(n_waiting, 0) > 0 THEN 'waiting'
            WHEN coalesce(n_steps, 0) > 0 THEN 'succeeded' ELSE 'idle' END AS outcome
FROM clusters c LEFT JOIN per USING (job_flow_id)"""

BLOCKED_STEPS_SQL = f"""{_SUBMITTED_SQL}
SELECT s.job_flow_id, s.step_id, s.step_no, s.verdict,
  (SELECT min(b.step_no) FROM submitted b
   WHERE b.job_flow_id = s.job_flow_id AND b.step_no < s.step_no AND b.verdict = 'failed'
     AND (b.action_on_failure IS NULL OR b.action_on_failure <> 'CONTINUE')) AS blocked_by
FROM submitted s"""

CHAIN_STEPS_SQL = """SELECT job_flow_id, src, dst FROM (
  SELECT job_flow_id, step_id AS src, lead(step_id) OVER (PARTITION BY job_flow_id ORDER BY step_no) AS dst
  FROM cluster_steps) WHERE dst IS NOT NULL"""

LIVE_CLUSTERS_SQL = f"""{_SUBMITTED_SQL},
per AS (SELECT job_flow_id, count(*) AS n_steps, count(decided_at) AS n_decided,
               max(decided_at) AS last_decided_at FROM submitted GROUP BY job_flow_id)
SELECT c.job_flow_id, c.created_at, per.n_steps, per.last_decided_at
FROM clusters c JOIN per USING (job_flow_id)
WHERE c.terminated_at IS NULL AND per.n_steps > 0 AND per.n_decided = per.n_steps"""

CLUSTER_LIFETIMES_SQL = f"""{_SUBMITTED_SQL},
per AS (SELECT job_flow_id, count(*) AS n_steps, max(decided_at) AS last_decided_at
        FROM submitted GROUP BY job_flow_id)
SELECT c.job_flow_id, coalesce(per.n_steps, 0) AS n_steps, per.last_decided_at,
       (epoch_us(c.terminated_at) - epoch_us(c.created_at)) / 1e6 AS lifetime_s,
       (epoch_us(c.terminated_at) - epoch_us(per.last_decided_at)) / 1e6 AS idle_after_s
FROM clusters c LEFT JOIN per USING (job_flow_id)"""

RUN_CLUSTER_SUMMARY_SQL = f"""{_SUBMITTED_SQL},
cl AS (SELECT run_id, count(*) AS n_clusters FROM clusters WHERE run_id IS NOT NULL GROUP BY run_id),
st AS (SELECT c.run_id, count(*) AS n_steps,
              count(*) FILTER (WHERE s.verdict = 'failed') AS n_failed,
              count(*) FILTER (WHERE s.verdict = 'waiting') AS n_waiting
       FROM clusters c JOIN submitted s ON s.job_flow_id = c.job_flow_id
       WHERE c.run_id IS NOT NULL GROUP BY c.run_id)
SELECT r.run_id, coalesce(cl.n_clusters, 0) AS n_clusters, coalesce(st.n_steps, 0) AS n_steps,
       coalesce(st.n_failed, 0) AS n_failed, coalesce(st.n_waiting, 0) AS n_waiting
FROM dag_runs r LEFT JOIN cl USING (run_id) LEFT JOIN st USING (run_id)"""

STEP_WAIT_TIMES_SQL = f"""{_SUBMITTED_SQL}
SELECT step_id, job_flow_id, verdict,
       (epoch_us(first_seen_at) - epoch_us(submitted_at)) / 1e6 AS queue_s,
       (epoch_us(decided_at) - epoch_us(submitted_at)) / 1e6 AS run_s
FROM submitted"""

STEP_JOB_DATES_SQL = """WITH a AS (
  SELECT step_id, job_flow_id, args[3] AS y, args[4] AS m, args[5] AS d FROM cluster_steps
  WHERE len(args) >= 5 AND args[1] = 'spark-submit')
SELECT step_id, job_flow_id,
  CASE WHEN regexp_full_match(y, '[0-9]+') AND regexp_full_match(m, '[0-9]+') AND regexp_full_match(d, '[0-9]+')
            AND length(ltrim(y, '0')) <= 4 AND length(ltrim(m, '0')) <= 2 AND length(ltrim(d, '0')) <= 2
       THEN try_cast(CAST(y AS INTEGER) || '-' || CAST(m AS INTEGER) || '-' || CAST(d AS INTEGER) AS DATE)
  END AS run_date
FROM a"""

OBJECT_PATHS_SQL = """WITH s AS (
  SELECT cs.step_id, substr(cs.name, 9) AS key, c.created_at
  FROM cluster_steps cs JOIN clusters c USING (job_flow_id) WHERE starts_with(cs.name, 'run job ')),
k AS (SELECT *, CASE WHEN starts_with(key, '/') THEN key ELSE 'tasks/' || key END AS store_key,
             'run-' || strftime(created_at, '%Y-%m-%d_%H:%M:%S') ||
             CASE WHEN epoch_us(created_at) % 1000000 <> 0
                  THEN '.' || lpad(CAST(epoch_us(created_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END AS run_name
      FROM s)
SELECT step_id, store_key, 'store://bucket-a/' || store_key AS uri,
       '/home/hadoop/' || split_part(key, '/', -1) AS staged_path, run_name,
       'store://bucket-a/logs/' || run_name AS log_uri
FROM k"""

_PICK_SQL = """WITH ranked AS (
  SELECT region, subnet_id, CAST(row_number() OVER (PARTITION BY region ORDER BY listed_pos, subnet_id) - 1 AS INTEGER) AS pos,
         CAST(count(*) OVER (PARTITION BY region) AS INTEGER) AS n FROM subnets),
pick AS (
  SELECT c.job_flow_id, c.subnet_override IS NOT NULL AS overridden,
         CASE WHEN c.subnet_override IS NOT NULL THEN c.subnet_override ELSE
           (SELECT r.subnet_id FROM ranked r WHERE r.region = c.region
              AND (r.pos = c.subnet_index OR r.pos - r.n = c.subnet_index)) END AS picked
  FROM clusters c)"""

PICK_SUBNET_SQL = f"""{_PICK_SQL}
SELECT job_flow_id, picked FROM pick"""

SUBNET_USAGE_SQL = f"""{_PICK_SQL}
SELECT picked, count(*) AS n_clusters, count(*) FILTER (WHERE overridden) AS n_overridden
FROM pick GROUP BY picked"""


def _submitted(spark: SparkSession, root: str, cols=None) -> DataFrame:
    """cluster_steps rows with their verdicts."""
    ensure_utc(spark)
    steps = read_table(spark, root, "cluster_steps", cols)
    polls = read_table(spark, root, "step_polls",
                       ["obs_id", "polled_at", "job_flow_id", "step_id", "client_error", "http_status", "state"])
    return S.with_verdicts(steps, P.resolve_steps_lean(polls))


def _per_cluster(submitted: DataFrame) -> DataFrame:
    return submitted.groupBy("job_flow_id").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.count(F.when(F.col("verdict") == F.lit(SUCCEEDED), 1)).alias("n_succeeded"),
        F.count(F.when(F.col("verdict") == F.lit(FAILED), 1)).alias("n_failed"),
        F.count(F.when(F.col("verdict") == F.lit(WAITING), 1)).alias("n_waiting"),
        F.count("decided_at").alias("n_decided"),
        F.max("decided_at").alias("last_decided_at"))


def cluster_run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster launch: its steps by verdict and the launch's overall outcome."""
    per = _per_cluster(_submitted(spark, root, ["job_flow_id", "step_id"]))
    clusters = read_table(spark, root, "clusters", ["job_flow_id"])
    out = clusters.join(per, "job_flow_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
              for c in ("n_steps", "n_succeeded", "n_failed", "n_waiting")]
    out = out.select("job_flow_id", *counts)
    outcome = (F.when(F.col("n_failed") > 0, F.lit("failed"))
               .when(F.col("n_waiting") > 0, F.lit("waiting"))
               .when(F.col("n_steps") > 0, F.lit("succeeded"))
               .otherwise(F.lit("idle")))
    return out.withColumn("outcome", outcome)


def blocked_steps(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Mark steps that come after a failed step whose policy stops later steps.

    Steps with a failure policy outside the four known values are written to
    a report table (they are treated as blocking).
    """
    sub = _submitted(spark, root, ["job_flow_id", "step_id", "step_no", "action_on_failure"])
    replace_table(S.unknown_policies(sub).select("job_flow_id", "step_id", "step_no", "action_on_failure"),
                  report_path or fresh_location(spark, "blocked_steps_unknown_policies"))
    return S.flag_blocked(sub).select("job_flow_id", "step_id", "step_no", "verdict", "blocked_by")


def chain_steps(spark: SparkSession, root: str) -> DataFrame:
    """Each cluster's ordered steps as consecutive dependency edges."""
    steps = read_table(spark, root, "cluster_steps", ["job_flow_id", "step_no", "step_id"])
    return S.chain_edges(steps)


def live_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters still up although every step has been decided: candidates for removal."""
    per = _per_cluster(_submitted(spark, root, ["job_flow_id", "step_id"]))
    clusters = read_table(spark, root, "clusters", ["job_flow_id", "created_at", "terminated_at"])
    return (clusters.where(F.col("terminated_at").isNull())
            .join(per, "job_flow_id")
            .where((F.col("n_steps") > 0) & (F.col("n_decided") == F.col("n_steps")))
            .select("job_flow_id", "created_at", "n_steps", "last_decided_at"))


def _seconds(a, b):
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1e6)


def cluster_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """Each cluster's lifetime and how long it stayed up after its last step was decided."""
    per = _per_cluster(_submitted(spark, root, ["job_flow_id", "step_id"]))
    clusters = read_table(spark, root, "clusters", ["job_flow_id", "created_at", "terminated_at"])
    out = clusters.join(per, "job_flow_id", "left")
    return out.select("job_flow_id", F.coalesce("n_steps", F.lit(0)).cast("bigint").alias("n_steps"),
                      "last_decided_at",
                      _seconds("terminated_at", "created_at").alias("lifetime_s"),
                      _seconds("terminated_at", "last_decided_at").alias("idle_after_s"))


def run_cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run: the clusters it launched and how their steps fared."""
    sub = _submitted(spark, root, ["job_flow_id", "step_id"])
    clusters = read_table(spark, root, "clusters", ["job_flow_id", "run_id"]).where(F.col("run_id").isNotNull())
    per = _per_cluster(sub)
    per_run = (clusters.join(per, "job_flow_id", "left")
               .groupBy("run_id")
               .agg(F.count(F.lit(1)).alias("n_clusters"),
                    F.sum(F.coalesce("n_steps", F.lit(0))).alias("n_steps"),
                    F.sum(F.coalesce("n_failed", F.lit(0))).alias("n_failed"),
                    F.sum(F.coalesce("n_waiting", F.lit(0))).alias("n_waiting")))
    runs = read_table(spark, root, "dag_runs", ["run_id"])
    out = runs.join(per_run, "run_id", "left")
    return out.select("run_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                  for c in ("n_clusters", "n_steps", "n_failed", "n_waiting")])


def step_wait_times(spark: SparkSession, root: str) -> DataFrame:
    """Each submitted step's delay until first polled and until its final verdict."""
    sub = _submitted(spark, root, ["job_flow_id", "step_id", "submitted_at"])
    return sub.select("step_id", "job_flow_id", "verdict",
                      _seconds("first_seen_at", "submitted_at").alias("queue_s"),
                      _seconds("decided_at", "submitted_at").alias("run_s"))


def step_job_dates(spark: SparkSession, root: str) -> DataFrame:
    """The run date a ``spark-submit`` step received as year, month and day arguments."""
    from runledger.functions.dates import date_from_parts
    steps = read_table(spark, root, "cluster_steps", ["step_id", "job_flow_id", "args"])
    steps = steps.where((F.size("args") >= 5) & (F.get("args", 0) == F.lit("spark-submit")))
    return steps.select("step_id", "job_flow_id",
                        date_from_parts(F.get("args", 2), F.get("args", 3), F.get("args", 4)).alias("run_date"))


def object_paths(spark: SparkSession, root: str, store_root: str = "store://bucket-a",
                 prefix: str = "tasks", stage_dir: str = "/home/hadoop", name_prefix: str = "run-") -> DataFrame:
    """Store key, object URI, staged path, cluster run name and log URI of each Spark job step."""
    ensure_utc(spark)
    steps = read_table(spark, root, "cluster_steps", ["step_id", "job_flow_id", "name"])
    clusters = read_table(spark, root, "clusters", ["job_flow_id", "created_at"])
    jobs = steps.where(F.col("name").startswith("run job ")).withColumn("key", F.expr("substring(name, 9)"))
    df = PT.with_object_paths(jobs.join(clusters, "job_flow_id"), store_root, prefix, stage_dir, name_prefix)
    return df.select("step_id", "store_key", "uri", "staged_path", "run_name", "log_uri")


def _picks(spark: SparkSession, root: str) -> DataFrame:
    clusters = read_table(spark, root, "clusters", ["job_flow_id", "region", "subnet_override", "subnet_index"])
    subnets = read_table(spark, root, "subnets", ["region", "listed_pos", "subnet_id"])
    return pick_or_override(clusters, subnets, on="region", order_by=["listed_pos", "subnet_id"],
                            index_col="subnet_index", override_col="subnet_override",
                            candidate_col="subnet_id", on_missing="null")


def pick_subnet(spark: SparkSession, root: str) -> DataFrame:
    """Each cluster's subnet: the explicit override, else the listed subnet at its index."""
    return _picks(spark, root).select("job_flow_id", "picked")


def subnet_usage(spark: SparkSession, root: str) -> DataFrame:
    """Cluster launches per picked subnet, failed picks (null) included."""
    return (_picks(spark, root).groupBy("picked")
            .agg(F.count(F.lit(1)).alias("n_clusters"),
                 F.count(F.when(F.col("subnet_override").isNotNull(), 1)).alias("n_overridden")))


CLUSTER_COST_BY_WORKFLOW_SQL = f"""{_SUBMITTED_SQL},
per AS (SELECT job_flow_id, max(decided_at) AS last_decided_at FROM submitted GROUP BY job_flow_id),
c AS (SELECT c.job_flow_id, r.workflow_id, c.instance_count,
             (epoch_us(c.terminated_at) - epoch_us(c.created_at)) / 1e6 AS lifetime_s,
             (epoch_us(c.terminated_at) - epoch_us(per.last_decided_at)) / 1e6 AS idle_s, c.terminated_at
      FROM clusters c LEFT JOIN dag_runs r ON r.run_id = c.run_id LEFT JOIN per USING (job_flow_id))
SELECT workflow_id, count(*) AS n_clusters, count(terminated_at) AS n_terminated,
       coalesce(sum(instance_count * lifetime_s), 0.0) AS instance_s,
       coalesce(sum(instance_count * greatest(idle_s, 0.0)), 0.0) AS idle_instance_s
FROM c GROUP BY workflow_id"""


def cluster_cost_by_workflow(spark: SparkSession, root: str) -> DataFrame:
    """Instance-seconds of the clusters each workflow's runs launched, and the idle part after the last step.

    Idle time counts from the last step decision to termination (never
    negative); running clusters add nothing yet. Clusters launched by no run
    (the shared cluster) form the group with a null workflow.
    """
    per = _per_cluster(_submitted(spark, root, ["job_flow_id", "step_id"]))
    clusters = read_table(spark, root, "clusters", ["job_flow_id", "run_id", "created_at", "terminated_at",
                                                    "instance_count"])
    runs = read_table(spark, root, "dag_runs", ["run_id", "workflow_id"])
    df = clusters.join(runs, "run_id", "left").join(per.select("job_flow_id", "last_decided_at"), "job_flow_id", "left")
    life = _seconds("terminated_at", "created_at") * F.col("instance_count")
    idle = F.greatest(_seconds("terminated_at", "last_decided_at"), F.lit(0.0)) * F.col("instance_count")
    return df.groupBy("workflow_id").agg(
        F.count(F.lit(1)).alias("n_clusters"), F.count("terminated_at").alias("n_terminated"),
        F.coalesce(F.sum(life), F.lit(0.0)).alias("instance_s"),
        F.coalesce(F.sum(idle), F.lit(0.0)).alias("idle_instance_s"))


JOBS = ["cluster_cost_by_workflow", "cluster_run_outcomes", "blocked_steps", "chain_steps", "live_clusters", "cluster_lifetimes",
        "run_cluster_summary", "step_wait_times", "step_job_dates", "object_paths", "pick_subnet",
        "subnet_usage"]
