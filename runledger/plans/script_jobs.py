"""Scripts that cluster jobs ran: which upload or version they got, and how they fared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.status import FAILED
from runledger.operators import objects as O
from runledger.operators.asof import as_of
from runledger.operators.polls import resolve_steps
from runledger.operators.sequences import consecutive_pairs
from runledger.plans.object_jobs import ACCEPTED_PAIRS_SQL, accepted_pairs
from runledger.sources.tables import read_table

FETCH_COMMAND = "copy-object"
STORE_URI = r"(?s)\Astore://([^/]*)/(.*)\z"
COPY_PREFIX, RUN_PREFIX = "copy job files ", "run job "

JOB_SCRIPT_SOURCES_SQL = f"""WITH {ACCEPTED_PAIRS_SQL},
ranked AS (SELECT *, row_number() OVER (PARTITION BY bucket, obj_key ORDER BY requested_at, upload_id, pos) AS rn
           FROM ok),
writes AS (SELECT * FROM ranked WHERE rn = 1 OR repl),
fetches AS (SELECT step_id, run_id, submitted_at, substr(args[2], 9) AS rest FROM cluster_steps
            WHERE args[1] = 'copy-object'),
named AS (SELECT *, CASE WHEN strpos(rest, '/') > 0 THEN substr(rest, 1, strpos(rest, '/') - 1) END AS bucket,
                 substr(rest, strpos(rest, '/') + 1) AS obj_key FROM fetches),
f AS (SELECT n.step_id, n.run_id, w.upload_id, w.run_id AS source_run_id,
             row_number() OVER (PARTITION BY n.step_id ORDER BY w.requested_at DESC NULLS LAST, w.upload_id DESC,
                                w.pos DESC) AS k
      FROM named n LEFT JOIN writes w
        ON w.bucket = n.bucket AND w.obj_key = n.obj_key AND w.requested_at <= n.submitted_at)
SELECT step_id, run_id, upload_id AS source_upload_id, source_run_id, source_run_id = run_id AS is_own
FROM f WHERE k = 1"""

SCRIPT_VERSION_OUTCOMES_SQL = """WITH polls AS (
  SELECT step_id, obs_id, polled_at,
         CASE WHEN coalesce(client_error, false) THEN 'ok' WHEN http_status IS DISTINCT FROM 200 THEN 'wait'
              WHEN state IN ('PENDING', 'RUNNING', 'CONTINUE', 'CANCEL_PENDING') THEN 'wait'
              WHEN state IN ('CANCELLED', 'FAILED', 'INTERRUPTED') THEN 'failed' ELSE 'ok' END AS v FROM step_polls),
verdicts AS (SELECT step_id, arg_min(v, (polled_at, obs_id)) AS v FROM polls WHERE v <> 'wait' GROUP BY step_id),
jobs AS (SELECT c.step_id, substr(c.name, 16) AS path, c.submitted_at, coalesce(v.v = 'failed', false) AS failed
         FROM cluster_steps c JOIN cluster_steps r ON r.job_flow_id = c.job_flow_id AND r.step_no = c.step_no + 1
         LEFT JOIN verdicts v ON v.step_id = r.step_id
         WHERE starts_with(c.name, 'copy job files ') AND starts_with(r.name, 'run job ')),
ran AS (SELECT j.step_id, j.failed, s.file_id,
               row_number() OVER (PARTITION BY j.step_id ORDER BY s.modified_at DESC, s.file_id DESC) AS k
        FROM jobs j JOIN script_files s ON s.path = j.path AND s.modified_at <= j.submitted_at),
per AS (SELECT file_id, count(*) AS n, count(*) FILTER (failed) AS f FROM ran WHERE k = 1 GROUP BY file_id),
shares AS (SELECT s.file_id, s.path, s.modified_at, coalesce(n, 0) AS n_jobs, coalesce(f, 0) AS n_failed, f / n AS share
           FROM script_files s LEFT JOIN per USING (file_id))
SELECT file_id, path, n_jobs, n_failed, share AS failed_share,
       lag(share) OVER (PARTITION BY path ORDER BY modified_at, file_id) AS prev_failed_share FROM shares"""


def job_script_sources(spark: SparkSession, root: str) -> DataFrame:
    """For each job that fetched a script from the store: the upload it came from, and whether its own run made it."""
    writes = O.effective_writes(accepted_pairs(spark, root)).select(
        "bucket", "obj_key", "requested_at", "upload_id", "pos", F.col("upload_id").alias("source_upload_id"),
        F.col("run_id").alias("source_run_id"))
    steps = read_table(spark, root, "cluster_steps", ["step_id", "run_id", "args", "submitted_at"])
    source = F.get("args", F.lit(1))
    fetches = steps.where(F.get("args", F.lit(0)) == FETCH_COMMAND).select(
        "step_id", "run_id", "submitted_at", F.regexp_extract(source, STORE_URI, 1).alias("bucket"),
        F.regexp_extract(source, STORE_URI, 2).alias("obj_key"))
    found = as_of(fetches, writes, ["bucket", "obj_key"], "submitted_at", ["requested_at", "upload_id", "pos"],
                  ["source_upload_id", "source_run_id"])
    return found.select("step_id", "run_id", "source_upload_id", "source_run_id",
                        (F.col("source_run_id") == F.col("run_id")).alias("is_own"))


def script_version_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Jobs and failures of every script version, next to the share that failed with the version before."""
    steps = read_table(spark, root, "cluster_steps", ["step_id", "job_flow_id", "step_no", "name", "submitted_at"])
    scripts = read_table(spark, root, "script_files", ["file_id", "path", "modified_at"])
    verdicts = resolve_steps(read_table(spark, root, "step_polls"), keys=["step_id"]).select("step_id", "verdict")
    runs = (steps.where(F.col("name").startswith(RUN_PREFIX)).join(verdicts, "step_id", "left")
            .select("job_flow_id", (F.col("step_no") - 1).alias("step_no"),
                    F.coalesce(F.col("verdict") == FAILED, F.lit(False)).alias("failed")))
    jobs = steps.where(F.col("name").startswith(COPY_PREFIX)).join(runs, ["job_flow_id", "step_no"]).select(
        F.substring("name", len(COPY_PREFIX) + 1, 2 ** 31 - 1).alias("path"), "submitted_at", "failed")
    versions = scripts.select("path", "modified_at", "file_id")
    ran = as_of(jobs, versions, ["path"], "submitted_at", ["modified_at", "file_id"], ["file_id"])
    counts = ran.where("file_id IS NOT NULL").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_jobs"), F.count_if("failed").alias("n_failed"))
    shares = scripts.join(counts, "file_id", "left").withColumn("failed_share", F.col("n_failed") / F.col("n_jobs"))
    before = consecutive_pairs(shares, ["path"], ["modified_at", "file_id"], ["failed_share"],
                               chunk_expr=F.to_date("modified_at")).select(
        F.col("next_file_id").alias("file_id"), F.col("prev_failed_share").alias("prev_failed_share"))
    return shares.join(before, "file_id", "left").select(
        "file_id", "path", F.coalesce("n_jobs", F.lit(0)).alias("n_jobs"),
        F.coalesce("n_failed", F.lit(0)).alias("n_failed"), "failed_share", "prev_failed_share")


JOBS = ["job_script_sources", "script_version_outcomes"]
