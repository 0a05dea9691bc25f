"""Streaming jobs: each reads its table as a live feed and runs until the feed is drained.

Every job writes to a sink in a fresh location under the shared folder,
keeps its progress in a checkpoint there, and returns the sink read back as
a table. :func:`run_to_sink` and :func:`run_batches` drain what is there and
stop; given ``processing_time`` they instead start the same query as a
continuous one over a folder that keeps receiving files and return it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.logline import ERROR, with_parsed
from runledger.operators.attempts import latest_reports, retry_outcomes, REPORT_COLS
from runledger.plans.attempt_jobs import ATTEMPT_OUTCOMES_SQL, TRIES_CTE_SQL
from runledger.plans.log_jobs import LOG_PARSE_CTE_SQL
from runledger.plans.status_jobs import POLL_VERDICT_SQL, step_verdict_cte
from runledger.session import ensure_utc, fresh_location
from runledger.sinks.upsert import merge_into, read_merged, replace_buckets
from runledger.sources.tables import read_table
from runledger.streaming import polls as SP
from runledger.streaming.sources import run_available, stream_table

WATCH_STEPS_STREAM_SQL = f"""WITH p AS (
  SELECT DISTINCT obs_id, polled_at, job_flow_id, step_id, client_error, http_status, state FROM step_polls),
o AS (SELECT *, CASE WHEN lag(polled_at) OVER w IS NULL
                       OR epoch_us(polled_at) - epoch_us(lag(polled_at) OVER w) >= 600000000 THEN 1 ELSE 0 END AS brk
      FROM p WINDOW w AS (PARTITION BY job_flow_id, step_id ORDER BY polled_at, obs_id)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY job_flow_id, step_id ORDER BY polled_at, obs_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o),
v AS (SELECT *, {POLL_VERDICT_SQL} AS verdict FROM s),
d AS (SELECT job_flow_id, step_id, sid, verdict, state, polled_at,
             row_number() OVER (PARTITION BY job_flow_id, step_id, sid ORDER BY polled_at, obs_id) AS rn
      FROM v WHERE verdict <> 'waiting'),
ss AS (SELECT job_flow_id, step_id, sid, min(polled_at) AS session_start, max(polled_at) AS session_end
       FROM s GROUP BY job_flow_id, step_id, sid)
SELECT ss.job_flow_id, ss.step_id, ss.session_start, ss.session_end, coalesce(d.verdict, 'waiting') AS verdict,
       d.state, d.polled_at AS decided_at
FROM ss LEFT JOIN d ON d.job_flow_id = ss.job_flow_id AND d.step_id = ss.step_id AND d.sid = ss.sid AND d.rn = 1
WHERE epoch_us(ss.session_end) + 600000000 <= (SELECT epoch_us(max(polled_at)) FROM step_polls) - 3600000000"""

POLL_COUNTS_WINDOWED_STREAM_SQL = """WITH p AS (SELECT DISTINCT obs_id, polled_at, state FROM step_polls),
w AS (SELECT to_timestamp(floor(epoch_us(polled_at) / 300000000) * 300) AS window_start, state FROM p)
SELECT window_start, state, count(*) AS n_polls FROM w
WHERE epoch_us(window_start) + 300000000 <= (SELECT epoch_us(max(polled_at)) FROM step_polls) - 3600000000
GROUP BY window_start, state"""

FAILED_STEPS_ALERT_STREAM_SQL = f"""WITH {step_verdict_cte()}
SELECT job_flow_id, step_id, state, decided_at FROM step_verdict WHERE verdict = 'failed'"""

STEP_STATE_UPSERT_SQL = """WITH p AS (SELECT DISTINCT obs_id, step_id, job_flow_id, polled_at, state, http_status,
  client_error FROM step_polls),
l AS (SELECT *, row_number() OVER (PARTITION BY step_id ORDER BY polled_at DESC, obs_id DESC) AS rn FROM p),
n AS (SELECT step_id, count(*) AS n_polls FROM p GROUP BY step_id)
SELECT l.step_id, l.job_flow_id, l.polled_at AS last_polled_at, l.state AS last_state,
       l.http_status AS last_http_status, l.client_error AS last_client_error, n.n_polls
FROM l JOIN n USING (step_id) WHERE l.rn = 1"""

ATTEMPT_OUTCOMES_STREAM_SQL = ATTEMPT_OUTCOMES_SQL

ATTEMPT_LATEST_UPSERT_SQL = f"""WITH {TRIES_CTE_SQL}
SELECT attempt_id, run_id, task_id, try_number, started_at, ended_at, ok, reported_at FROM tr"""

LOG_ERRORS_STREAM_SQL = f"""WITH {LOG_PARSE_CTE_SQL}
SELECT dag_id, time_bucket(INTERVAL '1 minute', logged_at) AS minute, count(*) AS n_errors
FROM parsed WHERE ok AND level = 'ERROR' GROUP BY ALL"""


def _trigger(writer, processing_time: str | None):
    return writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)


def run_to_sink(stream: DataFrame, base: str, mode: str = "append", processing_time: str | None = None):
    """Drain ``stream`` into a Parquet sink at ``base/sink`` with its checkpoint at ``base/checkpoint``.

    Rerunning with the same ``base`` resumes from the checkpoint: files
    already processed are skipped and committed batches are not written again.
    Returns the sink as a table, or with ``processing_time`` the running query.
    """
    spark = stream.sparkSession
    writer = (stream.writeStream.format("parquet").outputMode(mode)
              .option("checkpointLocation", f"{base}/checkpoint"))
    q = _trigger(writer, processing_time).start(f"{base}/sink")
    if processing_time:
        return q
    run_available(q)
    return spark.read.schema(stream.schema).parquet(f"{base}/sink")


def _run_to_sink(stream: DataFrame, job: str, mode: str = "append") -> DataFrame:
    return run_to_sink(stream, fresh_location(stream.sparkSession, job), mode)


def watch_steps_stream(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per step session from the live poll feed, appended as sessions close."""
    ensure_utc(spark)
    return _run_to_sink(SP.session_verdicts(stream_table(spark, root, "step_polls")), "watch_steps_stream")


def poll_counts_windowed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Distinct polls per state in five-minute event-time windows, appended as windows close."""
    ensure_utc(spark)
    return _run_to_sink(SP.windowed_state_counts(stream_table(spark, root, "step_polls")),
                        "poll_counts_windowed_stream")


def alert_until_the_end(spark: SparkSession, polls: DataFrame, marks: str, base: str, seen: DataFrame) -> DataFrame:
    """Alert on failed steps of a feed that ends: drain it, then move its clock on until no alert is held back.

    ``marks`` is a folder of this feed alone, for the polls that stand for its
    end; ``seen`` holds the polls of the whole feed. Returns all alerts.
    """
    def drain():
        ends = spark.readStream.schema(polls.schema).parquet(marks)
        return run_to_sink(SP.failed_step_alerts(polls.unionByName(ends)), base)

    seen.limit(0).write.mode("append").parquet(marks)
    drain()
    for hours in (2, 3):  # a held alert is released by the batch that follows the one whose clock has passed it
        SP.end_mark(seen, dt.timedelta(hours=hours)).coalesce(1).write.mode("append").parquet(marks)
        alerts = drain()
    return alerts


def failed_steps_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """One alert per step as soon as the feed makes it certain that its first final verdict is a failure."""
    ensure_utc(spark)
    base = fresh_location(spark, "failed_steps_alert_stream")
    return alert_until_the_end(spark, stream_table(spark, root, "step_polls"), f"{base}/marks", base,
                               read_table(spark, root, "step_polls"))


def run_batches(stream: DataFrame, base: str, handler, processing_time: str | None = None):
    """Drain ``stream`` through ``handler(batch, batch_id, base)``, checkpointed at ``base/checkpoint``.

    With ``processing_time`` the query keeps running and is returned.
    """
    writer = (stream.writeStream.foreachBatch(lambda df, batch_id: handler(df, batch_id, base))
              .option("checkpointLocation", f"{base}/checkpoint"))
    q = _trigger(writer, processing_time).start()
    if processing_time:
        return q
    run_available(q)
    return None


STATE_SCHEMA = ("step_id string, job_flow_id string, last_polled_at timestamp, last_state string, "
                "last_http_status int, last_client_error boolean, n_polls bigint, _bucket int")


def upsert_step_state(polls: DataFrame, base: str) -> DataFrame:
    """Merge a poll feed batch by batch into the current-state table at ``base/state``.

    Each batch is merged into a poll store bucketed by step (redeliveries
    collapse), and the state rows of the touched buckets are recomputed from
    the store and replace those buckets, so arrival order and batch sizes do
    not matter and a replayed batch changes nothing.
    """
    def handle(batch, batch_id, b):
        touched = SP.merge_latest_polls(batch, f"{b}/polls")
        replace_buckets(SP.current_step_state(touched.drop("_bucket")), f"{b}/state", ["step_id"])

    run_batches(polls, base, handle)
    return read_merged(polls.sparkSession, f"{base}/state", STATE_SCHEMA)


def step_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current-state table of every step (its latest poll), merged from the poll feed batch by batch."""
    ensure_utc(spark)
    return upsert_step_state(stream_table(spark, root, "step_polls"), fresh_location(spark, "step_state_upsert"))


ATTEMPT_COLS = ["attempt_id", "run_id", "task_id", "try_number", "started_at", "ended_at", "ok", "reported_at"]
ATTEMPT_SCHEMA = ("attempt_id bigint, run_id bigint, task_id string, try_number int, started_at timestamp, "
                  "ended_at timestamp, ok boolean, reported_at timestamp, _bucket int")


def merge_attempt_reports(batch: DataFrame, table_path: str) -> DataFrame:
    """Upsert one batch of attempt reports into the task-instance table at ``table_path``.

    A report replaces the stored row unless the stored row has ended and the
    report has not, or the report is older: the row kept is the greatest by
    (has ended, reported_at), whatever the batch boundaries; merging a batch
    twice changes nothing.
    """
    def best(rows):
        return latest_reports(rows.withColumn("retries", F.lit(None).cast("int")), ATTEMPT_COLS).drop("max_retries")

    return merge_into(batch.select(*ATTEMPT_COLS), table_path, ["attempt_id"], best)


def upsert_attempts(reports: DataFrame, base: str) -> DataFrame:
    """Merge a report feed batch by batch into ``base/attempts``; returns the table."""
    run_batches(reports, base, lambda batch, i, b: merge_attempt_reports(batch, f"{b}/attempts"))
    return read_merged(reports.sparkSession, f"{base}/attempts", ATTEMPT_SCHEMA)


def attempt_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Task-instance table with one current row per try, merged from report batches."""
    ensure_utc(spark)
    return upsert_attempts(stream_table(spark, root, "task_attempts"), fresh_location(spark, "attempt_latest_upsert"))


OUTCOME_SCHEMA = "run_id bigint, task_id string, outcome string, tries_used int, next_try_at timestamp, _bucket int"


def keep_outcomes(reports: DataFrame, workflows: DataFrame, base: str) -> DataFrame:
    """Keep retry outcomes at ``base/outcomes`` current from a feed of attempt reports.

    Reports are merged into a store bucketed by task run; the outcomes of the
    touched buckets are recomputed from all their reports and replace those
    buckets, so late or repeated reports leave no stale or double-counted row.
    """
    def handle(batch, batch_id, b):
        touched = merge_into(batch.select(*REPORT_COLS), f"{b}/reports", ["run_id", "task_id"],
                             lambda rows: rows.distinct())
        outcomes = retry_outcomes(latest_reports(touched.drop("_bucket")), workflows).drop("workflow_id")
        replace_buckets(outcomes, f"{b}/outcomes", ["run_id", "task_id"])

    run_batches(reports, base, handle)
    return read_merged(reports.sparkSession, f"{base}/outcomes", OUTCOME_SCHEMA)


def attempt_outcomes_stream(spark: SparkSession, root: str) -> DataFrame:
    """Retry outcomes per task run, kept current from the live feed of attempt reports."""
    ensure_utc(spark)
    workflows = read_table(spark, root, "workflows", ["workflow_id", "default_retries", "retry_delay_s"])
    return keep_outcomes(stream_table(spark, root, "task_attempts"), workflows,
                         fresh_location(spark, "attempt_outcomes_stream"))


def count_errors(lines: DataFrame, base: str) -> DataFrame:
    """Keep error-line counts per workflow and minute at ``base/counts`` from a feed of log lines.

    No watermark: a line is never dropped for lateness. Each batch's updated
    counts (update mode, absolute values) replace the stored counts of their
    (workflow, minute); a replayed batch writes the same values.
    """
    parsed = with_parsed(lines, path_col=None)
    counts = (parsed.where(F.col("level") == F.lit(ERROR))
              .groupBy(F.split_part(F.col("log_path"), F.lit("/"), F.lit(1)).alias("dag_id"),
                       F.date_trunc("minute", "logged_at").alias("minute"))
              .agg(F.count(F.lit(1)).alias("n_errors")))

    def handle(batch, batch_id, b):
        merge_into(batch.withColumn("_batch", F.lit(batch_id)), f"{b}/counts", ["dag_id", "minute"], _newest_count)

    q = (counts.writeStream.outputMode("update").foreachBatch(lambda df, i: handle(df, i, base))
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    run_available(q)
    return read_merged(lines.sparkSession, f"{base}/counts",
                       "dag_id string, minute timestamp, n_errors bigint, _batch bigint, _bucket int").drop("_batch")


def log_errors_stream(spark: SparkSession, root: str) -> DataFrame:
    """Error lines per workflow and minute, kept current as log lines stream in."""
    ensure_utc(spark)
    return count_errors(stream_table(spark, root, "log_lines"), fresh_location(spark, "log_errors_stream"))


def _newest_count(rows: DataFrame) -> DataFrame:
    """The running count from the latest batch wins (update mode emits absolute counts)."""
    best = F.max_by(F.col("n_errors"), F.col("_batch"))
    return rows.groupBy("dag_id", "minute").agg(best.alias("n_errors"), F.max("_batch").alias("_batch"))


JOBS = ["watch_steps_stream", "poll_counts_windowed_stream", "failed_steps_alert_stream", "step_state_upsert",
        "attempt_latest_upsert", "attempt_outcomes_stream", "log_errors_stream"]
