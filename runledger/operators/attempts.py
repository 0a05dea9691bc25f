"""Operators over task-attempt reports: which report speaks for a try, and retry outcomes.

A try (``attempt_id``) is reported when it ends and sometimes also when it
starts; a report may be delivered twice. The report that speaks for a try is
its end report (non-null ``ended_at``) if any, else its latest by
``reported_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_RETRIES = 1
DEFAULT_RETRY_DELAY_S = 300

REPORT_COLS = ["attempt_id", "run_id", "workflow_id", "task_id", "try_number", "hostname", "operator",
               "retries", "started_at", "ended_at", "ok", "reported_at"]

SUCCEEDED, RUNNING, EXHAUSTED, RETRY_DUE = "succeeded", "running", "exhausted", "retry_due"


def report_rank() -> Column:
    """Orders a try's reports: end reports first, then later ``reported_at``."""
    return F.struct(F.col("ended_at").isNotNull().alias("has_end"), F.col("reported_at"))


def latest_reports(reports: DataFrame, columns=None) -> DataFrame:
    """One row per ``attempt_id``: the report that speaks for the try.

    Also adds ``max_retries``, the largest non-null ``retries`` among all the
    try's reports. A try has a handful of reports, so grouping by
    ``attempt_id`` never concentrates rows.
    """
    cols = [c for c in (columns or reports.columns) if c != "attempt_id"]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), report_rank())
    out = reports.groupBy("attempt_id").agg(best.alias("r"), F.max("retries").alias("max_retries"))
    return out.select("attempt_id", *[F.col(f"r.{c}").alias(c) for c in cols], "max_retries")


def seconds_between(later, earlier) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def with_policy(tries: DataFrame, workflows: DataFrame) -> DataFrame:
    """Attach the workflow's retry defaults (``default_retries``, ``retry_delay_s``)."""
    wf = workflows.select("workflow_id", "default_retries", "retry_delay_s")
    return tries.join(wf, "workflow_id", "left")


def retry_outcomes(tries: DataFrame, workflows: DataFrame) -> DataFrame:
    """Outcome of every task run ``(run_id, task_id)`` under its retry budget.

    ``tries`` is :func:`latest_reports` output. The budget is retries + 1,
    retries being the largest reported for the task run, else the workflow's
    default, else 1. Tries beyond the budget or after the first ok try are not
    counted. Outcome: ``succeeded`` if a counted try is ok; ``running`` if the
    highest counted try has not ended; ``exhausted`` if it used the budget;
    otherwise ``retry_due`` at its end plus the retry delay.
    Returns run_id, task_id, workflow_id, outcome, tries_used, next_try_at.
    """
    keys = ["run_id", "task_id"]
    t = with_policy(tries, workflows)
    # Budget, delay and first ok try per task run: partially aggregated, then joined back to the
    # tries, so no task run is gathered whole by a window (a skewed join is split at run time).
    per = t.groupBy(*keys).agg(
        F.max("workflow_id").alias("workflow_id"),
        (F.coalesce(F.max("max_retries"), F.max("default_retries"), F.lit(DEFAULT_RETRIES)) + 1).alias("budget"),
        F.max(F.coalesce("retry_delay_s", F.lit(DEFAULT_RETRY_DELAY_S))).alias("delay_s"),
        F.min(F.when(F.col("ok"), F.col("try_number"))).alias("first_ok"))
    j = t.select(*keys, "try_number", "ok", "ended_at").join(per.select(*keys, "budget", "first_ok"), keys)
    counted = (F.col("try_number") <= F.col("budget")) & \
        (F.col("first_ok").isNull() | (F.col("try_number") <= F.col("first_ok")))
    c = j.where(counted).groupBy(*keys).agg(
        F.max("ok").alias("any_ok"),
        F.max(F.struct("try_number", F.col("ended_at"))).alias("top"),
        F.count_distinct("try_number").alias("tries_used"))
    agg = per.join(c, keys, "left")
    outcome = (F.when(F.coalesce(F.col("any_ok"), F.lit(False)), F.lit(SUCCEEDED))
               .when(F.col("top").isNotNull() & F.col("top.ended_at").isNull(), F.lit(RUNNING))
               .when(F.coalesce(F.col("top.try_number") >= F.col("budget"), F.lit(False)), F.lit(EXHAUSTED))
               .otherwise(F.lit(RETRY_DUE)))
    next_try = F.when(outcome == F.lit(RETRY_DUE),
                      F.timestamp_micros(F.unix_micros("top.ended_at") + F.col("delay_s").cast("long") * 1_000_000))
    return agg.select("run_id", "task_id", "workflow_id", outcome.alias("outcome"),
                      F.coalesce("tries_used", F.lit(0)).cast("int").alias("tries_used"), next_try.alias("next_try_at"))


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Per workflow: task runs by outcome and how many needed more than one try."""
    def n(o):
        return F.count(F.when(F.col("outcome") == F.lit(o), 1)).alias(f"n_{o}")
    return outcomes.groupBy("workflow_id").agg(
        n(SUCCEEDED), n(EXHAUSTED), n(RUNNING), n(RETRY_DUE),
        F.count(F.when(F.col("tries_used") > 1, 1)).alias("n_retried"))


def finished(reports: DataFrame) -> DataFrame:
    """Tries that have ended, with ``duration_s``.

    An end report speaks for its try whatever else was reported, so the others
    are left out at the scan.
    """
    return latest_reports(reports.where(F.col("ended_at").isNotNull())).withColumn(
        "duration_s", seconds_between("ended_at", "started_at"))


def recovered_runs(tries: DataFrame) -> DataFrame:
    """Per (workflow_id, task_id): task runs, and runs where a failed try was followed by an ok one."""
    per_run = tries.groupBy("workflow_id", "task_id", "run_id").agg(
        F.min(F.when(~F.col("ok"), F.col("try_number"))).alias("first_fail"),
        F.max(F.when(F.col("ok"), F.col("try_number"))).alias("last_ok"))
    rec = F.coalesce(F.col("last_ok") > F.col("first_fail"), F.lit(False))
    return per_run.groupBy("workflow_id", "task_id").agg(
        F.count(F.lit(1)).alias("n_task_runs"),
        F.count(F.when(rec, 1)).alias("n_recovered")).withColumn(
        "flaky_share", F.col("n_recovered") / F.col("n_task_runs"))


def early_retries(tries: DataFrame, workflows: DataFrame) -> DataFrame:
    """Retries that started before the previous try's end plus the retry delay.

    Try ``n`` is compared with the try numbered ``n - 1`` of the same task run
    through an equi-join, so no window spans a task run.
    """
    t = with_policy(tries, workflows).withColumn(
        "delay_s", F.coalesce("retry_delay_s", F.lit(DEFAULT_RETRY_DELAY_S)))
    prev = t.where(F.col("ended_at").isNotNull()).select(
        "run_id", "task_id", (F.col("try_number") + 1).alias("try_number"),
        F.col("ended_at").alias("prev_ended_at"), "delay_s")
    cur = t.where(F.col("try_number") > 1).select("run_id", "task_id", "try_number", "started_at")
    j = cur.join(prev, ["run_id", "task_id", "try_number"])
    due = F.unix_micros("prev_ended_at") + F.col("delay_s").cast("long") * 1_000_000
    early = (due - F.unix_micros("started_at")) / F.lit(1e6)
    return (j.where(F.unix_micros("started_at") < due)
            .select("run_id", "task_id", "try_number", early.alias("early_s")))


def retry_waits(tries: DataFrame) -> DataFrame:
    """Each try with the wait since the previous try of its task run ended.

    ``wait_s`` is ``started_at`` minus the end of the try numbered one less;
    null for a first try or when that try has not ended. An equi-join on the
    previous try number, so no window spans a task run.
    """
    prev = tries.where(F.col("ended_at").isNotNull()).select(
        "run_id", "task_id", (F.col("try_number") + 1).alias("try_number"), F.col("ended_at").alias("_prev_end"))
    j = tries.join(prev, ["run_id", "task_id", "try_number"], "left")
    return j.select("run_id", "task_id", "try_number", "started_at", "ended_at", "ok",
                    seconds_between("started_at", "_prev_end").alias("wait_s"))
