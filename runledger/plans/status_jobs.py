"""Status jobs: what the step sensor concluded, per poll and per step.

Each job takes ``(spark, root)``, ``root`` being the folder of the run-history
tables, and returns a DataFrame. The ``*_SQL`` constants state the same
results in plain SQL over the tables (DuckDB dialect); the tests compare each
job with its statement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.status import is_bad_poll
from runledger.operators import polls as P
from runledger.session import LineageCutter, ensure_utc, fresh_location
from runledger.sinks.tables import replace_table
from runledger.sources.tables import read_table
from runledger.sources.days import read_day

# ---------------------------------------------------------------------------
# Reference SQL fragments shared by the statements below.

# The sensor's default poll rule.
POLL_VERDICT_SQL = """CASE WHEN coalesce(client_error, false) THEN 'succeeded'
     WHEN http_status IS NULL OR http_status <> 200 THEN 'waiting'
     WHEN state IN ('PENDING', 'RUNNING', 'CONTINUE', 'CANCEL_PENDING') THEN 'waiting'
     WHEN state IN ('CANCELLED', 'FAILED', 'INTERRUPTED') THEN 'failed'
     ELSE 'succeeded' END"""

# The strict rule: only COMPLETED succeeds.
POLL_VERDICT_STRICT_SQL = """CASE WHEN coalesce(client_error, false) THEN 'waiting'
     WHEN http_status IS NULL OR http_status <> 200 THEN 'waiting'
     WHEN state IN ('CANCELLED', 'FAILED', 'INTERRUPTED') THEN 'failed'
     WHEN state = 'COMPLETED' THEN 'succeeded'
     ELSE 'waiting' END"""


def step_verdict_cte(verdict_sql: str = POLL_VERDICT_SQL) -> str:
    """CTEs ``sv_polls`` and ``step_verdict`` (one row per polled step)."""
    return f"""sv_polls AS (
  SELECT DISTINCT obs_id, polled_at, job_flow_id, step_id, client_error, http_status, state
  FROM step_polls),
sv_classified AS (SELECT *, {verdict_sql} AS verdict FROM sv_polls),
sv_deciding AS (
  SELECT job_flow_id, step_id, verdict, state, polled_at,
         row_number() OVER (PARTITION BY job_flow_id, step_id ORDER BY polled_at, obs_id) AS rn
  FROM sv_classified WHERE verdict <> 'waiting'),
sv_steps AS (
  SELECT job_flow_id, step_id, min(polled_at) AS first_seen_at, count(DISTINCT obs_id) AS n_polls
  FROM sv_polls GROUP BY job_flow_id, step_id),
step_verdict AS (
  SELECT s.job_flow_id, s.step_id, coalesce(d.verdict, 'waiting') AS verdict, d.state,
         s.first_seen_at, d.polled_at AS decided_at, s.n_polls
  FROM sv_steps s LEFT JOIN sv_deciding d
    ON s.job_flow_id = d.job_flow_id AND s.step_id = d.step_id AND d.rn = 1)"""


STEP_VERDICTS_SQL = f"""WITH {step_verdict_cte()}
SELECT job_flow_id, step_id, verdict, state, first_seen_at, decided_at, n_polls FROM step_verdict"""

STEP_VERDICTS_STRICT_SQL = f"""WITH {step_verdict_cte(POLL_VERDICT_STRICT_SQL)}
SELECT job_flow_id, step_id, verdict, state, decided_at FROM step_verdict"""

STEP_STATUS_REPORT_SQL = f"""WITH {step_verdict_cte()}
SELECT verdict, count(*) AS n_steps FROM step_verdict GROUP BY verdict"""

CLASSIFY_POLLS_SQL = f"""SELECT DISTINCT obs_id, step_id, polled_at, state, {POLL_VERDICT_SQL} AS verdict
FROM step_polls"""

CLASSIFY_POLLS_STRICT_SQL = f"""SELECT DISTINCT obs_id, step_id, polled_at, state,
  {POLL_VERDICT_STRICT_SQL} AS verdict
FROM step_polls"""

DEDUPE_POLLS_SQL = """SELECT DISTINCT obs_id, polled_at, job_flow_id, step_id, client_error, http_status,
  state, error_message, received_at
FROM step_polls"""

STEP_STATE_TRANSITIONS_SQL = """WITH p AS (SELECT DISTINCT obs_id, step_id, polled_at, state FROM step_polls),
o AS (
  SELECT *, CASE WHEN lag(obs_id) OVER w IS NULL OR (lag(state) OVER w IS DISTINCT FROM state)
                 THEN 1 ELSE 0 END AS chg
  FROM p WINDOW w AS (PARTITION BY step_id ORDER BY polled_at, obs_id)),
s AS (SELECT *, sum(chg) OVER (PARTITION BY step_id ORDER BY polled_at, obs_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq FROM o)
SELECT step_id, CAST(seq AS INTEGER) AS seq, any_value(state) AS state, min(polled_at) AS from_at,
       max(polled_at) AS to_at, count(*) AS n_polls
FROM s GROUP BY step_id, seq"""

POLL_INTERVAL_MISSES_SQL = """WITH p AS (SELECT DISTINCT obs_id, step_id, polled_at FROM step_polls),
o AS (SELECT step_id, lag(polled_at) OVER (PARTITION BY step_id ORDER BY polled_at, obs_id) AS prev_at,
             polled_at AS next_at FROM p)
SELECT step_id, prev_at, next_at, (epoch_us(next_at) - epoch_us(prev_at)) / 1e6 AS gap_s
FROM o WHERE prev_at IS NOT NULL AND (epoch_us(next_at) - epoch_us(prev_at)) / 1e6 > 180"""

POLLS_BY_CLUSTER_DAY_SQL = """WITH p AS (SELECT DISTINCT obs_id, job_flow_id, step_id, polled_at, client_error,
  http_status FROM step_polls)
SELECT job_flow_id, CAST(timezone('UTC', polled_at) AS DATE) AS day, count(*) AS n_polls,
       count(DISTINCT step_id) AS n_steps,
       count(*) FILTER (WHERE coalesce(client_error, false) OR http_status IS NULL
                        OR http_status <> 200) AS n_bad
FROM p GROUP BY ALL"""

QUARANTINE_POLLS_SQL = """WITH p AS (SELECT DISTINCT obs_id, step_id, client_error, http_status, state, polled_at,
  received_at FROM step_polls)
SELECT obs_id, 'unknown_state' AS reason FROM p
WHERE NOT coalesce(client_error, false) AND http_status = 200
  AND (state IS NULL OR state NOT IN ('PENDING', 'RUNNING', 'CONTINUE', 'CANCEL_PENDING', 'COMPLETED',
                                      'FAILED', 'CANCELLED', 'INTERRUPTED'))
UNION ALL
SELECT obs_id, 'late' FROM p WHERE (epoch_us(received_at) - epoch_us(polled_at)) > 3600000000
UNION ALL
SELECT obs_id, 'unknown_step' FROM p WHERE step_id NOT IN (SELECT step_id FROM cluster_steps)"""

READ_DAY_POLLS_SQL = """SELECT obs_id, polled_at, job_flow_id, step_id, client_error, http_status, state,
  error_message, received_at
FROM step_polls
WHERE polled_at >= TIMESTAMPTZ '2025-10-08 00:00:00+00' AND polled_at < TIMESTAMPTZ '2025-10-09 00:00:00+00'"""

PARTITION_POLLS_BY_DAY_SQL = """SELECT DISTINCT obs_id, polled_at, job_flow_id, step_id, client_error,
  http_status, state, error_message, received_at, CAST(timezone('UTC', polled_at) AS DATE) AS ds
FROM step_polls"""


# ---------------------------------------------------------------------------
# Jobs.

def _polls(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "step_polls")


def step_status_report(spark: SparkSession, root: str) -> DataFrame:
    """How many polled steps succeeded, failed or are still waiting."""
    polls = read_table(spark, root, "step_polls",
                       ["obs_id", "polled_at", "job_flow_id", "step_id", "client_error", "http_status", "state"])
    return P.step_verdict_counts(polls)


def step_verdicts_frame(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    return P.resolve_steps(_polls(spark, root), strict=strict)


def step_verdicts(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Each step's first final verdict, written as a table (replacing any previous output)."""
    out = out_path or fresh_location(spark, "step_verdicts")
    return replace_table(step_verdicts_frame(spark, root), out)


def step_verdicts_strict(spark: SparkSession, root: str) -> DataFrame:
    """Step verdicts when only COMPLETED counts as success."""
    return step_verdicts_frame(spark, root, strict=True).select(
        "job_flow_id", "step_id", "verdict", "state", "decided_at")


def classify_polls(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct poll with its verdict under the default rule."""
    polls = read_table(spark, root, "step_polls",
                       ["obs_id", "step_id", "polled_at", "state", "client_error", "http_status"])
    return P.classify_polls(polls).select("obs_id", "step_id", "polled_at", "state", "verdict")


def classify_polls_strict(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct poll with its verdict under the strict rule."""
    polls = read_table(spark, root, "step_polls",
                       ["obs_id", "step_id", "polled_at", "state", "client_error", "http_status"])
    return P.classify_polls(polls, strict=True).select("obs_id", "step_id", "polled_at", "state", "verdict")


def dedupe_polls(spark: SparkSession, root: str) -> DataFrame:
    """One row per poll: repeated deliveries dropped, columns unchanged."""
    return P.distinct_polls(_polls(spark, root))


def step_state_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Each step's sequence of state changes."""
    polls = read_table(spark, root, "step_polls", ["obs_id", "step_id", "polled_at", "state"])
    return P.state_segments(polls)


def poll_interval_misses(spark: SparkSession, root: str, max_gap_s: float = 180.0) -> DataFrame:
    """Gaps between consecutive polls of a step longer than two poll intervals."""
    polls = read_table(spark, root, "step_polls", ["obs_id", "step_id", "polled_at"])
    return P.polling_gaps(polls, max_gap_s)


def polls_by_cluster_day(spark: SparkSession, root: str) -> DataFrame:
    """Polls, polled steps and failed status calls per cluster and UTC day."""
    ensure_utc(spark)
    polls = read_table(spark, root, "step_polls",
                       ["obs_id", "job_flow_id", "step_id", "polled_at", "client_error", "http_status"])
    df = P.distinct_polls(polls).withColumn("day", F.to_date("polled_at"))
    # Distinct steps are counted from a (cluster, day, step) pre-aggregate, which is
    # shuffled on all three keys: the shared cluster's load spreads over many tasks.
    per_step = (df.groupBy("job_flow_id", "day", "step_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(is_bad_poll().cast("long")).alias("bad")))
    return (per_step.groupBy("job_flow_id", "day")
            .agg(F.sum("n").alias("n_polls"), F.count(F.lit(1)).alias("n_steps"),
                 F.sum("bad").alias("n_bad")))


def quarantine_polls(spark: SparkSession, root: str, clean_path: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """Check every poll; load clean ones, set the others aside with their reasons.

    Each distinct poll is checked once and the checked polls are written once;
    the clean and quarantine tables are both split from that table.
    """
    from runledger.operators.validation import with_poll_problems
    polls = P.distinct_polls(_polls(spark, root))
    steps = read_table(spark, root, "cluster_steps", ["step_id"])
    checked = LineageCutter(spark, "quarantine_polls").cut(with_poll_problems(polls, steps))
    base = fresh_location(spark, "quarantine_polls")
    replace_table(checked.where(F.size("reasons") == 0).drop("reasons"), clean_path or f"{base}/clean")
    replace_table(checked.where(F.size("reasons") > 0), quarantine_path or f"{base}/quarantine")
    return checked.select("obs_id", F.explode("reasons").alias("reason"))


def distinct_steps_per_day_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct steps polled per day: a HyperLogLog++ sketch per day, one pass."""
    ensure_utc(spark)
    polls = read_table(spark, root, "step_polls", ["step_id", "polled_at"])
    return (polls.groupBy(F.to_date("polled_at").alias("day"))
            .agg(F.approx_count_distinct("step_id", rsd).cast("double").alias("approx_steps")))


def hot_clusters_approx(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Clusters receiving at least ``share`` of all polls (deliveries counted as rows)."""
    from runledger.operators.heavy import heavy_hitters
    polls = read_table(spark, root, "step_polls", ["job_flow_id"])
    return heavy_hitters(polls, "job_flow_id", share).withColumnRenamed("approx_count", "approx_polls")


def read_day_polls(spark: SparkSession, root: str, year: str = "2025", month: str = "10",
                   day: str = "8") -> DataFrame:
    """All polls of one UTC calendar day, given as unpadded year, month and day strings."""
    ensure_utc(spark)
    return read_day(spark, root, "step_polls", year, month, day, ts_col="polled_at")


def partition_polls_by_day(spark: SparkSession, root: str, out_path: str | None = None,
                           days=None) -> DataFrame:
    """Load polls into a day-partitioned table without repeated deliveries.

    Only the days present in the load are overwritten, so reloading the same
    input, or any single day of it, leaves the table unchanged.
    """
    from runledger.sinks.partitions import load_by_day
    ensure_utc(spark)
    polls = _polls(spark, root)
    if days is not None:
        wanted = F.lit(False)
        for day in days:
            start, end = (F.lit(d).cast("timestamp") for d in (day, day + dt.timedelta(days=1)))
            wanted |= (F.col("polled_at") >= start) & (F.col("polled_at") < end)
        polls = polls.where(wanted)
    out = out_path or fresh_location(spark, "partition_polls_by_day")
    staged = P.distinct_polls(polls).withColumn("ds", F.to_date("polled_at"))
    return load_by_day(staged, out, spread_col="obs_id")


JOBS = ["step_status_report", "step_verdicts", "step_verdicts_strict", "classify_polls",
        "classify_polls_strict", "dedupe_polls", "step_state_transitions", "poll_interval_misses",
        "polls_by_cluster_day", "quarantine_polls", "distinct_steps_per_day_approx",
        "hot_clusters_approx", "read_day_polls", "partition_polls_by_day"]
