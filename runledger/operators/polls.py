"""Operators over step status polls.

Polls may be delivered more than once; copies share ``obs_id`` and are
identical. Operators that count or list polls first collapse copies with a
full-row ``distinct`` over only the columns they need: a hash aggregate with
map-side partial aggregation, shuffled on whole rows, so no step or cluster
key -- however hot -- concentrates the deduplication in one task. Operators
that only take minima skip it, since a repeated delivery cannot change a
minimum. Per-step aggregates are partially aggregated before their shuffle,
so a step or cluster holding a third of all polls costs one row per map
task, not one task's worth of rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.status import FAILED, SUCCEEDED, WAITING, poll_verdict
from runledger.operators.sequences import consecutive_pairs, running_count

STEP_KEYS = ("job_flow_id", "step_id")


def distinct_polls(polls: DataFrame, columns=None) -> DataFrame:
    """One row per poll (``obs_id``), keeping ``columns`` (all when None)."""
    cols = list(columns) if columns else polls.columns
    if "obs_id" not in cols:
        cols = ["obs_id"] + cols
    return polls.select(*cols).distinct()


def classify_polls(polls: DataFrame, strict: bool = False, dedupe: bool = True) -> DataFrame:
    """Add ``verdict`` to every poll under the default or the strict rule."""
    df = distinct_polls(polls) if dedupe else polls
    return df.withColumn("verdict", poll_verdict(strict=strict))


def resolve_steps(polls: DataFrame, strict: bool = False, keys=STEP_KEYS) -> DataFrame:
    """Reduce each step's polls to the first verdict that is not ``waiting``.

    The sensor stops at the first final verdict, so the earliest deciding poll
    in ``(polled_at, obs_id)`` order wins, not the latest. Returns one row per
    step: ``keys``, ``verdict``, ``state`` and ``decided_at`` of the deciding
    poll (null when still waiting), ``first_seen_at`` and ``n_polls``.
    """
    keys = list(keys)
    df = distinct_polls(polls, keys + ["polled_at", "client_error", "http_status", "state"])
    df = df.withColumn("verdict", poll_verdict(strict=strict))
    decided = F.min(F.when(F.col("verdict") != F.lit(WAITING),
                           F.struct("polled_at", "obs_id", "verdict", "state")))
    agg = df.groupBy(*keys).agg(
        decided.alias("d"),
        F.min("polled_at").alias("first_seen_at"),
        F.count(F.lit(1)).alias("n_polls"),
    )
    return agg.select(
        *keys,
        F.coalesce(F.col("d.verdict"), F.lit(WAITING)).alias("verdict"),
        F.col("d.state").alias("state"),
        F.col("first_seen_at"),
        F.col("d.polled_at").alias("decided_at"),
        F.col("n_polls"),
    )


def verdict_counts(verdicts: DataFrame) -> DataFrame:
    """Number of steps per verdict."""
    return verdicts.groupBy("verdict").agg(F.count(F.lit(1)).alias("n_steps"))


_KEY = "decimal(38,0)"
# Verdict codes carried in the two lowest bits of a deciding key.
_CODES = {FAILED: 1, SUCCEEDED: 2}


def deciding_key(verdict: Column) -> Column:
    """One number ordering deciding polls by (polled_at, obs_id) and carrying the verdict.

    ``(polled_at in microseconds + 2^55) * 2^66 + (obs_id + 2^63) * 4 + code``
    fits a decimal(38,0) for times within a thousand years of 1970, so the
    earliest deciding poll is a plain ``min`` -- an aggregate Spark runs on
    its hash path -- instead of a minimum over a struct, which needs a sort.
    Null for waiting polls.
    """
    code = F.when(verdict == F.lit(FAILED), F.lit(_CODES[FAILED])).when(verdict == F.lit(SUCCEEDED),
                                                                           F.lit(_CODES[SUCCEEDED]))
    t = (F.unix_micros("polled_at") + F.lit(1 << 55)).cast(_KEY)
    o = F.col("obs_id").cast(_KEY) + F.lit(Decimal(1 << 63)).cast(_KEY)
    return t * F.lit(Decimal(1 << 66)).cast(_KEY) + o * F.lit(4).cast(_KEY) + code.cast(_KEY)


def _decode(k: Column):
    """``(verdict, decided_at)`` from a deciding key (waiting and null when there is none)."""
    code = F.pmod(k, F.lit(4).cast(_KEY))
    verdict = (F.when(k.isNull(), F.lit(WAITING))
               .when(code == F.lit(_CODES[FAILED]), F.lit(FAILED))
               .otherwise(F.lit(SUCCEEDED)))
    micros = F.expr(f"k div {1 << 66}BD") - F.lit(1 << 55)
    return verdict, F.timestamp_micros(micros)


def resolve_steps_lean(polls: DataFrame, strict: bool = False, keys=STEP_KEYS) -> DataFrame:
    """Each step's ``verdict``, ``decided_at`` and ``first_seen_at``, on the hash-aggregate path.

    For jobs that do not need the deciding poll's raw state text: the same
    verdicts and times as :func:`resolve_steps`, from one number per poll.
    """
    keys = list(keys)
    v = polls.select(*keys, "obs_id", "polled_at", poll_verdict(strict=strict).alias("verdict"))
    per_step = v.groupBy(*keys).agg(F.min(deciding_key(F.col("verdict"))).alias("k"),
                                    F.min("polled_at").alias("first_seen_at"))
    verdict, decided_at = _decode(F.col("k"))
    return per_step.select(*keys, verdict.alias("verdict"), decided_at.alias("decided_at"), "first_seen_at")


def step_verdict_counts(polls: DataFrame, strict: bool = False, keys=STEP_KEYS) -> DataFrame:
    """Steps per verdict, when only the verdict of each step is needed.

    Same answer as :func:`resolve_steps` followed by :func:`verdict_counts`,
    but the per-step aggregate is a hash aggregate of one number per poll,
    with map-side partial aggregation; repeated deliveries do not change a
    minimum, so no deduplication is needed.
    """
    v = polls.select(*keys, "obs_id", "polled_at", poll_verdict(strict=strict).alias("verdict"))
    per_step = v.groupBy(*keys).agg(F.min(deciding_key(F.col("verdict"))).alias("k"))
    verdict, _ = _decode(F.col("k"))
    return per_step.groupBy(verdict.alias("verdict")).agg(F.count(F.lit(1)).alias("n_steps"))


def _day_chunk() -> Column:
    return F.floor(F.unix_micros("polled_at") / F.lit(86_400_000_000))


def state_segments(polls: DataFrame, key: str = "step_id") -> DataFrame:
    """Collapse each step's ordered polls into runs of an unchanged state.

    Consecutive polls (by ``polled_at, obs_id``) whose states are equal, null
    equal to null, form one segment: ``seq``, ``state``, ``from_at``, ``to_at``,
    ``n_polls``. A poll starts a segment when its predecessor's state differs;
    ``seq`` counts segment starts up to the poll. Predecessors and running
    counts are computed per day of polls plus a per-day summary, so no step,
    however long it is polled, lands whole in one task.
    """
    df = distinct_polls(polls, [key, "polled_at", "state"])
    pairs = consecutive_pairs(df, [key], ["polled_at", "obs_id"], ["state"], chunk_expr=_day_chunk())
    # A poll continues a segment when its predecessor has the same state; every other poll,
    # the step's first included, starts one.
    continuing = (pairs.where(F.col("prev_state").eqNullSafe(F.col("next_state")))
                  .select(key, F.col("next_polled_at").alias("polled_at"), F.col("next_obs_id").alias("obs_id"),
                          F.lit(False).alias("_start")))
    marked = (df.join(continuing, [key, "polled_at", "obs_id"], "left")
              .withColumn("_start", F.coalesce("_start", F.lit(True))))
    numbered = running_count(marked, [key], ["polled_at", "obs_id"], "_start", "seq",
                             chunk_expr=_day_chunk())
    return (numbered.groupBy(key, "seq")
            .agg(F.first("state").alias("state"),  # equal within a segment (null-safe)
                 F.min("polled_at").alias("from_at"),
                 F.max("polled_at").alias("to_at"),
                 F.count(F.lit(1)).alias("n_polls"))
            .select(key, F.col("seq").cast("int").alias("seq"), "state", "from_at", "to_at", "n_polls"))


def polling_gaps(polls: DataFrame, max_gap_s: float, key: str = "step_id") -> DataFrame:
    """Consecutive polls of a step more than ``max_gap_s`` seconds apart (chunked by day)."""
    df = distinct_polls(polls, [key, "polled_at"])
    pairs = consecutive_pairs(df, [key], ["polled_at", "obs_id"], [], chunk_expr=_day_chunk())
    gap = (F.unix_micros("next_polled_at") - F.unix_micros("prev_polled_at")) / F.lit(1e6)
    return (pairs.select(key, F.col("prev_polled_at").alias("prev_at"), F.col("next_polled_at").alias("next_at"),
                         gap.alias("gap_s"))
            .where(F.col("gap_s") > F.lit(float(max_gap_s))))
