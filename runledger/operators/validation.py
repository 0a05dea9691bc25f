"""Validation rules that split good records from bad ones, naming every problem."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.status import KNOWN_STATES, client_failed

LATE_AFTER_S = 3600


def with_poll_problems(polls: DataFrame, steps: DataFrame, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Add ``reasons``: the sorted names of every problem of each poll (empty when it is clean).

    * ``unknown_state``: the call succeeded (no client error, HTTP 200) but the
      state is not one the step API documents, null included;
    * ``late``: received more than ``late_after_s`` seconds after it was taken;
    * ``unknown_step``: the step is absent from the submitted steps.
    """
    ok_call = ~client_failed() & (F.col("http_status") == F.lit(200))
    unknown_state = ok_call & (F.col("state").isNull() | ~F.col("state").isin(*KNOWN_STATES))
    late = (F.unix_micros("received_at") - F.unix_micros("polled_at")) > F.lit(late_after_s * 1_000_000)
    known = steps.select("step_id").distinct().withColumn("_known", F.lit(True))
    df = polls.join(known, "step_id", "left")
    reasons = F.array_compact(F.array(
        F.when(F.coalesce(unknown_state, F.lit(False)), F.lit("unknown_state")),
        F.when(F.coalesce(late, F.lit(False)), F.lit("late")),
        F.when(F.col("_known").isNull(), F.lit("unknown_step"))))
    return df.withColumn("reasons", F.sort_array(reasons)).drop("_known").select(*polls.columns, "reasons")


def poll_problems(polls: DataFrame, steps: DataFrame, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """One row per (obs_id, reason) for every problem of a poll."""
    checked = with_poll_problems(polls, steps, late_after_s)
    return checked.select("obs_id", F.explode("reasons").alias("reason"))
