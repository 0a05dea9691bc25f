"""Operators over submitted cluster steps and their verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.status import FAILED, WAITING
from runledger.operators.sequences import consecutive_pairs

# Failure policies a step may carry; a null policy means the first one.
KNOWN_POLICIES = ("TERMINATE_CLUSTER", "TERMINATE_JOB_FLOW", "CANCEL_AND_WAIT", "CONTINUE")
DEFAULT_POLICY = "TERMINATE_CLUSTER"
NON_BLOCKING_POLICY = "CONTINUE"


def with_verdicts(steps: DataFrame, verdicts: DataFrame, keys=("job_flow_id", "step_id")) -> DataFrame:
    """Attach each submitted step's verdict; a step never polled is waiting."""
    v = verdicts.select(*keys, "verdict", "decided_at", "first_seen_at")
    out = steps.join(v, list(keys), "left")
    return out.withColumn("verdict", F.coalesce("verdict", F.lit(WAITING)))


def chain_edges(steps: DataFrame, group_col: str = "job_flow_id", order_col: str = "step_no",
                node_col: str = "step_id") -> DataFrame:
    """Consecutive ``(src, dst)`` edges of each group's ordered rows: n rows give n - 1 edges."""
    pairs = consecutive_pairs(steps, [group_col], order_col, [node_col], chunk=4096)
    return pairs.select(group_col, F.col(f"prev_{node_col}").alias("src"),
                        F.col(f"next_{node_col}").alias("dst"))


def flag_blocked(steps: DataFrame, group_col: str = "job_flow_id", order_col: str = "step_no") -> DataFrame:
    """Add ``blocked_by``: the earliest earlier step of the group whose failure stops later ones.

    A failed step blocks unless its policy is exactly ``CONTINUE``; a null
    policy is ``TERMINATE_CLUSTER`` and unknown values block. The earliest
    blocking step of a group blocks exactly the steps after it, so one
    partially aggregated minimum per group replaces a running window.
    """
    blocking = (F.col("verdict") == F.lit(FAILED)) & \
        ~F.coalesce(F.col("action_on_failure") == F.lit(NON_BLOCKING_POLICY), F.lit(False))
    first_block = (steps.groupBy(group_col)
                   .agg(F.min(F.when(blocking, F.col(order_col))).alias("_first_block")))
    out = steps.join(first_block, group_col, "left")
    blocked_by = F.when(F.col(order_col) > F.col("_first_block"), F.col("_first_block"))
    return out.withColumn("blocked_by", blocked_by.cast("int")).drop("_first_block")


def unknown_policies(steps: DataFrame) -> DataFrame:
    """Steps whose failure policy is none of the four known values (null is known)."""
    return steps.where(F.col("action_on_failure").isNotNull() &
                       ~F.col("action_on_failure").isin(*KNOWN_POLICIES))
