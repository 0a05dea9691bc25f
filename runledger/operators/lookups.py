"""Lookups that pick a value per row: an explicit override or the n-th candidate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pick_or_override(requests: DataFrame, candidates: DataFrame, on: str, order_by, index_col: str,
                     override_col: str, candidate_col: str, on_missing: str = "null") -> DataFrame:
    """Add ``picked``: the request's override if non-null (even empty), else a candidate.

    The candidate is the ``index_col``-th of the request's group in
    ``order_by`` order, counted like a Python list index: 0 is the first, -1
    the last. Out of range (or no candidates) gives null, or raises when
    ``on_missing='error'``. Each candidate carries both its index from the
    front and from the back, so the lookup stays a single equi-join.
    """
    if on_missing not in ("null", "error"):
        raise ValueError("on_missing must be 'null' or 'error'")
    w = Window.partitionBy(on).orderBy(*order_by)
    ranked = (candidates
              .withColumn("_pos", (F.row_number().over(w) - 1).cast("int"))
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(on)).cast("int")))
    both = ranked.select(F.col(on).alias("_on"),
                         F.explode(F.array(F.col("_pos"), F.col("_pos") - F.col("_n"))).alias("_idx"),
                         F.col(candidate_col).alias("_cand"))
    cond = (F.col(on) == F.col("_on")) & (F.col(index_col) == F.col("_idx")) & F.col(override_col).isNull()
    out = requests.join(both, cond, "left")
    picked = F.when(F.col(override_col).isNotNull(), F.col(override_col)).otherwise(F.col("_cand"))
    if on_missing == "error":
        picked = F.when(F.col(override_col).isNull() & F.col("_cand").isNull(),
                        F.raise_error(F.concat(F.lit("no candidate at index "), F.col(index_col).cast("string"))
                                      ).cast("string")).otherwise(picked)
    return out.withColumn("picked", picked).drop("_on", "_idx", "_cand")


def pull_result(consumers: DataFrame, results: DataFrame, key: str = "return_value", pick: str = "last",
                run_col: str = "run_id", from_col: str = "from_task", literal_col: str | None = "literal_value",
                values_col: str = "vals") -> DataFrame:
    """Add ``pulled``: a value an upstream task handed on within the same run.

    ``results`` holds ``run_col``, ``task_id``, ``result_key`` and
    ``values_col`` (an array; a scalar result is a one-element array) and is
    unique on (run, task, key). A consumer naming an upstream task in
    ``from_col`` gets that task's first or last value (``pick``); a missing
    result or an empty list gives null, not the literal. A consumer naming no
    task gets its ``literal_col``.
    """
    if pick not in ("first", "last"):
        raise ValueError("pick must be 'first' or 'last'")
    r = (results.where(F.col("result_key") == F.lit(key))
         .select(F.col(run_col).alias("_run"), F.col("task_id").alias("_from"), F.col(values_col).alias("_vals")))
    out = consumers.join(r, (F.col(run_col) == F.col("_run")) & (F.col(from_col) == F.col("_from")), "left")
    picked = F.try_element_at(F.col("_vals"), F.lit(1 if pick == "first" else -1))
    literal = F.col(literal_col) if literal_col else F.lit(None).cast("string")
    return out.withColumn("pulled", F.when(F.col(from_col).isNotNull(), picked).otherwise(literal)) \
        .drop("_run", "_from", "_vals")
