"""Schedules: due intervals, missing intervals and run completeness.

A schedule starts at ``start_date`` and repeats every ``every_days`` days; a
null ``every_days`` runs once. Interval ``k`` starts at
``ds = start_date + k * every_days`` and ends at ``next_ds = ds + every_days``;
it is due once ``next_ds <= as_of``, and ``end_date`` (inclusive) bounds ``ds``.
A run-once schedule has one interval ``ds = start_date`` with a null
``next_ds``, due once ``start_date <= as_of``.

The last due ``k`` is computed arithmetically and ``sequence(0, k)`` is
exploded in place: a narrow, shuffle-free expansion whose size is the number
of due intervals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUCCESS = "success"


def _date(d) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))


def last_due_index(as_of, start="start_date", every="every_days", end="end_date") -> Column:
    """Index of the last due interval (negative when nothing is due)."""
    s, e, n = F.col(start), F.col(every), F.col(end)
    by_as_of = F.floor(F.datediff(_date(as_of), s) / e) - 1
    by_end = F.floor(F.datediff(n, s) / e)
    periodic = F.least(by_as_of, F.when(n.isNotNull(), by_end))  # least() skips nulls
    once_due = (s <= _date(as_of)) & (n.isNull() | (s <= n))
    return F.when(e.isNull(), F.when(once_due, F.lit(0)).otherwise(F.lit(-1))).otherwise(periodic).cast("int")


def due_intervals(schedules: DataFrame, as_of, id_col: str = "workflow_id", latest_only: Column | None = None,
                  keep=()) -> DataFrame:
    """One row per due interval: ``id_col``, ``ds``, ``next_ds`` (and ``keep`` columns).

    ``latest_only`` (a boolean column) keeps only the last due interval of the
    rows where it is true, as a schedule without catch-up does.
    """
    df = schedules.withColumn("_k_max", last_due_index(as_of)).where(F.col("_k_max") >= 0)
    first_k = F.lit(0) if latest_only is None else F.when(latest_only, F.col("_k_max")).otherwise(F.lit(0))
    df = df.withColumn("_k", F.explode(F.sequence(first_k, F.col("_k_max"))))
    every = F.col("every_days")
    ds = F.when(every.isNull(), F.col("start_date")).otherwise(F.date_add("start_date", F.col("_k") * every))
    df = df.withColumn("ds", ds)
    next_ds = F.when(every.isNotNull(), F.date_add("ds", every))
    return df.select(id_col, "ds", next_ds.alias("next_ds"), *keep)


def completed_intervals(runs: DataFrame, id_col: str = "workflow_id") -> DataFrame:
    """Distinct ``(id_col, ds)`` with a run in state exactly ``success``."""
    return runs.where(F.col("state") == F.lit(SUCCESS)).select(id_col, "ds").distinct()


def missing_intervals(schedules: DataFrame, runs: DataFrame, as_of, id_col: str = "workflow_id",
                      honour_catchup: bool = True, extra_completed: DataFrame | None = None) -> DataFrame:
    """Due intervals with no successful run; without catch-up only the latest due one counts."""
    latest_only = ~F.coalesce(F.col("catchup"), F.lit(True)) if honour_catchup else None
    due = due_intervals(schedules, as_of, id_col, latest_only)
    done = completed_intervals(runs, id_col)
    if extra_completed is not None:
        done = done.unionByName(extra_completed.select(id_col, "ds")).distinct()
    return due.join(done, [id_col, "ds"], "left_anti")


def interval_of(ts: Column, start="start_date", every="every_days") -> Column:
    """Start of the schedule interval holding timestamp ``ts`` (null before the first).

    Turns "``ts`` within ``[ds, next_ds)``" into an equality on ``ds``, so
    matching events to intervals is an equi-join, not a range join. A run-once
    interval covers the single day ``start_date``.
    """
    d = F.to_date(ts)
    s, e = F.col(start), F.col(every)
    k = F.floor(F.datediff(d, s) / e)
    periodic = F.when(k >= 0, F.date_add(s, (k * e).cast("int")))
    return F.when(e.isNull(), F.when(d == s, s)).otherwise(periodic)
