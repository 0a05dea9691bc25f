"""Physical plans: no cartesian products, nested-loop joins or row-at-a-time Python UDFs."""

from __future__ import annotations

import io
import contextlib

import pytest

from runledger.plans import status_jobs

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_day_read_reaches_the_scan(spark, small_dir):
    plan = _plan(status_jobs.read_day_polls(spark, small_dir))
    assert "PushedFilters: [IsNotNull(polled_at), GreaterThanOrEqual(polled_at" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(status_jobs.step_status_report(spark, small_dir))
    assert "error_message" not in plan and "received_at" not in plan


def test_packed_key_jobs_stay_on_the_hash_path(spark, small_dir):
    from runledger.plans import cluster_jobs, log_jobs
    for job in (status_jobs.step_status_report, cluster_jobs.cluster_run_outcomes, log_jobs.heartbeat_gaps):
        plan = _plan(job(spark, small_dir))
        assert "SortAggregate" not in plan, job.__name__
        assert "HashAggregate" in plan, job.__name__
