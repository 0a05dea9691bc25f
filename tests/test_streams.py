"""Streaming jobs over feeds of several files, restarted between files, equal the batch answer."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from compare import assert_same
from runledger.plans import attempt_jobs, stream_jobs
from runledger.sources.tables import SCHEMAS, read_table
from runledger.streaming import polls as SP


def _slices(src: str, order_by: str, k: int, reverse: bool = False):
    t = pq.read_table(src)
    idx = pc.sort_indices(t, sort_keys=[(order_by, "descending" if reverse else "ascending")])
    t = t.take(idx)
    n = t.num_rows
    out = tempfile.mkdtemp(prefix="slices-")
    paths = []
    for i in range(k):
        p = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * n // k, (i + 1) * n // k - i * n // k), p)
        paths.append(p)
    return paths


def _feed(spark, name, paths, run, replay_last=False):
    """Copy slices one at a time into a watched folder, running the query (restarted) after each."""
    watched = tempfile.mkdtemp(prefix="feed-")
    base = tempfile.mkdtemp(prefix="stream-")
    result = None
    for i, p in enumerate(paths):
        shutil.copy(p, os.path.join(watched, f"batch-{i:03d}.parquet"))
        stream = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", "1").parquet(watched)
        result = run(stream, base)
    if replay_last:  # the same rows delivered again as a new file change nothing
        shutil.copy(paths[-1], os.path.join(watched, "replayed.parquet"))
        stream = spark.readStream.schema(SCHEMAS[name]).parquet(watched)
        result = run(stream, base)
    return result


@pytest.fixture(scope="module")
def feed_root(small_dir):
    return small_dir


def test_session_verdicts_over_restarts(spark, feed_root, small_dir):
    from conftest import duck
    paths = _slices(f"{feed_root}/step_polls.parquet", "polled_at", 4)
    out = _feed(spark, "step_polls", paths, lambda s, b: stream_jobs.run_to_sink(SP.session_verdicts(s), b))
    assert_same(out, duck(small_dir), stream_jobs.WATCH_STEPS_STREAM_SQL)


def test_failure_alerts_wait_until_certain(spark):
    """Made-up polls of five steps, in files as they arrive, with a restart after each."""
    def at(text):
        return dt.datetime.fromisoformat(f"2025-09-{text}")

    def poll(obs_id, step, state, polled, received=None):
        return {"obs_id": obs_id, "step_id": step, "job_flow_id": "j", "state": state, "http_status": 200,
                "client_error": None, "error_message": None, "polled_at": at(polled), "received_at": at(received or polled)}

    files = [
        [poll(1, "overruled", "FAILED", "01 10:00"), poll(2, "certain", "FAILED", "01 10:00"),
         poll(3, "certain", "FAILED", "01 10:00"), poll(4, "fine", "COMPLETED", "01 10:01")],
        [poll(5, "overruled", "COMPLETED", "01 09:50", "01 10:15"), poll(6, "fine", "FAILED", "01 10:20")],
        [poll(7, "waits", "RUNNING", "01 12:00")],  # only moves the clock on
        [poll(8, "certain", "COMPLETED", "05 10:00"), poll(2, "certain", "FAILED", "01 10:00", "05 10:00"),
         poll(9, "last", "CANCELLED", "05 10:00")],
        [poll(10, "waits", "RUNNING", "05 10:30")],
    ]
    watched, base = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="stream-")
    names = SCHEMAS["step_polls"].fieldNames()
    counts = []
    for i, rows in enumerate(files):
        batch = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], SCHEMAS["step_polls"])
        pq.write_table(batch.toArrow(), f"{watched}/batch-{i}.parquet", coerce_timestamps="us")
        stream = spark.readStream.schema(SCHEMAS["step_polls"]).parquet(watched)
        counts.append(stream_jobs.run_to_sink(SP.failed_step_alerts(stream), base).count())
    assert counts[:2] == [0, 0] and counts[-1] == 1  # "last" is still held
    seen = spark.read.schema(SCHEMAS["step_polls"]).parquet(watched)
    found = stream_jobs.alert_until_the_end(
        spark, spark.readStream.schema(SCHEMAS["step_polls"]).parquet(watched), tempfile.mkdtemp(prefix="marks-"),
        tempfile.mkdtemp(prefix="stream-"), seen)
    assert sorted((r.step_id, r.state, r.decided_at) for r in found.collect()) == [
        ("certain", "FAILED", at("01 10:00")), ("last", "CANCELLED", at("05 10:00"))]


def test_failure_alerts_take_many_steps_in_one_call():
    """Made-up polls of 5,000 steps: the first call holds them all, the next one alerts on each failed step once."""
    import pandas as pd

    class State:
        exists, get, clock, timeout = False, None, 0, None

        def update(self, value):
            self.exists, self.get = True, value

        def getCurrentWatermarkMs(self):
            return self.clock

        def setTimeoutTimestamp(self, at):
            self.timeout = at

    steps = [f"s{i}" for i in range(5000)]
    polls = pd.DataFrame({"job_flow_id": "j", "step_id": steps, "at_us": 5_000_000, "obs_id": range(5000),
                          "failed": [i % 2 == 0 for i in range(5000)], "state": "FAILED"})
    earlier = polls.head(2).assign(at_us=4_000_000, failed=False, state="COMPLETED")
    call, state = SP._alert_step(1_000_000), State()
    assert not list(call((0,), iter([polls, earlier]), state)) and state.timeout == 5001
    state.clock = 7000
    alerts = pd.concat(call((0,), iter([]), state))
    assert sorted(alerts["step_id"]) == sorted(steps[2::2])
    assert not list(call((0,), iter([polls.assign(at_us=1, failed=True)]), state))


def test_failure_alerts_once_over_restarts(spark, feed_root, small_dir):
    from conftest import duck
    paths = _slices(f"{feed_root}/step_polls.parquet", "received_at", 3)
    marks, seen = tempfile.mkdtemp(prefix="marks-"), read_table(spark, small_dir, "step_polls")
    spark.createDataFrame([], seen.schema).write.mode("append").parquet(marks)

    def run(stream, base):
        ends = spark.readStream.schema(seen.schema).parquet(marks)
        return stream_jobs.run_to_sink(SP.failed_step_alerts(stream.unionByName(ends)), base)

    def run_to_the_end(stream, base):
        run(stream, base)
        return stream_jobs.alert_until_the_end(spark, stream, marks, base, seen)

    steps = iter([run, run, run_to_the_end, run])
    out = _feed(spark, "step_polls", paths, lambda s, b: next(steps)(s, b), replay_last=True)
    assert_same(out, duck(small_dir), stream_jobs.FAILED_STEPS_ALERT_STREAM_SQL)


def test_step_state_upsert_any_order_and_replay(spark, feed_root, small_dir):
    from conftest import duck
    paths = _slices(f"{feed_root}/step_polls.parquet", "received_at", 3, reverse=True)
    out = _feed(spark, "step_polls", paths, stream_jobs.upsert_step_state, replay_last=True)
    assert_same(out, duck(small_dir), stream_jobs.STEP_STATE_UPSERT_SQL)


def test_attempt_upsert_batches_and_replay(spark, feed_root, small_dir):
    from conftest import duck
    paths = _slices(f"{feed_root}/task_attempts.parquet", "reported_at", 3)
    out = _feed(spark, "task_attempts", paths, stream_jobs.upsert_attempts, replay_last=True)
    assert_same(out, duck(small_dir), stream_jobs.ATTEMPT_LATEST_UPSERT_SQL)


def test_outcomes_stream_in_reverse_order(spark, feed_root, small_dir):
    from conftest import duck
    wf = read_table(spark, small_dir, "workflows", ["workflow_id", "default_retries", "retry_delay_s"])
    paths = _slices(f"{feed_root}/task_attempts.parquet", "reported_at", 3, reverse=True)
    out = _feed(spark, "task_attempts", paths, lambda s, b: stream_jobs.keep_outcomes(s, wf, b), replay_last=True)
    assert_same(out, duck(small_dir), attempt_jobs.ATTEMPT_OUTCOMES_SQL)


def test_error_counts_never_drop_late_lines(spark, feed_root, small_dir):
    from conftest import duck
    paths = _slices(f"{feed_root}/log_lines.parquet", "line_no", 3, reverse=True)
    out = _feed(spark, "log_lines", paths, stream_jobs.count_errors)
    assert_same(out, duck(small_dir), stream_jobs.LOG_ERRORS_STREAM_SQL)


def test_windowed_counts_over_restarts_emit_each_window_once(spark, feed_root, small_dir):
    from conftest import duck
    paths = _slices(f"{feed_root}/step_polls.parquet", "polled_at", 4)
    out = _feed(spark, "step_polls", paths, lambda s, b: stream_jobs.run_to_sink(SP.windowed_state_counts(s), b))
    assert_same(out, duck(small_dir), stream_jobs.POLL_COUNTS_WINDOWED_STREAM_SQL)
