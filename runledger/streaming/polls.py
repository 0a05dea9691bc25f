"""Streaming status jobs over a live feed of step polls.

All sinks are exactly-once: file sinks record committed batches in their
checkpoint, and ``foreachBatch`` merges are idempotent per batch, so a query
restarted from its checkpoint neither repeats nor skips output.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from runledger.functions.status import FAILED, WAITING, poll_verdict
from runledger.sinks.upsert import merge_into

ALERT_SCHEMA = "job_flow_id string, step_id string, state string, decided_at timestamp"
_ALERT_STATE = "steps binary"


def session_verdicts(polls: DataFrame, gap: str = "10 minutes", watermark: str = "1 hour",
                     strict: bool = False) -> DataFrame:
    """One verdict per step session; a session closes ``gap`` after its last poll.

    The sensor stops at a final state, so a step's polls form a session; a
    session is emitted (append mode) once the watermark passes its end, and
    a session with no final poll reports ``waiting`` (the step went silent).
    Repeated deliveries do not change a minimum, so no deduplication state
    is kept.
    """
    p = polls.withWatermark("polled_at", watermark).withColumn("verdict", poll_verdict(strict=strict))
    decided = F.min(F.when(F.col("verdict") != F.lit(WAITING), F.struct("polled_at", "obs_id", "verdict", "state")))
    agg = (p.groupBy("job_flow_id", "step_id", F.session_window("polled_at", gap).alias("s"))
           .agg(decided.alias("d"), F.min("polled_at").alias("session_start"), F.max("polled_at").alias("session_end")))
    return agg.select("job_flow_id", "step_id", "session_start", "session_end",
                      F.coalesce(F.col("d.verdict"), F.lit(WAITING)).alias("verdict"),
                      F.col("d.state").alias("state"), F.col("d.polled_at").alias("decided_at"))


def windowed_state_counts(polls: DataFrame, width: str = "5 minutes", watermark: str = "1 hour") -> DataFrame:
    """Distinct polls per state in tumbling event-time windows, emitted once each window closes."""
    p = polls.withWatermark("polled_at", watermark).dropDuplicatesWithinWatermark(["obs_id"])
    agg = p.groupBy(F.window("polled_at", width).alias("w"), "state").agg(F.count(F.lit(1)).alias("n_polls"))
    return agg.select(F.col("w.start").alias("window_start"), "state", "n_polls")


def _alert_step(patience_us: int):
    """State of many steps: the first deciding poll of each so far, held until no earlier one can arrive any more."""
    held = pa.schema([("job_flow_id", pa.string()), ("step_id", pa.string()), ("at_us", pa.int64()),
                      ("obs_id", pa.int64()), ("failed", pa.bool_()), ("state", pa.string()), ("done", pa.bool_())])

    def step(key, batches, state):
        polls = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else None
        for pdf in batches:
            if len(pdf):
                new = pdf.assign(done=False)[held.names]
                polls = new if polls is None else pd.concat([polls, new])
                # Steps decided earlier come first: later polls change nothing.
                polls = (polls.assign(open=~polls["done"]).sort_values(["open", "at_us", "obs_id"])
                         .drop_duplicates(["job_flow_id", "step_id"])[held.names])
        if polls is None:
            return
        certain_ms = (polls["at_us"] + patience_us) // 1000 + 1
        certain = certain_ms <= state.getCurrentWatermarkMs()
        alerts = polls[certain & ~polls["done"] & polls["failed"]]
        polls["done"] |= certain
        buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(buffer, held) as writer:
            writer.write_table(pa.Table.from_pandas(polls, held, preserve_index=False))
        state.update((buffer.getvalue().to_pybytes(),))
        if not polls["done"].all():
            state.setTimeoutTimestamp(int(certain_ms[~polls["done"]].min()))
        if len(alerts):
            yield pd.DataFrame({"job_flow_id": alerts["job_flow_id"], "step_id": alerts["step_id"],
                                "state": alerts["state"], "decided_at": pd.to_datetime(alerts["at_us"], unit="us")})

    return step


def failed_step_alerts(polls: DataFrame, patience: dt.timedelta = dt.timedelta(hours=1), disorder: str = "0 seconds",
                       strict: bool = False, buckets: int = 1024) -> DataFrame:
    """One alert per step whose first final verdict is ``failed``, emitted once that is certain.

    Polls come in order of ``received_at``, out of order by ``disorder`` at
    most; rows later than that are ignored. A poll may arrive up to
    ``patience`` after it was taken and then still decide, so the earliest
    deciding poll is held until the feed's clock has passed its own time by
    ``patience``. After that the step is remembered for good and never alerts
    again, however late it is polled; keep the state in RocksDB. At the end of
    the input :func:`end_mark` releases what is still held.

    The state function takes the steps of one of ``buckets`` at a time, as a
    call for each step would cost far more than its work. A batch rewrites the
    state of the buckets it touches, so a feed that runs for very many steps
    wants more of them; a checkpoint keeps the number it began with.
    """
    p = (polls.withWatermark("received_at", disorder).withColumn("verdict", poll_verdict(strict=strict))
         # Waiting polls go, but only after they have moved the clock: hence a condition on the clock's own column.
         .where((F.col("verdict") != F.lit(WAITING)) | F.col("received_at").isNull())
         .select("job_flow_id", "step_id", "obs_id", F.unix_micros("polled_at").alias("at_us"),
                 (F.col("verdict") == F.lit(FAILED)).alias("failed"), "state", "received_at",
                 F.pmod(F.xxhash64("job_flow_id", "step_id"), F.lit(buckets)).alias("bucket")))
    return p.groupBy("bucket").applyInPandasWithState(
        _alert_step(int(patience.total_seconds() * 1_000_000)), ALERT_SCHEMA, _ALERT_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)


def end_mark(polls: DataFrame, after: dt.timedelta) -> DataFrame:
    """A poll of no step, received ``after`` the last of ``polls``: it moves the feed's clock on and changes nothing else."""
    last = polls.agg(F.max(F.greatest("received_at", "polled_at")).alias("last")).where("last IS NOT NULL")
    at = F.timestamp_micros(F.unix_micros("last") + int(after.total_seconds() * 1_000_000))
    values = {"obs_id": F.lit(-1), "polled_at": at, "received_at": at, "client_error": F.lit(True)}
    return last.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in polls.schema])


def merge_latest_polls(batch: DataFrame, store_path: str, n_buckets: int = 64) -> DataFrame:
    """Merge a batch of polls into the poll store, bucketed by step; returns the touched buckets' polls."""
    cols = ["obs_id", "step_id", "job_flow_id", "polled_at", "state", "http_status", "client_error"]
    return merge_into(batch.select(*cols), store_path, ["step_id"], lambda rows: rows.distinct(), n_buckets)


def current_step_state(polls: DataFrame) -> DataFrame:
    """Per step: its latest poll by (polled_at, obs_id) and the number of distinct polls."""
    last = F.max_by(F.struct("job_flow_id", "polled_at", "state", "http_status", "client_error"),
                    F.struct("polled_at", "obs_id"))
    agg = polls.groupBy("step_id").agg(last.alias("l"), F.count_distinct("obs_id").alias("n_polls"))
    return agg.select("step_id", F.col("l.job_flow_id").alias("job_flow_id"),
                      F.col("l.polled_at").alias("last_polled_at"), F.col("l.state").alias("last_state"),
                      F.col("l.http_status").alias("last_http_status"),
                      F.col("l.client_error").alias("last_client_error"), "n_polls")
