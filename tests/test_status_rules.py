"""Poll verdict rules and step resolution on small hand-built polls."""

from __future__ import annotations

import datetime as dt

from runledger.operators import polls as P

SCHEMA = ("obs_id bigint, polled_at timestamp, job_flow_id string, step_id string, client_error boolean, "
          "http_status int, state string")


def _t(m):
    return dt.datetime(2025, 9, 1, 0, m)


def test_verdict_table(spark):
    rows = [(1, _t(0), "j", "s1", True, 200, "FAILED"),
            (2, _t(0), "j", "s2", False, 503, "FAILED"),
            (3, _t(0), "j", "s3", False, 200, "CANCEL_PENDING"),
            (4, _t(0), "j", "s4", False, 200, "INTERRUPTED"),
            (5, _t(0), "j", "s5", False, 200, "COMPLETED"),
            (6, _t(0), "j", "s6", False, 200, "UNLISTED"),
            (7, _t(0), "j", "s7", False, 200, "failed"),
            (8, _t(0), "j", "s8", None, None, None),
            (9, _t(0), "j", "s9", None, 200, None),
            (10, _t(0), "j", "s10", False, 200, " FAILED")]
    df = spark.createDataFrame(rows, SCHEMA)
    default = {r.obs_id: r.verdict for r in P.classify_polls(df).collect()}
    strict = {r.obs_id: r.verdict for r in P.classify_polls(df, strict=True).collect()}
    assert default == {1: "succeeded", 2: "waiting", 3: "waiting", 4: "failed", 5: "succeeded", 6: "succeeded",
                       7: "succeeded", 8: "waiting", 9: "succeeded", 10: "succeeded"}
    assert strict == {1: "waiting", 2: "waiting", 3: "waiting", 4: "failed", 5: "succeeded", 6: "waiting",
                      7: "waiting", 8: "waiting", 9: "waiting", 10: "waiting"}


def test_first_final_poll_wins_and_copies_change_nothing(spark):
    rows = [(1, _t(0), "j", "s", False, 200, "RUNNING"),
            (2, _t(1), "j", "s", False, 200, "FAILED"),
            (2, _t(1), "j", "s", False, 200, "FAILED"),
            (3, _t(1), "j", "s", False, 200, "COMPLETED"),
            (4, _t(2), "j", "s", False, 200, "COMPLETED"),
            (5, _t(0), "j", "w", False, 200, "PENDING")]
    out = {r.step_id: r for r in P.resolve_steps(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (out["s"].verdict, out["s"].state, out["s"].decided_at, out["s"].n_polls) == ("failed", "FAILED", _t(1), 4)
    assert (out["w"].verdict, out["w"].state, out["w"].decided_at) == ("waiting", None, None)


def test_result_does_not_depend_on_partitioning(spark):
    rows = [(i, _t(i % 50), "j", f"s{i % 7}", i % 11 == 0, 200 if i % 13 else 500,
             ["RUNNING", "FAILED", "COMPLETED", None][i % 4]) for i in range(400)]
    df = spark.createDataFrame(rows, SCHEMA)
    a = sorted(P.resolve_steps(df).collect())
    b = sorted(P.resolve_steps(df.repartition(17).orderBy("obs_id", ascending=False)).collect())
    assert a == b


def test_state_segments_treat_null_as_equal(spark):
    rows = [(1, _t(0), "j", "s", False, 200, None), (2, _t(1), "j", "s", False, 200, None),
            (3, _t(2), "j", "s", False, 200, "RUNNING"), (4, _t(3), "j", "s", False, 200, None)]
    segs = sorted((r.seq, r.state, r.n_polls) for r in P.state_segments(spark.createDataFrame(rows, SCHEMA)).collect())
    assert segs == [(1, None, 2), (2, "RUNNING", 1), (3, None, 1)]


def test_hash_path_counts_equal_the_struct_path(spark, odd_dir):
    from runledger.sources.tables import read_table
    polls = read_table(spark, odd_dir, "step_polls")
    for strict in (False, True):
        fast = sorted(tuple(r) for r in P.step_verdict_counts(polls, strict=strict).collect())
        slow = sorted(tuple(r) for r in P.verdict_counts(P.resolve_steps(polls, strict=strict)).collect())
        assert fast == slow
    # made-up polls: ties in polled_at are broken by obs_id, and negative ids still order correctly
    rows = [(-5, _t(1), "j", "s", False, 200, "COMPLETED"), (7, _t(1), "j", "s", False, 200, "FAILED"),
            (3, _t(0), "j", "t", False, 200, "FAILED"), (2, _t(0), "j", "t", False, 200, "COMPLETED")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(tuple(r) for r in P.step_verdict_counts(df).collect()) == [("succeeded", 2)]


def test_lean_resolution_equals_full_resolution(spark, odd_dir):
    from runledger.sources.tables import read_table
    polls = read_table(spark, odd_dir, "step_polls")
    cols = ["job_flow_id", "step_id", "verdict", "decided_at", "first_seen_at"]
    for strict in (False, True):
        lean = sorted(tuple(r) for r in P.resolve_steps_lean(polls, strict=strict).select(*cols).collect())
        full = sorted(tuple(r) for r in P.resolve_steps(polls, strict=strict).select(*cols).collect())
        assert lean == full
