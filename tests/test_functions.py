"""Worked edge cases of the path, templating, lookup and chaining rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from runledger.functions.paths import with_object_paths
from runledger.operators.lookups import pull_result
from runledger.operators.steps import chain_edges, flag_blocked


def test_object_paths_and_run_names(spark):
    df = spark.createDataFrame([("development/db/odbc.py", dt.datetime(2019, 4, 8, 10, 11, 12)),
                                ("/abs/x.py", dt.datetime(2019, 4, 8, 10, 11, 12, 5))],
                               "key string, created_at timestamp")
    rows = {r.key: r for r in with_object_paths(df, "store://b").collect()}
    a, b = rows["development/db/odbc.py"], rows["/abs/x.py"]
    assert (a.store_key, a.uri, a.staged_path) == ("tasks/development/db/odbc.py",
                                                   "store://b/tasks/development/db/odbc.py", "/home/hadoop/odbc.py")
    assert a.run_name == "run-2019-04-08_10:11:12" and a.log_uri == "store://b/logs/run-2019-04-08_10:11:12"
    assert (b.store_key, b.staged_path, b.run_name) == ("/abs/x.py", "/home/hadoop/x.py", "run-2019-04-08_10:11:12.000005")


def test_pull_result_precedence(spark):
    consumers = spark.createDataFrame([(1, "up", "lit"), (2, None, "lit"), (3, "up", "lit"), (4, "up", None)],
                                      "run_id int, from_task string, literal_value string")
    results = spark.createDataFrame([(1, "up", "return_value", ["s1", "s2"]), (4, "up", "return_value", [])],
                                    "run_id int, task_id string, result_key string, vals array<string>")
    last = {r.run_id: r.pulled for r in pull_result(consumers, results).collect()}
    first = {r.run_id: r.pulled for r in pull_result(consumers, results, pick="first").collect()}
    assert last == {1: "s2", 2: "lit", 3: None, 4: None}
    assert first[1] == "s1"


def test_chain_and_blocking(spark):
    steps = spark.createDataFrame([("c", 1, "a", "succeeded", None), ("c", 2, "b", "failed", "CONTINUE"),
                                   ("c", 5, "d", "failed", None), ("c", 7, "e", "waiting", "TERMINATE_JOB_FLOW"),
                                   ("solo", 1, "z", "failed", "continue")],
                                  "job_flow_id string, step_no int, step_id string, verdict string, "
                                  "action_on_failure string")
    edges = sorted((r.job_flow_id, r.src, r.dst) for r in chain_edges(steps).collect())
    assert edges == [("c", "a", "b"), ("c", "b", "d"), ("c", "d", "e")]
    blocked = {r.step_id: r.blocked_by for r in flag_blocked(steps).collect()}
    assert blocked == {"a": None, "b": None, "d": None, "e": 5, "z": None}
    assert steps.where(F.col("job_flow_id") == "solo").count() == 1
