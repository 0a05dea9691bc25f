"""The bucketed upsert table: stopped commits, untouched buckets and leftovers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from runledger.sinks import upsert

SCHEMA = "id bigint, value string"


def _newest(rows):
    return rows.groupBy("id").agg(F.max("value").alias("value"))


def _table(spark, path):
    return {r.id: r.value for r in upsert.read_merged(spark, path, SCHEMA).collect()}


def _data_folders(path):
    return {os.path.join(top, x) for top, folders, _ in os.walk(path) for x in folders if x.startswith("_bucket=")}


def test_commit_stopped_before_the_switch_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    first = spark.createDataFrame([(i, "a") for i in range(50)], SCHEMA)
    second = spark.createDataFrame([(i, "b") for i in range(40, 60)], SCHEMA)
    upsert.merge_into(first, path, ["id"], _newest, 8)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(upsert, "_switch", stop)
        with pytest.raises(RuntimeError):
            upsert.merge_into(second, path, ["id"], _newest, 8)
    assert _table(spark, path) == {i: "a" for i in range(50)}
    expected = {i: "b" if i >= 40 else "a" for i in range(60)}
    for _ in range(2):  # the batch replayed, and replayed once more
        upsert.merge_into(second, path, ["id"], _newest, 8)
        assert _table(spark, path) == expected


def test_small_batch_rewrites_its_bucket_alone_and_leaves_no_copies(spark, tmp_path):
    path = str(tmp_path / "table")
    upsert.merge_into(spark.createDataFrame([(i, "a") for i in range(200)], SCHEMA), path, ["id"], _newest, 8)
    before = _data_folders(path)
    # A table keeps its number of buckets, whatever a later caller asks for.
    upsert.merge_into(spark.createDataFrame([(7, "b")], SCHEMA), path, ["id"], _newest, 64)
    after = _data_folders(path)
    assert len(before) == len(after) == 8 and len(before & after) == 7
    assert _table(spark, path) == {i: "b" if i == 7 else "a" for i in range(200)}


def test_table_without_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    assert upsert.merge_into(spark.createDataFrame([], SCHEMA), path, ["id"], _newest).count() == 0
    assert _table(spark, path) == {}
