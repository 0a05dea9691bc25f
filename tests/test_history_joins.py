"""As-of joins, interval sweeps and stores that uploads continue, on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from runledger.operators.asof import as_of
from runledger.operators.slots import open_levels, usage_by_hour


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2025-09-{text}")


@pytest.mark.parametrize("chunk_s", [60, 86_400])
def test_as_of_takes_the_latest_row_so_far(spark, chunk_s):
    history = spark.createDataFrame([("a", at("01 10:00"), 1, "x"), ("a", at("01 10:00"), 2, "y"), ("a", at("03 00:00"), 3, None),
                                     ("b", at("01 00:00"), 4, "z"), (None, at("01 00:00"), 5, "n")],
                                    "k string, since timestamp, id long, v string")
    moments = spark.createDataFrame([(1, "a", at("01 09:59")), (2, "a", at("01 10:00")), (3, "a", at("02 23:00")),
                                     (4, "a", at("09 00:00")), (5, "c", at("09 00:00")), (6, None, at("09 00:00")),
                                     (7, "b", None), (2, "a", at("01 10:00"))], "m long, k string, t timestamp")
    found = as_of(moments, history, ["k"], "t", ["since", "id"], ["id", "v"], chunk_s)
    assert found.columns == ["m", "k", "t", "id", "v"]
    assert sorted((r.m, r.id, r.v) for r in found.collect()) == [
        (1, None, None), (2, 2, "y"), (2, 2, "y"), (3, 2, "y"), (4, 3, None), (5, None, None), (6, None, None),
        (7, None, None)]


@pytest.mark.parametrize("chunk_s", [300, 3600])
def test_slots_are_counted_to_the_microsecond(spark, chunk_s):
    tries = [(at("01 10:30"), at("01 12:30")), (at("01 10:30"), at("01 10:45")), (at("01 10:45"), at("01 10:45:00.000001")),
             (at("01 11:00"), at("01 11:00")), (at("01 11:30"), at("01 11:00")), (at("01 11:00"), None),
             (at("01 20:00"), at("01 20:00:30"))]
    levels = open_levels(spark.createDataFrame(tries, "a timestamp, b timestamp"), "a", "b", chunk_s)
    rows = {r.hour_start: (r.busy_s, r.peak, r.full_s) for r in usage_by_hour(levels, 2).collect()}
    assert rows == {at("01 10:00"): (2700.000001, 2, 900.000001), at("01 11:00"): (3600.0, 1, 0.0),
                    at("01 12:00"): (1800.0, 1, 0.0), at("01 20:00"): (30.0, 1, 0.0)}


def test_no_intervals_give_no_hours(spark):
    none = spark.createDataFrame([], "a timestamp, b timestamp")
    assert usage_by_hour(open_levels(none, "a", "b"), 1).count() == 0


PAIRS = ("bucket string, obj_key string, content string, upload_id long, requested_at timestamp, pos int, "
         "replace boolean, reason string")


def pairs(spark, *rows):
    return spark.createDataFrame([("b", key, text, n, at(f"01 0{n}:00"), 0, replace, reason)
                                  for key, text, n, replace, reason in rows], PAIRS)
