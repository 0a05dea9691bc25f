"""Index picks, schedule expansion, neighbours in chunks, and repeatable backfills."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from runledger.operators.lookups import pick_or_override
from runledger.operators.schedules import due_intervals
from runledger.operators.sequences import consecutive_pairs


def test_python_style_index_and_override(spark):
    cands = spark.createDataFrame([("r", 0, "p"), ("r", 1, "q"), ("r", 2, "r")], "grp string, ord int, cand string")
    reqs = spark.createDataFrame([(1, "r", 0, None), (2, "r", -1, None), (3, "r", 3, None), (4, "r", 99, ""),
                                  (5, "none", 0, None)], "id int, grp string, idx int, override string")
    out = pick_or_override(reqs, cands, "grp", ["ord"], "idx", "override", "cand")
    assert {r.id: r.picked for r in out.collect()} == {1: "p", 2: "r", 3: None, 4: "", 5: None}


def test_due_intervals(spark):
    sched = spark.createDataFrame([
        (1, dt.date(2025, 12, 28), 1, None, True),   # daily: 28, 29, 30, 31 due by 2026-01-01
        (2, dt.date(2025, 12, 1), 7, dt.date(2025, 12, 8), True),  # weekly, end bounds ds
        (3, dt.date(2025, 12, 31), None, None, True),  # once
        (4, dt.date(2026, 2, 1), 1, None, True)],  # nothing due
        "workflow_id int, start_date date, every_days int, end_date date, catchup boolean")
    got = sorted((r.workflow_id, r.ds.isoformat(), r.next_ds and r.next_ds.isoformat())
                 for r in due_intervals(sched, dt.date(2026, 1, 1)).collect())
    assert got == [(1, "2025-12-28", "2025-12-29"), (1, "2025-12-29", "2025-12-30"), (1, "2025-12-30", "2025-12-31"),
                   (1, "2025-12-31", "2026-01-01"), (2, "2025-12-01", "2025-12-08"), (2, "2025-12-08", "2025-12-15"),
                   (3, "2025-12-31", None)]


def test_chunked_pairs_equal_a_plain_window(spark):
    rows = [(g, n * 3 + g, f"v{g}-{n}") for g in range(3) for n in range(200)]
    df = spark.createDataFrame(rows, "g int, pos int, v string")
    got = sorted((r.g, r.prev_pos, r.next_pos, r.prev_v, r.next_v)
                 for r in consecutive_pairs(df, ["g"], "pos", ["v"], chunk=7).collect())
    w = Window.partitionBy("g").orderBy("pos")
    ref = (df.select("g", F.col("pos").alias("p"), F.lead("pos").over(w).alias("n"), "v", F.lead("v").over(w).alias("nv"))
           .where(F.col("n").isNotNull()).collect())
    assert got == sorted((r.g, r.p, r.n, r.v, r.nv) for r in ref)
