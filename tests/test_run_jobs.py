"""Rerun waves, moving medians, merged names and the archive, on hand-worked rows."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from runledger.functions.names import normal_name
from runledger.operators.retention import HISTORY_TABLES, with_archive_day
from runledger.operators.sequences import with_previous
from runledger.sinks import archive
from runledger.sources.tables import read_table


@pytest.mark.parametrize("chunk", [3, 5, 1000])
def test_previous_rows_cross_every_border(spark, chunk):
    rng = random.Random(chunk)
    rows = [(rng.choice("aab"), i, rng.random()) for i in range(60)]
    df = spark.createDataFrame(rows, "g string, i long, v double")
    found = with_previous(df, ["g"], ["i"], "v", 3, "before", F.floor(F.col("i") / 7), chunk).collect()
    assert len(found) == len(rows)
    for row in found:
        before = [v for g, i, v in rows if g == row.g and i < row.i][-3:]
        assert row.before == before and (not before or statistics.median(before) >= 0)


def test_names_of_redeployed_copies(spark):
    names = ["Daily", " daily ", " DAILY ", "\tdaily\x0b", "dai ly", "ÉTÉ", "été　"]
    found = spark.createDataFrame([(n,) for n in names], "n string").select(normal_name(F.col("n"))).collect()
    assert [r[0] for r in found] == ["daily"] * 4 + ["dai ly", "été", "été"]


def test_archive_keeps_every_row_once_wherever_it_stops(spark, small_dir, tmp_path, monkeypatch):
    names = ("dag_runs", "cluster_steps", "step_polls", "log_lines")
    workflows = read_table(spark, small_dir, "workflows")
    history = {t: read_table(spark, small_dir, t) for t in HISTORY_TABLES}
    tables = archive.ArchivedTables(spark, f"file://{tmp_path}", {t: history[t] for t in names})

    class Chosen:
        """The chosen rows, up to the table at which the move is stopped."""

        def __init__(self, live, stop_at=len(names)):
            self.rows, self.stop_at = with_archive_day(history | live, workflows, "2025-11-01"), stop_at

        def items(self):
            for i, t in enumerate(names):
                if i == self.stop_at:
                    raise InterruptedError
                yield t, self.rows[t]

    def complete():
        return all(sorted(map(repr, rows_of_spark(tables.live(t).unionByName(tables.archive(t).drop("archived_ds"))))) ==
                   sorted(map(repr, rows_of_spark(history[t]))) for t in names)

    for n in range(len(names)):
        with pytest.raises(InterruptedError):
            tables.move(lambda live, n=n: Chosen(live, n))
        assert tables.archive("dag_runs").count() == 0
    with monkeypatch.context() as m:
        m.setattr(archive, "commit", lambda *_: (_ for _ in ()).throw(OSError("stopped before the commit")))
        with pytest.raises(OSError):
            tables.move(Chosen)
    assert complete() and tables.archive("dag_runs").count() == 0
    moved = {(r.table_name, r.ds): r.n_rows for r in tables.move(Chosen).collect()}
    assert complete() and sum(moved.values()) == sum(tables.archive(t).count() for t in names) > 0
    assert tables.move(Chosen).count() == 0
    assert complete()
