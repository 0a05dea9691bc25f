"""Writing jobs can be rerun: the same input leaves the same table, and catch-up converges."""

from __future__ import annotations

import tempfile

from runledger.plans import  status_jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_partition_load_rerun_and_single_day_reload(spark, small_dir):
    out = tempfile.mkdtemp(prefix="polls-") + "/by_day"
    first = _rows(status_jobs.partition_polls_by_day(spark, small_dir, out_path=out))
    again = _rows(status_jobs.partition_polls_by_day(spark, small_dir, out_path=out))
    some_day = first[len(first) // 2][-1]
    one_day = _rows(status_jobs.partition_polls_by_day(spark, small_dir, out_path=out, days=[some_day]))
    assert first == again == one_day
    assert len({r[0] for r in first}) == len(first)  # one row per obs_id


def test_step_verdicts_replace_previous_output(spark, small_dir):
    path = tempfile.mkdtemp(prefix="verdicts-") + "/t"
    a = _rows(status_jobs.step_verdicts(spark, small_dir, out_path=path))
    b = _rows(status_jobs.step_verdicts(spark, small_dir, out_path=path))
    assert a == b and len(a) == spark.read.parquet(path).count()


def test_invalid_run_date_fails(spark, small_dir):
    import pytest
    with pytest.raises(ValueError):
        status_jobs.read_day_polls(spark, small_dir, "2025", "2", "30")
    assert status_jobs.read_day_polls(spark, small_dir, "2031", "1", "1").count() == 0


def test_missing_column_fails_the_read(spark):
    import pytest
    from runledger.sources.tables import MissingColumnsError, read_table
    root = tempfile.mkdtemp(prefix="tables-")
    # made-up poll rows lacking the state column
    spark.createDataFrame([(1, "j", "s")], "obs_id bigint, job_flow_id string, step_id string") \
        .write.parquet(f"{root}/step_polls.parquet")
    with pytest.raises(MissingColumnsError):
        read_table(spark, root, "step_polls")
    assert read_table(spark, root, "step_polls", ["obs_id", "step_id"]).count() == 1


def test_results_do_not_depend_on_the_callers_time_zone(spark, sf_dir, duck_sf):
    from compare import assert_same
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = status_jobs.polls_by_cluster_day(spark, sf_dir)
        assert_same(df, duck_sf, status_jobs.POLLS_BY_CLUSTER_DAY_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_quarantine_splits_every_poll_once(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="quarantine-")
    reasons = status_jobs.quarantine_polls(spark, odd_dir, f"{base}/clean", f"{base}/bad")
    clean, bad = spark.read.parquet(f"{base}/clean"), spark.read.parquet(f"{base}/bad")
    n_polls = status_jobs.dedupe_polls(spark, odd_dir).count()
    assert clean.count() + bad.count() == n_polls
    assert clean.join(bad, "obs_id").count() == 0
    assert {r.obs_id for r in reasons.select("obs_id").distinct().collect()} == \
        {r.obs_id for r in bad.select("obs_id").collect()}
