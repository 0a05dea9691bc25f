"""Approximate jobs against exact answers computed by brute force in DuckDB, within their stated bounds."""

from __future__ import annotations

import math

from runledger.plans import attempt_jobs, log_jobs, status_jobs

LOG_ERRORS = f"WITH {log_jobs.LOG_PARSE_CTE_SQL} SELECT message FROM parsed WHERE ok AND level = 'ERROR'"


def _heavy_ok(got: dict, exact: dict, n: int, share: float = 0.01):
    for k, c in exact.items():
        if c >= share * n:
            assert k in got, f"{k!r} holds {c} of {n} but is missing"
    for k, c in got.items():
        assert exact.get(k, 0) >= 0.5 * share * n, f"{k!r} reported with only {exact.get(k, 0)} of {n}"
        assert abs(c - exact[k]) <= 0.001 * n


def test_hot_clusters(spark, sf_dir, duck_sf):
    got = {r.job_flow_id: r.approx_polls for r in status_jobs.hot_clusters_approx(spark, sf_dir).collect()}
    exact = dict(duck_sf.execute("SELECT job_flow_id, count(*) FROM step_polls GROUP BY 1").fetchall())
    _heavy_ok(got, exact, sum(exact.values()))


def test_top_error_messages_approx(spark, sf_dir, duck_sf):
    got = {r.message: r.approx_lines for r in log_jobs.top_error_messages_approx(spark, sf_dir).collect()}
    exact = dict(duck_sf.execute(f"SELECT message, count(*) FROM ({LOG_ERRORS}) GROUP BY 1").fetchall())
    _heavy_ok(got, exact, sum(exact.values()))


def test_distinct_steps_per_day(spark, sf_dir, duck_sf):
    got = {r.day: r.approx_steps for r in status_jobs.distinct_steps_per_day_approx(spark, sf_dir).collect()}
    exact = dict(duck_sf.execute("SELECT CAST(timezone('UTC', polled_at) AS DATE), count(DISTINCT step_id) "
                                 "FROM step_polls GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for d, c in exact.items():
        assert abs(got[d] - c) <= 0.05 * c


def test_duration_percentiles_within_rank_tolerance(spark, sf_dir, duck_sf):
    rows = duck_sf.execute(f"""WITH {attempt_jobs.TRIES_CTE_SQL}
        SELECT task_id, list_sort(list((epoch_us(ended_at) - epoch_us(started_at)) / 1e6))
        FROM tr WHERE ended_at IS NOT NULL GROUP BY task_id""").fetchall()
    exact = dict(rows)
    got = {r.task_id: r for r in attempt_jobs.duration_percentiles_approx(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for task, values in exact.items():
        n = len(values)
        r = got[task]
        assert r.n_tries == n
        for q, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            want = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, rel_tol=1e-12, abs_tol=1e-9)]
            assert ranks, f"{task}: {v} is not a duration of the group"
            assert min(abs(k - want) for k in ranks) <= max(0.01 * n, 0), (task, q, v)
