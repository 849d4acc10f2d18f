"""Approximate and sampled queries stay inside their stated bounds."""

import os

from oracle import duck
from pipewatch.plans import logs as G
from pipewatch.plans import rates as R
from pipewatch.plans import reports as P
from pipewatch.plans import runs as U


def _tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_tasks_within_five_percent(spark, data_root):
    d = _tables(data_root)
    exact = duck(d, f"WITH {P.MASTER_CTE} SELECT client_id, yearmo, count(DISTINCT task_id) AS n FROM master GROUP BY ALL")
    want = {(r.client_id, r.yearmo): r.n for r in exact.itertuples()}
    got = {(r["client_id"], r["yearmo"]): r["distinct_tasks"] for r in R.approx_distinct_tasks(spark, d).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_duration_quantiles_within_two_percent(spark, data_root):
    d = _tables(data_root)
    sql = f"""WITH {U.RUNS_CTE},
    k AS (SELECT r.duration_seconds AS v, t.name FROM runs r JOIN tasks t ON t.id = r.task_id WHERE r.end_ts IS NOT NULL),
    o AS (SELECT name, v, row_number() OVER (PARTITION BY name ORDER BY v) AS i, count(*) OVER (PARTITION BY name) AS n FROM k)
    SELECT name, n, max(v) FILTER (WHERE i = ceil(n * 0.5 - 1e-9)) AS p50, max(v) FILTER (WHERE i = ceil(n * 0.9 - 1e-9)) AS p90,
           max(v) FILTER (WHERE i = ceil(n * 0.99 - 1e-9)) AS p99 FROM o GROUP BY name, n"""
    want = {r.name: r for r in duck(d, sql).itertuples()}
    for r in U.run_duration_quantiles(spark, d).collect():
        w = want[r["name"]]
        assert r["runs"] == w.n
        for q in ("p50", "p90", "p99"):
            assert abs(r[q] - getattr(w, q)) <= 0.02 * abs(getattr(w, q)) + 1e-9


def test_stratified_sample_is_stable_and_bounded(spark, data_root):
    d = _tables(data_root)
    a = G.stratified_error_sample(spark, d, k=2, seed=3)
    b = G.stratified_error_sample(spark, d, k=2, seed=3)
    assert sorted(a.collect()) == sorted(b.collect())
    summary = G.engine_error_summary(spark, d).groupBy("spark_error_description").count().collect()
    per = {r["spark_error_description"]: r["count"] for r in summary}
    got = {}
    for r in a.collect():
        got[r["spark_error_description"]] = got.get(r["spark_error_description"], 0) + 1
    assert got == {k: min(2, n) for k, n in per.items()}
