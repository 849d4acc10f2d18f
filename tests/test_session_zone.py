"""Results don't depend on the session's time zone, nor on its clock changes."""

import os

import pytest

from oracle import assert_same, duck
from pipewatch.plans import logs as G
from pipewatch.plans import rates as R
from pipewatch.plans import reports as P
from pipewatch.plans import runs as U


@pytest.fixture()
def tables(spark, data_root):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield os.path.join(data_root, "sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("job, sql", [(U.run_durations, U.RUN_DURATIONS_SQL), (U.mean_time_to_recovery, U.MEAN_TIME_TO_RECOVERY_SQL), (U.queue_waits, U.QUEUE_WAITS_SQL)])
def test_zone_with_daylight_saving(spark, tables, job, sql):
    assert_same(job(spark, tables), duck(tables, sql))


def test_window_reaches_the_scan_and_events_are_read_once(spark, data_root):
    plan = P.batch_report_rows(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "event_name" in line]
    assert len(scans) == 1 and "GreaterThanOrEqual(ts" in scans[0]


def test_estimates_within_five_percent_at_scale(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    exact = duck(tables, f"WITH {P.MASTER_CTE} SELECT client_id, yearmo, count(DISTINCT task_id) AS n FROM master GROUP BY ALL")
    want = {(r.client_id, r.yearmo): r.n for r in exact.itertuples()}
    got = {(r.client_id, r.yearmo): r.distinct_tasks for r in R.approx_distinct_tasks(spark, tables).collect()}
    assert set(got) == set(want) and all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_clusters_cover_all_error_lines(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    clusters = G.error_message_clusters(spark, tables).collect()
    templates = G.error_message_templates(spark, tables)
    column = next(c for c in templates.columns if c.startswith("lines"))
    assert sum(c.lines for c in clusters) == templates.groupBy().sum(column).first()[0]
    assert len(clusters) < templates.select("template").distinct().count()
