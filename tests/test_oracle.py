"""Every job with a DuckDB statement returns the same rows as that statement."""

import os

import pytest

from oracle import assert_same, duck
from pipewatch.plans import causes as K
from pipewatch.plans import history as HI
from pipewatch.plans import logs as G
from pipewatch.plans import overview as X
from pipewatch.plans import rates as R
from pipewatch.plans import refresh as N
from pipewatch.plans import reports as P
from pipewatch.plans import restated as V
from pipewatch.plans import runs as U

CASES = {
    "task_master": (P.task_master_job, P.TASK_MASTER_SQL),
    "failure_report": (P.failure_report, P.FAILURE_REPORT_SQL),
    "titled_report": (P.titled_report, P.TITLED_REPORT_SQL),
    "delivery_times": (P.delivery_times, P.DELIVERY_TIMES_SQL),
    "nightly_refresh": (N.nightly_refresh, N.NIGHTLY_REFRESH_SQL),
    "reporting_window": (P.reporting_window, P.REPORTING_WINDOW_SQL),
    "batch_report": (P.batch_report, P.BATCH_REPORT_SQL),
    "report_table": (P.report_table, P.REPORT_TABLE_SQL),
    "subscription_fanout": (P.subscription_fanout, P.SUBSCRIPTION_FANOUT_SQL),
    "subscription_overlap": (P.subscription_overlap, P.SUBSCRIPTION_OVERLAP_SQL),
    "unsubscribed_clients": (P.unsubscribed_clients, P.UNSUBSCRIBED_CLIENTS_SQL),
    "calendar_level_rates": (R.calendar_level_rates, R.CALENDAR_LEVEL_RATES_SQL),
    "event_counts": (R.event_counts, R.EVENT_COUNTS_SQL),
    "status_pivot": (R.status_pivot, R.STATUS_PIVOT_SQL),
    "failure_rates_all_groups": (R.failure_rates_all_groups, R.FAILURE_RATES_ALL_GROUPS_SQL),
    "failure_rate_cube": (R.failure_rate_cube, R.FAILURE_RATE_CUBE_SQL),
    "host_hour_rates": (R.host_hour_rates, R.HOST_HOUR_RATES_SQL),
    "top_hosts_per_client": (R.top_hosts_per_client, R.TOP_HOSTS_PER_CLIENT_SQL),
    "quarter_over_quarter_rates": (R.quarter_over_quarter_rates, R.QUARTER_OVER_QUARTER_RATES_SQL),
    "newly_failing_tasks": (R.newly_failing_tasks, R.NEWLY_FAILING_TASKS_SQL),
    "host_failure_excess": (R.host_failure_excess, R.HOST_FAILURE_EXCESS_SQL),
    "client_activity": (R.client_activity, R.CLIENT_ACTIVITY_SQL),
    "failure_spike_days": (R.failure_spike_days, R.FAILURE_SPIKE_DAYS_SQL),
    "rolling_failure_rate": (R.rolling_failure_rate, R.ROLLING_FAILURE_RATE_SQL),
    "failure_rate_month_over_month": (R.failure_rate_month_over_month, R.FAILURE_RATE_MONTH_OVER_MONTH_SQL),
}
CASES.update(U.ORACLE_CASES)
CASES.update(G.ORACLE_CASES)
CASES.update(HI.ORACLE_CASES)
CASES.update(X.ORACLE_CASES)
CASES.update(K.ORACLE_CASES)
CASES.update(V.ORACLE_CASES)

SCALES = os.environ.get("TEST_SCALES", "sf0.01,odd").split(",")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, name, scale):
    fn, sql = CASES[name]
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no tables at {tables}")
    assert_same(fn(spark, tables), duck(tables, sql))
