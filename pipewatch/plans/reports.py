"""Failure reports: the master table, ranked failure rates and their fan-out
to subscribers.

Jobs take a SparkSession and the folder of the exported tables and return a
DataFrame. Jobs that publish (`task_master_table`, `batch_report`,
`report_table`, `report_backfill`) store their output in an append-only table
under the session's shared storage folder and return the stored rows.
Each DuckDB statement below states, over the raw tables, what the job beside
it returns; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewatch.functions import history as H
from pipewatch.operators import history as OH
from pipewatch.operators import levels as L
from pipewatch.operators import subscriptions as SUB
from pipewatch.plans.common import REPORT_GRAIN, daily_report_counts, master_rows, source_folder

__all__ = ["master_rows"]
from pipewatch.sources import store
from pipewatch.sources import tables as S

# ---------------------------------------------------------------------------
# task_master


def task_master_job(
    spark: SparkSession,
    tables_dir: str,
    date_start=None,
    date_end=None,
    client_patterns=None,
    out: str | None = None,
) -> DataFrame:
    """Builds the master event table, stores it, and returns the stored rows."""
    master = master_rows(spark, tables_dir, date_start, date_end, client_patterns)
    root = out or source_folder(spark, "task_master", tables_dir)
    store.write_replacing(master, root, partition_by=["yearmo"])
    return store.read_latest(spark, root, master.schema)


# The master rows as DuckDB SQL (CTE `master`), shared by the statements below.
MASTER_CTE = """
ev AS (SELECT DISTINCT id, task_id, event_name, ts FROM task_events),
sig AS (
  SELECT task_id, max(value) AS pipeline_signature
  FROM task_parameters WHERE name = 'pipeline_signature' GROUP BY task_id
),
master AS (
  SELECT e.id AS event_id, e.task_id, e.event_name, e.ts, t.task_id AS task_name, t.name, t.host,
         s.pipeline_signature, substr(s.pipeline_signature, 1, 7) AS client_id,
         CAST(hour(e.ts) AS INTEGER) AS hour, CAST(isodow(e.ts) - 1 AS INTEGER) AS dayofweek,
         strftime(e.ts, '%Y-%m') AS yearmo
  FROM ev e JOIN tasks t ON e.task_id = t.id JOIN sig s ON s.task_id = e.task_id
  WHERE (contains(lower(s.pipeline_signature), '5-support_files')
         OR contains(lower(s.pipeline_signature), '5_support_files'))
    AND t.name IS NOT NULL AND NOT starts_with(t.name, 'client.')
)
"""

TASK_MASTER_SQL = f"WITH {MASTER_CTE} SELECT * FROM master"

# ---------------------------------------------------------------------------
# failure_report


def failure_report(
    spark: SparkSession,
    tables_dir: str,
    date_start=None,
    date_end=None,
    client_patterns=None,
    min_runs: int = 10,
    k: int = 30,
    client_match: str = "regex",
) -> DataFrame:
    """Top-k failure rates at the five report levels for one window and client set."""
    master = master_rows(spark, tables_dir, date_start, date_end, client_patterns, client_match)
    counts = L.status_counts(master, REPORT_GRAIN)
    return L.ranked_levels(counts, L.REPORT_LEVELS, k=k, min_runs=min_runs)


def failure_report_prefix_match(
    spark: SparkSession,
    tables_dir: str,
    date_start=None,
    date_end=None,
    client_patterns=None,
    min_runs: int = 10,
    k: int = 30,
) -> DataFrame:
    """The failure report with client patterns read as literal code prefixes."""
    return failure_report(spark, tables_dir, date_start, date_end, client_patterns, min_runs, k, client_match="prefix")


# Per-level counts of the master rows, as a DuckDB CTE `lv` over CTE `counts`.
REPORT_LEVELS_CTE = """
counts AS (
  SELECT name, host, client_id, pipeline_signature,
         count(*) FILTER (WHERE event_name = 'RUNNING') AS runs,
         count(*) FILTER (WHERE event_name = 'FAILED') AS failures
  FROM master GROUP BY ALL
),
lv AS (
  SELECT 'name' AS level, name, NULL::VARCHAR AS host, NULL::VARCHAR AS client_id,
         NULL::VARCHAR AS pipeline_signature, sum(runs) AS runs, sum(failures) AS failures
  FROM counts WHERE name IS NOT NULL GROUP BY name
  UNION ALL
  SELECT 'host', NULL, host, NULL, NULL, sum(runs), sum(failures)
  FROM counts WHERE host IS NOT NULL GROUP BY host
  UNION ALL
  SELECT 'host_client_id', NULL, host, client_id, NULL, sum(runs), sum(failures)
  FROM counts WHERE host IS NOT NULL AND client_id IS NOT NULL GROUP BY host, client_id
  UNION ALL
  SELECT 'client_id', NULL, NULL, client_id, NULL, sum(runs), sum(failures)
  FROM counts WHERE client_id IS NOT NULL GROUP BY client_id
  UNION ALL
  SELECT 'pipeline_signature', NULL, NULL, NULL, pipeline_signature, sum(runs), sum(failures)
  FROM counts WHERE pipeline_signature IS NOT NULL GROUP BY pipeline_signature
)
"""

FAILURE_REPORT_SQL = f"""
WITH {MASTER_CTE}, {REPORT_LEVELS_CTE},
ranked AS (
  SELECT level, name, host, client_id, pipeline_signature, CAST(runs AS BIGINT) AS count_runs,
         CASE WHEN runs > 0 THEN failures / runs END AS failure_rate,
         CAST(row_number() OVER (PARTITION BY level ORDER BY
              CASE WHEN runs > 0 THEN failures / runs END DESC NULLS LAST, runs DESC,
              name, host, client_id, pipeline_signature) AS INTEGER) AS rank
  FROM lv WHERE runs >= 10
)
SELECT level, rank, name, host, client_id, pipeline_signature, count_runs, failure_rate
FROM ranked WHERE rank <= 30
"""

# ---------------------------------------------------------------------------
# Subscriptions


def reporting_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subscription's three whole months before the month of its as_of."""
    return SUB.subscription_windows(S.read_subscriptions(spark, tables_dir))


REPORTING_WINDOW_SQL = """
SELECT subscription_id, as_of,
       CAST(date_trunc('month', as_of) - INTERVAL 3 MONTH AS DATE) AS date_start,
       CAST(date_trunc('month', as_of) - INTERVAL 1 DAY AS DATE) AS date_end
FROM subscriptions
"""


def _daily_counts_of(spark: SparkSession, tables_dir: str, windows: DataFrame) -> DataFrame:
    """Counts per day from the earliest start to the latest end of `windows`, so
    that the scan of the history can skip the rest."""
    start, end = windows.agg(F.min("date_start"), F.max("date_end")).first()
    return daily_report_counts(master_rows(spark, tables_dir, start, end))


def _client_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client codes of all reported tasks; reads no events."""
    h = S.read_history(spark, tables_dir)
    return OH.task_dimension(h.tasks, h.parameters).select("client_id")


def _subscription_day_counts(
    daily: DataFrame, windows: DataFrame, clients: DataFrame, subscriptions: DataFrame, by: list[str]
) -> DataFrame:
    """Per-day counts of each subscription's clients inside its window.

    `windows` holds one row per reporting window (subscription_id, `by`
    columns, date_start, date_end), `clients` the client codes to match.
    """
    matches = SUB.client_matches(clients, subscriptions)
    inside = H.day_window_contains(F.col("day"), F.col("is_midnight"), F.col("date_start"), F.col("date_end"))
    return (
        daily.join(matches, "client_id", "inner")
        .join(windows, "subscription_id", "inner")
        .where(inside)
        .groupBy(*by, *REPORT_GRAIN)
        .agg(F.sum("runs").alias("runs"), F.sum("failures").alias("failures"), F.sum("events").alias("events"))
    )


def batch_report_rows(spark: SparkSession, tables_dir: str, min_runs: int = 10, k: int = 30, subs: DataFrame | None = None) -> DataFrame:
    """Unstored batch report: top-k per subscription over its window. `subs` are
    all subscriptions by default."""
    subs = S.read_subscriptions(spark, tables_dir) if subs is None else subs
    windows = SUB.subscription_windows(subs)
    by = ["subscription_id", "date_start", "date_end"]
    counts = _subscription_day_counts(_daily_counts_of(spark, tables_dir, windows), windows, _client_codes(spark, tables_dir), subs, by)
    return L.ranked_levels(counts, L.REPORT_LEVELS, by=by, k=k, min_runs=min_runs)


def batch_report(spark: SparkSession, tables_dir: str, min_runs: int = 10, k: int = 30, out: str | None = None) -> DataFrame:
    """Failure report per subscription over the three months before its as_of.

    Output is stored per subscription; a rerun replaces each computed
    subscription's earlier rows, including subscriptions that now have none.
    """
    rows = batch_report_rows(spark, tables_dir, min_runs, k)
    root = out or source_folder(spark, "batch_report", tables_dir)
    subs = S.read_subscriptions(spark, tables_dir).select("subscription_id")
    store.write_replacing(rows, root, keys=["subscription_id"], covered=subs, partition_by=["subscription_id"])
    return store.read_latest(spark, root, rows.schema, keys=["subscription_id"])


# Subscription windows and pattern matches as DuckDB CTEs over `master`.
SUBSCRIPTION_CTE = """
win AS (
  SELECT subscription_id, as_of, client_patterns, recipients,
         CAST(date_trunc('month', as_of) - INTERVAL 3 MONTH AS DATE) AS date_start,
         CAST(date_trunc('month', as_of) - INTERVAL 1 DAY AS DATE) AS date_end
  FROM subscriptions
),
sub_rows AS (
  SELECT w.subscription_id, w.date_start, w.date_end, m.*
  FROM win w JOIN master m
    ON m.ts >= CAST(w.date_start AS TIMESTAMP) AND m.ts <= CAST(w.date_end AS TIMESTAMP)
   AND (w.client_patterns IS NULL OR len(w.client_patterns) = 0
        OR coalesce(regexp_matches(m.client_id, array_to_string(w.client_patterns, '|')), false))
)
"""

BATCH_REPORT_SQL = f"""
WITH {MASTER_CTE}, {SUBSCRIPTION_CTE},
counts AS (
  SELECT subscription_id, date_start, date_end, name, host, client_id, pipeline_signature,
         count(*) FILTER (WHERE event_name = 'RUNNING') AS runs,
         count(*) FILTER (WHERE event_name = 'FAILED') AS failures
  FROM sub_rows GROUP BY ALL
),
lv AS (
  SELECT subscription_id, date_start, date_end, 'name' AS level, name, NULL::VARCHAR AS host,
         NULL::VARCHAR AS client_id, NULL::VARCHAR AS pipeline_signature, sum(runs) AS runs, sum(failures) AS failures
  FROM counts WHERE name IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT subscription_id, date_start, date_end, 'host', NULL, host, NULL, NULL, sum(runs), sum(failures)
  FROM counts WHERE host IS NOT NULL GROUP BY subscription_id, date_start, date_end, host
  UNION ALL
  SELECT subscription_id, date_start, date_end, 'host_client_id', NULL, host, client_id, NULL, sum(runs), sum(failures)
  FROM counts WHERE host IS NOT NULL AND client_id IS NOT NULL
  GROUP BY subscription_id, date_start, date_end, host, client_id
  UNION ALL
  SELECT subscription_id, date_start, date_end, 'client_id', NULL, NULL, client_id, NULL, sum(runs), sum(failures)
  FROM counts WHERE client_id IS NOT NULL GROUP BY subscription_id, date_start, date_end, client_id
  UNION ALL
  SELECT subscription_id, date_start, date_end, 'pipeline_signature', NULL, NULL, NULL, pipeline_signature,
         sum(runs), sum(failures)
  FROM counts WHERE pipeline_signature IS NOT NULL
  GROUP BY subscription_id, date_start, date_end, pipeline_signature
),
ranked AS (
  SELECT subscription_id, date_start, date_end, level, name, host, client_id, pipeline_signature,
         CAST(runs AS BIGINT) AS count_runs, CASE WHEN runs > 0 THEN failures / runs END AS failure_rate,
         CAST(row_number() OVER (PARTITION BY subscription_id, level ORDER BY
              CASE WHEN runs > 0 THEN failures / runs END DESC NULLS LAST, runs DESC,
              name, host, client_id, pipeline_signature) AS INTEGER) AS rank
  FROM lv WHERE runs >= 10
)
SELECT subscription_id, date_start, date_end, level, rank, name, host, client_id, pipeline_signature,
       count_runs, failure_rate
FROM ranked WHERE rank <= 30
"""


def mailer_rows(rows: DataFrame, subs: DataFrame) -> DataFrame:
    """Batch report rows of the subscriptions with recipients, with a title, the
    recipient list as stored and the rate as percent text."""
    patterns = F.col("client_patterns")
    title = F.concat(
        F.lit("Failure report from "),
        F.date_format("date_start", "yyyy-MM-dd"),
        F.lit(" thru "),
        F.date_format("date_end", "yyyy-MM-dd"),
        F.when(patterns.isNotNull() & (F.size(patterns) > 0), F.concat(F.lit(" for "), F.array_join(patterns, ", "))).otherwise(
            F.lit("")
        ),
    )
    mailed = subs.where(F.col("recipients").isNotNull() & (F.size("recipients") > 0))
    return rows.join(mailed.select("subscription_id", "client_patterns", "recipients"), "subscription_id").select(
        *rows.columns,
        title.alias("title"),
        "recipients",
        H.percent_text(F.col("failure_rate")).alias("failure_rate_text"),
    )


def report_table(spark: SparkSession, tables_dir: str, min_runs: int = 10, k: int = 30, out: str | None = None) -> DataFrame:
    """The batch report as mailer-ready rows, stored partitioned by subscription."""
    subs = S.read_subscriptions(spark, tables_dir)
    table = mailer_rows(batch_report_rows(spark, tables_dir, min_runs, k), subs)
    root = out or source_folder(spark, "report_table", tables_dir)
    store.write_replacing(table, root, keys=["subscription_id"], covered=subs.select("subscription_id"), partition_by=["subscription_id"])
    return store.read_latest(spark, root, table.schema, keys=["subscription_id"])


REPORT_TABLE_SQL = f"""
WITH br AS ({BATCH_REPORT_SQL})
SELECT br.*,
       'Failure report from ' || strftime(br.date_start, '%Y-%m-%d') || ' thru ' || strftime(br.date_end, '%Y-%m-%d')
       || CASE WHEN s.client_patterns IS NOT NULL AND len(s.client_patterns) > 0
               THEN ' for ' || array_to_string(s.client_patterns, ', ') ELSE '' END AS title,
       s.recipients,
       format('{{:,.2f}}%', br.failure_rate * 100) AS failure_rate_text
FROM br JOIN subscriptions s USING (subscription_id)
WHERE s.recipients IS NOT NULL AND len(s.recipients) > 0
"""


TITLE = "Failure report"
OPS_DESK = ("ops.desk@example.com",)


def titled_report(
    spark: SparkSession, tables_dir: str, date_start=None, date_end=None, client_patterns=None, recipients=OPS_DESK, min_runs: int = 10, k: int = 30
) -> DataFrame:
    """The failure report of any window and clients as mailer-ready rows, with a
    title that says what it covers. Without recipients there are no rows."""
    report = failure_report(spark, tables_dir, date_start, date_end, client_patterns, min_runs, k)
    parts = [("from", date_start), ("thru", date_end), ("for", ", ".join(client_patterns or []) if client_patterns else None)]
    title = " ".join([TITLE, *(f"{word} {value}" for word, value in parts if value is not None)])
    addresses = F.array(*map(F.lit, recipients or [])).cast("array<string>")
    titled = report.select("*", F.lit(title).alias("title"), addresses.alias("recipients"), H.percent_text(F.col("failure_rate")).alias("failure_rate_text"))
    return titled if recipients else titled.where(F.lit(False))


TITLED_REPORT_SQL = f"""
WITH fr AS ({FAILURE_REPORT_SQL})
SELECT *, '{TITLE}' AS title, ['{OPS_DESK[0]}'] AS recipients, format('{{:,.2f}}%', failure_rate * 100) AS failure_rate_text FROM fr
"""


def delivery_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the work of each pipeline for a run date was complete, and which task
    finished last.

    A task is finished if its latest event is DONE. Each task is reduced to its
    latest event before it meets its run date."""
    h = S.read_history(spark, tables_dir)
    day = F.when(F.col("value").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date("value", "yyyy-MM-dd"))
    dates = h.parameters.where(F.col("name") == "run_date").groupBy("task_id").agg(F.max(day).alias("run_date")).where("run_date is not null")
    tasks = OH.task_master(h.events, h.parameters, h.tasks).groupBy("task_id", "pipeline_signature").agg(
        F.max(F.struct("ts", "event_id", "event_name")).alias("last"), F.min("ts").alias("first_ts"), H.count_status(F.col("event_name"), "FAILED").alias("failures")
    )
    finished = F.coalesce(F.col("last.event_name") == "DONE", F.lit(False))
    work = tasks.join(dates, "task_id").groupBy("pipeline_signature", "run_date").agg(
        F.count("*").alias("tasks"), F.count_if(~finished).alias("unfinished_tasks"), F.sum("failures").alias("failures"), F.min("first_ts").alias("first_ts"),
        F.max(F.struct(F.col("last.ts").alias("ts"), (-F.col("task_id")).alias("id"))).alias("end"),
    )
    done = F.col("unfinished_tasks") == 0
    return work.select(
        "pipeline_signature", "run_date", "tasks", "unfinished_tasks", "failures", "first_ts",
        F.when(done, F.col("end.ts")).alias("delivered_ts"), F.when(done, -F.col("end.id")).alias("last_task_id"),
    )


DELIVERY_TIMES_SQL = f"""
WITH {MASTER_CTE},
d AS (SELECT DISTINCT task_id, TRY_CAST(value AS DATE) AS run_date FROM task_parameters
      WHERE name = 'run_date' AND regexp_full_match(value, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')),
t AS (SELECT m.pipeline_signature, d.run_date, m.task_id, arg_max(coalesce(event_name, ''), (ts, event_id)) AS state, max(ts) AS last_ts,
             min(ts) AS first_ts, count(*) FILTER (WHERE event_name = 'FAILED') AS failures
      FROM master m JOIN d USING (task_id) WHERE d.run_date IS NOT NULL GROUP BY ALL),
g AS (SELECT pipeline_signature, run_date, count(*) AS n, count(*) FILTER (WHERE state <> 'DONE') AS u, sum(failures) AS f, min(first_ts) AS first_ts,
             max(last_ts) AS last_ts, arg_min(task_id, (-epoch_us(last_ts), task_id)) AS last_id FROM t GROUP BY ALL)
SELECT pipeline_signature, run_date, CAST(n AS BIGINT) AS tasks, CAST(u AS BIGINT) AS unfinished_tasks, CAST(f AS BIGINT) AS failures, first_ts,
       CASE WHEN u = 0 THEN last_ts END AS delivered_ts, CASE WHEN u = 0 THEN last_id END AS last_task_id
FROM g
"""


def _month_starts(first_month: str, last_month: str) -> list[dt.date]:
    y, m = map(int, first_month.split("-")[:2])
    ly, lm = map(int, last_month.split("-")[:2])
    months = []
    while (y, m) <= (ly, lm):
        months.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def report_backfill(
    spark: SparkSession,
    tables_dir: str,
    first_month: str = "2024-01",
    last_month: str = "2024-12",
    min_runs: int = 10,
    k: int = 30,
    out: str | None = None,
) -> DataFrame:
    """Every subscription's batch report as of the first day of each month in
    [first_month, last_month]. The per-day counts are computed once and shared
    by all (subscription, month) windows. Stored with one partition per as_of
    month; a rerun of a month replaces only that month."""
    subs = S.read_subscriptions(spark, tables_dir)
    month_list = _month_starts(first_month, last_month)
    months = spark.createDataFrame([(m,) for m in month_list], "as_of DATE")
    per_month = subs.select("subscription_id", F.explode(F.array(*[F.lit(m) for m in month_list])).alias("as_of"))
    windows = SUB.subscription_windows(per_month)
    by = ["as_of", "subscription_id", "date_start", "date_end"]
    counts = _subscription_day_counts(_daily_counts_of(spark, tables_dir, windows), windows, _client_codes(spark, tables_dir), subs, by)
    rows = L.ranked_levels(counts, L.REPORT_LEVELS, by=by, k=k, min_runs=min_runs)
    root = out or source_folder(spark, "report_backfill", tables_dir)
    store.write_replacing(rows, root, keys=["as_of"], covered=months, partition_by=["as_of"])
    return store.read_latest(spark, root, rows.schema, keys=["as_of"])


def subscription_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, runs and failures per subscription inside its window; zeros for
    subscriptions matching nothing."""
    subs = S.read_subscriptions(spark, tables_dir)
    windows = SUB.subscription_windows(subs)
    daily = _daily_counts_of(spark, tables_dir, windows)
    counts = _subscription_day_counts(daily, windows, _client_codes(spark, tables_dir), subs, ["subscription_id"])
    totals = counts.groupBy("subscription_id").agg(
        F.sum("events").alias("events"), F.sum("runs").alias("runs"), F.sum("failures").alias("failures")
    )
    return subs.select("subscription_id").join(totals, "subscription_id", "left").select(
        "subscription_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("events", "runs", "failures")],
    )


SUBSCRIPTION_FANOUT_SQL = f"""
WITH {MASTER_CTE}, {SUBSCRIPTION_CTE}
SELECT w.subscription_id, CAST(count(r.event_id) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE r.event_name = 'RUNNING') AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE r.event_name = 'FAILED') AS BIGINT) AS failures
FROM win w LEFT JOIN sub_rows r USING (subscription_id)
GROUP BY w.subscription_id
"""


def _client_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    master = master_rows(spark, tables_dir)
    return master.groupBy("client_id").agg(
        H.count_status(F.col("event_name"), "RUNNING").alias("runs"),
        H.count_status(F.col("event_name"), "FAILED").alias("failures"),
    )


def subscription_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of subscriptions that match the same client codes, with how many
    codes and runs they share (over the whole master, no window)."""
    subs = S.read_subscriptions(spark, tables_dir)
    clients = _client_runs(spark, tables_dir)
    pairs = SUB.client_matches(clients, subs)
    a = pairs.select("client_id", F.col("subscription_id").alias("subscription_a"))
    b = pairs.select("client_id", F.col("subscription_id").alias("subscription_b"))
    both = a.join(b, "client_id").where(F.col("subscription_a") < F.col("subscription_b"))
    return (
        both.join(clients, "client_id")
        .groupBy("subscription_a", "subscription_b")
        .agg(F.count(F.lit(1)).alias("shared_clients"), F.sum("runs").cast("bigint").alias("shared_runs"))
    )


SUBSCRIPTION_OVERLAP_SQL = f"""
WITH {MASTER_CTE},
cl AS (SELECT client_id, count(*) FILTER (WHERE event_name = 'RUNNING') AS runs FROM master GROUP BY client_id),
m AS (
  SELECT s.subscription_id, cl.client_id, cl.runs FROM subscriptions s JOIN cl
    ON s.client_patterns IS NULL OR len(s.client_patterns) = 0
    OR coalesce(regexp_matches(cl.client_id, array_to_string(s.client_patterns, '|')), false)
)
SELECT a.subscription_id AS subscription_a, b.subscription_id AS subscription_b,
       CAST(count(*) AS BIGINT) AS shared_clients, CAST(sum(a.runs) AS BIGINT) AS shared_runs
FROM m a JOIN m b ON a.client_id = b.client_id AND a.subscription_id < b.subscription_id
GROUP BY ALL
"""


def unsubscribed_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client codes no mailed, client-specific subscription covers."""
    subs = S.read_subscriptions(spark, tables_dir)
    specific = subs.where(
        F.col("recipients").isNotNull()
        & (F.size("recipients") > 0)
        & F.col("client_patterns").isNotNull()
        & (F.size("client_patterns") > 0)
    )
    clients = _client_runs(spark, tables_dir)
    covered = SUB.client_matches(clients, specific).select("client_id")
    return clients.join(covered, "client_id", "left_anti").select("client_id", "runs", "failures")


UNSUBSCRIBED_CLIENTS_SQL = f"""
WITH {MASTER_CTE},
cl AS (
  SELECT client_id, CAST(count(*) FILTER (WHERE event_name = 'RUNNING') AS BIGINT) AS runs,
         CAST(count(*) FILTER (WHERE event_name = 'FAILED') AS BIGINT) AS failures
  FROM master GROUP BY client_id
)
SELECT client_id, runs, failures FROM cl
WHERE NOT EXISTS (
  SELECT 1 FROM subscriptions s
  WHERE s.recipients IS NOT NULL AND len(s.recipients) > 0
    AND s.client_patterns IS NOT NULL AND len(s.client_patterns) > 0
    AND coalesce(regexp_matches(cl.client_id, array_to_string(s.client_patterns, '|')), false)
)
"""
