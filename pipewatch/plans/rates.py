"""Failure-rate analytics over the master event table.

Each job reduces the master rows with one partial (map-side combined)
aggregate to the grain it needs before anything else is shuffled, so hot task
families, hosts or clients are combined on the map side. Time series jobs
work on per-day aggregates, whose size is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipewatch.functions import history as H
from pipewatch.operators import levels as L
from pipewatch.plans.common import REPORT_GRAIN, master_rows
from pipewatch.plans.reports import MASTER_CTE, REPORT_LEVELS_CTE
from pipewatch.sources import tables as S



def _is(status: str):
    return F.col("event_name") == status


def _rate_columns(runs: str = "runs", failures: str = "failures", out: str = "failure_rate"):
    return H.ratio(F.col(failures), F.col(runs)).alias(out)


# ---------------------------------------------------------------------------


def calendar_level_rates(spark: SparkSession, tables_dir: str, min_runs: int = 10, k: int = 30) -> DataFrame:
    """Top-k failure rates by hour, weekday, month and month crossed with
    client, hour and family."""
    master = master_rows(spark, tables_dir)
    counts = L.status_counts(master, L.level_columns(L.CALENDAR_LEVELS))
    return L.ranked_levels(counts, L.CALENDAR_LEVELS, k=k, min_runs=min_runs)


CALENDAR_LEVEL_RATES_SQL = f"""
WITH {MASTER_CTE},
counts AS (
  SELECT hour, dayofweek, yearmo, client_id, name,
         count(*) FILTER (WHERE event_name = 'RUNNING') AS runs,
         count(*) FILTER (WHERE event_name = 'FAILED') AS failures
  FROM master GROUP BY ALL
),
lv AS (
  SELECT 'hour' AS level, hour, NULL::INTEGER AS dayofweek, NULL::VARCHAR AS yearmo, NULL::VARCHAR AS client_id,
         NULL::VARCHAR AS name, sum(runs) AS runs, sum(failures) AS failures
  FROM counts WHERE hour IS NOT NULL GROUP BY hour
  UNION ALL SELECT 'dayofweek', NULL, dayofweek, NULL, NULL, NULL, sum(runs), sum(failures)
  FROM counts WHERE dayofweek IS NOT NULL GROUP BY dayofweek
  UNION ALL SELECT 'yearmo', NULL, NULL, yearmo, NULL, NULL, sum(runs), sum(failures)
  FROM counts WHERE yearmo IS NOT NULL GROUP BY yearmo
  UNION ALL SELECT 'yearmo_client_id', NULL, NULL, yearmo, client_id, NULL, sum(runs), sum(failures)
  FROM counts WHERE yearmo IS NOT NULL AND client_id IS NOT NULL GROUP BY yearmo, client_id
  UNION ALL SELECT 'yearmo_hour', hour, NULL, yearmo, NULL, NULL, sum(runs), sum(failures)
  FROM counts WHERE yearmo IS NOT NULL AND hour IS NOT NULL GROUP BY yearmo, hour
  UNION ALL SELECT 'yearmo_name', NULL, NULL, yearmo, NULL, name, sum(runs), sum(failures)
  FROM counts WHERE yearmo IS NOT NULL AND name IS NOT NULL GROUP BY yearmo, name
),
ranked AS (
  SELECT level, hour, dayofweek, yearmo, client_id, name, CAST(runs AS BIGINT) AS count_runs,
         CASE WHEN runs > 0 THEN failures / runs END AS failure_rate,
         CAST(row_number() OVER (PARTITION BY level ORDER BY CASE WHEN runs > 0 THEN failures / runs END DESC NULLS LAST,
              runs DESC, hour, dayofweek, yearmo, client_id, name) AS INTEGER) AS rank
  FROM lv WHERE runs >= 10
)
SELECT level, rank, hour, dayofweek, yearmo, client_id, name, count_runs, failure_rate FROM ranked WHERE rank <= 30
"""


def event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master rows per report level and status (long form)."""
    master = master_rows(spark, tables_dir).where(F.col("event_name").isNotNull())
    counts = L.status_counts(master, ["event_name", *REPORT_GRAIN])
    cols = L.level_columns(L.REPORT_LEVELS)
    lv = L.grouped_levels(counts, L.REPORT_LEVELS, by=["event_name"], measures=["events"])
    return lv.select("level", *cols, "event_name", "events")


EVENT_COUNTS_SQL = f"""
WITH {MASTER_CTE},
m AS (SELECT * FROM master WHERE event_name IS NOT NULL)
SELECT 'name' AS level, name, NULL::VARCHAR AS host, NULL::VARCHAR AS client_id, NULL::VARCHAR AS pipeline_signature,
       event_name, CAST(count(*) AS BIGINT) AS events FROM m WHERE name IS NOT NULL GROUP BY name, event_name
UNION ALL SELECT 'host', NULL, host, NULL, NULL, event_name, count(*) FROM m WHERE host IS NOT NULL GROUP BY host, event_name
UNION ALL SELECT 'host_client_id', NULL, host, client_id, NULL, event_name, count(*) FROM m
  WHERE host IS NOT NULL AND client_id IS NOT NULL GROUP BY host, client_id, event_name
UNION ALL SELECT 'client_id', NULL, NULL, client_id, NULL, event_name, count(*) FROM m
  WHERE client_id IS NOT NULL GROUP BY client_id, event_name
UNION ALL SELECT 'pipeline_signature', NULL, NULL, NULL, pipeline_signature, event_name, count(*) FROM m
  WHERE pipeline_signature IS NOT NULL GROUP BY pipeline_signature, event_name
"""


def status_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One count column per status for each (month, hour, host); 0 where a
    status never occurs."""
    master = master_rows(spark, tables_dir).where(F.col("host").isNotNull())
    ev = F.col("event_name")
    return master.groupBy("yearmo", "hour", "host").agg(
        *[H.count_status(ev, s).alias(s.lower()) for s in H.STATUSES]
    )


STATUS_PIVOT_SQL = f"""
WITH {MASTER_CTE}
SELECT yearmo, hour, host,
       CAST(count(*) FILTER (WHERE event_name = 'PENDING') AS BIGINT) AS pending,
       CAST(count(*) FILTER (WHERE event_name = 'RUNNING') AS BIGINT) AS running,
       CAST(count(*) FILTER (WHERE event_name = 'DONE') AS BIGINT) AS done,
       CAST(count(*) FILTER (WHERE event_name = 'FAILED') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE event_name = 'DISABLED') AS BIGINT) AS disabled
FROM master WHERE host IS NOT NULL GROUP BY yearmo, hour, host
"""


def failure_rates_all_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and rates of every group at the five report levels, uncut."""
    counts = L.status_counts(master_rows(spark, tables_dir), REPORT_GRAIN)
    cols = L.level_columns(L.REPORT_LEVELS)
    lv = L.grouped_levels(counts, L.REPORT_LEVELS, measures=["runs", "failures"])
    return lv.select("level", *cols, F.col("runs").alias("count_runs"), "failures", _rate_columns())


FAILURE_RATES_ALL_GROUPS_SQL = f"""
WITH {MASTER_CTE}, {REPORT_LEVELS_CTE}
SELECT level, name, host, client_id, pipeline_signature, CAST(runs AS BIGINT) AS count_runs,
       CAST(failures AS BIGINT) AS failures, CASE WHEN runs > 0 THEN failures / runs END AS failure_rate
FROM lv
"""

CUBE_DIMENSIONS = ("name", "host", "client_id")


def failure_rate_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and rates for every subset of family, host and client,
    subtotals and grand total included."""
    counts = L.status_counts(master_rows(spark, tables_dir), CUBE_DIMENSIONS)
    subsets = {}
    n = len(CUBE_DIMENSIONS)
    for mask in range(1 << n):
        cols = tuple(c for i, c in enumerate(CUBE_DIMENSIONS) if mask >> (n - 1 - i) & 1)
        subsets[",".join(cols)] = cols
    lv = L.grouped_levels(counts, subsets, measures=["runs", "failures"])
    return lv.select(
        F.col("level").alias("dims"), *CUBE_DIMENSIONS, F.col("runs").alias("count_runs"), "failures", _rate_columns()
    )


FAILURE_RATE_CUBE_SQL = f"""
WITH {MASTER_CTE},
c AS (
  SELECT name, host, client_id, count(*) FILTER (WHERE event_name = 'RUNNING') AS runs,
         count(*) FILTER (WHERE event_name = 'FAILED') AS failures,
         GROUPING(name) AS gn, GROUPING(host) AS gh, GROUPING(client_id) AS gc
  FROM master GROUP BY CUBE (name, host, client_id)
)
SELECT concat_ws(',', CASE WHEN gn = 0 THEN 'name' END, CASE WHEN gh = 0 THEN 'host' END,
                 CASE WHEN gc = 0 THEN 'client_id' END) AS dims,
       name, host, client_id, CAST(runs AS BIGINT) AS count_runs, CAST(failures AS BIGINT) AS failures,
       CASE WHEN runs > 0 THEN failures / runs END AS failure_rate
FROM c
WHERE (gn = 1 OR name IS NOT NULL) AND (gh = 1 OR host IS NOT NULL) AND (gc = 1 OR client_id IS NOT NULL)
"""


def host_hour_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure rate of each host by hour of day."""
    master = master_rows(spark, tables_dir).where(F.col("host").isNotNull())
    counts = L.status_counts(master, ["host", "hour"])
    return counts.select("host", "hour", F.col("runs").alias("count_runs"), "failures", _rate_columns())


HOST_HOUR_RATES_SQL = f"""
WITH {MASTER_CTE}
SELECT host, hour, CAST(count(*) FILTER (WHERE event_name = 'RUNNING') AS BIGINT) AS count_runs,
       CAST(count(*) FILTER (WHERE event_name = 'FAILED') AS BIGINT) AS failures,
       CASE WHEN count(*) FILTER (WHERE event_name = 'RUNNING') > 0
            THEN count(*) FILTER (WHERE event_name = 'FAILED') / count(*) FILTER (WHERE event_name = 'RUNNING') END
         AS failure_rate
FROM master WHERE host IS NOT NULL GROUP BY host, hour
"""


def top_hosts_per_client(spark: SparkSession, tables_dir: str, k: int = 3, min_runs: int = 10) -> DataFrame:
    """For each client, the k hosts with the highest failure rate."""
    master = master_rows(spark, tables_dir).where(F.col("host").isNotNull() & F.col("client_id").isNotNull())
    rates = L.with_rate(L.status_counts(master, ["client_id", "host"]))
    ranked = L.top_k(rates, ["client_id"], ["host"], k=k, min_runs=min_runs)
    return ranked.select("client_id", "rank", "host", F.col("runs").alias("count_runs"), "failure_rate")


TOP_HOSTS_PER_CLIENT_SQL = f"""
WITH {MASTER_CTE},
g AS (
  SELECT client_id, host, count(*) FILTER (WHERE event_name = 'RUNNING') AS runs,
         count(*) FILTER (WHERE event_name = 'FAILED') AS failures
  FROM master WHERE host IS NOT NULL AND client_id IS NOT NULL GROUP BY client_id, host
),
r AS (
  SELECT client_id, host, CAST(runs AS BIGINT) AS count_runs, CASE WHEN runs > 0 THEN failures / runs END AS failure_rate,
         CAST(row_number() OVER (PARTITION BY client_id ORDER BY CASE WHEN runs > 0 THEN failures / runs END DESC NULLS LAST,
              runs DESC, host) AS INTEGER) AS rank
  FROM g WHERE runs >= 10
)
SELECT client_id, rank, host, count_runs, failure_rate FROM r WHERE rank <= 3
"""

# ---------------------------------------------------------------------------
# Window comparisons


def _latest_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the day after the latest event, the as_of of the last full
    reporting window of the history."""
    ev = S.read_table(spark, tables_dir, "task_events")
    return ev.agg(F.date_add(F.max("ts").cast("date"), 1).alias("as_of"))


def _two_windows(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """Rows (period, date_start, date_end) for the current and previous window."""
    if as_of is None:
        base = _latest_as_of(spark, tables_dir)
    else:
        base = spark.createDataFrame([(str(as_of),)], "as_of STRING").select(F.col("as_of").cast("date").alias("as_of"))
    cur = base.select(F.lit("current").alias("period"), H.window_start(F.col("as_of")).alias("date_start"), H.window_end(F.col("as_of")).alias("date_end"))
    prev = base.select(
        F.lit("previous").alias("period"),
        H.window_start(F.add_months("as_of", -3)).alias("date_start"),
        H.window_end(F.add_months("as_of", -3)).alias("date_end"),
    )
    return cur.unionByName(prev)


def _name_counts_by_period(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    windows = _two_windows(spark, tables_dir, as_of)
    master = master_rows(spark, tables_dir, *windows.agg(F.min("date_start"), F.max("date_end")).first())
    ts = F.col("ts")
    day = ts.cast("date")
    daily = (
        master.withColumn("day", day)
        .withColumn("is_midnight", ts == day.cast("timestamp_ntz"))
        .groupBy("day", "is_midnight", "name")
        .agg(
            H.count_status(F.col("event_name"), "RUNNING").alias("runs"),
            H.count_status(F.col("event_name"), "FAILED").alias("failures"),
            F.min(F.when(_is("FAILED"), ts)).alias("first_failure_ts"),
        )
    )
    inside = H.day_window_contains(F.col("day"), F.col("is_midnight"), F.col("date_start"), F.col("date_end"))
    return (
        daily.join(F.broadcast(windows), inside, "inner")
        .groupBy("name", "period")
        .agg(F.sum("runs").alias("runs"), F.sum("failures").alias("failures"), F.min("first_failure_ts").alias("first_failure_ts"))
    )


def quarter_over_quarter_rates(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each family's failure rate in the reporting window of `as_of` against
    the window before it. Default as_of: the day after the latest event."""
    p = _name_counts_by_period(spark, tables_dir, as_of)
    g = p.groupBy("name").agg(
        F.coalesce(F.sum(F.when(F.col("period") == "previous", F.col("runs"))), F.lit(0)).cast("bigint").alias("runs_previous"),
        F.coalesce(F.sum(F.when(F.col("period") == "previous", F.col("failures"))), F.lit(0)).alias("failures_previous"),
        F.coalesce(F.sum(F.when(F.col("period") == "current", F.col("runs"))), F.lit(0)).cast("bigint").alias("runs_current"),
        F.coalesce(F.sum(F.when(F.col("period") == "current", F.col("failures"))), F.lit(0)).alias("failures_current"),
    )
    prev = H.ratio(F.col("failures_previous"), F.col("runs_previous"))
    cur = H.ratio(F.col("failures_current"), F.col("runs_current"))
    return g.select(
        "name",
        "runs_previous",
        prev.alias("rate_previous"),
        "runs_current",
        cur.alias("rate_current"),
        (cur - prev).alias("rate_change"),
    )


# The two windows for the default as_of, as a DuckDB CTE `w`.
TWO_WINDOWS_CTE = """
a AS (SELECT CAST(max(ts) AS DATE) + 1 AS as_of FROM task_events),
w AS (
  SELECT 'current' AS period, CAST(date_trunc('month', as_of) - INTERVAL 3 MONTH AS TIMESTAMP) AS s,
         CAST(date_trunc('month', as_of) - INTERVAL 1 DAY AS TIMESTAMP) AS e FROM a
  UNION ALL
  SELECT 'previous', CAST(date_trunc('month', as_of) - INTERVAL 6 MONTH AS TIMESTAMP),
         CAST(date_trunc('month', as_of) - INTERVAL 3 MONTH - INTERVAL 1 DAY AS TIMESTAMP) FROM a
),
p AS (
  SELECT m.name, w.period, count(*) FILTER (WHERE m.event_name = 'RUNNING') AS runs,
         count(*) FILTER (WHERE m.event_name = 'FAILED') AS failures,
         min(m.ts) FILTER (WHERE m.event_name = 'FAILED') AS first_failure_ts
  FROM master m JOIN w ON m.ts >= w.s AND m.ts <= w.e GROUP BY m.name, w.period
)
"""

QUARTER_OVER_QUARTER_RATES_SQL = f"""
WITH {MASTER_CTE}, {TWO_WINDOWS_CTE},
g AS (
  SELECT name,
         CAST(coalesce(sum(runs) FILTER (WHERE period = 'previous'), 0) AS BIGINT) AS runs_previous,
         coalesce(sum(failures) FILTER (WHERE period = 'previous'), 0) AS f_prev,
         CAST(coalesce(sum(runs) FILTER (WHERE period = 'current'), 0) AS BIGINT) AS runs_current,
         coalesce(sum(failures) FILTER (WHERE period = 'current'), 0) AS f_cur
  FROM p GROUP BY name
)
SELECT name, runs_previous, CASE WHEN runs_previous > 0 THEN f_prev / runs_previous END AS rate_previous,
       runs_current, CASE WHEN runs_current > 0 THEN f_cur / runs_current END AS rate_current,
       CASE WHEN runs_current > 0 THEN f_cur / runs_current END
         - CASE WHEN runs_previous > 0 THEN f_prev / runs_previous END AS rate_change
FROM g
"""


def newly_failing_tasks(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Families that failed in the current window and not at all in the one before."""
    p = _name_counts_by_period(spark, tables_dir, as_of)
    g = p.groupBy("name").agg(
        F.coalesce(F.sum(F.when(F.col("period") == "current", F.col("failures"))), F.lit(0)).cast("bigint").alias("failures_current"),
        F.coalesce(F.sum(F.when(F.col("period") == "current", F.col("runs"))), F.lit(0)).cast("bigint").alias("runs_current"),
        F.coalesce(F.sum(F.when(F.col("period") == "previous", F.col("failures"))), F.lit(0)).alias("failures_previous"),
        F.min(F.when(F.col("period") == "current", F.col("first_failure_ts"))).alias("first_failure_ts"),
    )
    return g.where((F.col("failures_current") > 0) & (F.col("failures_previous") == 0)).select(
        "name", "failures_current", "runs_current", "first_failure_ts"
    )


NEWLY_FAILING_TASKS_SQL = f"""
WITH {MASTER_CTE}, {TWO_WINDOWS_CTE},
g AS (
  SELECT name,
         CAST(coalesce(sum(failures) FILTER (WHERE period = 'current'), 0) AS BIGINT) AS failures_current,
         CAST(coalesce(sum(runs) FILTER (WHERE period = 'current'), 0) AS BIGINT) AS runs_current,
         coalesce(sum(failures) FILTER (WHERE period = 'previous'), 0) AS f_prev,
         min(first_failure_ts) FILTER (WHERE period = 'current') AS first_failure_ts
  FROM p GROUP BY name
)
SELECT name, failures_current, runs_current, first_failure_ts FROM g WHERE failures_current > 0 AND f_prev = 0
"""


def host_failure_excess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's failures beside what its mix of task families predicts, to
    tell bad hosts from hosts that merely run fragile tasks."""
    counts = master_rows(spark, tables_dir).groupBy("name", "host").agg(
        H.count_status(F.col("event_name"), "RUNNING").alias("runs"), H.count_status(F.col("event_name"), "FAILED").alias("failures")
    )
    families = counts.groupBy("name").agg(H.ratio(F.sum("failures"), F.sum("runs")).alias("rate"))
    expected = F.sum(F.col("runs") * F.coalesce("rate", F.lit(0.0)))
    hosts = counts.where(F.col("host").isNotNull()).join(families, "name").groupBy("host")
    return hosts.agg(F.sum("runs").alias("runs"), F.sum("failures").alias("failures"), expected.alias("expected_failures")).withColumn(
        "failure_ratio", H.ratio(F.col("failures"), F.col("expected_failures"))
    )


HOST_FAILURE_EXCESS_SQL = f"""
WITH {MASTER_CTE},
c AS (SELECT name, host, count(*) FILTER (WHERE event_name = 'RUNNING') AS runs,
             count(*) FILTER (WHERE event_name = 'FAILED') AS failures FROM master GROUP BY ALL),
f AS (SELECT name, CASE WHEN sum(runs) > 0 THEN sum(failures) / sum(runs) ELSE 0 END AS rate FROM c GROUP BY name),
h AS (SELECT host, CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(failures) AS BIGINT) AS failures,
             CAST(sum(runs * rate) AS DOUBLE) AS expected_failures
      FROM c JOIN f USING (name) WHERE host IS NOT NULL GROUP BY host)
SELECT *, CASE WHEN expected_failures <> 0 THEN failures / expected_failures END AS failure_ratio FROM h
"""

# ---------------------------------------------------------------------------
# Profiles and time series


def client_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active period, tasks, runs, failures and hosts of each client."""
    master = master_rows(spark, tables_dir)
    return master.groupBy("client_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct("task_id").alias("tasks"),
        F.count(F.when(_is("RUNNING"), 1)).alias("runs"),
        F.count(F.when(_is("FAILED"), 1)).alias("failures"),
        F.count_distinct("host").alias("hosts"),
    )


CLIENT_ACTIVITY_SQL = f"""
WITH {MASTER_CTE}
SELECT client_id, min(ts) AS first_ts, max(ts) AS last_ts, CAST(count(DISTINCT task_id) AS BIGINT) AS tasks,
       CAST(count(*) FILTER (WHERE event_name = 'RUNNING') AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE event_name = 'FAILED') AS BIGINT) AS failures,
       CAST(count(DISTINCT host) AS BIGINT) AS hosts
FROM master GROUP BY client_id
"""


# Size of the distinct-count sketches (log2 of their buckets): a standard error under 1%.
SKETCH_BITS = 14


def approx_distinct_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tasks per client and month from a HyperLogLog sketch, with exact
    run counts."""
    master = master_rows(spark, tables_dir)
    return master.groupBy("client_id", "yearmo").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("task_id", SKETCH_BITS)).cast("double").alias("distinct_tasks"),
        F.count(F.when(_is("RUNNING"), 1)).alias("runs"),
    )


def _daily_status(master: DataFrame, keys=()) -> DataFrame:
    return master.groupBy(*keys, F.col("ts").cast("date").alias("day")).agg(
        F.count(F.when(_is("RUNNING"), 1)).alias("runs"),
        F.count(F.when(_is("FAILED"), 1)).alias("failures"),
    )


def failure_spike_days(spark: SparkSession, tables_dir: str, baseline_days: int = 28, min_z: float = 3.0) -> DataFrame:
    """Days whose failures lie at least `min_z` standard deviations above the
    mean of the preceding `baseline_days` days (missing days count as 0).

    The series has one row per calendar day, so its single ordered window is
    bounded by the length of the history, not by the event volume.
    """
    daily = _daily_status(master_rows(spark, tables_dir)).withColumn("d", F.unix_date("day"))
    n = baseline_days
    w = Window.orderBy("d").rangeBetween(-n, -1)
    first = F.min("d").over(Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    s1 = F.coalesce(F.sum("failures").over(w), F.lit(0)).cast("double")
    s2 = F.coalesce(F.sum(F.col("failures") * F.col("failures")).over(w), F.lit(0)).cast("double")
    stats = daily.select(
        "day",
        "d",
        "failures",
        first.alias("first_d"),
        (s1 / n).alias("baseline_mean"),
        F.sqrt(F.greatest(F.lit(0.0), (s2 - s1 * s1 / n) / (n - 1))).alias("baseline_std"),
    )
    z = (F.col("failures") - F.col("baseline_mean")) / F.col("baseline_std")
    return (
        stats.where((F.col("d") - n >= F.col("first_d")) & (F.col("baseline_std") > 0))
        .withColumn("z", z)
        .where(F.col("z") >= min_z)
        .select("day", "failures", "baseline_mean", "baseline_std", "z")
    )


FAILURE_SPIKE_DAYS_SQL = f"""
WITH {MASTER_CTE},
d AS (SELECT CAST(ts AS DATE) AS day, count(*) FILTER (WHERE event_name = 'FAILED') AS failures FROM master GROUP BY 1),
cal AS (
  SELECT CAST(g AS DATE) AS day FROM generate_series((SELECT min(day) FROM d)::TIMESTAMP,
                                                     (SELECT max(day) FROM d)::TIMESTAMP, INTERVAL 1 DAY) t(g)
),
dense AS (SELECT cal.day, coalesce(d.failures, 0) AS failures, d.day IS NOT NULL AS has_rows FROM cal LEFT JOIN d USING (day)),
s AS (
  SELECT day, failures, has_rows,
         avg(failures) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline_mean,
         stddev_samp(failures) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline_std,
         day - 28 >= (SELECT min(day) FROM d) AS enough
  FROM dense
)
SELECT day, CAST(failures AS BIGINT) AS failures, baseline_mean, baseline_std,
       (failures - baseline_mean) / baseline_std AS z
FROM s WHERE has_rows AND enough AND baseline_std > 0 AND (failures - baseline_mean) / baseline_std >= 3
"""


def rolling_failure_rate(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Per family and day, runs and failures of the trailing `days` days."""
    daily = _daily_status(master_rows(spark, tables_dir), ["name"]).withColumn("d", F.unix_date("day"))
    w = Window.partitionBy("name").orderBy("d").rangeBetween(-(days - 1), 0)
    return (
        daily.select(
            "name",
            "day",
            "runs",
            "failures",
            F.sum("runs").over(w).alias("runs_7d"),
            F.sum("failures").over(w).alias("failures_7d"),
        )
        .where((F.col("runs") > 0) | (F.col("failures") > 0))
        .select("name", "day", "runs_7d", "failures_7d", H.ratio(F.col("failures_7d"), F.col("runs_7d")).alias("rate_7d"))
    )


ROLLING_FAILURE_RATE_SQL = f"""
WITH {MASTER_CTE},
d AS (
  SELECT name, CAST(ts AS DATE) AS day, count(*) FILTER (WHERE event_name = 'RUNNING') AS runs,
         count(*) FILTER (WHERE event_name = 'FAILED') AS failures
  FROM master GROUP BY 1, 2
),
r AS (
  SELECT a.name, a.day, a.runs, a.failures, sum(b.runs) AS runs_7d, sum(b.failures) AS failures_7d
  FROM d a JOIN d b ON a.name = b.name AND b.day BETWEEN a.day - 6 AND a.day
  GROUP BY a.name, a.day, a.runs, a.failures
)
SELECT name, day, CAST(runs_7d AS BIGINT) AS runs_7d, CAST(failures_7d AS BIGINT) AS failures_7d,
       CASE WHEN runs_7d > 0 THEN failures_7d / runs_7d END AS rate_7d
FROM r WHERE runs > 0 OR failures > 0
"""


def failure_rate_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rate per family with the change from the calendar month before."""
    master = master_rows(spark, tables_dir)
    m = L.status_counts(master, ["name", "yearmo"]).withColumn("rate", H.ratio(F.col("failures"), F.col("runs")))
    prev_month = F.date_format(F.add_months(F.to_date(F.concat(F.col("yearmo"), F.lit("-01"))), -1), "yyyy-MM")
    prev = m.select("name", F.col("yearmo").alias("prev_yearmo"), F.col("rate").alias("prev_rate"))
    return (
        m.withColumn("prev_yearmo", prev_month)
        .join(prev, ["name", "prev_yearmo"], "left")
        .select("name", "yearmo", "runs", "failures", "rate", "prev_rate", (F.col("rate") - F.col("prev_rate")).alias("rate_change"))
    )


FAILURE_RATE_MONTH_OVER_MONTH_SQL = f"""
WITH {MASTER_CTE},
m AS (
  SELECT name, yearmo, count(*) FILTER (WHERE event_name = 'RUNNING') AS runs,
         count(*) FILTER (WHERE event_name = 'FAILED') AS failures
  FROM master GROUP BY name, yearmo
),
r AS (SELECT *, CASE WHEN runs > 0 THEN failures / runs END AS rate,
             strftime(CAST(yearmo || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AS prev_yearmo FROM m)
SELECT a.name, a.yearmo, CAST(a.runs AS BIGINT) AS runs, CAST(a.failures AS BIGINT) AS failures, a.rate,
       b.rate AS prev_rate, a.rate - b.rate AS rate_change
FROM r a LEFT JOIN r b ON a.name = b.name AND b.yearmo = a.prev_yearmo
"""


def failure_rate_changepoints(
    spark: SparkSession, tables_dir: str, days: int = 14, min_runs: int = 20, min_shift: float = 0.2
) -> DataFrame:
    """Days where a family's failure rate moves to a new level and stays.

    For each family and day d with runs, the rate over the `days` days before
    d is compared with the rate over d and the `days - 1` days after it; both
    sides need `min_runs` runs. A day is a change point when the shift is at
    least `min_shift` and is the largest shift within `days` days either side.
    The windows run over the per-day table of each family, whose size is
    bounded by the calendar.
    """
    daily = _daily_status(master_rows(spark, tables_dir), ["name"]).withColumn("d", F.unix_date("day"))
    order = Window.partitionBy("name").orderBy("d")
    before = order.rangeBetween(-days, -1)
    after = order.rangeBetween(0, days - 1)
    sides = daily.select(
        "name",
        "day",
        "d",
        F.sum("runs").over(before).alias("runs_before"),
        F.sum("failures").over(before).alias("failures_before"),
        F.sum("runs").over(after).alias("runs_after"),
        F.sum("failures").over(after).alias("failures_after"),
    ).where((F.col("runs_before") >= min_runs) & (F.col("runs_after") >= min_runs))
    rb = H.ratio(F.col("failures_before"), F.col("runs_before"))
    ra = H.ratio(F.col("failures_after"), F.col("runs_after"))
    shifted = sides.select("name", "day", "d", rb.alias("rate_before"), ra.alias("rate_after"), (ra - rb).alias("shift"))
    near = Window.partitionBy("name").orderBy("d").rangeBetween(-days, days)
    return (
        shifted.withColumn("_peak", F.max(F.abs("shift")).over(near))
        .where((F.abs("shift") >= min_shift) & (F.abs("shift") == F.col("_peak")))
        .select("name", "day", "rate_before", "rate_after", "shift")
    )
