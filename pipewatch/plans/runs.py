"""Run lifecycle and event-sequence analytics over the raw task history.

These jobs read `task_events` directly (one row per event id), without the
report filters. Anything ordered per task, host or family goes through the
bucketed running aggregates of `operators.sequence`, and anything per group
through partial aggregates, so hot tasks and hosts stay spread over the
cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipewatch.operators import history as OH
from pipewatch.operators import quantiles as QT
from pipewatch.operators import runs as RU
from pipewatch.operators import sequence as Q
from pipewatch.session import storage_root
from pipewatch.sources import tables as S


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OH.unique_events(S.read_table(spark, tables_dir, "task_events"))


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RU.pair_runs(_events(spark, tables_dir))


# DuckDB CTEs: unique events `ev` and paired runs `runs`.
RUNS_CTE = """
ev AS (SELECT DISTINCT id, task_id, event_name, ts FROM task_events),
rel AS (
  SELECT *, sum(CASE WHEN event_name = 'RUNNING' THEN 1 ELSE 0 END)
              OVER (PARTITION BY task_id ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS seg
  FROM ev WHERE task_id IS NOT NULL AND event_name IN ('RUNNING', 'DONE', 'FAILED')
),
term AS (
  SELECT task_id, seg, id, ts, event_name,
         row_number() OVER (PARTITION BY task_id, seg ORDER BY ts, id) AS k
  FROM rel WHERE seg >= 1 AND event_name <> 'RUNNING'
),
runs AS (
  SELECT r.id AS run_event_id, r.task_id, r.ts AS start_ts, t.ts AS end_ts, t.event_name AS outcome,
         (epoch_us(t.ts) - epoch_us(r.ts)) / 1000000.0 AS duration_seconds
  FROM rel r LEFT JOIN term t ON t.task_id = r.task_id AND t.seg = r.seg AND t.k = 1
  WHERE r.event_name = 'RUNNING'
)
"""


def run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run with its outcome and duration (null end for open runs)."""
    return RU.with_duration(_runs(spark, tables_dir)).select(
        "run_event_id", "task_id", "start_ts", "end_ts", "outcome", "duration_seconds"
    )


RUN_DURATIONS_SQL = f"WITH {RUNS_CTE} SELECT run_event_id, task_id, start_ts, end_ts, outcome, duration_seconds FROM runs"


def _known_ended_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RU.ended_runs_of_known_tasks(_runs(spark, tables_dir), S.read_table(spark, tables_dir, "tasks"))


def run_duration_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 run duration per family (sketch rank
    error at most runs / accuracy), with exact run counts."""
    runs = _known_ended_runs(spark, tables_dir)
    return runs.groupBy("name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select("name", "runs", *[F.col("_q")[i].alias(c) for i, c in enumerate(("p50", "p90", "p99"))])


def long_running_outliers(spark: SparkSession, tables_dir: str, q: float = 0.99, min_runs: int = 100) -> DataFrame:
    """Runs slower than the exact nearest-rank p99 of their family
    (families with at least `min_runs` ended runs)."""
    storage_root(spark)
    # Saved, since the quantile looks at the runs several times.
    runs = _known_ended_runs(spark, tables_dir).select("run_event_id", "task_id", "name", "duration_seconds").checkpoint()
    p99 = QT.nearest_rank(runs, ["name"], "duration_seconds", q, min_count=min_runs, out="p99_seconds")
    return (
        runs.join(p99.select("name", "p99_seconds"), "name")
        .where(F.col("duration_seconds") > F.col("p99_seconds"))
        .select("run_event_id", "task_id", "name", "duration_seconds", "p99_seconds")
    )


LONG_RUNNING_OUTLIERS_SQL = f"""
WITH {RUNS_CTE},
k AS (SELECT r.*, t.name FROM runs r JOIN tasks t ON t.id = r.task_id WHERE r.end_ts IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY duration_seconds) AS i,
             count(*) OVER (PARTITION BY name) AS n FROM k),
p AS (SELECT name, duration_seconds AS p99_seconds FROM o WHERE n >= 100 AND i = ceil(n * 0.99 - 1e-9))
SELECT k.run_event_id, k.task_id, k.name, k.duration_seconds, p.p99_seconds
FROM k JOIN p USING (name) WHERE k.duration_seconds > p.p99_seconds
"""


def stuck_runs(spark: SparkSession, tables_dir: str, as_of=None, min_hours: float = 6.0) -> DataFrame:
    """Runs still open at `as_of` (default: the latest event time) that
    started at least `min_hours` before it."""
    events = S.read_table(spark, tables_dir, "task_events")
    if as_of is None:
        ref = events.agg(F.max("ts").alias("as_of"))
    else:
        ref = spark.createDataFrame([(str(as_of),)], "as_of STRING").select(F.col("as_of").cast("timestamp_ntz").alias("as_of"))
    runs = _runs(spark, tables_dir)
    tasks = S.read_table(spark, tables_dir, "tasks").select(F.col("id").alias("task_id"), "name", "host")
    limit = F.col("as_of") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(min_hours * 3600.0))
    open_at = (F.col("end_ts").isNull() | (F.col("end_ts") > F.col("as_of"))) & (F.col("start_ts") <= limit)
    return (
        runs.join(F.broadcast(ref), open_at, "inner")
        .join(tasks, "task_id", "left")
        .select("run_event_id", "task_id", "name", "host", "start_ts", RU.hours_between("start_ts", "as_of").alias("hours_open"))
    )


STUCK_RUNS_SQL = f"""
WITH {RUNS_CTE}, a AS (SELECT max(ts) AS as_of FROM task_events)
SELECT r.run_event_id, r.task_id, t.name, t.host, r.start_ts,
       (epoch_us(a.as_of) - epoch_us(r.start_ts)) / 3600000000.0 AS hours_open
FROM runs r CROSS JOIN a LEFT JOIN tasks t ON t.id = r.task_id
WHERE (r.end_ts IS NULL OR r.end_ts > a.as_of) AND r.start_ts <= a.as_of - INTERVAL 6 HOUR
"""


def longest_failure_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family, the longest run of consecutive failed runs (by start time)."""
    runs = _known_ended_runs(spark, tables_dir).select(
        "name", "run_event_id", "start_ts", F.lit(1).alias("one"), F.when(F.col("outcome") == "FAILED", 1).otherwise(0).alias("failed")
    )
    numbered = Q.running(
        runs, ["name"], ["start_ts", "run_event_id"], Q.hour_bucket("start_ts"), {"i": ("sum", "one"), "j": ("sum", "failed")}
    )
    pos = F.struct("start_ts", "run_event_id")
    streaks = (
        numbered.where(F.col("failed") == 1)
        .groupBy("name", (F.col("i") - F.col("j")).alias("island"))
        .agg(F.count(F.lit(1)).alias("len"), F.min(pos).alias("first"), F.max(pos).alias("last"))
    )
    best = streaks.groupBy("name").agg(F.min(F.struct((-F.col("len")).alias("neg"), "first", "last")).alias("b"))
    return best.select(
        "name",
        (-F.col("b.neg")).alias("longest_streak"),
        F.col("b.first.start_ts").alias("streak_start"),
        F.col("b.last.start_ts").alias("streak_end"),
    )


LONGEST_FAILURE_STREAK_SQL = f"""
WITH {RUNS_CTE},
k AS (SELECT r.*, t.name FROM runs r JOIN tasks t ON t.id = r.task_id WHERE r.end_ts IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY start_ts, run_event_id) AS i,
             row_number() OVER (PARTITION BY name, outcome = 'FAILED' ORDER BY start_ts, run_event_id) AS j FROM k),
s AS (SELECT name, i - j AS grp, count(*) AS len, min(i) AS first_i, arg_min(start_ts, i) AS ss, arg_max(start_ts, i) AS se
      FROM o WHERE outcome = 'FAILED' GROUP BY name, i - j),
b AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY len DESC, first_i) AS rk FROM s)
SELECT name, CAST(len AS BIGINT) AS longest_streak, ss AS streak_start, se AS streak_end FROM b WHERE rk = 1
"""


def peak_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak number of runs of a host occupying one instant, per host and day.

    A run occupies all instants from its start to the last microsecond before
    its end. A sweep over +1 (start) and -1 (last instant) marks gives the level
    after every start. What is left open at the end of a day is carried into the
    next one, and holds for all days without marks.
    """
    runs = _known_ended_runs(spark, tables_dir).where(F.col("host").isNotNull() & (F.col("end_ts") > F.col("start_ts")))
    last = F.col("end_ts") - F.expr("INTERVAL '0.000001' SECOND")
    mark = lambda t, delta: F.struct(t.alias("t"), F.lit(delta).alias("delta"))
    marks = runs.select("host", "run_event_id", F.inline(F.array(mark(F.col("start_ts"), 1), mark(last, -1))))
    marks = marks.withColumn("is_end", F.col("delta") < 0)
    level = Q.running(marks, ["host"], ["t", "is_end", "run_event_id"], Q.hour_bucket("t"), {"level": ("sum", "delta")})
    days = level.groupBy("host", F.col("t").cast("date").alias("day")).agg(
        F.max(F.when(~F.col("is_end"), F.col("level"))).alias("top"), F.sum("delta").alias("net")
    )
    by_day = Window.partitionBy("host").orderBy("day")
    left_open = F.sum("net").over(by_day)
    days = days.select("host", "day", "top", left_open.alias("after"), (left_open - F.col("net")).alias("before"), F.lead("day").over(by_day).alias("next"))
    busy = days.select("host", "day", F.greatest("top", "before").alias("peak"))
    between = days.where((F.col("after") > 0) & (F.datediff("next", "day") > 1)).select(
        "host", F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next", 1))).alias("day"), F.col("after").alias("peak")
    )
    return busy.unionByName(between)


PEAK_CONCURRENCY_SQL = f"""
WITH {RUNS_CTE},
k AS (SELECT r.run_event_id, r.start_ts, r.end_ts, t.host FROM runs r JOIN tasks t ON t.id = r.task_id
      WHERE r.end_ts IS NOT NULL AND t.host IS NOT NULL AND r.end_ts > r.start_ts),
sweep AS (SELECT host, start_ts AS t, 1 AS delta, run_event_id FROM k
          UNION ALL SELECT host, end_ts, -1, run_event_id FROM k),
lvl AS (SELECT host, t, delta,
               sum(delta) OVER (PARTITION BY host ORDER BY t, delta, run_event_id ROWS UNBOUNDED PRECEDING) AS level
        FROM sweep),
p1 AS (SELECT host, CAST(t AS DATE) AS day, max(level) AS peak FROM lvl WHERE delta = 1 GROUP BY ALL),
days AS (SELECT host, CAST(g.d AS DATE) AS day
         FROM k, generate_series(date_trunc('day', k.start_ts), k.end_ts, INTERVAL 1 DAY) g(d)
         WHERE g.d >= k.start_ts AND g.d < k.end_ts),
p2 AS (SELECT host, day, count(*) AS peak FROM days GROUP BY ALL)
SELECT host, day, CAST(max(peak) AS BIGINT) AS peak FROM (SELECT * FROM p1 UNION ALL SELECT * FROM p2) GROUP BY ALL
"""


def mean_time_to_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family: failures, how many a later DONE of the same task recovers,
    and the mean hours to that DONE.

    With DONE events numbered per task in (ts, id) order, a failure's
    recovery is the DONE numbered one more than the DONEs before it, so each
    DONE and the failures it recovers form one group of a partial aggregate.
    """
    ev = _events(spark, tables_dir).where(F.col("task_id").isNotNull() & F.col("event_name").isin("DONE", "FAILED"))
    ev = ev.withColumn("is_done", F.when(F.col("event_name") == "DONE", 1).otherwise(0))
    numbered = Q.running(ev, ["task_id"], ["ts", "id"], Q.hour_bucket("ts"), {"dones": ("sum", "is_done")})
    grp = F.when(F.col("is_done") == 1, F.col("dones")).otherwise(F.col("dones") + 1)
    us = RU.micros("ts").cast("decimal(38,0)")
    groups = numbered.groupBy("task_id", grp.alias("g")).agg(
        F.max(F.when(F.col("is_done") == 1, us)).alias("done_us"),
        F.count(F.when(F.col("is_done") == 0, 1)).alias("n_failed"),
        F.sum(F.when(F.col("is_done") == 0, us)).alias("failed_us"),
    )
    tasks = S.read_table(spark, tables_dir, "tasks").select(F.col("id").alias("task_id"), "name")
    recovered = F.col("done_us").isNotNull()
    per_name = (
        groups.where(F.col("n_failed") > 0)
        .join(tasks, "task_id")
        .groupBy("name")
        .agg(
            F.sum("n_failed").alias("failures"),
            F.sum(F.when(recovered, F.col("n_failed"))).alias("recovered"),
            F.sum(F.when(recovered, F.col("done_us") * F.col("n_failed") - F.col("failed_us"))).alias("wait_us"),
        )
    )
    rec = F.coalesce(F.col("recovered"), F.lit(0)).cast("bigint")
    return per_name.select(
        "name",
        F.col("failures").cast("bigint").alias("failures"),
        rec.alias("recovered"),
        (F.col("failures") - rec).cast("bigint").alias("unrecovered"),
        F.when(rec > 0, F.col("wait_us").cast("double") / rec / F.lit(3_600_000_000.0)).alias("mean_hours_to_recovery"),
    )


MEAN_TIME_TO_RECOVERY_SQL = """
WITH ev AS (SELECT DISTINCT id, task_id, event_name, ts FROM task_events),
x AS (
  SELECT *, min(CASE WHEN event_name = 'DONE' THEN ts END)
              OVER (PARTITION BY task_id ORDER BY ts, id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS dts
  FROM ev WHERE task_id IS NOT NULL
),
f AS (SELECT t.name, x.ts, x.dts FROM x JOIN tasks t ON t.id = x.task_id WHERE x.event_name = 'FAILED')
SELECT name, CAST(count(*) AS BIGINT) AS failures, CAST(count(dts) AS BIGINT) AS recovered,
       CAST(count(*) - count(dts) AS BIGINT) AS unrecovered,
       avg((epoch_us(dts) - epoch_us(ts)) / 3600000000.0) AS mean_hours_to_recovery
FROM f GROUP BY name
"""


def flaky_task_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family: tasks that ran, tasks that failed and later succeeded."""
    ev = _events(spark, tables_dir).where(F.col("task_id").isNotNull())
    pos = F.struct("ts", "id")
    per_task = ev.groupBy("task_id").agg(
        F.max(F.col("event_name") == "RUNNING").alias("ran"),
        F.min(F.when(F.col("event_name") == "FAILED", pos)).alias("first_failed"),
        F.max(F.when(F.col("event_name") == "DONE", pos)).alias("last_done"),
    )
    tasks = S.read_table(spark, tables_dir, "tasks").select(F.col("id").alias("task_id"), "name")
    retried = F.coalesce(F.col("first_failed") < F.col("last_done"), F.lit(False))
    g = per_task.join(tasks, "task_id").groupBy("name").agg(
        F.count(F.when(F.col("ran"), 1)).alias("tasks_run"),
        F.count(F.when(retried, 1)).alias("tasks_retried_ok"),
    )
    return g.where(F.col("tasks_run") > 0).select(
        "name", "tasks_run", "tasks_retried_ok", (F.col("tasks_retried_ok") / F.col("tasks_run")).alias("flaky_share")
    )


FLAKY_TASK_FAMILIES_SQL = """
WITH ev AS (SELECT DISTINCT id, task_id, event_name, ts FROM task_events WHERE task_id IS NOT NULL),
x AS (
  SELECT *, max(CASE WHEN event_name = 'DONE' THEN 1 ELSE 0 END)
              OVER (PARTITION BY task_id ORDER BY ts, id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_done
  FROM ev
),
pt AS (SELECT task_id, bool_or(event_name = 'RUNNING') AS ran,
              coalesce(bool_or(event_name = 'FAILED' AND later_done = 1), false) AS ok
       FROM x GROUP BY task_id),
g AS (SELECT t.name, count(*) FILTER (WHERE ran) AS tasks_run, count(*) FILTER (WHERE ok) AS tasks_retried_ok
      FROM pt JOIN tasks t ON t.id = pt.task_id GROUP BY t.name)
SELECT name, CAST(tasks_run AS BIGINT) AS tasks_run, CAST(tasks_retried_ok AS BIGINT) AS tasks_retried_ok,
       tasks_retried_ok / tasks_run AS flaky_share
FROM g WHERE tasks_run > 0
"""


def task_attempt_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each task's first and last event, events, runs, failures and last status."""
    ev = _events(spark, tables_dir).where(F.col("task_id").isNotNull())
    return ev.groupBy("task_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event_name") == "RUNNING", 1)).alias("runs"),
        F.count(F.when(F.col("event_name") == "FAILED", 1)).alias("failures"),
        F.max_by("event_name", F.struct("ts", "id")).alias("final_status"),
    )


TASK_ATTEMPT_SUMMARY_SQL = """
WITH ev AS (SELECT DISTINCT id, task_id, event_name, ts FROM task_events WHERE task_id IS NOT NULL),
x AS (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY ts DESC, id DESC) AS rk FROM ev)
SELECT task_id, min(ts) AS first_ts, max(ts) AS last_ts, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE event_name = 'RUNNING') AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE event_name = 'FAILED') AS BIGINT) AS failures,
       max(CASE WHEN rk = 1 THEN event_name END) AS final_status
FROM x GROUP BY task_id
"""


def daily_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, runs, failures and distinct tasks per calendar day."""
    ev = _events(spark, tables_dir)
    return ev.groupBy(F.col("ts").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event_name") == "RUNNING", 1)).alias("runs"),
        F.count(F.when(F.col("event_name") == "FAILED", 1)).alias("failures"),
        F.count_distinct("task_id").alias("tasks"),
    )


DAILY_RUN_COUNTS_SQL = """
WITH ev AS (SELECT DISTINCT id, task_id, event_name, ts FROM task_events)
SELECT CAST(ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE event_name = 'RUNNING') AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE event_name = 'FAILED') AS BIGINT) AS failures,
       CAST(count(DISTINCT task_id) AS BIGINT) AS tasks
FROM ev GROUP BY 1
"""


def orphan_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task ids with events but no task record (null as one id)."""
    ev = _events(spark, tables_dir)
    tasks = S.read_table(spark, tables_dir, "tasks").select(F.col("id").alias("task_id"))
    return ev.join(tasks, "task_id", "left_anti").groupBy("task_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event_name") == "FAILED", 1)).alias("failures"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


ORPHAN_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT id, task_id, event_name, ts FROM task_events)
SELECT task_id, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE event_name = 'FAILED') AS BIGINT) AS failures, min(ts) AS first_ts, max(ts) AS last_ts
FROM ev WHERE NOT EXISTS (SELECT 1 FROM tasks t WHERE t.id = ev.task_id) GROUP BY task_id
"""


def repeated_event_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids stored more than once, and whether the copies agree."""
    ev = S.read_table(spark, tables_dir, "task_events")
    return (
        ev.groupBy("id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(F.struct("task_id", "event_name", "ts")).alias("_v"))
        .where(F.col("copies") > 1)
        .select("id", "copies", (F.col("_v") == 1).alias("identical"))
    )


REPEATED_EVENT_ROWS_SQL = """
SELECT id, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT {'a': task_id, 'b': event_name, 'c': ts}) = 1 AS identical
FROM task_events GROUP BY id HAVING count(*) > 1
"""


def late_events(spark: SparkSession, tables_dir: str, hours: float = 1.0) -> DataFrame:
    """Events whose ts lies more than `hours` before the latest ts of any
    event with a smaller id (ids are in arrival order)."""
    ev = _events(spark, tables_dir)
    prior = Q.running(ev, [], ["id"], Q.range_bucket("id"), {"max_prior_ts": ("max", "ts")}, inclusive=False, levels=2)
    late_by = RU.hours_between("ts", "max_prior_ts")
    return prior.where(late_by > F.lit(hours)).select(
        "id", "task_id", "event_name", "ts", "max_prior_ts", late_by.alias("lateness_hours")
    )


LATE_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT id, task_id, event_name, ts FROM task_events),
x AS (SELECT *, max(ts) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts FROM ev)
SELECT id, task_id, event_name, ts, max_prior_ts, (epoch_us(max_prior_ts) - epoch_us(ts)) / 3600000000.0 AS lateness_hours
FROM x WHERE ts < max_prior_ts - INTERVAL 1 HOUR
"""


def host_busy_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each host's activity split at idle gaps longer than `gap_minutes`."""
    ev = _events(spark, tables_dir)
    tasks = S.read_table(spark, tables_dir, "tasks").select(F.col("id").alias("task_id"), "host").where(F.col("host").isNotNull())
    e = ev.join(tasks, "task_id").select("host", "id", "task_id", "ts")
    prev = Q.running(e, ["host"], ["ts", "id"], Q.hour_bucket("ts"), {"prev_ts": ("max", "ts")}, inclusive=False)
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    starts = prev.withColumn("start", F.when(F.col("prev_ts").isNull() | (F.col("ts") > F.col("prev_ts") + gap), F.col("ts")))
    sess = Q.running(starts, ["host"], ["ts", "id"], Q.hour_bucket("ts"), {"session_start": ("max", "start")})
    return sess.groupBy("host", "session_start").agg(
        F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("events"), F.count_distinct("task_id").alias("tasks")
    )


HOST_BUSY_SESSIONS_SQL = """
WITH ev AS (SELECT DISTINCT id, task_id, event_name, ts FROM task_events),
e AS (SELECT ev.id, ev.task_id, ev.ts, t.host FROM ev JOIN tasks t ON t.id = ev.task_id WHERE t.host IS NOT NULL),
g AS (SELECT *, lag(ts) OVER (PARTITION BY host ORDER BY ts, id) AS prev FROM e),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY host ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT host, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT task_id) AS BIGINT) AS tasks
FROM s GROUP BY host, sid
"""

def queue_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long tasks wait between being queued and first running, per host and
    hour of day. Waits are exact nearest-rank quantiles."""
    storage_root(spark)
    ev = _events(spark, tables_dir).select("task_id", "event_name", "ts")
    queued = ev.where(F.col("event_name") == "PENDING").groupBy("task_id").agg(F.min("ts").alias("queued"))
    tasks = S.read_table(spark, tables_dir, "tasks").where(F.col("host").isNotNull()).select(F.col("id").alias("task_id"), "host")
    # Saved, so that the join with a task that runs all day can be split.
    known = queued.join(tasks, "task_id").checkpoint()
    runs = ev.where(F.col("event_name") == "RUNNING").join(known, "task_id").where(F.col("ts") >= F.col("queued"))
    started = runs.groupBy("task_id").agg(F.min("ts").alias("started"))
    waits = known.join(started, "task_id", "left").select(
        "host", F.hour("queued").alias("hour"), RU.seconds_between("queued", "started").alias("wait")
    ).checkpoint()
    keys = ["host", "hour"]
    out = waits.groupBy(*keys).agg(F.count(F.lit(1)).alias("tasks"), F.count_if(F.col("wait").isNull()).alias("never_started"))
    for q, name in ((0.5, "wait_p50_seconds"), (0.95, "wait_p95_seconds")):
        out = out.join(QT.nearest_rank(waits, keys, "wait", q, out=name).drop("n"), keys, "left")
    return out


QUEUE_WAITS_SQL = """
WITH ev AS (SELECT DISTINCT id, task_id, event_name, ts FROM task_events),
q AS (SELECT e.task_id, t.host, min(e.ts) AS queued FROM ev e JOIN tasks t ON t.id = e.task_id
      WHERE e.event_name = 'PENDING' AND t.host IS NOT NULL GROUP BY ALL),
s AS (SELECT q.task_id, min(e.ts) AS started FROM q JOIN ev e ON e.task_id = q.task_id
      WHERE e.event_name = 'RUNNING' AND e.ts >= q.queued GROUP BY q.task_id),
w AS (SELECT q.host, CAST(hour(q.queued) AS INTEGER) AS hour, (epoch_us(s.started) - epoch_us(q.queued)) / 1000000.0 AS wait
      FROM q LEFT JOIN s USING (task_id))
SELECT host, hour, CAST(count(*) AS BIGINT) AS tasks, CAST(count(*) - count(wait) AS BIGINT) AS never_started,
       quantile_disc(wait, 0.5) AS wait_p50_seconds, quantile_disc(wait, 0.95) AS wait_p95_seconds
FROM w GROUP BY host, hour
"""

SURVIVAL_MINUTES = (1, 5, 15, 30, 60, 120, 360, 720, 1440)


def run_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family, the share of runs that go on for longer than some minutes.

    A run without an outcome counts as going on until its task starts again, or
    until the latest event, and leaves the reckoning then (the Kaplan-Meier
    estimate). Runs are first counted by exact duration. The runs still at risk
    at each duration follow from a running sum in buckets, so a family with most
    of the runs is not sorted in one task.
    """
    storage_root(spark)
    events = S.read_table(spark, tables_dir, "task_events")
    runs = RU.numbered_runs(OH.unique_events(events)).select("task_id", "segment", "start_ts", "end_ts").checkpoint()
    latest = events.agg(F.max("ts")).first()[0]
    following = runs.select("task_id", (F.col("segment") - 1).alias("segment"), F.col("start_ts").alias("next_ts"))
    seen = runs.where("end_ts is null").join(following, ["task_id", "segment"], "left").withColumn("until_ts", F.coalesce("next_ts", F.lit(latest)))
    length = lambda end: (RU.micros(end) - RU.micros("start_ts")).alias("length")
    observed = runs.where("end_ts is not null").select("task_id", length("end_ts"), F.lit(1).alias("ended")).unionByName(
        seen.select("task_id", length("until_ts"), F.lit(0).alias("ended"))
    )
    names = S.read_table(spark, tables_dir, "tasks").select(F.col("id").alias("task_id"), "name")
    counts = observed.join(names, "task_id").groupBy("name", "length").agg(F.count("*").alias("n"), F.sum("ended").alias("ended")).checkpoint()
    totals = counts.groupBy("name").agg(F.sum("n").alias("runs"), (F.sum("n") - F.sum("ended")).alias("open_runs"))

    before = Q.running(counts, ["name"], ["length"], Q.range_bucket("length", 60_000_000), {"before": ("sum", "n")}, inclusive=False)
    left = before.where("ended > 0").join(totals, "name").withColumn("going_on", 1 - F.col("ended") / (F.col("runs") - F.col("before")))
    # The product over all durations up to a mark, from one band between marks to the next.
    mark = F.coalesce(*[F.when(F.col("length") <= m * 60_000_000, m) for m in SURVIVAL_MINUTES])
    shares = left.withColumn("minutes", mark).where("minutes is not null").groupBy("name", "minutes").agg(
        F.sum(F.when(F.col("going_on") > 0, F.log("going_on"))).alias("log_share"), F.count_if(F.col("going_on") <= 0).alias("none_left")
    )
    marks = totals.withColumn("minutes", F.explode(F.array(*map(F.lit, SURVIVAL_MINUTES)))).join(shares, ["name", "minutes"], "left")
    upto = Window.partitionBy("name").orderBy("minutes")
    log_share = F.coalesce(F.sum("log_share").over(upto), F.lit(0.0))
    share = F.when(F.coalesce(F.sum("none_left").over(upto), F.lit(0)) > 0, 0.0).otherwise(F.exp(log_share))
    return marks.select("name", "minutes", share.alias("share_running"), "runs", "open_runs")


RUN_SURVIVAL_SQL = f"""
WITH {RUNS_CTE},
o AS (SELECT *, lead(start_ts) OVER (PARTITION BY task_id ORDER BY start_ts, run_event_id) AS next_ts FROM runs),
l AS (SELECT t.name, o.end_ts IS NOT NULL AS ended,
             epoch_us(coalesce(o.end_ts, o.next_ts, (SELECT max(ts) FROM task_events))) - epoch_us(o.start_ts) AS d
      FROM o JOIN tasks t ON t.id = o.task_id),
c AS (SELECT name, d, count(*) AS n, count(*) FILTER (WHERE ended) AS e FROM l GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY name ORDER BY d DESC) AS at_risk FROM c),
s AS (SELECT name, CAST(sum(n) AS BIGINT) AS runs, CAST(sum(n) - sum(e) AS BIGINT) AS open_runs FROM c GROUP BY name),
m AS (SELECT CAST(unnest([{', '.join(map(str, SURVIVAL_MINUTES))}]) AS INTEGER) AS minutes)
SELECT s.name, m.minutes, coalesce((SELECT product(1 - r.e / r.at_risk) FROM r WHERE r.name = s.name AND r.e > 0 AND r.d <= m.minutes * 60000000::BIGINT), 1) AS share_running,
       s.runs, s.open_runs
FROM s CROSS JOIN m
"""


ORACLE_CASES = {
    "run_survival": (run_survival, RUN_SURVIVAL_SQL),
    "queue_waits": (queue_waits, QUEUE_WAITS_SQL),
    "run_durations": (run_durations, RUN_DURATIONS_SQL),
    "long_running_outliers": (long_running_outliers, LONG_RUNNING_OUTLIERS_SQL),
    "stuck_runs": (stuck_runs, STUCK_RUNS_SQL),
    "longest_failure_streak": (longest_failure_streak, LONGEST_FAILURE_STREAK_SQL),
    "peak_concurrency": (peak_concurrency, PEAK_CONCURRENCY_SQL),
    "mean_time_to_recovery": (mean_time_to_recovery, MEAN_TIME_TO_RECOVERY_SQL),
    "flaky_task_families": (flaky_task_families, FLAKY_TASK_FAMILIES_SQL),
    "task_attempt_summary": (task_attempt_summary, TASK_ATTEMPT_SUMMARY_SQL),
    "daily_run_counts": (daily_run_counts, DAILY_RUN_COUNTS_SQL),
    "orphan_events": (orphan_events, ORPHAN_EVENTS_SQL),
    "repeated_event_rows": (repeated_event_rows, REPEATED_EVENT_ROWS_SQL),
    "late_events": (late_events, LATE_EVENTS_SQL),
    "host_busy_sessions": (host_busy_sessions, HOST_BUSY_SESSIONS_SQL),
}
