"""History table loading, profiling and quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewatch import schemas
from pipewatch.functions import history as H
from pipewatch.operators import history as OH
from pipewatch.operators import levels as L
from pipewatch.plans.common import source_folder
from pipewatch.plans.reports import MASTER_CTE
from pipewatch.sources import store
from pipewatch.sources import tables as S

# Time stamps before this instant come from a reset clock.
CLOCK_FLOOR = "2000-01-01"


def _stack(row: DataFrame, names: list[str], label: str, value: str) -> DataFrame:
    """Turns the columns `names` of a one-row frame into (label, value) rows."""
    args = ", ".join(f"'{n}', `{n}`" for n in names)
    return row.selectExpr(f"stack({len(names)}, {args}) as ({label}, {value})")


def history_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the data-quality problems the reports drop or absorb."""
    h = S.read_history(spark, tables_dir)
    raw = h.events.agg((F.count(F.lit(1)) - F.count_distinct("id")).alias("repeated_event_rows"))
    ids = h.tasks.select(F.col("id").alias("task_id"), F.lit(True).alias("known"))
    signed = (
        h.parameters.where((F.col("name") == OH.SIGNATURE_PARAMETER) & F.col("value").isNotNull())
        .select("task_id")
        .distinct()
        .withColumn("signed", F.lit(True))
    )
    ev = OH.unique_events(h.events).join(ids, "task_id", "left").join(signed, "task_id", "left")
    ev_checks = ev.agg(
        F.count(F.when(F.col("known").isNull(), 1)).alias("orphan_events"),
        F.count(F.when(F.col("signed").isNull(), 1)).alias("events_without_signature"),
        F.count(F.when(~F.coalesce(F.col("event_name").isin(*H.STATUSES), F.lit(False)), 1)).alias("unknown_event_names"),
        F.count(F.when(F.col("ts") < H.ts_lit(CLOCK_FLOOR), 1)).alias("clock_outliers"),
    )
    task_checks = h.tasks.agg(F.count(F.when(F.col("host").isNull(), 1)).alias("tasks_without_host"))
    p = h.parameters
    repeated_params = (
        p.groupBy("task_id", "name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_parameter_rows"))
    )
    conflicts = (
        p.groupBy("task_id", "name")
        .agg(F.count_distinct(F.struct("value")).alias("v"))
        .agg(F.count(F.when(F.col("v") > 1, 1)).alias("conflicting_parameters"))
    )
    parts = [
        _stack(raw, ["repeated_event_rows"], "check_name", "flagged"),
        _stack(ev_checks, ["orphan_events", "events_without_signature", "unknown_event_names", "clock_outliers"], "check_name", "flagged"),
        _stack(task_checks, ["tasks_without_host"], "check_name", "flagged"),
        _stack(repeated_params, ["repeated_parameter_rows"], "check_name", "flagged"),
        _stack(conflicts, ["conflicting_parameters"], "check_name", "flagged"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("check_name", F.col("flagged").cast("bigint").alias("flagged"))


HISTORY_QUALITY_AUDIT_SQL = """
WITH ev AS (SELECT DISTINCT id, task_id, event_name, ts FROM task_events)
SELECT 'repeated_event_rows' AS check_name, CAST((SELECT count(*) - count(DISTINCT id) FROM task_events) AS BIGINT) AS flagged
UNION ALL SELECT 'orphan_events', (SELECT count(*) FROM ev WHERE NOT EXISTS (SELECT 1 FROM tasks t WHERE t.id = ev.task_id))
UNION ALL SELECT 'events_without_signature', (SELECT count(*) FROM ev WHERE NOT EXISTS (
  SELECT 1 FROM task_parameters p WHERE p.task_id = ev.task_id AND p.name = 'pipeline_signature' AND p.value IS NOT NULL))
UNION ALL SELECT 'unknown_event_names', (SELECT count(*) FROM ev
  WHERE event_name IS NULL OR event_name NOT IN ('PENDING', 'RUNNING', 'DONE', 'FAILED', 'DISABLED'))
UNION ALL SELECT 'clock_outliers', (SELECT count(*) FROM ev WHERE ts < TIMESTAMP '2000-01-01')
UNION ALL SELECT 'tasks_without_host', (SELECT count(*) FROM tasks WHERE host IS NULL)
UNION ALL SELECT 'repeated_parameter_rows',
  (SELECT count(*) FROM task_parameters) - (SELECT count(*) FROM (SELECT DISTINCT task_id, name, value FROM task_parameters))
UNION ALL SELECT 'conflicting_parameters', (SELECT count(*) FROM (
  SELECT task_id, name FROM task_parameters GROUP BY task_id, name HAVING count(DISTINCT {'v': value}) > 1))
"""


def parameter_name_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parameter name: rows, tasks, nulls, distinct values, longest value
    and tasks that lack it."""
    h = S.read_history(spark, tables_dir)
    p = h.parameters.distinct()
    g = p.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("task_id").alias("tasks"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.count_distinct("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_value_length"),
    )
    ids = h.tasks.select(F.col("id").alias("task_id")).distinct()
    with_task = p.select("name", "task_id").distinct().join(ids, "task_id", "left_semi").groupBy("name").agg(
        F.count(F.lit(1)).alias("with_task")
    )
    total = ids.agg(F.count(F.lit(1))).scalar()
    return (
        g.join(with_task, "name", "left")
        .withColumn("_tasks", total)
        .select(
            "name",
            "rows",
            "tasks",
            "null_values",
            "distinct_values",
            "max_value_length",
            (F.col("_tasks") - F.coalesce(F.col("with_task"), F.lit(0))).alias("tasks_missing"),
        )
    )


PARAMETER_NAME_PROFILE_SQL = """
WITH p AS (SELECT DISTINCT task_id, name, value FROM task_parameters),
nt AS (SELECT count(DISTINCT id) AS n FROM tasks),
g AS (SELECT name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT task_id) AS BIGINT) AS tasks,
             CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_values,
             CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
             CAST(max(length(value)) AS INTEGER) AS max_value_length
      FROM p GROUP BY name),
c AS (SELECT p.name, count(DISTINCT t.id) AS with_task FROM p JOIN tasks t ON t.id = p.task_id GROUP BY p.name)
SELECT g.*, CAST(nt.n - coalesce(c.with_task, 0) AS BIGINT) AS tasks_missing FROM g CROSS JOIN nt LEFT JOIN c USING (name)
"""

# Key columns per history table; a row with a null key is quarantined.
HISTORY_KEYS = {
    "task_events": ("id",),
    "tasks": ("id",),
    "task_parameters": ("task_id", "name"),
}


def load_history_exports(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Loads the three exports into typed stored tables under `root`.

    Rows with a null key go to `<root>/<table>_quarantine`; events keep one
    row per id and parameters one row per distinct row. Text is stored as
    read. A rerun replaces the previous load. Returns per-table counts.
    """
    stats = []
    for name, keys in HISTORY_KEYS.items():
        df = S.read_table(spark, tables_dir, name)
        bad = F.lit(False)
        for k in keys:
            bad = bad | F.col(k).isNull()
        good = df.where(~bad)
        if name == "task_events":
            good = OH.unique_events(good)
        elif name == "task_parameters":
            good = good.distinct()
        store.write_replacing(good, f"{root}/{name}")
        store.write_replacing(df.where(bad), f"{root}/{name}_quarantine")
        kept = store.read_latest(spark, f"{root}/{name}", schemas.TABLE_SCHEMAS[name])
        held = store.read_latest(spark, f"{root}/{name}_quarantine", schemas.TABLE_SCHEMAS[name])
        kinds = (
            df.select(F.lit("read").alias("kind"))
            .unionByName(kept.select(F.lit("kept").alias("kind")))
            .unionByName(held.select(F.lit("held").alias("kind")))
        )
        row = kinds.agg(
            F.count(F.when(F.col("kind") == "read", 1)).alias("rows_read"),
            F.count(F.when(F.col("kind") == "kept", 1)).alias("rows_kept"),
            F.count(F.when(F.col("kind") == "held", 1)).alias("rows_quarantined"),
        )
        stats.append(
            row.select(
                F.lit(name).alias("table_name"),
                "rows_read",
                "rows_kept",
                "rows_quarantined",
                (F.col("rows_read") - F.col("rows_kept") - F.col("rows_quarantined")).alias("rows_dropped"),
            )
        )
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    return out


def history_export_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`load_history_exports` into the session's shared storage folder."""
    return load_history_exports(spark, tables_dir, source_folder(spark, "history_export_load", tables_dir))


HISTORY_EXPORT_LOAD_SQL = """
WITH e AS (SELECT count(*) AS r, count(DISTINCT id) AS k, count(*) FILTER (WHERE id IS NULL) AS q FROM task_events),
t AS (SELECT count(*) AS r, count(*) FILTER (WHERE id IS NOT NULL) AS k, count(*) FILTER (WHERE id IS NULL) AS q FROM tasks),
p AS (SELECT count(*) AS r,
             (SELECT count(*) FROM (SELECT DISTINCT task_id, name, value FROM task_parameters
                                    WHERE task_id IS NOT NULL AND name IS NOT NULL)) AS k,
             count(*) FILTER (WHERE task_id IS NULL OR name IS NULL) AS q FROM task_parameters)
SELECT 'task_events' AS table_name, CAST(r AS BIGINT) AS rows_read, CAST(k AS BIGINT) AS rows_kept,
       CAST(q AS BIGINT) AS rows_quarantined, CAST(r - k - q AS BIGINT) AS rows_dropped FROM e
UNION ALL SELECT 'tasks', r, k, q, r - k - q FROM t
UNION ALL SELECT 'task_parameters', r, k, q, r - k - q FROM p
"""

KEEP_MONTHS = 12
TOTALS = ("runs", "failures")


def retain_history(spark: SparkSession, root: str, tasks: DataFrame, parameters: DataFrame, keep_months: int = KEEP_MONTHS) -> DataFrame:
    """Replaces the events of the history stored at `root` that lie before its last
    `keep_months` whole months by daily totals, and returns all totals.

    The history is a release of `task_events` and `run_totals` (`sources.store`).
    The smaller events and the new totals are published together, so that no event
    is lost or counted twice, wherever a run stops. The totals count what the
    reports count; events that no report counts go as well. If nothing is old
    enough, the history stays as it is."""
    events, totals = store.read_released(spark, root, "task_events"), store.read_released(spark, root, "run_totals")
    cutoff = F.add_months(F.trunc(F.lit(events.agg(F.max("ts")).first()[0]).cast("date"), "MM"), -keep_months).cast("timestamp_ntz")
    old = events.where(F.col("ts") < cutoff)
    if old.isEmpty():
        return totals
    day = F.col("ts").cast("date").alias("day")
    master = OH.task_master(old, parameters, tasks)
    added = L.status_counts(master.select(day, "name", "event_name"), ["day", "name"]).select("day", "name", *TOTALS)
    release = store.Release(spark, root)
    release.write("task_events", events.where((F.col("ts") >= cutoff) | F.col("ts").isNull()))
    written = release.write("run_totals", totals.unionByName(added).groupBy("day", "name").agg(*[F.sum(c).alias(c) for c in TOTALS]))
    release.publish()
    return written


def history_release(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Stores exported events and totals as a history that `retain_history` keeps small."""
    release = store.Release(spark, root)
    release.write("task_events", S.read_table(spark, tables_dir, "task_events"))
    totals = S.read_table(spark, tables_dir, "run_totals").groupBy("day", "name").agg(*[F.sum(c).alias(c) for c in TOTALS])
    release.write("run_totals", totals)
    release.publish()


HISTORY_RETENTION_SQL = f"""
WITH {MASTER_CTE}, cut AS (SELECT date_trunc('month', max(ts)) - INTERVAL {KEEP_MONTHS} MONTH AS at FROM task_events),
t AS (SELECT day, name, runs, failures FROM run_totals UNION ALL
      SELECT CAST(ts AS DATE), name, CAST(event_name = 'RUNNING' AS BIGINT), CAST(event_name = 'FAILED' AS BIGINT) FROM master, cut WHERE ts < cut.at)
SELECT day, name, CAST(sum(coalesce(runs, 0)) AS BIGINT) AS runs, CAST(sum(coalesce(failures, 0)) AS BIGINT) AS failures FROM t GROUP BY ALL
"""


ORACLE_CASES = {
    "history_quality_audit": (history_quality_audit, HISTORY_QUALITY_AUDIT_SQL),
    "parameter_name_profile": (parameter_name_profile, PARAMETER_NAME_PROFILE_SQL),
    "history_export_load": (history_export_load, HISTORY_EXPORT_LOAD_SQL),
}
