"""Failure rates under the task records of another time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewatch.functions import history as H
from pipewatch.operators import history as OH
from pipewatch.operators import levels as L
from pipewatch.plans.common import REPORT_GRAIN
from pipewatch.session import storage_root
from pipewatch.sources import tables as S


def versions_as_of(versions: DataFrame, moments: DataFrame) -> DataFrame:
    """`moments` (task_id, as_of, ...) with the name and host that the task had in
    its last version recorded before `as_of`; moments without one are dropped.

    Of the versions between two months only the last can matter to a moment at the
    start of a month, so `as_of` must be one. That bounds what meets a task."""
    month = F.trunc(F.col("recorded_at").cast("date"), "MM")
    last = versions.groupBy("task_id", month.alias("recorded_month")).agg(F.max(F.struct("recorded_at", "version_id", "name", "host")).alias("version"))
    found = moments.join(last, "task_id").where(F.col("recorded_month") < F.col("as_of")).groupBy(*moments.columns).agg(F.max("version").alias("version"))
    return found.select(*moments.columns, "version.name", "version.host")


def restated_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's failure rates at the report levels as known at the month's end
    and as known today, to explain figures that were corrected since.

    Events are counted by task and month before they meet any version."""
    storage_root(spark)
    h, versions = S.read_history(spark, tables_dir), S.read_table(spark, tables_dir, "task_versions")
    signatures = OH.signature_by_task(h.parameters).where(H.is_support_file_signature(F.col("pipeline_signature")))
    month = F.trunc(F.col("ts").cast("date"), "MM")
    events = OH.unique_events(h.events).withColumn("month", month)
    counts = L.status_counts(events, ["task_id", "month"]).join(signatures, "task_id").drop("events").checkpoint()

    dated = versions_as_of(versions, counts.select("task_id", "month", F.add_months("month", 1).alias("as_of"))).drop("as_of")
    latest = versions.groupBy("task_id").agg(F.max(F.struct("recorded_at", "version_id", "name", "host")).alias("v")).select("task_id", "v.name", "v.host")
    zero = F.lit(0).cast("long")
    then = counts.join(dated, ["task_id", "month"]).withColumnsRenamed({"runs": "runs_then", "failures": "failures_then"})
    now = counts.join(latest, "task_id").withColumnsRenamed({"runs": "runs_now", "failures": "failures_now"})
    both = then.withColumns({"runs_now": zero, "failures_now": zero}).unionByName(now.withColumns({"runs_then": zero, "failures_then": zero}))
    both = both.where(H.is_reported_family(F.col("name"))).withColumn("client_id", H.client_id(F.col("pipeline_signature"))).withColumn("yearmo", H.yearmo_of(F.col("month")))

    measures = ["runs_then", "failures_then", "runs_now", "failures_now"]
    summed = both.groupBy("yearmo", *REPORT_GRAIN).agg(*[F.sum(m).alias(m) for m in measures])
    groups = L.grouped_levels(summed, L.REPORT_LEVELS, ["yearmo"], measures)
    for side in ("then", "now"):
        groups = L.with_rate(groups, f"runs_{side}", f"failures_{side}", f"rate_{side}")
    return groups.select("yearmo", "level", *L.level_columns(L.REPORT_LEVELS), "runs_then", "failures_then", "rate_then", "runs_now", "failures_now", "rate_now")


_LEVELS = "\nUNION ALL ".join(
    f"""SELECT yearmo, '{level}' AS level, {', '.join(c if c in columns else f'NULL AS {c}' for c in L.level_columns(L.REPORT_LEVELS))},
  count(*) FILTER (WHERE side = 'then' AND event_name = 'RUNNING') AS rt, count(*) FILTER (WHERE side = 'then' AND event_name = 'FAILED') AS ft,
  count(*) FILTER (WHERE side = 'now' AND event_name = 'RUNNING') AS rn, count(*) FILTER (WHERE side = 'now' AND event_name = 'FAILED') AS fn
FROM b WHERE {' AND '.join(f'{c} IS NOT NULL' for c in columns)} GROUP BY yearmo, {', '.join(columns)}"""
    for level, columns in L.REPORT_LEVELS.items()
)
RESTATED_RATES_SQL = f"""
WITH ev AS (SELECT DISTINCT id, task_id, event_name, ts, strftime(ts, '%Y-%m') AS yearmo, date_trunc('month', ts) + INTERVAL 1 MONTH AS as_of FROM task_events),
sig AS (SELECT task_id, max(value) AS pipeline_signature FROM task_parameters WHERE name = 'pipeline_signature' GROUP BY task_id),
s AS (SELECT ev.*, pipeline_signature, substr(pipeline_signature, 1, 7) AS client_id FROM ev JOIN sig USING (task_id)
      WHERE contains(lower(pipeline_signature), '5-support_files') OR contains(lower(pipeline_signature), '5_support_files')),
v AS (SELECT s.*, unnest([{{'side': 'then', 'v': (SELECT arg_max({{'name': name, 'host': host}}, (recorded_at, version_id)) FROM task_versions t
                                                 WHERE t.task_id = s.task_id AND recorded_at < s.as_of)}},
                         {{'side': 'now', 'v': (SELECT arg_max({{'name': name, 'host': host}}, (recorded_at, version_id)) FROM task_versions t
                                                WHERE t.task_id = s.task_id)}}]) AS x FROM s),
b AS (SELECT * EXCLUDE x, x.side AS side, x.v.name AS name, x.v.host AS host FROM v WHERE x.v.name IS NOT NULL AND NOT starts_with(x.v.name, 'client.')),
g AS ({_LEVELS})
SELECT yearmo, level, {', '.join(L.level_columns(L.REPORT_LEVELS))}, rt AS runs_then, ft AS failures_then, CASE WHEN rt > 0 THEN ft / rt END AS rate_then,
       rn AS runs_now, fn AS failures_now, CASE WHEN rn > 0 THEN fn / rn END AS rate_now FROM g
"""

ORACLE_CASES = {"restated_rates": (restated_rates, RESTATED_RATES_SQL)}
