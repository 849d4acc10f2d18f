"""Jobs joining the scheduler history with the logs, and incident grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewatch.functions import history as H
from pipewatch.functions import logs as LG
from pipewatch.operators import history as OH
from pipewatch.operators import logs as OL
from pipewatch.operators import runs as RU
from pipewatch.operators import sequence as Q
from pipewatch.operators.components import connected_components
from pipewatch.operators.intervals import points_in_intervals
from pipewatch.plans.common import master_rows
from pipewatch.plans.logs import LAYOUT, TRIAGE_CTE, _q, _sql_workspace, _triage
from pipewatch.plans.reports import MASTER_CTE
from pipewatch.plans.runs import RUNS_CTE
from pipewatch.session import storage_root
from pipewatch.sources import tables as S


def failure_overview_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduler failure rates and the most frequent Spark error cause per client."""
    master = master_rows(spark, tables_dir)
    rates = master.groupBy("client_id").agg(
        H.count_status(F.col("event_name"), "RUNNING").alias("runs"),
        H.count_status(F.col("event_name"), "FAILED").alias("failures"),
    )
    t = _triage(spark, tables_dir).withColumn("client_id", LG.client_code(F.col("script_file_path"), LAYOUT))
    causes = t.groupBy("client_id", "spark_error_description").agg(F.count(F.lit(1)).alias("n"))
    logs = causes.groupBy("client_id").agg(
        F.sum("n").alias("failing_logs"),
        F.min(F.when(F.col("spark_error_description").isNotNull(), F.struct((-F.col("n")).alias("neg"), "spark_error_description"))).alias(
            "top"
        ),
    )
    joined = rates.join(logs, "client_id", "full")
    runs = F.coalesce(F.col("runs"), F.lit(0))
    fails = F.coalesce(F.col("failures"), F.lit(0))
    return joined.select(
        "client_id",
        runs.alias("runs"),
        fails.alias("failures"),
        H.ratio(fails, runs).alias("failure_rate"),
        F.coalesce(F.col("failing_logs"), F.lit(0)).cast("bigint").alias("failing_logs"),
        F.col("top.spark_error_description").alias("top_cause"),
    )


FAILURE_OVERVIEW_BY_CLIENT_SQL = f"""
WITH {MASTER_CTE}, {TRIAGE_CTE},
r AS (SELECT client_id, count(*) FILTER (WHERE event_name = 'RUNNING') AS runs,
             count(*) FILTER (WHERE event_name = 'FAILED') AS failures FROM master GROUP BY client_id),
t AS (SELECT substr({_sql_workspace('script_file_path')}, 1, 7) AS client_id, spark_error_description FROM triage),
c AS (SELECT client_id, spark_error_description, count(*) AS n FROM t GROUP BY ALL),
l AS (SELECT client_id, sum(n) AS failing_logs,
             arg_min(spark_error_description, (-n, spark_error_description))
               FILTER (WHERE spark_error_description IS NOT NULL) AS top_cause
      FROM c GROUP BY client_id)
SELECT coalesce(r.client_id, l.client_id) AS client_id, CAST(coalesce(r.runs, 0) AS BIGINT) AS runs,
       CAST(coalesce(r.failures, 0) AS BIGINT) AS failures,
       CASE WHEN coalesce(r.runs, 0) > 0 THEN coalesce(r.failures, 0) / r.runs END AS failure_rate,
       CAST(coalesce(l.failing_logs, 0) AS BIGINT) AS failing_logs, l.top_cause
FROM r FULL OUTER JOIN l ON r.client_id = l.client_id
"""


def redirect_links(script_lines: DataFrame) -> DataFrame:
    """(script_file_path, pointer) for every non-empty redirect of a step log."""
    found = OL.redirect_lines(OL.step_log_lines(script_lines, LAYOUT)).where("pointer <> ''")
    return found.select(F.col("path").alias("script_file_path"), "pointer").distinct()


def shared_log_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step logs connected through shared Spark log pointers, grouped. A group
    is named after its first step log."""
    storage_root(spark)
    links = redirect_links(S.read_script_lines(spark, tables_dir)).checkpoint()
    # Every step log of a pointer is linked to the pointer's first one.
    heads = links.groupBy("pointer").agg(F.min("script_file_path").alias("head")).checkpoint()
    groups = connected_components(links.join(heads, "pointer").select("script_file_path", "head")).toDF("script_file_path", "group_id")
    sizes = links.join(groups, "script_file_path").groupBy("group_id").agg(
        F.count_distinct("script_file_path").alias("group_size"), F.count_distinct("pointer").alias("pointers")
    )
    return groups.join(sizes, "group_id").select("script_file_path", "group_id", "group_size", "pointers")


SHARED_LOG_GROUPS_SQL = f"""
WITH RECURSIVE
sl AS (SELECT path, line_no, regexp_replace(line, '\\r$', '') AS line FROM script_log_lines),
step AS (SELECT * FROM sl WHERE regexp_matches(path, {_q(LAYOUT.step_log_regex())})),
edges AS (SELECT DISTINCT path AS s, string_split(line, ' ')[-1] AS p FROM step
          WHERE contains(line, {_q(LG.REDIRECT_MARKER)}) AND string_split(line, ' ')[-1] <> ''),
reach(a, b) AS (
  SELECT DISTINCT s, s FROM edges
  UNION
  SELECT reach.a, e2.s FROM reach JOIN edges e1 ON e1.s = reach.b JOIN edges e2 ON e2.p = e1.p
),
g AS (SELECT a AS s, min(b) AS label FROM reach GROUP BY a),
sz AS (SELECT label, count(*) AS group_size FROM g GROUP BY label),
pt AS (SELECT g.label, count(DISTINCT e.p) AS pointers FROM edges e JOIN g ON g.s = e.s GROUP BY g.label)
SELECT g.s AS script_file_path, g.label AS group_id, CAST(sz.group_size AS BIGINT) AS group_size,
       CAST(pt.pointers AS BIGINT) AS pointers
FROM g JOIN sz USING (label) JOIN pt USING (label)
"""

def first_error_times(step_lines: DataFrame) -> DataFrame:
    """(script_file_path, error_ts) of each failing step log: the stamp of the
    latest stamped line at or before its first error."""
    line = F.col("line")
    marks = step_lines.select("path", "line_no", LG.step_log_stamp(line).alias("stamp"), LG.is_error(line).alias("error"))
    dated = Q.running(marks, ["path"], ["line_no"], Q.range_bucket("line_no", 4096), {"error_ts": ("last", "stamp")})
    return dated.where("error").groupBy(F.col("path").alias("script_file_path")).agg(F.min_by("error_ts", "line_no").alias("error_ts"))


def failed_run_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed runs with the errors that their client's step logs report while
    they ran; runs without any such log keep one row."""
    storage_root(spark)
    h = S.read_history(spark, tables_dir)
    failed = RU.pair_runs(OH.unique_events(h.events)).where(F.col("outcome") == "FAILED")
    reported = OH.task_dimension(h.tasks, h.parameters).select("task_id", "name", "client_id")
    runs = failed.join(reported, "task_id").select("run_event_id", "task_id", "name", "client_id", "start_ts", "end_ts").checkpoint()
    found = ["script_file_path", "error_ts", "script_error_message", "spark_error_description"]
    times = first_error_times(OL.step_log_lines(S.read_script_lines(spark, tables_dir), LAYOUT))
    logs = _triage(spark, tables_dir).join(times, "script_file_path").select(LG.client_code(F.col("script_file_path"), LAYOUT).alias("client_id"), *found)
    pairs = points_in_intervals(logs, runs.select("run_event_id", "client_id", "start_ts", "end_ts"), ["client_id"], "error_ts", "start_ts", "end_ts")
    return runs.join(pairs.select("run_event_id", *found), "run_event_id", "left")


FAILED_RUN_DIAGNOSIS_SQL = f"""
WITH {RUNS_CTE}, {MASTER_CTE.replace("ev AS (SELECT DISTINCT id, task_id, event_name, ts FROM task_events),", "", 1)}, {TRIAGE_CTE},
failed AS (SELECT r.run_event_id, r.task_id, m.name, m.client_id, r.start_ts, r.end_ts
           FROM runs r JOIN master m ON m.event_id = r.run_event_id WHERE r.outcome = 'FAILED'),
stamps AS (SELECT path, line_no, try_cast(replace(substr(line, 1, 23), ',', '.') AS TIMESTAMP) AS stamp FROM step
           WHERE regexp_matches(line, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}},[0-9]{{3}}')),
times AS (SELECT fe.path, arg_max(s.stamp, s.line_no) AS error_ts FROM fe JOIN stamps s ON s.path = fe.path AND s.line_no <= fe.err_no
          WHERE s.stamp IS NOT NULL GROUP BY fe.path),
logs AS (SELECT t.script_file_path, substr({_sql_workspace('t.script_file_path')}, 1, 7) AS client_id, times.error_ts,
                t.script_error_message, t.spark_error_description
         FROM triage t JOIN times ON times.path = t.script_file_path)
SELECT f.*, l.script_file_path, l.error_ts, l.script_error_message, l.spark_error_description
FROM failed f LEFT JOIN logs l ON l.client_id = f.client_id AND l.error_ts BETWEEN f.start_ts AND f.end_ts
"""


ORACLE_CASES = {
    "failed_run_diagnosis": (failed_run_diagnosis, FAILED_RUN_DIAGNOSIS_SQL),
    "failure_overview_by_client": (failure_overview_by_client, FAILURE_OVERVIEW_BY_CLIENT_SQL),
    "shared_log_groups": (shared_log_groups, SHARED_LOG_GROUPS_SQL),
}
