"""Declared schemas of the history tables, the log line tables and job outputs.

Readers apply these schemas instead of inferring them, so extra columns in an
export are ignored and a type change fails loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

TASK_EVENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("task_id", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)

TASKS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("host", T.StringType()),
    ]
)

TASK_PARAMETERS = T.StructType(
    [
        T.StructField("task_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

SUBSCRIPTIONS = T.StructType(
    [
        T.StructField("subscription_id", T.IntegerType()),
        T.StructField("client_patterns", T.ArrayType(T.StringType())),
        T.StructField("recipients", T.ArrayType(T.StringType())),
        T.StructField("as_of", T.DateType()),
    ]
)

LOG_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TASK_VERSIONS = T.StructType(
    [
        T.StructField("version_id", T.LongType()),
        T.StructField("task_id", T.LongType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("name", T.StringType()),
        T.StructField("host", T.StringType()),
    ]
)

RUN_TOTALS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("name", T.StringType()),
        T.StructField("runs", T.LongType()),
        T.StructField("failures", T.LongType()),
    ]
)

TABLE_SCHEMAS = {
    "task_events": TASK_EVENTS,
    "tasks": TASKS,
    "task_parameters": TASK_PARAMETERS,
    "subscriptions": SUBSCRIPTIONS,
    "script_log_lines": LOG_LINES,
    "engine_log_lines": LOG_LINES,
    "task_versions": TASK_VERSIONS,
    "run_totals": RUN_TOTALS,
}

TRIAGE = T.StructType(
    [
        T.StructField("script_error_message", T.StringType()),
        T.StructField("spark_error_message", T.StringType()),
        T.StructField("spark_error_description", T.StringType()),
        T.StructField("script_file_path", T.StringType()),
        T.StructField("spark_logfile", T.StringType()),
    ]
)
