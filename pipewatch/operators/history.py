"""The master event table behind every failure report.

Plan shape: every filter that depends only on the task (signature marker,
excluded families, client patterns) is applied to a task dimension built from
`tasks` and the signature parameter, before it meets the events. The events
are filtered by date at the scan, de-duplicated by id (a shuffle on the id,
which is uniform), and then joined to the already filtered dimension on the
task key. Adaptive execution broadcasts the dimension when its measured size
allows and otherwise splits the hot task keys of the sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewatch.functions import history as H

SIGNATURE_PARAMETER = "pipeline_signature"

MASTER_COLUMNS = [
    "event_id",
    "task_id",
    "event_name",
    "ts",
    "task_name",
    "name",
    "host",
    "pipeline_signature",
    "client_id",
    "hour",
    "dayofweek",
    "yearmo",
]


def unique_events(events: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per event id; rows sharing an id are copies of one event.

    Copies are rare, so the rows are dealt out by id first. Otherwise each task
    would sort its whole part of the input in memory to find the few it holds.
    `parts` sets into how many parts; by default Spark chooses."""
    dealt = events.repartition(parts, "id") if parts else events.repartition("id")
    return dealt.dropDuplicates(["id"])


def filter_event_dates(events: DataFrame, date_start=None, date_end=None, include_end_day: bool = False) -> DataFrame:
    """Events with date_start 00:00 <= ts <= date_end 00:00; bounds optional."""
    if date_start is None and date_end is None:
        return events
    return events.where(H.in_date_window(F.col("ts"), date_start, date_end, include_end_day))


def parameter_pivot(parameters: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per task with one column per named parameter.

    The values are passed to `pivot` explicitly, which avoids a job to find
    them and keeps the aggregate partial. A task carrying two different values
    for one parameter is an error in the export and fails the job.
    """
    names = list(names)
    wanted = parameters.where(F.col("name").isin(names))
    aggs = []
    for n in names:
        v = F.when(F.col("name") == n, F.col("value"))
        lo, hi = F.min(v), F.max(v)
        aggs.append(
            F.when(lo != hi, F.raise_error(F.concat(F.lit(f"task has two values of parameter {n}: "), F.col("task_id").cast("string"))))
            .otherwise(hi)
            .alias(n)
        )
    return wanted.groupBy("task_id").agg(*aggs)


def signature_by_task(parameters: DataFrame) -> DataFrame:
    """(task_id, pipeline_signature) for tasks that carry the parameter."""
    return parameter_pivot(parameters, [SIGNATURE_PARAMETER])


def task_dimension(
    tasks: DataFrame,
    parameters: DataFrame,
    client_patterns: Sequence[str] | None = None,
    client_match: str = "regex",
    markers: Sequence[str] = H.SUPPORT_FILE_MARKERS,
    excluded_prefix: str = H.EXCLUDED_NAME_PREFIX,
) -> DataFrame:
    """Reported tasks with their signature and client code.

    Keeps tasks whose signature carries a support-file marker (a missing
    signature fails), whose family is non-null and not excluded, and whose
    client code matches the patterns. Output key: `task_id` (= tasks.id).
    """
    sig = signature_by_task(parameters).where(H.is_support_file_signature(F.col("pipeline_signature"), markers))
    dim = (
        tasks.where(H.is_reported_family(F.col("name"), excluded_prefix))
        .select(
            F.col("id").alias("task_id"),
            F.col("task_id").alias("task_name"),
            "name",
            "host",
        )
        .join(sig, "task_id", "inner")
        .withColumn("client_id", H.client_id(F.col("pipeline_signature")))
    )
    return dim.where(H.matches_client_patterns(F.col("client_id"), client_patterns, client_match))


def with_calendar(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("hour", H.hour_of(F.col("ts")))
        .withColumn("dayofweek", H.weekday_of(F.col("ts")))
        .withColumn("yearmo", H.yearmo_of(F.col("ts")))
    )


def task_master(
    events: DataFrame,
    parameters: DataFrame,
    tasks: DataFrame,
    date_start=None,
    date_end=None,
    client_patterns: Sequence[str] | None = None,
    client_match: str = "regex",
    include_end_day: bool = False,
) -> DataFrame:
    """Filtered, enriched event table: one row per kept event.

    Events (one per id) in the date window, joined to their task and pipeline
    signature, with hour, weekday (Monday = 0), `yyyy-MM` month and the
    client code; only support-file pipelines, reported families and matching
    clients are kept.
    """
    ev = unique_events(filter_event_dates(events, date_start, date_end, include_end_day))
    dim = task_dimension(tasks, parameters, client_patterns, client_match)
    joined = ev.select(F.col("id").alias("event_id"), "task_id", "event_name", "ts").join(dim, "task_id", "inner")
    return with_calendar(joined).select(*MASTER_COLUMNS)
