"""Shared pieces of the jobs: master rows and per-day pre-aggregates."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewatch.operators import history as OH
from pipewatch.operators import levels as L
from pipewatch.session import job_folder
from pipewatch.sources import tables as S

# The grain at which every report level can still be derived; client_id is a
# function of the signature, so it adds no rows.
REPORT_GRAIN = ("name", "host", "client_id", "pipeline_signature")


def master_rows(
    spark: SparkSession,
    tables_dir: str,
    date_start=None,
    date_end=None,
    client_patterns=None,
    client_match: str = "regex",
) -> DataFrame:
    h = S.read_history(spark, tables_dir)
    return OH.task_master(h.events, h.parameters, h.tasks, date_start, date_end, client_patterns, client_match)


def daily_report_counts(master: DataFrame) -> DataFrame:
    """Run and failure counts per day at the report grain.

    `is_midnight` separates events at exactly 00:00, the only instant of a
    window's end day that the window includes. Any whole-day window can be
    evaluated on this table instead of the events.
    """
    ts = F.col("ts")
    day = ts.cast("date")
    return L.status_counts(
        master.withColumn("day", day).withColumn("is_midnight", ts == day.cast("timestamp_ntz")),
        ["day", "is_midnight", *REPORT_GRAIN],
    )


def source_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The stored-table folder of `job` for one input location."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{job_folder(spark, job)}/{tag}"
