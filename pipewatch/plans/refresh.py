"""Everything that is published, renewed in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewatch.plans.common import master_rows, source_folder
from pipewatch.plans.logs import LOG_TRIAGE_SQL, log_triage
from pipewatch.plans.reports import BATCH_REPORT_SQL, REPORT_TABLE_SQL, TASK_MASTER_SQL, batch_report_rows, mailer_rows
from pipewatch.sources import tables as S
from pipewatch.sources.store import Release

PUBLISHED = ("task_master", "batch_report", "report_table", "log_triage")
SET_ASIDE = "set_aside"


def with_faults(subs: DataFrame) -> DataFrame:
    """Subscriptions with `reason`: the first of their patterns that is no valid
    regular expression, else null."""
    compiled = lambda p: F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), p)
    faulty = F.filter(F.coalesce("client_patterns", F.array().cast("array<string>")), lambda p: p.isNotNull() & compiled(p).isNull())
    return subs.withColumn("reason", F.concat(F.lit("invalid pattern: "), F.try_element_at(faulty, F.lit(1))))


def nightly_refresh(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Renews the master table, all subscriptions' reports and the log triage, and
    returns how many rows each has.

    The tables are published together (`sources.store.Release`), so readers never
    mix two runs, and a run that stops half way changes nothing for them. A
    subscription with an invalid pattern is set aside, in a table of its own, and
    holds up no other."""
    release = Release(spark, out or source_folder(spark, "nightly_refresh", tables_dir))
    subs = release.write("subscriptions", with_faults(S.read_subscriptions(spark, tables_dir)))
    release.write(SET_ASIDE, subs.where("reason is not null").select("subscription_id", "reason"))
    valid = subs.where("reason is null").drop("reason")
    report = release.write("batch_report", batch_report_rows(spark, tables_dir, subs=valid))
    written = {
        "task_master": release.write("task_master", master_rows(spark, tables_dir)),
        "batch_report": report,
        "report_table": release.write("report_table", mailer_rows(report, valid)),
        "log_triage": release.write("log_triage", log_triage(spark, tables_dir)),
    }
    release.publish()
    return spark.createDataFrame([(name, written[name].count()) for name in PUBLISHED], "table_name string, rows long")


NIGHTLY_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM ({sql})"
    for name, sql in zip(PUBLISHED, (TASK_MASTER_SQL, BATCH_REPORT_SQL, REPORT_TABLE_SQL, LOG_TRIAGE_SQL))
)
