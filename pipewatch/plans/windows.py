"""Run statistics of any reporting window from stored daily summaries.

A summary holds, for a day and a task family, the number of ended runs and two
sketches that can be merged: of the tasks that ran and of how long the runs took.
A window merges its days' summaries and reads no event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipewatch.operators import history as OH
from pipewatch.operators import runs as RU
from pipewatch.plans.common import source_folder
from pipewatch.plans.rates import SKETCH_BITS
from pipewatch.session import storage_root
from pipewatch.sources import store
from pipewatch.sources import tables as S

#: Values that a duration sketch keeps at least; its rank error is below 1%.
DURATION_VALUES = 400
SUMMARIES = T.StructType().add("day", "date").add("name", "string").add("runs", "long").add("tasks", "binary").add("durations", "binary")
PROGRESS = T.StructType().add("last_event_id", "long").add("events", "long")


def daily_summaries(runs: DataFrame) -> DataFrame:
    """Summaries of ended runs (start_ts, name, task_id, duration_seconds)."""
    return runs.groupBy(F.col("start_ts").cast("date").alias("day"), "name").agg(
        F.count("*").alias("runs"), F.hll_sketch_agg("task_id", SKETCH_BITS).alias("tasks"),
        F.kll_sketch_agg_double("duration_seconds", F.lit(DURATION_VALUES)).alias("durations"),
    )


class RunSummaries:
    """The summaries stored below `root`."""

    def __init__(self, spark: SparkSession, root: str):
        storage_root(spark)
        self.spark, self.root = spark, root.rstrip("/")

    def table(self) -> DataFrame:
        return store.read_latest(self.spark, f"{self.root}/summaries", SUMMARIES, ["day"])

    def covered(self, events: DataFrame) -> int | None:
        """The last event id that the summaries cover. None if there are none yet, or
        if events up to it were taken away or added since: ids grow in order of
        arrival, so this is another history."""
        if not store.is_written(f"{self.root}/progress"):
            return None
        last, n = store.read_latest(self.spark, f"{self.root}/progress", PROGRESS).first()
        return last if events.where(F.col("id") <= last).count() == n else None

    def changed_days(self, events: DataFrame, last: int) -> DataFrame:
        """The days of the runs that events after `last` add or change. Ids grow in
        order of arrival, so late events are among them."""
        touched = events.where(F.col("id") > last).select("task_id").distinct()
        mine = events.join(touched, "task_id", "left_semi").checkpoint()
        paired = lambda rows: RU.pair_runs(rows).select("run_event_id", "start_ts", "end_ts")
        before, after = paired(mine.where(F.col("id") <= last)), paired(mine)
        differing = before.exceptAll(after).unionAll(after.exceptAll(before))
        return differing.select(F.col("start_ts").cast("date").alias("day")).distinct()

    def refresh(self, events: DataFrame, tasks: DataFrame) -> None:
        """Summarises the days that events not seen so far concern, all at first.
        Stopped half way, it does the same days again the next time."""
        events = OH.unique_events(events)
        last, (newest, n) = self.covered(events), events.agg(F.max("id"), F.count("*")).first()
        if newest == last:
            return
        if last is not None:
            days = self.changed_days(events, last).checkpoint()
            ran = events.where("event_name = 'RUNNING'").withColumn("day", F.col("ts").cast("date")).join(days, "day", "left_semi")
            events = events.join(ran.select("task_id").distinct(), "task_id", "left_semi")
        runs = RU.ended_runs_of_known_tasks(RU.pair_runs(events), tasks)
        if last is not None:
            runs = runs.withColumn("day", F.col("start_ts").cast("date")).join(days, "day", "left_semi")
        # Saved, so that the list of days doesn't pair the runs again.
        rows = daily_summaries(runs).checkpoint()
        if last is None:
            days = rows.select("day")
            if store.is_written(f"{self.root}/summaries"):
                days = days.union(self.table().select("day"))
        store.write_replacing(rows, f"{self.root}/summaries", ["day"], covered=days)
        store.write_replacing(self.spark.createDataFrame([(newest, n)], PROGRESS), f"{self.root}/progress")

    def windows(self, as_of: Sequence | None = None) -> DataFrame:
        """(as_of, name, runs, distinct_tasks, p50_seconds, p95_seconds) over the
        three whole months before each date; by default before the first day of
        every month for which they hold a run."""
        days = self.table().withColumn("month", F.trunc("day", "MM"))
        back = F.explode(F.sequence(F.lit(1), F.lit(3)))
        if as_of is None:
            windows = days.select("month").distinct().withColumn("back", back).select("month", F.expr("add_months(month, back)").alias("as_of"))
        else:
            dates = self.spark.createDataFrame([(str(d),) for d in dict.fromkeys(as_of)], "as_of string").select(F.col("as_of").cast("date"))
            windows = dates.withColumn("back", back).select(F.expr("add_months(trunc(as_of, 'MM'), -back)").alias("month"), "as_of")
        merged = days.join(windows, "month").groupBy("as_of", "name").agg(
            F.sum("runs").alias("runs"), F.hll_sketch_estimate(F.hll_union_agg("tasks")).cast("double").alias("distinct_tasks"),
            F.kll_merge_agg_double("durations", F.lit(DURATION_VALUES)).alias("durations"),
        )
        quantile = lambda q: F.kll_sketch_get_quantile_double("durations", F.lit(q))
        return merged.select("as_of", "name", "runs", "distinct_tasks", quantile(0.5).alias("p50_seconds"), quantile(0.95).alias("p95_seconds"))


def window_run_stats(spark: SparkSession, tables_dir: str, as_of: Sequence | None = None, out: str | None = None) -> DataFrame:
    """Brings the daily summaries up to date and answers the windows from them."""
    summaries = RunSummaries(spark, out or source_folder(spark, "window_run_stats", tables_dir))
    summaries.refresh(S.read_table(spark, tables_dir, "task_events"), S.read_table(spark, tables_dir, "tasks"))
    return summaries.windows(as_of)
