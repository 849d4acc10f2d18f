"""Alerts for runs that go too long without an outcome, kept from the event stream.

Every micro-batch is first stored as history. The runs of the tasks it mentions
are then paired anew from all their stored events, and their alerts replace the
earlier ones: a late event so corrects or withdraws an alert, however late it is.
Repeating a batch replaces alerts by equal ones, so a restart raises none twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipewatch.operators import runs as RU
from pipewatch.sources import store
from pipewatch.streaming.events import EventSink, event_stream

MAX_HOURS = 6.0
SCOPE = "scope"
ALERTS = T.StructType(
    [
        T.StructField("run_event_id", T.LongType()),
        T.StructField("task_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("hours_to_end", T.DoubleType()),
    ]
)

STORED = T.StructType([*ALERTS.fields, T.StructField(SCOPE, T.StringType())])


def scope(task: str, event: str) -> Column:
    """What is replaced as a whole: a task, or a single event without task."""
    return F.coalesce(F.concat(F.lit("task "), F.col(task).cast("string")), F.concat(F.lit("event "), F.col(event).cast("string")))


def overdue_runs(events: DataFrame, max_hours: float = MAX_HOURS) -> DataFrame:
    """Runs without an end, or with one after more than `max_hours`. Runs of no
    task never end."""
    paired = RU.pair_runs(events).select("run_event_id", "task_id", "start_ts", RU.hours_between("start_ts", "end_ts").alias("hours_to_end"))
    stray = events.where(F.col("task_id").isNull() & (F.col("event_name") == "RUNNING")).select(
        F.col("id").alias("run_event_id"), "task_id", F.col("ts").alias("start_ts"), F.lit(None).cast("double").alias("hours_to_end")
    )
    return paired.unionByName(stray).where(F.col("hours_to_end").isNull() | (F.col("hours_to_end") > max_hours))


class AlertSink:
    """A `foreachBatch` sink that owns the event history and the alert table below `root`."""

    def __init__(self, spark: SparkSession, root: str, tasks: DataFrame, max_hours: float = MAX_HOURS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tasks = tasks.select(F.col("id").alias("task_id"), "name", "host")
        self.max_hours = max_hours
        self.history = EventSink(spark, f"{self.root}/history")

    def alerts(self) -> DataFrame:
        return store.read_latest(self.spark, f"{self.root}/alerts", STORED, [SCOPE]).drop(SCOPE)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.history(batch, batch_id)
        concerned = batch.select(scope("task_id", "id").alias(SCOPE)).distinct()
        # Ids of tasks grow with time, so the scan can skip most of the history.
        events = self.history.events()
        low, high = batch.agg(F.min("task_id"), F.max("task_id")).first()
        events = events.where(F.col("task_id").between(low, high) | F.col("task_id").isNull())
        events = events.withColumn(SCOPE, scope("task_id", "id")).join(concerned, SCOPE, "left_semi").drop(SCOPE)
        rows = overdue_runs(events, self.max_hours).join(self.tasks, "task_id", "left")
        rows = rows.select(*ALERTS.fieldNames(), scope("task_id", "run_event_id").alias(SCOPE))
        store.write_replacing(rows, f"{self.root}/alerts", [SCOPE], covered=concerned)
        if batch_id % store.COMPACT_EVERY == store.COMPACT_EVERY - 1:
            store.compact(self.spark, f"{self.root}/alerts", STORED, [SCOPE])


def run_alert_stream(spark: SparkSession, source: str, root: str, tasks: DataFrame, files_per_batch: int = 1) -> AlertSink:
    """Processes all event files now under `source` and stops. The next call
    goes on where this one ended, from the progress below `root`."""
    sink = AlertSink(spark, root, tasks)
    events = event_stream(spark, source, files_per_batch)
    events.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/progress").trigger(availableNow=True).start().awaitTermination()
    return sink
