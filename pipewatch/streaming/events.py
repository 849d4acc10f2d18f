"""Structured Streaming over arriving task events.

`EventSink` is a `foreachBatch` sink that turns every micro-batch into one
atomic commit: the batch's event ids not stored yet are appended to the
history table, and the hourly run and failure counts of exactly those new
events are appended as deltas. The commit row is keyed by the micro-batch id,
so a batch replayed after a restart (Spark re-runs the last uncommitted
batch from its saved progress) is recognised and skipped. Late events are
stored like any other and count in their own hour: the hourly view is the
sum of all committed deltas, so no state is kept in the stream and nothing
is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipewatch import schemas
from pipewatch.functions import history as H
from pipewatch.session import new_run_id
from pipewatch.sources.history_store import unstored_events
from pipewatch.sources.store import parts_for

ATTEMPT = "_attempt"
COMMITS = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField(ATTEMPT, T.StringType())])
RATE_DELTAS = T.StructType(
    [
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("name", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("runs", T.LongType()),
        T.StructField("failures", T.LongType()),
    ]
)
RATE_KEYS = ["hour_start", "name", "host"]


def event_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """task_events files under `source` as a stream, files in arrival order."""
    return spark.readStream.schema(schemas.TASK_EVENTS).option("maxFilesPerTrigger", files_per_batch).parquet(source)


class EventSink:
    def __init__(self, spark: SparkSession, root: str, tasks: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tasks = tasks
        empty = spark.createDataFrame([], COMMITS)
        empty.write.mode("append").parquet(f"{self.root}/commits")
        for name, schema in (("events", schemas.TASK_EVENTS), ("rate_deltas", RATE_DELTAS)):
            s = T.StructType([*schema.fields, T.StructField(ATTEMPT, T.StringType())])
            spark.createDataFrame([], s).write.mode("append").partitionBy(ATTEMPT).parquet(f"{self.root}/{name}")

    def _commits(self) -> DataFrame:
        return self.spark.read.schema(COMMITS).parquet(f"{self.root}/commits")

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        s = T.StructType([*schema.fields, T.StructField(ATTEMPT, T.StringType())])
        data = self.spark.read.schema(s).parquet(f"{self.root}/{name}")
        return data.join(self._commits().select(ATTEMPT), ATTEMPT, "left_semi").drop(ATTEMPT)

    def events(self) -> DataFrame:
        """The history table: one row per event id."""
        return self._read("events", schemas.TASK_EVENTS)

    def hourly_rates(self) -> DataFrame:
        """Runs, failures and rate per (hour_start, name, host) of all stored events."""
        d = self._read("rate_deltas", RATE_DELTAS)
        g = d.repartition(parts_for(d), *RATE_KEYS).groupBy(*RATE_KEYS).agg(F.sum("runs").alias("runs"), F.sum("failures").alias("failures"))
        return g.where((F.col("runs") > 0) | (F.col("failures") > 0)).select(
            "hour_start", "name", "host", "runs", "failures", H.ratio(F.col("failures"), F.col("runs")).alias("failure_rate")
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self._commits().where(F.col("batch_id") == batch_id).limit(1).count() > 0:
            return
        attempt = new_run_id()
        stamp = F.lit(attempt).alias(ATTEMPT)
        fresh = unstored_events(batch, self.events())
        fresh.select(*schemas.TASK_EVENTS.fieldNames(), stamp).write.mode("append").partitionBy(ATTEMPT).parquet(f"{self.root}/events")
        if self.tasks is not None:
            new = self.spark.read.parquet(f"{self.root}/events").where(F.col(ATTEMPT) == attempt)
            parts = parts_for(new, self.tasks)
            dim = self.tasks.select(F.col("id").alias("task_id"), "name", "host").repartition(parts, "task_id")
            # Only the tasks are held in memory; their events, however many, pass by.
            deltas = (
                new.repartition(parts, "task_id")
                .join(dim.hint("shuffle_hash"), "task_id", "inner")
                .select(H.hour_start(F.col("ts")).alias("hour_start"), "name", "host", "event_name")
                .repartition(parts_for(new), *RATE_KEYS)
                .groupBy(*RATE_KEYS)
                .agg(H.count_status(F.col("event_name"), "RUNNING").alias("runs"), H.count_status(F.col("event_name"), "FAILED").alias("failures"))
            )
            deltas.select(*RATE_DELTAS.fieldNames(), stamp).write.mode("append").partitionBy(ATTEMPT).parquet(f"{self.root}/rate_deltas")
        self.spark.createDataFrame([(batch_id, attempt)], COMMITS).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")


def run_event_stream(spark: SparkSession, source: str, root: str, tasks: DataFrame | None = None, files_per_batch: int = 1) -> EventSink:
    """Processes every file now under `source` and stops; progress is saved
    under `<root>/progress`, so the next call continues where this one ended."""
    sink = EventSink(spark, root, tasks)
    query = (
        event_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{root}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink
