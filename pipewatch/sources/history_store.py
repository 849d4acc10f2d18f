"""Stored history tables fed by successive, possibly overlapping exports.

Merging a batch upserts tasks by id and parameters by (task_id, name), a
later batch replacing earlier values, and inserts each event id not stored
yet. A batch writes its rows under a fresh attempt id and then appends one
commit row; readers only see committed attempts, so a batch commits entirely
or not at all, and a merge that stopped half way leaves nothing visible.
Every batch has a label, by default drawn from its content. A batch that is
committed already is skipped, so restarts and repeats change nothing, even if
newer batches came in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipewatch import schemas
from pipewatch.operators.history import unique_events
from pipewatch.session import new_run_id
from pipewatch.sources.store import content_label, parts_for, stored_in_range

ATTEMPT = "_attempt"
COMMIT_SCHEMA = T.StructType([T.StructField(ATTEMPT, T.StringType()), T.StructField("label", T.StringType())])


def unstored_events(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per event id of the batch that is not stored yet."""
    known = stored_in_range(stored, batch).select("id")
    parts = parts_for(batch, known)
    return unique_events(batch, parts).join(known.repartition(parts, "id"), "id", "left_anti")


class HistoryStore:
    TABLES = {
        "task_events": schemas.TASK_EVENTS,
        "tasks": schemas.TASKS,
        "task_parameters": schemas.TASK_PARAMETERS,
    }

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame:
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits")

    def committed(self, label: str) -> bool:
        return self._commits().where(F.col("label") == label).limit(1).count() > 0

    def _raw(self, table: str) -> DataFrame:
        schema = T.StructType([*self.TABLES[table].fields, T.StructField(ATTEMPT, T.StringType())])
        data = self.spark.read.schema(schema).parquet(f"{self.root}/{table}")
        return data.join(self._commits().select(ATTEMPT), ATTEMPT, "left_semi")

    def events(self) -> DataFrame:
        return self._raw("task_events").drop(ATTEMPT)

    def _latest(self, table: str, keys: list[str]) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(F.col(ATTEMPT).desc())
        return self._raw(table).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", ATTEMPT)

    def tasks(self) -> DataFrame:
        return self._latest("tasks", ["id"])

    def parameters(self) -> DataFrame:
        return self._latest("task_parameters", ["task_id", "name"])

    def initialise(self) -> None:
        """Creates empty tables, so reads work before the first merge."""
        empty = self.spark.createDataFrame([], COMMIT_SCHEMA)
        empty.write.mode("append").parquet(f"{self.root}/commits")
        for name, schema in self.TABLES.items():
            s = T.StructType([*schema.fields, T.StructField(ATTEMPT, T.StringType())])
            self.spark.createDataFrame([], s).write.mode("append").partitionBy(ATTEMPT).parquet(f"{self.root}/{name}")

    def merge(self, events: DataFrame, tasks: DataFrame, parameters: DataFrame, label: str | None = None) -> str:
        """Merges one export batch. `label` names the batch, by default after its
        content; a batch that is already committed is skipped."""
        label = label or content_label(events, tasks, parameters)
        if self.committed(label):
            return label
        attempt = new_run_id()
        stamp = F.lit(attempt).alias(ATTEMPT)
        new_events = unstored_events(events.where(F.col("id").isNotNull()), self.events())
        # A batch holding two values for one key keeps one of them, the same one on every rerun.
        # Few keys repeat, so rows are dealt out by key before they are sorted.
        batch_tasks = tasks.where(F.col("id").isNotNull()).repartition("id").groupBy("id").agg(F.max(F.struct("task_id", "name", "host")).alias("t")).select(
            "id", "t.*"
        )
        batch_params = (
            parameters.where(F.col("task_id").isNotNull() & F.col("name").isNotNull())
            .repartition("task_id", "name")
            .groupBy("task_id", "name")
            .agg(F.max("value").alias("value"))
        )
        for name, df in (("task_events", new_events), ("tasks", batch_tasks), ("task_parameters", batch_params)):
            cols = [f.name for f in self.TABLES[name].fields]
            df.select(*cols, stamp).write.mode("append").partitionBy(ATTEMPT).parquet(f"{self.root}/{name}")
        commit = self.spark.createDataFrame([(attempt, label)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        return attempt
