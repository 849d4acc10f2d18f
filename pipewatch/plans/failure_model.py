"""A model of which runs will fail, learnt from past runs.

A run is described by what is known when it starts: its task's family and host,
its client, the hour and the weekday. Their values are hashed to the columns of
a logistic regression, so new families, hosts or clients need no new model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewatch.functions import history as H
from pipewatch.operators import history as OH
from pipewatch.operators import runs as RU
from pipewatch.plans.common import source_folder
from pipewatch.session import new_run_id
from pipewatch.sources import tables as S

CUTOFF = "2024-07-01"
TRAITS = ["name", "host", "client_id", "hour", "weekday", "name_host", "name_client"]
COLUMNS = 1 << 16


def labelled_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ended runs of known tasks with their traits as text, and `label`, 1 if they failed."""
    h = S.read_history(spark, tables_dir)
    runs = RU.ended_runs_of_known_tasks(RU.pair_runs(OH.unique_events(h.events)), h.tasks)
    runs = runs.join(OH.signature_by_task(h.parameters), "task_id", "left")
    start, text = F.col("start_ts"), lambda c: F.coalesce(c.cast("string"), F.lit("none"))
    traits = runs.select(
        "run_event_id", "start_ts", (F.col("outcome") == "FAILED").cast("double").alias("label"),
        text(F.col("name")).alias("name"), text(F.col("host")).alias("host"), text(H.client_id(F.col("pipeline_signature"))).alias("client_id"),
        text(H.hour_of(start)).alias("hour"), text(H.weekday_of(start)).alias("weekday"),
    )
    pair = lambda a, b: F.concat_ws("|", a, b)
    return traits.withColumns({"name_host": pair("name", "host"), "name_client": pair("name", "client_id")})


def train(runs: DataFrame, ridge: float = 0.001) -> PipelineModel:
    """Fits the model to labelled runs; there must be some."""
    hasher = FeatureHasher(inputCols=TRAITS, outputCol="features", numFeatures=COLUMNS)
    return Pipeline(stages=[hasher, LogisticRegression(regParam=ridge, maxIter=50, standardization=False)]).fit(runs)


def score(model: PipelineModel, runs: DataFrame) -> DataFrame:
    """(run_event_id, p_fail) of every run."""
    return model.transform(runs).select("run_event_id", vector_to_array("probability")[1].alias("p_fail"))


def run_failure_model(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Learns from the runs that started before `cutoff`, saves the model, and
    scores the later ones with the saved model."""
    folder = f"{source_folder(spark, 'run_failure_model', tables_dir)}/{new_run_id()}"
    runs = labelled_runs(spark, tables_dir).checkpoint()
    before = F.col("start_ts") < F.lit(cutoff).cast("timestamp_ntz")
    train(runs.where(before)).write().save(folder)
    return score(PipelineModel.load(folder), runs.where(~before))
