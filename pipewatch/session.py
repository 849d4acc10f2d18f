"""Spark session defaults and the shared storage folder of a job.

Jobs never create their own session; callers pass one. `build_session` is a
convenience for scripts and tests with settings suited to these workloads:
adaptive execution (runtime broadcast of small join sides, skew splitting,
partition coalescing), UTC session time and no web UI.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "pipewatch", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    Taken from the session's `spark.checkpoint.dir`. Only a local-mode session
    without that setting gets a fresh scratch folder of its own, since a
    machine-local folder is not shared by the executors of a cluster.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="pipewatch-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def local_path(uri: str) -> str | None:
    """The local path of a `file:` URI or plain path, else None."""
    if uri.startswith("file:"):
        rest = uri[len("file:"):]
        return "/" + rest.lstrip("/")
    if ":" not in uri.split("/", 1)[0]:
        return uri
    return None


def job_folder(spark: SparkSession, job: str) -> str:
    """A stable folder for one job's stored tables and stream progress."""
    root = storage_root(spark)
    local = local_path(root)
    if local is not None:
        path = f"{local}/pipewatch/{job}"
        os.makedirs(path, exist_ok=True)
        return path
    return f"{root}/pipewatch/{job}"


def new_run_id() -> str:
    """Sortable, unique identifier of one write; later runs sort higher."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"
