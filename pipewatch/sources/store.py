"""Append-only stored tables with replace-by-key semantics.

A write never deletes anything: it appends its rows under a new run id and
then appends one commit row per key it covers. Readers keep, per key, the rows
of the newest committed run, so a rerun replaces a key's earlier output (even
with no rows at all) and an interrupted write, which has no commit, stays
invisible. Old runs remain on disk until an operator prunes them.

A table that is written often is compacted from time to time: its current rows
are copied to a new generation, from which readers and writers go on, so reads
don't slow down with the number of writes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipewatch.session import new_run_id
from pipewatch.sources.files import file_system

RUN = "_run"
#: Streams compact their tables after so many batches.
COMPACT_EVERY = 50
#: Rows that one task gets to sort, join or group.
PART_ROWS = 250_000


def generation(root: str) -> str:
    """The folder that holds the table's newest complete generation."""
    files, path = file_system(root)
    names = [i.base_name for i in files.get_file_info(fs.FileSelector(f"{path}/generations", allow_not_found=True))]
    for name in sorted(names, reverse=True):
        if files.get_file_info(f"{path}/generations/{name}/commits/_SUCCESS").type == fs.FileType.File:
            return f"{root}/generations/{name}"
    return root


def write_replacing(
    df: DataFrame,
    root: str,
    keys: Sequence[str] = (),
    covered: DataFrame | None = None,
    partition_by: Sequence[str] = (),
) -> str:
    """Stores `df` under `root`, replacing earlier output for every key in
    `covered` (default: the keys present in `df`; with no keys, the whole
    table). Returns the run id."""
    return _write(df, generation(root), keys, covered, partition_by)


def _write(df: DataFrame, root: str, keys: Sequence[str], covered: DataFrame | None = None, partition_by: Sequence[str] = ()) -> str:
    run = new_run_id()
    keys = list(keys)
    data = df.withColumn(RUN, F.lit(run))
    data.write.mode("append").partitionBy(RUN, *partition_by).parquet(f"{root}/data")
    spark = df.sparkSession
    if keys:
        scope = covered if covered is not None else df
        commits = scope.select(*keys).distinct().withColumn(RUN, F.lit(run))
    else:
        commits = spark.range(0, 1, 1, 1).select(F.lit(run).alias(RUN))
    commits.write.mode("append").parquet(f"{root}/commits")
    return run


def stored_in_range(stored: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """The stored rows between a batch's lowest and highest key. Only they can
    repeat one of its rows, and the scan can skip the others by their statistics."""
    low, high = batch.agg(F.min(key), F.max(key)).first()
    return stored.where(F.col(key).between(low, high))


def parts_for(*tables: DataFrame) -> int:
    """Into how many parts to deal out the rows of tables that meet in one step.
    A task's memory then stays the same however large they are."""
    return sum(t.count() for t in tables) // PART_ROWS + 1


def read_latest(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str] = ()) -> DataFrame:
    """The current content of a table written by `write_replacing`."""
    root, keys = generation(root), list(keys)
    run = T.StructField(RUN, T.StringType())
    data_schema = T.StructType([*schema.fields, run])
    commit_schema = T.StructType([*[schema[k] for k in keys], run])
    data = spark.read.schema(data_schema).option("basePath", f"{root}/data").parquet(f"{root}/data")
    commits = spark.read.schema(commit_schema).parquet(f"{root}/commits")
    latest = commits.groupBy(*keys).agg(F.max(RUN).alias(RUN))
    # Every run has a folder; naming the current ones lets the scan skip the rest.
    data = data.where(F.col(RUN).isin([r[RUN] for r in latest.select(RUN).distinct().collect()]))
    if keys:
        data = data.join(latest, [*keys, RUN], "left_semi")
    return data.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def compact(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str] = ()) -> None:
    """Starts a new generation with the table's current rows. It counts from its
    commit on; until then, and if it stops before, the old one stays in place.
    Nobody else may write to the table meanwhile."""
    _write(read_latest(spark, root, schema, keys), f"{root}/generations/{new_run_id()}", keys)


def content_label(*tables: DataFrame) -> str:
    """A label that equal rows share, whatever their order."""
    parts = []
    for table in tables:
        row = F.xxhash64(*table.columns)
        n, total = table.agg(F.count("*"), F.sum(row.cast("decimal(38,0)"))).first()
        parts.append(f"{n}-{total or 0}")
    return "content-" + "-".join(parts)


def is_written(root: str) -> bool:
    """Whether anything was committed below `root`."""
    files, path = file_system(root)
    return files.get_file_info(f"{path}/commits/_SUCCESS").type == fs.FileType.File


class Release:
    """Tables that belong together. They are written one by one and published by
    a single commit, so readers see all of them or those of the release before."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.run = spark, root, new_run_id()

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Writes a table and returns it as written."""
        table.write.parquet(f"{self.root}/{self.run}/{name}")
        return self.spark.read.schema(table.schema).parquet(f"{self.root}/{self.run}/{name}")

    def publish(self) -> None:
        self.spark.range(1).select(F.lit(self.run).alias(RUN)).write.mode("append").parquet(f"{self.root}/commits")


def read_released(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the newest release below `root`."""
    run = spark.read.schema(f"{RUN} string").parquet(f"{root}/commits").agg(F.max(RUN)).first()[0]
    return spark.read.parquet(f"{root}/{run}/{name}")
