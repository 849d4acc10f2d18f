"""Readers for the scheduler history and log line tables.

Every table is read with its declared schema, so only the declared columns
reach the plan and Parquet pruning and filter pushdown apply from the scan.
Exports in Parquet are the main path; `read_history_jdbc` reads the same tables
from the scheduler's database in parallel ranges of the key column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewatch import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One exported table `<tables_dir>/<name>.parquet` with its declared columns."""
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class History:
    """The three scheduler history tables."""

    events: DataFrame
    tasks: DataFrame
    parameters: DataFrame


def read_history(spark: SparkSession, tables_dir: str) -> History:
    return History(
        events=read_table(spark, tables_dir, "task_events"),
        tasks=read_table(spark, tables_dir, "tasks"),
        parameters=read_table(spark, tables_dir, "task_parameters"),
    )


def key_range(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple[int, int]:
    """The lowest and highest key of a database table; (0, 0) if it is empty."""
    ends = f"(SELECT min({key}) AS low, max({key}) AS high FROM {table}) AS ends"
    low, high = spark.read.jdbc(url, ends, properties=properties).first()
    return int(low or 0), int(high or 0)


def read_history_jdbc(
    spark: SparkSession,
    url: str,
    properties: dict,
    num_partitions: int = 64,
    bounds: dict | None = None,
    schema_prefix: str = "public.",
) -> History:
    """The history tables from the scheduler's database.

    Each table is split into `num_partitions` range scans of its integer key
    (`id` or `task_id`), from the table's lowest key to its highest. `bounds`
    maps a table name to other (lower, upper) keys, which only shape the ranges
    and never drop rows. Timestamps load
    as TIMESTAMP_NTZ, as the database stores them without a zone. Partitioned
    scans use separate connections and share no snapshot, so read a closed
    date window or an export when the result must be repeatable.
    """
    opts = {**properties, "preferTimestampNTZ": "true"}
    keys = {"task_events": "id", "tasks": "id", "task_parameters": "task_id"}
    frames = {}
    for name, key in keys.items():
        lower, upper = (bounds or {}).get(name) or key_range(spark, url, f"{schema_prefix}{name}", key, opts)
        raw = spark.read.jdbc(
            url,
            f"{schema_prefix}{name}",
            column=key,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=num_partitions,
            properties=opts,
        )
        schema = schemas.TABLE_SCHEMAS[name]
        frames[name] = raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return History(frames["task_events"], frames["tasks"], frames["task_parameters"])


def read_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "subscriptions")


def read_script_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "script_log_lines")


def read_engine_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "engine_log_lines")
