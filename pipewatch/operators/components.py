"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewatch.session import job_folder, new_run_id


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links`, whose first two columns
    hold the ids a link joins; the component is the smallest id reachable.

    Each round hangs every node's larger neighbours, then its smaller ones,
    below the smallest id it knows, until each component is a star around its
    smallest id. The rounds grow with the logarithm of a chain's length. Every
    step is an aggregate, or a join that adaptive execution can split, so one
    node may hold most of the links. Links with a null end are ignored.

    Each round's links are written and read again: a checkpoint would keep the
    planner's size estimate, which every join squares, until planning stalls.
    """
    spark = links.sparkSession
    folder = job_folder(spark, "components")

    def stored(edges: DataFrame) -> DataFrame:
        path = f"{folder}/{new_run_id()}"
        edges.write.parquet(path)
        return spark.read.schema(edges.schema).parquet(path)

    a, b = (F.col(c) for c in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull())
    loops = edges.where("u = v").distinct()
    edges = stored(edges.where("u <> v").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        near = both.groupBy("u").agg(
            F.least(F.col("u"), F.min("v")).alias("low"),
            F.count_if(F.col("v") < F.col("u")).alias("below"),
            F.count_if(F.col("v") > F.col("u")).alias("above"),
        ).checkpoint()
        if near.where("below > 1 or (below > 0 and above > 0)").isEmpty():
            stars = near.select(F.col("u").alias("node"), F.col("low").alias("component"))
            alone = loops.select(F.col("u").alias("node")).join(stars, "node", "left_anti")
            return stars.unionByName(alone.withColumn("component", F.col("node")))
        raised = (
            both.where("v > u").join(near.select("u", "low"), "u")
            .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct().checkpoint()
        )
        lowest = raised.groupBy("u").agg(F.min("v").alias("low")).checkpoint()
        edges = stored(
            raised.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionByName(lowest.select("u", F.col("low").alias("v"))).distinct()
        )
