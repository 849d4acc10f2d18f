"""Near-duplicate embeddings by random hyperplanes and exact cosine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipewatch.llm.blocks import linked_rows
from pipewatch.session import storage_root

THRESHOLD = 0.98
RECALL = 0.999


def usable(vector: str | Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and
    not only zeros."""
    v = F.col(vector) if isinstance(vector, str) else vector
    broken = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return v.isNotNull() & ~broken & F.exists(v, lambda x: x != 0)


def table_shape(rows: int, threshold: float, recall: float = RECALL) -> tuple[int, int]:
    """(tables, bits): enough bits that unrelated vectors seldom share a side
    of every plane, enough tables that vectors at the threshold share one with
    probability `recall`."""
    bits = min(62, math.ceil(math.log2(max(2, rows))) + 4)
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log(1 - recall) / math.log(1 - same)), bits


def stacked(vectors: pd.Series) -> np.ndarray:
    """Unit vectors in double precision. Scaling by the largest component first
    keeps the squares of very large and very small ones in range."""
    v = np.stack(vectors.to_numpy()).astype(np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def cosine_links(a: pd.DataFrame, b: pd.DataFrame, threshold: float) -> np.ndarray:
    """Pairs with enough cosine that share no earlier table, so that every pair
    is linked in one table only."""
    link = stacked(a["vector"]) @ stacked(b["vector"]).T >= threshold
    if link.any():
        left, right = np.stack(a["sides"].to_numpy()), np.stack(b["sides"].to_numpy())
        for earlier in range(a["table"].iat[0]):
            link &= left[:, earlier, None] != right[None, :, earlier]
    return link


def embedding_dedup(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", group: str = "label", threshold: float = THRESHOLD) -> DataFrame:
    """(key, n_links, component_id, kept) of every row of `vectors`.

    Rows of the same non-null `group` are linked if the cosine of their vectors
    is at least `threshold`. `component_id` is the smallest key reachable by
    links, and the row that has it is kept. Vectors that are null, zero, or hold
    null or non-finite components link with nothing, nor do vectors of different
    lengths. Equal vectors are compared once, as one vector with copies. Rows that
    repeat a key are rows of their own. Rows with a null key have no component
    and are not kept.
    """
    storage_root(vectors.sparkSession)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(group).alias("grp"), F.col(vector).cast("array<double>").alias("vector"))
    fit = rows.where(usable("vector") & F.col("grp").isNotNull() & F.col("id").isNotNull())
    distinct = fit.groupBy("grp", "vector").agg(F.min("id").alias("lead"), F.count("*").alias("copies"))
    distinct = distinct.withColumn("rep", F.monotonically_increasing_id()).checkpoint()
    tables, bits = table_shape(distinct.count(), threshold)

    def sides(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        value = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            for length, part in batch.groupby(batch["vector"].map(len)):
                planes = np.random.default_rng(length).standard_normal((length, tables * bits))
                above = (stacked(part["vector"]) @ planes > 0).reshape(len(part), tables, bits)
                yield pd.DataFrame({"id": part["rep"], "copies": part["copies"], "grp": part["grp"], "vector": part["vector"], "sides": list(above @ value)})

    signed = distinct.mapInPandas(sides, f"id long, copies long, grp {dict(distinct.dtypes)['grp']}, vector array<double>, sides array<long>").checkpoint()
    members = signed.select("id", "grp", F.size("vector").alias("length"), F.posexplode("sides").alias("table", "side")).select(
        F.xxhash64("grp", "length", "table", "side").alias("key"), "id", F.col("length").alias("weight"), "table"
    )
    links = linked_rows(members, signed.select("id", "copies", "vector", "sides"), lambda a, b: cosine_links(a, b, threshold))
    linked = distinct.select("rep", "lead").join(links.withColumnRenamed("id", "rep"), "rep").checkpoint()
    leads = linked.groupBy("component").agg(F.min("lead").alias("component_id"))
    found = distinct.join(linked.join(leads, "component").select("rep", "links", "component_id"), "rep", "left").checkpoint()
    of_row = fit.select("id", "grp", "vector").join(found, ["grp", "vector"]).select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "lead").alias("component_id")
    )
    alone = rows.where(~(usable("vector") & F.col("grp").isNotNull() & F.col("id").isNotNull())).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")
    )
    return of_row.unionByName(alone).select(
        F.col("id").alias(key), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept")
    )
