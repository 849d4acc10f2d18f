"""Nearest neighbours by vantage-point trees, one per shard of the rows."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipewatch.llm.embedding_dedup import usable
from pipewatch.session import storage_root

NEIGHBOURS = 10
#: How much narrower than the exact bound the search looks; 1 is exact.
RELAXATION = 1.5
LEAF = 64
CELLS = 4_000_000


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of the rows of `a` and `b`, from their differences."""
    step = max(1, CELLS // max(1, b.size))
    return np.concatenate([np.sqrt(((a[i : i + step, None] - b[None]) ** 2).sum(axis=2)) for i in range(0, len(a), step)])


class VantagePointTree:
    """Each node splits its rows by their distance to one of them."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        self.rows, self.ids, self.vectors = rows, ids, vectors
        self.root = self.build(np.lexsort((rows, ids)), np.random.default_rng(5))

    def build(self, rows: np.ndarray, rng: np.random.Generator):
        if len(rows) > LEAF:
            centre = self.vectors[rng.choice(rows)]
            away = distances(self.vectors[rows], centre[None])[:, 0]
            radius = np.median(away)
            if (outside := away > radius).any():
                return centre, radius, self.build(rows[~outside], rng), self.build(rows[outside], rng)
        return rows

    def search(self, query_rows: np.ndarray, queries: np.ndarray, k: int, relaxation: float) -> tuple[np.ndarray, np.ndarray]:
        """(ids, distances) of the k nearest rows of each query, itself left
        out; places not filled have an infinite distance."""
        self.query_rows, self.queries, self.relaxation = query_rows, queries, relaxation
        self.near = np.full((len(queries), k), np.inf)
        self.near_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.visit(self.root, np.arange(len(queries)))
        return self.near_ids, self.near

    def visit(self, node, active: np.ndarray) -> None:
        """All `active` queries go down together: each first to the side it
        lies on, then to the other, unless its k-th distance rules that out."""
        if not len(active):
            return
        if isinstance(node, np.ndarray):
            return self.scan(node, active)
        centre, radius, inside, outside = node
        away = distances(self.queries[active], centre[None])[:, 0] - radius
        within = away <= 0
        self.visit(inside, active[within])
        self.visit(outside, active[~within])
        open_ = np.abs(away) <= self.near[active, -1] / self.relaxation
        self.visit(outside, active[within & open_])
        self.visit(inside, active[~within & open_])

    def scan(self, rows: np.ndarray, active: np.ndarray) -> None:
        found = distances(self.queries[active], self.vectors[rows])
        ids = np.broadcast_to(self.ids[rows], found.shape)
        found = np.where(self.rows[rows] == self.query_rows[active, None], np.inf, found)
        ids, found = np.c_[self.near_ids[active], ids], np.c_[self.near[active], found]
        best = np.lexsort((ids, found), axis=1)[:, : self.near.shape[1]]
        self.near_ids[active] = np.take_along_axis(ids, best, 1)
        self.near[active] = np.take_along_axis(found, best, 1)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = NEIGHBOURS, relaxation: float = RELAXATION
) -> DataFrame:
    """(query_id, rank, key, score): for every row where `is_query` holds, the k
    other rows at the smallest Euclidean distance (`score`), nearest first and
    ties by smaller key.

    `relaxation` 1 searches exactly; larger values skip branches that may still
    hold a neighbour. Vectors that are null, zero, or hold null or non-finite
    components take no part, nor do rows with a null key; vectors are compared
    with those of their own length. Rows that repeat a key are rows of their own,
    as queries too. Each shard is one tree, built once, which all queries visit.
    """
    storage_root(vectors.sparkSession)
    rows = vectors.where(usable(vector) & F.col(key).isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
        F.size(vector).alias("length"), is_query.alias("asks"),
    ).checkpoint()
    n = rows.count()
    shards = math.ceil(n / min(65_536, max(1_024, 8 * math.isqrt(n)))) or 1
    held = rows.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")).withColumn("asks", F.lit(False))
    asked = rows.where("asks").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Of each shard the rows come first, then the queries."""
        at, waiting, tree = None, [], None
        for batch in batches:
            for (length, shard, asks), part in batch.groupby(["length", "shard", "asks"]):
                if (length, shard) != at:
                    at, waiting, tree = (length, shard), [], None
                if not asks:
                    waiting.append(part)
                    continue
                if not waiting:
                    continue
                if tree is None:
                    all_rows = pd.concat(waiting)
                    tree = VantagePointTree(all_rows["row"].to_numpy(), all_rows["id"].to_numpy(), np.stack(all_rows["vector"].to_numpy()))
                ids, score = tree.search(part["row"].to_numpy(), np.stack(part["vector"].to_numpy()), k, relaxation)
                found = np.isfinite(score)
                asking = part[["row", "id"]].to_numpy().repeat(found.sum(axis=1), axis=0)
                yield pd.DataFrame({"row": asking[:, 0], "query_id": asking[:, 1], "id": ids[found], "score": score[found]})

    where = ["length", "shard"]
    dealt = held.unionByName(asked).repartition(shards, *where).sortWithinPartitions(*where, "asks")
    found = dealt.mapInPandas(search, "row long, query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("row").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
