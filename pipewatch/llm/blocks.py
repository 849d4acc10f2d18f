"""Exact comparison of all rows that share a key, however many they are."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewatch.operators.components import connected_components

BLOCK_ROWS = 1024
BLOCK_WEIGHT = 1_000_000

#: Says of two groups of rows which pairs are linked (rows of one x rows of the other).
Similar = Callable[[pd.DataFrame, pd.DataFrame], np.ndarray]


def meeting_groups(members: DataFrame) -> DataFrame:
    """Deals out `members` (key, id, weight, ...) so that every two rows of a
    key meet in exactly one group (task, low, high), and groups stay small.

    A key with many or heavy rows is cut into blocks by the hash of the id, and
    each pair of blocks is a group. The other keys are packed together, by the
    hash of the key, into groups marked by low = -1. Keys with one row go.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("n"), F.sum("weight").alias("w")).where("n > 1").checkpoint()
    small = (F.col("n") <= BLOCK_ROWS) & (F.col("w") <= BLOCK_WEIGHT)
    load = sizes.where(small).agg(F.greatest(F.sum("w") / BLOCK_WEIGHT, F.sum("n") / BLOCK_ROWS)).first()[0]
    packs = int(load or 0) * 2 + 1
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("w") / BLOCK_WEIGHT)).cast("int")
    rows = members.join(sizes, "key").withColumn("blocks", blocks)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    one = F.col("blocks") == 1
    return rows.select(
        *members.columns,
        "block",
        F.when(one, F.pmod(F.xxhash64("key"), F.lit(packs))).otherwise(F.col("key")).alias("task"),
        F.when(one, -1).otherwise(F.least("block", "other")).alias("low"),
        F.when(one, -1).otherwise(F.greatest("block", "other")).alias("high"),
    )


def linked_labels(a: np.ndarray, b: np.ndarray, link: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row reaches through the links of a block."""
    while True:
        low_a = np.minimum(a, np.where(link, b[None, :], np.iinfo(np.int64).max).min(axis=1))
        low_b = np.minimum(b, np.where(link, low_a[:, None], np.iinfo(np.int64).max).min(axis=0))
        if (low_a == a).all() and (low_b == b).all():
            return a, b
        a, b = low_a, low_b


def compare_group(rows: pd.DataFrame, similar: Similar) -> pd.DataFrame:
    """(id, links, label) of the rows of one group: how many rows they link to,
    copies counted, and an id that they are connected with."""
    found = []
    for _, part in rows.groupby("key", sort=False):
        crossing = part["low"].iat[0] != part["high"].iat[0]
        first = part["block"] == part["low"]
        a, b = (part[first], part[~first]) if crossing else (part, part)
        if not len(a) or not len(b):
            continue
        link = similar(a, b)
        if not crossing:
            np.fill_diagonal(link, False)
        if not link.any():
            continue
        ids = a["id"].to_numpy(), b["id"].to_numpy()
        low = linked_labels(*ids, link)
        sides = [(ids[0], link @ b["copies"].to_numpy(), low[0])]
        if crossing:
            sides.append((ids[1], a["copies"].to_numpy() @ link, low[1]))
        found += [pd.DataFrame({"id": i, "links": n, "label": label})[n > 0] for i, n, label in sides]
    return pd.concat(found) if found else pd.DataFrame({"id": [], "links": [], "label": []}, dtype="int64")


def linked_rows(members: DataFrame, payload: DataFrame, similar: Similar) -> DataFrame:
    """(id, links, component) of every id that is linked to another.

    `members` (key, id, weight, ...) says who may be compared, `payload` (id,
    copies, ...) holds what `similar` looks at. Only counts and a spanning set
    of links leave a group, never all its pairs. A pair must not be linked
    under two keys."""
    rows = meeting_groups(members).join(payload, "id")
    found = rows.groupBy("task", "low", "high").applyInPandas(
        lambda group: compare_group(group, similar), "id long, links long, label long"
    ).checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    return links.join(connected_components(found.select("id", "label")).withColumnRenamed("node", "id"), "id")
