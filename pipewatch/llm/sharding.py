"""Dealing documents out to shards of equal bytes by histogram sort."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipewatch.session import storage_root

SHARDS = 16
KEY_BITS = 62
PROBE_BITS = 10
#: By how much of a shard a boundary may miss its place, and how much more it
#: may miss it to keep equal texts together.
TOLERANCE = 0.002
GROUP_TOLERANCE = 0.05
RANGE_ROWS = 2_000


@dataclass
class Splitter:
    """A boundary between shards, sought in `width` key values from `low` on.

    `below` is the bytes of all smaller keys. Once a single text holds the
    boundary, `text` is its key and the search goes on among its rows' ids."""

    ideal: float
    low: int = 0
    width: int = 1 << KEY_BITS
    below: int = 0
    text: int | None = None
    settled: bool = False

    def as_key(self) -> tuple[int, int]:
        """The first (text, id) key that lies above the boundary."""
        return (self.low, 0) if self.text is None else (self.text, self.low)


def positive_hash(column: str | Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column), 64 - KEY_BITS)


def probe(rows: DataFrame, splitters: list[Splitter]) -> dict[tuple, list]:
    """The bytes in each of 2 ** PROBE_BITS equal parts of every open range."""
    ranges = sorted({(s.text, s.low, s.width) for s in splitters if not s.settled}, key=lambda r: (r[0] is None, r))
    which, part = F.lit(None).cast("int"), F.lit(None).cast("long")
    for i, (text, low, width) in enumerate(ranges):
        value = F.col("text_key" if text is None else "id_key")
        inside = (value >= low) & (value - low < width) & (F.lit(True) if text is None else F.col("text_key") == text)
        which = F.when(inside, i).otherwise(which)
        part = F.when(inside, F.floor((value - low) / max(1, width >> PROBE_BITS))).otherwise(part)
    value = F.when(which.isin([i for i, r in enumerate(ranges) if r[0] is None]), F.col("text_key")).otherwise(F.col("id_key"))
    counts = rows.select(which.alias("which"), part.alias("part"), value.alias("value"), "size").where("which is not null")
    found: dict[tuple, list] = {r: [] for r in ranges}
    for r in counts.groupBy("which", "part").agg(F.sum("size").alias("size"), F.min("value").alias("first"), F.max("value").alias("last")).collect():
        found[ranges[r["which"]]].append((r["first"], r["last"], r["size"]))
    return {r: sorted(parts) for r, parts in found.items()}


def refine(s: Splitter, parts: list[tuple[int, int, int]], shard: float) -> None:
    """Moves a splitter to the part that holds its ideal place, or settles it."""
    for first, last, size in parts:
        if s.below + size < s.ideal:
            s.below += size
            continue
        before, after = s.ideal - s.below, s.below + size - s.ideal
        allowed = TOLERANCE if first < last else GROUP_TOLERANCE
        one_row = first == last and s.text is not None
        if min(before, after) <= allowed * shard or one_row:
            s.low, s.settled = (first if before <= after else last + 1), True
        elif first == last:
            s.text, s.low, s.width = first, 0, 1 << KEY_BITS
        else:
            s.low, s.width = first, last - first + 1
        return
    s.low, s.settled = s.low + s.width, True


def find_splitters(rows: DataFrame, shards: int) -> list[Splitter]:
    """Boundaries that cut (text_key, id_key, size) into shards of equal size.
    Every round counts exact bytes between probes and narrows all ranges."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    splitters = [Splitter(total * i / shards) for i in range(1, shards)]
    while any(not s.settled for s in splitters):
        found = probe(rows, splitters)
        for s in splitters:
            if not s.settled:
                refine(s, found[s.text, s.low, s.width], total / shards)
    return splitters


def shard_by_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """(key, size, text_crc32, shard, slot) of every row of `docs`.

    `size` is the text's UTF-8 bytes plus 1, and the shards' sizes are as equal
    as whole rows allow. Rows with equal texts lie in one shard, unless that
    would shift a boundary by more than GROUP_TOLERANCE of a shard. Slots number
    a shard's rows from 0, in an order that does not depend on the text. Null
    texts count as empty, and rows that repeat a key are rows of their own.
    """
    storage_root(docs.sparkSession)
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key), (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content.cast("binary")).alias("text_crc32"),
        positive_hash(content).alias("text_key"), positive_hash(F.col(key)).alias("id_key"),
    ).checkpoint()
    shard = F.lit(0)
    for s in find_splitters(rows.select("text_key", "id_key", "size"), shards):
        text_key, id_key = s.as_key()
        shard += ((F.col("text_key") > text_key) | ((F.col("text_key") == text_key) & (F.col("id_key") >= id_key))).cast("int")
    # Slots are numbered in short ranges of the id's hash, each starting where the one before ends.
    ranges = math.ceil(rows.count() / shards / RANGE_ROWS) or 1
    placed = rows.withColumn("shard", shard).withColumn("range", F.floor(F.col("id_key") / (2**KEY_BITS / ranges)))
    counts = placed.groupBy("shard", "range").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("range")) - F.col("count")
    starts = counts.select("shard", "range", before.alias("start"))
    order = F.row_number().over(Window.partitionBy("shard", "range").orderBy("id_key", "text_key"))
    return placed.withColumn("order", order).join(starts, ["shard", "range"]).select(
        key, "size", "text_crc32", "shard", (F.col("start") + F.col("order") - 1).cast("long").alias("slot")
    )
