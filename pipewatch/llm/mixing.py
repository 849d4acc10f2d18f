"""Mixing sources of documents to target weights, without sorting."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipewatch.session import storage_root

WEIGHTS = (1.0, 2.0, 3.0)
MOST_REPEATS = 3
LEVEL_BITS = 10
LEVELS = 4
#: A source is near its target from this share on. It gets there in a few rounds.
NEAR = 0.001
ROUNDS = 12
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shared_out(total: float, sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Shares `total` by weight, no share being above `most` times its size;
    what is cut off is shared again by weight among the rest."""
    targets, rest, free = [0.0] * len(sizes), float(total), list(range(len(sizes)))
    while free:
        unit = rest / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * unit > most * sizes[i]]
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else weights[i] * unit
            rest -= targets[i]
        free = [i for i in free if i not in full] if full else []
    return targets


NO_LIMIT = (1 << 63) - 1


@dataclass
class Plan:
    """How a source is taken: whole `passes`, and once more the rows of any band
    (from hash, to hash, size at most). `budget` is what is left to take, by rows
    with a hash from `low` to `high` and of `most` words at most. `passed_over` is
    the first row, and its size, that was too long for what was left."""

    size: int
    target: float
    passes: int
    budget: float
    bound: int = 0
    low: int = 0
    high: int = 1 << LEVEL_BITS * LEVELS
    most: int = NO_LIMIT
    bands: list[tuple[int, int, int]] = field(default_factory=list)
    passed_over: tuple[int, int] | None = None
    whole: float = 0.0
    fixed: int = 0

    def __post_init__(self) -> None:
        self.whole = self.budget

    def is_open(self) -> bool:
        return self.budget > NEAR * self.target and self.low < self.high

    def pass_over(self, size: int) -> None:
        """Takes the rows below `bound`. The one there is too long for what is left,
        and the search goes on behind it for shorter ones."""
        self.passed_over = self.passed_over or (self.bound, size)
        self.bands.append((self.low, self.bound, self.most))
        self.low, self.most, self.bound = self.bound + 1, math.floor(self.budget), 0

    def end(self, taken: int) -> None:
        """Takes all rows that fit, `taken` words. If they are too few, the row that
        was passed over is taken instead, and what lies before it fills the rest."""
        self.bands.append((self.low, self.high, self.most))
        self.budget -= taken
        self.low = self.high
        if self.budget > NEAR * self.target and self.passed_over and self.passed_over[1] <= self.whole:
            at, size = self.passed_over
            self.bands = [*self.bands[: self.fixed], (at, at + 1, NO_LIMIT)]
            self.fixed += 1
            self.whole = self.budget = self.whole - size
            self.low, self.high, self.most, self.bound, self.passed_over = 0, at, NO_LIMIT, 0, None


def with_plan(rows: DataFrame, source: str, plans: dict[str | None, Plan]) -> DataFrame:
    """`rows` with the plan of their source as the struct `_mix`. The plans, made on
    the driver, are one row per source, so they are broadcast and no text moves."""
    bands = "array<struct<low: long, high: long, most: long>>"
    schema = f"_mix_source string, _mix struct<size: long, target: double, passes: int, budget: double, bound: long, low: long, high: long, most: long, bands: {bands}>"
    table = rows.sparkSession.createDataFrame([(name, astuple(plan)[:9]) for name, plan in plans.items()], schema)
    return rows.join(F.broadcast(table), rows[source].eqNullSafe(table["_mix_source"])).drop("_mix_source")


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """`docs` with `size` (words), `source_size`, `target` and `copies`: how
    often the mix takes each row, from 0 to `most`.

    The sources share the size of all rows by `weights`, given out in turn by
    code point order, null last. A source whose target exceeds its size is taken
    whole as often as it fits; the remainder goes to the rows whose key hashes
    below a threshold. Histograms over hash buckets find the thresholds of all
    sources at once, and only the bucket on the boundary is counted more finely.
    If a long text lies on the boundary, further rounds fill what is left with
    shorter ones, up to NEAR of the target. The number of scans depends on LEVELS
    and ROUNDS only. Columns of the same names are replaced, and rows that repeat a
    key are taken alike. The sources themselves, one row each, pass through the
    driver, which weighs them.
    """
    storage_root(docs.sparkSession)
    bits = LEVEL_BITS * LEVELS
    hashed = F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - bits)
    rows = docs.select(F.col(source).alias("source"), word_count(text).alias("size"), hashed.alias("hash")).checkpoint()
    sizes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = shared_out(sum(sizes.values()), [sizes[s] for s in names], [weights[i % len(weights)] for i in range(len(names))], most)
    plans = {}
    for name, target in zip(names, targets):
        passes = min(most, int(target // sizes[name])) if sizes[name] else 0
        plans[name] = Plan(sizes[name], target, passes, target - passes * sizes[name])

    for _ in range(ROUNDS):
        open_ = {name: plan for name, plan in plans.items() if plan.is_open()}
        for level in range(1, LEVELS + 1):
            if not open_:
                break
            bucket = F.shiftright("hash", bits - LEVEL_BITS * level)
            inside = (F.col("hash") >= F.col("_mix.low")) & (F.col("hash") < F.col("_mix.high")) & (F.shiftright(bucket, LEVEL_BITS) == F.col("_mix.bound"))
            counts = with_plan(rows, "source", open_).where(inside & (F.col("size") <= F.col("_mix.most"))).groupBy("source", "_mix.budget", bucket.alias("bucket"))
            # A source has 2 ** LEVEL_BITS buckets at most.
            upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
            sums = counts.agg(F.sum("size").alias("size")).withColumn("upto", upto).groupBy("source").agg(
                F.min(F.when(F.col("upto") > F.col("budget"), F.struct("bucket", "upto", "size"))).alias("at"), F.sum("size").alias("all")
            )
            found = {r["source"]: (r["at"], r["all"]) for r in sums.collect()}
            for name, plan in list(open_.items()):
                at, taken = found.get(name, (None, 0))
                if at is None:
                    plan.end(taken)
                    del open_[name]
                    continue
                plan.bound = at["bucket"]
                plan.budget -= at["upto"] - at["size"]
                if level == LEVELS:
                    plan.pass_over(at["size"])

    out = with_plan(docs.drop("size", "source_size", "target", "copies"), source, plans)
    size = word_count(text)
    chosen = F.exists("_mix.bands", lambda b: (hashed >= b["low"]) & (hashed < b["high"]) & (size <= b["most"]))
    return out.withColumns({
        "size": size,
        "source_size": F.col("_mix.size"),
        "target": F.col("_mix.target"),
        "copies": F.col("_mix.passes") + chosen.cast("int"),
    }).drop("_mix")
