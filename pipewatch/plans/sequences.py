"""Sequences of log messages that lead up to a step log's first error."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipewatch.functions import logs as LG
from pipewatch.operators import logs as OL
from pipewatch.session import storage_root
from pipewatch.sources import tables as S

MIN_LOGS = 10
MIN_PERCENT = 10
#: Patterns are looked for in clean logs so many at a time.
PATTERNS_AT_ONCE = 100_000
#: Longer than any pattern, and rows of a projected database that one task holds.
ANY_LENGTH, LOCAL_ROWS = 2**31 - 1, 32_000_000


def closed_patterns(patterns: DataFrame) -> DataFrame:
    """Those of all frequent `patterns` (pattern, logs) that no longer one is as
    frequent as. If any longer pattern is, so is one with a single message more: each
    pattern is therefore compared with those that shorten to it by one."""
    place = F.explode(F.sequence(F.lit(1), F.size("pattern")))
    longer = patterns.where(F.size("pattern") > 1).withColumn("at", place).select(
        F.concat(F.slice("pattern", 1, F.col("at") - 1), F.slice("pattern", F.col("at") + 1, F.size("pattern"))).alias("pattern"), F.col("logs").alias("longer_logs")
    )
    most = longer.groupBy("pattern").agg(F.max("longer_logs").alias("longer_logs"))
    return patterns.join(most, "pattern", "left").where(F.coalesce("longer_logs", F.lit(0)) < F.col("logs")).select("pattern", "logs")


class PatternTree:
    """Patterns by their common beginnings, to find all that a sequence holds."""

    def __init__(self, patterns: Sequence[Sequence[int]]):
        self.root: dict = {}
        for i, pattern in enumerate(patterns):
            node = self.root
            for message in pattern:
                node = node.setdefault(message, {})
            node[None] = i

    def held(self, sequence: Sequence[int]) -> Iterator[int]:
        """The numbers of the patterns whose messages occur in this order, with or
        without others in between. Each message is matched as early as it can be."""
        places = defaultdict(list)
        for place, message in enumerate(sequence):
            places[message].append(place)
        todo = [(self.root, 0)]
        while todo:
            node, start = todo.pop()
            for message, below in node.items():
                if message is None:
                    yield below
                elif (i := bisect_left(known := places.get(message, ()), start)) < len(known):
                    todo.append((below, known[i] + 1))


def logs_holding(sequences: DataFrame, patterns: list[Sequence[int]]) -> list[int]:
    """How many of the `sequences` hold each pattern."""
    tree = PatternTree(patterns)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, int] = defaultdict(int)
        for batch in batches:
            for sequence in batch["sequence"]:
                for i in tree.held(sequence.tolist()):
                    found[i] += 1
        yield pd.DataFrame({"i": list(found), "n": list(found.values())}, dtype="int64")

    counts = [0] * len(patterns)
    for r in sequences.select("sequence").mapInPandas(count, "i long, n long").groupBy("i").agg(F.sum("n").alias("n")).collect():
        counts[r["i"]] = r["n"]
    return counts


def failure_sequences(spark: SparkSession, tables_dir: str, min_logs: int = MIN_LOGS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Ordered message templates that many failing step logs show before their
    first error, with how many clean logs show them too.

    Only templates that enough failing logs hold can be part of a pattern, so the
    others are dropped first. What is left of a log is one array of numbers, and
    that is what bounds the length of a log. Frequent patterns are mined by
    PrefixSpan; their number grows fast if many logs share long passages.
    """
    storage_root(spark)
    step = OL.step_log_lines(S.read_script_lines(spark, tables_dir))
    logs = step.groupBy("path").agg(F.min(F.when(LG.is_error(F.col("line")), F.col("line_no"))).alias("error_no")).checkpoint()
    failing, clean = logs.agg(F.count("error_no"), F.count_if(F.col("error_no").isNull())).first()
    least = max(min_logs, -(-failing * min_percent // 100))

    before = OL.clean_lines(step).join(logs, "path").where(F.col("error_no").isNull() | (F.col("line_no") < F.col("error_no")))
    lines = before.select("path", "line_no", F.col("error_no").isNotNull().alias("failing"), LG.message_template(F.col("line")).alias("template")).where("template <> ''")
    per_log = lines.where("failing").groupBy("template", "path").agg(F.lit(1).alias("one")).groupBy("template").agg(F.count("*").alias("logs"))
    templates = per_log.where(F.col("logs") >= least).select("template", F.monotonically_increasing_id().alias("message")).checkpoint()
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "message")))
    sequences = lines.join(templates, "template").groupBy("path", "failing").agg(in_order.alias("lines")).select("failing", F.col("lines.message").alias("sequence")).checkpoint()

    schema = T.StructType().add("pattern", T.ArrayType(T.StringType())).add("failing_logs", "long").add("clean_logs", "long")
    result = spark.createDataFrame([], schema)
    if failing >= least:
        # Half a log below the least number, which rounding can't move.
        miner = PrefixSpan(minSupport=(least - 0.5) / failing, maxPatternLength=ANY_LENGTH, maxLocalProjDBSize=LOCAL_ROWS)
        database = sequences.where("failing").select(F.transform("sequence", lambda m: F.array(m)).alias("sequence"))
        # Logs without any of the templates count as well.
        missing = spark.range(failing - database.count()).select(F.array().cast("array<array<bigint>>").alias("sequence"))
        frequent = miner.findFrequentSequentialPatterns(database.unionAll(missing))
        patterns = closed_patterns(frequent.select(F.flatten("sequence").alias("pattern"), F.col("freq").alias("logs")).checkpoint())
        patterns = patterns.where(F.size("pattern") > 1).withColumn("id", F.monotonically_increasing_id()).checkpoint()
        texts = F.create_map(*[F.lit(x) for r in templates.collect() for x in (r["message"], r["template"])]) if not templates.isEmpty() else None
        blocks = patterns.count() // PATTERNS_AT_ONCE + 1
        for block in range(blocks):
            rows = patterns.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
            if rows:
                held = logs_holding(sequences.where("not failing"), [r["pattern"] for r in rows])
                table = spark.createDataFrame([(r["pattern"], r["logs"], n) for r, n in zip(rows, held)], "pattern array<long>, failing_logs long, clean_logs long")
                result = result.unionAll(table.withColumn("pattern", F.transform("pattern", lambda m: texts[m])))
    return result.withColumns({
        "failing_share": F.try_divide("failing_logs", F.lit(failing)), "clean_share": F.try_divide("clean_logs", F.lit(clean)),
    })
