"""An index of which logs contain which words, so that a search opens only the
logs that can match.

Lines are indexed once. Every batch of lines adds its own counts under a label; what
the index says of a word is the sum over all batches. Words lie in buckets by their
hash and are sorted there, so looking one up reads little.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipewatch.sources import store
from pipewatch.sources.logfiles import LogRoot, list_logs, read_lines

BUCKETS = 64
WORD = r"([\p{L}\p{Nd}]+)"
BATCH = "batch"
COUNTS = (
    T.StructType().add("word", "string").add("source", "string").add("path", "string").add("lines", "long")
    .add("first_line_no", "long").add(BATCH, "string").add("bucket", "integer")
)


def words(line: str | Column) -> Column:
    """The different words of a line: runs of letters and digits of any script, in
    lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(line), F.lit(WORD), 1))


def bucket_of(word: str | Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def word_counts(lines: DataFrame) -> DataFrame:
    """(word, source, path, lines, first_line_no) of lines (source, path, line_no,
    line)."""
    found = lines.select("source", "path", "line_no", F.explode(words("line")).alias("word"))
    return found.groupBy("word", "source", "path").agg(F.count("*").alias("lines"), F.min("line_no").alias("first_line_no"))


class WordIndex:
    """The index stored below `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def add(self, lines: DataFrame, label: str | None = None) -> None:
        """Indexes lines (source, path, line_no, line) that are new, of known or new
        logs. `label` names the batch, by default after its content; adding a batch
        again changes nothing."""
        label = label or store.content_label(lines)
        counts = word_counts(lines).withColumns({BATCH: F.lit(label), "bucket": bucket_of("word")})
        batch = self.spark.createDataFrame([(label,)], f"{BATCH} string")
        store.write_replacing(counts.sortWithinPartitions("bucket", "word"), self.root, [BATCH], covered=batch, partition_by=["bucket"])

    def _counts(self) -> DataFrame:
        return store.read_latest(self.spark, self.root, COUNTS, [BATCH])

    def table(self) -> DataFrame:
        """(word, source, path, lines, first_line_no) of all that was added."""
        return self._counts().groupBy("word", "source", "path").agg(F.sum("lines").alias("lines"), F.min("first_line_no").alias("first_line_no"))

    def logs_with(self, word: str) -> DataFrame:
        """(source, path) of the logs that contain a word."""
        low = F.lower(F.lit(word))
        return self._counts().where((F.col("bucket") == bucket_of(low)) & (F.col("word") == low)).select("source", "path").distinct()

    def search(self, roots: Sequence[LogRoot], word: str) -> DataFrame:
        """(path, line_no, line) of all lines with the word in the files under
        `roots`. Only the files that the index lists for the word are opened."""
        listed = self.logs_with(word).select("path").distinct()
        files = list_logs(self.spark, roots).join(listed, "path", "left_semi").checkpoint()
        return read_lines(files).where(F.array_contains(words("line"), F.lower(F.lit(word))))
