"""Log triage kept current while step logs and Spark logs arrive.

Two streams keep their knowledge as state by log, so a batch touches only the logs
whose lines it brings. The first keeps each step log's first error and redirects,
and reports what the log says after every change: its error, and the Spark log in
force there. The second keeps, by Spark log, its last error and the step logs that
point to it, and returns the triage rows that a change on either side concerns;
they replace the earlier ones. Lines may come late and in any order. Both streams
go on from saved progress, and repeat a batch with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from pipewatch import schemas
from pipewatch.functions import logs as LG
from pipewatch.operators import logs as OL
from pipewatch.sources import store

KEY = "script_file_path"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: What a step log says of its first error at `change`. `subject` is the Spark log
#: in force there, or the step log itself if there is none; `gone` takes back what
#: was said before under another subject.
CLAIMS = "subject string, script_file_path string, message string, spark_logfile string, change long, gone boolean"
CHANGES = "script_file_path string, message string, spark_logfile string, line string"


Claim, Change = (Row(*(field.split()[0] for field in fields.split(", "))) for fields in (CLAIMS, CHANGES))


class FirstErrors(StatefulProcessor):
    """By step log: its first error, and the redirects up to it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.error = handle.getValueState("error", "line_no long, line string")
        self.redirects = handle.getMapState("redirects", "line_no long", "pointer string")
        self.claim = handle.getValueState("claim", "message string, spark_logfile string, change long")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        (path,) = key
        error = known = self.error.get()
        arrived = {}
        for r in rows:
            if r["is_error"] and (error is None or r["line_no"] < error[0]):
                error = (r["line_no"], r["line"])
            if r["pointer"] is not None:
                arrived[r["line_no"]] = r["pointer"]
        # First errors only move up, so later redirects will never matter. Each use
        # of the state is a call to another process, which costs more than the rest.
        arrived = {no: pointer for no, pointer in arrived.items() if error is None or no <= error[0]}
        for no, pointer in arrived.items():
            self.redirects.updateValue((no,), (pointer,))
        if error is None or error == known and not arrived:
            return
        if error != known:
            self.error.update(error)
        redirects = {no: pointer for (no,), (pointer,) in self.redirects.iterator()}
        for no in redirects:
            if no > error[0]:
                self.redirects.removeKey((no,))
        at = max((no for no in redirects if no <= error[0]), default=None)
        said, now = None if known is None else self.claim.get(), (error[1], redirects.get(at))
        if said is not None and tuple(said[:2]) == now:
            return
        change = said[2] + 1 if said is not None else 1
        self.claim.update((*now, change))
        subject = path if now[1] is None else now[1]
        if said is not None and said[1] != now[1]:
            yield Claim(path if said[1] is None else said[1], path, None, None, change, True)
        yield Claim(subject, path, *now, change, False)

    def close(self) -> None:
        pass


class LinkedErrors(StatefulProcessor):
    """By Spark log: its last error, and the step logs that point to it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.error = handle.getValueState("error", "line_no long, line string")
        self.claims = handle.getMapState("claims", "script_file_path string", "message string, spark_logfile string, change long")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        last, changed = None, {}
        for r in rows:
            path = r["script_file_path"]
            if path is None:
                if last is None or r["line_no"] > last[0]:
                    last = (r["line_no"], r["line"])
            elif path not in changed or changed[path]["change"] < r["change"]:
                changed[path] = r
        # A step log that points to no Spark log has nothing to wait for.
        for path in [path for path, r in changed.items() if not r["gone"] and r["spark_logfile"] is None]:
            yield Change(path, changed.pop(path)["message"], None, None)
        if last is None and not changed:
            return
        known = self.error.get()
        error = last if known is None or last is not None and last[0] > known[0] else known
        for path, r in changed.items():
            if r["gone"]:
                self.claims.removeKey((path,))
            else:
                self.claims.updateValue((path,), (r["message"], r["spark_logfile"], r["change"]))
        line = None if error is None else error[1]
        if error != known:
            self.error.update(error)
            for (path,), (message, pointer, change) in self.claims.iterator():
                yield Change(path, message, pointer, line)
        else:
            for path, r in changed.items():
                if not r["gone"]:
                    yield Change(path, r["message"], r["spark_logfile"], line)

    def close(self) -> None:
        pass


@contextmanager
def keyed_state(spark: SparkSession):
    """Streams started here keep their state in RocksDB, which state by key needs."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)


def step_facts(lines: DataFrame) -> DataFrame:
    """(path, line_no, line, is_error, pointer) of the lines that say something."""
    line = F.col("line")
    kept = OL.step_log_lines(lines).where(LG.is_error(line) | LG.is_marker(line)).withColumn("line", LG.strip_cr(line))
    return kept.select("path", "line_no", "line", LG.is_error(line).alias("is_error"), LG.pointer(line).alias("pointer"))


def with_claims(claims: DataFrame, spark_lines: DataFrame) -> DataFrame:
    """Claims and the error lines of Spark logs, both by the Spark log (`subject`)."""
    errors = OL.clean_lines(spark_lines.where(LG.is_error(F.col("line")))).withColumnRenamed("path", "subject")
    return claims.unionByName(errors, allowMissingColumns=True)


class TriageTable:
    """The stored triage table below `root`: one row per failing step log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        none = spark.createDataFrame([], schemas.TRIAGE)
        store.write_replacing(none, f"{self.root}/triage", [KEY])

    def table(self) -> DataFrame:
        return store.read_latest(self.spark, f"{self.root}/triage", schemas.TRIAGE, [KEY])

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        rows = changes.select(
            F.col("message").alias("script_error_message"), F.col("line").alias("spark_error_message"),
            LG.classify(F.col("line")).alias("spark_error_description"), KEY, "spark_logfile",
        )
        store.write_replacing(rows.persist(), f"{self.root}/triage", [KEY])
        rows.unpersist()
        if batch_id % store.COMPACT_EVERY == store.COMPACT_EVERY - 1:
            store.compact(self.spark, f"{self.root}/triage", schemas.TRIAGE, [KEY])


def run_triage_stream(spark: SparkSession, step_source: str, spark_source: str, root: str, files_per_batch: int = 1) -> TriageTable:
    """Processes all files of lines now under the two sources and stops. The
    next call goes on where this one ended, from the progress below `root`."""
    triage, claims = TriageTable(spark, root), f"{root}/claims"
    spark.createDataFrame([], CLAIMS).write.mode("append").parquet(claims)
    read = lambda source: spark.readStream.schema(schemas.LOG_LINES).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    with keyed_state(spark):
        firsts = step_facts(read(step_source)).groupBy("path").transformWithState(FirstErrors(), CLAIMS, "Append", "None")
        firsts.writeStream.format("parquet").option("path", claims).option("checkpointLocation", f"{root}/progress/steps").trigger(availableNow=True).start().awaitTermination()
        both = with_claims(spark.readStream.schema(CLAIMS).parquet(claims), read(spark_source))
        rows = both.groupBy("subject").transformWithState(LinkedErrors(), CHANGES, "Append", "None")
        rows.writeStream.foreachBatch(triage).option("checkpointLocation", f"{root}/progress/triage").trigger(availableNow=True).start().awaitTermination()
    return triage
