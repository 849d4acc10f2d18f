"""Raw log files to a lines table (path, line_no, line).

The tasks do all file work. They list the folders, one level of the tree after
another, and read the files by byte ranges, so that neither a tree of many files
nor one large file holds up a job. Any file system that Arrow opens will do, and
no name is passed over. LF, CR and CRLF end a line, and bytes that are not valid
UTF-8 are replaced. A line belongs to the range that holds its first byte. Line
numbers need no sorting: the lines of a large file are counted by range first, and
each range goes on where the one before ends. Files are known by the names that the
logs use (for instance Windows-style pointers), through `LogRoot`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from io import BufferedReader, TextIOWrapper

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipewatch.session import storage_root
from pipewatch.sources.files import file_system
from pipewatch.sources.store import read_latest, write_replacing

#: Says by a file's known path whether to read it.
Keep = Callable[[Column], Column]

#: A file is read in ranges of this size, and a task gets about as much.
RANGE_BYTES = 64 << 20
FILES_PER_TASK = 1_000
FOLDERS_PER_TASK = 100
BATCH_BYTES = 4 << 20

LINES = "path STRING, line_no LONG, line STRING"


@dataclass(frozen=True)
class LogRoot:
    """A folder of log files and the name prefix its files are known by.

    `folder` is where the files are stored; a file `<folder>/<rest>` is
    reported as `<prefix><rest>`, with '/' in `<rest>` replaced by
    `separator`.
    """

    folder: str
    prefix: str
    separator: str = "/"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file, size) of every file below `folder`, `file` being the path from
    there. A folder that doesn't exist holds no files."""
    storage_root(spark)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = file_system(folder)
        for batch in batches:
            for below in batch.column(0).to_pylist():
                found = files.get_file_info(fs.FileSelector(f"{base.rstrip('/')}/{below}", allow_not_found=True))
                names = [below + i.base_name + "/" * (i.type == fs.FileType.Directory) for i in found]
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([i.size for i in found], pa.int64())], ["file", "size"])

    levels, folders, n = [], spark.createDataFrame([("",)], "file STRING"), 1
    while n:
        found = folders.repartition(n // FOLDERS_PER_TASK + 1, "file").mapInArrow(entries, "file STRING, size LONG").checkpoint()
        is_folder = F.col("file").endswith("/")
        levels.append(found.where(~is_folder))
        folders = found.where(is_folder).select("file")
        n = folders.count()
    return reduce(DataFrame.unionByName, levels)


def list_logs(spark: SparkSession, roots: Sequence[LogRoot]) -> DataFrame:
    """(path, folder, file, size) of all files below `roots`; `path` is the name
    that a file is known by."""
    listed = []
    for root in roots:
        known = F.concat(F.lit(root.prefix), F.replace("file", F.lit("/"), F.lit(root.separator)))
        listed.append(list_files(spark, root.folder).select(known.alias("path"), F.lit(root.folder).alias("folder"), "file", "size"))
    return reduce(DataFrame.unionByName, listed)


def range_lines(source, start: int, end: int) -> Iterator[tuple[int, str]]:
    """(first byte, text) of the lines that begin in a range of an open file."""
    # Latin-1 gives each byte a character, so lengths are those of the file. From
    # the byte before the range on, the first line ends where the range's begin.
    at = max(start - 1, 0)
    source.seek(at)
    lines = TextIOWrapper(BufferedReader(source, 1 << 20), "latin-1", newline="")
    if start:
        at += len(lines.readline())
    while at < end and (line := lines.readline()):
        yield at, line.rstrip("\r\n").encode("latin-1").decode("utf-8", "replace")
        at += len(line)


def each_range(ranges: pa.RecordBatch) -> Iterator[tuple[dict, Iterator[tuple[int, str]]]]:
    """Every range with its lines. Files that are gone by now have none."""
    for r in ranges.to_pylist():
        files, base = file_system(r["folder"])
        try:
            source = files.open_input_file(f"{base.rstrip('/')}/{r['file']}")
        except FileNotFoundError:
            continue
        with source:
            yield r, range_lines(source, r["start"], r["end"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for r, lines in each_range(batch):
            yield pa.RecordBatch.from_pylist([{"path": r["path"], "start": r["start"], "n": sum(1 for _ in lines)}])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def packed(path: str, numbers: list[int], texts: list[str]) -> pa.RecordBatch:
        columns = [pa.array([path] * len(texts), pa.string()), pa.array(numbers, pa.int64()), pa.array(texts, pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["path", "line_no", "line"])

    for batch in batches:
        for r, lines in each_range(batch):
            numbers, texts, size = [], [], 0
            for i, (at, text) in enumerate(lines, 1):
                numbers.append(at if r["before"] is None else r["before"] + i)
                texts.append(text)
                size += len(text) + 50
                if size >= BATCH_BYTES:
                    yield packed(r["path"], numbers, texts)
                    numbers, texts, size = [], [], 0
            if texts:
                yield packed(r["path"], numbers, texts)


def read_lines(files: DataFrame, number: bool = True) -> DataFrame:
    """The lines table of `files`, as `list_logs` gives them.

    Lines are numbered 1, 2, 3... in each file. Without `number`, line_no is the
    place of a line's first byte: it tells the order as well, and large files
    needn't be read twice."""
    load = files.agg(F.count("*").alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")).first()
    tasks = load["n"] // FILES_PER_TASK + load["bytes"] // RANGE_BYTES + 1
    # Small inputs are spread over the cores at hand.
    tasks = max(tasks, min(load["n"], files.sparkSession.sparkContext.defaultParallelism), 1)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest("size", F.lit(1)) - 1, F.lit(RANGE_BYTES).cast("long")))
    ranges = files.select("path", "folder", "file", "size", starts.alias("start")).withColumn("end", F.col("start") + RANGE_BYTES)
    if number:
        large = ranges.where(F.col("size") > RANGE_BYTES).repartition(tasks, "file", "start")
        counts = large.select("path", "folder", "file", "start", "end").mapInArrow(_count, "path STRING, start LONG, n LONG")
        before = F.sum("n").over(Window.partitionBy("path").orderBy("start")) - F.col("n")
        ranges = ranges.join(counts.select("path", "start", before.alias("before")), ["path", "start"], "left").fillna(0, "before")
    else:
        ranges = ranges.withColumn("before", F.lit(None).cast("long"))
    return ranges.select("path", "folder", "file", "start", "end", "before").repartition(tasks, "file", "start").mapInArrow(_read, LINES)


def read_log_tree(spark: SparkSession, roots: Sequence[LogRoot], keep: Keep = lambda path: F.lit(True)) -> DataFrame:
    """All lines of the files under `roots` whose path `keep` accepts, numbered
    per file. The others are not opened."""
    return read_lines(list_logs(spark, roots).where(keep(F.col("path"))))


def load_log_tree(spark: SparkSession, roots: Sequence[LogRoot], out: str) -> DataFrame:
    """Stores all lines under `roots` as the lines table at `out` and returns
    the stored rows. A rerun replaces the table."""
    write_replacing(read_log_tree(spark, roots), out)
    return read_latest(spark, out, T.StructType.fromDDL(LINES))
