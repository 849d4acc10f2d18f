"""Web pages as WARC archives that are compressed record by record.

Every record is a Zstandard frame of its own, so that it can be read alone. Short
records compress badly by themselves; a dictionary built from some of the records
makes up for that. It stands in a skippable frame at the head of each archive.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from io import BufferedReader
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewatch.sources.files import file_system

#: Shorter payloads are archived again and again.
LEAST_REVISIT_BYTES = 100
#: The dictionary is built from so many records, and as many bytes of each.
SAMPLE_RECORDS = 1_000
SAMPLE_BYTES = 16_384
DICTIONARY_BYTES = 65_536
LEVEL = 6
#: Head of the frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
RECORD_ID = "urn:record:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 4_000_000

RECORDS = "key string, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to string"


def record_id(key: str) -> str:
    return f"<{RECORD_ID}{quote(key, safe='')}>"


def record_key(value: str | None) -> str | None:
    return None if value is None else unquote(value.strip("<>").removeprefix(RECORD_ID))


def encoded(key: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record: an HTTP response, or a revisit that holds its head only."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": None if key is None else record_id(key),
        "WARC-Date": date,
        # White space and control characters would end the field.
        "WARC-Target-URI": None if url is None else "".join(quote(c) if c <= " " or c == "\x7f" or c.isspace() else c for c in url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else record_id(refers_to),
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """A trained dictionary, or the records themselves if they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-DICTIONARY_BYTES:]


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL, write_checksum=True, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def read_fields(source: BufferedReader) -> dict[str, str]:
    """The fields of a head, by lower-case name, up to its empty line."""
    fields = {}
    while (line := source.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_records(source) -> Iterator[dict]:
    """All records of an open archive, one at a time."""
    head = source.read(8)
    if len(head) < 8:
        return
    magic, size = struct.unpack("<II", head)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary")
    dictionary = source.read(size)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    with BufferedReader(reader.stream_reader(source, read_across_frames=True), 1 << 17) as records:
        while records.readline():
            fields = read_fields(records)
            left = int(fields["content-length"])
            status = records.readline()
            http_head = b""
            while not http_head.endswith(b"\r\n\r\n"):
                http_head += records.readline()
            left -= len(status) + len(http_head)
            payload = records.read(left)
            records.read(4)
            kind = fields["warc-type"]
            length = next(line for line in http_head.split(b"\r\n") if line.lower().startswith(b"content-length:"))
            yield {
                "key": record_key(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"), "record_type": kind,
                "payload": payload if kind == "response" else None, "payload_bytes": int(length.partition(b":")[2]),
                "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:"), "refers_to": record_key(fields.get("warc-refers-to")),
            }


def archive_pages(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Writes a record for every row of `pages` to archives in a new `folder`,
    which all executors must reach.

    Of rows with equal payloads of at least LEAST_REVISIT_BYTES, the one with the
    smallest key is stored as response. The others are revisits that refer to it.
    Null payloads count as empty. Rows that repeat the smallest key are all
    responses, and so are rows without a key if no equal one has a key. Every task
    writes one archive under a name of its own. Archives count only once the list
    at `folder`/archives names them, so lost and repeated tasks leave none behind
    that is read. The dictionary comes from at most SAMPLE_RECORDS records.
    """
    spark, date = pages.sparkSession, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), content.alias("payload")).withColumn("digest", F.sha2("payload", 256))

    # Stored, so that its size is known when the join is planned.
    repeated = rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated.select("digest", "first").write.parquet(f"{folder}/repeated")
    firsts = spark.read.parquet(f"{folder}/repeated")
    refers_to = F.when(~F.col("key").eqNullSafe(F.col("first")), F.col("first"))
    records = rows.join(firsts, "digest", "left").select(
        F.col("key").cast("string"), "url", "payload", "digest", refers_to.cast("string").alias("refers_to")
    )

    drawn = rows.select("key", "url", F.substring("payload", 1, SAMPLE_BYTES).alias("payload")).sample(min(1.0, 2 * SAMPLE_RECORDS / max(1, rows.count())), seed=1)
    sample = drawn.limit(SAMPLE_RECORDS).collect()
    dictionary = build_dictionary([encoded(str(r["key"]), r["url"], bytes(r["payload"]), "", None, date) for r in sample])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = file_system(folder)
        name, n, pack = f"{uuid.uuid4().hex}.warc.zst", 0, compressor(dictionary)
        out = None
        for batch in batches:
            for values in zip(*batch.columns):
                if out is None:
                    files.create_dir(f"{path}/records")
                    out = files.open_output_stream(f"{path}/records/{name}", compression=None, buffer_size=1 << 20)
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                out.write(pack.compress(encoded(*(v.as_py() for v in values), date)))
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": [n]})

    records.mapInArrow(write, "archive string, records long").write.parquet(f"{folder}/archives")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives that `archive_pages` wrote to `folder`: RECORDS.

    Keys are text. A revisit has no payload; its length and digest are those of
    the full one. Archives are read in parallel, each as a stream."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = file_system(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with files.open_input_stream(f"{path}/records/{name}", compression=None, buffer_size=1 << 20) as source:
                    held, size = [], 0
                    for record in read_records(source):
                        held.append(record)
                        size += len(record["payload"] or b"") + 500
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_pylist(held, schema)

    text = ("key", "url", "record_type", "payload_digest", "refers_to")
    schema = pa.schema([(f.split()[0], pa.string() if f.split()[0] in text else pa.binary() if "binary" in f else pa.int64()) for f in RECORDS.split(", ")])
    archives = spark.read.schema("archive string, records long").parquet(f"{folder}/archives")
    # One archive in each task, as far as the hash deals them out.
    n = max(1, archives.count())
    return archives.select("archive").repartition(n, "archive").mapInArrow(read, RECORDS)
