"""Resampling documents towards the distribution of target texts.

Documents and target texts are compared by hashed word n-grams. An n-gram's hash
is its CRC-32, which is not computed n-gram by n-gram: each text, its words joined
by one space, is scanned once, and the running CRC is kept where words start and
end. The CRC of what lies between two places follows from theirs: the earlier
one, shifted by as many zero bytes as lie between, cancels all that came before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipewatch.session import storage_root

BUCKETS = 10_000
LONGEST = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
#: Texts are scanned in parts of this size.
PART_BYTES = 1 << 20

#: Lower-cases A to Z; all of ASCII but letters and digits becomes a space.
NORMAL = bytes(b | 0x20 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A linear map of 32 bits, given by what it makes of each byte."""
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def shift_tables() -> list[np.ndarray]:
    """Maps that append 2 ** i zero bytes to what a CRC was computed from."""
    one = np.array([[crc32(b"\0", b << 8 * i) ^ crc32(b"\0") for b in range(256)] for i in range(4)], np.uint32)
    return list(accumulate(range(31), lambda table, _: apply(table, table), initial=one))


SHIFTS = shift_tables()


def shifted(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    for i in range(int(length.max(initial=0)).bit_length()):
        crc = np.where(length >> i & 1, apply(SHIFTS[i], crc), crc)
    return crc


def parts(texts: pa.Array, longest: int) -> Iterator[tuple[int, list[bytes], int]]:
    """(row, words, repeated): the words of each text in parts. A part repeats the
    last words of the one before, so that every run of words lies in one."""
    for row, text in enumerate(texts):
        data = (text.as_py() or "").encode().translate(NORMAL)
        start, kept = 0, []
        while start < len(data):
            end = data.find(b" ", start + PART_BYTES)
            end = len(data) if end < 0 else end
            words = kept + data[start:end].split()
            yield row, words, len(kept)
            start, kept = end, words[len(words) - longest + 1 :] if longest > 1 else []


def run_hashes(found: list[tuple[int, list[bytes], int]], longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, CRC-32) of every run of 1 to `longest` words of these parts."""
    words = [word for _, part, _ in found for word in part]
    sizes = [len(part) for _, part, _ in found]
    part = np.repeat(np.arange(len(found)), sizes)
    new_from = (np.cumsum([0, *sizes[:-1]]) + [repeated for *_, repeated in found])[part]
    length = np.fromiter(map(len, words), np.int64, len(words))
    # One scan of all parts, a space before each word.
    running = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1)
    at_end = running[1:]
    at_start = shifted(running[:-1], np.ones(len(words), np.int64)) ^ np.uint32(crc32(b" "))
    end = np.cumsum(length + 1)
    start = end - length
    rows, hashes = [], []
    for n in range(1, longest + 1):
        a, b = np.arange(max(0, len(words) - n + 1)), np.arange(n - 1, len(words))
        whole = (part[a] == part[b]) & (b >= new_from[b])
        a, b = a[whole], b[whole]
        rows.append(part[a])
        hashes.append(at_end[b] ^ shifted(at_start[a], end[b] - start[a]))
    return np.array([row for row, *_ in found])[np.concatenate(rows)], np.concatenate(hashes)


def features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, bucket) of every run of words, for some of the texts at a time."""
    held, size = [], 0
    for found in parts(texts, longest):
        held.append(found)
        size += len(found[1])
        if size * 8 >= PART_BYTES:
            rows, hashes = run_hashes(held, longest)
            yield rows, hashes % buckets
            held, size = [], 0
    if size:
        rows, hashes = run_hashes(held, longest)
        yield rows, hashes % buckets


def feature_counts(docs: DataFrame, text: str, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket. Every task sends one
    row for each bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, bucket in features(batch.column(0), longest, buckets):
                n += np.bincount(bucket, minlength=buckets)
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n[seen])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for r in docs.select(F.col(text)).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier, in thousandths of a natural logarithm, each bucket is in
    the target texts than in the source. Each bucket counts once more than seen."""
    size = len(source)
    all_source, all_target = float(source.sum() + size), float(target.sum() + size)
    ratios = ((float(t) + 1) * all_source / ((float(s) + 1) * all_target) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def feature_weight(text: str | Column, gains: np.ndarray, longest: int = LONGEST) -> Column:
    """struct<n_words, n_features, weight>: the weight is the sum of the gains."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            n, weight = np.zeros((2, len(texts)), np.int64)
            for row, bucket in features(texts, longest, len(gains)):
                first, last = row.min(), row.max() + 1
                n[first:last] += np.bincount(row - first)
                # Sums of whole numbers below 2 ** 53 are exact in doubles.
                weight[first:last] += np.bincount(row - first, gains[bucket]).astype(np.int64)
            words = n if longest == 1 else words_from_runs(n, longest)
            yield pa.StructArray.from_arrays([pa.array(words), pa.array(n), pa.array(weight)], ["n_words", "n_features", "weight"])

    return weigh(text)


def words_from_runs(runs: np.ndarray, longest: int) -> np.ndarray:
    """The words of texts that have so many runs of 1 to `longest` words."""
    short = np.arange(longest + 1)
    few = np.searchsorted(short * (short + 1) // 2, runs)
    return np.where(few < longest, few, (runs + longest * (longest - 1) // 2) // longest)


def gumbel_noise(key: str | Column, seed: int) -> Column:
    """Noise of the Gumbel distribution in thousandths, drawn by the key. The
    highest sums of log weight and such noise are a sample without replacement."""
    text = F.coalesce((F.col(key) if isinstance(key, str) else key).cast("string"), F.lit(""))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), text), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0))).cast("long")


def with_place(rows: DataFrame, order: list[Column]) -> DataFrame:
    """`rows` with `place`, from 0, in the given order. Every range of the order
    numbers its own rows; only the sizes of the ranges meet on the driver."""
    # The id holds the partition above bit 33 and the row's place in it below.
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33).alias("_part")
    sizes = sorted(map(tuple, dealt.groupBy(part).count().collect()))
    starts = accumulate((n for _, n in sizes), initial=0)
    table = rows.sparkSession.createDataFrame([(p, start) for (p, _), start in zip(sizes, starts)], "_part long, _start long")
    joined = dealt.withColumn("_part", part).join(F.broadcast(table), "_part")
    return joined.withColumn("place", F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1)).select(*rows.columns, "place")


def importance_resample(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text", longest: int = LONGEST,
    buckets: int = BUCKETS, least_words: int = LEAST_WORDS, percent: int = PERCENT, seed: int = SEED,
) -> DataFrame:
    """(key, n_features, weight, score, rank) of every row of `docs`.

    Features are all runs of 1 to `longest` words, hashed to `buckets`. `weight`
    says how much likelier a text's features are in the target texts than in all
    documents, and `score` adds noise to it. Of the rows with at least
    `least_words` words, the `percent` with the highest scores are drawn and
    ranked from 1, ties going to the smaller key; the others' rank is null. Null
    texts have no features. Rows that repeat a key share its noise and are ranked
    one by one; a null key comes last.
    """
    storage_root(docs.sparkSession)
    gains = bucket_gains(feature_counts(docs, text, longest, buckets), feature_counts(target, target_text, longest, buckets))
    rows = docs.select(F.col(key), feature_weight(F.col(text), gains, longest).alias("_found"))
    scored = rows.select(
        key, F.col("_found.n_features").alias("n_features"), F.col("_found.weight").alias("weight"),
        (F.col("_found.weight") + gumbel_noise(key, seed)).alias("score"), (F.col("_found.n_words") >= least_words).alias("_fit"),
    ).checkpoint()
    drawn = scored.where("_fit").count() * percent // 100
    placed = with_place(scored, [F.col("_fit").desc(), F.col("score").desc(), F.col(key).asc_nulls_last()])
    return placed.select(key, "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))
