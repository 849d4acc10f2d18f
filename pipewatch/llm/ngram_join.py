"""Similarity join of texts on their word n-grams.

MinHash banding finds who may be similar, full n-gram sets decide. Texts with
equal sets are one text with copies; a text's set travels only if it shares a
band with another. Texts that share bands, directly or through others, are
compared all at once if that takes fewer comparisons than going band by band.
Rows are told apart by numbers of their own, since keys may repeat or be missing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewatch.llm.blocks import linked_rows
from pipewatch.operators.components import connected_components
from pipewatch.session import job_folder, new_run_id

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.995
NOISE = 0.1
CHUNK_BYTES = 1_000_000
BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def band_shape(threshold: float, recall: float = RECALL, noise: float = NOISE) -> tuple[int, int]:
    """(bands, rows per band): the fewest rows with which texts at the threshold
    share a band with probability `recall`, and those at half the threshold
    with probability `noise` at most."""
    for rows in range(1, 33):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if 1 - (1 - (threshold / 2) ** rows) ** bands <= noise:
            break
    return bands, rows


def scramble(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over their whole range, without collisions."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base % 2**64, np.uint64)])


def ngram_sets(texts: list[str], words: int) -> Iterator[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct word n-grams.

    Words are runs without ASCII white space, in lower case. A text with fewer
    words has one n-gram of all of them; one without words has none. A word's
    hash is a polynomial over its bytes, taken from running sums over the whole
    buffer, so that no step works word by word."""
    parts = [t.lower().encode() for t in texts]
    data = np.frombuffer(b" ".join([*parts, b""]) or b" ", np.uint8)
    inside = ~SPACE[data]
    edge = np.flatnonzero(np.diff(np.r_[False, inside, False]))
    start, end = edge[::2], edge[1::2]
    up, down = powers(BASE, len(data)), powers(pow(BASE, -1, 2**64), len(data))
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1])]
    word = scramble((sums[end] - sums[start]) * down[start])
    weight = powers(BASE, words)
    grams = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for i in range(words):
        grams += word[i : i + len(grams)] * weight[i]
    grams = scramble(grams)
    first = np.searchsorted(start, np.cumsum([0, *(len(p) + 1 for p in parts)]))
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            yield np.unique(grams[a : b - words + 1])
        else:
            yield scramble((word[a:b] * weight[: b - a]).sum(keepdims=True, dtype=np.uint64)) if b > a else np.empty(0, np.uint64)


def chunked_sets(texts: pd.Series, words: int) -> Iterator[np.ndarray]:
    """n-gram sets of any number of texts, in bounded memory."""
    held, size = [], 0
    for t in texts:
        held.append(t or "")
        size += len(held[-1])
        if size >= CHUNK_BYTES:
            yield from ngram_sets(held, words)
            held, size = [], 0
    if held:
        yield from ngram_sets(held, words)


def band_hashes(grams: np.ndarray, factors: np.ndarray, offsets: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each band of the MinHash signature of an n-gram set."""
    short = (grams >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(factors), 2**32 - 1, np.uint32)
    for i in range(0, len(short), 512):
        lowest = np.minimum(lowest, (short[i : i + 512] * factors[:, None] + offsets[:, None]).min(axis=1))
    rows = lowest.reshape(bands, -1).astype(np.uint64)
    return scramble((scramble(rows + np.uint64(1)) * powers(BASE, rows.shape[1] - 1)).sum(axis=1, dtype=np.uint64))


def signatures(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """(row, id, grams, set_a, set_b, bands) of (row, id, text): the number of
    n-grams, a 128-bit hash of their set, and the band hashes."""
    bands, rows = band_shape(threshold)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = np.random.default_rng(7)
        factors = rng.integers(0, 2**31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
        offsets = rng.integers(0, 2**32, bands * rows, np.uint32)
        for batch in batches:
            out = [
                (len(g), g.sum(dtype=np.uint64).astype(np.int64), scramble(g).sum(dtype=np.uint64).astype(np.int64),
                 band_hashes(g, factors, offsets, bands).astype(np.int64) if len(g) else [])
                for g in chunked_sets(batch["text"], words)
            ]
            yield pd.DataFrame(out, columns=["grams", "set_a", "set_b", "bands"]).assign(row=batch["row"].array, id=batch["id"].array)

    return docs.mapInPandas(sign, "grams long, set_a long, set_b long, bands array<long>, row long, id long")


def jaccard_links(a: pd.DataFrame, b: pd.DataFrame, threshold: float) -> np.ndarray:
    """Which sets of `a` and `b` have at least the threshold in common."""
    sizes = [x["set"].map(len).to_numpy() for x in (a, b)]
    common = np.zeros((len(a), len(b)), np.float32)
    gram, column, count = np.unique(np.concatenate([*a["set"], *b["set"]]), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(a) + len(b)), np.concatenate(sizes))
    shared = count > 1
    column, rows = (np.cumsum(shared) - 1)[column[shared[column]]], rows[shared[column]]
    order = np.argsort(column, kind="stable")
    column, rows = column[order], rows[order]
    width = max(64, 4_000_000 // (len(a) + len(b)))
    for left in range(0, int(shared.sum()), width):
        i, j = np.searchsorted(column, [left, left + width])
        present = np.zeros((len(a) + len(b), min(width, int(shared.sum()) - left)), np.float32)
        present[rows[i:j], column[i:j] - left] = 1
        common += present[: len(a)] @ present[len(a) :].T
    common = common.astype(np.float64)
    link = common / (sizes[0][:, None] + sizes[1][None, :] - common) >= threshold
    # Compared band by band, a pair counts in the first band that it shares.
    if link.any() and a["band"].iat[0] > 0:
        left, right = np.stack(a["bands"].to_numpy()), np.stack(b["bands"].to_numpy())
        for earlier in range(a["band"].iat[0]):
            link &= left[:, earlier, None] != right[None, :, earlier]
    return link


def numbered(docs: DataFrame) -> DataFrame:
    """(row, doc): every row of `docs` under a number of its own. They are
    stored, so that a row has the same number whenever it is read."""
    spark = docs.sparkSession
    path = f"{job_folder(spark, 'ngram_join')}/{new_run_id()}"
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(path)
    return spark.read.parquet(path)


def candidates(sets: DataFrame) -> DataFrame:
    """(key, id, weight, band) of (rep, grams, bands): every two sets that share
    a band meet under some key.

    Sets that share bands, directly or through others, form a component. A dense
    one, as of many near copies, meets whole under one key, with band -1. In a
    loose one, as of texts that overlap in a chain, the sets of each shared band
    meet under a key of their own. The choice falls on fewer comparisons."""
    banded = sets.select(F.posexplode("bands").alias("band", "hash"), "rep")
    heads = banded.groupBy("band", "hash").agg(F.min("rep").alias("head"), F.count("*").alias("n")).where("n > 1").checkpoint()
    shared = banded.join(heads.drop("n"), ["band", "hash"]).checkpoint()
    near = connected_components(shared.select("rep", "head")).checkpoint()
    square = F.col("n").cast("double") * F.col("n")
    by_band = heads.join(near, F.col("head") == F.col("node")).groupBy("component").agg(F.sum(square).alias("by_band"))
    loose = near.groupBy("component").agg(F.count("*").alias("n")).join(by_band, "component").where(square > F.col("by_band")).select("component")
    apart = near.join(loose, "component").select(F.col("node").alias("rep")).checkpoint()
    whole = near.join(loose, "component", "left_anti").select(F.col("component").alias("key"), F.col("node").alias("rep"), F.lit(-1).alias("band"))
    single = shared.join(apart, "rep").select(F.xxhash64("band", "hash").alias("key"), "rep", "band")
    return whole.unionByName(single).join(sets.select("rep", "grams"), "rep").select("key", F.col("rep").alias("id"), F.col("grams").alias("weight"), "band")


def near_copies(texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """(row, id, class_id, n_links, first) of (row, id, text). `first` is true
    for one row of each class, one with the smallest id, and for rows without
    a link."""
    signed = signatures(texts, words, threshold).checkpoint()
    same = ["set_a", "set_b"]
    # One row for each different set stands for all. Missing ids come last.
    sets = signed.where("grams > 0").groupBy(*same).agg(
        F.min("row").alias("rep"), F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("lead"),
        F.count("*").alias("copies"), F.first("grams").alias("grams"), F.first("bands").alias("bands"),
    ).checkpoint()
    members = candidates(sets).checkpoint()
    compared = sets.join(members.select(F.col("id").alias("rep")), "rep", "left_semi").select(F.col("rep").alias("row"), "copies", "bands")

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [g.astype(np.int64) for g in chunked_sets(batch["text"], words)]
            yield pd.DataFrame({"id": batch["row"], "copies": batch["copies"], "bands": batch["bands"], "set": found})

    payload = texts.select("row", "text").join(compared, "row").mapInPandas(full_sets, "id long, copies long, bands array<long>, set array<long>")
    links = linked_rows(members, payload, lambda a, b: jaccard_links(a, b, threshold)).withColumnRenamed("id", "rep").checkpoint()
    leads = links.join(sets.select("rep", "lead"), "rep").groupBy("component").agg(F.min("lead").alias("class_lead"))
    linked = links.join(leads, "component").select("rep", "links", "class_lead")
    classes = sets.select(*same, "rep", "copies", "lead").join(linked, "rep", "left").select(
        *same, F.coalesce("class_lead", "lead").alias("lead"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    ).checkpoint()
    return signed.join(classes, same, "left").select(
        "row",
        "id",
        F.coalesce("lead.id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.col("lead.row") == F.col("row"), F.lit(True)).alias("first"),
    )


def ngram_jaccard_join(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """(key, class_id, n_links) of every row of `docs`.

    Two texts are linked if the Jaccard similarity of their word n-gram sets is
    at least `threshold`. `n_links` counts the other rows that a row is linked
    to; `class_id` is the smallest key reachable by links, its own included.
    Null texts, and texts without a word, link with nothing. Rows that repeat a
    key, or have none, are rows like all others; a class is null if none of its
    rows has a key. Other columns are not looked at.
    """
    texts = numbered(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))).select("row", "doc.*")
    return near_copies(texts, words, threshold).select(F.col("id").alias(key), "class_id", "n_links")


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """`docs` with one row of each class of near copies: one with the smallest
    key. Rows without a link all stay."""
    rows = numbered(docs)
    texts = rows.select("row", F.col("doc")[key].cast("long").alias("id"), F.col("doc")[text].alias("text"))
    copies = near_copies(texts, words, threshold).where(~F.col("first")).select("row")
    return rows.join(copies, "row", "left_anti").select("doc.*")
