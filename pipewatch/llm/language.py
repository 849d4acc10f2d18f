"""Language identification by prediction by partial matching (PPM).

Each language gets a variable-order context tree: how often each byte followed
each run of up to three bytes. A byte's probability comes from the longest
context seen in training; a byte that never followed it costs an escape to the
next shorter context, without the bytes already ruled out there. The counts are
frozen after training, so a text's code length under a language is exact, and
the language that codes it shortest wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_PER_LANGUAGE = 2_000
ORDER = 3
BATCH_CHARS = 1_000_000
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


def text_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The lower-case UTF-8 bytes of all texts with ORDER spaces before each,
    and where each text starts."""
    parts = [b" " * ORDER + t.lower().encode() for t in texts]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts[:-1])])


def windows(data: np.ndarray) -> np.ndarray:
    """Each run of ORDER + 1 bytes as one number, by the position of its first."""
    key = data[: len(data) - ORDER].astype(np.int64)
    for i in range(1, ORDER + 1):
        key = key << 8 | data[i : len(data) - ORDER + i]
    return key


def window_counts(docs: DataFrame, text: str, language: str) -> DataFrame:
    """(language, window, n): counts of all byte windows by language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for name, part in rows.groupby("language"):
                data, starts = text_bytes(list(part["text"]))
                key = windows(data)
                inside = np.ones(len(data), bool)
                for i in range(1, ORDER + 1):
                    inside[starts - i] = False  # these reach into the next text; for the first, they lie past the end
                found, n = np.unique(key[inside[: len(key)]], return_counts=True)
                yield pd.DataFrame({"language": name, "window": found, "n": n})

    rows = docs.select(F.col(language).alias("language"), F.col(text).alias("text"))
    counts = rows.mapInPandas(count, "language string, window long, n long")
    return counts.groupBy("language", "window").agg(F.sum("n").alias("n"))


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key among sorted `keys`; NaN if it isn't there."""
    if not len(keys):
        return np.full(len(wanted), np.nan)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], np.nan)


class ContextTree:
    """What each byte costs after each context, in bits, for one language.

    Only bytes and contexts seen in training are kept. For every order there are
    the costs of the bytes that followed a context, and the cost of escaping from
    it, after which a byte costs what it does in the next shorter context. In the
    end every byte costs eight bits.
    """

    def __init__(self, seen: np.ndarray, n: np.ndarray):
        self.levels: list[tuple[np.ndarray, ...]] = []
        for order in range(ORDER + 1):
            keys, at = np.unique(seen & (1 << 8 * (order + 1)) - 1, return_inverse=True)
            count = np.bincount(at, n, len(keys))
            contexts, of = np.unique(keys >> 8, return_inverse=True)
            total, kinds = np.bincount(of, count, len(contexts)), np.bincount(of, minlength=len(contexts))
            # The bytes seen here are ruled out in shorter contexts.
            left = 1 - np.bincount(of, np.exp2(-self.lengths(keys)), len(contexts))
            escape = np.where(kinds < 256, kinds / (total + kinds), 0)
            cost = -np.log2(count / total[of] * (1 - escape[of]))
            leave = np.log2(np.where(kinds < 256, np.maximum(left, 1e-12) / np.maximum(escape, 1e-300), 1))
            self.levels.append((keys, cost, contexts, leave))

    def lengths(self, wanted: np.ndarray, order: int | None = None) -> np.ndarray:
        """The cost of the last byte of each window after the bytes before it."""
        order = len(self.levels) - 1 if order is None else order
        if order < 0:
            return np.full(len(wanted), 8.0)
        keys, cost, contexts, leave = self.levels[order]
        window = wanted & (1 << 8 * (order + 1)) - 1
        bits = looked_up(keys, cost, window)
        unseen = np.isnan(bits)
        bits[unseen] = np.nan_to_num(looked_up(contexts, leave, window[unseen] >> 8)) + self.lengths(wanted[unseen], order - 1)
        return bits


class LanguageModel:
    """Frozen context statistics of each language, and code lengths under them."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(set(counts["language"]))
        parts = (counts[counts["language"] == name] for name in self.languages)
        self.trees = [ContextTree(part["window"].to_numpy(np.int64), part["n"].to_numpy(np.float64)) for part in parts]

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits that each text takes under each language (texts x languages)."""
        data, starts = text_bytes(texts)
        # Texts repeat most of their windows, so each is looked up once.
        at, found = pd.factorize(windows(data))
        ends = np.r_[starts[1:], len(data)] - ORDER
        edges = np.minimum(np.c_[starts, ends].ravel(), len(at))
        out = np.zeros((len(texts), len(self.languages)))
        for i, tree in enumerate(self.trees):
            # A last zero lets the final text's end be an edge.
            out[:, i] = np.add.reduceat(np.r_[tree.lengths(found)[at], 0.0], edges)[::2]
        out[starts == ends] = 0
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if t and LETTER.search(t)]
        if known and self.languages:
            lengths = self.code_lengths([texts[i] for i in known])
            best = lengths.argmin(axis=1)
            scores[known] = 1 / np.exp2(np.maximum(lengths.min(axis=1, keepdims=True) - lengths, -1000)).sum(axis=1)
            for i, b in zip(known, best):
                names[i] = self.languages[b]
        return names, scores


def train(docs: DataFrame, text: str = "text", language: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learns from about `per_language` texts of each language, drawn by the
    hash of the text; rows without text or language are passed over. The counts
    that reach the driver are bounded by that sample."""
    known = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(language).count().collect()}
    if not sizes:
        return LanguageModel(pd.DataFrame({"language": [], "window": [], "n": []}))
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))]), F.col(language))
    sample = known.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < share * 1_000_000)
    return LanguageModel(window_counts(sample, text, language).toPandas())


def identify(spark: SparkSession, text: str | Column, model: LanguageModel) -> Column:
    """struct<lang, score> of each whole text: the likeliest language and its
    probability, all languages being equally likely beforehand. Texts that are
    null, or hold no letter, are `und` with score 0; so is every text under a
    model that has learnt nothing. Ties go to the first language by name."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores, held, size = [], [], [], 0
            for i, t in enumerate(texts):
                held.append(t := t.as_py())
                size += len(t or "")
                if size >= BATCH_CHARS or i == len(texts) - 1:
                    n, s = shared.value.predict(held)
                    names += n
                    scores.append(s)
                    held, size = [], 0
            score = np.concatenate(scores) if scores else np.empty(0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["lang", "score"])

    # Marked so, a filter on the result does not make Spark predict once more for it.
    return predict.asNondeterministic()(text)
