"""Byte-pair encoding of texts to token ids, and decoding back to text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pipewatch.llm.vocabulary import WORDS, Vocabulary, pieces, read_vocabulary, special_pattern

CACHED_PIECES = 250_000
BATCH_CHARS = 1_000_000
NO_MERGE = np.iinfo(np.int64).max


class Encoder:
    """Encodes many words at once and remembers the ids of pieces it has met."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.tokens
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        keys = np.array([ids[a] << 32 | ids[b] for a, b in vocabulary.merges], np.int64)
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]
        self.merged = np.array([ids[a + b] for a, b in vocabulary.merges], np.int64)
        self.special = special_pattern(vocabulary.special)
        self.special_ids = {t: np.int32(i).tobytes() for t, i in vocabulary.special.items()}
        self.cache: dict[str, bytes] = {}

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, found by binary search."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.rank[at], NO_MERGE)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and the word each belongs to.

        The words' symbols lie in one flat array. A round merges, in every
        word, each occurrence of the word's lowest-ranked pair, from the left;
        words without a pair left leave the array.
        """
        lengths = np.array([len(w) for w in words], np.int64)
        symbol = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        done_symbols, done_words = [], []
        rank = np.full(len(symbol), NO_MERGE)
        inside = np.flatnonzero(word[:-1] == word[1:])
        rank[inside] = self.ranks_of(symbol[inside], symbol[inside + 1])
        while len(symbol):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(word)]))
            going = lowest != NO_MERGE
            if not going.all():
                done_symbols.append(symbol[~going])
                done_words.append(word[~going])
                symbol, word, rank, lowest = symbol[going], word[going], rank[going], lowest[going]
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == lowest)
            # In a run of overlapping pairs, such as "aaaa", every second one merges.
            run = np.flatnonzero(np.r_[True, np.diff(at) > 1])
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
            symbol[at] = self.merged[rank[at]]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            symbol, word, rank = symbol[keep], word[keep], rank[keep]
            changed = np.zeros(len(symbol), bool)
            changed[at] = changed[np.maximum(at - 1, 0)] = True
            stale = np.flatnonzero(changed)
            rank[stale] = NO_MERGE
            stale = stale[stale < len(word) - 1]
            stale = stale[word[stale] == word[stale + 1]]
            rank[stale] = self.ranks_of(symbol[stale], symbol[stale + 1])
        if not done_words:
            return np.empty(0, np.int32), np.empty(0, np.int64)
        word = np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return np.concatenate(done_symbols)[order].astype(np.int32), word[order]

    def learn(self, new: list[str]) -> None:
        """Adds the ids of pieces to the cache."""
        words = [WORDS.findall(p) for p in new]
        ids, word = self.merge([w.encode() for ws in words for w in ws])
        ends = np.searchsorted(word, np.cumsum([len(ws) for ws in words])) * ids.itemsize
        data, start = ids.tobytes(), 0
        for piece, end in zip(new, ends.tolist()):
            self.cache[piece] = data[start:end]
            start = end

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as the bytes of an int32 array."""
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        # A special token stays a string; what lies between becomes a list of
        # pieces, each with the space that it follows.
        rows = []
        for text in texts:
            row = []
            for i, part in enumerate(self.special.split(text) if text and self.special else [text or ""]):
                first, *rest = [part] if i % 2 else pieces(part)
                row.append(part if i % 2 else [first, *[" " + x for x in rest]])
            rows.append(row)
        self.learn(list({x for row in rows for part in row if isinstance(part, list) for x in part} - self.cache.keys()))
        ids = self.cache.__getitem__
        return [b"".join(b"".join(map(ids, p)) if isinstance(p, list) else self.special_ids[p] for p in row) for row in rows]


def slices(texts: pa.Array) -> Iterator[list[str | None]]:
    """Lists of about BATCH_CHARS characters, one text at least."""
    held, size = [], 0
    for t in texts:
        held.append(t := t.as_py())
        size += len(t or "")
        if size >= BATCH_CHARS:
            yield held
            held, size = [], 0
    yield held


def encode(spark: SparkSession, text: str | Column, tokenizer_file: str) -> Column:
    """Token ids (array<int>) of each whole text under a byte-level BPE
    tokenizer file, without begin or end tokens. Special tokens written out in
    a text become their ids. Null and empty texts give an empty array."""
    # A reused Python worker keeps the broadcast object, and the pieces it has learnt.
    shared = spark.sparkContext.broadcast(Encoder(read_vocabulary(tokenizer_file)))

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared.value
        for texts in batches:
            rows = [ids for part in slices(texts) for ids in encoder.encode(part)]
            offsets = np.cumsum([0, *(len(r) // 4 for r in rows)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    return ids_of(text)


def decode(spark: SparkSession, ids: str | Column, tokenizer_file: str) -> Column:
    """The text that token ids stand for, special tokens included. Bytes that
    are not valid UTF-8 become U+FFFD; unknown and null ids stand for nothing,
    and a null array gives an empty text."""
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(tokenizer_file))

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = vocabulary.value
        table = {i: t for t, i in known.tokens.items()} | {i: t.encode() for t, i in known.special.items()}
        by_id = [table.get(i, b"") for i in range(max(table) + 1)]
        bytes_of = by_id.__getitem__
        for arrays in batches:
            texts = []
            for a in arrays:
                row = a.values
                row = [] if row is None else row.to_numpy(zero_copy_only=False)
                try:
                    data = b"".join(map(bytes_of, row))
                except (IndexError, TypeError):
                    data = b"".join(table.get(i, b"") for i in a.as_py())
                texts.append(data.decode("utf-8", "replace"))
            yield pa.array(texts, pa.string())

    return text_of(ids)
