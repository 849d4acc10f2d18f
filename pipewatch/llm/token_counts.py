"""Token counts of whole texts, without encoding them."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pipewatch.llm.vocabulary import WORDS, Vocabulary, pieces, read_vocabulary, special_pattern

CACHED_PIECES = 1_000_000


class Merges:
    """Merge ranks by pair of symbols, for counting what merging leaves."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.tokens
        self.symbols = [ids[bytes([b])] for b in range(256)]
        self.rank = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(vocabulary.merges)}
        self.merged = [ids[a + b] for a, b in vocabulary.merges]

    def length(self, word: bytes) -> int:
        """Symbols left of `word` after all merges.

        The symbols form a linked list over byte positions. A heap gives the
        adjacent pair of lowest rank, leftmost first; `live` holds the current
        rank of the pair at each position, and older entries are passed over.
        """
        n = len(word)
        rank, merged = self.rank.get, self.merged
        symbol = [self.symbols[b] for b in word]
        live = [rank(a << 32 | b, -1) for a, b in zip(symbol, symbol[1:])]
        live.append(-1)
        heap = [r << 32 | i for i, r in enumerate(live) if r >= 0]
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n))
        merges = 0
        while heap:
            entry = heappop(heap)
            r, i = entry >> 32, entry & 0xFFFFFFFF
            if live[i] != r:
                continue
            merges += 1
            right = after[i]
            live[right] = -1
            symbol[i] = new = merged[r]
            after[i] = right = after[right]
            before[right] = i
            live[i] = r = rank(new << 32 | symbol[right], -1) if right < n else -1
            if r >= 0:
                heappush(heap, r << 32 | i)
            if i:
                left = before[i]
                live[left] = r = rank(symbol[left] << 32 | new, -1)
                if r >= 0:
                    heappush(heap, r << 32 | left)
        return n - merges


class TokenCounter(dict):
    """Tokens of each piece that follows a space; grows as pieces are met."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.merges = Merges(vocabulary)
        self.special = special_pattern(vocabulary.special)
        self.words: dict[str, int] = {}

    def __missing__(self, piece: str) -> int:
        self[piece] = n = self.fresh(" " + piece)
        return n

    def fresh(self, text: str) -> int:
        total = 0
        for word in WORDS.findall(text):
            if (n := self.words.get(word)) is None:
                self.words[word] = n = self.merges.length(word.encode())
            total += n
        return total

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        total = 0
        for i, part in enumerate(self.special.split(text) if self.special else [text]):
            if i % 2:
                total += 1
            elif part:
                first, *rest = pieces(part)
                total += self.fresh(first) + sum(map(self.__getitem__, rest))
        return total

    def trim(self) -> None:
        """Keeps memory bounded however many different words a corpus has."""
        for cache in (self, self.words):
            if len(cache) > CACHED_PIECES:
                cache.clear()


def token_count(spark: SparkSession, text: str | Column, tokenizer_file: str) -> Column:
    """The number of tokens of each text under a byte-level BPE tokenizer file,
    without begin or end tokens. Special tokens written out in a text count as
    one token each. Null and empty texts have 0 tokens. The file is read on the
    driver and sent to the executors."""
    # A reused Python worker keeps the broadcast object, and the counts it has learnt.
    shared = spark.sparkContext.broadcast(TokenCounter(read_vocabulary(tokenizer_file)))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = shared.value
        for texts in batches:
            yield pa.array([counter.count(t.as_py()) for t in texts], pa.int64())
            counter.trim()

    return count(text)
