"""Fill-in-middle examples: a text is cut into prefix, middle and suffix, and
put together again with the middle at its end.

Where lines or characters end is found eight bytes at a time. UTF-8 text is
viewed as uint64 words, arithmetic sets the top bit of every byte that ends a
unit, and the marks are counted by word. The n-th end is then found by searching
the running counts for its word, and by selecting the mark within that word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Before the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
SEED = 7
PERCENT = 100
SPM_PERCENT = 50

EACH_BYTE = np.uint64(0x0101010101010101)
TOP_BITS = np.uint64(0x8080808080808080)
LOW_BITS = ~TOP_BITS


def line_ends(words: np.ndarray) -> np.ndarray:
    """Marks every line feed: no other byte becomes zero by the exclusive or."""
    rest = words ^ (EACH_BYTE * np.uint64(ord("\n")))
    return ~(((rest & LOW_BITS) + LOW_BITS) | rest) & TOP_BITS


def character_ends(words: np.ndarray) -> np.ndarray:
    """Marks every byte that no continuation byte (10xxxxxx) follows."""
    starts = (~words | (words << np.uint64(1))) & TOP_BITS
    following = np.append(starts[1:], TOP_BITS)
    return (starts >> np.uint64(8)) | (following << np.uint64(56))


UNITS = {"line": line_ends, "character": character_ends}


class Marks:
    """Rank and select over the marked bytes of a buffer."""

    def __init__(self, data: np.ndarray, unit: str):
        # One word more than needed, so that every position lies in a word.
        padded = np.zeros(len(data) // 8 * 8 + 8, np.uint8)
        padded[: len(data)] = data
        self.words = UNITS[unit](padded.view("<u8"))
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many marks lie before each position."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        below = (np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def select(self, n: np.ndarray) -> np.ndarray:
        """The position of each n-th mark, from 0."""
        word = np.searchsorted(self.before, n, side="right") - 1
        left = (n - self.before[word]).astype(np.uint64)
        # Byte i of `upto` counts the marks in bytes 0 to i of the word. The mark
        # lies after as many bytes as have counted no more than `left`.
        upto = (self.words[word] >> np.uint64(7)) * EACH_BYTE
        return word * 8 + np.bitwise_count((left * EACH_BYTE + TOP_BITS - upto) & TOP_BITS)


def cut(texts: pa.Array, draws: list[np.ndarray], unit: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each text's number of units n, and for each draw the byte after which
    draw modulo n + 1 of its units end."""
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    start, end = bounds[:-1] - bounds[0], bounds[1:] - bounds[0]
    marks = Marks(data, unit)
    first, whole = marks.rank(start), marks.rank(end)
    # What follows the last end is a unit too.
    last = marks.select(np.maximum(whole - 1, 0))
    rest = (end > start) & ((whole == first) | (last + 1 < end))
    n = whole - first + rest
    places = []
    for draw in draws:
        units = draw % (n + 1)
        place = marks.select(np.maximum(np.minimum(first + units, whole) - 1, 0)) + 1 - start
        places.append(np.where(units == 0, 0, np.where(units == n, end - start, place)))
    return n, places


def cut_points(text: str | Column, draws: tuple[Column, Column], unit: str) -> Column:
    """struct<n, first, second>: the units of a text, and after how many bytes
    its prefix and its middle end."""

    @F.arrow_udf("n long, first int, second int")
    def points(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, *drawn in batches:
            n, places = cut(texts, [d.to_numpy(zero_copy_only=False) for d in drawn], unit)
            columns = [n, np.minimum(*places).astype(np.int32), np.maximum(*places).astype(np.int32)]
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n", "first", "second"])

    return points(text, *draws)


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", unit: str = "line", seed: int = SEED,
    percent: int = PERCENT, spm_percent: int = SPM_PERCENT, sentinels: tuple[str, str, str] = SENTINELS,
) -> DataFrame:
    """(key, n, form, prefix_chars, middle_chars, output) of every row of `docs`.

    A text of n lines or characters (`unit`) is cut after two of its units, drawn
    by its key. `percent` of the texts are rearranged: `spm_percent` of these as
    suffix, prefix, middle (form `spm`), the others as prefix, suffix, middle
    (`psm`), each part behind its sentinel. The rest stay as they are (`plain`),
    and so do empty texts and texts that contain a sentinel. Null texts count as
    empty. Rows that repeat a key draw alike, and a null key draws as an empty
    one. No end of one sentinel may begin another.
    """
    if unit not in UNITS:
        raise ValueError(f"unknown unit {unit!r}")
    before_prefix, before_suffix, before_middle = map(F.lit, sentinels)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    content = F.coalesce(F.col(text), F.lit(""))
    plain = (content == "") | (draw(2) % 100 >= percent)
    for s in sentinels:
        plain |= content.contains(s)
    form = F.when(plain, "plain").when(draw(3) % 100 < spm_percent, "spm").otherwise("psm")
    rows = docs.select(F.col(key), content.alias("_text"), form.alias("form"), cut_points(content, (draw(0), draw(1)), unit).alias("_cut"))

    part = lambda start, length: F.substring(F.col("_text").cast("binary"), start, length).cast("string")
    first, second = F.col("_cut.first"), F.col("_cut.second")
    prefix, middle, suffix = part(F.lit(1), first), part(first + 1, second - first), part(second + 1, F.octet_length("_text"))
    rearranged = F.when(F.col("form") == "psm", F.concat(before_prefix, prefix, before_suffix, suffix, before_middle, middle)).when(
        F.col("form") == "spm", F.concat(before_suffix, suffix, before_prefix, prefix, before_middle, middle)
    )
    chars = lambda part: F.when(F.col("form") != "plain", F.char_length(part).cast("long"))
    return rows.select(
        key, F.col("_cut.n").alias("n"), "form", chars(prefix).alias("prefix_chars"), chars(middle).alias("middle_chars"),
        F.coalesce(rearranged, F.col("_text")).alias("output"),
    )


def restored(output: str | Column, form: str | Column, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The text that `fill_in_middle` has made `output` from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(map(re.escape, sentinels)))
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
