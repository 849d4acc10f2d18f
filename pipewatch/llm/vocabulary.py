"""Byte-level BPE vocabularies and the splitting of texts before merging.

Reads a tokenizer file in the `tokenizers` JSON format whose model is BPE
behind a ByteLevel pre-tokenizer. A text is first cut at special tokens, then
into words by `WORDS`; merges never cross a word's edge.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

import regex

# The byte-level pre-tokenizer's word pattern. White space is listed by code
# point, since libraries differ on the control characters 1C to 1F.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_SPACE_BESIDE_SPACE = re.compile(r" \s|\s ")


@dataclass(frozen=True)
class Vocabulary:
    tokens: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]  # in rank order
    special: dict[str, int]


def _byte_of_char() -> dict[str, int]:
    """The printable stand-in character of each byte in vocabulary files:
    visible Latin-1 characters stand for themselves, the other bytes take the
    code points from 256 on, in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str) -> Vocabulary:
    """Raises ValueError for tokenizers of another kind."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    if model["type"] != "BPE" or not plain or spec["normalizer"] or model.get("ignore_merges") or model.get("dropout"):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        raise ValueError(f"{path} has special tokens that take in their surroundings")
    byte = _byte_of_char()
    as_bytes = lambda token: bytes(byte[c] for c in token)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    return Vocabulary(
        {as_bytes(t): i for t, i in model["vocab"].items() if t not in special},
        [(as_bytes(a), as_bytes(b)) for a, b in pairs],
        special,
    )


def special_pattern(special: dict[str, int]) -> re.Pattern | None:
    longest_first = sorted(special, key=len, reverse=True)
    return re.compile(f"({'|'.join(map(re.escape, longest_first))})") if special else None


def pieces(text: str) -> list[str]:
    """Cuts a text at every single space between two other characters, where a
    word always ends. Each piece but the first has lost the space before it."""
    return _LONE_SPACE.split(text) if _SPACE_BESIDE_SPACE.search(text) else text.split(" ")
