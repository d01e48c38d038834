"""Count byte-pair tokens without making them: symbols at the start, minus merges.

The tokenizer's file gives the merges and how texts are split into words.  A
word starts as one symbol per byte, held as a linked list; a heap gives the
adjacent pair of the lowest rank, which is merged until no known pair is left.
Every merge takes one symbol away, so the count needs no token ids.

Words repeat, so each Python worker keeps the counts of recent ones.
"""

from __future__ import annotations

import json
import unicodedata
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from tokenizers import normalizers

from ordermill.llm.tables import text_function

#: Words that a worker remembers before it starts afresh, and the longest word that it remembers.
REMEMBERED, LONGEST = 1_000_000, 48


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary of a byte-level tokenizer.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from U+0100 on, in order.
    """
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def newer_lower_case() -> dict[str, str]:
    """Capitals that the tokenizer's library puts in lower case in another way than this Python, by its newer Unicode data."""
    chars = [chr(c) for c in range(128, 0x20000) if not 0xD800 <= c < 0xE000 and c != ord("Σ")]
    lower = normalizers.Lowercase().normalize_str("\n".join(chars)).split("\n")
    return {c: low for c, low in zip(chars, lower) if low != c.lower()}


@dataclass
class Merges:
    """What counting needs of a tokenizer file."""

    inner: list[int | None]
    last: list[int | None]
    ranks: dict[tuple[int, int], tuple[int, int]]
    pattern: str
    special: list[str]
    compose: bool
    lower: bool
    newer: dict[str, str]

    @staticmethod
    def read(path: str) -> Merges:
        """Merges of a byte-level BPE tokenizer in the JSON format; other kinds of splitting are refused."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        cleaning = spec["normalizer"]["normalizers"] if spec["normalizer"] else []
        split, *after = spec["pre_tokenizer"]["pretokenizers"]
        known = {"NFC", "Lowercase", "Replace"}
        if (
            model["type"] != "BPE" or model["unk_token"] or model["continuing_subword_prefix"] or model["dropout"] or model["ignore_merges"]
            or {c["type"] for c in cleaning} - known or any(c["type"] == "Replace" and (c["pattern"], c["content"]) != ({"Regex": r"\s+"}, " ") for c in cleaning)
            or split["type"] != "Split" or not split["invert"] or split["behavior"] != "Removed" or [a["type"] for a in after] != ["ByteLevel"] or after[0]["use_regex"] or after[0]["add_prefix_space"]
        ):
            raise ValueError(f"{path} does not describe a byte-level BPE tokenizer over words")
        ids, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        return Merges(
            inner=[ids.get(c) for c in byte_symbols()],
            last=[ids.get(c + suffix) for c in byte_symbols()],
            ranks={(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)},
            pattern=split["pattern"]["Regex"],
            special=[t["content"] for t in spec["added_tokens"]],
            compose=any(c["type"] == "NFC" for c in cleaning),
            lower=any(c["type"] == "Lowercase" for c in cleaning),
            newer=newer_lower_case(),
        )

    @cached_property
    def counter(self) -> TokenCounter:
        """One for each Python process."""
        return TokenCounter(self)


def count_merged(symbols: list[int], ranks: dict[tuple[int, int], tuple[int, int]]) -> int:
    """Symbols left when the adjacent pair of the lowest rank, leftmost first, is merged until none is known."""
    left = len(symbols)
    following, before = list(range(1, left + 1)), list(range(-1, left - 1))
    heap = []
    for i in range(left - 1):
        if found := ranks.get((symbols[i], symbols[i + 1])):
            heap.append((found[0], i, symbols[i], symbols[i + 1], found[1]))
    heapify(heap)
    end = len(symbols)
    while heap:
        _, i, a, b, merged = heappop(heap)
        j = following[i]
        if symbols[i] != a or j >= end or symbols[j] != b:
            continue  # one of the two has been merged meanwhile
        symbols[i], symbols[j] = merged, -1
        k = following[i] = following[j]
        left -= 1
        if k < end:
            before[k] = i
            if found := ranks.get((merged, symbols[k])):
                heappush(heap, (found[0], i, merged, symbols[k], found[1]))
        h = before[i]
        if h >= 0 and (found := ranks.get((symbols[h], merged))):
            heappush(heap, (found[0], h, symbols[h], merged, found[1]))
    return left


class TokenCounter(dict):
    """Tokens of whole texts; as a mapping, tokens of single words, worked out when first asked for."""

    def __init__(self, merges: Merges):
        super().__init__()
        self.merges = merges
        self.words = regex.compile(merges.pattern).findall
        self.special = regex.compile("|".join(map(regex.escape, sorted(merges.special, key=len, reverse=True)))) if merges.special else None
        self.newer = regex.compile(f"[{''.join(merges.newer)}]") if merges.newer else None

    def __missing__(self, word: str) -> int:
        m, data = self.merges, word.encode()
        symbols = [m.inner[b] for b in data[:-1]] + [m.last[data[-1]]]
        count = count_merged([s for s in symbols if s is not None], m.ranks)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = count
        return count

    def count(self, text: str) -> int:
        if self.special:
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self._plain, parts))
        return self._plain(text)

    def _plain(self, text: str) -> int:
        if self.merges.compose and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        if self.merges.lower:
            if self.newer and not text.isascii():
                text = self.newer.sub(lambda found: self.merges.newer[found[0]], text)
            text = text.replace("Σ", "σ").lower()  # each character by itself, so no final sigma
        return sum(map(self.__getitem__, self.words(text)))


def token_count(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of ``text`` under the tokenizer file, without begin, end or padding tokens.

    Special tokens written out in a text count as one token each, as the
    tokenizer's library does by default.  A null or empty text has none.  The
    file is read once, by the caller's process; its size bounds what is sent to
    the executors.
    """
    merges = spark.sparkContext.broadcast(Merges.read(tokenizer_path))

    def compute(texts: pa.Array) -> pa.Array:
        counter = merges.value.counter
        return pa.array([counter.count(t) if t else 0 for t in texts.to_pylist()], pa.int64())

    return text_function("bigint", compute)(text)
