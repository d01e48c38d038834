"""Find passages of test items in documents by Wu-Manber search over words.

The words of every test item are cut into windows; a document is searched for
all windows at once.  A table of block shifts tells how far the search may
move on from two words without missing a window, so most words are never
looked at.  Where the shift is zero, the windows that end with this block and
begin with the right word are compared with the text itself.

The searches of many stretches of text advance together as NumPy arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.tables import lists, struct_array, text_function
from ordermill.llm.text_arrays import ALPHANUMERIC, Words, grams, mixed, words

#: Positions that one search cursor covers before the next one starts.
STRETCH = 256


class WindowSearch:
    """Wu-Manber tables for windows of one length, in words."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str | None]]):
        self.length = length
        self.block = min(2, length)
        self.texts = [b" ".join(w) for w in windows]
        self.items = [sorted(i for i in items if i is not None) for items in windows.values()]
        found = words(pa.array([t.decode() for t in self.texts]), ALPHANUMERIC, lower=False)
        hashes = found.hash.reshape(len(self.texts), length)
        blocks = np.stack([grams(row, self.block) for row in hashes])
        bits = max(10, int(np.ceil(np.log2(blocks.size * 8))))
        self.mask = np.uint64(2**bits - 1)
        last = length - self.block
        self.shift = np.full(2**bits, last + 1, dtype=np.int64)
        for j in range(last + 1):
            np.minimum.at(self.shift, blocks[:, j] & self.mask, last - j)
        keys = self._bucket(blocks[:, -1], hashes[:, 0])
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    @staticmethod
    def _bucket(suffix: np.ndarray, first: np.ndarray) -> np.ndarray:
        return mixed(suffix + first * np.uint64(3))

    def _stops(self, found: Words, blocks: np.ndarray) -> np.ndarray:
        """Word positions where a window may end, by skipping with the shift table."""
        begin, end = found.first[:-1] + self.length - 1, found.first[1:]
        pieces = np.maximum(0, -((begin - end) // STRETCH))
        owner = np.repeat(np.arange(len(begin)), pieces)
        part = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = begin[owner] + part * STRETCH
        until = np.minimum(at + STRETCH, end[owner])
        stops = []
        while len(at):
            shift = self.shift[blocks[at - self.block + 1] & self.mask]
            stops.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < until
            at, until = at[going], until[going]
        return np.concatenate(stops) if stops else np.zeros(0, dtype=np.int64)

    def search(self, found: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and window number of every occurrence."""
        none = np.zeros(0, dtype=np.int64)
        if len(found.hash) < self.length:
            return none, none
        blocks = grams(found.hash, self.block)
        begin = self._stops(found, blocks) - self.length + 1
        keys = self._bucket(blocks[begin + self.length - self.block], found.hash[begin])
        low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        at, which = [], []
        for i in np.flatnonzero(high > low).tolist():
            text = b" ".join(found.text(k) for k in range(begin[i], begin[i] + self.length))
            for k in self.order[low[i] : high[i]].tolist():
                if self.texts[k] == text:
                    at.append(begin[i])
                    which.append(k)
        return np.array(at, dtype=np.int64), np.array(which, dtype=np.int64)


@dataclass
class Windows:
    """Windows of test items by their length, with the items that hold them."""

    size: int
    by_length: dict[int, dict[tuple[bytes, ...], set[str | None]]] = field(default_factory=dict)
    n_bytes: int = 0

    def add(self, item: str | None, text: str | None) -> None:
        found = words(pa.array([text], pa.string()), ALPHANUMERIC, lower=True)
        tokens = [found.text(i) for i in range(len(found.hash))]
        length = min(self.size, len(tokens))
        for i in range(len(tokens) - length + 1 if tokens else 0):
            window = tuple(tokens[i : i + length])
            known = self.by_length.setdefault(length, {})
            if window not in known:
                self.n_bytes += sum(map(len, window)) + 100
            known.setdefault(window, set()).add(item)


def _search_passes(items: DataFrame, id_col: str, text_col: str, size: int, most_bytes: int) -> Iterator[list[WindowSearch]]:
    """Search tables of all items, in parts of about ``most_bytes`` of window text."""
    windows = Windows(size)
    for item, text in items.select(F.col(id_col).cast("string"), F.col(text_col)).toLocalIterator():
        windows.add(item, text)
        if windows.n_bytes >= most_bytes:
            yield [WindowSearch(n, w) for n, w in sorted(windows.by_length.items())]
            windows = Windows(size)
    if windows.by_length:
        yield [WindowSearch(n, w) for n, w in sorted(windows.by_length.items())]


def find_passages(
    items: DataFrame,
    text: Column,
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    pass_bytes: int = 64_000_000,
) -> Column:
    """Struct column: which words of ``text`` lie in a passage of an item, and of which items.

    Words are runs of ASCII letters and digits (A-Z lower-cased) and non-ASCII
    characters.  A passage is ``window`` consecutive words of an item, or the
    whole item if it is shorter.  Fields: ``n_words``; ``words``, the numbers of
    the words (from 0) inside any occurrence, each once; ``items``, the ids of
    the items as strings, each once.

    The search tables go to every executor in parts of ``pass_bytes`` of window
    text; each part is one more search over the texts, and no item is left out.

    A null or empty text has no words and no passages.  Items without words
    match nothing; an item with a null id marks words but is not listed;
    repeated items count once per id.  Without items nothing matches.
    """
    context = items.sparkSession.sparkContext
    passes = [
        text_function("n_words bigint, words array<int>, items array<string>", _finder(context.broadcast(tables)))(text)
        for tables in _search_passes(items, item_id, item_text, window, pass_bytes)
    ] or [text_function("n_words bigint, words array<int>, items array<string>", _finder(context.broadcast([])))(text)]
    first, *rest = passes
    hit, named = first["words"], first["items"]
    for more in rest:
        hit, named = F.array_union(hit, more["words"]), F.array_union(named, more["items"])
    return F.struct(first["n_words"].alias("n_words"), hit.alias("words"), named.alias("items")) if rest else first


def _finder(tables):
    def find(texts: pa.Array) -> pa.Array:
        found = words(texts, ALPHANUMERIC, lower=True)
        n = len(texts)
        hit = np.zeros(len(found.hash), dtype=bool)
        items: list[set[str]] = [set() for _ in range(n)]
        for table in tables.value:
            begin, which = table.search(found)
            for k in range(table.length):
                hit[begin + k] = True
            for text, k in zip(np.searchsorted(found.first, begin, "right") - 1, which):
                items[text].update(table.items[k])
        at = np.flatnonzero(hit)
        owner = np.searchsorted(found.first, at, "right") - 1
        return struct_array(
            n_words=found.counts.astype(np.int64),
            words=lists(pa.array((at - found.first[owner]).astype(np.int32)), np.bincount(owner, minlength=n)),
            items=pa.array([sorted(i) for i in items], pa.list_(pa.string())),
        )

    return find
