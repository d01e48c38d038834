"""Words, hashes and n-grams of many texts at once, as NumPy arrays over their UTF-8 bytes.

A word is a run of bytes of a given class; every byte of a non-ASCII
character belongs to the classes used here, so runs of bytes are runs of
characters.  All functions work on whole texts; batches are cut between texts
so that the arrays stay small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that are not white space (space, tab, line feed to carriage return).
NOT_SPACE = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
#: ASCII digits and lower-case letters, and every non-ASCII character.
ALPHANUMERIC = np.array([chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" or b >= 0x80 for b in range(256)])

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

SLICE_BYTES = 600_000
SLICE_TEXTS = 4096

_random = np.random.default_rng(20_240_601)
BYTE_VALUE = _random.integers(0, 2**64, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
_POSITION = _random.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def power_table(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for the next batch."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        have[0] = 1
        np.cumprod(have, out=have)
        if n > 4 * SLICE_BYTES:
            return have
        _powers[base] = have
    return have[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """``h`` with its bits spread, so that any part of them can pick a bucket."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``first[i] : first[i + 1]`` are the words of text ``i``; ``start`` and
    ``end`` are their places in ``data``, the joined UTF-8 bytes.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def text(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Offset and texts of consecutive parts of ``texts``; a part has few bytes or is a single text."""
    at, total = 0, 0
    for i, n in enumerate(np.diff(utf8(texts)[1]).tolist()):
        if i > at and (total + n > most or i - at >= SLICE_TEXTS):
            yield at, texts.slice(at, i - at)
            at, total = i, 0
        total += n
    if at < len(texts):
        yield at, texts.slice(at)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of ``texts`` and where each text starts and ends in them; null is empty."""
    texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def words(texts: pa.Array, kind: np.ndarray, lower: bool) -> Words:
    """Words of the byte class ``kind``; with ``lower``, of the texts with A-Z lower-cased."""
    data, bounds = utf8(texts)
    if lower:
        data = LOWER[data]
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = kind[data]
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # A word ends with its text, also when the next text begins with a word.
    cut = bounds[1:-1]
    cut = cut[inside[cut] & inside[cut + 1]] if len(cut) else cut
    starts[cut] = True
    ends[cut] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.take(BYTE_VALUE, data, out=sums[1:])
    sums[1:] *= power_table(BASE, n)
    np.cumsum(sums[1:], out=sums[1:])
    hashes = mixed((sums[end] - sums[start]) * power_table(BASE_INVERSE, n + 1)[start])
    return Words(data, start, end, hashes, np.searchsorted(start, bounds))


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, over the whole array: callers drop runs that cross texts."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out += hashes[k : k + n] * _POSITION[k]
    return mixed(out)
