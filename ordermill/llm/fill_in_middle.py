"""Rearrange texts so that a model learns to fill in their middle, and restore them.

A text is cut at two places into prefix, middle and suffix.  Each part gets a
sentinel before it, and the order becomes prefix, suffix, middle (``psm``) or
suffix, prefix, middle (``spm``).  Both are one exchange of two neighbouring
blocks, done inside a bytearray by three reversals; exchanging them back gives
the text again, byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.llm.tables import struct_array
from ordermill.llm.text_arrays import NOT_SPACE, slices, utf8

#: What stands before prefix, suffix and middle.
SENTINELS = ("<P>", "<S>", "<M>")
REARRANGED = "n bigint, form string, text string, prefix_chars bigint, middle_chars bigint"


def exchange(data: bytearray, start: int, cut: int, end: int) -> None:
    """Let ``data[start:cut]`` and ``data[cut:end]`` change places."""
    view = np.frombuffer(data, dtype=np.uint8)
    for i, j in ((start, cut), (cut, end), (start, end)):
        view[i:j] = view[i:j][::-1]


def rearrange(text: bytes, cut: int, end: int, form: str, sentinels: tuple[bytes, ...]) -> bytearray:
    """``text`` with its middle ``text[cut:end]`` moved to the end."""
    prefix, suffix, middle = sentinels
    out = bytearray(text)
    out[end:end] = suffix
    out[cut:cut] = middle
    out[0:0] = prefix
    exchange(out, 0 if form == "spm" else cut + len(prefix), end + len(prefix) + len(middle), len(out))
    return out


def restore(text: bytes, form: str, sentinels: tuple[bytes, ...]) -> bytearray:
    """The text that ``rearrange`` was given."""
    prefix, suffix, middle = sentinels
    out = bytearray(text)
    start = 0 if form == "spm" else out.index(suffix)
    moved = out.index(prefix if form == "spm" else middle, start)
    exchange(out, start, moved, len(out))
    end = len(out) - (moved - start)
    cut = len(prefix) + out[len(prefix) : end].index(middle)
    for at, sentinel in ((end, suffix), (cut, middle), (0, prefix)):
        del out[at : at + len(sentinel)]
    return out


def _units(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where units end: each is a word with the white space before it, or the white space at the end of a text."""
    last = NOT_SPACE[data]
    last[:-1] &= ~last[1:]
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    return np.flatnonzero(last) + 1


def _rearranged(texts: pa.Array, first: np.ndarray, second: np.ndarray, forms: list[str], sentinels: tuple[bytes, ...]) -> pa.Array:
    data, bounds = utf8(texts)
    ends = _units(data, bounds)
    before = np.searchsorted(ends, bounds, side="right")
    n = np.diff(before)
    places = np.sort(np.stack([first % (n + 1), second % (n + 1)]), axis=0)
    ends = np.concatenate(([0], ends))
    cuts = np.where(places > 0, ends[before[:-1] + places], bounds[:-1])
    chars = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    raw, out = data.tobytes(), []
    for i, form in enumerate(forms):
        text = raw[bounds[i] : bounds[i + 1]]
        out.append(text if form == "plain" else bytes(rearrange(text, *(cuts[:, i] - bounds[i]).tolist(), form, sentinels)))
    plain = np.array([form == "plain" for form in forms], dtype=bool)
    return struct_array(
        n=n,
        form=pa.array(forms, pa.string()),
        text=pa.array(out, pa.binary()).cast(pa.string()),
        prefix_chars=pa.array(chars[cuts[0]] - chars[bounds[:-1]], mask=plain),
        middle_chars=pa.array(chars[cuts[1]] - chars[cuts[0]], mask=plain),
    )


def rearranged(
    text: Column, key: Column, share: int = 50, suffix_first: int = 80, seed: int = 42, sentinels: tuple[str, str, str] = SENTINELS
) -> Column:
    """Struct ``n, form, text, prefix_chars, middle_chars``: each text rearranged, or as it was.

    ``n`` counts the units between which a text can be cut: words with the white
    space before them, and white space at the end.  Of all texts, ``share``
    percent are rearranged, ``suffix_first`` percent of these as ``spm``, the
    others as ``psm``.  ``key`` and ``seed`` decide form and cuts, so equal keys
    give equal choices; a null key is the empty string.

    A text that is null, empty or has a sentinel in it stays ``plain``: null
    comes back as the empty text, the lengths as null.  No sentinel may begin
    with the end of another.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("bigint") for k in range(4)]
    text = F.coalesce(text, F.lit(""))
    plain = (text == "") | (draws[2] % 100 >= share)
    for sentinel in sentinels:
        plain = plain | F.contains(text, F.lit(sentinel))
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    marks = tuple(s.encode() for s in sentinels)

    def run(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, first, second, forms in batches:
            first, second, forms = first.to_numpy(), second.to_numpy(), forms.to_pylist()
            for at, part in slices(texts):
                here = slice(at, at + len(part))
                yield _rearranged(part, first[here], second[here], forms[here], marks)

    return F.arrow_udf(run, REARRANGED)(text, draws[0], draws[1], form)


def restored(text: Column, form: Column, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The text that was rearranged, from its ``text`` and ``form``."""
    marks = tuple(s.encode() for s in sentinels)

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, forms in batches:
            for at, part in slices(texts):
                both = zip(part.cast(pa.binary()).to_pylist(), forms.slice(at, len(part)).to_pylist())
                yield pa.array([t if f == "plain" else bytes(restore(t, f, marks)) for t, f in both], pa.binary()).cast(pa.string())

    return F.arrow_udf(run, "string")(text, form)
