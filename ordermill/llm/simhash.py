"""Groups of documents whose SimHash fingerprints differ in few bits.

A fingerprint has a bit set where most hashes of the text's word n-grams have
it, so texts that share most n-grams have fingerprints that are close.  All
distinct fingerprints are compared exactly, tile by tile: exclusive-or and bit
counts over whole tiles, skipping pairs of tiles whose fingerprints have so
different numbers of bits that none can be close.

Not every tile meets every other.  If a fingerprint is cut into more parts than
bits may differ, two close ones agree in some of the parts; fingerprints are
dealt out once for each choice of parts that could agree, and those that agree
there form a block.  A block that many share is cut into chunks, and each pair
of chunks is a piece of work of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.tables import text_function
from ordermill.llm.text_arrays import LOWER, NOT_SPACE, utf8
from ordermill.operators.graph import connected_components
from ordermill.session import cut_lineage, scratch_path

TILE = 1024
#: Fingerprints of a block that travel together.
CHUNK = 32_768
#: N-grams of a text that are hashed at a time.
HASHED = 200_000


def text_fingerprint(text: np.ndarray, size: int, seed: int) -> int:
    """Fingerprint of a text, given as its bytes; 0 if it has no words."""
    inside = NOT_SPACE[text]
    kept = inside.copy()
    kept[1:] |= inside[:-1]  # words and one character after each
    spaced = np.where(inside, LOWER[text], 0x20)[kept]
    gaps = np.flatnonzero(spaced == 0x20)
    if len(gaps) and gaps[-1] == len(spaced) - 1:
        gaps = gaps[:-1]
        spaced = spaced[:-1]
    if not len(spaced):
        return 0
    start, end = np.concatenate(([0], gaps + 1)), np.append(gaps, len(spaced))
    size = min(size, len(start))
    start, end = start[: len(start) - size + 1], end[size - 1 :]
    joined, counts = spaced.tobytes(), np.zeros(64, dtype=np.int64)
    for at in range(0, len(start), HASHED):
        places = zip(start[at : at + HASHED].tolist(), end[at : at + HASHED].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[i:j], seed) for i, j in places), dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(start), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, size: int = 4, seed: int = 42) -> Column:
    """64 bits as a long: each is set where more than half of the hashes of the text's n-grams have it.

    Words are runs of characters other than white space, with A-Z lower-cased.
    All runs of ``size`` words count, repeats included; fewer words are one run.
    A text without words, or null, has fingerprint 0.
    """

    def compute(texts: pa.Array) -> pa.Array:
        data, bounds = utf8(texts)
        found = [text_fingerprint(data[i:j], size, seed) for i, j in pairwise(bounds.tolist())]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return text_function("bigint", compute)(text)


def _agreeing_parts(n: int, radius: int) -> list[int]:
    """Masks of the bits in which two of ``n`` fingerprints that differ in ``radius`` bits or fewer can agree.

    Every such pair agrees on all bits of at least one mask.  More
    fingerprints get longer masks, so that by chance few of them agree.
    """
    parts = radius + 1
    while parts < 64 and n >> (64 * (parts - radius) // parts) > TILE:
        parts += 1
    edges = [64 * k // parts for k in range(parts + 1)]
    bits = [(1 << j) - (1 << i) for i, j in pairwise(edges)]
    return [sum(chosen) for chosen in combinations(bits, parts - radius)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


class _Groups:
    """Numbers that have been joined, each group known by its least member."""

    def __init__(self, n: int):
        self.least = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.least[a], self.least[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.least, np.maximum(x, y), np.minimum(x, y))
            while (self.least[self.least] != self.least).any():
                self.least = self.least[self.least]


def close_in_tiles(values: np.ndarray, work: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values of the same piece of work that differ in ``radius`` bits or fewer.

    Neighbours in ``work`` share tiles, so that small pieces fill them; what is
    found between two pieces is a link as well.
    """
    bits = np.bitwise_count(values)
    order = np.lexsort((bits, work))
    values, bits, work = values[order], bits[order].astype(np.int64), work[order]
    starts = range(0, len(values), TILE)
    tiles = [(slice(a, a + TILE), bits[a : a + TILE].min(), bits[a : a + TILE].max()) for a in starts]
    groups = _Groups(len(values))
    for x, (one, least, most) in enumerate(tiles):
        for other, other_least, other_most in tiles[x:]:
            if other is not one and work[other][0] != work[one][-1]:
                break
            if other_least - most > radius or least - other_most > radius:
                continue
            i, j = np.nonzero(np.bitwise_count(values[one, None] ^ values[None, other]) <= radius)
            groups.join(i + one.start, j + other.start)
    linked = np.flatnonzero(groups.least != np.arange(len(values)))
    return values[linked], values[groups.least[linked]]


def _compared(radius: int):
    """Compare whole pieces of work, of which several may come in a batch and one in several."""

    def links(work: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        found = close_in_tiles(values.view(np.uint64), work, radius)
        return pa.RecordBatch.from_arrays([pa.array(v.view(np.int64)) for v in found], names=["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, values = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            work, values = np.append(work, batch["work"].to_numpy()), np.append(values, batch["value"].to_numpy())
            done = int(np.searchsorted(work, work[-1])) if len(work) else 0
            if done >= TILE:
                yield links(work[:done], values[:done])
                work, values = work[done:], values[done:]
        yield links(work, values)

    return run


def close_fingerprints(values: DataFrame, radius: int = 4) -> DataFrame:
    """``src, dst``: links that connect all distinct longs ``value`` that differ in ``radius`` bits or fewer.

    A piece of work gives at most one link for each of its values, however many
    pairs of them are close.
    """
    masks = _agreeing_parts(values.count(), radius)
    blocks = F.explode(F.array(*[F.xxhash64(F.lit(k), F.col("value").bitwiseAND(_signed(m))) for k, m in enumerate(masks)]))
    blocks = values.select("value", blocks.alias("block"))
    chunks = F.ceil(F.col("size") / CHUNK).cast("int")
    large = blocks.groupBy("block").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > CHUNK).select("block", chunks.alias("chunks"))
    parted = blocks.join(large, "block", "left").withColumn("chunk", F.pmod(F.xxhash64(F.lit("chunk"), "value"), F.col("chunks")).cast("int"))
    # A chunk meets every other one of its block; what is not cut stays one piece.
    partner = F.coalesce(F.array_remove(F.sequence(F.lit(0), F.col("chunks") - 1), F.col("chunk")), F.array(F.lit(0)))
    pairs = parted.withColumn("partner", F.explode(partner))
    pair = F.xxhash64("block", F.least("chunk", "partner"), F.greatest("chunk", "partner"))
    work = pairs.select(F.when(F.col("chunks").isNull(), F.col("block")).otherwise(pair).alias("work"), "value")
    dealt = work.repartition("work").sortWithinPartitions("work")
    return dealt.mapInArrow(_compared(radius), "src bigint, dst bigint")


def close_document_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 4, radius: int = 4, seed: int = 42
) -> DataFrame:
    """``id, fingerprint, component``: per document, its fingerprint and the least id of its group.

    Documents link if their fingerprints differ in ``radius`` bits or fewer; a
    group is what links connect, directly or through others.  Texts without
    words have fingerprint 0 and link like any other.  Each row comes back once,
    also if it repeats another; null ids are left out when the least one is
    sought, and a group without any other has a null component.  Other columns
    are ignored.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    path = scratch_path(documents.sparkSession, "fingerprints")
    texts.select("id", fingerprint(F.col("text"), size, seed).alias("value")).write.parquet(path)
    found = documents.sparkSession.read.schema("id bigint, value bigint").parquet(path)

    classes = cut_lineage(found.groupBy("value").agg(F.min("id").alias("least")))
    links = cut_lineage(close_fingerprints(classes.select("value"), radius))
    placed = connected_components(links.select(F.col("src").alias("node")).union(links.select("dst")).distinct(), links)
    placed = classes.join(placed.withColumnRenamed("node", "value"), "value", "left").withColumn("component", F.coalesce("component", "value"))
    first = placed.groupBy("component").agg(F.min("least").alias("first"))
    named = placed.join(first, "component").select("value", F.col("first").alias("component"))
    return found.join(named, "value").select("id", F.col("value").alias("fingerprint"), "component")
