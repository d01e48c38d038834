"""Groups of near-duplicate documents: a Jaccard join on word n-grams with rare-first prefixes.

Two documents link when their sets of n-grams overlap by at least the given
similarity.  If every set is sorted by one order, rarest n-gram first, linked
sets must share an n-gram among the first few of each (the prefix), so only
documents that share a prefix n-gram are compared.  The lengths of the sets and
the places of the shared n-gram rule out most of them, counts of n-grams by
range rule out more, and the rest is verified once.

How rare an n-gram is, is counted over all documents.  For that, n-grams travel
as packed arrays dealt out by their hash, and only those that a second document
has come back: an n-gram of one document cannot link anything, it only takes a
place at the front of the order.

Documents with equal sets are one class, known by a 64-bit hash of the set.  Within a group of near copies, each
class is first compared with the one in their middle, whose n-grams most others
have; pairs that this has connected need no comparison, since the result
is the groups.  All other pairs of a prefix n-gram are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.tables import release_memory, struct_array, text_function
from ordermill.llm.text_arrays import NOT_SPACE, Words, grams, mixed, slices, words
from ordermill.operators.graph import connected_components
from ordermill.session import cut_lineage

#: Bits of an n-gram's hash that are kept; the others hold the number of its text within a slice.
GRAM_BITS = 52
#: Bits that travel; the bucket holds the others.
PACKED_BITS = 40
#: N-grams that one task packs at a time.
PACK_GRAMS = 500_000
#: N-grams of a bucket, which one task holds.
BUCKET_GRAMS = 1_500_000
#: Ranges of hash values by which the overlap of two sets is bounded.
RANGES = 64

SETS = "id bigint, n bigint, inside bigint, odd double, ranges array<smallint>, tokens array<bigint>"
PACKED = "bucket int, ids binary, counts binary, sizes binary, tokens binary, spread binary"


def gram_sets(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of the distinct n-grams of each text, sorted; a shorter text is one n-gram."""
    counts, keys = found.counts, []
    owner = np.arange(len(counts), dtype=np.uint64) << np.uint64(GRAM_BITS)
    h = grams(found.hash, size)
    if len(h):
        at = np.ones(len(found.hash) + 1, dtype=bool)
        for k in range(1, size):
            at[found.first[1:][counts >= size] - k] = False
        at = np.flatnonzero(at[: len(h)] & np.repeat(counts >= size, counts)[: len(h)])
        keys.append(np.repeat(owner, counts)[at] | (h[at] >> np.uint64(64 - GRAM_BITS)))
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            at = (found.first[short][:, None] + np.arange(n)).reshape(-1)
            keys.append(owner[short] | (grams(found.hash[at], n)[::n] >> np.uint64(64 - GRAM_BITS)))
    key = np.unique(np.concatenate(keys)) if keys else np.zeros(0, dtype=np.uint64)
    return (key >> np.uint64(GRAM_BITS)).astype(np.int64), key & np.uint64(2**GRAM_BITS - 1)


def _signatures(owner: np.ndarray, tokens: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size and two hashes of each set, whatever the order of its members."""
    first = np.searchsorted(owner, np.arange(n + 1))
    out = []
    for seed in (0x5851F42D4C957F2D, 0x14057B7EF767814F):
        sums = np.zeros(len(tokens) + 1, dtype=np.uint64)
        np.cumsum(mixed(tokens ^ np.uint64(seed)), out=sums[1:])
        out.append((sums[first[1:]] - sums[first[:-1]]).view(np.int64))
    return np.diff(first), *out


def gram_set_signature(text: Column, size: int = 5) -> Column:
    """Struct ``n, a, b`` of the distinct ``size``-word n-grams of ``text``: their number and two hashes of the set."""

    def compute(texts: pa.Array) -> pa.Array:
        n, a, b = _signatures(*gram_sets(words(texts, NOT_SPACE, lower=True), size), len(texts))
        return struct_array(n=n, a=a, b=b)

    return text_function("n bigint, a bigint, b bigint", compute)(text)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    if not len(values):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    start = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    return start, np.diff(np.append(start, len(values)))


def _narrow(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def _wide(counts: bytes, n: int) -> np.ndarray:
    """The ``n`` counts again."""
    return np.frombuffer(counts, f"u{len(counts) // max(1, n)}" if n else np.uint8).astype(np.int64)


def _packed(bucket: np.ndarray, ids: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, spread: np.ndarray | None = None) -> Iterator[dict]:
    """One row for each bucket: its class ids, how many tokens each has, the sizes of their sets, the tokens."""
    order = np.argsort(bucket, kind="stable")
    bucket, ids, sizes, tokens = bucket[order], ids[order], sizes[order], tokens[order]
    for start, count in zip(*_runs(bucket)):
        part = slice(start, start + count)
        first, counts = _runs(ids[part])
        yield {
            "bucket": int(bucket[start]),
            "ids": ids[part][first].tobytes(),
            "counts": _narrow(counts),
            "sizes": _narrow(sizes[part][first]),
            "tokens": np.ascontiguousarray(tokens[part].astype("<u8").view(np.uint8).reshape(-1, 8)[:, : 6 if spread is not None else 5]).tobytes(),
            "spread": None if spread is None else np.minimum(spread[order][part], 2**32 - 1).astype(np.uint32).tobytes(),
        }


def _unpacked(rows: list[dict]) -> tuple[np.ndarray, ...]:
    """Bucket, class id, set size, token and spread of every token in ``rows``."""
    parts: list[list[np.ndarray]] = [[], [], [], [], []]
    for r in rows:
        ids = np.frombuffer(r["ids"], np.int64)
        counts = _wide(r["counts"], len(ids))
        n, width = int(counts.sum()), 6 if r["spread"] is not None else 5
        tokens = np.zeros((n, 8), dtype=np.uint8)
        tokens[:, :width] = np.frombuffer(r["tokens"], np.uint8).reshape(n, width)
        parts[0].append(np.full(n, r["bucket"], dtype=np.uint64))
        parts[1].append(np.repeat(ids, counts))
        parts[2].append(np.repeat(_wide(r["sizes"], len(ids)), counts))
        parts[3].append(tokens.reshape(-1).view("<u8"))
        parts[4].append(np.frombuffer(r["spread"], np.uint32) if width == 6 else np.zeros(n, dtype=np.uint32))
    return tuple(np.concatenate(p) if p else np.zeros(0, dtype=np.int64) for p in parts)


def _bucket_of(ids: np.ndarray, buckets: int) -> np.ndarray:
    return (mixed(ids.astype(np.int64).view(np.uint64)) % np.uint64(buckets)).astype(_small(buckets))


def _small(buckets: int) -> type:
    return np.uint16 if buckets <= 2**16 else np.uint32


def _deal_by_gram(size: int, buckets: int):
    """Pack the n-grams of a partition's documents by the bucket of their hash; equal sets of one pack go once."""

    def pack(have: list[tuple[np.ndarray, ...]]) -> list[dict]:
        n, ids = (np.concatenate([h[k] for h in have]) for k in range(2))
        keep = np.zeros(len(ids), dtype=bool)
        keep[np.unique(ids, return_index=True)[1]] = True
        at = np.cumsum([0, *(len(h[0]) for h in have)])
        owner = np.concatenate([h[2] + k for h, k in zip(have, at)])
        tokens = np.concatenate([h[3] for h in have])[keep[owner]]
        owner = owner[keep[owner]]
        bucket = (tokens % np.uint64(buckets)).astype(_small(buckets))
        return list(_packed(bucket, ids[owner], n[owner], (tokens // np.uint64(buckets)) & np.uint64(2**PACKED_BITS - 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        have, total = [], 0
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                owner, tokens = gram_sets(words(texts, NOT_SPACE, lower=True), size)
                have.append((*_signatures(owner, tokens, len(texts))[:2], owner, tokens))
                total += len(tokens) + len(texts)
                if total >= PACK_GRAMS:
                    yield _batch(pack(have))
                    have, total = [], 0
        if have:
            yield _batch(pack(have))
        release_memory()

    return run


_ARROW = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("ids", "counts", "sizes", "tokens", "spread"))])


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=_ARROW)


def _return_shared(buckets: int):
    """Of all n-grams of a bucket, send back those of two classes or more, by class, with the number of classes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, ids, sizes, tokens, _ = _unpacked([r for b in batches for r in b.to_pylist()])
        if not len(tokens):
            return
        tokens = tokens | bucket << np.uint64(PACKED_BITS)
        order = np.argsort(tokens)
        order = order[np.repeat(count := _runs(tokens[order])[1], count) > 1]
        order = order[np.lexsort((ids[order], tokens[order]))]
        new = np.ones(len(order), dtype=bool)  # a class comes from every task that holds a copy
        new[1:] = (np.diff(tokens[order]) != 0) | (np.diff(ids[order]) != 0)
        order = order[new]
        spread = np.repeat(count := _runs(tokens[order])[1], count)
        order, spread = order[spread > 1], spread[spread > 1]
        by_id = np.argsort(ids[order], kind="stable")
        order, spread = order[by_id], spread[by_id]
        yield _batch(list(_packed(_bucket_of(ids[order], buckets), ids[order], sizes[order], tokens[order], spread)))
        release_memory()

    return run


def prefix_length(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of the rarest members of a set of ``n`` must hold one of any set it links with."""
    return n - -(-percent * n // 100) + 1


def _sorted_sets(percent: int):
    """For each class that can link: its shared n-grams, rarest first, and how many of them its prefix holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, ids, sizes, tokens, spread = _unpacked([r for b in batches for r in b.to_pylist()])
        if not len(ids):
            return
        order = np.lexsort((tokens, spread, ids))
        ids, sizes, tokens = ids[order], sizes[order], tokens[order].view(np.int64)
        start, count = _runs(ids)
        n = sizes[start]
        inside = np.minimum(count, prefix_length(n, percent) - (n - count))
        keep = inside > 0
        kept = np.repeat(keep, count)
        # How many members few documents have: least for the text that others are copies of.
        odd = (n - count + np.add.reduceat(1 / spread[order], start)) / n
        ranges = np.zeros((len(start), RANGES), dtype=np.int32)
        np.add.at(ranges, (np.repeat(np.arange(len(start)), count), (tokens >> 4) & (RANGES - 1)), 1)
        offsets = pa.array(np.concatenate(([0], np.cumsum(count[keep]))).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [
                *(pa.array(x[keep]) for x in (ids[start], n, inside, odd)),
                pa.ListArray.from_arrays(pa.array(np.arange(keep.sum() + 1, dtype=np.int32) * RANGES), pa.array(np.minimum(ranges[keep], 2**15 - 1).astype(np.int16).reshape(-1))),
                pa.ListArray.from_arrays(offsets, pa.array(tokens[kept])),
            ],
            names=["id", "n", "inside", "odd", "ranges", "tokens"],
        )
        release_memory()

    return run


def _linked(percent: int):
    """Whether two sets link, by their sizes and shared n-grams (any order)."""

    def run(n: pa.Array, tokens: pa.Array, other_n: pa.Array, other: pa.Array) -> pa.Array:
        need = -(-percent * (n.to_numpy() + other_n.to_numpy()) // (100 + percent))
        common = [len(np.intersect1d(a.values.to_numpy(), b.values.to_numpy(), assume_unique=True)) for a, b in zip(tokens, other)]
        return pa.array(np.array(common, dtype=np.int64) >= need)

    return F.arrow_udf(run, "boolean")


def _filtered(a: str, b: str, percent: int) -> Column:
    """Length and positional filter for two members that share an n-gram at places ``pos``.

    No more can be common than comes before and after these places in both
    sets, nor than the n-grams ``have`` that either set shares with any other.
    """
    n, m, i, j = (F.col(c) for c in (f"{a}.n", f"{b}.n", f"{a}.pos", f"{b}.pos"))
    most = F.least(F.least(i, j) + F.least(n - i, m - j), F.col(f"{a}.have"), F.col(f"{b}.have"))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * most >= percent * (n + m))


def _suffix_filtered(a: str, b: str, percent: int) -> Column:
    """Suffix filter: in each range of hash values no more can be common than the smaller count.

    The counts are exact for sets of fewer than 2**15; larger ones pass.
    """
    most = F.aggregate(F.zip_with(f"{a}_ranges", f"{b}_ranges", lambda x, y: F.least(x, y).cast("int")), F.lit(0), lambda total, x: total + x)
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (F.greatest(n, m) >= 2**15) | ((100 + percent) * most >= percent * (n + m))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``src``, ``dst``) whose sets link."""
    one = sets.select(F.col("id").alias("src"), F.col("n").alias("n1"), F.col("tokens").alias("t1"))
    two = sets.select(F.col("id").alias("dst"), F.col("n").alias("n2"), F.col("tokens").alias("t2"))
    both = pairs.join(one, "src").join(two, "dst")
    return both.where(_linked(percent)("n1", "t1", "n2", "t2")).select("src", "dst")


def near_duplicate_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 75
) -> DataFrame:
    """``id, n, component``: per document, its number of distinct n-grams and the least id of its group.

    Words are runs of characters other than white space, with A-Z lower-cased;
    the set of a document is its distinct runs of ``size`` words, or all its
    words as one run if it has fewer.  Documents link if the common part of
    their sets is at least ``percent`` hundredths of the union; a group is what
    links connect, directly or through others.

    Ids are unique integers.  A document without words (null, empty or white
    space) has ``n`` 0 and is a group of its own.  Other columns are ignored.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = cut_lineage(texts.select("id", gram_set_signature(F.col("text"), size).alias("s")).select("id", "s.*"))

    buckets = 1 + (signed.agg(F.sum("n")).first()[0] or 0) // BUCKET_GRAMS
    dealt = texts.select("text").mapInArrow(_deal_by_gram(size, buckets), PACKED).repartitionById(buckets, F.col("bucket"))
    back = dealt.mapInArrow(_return_shared(buckets), PACKED).repartitionById(buckets, F.col("bucket"))
    sets = cut_lineage(back.mapInArrow(_sorted_sets(percent), SETS))

    prefixes = sets.select("id", "n", "odd", F.size("tokens").alias("have"), F.slice("tokens", F.lit(1), F.col("inside").cast("int")).alias("prefix"))
    members = _members(prefixes)
    hubs = members.groupBy("token").agg(F.min("m").alias("hub"), F.count(F.lit(1)).alias("size")).where("size > 1")
    near = members.join(hubs, "token").where(F.col("m.id") != F.col("hub.id")).where(_filtered("m", "hub", percent))
    best = near.groupBy(F.col("m.id").alias("src"), F.col("hub.id").alias("dst")).agg(F.count(F.lit(1)).alias("common"))
    best = best.groupBy("src").agg(F.max_by("dst", F.struct("common", -F.col("dst"))).alias("dst"))
    links = cut_lineage(_verified(best, sets, percent))

    groups = cut_lineage(connected_components(sets.select(F.col("id").alias("node")), links))
    placed = groups.withColumnRenamed("node", "id")
    held = _members(prefixes.join(placed, "id").join(sets.select("id", "ranges"), "id"), "component", "ranges")
    rest = cut_lineage(_verified(_pairs_between_groups(held, percent), sets, percent))
    groups = connected_components(groups.select("node"), links.unionByName(rest))

    classes = signed.where("n > 0").groupBy("a", "b", "n").agg(F.min("id").alias("least"))
    placed = classes.join(groups, F.col("a") == F.col("node"), "left")
    named = placed.where("component is not null").groupBy("component").agg(F.min("least").alias("first"))
    placed = placed.join(named, "component", "left").select("a", "b", "n", F.coalesce("first", "least").alias("component"))
    return signed.join(placed, ["a", "b", "n"], "left").select("id", "n", F.coalesce("component", "id").alias("component"))


def _members(prefixes: DataFrame, *others: str) -> DataFrame:
    """``token, m``: each n-gram of a prefix with the set it is from and its place there."""
    each = prefixes.select("id", "n", "odd", "have", *others, F.posexplode("prefix").alias("k", "token"))
    place = (F.col("n") - F.col("have") + F.col("k")).alias("pos")
    return each.select("token", F.struct("odd", "id", "n", place, "have").alias("m"), *others)


def _pairs_between_groups(held: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a prefix n-gram, pass the filters and are not yet in one group.

    Members of an n-gram's largest group need no comparison with each other, so
    only those outside it are joined with all members.
    """
    sizes = held.groupBy("token", "component").agg(F.count(F.lit(1)).alias("size"))
    mixed_tokens = sizes.groupBy("token").agg(F.max_by("component", "size").alias("largest"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    held = held.join(mixed_tokens.select("token", "largest"), "token")
    outside = held.where("component != largest").select("token", F.col("m").alias("x"), F.col("component").alias("cx"), F.col("ranges").alias("x_ranges"))
    everyone = held.select("token", F.col("m").alias("y"), F.col("component").alias("cy"), F.col("ranges").alias("y_ranges"), "largest")
    pairs = outside.join(everyone, "token").where("cx != cy and (cy = largest or x.id < y.id)").where(_filtered("x", "y", percent))
    pairs = pairs.where(_suffix_filtered("x", "y", percent))
    return pairs.select(F.least("x.id", "y.id").alias("src"), F.greatest("x.id", "y.id").alias("dst")).distinct()
