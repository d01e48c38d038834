"""Stupid-backoff scores of documents under n-gram counts of the whole corpus.

The counts are tables dealt out by the hash of the n-gram.  Documents are dealt
into chunks; a chunk sends each of its distinct n-grams once, with its own
count, to the bucket of the n-gram's hash.  The bucket adds up the counts of
all chunks and answers each chunk, which joins the answers with the n-grams of
its documents and sums the scores of each document.  An n-gram that every
document has costs one entry for each chunk, so no bucket grows with it.

The score of a word is the share of the corpus in which it follows the words
before it; if it never does, the words before it are shortened by one and the
score is multiplied by the backoff factor.  A document's own n-grams are taken
off the counts first: it is scored by what all other documents say.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.tables import struct_array
from ordermill.llm.text_arrays import NOT_SPACE, grams, slices, words

#: Bits of an n-gram's hash that travel to its bucket, which holds the others.
PACKED_BITS = 40
SENT = "bucket int, chunk int, size int, grams binary, counts binary"
_SENT = pa.schema([("bucket", pa.int32()), ("chunk", pa.int32()), ("size", pa.int32()), ("grams", pa.binary()), ("counts", pa.binary())])


def _ngrams(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (of the last word) and hashes of the n-grams that lie within one text."""
    h = grams(hashes, size)
    at = np.flatnonzero(owner[: len(h)] == owner[size - 1 :][: len(h)])
    return at + size - 1, h[at]


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word of a chunk's documents."""
    hashes, owner = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for at, part in slices(texts):
        found = words(part, NOT_SPACE, lower=True)
        hashes.append(found.hash)
        owner.append(found.owner() + at)
    return np.concatenate(hashes), np.concatenate(owner)


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2**40 as byte planes; the high ones are nearly empty and take no room once compressed."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(5, -1)
    full = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    full[:, :5] = planes.T
    return full.reshape(-1).view("<u8")


def _keys(h: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket in the high bits and the part of the hash that travels in the low ones."""
    return (h % np.uint64(buckets)) << np.uint64(PACKED_BITS) | (h >> np.uint64(64 - PACKED_BITS))


def _ask(order: int, buckets: int):
    """For each chunk, its distinct n-grams of every size with their counts, by bucket."""

    def run(table: pa.Table) -> pa.Table:
        chunk = table.column("chunk")[0].as_py()
        hashes, owner = _word_hashes(table.column("text").combine_chunks())
        rows = []
        for size in range(1, order + 1):
            keys, counts = np.unique(_keys(_ngrams(hashes, owner, size)[1], buckets), return_counts=True)
            bounds = np.searchsorted(keys, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(PACKED_BITS))
            for b in np.flatnonzero(np.diff(bounds)).tolist():
                part = slice(bounds[b], bounds[b + 1])
                low = keys[part] & np.uint64(2**PACKED_BITS - 1)
                rows.append({"bucket": b, "chunk": chunk, "size": size, "grams": _pack(np.diff(low, prepend=np.uint64(0))), "counts": _pack(counts[part])})
        return pa.Table.from_pylist(rows, schema=_SENT)

    return run


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each n-gram of a bucket and send every chunk those that it asked for, in its order."""
    asked: dict[tuple[int, int], list[tuple[int, np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        for r in batch.to_pylist():
            asked.setdefault((r["bucket"], r["size"]), []).append((r["chunk"], np.cumsum(_unpack(r["grams"]), dtype=np.uint64), _unpack(r["counts"])))
    for bucket, size in list(asked):
        parts = asked.pop((bucket, size))
        keys = np.concatenate([p[1] for p in parts])
        order = np.argsort(keys)
        start = np.flatnonzero(np.concatenate(([True], np.diff(keys[order]) > 0)))
        sums = np.add.reduceat(np.concatenate([p[2] for p in parts])[order].astype(np.int64), start)
        totals = np.empty(len(keys), dtype=np.int64)
        totals[order] = np.repeat(sums, np.diff(np.append(start, len(keys))))
        ends = np.cumsum([len(p[1]) for p in parts])
        for (chunk, mine, _), end in zip(parts, ends):
            yield pa.RecordBatch.from_pylist([{"bucket": bucket, "chunk": chunk, "size": size, "counts": _pack(totals[end - len(mine) : end])}], schema=_SENT)


def _own_counts(owner: np.ndarray, number: np.ndarray, n: int) -> np.ndarray:
    """How often the text of each n-gram has it; ``number`` tells the ``n`` distinct n-grams apart."""
    _, place, counts = np.unique(owner * n + number, return_inverse=True, return_counts=True)
    return counts[place]


def _score(order: int, buckets: int, backoff: float, n_words: int):
    """Join a chunk's n-grams with the answers and sum the scores of each document."""

    def run(documents: pa.Table, answers: pa.Table) -> pa.Table:
        texts = documents.column("text").combine_chunks() if documents.num_rows else pa.array([], pa.string())
        hashes, owner = _word_hashes(texts)
        lengths = np.bincount(owner, minlength=len(texts))
        found: dict[int, list[tuple[int, np.ndarray]]] = {}
        for r in answers.select(["bucket", "size", "counts"]).to_pylist():
            found.setdefault(r["size"], []).append((r["bucket"], _unpack(r["counts"])))
        elsewhere = np.maximum(1, n_words - lengths)[owner]
        # others[n]: how often all other documents have the n-gram that ends with each word; 0 where there is none.
        others = [elsewhere.astype(np.float64)]
        for size in range(1, order + 1):
            at, h = _ngrams(hashes, owner, size)
            counts = np.zeros(len(hashes))
            if len(at):
                keys = _keys(h, buckets)
                _, place = np.unique(keys, return_inverse=True)
                totals = np.concatenate([c for _, c in sorted(found[size], key=lambda x: x[0])]).astype(np.int64)
                counts[at] = totals[place] - _own_counts(owner[at], place, len(totals))
            others.append(counts)
        score = np.log(0.5 / elsewhere) + np.log(backoff) * (order - 1)  # a word that no other document has
        level = np.zeros(len(hashes), dtype=np.int64)
        for size in range(1, order + 1):
            before = others[0] if size == 1 else np.concatenate(([0.0], others[size - 1][:-1]))
            seen = (others[size] > 0) & (before > 0)
            score[seen] = np.log(others[size][seen] / before[seen]) + np.log(backoff) * (order - size)
            level[seen] = size
        sums = np.bincount(owner, weights=score, minlength=len(texts))
        matched = [np.bincount(owner[level == size], minlength=len(texts)) for size in range(order + 1)]
        out = struct_array(
            id=documents.column("id").combine_chunks() if documents.num_rows else pa.array([], pa.int64()),
            n_words=lengths.astype(np.int64),
            log_score=sums,
            matched=pa.array(list(np.stack(matched, axis=1).astype(np.int64)), pa.list_(pa.int64())),
        )
        return pa.Table.from_batches([pa.RecordBatch.from_struct_array(out)])

    return run


def backoff_scores(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = 3, backoff: float = 0.4, chunk_bytes: int = 8_000_000
) -> DataFrame:
    """``id, n_words, log_score, matched``: per document, the summed natural logarithm of its words' scores.

    Words are runs of characters other than white space, with A-Z lower-cased.
    ``matched[n]`` is the number of words scored by an n-gram of ``n`` words;
    those at 0 are in no other document and score half an occurrence.  At the
    start of a text there are fewer words before, which counts as backing off.

    A null or empty text has no words and the score 0.  Copies of a document
    count as other documents, rows with equal ids as different ones.  Ids are
    integers, and may be null.  Other columns are ignored.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text")), F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()
    buckets = max(1, -(-(size[0] or 0) // chunk_bytes))
    chunk = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")
    chunked = texts.withColumn("chunk", chunk).repartition(buckets, "chunk")
    asked = chunked.groupBy("chunk").applyInArrow(_ask(order, buckets), SENT)
    answers = asked.repartitionById(buckets, F.col("bucket")).mapInArrow(_answer, SENT)
    scored = chunked.groupBy("chunk").cogroup(answers.groupBy("chunk"))
    return scored.applyInArrow(_score(order, buckets, backoff, size[1] or 0), "id bigint, n_words bigint, log_score double, matched array<bigint>")
