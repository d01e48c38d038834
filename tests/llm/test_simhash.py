from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ordermill.llm import simhash
from ordermill.llm.simhash import close_document_groups, close_fingerprints, close_in_tiles, fingerprint
from rows import documents_with_copies, lower, odd_texts


def fingerprint_by_counting(text, size=4):
    words = lower(text).encode().split()
    grams = [b" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_comparison(values, radius):
    """For each value, the set of values that links connect with it."""
    groups = {v: {v} for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= radius and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for v in groups[b]:
                    groups[v] = groups[a]
    return groups


def near_values(seed, n):
    """Random values, chains of close ones, and many that agree in half of their bits."""
    rng = random.Random(seed)
    values = {rng.getrandbits(64) for _ in range(n)} | {0, 2**64 - 1}
    for v in list(values)[: n // 4]:
        for _ in range(6):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                v ^= 1 << bit
            values.add(v)
    return sorted(values | {rng.getrandbits(32) for _ in range(n)})


def test_fingerprints_equal_counting(spark, monkeypatch):
    texts = [*odd_texts(), "a b c d", "A  b\tc d ", "x " * 9999, *(t for _, t in documents_with_copies())]
    monkeypatch.setattr(simhash, "HASHED", 50)
    assert [simhash.text_fingerprint(np.frombuffer((t or "").encode(), np.uint8), 4, 42) for t in texts] == [fingerprint_by_counting(t) for t in texts]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").orderBy("id")
    assert [r[0] % 2**64 for r in df.select(fingerprint(F.col("text"))).collect()] == [fingerprint_by_counting(t) for t in texts]


@pytest.mark.parametrize("pieces", [1, 7])
def test_tiles_link_what_is_close(pieces):
    values = np.array(near_values(1, 250), dtype=np.uint64)
    want = groups_by_comparison([int(v) for v in values], 4)
    work = np.arange(len(values)) * pieces // len(values)
    links = [(int(a), int(b)) for a, b in zip(*close_in_tiles(values, work, 4))]
    assert all(b in want[a] for a, b in links)
    for piece in range(pieces):
        inside = {int(v) for v in values[work == piece]}
        reach = components(inside | {x for link in links for x in link}, links)
        assert all(reach[a] == reach[b] for a in inside for b in inside if (a ^ b).bit_count() <= 4)


def components(nodes, links):
    leader = {v: v for v in nodes}

    def find(v):
        while leader[v] != v:
            v = leader[v]
        return v

    for a, b in links:
        leader[find(a)] = find(b)
    return {v: find(v) for v in nodes}


@pytest.mark.parametrize("chunk, tile, radius", [(32_768, 512, 4), (40, 16, 4), (32_768, 1, 3)])
def test_links_connect_all_close_values(spark, monkeypatch, chunk, tile, radius):
    """Also when blocks are cut into chunks, and when more parts than needed are used."""
    monkeypatch.setattr(simhash, "CHUNK", chunk)
    monkeypatch.setattr(simhash, "TILE", tile)
    values = near_values(2, 150)
    df = spark.createDataFrame([(simhash._signed(v),) for v in values], "value bigint")
    links = [(r.src % 2**64, r.dst % 2**64) for r in close_fingerprints(df, radius).collect()]
    found, want = components(values, links), groups_by_comparison(values, radius)
    assert all((found[a] == found[b]) == (b in want[a]) for a in values for b in values)


def test_document_groups(spark):
    rows = documents_with_copies(3)
    rows += [(rows[5][0], rows[5][1]), (None, rows[-1][1]), (None, "alone " + "with no id " * 30)]
    prints = {t: fingerprint_by_counting(t) for _, t in rows}
    groups = groups_by_comparison(sorted(set(prints.values())), 4)
    least = {v: min((i for i, t in rows if i is not None and prints[t] in groups[v]), default=None) for v in groups}
    df = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({"value": F.lit("x"), "least": F.lit(1)})
    found = [(r.id, r.fingerprint % 2**64, r.component) for r in close_document_groups(df).collect()]
    assert sorted(found, key=repr) == sorted(((i, prints[t], least[prints[t]]) for i, t in rows), key=repr)
    assert close_document_groups(df.limit(0)).collect() == []
