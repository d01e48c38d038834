from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from ordermill.llm.fill_in_middle import exchange, rearranged, restored
from rows import documents_with_copies, odd_texts

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_joining(key, text, share, suffix_first):
    """The rearranged text put together from its parts."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= share:
        return len(units), "plain", text, None, None
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < suffix_first:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


@pytest.mark.parametrize("share, suffix_first", [(50, 80), (100, 50), (100, 0), (0, 80)])
def test_rearranged_texts_equal_joined_parts_and_are_restored(spark, share, suffix_first):
    texts = [*odd_texts(), "  a <", "<P", "a <P> b", "P> x <S <M", "é  \n", "a" + " b" * 200_000, *(t for _, t in documents_with_copies())]
    rows = [(k, t) for k, t in enumerate(texts * 3)] + [(None, "no key here"), (7, "again one"), (7, "again one")]
    df = spark.createDataFrame(rows, "k bigint, t string").repartition(3)
    found = df.select("k", "t", rearranged(F.col("t"), F.col("k"), share, suffix_first).alias("r"))
    found = found.withColumn("back", restored(F.col("r.text"), F.col("r.form"))).collect()
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r.r) == by_joining(r.k, r.t, share, suffix_first)
        assert r.back == (r.t or "")


def test_exchange_swaps_neighbouring_blocks():
    data = bytearray(b"..abcdeXY..")
    exchange(data, 2, 7, 9)
    assert data == b"..XYabcde.."
    exchange(data, 2, 4, 9)
    assert data == b"..abcdeXY.."


def test_no_texts(spark):
    df = spark.createDataFrame([], "k bigint, t string")
    assert df.select(rearranged(F.col("t"), F.col("k")).alias("r")).select(restored(F.col("r.text"), F.col("r.form"))).collect() == []
