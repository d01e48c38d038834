"""Text statistics equal a plain count, and every usable row is judged, however small its group."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from ordermill.llm.quality import SYMBOLS, chi_square_quantile, outlier_distances, text_statistics
from rows import odd_texts


def plainly_counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    full = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
    symbols = sum(text.count(c) for c in SYMBOLS)
    return len(words), sum(map(len, words)), symbols, len(full) - len(set(full)), len(covered)


def test_statistics_equal_a_plain_count(spark):
    rng = random.Random(3)
    texts = odd_texts() + ["".join(rng.choice(["a", "b", "é", "#", "<", " ", " ", "\n", "\t"]) for _ in range(rng.randrange(120))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = df.select("text", text_statistics(F.col("text")).alias("s")).collect()
    assert [tuple(r.s)[:5] for r in found] == [plainly_counted(r.text) for r in found]


def test_outliers_of_large_and_small_groups(spark):
    rng = np.random.default_rng(5)
    # Invented vectors: a large group, two small ones, a null group, and an outlier in each.
    rows = []
    for lang, source, n, middle in (("a", "x", 400, 0.0), ("a", "y", 12, 0.0), ("b", "x", 3, 0.0), (None, None, 5, 0.0)):
        rows += [(lang, source, True, (middle + rng.normal(size=6)).tolist(), False) for _ in range(n)]
        rows.append((lang, source, True, [25.0] * 6, True))
        rows.append((lang, source, None, [25.0] * 6, None))
    # Columns with the names that such a computation would like to use.
    df = spark.createDataFrame(rows, "lang string, source string, ok boolean, v array<double>, odd boolean").withColumns(
        {"group": F.lit(1), "mean": F.lit(2), "count": F.lit(3), "row": F.lit(4)}
    )
    found = outlier_distances(df, "v", ["lang", "source"], "ok")
    assert found.columns == [*df.columns, "distance"]
    found = found.collect()
    assert len(found) == len(rows)
    bound = chi_square_quantile(4.75, 6)
    assert all((r.distance is None) if r.ok is None else ((r.distance > bound) == r.odd) for r in found)
    few = outlier_distances(df.where("lang = 'b'"), "v", ["lang", "source"], "ok").where("ok").collect()
    assert len(few) == 4 and all(r.distance is not None for r in few)
    assert outlier_distances(df.limit(0), "v", ["lang"], "ok").count() == 0
