"""Find odd documents: robust outliers among the text statistics of their language and source.

Each document becomes a vector of transformed statistics.  For every language
and source, the mean and covariance of the most concentrated part of the
vectors are estimated (minimum covariance determinant), so that the odd
documents do not shape the picture of the ordinary ones.  A document whose
Mahalanobis distance from it is beyond a quantile of the distribution that
normal vectors would have is rejected.

The estimate improves by concentration steps over all rows: take the rows
nearest to the last estimate, and estimate again from these.  Every step is one
grouped aggregation of sums, so no group is gathered in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.tables import lists, struct_array, text_function
from ordermill.llm.text_arrays import NOT_SPACE, grams, words
from ordermill.session import cut_lineage

SYMBOLS = "#*$%&|<>"
#: Share of a group's rows that an estimate rests on.
CONCENTRATED = 0.75
#: Spread that each transformed statistic has at least, so that one which hardly varies does not decide alone.
LEAST_SPREAD = (0.5, 0.1, 0.5, 0.3, 0.5, 0.5)
#: Name of the group of all rows; others are JSON objects.
ALL = "all"
BROADCAST_GROUPS = 20_000
STATISTICS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, vector array<double>"


def _repeated(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those of them equal to an earlier one, in each text."""
    out = np.zeros((2, len(texts)), dtype=np.int64)
    for i, text in enumerate(texts):
        full = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        out[:, i] = len(full), len(full) - len(set(full))
    return out[0], out[1]


def _text_statistics(texts: pa.Array) -> pa.Array:
    found = words(texts, NOT_SPACE, lower=False)
    n, counts, data = len(texts), found.counts.astype(np.int64), found.data
    # Prefix sums over bytes give the characters of any stretch.
    starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    symbols = np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8))
    capitals = (data >= ord("A")) & (data <= ord("Z"))
    owner = found.owner()
    chars = np.bincount(owner, weights=starts[found.end] - starts[found.start], minlength=n).astype(np.int64)

    lengths = np.array([0 if t is None else len(t.encode()) for t in texts.to_pylist()])
    of_byte = np.repeat(np.arange(n), lengths)
    n_symbols, n_capitals = (np.bincount(of_byte[x], minlength=n).astype(np.int64) for x in (symbols, capitals))

    h = grams(found.hash, 5)
    at = np.flatnonzero(owner[: len(h)] == owner[4:][: len(h)])
    key = owner[at].astype(np.uint64) << np.uint64(52) | h[at] >> np.uint64(12)
    _, place, often = np.unique(key, return_inverse=True, return_counts=True)
    cover = np.zeros(len(found.hash) + 1, dtype=np.int64)
    twice = at[often[place] > 1]
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + 5, -1)
    repeated = np.bincount(owner[np.cumsum(cover[:-1]) > 0], minlength=n).astype(np.int64)

    lines, same = _repeated([t or "" for t in texts.to_pylist()])
    each = np.maximum(1, counts)
    vector = np.stack(
        [
            np.log1p(counts),
            np.log(np.maximum(1, chars) / each),
            np.log1p(100 * n_symbols / each),
            np.log1p(100 * n_capitals / np.maximum(1, chars)),
            np.log1p(100 * same / np.maximum(1, lines)),
            np.log1p(100 * repeated / each),
        ],
        axis=1,
    )
    return struct_array(
        n_words=counts, word_chars=chars, n_symbols=n_symbols, n_dup_lines=same, n_repeat_words=repeated,
        vector=lists(pa.array(vector.reshape(-1)), np.full(n, vector.shape[1])),
    )


def text_statistics(text: Column) -> Column:
    """Struct of counts over a whole text, and ``vector``, the transformed statistics that outliers are judged by.

    ``n_words`` runs of characters other than white space, ``word_chars``
    characters in them, ``n_symbols`` characters of ``#*$%&|<>``,
    ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words that lie in a run of five words found twice or more
    in the text.  The vector holds logarithms of the number of words, their mean
    length, and the shares of symbols, capitals, repeated lines and repeated
    words.  A null text counts as empty.
    """
    return text_function(STATISTICS, _text_statistics)(text)


def chi_square_quantile(z: float, degrees: int) -> float:
    """Wilson-Hilferty approximation; ``z`` is the normal quantile of the same probability."""
    part = 2 / (9 * degrees)
    return degrees * (1 - part + z * part**0.5) ** 3


def _distance(x: pa.Array, mean: pa.Array, inverse: pa.Array) -> pa.Array:
    n = len(x)
    d = x.flatten().to_numpy().reshape(n, -1) - mean.flatten().to_numpy().reshape(n, -1)
    return pa.array(np.einsum("ni,nij,nj->n", d, inverse.flatten().to_numpy().reshape(n, d.shape[1], -1), d))


def _inverse(sums: pa.Array, products: pa.Array) -> pa.Array:
    """Inverse covariance from means and mean products, with the least spread added to the diagonal."""
    p, n = len(LEAST_SPREAD), len(sums)
    mean = sums.flatten().to_numpy().reshape(n, p)
    cov = products.flatten().to_numpy().reshape(n, p, p) - mean[:, :, None] * mean[:, None, :]
    return lists(pa.array(np.linalg.inv(cov + np.diag(np.square(LEAST_SPREAD))).reshape(-1)), np.full(n, p * p))


def outlier_distances(rows: DataFrame, vector: str, groups: list[str], usable: str, least_rows: int = 50, steps: int = 5) -> DataFrame:
    """``rows`` with ``distance``: squared Mahalanobis distance from the middle of the row's group.

    Distances are scaled so that their median in a group is that of a
    chi-square distribution.  Rows where the boolean column ``usable`` is not
    true shape no estimate and get no distance.  A row whose group has fewer than
    ``least_rows`` usable rows is judged by the estimate for all rows together.
    Null is a group value like any other.
    """
    p = len(LEAST_SPREAD)
    row = F.struct("*").alias("row")
    rows = rows.select(row, F.col(vector).alias("x"), F.coalesce(usable, F.lit(False)).alias("used"), F.to_json(F.struct(*groups)).alias("own"))
    rows = cut_lineage(rows)
    large = cut_lineage(rows.where("used").groupBy("own").count().where(F.col("count") >= least_rows).select("own", F.col("own").alias("group")))
    # Estimates of a few hundred bytes each: sent to all tasks while they are few, else joined by a shuffle.
    near = F.broadcast if large.count() <= BROADCAST_GROUPS else lambda df: df
    rows = rows.join(near(large), "own", "left").withColumn("group", F.coalesce("group", F.lit(ALL))).drop("own")

    used = rows.where("used").select("x", F.explode(F.array_distinct(F.array("group", F.lit(ALL)))).alias("group"))
    middle = used.groupBy("group").agg(F.array(*(F.percentile_approx(F.col("x")[i], 0.5) for i in range(p))).alias("mean"))
    start = F.array(*map(F.lit, np.diag(1 / np.square(LEAST_SPREAD)).reshape(-1).tolist()))
    middle = cut_lineage(middle.withColumn("inverse", start))
    distance, inverse = F.arrow_udf(_distance, "double"), F.arrow_udf(_inverse, "array<double>")
    for _ in range(steps):
        placed = cut_lineage(used.join(near(middle), "group").select("group", "x", distance("x", "mean", "inverse").alias("d")))
        bound = placed.groupBy("group").agg(F.percentile_approx("d", CONCENTRATED, 1000).alias("bound"))
        sums = placed.join(near(bound), "group").where("d <= bound").groupBy("group").agg(
            F.array(*(F.avg(F.col("x")[i]) for i in range(p))).alias("mean"),
            F.array(*(F.avg(F.col("x")[i] * F.col("x")[j]) for i in range(p) for j in range(p))).alias("products"),
        )
        middle = cut_lineage(sums.select("group", "mean", inverse("mean", "products").alias("inverse")))
    placed = used.join(near(middle), "group").select("group", distance("x", "mean", "inverse").alias("d"))
    median = F.greatest(F.percentile_approx("d", 0.5, 1000), F.lit(1e-9))
    scale = placed.groupBy("group").agg(F.least(F.lit(chi_square_quantile(0, p)) / median, F.lit(1.0)).alias("scale"))
    judged = rows.join(near(cut_lineage(middle.join(scale, "group"))), "group", "left")
    found = distance("x", F.coalesce("mean", "x"), F.coalesce("inverse", start)) * F.col("scale")
    return judged.select("row.*", F.when(F.col("used"), found).alias("distance"))
