"""Language identification by prediction by partial matching over bytes.

For each language, a tree of byte contexts of up to three bytes is counted on a
bounded sample of labelled texts and then frozen.  The code length of a byte is
found in its longest known context; a byte that was never seen there pays for
an escape and is looked up in the next shorter context.  The language under
which a whole text is shortest is its language.

Since the statistics are frozen, the code length of a byte depends on the byte
and the three before it alone, so every worker lays the trees out as one table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm.tables import struct_array, text_function
from ordermill.llm.text_arrays import LOWER, utf8

#: Bytes that the trees tell apart: the most frequent ones, and one symbol for all others.
SYMBOLS = 48
ORDER = 3
UNDETERMINED = "und"


def _grams(data: np.ndarray, starts: np.ndarray, symbol_of: np.ndarray) -> np.ndarray:
    """For each byte, its symbol and the three before it as one number; line ends stand before each text."""
    now = symbol_of[data].astype(np.int64)
    out, shifted, pad = now.copy(), now, int(symbol_of[ord("\n")])
    starts = starts[starts < len(data)]
    for k in range(1, ORDER + 1):
        shifted = np.concatenate(([pad], shifted[:-1])) if len(shifted) else shifted
        shifted[starts] = pad
        out += shifted * SYMBOLS**k
    return out


@dataclass
class ContextTrees:
    """Frozen counts: per language, the symbol strings of length four that occur and how often."""

    languages: list[str]
    symbol_of: np.ndarray
    counts: list[tuple[np.ndarray, np.ndarray]]

    @cached_property
    def code_lengths(self) -> np.ndarray:
        """Bits of the last symbol after the three before it, by symbol string and language."""
        others = max(1, 256 - (SYMBOLS - 1))
        table = np.empty((SYMBOLS ** (ORDER + 1), len(self.languages)), dtype=np.float16)
        for k, (grams, counts) in enumerate(self.counts):
            full = np.zeros(SYMBOLS ** (ORDER + 1), dtype=np.float32)
            full[grams] = counts
            bits = np.full((1, SYMBOLS), np.log2(SYMBOLS), dtype=np.float32)
            for order in range(ORDER + 1):
                # Longest contexts are the high digits, so shorter ones are sums over them.
                seen = full.reshape(-1, SYMBOLS**order, SYMBOLS).sum(axis=0)
                total, distinct = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
                shorter = np.tile(bits, (len(seen) // len(bits), 1))
                with np.errstate(divide="ignore", invalid="ignore"):
                    known = np.log2((total + distinct) / seen)
                    escape = np.log2((total + distinct) / distinct)
                bits = np.where(total == 0, shorter, np.where(seen > 0, known, escape + shorter))
            bits[:, SYMBOLS - 1] += np.log2(others)
            table[:, k] = bits.reshape(-1)
        return table


def train_context_trees(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, texts_per_language: int = 600) -> ContextTrees:
    """Context trees from ``texts_per_language`` texts of each language, picked by a hash of their id.

    Rows without a text or language are left out.  The sample bounds what one
    task counts; the counts alone return to the caller.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = rows.where("lang is not null and length(text) > 0")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = rows.select("id", "lang").withColumn("rank", rank).where(F.col("rank") <= texts_per_language)
    # The broadcast side has texts_per_language rows for each language.
    sample = rows.join(F.broadcast(chosen.select("id", "lang").distinct()), ["id", "lang"])

    def count_bytes(table: pa.Table) -> pa.Table:
        data, _ = utf8(table.column("text").combine_chunks())
        counts = np.bincount(LOWER[data], minlength=256)
        return pa.table({"lang": table.column("lang").slice(0, 1), "counts": pa.array([counts.tolist()], pa.list_(pa.int64()))})

    found = sample.groupBy("lang").applyInArrow(count_bytes, "lang string, counts array<bigint>").orderBy("lang").collect()
    totals = np.sum([r["counts"] for r in found], axis=0) if found else np.zeros(256)
    symbol_of = np.full(256, SYMBOLS - 1, dtype=np.uint8)
    symbol_of[np.argsort(-totals, kind="stable")[: SYMBOLS - 1]] = np.arange(SYMBOLS - 1)

    def count_grams(table: pa.Table) -> pa.Table:
        data, bounds = utf8(table.column("text").combine_chunks())
        grams, counts = np.unique(_grams(LOWER[data], bounds[:-1], symbol_of), return_counts=True)
        return pa.table({"lang": table.column("lang").slice(0, 1), "grams": pa.array([grams.astype("<i4").tobytes()]), "counts": pa.array([counts.astype("<i4").tobytes()])})

    trees = sample.groupBy("lang").applyInArrow(count_grams, "lang string, grams binary, counts binary").orderBy("lang").collect()
    return ContextTrees(
        [r["lang"] for r in trees], symbol_of, [(np.frombuffer(r["grams"], "<i4"), np.frombuffer(r["counts"], "<i4")) for r in trees]
    )


def language(text: Column, trees: ContextTrees, spark: SparkSession) -> Column:
    """Struct ``lang, score, bits``: the language under which the whole text is shortest.

    ``score`` is the posterior probability of that language when all are
    equally likely beforehand, ``bits`` the code length under each language in
    the order of ``trees.languages``.  Equal lengths go to the first language
    of the alphabet.  A text that is null or has no letter, or any text if no
    language was learned, is ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(trees)

    def compute(texts: pa.Array) -> pa.Array:
        frozen = shared.value
        data, bounds = utf8(texts)
        costs = frozen.code_lengths[_grams(LOWER[data], bounds[:-1], frozen.symbol_of)].astype(np.float32)
        bits = np.zeros((len(texts), len(frozen.languages)))
        full = np.flatnonzero(np.diff(bounds) > 0)
        if len(full):
            bits[full] = np.add.reduceat(costs, bounds[full], axis=0, dtype=np.float64)
        best = bits.argmin(axis=1)
        score = 1 / np.exp2(np.maximum(-1000, bits.min(axis=1, keepdims=True) - bits)).sum(axis=1)
        return struct_array(lang=[frozen.languages[k] for k in best], score=score, bits=pa.array(list(bits), pa.list_(pa.float64())))

    returns = "lang string, score double, bits array<double>"
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(None).cast("array<double>").alias("bits"))
    if not trees.languages:
        return nothing
    return F.when(text.rlike(r"\p{L}"), text_function(returns, compute)(text)).otherwise(nothing)
