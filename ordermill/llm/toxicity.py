"""Toxicity by compression distance: which of two dictionaries compresses a passage better.

One zstandard dictionary is made from toxic text and one from ordinary text.  A
document is cut into windows of a few words, and every window is compressed
with both.  A window that comes out shorter with the toxic dictionary speaks
for toxicity; how much shorter, and in how many windows, is calibrated on
labelled documents that the dictionaries were not made from.

Toxic documents consist of ordinary text for the most part.  So the toxic
dictionary holds the same ordinary text and, before it, the strings that are
far more frequent in toxic documents than in others: where a window has none
of them, both dictionaries do equally well.
"""

from __future__ import annotations

import pickle
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm.tables import struct_array, text_function
from ordermill.session import cut_lineage

WINDOW_WORDS = 12
#: Bytes saved by the toxic dictionary from which a window counts, for each threshold.
SAVED = (2, 3, 4, 5, 7)
#: Length of the strings whose frequency is compared, and how many times more frequent they must be.
STRING_BYTES, TIMES_MORE = 5, 5
DICTIONARY_BYTES = 2000
LEAST_TEXTS = 0.02

_SETTINGS = zstandard.ZstdCompressionParameters(
    compression_level=3, strategy=zstandard.STRATEGY_LAZY2, window_log=17, hash_log=15, chain_log=15, search_log=5, min_match=4,
    write_content_size=False, write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
)


def windows(text: str) -> list[bytes]:
    words = text.encode().lower().split()
    return [b" ".join(words[i : i + WINDOW_WORDS]) for i in range(0, len(words), WINDOW_WORDS)]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=_SETTINGS)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=_SETTINGS)


@dataclass
class CompressionClassifier:
    """Two dictionaries and the weights that turn saved bytes into a probability."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray | None = None

    @cached_property
    def _compress(self):
        return _compressor(self.toxic).compress, _compressor(self.ordinary).compress

    def features(self, text: str) -> np.ndarray:
        """1, mean bytes saved in a window, and the share of windows that save as much as each threshold, by its root too."""
        toxic, ordinary = self._compress
        saved = np.array([len(ordinary(w)) - len(toxic(w)) for w in windows(text)] or [0])
        shares = np.array([(saved >= k).mean() for k in SAVED])
        return np.concatenate(([1.0, saved.mean()], shares, np.sqrt(shares)))

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -500, 500))))


def _strings(word: bytes) -> list[bytes]:
    return [word[i : i + STRING_BYTES] for i in range(len(word) - STRING_BYTES + 1)]


def _typical_strings(toxic: list[str], ordinary: list[str], most: int) -> bytes:
    """Parts of words made of strings that many toxic and few ordinary texts have, the most frequent part last; ``most`` parts at most."""
    words = [{b" " + w for w in t.encode().lower().split()} for t in toxic]
    there = Counter(s for text in words for s in {s for w in text for s in _strings(w)})
    wanted = {s for s, n in there.items() if n >= max(3, LEAST_TEXTS * len(toxic))}
    elsewhere = Counter(s for t in ordinary for s in wanted.intersection(s for w in set(t.encode().lower().split()) for s in _strings(b" " + w)))
    chosen = {s for s in wanted if there[s] / len(toxic) > TIMES_MORE * (elsewhere[s] + 1) / (len(ordinary) + 1)}
    parts: Counter[bytes] = Counter()
    for text in words:
        for w in text:
            start = end = -1
            for i in range(len(w) - STRING_BYTES + 1):
                if w[i : i + STRING_BYTES] in chosen:
                    if i > end:
                        parts.update([w[start:end]] if end > 0 else [])
                        start = i
                    end = i + STRING_BYTES
            parts.update([w[start:end]] if end > 0 else [])
    found = [p for p, n in parts.most_common(most) if n >= max(3, LEAST_TEXTS * len(toxic) / 2)]
    return b"".join(reversed(found))


def fit(
    toxic: list[str], ordinary: list[str], toxic_weight: float = 1.0, ordinary_weight: float = 1.0, parts: int = 60, sample: int = 60_000
) -> CompressionClassifier:
    """Make dictionaries from the first half of each list and calibrate on the second.

    The weights say how many documents each text stands for.  The toxic
    dictionary holds up to ``parts`` parts of words that are typical of toxic
    texts; the ordinary one is trained on a sample of up to ``sample`` windows.
    """
    half_t, half_o = (len(toxic) + 1) // 2, (len(ordinary) + 1) // 2
    samples = [w for t in ordinary[:half_o] for w in windows(t)][:sample]
    try:
        common = zstandard.train_dictionary(2 * DICTIONARY_BYTES, samples, k=32, d=8).as_bytes()[-DICTIONARY_BYTES:]
    except zstandard.ZstdError:  # too little text to train on
        common = b" ".join(samples)[-DICTIONARY_BYTES:]
    model = CompressionClassifier(_typical_strings(toxic[:half_t], ordinary[:half_o], parts) + b" " + common, b" " + common)
    held = [*toxic[half_t:], *ordinary[half_o:]] or [""]
    x = np.stack([model.features(t) for t in held])
    y = np.arange(len(held)) < len(toxic) - half_t
    weight = np.where(y, toxic_weight, ordinary_weight)
    weight = weight / weight.sum() * len(held)
    beta, ridge = np.zeros(x.shape[1]), np.diag([1e-3] + [0.1] * (x.shape[1] - 1))
    for _ in range(50):  # Newton's method for logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (y - p)) - ridge @ beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    model.weights = beta
    return CompressionClassifier(model.toxic, model.ordinary, beta)


def train_toxicity(documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, texts_per_label: int = 2000) -> CompressionClassifier:
    """Fit on ``texts_per_label`` texts of each label (1 toxic, 0 not), picked by a hash of their id.

    One task fits the model on this bounded sample; all labels are counted, to
    calibrate for how frequent toxic documents are.  Rows without a label or
    text are left out.  Without toxic texts, scores are near 0.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("length(text) > 0")
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    rows = cut_lineage(texts.select("id").join(marks, "id").withColumn("pick", F.xxhash64("id")))
    rank = F.row_number().over(Window.partitionBy("label").orderBy("pick", "id"))
    chosen = rows.withColumn("rank", rank).where(F.col("rank") <= texts_per_label).drop("rank").distinct()
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    # The broadcast side has texts_per_label rows for each of two labels.
    sample = texts.join(F.broadcast(chosen), "id")

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("pick", "ascending"), ("id", "ascending")])
        texts: tuple[list[str], list[str]] = ([], [])
        for label, text in zip(table.column("label").to_pylist(), table.column("text").to_pylist()):
            texts[label].append(text)
        weights = (counts.get(k, 0) / max(1, len(texts[k])) for k in (1, 0))
        return pa.table({"model": pa.array([pickle.dumps(fit(texts[1], texts[0], *weights))], pa.binary())})

    found = sample.groupBy(F.lit(0).alias("all")).applyInArrow(run, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else fit([], [])


def toxicity(spark: SparkSession, text: Column, model: CompressionClassifier) -> Column:
    """Probability from 0 to 1 that the whole ``text`` is toxic; a null text is scored as an empty one."""
    shared = spark.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> pa.Array:
        classifier = shared.value
        return struct_array(score=pa.array([classifier.score(t or "") for t in texts.to_pylist()], pa.float64()))

    return text_function("score double", compute)(text)["score"]
