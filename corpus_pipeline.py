"""Prepare the ``documents`` table for training a language model.

Toxic documents go, one document of each group of near copies stays, documents
with passages of the benchmark go, personal data are taken out of the texts,
and what is left is cut into sampled pieces.  Each stage takes
``(spark, docs, sf_dir)``, with the table folder for its other inputs, and
returns a DataFrame; ``run`` writes it as Parquet to the shared scratch folder
and gives it to the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.decontamination import find_passages
from ordermill.llm.near_duplicates import near_duplicate_groups
from ordermill.llm.personal_data import generalised, personal_data_spans, sent_if_small
from ordermill.llm.segmentation import sampled_pieces
from ordermill.llm.tables import read_table
from ordermill.llm.toxicity import toxicity, train_toxicity
from ordermill.session import scratch_path


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _free(docs: DataFrame, name: str) -> str:
    """A name like ``name`` that no column of ``docs`` has, whatever its case."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _numbered(docs: DataFrame, row: str) -> DataFrame:
    """``docs`` with a number ``row`` for each row, written down to stay the same: ids can be null or repeated."""
    return _stored(docs.withColumn(row, F.monotonically_increasing_id()), "rows")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity is below 0.3, as learned from ``labels``."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"), "doc_id", "text", "toxic")
    return docs.where(toxicity(spark, F.col("text"), model) < 0.3)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep one document with the least id, or one without an id if none has any."""
    row = _free(docs, "row")
    rows = _numbered(docs, row)
    ids = rows.select(F.col(row).alias("id"), "doc_id")
    groups = _stored(near_duplicate_groups(rows.select(row, "text"), row).join(ids, "id"), "groups")
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "id"))
    kept = groups.groupBy("component").agg(least.alias("least")).select("least.id")
    copies = _stored(groups.join(kept, "id", "left_anti").select(F.col("id").alias(row)), "copies")
    return rows.join(sent_if_small(copies, F.lit(8)), row, "left_anti").select(docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without a ten-word passage of ``benchmark``."""
    found = find_passages(read_table(spark, sf_dir, "benchmark"), F.col("text"))
    return docs.where(F.size(found["words"]) == 0)


def generalise_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by their kind and remove words that reveal them; ``n_chars`` follows the new text.

    Few texts have any, so their places go to the texts where that is possible, and not all texts to them.
    """
    row, spans = _free(docs, "row"), _free(docs, "spans")
    rows = _numbered(docs, row)
    found = personal_data_spans(rows.select(row, "text"), row).where(F.size("spans") > 0)
    places = F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"]))
    places = _stored(found.select(F.col("id").alias(row), places.alias(spans)), "spans")
    joined = rows.join(sent_if_small(places, 64 * F.size(spans)), row, "left")
    changed = F.col(spans).isNotNull()
    text = F.when(changed, generalised(F.col("text"), F.col(spans))).otherwise(F.col("text"))
    joined = joined.withColumn("text", text).withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return joined.select(docs.columns)


def sample_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut each text into SentencePiece pieces in two sampled ways."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return docs.select("doc_id", "lang", "source", sampled_pieces(spark, F.col("text"), F.col("doc_id"), model).alias("samples"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", remove_contaminated),
    ("personal_data", generalise_personal_data),
    ("segmentation", sample_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = _stored(stage(spark, docs, sf_dir), name)
    return docs
