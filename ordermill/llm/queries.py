"""The operators of this package applied to the whole ``documents`` table, each returning one row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.decontamination import find_passages
from ordermill.llm.fill_in_middle import rearranged, restored
from ordermill.llm.language_id import language, train_context_trees
from ordermill.llm.language_model import backoff_scores
from ordermill.llm.near_duplicates import near_duplicate_groups
from ordermill.llm.personal_data import KINDS, count_of, personal_data_spans, spans_text
from ordermill.llm.quality import chi_square_quantile, outlier_distances, text_statistics
from ordermill.llm.segmentation import decoded_text, sampled_pieces
from ordermill.llm.sharding import write_shuffled_shards
from ordermill.llm.simhash import close_document_groups
from ordermill.llm.tables import read_table
from ordermill.llm.token_counts import token_count
from ordermill.llm.toxicity import toxicity, train_toxicity
from ordermill.llm.whitening import fit_whitening, whitened, whole_vectors
from ordermill.session import scratch_path

#: Normal quantile beyond which a document is an outlier: one ordinary document in about a million.
OUTLIER_Z = 4.75
WHITENED = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of ``benchmark`` items, and a digest of those items."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = documents.select("doc_id", find_passages(read_table(spark, tables_dir, "benchmark"), F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        "found.n_words",
        F.size("found.words").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.sort_array("found.items")), 256).alias("items_sha256"),
        (F.size("found.words") > 0).alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by three quarters or more."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document under the lower-case word tokenizer, and whether they exceed 2,048."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, F.col("text"), tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of the documents by a checksum of their id."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    trees = train_context_trees(documents.where(~held_out), "doc_id", "text", "lang")
    found = documents.select("doc_id", held_out.alias("held_out"), language(F.col("text"), trees, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written in random order to eight shards of equal row counts, with a digest of each row."""
    documents = read_table(spark, tables_dir, "documents")
    size = "coalesce(octet_length(text), 0) + 1"
    written = write_shuffled_shards(documents, scratch_path(spark, "shards"), key="doc_id", size=size)
    return written.select(
        "doc_id",
        F.expr(size).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def corpus_language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the n-grams of all other documents foretell each document, in total and for each word."""
    scores = backoff_scores(read_table(spark, tables_dir, "documents"))
    mean = F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("mean_log_score")
    return scores.select(F.col("id").alias("doc_id"), "n_words", "log_score", mean, "matched")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from labels of three quarters of the documents by a checksum of their id."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_toxicity(documents.where(~held_out), read_table(spark, tables_dir, "labels"), "doc_id", "text", "toxic")
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether it is kept: neither too short or repetitive nor an outlier."""
    documents = read_table(spark, tables_dir, "documents")
    counted = documents.select("doc_id", "lang", "source", text_statistics(F.col("text")).alias("s")).select("doc_id", "lang", "source", "s.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed).withColumn("usable", ~failed)
    judged = outlier_distances(counted, "vector", ["lang", "source"], "usable")
    inside = F.coalesce(F.col("distance") <= chi_square_quantile(OUTLIER_Z, 6), F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & inside).drop("lang", "source", "vector", "usable")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the entities, and all spans with revealing words."""
    found = personal_data_spans(read_table(spark, tables_dir, "documents"))
    counts = [count_of(kind, F.col("entities")).alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        F.col("id").alias("doc_id"), *counts, F.sha2(spans_text(F.col("entities")), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans")
    )


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of each document, with their chance to be sampled, and whether the first decodes to the text."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    cut = documents.select("doc_id", "text", sampled_pieces(spark, F.col("text"), F.col("doc_id"), model).alias("samples"))
    back = F.coalesce(decoded_text(spark, F.get("samples.ids", F.lit(0)), model), F.lit(""))
    return cut.select("doc_id", "samples", (back == F.coalesce("text", F.lit(""))).alias("restored"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding along the 16 leading principal components, scaled to unit variance."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    vectors = embeddings.select("vec_id", whole_vectors(F.col("embedding"), 64.0, 1_000_000).alias("x")).where("x is not null")
    fitted = fit_whitening(vectors.select("x"), 16)
    if fitted is None:
        return spark.createDataFrame([], WHITENED)
    rows = vectors.select("vec_id", whitened(spark, F.col("x"), fitted).alias("w"))
    rows = rows.select("vec_id", F.col("w.deviation"), F.posexplode("w.entries").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.lit(fitted.explained.tolist()), F.col("place") + 1).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document rearranged for filling in its middle, and of the text restored from that."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    moved = documents.select("doc_id", rearranged(F.col("text"), F.col("doc_id")).alias("r")).select("doc_id", "r.*")
    return moved.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )


def close_fingerprint_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of four-word n-grams differ in four bits or fewer."""
    groups = close_document_groups(read_table(spark, tables_dir, "documents"))
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select(F.col("id").alias("doc_id"), fingerprint, F.col("component").alias("component_id"))
