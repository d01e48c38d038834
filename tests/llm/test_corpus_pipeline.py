from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import generalise_personal_data, keep_one_of_near_copies, remove_contaminated, remove_toxic, sample_pieces
from ordermill.llm.segmentation import Pieces, decoded
from rows import made_up_words, odd_texts

COLUMNS = "doc_id bigint, text string, n_chars bigint"


def test_one_of_near_copies_stays_when_ids_are_null_or_repeated(spark):
    one, two, three = (" ".join(made_up_words(k, 40)) for k in (1, 2, 3))
    rows = [(None, one), (None, one), (None, two), (7, two), (5, two), (5, two), (5, three), (None, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], COLUMNS)
    kept = keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([(0, one), (5, two), (5, three), (0, "")])


def test_personal_data_go_from_each_row_when_ids_are_null_or_repeated(spark):
    # Addresses are made up for the test.
    rows = [(None, "write a@b.co"), (None, "plain"), (3, "ask c@d.org now"), (3, "ask c@d.org now"), (3, "other")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], COLUMNS)
    found = generalise_personal_data(spark, docs, "").collect()
    want = [(0, "write [EMAIL]", 13), (0, "plain", 5), (3, "ask [EMAIL] now", 15), (3, "ask [EMAIL] now", 15), (3, "other", 5)]
    assert sorted((r.doc_id or 0, r.text, r.n_chars) for r in found) == sorted(want)


def test_few_personal_data_do_not_move_all_texts(spark, capsys):
    """The texts stay where they are even if Spark itself would send no table to them."""
    docs = spark.createDataFrame([(1, "write a@b.co", 12), (2, "plain", 5)], COLUMNS)  # made up for the test
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        generalise_personal_data(spark, docs, "").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def tables(spark, folder):
    """Made-up documents, labels and a benchmark, with columns named like those that the stages use."""
    passage = " ".join(made_up_words(50, 12))
    texts = [*odd_texts(), f"before {passage} after", " ".join(passage.split()[:9])]
    for k in range(120):
        words = made_up_words(200 + k, 60)
        if k % 3 == 0:  # made-up insults
            words[3::6] = ["grumblefink", "snotwaffle"] * 5
        texts.append(" ".join(words))
    rows = [(k, t, None, "s", len(t or "")) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs = docs.withColumns({c: F.col("doc_id").cast("string") for c in ("row", "ROW_", "spans", "id", "component", "copy", "words", "_score", "_found")})
    docs.write.parquet(f"{folder}/documents.parquet")
    first = len(texts) - 120
    spark.createDataFrame([(first + k, int(k % 3 == 0)) for k in range(120)], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs, texts, first


def test_stages_keep_clean_documents_and_all_columns(spark, tmp_path):
    docs, texts, first = tables(spark, tmp_path)
    clean = remove_toxic(spark, docs, str(tmp_path))
    kept = {r.doc_id for r in clean.collect()}
    assert clean.columns == docs.columns
    assert not kept & set(range(first, len(texts), 3)) and len(kept & set(range(first, len(texts)))) >= 78
    found = remove_contaminated(spark, docs, str(tmp_path))
    assert found.columns == docs.columns
    assert {r.doc_id for r in docs.select("doc_id").subtract(found.select("doc_id")).collect()} == {first - 2}
    for stage in (keep_one_of_near_copies, generalise_personal_data):
        rows = stage(spark, docs, str(tmp_path))
        assert rows.columns == docs.columns
        assert all(getattr(r, c) == str(r.doc_id) for r in rows.collect() for c in docs.columns[5:])


def test_all_stages_in_a_row(spark, tmp_path):
    _, texts, first = tables(spark, tmp_path)
    pieces = Pieces.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = {r.doc_id: r.samples for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert first - 2 not in found and not set(found) & set(range(first, len(texts), 3))
    assert all(decoded(pieces, s.ids) == texts[i] for i, samples in found.items() for s in samples)


def test_stages_of_no_documents(spark, tmp_path):
    docs = tables(spark, tmp_path)[0].limit(0)
    for stage in (remove_toxic, keep_one_of_near_copies, remove_contaminated, generalise_personal_data, sample_pieces):
        assert stage(spark, docs, str(tmp_path)).collect() == []
