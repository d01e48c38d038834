from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordermill.llm.language_id import language, train_context_trees
from ordermill.llm.personal_data import Disclosure, personal_data_spans, spans_text
from ordermill.llm.segmentation import Lattice, Pieces, decoded, decoded_text, sampled_pieces
from ordermill.llm.sharding import write_shuffled_shards
from ordermill.llm.token_counts import token_count
from ordermill.llm.toxicity import toxicity, train_toxicity
from rows import documents_with_copies, made_up_words, odd_texts


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*odd_texts(), "it's WE'LL 12 <|endoftext|>x", "ΟΔΟΣ é", "\ua7cb a\ua7dcb", *(t for _, t in documents_with_copies())]
    library = Tokenizer.from_file(path)
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    df = frame(spark, texts)
    assert [r[1] for r in df.select("doc_id", token_count(spark, F.col("text"), path)).orderBy("doc_id").collect()] == want


def test_sampled_pieces_are_distinct_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts, pieces = [*odd_texts(), "the cat", " a  b\n"], Pieces.read(path)
    found = frame(spark, texts).select("text", sampled_pieces(spark, F.col("text"), F.col("doc_id"), path, k=3).alias("s")).collect()
    for r in found:
        assert all(decoded(pieces, s.ids) == r.text for s in r.s)
        assert len({tuple(s.ids) for s in r.s}) == len(r.s)
        assert bool(r.s) == bool(r.text)


def test_whole_columns_decode_to_their_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [*odd_texts(), " a  b\n", "ж日" * 30_000]
    samples = sampled_pieces(spark, F.col("text"), F.col("doc_id"), path)
    cut = frame(spark, texts).select("text", F.get(samples, F.lit(0))["ids"].alias("ids"))
    found = cut.select("text", decoded_text(spark, F.col("ids"), path).alias("back")).collect()
    assert [r.back for r in found] == [r.text or None for r in found]
    empty = spark.createDataFrame([([],), (None,)], "ids array<int>").select(decoded_text(spark, F.col("ids"), path)).collect()
    assert [r[0] for r in empty] == ["", None]


def test_lattice_has_every_piece_that_fits():
    pieces = Pieces.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    words = [w.encode() for w in (" internationalisation", " the", " " * 20, " é日本😀", " \n\tx", "ation")]
    ends = np.cumsum([len(w) for w in words])
    lattice = Lattice(np.frombuffer(b"".join(words), np.uint8), np.repeat(ends, [len(w) for w in words]), pieces)
    found = {(start, piece) for start, piece in zip(lattice.start.tolist(), lattice.piece.tolist()) if piece >= 0}
    want = {(end - len(w) + k, i) for w, end in zip(words, ends.tolist()) for k in range(len(w)) for i in pieces.usable if w.startswith(pieces.texts[i], k)}
    assert found == want


def test_runs_of_spaces_can_be_cut_as_the_library_does(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    texts = ["a   b", "    if", "a  ", "  ", "\n" + " " * 8 + "x"]
    found = frame(spark, texts).select("text", sampled_pieces(spark, F.col("text"), F.col("doc_id"), path, k=2000).alias("s")).collect()
    for r in found:
        assert len(r.s) < 2000 and sum(math.exp(s.log_probability) for s in r.s) == pytest.approx(1)
        assert library.encode(r.text) in [s.ids for s in r.s]


def test_personal_data_spans(spark):
    # Addresses and numbers are made up for the test.
    texts = ["é a@b.co, 10.0.0.1 300.1.1.1", "4111 1111 1111 1111 or 4111 1111 1111 1112", "+1 (555) 123-4567", None, "x" * 50_000]
    found = personal_data_spans(frame(spark, texts)).orderBy("id").select(spans_text(F.col("entities"))).collect()
    assert [r[0] for r in found] == ["email:2:8,ip:10:18", "card:0:19", "phone:0:17", "", ""]


def ordinary_texts(n):
    """Texts without personal data, of common words."""
    return [" ".join(made_up_words(1000 + k, 12, vocabulary=40)) for k in range(n)]


def test_words_that_only_stand_beside_one_entity_are_marked(spark):
    # A made-up address that a rare name gives away in different surroundings.
    rest = made_up_words(3, 60)
    texts = [f"{rest[k]} {rest[k + 10]} zebulon a@b.co {rest[k + 20]} {rest[k + 30]}" for k in range(5)] + ["here zebulon alone", "nothing here"]
    found = personal_data_spans(frame(spark, texts + ordinary_texts(1200))).where("id in (5, 6)").orderBy("id").select(spans_text(F.col("spans"))).collect()
    assert [r[0] for r in found] == ["term:5:12", ""]


def test_words_far_from_the_entity_that_they_share_documents_with_are_marked(spark):
    # A made-up number that a short name gives away from lines further down; a copied text proves nothing.
    rest = made_up_words(3, 90, vocabulary=5000)
    lines = [" ".join(rest[30 * k : 30 * k + 30]) for k in range(3)]
    texts = [f"+1 (555) 123-4567\n{lines[k]}\nZeb" for k in range(2)] + [f"once 10.0.0.1 {lines[2]}"] * 2 + ["here zeb alone", "once more"]
    found = personal_data_spans(frame(spark, texts + ordinary_texts(1200))).where("id in (4, 5)").orderBy("id").select(spans_text(F.col("spans"))).collect()
    assert [r[0] for r in found] == ["term:5:8", ""]


def test_words_around_an_address_of_many_documents_are_not_marked(spark):
    # A made-up contact address below 70 % of the texts; a name still gives a rarer one away.
    texts = [t + ("\nfor all questions write to desk@shop.example" if k % 10 < 7 else "") for k, t in enumerate(ordinary_texts(1500))]
    texts += [f"{t} zebulon z{k % 2}@home.example" for k, t in enumerate(ordinary_texts(8))] + ["zebulon was here", "all questions"]
    rows = [(None if k % 3 else 7, t) for k, t in enumerate(texts)]
    rows += rows[-3:]
    found = personal_data_spans(spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("copy", F.lit(1)), disclosure=Disclosure(hidden_bits=1.5))
    terms = Counter(s.value for r in found.collect() for s in r.spans if s.kind == "term")
    assert found.count() == len(rows)
    assert terms == {"zebulon": 8 + 1 + 2}


def test_languages_and_toxicity_on_held_out_texts(spark):
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "er"]}
    rows = []
    for k in range(240):
        lang = "ab"[k % 2] * 2
        words = ["".join(sounds[lang][int(c) % 3] for c in str(7919 * (k + 3) * (j + 11))) for j in range(60)]
        toxic = int(k % 3 == 0)
        if toxic:  # made-up insults
            words[5::9] = ["grumblefink", "snotwaffle"] * 3 + ["grumblefink"]
        rows.append((k, " ".join(words), lang, toxic))
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    train, held = df.where("doc_id < 180"), df.where("doc_id >= 180")
    trees = train_context_trees(train, "doc_id", "text", "lang")
    model = train_toxicity(train, train.select("doc_id", "toxic"), "doc_id", "text", "toxic")
    found = held.select("lang", "toxic", language(F.col("text"), trees, spark).alias("l"), toxicity(spark, F.col("text"), model).alias("t")).collect()
    assert all(r.l.lang == r.lang for r in found)
    assert sum((r.t >= 0.3) == bool(r.toxic) for r in found) >= 0.95 * len(found)
    odd = frame(spark, [None, "", "12 !"]).select(language(F.col("text"), trees, spark)["lang"], toxicity(spark, F.col("text"), model).between(0, 1)).collect()
    assert [tuple(r) for r in odd] == [("und", True)] * 3


@pytest.mark.parametrize("bucket_bytes", [10_000_000, 500])
def test_shards_hold_every_row_once_in_gapless_slots(spark, tmp_path, bucket_bytes):
    rows = documents_with_copies(6)
    df = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("slot", F.lit("old"))
    found = write_shuffled_shards(df, str(tmp_path / "shards"), "doc_id", "coalesce(octet_length(text), 0) + 1", shards=3, bucket_bytes=bucket_bytes).collect()
    assert sorted((r.doc_id, r.text or "") for r in found) == sorted((i, t or "") for i, t in rows)
    sizes = Counter(r.shard for r in found)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in sizes.items())
