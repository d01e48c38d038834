from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ordermill.llm.decontamination import find_passages
from ordermill.llm.language_model import backoff_scores
from ordermill.llm.near_duplicates import near_duplicate_groups
from rows import documents_with_copies, lower, made_up_words, odd_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def groups_by_comparison(rows, size, percent):
    sets = {}
    for i, text in rows:
        w = WORD.findall(lower(text))
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    leader = {i: i for i in sets}

    def find(i):
        while leader[i] != i:
            i = leader[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                leader[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("seed, size, percent", [(1, 5, 75), (2, 3, 60), (3, 1, 90)])
def test_near_duplicate_groups_equal_all_comparisons(spark, seed, size, percent):
    rows = documents_with_copies(seed)
    df = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({"id": F.lit("x"), "component": F.lit(1)})
    found = {r["id"]: (r["n"], r["component"]) for r in near_duplicate_groups(df, size=size, percent=percent).collect()}
    assert found == groups_by_comparison(rows, size, percent)


def test_near_duplicate_groups_of_no_documents(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_chain_of_near_copies_is_one_group(spark):
    """Each text links with the next only; none is near all others."""
    words = made_up_words(5, 400, vocabulary=5000)
    rows = [(k, " ".join(words[15 * k : 15 * k + 150])) for k in range(12)]
    found = {r["id"]: r["component"] for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert {i: c for i, (_, c) in groups_by_comparison(rows, 5, 75).items()} == found
    assert set(found.values()) == {0}


@pytest.mark.parametrize("pass_bytes", [64_000_000, 1500])
def test_passages_equal_a_search_at_every_word(spark, pass_bytes):
    items = [("1", " ".join(made_up_words(11, 30))), ("10", "Short item"), ("2", "one"), ("2", None), (None, "two words"), ("3", "?!"), ("4", " ".join(made_up_words(12, 14)))]
    inside = made_up_words(11, 30)
    texts = [*odd_texts(), " ".join(inside).upper(), "x, " + "; ".join(inside[3:13]) + " y", " ".join(inside[3:12]), "a short-item b", " ".join(made_up_words(12, 14) * 3)]
    want = []
    for text in texts:
        w, hit, named = PLAIN_WORD.findall(lower(text)), set(), set()
        for item, passage in items:
            p = PLAIN_WORD.findall(lower(passage))
            n = min(10, len(p))
            for k in range(len(p) - n + 1 if p else 0):
                for at in range(len(w) - n + 1):
                    if w[at : at + n] == p[k : k + n]:
                        hit.update(range(at, at + n))
                        named.update([item] if item else [])
        want.append((len(w), sorted(hit), sorted(named)))
    table = spark.createDataFrame(items, "item_id string, text string")
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = df.select("id", find_passages(table, F.col("text"), pass_bytes=pass_bytes).alias("f")).orderBy("id").collect()
    assert [(r.f.n_words, sorted(r.f.words), sorted(r.f["items"])) for r in found] == want


def test_no_items_match_nothing(spark):
    df = spark.createDataFrame([("some text",), (None,)], "text string")
    found = df.select(find_passages(spark.createDataFrame([], "item_id bigint, text string"), F.col("text")).alias("f")).collect()
    assert sorted((r.f.n_words, r.f.words, r.f["items"]) for r in found) == [(0, [], []), (2, [], [])]


@pytest.mark.parametrize("chunk_bytes", [10_000_000, 700])
def test_backoff_scores_equal_counting(spark, chunk_bytes, order=3, backoff=0.4):
    rows = documents_with_copies(4)
    texts, all_counts, own = {}, Counter(), defaultdict(Counter)
    for i, text in rows:
        w = texts[i] = WORD.findall(lower(text))
        for n in range(1, order + 1):
            own[i].update(tuple(w[k : k + n]) for k in range(len(w) - n + 1))
        all_counts.update(own[i])
    total, want = sum(map(len, texts.values())), {}
    for i, w in texts.items():
        elsewhere, score = max(1, total - len(w)), 0.0
        mine = own[i]

        def count(gram, mine=mine):
            return all_counts[gram] - mine[gram]

        for k in range(len(w)):
            for n in range(min(order, k + 1), 0, -1):
                gram = tuple(w[k - n + 1 : k + 1])
                before = count(gram[:-1]) if n > 1 else elsewhere
                if count(gram) > 0 and before > 0:
                    score += math.log(count(gram) / before) + math.log(backoff) * (order - n)
                    break
            else:
                score += math.log(0.5 / elsewhere) + math.log(backoff) * (order - 1)
        want[i] = (len(w), pytest.approx(score))
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r["id"]: (r["n_words"], r["log_score"]) for r in backoff_scores(df, chunk_bytes=chunk_bytes).collect()} == want


def test_backoff_scores_of_no_documents(spark):
    assert backoff_scores(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
