"""Ranked search against a brute-force score of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tillflow.llm import lexical_search
from tillflow.llm.lexical_search import build_index, search
from tillflow.llm.queries import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def words(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(documents, items, k):
    counted = [(id, Counter(words(text))) for id, text in documents if id is not None]
    total, terms = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    rows = []
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) for t in set(words(text)) if held[t]}
        scores = []
        for id, c in counted:
            norm = 50 + (50 * c.total() * total) // terms if terms else 0
            score = sum(w * ((10**9 * c[t]) // (1000 * c[t] + 20 * norm)) for t, w in weights.items() if t in c)
            if score > 0:
                scores.append((-score, id))
        rows += [(item, rank, id, -score) for rank, (score, id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


@pytest.fixture
def corpus():
    rng = random.Random(4)
    vocabulary = [f"w{int(rng.paretovariate(0.7))}" for _ in range(900)] + ["Über", "ÉTÉ", "naïve", "x y"]
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, k=rng.randrange(1, 60))) for _ in range(900)]
    texts += [None, "", " .,; ", texts[0], texts[0], " ".join(rng.choices(vocabulary, k=40_000))]
    documents = [(3 * i % 997, text) for i, text in enumerate(texts)] + [(None, texts[1])]
    items = [(i, " ".join(rng.choices(vocabulary, k=12))) for i in range(12)] + [(50, None), (51, "unheardof"), (52, "Über über"), (None, "w1"), (52, "w1 w2")]
    return documents, items


def test_results_equal_brute_force(spark, corpus, scratch, monkeypatch):
    # Many small blocks and ranges, texts cut into pieces, and several groups of queries.
    for name, value in {"BLOCK_BYTES": 20_000, "RANGE": 16, "PIECE": 1000, "QUERY_BYTES": 600}.items():
        monkeypatch.setattr(lexical_search, name, value)
    documents, items = corpus
    table = spark.createDataFrame([(*row, "mine") for row in documents], "doc_id long, text string, block string").repartition(3)
    queries = spark.createDataFrame(items, "item_id int, text string")
    found = search(build_index(table), queries, 7)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(documents, items, 7)


def test_query_ranks_fifty_documents(spark, corpus, scratch):
    documents, items = corpus
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert sorted(map(tuple, rank_documents(spark, scratch).collect()), key=str) == brute_force(documents, items, 50)


def test_empty_tables_give_no_rows(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(build_index(documents.limit(0)), queries).count() == 0
    assert search(build_index(documents), queries.limit(0)).count() == 0
