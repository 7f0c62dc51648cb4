"""Ranked search against scores computed for every document."""

import collections
import math
import random
import re

import pytest

from itemsim.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def found(text):
    return TERM.findall((text or "").translate(LOWER))


def brute(docs, items, k):
    counts = [(i, collections.Counter(found(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = collections.Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            score = 0
            for t in found(text):
                if c[t]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                    spread = 100 - 75 + 75 * c.total() * n_docs // n_terms
                    score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * spread))
            if score > 0:
                scores.append((-score, doc is not None, doc or 0))
        rows += [(item, i + 1, d if there else None, -s) for i, (s, there, d) in enumerate(sorted(scores)[:k])]
    return rows


@pytest.mark.parametrize("block, terms", [(4096, 10_000), (20, 30)])
def test_search_equals_scores_of_all_documents(spark, tmp_path, monkeypatch, block, terms):
    monkeypatch.setattr(search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(search, "ROUND_TERMS", terms)
    r = random.Random(6)
    words = [f"{a}{b}" for a in ("the", "Rä", "x9", "of", "Ünd") for b in range(60)]
    docs = [(i, " ".join(words[min(int(r.expovariate(0.02)), 299)] for _ in range(r.choice([1, 5, 60, 900])))) for i in range(300)]
    docs += [(400 + i, docs[i % 3][1]) for i in range(15)] + [docs[5], (None, docs[6][1]), (None, docs[7][1]), (900, None), (901, ""), (902, " \n-- "), (903, "rare the0 " * 5000)]
    items = [(i, " ".join(r.choices(words, k=r.randint(1, 20)))) for i in range(25)] + [(50, docs[0][1]), (51, None), (52, "nowhere"), (53, "!"), (None, "RARE rare; the0")]
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, number int, key string").repartition(5)
    search.build_index(table, f"{tmp_path}/index")
    queries = spark.createDataFrame(items, "item_id long, text string")
    rows = search.search(spark, f"{tmp_path}/index", table, queries, k=10).collect()
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, brute(docs, items, 10)))


def test_bounds_exclude_documents(spark, tmp_path):
    """Only a small part of the documents is scored when a few match much better than the rest."""
    docs = spark.createDataFrame([(i, f"common word{i % 50} " + ("needle in hay" if i % 200 == 0 else "plain text")) for i in range(4000)], "doc_id long, text string")
    search.build_index(docs, f"{tmp_path}/index")
    index = spark.read.parquet(f"{tmp_path}/index")
    q = next(search._rounds(spark.createDataFrame([(1, "common needle hay")], "item_id long, text string"), "item_id", "text"))
    search._count(index, q)
    best = search.search(spark, f"{tmp_path}/index", docs, spark.createDataFrame([(1, "common needle hay")], "item_id long, text string")).collect()
    assert search._possible(index, q, [min(r.score for r in best)] * search.np.ones(1)).count() < 400


def test_no_documents(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    search.build_index(none, f"{tmp_path}/index")
    assert search.search(spark, f"{tmp_path}/index", none, spark.createDataFrame([(1, "word")], "item_id long, text string")).collect() == []
