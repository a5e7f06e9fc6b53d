"""Ranked search against scores worked out document by document."""

import math
import random
import re

import pytest

from velotrail.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans(lexical_search.UPPER, lexical_search.LOWER)


def plain_search(docs, queries, k):
    terms = [(i, TERM.findall((text or "").translate(LOWER))) for i, text in docs]
    n_docs, n_terms = sum(bool(t) for _, t in terms), sum(len(t) for _, t in terms)
    wanted = {}
    for query, text in queries:
        wanted.setdefault(query, set()).update(TERM.findall((text or "").translate(LOWER)))
    found = []
    for query, own in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for _, d in terms) + 1))) for t in own}
        scores = []
        for i, d in terms:
            m = 100 - 50 + 50 * len(d) * n_docs // max(n_terms, 1)
            scores.append((-sum(w * (10**9 * d.count(t) // (1000 * d.count(t) + 20 * m)) for t, w in weight.items()), i))
        best = sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:k]
        found += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(found, key=str)


def searched(spark, docs, queries, k):
    documents = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS terms", "1 AS class")
    items = spark.createDataFrame(queries, "item_id long, text string")
    return sorted((tuple(r) for r in lexical_search.search(documents, items, k=k).collect()), key=str)


@pytest.mark.parametrize("block", [1_000_000, 40])
def test_ranks_equal_plain_ones(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_PAIRS", block)
    monkeypatch.setattr(lexical_search, "CHUNK", 1000)
    pick = random.Random(12)
    words = ["the", "The", "a1", "é", "ÉA", "x_y", "z\0z", "漢字", *(f"w{i}" for i in range(60))]
    texts = [None, "", " .!", "THE the", "long " * 50_000 + "w1", "only other words"]
    texts += [" ".join(pick.choice(words) for _ in range(pick.randrange(30))) for _ in range(300)]
    texts += [texts[20]] * 40 + ["the w2 own" + str(i % 3) for i in range(40)]
    pick.shuffle(texts)
    docs = [*enumerate(texts, 1), (None, "w3 w4"), (5, "w3 w4"), (5, "w3 w4")]
    queries = [(i, " ".join(pick.choice(words) for _ in range(12))) for i in range(12)]
    queries += [(12, None), (13, "nowhere"), (None, "w5 W6"), (3, "w7 w8"), (3, "w7 w8")]
    assert searched(spark, docs, queries, 7) == plain_search(docs, queries, 7)


def test_empty_tables(spark):
    assert searched(spark, [], [(1, "a")], 5) == [] == searched(spark, [(1, "a")], [], 5)
