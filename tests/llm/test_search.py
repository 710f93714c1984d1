"""Ranked search against scores of every document, on invented texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from dimkit.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def ranked(docs, query, k):
    """The best documents for one query, by the score of each."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    found = []
    for doc_id, own in counts:
        share = 10 + 90 * sum(own.values()) * n_docs // max(n_terms, 1)
        score = 0
        for term in set(terms(query)) & set(own):
            frequency = sum(term in c for _, c in counts)
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency + 1)))
            score += weight * (10**9 * own[term] // (1000 * own[term] + 8 * share))
        if score:
            found.append((score, doc_id))
    return sorted(found, key=lambda x: (-x[0], x[1] is None, x[1] or 0))[:k]


@pytest.mark.parametrize("shard_bytes, query_block", [(1 << 25, 1 << 10), (500, 2)])
def test_search_matches_scores_of_all_documents(texts, spark, shard_bytes, query_block):
    pick = random.Random(2)
    vocabulary = [f"w{int(pick.paretovariate(0.7))}" for _ in range(3000)]
    docs = [(i, " ".join(pick.choices(vocabulary, k=pick.choice([0, 1, 8, 60])))) for i in range(150)]
    docs += [(None, "w1 W2, é"), (200, None), (7, docs[7][1]), (201, "w1 " * 4000), *((300 + i, "w3 w5 copy") for i in range(40))]
    asked = [(i, " ".join(pick.choices(vocabulary, k=12))) for i in range(6)] + [(6, "W3 w5 copy"), (7, None), (8, "nowhere"), (None, "é")]
    queries = spark.createDataFrame([*asked, asked[0]], "item_id long, text string")
    found = {}
    index = search.build_index(texts(docs), shard_bytes=shard_bytes)
    for row in sorted(search.search(index, queries, query_block=query_block).collect(), key=lambda r: r["rank"]):
        found.setdefault(row.item_id, []).append((row.score, row.doc_id))
        assert row["rank"] == len(found[row.item_id])
    assert found == {i: best for i, text in asked if (best := ranked(docs, text, 10))}


def test_skipping_loses_no_document():
    pick = np.random.default_rng(4)
    for _ in range(200):
        found, total = [], np.zeros(300, np.int64)
        for size in pick.integers(1, 250, pick.integers(1, 9)):
            places = np.sort(pick.choice(300, size, replace=False))
            values = pick.integers(0, pick.choice([2, 50, 1000]), size)
            total[places] += values
            found.append((places, values))
        best, scores = search.best_documents(found, 5, short=3, visited=int(pick.choice([7, 64, 512])))
        order = [i for i in np.lexsort((np.arange(300), -total)) if total[i] > 0][:5]
        assert best.tolist() == order and scores.tolist() == total[order].tolist()


def test_empty_tables_find_nothing(texts, spark):
    queries = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    for docs, asked in ((texts([(1, "x")]).where("false"), queries), (texts([(1, "some")]), queries.where("false")), (texts([(1, None)]), queries)):
        assert search.search(search.build_index(docs), asked).collect() == []
