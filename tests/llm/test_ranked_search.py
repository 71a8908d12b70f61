"""Ranked documents against scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from quotelake.llm import ranked_search

SCHEMA = "doc_id long, text string, query long, score string"
WORDS = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("a", "Éo", "u9", "ix")]


def prose(seed, words):
    source = random.Random(seed)
    return " ".join(source.choices(WORDS, weights=[1 / (i + 1) for i in range(len(WORDS))], k=words))


ODD = [(1000, None), (1001, ""), (1002, " .\n"), (1003, "Ba"), (1003, "Ba"), (1004, "ba BA-ba"), (1005, "x" * 40_000)]
DOCS = [(i, prose(i % 300, 5 + i % 90)) for i in range(400)] + ODD
QUERIES = [(i, prose(i * 3, 12)) for i in range(25)] + [(90, None), (91, "unseen"), (92, "ba ba Ba"), (93, "")]


def plain_ranking(docs, queries, most):
    """Scores every document for every query."""
    find = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in find.findall(text or "")]

    held = [(i, own) for i, t in docs if (own := terms(t))]
    rows, total = len(held), sum(len(own) for _, own in held)
    holders = Counter(t for _, own in held for t in set(own))
    out = []
    for name, text in queries:
        scores = []
        for i, own in held:
            m = 100 - 25 + (25 * len(own) * rows) // total
            score = 0
            for t in terms(text):
                if t in own:
                    score += math.floor(1000 * math.log((2 * rows + 2) / (2 * holders[t] + 1))) * ((10**9 * own.count(t)) // (1000 * own.count(t) + 12 * m))
            if score:
                scores.append((-score, i))
        out += [(name, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], 1)]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*d, 1, "x") for d in DOCS], SCHEMA)


@pytest.fixture(scope="module")
def queries(spark):
    return spark.createDataFrame([(*q, "x") for q in QUERIES], "item_id long, text string, doc_id string")


def test_best_documents_match_scores_of_all(docs, queries):
    got = ranked_search.ranked_documents(docs.repartition(3), queries, most=7)
    assert sorted(map(tuple, got.collect())) == sorted(plain_ranking(DOCS, QUERIES, 7))


def test_queries_in_several_passes_match_one(docs, queries, monkeypatch):
    once = sorted(ranked_search.ranked_documents(docs, queries).collect())
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 10)
    assert sorted(ranked_search.ranked_documents(docs, queries).collect()) == once


def test_common_terms_add_no_accumulators():
    # 1000 documents hold the common term, 5 the rare one.
    lists = [np.array([0, 1] if i < 5 else [1], "<i4").tobytes() for i in range(1000)]
    uses = [np.ones(len(t) // 4, "<i4").tobytes() for t in lists]
    block = ranked_search.Block(np.arange(1000), np.full(1000, 10), lists, uses, 1000, 10_000)
    scores, keys = block.best([(0, 5000), (1, 10)], 5, 1)
    assert keys.tolist() == [0, 1, 2, 3, 4]
    assert len(set(scores.tolist())) == 1 and scores[0] == 5010 * (10**9 // 2200)


def test_empty_tables(docs, queries):
    assert ranked_search.ranked_documents(docs.limit(0), queries).count() == 0
    assert ranked_search.ranked_documents(docs, queries.limit(0)).count() == 0
