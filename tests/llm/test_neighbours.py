"""Nearest neighbours against all pairs, with ties and unusable vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quotelake.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, score int"


def test_recall_ties_and_unusable_vectors(spark):
    source = np.random.default_rng(0)
    vectors = source.standard_normal((3000, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]  # one vector very often
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(9000, None, 0), (9020, [0.0] * 16, 0), (9040, [float("nan")] + [1.0] * 15, 0), (9060, [None] + [1.0] * 15, 0), (9080, [], 0)]
    found = nearest(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 20 == 0, k=10).collect()
    exact, hits = vectors.astype(float), 0
    for query in range(0, 3000, 20):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        want = np.lexsort((np.arange(3000), -scores))[:10]
        hits += len(set(want.tolist()) & {r.vec_id for r in found if r.query_id == query})
    assert hits >= 0.95 * 10 * 150
    assert {r.query_id for r in found} == set(range(0, 3000, 20))
    assert [r.vec_id for r in sorted((r for r in found if r.query_id == 120), key=lambda r: r.rank)][:5] == [100, 101, 102, 103, 104]


def test_fewer_candidates_than_asked_for(spark):
    rows = [(0, [1.0, 0.0], 0), (1, [0.5, 0.5], 0), (20, [-1.0, 0.0], 0)]
    got = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in got) == [(0, 1, 1, 0.5), (0, 2, 20, -1.0), (20, 1, 1, -0.5), (20, 2, 0, -1.0)]
    assert nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).isEmpty()
