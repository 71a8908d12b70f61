"""Nearest neighbours by inner product, over stable projections in kd-trees.

Vectors get one more coordinate that makes them equally long, so the largest
inner product is the smallest distance. A few Gaussian projections keep
distances in proportion: the square of a projected distance over that of the
true one follows a chi-square distribution. A kd-tree over the projections
hands out vectors from the nearest cell on. Each is verified exactly, until the
next cell is so far off that a nearer neighbour behind it is improbable.

All vectors are indexed. They lie in blocks of bounded size with a tree each;
queries meet every block, and each keeps its best of all blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotelake.llm.tables import saved

NEAREST = 20
#: Projections (an even number), and the probability with which the stopping test must exclude nearer neighbours.
PROJECTIONS, CERTAIN = 8, 0.97
#: Vectors in a cell of a tree and, about, in a block; queries, about, that meet a block in one task.
CELL, BLOCK, CHUNK = 64, 8192, 4096
#: Queries that go through a tree side by side, and cells that each verifies at a step.
TOGETHER, STEP = 256, 4
JOB = "neighbours"


def chi_square_limit(certain: float, freedom: int) -> float:
    """Where the chi-square distribution with an even number of degrees reaches ``certain``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        half = (low + high) / 4
        below = 1 - math.exp(-half) * sum(half**i / math.factorial(i) for i in range(freedom // 2))
        low, high = ((low + high) / 2, high) if below < certain else (low, (low + high) / 2)
    return high


def _cells(points: np.ndarray) -> np.ndarray:
    """Rows of each leaf of a kd-tree that halves the widest side; -1 fills up."""
    leaves = [np.arange(len(points))]
    while len(leaves[0]) > CELL:
        halves = []
        for rows in leaves:
            own = points[rows]
            side = np.ptp(own, axis=0).argmax() if len(own) else 0
            order = np.argsort(own[:, side], kind="stable")
            halves += [rows[order[: (len(rows) + 1) // 2]], rows[order[(len(rows) + 1) // 2 :]]]
        leaves = halves
    out = np.full((len(leaves), max(map(len, leaves))), -1)
    for i, rows in enumerate(leaves):
        out[i, : len(rows)] = rows
    return out


class ProjectedTree:
    """A kd-tree over projections of vectors, which are sorted by id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        squares = (self.vectors**2).sum(axis=1)
        self.length = math.sqrt(squares.max())
        even = np.sqrt(np.maximum(self.length**2 - squares, 0))
        self.lines = np.random.default_rng(5).standard_normal((vectors.shape[1] + 1, PROJECTIONS))
        points = np.concatenate([self.vectors, even[:, None]], axis=1) @ self.lines
        self.cells = _cells(points)
        held = np.where(self.cells[:, :, None] >= 0, points[self.cells], np.nan)
        self.low, self.high = np.nanmin(held, axis=1), np.nanmax(held, axis=1)
        self.limit = chi_square_limit(CERTAIN, PROJECTIONS)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(rows, scores) of the best ``k`` for each query but itself; -inf where there are fewer."""
        lengths = np.sqrt((queries**2).sum(axis=1))
        points = (queries * (self.length / lengths)[:, None]) @ self.lines[:-1]
        gaps = np.maximum(np.maximum(self.low - points[:, None], points[:, None] - self.high), 0)
        far = (gaps**2).sum(axis=2)
        order = np.argsort(far, axis=1, kind="stable")
        far = np.take_along_axis(far, order, axis=1)
        best, scores = np.full((len(queries), k), len(self.ids)), np.full((len(queries), k), -np.inf)
        active = np.arange(len(queries))
        for step in range(0, len(self.cells), STEP):
            kth = np.maximum(2 * self.length**2 - 2 * self.length * scores[active, -1] / lengths[active], 0)
            active = active[~(far[active, step] > self.limit * kth)]
            if not len(active):
                break
            rows = self.cells[order[active, step : step + STEP]].reshape(len(active), -1)
            found = np.einsum("qvd,qd->qv", self.vectors[rows], queries[active])
            found[(rows < 0) | (self.ids[rows] == ids[active, None])] = -np.inf
            rows, found = np.concatenate([best[active], rows], axis=1), np.concatenate([scores[active], found], axis=1)
            first = np.lexsort((rows, -found), axis=1)[:, :k]  # rows are in order of ids, which breaks ties
            best[active], scores[active] = np.take_along_axis(rows, first, axis=1), np.take_along_axis(found, first, axis=1)
        return best, scores


def _search_block(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    kinds = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    if not vectors.num_rows or not queries.num_rows:
        return pa.table({name: pa.array([], kind) for name, kind in kinds.items()})

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table["id"].to_numpy(), flat.reshape(table.num_rows, -1)

    tree = ProjectedTree(*matrix(vectors))
    ids, wanted = matrix(queries)
    columns: list[list[np.ndarray]] = [[], [], []]
    for start in range(0, len(ids), TOGETHER):
        own = ids[start : start + TOGETHER]
        rows, scores = tree.search(own, wanted[start : start + TOGETHER], k)
        query, place = np.nonzero(scores > -np.inf)
        for column, values in zip(columns, (own[query], tree.ids[rows[query, place]], scores[query, place])):
            column.append(values)
    return pa.table({name: pa.array(np.concatenate(c), kind) for c, (name, kind) in zip(columns, kinds.items())})


def nearest(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found of every query row.

    Candidates are all rows but those with the query's own key. Scores are
    exact inner products in double precision; ties go to the smaller key. Rows
    without a key, and vectors that are null, empty, zero or hold null or
    non-finite numbers take no part. Vectors are compared with those of the
    same dimension only. Repeated keys are found as often as they occur.
    """
    doubles = F.col(vector).cast("array<double>")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = vectors.select(F.col(key).cast("long").alias("id"), doubles.alias("vector"), is_query.alias("asks"))
    rows = saved(usable.where(F.col("id").isNotNull() & F.coalesce(sound, F.lit(False))).withColumn("dimension", F.size("vector")), JOB)
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, chunks = max(1, -(-total // BLOCK)), max(1, -(-asking // CHUNK))
    place = F.xxhash64("id")
    block, chunk = F.pmod(place, F.lit(blocks)), F.pmod(place, F.lit(chunks))
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in (blocks, chunks)]
    index = rows.select("dimension", block.alias("block"), every[1].alias("chunk"), "id", "vector")
    queries = rows.where("asks").select("dimension", every[0].alias("block"), chunk.alias("chunk"), "id", "vector")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search_block(left, right, k)

    by = ["dimension", "block", "chunk"]
    found = index.groupBy(*by).cogroup(queries.groupBy(*by)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all of them."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
