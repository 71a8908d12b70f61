"""Rank documents for queries by weighted terms, with few accumulators.

One pass over the texts keeps, for every document, its length and how often it
holds each term of the queries. A block of documents is then turned into lists
by term. Each query takes its terms one at a time, the rarest first, and adds
their scores to one accumulator per document. Once the terms left can't lift a
new document to the k-th best partial score, no accumulator is added; those
that exist go on to their exact scores.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotelake.llm.tables import documents, in_text_parts, saved

#: Results of a query.
MOST = 20
#: Queries searched in one pass; workers hold their terms.
QUERIES_AT_ONCE = 5000
#: ASCII letters and digits, and all characters beyond ASCII, as UTF-8.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Parts by which the best of many blocks are ranked before they meet.
SPREAD = 64


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text; only A-Z are lower-cased."""
    return TERM.findall((text or b"").translate(LOWER))


def term_lists(docs: DataFrame, vocabulary: list[bytes], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, size, terms, uses) of every row with a term.

    ``size`` counts all its terms. ``terms`` holds positions in ``vocabulary``
    and ``uses`` how often each occurs, as little-endian 32-bit numbers.
    """
    places = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(vocabulary)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = places.value.get
        for batch in in_text_parts(batches):
            rows = []
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                if words := terms(value.as_py()):
                    uses = Counter(map(place, words))
                    uses.pop(None, None)
                    rows.append((name, len(words), np.array(list(uses), "<i4").tobytes(), np.array(list(uses.values()), "<i4").tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 4, kinds)], ["key", "size", "terms", "uses"])

    read = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    return read.mapInArrow(count, "key long, size long, terms binary, uses binary")


def document_frequencies(lists: DataFrame, size: int) -> np.ndarray:
    """How many rows hold each of ``size`` terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=size)
            held = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(uses[held])], ["term", "rows"])

    out = np.zeros(size, np.int64)
    for term, rows in lists.select("terms").mapInArrow(count, "term long, rows long").groupBy("term").agg(F.sum("rows")).toPandas().itertuples(index=False):
        out[term] = rows
    return out


class Block:
    """Documents by term: which hold it, and what one use of it in a query scores before its weight."""

    def __init__(self, keys: np.ndarray, sizes: np.ndarray, terms: list[bytes], uses: list[bytes], rows: int, total: int) -> None:
        self.keys = keys
        term, use = (np.frombuffer(b"".join(c), "<i4").astype(np.int64) for c in (terms, uses))
        holder = np.repeat(np.arange(len(keys)), [len(t) // 4 for t in terms])
        length = 75 + 25 * sizes * rows // total
        score = 1_000_000_000 * use // (1000 * use + 12 * length[holder])
        order = np.argsort(term, kind="stable")
        found, starts = np.unique(term[order], return_index=True)
        ends = np.append(starts[1:], len(order))
        self.lists = {t: (holder[order[s:e]], score[order[s:e]]) for t, s, e in zip(found.tolist(), starts, ends)}
        self.highest = {t: int(s.max()) for t, (_, s) in self.lists.items()}

    def best(self, query: list[tuple[int, int]], most: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """(scores, keys) of documents that may be among the ``most`` best.

        ``query`` has a term and its weight, the rarest first. Documents below
        ``floor`` are left out.
        """
        query = [(t, w) for t, w in query if t in self.lists]
        left = np.cumsum([0, *(w * self.highest[t] for t, w in reversed(query))])[::-1].tolist()
        partial = np.zeros(len(self.keys), np.int64)
        kept, creating = np.zeros(len(self.keys), bool), True
        for (term, weight), bound in zip(query, left):
            holders, scores = self.lists[term]
            if creating:
                if len(self.keys) > most:
                    floor = max(floor, int(np.partition(partial, -most)[-most]))
                creating = bound >= floor
            if creating:
                kept[holders] = True
            else:
                here = kept[holders]
                holders, scores = holders[here], scores[here]
            partial[holders] += weight * scores
        here = np.flatnonzero(kept & (partial >= max(floor, 1)))
        return partial[here], self.keys[here]


def top(scores: np.ndarray, keys: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores, equal ones by ascending key."""
    order = np.lexsort((keys, -scores))[:most]
    return scores[order], keys[order]


def _search(lists: DataFrame, queries: list[tuple[int, list[tuple[int, int]]]], most: int, rows: int, total: int) -> DataFrame:
    """(query, key, score): the best documents of each part of ``lists`` for each query."""
    shared = lists.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            columns = [batch.column(i) for i in range(4)]
            block = Block(*(c.to_numpy() for c in columns[:2]), *(c.to_pylist() for c in columns[2:]), rows, total)
            for i, (_, query) in enumerate(shared.value):
                scores, keys = found.get(i, (np.zeros(0, np.int64),) * 2)
                new, who = block.best(query, most, int(scores[-1]) if len(scores) == most else 1)
                if len(new):
                    found[i] = top(np.append(scores, new), np.append(keys, who), most)
        for i, (scores, keys) in found.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), i)), pa.array(keys), pa.array(scores)], ["query", "key", "score"])

    return lists.mapInArrow(search, "query long, key long, score long")


def ranked_documents(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", query: str = "item_id", query_text: str = "text", most: int = MOST) -> DataFrame:
    """(query, rank, key, score): the ``most`` best documents for each row of ``queries``.

    A document scores, for each use of a term in the query, the term's weight
    (higher for terms that few documents hold) times a share that grows with
    its uses in the document and shrinks with the document's length. Ranks run
    from 1, equal scores by ascending key; documents that score 0 are left out.
    Null texts have no terms. Repeated documents each have a rank; queries that
    repeat a key are each ranked on their own. Queries are taken
    QUERIES_AT_ONCE at a time, each time against all documents.
    """
    spark = docs.sparkSession
    read = queries.select(F.col(query).cast("long").alias("query"), F.col(query_text).cast("binary").alias("text"))
    parts = max(1, -(-read.count() // QUERIES_AT_ONCE))
    results = []
    for part in range(parts):
        asked = [(r.query, Counter(terms(r.text))) for r in read.where(F.pmod(F.xxhash64("query", "text"), F.lit(parts)) == part).collect()]
        vocabulary = sorted(set().union(*(uses for _, uses in asked)))
        lists = saved(term_lists(docs, vocabulary, key, text), "ranked_search")
        rows, total = lists.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()
        held = dict(zip(vocabulary, document_frequencies(lists, len(vocabulary)).tolist()))
        weight = {t: math.floor(1000 * math.log((2 * rows + 2) / (2 * n + 1))) for t, n in held.items()}
        place = {t: i for i, t in enumerate(vocabulary)}
        plans = [(name, [(place[t], uses[t] * weight[t]) for t in sorted(uses, key=lambda t: (held[t], t)) if held[t]]) for name, uses in asked]
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(plans)], "query long, name long")
        best = _search(lists, plans, most, rows, total)
        for group in ([F.pmod(F.xxhash64("key"), F.lit(SPREAD))], []):
            place_of = F.row_number().over(Window.partitionBy("query", *group).orderBy(F.desc("score"), "key"))
            best = best.withColumn("rank", place_of).where(F.col("rank") <= most)
        results.append(best.join(F.broadcast(names), "query").select(F.col("name").alias(query), "rank", F.col("key").alias(key), "score"))
    out = results[0]
    for more in results[1:]:
        out = out.unionAll(more)
    return out


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that come closest to each benchmark item, to find copied or related texts."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text")
    return ranked_documents(documents(spark, folder, "doc_id", "text"), items)
