"""Toxicity of whole texts, by a recurrent network over overlapping windows.

The network reads words. A word's inputs are what it and its letter sequences
(its starts and ends) say about toxicity in the labelled documents, so unseen
forms of a toxic word count too. Gated recurrent units read a window in both
directions, attention pools them, and a document scores as its worst window.

Labels belong to documents, not windows. The network learns from the window
with the most evidence in each document, and from further windows of clean
documents. A document's own label is left out of its words' evidence there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.language import held_out
from quotelake.llm.networks import Recurrent, sigmoid, train
from quotelake.llm.tables import documents, in_parts

WORDS = re.compile(r"[^\W\d_]+")
#: Labelled documents of either label that the model is learned from, at most.
SAMPLE = 2000
#: Words in a window, and from one window's start to the next one's.
WINDOW, STRIDE = 32, 16
UNITS, EPOCHS = 8, 10
BUCKETS = 1 << 18
#: Letters of the starts and ends of a word that it is known by, besides the whole.
STARTS, ENDS = (3, 4, 5, 6), (3, 4)
INPUTS = len(STARTS) + len(ENDS) + 2
#: Words remembered by one worker; windows scored at a time.
REMEMBERED, AT_ONCE = 150_000, 2048


def _buckets(words: list[str]) -> np.ndarray:
    """Where the evidence of each word and its parts is kept."""
    digest = xxhash.xxh32_intdigest
    rows = [[digest(w), *(digest(f"<{w[:n]}") for n in STARTS), *(digest(f"{w[-n:]}>") for n in ENDS)] for w in words]
    return np.array(rows, np.int64).reshape(len(words), INPUTS - 1) % BUCKETS


def _evidence(toxic: np.ndarray, clean: np.ndarray, totals: tuple[int, int]) -> np.ndarray:
    """Log odds by bucket, drawn to zero where few documents speak."""
    toxic, clean = np.maximum(toxic, 0), np.maximum(clean, 0)
    odds = np.log((toxic + 0.5) / (totals[0] + 1)) - np.log((clean + 0.5) / (totals[1] + 1))
    seen = toxic + clean
    return (odds * seen / (seen + 5)).astype(np.float32)


def _starts(words: int) -> list[int]:
    """Overlapping windows that cover all words; the last ends with the text."""
    if words <= WINDOW:
        return [0]
    return [*range(0, words - WINDOW, STRIDE), words - WINDOW]


class ToxicityModel:
    """Evidence by bucket, the network, and what turns its worst logit into a score."""

    def __init__(self, evidence: np.ndarray, network: Recurrent) -> None:
        self.evidence, self.network = evidence, network
        self.scale, self.shift = 1.0, 0.0

    @staticmethod
    def inputs(evidence: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        found = evidence[buckets]
        return np.concatenate([found, np.ones((len(found), 1), np.float32)], axis=1)

    def windows(self, gates: np.ndarray, docs: list[np.ndarray]) -> np.ndarray:
        """Each document's highest logit; ``docs`` are rows of ``gates``. None has no words."""
        worst = np.full(len(docs), -np.inf)
        long = [i for i, d in enumerate(docs) if len(d) >= WINDOW]
        short = [i for i, d in enumerate(docs) if len(d) < WINDOW]
        for own, masked in ((long, False), (short, True)):
            if not own:
                continue
            joined = np.concatenate([docs[i] for i in own] + [np.zeros(WINDOW, np.int64)])
            ends = np.cumsum([len(docs[i]) for i in own])
            starts = [_starts(len(docs[i])) for i in own]
            owners = np.repeat(own, [len(s) for s in starts])
            at = np.concatenate(starts) + np.repeat(ends - [len(docs[i]) for i in own], [len(s) for s in starts])
            last = np.repeat(ends, [len(s) for s in starts])
            for i in range(0, len(at), AT_ONCE):
                places = at[i : i + AT_ONCE, None] + np.arange(WINDOW)
                mask = places < last[i : i + AT_ONCE, None] if masked else None
                np.maximum.at(worst, owners[i : i + AT_ONCE], self.network.logits(gates[joined[places]], mask))
        return worst


def learn_toxicity(rows: list[tuple[str, int]]) -> ToxicityModel | None:
    """A model from texts labelled 0 or 1; None if one label is missing."""
    rows = [(words, label) for text, label in rows if (words := WORDS.findall((text or "").lower()))]
    labels = np.array([label for _, label in rows], np.int64)
    totals = (int(labels.sum()), int(len(labels) - labels.sum()))
    if not all(totals):
        return None
    known: dict[str, int] = {}
    docs = [np.array([known.setdefault(w, len(known)) for w in words], np.int64) for words, _ in rows]
    buckets = _buckets(list(known))
    counts = np.zeros((2, BUCKETS), np.float32)
    for doc, label in zip(docs, labels):
        counts[label, np.unique(buckets[np.unique(doc)])] += 1
    # Without the document itself: one toxic document less for toxic ones, one clean one less for clean ones.
    without = [_evidence(counts[1], counts[0] - 1, totals), _evidence(counts[1] - 1, counts[0], totals)]
    inputs = [ToxicityModel.inputs(e, buckets) for e in without]
    random = np.random.default_rng(4)
    chosen: list[tuple[np.ndarray, int]] = []
    for doc, label in zip(docs, labels):
        strength = np.concatenate([[0], np.cumsum(np.maximum(inputs[label][doc, :-1].mean(axis=1), 0) ** 2)])
        starts = np.array(_starts(len(doc)))
        sums = strength[np.minimum(starts + WINDOW, len(doc))] - strength[starts]
        picks = [starts[sums.argmax()]] + ([random.choice(starts)] if label == 0 else [])
        chosen += [(doc[s : s + WINDOW], label) for s in picks]
    x = np.zeros((len(chosen), WINDOW, INPUTS), np.float32)
    mask = np.zeros((len(chosen), WINDOW), bool)
    for i, (words, label) in enumerate(chosen):
        x[i, : len(words)], mask[i, : len(words)] = inputs[label][words], True
    truth = np.array([label for _, label in chosen], np.float32)
    importance = np.where(truth == 1, 0.5 / truth.mean(), 0.5 / (1 - truth.mean())).astype(np.float32)
    network = Recurrent(INPUTS, UNITS)
    train(network.weights, lambda r: network.gradient(x[r], mask[r], truth[r], importance[r]), len(x), EPOCHS)
    model = ToxicityModel(_evidence(counts[1], counts[0], totals), network)
    worst = np.zeros(len(docs))
    for label in (0, 1):
        own = np.flatnonzero(labels == label)
        worst[own] = model.windows(network.project(inputs[label]), [docs[i] for i in own])
    # The cut with the fewest errors, halfway between two documents.
    order = np.argsort(worst)
    errors = np.concatenate([[0], np.cumsum(2 * labels[order] - 1)])
    best = np.flatnonzero(errors == errors.min())
    ordered = np.concatenate([[worst.min() - 1], worst[order], [worst.max() + 1]])
    model.shift = -float(np.median([(ordered[i] + ordered[i + 1]) / 2 for i in best]))
    return model


class _Scorer(dict):
    """Remembers what each word adds to the network's gates."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model = model
        self.gates = np.zeros((0, 6 * UNITS), np.float32)

    def scores(self, texts: list[str]) -> np.ndarray:
        model = self.model
        docs = [WORDS.findall(t.lower()) for t in texts]
        if len(self) > REMEMBERED:
            self.clear()
            self.gates = self.gates[:0]
        new = list({w for words in docs for w in words}.difference(self))
        if new:
            self.update(zip(new, range(len(self), len(self) + len(new))))
            self.gates = np.concatenate([self.gates, model.network.project(model.inputs(model.evidence, _buckets(new)))])
        out = np.zeros(len(texts))
        filled = [i for i, words in enumerate(docs) if words]
        if filled:
            rows = [np.fromiter(map(self.__getitem__, docs[i]), np.int64, len(docs[i])) for i in filled]
            out[filled] = sigmoid(model.scale * (model.windows(self.gates, rows) + model.shift))
        return out


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = SAMPLE) -> list[tuple[str, int]]:
    """At most ``sample`` documents of either label with their whole texts, picked by a hash of their keys."""
    order = [F.xxhash64(key), F.col(key)]
    known = labels.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("label"))
    picked = known.where("label = 1").orderBy(*order).limit(sample).union(known.where("label = 0").orderBy(*order).limit(sample))
    joined = docs.select(key, F.col(text).alias("text")).join(F.broadcast(picked), key)  # at most twice ``sample`` keys
    return [(row.text, row.label) for row in joined.orderBy(*order, "text").select("text", "label").collect()]


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) for every row: 0 to 1, toxic from 0.5. Texts without words score 0, as do all without a model."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value) if shared.value is not None else None
        for batch in in_parts(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            scores = scorer.scores(texts) if scorer is not None else np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["key", "score"])

    read = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return read.mapInArrow(score, "key long, score double").withColumnRenamed("key", key)


def without_toxic(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """The rows of ``docs``, whole, whose text isn't toxic. It moves no rows between tasks."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value) if shared.value is not None else None
        for batch in in_parts(batches):
            if scorer is not None:
                scores = scorer.scores([t or "" for t in batch.column(place).to_pylist()])
                batch = batch.filter(pa.array(scores < 0.5))
            yield batch

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, folder, "doc_id", "text")
    apart = held_out("doc_id", 5, 0)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~apart)
    scored = score_toxicity(docs, learn_toxicity(labelled_sample(docs, labels)))
    return scored.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
