"""Language identification by words first, then by ever shorter letter sequences.

A known word votes with its log frequency in each language. A word that the
model doesn't know votes by its longest known letter n-grams, five letters
first and single letters last, word ends counting as letters.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.tables import documents, in_parts

WORDS = re.compile(r"[^\W\d_]+")
LONGEST = 5
#: Documents of each language that the model is learned from, at most.
SAMPLE = 1500
#: A word needs so many uses to vote itself.
LEAST_USES = 3
#: Words remembered by one worker.
REMEMBERED = 300_000
#: The smoothing count of a word or n-gram that a language lacks.
MISSING = 0.1


def _ngrams(word: str, n: int) -> list[str]:
    marked = f"<{word}>"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


class LanguageModel:
    """Log frequencies of words and n-grams by language."""

    def __init__(self, languages: list[str], words: dict[str, np.ndarray], grams: dict[str, np.ndarray]) -> None:
        self.languages, self.words, self.grams = languages, words, grams

    @classmethod
    def learn(cls, counts: dict[str, Counter]) -> LanguageModel:
        """From the uses of each word in each language."""
        languages = sorted(counts)
        every = sum(counts.values(), Counter())
        words = [Counter({w: n for w, n in counts[name].items() if every[w] >= LEAST_USES}) for name in languages]
        tables = [words]
        # Rare words don't vote themselves, but their letters count.
        for size in range(1, LONGEST + 1):
            tables.append([Counter() for _ in languages])
            for name, grams in zip(languages, tables[-1]):
                for word, n in counts[name].items():
                    for gram in _ngrams(word, size):
                        grams[gram] += n

        def logs(table: list[Counter]) -> dict[str, np.ndarray]:
            uses = sum(table, Counter())
            total = np.array([own.total() for own in table]) + MISSING * (len(uses) + 1)
            return {k: np.log((np.array([own[k] for own in table]) + MISSING) / total).astype(np.float32) for k, n in uses.items() if n >= LEAST_USES}

        known, *grams = map(logs, tables)
        return cls(languages, known, {k: v for table in grams for k, v in table.items()})

    def vote(self, word: str) -> np.ndarray:
        if (own := self.words.get(word)) is not None:
            return own
        for n in range(LONGEST, 0, -1):
            if found := [self.grams[g] for g in _ngrams(word, n) if g in self.grams]:
                return np.add.reduce(found) / len(found)
        return np.zeros(len(self.languages), np.float32)


class _Votes(dict):
    """The row of each word's votes in a growing table."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.table = np.zeros((1024, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row >= len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[row] = self.model.vote(word)
        self[word] = row
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language, and its share of the evidence per word, 0 to 1."""
        if not text or not any(map(str.isalpha, text)):
            return "und", 0.0
        if len(self) > REMEMBERED:
            self.clear()
        words = WORDS.findall(text.lower())
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if not len(self.model.languages):
            return "und", 0.0
        mean = self.table[rows].astype(np.float64).mean(axis=0) if len(rows) else np.zeros(len(self.model.languages))
        share = np.exp(mean - mean.max())
        best = int(mean.argmax())
        return self.model.languages[best], float(share[best] / share.sum())


def learn_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """A model from at most about ``sample`` documents of each language, picked by a hash of their keys.

    Rows without text or language are passed over. Words are counted on Spark.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(language).count().collect()}
    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col(language) == name, F.lit(min(1.0, sample / n))).otherwise(share)
    place = F.shiftrightunsigned(F.xxhash64(F.col(key)), 11) / F.lit(float(1 << 53))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found: dict[str, Counter] = defaultdict(Counter)
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                found[name].update(WORDS.findall(value.as_py().lower()))
            rows = [(name, word, n) for name, words in found.items() for word, n in words.items()]
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["language", "word", "n"])

    picked = labelled.where(place < share).select(F.col(language).alias("language"), F.col(text).alias("text"))
    words = picked.mapInArrow(count, "language string, word string, n long").groupBy("language", "word").agg(F.sum("n").alias("n"))
    counts: dict[str, Counter] = {name: Counter() for name in sizes}
    for row in words.toLocalIterator():
        counts[row.language][row.word] = row.n
    return LanguageModel.learn(counts)


def predict_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lang_pred, score) for every row; ``und`` where a text is null or has no letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        votes = _Votes(shared.value)
        for batch in in_parts(batches):
            found = [votes.predict(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["key", "lang_pred", "score"])

    read = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return read.mapInArrow(predict, "key long, lang_pred string, score double").withColumnRenamed("key", key)


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, folder, "doc_id", "text", "lang")
    apart = held_out("doc_id", 4, 2)
    model = learn_languages(docs.where(~apart))
    return predict_languages(docs, model).select("doc_id", apart.alias("held_out"), "lang_pred", "score")
