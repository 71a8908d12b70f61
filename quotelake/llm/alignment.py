"""Align the tokens of two tokenizers over the same texts.

Both tokenizers' tokens end at rising byte offsets. Merging the two rows of
offsets shows where tokens of both end together; there the text parts into
groups, each with the fewest tokens of either that cover the same bytes. The
merge is cut along its diagonals into pieces of equal work: a binary search per
diagonal finds how many offsets of each row come before it. Pieces are merged
one by one, so memory doesn't grow with the merge. Groups that run on over the
end of a piece, or of several, are put together from what the pieces found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quotelake.llm.tables import documents, in_text_parts, saved
from quotelake.llm.tokens import Encoder, tokenizer_path

#: Offsets of both rows that one piece of a merge takes.
WORK = 1 << 16
#: What the piece model writes for a space.
SPACE = "▁"
#: Shows whether the piece model keeps texts as they are and merges them as expected.
PROBE = "  Plain  text,\n\tﬁne naïve \xa0 Ωμέγα 漢字龘 🙂 x1234567 <s> e\u0301 ①"
GROUPS = "key long, a long, b long, shared long, groups string, links binary"


def diagonal_cuts(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut two rising rows so that each piece merges ``work`` numbers, or one more.

    Piece i merges ``a[at_a[i]:at_a[i + 1]]`` with ``b[at_b[i]:at_b[i + 1]]``.
    Equal numbers are never parted.
    """
    diagonals = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = open_.copy()
        first[open_] = a[middle[open_]] <= b[(diagonals - middle)[open_] - 1]
        low, high = np.where(first, middle + 1, low), np.where(open_ & ~first, middle, high)
    at_b = diagonals - low
    parted = (low > 0) & (at_b < len(b))
    parted[parted] = a[low[parted] - 1] == b[at_b[parted]]
    return low, at_b + parted


def overlaps(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of the numbers that both hold; both rows rise strictly."""
    at_a, at_b = diagonal_cuts(a, b, work)
    found = []
    for start_a, end_a, start_b, end_b in zip(at_a, at_a[1:], at_b, at_b[1:]):
        left, right = a[start_a:end_a], b[start_b:end_b]
        place = np.searchsorted(right, left)
        same = np.flatnonzero(place < len(right))
        same = same[right[place[same]] == left[same]]
        found.append((start_a + same, start_b + place[same]))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


class PieceEncoder:
    """Encodes texts with a sentence-piece model of byte pairs, by a faster merger over the same pieces.

    The merger first makes characters of their bytes, then merges pieces in the
    order of their scores, as the model does. A character without a piece falls
    back to its bytes.
    """

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in every]
        byte = {bytes([int(names[i][3:5], 16)]): i for i in every if model.is_byte(i)}
        known = {names[i].replace(SPACE, " ").encode(): i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        characters = [t for t in known if 1 < len(t) == len(t.decode()[0].encode())]
        starts = {c[:i] for c in characters for i in range(2, len(c))} - known.keys()
        first = [*(bytes([i]) for i in range(256)), *sorted(starts), *characters]
        merged = sorted(known.keys() - set(first), key=lambda t: -model.get_score(known[t]))
        order = [*first, *merged]
        self.merger = tiktoken.Encoding("pieces", pat_str=" *[^ ]+| +", mergeable_ranks={t: i for i, t in enumerate(order)}, special_tokens={})
        self.ids = np.array([known.get(t, byte.get(t, -1)) for t in order])
        self.parts = {i: [byte[bytes([x])] for x in t] for i, t in enumerate(order) if self.ids[i] < 0}
        self.tokens = [b""] * len(names)
        for token, i in [*byte.items(), *known.items()]:
            self.tokens[i] = token
        if self.encode(PROBE).tolist() != model.encode(PROBE):
            raise ValueError(f"{path} changes texts or isn't a model of byte pairs")

    def encode(self, text: str) -> np.ndarray:
        merged = self.merger.encode_to_numpy(f" {text}", disallowed_special=())
        ids = self.ids[merged]
        if ids.min() < 0:
            ids = np.array([i for m, own in zip(merged.tolist(), ids.tolist()) for i in (self.parts[m] if own < 0 else [own])])
        return ids


class Aligner:
    """Encodes texts with both tokenizers and finds their groups."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        self.a, self.b = Encoder(byte_level), PieceEncoder(pieces)
        self.sizes = [np.array([len(t) for t in side.tokens], np.int32) for side in (self.a, self.b)]
        if len(self.a.tokens) * len(self.b.tokens) > 1 << 32:
            raise ValueError("a pair of ids must fit 32 bits")
        width = len(str(max(map(len, self.sizes)))) + 1
        self.written = [np.array([[f"{i}{s}" for i in range(len(sizes))] for s in separators], f"S{width}") for sizes, separators in zip(self.sizes, (",|", ",;"))]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text after a space, by either tokenizer; none where B wouldn't keep a mark in it."""
        if not text or SPACE in text:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return self.a.merger.encode_to_numpy(f" {text}", disallowed_special=()).astype(np.int64), self.b.encode(text)

    def align(self, texts: list[str]) -> list[tuple[int, int, int, str, bytes]]:
        """Per text: tokens of either, groups, the groups written out, and its linked pairs of ids."""
        encoded = [self.encode(text) for text in texts]
        a, b = (np.concatenate([ids[side] for ids in encoded]) for side in (0, 1))
        # Both cover the same bytes of each text, so offsets within all texts in a row agree too.
        at_a, at_b = overlaps(*(np.cumsum(sizes[ids], dtype=np.int64) for sizes, ids in zip(self.sizes, (a, b))))
        sizes_a, sizes_b = np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1)
        last_a, last_b = np.zeros(len(a), int), np.zeros(len(b), int)
        last_a[at_a], last_b[at_b] = 1, 1
        written = np.empty(len(a) + len(b), self.written[0].dtype)
        written[np.arange(len(a)) + np.repeat(at_b + 1 - sizes_b, sizes_a)] = self.written[0][last_a, a]
        written[np.arange(len(b)) + np.repeat(at_a + 1, sizes_b)] = self.written[1][last_b, b]
        pairs = (a[at_a] * len(self.b.tokens) + b[at_b]).astype("<u4")
        out, start, first = [], 0, 0
        ends = np.searchsorted(at_a, np.cumsum([len(x) for x, _ in encoded]))
        for (own_a, own_b), end in zip(encoded, ends.tolist()):
            after = first + len(own_a) + len(own_b)
            groups = written[first:after].tobytes().replace(b"\0", b"")[:-1].decode()
            out.append((len(own_a), len(own_b), end - start, groups, pairs[start:end].tobytes()))
            start, first = end, after
        return out


@lru_cache(1)
def _aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def token_groups(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, a, b, shared, groups, links) of every row of ``docs``.

    ``byte_level`` names a byte-level vocabulary (A), which encodes a space and
    the text, and ``pieces`` a sentence-piece model (B), which adds the space
    itself; special tokens in a text are plain text. ``a`` and ``b`` count
    tokens, ``shared`` the offsets where tokens of both end. ``groups`` lists
    ids as ``a1,a2|b1;a3|b2,b3``. ``links`` holds, for each shared offset, the
    two ids that end there as one little-endian unsigned 32-bit number: A's id
    times B's number of ids, plus B's id. Rows whose text is null, empty or
    holds U+2581, which B would turn into a space, have no tokens. Repeated
    rows and keys each give a row.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        for batch in in_text_parts(batches):
            columns = zip(*aligner.align([t or "" for t in batch.column(1).to_pylist()]))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["key", "a", "b", "shared", "groups", "links"])

    read = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return read.mapInArrow(align, GROUPS).withColumnRenamed("key", key)


def link_counts(groups: DataFrame) -> DataFrame:
    """(pair, links): how often each pair of ids is linked in all rows of ``groups``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found], ["pair", "links"])

    return groups.select("links").mapInArrow(count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))


def link_weights(groups: DataFrame, b_size: int, key: str = "doc_id") -> DataFrame:
    """``groups`` with ``best``, its links whose count is their B id's highest, and ``total``, the sum of counts.

    The counts are held whole by every worker: of two linked tokens one ends
    with the other's bytes, so their number is bounded by the bytes of both
    vocabularies (about a million), however large the corpus is.
    """
    counts = link_counts(groups).toPandas().sort_values("pair")
    best = counts.links == counts.links.groupby(counts.pair % b_size).transform("max")
    table = groups.sparkSession.sparkContext.broadcast((counts.pair.to_numpy(), counts.links.to_numpy(), best.to_numpy()))

    @F.pandas_udf("best long, total long")
    def weigh(links: pd.Series) -> pd.DataFrame:
        pairs, uses, highest = table.value
        rows = []
        for own in links:
            at = np.searchsorted(pairs, np.frombuffer(own, "<u4"))
            rows.append((int(highest[at].sum()), int(uses[at].sum())))
        return pd.DataFrame(rows, columns=["best", "total"])

    return groups.withColumn("__weights", weigh("links")).select(*groups.columns, "__weights.*")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token groups and links of every document between the two public vocabularies in TOKENIZER_DIR."""
    pieces = tokenizer_path("piece_bpe_32k.model")
    groups = token_groups(documents(spark, folder, "doc_id", "text"), tokenizer_path(), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    # Kept, as the counts of all documents come before any document's weights.
    kept = saved(groups.withColumn("groups", digest), "alignment")
    weighed = link_weights(kept, SentencePieceProcessor(model_file=pieces).get_piece_size())
    return weighed.select(
        "doc_id",
        F.col("a").alias("n_a"),
        F.col("b").alias("n_b"),
        F.col("shared").alias("n_groups"),
        F.col("shared").alias("n_links"),
        F.col("best").alias("n_best"),
        F.col("total").alias("count_sum"),
        F.col("groups").alias("groups_sha256"),
    )
