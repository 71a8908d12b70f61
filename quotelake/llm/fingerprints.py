"""Fingerprint documents by sketches of their paragraphs, and compare versions.

A paragraph ends with a line or a sentence; longer ones are cut every PARAGRAPH
characters. Its digest counts how often it came before, so repeats differ.
Subtracting two documents' sketches gives back the digests that one of them
lacks, and from those their likeness: shared digests over all.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from quotelake.llm.sketches import Sketches, differences
from quotelake.llm.tables import documents, in_parts

PARAGRAPH = 48
PARAGRAPHS = re.compile(r"[^.\n]{1,%d}[.\n]*|[.\n]+" % PARAGRAPH)
#: Documents in a range of neighbours, as long as MOST_RANGES suffice.
RANGE_ROWS, MOST_RANGES = 1000, 20_000
#: Documents compared at a time by one task.
AT_ONCE = 256
FIELDS = "key long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
NAMES = [field.split()[0] for field in FIELDS.split(", ")]


def digests(text: str) -> np.ndarray:
    """The distinct digests of a text's paragraphs and their repeats."""
    parts = [xxhash.xxh3_64_intdigest(p) for p in PARAGRAPHS.findall(text)]
    if len(set(parts)) < len(parts):
        seen: Counter = Counter()
        for i, part in enumerate(parts):
            seen[part] += 1
            if seen[part] > 1:
                parts[i] = xxhash.xxh3_64_intdigest(f"{part} {seen[part]}")
    return np.array(parts, np.uint64)


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def sketched(sets: list[np.ndarray]) -> Sketches:
    out = Sketches(len(sets))
    if sets:
        out.put(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets]))
    return out


def likeness(left: list[np.ndarray], right: list[np.ndarray], first: Sketches) -> list[float]:
    """Shared digests over all digests of each pair; 1 for two empty texts."""
    apart = [len(d) for d in differences(left, right, first)]
    totals = [len(a) + len(b) for a, b in zip(left, right)]
    return [(t - d) / (t + d) if t else 1.0 for t, d in zip(totals, apart)]


def _compare(rows: list[tuple[int | None, str]]) -> pa.RecordBatch:
    """Results for all rows but the last, which only follows."""
    texts = [r[1] for r in rows]
    versions = [edited(a, b) for a, b in zip(texts, texts[1:])]
    own, new = [digests(t) for t in texts], [digests(t) for t in versions]
    own_sketch, new_sketch = sketched(own), sketched(new)
    here = np.arange(len(versions))
    current = own_sketch.take(here)
    columns = [
        [r[0] for r in rows[:-1]],
        [len(t) for t in texts[:-1]],
        [hashlib.sha256(v.encode("utf-8", "surrogatepass")).hexdigest() for v in versions],
        current.strings(),
        new_sketch.strings(),
        likeness(own[:-1], new, current.minus(new_sketch)),
        likeness(own[:-1], own[1:], current.minus(own_sketch.take(here + 1))),
    ]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], NAMES)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with the next one of its range; a range ends with the first row of the one after it."""
    held: list[tuple[int | None, str]] = []
    closed = False
    for batch in in_parts(batches):
        for key, text, ahead in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            if closed and ahead:
                continue  # repeats of the following row
            if closed:
                held, closed = [], False
            held.append((key, text.as_py() or ""))
            closed = ahead
            if closed or len(held) > AT_ONCE:
                yield _compare(held)
                held = held[-1:]


def version_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's fingerprint and that of its edited text, with their likeness.

    The edited text ends with the start of the next row's, by ascending key,
    the first row's after the last. Null texts count as empty, null keys come
    first, and rows that share a key follow one another in order of a hash of
    their texts. Rows are dealt into ranges of keys by approximate quantiles;
    the first row of each range also ends the range before it.
    """
    keyed = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    place = F.coalesce("key", F.lit(-(1 << 63)))
    total, least = keyed.agg(F.count("*"), F.min(place)).first()
    ranges = max(1, min(total // RANGE_ROWS, MOST_RANGES))
    inner = keyed.agg(F.percentile_approx(place, [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] if ranges > 1 else []
    starts = np.array(sorted({least, *inner}) if total else [0], np.int64)

    @F.pandas_udf(ArrayType(IntegerType()))
    def ranges_of(keys: pd.Series) -> pd.Series:
        at = np.searchsorted(starts, keys.to_numpy(), "right") - 1
        leads = starts[at] == keys.to_numpy()
        return pd.Series([[i, (i - 1) % len(starts)] if lead else [i] for i, lead in zip(at.tolist(), leads.tolist())])

    dealt = keyed.withColumn("place", place).select("key", "text", "place", F.posexplode(ranges_of("place")).alias("ahead", "range"))
    sorted_ranges = dealt.repartition("range").sortWithinPartitions("range", "ahead", "place", F.xxhash64("text"))
    rows = sorted_ranges.select("key", "text", (F.col("ahead") == 1).alias("ahead"))
    return rows.mapInArrow(_neighbours, FIELDS).withColumnRenamed("key", key)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited version."""
    return version_fingerprints(documents(spark, folder, "doc_id", "text"))
