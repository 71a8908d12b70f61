"""Personal data: known forms, and identifiers that stand where known ones do.

Emails, IP addresses, card and phone numbers are found by their forms. They are
the seeds of a bootstrap. The two words before a finding are a lexical pattern.
A pattern is trusted by how much of what stands in it is trusted, and an
identifier by the other patterns it stands in. Spark scores this graph of
patterns and instances in rounds. Other tokens with digits that stand in patterns of
high confidence are reported as identifiers too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.spans import Span, digest, written
from quotelake.llm.tables import documents, in_parts, saved

KINDS = ("email", "ip", "card", "phone")
#: The kind of identifiers that only their context gives away.
LEARNED = "identifier"
#: The least confidence of a pattern or identifier that counts; the trusted values a pattern must have held.
CONFIDENT, LEAST_SEEDS = 0.8, 5
JOB = "pii"

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
EDGES = ".,;:!?\"'()[]{}<>"
WORD = re.compile(r"\S+")
#: Characters looked at first for the words before a token; more are read where those are longer.
BEFORE = 80

FOUND = "key long, text_hash long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, base string, places array<struct<start:int,end:int,seed:boolean,pattern:long,instance:long>>"
NAMES = ["key", "text_hash", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "base", "places"]
PLACE = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("seed", pa.bool_()), ("pattern", pa.int64()), ("instance", pa.int64())])


def _emails(text: str) -> Iterator[Span]:
    """Goes from one @ to the next, so that long runs of letters cost no more than others."""
    free, at = 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield Span("email", start, domain.end())
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def find_personal_data(text: str) -> list[Span]:
    """Findings by form, in the order of KINDS, then of their start."""
    spans = list(_emails(text))
    spans += [Span("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m.groups())]
    for m in CARD.finditer(text):
        digits = _digits(m[0]) if m.end() - m.start() >= 13 else ""
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append(Span("card", *m.span()))
    spans += [Span("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _pattern(text: str, start: int) -> int:
    """The two words before a place, without case, and with digits alike."""
    size = BEFORE
    # The first word of a stretch may be cut, so two whole ones take three.
    while len(words := text[max(0, start - size) : start].split()) < 3 and size < start:
        size *= 2
    return _hash(re.sub(r"[0-9]+", "0", " ".join(words[-2:]).lower()))


def _places(text: str, spans: list[Span]) -> list[dict]:
    """Every finding and every other token with a digit, with its pattern."""
    found = [(s.start, s.end, True) for s in spans]
    taken = sorted((s.start, s.end) for s in spans)
    i = 0
    for m in WORD.finditer(text) if any(c in text for c in "0123456789") else ():
        word = m[0]
        if word.isalpha() or not any(c in "0123456789" for c in word):
            continue
        start = m.start() + len(word) - len(word.lstrip(EDGES))
        end = m.end() - (len(word) - len(word.rstrip(EDGES)))
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if start < end and not (i < len(taken) and taken[i][0] < end):
            found.append((start, end, False))
    return [{"start": a, "end": b, "seed": seed, "pattern": _pattern(text, a), "instance": _hash(text[a:b])} for a, b, seed in found]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        columns: list[list] = [[] for _ in NAMES]
        for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = value.as_py() or ""
            spans = find_personal_data(text)
            counts = [sum(s.kind == kind for s in spans) for kind in KINDS]
            for column, cell in zip(columns, [key, _hash(text), *counts, digest(spans), written(spans), _places(text, spans)]):
                column.append(cell)
        kinds = [pa.int64()] * 6 + [pa.string(), pa.string(), pa.list_(PLACE)]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], NAMES)


def trusted_patterns(places: DataFrame) -> DataFrame:
    """Patterns of high confidence, from rows of (pattern, instance, seed).

    Copies of a document count once. A pattern's confidence is the mean trust in
    its instances, with one more instance of none. Trust is 1 in a seed, else the
    mean confidence of the instance's other patterns, those that don't count as
    0. Each round decides which more patterns count, until one adds none. They
    keep the confidence they had then, so none draws on what rests on itself.
    """
    links = saved(places.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")), JOB)
    instances = links.groupBy("instance").agg(F.max("seed").alias("known"), (F.count("*") - 1).alias("others"))
    links = saved(links.drop("seed").join(instances, "instance"), JOB)
    shared = ~F.col("known") & (F.col("others") > 0)
    sizes = links.groupBy("pattern").agg(F.count("*").alias("size"), F.count_if("known").alias("seeds"), F.count_if(shared).alias("shared"))
    # Other patterns can never count, and an instance of one pattern is never trusted unless it's a seed.
    patterns = saved(sizes.where(F.col("seeds") + F.col("shared") >= LEAST_SEEDS), JOB)
    links = saved(links.where(shared).join(patterns, "pattern", "left_semi"), JOB)

    def counting(rows: DataFrame, trusted: Column, trust: Column) -> DataFrame:
        confidence = F.round((F.col("seeds") + trust) / (F.col("size") + 1), 9)
        enough = (F.col("seeds") + trusted >= LEAST_SEEDS) & (confidence >= CONFIDENT)
        return saved(rows.where(enough).select("pattern", confidence.alias("confidence")), JOB)

    found = counting(patterns, F.lit(0), F.lit(0.0))
    while True:
        trust = links.join(found, "pattern").groupBy("instance").agg(F.sum("confidence").alias("sum"))
        scored = links.join(trust, "instance").withColumn("trust", F.round(F.col("sum") / F.col("others"), 9))
        gained = scored.groupBy("pattern").agg(F.count_if(F.col("trust") >= CONFIDENT).alias("trusted"), F.sum("trust").alias("trust"))
        more = counting(patterns.join(found, "pattern", "left_anti").join(gained, "pattern"), F.col("trusted"), F.col("trust"))
        if more.isEmpty():
            break
        found = found.unionByName(more)
    return found.select("pattern")


def _found(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """What forms find in each row, and (of, hash, learned) for rows in which contexts find more."""
    found = saved(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(_find, FOUND), JOB)
    places = found.select("key", "text_hash", F.inline("places"))
    unseen = places.where(~F.col("seed")).join(trusted_patterns(places), "pattern")
    each = unseen.select("key", "text_hash", "start", "end").distinct()
    learned = each.groupBy("key", "text_hash").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("learned"))
    return found.drop("places"), saved(learned.select(F.col("key").alias("of"), F.col("text_hash").alias("hash"), "learned"), JOB)


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's findings: counts by form, their digest, and all spans.

    ``base`` has the spans found by form and ``spans`` those that contexts add
    too. Null texts count as empty. ``text_hash`` tells rows apart that share a
    key. Repeated rows give repeated results.
    """
    found, learned = _found(docs, key, text)
    joined = found.join(learned, (F.col("text_hash") == F.col("hash")) & F.col("key").eqNullSafe(F.col("of")), "left")
    added = F.transform("learned", lambda s: F.concat_ws(":", F.lit(LEARNED), s["start"], s["end"]))
    spans = F.concat_ws(",", F.when(F.col("base") != "", F.col("base")), F.coalesce(added, F.array()))
    return joined.select(F.col("key").alias(key), "text_hash", *(f"n_{kind}" for kind in KINDS), "base_sha256", "base", spans.alias("spans"))


def mask(text: str, learned: list[tuple[int, int]] = ()) -> str:
    """``text`` with each finding replaced by its kind in brackets; overlapping ones by the first's."""
    out, done = [], 0
    for start, end, kind in sorted((s.start, s.end, s.kind) for s in [*find_personal_data(text), *(Span(LEARNED, *x) for x in learned)]):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def without_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, whole, with personal data in their texts masked. Null texts stay null."""
    extra = "__learned"
    _, learned = _found(docs, key, text)
    more = saved(learned.groupBy(F.col("of").alias("__of")).agg(F.collect_list(F.struct("hash", "learned")).alias(extra)), JOB)
    place = docs.columns.index(text)

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = batch.column(place).to_pylist()
            for i, versions in enumerate(batch.column(len(docs_columns)).to_pylist()):
                if texts[i] is not None:
                    own = [(s["start"], s["end"]) for v in versions or () if v["hash"] == _hash(texts[i]) for s in v["learned"]]
                    texts[i] = mask(texts[i], own)
            columns = batch.columns[: len(docs_columns)]
            columns[place] = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, docs_columns)

    docs_columns = docs.columns
    joined = docs.join(more, F.col(key).cast("long").eqNullSafe(F.col("__of")), "left").drop("__of")
    return joined.mapInArrow(masked, docs.schema)


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(documents(spark, folder, "doc_id", "text")).drop("text_hash", "base")
