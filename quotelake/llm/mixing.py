"""Mix sources to target weights by deterministic hash thresholds.

Each document has a fixed hash. A source takes every document as often as its
target allows in full, and once more each document whose hash lies below the
source's threshold. The threshold is found from histograms: sizes are summed by
source and hash bucket, the bucket in which the budget runs out is split
further, until one hash is left. The gap that remains goes to the one document
whose size comes closest. Nothing is sorted and no source's documents meet in
one task. Thresholds grow with the budget, so apart from that document a mix
for a smaller budget is contained in one for a larger budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotelake.llm.tables import documents, numbered, saved

#: Sources in order of their names weigh so much, in turn.
WEIGHTS = (1, 2, 3)
#: No source, and so no document, is taken more often than this.
MAX_REPEATS = 3
#: A hash has 63 bits and each histogram splits by the next 9.
HASH_BITS, LEVEL_BITS = 63, 9
WORD = r"[^\x20\x09-\x0D]+"
JOB = "mixing"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    The total size is shared out by weight. Where a share exceeds
    ``max_repeats`` times the source's size, the excess goes to the other
    sources by weight, until no share is above.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = [F.col("source").isNull(), F.col("source")]
    turn = F.array(*(F.lit(w) for w in weights))
    ranked = numbered(per_source, "turn", order, JOB)
    sources = saved(ranked.withColumn("weight", turn[(F.col("turn") % len(weights)).cast("int")]), JOB)
    most = F.col("source_size") * max_repeats
    level = 0.0
    while True:
        capped = most <= F.col("weight") * level
        total, fixed, weight = sources.agg(F.sum("source_size"), F.sum(F.when(capped, most)), F.sum(F.when(~capped, F.col("weight")))).first()
        raised = (total - (fixed or 0)) / weight if weight else level
        if raised <= level:
            break
        level = raised
    return sources.select("source", "source_size", F.least(most.cast("double"), F.col("weight") * F.lit(level)).alias("target"))


def _place(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(key)), 1)


def _copies(max_repeats: int) -> Column:
    """A document without words costs nothing, so only the limit keeps it from one copy more."""
    extra = (F.col("hash") < F.col("threshold")) | F.coalesce(F.col("hash") == F.col("last"), F.lit(False))
    return F.least(F.col("full") + F.when(extra, 1).otherwise(0), F.lit(max_repeats).cast("long"))


def thresholds(rows: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """How a mix takes each source (``of``), from rows of (source, size, hash).

    Documents are taken ``full`` times, and once more where their hash is below
    ``threshold`` or is ``last``.
    """
    targets = source_targets(rows.select("source", "size"), weights, max_repeats)
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + F.lit(1e-9))).otherwise(0).cast("long")
    state = saved(
        targets.withColumn("full", full)
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("full") * F.col("source_size")))
        .select("*", F.lit(0).cast("long").alias("prefix"), F.lit(0.0).alias("below"), F.lit(None).cast("long").alias("threshold")),
        JOB,
    )
    for bits in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        open_ = state.where("threshold is null").select(F.col("source").alias("of"), "prefix", "below", "rest")
        inside = F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("hash", min(bits + LEVEL_BITS, 63)) == F.col("prefix"))
        buckets = (
            rows.join(open_, inside)
            .groupBy("of", F.shiftright("hash", bits).alias("bucket"))
            .agg(F.sum("size").alias("size"), F.min("hash").alias("least"), F.max("hash").alias("most"), F.first("below").alias("below"), F.first("rest").alias("rest"))
        )
        ahead = F.col("below") + F.sum("size").over(Window.partitionBy("of").orderBy("bucket"))
        crossing = buckets.withColumn("upto", ahead).where("upto > rest").groupBy("of").agg(F.min(F.struct("bucket", "upto", "size", "least", "most")).alias("at")).select("of", "at.*")
        settled = F.when(F.col("least") == F.col("most"), F.col("least"))
        found = crossing.select("of", F.col("bucket").alias("next"), (F.col("upto") - F.col("size")).cast("double").alias("next_below"), settled.alias("found"))
        joined = state.join(found, F.col("source").eqNullSafe(F.col("of")) & F.col("next").isNotNull(), "left")
        # No bucket crosses the budget: all hashes are below it.
        threshold = F.coalesce("threshold", "found", F.when(F.col("next").isNull(), F.lit((1 << 63) - 1)))
        state = saved(joined.select("source", "source_size", "target", "full", "rest", F.coalesce("next", "prefix").alias("prefix"), F.coalesce("next_below", "below").alias("below"), threshold.alias("threshold")), JOB)
        if state.where("threshold is null").isEmpty():
            break
    state = state.select(F.col("source").alias("of"), "source_size", "target", "full", "threshold", (F.col("rest") - F.col("below")).alias("gap"))
    own = F.col("source").eqNullSafe(F.col("of"))
    left = F.abs(F.col("size") - F.col("gap"))
    closest = rows.join(state, own & (F.col("hash") >= F.col("threshold"))).where(left < F.col("gap")).groupBy("of").agg(F.min(F.struct(left.alias("left"), "hash")).alias("at"))
    picked = closest.select(F.col("of").alias("for"), F.col("at.hash").alias("last"))
    return saved(state.join(picked, F.col("of").eqNullSafe(F.col("for")), "left").drop("for", "gap"), JOB)


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(key, size, source_size, target, copies, taken) for every row of ``docs``.

    ``copies`` says how often the mix takes the document and ``taken`` is that
    times its words. Null texts have size 0; documents without a source are a
    source of their own, the last. Rows that share a key share a hash and are
    taken alike. The result depends only on keys, sources and sizes.
    """
    rows = saved(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size"), _place(key).alias("hash")), JOB)
    chosen = rows.join(thresholds(rows.select("source", "size", "hash"), weights, max_repeats), F.col("source").eqNullSafe(F.col("of")))
    return chosen.select(F.col("key").alias(key), "size", "source_size", "target", _copies(max_repeats).alias("copies"), (F.col("size") * _copies(max_repeats)).alias("taken"))


def taken_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The rows of ``docs``, whole, each as often as the mix takes it.

    Texts stay where they are: only the few thresholds of each source move.
    """
    rows = saved(docs.select(F.col(source).alias("source"), word_count(text).alias("size"), _place(key).alias("hash")), JOB)
    plan = thresholds(rows, weights, max_repeats)
    own = docs.select(F.struct(*docs.columns).alias("row"), F.col(source).alias("source"), _place(key).alias("hash"))
    chosen = own.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", _copies(max_repeats)).where("copies > 0")
    return chosen.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by the standard weights takes."""
    return mix(documents(spark, folder, "doc_id", "text", "source")).select("doc_id", "size", "source_size", "target", "taken", "copies")
