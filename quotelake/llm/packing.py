"""Pack tokenised documents into as few sequences of a fixed length as possible.

Best fit in rounds. Each round sorts the gaps of all sequences and the pieces
still without a place by length, and sweeps once from long to short: a piece
takes the last gap passed that is still free, which is the smallest that holds
it. Longer pieces choose first, then lower ranks. The gaps shrink, and the next
round places what found none. Sorting, matching and updating all run on Spark;
a handful of rounds suffices, as every round fills most gaps that can be filled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotelake.llm.tables import documents, in_parts, numbered, saved
from quotelake.llm.tokens import Encoder, tokenizer_path

CAPACITY = 2048
#: Id after each document.
END = 0
ID_BYTES = 4
JOB = "packing"


@lru_cache(1)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """(key, piece, start, length, ids) of every row of ``docs``.

    A document's ids, with one id 0 after them, are cut only where they exceed
    ``capacity``; its first piece takes what doesn't fill a piece. ``ids``
    holds little-endian unsigned 32-bit numbers. A null or empty text is the
    final id alone. ``tokenizer`` is a file that every executor can open.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer).encode
        for batch in in_parts(batches):
            rows = []
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(value.as_py() or "") + END.to_bytes(ID_BYTES, "little")
                total = len(ids) // ID_BYTES
                starts = [0, *range(total % capacity or capacity, total, capacity)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], total])):
                    rows.append((name, piece, start, end - start, ids[start * ID_BYTES : end * ID_BYTES]))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary())
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["key", "piece", "start", "length", "ids"])

    read = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return read.mapInArrow(cut, "key long, piece int, start long, length int, ids binary").withColumnRenamed("key", key)


def sweep(left: DataFrame, gaps: DataFrame, longest: int) -> DataFrame:
    """Match pieces (id, length) to gaps (id, gap), each to the smallest free one that holds it.

    A gap that holds several pieces of length ``longest`` is offered in as many
    equal slots. One row comes back per slot and piece: ``sequence`` is a
    piece's match (null: none), ``used`` what a slot's piece takes of its gap.

    Read from long to short, slots open and pieces close, so they match as
    brackets do: at the same depth, next to each other.
    """
    fit = F.greatest(F.floor(F.col("gap") / longest), F.lit(1))
    slots = gaps.select(F.floor(F.col("gap") / fit).cast("int").alias("size"), F.lit(False).alias("is_piece"), "id", F.explode(F.sequence(F.lit(1), fit.cast("int"))).alias("slot"), "gap")
    pieces = left.select(F.col("length").alias("size"), F.lit(True).alias("is_piece"), "id", F.lit(0).alias("slot"), F.lit(None).cast("int").alias("gap"))
    order = [F.desc("size"), F.col("is_piece"), F.col("id"), F.col("slot")]
    line = slots.union(pieces).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    # Written, as the places in the line must not change between its two readings.
    line = saved(line.withColumn("part", F.spark_partition_id()), JOB)

    # Equal rows of a partition form a run: two per length and one more per partition at most.
    change = F.when(F.col("is_piece"), -F.col("n")).otherwise(F.col("n"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    runs = line.groupBy("size", "is_piece", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).withColumn("open", F.coalesce(F.sum(change).over(before), F.lit(0)))
    into = F.col("at") - F.col("first")
    depth = F.when(F.col("is_piece"), F.col("open") - into).otherwise(F.col("open") + into + 1)

    # Each length crosses a depth at most twice, so no depth has many rows.
    level = Window.partitionBy("depth").orderBy("at")
    opener, closer = F.lag(F.struct("is_piece", "id")).over(level), F.lead(F.struct("is_piece", "size")).over(level)
    matched = line.join(F.broadcast(runs), ["size", "is_piece", "part"]).withColumn("depth", depth).select(
        "is_piece", "id", "slot", "size", "gap", opener.alias("opener"), closer.alias("closer")
    )
    return matched.select(
        "is_piece", "id", "size", "gap",
        F.when(F.col("is_piece") & ~F.col("opener.is_piece"), F.col("opener.id")).alias("sequence"),
        F.when(~F.col("is_piece") & F.col("closer.is_piece"), F.col("closer.size")).otherwise(0).alias("used"),
    )


def best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """(id, sequence, offset) for every piece (id, length); ids are unique.

    New sequences are opened where the longest piece left fits no gap: as many
    as what is left would fill, or one for each piece over half a sequence.
    """
    spark = pieces.sparkSession
    left, gaps, opened = pieces, spark.range(0).select("id", F.lit(capacity).alias("gap")), 0
    rounds = [spark.createDataFrame([], "id long, sequence long, length int, round int")]
    while True:
        sizes = left.select("length", F.lit(None).cast("int").alias("gap")).union(gaps.select(F.lit(None).cast("int"), "gap"))
        rest = sizes.agg(
            F.min("length").alias("shortest"), F.max("length").alias("longest"), F.sum("length").alias("total"),
            F.count_if(F.col("length") > capacity // 2).alias("over_half"), F.max("gap").alias("widest"),
        ).first()
        if rest.longest is None:
            break
        if (rest.widest or 0) < rest.longest:
            new = max(rest.over_half, -(-rest.total // capacity))
            gaps = gaps.union(spark.range(opened, opened + new).select("id", F.lit(capacity)))
            opened += new
        found = saved(sweep(left, gaps.where(F.col("gap") >= rest.shortest), rest.longest), JOB)
        placed = F.col("sequence").isNotNull()
        rounds.append(found.where(placed).select("id", "sequence", F.col("size").alias("length"), F.lit(len(rounds)).alias("round")))
        left = found.where(F.col("is_piece") & ~placed).select("id", F.col("size").alias("length"))
        gaps = found.where(~F.col("is_piece")).groupBy("id").agg((F.max("gap") - F.sum("used")).cast("int").alias("gap")).where("gap > 0")
    # A sequence has at most ``capacity`` pieces.
    earlier = Window.partitionBy("sequence").orderBy("round", "id").rowsBetween(Window.unboundedPreceding, -1)
    return reduce(DataFrame.union, rounds).select("id", "sequence", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))


def pack(pieces: DataFrame, order: list[Column], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` added; every row and column stays.

    ``length`` (1 to ``capacity``) is read from the rows. Sequences are filled
    from 0 without gaps. ``order`` ranks pieces of equal length, so that
    reruns agree; rows equal in it may swap places.
    """
    ranked = saved(numbered(pieces, "__rank", order, JOB), JOB)
    places = best_fit(ranked.select(F.col("__rank").alias("id"), F.col("length").cast("int").alias("length")), capacity)
    places = places.select(F.col("id").alias("__id"), F.col("sequence").alias("__sequence"), F.col("offset").alias("__offset"))
    return ranked.join(places, F.col("__rank") == F.col("__id")).select(
        *(ranked[c] for c in pieces.columns), F.col("__sequence").alias("sequence_id"), F.col("__offset").alias("offset")
    )


def packed_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    # Kept, as ranking reads its input twice and tokenising is the costly part.
    return pack(saved(pieces, JOB), [F.col("doc_id"), F.col("piece")]).withColumn("length", F.col("length").cast("long"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole corpus; the tokenizer is in the folder TOKENIZER_DIR names."""
    return packed_documents(documents(spark, folder, "doc_id", "text"), tokenizer_path())
