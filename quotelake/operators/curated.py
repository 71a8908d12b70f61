"""Merge daily-bar snapshots into a curated table keyed by (ticker, day).

A merge keeps, for every key, the row with the newest ingest date among the
table and the snapshot, and the snapshot's row when both carry the same date.
Merging snapshots in ascending ingest date therefore inserts new keys,
replaces present ones and leaves keys the snapshot lacks alone; merging a
snapshot again changes nothing. A snapshot merged late (older than rows
already in the table) only fills keys the table lacks or holds from an even
older snapshot, so the table never goes back in time.

A null symbol is one key, as in any grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.operators.bars import snapshot_bars
from quotelake.schemas import MEASURES

CURATED_COLUMNS = ["ticker", "day", *MEASURES, "ingest_date"]

_SIDE = "_from_snapshot"


def snapshot_rows(raw: DataFrame) -> DataFrame:
    """One row per (ticker, day, ingest date): raw rows decoded, missing
    dates dropped, and several rows of one snapshot collapsed as the current
    bars do."""
    return snapshot_bars(raw).where(F.col("ingest_date").isNotNull()).select(*CURATED_COLUMNS)


def newest_rows(rows: DataFrame, rank: Column | None = None) -> DataFrame:
    """Per (ticker, day) the row of the newest ingest date, or of the highest ``rank``.

    The rank is a number, so the aggregate keeps fixed-width buffers and stays
    hash-based.
    """
    order = F.unix_date("ingest_date") if rank is None else rank
    return rows.groupBy("ticker", "day").agg(
        *[F.max_by(c, order).alias(c) for c in MEASURES],
        F.max("ingest_date").alias("ingest_date"),
    ).select(*CURATED_COLUMNS)


def merge_snapshot(current: DataFrame | None, snapshot: DataFrame) -> DataFrame:
    """The curated rows after merging one snapshot (one row per key) into them."""
    incoming = snapshot.select(*CURATED_COLUMNS)
    if current is None:
        return incoming
    both = current.select(*CURATED_COLUMNS, F.lit(0).alias(_SIDE)).unionByName(incoming.withColumn(_SIDE, F.lit(1)))
    return newest_rows(both, F.unix_date("ingest_date").cast("long") * 2 + F.col(_SIDE))
