"""Decode stored raw rows and derive the current daily bars.

The raw zone keeps every snapshot, so one trading day of a symbol recurs in
many snapshots, and a snapshot may hold exact copies of a row. Everything
here aggregates with map-side partial aggregation first, so copies (even a
hot group holding a large share of the table) collapse before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quotelake.functions.dates import epoch_to_day, parse_ingest_date
from quotelake.functions.text import nan_to_null
from quotelake.schemas import MEASURES

EPOCH = dt.date(1970, 1, 1)


def ingest_date_of(raw: DataFrame) -> Column:
    """The ingest date of a raw row, from stored text or a date partition."""
    if isinstance(raw.schema["data_ingestao"].dataType, StringType):
        return parse_ingest_date("data_ingestao")
    return F.col("data_ingestao").cast("date")


def decode_raw(raw: DataFrame) -> DataFrame:
    """ticker, day, ingest_date and the five measures (NaN as null).

    ``day`` is the trading day decoded from epoch seconds by day arithmetic;
    rows with the encoded missing date get a day before 1970 and are kept.
    """
    return raw.select(
        "ticker",
        epoch_to_day("date").alias("day"),
        ingest_date_of(raw).alias("ingest_date"),
        *[nan_to_null(c).alias(c) for c in MEASURES],
    )


def valid_day(day: str = "day") -> Column:
    """False for the encoded missing date (any day before 1970-01-01)."""
    return F.col(day) >= F.lit(EPOCH)


def _row_order_key() -> Column:
    """Struct whose minimum is the first row ordered by close, volume, open,
    high, low, each ascending with nulls last."""
    parts = []
    for c in ["close", "volume", "open", "high", "low"]:
        parts += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]
    return F.struct(*parts)


def snapshot_bars(raw: DataFrame) -> DataFrame:
    """One bar per (ticker, day, ingest_date): the collapsed snapshot rows.

    Rows with missing dates are dropped. When a snapshot holds several rows
    for one symbol and day, the first ordered by close, volume, open, high,
    low (ascending, nulls last) is kept; ``rows`` counts them.
    """
    pick = F.min(_row_order_key()).alias("pick")
    return (
        decode_raw(raw)
        .where(valid_day())
        .groupBy("ticker", "day", "ingest_date")
        .agg(pick, F.count(F.lit(1)).alias("rows"))
        .select("ticker", "day", "ingest_date", *[F.col(f"pick.{c}").alias(c) for c in MEASURES], "rows")
    )


def latest_bars(raw: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The current truth: one bar per (ticker, day) from the newest snapshot.

    ``n_snapshots`` counts the ingest dates holding the (ticker, day). With
    ``as_of`` only snapshots ingested on or before that date count (time
    travel). Tickers are case-sensitive and kept as stored.
    """
    snaps = snapshot_bars(raw)
    if as_of is not None:
        snaps = snaps.where(F.col("ingest_date") <= F.lit(as_of))
    # ingest_date is unique within a (ticker, day) after the collapse, so an
    # integer ordering key picks the newest snapshot's values with a hash
    # aggregate instead of a sort.
    newest = F.unix_date("ingest_date")
    return snaps.groupBy("ticker", "day").agg(
        *[F.max_by(c, newest).alias(c) for c in MEASURES],
        F.max("ingest_date").alias("ingest_date"),
        F.count("ingest_date").cast("int").alias("n_snapshots"),
    ).select("ticker", "day", *MEASURES, "ingest_date", "n_snapshots")


def bar_versions(raw: DataFrame) -> DataFrame:
    """Every value a daily bar ever had, with the ingest dates it was current for.

    A version starts at the first snapshot that holds the bar and wherever a
    measure differs from the snapshot before (nulls are equal). It ends where
    the next one starts; the last has no end. A snapshot without the bar
    changes nothing.
    """
    w = Window.partitionBy("ticker", "day").orderBy("ingest_date")
    measures = F.struct(*MEASURES)
    return (
        snapshot_bars(raw)
        .withColumn("same", F.lag(measures).over(w).eqNullSafe(measures))
        .where(~F.col("same"))
        .select("ticker", "day", F.col("ingest_date").alias("valid_from"), F.lead("ingest_date").over(w).alias("valid_to"), *MEASURES)
    )


def bars_as_of(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Daily bars as they were known on ``as_of`` (no snapshot count)."""
    return latest_bars(raw, as_of).drop("n_snapshots")
