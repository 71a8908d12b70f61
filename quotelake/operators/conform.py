"""Conform provider feeds into tidy bars.

Three shapes arrive: wide multi-symbol downloads (one struct column per
symbol), single-symbol text downloads (no ticker column, every value text)
and long intraday bars. All become rows of (download_id, ticker, date,
bar_start, open, high, low, close, volume) with strict typing: text that is
not a number becomes null, never an error or a dropped row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.dates import lenient_day, wall_clock_timestamp
from quotelake.functions.text import coerce_number
from quotelake.schemas import MEASURES, WATCHED_SYMBOLS

FEED_COLUMNS = ["feed", "download_id", "ticker", "date", "bar_start", *MEASURES]


def unpivot_wide(wide: DataFrame, symbols: Mapping[str, str] = WATCHED_SYMBOLS) -> DataFrame:
    """One row per download, symbol column and date; null struct columns give no row.

    A struct whose fields are all null (a holiday) still gives a row. The
    column-to-symbol map is explicit because the column names cannot be
    turned back into symbols by rule. Each input row is expanded in place,
    so the unpivot costs no shuffle.
    """
    cols = [c for c in wide.columns if c in symbols]
    entries = F.array(
        *[F.struct(F.lit(symbols[c]).alias("ticker"), F.col(c).alias("bar")) for c in sorted(cols)]
    )
    return (
        wide.select("download_id", F.col("date").cast("date").alias("date"), F.inline(entries))
        .where(F.col("bar").isNotNull())
        .select("download_id", "ticker", "date", *[F.col(f"bar.{m}").alias(m) for m in MEASURES])
    )


def conform_flat(flat: DataFrame, first_symbols: DataFrame) -> DataFrame:
    """Typed tidy bars of single-symbol text downloads.

    ``first_symbols`` holds (request_id, ticker) of each request's first
    cleaned symbol, one row per request. The day is the date written at the
    start of ``date``, else of ``datetime``, offset ignored; ``bar_start`` is
    the written wall-clock time of ``datetime``.
    """
    tagged = flat.join(
        first_symbols.select(F.col("request_id").alias("download_id"), "ticker"), "download_id", "left"
    )
    return tagged.select(
        "download_id",
        "ticker",
        F.coalesce(lenient_day("date"), lenient_day("datetime")).alias("date"),
        wall_clock_timestamp("datetime").alias("bar_start"),
        *[coerce_number(m).alias(m) for m in MEASURES],
    )


def numeric_texts(flat: DataFrame) -> DataFrame:
    """Every distinct measure text of the text downloads, how often it occurs
    and the number it reads as (null when it is not a number)."""
    texts = flat.select(F.explode(F.array(*[F.col(m) for m in MEASURES])).alias("text")).where(
        F.col("text").isNotNull()
    )
    return texts.groupBy("text").agg(F.count(F.lit(1)).alias("occurrences")).select(
        "text", coerce_number("text").alias("value"), "occurrences"
    )


def intraday_as_feed(intraday: DataFrame) -> DataFrame:
    """Long intraday bars in the common feed shape."""
    return intraday.select(
        F.lit("intraday").alias("feed"),
        "download_id",
        "ticker",
        F.to_date("Datetime").alias("date"),
        F.col("Datetime").alias("bar_start"),
        F.col("Open").alias("open"),
        F.col("High").alias("high"),
        F.col("Low").alias("low"),
        F.col("Close").alias("close"),
        F.col("Volume").cast("double").alias("volume"),
    )


def union_feeds(flat_tidy: DataFrame, wide_tidy: DataFrame, intraday: DataFrame) -> DataFrame:
    """All three feeds as one bar set, columns matched by name, every row kept."""
    flat_part = flat_tidy.withColumn("feed", F.lit("flat"))
    wide_part = wide_tidy.withColumn("feed", F.lit("wide"))
    return (
        flat_part.unionByName(wide_part, allowMissingColumns=True)
        .unionByName(intraday_as_feed(intraday), allowMissingColumns=True)
        .select(*FEED_COLUMNS)
    )
