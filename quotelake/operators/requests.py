"""Ingest requests: clean symbol lists, validate, match against downloads.

Symbol cleaning works on each request's own array (split, strip, drop blanks,
keep the first of repeats), so it needs no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.dates import LOOSE_YMD, epoch_to_day
from quotelake.functions.periods import DEFAULT_INTERVAL, DEFAULT_PERIOD, valid_interval, valid_period
from quotelake.functions.text import strip_space
from quotelake.operators.bars import ingest_date_of

STATUSES = ("no_symbols", "bad_date", "bad_period", "bad_interval", "ok")


def clean_symbol_array() -> Column:
    """The request's cleaned symbols in order of first appearance.

    A comma string is split; list items are taken whole. Each piece loses
    edge white space (Unicode rules); blanks go; repeats keep their first
    position; case and inner spaces are kept.
    """
    pieces = F.when(F.col("tickers").isNotNull(), F.split(F.col("tickers"), ",", -1)).otherwise(
        F.col("ticker_list")
    )
    stripped = F.transform(pieces, lambda p: strip_space(p))
    kept = F.filter(stripped, lambda p: p.isNotNull() & (F.length(p) > 0))
    return F.coalesce(F.array_distinct(kept), F.array().cast("array<string>"))


def normalize_symbols(requests: DataFrame) -> DataFrame:
    """One row per request and cleaned symbol, with its 1-based position."""
    return requests.select("request_id", F.posexplode(clean_symbol_array()).alias("pos", "ticker")).select(
        "request_id", "ticker", (F.col("pos") + 1).cast("int").alias("position")
    )


def requested_day_utc(c: str = "requested_at") -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return epoch_to_day(F.unix_seconds(F.col(c)))


def request_checks() -> tuple[Column, Column, Column]:
    """(status, resolved ingest date, symbol count) columns of a request row.

    The status is the first failing check: no symbols, a date that is not a
    real YYYY-M-D date with nothing around it, an unknown period, an unknown
    interval; else ok. A null ingest date resolves to the request's UTC date.
    """
    n_symbols = F.size(clean_symbol_array())
    text = F.col("ingest_date")
    parsed = F.when(text.rlike(LOOSE_YMD), F.try_to_date(text, "yyyy-M-d"))
    bad_date = text.isNotNull() & parsed.isNull()
    status = (
        F.when(n_symbols == 0, "no_symbols")
        .when(bad_date, "bad_date")
        .when(F.col("period").isNotNull() & ~valid_period("period"), "bad_period")
        .when(F.col("interval").isNotNull() & ~valid_interval("interval"), "bad_interval")
        .otherwise("ok")
    )
    resolved = F.when(~bad_date, F.coalesce(parsed, requested_day_utc()))
    return status, resolved, n_symbols.cast("int")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Status, resolved ingest date, period, interval and symbol count per request."""
    status, resolved, n_symbols = request_checks()
    return requests.select(
        "request_id",
        status.alias("status"),
        resolved.alias("resolved_ingest_date"),
        F.coalesce("period", F.lit(DEFAULT_PERIOD)).alias("period"),
        F.coalesce("interval", F.lit(DEFAULT_INTERVAL)).alias("interval"),
        n_symbols.alias("n_symbols"),
    )


def select_requested(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Bars whose ticker the request (``download_id``) asked for, exact match.

    A semi join: bars are returned unchanged, repeats kept, never multiplied.
    """
    wanted = symbols.select(F.col("request_id").alias("download_id"), "ticker")
    return bars.join(wanted, ["download_id", "ticker"], "left_semi")


def present_symbols(flat: DataFrame, wide_tidy: DataFrame, intraday: DataFrame, symbols: DataFrame) -> DataFrame:
    """(download_id, ticker) pairs a download holds, over the three feed shapes.

    A flat download holds only the request's first symbol.
    """
    first = symbols.where(F.col("position") == 1).select(F.col("request_id").alias("download_id"), "ticker")
    flat_ids = flat.select("download_id").distinct()
    return (
        intraday.select("download_id", "ticker")
        .unionByName(wide_tidy.select("download_id", "ticker"))
        .unionByName(first.join(flat_ids, "download_id", "left_semi"))
        .distinct()
    )


def missing_symbols(
    validated: DataFrame, symbols: DataFrame, flat: DataFrame, wide_tidy: DataFrame, intraday: DataFrame
) -> DataFrame:
    """Cleaned symbols of valid requests that their download does not hold."""
    present = present_symbols(flat, wide_tidy, intraday, symbols).withColumnRenamed("download_id", "request_id")
    return symbols_not_held(validated, symbols, present)


def symbols_not_held(validated: DataFrame, symbols: DataFrame, present: DataFrame) -> DataFrame:
    """Cleaned symbols of valid requests that are not among ``present`` (request_id, ticker)."""
    ok = validated.where(F.col("status") == "ok").select("request_id")
    asked = symbols.join(ok, "request_id", "left_semi").select("request_id", "ticker")
    return asked.join(present, ["request_id", "ticker"], "left_anti")


def request_outcomes_daily(requests: DataFrame) -> DataFrame:
    """Requests per UTC day, channel and validation status (null channel kept)."""
    status = request_checks()[0]
    return (
        requests.select(requested_day_utc().alias("request_day"), "source", status.alias("status"))
        .groupBy("request_day", "source", "status")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def symbol_request_counts(requests: DataFrame) -> DataFrame:
    """Per cleaned symbol: requests naming it, valid ones, last request time."""
    status = request_checks()[0]
    named = requests.select(
        "requested_at", status.alias("status"), F.explode(clean_symbol_array()).alias("ticker")
    )
    return named.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status") == "ok", 1)).alias("valid_requests"),
        F.max("requested_at").alias("last_requested_at"),
    )


def snapshot_coverage(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Per ingest date, the share of the symbols asked for that its snapshot holds.

    Only valid requests count. Repeated requests and rows change nothing, as
    both sides are made distinct before they meet.
    """
    status, resolved, _ = request_checks()
    valid = requests.where(status == "ok")
    asked = valid.select(resolved.alias("ingest_date"), F.explode(clean_symbol_array()).alias("ticker")).distinct()
    stored = raw.select(ingest_date_of(raw).alias("ingest_date"), "ticker").distinct().withColumn("stored", F.lit(True))
    counts = asked.join(stored, ["ingest_date", "ticker"], "left").groupBy("ingest_date").agg(
        F.count("*").alias("requested_symbols"), F.count("stored").alias("stored_symbols")
    )
    return counts.withColumn("coverage", F.col("stored_symbols") / F.col("requested_symbols"))


def frequent_symbols_approx(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Symbols named in at least ``min_share`` of requests.

    Mentions are counted by a distributed aggregate: each task keeps one
    counter per symbol it sees, combined map-side and spilled to disk past
    its memory share, so no task or driver ever holds all mentions. The
    request total is one number computed first, so the threshold is a
    literal filter rather than a join. Counts are exact, which is within any
    stated estimation error.
    """
    total = requests.count()
    named = requests.select("request_id", F.explode(clean_symbol_array()).alias("ticker"))
    return (
        named.groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("mentions"))
        .where(F.col("mentions") >= F.lit(min_share * total))
        .select("ticker", F.col("mentions").cast("double").alias("requests"))
    )
