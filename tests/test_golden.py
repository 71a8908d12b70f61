"""Hand-worked cases for the refine rules, numbers, dates and symbols."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotelake.functions.dates import day_to_epoch, epoch_to_day, truncate_to_day
from quotelake.functions.periods import period_start
from quotelake.functions.text import coerce_number
from quotelake.operators.requests import normalize_symbols, validate_requests
from quotelake.schemas import INGEST_REQUESTS


def averages(df):
    return [
        (r["data_referencia"].day, r["data_ingestao"].day, r["preco_fechamento"], round(r["media_movel_fechamento"], 6))
        for r in df.orderBy("data_referencia", "data_ingestao").collect()
    ]


@pytest.mark.parametrize(
    "text,value",
    [
        (" 1.5 ", 1.5), ("1e3", 1000.0), ("inf", float("inf")), ("-Infinity", float("-inf")),
        ("x", None), ("", None), ("1,5", None), ("NaN", None), (None, None),
        ("1d", None), ("2f", None), ("0x1p3", None), ("-", None), ("n/a", None), (".5", 0.5),
    ],
)
def test_strict_numbers(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(coerce_number("t")).first()[0]
    assert got == value


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Kolkata"])
def test_dates_ignore_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2025-12-01T22:30:00-03:00", 1764547200, dt.date(2040, 1, 1))], "t string, e long, d date")
        row = df.select(
            truncate_to_day("t").alias("day"),
            epoch_to_day("e").alias("from_epoch"),
            day_to_epoch("d").alias("to_epoch"),
            epoch_to_day(F.lit(-1)).alias("minus_one"),
        ).first()
        assert row.day == dt.date(2025, 12, 1)
        assert row.from_epoch == dt.date(2025, 12, 1)
        assert row.to_epoch == 2208988800
        assert row.minus_one == dt.date(1969, 12, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_unreadable_date_fails_the_job(spark):
    df = spark.createDataFrame([("not a date",)], "t string")
    with pytest.raises(Exception):
        df.select(truncate_to_day("t")).collect()


def test_symbols_are_split_stripped_and_deduplicated(spark):
    reqs = spark.createDataFrame(
        [
            (1, dt.datetime(2025, 3, 1), " AAA.SA,,\tBBB.SA ,AAA.SA", None, "2025-1-5", None, None, "cli", None),
            (2, dt.datetime(2025, 3, 1), None, ["  x y ", "", None, "x y"], "2025-02-30", "1mo", "1d", "event", None),
            (3, dt.datetime(2025, 3, 1), " , ", None, None, "7x", None, "cli", None),
        ],
        INGEST_REQUESTS,
    )
    got = sorted(tuple(r) for r in normalize_symbols(reqs).collect())
    assert got == [(1, "AAA.SA", 1), (1, "BBB.SA", 2), (2, "x y", 1)]
    status = {r.request_id: (r.status, r.resolved_ingest_date) for r in validate_requests(reqs).collect()}
    assert status == {1: ("ok", dt.date(2025, 1, 5)), 2: ("bad_date", None), 3: ("no_symbols", dt.date(2025, 3, 1))}


def test_periods_clamp_to_month_end():
    assert period_start(dt.date(2025, 3, 31), "1mo") == dt.date(2025, 2, 28)
    assert period_start(dt.date(2025, 3, 31), "ytd") == dt.date(2024, 12, 31)
    assert period_start(dt.date(2025, 3, 31), "5d") == dt.date(2025, 3, 26)
    assert period_start(dt.date(2024, 2, 29), "1y") == dt.date(2023, 2, 28)
    assert period_start(dt.date(2025, 3, 31), "max") is None
    with pytest.raises(ValueError):
        period_start(dt.date(2025, 3, 31), "7x")
