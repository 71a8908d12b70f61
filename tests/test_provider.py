"""Fetching through a caller-supplied provider runs on the executors."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from quotelake.sources.provider import fetch_bars


def _provider(symbols, period, interval):
    # Made-up quotes for the test: two days per symbol; "EMPTY.SA" has no
    # data, and "BAD.SA" sends text that is not a number plus an extra column.
    rows = []
    for s in symbols:
        if s == "EMPTY.SA":
            continue
        close = "n/a" if s == "BAD.SA" else 10.0
        for day in ("2025-12-01", "2025-12-02"):
            rows.append({"ticker": s, "date": day, "close": close, "volume": 100, "adj_close": 9.0, "period": period})
    return pd.DataFrame(rows) if rows else None


def test_each_symbol_is_fetched_once(spark):
    symbols = spark.createDataFrame(
        [("AAA.SA",), ("BBB.SA",), ("AAA.SA",), (None,), ("EMPTY.SA",), ("BAD.SA",), ("aaa.sa",)], "ticker string"
    )
    got = fetch_bars(symbols, _provider, period="5d", fetch_tasks=3)
    assert got.columns == ["ticker", "date", "open", "high", "low", "close", "volume"]
    rows = sorted(got.collect(), key=lambda r: (r.ticker, r.date))
    assert [(r.ticker, r.date) for r in rows] == [
        (t, dt.date(2025, 12, d)) for t in ("AAA.SA", "BAD.SA", "BBB.SA", "aaa.sa") for d in (1, 2)
    ]
    assert {r.close for r in rows if r.ticker == "BAD.SA"} == {None}
    assert {r.close for r in rows if r.ticker == "AAA.SA"} == {10.0}
    assert all(r.open is None and r.volume == 100.0 for r in rows)


def test_no_data_gives_an_empty_table(spark):
    symbols = spark.createDataFrame([("EMPTY.SA",)], "ticker string")
    assert fetch_bars(symbols, _provider).count() == 0
    assert fetch_bars(symbols.limit(0), _provider).count() == 0
