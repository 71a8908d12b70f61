"""Hand-worked cases for bar versions, audits of past days, coverage, freshness and backtests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from quotelake.operators.analytics import backfill_plan, crossover_backtest
from quotelake.operators.bars import bar_versions, bars_as_of, latest_bars
from quotelake.operators.curated import snapshot_rows
from quotelake.operators.requests import snapshot_coverage
from quotelake.plans.curated import upsert_snapshots
from quotelake.schemas import INGEST_REQUESTS
from quotelake.sources.curated import read_curated_on
from quotelake.workspace import new_run_dir
from tests.helpers import dec, raw_frame


@pytest.fixture(scope="module")
def corrected(spark):
    """One bar over five snapshots: corrected, missing, unchanged, then back to its first value."""
    closes = {2: 10.0, 3: 11.0, 5: 11.0, 8: 10.0}
    rows = [("A", dec(1), dec(d), c) for d, c in closes.items()]
    return raw_frame(spark, [*rows, ("B", dec(1), dec(4), None), ("B", dec(1), dec(4), None)])


def test_a_version_lasts_until_a_value_changes(corrected):
    got = {(r.ticker, r.valid_from, r.valid_to, r.close) for r in bar_versions(corrected).collect()}
    assert got == {("A", dec(2), dec(3), 10.0), ("A", dec(3), dec(8), 11.0), ("A", dec(8), None, 10.0), ("B", dec(4), None, None)}


def test_an_audit_reads_the_kept_version_or_fails(spark, corrected):
    kept, pruned = (new_run_dir(spark, "audit") for _ in range(2))
    upsert_snapshots(spark, snapshot_rows(corrected), kept, keep_versions=True)
    upsert_snapshots(spark, snapshot_rows(corrected), pruned)
    for day in (dec(1), dec(2), dec(4), dec(6), dec(30)):
        seen = read_curated_on(spark, kept, day)
        assert sorted(seen.collect()) == sorted(bars_as_of(corrected, day).select(seen.columns).collect())
    with pytest.raises(AnalysisException):
        read_curated_on(spark, pruned, dec(2)).collect()


def test_a_close_never_decides_its_own_day(spark):
    rising = [10.0, 10.0, 10.0, 10.0, 10.0, 20.0, 30.0]
    raw = raw_frame(spark, [("A", dec(i + 1), dec(9), c) for i, c in enumerate(rising)] + [("B", dec(1), dec(9), -1.0)])
    [row] = crossover_backtest(latest_bars(raw)).collect()
    # The averages part on day 6, so only day 7 is held: 30 / 20.
    assert tuple(row) == ("A", 7, 1, 1, pytest.approx(1.5), pytest.approx(3.0))


@pytest.mark.parametrize("as_of,period", [(dt.date(2026, 1, 2), "1mo"), (dt.date(2026, 1, 3), "2mo"), (dt.date(2025, 12, 9), "1mo")])
def test_a_backfill_reaches_past_the_first_hole(spark, as_of, period):
    raw = raw_frame(spark, [("A", dec(1), dec(9), 1.0), ("A", dec(5), dec(9), None), ("A", dec(8), dec(9), 1.0), *(("B", dec(d), dec(9), 1.0) for d in (1, 3, 8))])
    got = {tuple(r) for r in backfill_plan(latest_bars(raw), as_of).collect()}
    assert got == {("A", dec(3), dec(5), 2, period), ("B", dec(5), dec(5), 1, "1mo")}


def test_coverage_counts_each_valid_symbol_once(spark):
    def request(name, tickers, period="1mo"):
        values = {"request_id": name, "tickers": tickers, "ingest_date": "2025-12-02", "period": period}
        return tuple(values.get(field.name) for field in INGEST_REQUESTS.fields)

    asked = spark.createDataFrame([request(1, "A, C"), request(2, "A,b"), request(3, "D", "soon")], INGEST_REQUESTS)
    raw = raw_frame(spark, [("A", dec(1), dec(2), 1.0), ("A", dec(1), dec(2), 1.0), ("B", dec(1), dec(2), 1.0), ("C", dec(1), dec(3), 1.0)])
    [row] = snapshot_coverage(asked, raw).collect()
    assert tuple(row) == (dec(2), 3, 1, pytest.approx(1 / 3))
