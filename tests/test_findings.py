"""Hand-worked cases: strict days, flat prices, outliers, large writes and ordered streams."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from quotelake.functions.dates import truncate_to_day
from quotelake.operators.analytics import ema_close, moving_average_crossovers
from quotelake.operators.models import bar_anomaly_scores, next_close_direction, volume_forecast
from quotelake.schemas import RAW_ZONE
from quotelake.streaming.feeds import hourly_bars_watermarked
from quotelake.workspace import new_run_dir

START = dt.date(2025, 1, 1)
BARS = "ticker string, day date, open double, high double, low double, close double, volume double"


def bars(spark, closes, ticker="A"):
    rows = [(ticker, START + dt.timedelta(i), c, c, c, c, 100.0) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, BARS)


@pytest.mark.parametrize("text", ["2025-03-07 10:00", "2025-03-07 10:00:00.123", "2025-03-07T10:00:00Z", "2025-03-07 99:99:99", "2025-03-07 10:00:00-0300"])
def test_unreadable_days_fail_the_job(spark, text):
    with pytest.raises(Exception, match="not a provider date"):
        spark.createDataFrame([(text,)], "t string").select(truncate_to_day("t")).collect()


def test_flat_prices_never_cross(spark):
    assert moving_average_crossovers(bars(spark, [0.7] * 60)).isEmpty()


def test_exponential_average_carries_over_missing_closes(spark):
    got = [r.ema for r in ema_close(bars(spark, [None, 10.0, None, 13.0]), span=2).orderBy("day").collect()]
    assert got[0] is None
    assert got[1:] == pytest.approx([10.0, 10.0, 12.0])


def test_outlier_after_a_flat_history_is_flagged_in_every_stored_row(spark):
    closes = [10.0] * 29 + [1000.0]
    epoch = (START - dt.date(1970, 1, 1)).days
    rows = [("A", (epoch + i) * 86400, c, c, c, c, 100.0, "2025-03-01") for i, c in enumerate(closes)]
    rows.append(("A", (epoch + 28) * 86400, 500.0, 500.0, 500.0, 500.0, 100.0, "2025-03-01"))
    raw = spark.createDataFrame(rows, "ticker string, date long, open double, high double, low double, close double, volume double, data_ingestao string")
    flagged = bar_anomaly_scores(raw, bars(spark, closes)).where("anomalous").select("close").collect()
    assert {r.close for r in flagged} == {1000.0, 500.0}


def test_direction_model_keeps_every_bar_and_learns_a_planted_signal(spark):
    # Prices rise and fall in turn, so the last return tells the next one.
    closes = [100.0 + 5 * (i % 2) + (i % 7) * 0.1 for i in range(200)]
    got = next_close_direction(bars(spark, closes)).toPandas()
    assert len(got) == 200
    test = got[(got["split"] == "test") & got["actual_up"].notna()]
    assert (test["predicted_up"] == test["actual_up"]).mean() > 0.95


def zone(spark, days):
    rows = [("A", 1735689600, 1.0, 1.0, 1.0, 1.0, 1.0, day) for day in days for _ in range(50)]
    schema = "ticker string, date long, open double, high double, low double, close double, volume double, data_ingestao date"
    df = spark.createDataFrame(rows, schema).repartition(8)
    return df.select(*(f.name for f in RAW_ZONE.fields))


def test_stream_keeps_bars_in_order_and_drops_only_late_ones(spark):
    run = new_run_dir(spark, "ordered")
    schema = "download_id long, ticker string, Datetime timestamp_ntz, Open double, High double, Low double, Close double, Volume long"

    def arrive(*hours):
        rows = [(1, "A", dt.datetime(2025, 1, 2, h), 1.0, 1.0, 1.0, 1.0, 5) for h in hours]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{run}/landing")
        hourly_bars_watermarked(spark, f"{run}/landing", f"{run}/work")

    for hours in ((1, 2), (3, 8), (2, 9), (20,)):  # the second bar of hour 2 comes after its hour is final
        arrive(*hours)
    got = {r.bucket.hour: r.bars for r in spark.read.parquet(f"{run}/work/hourly").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 8: 1, 9: 1}


def test_a_symbol_with_a_single_bar_gets_a_forecast(spark):
    history = bars(spark, [10.0] * 30).unionByName(bars(spark, [5.0], ticker="NEW"))
    found = {r.ticker: r.forecast_volume for r in volume_forecast(history).collect()}
    assert found["A"] == pytest.approx(100.0, rel=0.01) and found["NEW"] == pytest.approx(100.0, rel=0.01)
