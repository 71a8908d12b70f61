"""Jobs without reference SQL, checked against plain pandas/numpy versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from quotelake.plans import daily, feeds, models
from quotelake.plans.daily import latest_bars


@pytest.fixture(scope="module")
def latest_pd(spark, odd_dir):
    return latest_bars(spark, odd_dir).toPandas()


def test_ema_matches_recursion(spark, odd_dir, latest_pd):
    got = daily.ema_close(spark, odd_dir).toPandas().set_index(["ticker", "day"])["ema"]
    alpha = 2 / 11
    for ticker, g in latest_pd.sort_values("day").groupby("ticker"):
        prev = None
        for day, close in zip(g["day"], g["close"]):
            if close is not None and not (isinstance(close, float) and math.isnan(close)):
                prev = close if prev is None else alpha * close + (1 - alpha) * prev
            value = got.loc[(ticker, day)]
            if prev is None:
                assert value is None or math.isnan(value)
            else:
                assert value == pytest.approx(prev, rel=1e-12)


def test_kmeans_matches_numpy_lloyd(spark, odd_dir):
    got = models.ticker_return_clusters(spark, odd_dir).toPandas().sort_values("ticker")
    pts = got[["mean_return", "volatility"]].to_numpy()
    order = sorted(range(len(got)), key=lambda i: got["ticker"].iloc[i].encode())
    centres = pts[order[:4]].copy()
    assign = None
    for _ in range(100):
        d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        centres = np.array([pts[assign == k].mean(axis=0) if (assign == k).any() else centres[k] for k in range(len(centres))])
    assert list(got["cluster"]) == list(assign)


def test_frequent_symbols_bounds(spark, odd_dir):
    got = feeds.frequent_symbols_approx(spark, odd_dir).toPandas().set_index("ticker")["requests"]
    exact = feeds.normalize_request_symbols(spark, odd_dir).toPandas().groupby("ticker")["request_id"].nunique()
    n = feeds._requests(spark, odd_dir).count()
    assert set(exact[exact >= 0.01 * n].index) <= set(got.index)
    assert not set(exact[exact < 0.009 * n].index) & set(got.index)
    for t, v in got.items():
        assert abs(v - exact[t]) <= 0.001 * n


def test_volume_quantiles_within_rank_error(spark, odd_dir, latest_pd):
    from quotelake.plans.quality import approx_volume_quantiles

    got = approx_volume_quantiles(spark, odd_dir).toPandas()
    vols = latest_pd.dropna(subset=["volume"])
    for row in got.itertuples():
        v = np.sort(vols[vols["ticker"] == row.ticker]["volume"].to_numpy())
        assert row.n == len(v)
        for q, est in ((0.5, row.median), (0.9, row.p90)):
            target = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(r - target) for r in ranks) <= math.ceil(0.01 * len(v))


def test_direction_model_scores_held_out_days(spark, odd_dir):
    got = models.next_close_direction_model(spark, odd_dir).toPandas()
    test = got[(got["split"] == "test") & got["actual_up"].notna()]
    assert len(test) > 0 and got["probability_up"].dropna().between(0, 1).all()
    accuracy = (test["predicted_up"] == test["actual_up"]).mean()
    assert 0.3 <= accuracy <= 1.0


def test_volume_forecast_beats_nothing_silly(spark, odd_dir, latest_pd):
    got = models.volume_forecast(spark, odd_dir).toPandas()
    assert set(got["ticker"]) == set(latest_pd.dropna(subset=["volume"])["ticker"])
    assert (got["forecast_volume"] >= 0).all()
    assert got["holdout_model_mae"].iloc[0] <= 1.5 * got["holdout_naive_mae"].iloc[0]


def test_anomaly_scores_cover_stored_bars(spark, odd_dir):
    got = models.bar_anomaly_scores(spark, odd_dir).toPandas()
    assert len(got) > 0
    assert got["score"].dropna().ge(0).all()
    assert got.loc[got["anomalous"], "score"].gt(4).all()
