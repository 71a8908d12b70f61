"""Models compute their features once, whatever reads them later."""

from __future__ import annotations

from quotelake.operators.models import next_close_direction, volume_forecast
from tests.helpers import plan_run
from tests.test_findings import bars


def test_direction_scores_come_from_kept_features(spark):
    plan = plan_run(next_close_direction(bars(spark, [100.0 + i % 5 for i in range(60)])))
    assert "Window" not in plan and "Exchange" not in plan


def test_volume_forecasts_come_from_kept_features(spark):
    plan = plan_run(volume_forecast(bars(spark, [10.0] * 60)))
    assert "Window" not in plan and "Exchange" not in plan
