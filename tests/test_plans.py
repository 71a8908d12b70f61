"""Physical plans stay the ones we want at scale."""

from __future__ import annotations

import datetime as dt

from quotelake.operators.bars import latest_bars
from quotelake.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_bars_aggregates_map_side(spark, small_dir):
    plan = plan_of(latest_bars(read_table(spark, small_dir, "raw_bars")))
    assert "Python" not in plan
    assert plan.count("partial_") >= 2
