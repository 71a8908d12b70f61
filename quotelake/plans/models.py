"""Learning and scoring jobs over the raw zone's daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import models
from quotelake.operators.bars import latest_bars
from quotelake.sources.tables import read_table


def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_bars(read_table(spark, base_dir, "raw_bars"))


def next_close_direction_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of a higher next close per symbol and day, with a time holdout."""
    return models.next_close_direction(_latest(spark, base_dir))


def volume_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-day volume forecast for every symbol."""
    return models.volume_forecast(_latest(spark, base_dir))


def bar_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How unusual every stored bar is against its symbol's recent history."""
    raw = read_table(spark, base_dir, "raw_bars")
    return models.bar_anomaly_scores(raw, latest_bars(raw))


def ticker_return_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols grouped by mean and volatility of their daily returns."""
    return models.kmeans_clusters(models.return_points(_latest(spark, base_dir)))
