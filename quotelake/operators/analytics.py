"""Analytics over the current daily bars (one row per symbol and trading day).

Per-symbol windows here hold one row per trading day, so a task's share of
work is bounded by the calendar, not by how many snapshots or copies the raw
zone holds: those collapse in :func:`quotelake.operators.bars.latest_bars`.
Cross-symbol rankings use row-number limits, which Spark applies as a partial
top-k on the map side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType


def _by_ticker():
    return Window.partitionBy("ticker").orderBy("day")


def daily_returns(latest: DataFrame, *also: str) -> DataFrame:
    """Close-to-close simple return per symbol and trading day.

    The previous day is the symbol's previous bar (calendar gaps skipped);
    the return is null when either close is null or the previous close is 0.
    ``also`` names more columns of the bars to return.
    """
    w = _by_ticker()
    prev_close = F.lag("close").over(w)
    return latest.select(
        "ticker",
        "day",
        "close",
        F.lag("day").over(w).alias("prev_day"),
        prev_close.alias("prev_close"),
        *also,
    ).withColumn(
        "simple_return",
        F.when(F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - 1),
    )


def rolling_volatility(returns: DataFrame, rows: int = 20) -> DataFrame:
    """Sample standard deviation of the last ``rows`` daily returns per symbol."""
    w = _by_ticker().rowsBetween(-(rows - 1), 0)
    used = F.count("simple_return").over(w)
    return returns.select(
        "ticker",
        "day",
        used.cast("int").alias("returns_used"),
        F.when(used >= 2, F.stddev_samp("simple_return").over(w)).alias("volatility"),
    )


#: Relative difference up to which two averages are the same.
ROUNDING = 1e-12


def moving_average_crossovers(latest: DataFrame, fast: int = 5, slow: int = 20) -> DataFrame:
    """Days on which the fast moving average of the close crosses the slow one.

    The state is up (fast above slow) or down (below); a crossing is a day
    whose state differs from the symbol's most recent earlier up/down state.
    Averages that differ only by rounding count as equal.
    """
    w = _by_ticker()
    ma_fast = F.avg("close").over(w.rowsBetween(-(fast - 1), 0))
    ma_slow = F.avg("close").over(w.rowsBetween(-(slow - 1), 0))
    apart = F.col("ma5") - F.col("ma20")
    states = latest.select("ticker", "day", ma_fast.alias("ma5"), ma_slow.alias("ma20")).withColumn(
        "state",
        F.when(F.abs(apart) <= F.abs("ma20") * ROUNDING, None).when(apart > 0, "up").when(apart < 0, "down"),
    )
    before = F.last("state", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return (
        states.withColumn("previous_state", before)
        .where(F.col("state").isNotNull() & F.col("previous_state").isNotNull())
        .where(F.col("state") != F.col("previous_state"))
        .select("ticker", "day", F.col("state").alias("direction"), "ma5", "ma20")
    )


def crossover_backtest(latest: DataFrame, fast: int = 5, slow: int = 20, margin: float = 1e-9) -> DataFrame:
    """What holding a symbol only after days with its fast average above the slow
    one would have earned, against holding it throughout.

    A day's own close never decides whether it is held. Days without a finite,
    positive close are left out first.
    """
    w = _by_ticker()
    fast_mean = F.avg("close").over(w.rowsBetween(-(fast - 1), 0))
    slow_mean = F.avg("close").over(w.rowsBetween(-(slow - 1), 0))
    days = (
        latest.where((F.col("close") > 0) & (F.col("close") < float("inf")))
        .select("ticker", "day", "close", (fast_mean - slow_mean > margin * slow_mean).alias("above"))
        .withColumn("held", F.coalesce(F.lag("above").over(w), F.lit(False)))
        .withColumn("entry", F.col("held") & ~F.coalesce(F.lag("held").over(w), F.lit(False)))
        .withColumn("growth", F.col("close") / F.lag("close").over(w))
    )
    return days.groupBy("ticker").agg(
        F.count("*").alias("days"),
        F.count_if("held").alias("days_held"),
        F.count_if("entry").alias("entries"),
        F.coalesce(F.product(F.when(F.col("held"), F.col("growth"))), F.lit(1.0)).alias("strategy_growth"),
        (F.max_by("close", "day") / F.min_by("close", "day")).alias("hold_growth"),
    )


def top_movers(returns: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` biggest gainers and losers per day; ties to the smaller ticker."""
    moves = returns.where(F.col("simple_return").isNotNull()).select("day", "ticker", "simple_return")
    out = []
    for direction, order in (("gain", F.col("simple_return").desc()), ("loss", F.col("simple_return").asc())):
        w = Window.partitionBy("day").orderBy(order, F.col("ticker").asc())
        out.append(
            moves.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("day", F.lit(direction).alias("direction"), F.col("rank").cast("int"), "ticker", "simple_return")
        )
    return out[0].unionByName(out[1])


def max_drawdown(latest: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of the close per symbol, with its days."""
    w = _by_ticker()
    whole = Window.partitionBy("ticker")
    bars = (
        latest.where(F.col("close") > 0)
        .select("ticker", "day", "close")
        .withColumn("peak", F.max("close").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("drawdown", F.col("close") / F.col("peak") - 1)
        .withColumn("max_drawdown", F.min("drawdown").over(whole))
        .withColumn("trough_day", F.min(F.when(F.col("drawdown") == F.col("max_drawdown"), F.col("day"))).over(whole))
        .withColumn("trough_peak", F.max(F.when(F.col("day") == F.col("trough_day"), F.col("peak"))).over(whole))
    )
    return bars.groupBy("ticker").agg(
        F.first("max_drawdown").alias("max_drawdown"),
        F.min(
            F.when((F.col("close") == F.col("trough_peak")) & (F.col("day") <= F.col("trough_day")), F.col("day"))
        ).alias("peak_day"),
        F.first("trough_day").alias("trough_day"),
    )


def missing_trading_days(latest: DataFrame) -> DataFrame:
    """Calendar days strictly inside a symbol's history on which it has no bar.

    The calendar is every day on which any symbol has a bar. Each symbol's
    span is expanded to days (bounded by its history length), kept where the
    calendar has the day, and anti-joined with its own bars.
    """
    calendar = latest.select("day").distinct()
    spans = latest.groupBy("ticker").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    inside = spans.where(F.datediff("last_day", "first_day") > 1).select(
        "ticker",
        F.explode(F.sequence(F.date_add("first_day", 1), F.date_sub("last_day", 1))).alias("day"),
    )
    return inside.join(calendar, "day", "left_semi").join(latest.select("ticker", "day"), ["ticker", "day"], "left_anti").select(
        "ticker", "day"
    )


def backfill_plan(latest: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Symbols with holes up to ``as_of``, and the download period that covers them.

    A hole is a missing trading day or a bar without a close. The period is the
    smallest number of months before ``as_of`` that reaches past the first hole.
    """
    end = F.lit(as_of).cast("date")
    holes = missing_trading_days(latest).unionByName(latest.where(F.col("close").isNull()).select("ticker", "day"))
    plan = holes.where(F.col("day") <= end).groupBy("ticker").agg(
        F.min("day").alias("first_gap"), F.max("day").alias("last_gap"), F.count("*").alias("gap_days")
    )
    months = (F.year(end) - F.year("first_gap")) * 12 + F.month(end) - F.month("first_gap")
    # That many months back is a day in the first hole's own month: one more if it isn't before the hole.
    reached = F.add_months(end, -months) < F.col("first_gap")
    return plan.withColumn("period", F.concat(F.when(reached, months).otherwise(months + 1).cast("string"), F.lit("mo")))


def volume_spikes(latest: DataFrame, lookback: int = 20, min_history: int = 10, factor: float = 3.0) -> DataFrame:
    """Days whose volume exceeds ``factor`` times the median of the previous
    ``lookback`` volumes (at least ``min_history`` of them non-null)."""
    w = _by_ticker().rowsBetween(-lookback, -1)
    # At most ``lookback`` values per frame: sorting them in the JVM is cheaper
    # than a percentile aggregate re-run for every sliding frame.
    ranked = F.array_sort(F.collect_list("volume").over(w))
    n = F.size(ranked)
    lower = F.element_at(ranked, F.floor((n + 1) / 2).cast("int"))
    upper = F.element_at(ranked, F.floor(n / 2 + 1).cast("int"))
    baseline = F.when(n >= min_history, (lower + upper) / 2)
    return (
        latest.select("ticker", "day", "volume", baseline.alias("baseline"))
        .where(F.col("volume").isNotNull() & (F.col("baseline") > 0) & (F.col("volume") > F.lit(factor) * F.col("baseline")))
        .withColumn("ratio", F.col("volume") / F.col("baseline"))
    )


EMA_SCHEMA = StructType(
    [StructField("ticker", StringType()), StructField("day", DateType()), StructField("ema", DoubleType())]
)


def ema_close(latest: DataFrame, span: int = 10) -> DataFrame:
    """Exponential moving average of the close, alpha = 2 / (span + 1).

    Each value is built from the one before, a recursion no built-in window
    expresses, so each symbol's days (one row per trading day, bounded by the
    calendar) run through a vectorised pandas step in the symbol's own task.
    """
    alpha = 2.0 / (span + 1)

    def per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day", kind="stable")
        ema = pdf["close"].astype("float64").ewm(alpha=alpha, adjust=False, ignore_na=True).mean()
        return pd.DataFrame({"ticker": pdf["ticker"], "day": pdf["day"], "ema": ema})

    ema = latest.select("ticker", "day", "close").groupBy("ticker").applyInPandas(per_symbol, EMA_SCHEMA)
    return ema.select("ticker", "day", F.nanvl("ema", F.lit(None).cast("double")).alias("ema"))


def resample_daily_bars(latest: DataFrame) -> DataFrame:
    """Weekly (from Monday), monthly and quarterly bars per symbol.

    Each daily bar is tagged with its three labels and one aggregation builds
    all periods in a single shuffle.
    """
    tagged = latest.select(
        "ticker",
        "day",
        "open",
        "high",
        "low",
        "close",
        "volume",
        F.explode(
            F.array(
                F.struct(F.lit("1wk").alias("bar_period"), F.date_trunc("week", "day").cast("date").alias("label")),
                F.struct(F.lit("1mo").alias("bar_period"), F.trunc("day", "month").alias("label")),
                F.struct(F.lit("3mo").alias("bar_period"), F.trunc("day", "quarter").alias("label")),
            )
        ).alias("bucket"),
    )
    return tagged.groupBy(F.col("bucket.bar_period").alias("bar_period"), "ticker", F.col("bucket.label").alias("label")).agg(
        F.min_by("open", "day").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "day").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).cast("int").alias("days"),
    )
