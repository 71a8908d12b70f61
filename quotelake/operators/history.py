"""Longer looks at price histories: dividends, volatility periods, similar stretches.

Each symbol's rows meet in one task; they are at most one per trading day, a
calendar bound.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.dates import lenient_day
from quotelake.functions.text import coerce_number
from quotelake.operators.bars import decode_raw, latest_bars, snapshot_bars, valid_day


def dividends(flat: DataFrame, first_symbols: DataFrame, requests: DataFrame) -> DataFrame:
    """(ticker, day, dividend) as the newest download that states one gives it.

    ``flat`` holds the single-symbol downloads as text, ``first_symbols`` the
    (request_id, ticker) each was made for. Only daily rows count; of several
    amounts in one download the largest does. Text that is no finite number is
    ignored.
    """
    amount = coerce_number("dividends")
    stated = flat.where(F.col("datetime").isNull()).select(
        F.col("download_id").alias("request_id"), lenient_day("date").alias("day"), amount.alias("dividend")
    ).where(F.col("day").isNotNull() & (F.abs("dividend") < float("inf")))
    known = stated.join(first_symbols.select("request_id", "ticker"), "request_id").join(requests.select("request_id", "requested_at"), "request_id")
    return known.groupBy("ticker", "day").agg(F.max_by("dividend", F.struct("requested_at", "request_id", "dividend")).alias("dividend"))


def adjust_for_dividends(latest: DataFrame, paid: DataFrame) -> DataFrame:
    """Closes lowered by all dividends after their day, so returns count payouts.

    A dividend lowers earlier closes by its share of the last known close
    before it. One without such a close, or not below it, is ignored. A
    symbol's bars and dividends form one timeline: read forward it gives each
    dividend its close, read backward the running product of the shares left.
    """
    line = latest.select("ticker", "day", "close", F.lit(1).alias("is_bar"), F.lit(None).cast("double").alias("dividend")).unionByName(
        paid.select("ticker", "day", F.lit(None).cast("double").alias("close"), F.lit(0).alias("is_bar"), "dividend")
    )
    # A day's dividend comes before its bar, in both directions seen from other days.
    forward = Window.partitionBy("ticker").orderBy("day", "is_bar")
    backward = Window.partitionBy("ticker").orderBy(F.desc("day"), F.desc("is_bar")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.last("close", ignorenulls=True).over(forward.rowsBetween(Window.unboundedPreceding, -1))
    share = F.when((F.col("dividend") > 0) & (F.col("dividend") < before), 1 - F.col("dividend") / before)
    factor = F.coalesce(F.product("share").over(backward), F.lit(1.0))
    return (
        line.withColumn("share", share)
        .withColumn("factor", factor)
        .where("is_bar = 1")
        .select("ticker", "day", "close", "factor", (F.col("close") * F.col("factor")).alias("adjusted_close"))
    )


#: Fewest returns in a period of steady volatility.
LEAST_RETURNS = 20


def steady_periods(returns: np.ndarray, least: int = LEAST_RETURNS) -> list[int]:
    """Where to cut returns into periods of steady volatility: the starts of all but the first.

    A period costs m ln(v + 1e-8) for m returns of mean square v, and every cut
    2 ln(n) for n returns in all. The cheapest of all cuttings is found by
    dynamic programming over where the last period starts; equal costs go to
    fewer periods, then to the earlier first cut that differs.
    """
    n = len(returns)
    squares = np.concatenate([[0.0], np.cumsum(returns**2)])
    cost, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = -2 * np.log(n)
    for end in range(least, n + 1):
        start = np.arange(end - least + 1)
        sizes = end - start
        spread = np.maximum(squares[end] - squares[start], 0) / sizes
        total = cost[start] + sizes * np.log(spread + 1e-8) + 2 * np.log(n)
        cost[end] = total.min()
        best = start[total == cost[end]]
        cuts[end] = min(((*cuts[s], int(s)) if s else () for s in best), key=lambda c: (len(c), c))
    return list(cuts[n])


def volatility_regimes(returns: DataFrame, least: int = LEAST_RETURNS) -> DataFrame:
    """One row per symbol and period of steady volatility; short histories have none."""

    def periods(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        values = rows.simple_return.to_numpy()
        edges = [0, *steady_periods(values, least), len(rows)] if len(rows) >= least else []
        days = rows.day.to_list()
        found = [(rows.ticker.iloc[0], days[a], days[b - 1], b - a, float(np.sqrt(np.mean(values[a:b] ** 2)))) for a, b in zip(edges, edges[1:])]
        return pd.DataFrame(found, columns=["ticker", "first_day", "last_day", "returns", "volatility"])

    finite = returns.where(F.abs("simple_return") < float("inf")).select("ticker", "day", "simple_return")
    return finite.groupBy("ticker").applyInPandas(periods, "ticker string, first_day date, last_day date, returns int, volatility double")


def rescaled(stretches: np.ndarray) -> np.ndarray:
    """Rows less their mean, over their population standard deviation."""
    centred = stretches - stretches.mean(axis=1, keepdims=True)
    return centred / centred.std(axis=1, keepdims=True)


def similar_stretches(given: dict[str, list[float]], latest: DataFrame, most: int = 10) -> DataFrame:
    """For each given stretch of closes, the ``most`` symbols with the most similar one.

    ``given`` holds a few named stretches of equal length; ones whose closes are
    all equal are left out. Every stretch of as many consecutive finite closes
    in ``latest`` is compared by shape: level and scale don't count. A symbol
    counts once, with its nearest stretch, the earliest of equals.
    """
    schema = "watched string, ticker string, first_day date, last_day date, distance double"
    given = {name: closes for name, closes in given.items() if len(set(closes)) > 1}
    if not given:
        return latest.sparkSession.createDataFrame([], schema).withColumn("rank", F.lit(0)).select("watched", "rank", "ticker", "first_day", "last_day", "distance")
    size = len(next(iter(given.values())))
    wanted = rescaled(np.array(list(given.values())))

    def nearest(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        found = []
        if len(rows) >= size:
            stretches = np.lib.stride_tricks.sliding_window_view(rows.close.to_numpy(), size)
            starts = np.flatnonzero(stretches.min(axis=1) < stretches.max(axis=1))
            if len(starts):
                shapes, days = rescaled(stretches[starts]), rows.day.to_list()
                for name, shape in zip(given, wanted):
                    distances = np.round(np.sqrt(((shapes - shape) ** 2).sum(axis=1)), 6)
                    at = int(distances.argmin())
                    start = int(starts[at])
                    found.append((name, rows.ticker.iloc[0], days[start], days[start + size - 1], float(distances[at])))
        return pd.DataFrame(found, columns=["watched", "ticker", "first_day", "last_day", "distance"])

    finite = latest.where(F.abs("close") < float("inf")).select("ticker", "day", "close")
    place = F.row_number().over(Window.partitionBy("watched").orderBy("distance", "ticker"))
    ranked = finite.groupBy("ticker").applyInPandas(nearest, schema).withColumn("rank", place).where(F.col("rank") <= most)
    return ranked.select("watched", "rank", "ticker", "first_day", "last_day", "distance")


def priced(bars: DataFrame) -> DataFrame:
    """The bars with a finite, positive close."""
    return bars.where((F.col("close") > 0) & (F.col("close") < float("inf")))


def liquid_market_index(latest: DataFrame, members: int = 50, base: float = 1000.0) -> DataFrame:
    """Daily level of an index of the most traded symbols, chosen anew each month.

    A month's members are those with the largest traded value (close times
    volume) in the calendar month before, ties to the smaller ticker, so no
    price or volume of the month itself picks them. The index moves by the
    plain mean of its members' returns. Months without members have no rows.
    """
    month = F.trunc("day", "month")
    value = F.when((F.col("volume") > 0) & (F.col("volume") < float("inf")), F.col("close") * F.col("volume")).otherwise(0.0)
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("day"))
    rows = priced(latest).select("ticker", "day", month.alias("month"), value.alias("value"), (F.col("close") / before - 1).alias("change"))
    place = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("value"), "ticker"))
    chosen = (
        rows.groupBy("ticker", "month")
        .agg(F.sum("value").alias("value"))
        .where("value > 0")
        .withColumn("place", place)
        .where(F.col("place") <= members)
        .select("ticker", F.add_months("month", 1).alias("month"), F.lit(True).alias("member"))
    )
    days = (
        rows.join(chosen, ["ticker", "month"], "left")
        .groupBy("month", "day")
        .agg(F.count(F.when(F.col("member"), F.col("change"))).cast("int").alias("members_traded"), F.avg(F.when(F.col("member"), F.col("change"))).alias("mean"))
        .join(chosen.select("month").distinct(), "month", "left_semi")
        .select("day", "members_traded", F.coalesce("mean", F.lit(0.0)).alias("index_return"))
    )
    # One row per trading day of the market: few enough for one task.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("level", base * F.product(1 + F.col("index_return")).over(so_far))


def point_in_time_features(raw: DataFrame, lookback: int = 20) -> DataFrame:
    """Per ingest date and symbol loaded on it, price features as known that day.

    A symbol's snapshots are replayed in ingest order, and each date reads only
    the newest ``lookback`` + 1 closes known by then. Dates with fewer have no
    row. ``next_return``, the value to predict, comes from the current bars.
    """
    columns = ["ticker", "ingest_date", "day", "close"]
    # A date counts for a symbol even if all its rows there lack their day.
    undated = decode_raw(raw).where(~valid_day()).select("ticker", "ingest_date", F.lit(None).cast("date").alias("day"), F.lit(None).cast("double").alias("close")).distinct()
    stored = snapshot_bars(raw).select(*columns).union(undated).where(F.col("ingest_date").isNotNull())

    def replay(rows: pd.DataFrame) -> pd.DataFrame:
        closes, days, found = {}, [], []
        for as_of, snapshot in rows.groupby("ingest_date", sort=True):
            for day, close in zip(snapshot.day, snapshot.close):
                if day is None:
                    continue
                if 0 < close < np.inf:
                    if day not in closes:
                        insort(days, day)
                    closes[day] = close
                elif closes.pop(day, None) is not None:
                    del days[bisect_left(days, day)]
            if len(days) > lookback:
                known = np.array([closes[d] for d in days[-lookback - 1 :]])
                changes = known[1:] / known[:-1] - 1
                found.append((as_of, rows.ticker.iloc[0], days[-1], known[-1], known[-1] / known[-6] - 1, known[-1] / known[0] - 1, changes.std(ddof=1)))
        return pd.DataFrame(found, columns=["as_of", "ticker", "day", "close", "return_5", "return_20", "volatility_20"])

    schema = "as_of date, ticker string, day date, close double, return_5 double, return_20 double, volatility_20 double"
    following = F.lead("close").over(Window.partitionBy("ticker").orderBy("day"))
    outcomes = priced(latest_bars(raw)).select("ticker", "day", (following / F.col("close") - 1).alias("next_return"))
    return stored.groupBy("ticker").applyInPandas(replay, schema).join(outcomes, ["ticker", "day"], "left").select(
        "as_of", "ticker", "day", "close", "return_5", "return_20", "volatility_20", "next_return"
    )
