"""Jobs over the current daily bars derived from the raw zone.

Each job reads ``raw_bars`` from the given folder, derives the current bars
(newest snapshot per symbol and day) and computes one report. The SQL
constants state each report in DuckDB SQL over a view named ``raw_bars``;
tests compare the jobs with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import analytics
from quotelake.operators.bars import bar_versions, ingest_date_of
from quotelake.operators.bars import bars_as_of as bars_as_of_op
from quotelake.operators.bars import latest_bars as latest_bars_op
from quotelake.sources.tables import read_table
from quotelake.workspace import new_run_dir

AS_OF = dt.date(2025, 6, 30)


def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_bars_op(read_table(spark, base_dir, "raw_bars"))


def latest_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """One bar per symbol and trading day, from the newest snapshot holding it."""
    return _latest(spark, base_dir)


def bars_as_of(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Daily bars as known on ``as_of``: only snapshots ingested by then count."""
    return bars_as_of_op(read_table(spark, base_dir, "raw_bars"), as_of)


def bar_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value each daily bar ever had, for audits and backtests without hindsight."""
    return bar_versions(read_table(spark, base_dir, "raw_bars"))


def daily_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close-to-close return of each symbol per trading day."""
    return analytics.daily_returns(_latest(spark, base_dir))


def rolling_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty-row rolling sample volatility of daily returns per symbol."""
    return analytics.rolling_volatility(analytics.daily_returns(_latest(spark, base_dir)))


def moving_average_crossovers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days where the five-day average of the close crosses the twenty-day one."""
    return analytics.moving_average_crossovers(_latest(spark, base_dir))


def crossover_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """What trading the five-day over twenty-day average would have earned per symbol."""
    return analytics.crossover_backtest(_latest(spark, base_dir))


def top_movers_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five biggest gainers and losers per trading day."""
    return analytics.top_movers(analytics.daily_returns(_latest(spark, base_dir)))


def max_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of each symbol's close."""
    return analytics.max_drawdown(_latest(spark, base_dir))


def missing_trading_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trading days inside a symbol's history with no stored bar."""
    return analytics.missing_trading_days(_latest(spark, base_dir))


def backfill_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols with holes in their history, and how far back to download them again."""
    raw = read_table(spark, base_dir, "raw_bars")
    # Finding holes reads the bars several times, so they are derived once.
    bars, staged = latest_bars_op(raw).select("ticker", "day", "close"), new_run_dir(spark, "backfill")
    bars.write.parquet(f"{staged}/bars")
    newest = raw.agg(F.max(ingest_date_of(raw))).first()[0]
    return analytics.backfill_plan(spark.read.schema(bars.schema).parquet(f"{staged}/bars"), newest)


def volume_spikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days with volume above three times the median of the previous twenty."""
    return analytics.volume_spikes(_latest(spark, base_dir))


def ema_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-day-span exponential moving average of each symbol's close."""
    return analytics.ema_close(_latest(spark, base_dir))


def resample_daily_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly, monthly and quarterly bars from the current daily bars."""
    return analytics.resample_daily_bars(_latest(spark, base_dir))


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


# Raw rows decoded: trading day from epoch seconds, ingest date parsed, NaN as
# null, missing dates (before 1970) dropped.
DECODED_SQL = f"""
decoded AS (
  SELECT ticker,
         DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER) AS day,
         CAST(strptime(data_ingestao, '%Y-%m-%d') AS DATE) AS ingest_date,
         {_nan_null('open')}, {_nan_null('high')}, {_nan_null('low')},
         {_nan_null('close')}, {_nan_null('volume')}
  FROM raw_bars WHERE date >= 0
)"""

_PICK_ORDER = (
    "close ASC NULLS LAST, volume ASC NULLS LAST, open ASC NULLS LAST, "
    "high ASC NULLS LAST, low ASC NULLS LAST"
)


def _latest_cte(where: str = "") -> str:
    return f"""WITH {DECODED_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, day ORDER BY ingest_date DESC, {_PICK_ORDER}) AS rn
  FROM decoded {where}
),
counts AS (SELECT ticker, day, count(DISTINCT ingest_date) AS n FROM decoded {where} GROUP BY ticker, day),
latest AS (
  SELECT r.ticker, r.day, open, high, low, close, volume, ingest_date, CAST(c.n AS INTEGER) AS n_snapshots
  FROM ranked r JOIN counts c ON r.ticker = c.ticker AND r.day = c.day WHERE rn = 1
)"""


LATEST_BARS_SQL = _latest_cte() + "\nSELECT * FROM latest"

BARS_AS_OF_SQL = (
    _latest_cte(f"WHERE ingest_date <= DATE '{AS_OF.isoformat()}'")
    + "\nSELECT ticker, day, open, high, low, close, volume, ingest_date FROM latest"
)

_RETURNS = """,
returns AS (
  SELECT ticker, day, close,
         lag(day) OVER (PARTITION BY ticker ORDER BY day) AS prev_day,
         lag(close) OVER (PARTITION BY ticker ORDER BY day) AS prev_close
  FROM latest
),
returns2 AS (
  SELECT *, CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS simple_return FROM returns
)"""

DAILY_RETURNS_SQL = _latest_cte() + _RETURNS + "\nSELECT * FROM returns2"

ROLLING_VOLATILITY_SQL = (
    _latest_cte()
    + _RETURNS
    + """
SELECT ticker, day,
       CAST(count(simple_return) OVER w AS INTEGER) AS returns_used,
       CASE WHEN count(simple_return) OVER w >= 2 THEN stddev_samp(simple_return) OVER w END AS volatility
FROM returns2
WINDOW w AS (PARTITION BY ticker ORDER BY day ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""
)

MOVING_AVERAGE_CROSSOVERS_SQL = (
    _latest_cte()
    + """,
ma AS (
  SELECT ticker, day,
         avg(close) OVER (PARTITION BY ticker ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma5,
         avg(close) OVER (PARTITION BY ticker ORDER BY day ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma20
  FROM latest
),
st AS (
  SELECT *, CASE WHEN abs(ma5 - ma20) <= abs(ma20) * 1e-12 THEN NULL WHEN ma5 > ma20 THEN 'up' WHEN ma5 < ma20 THEN 'down' END AS state FROM ma
),
prev AS (
  SELECT *, last_value(state IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY day
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_state
  FROM st
)
SELECT ticker, day, state AS direction, ma5, ma20 FROM prev
WHERE state IS NOT NULL AND previous_state IS NOT NULL AND state <> previous_state"""
)

TOP_MOVERS_PER_DAY_SQL = (
    _latest_cte()
    + _RETURNS
    + """,
g AS (
  SELECT day, 'gain' AS direction,
         CAST(row_number() OVER (PARTITION BY day ORDER BY simple_return DESC, ticker ASC) AS INTEGER) AS rank,
         ticker, simple_return
  FROM returns2 WHERE simple_return IS NOT NULL
),
l AS (
  SELECT day, 'loss' AS direction,
         CAST(row_number() OVER (PARTITION BY day ORDER BY simple_return ASC, ticker ASC) AS INTEGER) AS rank,
         ticker, simple_return
  FROM returns2 WHERE simple_return IS NOT NULL
)
SELECT * FROM g WHERE rank <= 5 UNION ALL SELECT * FROM l WHERE rank <= 5"""
)

MAX_DRAWDOWN_SQL = (
    _latest_cte()
    + """,
p AS (
  SELECT ticker, day, close,
         max(close) OVER (PARTITION BY ticker ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM latest WHERE close > 0
),
d AS (SELECT *, close / peak - 1 AS dd FROM p),
m AS (SELECT ticker, min(dd) AS max_drawdown FROM d GROUP BY ticker),
t AS (SELECT d.ticker, m.max_drawdown, min(d.day) AS trough_day FROM d JOIN m USING (ticker)
      WHERE d.dd = m.max_drawdown GROUP BY d.ticker, m.max_drawdown),
tp AS (SELECT t.*, d.peak AS trough_peak FROM t JOIN d ON d.ticker = t.ticker AND d.day = t.trough_day)
SELECT tp.ticker, tp.max_drawdown, min(d.day) AS peak_day, tp.trough_day
FROM tp JOIN d ON d.ticker = tp.ticker AND d.day <= tp.trough_day AND d.close = tp.trough_peak
GROUP BY tp.ticker, tp.max_drawdown, tp.trough_day"""
)

MISSING_TRADING_DAYS_SQL = (
    _latest_cte()
    + """,
cal AS (SELECT DISTINCT day FROM latest),
spans AS (SELECT ticker, min(day) AS f, max(day) AS l FROM latest GROUP BY ticker)
SELECT s.ticker, c.day FROM spans s JOIN cal c ON c.day > s.f AND c.day < s.l
WHERE NOT EXISTS (SELECT 1 FROM latest x WHERE x.ticker = s.ticker AND x.day = c.day)"""
)

BACKFILL_PLAN_SQL = (
    _latest_cte()
    + """,
cal AS (SELECT DISTINCT day FROM latest),
spans AS (SELECT ticker, min(day) AS f, max(day) AS l FROM latest GROUP BY ticker),
m AS (SELECT max(CAST(strptime(data_ingestao, '%Y-%m-%d') AS DATE)) AS m FROM raw_bars),
holes AS (
  SELECT s.ticker, c.day FROM spans s JOIN cal c ON c.day > s.f AND c.day < s.l
  WHERE NOT EXISTS (SELECT 1 FROM latest x WHERE x.ticker = s.ticker AND x.day = c.day)
  UNION ALL SELECT ticker, day FROM latest WHERE close IS NULL
),
g AS (SELECT ticker, min(day) AS first_gap, max(day) AS last_gap, count(*) AS gap_days
      FROM holes, m WHERE day <= m.m GROUP BY ticker)
SELECT g.ticker, first_gap, last_gap, gap_days, min(n) || 'mo' AS period
FROM g, m, range(1, 1200) r(n) WHERE m.m - to_months(CAST(n AS INTEGER)) < first_gap GROUP BY ALL"""
)

CROSSOVER_BACKTEST_SQL = (
    _latest_cte()
    + """,
ma AS (
  SELECT ticker, day, close, lag(close) OVER w AS before,
         avg(close) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma5,
         avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma20
  FROM latest WHERE close > 0 AND close < 'inf'::DOUBLE WINDOW w AS (PARTITION BY ticker ORDER BY day)
),
h AS (SELECT *, coalesce(lag(ma5 - ma20 > 1e-9 * ma20) OVER (PARTITION BY ticker ORDER BY day), false) AS held FROM ma),
e AS (SELECT *, held AND NOT coalesce(lag(held) OVER (PARTITION BY ticker ORDER BY day), false) AS entry FROM h)
SELECT ticker, count(*) AS days, count(*) FILTER (WHERE held) AS days_held, count(*) FILTER (WHERE entry) AS entries,
       coalesce(product(close / before) FILTER (WHERE held), 1) AS strategy_growth,
       arg_max(close, day) / arg_min(close, day) AS hold_growth
FROM e GROUP BY ticker"""
)

BAR_VERSION_HISTORY_SQL = f"""
WITH {DECODED_SQL},
snap AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, day, ingest_date ORDER BY {_PICK_ORDER}) AS rn FROM decoded
),
seq AS (
  SELECT *, lag(ingest_date) OVER w AS earlier, lag(open) OVER w AS o, lag(high) OVER w AS h, lag(low) OVER w AS l,
         lag(close) OVER w AS c, lag(volume) OVER w AS v
  FROM (SELECT * FROM snap WHERE rn = 1) WINDOW w AS (PARTITION BY ticker, day ORDER BY ingest_date)
)
SELECT ticker, day, ingest_date AS valid_from,
       lead(ingest_date) OVER (PARTITION BY ticker, day ORDER BY ingest_date) AS valid_to, open, high, low, close, volume
FROM seq WHERE earlier IS NULL OR open IS DISTINCT FROM o OR high IS DISTINCT FROM h OR low IS DISTINCT FROM l
  OR close IS DISTINCT FROM c OR volume IS DISTINCT FROM v"""

VOLUME_SPIKES_SQL = (
    _latest_cte()
    + """,
b AS (
  SELECT ticker, day, volume,
         CASE WHEN count(volume) OVER w >= 10 THEN median(volume) OVER w END AS baseline
  FROM latest
  WINDOW w AS (PARTITION BY ticker ORDER BY day ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT ticker, day, volume, baseline, volume / baseline AS ratio FROM b
WHERE volume IS NOT NULL AND baseline > 0 AND volume > 3 * baseline"""
)

RESAMPLE_DAILY_BARS_SQL = (
    _latest_cte()
    + """,
tagged AS (
  SELECT '1wk' AS bar_period, ticker, CAST(date_trunc('week', day) AS DATE) AS label, * EXCLUDE (ticker) FROM latest
  UNION ALL
  SELECT '1mo', ticker, CAST(date_trunc('month', day) AS DATE), * EXCLUDE (ticker) FROM latest
  UNION ALL
  SELECT '3mo', ticker, CAST(date_trunc('quarter', day) AS DATE), * EXCLUDE (ticker) FROM latest
)
SELECT bar_period, ticker, label,
       first(open ORDER BY day) AS open, max(high) AS high, min(low) AS low,
       first(close ORDER BY day DESC) AS close, sum(volume) AS volume, CAST(count(*) AS INTEGER) AS days
FROM tagged GROUP BY bar_period, ticker, label"""
)
