"""Jobs that audit the raw zone: defects, quarantine, duplicates, snapshots.

The SQL constants state each report in DuckDB SQL over a view named
``raw_bars``; tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import quality
from quotelake.operators.bars import latest_bars
from quotelake.sources.tables import read_table
from quotelake.workspace import new_run_dir


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_bars")


def raw_zone_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Defect counts of every stored snapshot."""
    return quality.quality_report(_raw(spark, base_dir))


def quarantine_invalid_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split raw rows into clean and quarantined tables; return both read back."""
    out = new_run_dir(spark, "quarantine")
    rows = quality.quarantine(_raw(spark, base_dir)).hint("rebalance", "ingest_date")
    clean = F.col("reason").isNull()
    rows.where(clean).drop("reason").write.mode("overwrite").partitionBy("ingest_date").parquet(f"{out}/curated")
    rows.where(~clean).write.mode("overwrite").partitionBy("ingest_date").parquet(f"{out}/quarantined")
    curated = spark.read.schema(rows.drop("reason").schema).parquet(f"{out}/curated").withColumn(
        "reason", F.lit(None).cast("string")
    )
    held = spark.read.schema(rows.schema).parquet(f"{out}/quarantined")
    return curated.unionByName(held).select(*rows.columns)


def duplicate_raw_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows stored more than once, with their copy counts."""
    return quality.duplicate_rows(_raw(spark, base_dir))


def ticker_case_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols stored under spellings differing only in case or edge spaces."""
    return quality.case_conflicts(_raw(spark, base_dir))


def ticker_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """History span and load count of every stored symbol."""
    return quality.ticker_profile(_raw(spark, base_dir))


def stale_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols whose newest snapshot is more than ten weekdays behind."""
    return quality.stale_symbols(_raw(spark, base_dir))


def snapshot_symbol_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols each snapshot added or dropped against the previous one."""
    return quality.snapshot_symbol_changes(_raw(spark, base_dir))


def snapshot_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars that changed between consecutive snapshots."""
    return quality.snapshot_revisions(_raw(spark, base_dir))


def snapshot_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot: bars added, revised or repeated against earlier ones."""
    return quality.snapshot_change_summary(_raw(spark, base_dir))


def approx_distinct_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct symbols per ingest date and over the whole zone."""
    return quality.approx_distinct_tickers(_raw(spark, base_dir))


def approx_volume_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily volume per symbol."""
    return quality.approx_volume_quantiles(latest_bars(_raw(spark, base_dir)))


_NAN_FREE = """
clean AS (
  SELECT ticker, date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         data_ingestao,
         CAST(strptime(data_ingestao, '%Y-%m-%d') AS DATE) AS ingest_date
  FROM raw_bars
)"""

_BAD_RANGE = """(open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND (high < low OR close > high OR close < low OR open <= 0 OR high <= 0 OR low <= 0 OR close <= 0))"""

RAW_ZONE_QUALITY_REPORT_SQL = f"""
WITH {_NAN_FREE},
d AS (SELECT ingest_date, count(*) AS n FROM (SELECT DISTINCT * FROM clean) GROUP BY ingest_date)
SELECT c.ingest_date, count(*) AS rows,
       count(*) FILTER (WHERE date < 0) AS missing_date,
       count(*) FILTER (WHERE close IS NULL) AS null_close,
       count(*) FILTER (WHERE open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL AND volume IS NULL) AS empty_bar,
       count(*) FILTER (WHERE {_BAD_RANGE}) AS bad_range,
       count(*) - any_value(d.n) AS repeats,
       count(*) FILTER (WHERE length(data_ingestao) <> 10) AS unpadded,
       count(*) FILTER (WHERE ticker <> upper(ticker)) AS lower_case
FROM clean c JOIN d ON c.ingest_date = d.ingest_date GROUP BY c.ingest_date"""

QUARANTINE_INVALID_BARS_SQL = f"""
WITH {_NAN_FREE}
SELECT ticker, date, open, high, low, close, volume, data_ingestao,
       DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER) AS day, ingest_date,
       CASE WHEN date < 0 THEN 'missing_date' WHEN close IS NULL THEN 'missing_close'
            WHEN {_BAD_RANGE} THEN 'bad_range' END AS reason
FROM clean"""

DUPLICATE_RAW_ROWS_SQL = """
SELECT ticker, date, open, high, low, close, volume, data_ingestao, count(*) AS copies
FROM raw_bars GROUP BY ALL HAVING count(*) >= 2"""

TICKER_CASE_CONFLICTS_SQL = r"""
WITH t AS (SELECT ticker, count(*) AS rows, upper(regexp_replace(ticker, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS canonical
           FROM raw_bars GROUP BY ticker)
SELECT canonical, ticker, rows FROM t
WHERE canonical IN (SELECT canonical FROM t GROUP BY canonical HAVING count(*) >= 2)"""

TICKER_PROFILE_SQL = """
WITH d AS (SELECT ticker, CAST(strptime(data_ingestao, '%Y-%m-%d') AS DATE) AS ingest_date,
                  CASE WHEN date >= 0 THEN DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER) END AS day
           FROM raw_bars)
SELECT ticker, count(*) AS rows, count(DISTINCT ingest_date) AS snapshots, min(day) AS first_day,
       max(day) AS last_day, count(DISTINCT day) AS trading_days
FROM d GROUP BY ticker"""

STALE_SYMBOLS_SQL = """
WITH d AS (SELECT ticker, max(CAST(strptime(data_ingestao, '%Y-%m-%d') AS DATE)) AS last_ingest_date
           FROM raw_bars GROUP BY ticker),
m AS (SELECT max(last_ingest_date) AS m FROM d),
l AS (SELECT d.ticker, d.last_ingest_date,
             CAST((SELECT count(*) FROM range(d.last_ingest_date + 1, m.m + 1, INTERVAL 1 DAY) r(x)
                   WHERE dayofweek(x) BETWEEN 1 AND 5) AS INTEGER) AS lag_weekdays
      FROM d, m)
SELECT * FROM l WHERE lag_weekdays > 10"""

_SNAPSHOTS = """
p AS (SELECT DISTINCT CAST(strptime(data_ingestao, '%Y-%m-%d') AS DATE) AS ingest_date, ticker FROM raw_bars),
dates AS (SELECT ingest_date, lag(ingest_date) OVER (ORDER BY ingest_date) AS previous_ingest_date
          FROM (SELECT DISTINCT ingest_date FROM p))"""

SNAPSHOT_SYMBOL_CHANGES_SQL = f"""
WITH {_SNAPSHOTS}
SELECT d.ingest_date, d.previous_ingest_date, p.ticker, 'added' AS change
FROM dates d JOIN p ON p.ingest_date = d.ingest_date
WHERE d.previous_ingest_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM p q WHERE q.ingest_date = d.previous_ingest_date AND q.ticker = p.ticker)
UNION ALL
SELECT d.ingest_date, d.previous_ingest_date, p.ticker, 'dropped'
FROM dates d JOIN p ON p.ingest_date = d.previous_ingest_date
WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.ingest_date = d.ingest_date AND q.ticker = p.ticker)"""

_COLLAPSED = """
dec AS (
  SELECT ticker, DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER) AS day,
         CAST(strptime(data_ingestao, '%Y-%m-%d') AS DATE) AS ingest_date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM raw_bars WHERE date >= 0
),
snap AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, day, ingest_date ORDER BY close ASC NULLS LAST,
           volume ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST) AS rn
    FROM dec) WHERE rn = 1
),
seq AS (
  SELECT ticker, day, ingest_date, close, volume,
         lag(ingest_date) OVER w AS prev_ingest_date, lag(close) OVER w AS prev_close, lag(volume) OVER w AS prev_volume
  FROM snap WINDOW w AS (PARTITION BY ticker, day ORDER BY ingest_date)
)"""

SNAPSHOT_REVISIONS_SQL = f"""
WITH {_COLLAPSED}
SELECT ticker, day, prev_ingest_date, ingest_date, prev_close, close, prev_volume, volume FROM seq
WHERE prev_ingest_date IS NOT NULL AND (close IS DISTINCT FROM prev_close OR volume IS DISTINCT FROM prev_volume)"""

SNAPSHOT_CHANGE_SUMMARY_SQL = f"""
WITH {_COLLAPSED},
k AS (
  SELECT ingest_date,
         count(*) FILTER (WHERE prev_ingest_date IS NULL) AS new_bars,
         count(*) FILTER (WHERE prev_ingest_date IS NOT NULL AND (close IS DISTINCT FROM prev_close
                          OR volume IS DISTINCT FROM prev_volume)) AS revised_bars,
         count(*) FILTER (WHERE prev_ingest_date IS NOT NULL AND NOT (close IS DISTINCT FROM prev_close
                          OR volume IS DISTINCT FROM prev_volume)) AS unchanged_bars
  FROM seq GROUP BY ingest_date
),
c AS (SELECT CAST(strptime(data_ingestao, '%Y-%m-%d') AS DATE) AS ingest_date, count(*) AS rows,
             count(DISTINCT ticker) AS tickers FROM raw_bars GROUP BY 1)
SELECT c.ingest_date, c.rows, c.tickers, coalesce(k.new_bars, 0) AS new_bars,
       coalesce(k.revised_bars, 0) AS revised_bars, coalesce(k.unchanged_bars, 0) AS unchanged_bars
FROM c LEFT JOIN k ON c.ingest_date = k.ingest_date"""

APPROX_DISTINCT_TICKERS_SQL = """
SELECT CAST(strptime(data_ingestao, '%Y-%m-%d') AS DATE) AS ingest_date, CAST(count(DISTINCT ticker) AS DOUBLE)
FROM raw_bars GROUP BY 1
UNION ALL SELECT NULL, CAST(count(DISTINCT ticker) AS DOUBLE) FROM raw_bars"""
