"""Jobs over ingest requests and provider feeds.

The SQL constants state each report in DuckDB SQL over views named after the
input tables; tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.dates import day_to_epoch, epoch_to_day, truncate_to_day
from quotelake.operators import conform, requests
from quotelake.sources.tables import read_table
from quotelake.workspace import new_run_dir


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ingest_requests")


def normalize_request_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's typed symbols as a clean, ordered list of rows."""
    return requests.normalize_symbols(_requests(spark, base_dir))


def validate_ingest_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decide per request whether it can be ingested; store rejects apart.

    Accepted and rejected requests are written to separate tables of one run
    folder; the returned rows are both read back.
    """
    out = new_run_dir(spark, "validated_requests")
    validated = requests.validate_requests(_requests(spark, base_dir))
    ok = F.col("status") == "ok"
    validated.where(ok).write.mode("overwrite").parquet(f"{out}/accepted")
    validated.where(~ok).write.mode("overwrite").parquet(f"{out}/rejected")
    return spark.read.schema(validated.schema).parquet(f"{out}/accepted", f"{out}/rejected")


def _wide_tidy(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform.unpivot_wide(read_table(spark, base_dir, "wide_quotes"))


def missing_symbols_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested symbols that a valid request's download does not hold."""
    reqs = _requests(spark, base_dir)
    return requests.missing_symbols(
        requests.validate_requests(reqs),
        requests.normalize_symbols(reqs),
        read_table(spark, base_dir, "flat_quotes"),
        _wide_tidy(spark, base_dir),
        read_table(spark, base_dir, "intraday_bars"),
    )


def select_requested_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intraday bars whose symbol their request asked for, exact match."""
    symbols = requests.normalize_symbols(_requests(spark, base_dir))
    return requests.select_requested(read_table(spark, base_dir, "intraday_bars"), symbols)


def unpivot_wide_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide downloads as tidy bars: one row per download, symbol and day."""
    return _wide_tidy(spark, base_dir)


def _first_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    symbols = requests.normalize_symbols(_requests(spark, base_dir))
    return symbols.where(F.col("position") == 1).select("request_id", "ticker")


def conform_flat_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single-symbol text downloads as typed tidy bars with their symbol."""
    return conform.conform_flat(read_table(spark, base_dir, "flat_quotes"), _first_symbols(spark, base_dir))


def coerce_numeric_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct measure text, its count and its strict numeric value."""
    return conform.numeric_texts(read_table(spark, base_dir, "flat_quotes"))


def truncate_to_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct provider date text and its written day; junk fails."""
    flat = read_table(spark, base_dir, "flat_quotes")
    texts = flat.select(F.explode(F.array("date", "datetime")).alias("text")).where(F.col("text").isNotNull()).distinct()
    return texts.select("text", truncate_to_day("text").alias("day"))


def date_epoch_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored epoch dates decoded to days and encoded back, zone-free."""
    dates = read_table(spark, base_dir, "raw_bars").select("date").distinct()
    return dates.select("date", epoch_to_day("date").alias("day")).withColumn("seconds", day_to_epoch("day"))


def union_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three provider shapes as one tidy bar set, every row kept."""
    return conform.union_feeds(
        conform_flat_quotes(spark, base_dir), _wide_tidy(spark, base_dir), read_table(spark, base_dir, "intraday_bars")
    )


def request_outcomes_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per UTC day, channel and validation outcome."""
    return requests.request_outcomes_daily(_requests(spark, base_dir))


def symbol_request_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each symbol is requested, validly, and when last."""
    return requests.symbol_request_counts(_requests(spark, base_dir))


def snapshot_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ingest date, the share of requested symbols that the stored snapshot holds."""
    return requests.snapshot_coverage(_requests(spark, base_dir), read_table(spark, base_dir, "raw_bars"))


def frequent_symbols_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols named in at least one percent of requests."""
    return requests.frequent_symbols_approx(_requests(spark, base_dir))


_SYMBOLS_CTE = r"""
WITH pieces AS (
  SELECT request_id, unnest(x) AS piece, generate_subscripts(x, 1) AS i
  FROM (SELECT request_id,
               CASE WHEN tickers IS NOT NULL THEN string_split(tickers, ',') ELSE ticker_list END AS x
        FROM ingest_requests)
),
cleaned AS (
  SELECT request_id, regexp_replace(piece, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS ticker, i FROM pieces
),
firsts AS (
  SELECT request_id, ticker, min(i) AS i FROM cleaned WHERE ticker IS NOT NULL AND ticker <> ''
  GROUP BY request_id, ticker
),
symbols AS (
  SELECT request_id, ticker, CAST(row_number() OVER (PARTITION BY request_id ORDER BY i) AS INTEGER) AS position
  FROM firsts
)"""

NORMALIZE_REQUEST_SYMBOLS_SQL = _SYMBOLS_CTE + "\nSELECT * FROM symbols"

_VALIDATED_CTE = (
    _SYMBOLS_CTE
    + r""",
counts AS (SELECT request_id, count(*) AS n FROM symbols GROUP BY request_id),
checked AS (
  SELECT r.request_id, r.requested_at, r.source,
         CAST(coalesce(c.n, 0) AS INTEGER) AS n_symbols,
         CASE WHEN regexp_full_match(r.ingest_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(r.ingest_date, '%Y-%m-%d') AS DATE) END AS parsed,
         r.ingest_date, r.period, r.interval
  FROM ingest_requests r LEFT JOIN counts c ON r.request_id = c.request_id
),
validated AS (
  SELECT request_id, requested_at, source,
         CASE WHEN n_symbols = 0 THEN 'no_symbols'
              WHEN ingest_date IS NOT NULL AND parsed IS NULL THEN 'bad_date'
              WHEN period IS NOT NULL AND NOT regexp_full_match(period, '([1-9][0-9]*(d|mo|y)|ytd|max)') THEN 'bad_period'
              WHEN interval IS NOT NULL AND NOT regexp_full_match(interval, '([1-9][0-9]*[mh]|1d|1wk|1mo|3mo)') THEN 'bad_interval'
              ELSE 'ok' END AS status,
         CASE WHEN ingest_date IS NULL THEN CAST(timezone('UTC', requested_at) AS DATE) ELSE parsed END
           AS resolved_ingest_date,
         coalesce(period, '1mo') AS period, coalesce(interval, '1d') AS interval, n_symbols
  FROM checked
)"""
)

VALIDATE_INGEST_REQUESTS_SQL = (
    _VALIDATED_CTE
    + "\nSELECT request_id, status, resolved_ingest_date, period, interval, n_symbols FROM validated"
)

REQUEST_OUTCOMES_DAILY_SQL = (
    _VALIDATED_CTE
    + """
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS request_day, source, status, count(*) AS requests
FROM validated GROUP BY ALL"""
)

SYMBOL_REQUEST_COUNTS_SQL = (
    _VALIDATED_CTE
    + """
SELECT s.ticker, count(*) AS requests, count(*) FILTER (WHERE v.status = 'ok') AS valid_requests,
       max(v.requested_at) AS last_requested_at
FROM symbols s JOIN validated v ON s.request_id = v.request_id GROUP BY s.ticker"""
)

SNAPSHOT_COVERAGE_SQL = (
    _VALIDATED_CTE
    + """,
asked AS (SELECT DISTINCT v.resolved_ingest_date AS ingest_date, s.ticker
          FROM validated v JOIN symbols s ON s.request_id = v.request_id WHERE v.status = 'ok'),
stored AS (SELECT DISTINCT CAST(strptime(data_ingestao, '%Y-%m-%d') AS DATE) AS ingest_date, ticker FROM raw_bars)
SELECT a.ingest_date, count(*) AS requested_symbols, count(s.ticker) AS stored_symbols, count(s.ticker) / count(*) AS coverage
FROM asked a LEFT JOIN stored s ON s.ingest_date = a.ingest_date AND s.ticker = a.ticker GROUP BY a.ingest_date"""
)

SELECT_REQUESTED_SYMBOLS_SQL = (
    _SYMBOLS_CTE
    + """
SELECT b.* FROM intraday_bars b
WHERE EXISTS (SELECT 1 FROM symbols s WHERE s.request_id = b.download_id AND s.ticker = b.ticker)"""
)

_WIDE_CTE = "wide AS (" + " UNION ALL ".join(
    f"SELECT download_id, '{sym}' AS ticker, CAST(date AS DATE) AS date, {col}.open AS open, {col}.high AS high, "
    f"{col}.low AS low, {col}.close AS close, {col}.volume AS volume FROM wide_quotes WHERE {col} IS NOT NULL"
    for col, sym in [
        ("qavr3_sa", "QAVR3.SA"),
        ("tixb4_sa", "TIXB4.SA"),
        ("zemo3_sa", "ZEMO3.SA"),
        ("vuka11_sa", "VUKA11.SA"),
        ("jopt3_sa", "JOPT3.SA"),
        ("wrxe6_sa", "WRXE6.SA"),
        ("iqbx", "^IQBX"),
        ("qzybrl_x", "QZYBRL=X"),
    ]
) + ")"

UNPIVOT_WIDE_QUOTES_SQL = "WITH " + _WIDE_CTE + "\nSELECT * FROM wide"

MISSING_SYMBOLS_REPORT_SQL = (
    _VALIDATED_CTE
    + ",\n"
    + _WIDE_CTE
    + """,
present AS (
  SELECT download_id, ticker FROM intraday_bars
  UNION SELECT download_id, ticker FROM wide
  UNION SELECT s.request_id, s.ticker FROM symbols s
        WHERE s.position = 1 AND EXISTS (SELECT 1 FROM flat_quotes f WHERE f.download_id = s.request_id)
)
SELECT s.request_id, s.ticker FROM symbols s JOIN validated v ON s.request_id = v.request_id
WHERE v.status = 'ok'
  AND NOT EXISTS (SELECT 1 FROM present p WHERE p.download_id = s.request_id AND p.ticker = s.ticker)"""
)

_NUMBER = r"""CASE
  WHEN regexp_full_match(regexp_replace({c}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    THEN CAST(regexp_replace({c}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS DOUBLE)
  WHEN regexp_full_match(regexp_replace({c}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '(?i)[+-]?inf(inity)?')
    THEN CASE WHEN starts_with(regexp_replace({c}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '-') THEN -'inf'::DOUBLE
              ELSE 'inf'::DOUBLE END
END"""

COERCE_NUMERIC_TEXT_SQL = f"""
WITH texts AS (
  SELECT open AS text FROM flat_quotes UNION ALL SELECT high FROM flat_quotes UNION ALL
  SELECT low FROM flat_quotes UNION ALL SELECT close FROM flat_quotes UNION ALL SELECT volume FROM flat_quotes
)
SELECT text, {_NUMBER.format(c='text')} AS value, count(*) AS occurrences
FROM texts WHERE text IS NOT NULL GROUP BY text"""

CONFORM_FLAT_QUOTES_SQL = (
    _SYMBOLS_CTE
    + f"""
SELECT f.download_id, s.ticker,
       coalesce(try_strptime(substr(f.date, 1, 10), '%Y-%m-%d'), try_strptime(substr(f.datetime, 1, 10), '%Y-%m-%d'))::DATE AS date,
       try_strptime(substr(f.datetime, 1, 19), '%Y-%m-%d %H:%M:%S') AS bar_start,
       {_NUMBER.format(c='f.open')} AS open, {_NUMBER.format(c='f.high')} AS high,
       {_NUMBER.format(c='f.low')} AS low, {_NUMBER.format(c='f.close')} AS close,
       {_NUMBER.format(c='f.volume')} AS volume
FROM flat_quotes f LEFT JOIN symbols s ON s.request_id = f.download_id AND s.position = 1"""
)

DATE_EPOCH_ROUNDTRIP_SQL = """
SELECT date, DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER) AS day,
       CAST(floor(date / 86400) AS BIGINT) * 86400 AS seconds
FROM (SELECT DISTINCT date FROM raw_bars)"""

TRUNCATE_TO_DAY_SQL = """
SELECT text, CAST(strptime(substr(text, 1, 10), '%Y-%m-%d') AS DATE) AS day
FROM (SELECT date AS text FROM flat_quotes UNION SELECT datetime FROM flat_quotes) WHERE text IS NOT NULL"""
