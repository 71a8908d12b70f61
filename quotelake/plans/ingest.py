"""Ingest: replay the request log into a raw zone, then refine and publish.

Replaying requests one at a time would be a driver loop over data. Because
a later request replaces a whole ingest date, the stored zone equals, per
ingest date, the snapshot of the last valid request with rows. So the replay
is set-based: build every request's snapshot in one job, pick each date's
winner with one aggregate, and write all winners in one dynamic-overwrite
write that replaces exactly the dates written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.dates import day_to_epoch
from quotelake.operators import conform, requests
from quotelake.plans import feeds as _feeds
from quotelake.plans.refine import REFINE_RAW_ZONE_SQL as _REFINE_SQL
from quotelake.plans.refine import refine_zone
from quotelake.schemas import MEASURES, REFINED_COLUMNS
from quotelake.sources.catalog import publish_table
from quotelake.sources.tables import read_table
from quotelake.sources.zones import RAW_COLUMNS, read_raw_zone, write_raw_zone
from quotelake.workspace import kept, new_run_dir

BAR_COLUMNS = ["download_id", "ticker", "date", *MEASURES]


def roll_to_days(sub_daily: DataFrame) -> DataFrame:
    """Sub-daily bars (download_id, ticker, bar_start, measures) to daily bars.

    Exact repeats count once; open is the earliest bar's, close the latest's.
    """
    distinct = sub_daily.distinct()
    return distinct.groupBy("download_id", "ticker", F.to_date("bar_start").alias("date")).agg(
        F.min_by("open", "bar_start").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "bar_start").alias("close"),
        F.sum("volume").alias("volume"),
    )


def download_bars(reqs: DataFrame, flat: DataFrame, wide: DataFrame, intraday: DataFrame) -> DataFrame:
    """Tidy daily bars of every download, kept to its request's own symbols."""
    symbols = requests.normalize_symbols(reqs)
    first = symbols.where(F.col("position") == 1).select("request_id", "ticker")
    flat_tidy = conform.conform_flat(flat, first)
    flat_daily = flat_tidy.where(F.col("bar_start").isNull()).select(*BAR_COLUMNS)
    sub_daily = intraday.select(
        "download_id",
        "ticker",
        F.col("Datetime").alias("bar_start"),
        F.col("Open").alias("open"),
        F.col("High").alias("high"),
        F.col("Low").alias("low"),
        F.col("Close").alias("close"),
        F.col("Volume").cast("double").alias("volume"),
    ).unionByName(flat_tidy.where(F.col("bar_start").isNotNull()).select("download_id", "ticker", "bar_start", *MEASURES))
    daily = requests.select_requested(flat_daily.unionByName(conform.unpivot_wide(wide).select(*BAR_COLUMNS)), symbols)
    # Unwanted symbols go before the roll-up.
    rolled = roll_to_days(requests.select_requested(sub_daily, symbols))
    return daily.select(*BAR_COLUMNS).unionByName(rolled.select(*BAR_COLUMNS))


def request_snapshots(reqs: DataFrame, flat: DataFrame, wide: DataFrame, intraday: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rows to store, one outcome row per request, symbols each download held).

    Outcomes: rejected (failed validation), no_data (empty snapshot),
    replaced (a later request stored the same ingest date) or stored. The
    snapshots are built once and kept, as stored rows and outcomes need them.
    """
    validated = requests.validate_requests(reqs).join(reqs.select("request_id", "requested_at"), "request_id")
    ok = validated.where(F.col("status") == "ok").select("request_id", "resolved_ingest_date", "requested_at")
    valid = reqs.join(ok, "request_id", "left_semi")
    bars = download_bars(valid, flat, wide, intraday)
    rows = kept(bars.join(ok.withColumnRenamed("request_id", "download_id"), "download_id"), "snapshots")
    counts = rows.groupBy("download_id").agg(F.count(F.lit(1)).alias("snapshot_rows"))
    order = F.struct("requested_at", "request_id")
    winners = (
        ok.join(counts.withColumnRenamed("download_id", "request_id"), "request_id")
        .groupBy("resolved_ingest_date")
        .agg(F.max_by("request_id", order).alias("request_id"))
        .withColumn("winner", F.lit(True))
    )
    outcomes = (
        validated.join(counts.withColumnRenamed("download_id", "request_id"), "request_id", "left")
        .select(
            "request_id",
            "status",
            "resolved_ingest_date",
            F.when(F.col("status") == "ok", F.coalesce("snapshot_rows", F.lit(0))).otherwise(0).cast("long").alias("snapshot_rows"),
        )
        .join(winners.select("request_id", "winner"), "request_id", "left")
        .withColumn(
            "outcome",
            F.when(F.col("status") != "ok", "rejected")
            .when(F.col("snapshot_rows") == 0, "no_data")
            .when(F.col("winner").isNull(), "replaced")
            .otherwise("stored"),
        )
        .drop("winner")
    )
    stored = rows.join(winners.select(F.col("request_id").alias("download_id")), "download_id", "left_semi").select(
        "ticker",
        day_to_epoch("date").alias("date"),
        *MEASURES,
        F.col("resolved_ingest_date").alias("data_ingestao"),
    )
    present = rows.select(F.col("download_id").alias("request_id"), "ticker").distinct()
    return stored, outcomes, present


def _inputs(spark: SparkSession, base_dir: str):
    return tuple(read_table(spark, base_dir, t) for t in ("ingest_requests", "flat_quotes", "wide_quotes", "intraday_bars"))


def ingest_requests_into(spark: SparkSession, base_dir: str, raw_zone: str, reports: str) -> DataFrame:
    """Replay the request log of ``base_dir`` into ``raw_zone``.

    Writes reports next to it: rejected requests, requested symbols missing
    from their downloads, and the outcome and stored row count per request.
    Returns the outcomes.
    """
    reqs, *downloads = _inputs(spark, base_dir)
    stored, outcomes, present = request_snapshots(reqs, *downloads)
    write_raw_zone(stored.select(*RAW_COLUMNS), raw_zone)
    outcomes.write.mode("overwrite").parquet(f"{reports}/outcomes")
    written = spark.read.schema(outcomes.schema).parquet(f"{reports}/outcomes")
    written.where(F.col("status") != "ok").write.mode("overwrite").parquet(f"{reports}/rejected")
    missing = requests.symbols_not_held(requests.validate_requests(reqs), requests.normalize_symbols(reqs), present)
    missing.write.mode("overwrite").parquet(f"{reports}/missing_symbols")
    return written


def ingest_all_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw zone after replaying every request, read back."""
    run = new_run_dir(spark, "ingest")
    ingest_requests_into(spark, base_dir, f"{run}/raw", f"{run}/reports")
    return read_raw_zone(spark, f"{run}/raw")


def ingest_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What ingest did with every request."""
    reqs, flat, wide, intraday = _inputs(spark, base_dir)
    return request_snapshots(reqs, flat, wide, intraday)[1]


def ingest_refine_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay requests into a raw zone, refine it, publish it, answer SQL on it."""
    run = new_run_dir(spark, "chain")
    ingest_requests_into(spark, base_dir, f"{run}/raw", f"{run}/reports")
    raw = read_raw_zone(spark, f"{run}/raw")
    refine_zone(raw, f"{run}/refined")
    table = publish_table(spark, f"chain_{run.rsplit('/', 1)[-1]}", f"{run}/refined")
    return spark.sql(f"SELECT {', '.join(REFINED_COLUMNS)} FROM {table}")


_SNAPSHOT_SQL = (
    _feeds._VALIDATED_CTE
    + ",\n"
    + _feeds._WIDE_CTE
    + f""",
flat_t AS (
  SELECT f.download_id, s.ticker,
         coalesce(try_strptime(substr(f.date, 1, 10), '%Y-%m-%d'),
                  try_strptime(substr(f.datetime, 1, 10), '%Y-%m-%d'))::DATE AS date,
         try_strptime(substr(f.datetime, 1, 19), '%Y-%m-%d %H:%M:%S') AS bar_start,
         {_feeds._NUMBER.format(c='f.open')} AS open, {_feeds._NUMBER.format(c='f.high')} AS high,
         {_feeds._NUMBER.format(c='f.low')} AS low, {_feeds._NUMBER.format(c='f.close')} AS close,
         {_feeds._NUMBER.format(c='f.volume')} AS volume
  FROM flat_quotes f LEFT JOIN symbols s ON s.request_id = f.download_id AND s.position = 1
),
sub AS (
  SELECT DISTINCT * FROM (
    SELECT download_id, ticker, Datetime AS bar_start, Open AS open, High AS high, Low AS low, Close AS close,
           CAST(Volume AS DOUBLE) AS volume FROM intraday_bars
    UNION ALL
    SELECT download_id, ticker, bar_start, open, high, low, close, volume FROM flat_t WHERE bar_start IS NOT NULL)
),
rolled AS (
  SELECT download_id, ticker, CAST(bar_start AS DATE) AS date, first(open ORDER BY bar_start) AS open,
         max(high) AS high, min(low) AS low, first(close ORDER BY bar_start DESC) AS close, sum(volume) AS volume
  FROM sub GROUP BY ALL
),
bars AS (
  SELECT download_id, ticker, date, open, high, low, close, volume FROM flat_t WHERE bar_start IS NULL
  UNION ALL SELECT download_id, ticker, date, open, high, low, close, volume FROM rolled
  UNION ALL SELECT download_id, ticker, date, open, high, low, close, volume FROM wide
),
snap AS (
  SELECT b.*, v.resolved_ingest_date FROM bars b JOIN validated v ON v.request_id = b.download_id
  WHERE v.status = 'ok'
    AND EXISTS (SELECT 1 FROM symbols s WHERE s.request_id = b.download_id AND s.ticker = b.ticker)
),
snap_counts AS (SELECT download_id, count(*) AS n FROM snap GROUP BY download_id),
winners AS (
  SELECT request_id, resolved_ingest_date FROM (
    SELECT v.request_id, v.resolved_ingest_date,
           row_number() OVER (PARTITION BY v.resolved_ingest_date ORDER BY v.requested_at DESC, v.request_id DESC) AS rn
    FROM validated v JOIN snap_counts c ON c.download_id = v.request_id WHERE v.status = 'ok') WHERE rn = 1
)"""
)

INGEST_ALL_REQUESTS_SQL = (
    _SNAPSHOT_SQL
    + """
SELECT ticker, CAST((date - DATE '1970-01-01') AS BIGINT) * 86400 AS date, open, high, low, close, volume,
       resolved_ingest_date AS data_ingestao
FROM snap WHERE download_id IN (SELECT request_id FROM winners)"""
)

INGEST_OUTCOMES_SQL = (
    _SNAPSHOT_SQL
    + """
SELECT v.request_id, v.status, v.resolved_ingest_date,
       CASE WHEN v.status = 'ok' THEN coalesce(c.n, 0) ELSE 0 END AS snapshot_rows,
       CASE WHEN v.status <> 'ok' THEN 'rejected' WHEN coalesce(c.n, 0) = 0 THEN 'no_data'
            WHEN v.request_id NOT IN (SELECT request_id FROM winners) THEN 'replaced' ELSE 'stored' END AS outcome
FROM validated v LEFT JOIN snap_counts c ON c.download_id = v.request_id"""
)

INGEST_REFINE_PUBLISH_SQL = (
    _REFINE_SQL.replace("WITH bars AS (", "WITH refine_rows AS (")
    .replace("  FROM bars\n)", "  FROM refine_rows\n)")
    .replace("FROM raw_bars", "FROM stored_raw")
).replace(
    "CAST(strptime(data_ingestao, '%Y-%m-%d') AS DATE) AS data_ingestao", "data_ingestao"
)
INGEST_REFINE_PUBLISH_SQL = INGEST_ALL_REQUESTS_SQL.replace(
    "\nSELECT ticker, CAST((date", ",\nstored_raw AS (SELECT ticker, CAST((date", 1
).rstrip() + ")," + INGEST_REFINE_PUBLISH_SQL.strip()[len("WITH"):]
