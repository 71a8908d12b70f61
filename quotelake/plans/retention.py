"""Move superseded rows out of the raw zone, so that repeated months don't pile up.

Each download repeats bars that earlier ones hold already. Once both are old,
only the newer one answers questions about the past that anyone still asks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.dates import epoch_to_day
from quotelake.operators.bars import valid_day
from quotelake.plans.daily import _nan_null
from quotelake.plans.lake import stored_to_zone_rows
from quotelake.sources.tables import read_table
from quotelake.sources.zones import RAW_COLUMNS, read_raw_zone, write_raw_zone
from quotelake.workspace import kept, new_run_dir

#: Days before the newest ingest date from which on every stored row stays.
KEEP_DAYS = 90


def archive_superseded(spark: SparkSession, zone: str, archive: str, keep_days: int = KEEP_DAYS) -> list[dt.date]:
    """Move rows of ``zone`` that a newer old snapshot repeats to ``archive``.

    A snapshot is old if its ingest date lies more than ``keep_days`` before
    the newest. Its row moves if another old snapshot with a later ingest date
    has the same symbol and day, so bars as of any later date stay as they
    are. Rows without a valid day stay. Returns the ingest dates that lost rows;
    no other date is written.

    Rows reach the archive before they leave the zone. After an interruption,
    run it again: rows that are in both places replace their archived copies.
    """
    write_raw_zone(read_raw_zone(spark, zone).limit(0), archive)  # creates the archive, changes nothing in it
    stored = read_raw_zone(spark, zone).withColumn("day", epoch_to_day("date"))
    newest_date = stored.agg(F.max("data_ingestao")).first()[0]
    if newest_date is None:
        return []
    old = stored.where(F.col("data_ingestao") < newest_date - dt.timedelta(days=keep_days))
    newest = old.where(valid_day()).groupBy("ticker", "day").agg(F.max("data_ingestao").alias("newest"))
    repeated = old.join(newest, ["ticker", "day"]).where("data_ingestao < newest")
    dates = sorted(r[0] for r in repeated.select("data_ingestao").distinct().collect())
    if not dates:
        return []

    # Kept, as the zone's folders are rewritten from these rows.
    moves = F.coalesce(F.col("data_ingestao") < F.col("newest"), F.lit(False))
    rows = kept(old.where(F.col("data_ingestao").isin(dates)).join(newest, ["ticker", "day"], "left").withColumn("moves", moves), "retention")
    moved, staying = rows.where("moves"), rows.where("NOT moves")
    archived = read_raw_zone(spark, archive).where(F.col("data_ingestao").isin(dates))
    earlier = archived.join(moved.select("data_ingestao", "ticker", "date").distinct(), ["data_ingestao", "ticker", "date"], "left_anti")
    write_raw_zone(kept(earlier.select(*RAW_COLUMNS).union(moved.select(*RAW_COLUMNS)), "retention"), archive)

    write_raw_zone(staying, zone)
    left = {r[0] for r in staying.select("data_ingestao").distinct().collect()}
    for date in dates:
        if date not in left:  # a write without rows of a date leaves its folder alone
            staying.limit(0).select(*(c for c in RAW_COLUMNS if c != "data_ingestao")).write.mode("overwrite").parquet(f"{zone}/data_ingestao={date}")
    return dates


def raw_zone_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored row after a run of the retention, and whether it now lies in the archive."""
    root = new_run_dir(spark, "retained_raw")
    zone, archive = f"{root}/zone", f"{root}/archive"
    write_raw_zone(stored_to_zone_rows(read_table(spark, base_dir, "raw_bars"), nan_as_null=True), zone)
    archive_superseded(spark, zone, archive)
    return read_raw_zone(spark, zone).withColumn("archived", F.lit(False)).union(read_raw_zone(spark, archive).withColumn("archived", F.lit(True)))


RAW_ZONE_RETENTION_SQL = f"""
WITH stored AS (
  SELECT ticker, date, {_nan_null('open')}, {_nan_null('high')}, {_nan_null('low')}, {_nan_null('close')}, {_nan_null('volume')},
         CAST(strptime(data_ingestao, '%Y-%m-%d') AS DATE) AS data_ingestao
  FROM raw_bars
),
newest AS (
  SELECT ticker, floor(date / 86400) AS day, max(data_ingestao) AS newest FROM stored
  WHERE date >= 0 AND data_ingestao < (SELECT max(data_ingestao) FROM stored) - {KEEP_DAYS} GROUP BY ALL
)
SELECT s.*, coalesce(s.data_ingestao < n.newest, false) AS archived
FROM stored s LEFT JOIN newest n ON n.ticker = s.ticker AND n.day = floor(s.date / 86400)"""
