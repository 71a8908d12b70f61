"""Load a past period again, and correct every table that follows the raw zone.

A rerun builds the period's snapshots anew from the request log. Comparing them
with the stored ones gives one record of what changed: the ingest dates, and
for each symbol the earliest trading day. That record drives all updates. The
raw zone replaces whole ingest dates, the refined table recomputes each symbol
from its earliest changed day, and the curated table merges the changed dates
again. A rerun that stores the same rows changes no table.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.dates import epoch_to_day
from quotelake.operators.curated import snapshot_rows
from quotelake.operators.refine import day_place, refine, updated_partitions
from quotelake.operators.requests import request_checks
from quotelake.plans.curated import merge_at_once
from quotelake.plans.ingest import _SNAPSHOT_SQL, _inputs, request_snapshots
from quotelake.plans.lake import stored_to_zone_rows
from quotelake.schemas import MEASURES
from quotelake.sources.catalog import publish_table
from quotelake.sources.curated import read_curated
from quotelake.sources.tables import read_table
from quotelake.sources.zones import RAW_COLUMNS, read_raw_zone, read_refined, write_raw_zone, write_refined
from quotelake.workspace import kept, new_run_dir

RERUN = (dt.date(2025, 7, 1), dt.date(2025, 12, 31))
#: The refined table's partition column here; a symbol's folder could not be emptied by a write.
PER_DATE = ("data_ingestao",)


class Lake(NamedTuple):
    """Folders of the raw zone and the two tables built from it, and the refined table's name."""

    raw: str
    refined: str
    curated: str
    table: str

    @classmethod
    def under(cls, folder: str) -> Lake:
        return cls(f"{folder}/raw", f"{folder}/refined", f"{folder}/curated", f"refined_{folder.rsplit('/', 1)[-1]}")


def load_lake(spark: SparkSession, rows: DataFrame, lake: Lake) -> None:
    """Store raw rows, and build and publish the tables that follow them."""
    write_raw_zone(rows, lake.raw)
    raw = read_raw_zone(spark, lake.raw)
    write_refined(refine(raw).hint("rebalance", *PER_DATE), lake.refined, PER_DATE)
    publish_table(spark, lake.table, lake.refined, partition_by=PER_DATE)
    merge_at_once(spark, snapshot_rows(raw), lake.curated)


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that one side holds more often than the other, each once."""
    sides = before.select(*RAW_COLUMNS, F.lit(-1).alias("side")).unionAll(after.select(*RAW_COLUMNS, F.lit(1)))
    return sides.groupBy(*RAW_COLUMNS).agg(F.sum("side").alias("more")).where("more != 0").drop("more")


def store_again(spark: SparkSession, snapshots: DataFrame, lake: Lake) -> list[dt.date]:
    """Replace whole ingest dates of the raw zone, and correct the tables after it.

    ``snapshots`` holds all rows of the dates it names; other dates stay.
    Returns the dates whose rows changed, at most one per calendar day.
    """
    new = kept(snapshots.select(*RAW_COLUMNS), "stored_again")
    raw = read_raw_zone(spark, lake.raw)
    replaced = raw.join(F.broadcast(new.select("data_ingestao").distinct()), "data_ingestao", "left_semi")
    # Kept, as the rows it was compared with are about to go.
    changes = kept(
        changed_rows(replaced, new).groupBy("ticker", "data_ingestao").agg(F.min(day_place(epoch_to_day("date"))).alias("since")), "changes"
    )
    changed = changes.select("data_ingestao").distinct()
    dates = sorted(r.data_ingestao for r in changed.collect())
    if not dates:
        return dates
    write_raw_zone(new.where(F.col("data_ingestao").isin(dates)), lake.raw)

    raw = read_raw_zone(spark, lake.raw)
    starts = changes.groupBy("ticker").agg(F.min("since").alias("since"))
    updated = kept(updated_partitions(raw, read_refined(spark, lake.refined), starts, changed), "refined_again")
    (
        updated.hint("rebalance", *PER_DATE)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PER_DATE)
        .parquet(lake.refined)
    )
    publish_table(spark, lake.table, lake.refined, partition_by=PER_DATE)
    merge_at_once(spark, snapshot_rows(raw), lake.curated, dates)
    return dates


def rerun_period(spark: SparkSession, base_dir: str, lake: Lake, first: dt.date, last: dt.date) -> list[dt.date]:
    """Ingest again the requests of ``base_dir`` that resolve to an ingest date of a period."""
    requests, *downloads = _inputs(spark, base_dir)
    due = requests.where(request_checks()[1].between(F.lit(first), F.lit(last)))
    return store_again(spark, request_snapshots(due, *downloads)[0], lake)


def corrected_bars(spark: SparkSession, lake: Lake) -> DataFrame:
    """Each curated bar with the day's total volume and moving average of its refined row."""
    refined = spark.table(lake.table).select(
        "ticker", F.col("data_referencia").alias("day"), F.col("data_ingestao").alias("ingest_date"), "volume_total_dia", "media_movel_fechamento"
    )
    curated = read_curated(spark, lake.curated)
    return curated.join(refined, ["ticker", "day", "ingest_date"], "left").select(
        "ticker", "day", "ingest_date", *MEASURES, "volume_total_dia", "media_movel_fechamento"
    )


def rerun_ingest_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all stored snapshots, ingest the second half of 2025 again, and show what readers then see."""
    lake = Lake.under(new_run_dir(spark, "rerun"))
    load_lake(spark, stored_to_zone_rows(read_table(spark, base_dir, "raw_bars")), lake)
    rerun_period(spark, base_dir, lake, *RERUN)
    return corrected_bars(spark, lake)


_BAR_ORDER = "close NULLS LAST, volume NULLS LAST, open NULLS LAST, high NULLS LAST, low NULLS LAST"
_NUMBERS = ", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in MEASURES)

RERUN_INGEST_PERIOD_SQL = (
    _SNAPSHOT_SQL
    + f""",
again AS (
  SELECT ticker, date AS day, resolved_ingest_date AS ingest_date, {_NUMBERS}
  FROM snap WHERE download_id IN (SELECT request_id FROM winners)
    AND resolved_ingest_date BETWEEN DATE '{RERUN[0]}' AND DATE '{RERUN[1]}'
),
decoded AS (
  SELECT ticker, DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER) AS day,
         CAST(strptime(data_ingestao, '%Y-%m-%d') AS DATE) AS ingest_date, {_NUMBERS}
  FROM raw_bars
),
stored AS (
  SELECT * FROM decoded WHERE ingest_date NOT IN (SELECT ingest_date FROM again)
  UNION ALL SELECT * FROM again
),
averaged AS (
  SELECT *, row_number() OVER w AS seq, avg(close) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS average
  FROM stored WINDOW w AS (PARTITION BY ticker ORDER BY day NULLS FIRST, ingest_date NULLS FIRST, close NULLS LAST)
),
refined AS (
  SELECT ticker, day, ingest_date, sum(volume) AS volume_total_dia, first(average ORDER BY seq) AS media_movel_fechamento
  FROM averaged GROUP BY ticker, day, ingest_date
),
curated AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, day ORDER BY ingest_date DESC, {_BAR_ORDER}) AS place
  FROM stored WHERE day >= DATE '1970-01-01'
)
SELECT ticker, day, ingest_date, open, high, low, close, volume, volume_total_dia, media_movel_fechamento
FROM curated JOIN refined USING (ticker, day, ingest_date) WHERE place = 1"""
)
