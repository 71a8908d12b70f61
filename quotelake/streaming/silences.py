"""Alerts for symbols that stop arriving, kept current as snapshots stream in.

An alert also rises when nothing of its symbol arrives any more, as every batch
moves the newest ingest date on for all symbols. A snapshot that comes late may
shorten, split or withdraw an alert. So each batch stores only which symbols
its ingest dates hold, and the alerts follow anew from all that is stored: a
symbol has at most one entry per ingest date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from quotelake.functions.dates import weekdays_between
from quotelake.operators.bars import ingest_date_of
from quotelake.schemas import RAW_STORED
from quotelake.sources.tables import table_path
from quotelake.streaming.arrivals import BATCH_COLUMN, read_batches, run_stream
from quotelake.workspace import new_run_dir

ARRIVED = StructType([StructField("ticker", StringType(), True), StructField("ingest_date", DateType(), True)])
ALERTS = StructType([StructField("ticker", StringType(), True), *(StructField(c, DateType(), True) for c in ("last_seen", "alert_date", "resumed"))])
#: Weekdays without a symbol that raise no alert yet.
PATIENCE = 10


def silences(arrived: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Every silence of a symbol longer than ``patience`` weekdays.

    ``arrived`` holds (ticker, ingest_date) in any order, repeats allowed. A
    silence runs from an ingest date with the symbol to the next one, or to the
    newest ingest date of all symbols; then ``resumed`` is null.
    """
    known = arrived.where(F.col("ingest_date").isNotNull()).distinct()
    newest = known.agg(F.max("ingest_date").alias("newest"))
    resumed = F.lead("ingest_date").over(Window.partitionBy("ticker").orderBy("ingest_date"))
    gaps = known.select("ticker", F.col("ingest_date").alias("last_seen"), resumed.alias("resumed")).join(F.broadcast(newest))  # one row
    silent = weekdays_between("last_seen", F.coalesce(F.date_sub("resumed", 1), "newest"))
    days = F.sequence(F.date_add("last_seen", 1), F.date_add("last_seen", 7 * (patience // 5 + 2)))
    alert = F.element_at(F.filter(days, lambda d: F.weekday(d) < 5), patience + 1)
    return gaps.where(silent > patience).select("ticker", "last_seen", alert.alias("alert_date"), "resumed")


def alert_on_silence(spark: SparkSession, landing: str, work: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the alerts under ``work`` current with the raw rows that land in ``landing``.

    The checkpoint is the progress record. Each batch writes its symbols and
    the alerts after it under its own number, so one that is repeated after a
    stop replaces its first attempt.
    """
    reader = spark.readStream.schema(RAW_STORED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session, folder = batch.sparkSession, f"{BATCH_COLUMN}={batch_id}"
        batch.select("ticker", ingest_date_of(batch).alias("ingest_date")).distinct().write.mode("overwrite").parquet(f"{work}/arrived/{folder}")
        arrived = read_batches(session, f"{work}/arrived", ARRIVED)
        silences(arrived.select(*ARRIVED.names)).write.mode("overwrite").parquet(f"{work}/alerts/{folder}")

    return run_stream(reader.parquet(landing).writeStream.foreachBatch(on_batch), f"{work}/checkpoint", available_now)


def read_alerts(spark: SparkSession, work: str) -> DataFrame:
    """The alerts after the newest batch; none before the first."""
    every = read_batches(spark, f"{work}/alerts", ALERTS)
    if every is None:
        return spark.createDataFrame([], ALERTS)
    newest = read_batches(spark, f"{work}/arrived", ARRIVED).agg(F.max(BATCH_COLUMN)).first()[0]
    return every.where(F.col(BATCH_COLUMN) == F.lit(newest)).select(*ALERTS.names)


def silent_symbol_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream all stored raw rows and return the alerts that stand afterwards."""
    work = new_run_dir(spark, "silences")
    # A pattern, as a stream takes a plain path for a folder.
    alert_on_silence(spark, table_path(base_dir, "raw_bars*"), work)
    return read_alerts(spark, work)


SILENT_SYMBOL_ALERTS_SQL = """
WITH arrived AS (SELECT DISTINCT ticker, CAST(strptime(data_ingestao, '%Y-%m-%d') AS DATE) AS last_seen FROM raw_bars),
gaps AS (
  SELECT *, lead(last_seen) OVER (PARTITION BY ticker ORDER BY last_seen) AS resumed, max(last_seen) OVER () AS newest FROM arrived
),
silent AS (
  SELECT ticker, last_seen, resumed,
         list_filter(generate_series(last_seen + 1, coalesce(resumed - 1, newest), INTERVAL 1 DAY), lambda d: isodow(d) < 6) AS days
  FROM gaps
)
SELECT ticker, last_seen, CAST(days[11] AS DATE) AS alert_date, resumed FROM silent WHERE len(days) > 10"""
