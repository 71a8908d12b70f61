"""Streams over ingest requests and intraday bars.

See :mod:`quotelake.streaming.arrivals` for the exactly-once pattern: batch
outputs are written under ``batch_id=<n>`` with overwrite, and the stream's
checkpoint is the progress record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampType

from quotelake.functions.dates import wall_clock_seconds
from quotelake.functions.periods import interval_bucket
from quotelake.operators.intraday import resample_intraday
from quotelake.plans.ingest import request_snapshots
from quotelake.schemas import INGEST_REQUESTS, INTRADAY_BARS
from quotelake.sources.zones import RAW_COLUMNS, write_raw_zone
from quotelake.streaming.arrivals import BATCH_COLUMN, read_batches, run_stream

WINNER_SCHEMA = StructType(
    [
        StructField("resolved_ingest_date", DateType(), True),
        StructField("requested_at", TimestampType(), True),
        StructField("request_id", LongType(), True),
    ]
)


def ingest_request_stream(
    spark: SparkSession,
    landing: str,
    downloads: tuple[DataFrame, DataFrame, DataFrame],
    work: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Ingest requests as their files land, into the raw zone ``work/raw``.

    ``downloads`` holds the static (flat, wide, intraday) download tables. A
    request replaces its ingest date only if it comes after (by requested_at,
    then request_id) the request that stored that date so far; those winners
    are the progress record kept under ``work/winners``. So requests may
    arrive in any order and a replayed batch never puts an older snapshot
    over a newer one. Rejected requests go to ``work/rejected``.
    """
    flat, wide, intraday = downloads
    reader = spark.readStream.schema(INGEST_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrivals = reader.parquet(landing)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        reqs = batch.persist()
        try:
            stored, outcomes, _ = request_snapshots(reqs, flat, wide, intraday)
            outcomes.where(F.col("status") != "ok").write.mode("overwrite").parquet(
                f"{work}/rejected/{BATCH_COLUMN}={batch_id}"
            )
            candidates = (
                outcomes.where(F.col("outcome") == "stored")
                .join(reqs.select("request_id", "requested_at"), "request_id")
                .select("resolved_ingest_date", "requested_at", "request_id")
            )
            earlier = read_batches(session, f"{work}/winners", WINNER_SCHEMA)
            if earlier is not None:
                current = (
                    earlier.where(F.col(BATCH_COLUMN) < batch_id)
                    .groupBy("resolved_ingest_date")
                    .agg(F.max(F.struct("requested_at", "request_id")).alias("held"))
                )
                candidates = candidates.join(current, "resolved_ingest_date", "left").where(
                    F.col("held").isNull() | (F.struct("requested_at", "request_id") > F.col("held"))
                ).drop("held")
            winners = candidates.select(*WINNER_SCHEMA.fieldNames())
            winners.write.mode("overwrite").parquet(f"{work}/winners/{BATCH_COLUMN}={batch_id}")
            decided = session.read.schema(WINNER_SCHEMA).parquet(f"{work}/winners/{BATCH_COLUMN}={batch_id}")
            rows = stored.join(
                decided.select("resolved_ingest_date").withColumnRenamed("resolved_ingest_date", "data_ingestao"),
                "data_ingestao",
                "left_semi",
            )
            write_raw_zone(rows.select(*RAW_COLUMNS), f"{work}/raw")
        finally:
            reqs.unpersist()

    return run_stream(arrivals.writeStream.foreachBatch(on_batch), f"{work}/checkpoint", available_now)


def hourly_bars_on_arrival(
    spark: SparkSession,
    landing: str,
    work: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Hourly bars from intraday rows streaming in, late rows included.

    Arrived rows are kept by batch and session day; after each batch the
    hourly bars of the days it touched are recomputed from all stored rows of
    those days (exact repeats once) and replace just those days of
    ``work/hourly``. Nothing is dropped for arriving late.
    """
    store, out = f"{work}/bars", f"{work}/hourly"
    reader = spark.readStream.schema(INTRADAY_BARS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrivals = reader.parquet(landing)
    schema = StructType(list(INTRADAY_BARS.fields) + [StructField("session_day", DateType(), True)])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        target = f"{store}/{BATCH_COLUMN}={batch_id}"
        batch.withColumn("session_day", F.to_date("Datetime")).write.mode("overwrite").partitionBy("session_day").parquet(target)
        touched = [r[0] for r in session.read.schema(schema).parquet(target).select("session_day").distinct().collect()]
        if not touched:
            return
        rows = read_batches(session, store, schema).where(F.col("session_day").isin(touched))
        hourly = resample_intraday(rows.select(*INTRADAY_BARS.fieldNames()), ("1h",)).drop("interval")
        (
            hourly.withColumn("session_day", F.to_date("bucket"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("session_day")
            .parquet(out)
        )

    return run_stream(arrivals.writeStream.foreachBatch(on_batch), f"{work}/checkpoint", available_now)


def read_hourly(spark: SparkSession, work: str) -> DataFrame:
    """Hourly bars kept by :func:`hourly_bars_on_arrival`."""
    cols = ["download_id", "ticker", "bucket", "open", "high", "low", "close", "volume", "bars"]
    return spark.read.parquet(f"{work}/hourly").select(*cols)


def event_time(ts: str = "Datetime"):
    """An instant whose UTC wall clock equals the wall-clock bar time, so
    watermarks and hour windows do not depend on the session time zone."""
    return F.timestamp_seconds(wall_clock_seconds(ts))


def hourly_bars_watermarked(
    spark: SparkSession,
    landing: str,
    work: str,
    lateness: str = "2 hours",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Hourly bars with bounded state: an hour is final once the watermark
    (latest bar time seen minus ``lateness``) passes its end, and later rows
    for it are dropped. Repeats within the lateness are removed first.

    Output rows are appended once per final hour to ``work/hourly``.
    """
    reader = spark.readStream.schema(INTRADAY_BARS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    bars = (
        reader.parquet(landing)
        .withColumn("event_time", event_time())
        .withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["download_id", "ticker", "Datetime"])
    )
    hourly = bars.groupBy(F.window("event_time", "1 hour").alias("hour"), "download_id", "ticker").agg(
        F.min(interval_bucket("Datetime", "1h")).alias("bucket"),
        F.min_by("Open", "Datetime").alias("open"),
        F.max("High").alias("high"),
        F.min("Low").alias("low"),
        F.max_by("Close", "Datetime").alias("close"),
        F.sum("Volume").alias("volume"),
        F.count(F.lit(1)).cast("int").alias("bars"),
    )
    writer = (
        hourly.drop("hour")
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{work}/hourly")
    )
    return run_stream(writer, f"{work}/checkpoint", available_now)
