"""Small stored summaries of which symbols each ingest date of a raw zone holds.

A summary is a sketch of fixed size (a few kilobytes) from which the number of
distinct symbols can be estimated; the sketches of several dates merge into one
for all of them. So any range of dates is answered without reading its bars.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quotelake.sources.zones import read_raw_zone

SUMMARIES = "ingest_date date, files long, symbols binary, renewal int"
#: Sketches of 2^14 cells: a standard error under one percent, and exact counts for small sets.
SKETCH_SIZE = 14


def read_summaries(spark: SparkSession, store: str) -> DataFrame:
    """The newest summary of each ingest date; none before the first renewal."""
    try:
        every = spark.read.schema(SUMMARIES).parquet(store)
    except AnalysisException:
        return spark.createDataFrame([], SUMMARIES)
    newest = F.max_by(F.struct("files", "symbols", "renewal"), "renewal").alias("newest")
    return every.groupBy("ingest_date").agg(newest).select("ingest_date", "newest.*")


def renew_summaries(spark: SparkSession, zone: str, store: str) -> list[dt.date]:
    """Summarise the ingest dates of ``zone`` whose files are new or have changed.

    Changes show in the names, sizes and times of a date's files, so unchanged
    dates cost a look at their files and no rows. Returns the renewed dates.
    """
    raw = read_raw_zone(spark, zone)
    file = F.struct("_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time")
    files = raw.select("data_ingestao", F.xxhash64(file).alias("file")).distinct().groupBy("data_ingestao").agg(F.bit_xor("file").alias("files"))
    known = read_summaries(spark, store)
    changed = files.join(known.select(F.col("ingest_date").alias("data_ingestao"), "files"), ["data_ingestao", "files"], "left_anti")
    due = {r.data_ingestao: r.files for r in changed.where(F.col("data_ingestao").isNotNull()).collect()}  # at most one a calendar day
    if due:
        renewal = (known.agg(F.max("renewal")).first()[0] or 0) + 1
        state = spark.createDataFrame(list(due.items()), "ingest_date date, files long")
        made = raw.where(F.col("data_ingestao").isin(list(due))).groupBy(F.col("data_ingestao").alias("ingest_date")).agg(F.hll_sketch_agg("ticker", SKETCH_SIZE).alias("symbols"))
        made.join(state, "ingest_date").select("ingest_date", "files", "symbols", F.lit(renewal).alias("renewal")).coalesce(1).write.mode("append").parquet(store)
    return sorted(due)


def distinct_symbols_by_range(summaries: DataFrame) -> DataFrame:
    """Estimated distinct symbols of every range of calendar months that starts and ends with one in use."""
    month = F.trunc("ingest_date", "month").alias("last_month")
    months = summaries.groupBy(month).agg(F.hll_union_agg("symbols").alias("symbols"))
    up_to = Window.orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row per month of the calendar
    starts = months.withColumn("starts", F.collect_list("last_month").over(up_to)).select("*", F.explode("starts").alias("first_month"))
    since = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.select("first_month", "last_month", F.hll_sketch_estimate(F.hll_union_agg("symbols").over(since)).cast("double").alias("distinct_tickers"))
