"""Builders for small raw-zone inputs used by the golden and stream tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.schemas import RAW_STORED


def epoch(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * 86400


def dec(n: int) -> dt.date:
    """Day n of December 2025."""
    return dt.date(2025, 12, n)


def raw_frame(spark: SparkSession, rows) -> DataFrame:
    """Raw rows from (ticker, trading day, ingest day, close[, volume, high, low])."""
    out = []
    for r in rows:
        ticker, day, ingest, close, *rest = r
        volume, high, low = (rest + [None, None, None])[:3]
        out.append((ticker, epoch(day), None, high, low, close, volume, ingest.isoformat()))
    return spark.createDataFrame(out, RAW_STORED)


def plan_run(df: DataFrame) -> str:
    """The physical plan that running ``df`` ended with."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def tasks_by_date(refined: DataFrame) -> dict[dt.date, list[str]]:
    """The tasks that wrote each ingest date's files, by the number in the file names."""
    task = F.regexp_extract(F.input_file_name(), "part-([0-9]+)", 1)
    written = refined.select("data_ingestao", task.alias("task")).distinct().groupBy("data_ingestao").agg(F.collect_list("task").alias("tasks"))
    return {r.data_ingestao: r.tasks for r in written.collect()}
