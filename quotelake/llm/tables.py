"""Reading the corpus, and tables that a job keeps between its steps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotelake.workspace import new_run_dir


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The documents of a data folder, whole, with the named columns."""
    return spark.read.parquet(f"{folder}/documents.parquet").select(*columns)


#: Documents that a worker holds as Python objects at a time.
AT_ONCE = 256


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smaller slices of Arrow batches, so that long texts need little memory at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, AT_ONCE):
            yield batch.slice(start, AT_ONCE)


#: Bytes of text that a worker decodes at a time; a longer text comes alone.
BYTES_AT_ONCE = 1 << 21


def in_text_parts(batches: Iterator[pa.RecordBatch], text: int = 1) -> Iterator[pa.RecordBatch]:
    """Slices of Arrow batches by the bytes of column ``text``, so that memory follows the longest text alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right")))
            yield batch.slice(start, end - start)
            start = end


def saved(df: DataFrame, job: str) -> DataFrame:
    """The same rows, written once to the shared folder and read from there.

    It cuts the lineage: a lost executor costs a read, not a recomputation.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str, order: list[Column], job: str, per: list[str] | None = None) -> DataFrame:
    """Adds the position of each row, from 0, in ``order`` (within ``per``, if given).

    No key's rows meet in one task: rows are range-partitioned, counted within
    each partition, and moved on by the counts of the partitions before.
    """
    per = per or []
    keys = [F.col(c) for c in per]
    spread = df.repartitionByRange(*keys, *order).withColumn("__part", F.spark_partition_id())
    rows = saved(spread, job)
    before = Window.partitionBy(*per).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        rows.groupBy(*per, "__part")
        .agg(F.count("*").alias("__n"))
        .withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
        .select(*(F.col(c).alias(f"__{c}") for c in per), F.col("__part").alias("__of"), "__before")
    )
    here = F.row_number().over(Window.partitionBy("__part", *per).orderBy(*order)) - 1
    same = F.col("__part") == F.col("__of")
    for c in per:
        same = same & F.col(c).eqNullSafe(F.col(f"__{c}"))
    return rows.withColumn("__here", here).join(counts, same).select(*df.columns, (F.col("__before") + F.col("__here")).alias(name))
