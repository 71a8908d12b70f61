"""Storage of the curated bar table: trading months, each in versions, and a merge log.

Layout under the table's folder::

    v-<step>/month=<yyyy-MM>/   the months that merge number <step> wrote
    merges/<step>               log entries up to that merge, one JSON object each

A merge writes its months first and adds its log entry after the write has
committed, so the log only ever names complete months. It either rewrites its
months whole, or adds its snapshot's rows to what they hold, of which readers then
take the newest row per key. So the table is, for every month, the newest logged
version and what was added since; a run that stops part-way resumes after the
last entry. Months are never rewritten in place, so readers aren't disturbed by
the next merge.
"""

from __future__ import annotations

import datetime as dt
import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from quotelake.operators.curated import newest_rows
from quotelake.schemas import MEASURES

CURATED = StructType(
    [StructField("ticker", StringType(), True), StructField("day", DateType(), True)]
    + [StructField(m, DoubleType(), True) for m in MEASURES]
    + [StructField("ingest_date", DateType(), True)]
)
_LOG = "step int, ingest_date date, checksum long, months array<string>, held array<string>, version int, added boolean"


class Merge(NamedTuple):
    """A merge: the months its snapshot touches, and those that had rows afterwards.

    ``version`` is the step that wrote the months: its own, or the last of
    several snapshots merged at once. ``added`` tells that it holds only the
    snapshot's rows, besides those that the months had before.
    """

    step: int
    ingest_date: dt.date
    checksum: int
    months: list[str]
    held: list[str]
    version: int
    added: bool | None = False


def merge_log(spark: SparkSession, path: str) -> list[Merge]:
    """Every logged merge of the table at ``path``, oldest first.

    One entry per merged snapshot, so it grows with the number of ingest dates
    (a calendar bound), not with the data.
    """
    fs, log = _filesystem(spark, f"{path}/merges")
    if not fs.exists(log):
        return []
    return sorted(Merge(*row) for row in spark.read.schema(_LOG).json(f"{path}/merges").collect())


def log_merges(spark: SparkSession, path: str, *merges: Merge) -> None:
    """Add the log entries of merges whose months have committed, all or none."""
    step = merges[-1].step
    fs, draft = _filesystem(spark, f"{path}/merges/_{step:06d}")
    _, entry = _filesystem(spark, f"{path}/merges/{step:06d}")
    out = fs.create(draft)
    out.writeBytes("\n".join(json.dumps(merge._asdict(), default=dt.date.isoformat) for merge in merges))
    out.close()
    if not fs.rename(draft, entry):
        raise OSError(f"could not log merge {step} at {path}")


def month_folders(path: str, log: list[Merge]) -> dict[str, list[str]]:
    """The folders that hold each month of the table as of the last merge in ``log``."""
    folders: dict[str, list[str]] = {}
    for merge in log:
        for month in merge.months:
            earlier = folders.get(month, []) if merge.added else []
            folders[month] = earlier + [f"{path}/v-{merge.version:06d}/month={month}"] * (month in merge.held)
    return {month: held for month, held in folders.items() if held}


def _filesystem(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def write_months(df: DataFrame, path: str, step: int, gather: bool = True) -> list[str]:
    """Write the months of one merge; a retried merge replaces its own attempt.

    ``gather`` brings a month's rows together first; the rows of a single
    snapshot come from so few files that it isn't worth a shuffle. Returns the
    months that have rows.
    """
    version = f"{path}/v-{step:06d}"
    rows = df.withColumn("month", F.date_format("day", "yyyy-MM"))
    (rows.hint("rebalance", "month") if gather else rows).write.mode("overwrite").partitionBy("month").parquet(version)
    fs, folder = _filesystem(df.sparkSession, version)
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted(name.removeprefix("month=") for name in names if name.startswith("month="))


def stored_rows(spark: SparkSession, folders: list[str]) -> DataFrame:
    """All rows in month folders, none for an empty list."""
    return spark.read.schema(CURATED).parquet(*folders) if folders else spark.createDataFrame([], CURATED)


def read_months(spark: SparkSession, months: dict[str, list[str]]) -> DataFrame:
    """One row per key of months given with their :func:`month_folders`."""
    whole = [folder for folders in months.values() if len(folders) == 1 for folder in folders]
    added_to = [folder for folders in months.values() if len(folders) > 1 for folder in folders]
    rows = stored_rows(spark, whole)
    return rows.unionByName(newest_rows(stored_rows(spark, added_to))) if added_to else rows


def read_curated_on(spark: SparkSession, path: str, day: dt.date) -> DataFrame:
    """The table as it stood once the newest ingest date up to ``day`` was merged.

    Merges that came after a newer snapshot's are left out, so a late or
    repeated one never changes what an earlier day shows. No rows if nothing had
    been merged by then. Fails if a month's version of that time is no longer
    kept, or never was, as when several snapshots were merged at once.
    """
    log, steps, newest = merge_log(spark, path), [], None
    for i, merge in enumerate(log):
        if newest is None or merge.ingest_date > newest:
            newest = merge.ingest_date
            if newest > day:
                break
            steps = log[: i + 1]
    if any(merge.version > steps[-1].step for merge in steps):
        raise LookupError(f"no version of {path} shows {day} alone")
    return read_months(spark, month_folders(path, steps))


def read_curated(spark: SparkSession, path: str) -> DataFrame | None:
    """The current curated table at ``path``, or None before the first merge."""
    log = merge_log(spark, path)
    return read_months(spark, month_folders(path, log)) if log else None
