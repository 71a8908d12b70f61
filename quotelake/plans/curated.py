"""Keep a curated daily-bar table current by merging snapshots into it.

The table is keyed by (ticker, day) and stored by trading month. Snapshots are
merged one at a time in ascending ingest date; each merge writes only to the
months its snapshot covers and then logs the step and ingest date, so a rerun
merges only the snapshots it has not seen, and merging a snapshot again changes
nothing. Where a run merges several, each adds its own rows and the last rewrites
the months that were added to, so that the work grows with the snapshots and not
with their number times the table. A snapshot that was stored again since its merge replaces its old
rows. After every run the table equals the current bars of all snapshots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.curated import CURATED_COLUMNS, merge_snapshot, newest_rows, snapshot_rows
from quotelake.plans.daily import _latest_cte
from quotelake.sources.curated import CURATED, Merge, log_merges, merge_log, month_folders, read_curated_on, read_months, stored_rows, write_months
from quotelake.sources.tables import read_table
from quotelake.workspace import new_run_dir, remove_own_folder


#: The day whose view of the table is audited by default.
AUDIT_DAY = dt.date(2025, 9, 30)


def _month() -> Column:
    return F.date_format("day", "yyyy-MM")


def _profiles(snapshots: DataFrame) -> dict[dt.date, tuple[int, list[str]]]:
    """Checksum and trading months of each snapshot: one entry per ingest date."""
    row = F.xxhash64(F.to_json(F.struct(*CURATED_COLUMNS)))
    found = snapshots.groupBy("ingest_date").agg(F.bit_xor(row).alias("checksum"), F.sort_array(F.collect_set(_month())).alias("months"))
    return {r.ingest_date: (r.checksum, r.months) for r in found.collect()}


def upsert_snapshots(spark: SparkSession, snapshots: DataFrame, path: str, keep_versions: bool = False) -> DataFrame:
    """Merge every snapshot of ``snapshots`` that the table at ``path`` lacks.

    ``snapshots`` is the whole raw zone with one row per (ticker, day,
    ingest_date), as :func:`snapshot_rows` gives. Snapshots merged earlier are
    recognised by a checksum. Where one has changed, the months it covers or
    covered are built anew from all merged snapshots, so keys it no longer
    holds fall back to older ones. A merged date without any rows now counts
    as unchanged, as an empty load never replaces a stored one.

    Pending rows are staged once, by ingest date, so each merge reads only its
    own files. After the last merge every month is in one folder again. Month
    folders that this run both wrote and superseded are removed unless
    ``keep_versions``; those of earlier runs are kept.
    """
    log = merge_log(spark, path)
    merged = {m.ingest_date: m for m in log}
    rows = snapshots.select(*CURATED_COLUMNS)
    pending, changed = rows, {}
    if merged:
        seen = F.col("ingest_date").isin(list(merged))
        now = _profiles(rows.where(seen))
        changed = {d: profile for d, profile in now.items() if profile[0] != merged[d].checksum}
        pending = rows.where(~seen)
    staging = f"{path}/_staging-{new_run_dir(spark, 's').rsplit('/', 1)[-1]}"
    pending.hint("rebalance", "ingest_date").write.partitionBy("ingest_date").parquet(staging)
    staged = spark.read.schema(CURATED).parquet(staging)
    profiles = _profiles(staged) | changed

    written: set[str] = set()
    last = max(profiles, default=None)
    for d in sorted(profiles):
        checksum, months = profiles[d]
        step = log[-1].step + 1 if log else 1
        folders = month_folders(path, log)
        snapshot = staged.where(F.col("ingest_date") == F.lit(d))
        if d in changed:
            months = sorted({*months, *merged[d].months})
        if d == last:
            months = sorted({*months, *(m for m, held in folders.items() if len(held) > 1)})
        added = d not in changed and d != last
        if added:
            result = snapshot
        elif d in changed:
            known = _month().isin(months) & F.col("ingest_date").isin([m.ingest_date for m in log])
            result = newest_rows(rows.where(known))
        else:
            result = merge_snapshot(stored_rows(spark, [folder for m in months for folder in folders.get(m, [])]), snapshot)
        merge = Merge(step, d, checksum, months, write_months(result, path, step, gather=not added), step, added)
        log_merges(spark, path, merge)
        log.append(merge)
        written |= {folder for held in month_folders(path, [merge]).values() for folder in held}

    remove_own_folder(spark, staging)
    current = month_folders(path, log)
    if not keep_versions:
        for old in written - {folder for held in current.values() for folder in held}:
            remove_own_folder(spark, old)
    return read_months(spark, current)


def merge_at_once(spark: SparkSession, snapshots: DataFrame, path: str, dates: list[dt.date] | None = None) -> DataFrame:
    """Merge many snapshots, new or stored again, with one write of the months they touch.

    ``snapshots`` is the whole raw zone as for :func:`upsert_snapshots`;
    ``dates`` names the ingest dates to merge, all by default. Only months that
    these dates cover or covered are read and written. The table ends up as
    after merging them one by one, but keeps no versions in between.
    """
    log = merge_log(spark, path)
    merged = {m.ingest_date: m for m in log}
    rows = snapshots.select(*CURATED_COLUMNS)
    profiles = _profiles(rows if dates is None else rows.where(F.col("ingest_date").isin(dates)))
    if profiles:
        covered = {d: sorted({*months, *(merged[d].months if d in merged else [])}) for d, (_, months) in profiles.items()}
        known = _month().isin(sorted(set().union(*covered.values()))) & F.col("ingest_date").isin([*merged, *profiles])
        first = log[-1].step + 1 if log else 1
        last = first + len(profiles) - 1
        held = set(write_months(newest_rows(rows.where(known)), path, last))
        merges = [Merge(first + i, d, profiles[d][0], covered[d], sorted(held & set(covered[d])), last) for i, d in enumerate(sorted(profiles))]
        log_merges(spark, path, *merges)
        log += merges
    return read_months(spark, month_folders(path, log))


def upsert_curated_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curated table after merging every snapshot of ``raw_bars``."""
    path = new_run_dir(spark, "curated_bars")
    return upsert_snapshots(spark, snapshot_rows(read_table(spark, base_dir, "raw_bars")), path)


def curated_bars_at_step(spark: SparkSession, base_dir: str, day: dt.date = AUDIT_DAY) -> DataFrame:
    """What a reader of the curated table saw on a past day, from its kept versions."""
    path = new_run_dir(spark, "curated_history")
    upsert_snapshots(spark, snapshot_rows(read_table(spark, base_dir, "raw_bars")), path, keep_versions=True)
    return read_curated_on(spark, path, day)


# The curated table equals the current bars without the snapshot count.
UPSERT_CURATED_BARS_SQL = (
    _latest_cte()
    + "\nSELECT ticker, day, open, high, low, close, volume, ingest_date FROM latest WHERE ingest_date IS NOT NULL"
)

CURATED_BARS_AT_STEP_SQL = (
    _latest_cte(f"WHERE ingest_date <= DATE '{AUDIT_DAY.isoformat()}'")
    + "\nSELECT ticker, day, open, high, low, close, volume, ingest_date FROM latest"
)
