"""Snapshots stored again correct the tables after them, and only where they changed."""

from __future__ import annotations

import datetime as dt

import pytest

from quotelake.operators.bars import latest_bars
from quotelake.operators.curated import snapshot_rows
from quotelake.plans import feeds, ingest
from quotelake.plans.curated import merge_at_once, upsert_snapshots
from quotelake.sources.curated import  read_curated_on
from quotelake.workspace import new_run_dir
from tests.conftest import assert_same_rows
from tests.helpers import dec, raw_frame


def test_a_late_merge_never_changes_what_an_earlier_day_shows(spark):
    path = new_run_dir(spark, "curated_test")
    newer = [("A", dec(1), dec(3), 3.0), ("A", dec(1), dec(4), 4.0)]
    upsert_snapshots(spark, snapshot_rows(raw_frame(spark, newer)), path, keep_versions=True)
    before = {d: read_curated_on(spark, path, dec(d)).collect() for d in (2, 3, 4)}
    assert [[r.close for r in rows] for rows in before.values()] == [[], [3.0], [4.0]]
    late = [("A", dec(1), dec(2), 2.0), ("B", dec(1), dec(2), 2.0)]
    upsert_snapshots(spark, snapshot_rows(raw_frame(spark, [*newer, *late])), path, keep_versions=True)
    assert {d: read_curated_on(spark, path, dec(d)).collect() for d in (2, 3, 4)} == before


def test_snapshots_merged_at_once_keep_no_view_in_between(spark):
    path = new_run_dir(spark, "curated_test")
    rows = [("A", dec(1), dec(3), 3.0), ("A", dt.date(2025, 11, 3), dec(4), 4.0)]
    merge_at_once(spark, snapshot_rows(raw_frame(spark, rows)), path)
    assert read_curated_on(spark, path, dec(4)).count() == 2
    with pytest.raises(LookupError):
        read_curated_on(spark, path, dec(3))
    # A later single merge goes on from there.
    more = [*rows, ("A", dec(1), dec(5), 5.0)]
    assert_same_rows(upsert_snapshots(spark, snapshot_rows(raw_frame(spark, more)), path).collect(), latest_bars(raw_frame(spark, more)).drop("n_snapshots").collect())


def test_ingest_reports_the_symbols_its_downloads_lacked(spark, odd_dir):
    run = new_run_dir(spark, "ingest_test")
    ingest.ingest_requests_into(spark, odd_dir, f"{run}/raw", f"{run}/reports")
    assert_same_rows(spark.read.parquet(f"{run}/reports/missing_symbols").collect(), feeds.missing_symbols_report(spark, odd_dir).collect())
