"""The curated table: merges in ingest order, resumes, and equals the current bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quotelake.operators.bars import latest_bars
from quotelake.operators.curated import CURATED_COLUMNS, merge_snapshot, snapshot_rows
from quotelake.plans.curated import upsert_snapshots
from quotelake.sources.curated import merge_log, month_folders, read_curated, read_curated_on
from quotelake.workspace import new_run_dir
from tests.conftest import assert_same_rows
from tests.helpers import dec, raw_frame


def _raw(spark):
    rows = [
        # A and B in the first snapshot; A's day 1 twice with different closes.
        ("A", dec(1), dec(2), 11.0, 100.0),
        ("A", dec(1), dec(2), 10.0, 100.0),
        ("B", dec(1), dec(2), 5.0, 50.0),
        # Second snapshot revises A's day 1, adds A's day 2, lacks B.
        ("A", dec(1), dec(3), 12.0, 120.0),
        ("A", dec(2), dec(3), float("nan"), None),
        # Third snapshot: lower-case symbol is a different key; a missing date.
        ("a", dec(2), dec(4), 7.0, 70.0),
        ("A", dt.date(1969, 12, 31), dec(4), 1.0, 1.0),
        ("A", dec(2), dec(4), 13.0, 130.0),
    ]
    return raw_frame(spark, rows)


def _expected(raw):
    return latest_bars(raw).drop("n_snapshots").collect()


def test_merges_equal_the_current_bars(spark):
    raw = _raw(spark)
    path = new_run_dir(spark, "curated_test")
    got = upsert_snapshots(spark, snapshot_rows(raw), path)
    assert_same_rows(got.collect(), _expected(raw))
    assert [(m.step, m.ingest_date) for m in merge_log(spark, path)] == [(1, dec(2)), (2, dec(3)), (3, dec(4))]
    rows = {(r.ticker, r.day): r for r in got.collect()}
    assert rows[("A", dec(1))].close == 12.0 and rows[("A", dec(1))].ingest_date == dec(3)
    assert rows[("B", dec(1))].ingest_date == dec(2)
    assert rows[("A", dec(2))].close == 13.0
    assert ("A", dt.date(1969, 12, 31)) not in rows


def test_a_rerun_resumes_after_the_last_merge(spark):
    raw = _raw(spark)
    path = new_run_dir(spark, "curated_test")
    first = snapshot_rows(raw).where(F.col("ingest_date") < F.lit(dec(4)))
    upsert_snapshots(spark, first, path)
    assert merge_log(spark, path)[-1].ingest_date == dec(3)
    got = upsert_snapshots(spark, snapshot_rows(raw), path)
    assert [(m.step, m.ingest_date) for m in merge_log(spark, path)] == [(1, dec(2)), (2, dec(3)), (3, dec(4))]
    assert_same_rows(got.collect(), _expected(raw))
    # Nothing pending: a further run merges nothing and keeps the table.
    again = upsert_snapshots(spark, snapshot_rows(raw), path)
    assert len(merge_log(spark, path)) == 3
    assert_same_rows(again.collect(), _expected(raw))


def test_merging_a_snapshot_again_changes_nothing(spark):
    raw = _raw(spark)
    path = new_run_dir(spark, "curated_test")
    upsert_snapshots(spark, snapshot_rows(raw), path)
    current = read_curated(spark, path)
    for d in (dec(2), dec(3), dec(4)):
        again = merge_snapshot(current, snapshot_rows(raw).where(F.col("ingest_date") == F.lit(d)))
        assert_same_rows(again.collect(), current.collect())


def test_a_late_snapshot_never_overwrites_newer_rows(spark):
    raw = _raw(spark)
    path = new_run_dir(spark, "curated_test")
    upsert_snapshots(spark, snapshot_rows(raw).where(F.col("ingest_date") >= F.lit(dec(3))), path)
    got = upsert_snapshots(spark, snapshot_rows(raw), path)
    assert [m.ingest_date for m in merge_log(spark, path)] == [dec(3), dec(4), dec(2)]
    assert_same_rows(got.collect(), _expected(raw))


def test_a_null_symbol_is_one_key(spark):
    # Made-up rows: a bar with no symbol in two snapshots merges like any key.
    raw = raw_frame(spark, [(None, dec(1), dec(2), 1.0), (None, dec(1), dec(3), 2.0), ("A", dec(1), dec(3), 3.0)])
    got = upsert_snapshots(spark, snapshot_rows(raw), new_run_dir(spark, "curated_test"))
    assert sorted((r.ticker or "", r.close) for r in got.collect()) == [("", 2.0), ("A", 3.0)]


def test_an_empty_input_gives_an_empty_table(spark):
    raw = _raw(spark).limit(0)
    got = upsert_snapshots(spark, snapshot_rows(raw), new_run_dir(spark, "curated_test"))
    assert got.columns == CURATED_COLUMNS
    assert got.count() == 0


def test_a_snapshot_stored_again_replaces_its_old_rows(spark):
    path = new_run_dir(spark, "curated_test")
    first = [("A", dec(1), dec(2), 4.0), ("B", dec(1), dec(2), 9.0)]
    upsert_snapshots(spark, snapshot_rows(raw_frame(spark, [*first, ("A", dec(1), dec(3), 5.0), ("B", dec(1), dec(3), 7.0), ("C", dec(1), dec(3), 1.0)])), path)
    # The second snapshot now has another close for A, and neither B nor C.
    again = raw_frame(spark, [*first, ("A", dec(1), dec(3), 6.0)])
    got = upsert_snapshots(spark, snapshot_rows(again), path)
    assert sorted((r.ticker, r.close, r.ingest_date) for r in got.collect()) == [("A", 6.0, dec(3)), ("B", 9.0, dec(2))]
    assert_same_rows(got.collect(), _expected(again))


def test_a_merge_leaves_other_months_alone(spark):
    path = new_run_dir(spark, "curated_test")
    november = dt.date(2025, 11, 28)
    old = [("A", november, dec(1), 1.0), ("A", dec(1), dec(2), 2.0)]
    upsert_snapshots(spark, snapshot_rows(raw_frame(spark, old)), path)
    before = month_folders(path, merge_log(spark, path))
    got = upsert_snapshots(spark, snapshot_rows(raw_frame(spark, [*old, ("A", dec(1), dec(3), 3.0)])), path)
    after = month_folders(path, merge_log(spark, path))
    assert before["2025-11"] == after["2025-11"] and before["2025-12"] != after["2025-12"]
    assert sorted((r.day, r.close) for r in got.collect()) == [(november, 1.0), (dec(1), 3.0)]


def test_a_run_of_merges_writes_each_snapshot_once(spark):
    path = new_run_dir(spark, "curated_test")
    # Made-up rows: 20 symbols in the first snapshot, then one of them in each of three.
    rows = [(f"S{i}", dec(1), dec(2), 1.0) for i in range(20)] + [("S0", dec(1), dec(d), float(d)) for d in (3, 4, 5)]
    got = upsert_snapshots(spark, snapshot_rows(raw_frame(spark, rows)), path, keep_versions=True)
    log = merge_log(spark, path)
    written = [spark.read.parquet(f"{path}/v-{m.version:06d}").count() for m in log]
    assert written == [20, 1, 1, 20]  # the last gathers the month
    assert [len(held) for held in month_folders(path, log).values()] == [1]
    assert_same_rows(got.collect(), _expected(raw_frame(spark, rows)))
    seen = {r.ticker: r.close for r in read_curated_on(spark, path, dec(4)).collect()}
    assert len(seen) == 20 and seen["S0"] == 4.0 and seen["S1"] == 1.0
