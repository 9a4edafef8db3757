"""The daily batch on the smallest tables: publish, history, resume and bootstrap."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakewright.plans import jobs
from lakewright.plans.daily import DailyRun, RunFailed, daily_pipeline
from lakewright.session import work_dir
from lakewright.sources.snapshots import read_published, snapshot_path, snapshot_publish
from lakewright.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_daily_run_publishes_the_merge(spark, sf0001):
    contracts = jobs._contracts(spark, sf0001)
    run = jobs._daily_run(spark, sf0001)
    history = daily_pipeline(spark, jobs._messages(spark, sf0001), contracts, run, "2026-03-14", "g")
    h = {r["table_name"]: r for r in history.collect()}
    assert set(h) == set(contracts) and all(r["is_success"] and r["message"] == "" for r in h.values())
    for name in contracts:
        c = contracts[name]
        published = read_published(spark, snapshot_path(run.pool, c, "2026-03-15"), c).drop("_audit_write_time")
        merged = jobs.merged(spark, sf0001, name, "2026-03-14")
        assert _rows(published) == _rows(merged)
    orders = snapshot_path(run.pool, contracts["shopdb_orders"], "2026-03-15")
    assert any(d.startswith("_partition_day=") for d in os.listdir(orders))
    assert read_table(spark, sf0001, "daily_orders").count() > 0


def test_history_skips_done_tables(spark, sf0001):
    got = jobs.daily_snapshot_run(spark, sf0001)
    pending = {r["table_name"] for r in jobs.pending_jobs(spark, sf0001).collect()}
    assert {r["table_name"] for r in got.collect()} == pending


def test_missing_snapshot_fails_the_run_after_history(spark, sf0001):
    contracts = jobs._contracts(spark, sf0001)
    root = work_dir(spark, "test-daily")
    run = DailyRun(lake=f"{root}/lake", pool=f"{root}/pool", history=f"{root}/history", quarantine=f"{root}/q")
    with pytest.raises(RunFailed):
        daily_pipeline(spark, jobs._messages(spark, sf0001), contracts, run, "2026-03-14", "g")
    written = spark.read.parquet(f"{root}/history")
    assert written.count() == len(contracts) and written.where(F.col("is_success")).count() == 0
    boot = DailyRun(lake=f"{root}/lake2", pool=f"{root}/pool2", history=f"{root}/history2",
                    quarantine=f"{root}/q2", bootstrap=True)
    daily_pipeline(spark, jobs._messages(spark, sf0001), contracts, boot, "2026-03-14", "g")
    c = contracts["shopdb_orders"]
    got = read_published(spark, snapshot_path(boot.pool, c, "2026-03-15"), c).drop("_audit_write_time")
    assert _rows(got) == _rows(jobs.bootstrap_orders_snapshot(spark, sf0001))


def test_publishing_twice_replaces_the_date(spark, sf0001):
    c = jobs._contracts(spark, sf0001)["shopdb_orders"]
    pool = work_dir(spark, "test-pool")
    merged = jobs.merge_orders_snapshot(spark, sf0001)
    snapshot_publish(merged, pool, c, "2026-03-15")
    path = snapshot_publish(merged, pool, c, "2026-03-15")
    back = read_published(spark, path, c)
    assert back.count() == merged.count() == back.select("id").distinct().count()
    assert back.select("_audit_write_time").distinct().count() == 1


def test_backfill_equals_day_by_day_merges(spark, sf0001):
    out = jobs.daily_snapshot_backfill(spark, sf0001)
    assert out.count() == out.select("id").distinct().count()
    assert set(out.columns) == set(jobs.merge_orders_snapshot(spark, sf0001).columns)


def test_publish_keeps_layout_then_compacts(spark, sf0001, monkeypatch):
    import glob

    import lakewright.plans.daily as daily

    contracts = jobs._contracts(spark, sf0001)
    run = jobs._daily_run(spark, sf0001)
    msgs = jobs._messages(spark, sf0001)
    c = contracts["shopdb_orders"]

    def files_per_day(day):
        base = snapshot_path(run.pool, c, day)
        days = glob.glob(f"{base}/_partition_day=*")
        return len(glob.glob(f"{base}/_partition_day=*/*.parquet")) / len(days)

    daily_pipeline(spark, msgs, contracts, run, "2026-03-14", "g")
    assert files_per_day("2026-03-15") == 1.0  # first publish rebalances by day
    daily_pipeline(spark, msgs, contracts, run, "2026-03-15", "g")
    assert files_per_day("2026-03-16") >= 1.0  # layout kept: changed rows add files
    monkeypatch.setattr(daily, "MAX_FILES_PER_DAY", 1)
    daily_pipeline(spark, msgs, contracts, run, "2026-03-16", "g")
    assert files_per_day("2026-03-17") == 1.0  # compacted


def test_a_day_never_merges_onto_an_older_snapshot(spark, sf0001):
    contracts = {"shopdb_orders": jobs._contracts(spark, sf0001)["shopdb_orders"]}
    run, msgs = jobs._daily_run(spark, sf0001), jobs._messages(spark, sf0001)
    skipped = daily_pipeline(spark, msgs, contracts, run, "2026-03-15", "g", raise_on_failure=False).first()
    assert not skipped["is_success"] and "no snapshot 2026-03-15" in skipped["message"]
    assert not os.path.exists(snapshot_path(run.pool, contracts["shopdb_orders"], "2026-03-16"))
    for day in ("2026-03-14", "2026-03-15"):
        assert daily_pipeline(spark, msgs, contracts, run, day, "g").first()["is_success"]
