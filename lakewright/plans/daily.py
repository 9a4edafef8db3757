"""The daily batch: archive, decode, merge and publish every pending table.

For run date D the job reads the messages whose broker time lies in
[D, D + 24 h 15 min), quarantines rejected ones (from each table's decode, so
no message is parsed twice, and from the topic alone for topics that reach no
table), appends the accepted ones to
the raw lake by event hour, merges each table's typed changes onto snapshot D
and publishes snapshot D + 1. Each table's outcome becomes one history row;
a failing table does not stop the others, but the run fails at the end.

Tables run concurrently from a small driver thread pool (each table is a
handful of Spark jobs; Spark schedules their tasks together).
"""

from __future__ import annotations

import traceback
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone
from threading import Lock

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakewright.contracts import Contract
from lakewright.operators.decode import PARSED_ONLY, accepted, curate, decode_table, raw_changes
from lakewright.operators.history import Outcome, history_rows, pending_jobs
from lakewright.operators.merge import snapshot_merge
from lakewright.operators.quarantine import table_rejects, unrouted_messages
from lakewright.sources.audit import audit_append
from lakewright.sources.lake import lake_append, lake_path
from lakewright.sources.messages import daily_range, in_broker_range
from lakewright.sources.snapshots import DAY_COLUMN, group_by_day, snapshot_path, snapshot_publish, snapshot_scan
from lakewright.sources.tables import path_exists


class RunFailed(RuntimeError):
    """At least one table of a daily run failed; its history is already written."""


@dataclass
class DailyRun:
    """Where a daily run reads and writes."""

    lake: str
    pool: str
    history: str
    quarantine: str
    # Snapshots of `base_date` that don't live in the pool: the first run starts from these tables.
    base_snapshots: Mapping[str, str] = field(default_factory=dict)
    base_date: str | None = None
    bootstrap: bool = False
    max_workers: int = 2


def next_day(run_date: str) -> str:
    return (date.fromisoformat(run_date) + timedelta(days=1)).isoformat()


def _now() -> datetime:
    return datetime.now(timezone.utc)


# A day-partitioned snapshot with more files than this per day is compacted on publish.
MAX_FILES_PER_DAY = 4


def _laid_out_by_day(spark: SparkSession, path: str) -> bool:
    """Whether a published snapshot is grouped by day, with few files per day.

    Asks the file system for two counts (day folders and data files); the
    listings stay in the JVM, so nothing proportional to the snapshot reaches
    Python.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    days = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/{DAY_COLUMN}=*"))
    files = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/{DAY_COLUMN}=*/*.parquet"))
    n_days = len(days) if days is not None else 0
    n_files = len(files) if files is not None else 0
    return n_days > 0 and n_files <= MAX_FILES_PER_DAY * n_days


def snapshot_source(
    spark: SparkSession, run: DailyRun, contract: Contract, run_date: str
) -> tuple[DataFrame | None, bool]:
    """Snapshot D and no other, and whether it is laid out by day with few files per day.

    Such a snapshot is published without shuffling its unchanged rows; any
    other is rebalanced by day, which also compacts accumulated files.
    """
    pooled = snapshot_path(run.pool, contract, run_date)
    if path_exists(spark, f"{pooled}/_SUCCESS"):  # else its write never finished
        snapshot = snapshot_scan(spark, pooled, contract)
        return snapshot, contract.partition is not None and _laid_out_by_day(spark, pooled)
    base = run.base_snapshots.get(contract.table_name) if run_date == run.base_date else None
    if base and path_exists(spark, base):
        return snapshot_scan(spark, base, contract), False
    return None, False


# Quarantine partition of messages whose topic reaches no table.
UNROUTED = "_unrouted"


def write_quarantine(rejected: DataFrame, path: str, run_date: str, table: str) -> None:
    """Replace one run date's rejected messages of one table (or of unrouted topics), also by none."""
    rejected.write.mode("overwrite").parquet(f"{path}/run_date={run_date}/table_name={table}")


def decode_evenly(messages: DataFrame, contract: Contract, contracts: Mapping[str, Contract]) -> DataFrame:
    """One table's decoded messages, dealt out evenly.

    Files hold whole stretches of a topic, and text takes many times its stored size once it is decoded: left
    where they were read, most messages of a table could be one task's.
    """
    return decode_table(messages.hint("rebalance"), contract, contracts).drop(*PARSED_ONLY)


def run_table(
    spark: SparkSession,
    messages: DataFrame,
    contract: Contract,
    contracts: Mapping[str, Contract],
    run: DailyRun,
    run_date: str,
) -> str:
    """Archive, decode, merge and publish one table; returns the published path."""
    snapshot, laid_out = snapshot_source(spark, run, contract, run_date)
    if snapshot is None and not run.bootstrap:
        raise FileNotFoundError(
            f"no snapshot {run_date} for {contract.table_name}; run with bootstrap for a first run"
        )
    decoded = decode_evenly(messages, contract, contracts).persist()
    try:
        write_quarantine(table_rejects(decoded), run.quarantine, run_date, contract.table_name)
        kept = accepted(decoded)
        lake_append(raw_changes(kept, contract).drop("partition", "offset"), lake_path(run.lake, contract))
        changes = curate(kept, contract)
        if laid_out:
            # Unchanged rows keep the layout they were read in; only changed rows move.
            merged = snapshot_merge(
                snapshot, changes, contract, bootstrap=run.bootstrap,
                prepare_changed=lambda rows: group_by_day(rows, contract),
            )
            return snapshot_publish(merged, run.pool, contract, next_day(run_date), rebalance=False)
        merged = snapshot_merge(snapshot, changes, contract, bootstrap=run.bootstrap)
        return snapshot_publish(merged, run.pool, contract, next_day(run_date))
    finally:
        decoded.unpersist()


def daily_pipeline(
    spark: SparkSession,
    messages: DataFrame,
    contracts: Mapping[str, Contract],
    run: DailyRun,
    run_date: str,
    group: str,
    history: DataFrame | None = None,
    tables: DataFrame | None = None,
    raise_on_failure: bool = True,
    clock: Callable[[], datetime] = _now,
) -> DataFrame:
    """Run the daily batch for `run_date`; returns this run's history rows.

    With `history` (and the listed `tables`), tables whose latest attempt for
    the day succeeded are skipped. Without it every contract table runs.
    """
    start_ms, end_ms = daily_range(run_date)
    scoped = in_broker_range(
        messages,
        datetime.fromtimestamp(start_ms / 1000, tz=timezone.utc),
        datetime.fromtimestamp(end_ms / 1000, tz=timezone.utc),
    )
    names = sorted(contracts)
    if history is not None:
        listed = tables if tables is not None else spark.createDataFrame([(n,) for n in names], "table_name string")
        todo = {r["table_name"] for r in pending_jobs(listed, history, group, run_date).collect()}
        names = [n for n in names if n in todo]

    write_quarantine(unrouted_messages(scoped, contracts), run.quarantine, run_date, UNROUTED)

    scheduled = datetime.fromisoformat(run_date).replace(tzinfo=timezone.utc)
    one_writer = Lock()

    def one(name: str) -> Outcome:
        started = clock()
        try:
            run_table(spark, scoped, contracts[name], contracts, run, run_date)
            outcome = Outcome(name, started, clock())
        except Exception as exc:
            outcome = Outcome(name, started, clock(), error="".join(traceback.format_exception(exc)))
        with one_writer:  # recorded at once, so that a run killed later need not repeat this table
            audit_append(history_rows(spark, [outcome], group, scheduled), run.history, "scheduled_timestamp")
        return outcome

    with ThreadPoolExecutor(max_workers=max(1, run.max_workers)) as pool:
        outcomes = list(pool.map(one, names))

    rows = history_rows(spark, outcomes, group, scheduled)
    failed = [o for o in outcomes if o.error is not None]
    if failed and raise_on_failure:
        raise RunFailed(f"{len(failed)} of {len(outcomes)} tables failed: {[o.table_name for o in failed]}")
    return rows


def backfill(
    spark: SparkSession,
    messages: DataFrame,
    contracts: Mapping[str, Contract],
    run: DailyRun,
    dates: list[str],
    group: str,
) -> list[DataFrame]:
    """Run the daily batch for consecutive dates, each merging onto the previous output."""
    return [daily_pipeline(spark, messages, contracts, run, d, group) for d in dates]
