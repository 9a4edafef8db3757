"""Named jobs over a lake folder, each a function of (spark, folder) -> DataFrame.

The folder holds the input tables as ``<name>.parquet``: ``change_messages``
(broker messages), ``table_contracts``, the daily snapshots ``daily_orders``,
``daily_members``, ``daily_payments`` and ``daily_deliveries``, and the audit
tables ``job_history`` and ``quality_summary``. Run parameters (run date,
group, clock) are keyword arguments; their defaults describe the run these
tables were captured for: snapshots of 2026-03-14 and messages from
2026-03-13 22:30 to 2026-03-17 00:30 UTC.

Jobs that write (daily runs, publishing, streaming) write into a new folder
under the session's ``spark.checkpoint.dir`` and return what they wrote, read
back.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakewright.contracts import Contract, contract_versions, load_contracts
from lakewright.functions.timefmt import DAY_MS, to_epoch_ms
from lakewright.operators import history as hist
from lakewright.operators import profile as prof
from lakewright.operators import quality as qual
from lakewright.operators.decode import (
    accepted,
    curate,
    decode_table,
    dedupe_messages,
    flatten_patch,
    lake_changes,
    patch_form,
    raw_changes,
)
from lakewright.operators.merge import net_changes, snapshot_merge
from lakewright.operators.quarantine import rejected_messages
from lakewright.operators.realtime import changed_rows, define_daily_view, publish_view, realtime_view, stored, unchanged_rows
from lakewright.operators.routing import topic_route
from lakewright.functions.envelope import mongo_key_id
from lakewright.plans.daily import DailyRun, backfill, daily_pipeline, next_day
from lakewright.plans.validation import ValidationRun, validation_pipeline
from lakewright.session import cut_lineage, work_dir
from lakewright.sources.audit import audit_append, read_audit
from lakewright.sources.lake import lake_append, lake_path, read_lake
from lakewright.sources.messages import (
    change_range_scan as scan_range,
    in_broker_range,
    read_messages,
    read_table_stream,
)
from lakewright.sources.snapshots import PARTITION_TYPES, partition_start, read_published, snapshot_path, snapshot_publish, snapshot_scan
from lakewright.sources.tables import read_table, table_path
from lakewright.streaming.ingest import (
    create_log_table,
    evolve_log_schema,
    expire_log,
    live_view,
    log_columns,
    read_counters,
    read_log,
    start_ingest,
)

# The run these tables describe.
RUN_DATE = "2026-03-14"
GROUP = "bronze-daily"
BACKFILL_GROUP = "bronze-backfill"
BACKFILL_DATES = ("2026-03-14", "2026-03-15", "2026-03-16")
VALIDATION_DATE = "2026-03-15"
STREAM_CLOCK = "2026-03-16T09:30:00+00:00"
RETENTION_CLOCK = "2026-03-17T06:00:00+00:00"
EXPIRY_MS = 172_800_000

ORDERS = "shopdb_orders"
MEMBERS = "public_members"
PAYMENTS = "billing_payments"
DELIVERIES = "logistics_deliveries"

# Which daily table holds each contract's snapshot.
DAILY_TABLES = {
    ORDERS: "daily_orders",
    MEMBERS: "daily_members",
    PAYMENTS: "daily_payments",
    DELIVERIES: "daily_deliveries",
}


def _utc(day: str) -> datetime:
    return datetime.fromisoformat(day).replace(tzinfo=timezone.utc)


def _day_window(run_date: str) -> tuple[datetime, datetime]:
    start = to_epoch_ms(_utc(run_date))
    end = start + DAY_MS + 15 * 60 * 1000
    return (
        datetime.fromtimestamp(start / 1000, tz=timezone.utc),
        datetime.fromtimestamp(end / 1000, tz=timezone.utc),
    )


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_messages(spark, table_path(folder, "change_messages"))


def _contracts(spark: SparkSession, folder: str, as_of: str | None = None) -> dict[str, Contract]:
    when = None if as_of is None else _utc(as_of)
    return load_contracts(read_table(spark, folder, "table_contracts"), as_of=when)


def _day_messages(spark: SparkSession, folder: str, run_date: str) -> DataFrame:
    return in_broker_range(_messages(spark, folder), *_day_window(run_date))


def _snapshot(spark: SparkSession, folder: str, contract: Contract) -> DataFrame:
    return snapshot_scan(spark, table_path(folder, DAILY_TABLES[contract.table_name]), contract)


def _day_changes(spark: SparkSession, folder: str, table: str, run_date: str) -> tuple[DataFrame, Contract]:
    contracts = _contracts(spark, folder)
    c = contracts[table]
    return curate(decode_table(_day_messages(spark, folder, run_date), c, contracts), c), c


# --- Routing and decoding ----------------------------------------------------------

def topic_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct topic split into cluster, database and table, with its source and contract."""
    return topic_route(_messages(spark, folder), _contracts(spark, folder))


def bad_message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected message with the first reason it fails, kept in a quarantine table."""
    path = f"{work_dir(spark, 'quarantine')}/messages"
    rejected_messages(_messages(spark, folder), _contracts(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def _raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    contracts = _contracts(spark, folder)
    c = contracts[table]
    return dedupe_messages(raw_changes(decode_table(_messages(spark, folder), c, contracts), c))


def raw_mysql_changes(spark: SparkSession, folder: str, table: str = ORDERS) -> DataFrame:
    """Accepted MySQL orders messages as raw-lake rows."""
    return _raw(spark, folder, table)


def raw_postgresql_changes(spark: SparkSession, folder: str, table: str = MEMBERS) -> DataFrame:
    """Accepted PostgreSQL members messages as raw-lake rows; a delete's image is its key."""
    return _raw(spark, folder, table)


def raw_mongodb_changes(spark: SparkSession, folder: str, table: str = PAYMENTS) -> DataFrame:
    """Accepted MongoDB payments messages as raw-lake rows, image chosen by operation."""
    return _raw(spark, folder, table)


def raw_dynamodb_changes(spark: SparkSession, folder: str, table: str = DELIVERIES) -> DataFrame:
    """Accepted DynamoDB deliveries messages as raw-lake rows (times arrive quoted)."""
    return _raw(spark, folder, table)


def mongo_patch_flatten(spark: SparkSession, folder: str, table: str = PAYMENTS) -> DataFrame:
    """Each MongoDB update patch as one flat document, with the id from the key."""
    contracts = _contracts(spark, folder)
    c = contracts[table]
    updates = accepted(decode_table(_messages(spark, folder), c, contracts)).where(F.col("_op_lc") == "u")
    ident = mongo_key_id(F.col("key"))
    out = updates.select(
        "partition",
        "offset",
        F.to_json(F.try_parse_json(ident)).alias("_id"),
        patch_form(F.col("_patch")).alias("form"),
        flatten_patch(F.col("_patch"), ident).alias("document"),
    )
    return dedupe_messages(out)


def _curated(spark: SparkSession, folder: str, table: str) -> DataFrame:
    contracts = _contracts(spark, folder)
    c = contracts[table]
    return dedupe_messages(curate(decode_table(_messages(spark, folder), c, contracts), c))


def curate_orders_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted orders change typed onto the current contract."""
    return _curated(spark, folder, ORDERS)


def curate_members_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted members change typed onto its contract; deletes carry only the key."""
    return _curated(spark, folder, MEMBERS)


def curate_payments_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted payments change typed after unwrapping extended JSON; updates are sparse."""
    return _curated(spark, folder, PAYMENTS)


def curate_deliveries_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted deliveries change typed onto its contract, with shard position."""
    return _curated(spark, folder, DELIVERIES)


# --- Scans, lake and snapshots --------------------------------------------------------

def change_range_scan(
    spark: SparkSession, folder: str, topic: str = "mysql-shop.shopdb.orders", run_date: str = RUN_DATE
) -> DataFrame:
    """One topic's messages in [run_date, run_date + 24 h 15 min), each once."""
    return scan_range(_messages(spark, folder), topic, *_day_window(run_date))


def _archive_rows(spark: SparkSession, folder: str, run_date: str) -> DataFrame:
    contracts = _contracts(spark, folder)
    msgs = _day_messages(spark, folder, run_date)
    out = None
    for c in contracts.values():
        rows = dedupe_messages(raw_changes(decode_table(msgs, c, contracts), c)).select(
            F.lit(c.table_name).alias("table_name"),
            "ts_ms",
            "op",
            "before",
            "after",
            "source",
            "_datetime_partition",
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def _archive(spark: SparkSession, folder: str, run_date: str, contracts: dict[str, Contract], lake: str) -> None:
    rows = _archive_rows(spark, folder, run_date)
    for c in contracts.values():
        lake_append(rows.where(F.col("table_name") == c.table_name).drop("table_name"), lake_path(lake, c))


def lake_replay_orders(
    spark: SparkSession, folder: str, dates: tuple[str, ...] = BACKFILL_DATES
) -> DataFrame:
    """Rebuild the orders snapshot from archived days, so that late changes lose to newer ones."""
    contracts = _contracts(spark, folder)
    c, lake = contracts[ORDERS], work_dir(spark, "lake")
    for d in dates:
        _archive(spark, folder, d, contracts, lake)
    merged = snapshot_merge(_snapshot(spark, folder, c), lake_changes(read_lake(spark, lake_path(lake, c)), c), c)
    path = snapshot_publish(merged, work_dir(spark, "pool"), c, next_day(dates[-1]))
    return read_published(spark, path, c).drop("_audit_write_time")


def raw_lake_archive(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Archive one day's accepted messages under lake/<source>/<table>, by event hour."""
    contracts = _contracts(spark, folder)
    lake = work_dir(spark, "lake")
    _archive(spark, folder, run_date, contracts, lake)
    out = None
    for c in contracts.values():
        back = read_lake(spark, lake_path(lake, c)).select(
            F.lit(c.table_name).alias("table_name"), "ts_ms", "op", "before", "after", "source",
            F.col("_datetime_partition").cast("string").alias("_datetime_partition"),
        )
        out = back if out is None else out.unionByName(back)
    return out


def change_volume_by_hour(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Changes per table, event hour and operation in one day's batch input."""
    return (
        _archive_rows(spark, folder, run_date)
        .groupBy("table_name", "_datetime_partition", F.lower("op").alias("op"))
        .agg(F.count(F.lit(1)).alias("changes"))
    )


def snapshot_read_current_contract(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Yesterday's orders snapshot read through the contract effective on `run_date`."""
    c = _contracts(spark, folder, as_of=run_date)[ORDERS]
    return _snapshot(spark, folder, c)


# --- Net changes and merges --------------------------------------------------------------

def latest_orders_change(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Each order's last change of the day by event time and binlog position."""
    changes, c = _day_changes(spark, folder, ORDERS, run_date)
    return net_changes(changes, c)


def latest_members_change(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Each member's last change of the day by event time and log sequence number."""
    changes, c = _day_changes(spark, folder, MEMBERS, run_date)
    return net_changes(changes, c)


def latest_deliveries_change(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Each delivery's last change of the day by event time, shard and sequence number."""
    changes, c = _day_changes(spark, folder, DELIVERIES, run_date)
    return net_changes(changes, c)


def fold_payments_changes(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Each payment document's fields folded to their last non-null value of the day."""
    changes, c = _day_changes(spark, folder, PAYMENTS, run_date)
    return net_changes(changes, c)


def merged(spark: SparkSession, folder: str, table: str, run_date: str = RUN_DATE) -> DataFrame:
    """A table's snapshot with the day's changes, not written anywhere."""
    changes, c = _day_changes(spark, folder, table, run_date)
    return snapshot_merge(_snapshot(spark, folder, c), changes, c)


def _published(spark: SparkSession, folder: str, rows: DataFrame, table: str, run_date: str) -> DataFrame:
    """Publish a merged snapshot for the next day with an audit time, and read it back."""
    c = _contracts(spark, folder)[table]
    path = snapshot_publish(rows, work_dir(spark, "pool"), c, next_day(run_date))
    return read_published(spark, path, c).drop("_audit_write_time")


def merge_orders_snapshot(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Yesterday's orders snapshot plus the day's changes, published as today's snapshot."""
    return _published(spark, folder, merged(spark, folder, ORDERS, run_date), ORDERS, run_date)


def merge_members_snapshot(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Members upsert, published; a winning delete blanks all but the key."""
    return _published(spark, folder, merged(spark, folder, MEMBERS, run_date), MEMBERS, run_date)


def merge_payments_snapshot(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Payment documents, published: the day's sparse changes folded over yesterday's snapshot."""
    return _published(spark, folder, merged(spark, folder, PAYMENTS, run_date), PAYMENTS, run_date)


def merge_deliveries_snapshot(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Deliveries upsert on the composite key (id, order_id), published."""
    return _published(spark, folder, merged(spark, folder, DELIVERIES, run_date), DELIVERIES, run_date)


def bootstrap_orders_snapshot(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """First run without a snapshot: the orders snapshot from the day's changes alone, published."""
    changes, c = _day_changes(spark, folder, ORDERS, run_date)
    return _published(spark, folder, snapshot_merge(None, changes, c, bootstrap=True), ORDERS, run_date)


def live_order_status_totals(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Live orders per status after a day of changes, and what they are worth."""
    return (
        merged(spark, folder, ORDERS, run_date).where(~F.col("_is_deleted"))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("live_orders"), F.sum("amount").alias("total_amount"))
    )


def snapshot_publish_orders(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Publish the merged orders snapshot for the next day, partitioned by order day.

    The daily orders view is pointed at the published date.
    """
    c = _contracts(spark, folder)[ORDERS]
    pool = work_dir(spark, "pool")
    path = snapshot_publish(merged(spark, folder, ORDERS, run_date), pool, c, next_day(run_date))
    return publish_view(spark, f"daily_{c.table_name}", read_published(spark, path, c))


def snapshot_partition_types(spark: SparkSession, folder: str, run_date: str = RUN_DATE) -> DataFrame:
    """Rows per partition of the merged orders snapshot, published by hour, day, month and year."""
    c, pool = _contracts(spark, folder)[ORDERS], work_dir(spark, "layouts")
    rows = cut_lineage(merged(spark, folder, ORDERS, run_date))
    out = []
    for kind in PARTITION_TYPES:
        laid = replace(c, partition=replace(c.partition, partition_type=kind))
        path = snapshot_publish(rows, f"{pool}/{kind}", laid, next_day(run_date))
        parts = spark.read.parquet(path).groupBy(partition_start(laid).alias("partition_start")).agg(F.count("*").alias("row_count"))
        out.append(parts.select(F.lit(kind).alias("partition_type"), "partition_start", "row_count"))
    return reduce(DataFrame.unionByName, out)


# --- Daily runs ----------------------------------------------------------------------------

def _daily_run(spark: SparkSession, folder: str, output: str | None = None) -> DailyRun:
    root = output or work_dir(spark, "daily")
    return DailyRun(
        lake=f"{root}/lake",
        pool=f"{root}/pool",
        history=f"{root}/job_history",
        quarantine=f"{root}/quarantine",
        base_snapshots={t: table_path(folder, n) for t, n in DAILY_TABLES.items()},
        base_date=RUN_DATE,
    )


def daily_snapshot_run(
    spark: SparkSession, folder: str, run_date: str = RUN_DATE, group: str = GROUP, output: str | None = None
) -> DataFrame:
    """The daily batch for one group and date: one history row per pending table.

    Give each day's run the same `output` folder, and it merges onto the snapshot of the day before. The tables
    in `folder` are the snapshots of RUN_DATE; a run for another date fails without the one before it.
    """
    run = _daily_run(spark, folder, output)
    return daily_pipeline(
        spark,
        _messages(spark, folder),
        _contracts(spark, folder),
        run,
        run_date,
        group,
        history=read_table(spark, folder, "job_history"),
        tables=read_table(spark, folder, "table_contracts").select("table_name"),
    )


def backfilled(
    spark: SparkSession, folder: str, dates: tuple[str, ...] = BACKFILL_DATES, group: str = BACKFILL_GROUP
) -> tuple[dict[str, Contract], DailyRun]:
    """Run the batch day by day; returns the contracts and where the runs wrote."""
    run = _daily_run(spark, folder)
    contracts = _contracts(spark, folder)
    backfill(spark, _messages(spark, folder), contracts, run, list(dates), group)
    return contracts, run


def daily_snapshot_backfill(
    spark: SparkSession, folder: str, dates: tuple[str, ...] = BACKFILL_DATES, group: str = BACKFILL_GROUP
) -> DataFrame:
    """Run the batch day by day; returns the orders snapshot after the last day."""
    contracts, run = backfilled(spark, folder, dates, group)
    c = contracts[ORDERS]
    return read_published(spark, snapshot_path(run.pool, c, next_day(dates[-1])), c).drop("_audit_write_time")


def pending_jobs(spark: SparkSession, folder: str, run_date: str = RUN_DATE, group: str = GROUP) -> DataFrame:
    """Tables the daily batch still has to run for the date and group."""
    return hist.pending_jobs(
        read_table(spark, folder, "table_contracts"), read_table(spark, folder, "job_history"), group, run_date
    )


def failed_jobs_report(spark: SparkSession, folder: str, run_date: str = RUN_DATE, group: str = GROUP) -> DataFrame:
    """Every failed attempt of the day for the group, with its error text."""
    return hist.failed_jobs(read_table(spark, folder, "job_history"), group, run_date)


# --- Quality ----------------------------------------------------------------------------------

def _daily(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_table(spark, folder, DAILY_TABLES[table])


def _check(spark: SparkSession, folder: str, table: str, check: qual.Check) -> DataFrame:
    return qual.check_rows(_daily(spark, folder, table), DAILY_TABLES[table], check)


def check_has_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """At least 85% of daily_orders.amount is filled."""
    return _check(spark, folder, ORDERS, qual.Check("amount", "HAS_COMPLETENESS", 0.85))


def check_is_complete(spark: SparkSession, folder: str) -> DataFrame:
    """daily_orders.created_at has no NULL."""
    return _check(spark, folder, ORDERS, qual.Check("created_at", "IS_COMPLETE"))


def check_is_contained_in(spark: SparkSession, folder: str) -> DataFrame:
    """daily_orders.status holds only the listed statuses (or NULL)."""
    values = ("PAID", "CANCELLED", "REMITTED", "PENDING")
    return _check(spark, folder, ORDERS, qual.Check("status", "IS_CONTAINED_IN", values=values))


def check_is_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """daily_payments.fee is never negative."""
    return _check(spark, folder, PAYMENTS, qual.Check("fee", "IS_NON_NEGATIVE"))


def check_is_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """daily_deliveries.id is unique and never NULL."""
    return _check(spark, folder, DELIVERIES, qual.Check("id", "IS_PRIMARY_KEY"))


def check_is_unique(spark: SparkSession, folder: str) -> DataFrame:
    """No e-mail address of daily_members occurs twice."""
    return _check(spark, folder, MEMBERS, qual.Check("email", "IS_UNIQUE"))


def _verify_all(spark: SparkSession, folder: str):
    contracts = _contracts(spark, folder)
    for name in sorted(DAILY_TABLES):
        c = contracts[name]
        checks, metrics = qual.verify_contract(_daily(spark, folder, name), c)
        yield c, checks, metrics


def verify_contract_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule of every current contract evaluated on its daily table."""
    out = None
    for _, checks, _ in _verify_all(spark, folder):
        part = checks.select("table_name", "column_name", "rule", "value", "passed")
        out = part if out is None else out.unionByName(part)
    return out


def _validation_ms(day: str) -> int:
    return to_epoch_ms(_utc(day))


def quality_metrics_rows(spark: SparkSession, folder: str, validation_date: str = VALIDATION_DATE) -> DataFrame:
    """Each metric of the contract checks as one tagged row, appended to the metrics table."""
    now = datetime.now(timezone.utc)
    path = f"{work_dir(spark, 'quality')}/quality_metrics"
    for c, _, metrics in _verify_all(spark, folder):
        part = qual.quality_metrics(metrics, _validation_ms(validation_date), c.source_type, c.table_name, now)
        audit_append(part, path, "timestamp")
    return read_audit(spark, path)


def quality_summary_rows(
    spark: SparkSession, folder: str, validation_date: str = VALIDATION_DATE, group: str = GROUP
) -> DataFrame:
    """One verdict per contract table, with one line per failed check, appended to the summary table."""
    now = datetime.now(timezone.utc)
    path = f"{work_dir(spark, 'quality')}/quality_summary"
    for c, checks, _ in _verify_all(spark, folder):
        part = qual.quality_summary(checks, _validation_ms(validation_date), c.source_type, c.table_name, group, now)
        audit_append(part, path, "timestamp")
    return read_audit(spark, path)


def pending_validations(
    spark: SparkSession, folder: str, validation_date: str = VALIDATION_DATE, group: str = GROUP
) -> DataFrame:
    """Listed tables still needing validation for the group and date."""
    return qual.pending_validations(
        read_table(spark, folder, "table_contracts"),
        read_table(spark, folder, "quality_summary"),
        group,
        _validation_ms(validation_date),
        _utc(validation_date),
    )


def quality_failure_report(
    spark: SparkSession, folder: str, validation_date: str = VALIDATION_DATE, group: str = GROUP
) -> DataFrame:
    """Failing verdicts of a validation run: which table failed and why."""
    return qual.quality_failures(
        read_table(spark, folder, "quality_summary"), group, _validation_ms(validation_date), _utc(validation_date)
    )


def validation_run(
    spark: SparkSession, folder: str, validation_date: str = VALIDATION_DATE, group: str = GROUP
) -> DataFrame:
    """Validate every pending table, store metrics and verdicts, report failures."""
    root = work_dir(spark, "quality")
    contracts = _contracts(spark, folder)
    tables = {t: _daily(spark, folder, t) for t in DAILY_TABLES}
    return validation_pipeline(
        spark,
        tables,
        contracts,
        ValidationRun(metrics=f"{root}/quality_metrics", summary=f"{root}/quality_summary"),
        group,
        _validation_ms(validation_date),
        _utc(validation_date),
        earlier_summary=read_table(spark, folder, "quality_summary"),
        report=lambda failures: failures.write.mode("overwrite").parquet(f"{root}/failure_report"),
    )


# --- Profiling and suggestions ----------------------------------------------------------------

def _profiled(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_orders").drop("_audit_write_time")


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every daily_orders column."""
    return prof.profile_columns(_profiled(spark, folder))


def _stats(spark: SparkSession, folder: str) -> DataFrame:
    return prof._column_stats(_profiled(spark, folder))


def suggest_complete(spark: SparkSession, folder: str) -> DataFrame:
    """IS_COMPLETE for columns without NULL."""
    return prof.suggest_complete(_stats(spark, folder))


def suggest_completeness_bound(spark: SparkSession, folder: str) -> DataFrame:
    """A completeness lower bound for mostly filled columns."""
    return prof.suggest_completeness_bound(_stats(spark, folder))


def suggest_column_type(spark: SparkSession, folder: str) -> DataFrame:
    """A numeric or boolean type for text columns whose values all read as one."""
    return prof.suggest_column_type(_stats(spark, folder))


def suggest_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """IS_NON_NEGATIVE for numeric columns with minimum at least zero."""
    return prof.suggest_non_negative(_stats(spark, folder))


def suggest_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed values for categorical text columns."""
    return prof.suggest_categories(prof.exact_categories(_profiled(spark, folder)))


def suggest_frequent_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent values covering 90% of a categorical text column."""
    return prof.suggest_frequent_categories(prof.exact_categories(_profiled(spark, folder)))


def rule_suggestion_run(spark: SparkSession, folder: str) -> DataFrame:
    """All suggested rules for daily_orders, as a report (nothing is stored)."""
    return prof.suggestions(_profiled(spark, folder))


# --- Streaming ---------------------------------------------------------------------------------

def ingest(
    spark: SparkSession, folder: str, now: str = STREAM_CLOCK, expiry_ms: int = EXPIRY_MS
) -> tuple[str, dict[str, Contract]]:
    """Run the streaming ingest over the messages until drained; returns the log root."""
    root = work_dir(spark, "stream")
    contracts = _contracts(spark, folder)
    stream = read_table_stream(spark, table_path(folder, "change_messages"))
    q = start_ingest(stream, contracts, f"{root}/logs", f"{root}/checkpoint", now, expiry_ms)
    q.awaitTermination()
    return f"{root}/logs", contracts


def _log(spark: SparkSession, folder: str, table: str) -> DataFrame:
    root, contracts = ingest(spark, folder)
    c = contracts[table]
    return read_log(spark, root, c).select(*log_columns(c))


def stream_orders_log(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming change log for orders."""
    return _log(spark, folder, ORDERS)


def stream_members_log(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming change log for members."""
    return _log(spark, folder, MEMBERS)


def stream_payments_log(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming change log for payments."""
    return _log(spark, folder, PAYMENTS)


def stream_deliveries_log(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming change log for deliveries."""
    return _log(spark, folder, DELIVERIES)


def stream_ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """All four change logs after one ingest, reduced to their common columns."""
    root, contracts = ingest(spark, folder)
    out = None
    for name in sorted(DAILY_TABLES):
        part = read_log(spark, root, contracts[name]).select(
            "_table_name", "_source", "_op", "_is_deleted", "_ts_partition", "topic", "partition", "offset"
        )
        out = part if out is None else out.unionByName(part)
    return out


def stream_rejection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the ingest rejected, per reason, and changes it dropped as expired, per table."""
    root, _ = ingest(spark, folder)
    return read_counters(spark, root).where(F.col("rows") > 0)


def stream_log_retention(
    spark: SparkSession, folder: str, now: str = RETENTION_CLOCK, expiry_ms: int = EXPIRY_MS
) -> DataFrame:
    """The orders log after expiring day partitions outside the retention window."""
    root, contracts = ingest(spark, folder)
    c = contracts[ORDERS]
    expire_log(spark, root, c, now, expiry_ms)
    return read_log(spark, root, c).select("partition", "offset", "id", "_ts_partition", "_op", "_is_deleted")


def stream_schema_evolve(spark: SparkSession, folder: str) -> DataFrame:
    """Log tables created from each first contract version, evolved to the latest."""
    contracts_df = read_table(spark, folder, "table_contracts")
    latest = load_contracts(contracts_df)
    root = work_dir(spark, "evolve")
    rows = []
    for name in sorted(latest):
        versions = contract_versions(contracts_df, name)
        create_log_table(spark, root, versions[0])
        before = stored(table_path(folder, DAILY_TABLES[name]))
        live_view(spark, root, versions[0], before)
        changes = evolve_log_schema(spark, root, latest[name])
        if any(action != "kept" for *_, action in changes):
            live_view(spark, root, latest[name], before)
        rows += changes
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, action string")


def _orders_log_ids(spark: SparkSession, folder: str) -> tuple[DataFrame, Contract, DataFrame]:
    root, contracts = ingest(spark, folder)
    c = contracts[ORDERS]
    return read_log(spark, root, c), c, _snapshot(spark, folder, c)


def unchanged_snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot orders no logged change touches."""
    log, c, daily = _orders_log_ids(spark, folder)
    return unchanged_rows(daily, log, list(c.constraint_keys))


def changed_snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot orders at least one logged change touches."""
    log, c, daily = _orders_log_ids(spark, folder)
    return changed_rows(daily, log, list(c.constraint_keys))


def _view(spark: SparkSession, folder: str, table: str) -> DataFrame:
    root, contracts = ingest(spark, folder)
    c = contracts[table]
    return live_view(spark, root, c, stored(table_path(folder, DAILY_TABLES[table])))


def realtime_orders_view(spark: SparkSession, folder: str) -> DataFrame:
    """Real-time orders: snapshot overlaid with the change log."""
    return _view(spark, folder, ORDERS)


def realtime_members_view(spark: SparkSession, folder: str) -> DataFrame:
    """Real-time members: snapshot overlaid with the change log."""
    return _view(spark, folder, MEMBERS)


def realtime_payments_view(spark: SparkSession, folder: str) -> DataFrame:
    """Real-time payments: the change log folded over the snapshot."""
    return _view(spark, folder, PAYMENTS)


def realtime_deliveries_view(spark: SparkSession, folder: str) -> DataFrame:
    """Real-time deliveries: snapshot overlaid with the change log."""
    return _view(spark, folder, DELIVERIES)


def realtime_rollover(
    spark: SparkSession, folder: str, dates: tuple[str, ...] = BACKFILL_DATES, now: str = RETENTION_CLOCK
) -> DataFrame:
    """The real-time orders view after its daily table moved on and old log days expired.

    The view is defined once, before the daily batches, and follows both changes.
    """
    root, contracts = ingest(spark, folder)
    c = contracts[ORDERS]
    daily = f"daily_{c.table_name}"
    define_daily_view(spark, daily, table_path(folder, DAILY_TABLES[ORDERS]), c)
    view = live_view(spark, root, c, daily)
    _, run = backfilled(spark, folder, dates)
    define_daily_view(spark, daily, snapshot_path(run.pool, c, next_day(dates[-1])), c)
    expire_log(spark, root, c, now, EXPIRY_MS)
    return spark.table(f"{c.table_name}_real_time").select(*view.columns)


def snapshot_view_reconciliation(
    spark: SparkSession, folder: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Orders where the next snapshot and the real-time view cut at the same broker time disagree."""
    root, contracts = ingest(spark, folder)
    c = contracts[ORDERS]
    _, cut = _day_window(run_date)
    log = read_log(spark, root, c).where(F.col("timestamp") < F.lit(cut).cast("timestamp"))
    a = merged(spark, folder, ORDERS, run_date)
    b = realtime_view(_snapshot(spark, folder, c), log, c)
    return reconcile(a, b, list(c.constraint_keys))


def reconcile(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Keys present in only one side, or whose values differ (NULL equals NULL)."""
    values = [x for x in a.columns if x not in keys]
    left = a.select(*keys, F.struct(*values).alias("_a"), F.lit(True).alias("in_snapshot"))
    right = b.select(*keys, F.struct(*values).alias("_b"), F.lit(True).alias("in_view"))
    j = left.join(right, keys, "full_outer")
    diffs = F.array_compact(
        F.array(*[F.when(~F.col("_a")[v].eqNullSafe(F.col("_b")[v]), F.lit(v)) for v in sorted(values)])
    )
    both = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    out = j.select(
        *keys,
        F.coalesce("in_snapshot", F.lit(False)).alias("in_snapshot"),
        F.coalesce("in_view", F.lit(False)).alias("in_view"),
        F.when(both, F.array_join(diffs, ",")).otherwise(F.lit("")).alias("differing_columns"),
    )
    return out.where(~F.col("in_snapshot") | ~F.col("in_view") | (F.col("differing_columns") != ""))
