"""Continuous ingest: route, decode, drop bad and expired changes, append per-table logs.

One streaming query reads every topic. Redelivered copies of a message (same
topic, partition and offset) are dropped by a watermarked streaming
deduplication. Each micro-batch is decoded with the same functions as the
daily batch and written with ``foreachBatch``:

* each table's accepted, unexpired changes go to ``<root>/<table_name>``,
  partitioned by the UTC day of ``_ts_partition`` and by batch id. A replayed
  batch overwrites exactly the partitions it wrote before (dynamic partition
  overwrite), so restarts never duplicate rows;
* rejected messages go to ``<root>/_quarantine`` with their reason, taken
  from each table's own decode (no second parse) and, for topics that reach
  no table, from the topic alone;
* per-batch counts of rejects by reason and of expired rows go to
  ``<root>/_counters``; they are gathered with ``observe`` while writing, so
  counting costs no extra pass.

Expiry follows the clock, not the data: a change whose event time is at or
before UTC midnight of (now - expiry) is dropped. It is a filter, not a
watermark, and the clock is read for every micro-batch.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from lakewright.contracts import Contract
from lakewright.dialects import dialect_of
from lakewright.functions.timefmt import expiry_cutoff_ms, second_timestamp, utc_day
from lakewright.operators.decode import MESSAGE_ID, accepted, curated_columns, decode_table
from lakewright.operators.realtime import define_live_view, realtime_sql, stored
from lakewright.operators.routing import REASONS
from lakewright.operators.quarantine import table_rejects, unrouted_messages
from lakewright.sources.messages import spread_input
from lakewright.sources.tables import path_exists

DAY = "_ts_day"
# Quarantine partition of messages whose topic reaches no table.
UNROUTED = "_unrouted"
BATCH = "_batch_id"
LOG_TAIL = ["_op", "_ts_partition", "_table_name", "_source", "_audit_write_time", "partition", "offset"]
# Stored with every log row besides the published columns: where the message came from.
LOG_STORED = ["topic", "timestamp"]
CONTRACT_DIR = "_contract"
RETENTION_DIR = "_retention"
TYPES_DIR = "_types"
ADAPTIVE = "spark.sql.adaptive.enabled"


def log_columns(contract: Contract) -> list[str]:
    return contract.snapshot_columns + dialect_of(contract.source_type).position_columns + LOG_TAIL


def log_schema(contract: Contract) -> T.StructType:
    d = dialect_of(contract.source_type)
    fields = list(contract.snapshot_schema.fields)
    fields += [T.StructField(n, t, True) for n, _, t in d.positions]
    fields += [
        T.StructField("_op", T.StringType()),
        T.StructField("_ts_partition", T.TimestampType()),
        T.StructField("_table_name", T.StringType()),
        T.StructField("_source", T.StringType()),
        T.StructField("_audit_write_time", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField(DAY, T.DateType()),
        T.StructField(BATCH, T.LongType()),
    ]
    return T.StructType(fields)


def log_rows(
    decoded: DataFrame,
    contract: Contract,
    cutoff_ms: int | None,
    write_time: Column | None = None,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Accepted changes of one table as change-log rows; with `cutoff_ms`, only later ones."""
    kept = accepted(decoded)
    if cutoff_ms is not None:
        kept = kept.where(F.col("_event_ms") > F.lit(cutoff_ms))
    return typed_rows(kept, contract, write_time, extra)


def typed_rows(decoded: DataFrame, contract: Contract, write_time: Column | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Decoded messages of one table, rejected ones too, with the columns of its change log."""
    ts = write_time if write_time is not None else F.current_timestamp()
    rows = decoded.select(
        *curated_columns(contract),
        F.col("_op_lc").alias("_op"),
        second_timestamp(F.col("_event_ms")).alias("_ts_partition"),
        F.lit(contract.table_name).alias("_table_name"),
        F.lit(contract.source_type).alias("_source"),
        ts.alias("_audit_write_time"),
        "partition",
        "offset",
        *LOG_STORED,
        *extra,
    ).drop("_ts_ms")
    return rows.withColumn(DAY, utc_day(F.col("_ts_partition")))


def log_path(root: str, contract: Contract) -> str:
    return f"{root.rstrip('/')}/{contract.table_name}"


# Change logs that this process created; only those does it remove anything from.
_created: set[str] = set()
# Holds no rows, but tells readers all columns of a log.
_COLUMNS_ONLY = f"{DAY}=1970-01-01/{BATCH}=-1"


# --- Log tables ------------------------------------------------------------------

def _write_text(spark: SparkSession, path: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def _read_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    rows = spark.read.text(path).limit(1).collect()
    return rows[0]["value"] if rows else None


def create_log_table(spark: SparkSession, root: str, contract: Contract) -> str:
    """Create a table's log from its contract if absent; returns its path."""
    path = log_path(root, contract)
    if _read_text(spark, f"{path}/{CONTRACT_DIR}") is None:
        if not path_exists(spark, path):
            _created.add(path)
        _declare_columns(spark, path, contract)
        _write_text(spark, f"{path}/{RETENTION_DIR}", "0001-01-01")
        _write_text(spark, f"{path}/{CONTRACT_DIR}", json.dumps(contract.raw))
    return path


def _declare_columns(spark: SparkSession, path: str, contract: Contract) -> None:
    stored_fields = [f for f in log_schema(contract).fields if f.name not in (DAY, BATCH)]
    spark.createDataFrame([], T.StructType(stored_fields)).write.mode("append").parquet(f"{path}/{_COLUMNS_ONLY}")


def live_view(spark: SparkSession, root: str, contract: Contract, daily: str) -> DataFrame:
    """Define `<table>_real_time`, the snapshot `daily` (a relation in SQL text) overlaid with the change log."""
    path = log_path(root, contract)
    kept = f"{DAY} >= (select max(cast(value as date)) from text.`{path}/{RETENTION_DIR}`)"
    return define_live_view(spark, f"{contract.table_name}_real_time", realtime_sql(spark, daily, stored(path), contract, kept))


def stored_contract(spark: SparkSession, root: str, contract: Contract) -> Contract | None:
    from lakewright.contracts import parse_contract

    text = _read_text(spark, f"{log_path(root, contract)}/{CONTRACT_DIR}")
    return parse_contract(text) if text else None


def read_log(spark: SparkSession, root: str, contract: Contract) -> DataFrame:
    """A table's change log read with the contract as schema, expired days skipped.

    Fields the contract adds read as NULL; fields it dropped are not read. The
    retention cutoff is applied on the day partition column, so expired days
    are pruned at planning time and never scanned.
    """
    path = log_path(root, contract)
    df = spark.read.schema(log_schema(contract)).parquet(path)
    cutoff = _read_text(spark, f"{path}/{RETENTION_DIR}")
    if cutoff:
        df = df.where(F.col(DAY) >= F.lit(cutoff).cast("date"))
    return df


def expire_log(spark: SparkSession, root: str, contract: Contract, now: datetime | str, expiry_ms: int) -> str:
    """Expire day partitions that end at or before UTC midnight of (now - expiry).

    The cutoff day is recorded with the table, and every read prunes the expired days. Their files go
    at once if this process created the log; those of other logs are left to the storage's
    lifecycle rules. Returns the first kept day.
    """
    cutoff = expiry_cutoff_ms(now, expiry_ms)
    day = datetime.fromtimestamp(cutoff / 1000, tz=timezone.utc).strftime("%Y-%m-%d")
    path = log_path(root, contract)
    previous = _read_text(spark, f"{path}/{RETENTION_DIR}")
    if previous is None or previous < day:
        _write_text(spark, f"{path}/{RETENTION_DIR}", day)
    if path in _created:
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        files = hadoop(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for old in files.globStatus(hadoop(f"{path}/{DAY}=*")) or []:
            if "1970-01-01" < old.getPath().getName().removeprefix(f"{DAY}=") < day:
                files.delete(old.getPath(), True)
    return day


def evolve_log_schema(
    spark: SparkSession, root: str, contract: Contract
) -> list[tuple[str, str, str, str]]:
    """Bring a log table in line with `contract`: add new fields, drop removed ones.

    Returns (table_name, column_name, data_type, action) per old and new column.
    Raises on a field whose type changed. Nothing is rewritten: the table is
    read with the new contract, so added fields read as NULL and dropped ones
    are not read.
    """
    old = stored_contract(spark, root, contract)
    if old is None:
        create_log_table(spark, root, contract)
        old = contract
    old_types = {f.name: f.type for f in old.fields}
    new_types = {f.name: f.type for f in contract.fields}
    for name in old_types.keys() & new_types.keys():
        if old_types[name] != new_types[name]:
            raise TypeError(f"{contract.table_name}.{name} changes type {old_types[name]} -> {new_types[name]}")
    # Types of all fields the log ever had: files written under a dropped field are still there.
    ever = json.loads(_read_text(spark, f"{log_path(root, contract)}/{TYPES_DIR}") or "{}") | old_types
    for name in ever.keys() & new_types.keys():
        if ever[name] != new_types[name]:
            raise TypeError(f"{contract.table_name}.{name} was {ever[name]} before; it can't return as {new_types[name]}")
    out = []
    new_schema = {f.name: f.dataType.simpleString() for f in log_schema(contract).fields}
    old_schema = {f.name: f.dataType.simpleString() for f in log_schema(old).fields}
    hidden = {DAY, BATCH, "partition", "offset", *LOG_STORED}  # message ids, not table columns
    for name, dtype in old_schema.items():
        if name in hidden:
            continue
        out.append((contract.table_name, name, dtype, "kept" if name in new_schema else "dropped"))
    for name, dtype in new_schema.items():
        if name in hidden or name in old_schema:
            continue
        out.append((contract.table_name, name, dtype, "added"))
    if old_types != new_types:
        _write_text(spark, f"{log_path(root, contract)}/{TYPES_DIR}", json.dumps(ever | new_types))
        _write_text(spark, f"{log_path(root, contract)}/{CONTRACT_DIR}", json.dumps(contract.raw))
        _declare_columns(spark, log_path(root, contract), contract)
    return out


# --- The streaming query ------------------------------------------------------------

def _write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _rejects(rejected: DataFrame, batch_id: int, table: str, root: str) -> list[tuple[str, str, int]]:
    """Write one table's (or the unrouted topics') rejected messages; count them by reason."""
    obs = Observation(f"rejected_{table}_{batch_id}_{uuid.uuid4().hex}")
    counted = rejected.observe(obs, *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS])
    _write_partitioned(
        counted.withColumn(BATCH, F.lit(batch_id).cast("bigint")).withColumn("table_name", F.lit(table)),
        f"{root}/_quarantine",
        [BATCH, "table_name"],
    )
    return [("*", r, int(n)) for r, n in obs.get.items() if n]


def _log_write(
    batch: DataFrame, batch_id: int, contract: Contract, contracts: Mapping[str, Contract], root: str, cutoff_ms: int
) -> list[tuple[str, str, int]]:
    """Write one table's log rows and rejected messages from a single decode of its messages."""
    decoded = decode_table(batch, contract, contracts).withColumn("_expired", F.col("_event_ms") <= F.lit(cutoff_ms))
    # Only typed columns are kept: the texts they were read from take many times their room.
    typed = typed_rows(decoded, contract, extra=("_expired", "_reason")).persist()
    try:
        # Few files per event day per batch (a rebalance: AQE splits a day holding most rows).
        # Expired rows are counted after that shuffle, then dropped.
        rows = accepted(typed).drop("_reason").hint("rebalance", DAY)
        obs = Observation(f"expired_{contract.table_name}_{batch_id}_{uuid.uuid4().hex}")
        kept = (
            rows.observe(obs, F.count_if(F.col("_expired")).alias("expired"))
            .where(~F.col("_expired"))
            .drop("_expired")
            .withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        )
        _write_partitioned(kept, log_path(root, contract), [DAY, BATCH])
        counts = [(contract.table_name, "expired", int(obs.get.get("expired", 0)))]
        return counts + _rejects(table_rejects(typed), batch_id, contract.table_name, root)
    finally:
        typed.unpersist()


def process_batch(
    batch: DataFrame,
    batch_id: int,
    contracts: Mapping[str, Contract],
    root: str,
    cutoff_ms: int,
    max_workers: int = 4,
) -> None:
    """Write one micro-batch: per-table logs, quarantine and counters, idempotently.

    The tables' logs are written concurrently (each is its own Spark job over
    the cached batch), each with its rejected messages from the same decode,
    so no message is parsed twice; messages whose topic reaches no table are
    rejected from the topic alone. A batch without rows writes nothing.
    """
    spark = batch.sparkSession
    adaptive = spark.conf.get(ADAPTIVE)
    batch = spread_input(batch).persist()
    # Streams run without adaptive execution, and then rows are not brought together by day: each task
    # would write a file for every day. The batch's own plan is made by now and stays as it is.
    spark.conf.set(ADAPTIVE, "true")
    try:
        if batch.isEmpty():
            return
        with ThreadPoolExecutor(max_workers=max(1, max_workers)) as pool:
            per_table = list(
                pool.map(lambda c: _log_write(batch, batch_id, c, contracts, root, cutoff_ms), contracts.values())
            )
        counts = [row for rows in per_table for row in rows]
        counts += _rejects(unrouted_messages(batch, contracts), batch_id, UNROUTED, root)
        counters = spark.createDataFrame(counts, "table_name string, kind string, rows bigint").withColumn(
            BATCH, F.lit(batch_id).cast("bigint")
        )
        # A handful of counter rows per batch: one file.
        _write_partitioned(counters.coalesce(1), f"{root}/_counters", [BATCH])
    finally:
        spark.conf.set(ADAPTIVE, adaptive)
        batch.unpersist()


def start_ingest(
    stream: DataFrame,
    contracts: Mapping[str, Contract],
    root: str,
    checkpoint: str,
    now: datetime | str | Callable[[], datetime],
    expiry_ms: int,
    available_now: bool = True,
    processing_time: str | None = None,
    dedupe_horizon: str = "2 days",
    deduplicate: bool = True,
) -> StreamingQuery:
    """Start the ingest query; with `available_now` it stops when the input is drained.

    Each table's log is first created from its contract, or brought in line
    with a changed contract (a field whose type changed stops the start). File dumps may hold
    a message twice; a broker with a checkpoint delivers each once, so pass `deduplicate=False`.
    `now` is a clock, or a fixed time for input that was captured then.
    """
    spark = stream.sparkSession
    for contract in contracts.values():
        evolve_log_schema(spark, root, contract)
    clock = now if callable(now) else lambda: now
    if deduplicate:
        # By time of arrival: broker times of lagging partitions or old backlogs drop nothing.
        arrived = stream.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", dedupe_horizon)
        stream = arrived.dropDuplicatesWithinWatermark(MESSAGE_ID).drop("_arrived")
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: process_batch(df, bid, contracts, root, expiry_cutoff_ms(clock(), expiry_ms))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_counters(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows by reason and expired rows by table, summed over batches."""
    return (
        spark.read.parquet(f"{root}/_counters")
        .groupBy("table_name", "kind")
        .agg(F.sum("rows").alias("rows"))
    )


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/_quarantine").drop(BATCH, "table_name")
