"""Daily snapshots: read through today's contract, publish one dated folder.

Layout: ``<pool>/<source>/<table_name>/snapshot=<yyyy-MM-dd>/``. The run for
day D reads snapshot D and writes snapshot D + 1, so each published folder is
also the next day's input.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakewright.contracts import Contract
from lakewright.functions.timefmt import hour_label

AUDIT_COLUMN = "_audit_write_time"
DAY_COLUMN = "_partition_day"


def snapshot_path(pool: str, contract: Contract, date: str) -> str:
    return f"{pool.rstrip('/')}/{contract.source_type.lower()}/{contract.table_name}/snapshot={date}"


def snapshot_scan(spark: SparkSession, path: str, contract: Contract) -> DataFrame:
    """A snapshot read with the contract as read schema.

    Fields the contract adds read as NULL, fields it removed and the audit
    column are not read at all (the Parquet scan's ReadSchema shows only the
    contract's columns). Values are not changed.
    """
    df = spark.read.schema(contract.snapshot_schema).parquet(path)
    return df.select(*contract.snapshot_columns)


# Characters of a time label yyyy-MM-ddTHH that name a partition of each type.
PARTITION_TYPES = {"HOUR": 13, "DAY": 10, "MONTH": 7, "YEAR": 4}


def partition_day(contract: Contract):
    """The partition label of a row: its hour, day, month or year in UTC (NULL stays NULL)."""
    label = hour_label(F.unix_millis(F.col(contract.partition.partition_column)))
    return F.substring(label, 1, PARTITION_TYPES[contract.partition.partition_type.upper()])


def partition_start(contract: Contract):
    """The first moment of a row's partition, as a timestamp."""
    label, start = partition_day(contract), "0001-01-01T00"
    full = F.concat(label, F.substring(F.lit(start), F.length(label) + 1, F.lit(len(start))), F.lit(":00:00Z"))
    return full.cast("timestamp")


def group_by_day(rows: DataFrame, contract: Contract) -> DataFrame:
    """Bring rows of one partition day together, so each day gets few files.

    A rebalance, not a plain repartition: a day holding a large share of the
    rows (changes cluster on recent days) is split across tasks by AQE.
    """
    if not contract.partition:
        return rows
    return rows.withColumn("_day", partition_day(contract)).hint("rebalance", "_day").drop("_day")


def with_layout(snapshot: DataFrame, contract: Contract, rebalance: bool = True) -> tuple[DataFrame, list[str]]:
    """Add the day bucket of the contract's partition column; sort by clustering columns.

    Returns the frame and the partition columns to write by. With `rebalance`,
    rows are shuffled by day first (AQE splits a skewed day); without it each
    task writes the days it holds, which suits input already laid out by day.
    Rows are sorted by day and the clustered columns within each task, so
    Parquet min/max statistics let readers skip row groups when filtering on a
    clustered column.
    """
    part_cols: list[str] = []
    df = snapshot
    if contract.partition:
        df = df.withColumn(DAY_COLUMN, partition_day(contract))
        part_cols = [DAY_COLUMN]
        if rebalance:
            df = df.hint("rebalance", DAY_COLUMN)
    sort_cols = part_cols + list(contract.clustered_columns)
    if sort_cols:
        df = df.sortWithinPartitions(*sort_cols)
    return df, part_cols


def snapshot_publish(
    snapshot: DataFrame,
    pool: str,
    contract: Contract,
    date: str,
    write_time: datetime | None = None,
    rebalance: bool = True,
) -> str:
    """Write the snapshot for `date` with an audit time, replacing that date's files.

    Pass ``rebalance=False`` when the rows already arrive grouped by day (an
    unchanged part read from a day-partitioned snapshot plus changed rows
    grouped with :func:`group_by_day`): the snapshot is then written without
    a shuffle of its unchanged rows.
    """
    ts = F.lit(write_time).cast("timestamp") if write_time else F.current_timestamp()
    out = snapshot.select(*contract.snapshot_columns).withColumn(AUDIT_COLUMN, ts)
    laid, parts = with_layout(out, contract, rebalance=rebalance)
    path = snapshot_path(pool, contract, date)
    writer = laid.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    return path


def read_published(spark: SparkSession, path: str, contract: Contract) -> DataFrame:
    """A published snapshot with its audit column (partition bucket dropped)."""
    df = spark.read.parquet(path)
    return df.select(*contract.snapshot_columns, AUDIT_COLUMN)
