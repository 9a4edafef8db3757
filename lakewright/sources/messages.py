"""Broker messages as DataFrames with the Kafka source's columns.

Production reads Kafka (``format("kafka")``); the same columns can come from
a dump of messages in Parquet. Both paths return key and value as strings,
plus topic, partition, offset and the broker timestamp.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from lakewright.functions.timefmt import to_epoch_ms

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
MESSAGE_COLUMNS = MESSAGE_SCHEMA.fieldNames()

# The daily batch reads one day plus a 15-minute overlap for late deliveries.
DAILY_RANGE_MS = (24 * 60 + 15) * 60 * 1000


def spread_input(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer splits than cores before CPU-heavy JSON parsing.

    A large input already has many splits and is left alone (no shuffle); a
    small dump stored as one big row group would otherwise be parsed by a
    single task. Parsing steps emit their results through generators (see
    :mod:`lakewright.operators.stage`), so filters on parsed fields stay after
    the spread.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Messages from a Parquet dump with the broker reader's columns."""
    return spread_input(spark.read.schema(MESSAGE_SCHEMA).parquet(path))


def in_broker_range(messages: DataFrame, start: datetime | str, end: datetime | str) -> DataFrame:
    """Messages with start <= broker timestamp < end (pushed down to the scan)."""
    lo = F.timestamp_millis(F.lit(to_epoch_ms(start)))
    hi = F.timestamp_millis(F.lit(to_epoch_ms(end)))
    return messages.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))


def daily_range(run_date: str) -> tuple[int, int]:
    start = to_epoch_ms(f"{run_date}T00:00:00+00:00")
    return start, start + DAILY_RANGE_MS


def change_range_scan(
    messages: DataFrame, topic: str, start: datetime | str, end: datetime | str
) -> DataFrame:
    """One topic's messages between two broker times, each message once."""
    scoped = in_broker_range(messages.where(F.col("topic") == topic), start, end)
    # Rows equal in (topic, partition, offset) are whole copies: a hash distinct keeps one.
    return scoped.select(*MESSAGE_COLUMNS).distinct()


def read_kafka_range(
    spark: SparkSession, bootstrap_servers: str, topic: str, start: datetime | str, end: datetime | str
) -> DataFrame:
    """The same range read straight from Kafka (needs the Kafka connector jar)."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingTimestamp", str(to_epoch_ms(start)))
        .option("endingTimestamp", str(to_epoch_ms(end)))
        .option("startingOffsetsByTimestampStrategy", "latest")
        .load()
        .select(
            F.col("key").cast("string"),
            F.col("value").cast("string"),
            "topic",
            "partition",
            "offset",
            "timestamp",
        )
    )


def read_message_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Messages as a stream of Parquet files arriving in `folder`."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, path: str) -> DataFrame:
    """Messages of a stored table, be it one file or a folder of files, as a stream."""
    folder, _, name = path.rstrip("/").rpartition("/")
    # Spark streams a single file only where its path is a pattern; this one fits its own name alone.
    return spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{folder}/{{{name}}}")


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int = 5_000_000,
) -> DataFrame:
    """Messages of many topics from Kafka, without end (resumes from the checkpoint).

    Each micro-batch is bounded to `max_offsets_per_trigger` messages, so a
    catch-up after downtime runs as several batches that each fit in memory.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        .load()
        .select(
            F.col("key").cast("string"),
            F.col("value").cast("string"),
            "topic",
            "partition",
            "offset",
            "timestamp",
        )
    )
