"""Rejected messages with the first reason they fail, in one pass over all topics.

Batch and streaming share these checks (see :mod:`lakewright.operators.routing`),
so a message the daily batch quarantines is one the stream drops too.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from lakewright.contracts import Contract
from lakewright.operators.decode import MESSAGE_ID, row_image
from lakewright.operators.routing import classify, has_contract, partition_check, route_columns


def _partition_source_text(contracts: Mapping[str, Contract]) -> Column | None:
    """The raw partition-source value of each message whose table has a partition."""
    expr = None
    for c in contracts.values():
        if not c.partition:
            continue
        mine = (F.col("_source") == c.source_type) & (F.col("_table_name") == c.table_name)
        value = F.get_json_object(row_image(c), f"$['{c.partition.source_column}']")
        expr = F.when(mine, value) if expr is None else expr.when(mine, value)
    return expr


def classify_all(messages: DataFrame, contracts: Mapping[str, Contract]) -> DataFrame:
    """Every message with its final `_reason` (NULL when accepted)."""
    df = classify(messages, contracts)
    src = _partition_source_text(contracts)
    if src is not None:
        df = df.withColumn("_reason", partition_check(F.col("_reason"), src))
    return df


def rejected_messages(messages: DataFrame, contracts: Mapping[str, Contract]) -> DataFrame:
    """topic, partition, offset, reason of every rejected message, each message once."""
    return (
        classify_all(messages, contracts)
        .where(F.col("_reason").isNotNull())
        .select(*MESSAGE_ID, F.col("_reason").alias("reason"))
        .distinct()
    )


def unrouted_messages(messages: DataFrame, contracts: Mapping[str, Contract]) -> DataFrame:
    """Messages whose topic reaches no contract, rejected from the topic alone (no parsing)."""
    r = route_columns(F.col("topic"))
    known = has_contract(r["source"], r["table_name"], contracts)
    return (
        messages.where(~known)
        .select(
            *MESSAGE_ID,
            F.when(r["source"].isNull(), F.lit("bad_topic")).otherwise(F.lit("unknown_table")).alias("reason"),
        )
        .distinct()
    )


def table_rejects(decoded: DataFrame) -> DataFrame:
    """Rejected messages of one table's decode (see :func:`decode_table`), each once."""
    return decoded.where(F.col("_reason").isNotNull()).select(*MESSAGE_ID, F.col("_reason").alias("reason")).distinct()


def rejection_counts(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("reason").count()
