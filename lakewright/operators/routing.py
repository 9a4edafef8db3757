"""Topic routing and message classification (accept, or reject with a reason).

A topic ``cluster.database.table`` names its source kind through the cluster
(the first of mysql, postgresql, mongodb, dynamodb contained in it) and its
table as ``database_table``. Every message is then checked in a fixed order;
the first failing check is its rejection reason. The same checks run in batch
and in streaming, so both keep and drop the same messages.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, functions as F

from lakewright.contracts import INGEST_SOURCES, Contract
from lakewright.functions.coerce import is_numeric_text
from lakewright.functions.envelope import integer_text_to_long, is_object, parse_envelope, parse_source
from lakewright.functions.timefmt import valid_ms
from lakewright.operators.stage import compute_once

# Rejection reasons, in the order the checks run.
REASONS = (
    "bad_topic",
    "unknown_table",
    "null_key",
    "null_value",
    "bad_json",
    "no_payload",
    "bad_op",
    "bad_time",
    "bad_partition",
)

VALID_OPS = ("r", "c", "u", "d")


def route_columns(topic: Column) -> dict[str, Column]:
    parts = F.split(topic, r"\.", -1)
    three = F.size(parts) == 3
    cluster = F.when(three, parts[0])
    database = F.when(three, parts[1])
    table_part = F.when(three, parts[2])
    source = F.lit(None).cast("string")
    for s in reversed(INGEST_SOURCES):
        source = F.when(cluster.contains(s.lower()), F.lit(s)).otherwise(source)
    table_name = F.when(source.isNotNull(), F.concat_ws("_", database, table_part))
    return {
        "cluster": cluster,
        "database_name": database,
        "table_part": table_part,
        "source": source,
        "table_name": table_name,
    }


def has_contract(source: Column, table_name: Column, contracts: Mapping[str, Contract]) -> Column:
    cond = F.lit(False)
    for c in contracts.values():
        cond = cond | ((source == c.source_type) & (table_name == c.table_name))
    return F.coalesce(cond, F.lit(False))


def topic_route(messages: DataFrame, contracts: Mapping[str, Contract]) -> DataFrame:
    """One row per distinct topic with its parts, source kind, table and error."""
    topics = messages.select("topic").distinct()
    cols = route_columns(F.col("topic"))
    routed = topics.select("topic", *[v.alias(k) for k, v in cols.items()])
    known = has_contract(F.col("source"), F.col("table_name"), contracts)
    return routed.select(
        "topic",
        "cluster",
        "database_name",
        "table_part",
        "source",
        "table_name",
        known.alias("has_contract"),
        F.when(known, F.lit(None).cast("string"))
        .when(F.col("source").isNull(), F.lit("bad_topic"))
        .otherwise(F.lit("unknown_table"))
        .alias("error"),
    )


def topic_prefilter(contract: Contract) -> Column:
    """A cheap filter that keeps every topic routing to `contract` (pushed to the scan).

    Any topic routed to the table ends in ``.database.table``, where the two parts joined
    by an underscore give the table's name; each underscore may be the one between them.
    """
    name = contract.table_name
    splits = [f".{name[:i]}.{name[i + 1 :]}" for i, c in enumerate(name) if c == "_"]
    return reduce(or_, (F.col("topic").endswith(end) for end in splits), F.lit(False))


def classify(messages: DataFrame, contracts: Mapping[str, Contract]) -> DataFrame:
    """Messages with routing, the parsed envelope and `_reason` (NULL when accepted).

    Added columns: ``_source``, ``_table_name``, ``_op`` (as sent), ``_op_lc``,
    ``_conn_ms`` (payload.ts_ms), ``_before``, ``_after``, ``_patch``,
    ``_source_json``, ``_src`` (parsed source), ``_event_ms`` (source.ts_ms)
    and ``_reason``. The partition check needs the contract's row image, which
    :func:`lakewright.operators.decode.row_image` supplies.
    """
    r = route_columns(F.col("topic"))
    df = compute_once(
        messages,
        _source=r["source"],
        _table_name=r["table_name"],
        _env=parse_envelope(F.col("value")),
    )
    p = F.when(F.size("_env") == 1, F.get("_env", F.lit(0))["payload"])
    df = compute_once(df, _payload=p)
    p = F.col("_payload")
    df = compute_once(
        df,
        _op=p["op"],
        _op_lc=F.lower(p["op"]),
        _conn_ms=integer_text_to_long(p["ts_ms"]),
        _before=p["before"],
        _after=p["after"],
        _patch=p["patch"],
        _source_json=p["source"],
        _src=parse_source(p["source"]),
    )
    df = df.withColumn("_event_ms", valid_ms(integer_text_to_long(F.col("_src.ts_ms"))))

    no_payload = F.col("_payload").isNull()
    not_object = no_payload & ~is_object(F.col("value"))
    reason = (
        F.when(F.col("_source").isNull(), F.lit("bad_topic"))
        .when(~has_contract(F.col("_source"), F.col("_table_name"), contracts), F.lit("unknown_table"))
        .when(F.col("key").isNull(), F.lit("null_key"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when(not_object, F.lit("bad_json"))
        .when(no_payload, F.lit("no_payload"))
        .when(~F.coalesce(F.col("_op_lc").isin(*VALID_OPS), F.lit(False)), F.lit("bad_op"))
        .when(F.col("_event_ms").isNull(), F.lit("bad_time"))
    )
    return df.withColumn("_reason", reason).drop("_env", "_payload")


def partition_check(reason: Column, partition_text: Column) -> Column:
    """Add bad_partition: the partition source field is present but not numeric."""
    bad = partition_text.isNotNull() & ~is_numeric_text(partition_text)
    return F.when(reason.isNotNull(), reason).when(bad, F.lit("bad_partition"))
