"""Decoding change messages: raw-lake rows, flattened MongoDB patches, typed changes.

One table's messages go through three steps, all plain column expressions:

1. :func:`classify` routes each message and parses its envelope once.
2. :func:`decode_table` keeps the table's messages, picks the row image for
   the operation (after; before or the key for deletes; the flattened patch
   for MongoDB updates) and parses it once into the contract's fields as text.
3. :func:`raw_changes` projects the six raw-lake columns;
   :func:`curate` types the fields, derives the partition timestamp, the
   delete flag and the log position.

Nothing here triggers an action, so the same functions run on batch and
streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F, types as T

from lakewright.contracts import Contract
from lakewright.dialects import dialect_of
from lakewright.functions.coerce import coerce_text, unwrap_wrapped, wrapper_struct
from lakewright.functions.envelope import integer_text_to_long, key_object_text, mongo_key_id, parse_source
from lakewright.functions.timefmt import hour_label, partition_timestamp
from lakewright.operators.routing import classify, partition_check, topic_prefilter
from lakewright.operators.stage import compute_once

MESSAGE_ID = ["topic", "partition", "offset"]
# Columns of a decoded message that nothing needs once it is decoded.
PARSED_ONLY = ["value", "_text", "_wrapped"]


# --- MongoDB update patches --------------------------------------------------

def _patch_maps(patch: Column) -> dict[str, Column]:
    pv = F.try_parse_json(patch)
    as_map = "map<string,variant>"
    return {
        "set": F.try_variant_get(pv, "$['$set']", as_map),
        "u": F.try_variant_get(pv, "$.diff.u", as_map),
        "i": F.try_variant_get(pv, "$.diff.i", as_map),
        "whole": F.try_variant_get(pv, "$", as_map),
    }


def patch_form(patch: Column) -> Column:
    """Which part of an update patch holds the new field values."""
    m = _patch_maps(patch)
    return (
        F.when(m["set"].isNotNull(), F.lit("set"))
        .when(m["u"].isNotNull() & m["i"].isNotNull(), F.lit("diff_ui"))
        .when(m["u"].isNotNull(), F.lit("diff_u"))
        .when(m["i"].isNotNull(), F.lit("diff_i"))
        .otherwise(F.lit("other"))
    )


def flatten_patch(patch: Column, id_text: Column) -> Column:
    """The flat document an update patch sets, as compact JSON text.

    First match wins: ``$set``; ``diff.u`` overlaid by ``diff.i``; ``diff.u``;
    ``diff.i``; the patch itself. ``_id`` is then set from the message key.
    ``$unset`` and ``diff.d`` remove nothing. Values keep their JSON types,
    extended JSON included.
    """
    m = _patch_maps(patch)
    empty = F.create_map().cast("map<string,variant>")
    i_keys = F.map_keys(m["i"])
    u_then_i = F.map_concat(
        F.map_filter(m["u"], lambda k, _: ~F.array_contains(i_keys, k)), m["i"]
    )
    body = (
        F.when(m["set"].isNotNull(), m["set"])
        .when(m["u"].isNotNull() & m["i"].isNotNull(), u_then_i)
        .when(m["u"].isNotNull(), m["u"])
        .when(m["i"].isNotNull(), m["i"])
        .otherwise(F.coalesce(m["whole"], empty))
    )
    with_id = F.map_concat(
        F.map_filter(body, lambda k, _: k != F.lit("_id")),
        F.create_map(F.lit("_id"), F.try_parse_json(id_text)),
    )
    return F.to_json(with_id)


def _object_text(text: Column) -> Column:
    """`text` when it is a JSON object's text, else NULL."""
    return F.when(F.trim(text).startswith("{"), F.trim(text))


def _body(obj_text: Column) -> Column:
    """The members of an object's text without its braces; NULL when empty."""
    inner = F.trim(F.substring(obj_text, F.lit(2), F.length(obj_text) - 2))
    return F.when(inner != "", inner)


def patch_image(patch: Column, id_text: Column) -> Column:
    """The update patch as the row image the contract's fields are read from.

    The chosen object bodies are joined as text in the order they apply
    (``diff.u`` then ``diff.i``), then ``_id`` from the key. Reading it with
    ``from_json`` keeps the last of repeated names, so ``diff.i`` overrides
    ``diff.u`` and the key's id replaces any ``_id``. Values keep their text
    as sent, nested objects included.
    """
    set_obj = _object_text(F.get_json_object(patch, "$['$set']"))
    u_obj = _object_text(F.get_json_object(patch, "$.diff.u"))
    i_obj = _object_text(F.get_json_object(patch, "$.diff.i"))
    whole = F.when(F.json_object_keys(patch).isNotNull(), F.trim(patch))
    bodies = (
        F.when(set_obj.isNotNull(), F.array(_body(set_obj)))
        .when(u_obj.isNotNull() & i_obj.isNotNull(), F.array(_body(u_obj), _body(i_obj)))
        .when(u_obj.isNotNull(), F.array(_body(u_obj)))
        .when(i_obj.isNotNull(), F.array(_body(i_obj)))
        .otherwise(F.array(_body(whole)))
    )
    members = F.array_compact(F.concat(bodies, F.array(F.concat(F.lit('"_id":'), id_text))))
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def mongo_delete_image(id_text: Column) -> Column:
    return F.to_json(F.struct(F.try_parse_json(id_text).alias("_id")))


# --- Row images ------------------------------------------------------------------

def row_image(contract: Contract) -> Column:
    """The JSON text the contract's fields are read from, by dialect and operation."""
    d = dialect_of(contract.source_type)
    op = F.col("_op_lc")
    if d.source == "MONGODB":
        ident = mongo_key_id(F.col("key"))
        return (
            F.when(op.isin("r", "c"), F.col("_after"))
            .when(op == "u", patch_image(F.col("_patch"), ident))
            .when(op == "d", mongo_delete_image(ident))
        )
    if d.delete_image == "key":
        return F.when(op == "d", key_object_text(F.col("key"))).otherwise(F.col("_after"))
    return F.when(op == "d", F.col("_before")).otherwise(F.col("_after"))


def _image_schema(contract: Contract) -> T.StructType:
    """Fields are read as text, but booleans as such: the text "true" is none."""
    return T.StructType([T.StructField(f.name, T.BooleanType() if f.type == "BOOLEAN" else T.StringType()) for f in contract.fields])


def parse_image(df: DataFrame, contract: Contract) -> DataFrame:
    """Add `_fields`, the contract's fields as `_image` holds them (MongoDB extended JSON unwrapped)."""
    df = compute_once(df, _text=F.from_json(F.col("_image"), _image_schema(contract)))
    if not dialect_of(contract.source_type).fold:
        return df.withColumn("_fields", F.col("_text"))
    texts = [f.name for f in contract.fields if f.type != "BOOLEAN"]
    df = compute_once(df, _wrapped=F.struct(*[wrapper_struct(F.col("_text")[n]).alias(n) for n in texts]))
    values = {n: unwrap_wrapped(F.col("_wrapped")[n], F.col("_text")[n]) for n in texts}
    return df.withColumn("_fields", F.struct(*[values.get(n, F.col("_text")[n]).alias(n) for n in contract.field_names]))


def decode_table(messages: DataFrame, contract: Contract, contracts: Mapping[str, Contract]) -> DataFrame:
    """All messages routed to `contract`'s table, with `_image`, `_fields` and `_reason`.

    `_fields` is the image parsed into the contract's fields as text (MongoDB
    extended JSON unwrapped). `_reason` is NULL for accepted messages.
    """
    df = classify(messages.where(topic_prefilter(contract)), contracts).where(
        (F.col("_source") == contract.source_type) & (F.col("_table_name") == contract.table_name)
    )
    df = parse_image(compute_once(df, _image=row_image(contract)), contract)
    if contract.partition:
        src = F.col("_fields")[contract.partition.source_column]
        df = df.withColumn("_reason", partition_check(F.col("_reason"), src))
    return df


def accepted(df: DataFrame) -> DataFrame:
    return df.where(F.col("_reason").isNull())


def dedupe_messages(df: DataFrame) -> DataFrame:
    """Rows equal in (topic, partition, offset) are one message; keep one copy.

    Copies of a message are whole copies, so everything decoded from them is
    equal too and a hash-aggregated distinct (no per-column buffers, no sort)
    removes them. `df` must carry the message id columns it is unique on.
    """
    return df.distinct()


# --- Raw lake ----------------------------------------------------------------------

def raw_columns(contract: Contract) -> list[Column]:
    d = dialect_of(contract.source_type)
    before = F.col("_before") if d.delete_image == "before" else F.lit(None).cast("string")
    if d.source == "MONGODB":
        # The raw lake keeps the flattened patch as one clean document.
        ident = mongo_key_id(F.col("key"))
        after = F.when(F.col("_op_lc") == "u", flatten_patch(F.col("_patch"), ident)).otherwise(F.col("_image"))
    elif d.source == "POSTGRESQL":
        after = F.col("_image")
    else:
        after = F.col("_after")
    return [
        F.col("_conn_ms").alias("ts_ms"),
        F.col("_op").alias("op"),
        before.alias("before"),
        after.alias("after"),
        F.col("_source_json").alias("source"),
        hour_label(F.col("_event_ms")).alias("_datetime_partition"),
    ]


def raw_changes(decoded: DataFrame, contract: Contract) -> DataFrame:
    """The six raw-lake columns of accepted messages, plus their message id."""
    return accepted(decoded).select(*raw_columns(contract), "partition", "offset")


def lake_changes(raw: DataFrame, contract: Contract, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of a table's raw lake typed onto a contract, as :func:`curate` types messages.

    Rows archived twice stay twice; merges tolerate copies. The raw columns in `keep` follow.
    """
    op = F.lower("op")
    image = F.when(op == "d", F.col("before")).otherwise(F.col("after")) if dialect_of(contract.source_type).delete_image == "before" else F.col("after")
    df = compute_once(raw, _op_lc=op, _image=image, _src=parse_source(F.col("source")))
    df = df.withColumn("_event_ms", integer_text_to_long(F.col("_src.ts_ms")))
    return parse_image(df, contract).select(*curated_columns(contract), *keep)


# --- Typed changes -------------------------------------------------------------------

def _text_only(name: str) -> Column:
    """A field's text, but NULL if the image holds a bare true or false; only such texts are parsed again."""
    text = F.col("_fields")[name]
    bare = F.from_json(F.col("_image"), T.StructType([T.StructField(name, T.BooleanType())]))[name]
    return F.when(text.isin("true", "false"), F.when(bare.isNull(), text)).otherwise(text)


def typed_fields(contract: Contract) -> list[Column]:
    """The contract's fields, typed, from `_fields` and `_image`."""
    typed = {"BOOLEAN": lambda n: F.col("_fields")[n], "STRING": _text_only}
    return [typed.get(f.type, lambda n, t=f.type: coerce_text(F.col("_fields")[n], t))(f.name).alias(f.name) for f in contract.fields]


def curated_columns(contract: Contract) -> list[Column]:
    """Typed contract fields, partition timestamp, delete flag, event time, positions."""
    d = dialect_of(contract.source_type)
    cols = typed_fields(contract)
    if contract.partition:
        src = coerce_text(F.col("_fields")[contract.partition.source_column], "INTEGER")
        cols.append(partition_timestamp(src).alias(contract.partition.partition_column))
    cols.append(F.col("_op_lc").eqNullSafe("d").alias("_is_deleted"))
    cols.append(F.col("_event_ms").alias("_ts_ms"))
    for name, src_field, dtype in d.positions:
        raw = F.col("_src")[src_field]
        val = integer_text_to_long(raw) if isinstance(dtype, T.LongType) else raw
        cols.append(val.alias(name))
    return cols


def curate(decoded: DataFrame, contract: Contract) -> DataFrame:
    """Typed change rows of accepted messages, with their message id first."""
    return accepted(decoded).select("partition", "offset", *curated_columns(contract))


def table_changes(
    messages: DataFrame,
    contract: Contract,
    contracts: Mapping[str, Contract],
) -> DataFrame:
    """Typed changes of one table (one row per delivered message, copies included)."""
    return curate(decode_table(messages, contract, contracts), contract)
