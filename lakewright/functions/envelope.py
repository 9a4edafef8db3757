"""Parsing the change envelope with one `from_json` per nesting level.

Every envelope field is read as a string: Spark's JSON reader hands objects
and arrays to a string field as compact JSON text and numbers as their text,
so nothing is lost and quoted numbers parse like bare ones. A value that is
not a JSON object gives NULL instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

_S = T.StringType()

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("op", _S),
        T.StructField("ts_ms", _S),
        T.StructField("before", _S),
        T.StructField("after", _S),
        T.StructField("patch", _S),
        T.StructField("source", _S),
    ]
)

ENVELOPE_SCHEMA = T.ArrayType(T.StructType([T.StructField("payload", PAYLOAD_SCHEMA)]))

# Fields of the envelope's `source` object that any dialect uses.
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField(n, _S)
        for n in ("ts_ms", "file", "pos", "lsn", "ord", "shard_id", "sequence_number")
    ]
)

_INTEGER_TEXT = r"^\s*-?[0-9]+\s*$"


def _in_brackets(value: Column) -> Column:
    """The value as an item of an array, which any text after the value makes invalid or longer."""
    return F.concat(F.lit("["), value, F.lit("]"))


def parse_envelope(value: Column) -> Column:
    """The messages in a value, as an array: one if it is an envelope, NULL or several if not."""
    return F.from_json(_in_brackets(value), ENVELOPE_SCHEMA)


def is_object(value: Column) -> Column:
    """Whether a text is one JSON object, with nothing after it."""
    schema = T.StructType([T.StructField("items", T.ArrayType(_S)), T.StructField("_corrupt", _S)])
    listed = F.from_json(F.concat(F.lit('{"items":'), _in_brackets(value), F.lit("}")), schema, {"columnNameOfCorruptRecord": "_corrupt"})
    return F.json_object_keys(value).isNotNull() & listed["_corrupt"].isNull() & (F.size(listed["items"]) == 1)


def parse_source(source_text: Column) -> Column:
    return F.from_json(source_text, SOURCE_SCHEMA)


def integer_text_to_long(text: Column) -> Column:
    """A whole number given as text (quoted or not) to bigint; anything else NULL."""
    return F.when(text.rlike(_INTEGER_TEXT), F.trim(text).try_cast("bigint"))


def key_object_text(key: Column) -> Column:
    """The key's row image: its `payload` object if wrapped, else the key itself."""
    wrapped = F.get_json_object(key, "$.payload")
    return F.when(wrapped.startswith("{"), wrapped).otherwise(key)


def mongo_key_id(key: Column) -> Column:
    """The document id text a MongoDB key carries as `id`, wrapped in `payload` or not."""
    return F.coalesce(F.get_json_object(key, "$.payload.id"), F.get_json_object(key, "$.id"))
