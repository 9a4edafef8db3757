"""Typing JSON values onto contract types, and unwrapping MongoDB extended JSON.

Values arrive as the text Spark's JSON reader gives a string field: strings
unquoted, numbers as written, objects and arrays as compact JSON text.

* INTEGER takes whole numbers; fractions and numeric text are truncated toward
  zero (79.99 and "79.99" give 79). The integer digits are taken from the
  text (an ANSI cast of "79.99" to bigint fails, and a cast through a decimal
  would round a long fraction up).
* DOUBLE takes numbers and numeric text (not NaN or Infinity spelled out).
* STRING keeps text as is, numbers as their JSON text, containers as JSON text.
* BOOLEAN takes true or false.
* DECIMAL takes numbers and numeric text, exactly.
Anything else, absent or null gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

# A JSON-style number, optionally surrounded by white space.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Extended-JSON wrappers unwrapped one level deep, in the order they are tested.
EXTENDED_JSON_WRAPPERS = ("$date", "$numberInt", "$numberLong", "$numberDecimal")

_WRAPPER_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in EXTENDED_JSON_WRAPPERS])


# Plain decimal notation: sign, integer digits, optional fraction (no exponent).
PLAIN_DECIMAL = r"^\s*([+-]?)([0-9]*)(\.[0-9]*)?\s*$"


def is_numeric_text(v: Column) -> Column:
    return v.rlike(NUMERIC_TEXT)


def _truncated_integer(v: Column) -> Column:
    """Whole part of a numeric text, toward zero, exactly for plain decimals.

    Plain decimals keep their integer digits (no rounding of long fractions);
    exponent forms go through a 38-digit decimal.
    """
    digits = F.regexp_extract(v, PLAIN_DECIMAL, 2)
    whole = F.concat(F.regexp_extract(v, PLAIN_DECIMAL, 1), F.when(digits == "", F.lit("0")).otherwise(digits))
    via_decimal = F.trim(v).try_cast(T.DecimalType(38, 9)).try_cast("bigint")
    return F.when(v.rlike(PLAIN_DECIMAL), whole.try_cast("bigint")).otherwise(via_decimal)


def coerce_text(v: Column, contract_type: str) -> Column:
    """Type one JSON value (as text) onto a contract type."""
    t = contract_type.upper()
    if t == "STRING":
        return v
    if t == "INTEGER":
        return F.when(is_numeric_text(v), _truncated_integer(v))
    if t == "DOUBLE":
        return F.when(is_numeric_text(v), F.trim(v).try_cast("double"))
    if t == "BOOLEAN":
        return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))
    if t == "DECIMAL":
        return F.when(is_numeric_text(v), F.trim(v).try_cast(T.DecimalType(38, 9)))
    raise ValueError(f"unsupported contract type {contract_type!r}")


def wrapper_struct(v: Column) -> Column:
    """The extended-JSON wrapper fields of a value that looks like an object."""
    return F.from_json(F.when(v.startswith("{"), v), _WRAPPER_SCHEMA)


def unwrap_wrapped(w: Column, v: Column) -> Column:
    """The inner value of the first wrapper present in `w`, else `v` itself."""
    return F.coalesce(*[w[k] for k in EXTENDED_JSON_WRAPPERS], v)


def unwrap_extended_json(v: Column) -> Column:
    """Replace {"$date": x} and the number wrappers by x; keep other values.

    Only values that look like objects are parsed a second time.
    """
    return unwrap_wrapped(wrapper_struct(v), v)
