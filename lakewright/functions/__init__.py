"""Column expressions shared by batch and streaming: JSON, typing and time.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; there is no Python UDF on any path.
"""

from lakewright.functions.coerce import coerce_text, is_numeric_text, unwrap_extended_json
from lakewright.functions.envelope import ENVELOPE_SCHEMA, SOURCE_SCHEMA, parse_envelope
from lakewright.functions.timefmt import (
    expiry_cutoff_ms,
    hour_label,
    partition_timestamp,
    second_timestamp,
    utc_day,
)

__all__ = [
    "ENVELOPE_SCHEMA",
    "SOURCE_SCHEMA",
    "coerce_text",
    "expiry_cutoff_ms",
    "hour_label",
    "is_numeric_text",
    "parse_envelope",
    "partition_timestamp",
    "second_timestamp",
    "utc_day",
    "unwrap_extended_json",
]
