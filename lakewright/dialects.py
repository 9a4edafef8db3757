"""What differs between the four change sources: row image, log position, merge mode.

A dialect is a small record, not a class per source:

* ``positions``: log-position columns taken from the envelope's ``source``
  object, as (column, source field, Spark type).
* ``order``: how two changes of one key compare, after event time. DynamoDB
  sequence numbers have up to 21 digits and compare as whole numbers, so they
  are ordered through a 38-digit decimal.
* ``delete_image``: where a delete's row image comes from (``before``, or the
  message key for PostgreSQL).
* ``fold``: MongoDB updates are sparse, so a key's row is folded column by
  column (last non-null value wins) instead of taking the whole last row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, functions as F, types as T


@dataclass(frozen=True)
class Dialect:
    source: str
    positions: tuple[tuple[str, str, T.DataType], ...]
    delete_image: str
    fold: bool = False
    streams: bool = True

    @property
    def position_columns(self) -> list[str]:
        return [p[0] for p in self.positions]

    def order_columns(self) -> list[Column]:
        """Tie-breakers after event time, as comparable expressions."""
        out = []
        for name, _, dtype in self.positions:
            if name == "_sequence_number":
                out.append(F.col(name).cast(T.DecimalType(38, 0)))
            else:
                out.append(F.col(name))
        return out

    def neutral_positions(self) -> list[Column]:
        """Positions given to snapshot rows, which rank below every change."""
        return [F.lit(None).cast(dtype).alias(name) for name, _, dtype in self.positions]


MYSQL = Dialect(
    "MYSQL",
    (("_file", "file", T.StringType()), ("_pos", "pos", T.LongType())),
    delete_image="before",
)
POSTGRESQL = Dialect("POSTGRESQL", (("_lsn", "lsn", T.LongType()),), delete_image="key")
MONGODB = Dialect("MONGODB", (("_ord", "ord", T.LongType()),), delete_image="id", fold=True)
DYNAMODB = Dialect(
    "DYNAMODB",
    (("_shard_id", "shard_id", T.StringType()), ("_sequence_number", "sequence_number", T.StringType())),
    delete_image="before",
)

DIALECTS = {d.source: d for d in (MYSQL, POSTGRESQL, MONGODB, DYNAMODB)}


def dialect_of(source_type: str) -> Dialect:
    try:
        return DIALECTS[source_type.upper()]
    except KeyError:
        raise ValueError(f"source kind {source_type!r} cannot be ingested") from None
