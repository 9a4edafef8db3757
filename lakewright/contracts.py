"""Table contracts: the schema, merge key, layout and quality rules of a table.

A contract is JSON configuration, one document per table and version. The
contract table holds one row per (table, version), so it is small and is read
on the driver; everything a contract drives runs on executors.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, functions as F, types as T

# Contract field types and the Spark types they map to. INTEGER is 64-bit.
SPARK_TYPES: dict[str, T.DataType] = {
    "INTEGER": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(),
    "DECIMAL": T.DecimalType(38, 9),
}

# Source kinds that can be ingested, in the order topic routing tests them.
INGEST_SOURCES = ("MYSQL", "POSTGRESQL", "MONGODB", "DYNAMODB")



@dataclass(frozen=True)
class Rule:
    rule: str
    hint: str | None = None
    assertion: float | None = None
    values: tuple[str, ...] | None = None


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    nullable: bool = True
    doc: str | None = None
    rules: tuple[Rule, ...] = ()

    @property
    def spark_type(self) -> T.DataType:
        return SPARK_TYPES[self.type]


@dataclass(frozen=True)
class Partition:
    source_column: str
    partition_column: str
    partition_type: str = "DAY"
    partition_filter_required: bool = False


@dataclass(frozen=True)
class Contract:
    table_name: str
    source_type: str
    fields: tuple[Field, ...]
    constraint_keys: tuple[str, ...]
    partition: Partition | None = None
    clustered_columns: tuple[str, ...] = ()
    version: int = 1
    topic: str | None = None
    effective_from: datetime | None = None
    raw: dict[str, Any] = field(default_factory=dict, compare=False, hash=False)

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    def get_field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    @property
    def schema(self) -> T.StructType:
        """Typed contract fields, all nullable (deletes may blank any of them)."""
        return T.StructType([T.StructField(f.name, f.spark_type, True) for f in self.fields])

    @property
    def snapshot_schema(self) -> T.StructType:
        """Columns of a daily snapshot without its audit column."""
        cols = list(self.schema.fields)
        if self.partition:
            cols.append(T.StructField(self.partition.partition_column, T.TimestampType(), True))
        cols.append(T.StructField("_is_deleted", T.BooleanType(), True))
        return T.StructType(cols)

    @property
    def snapshot_columns(self) -> list[str]:
        return self.snapshot_schema.fieldNames()


def _rule(d: dict[str, Any]) -> Rule:
    assertion = d.get("assertion")
    values = d.get("values")
    return Rule(
        rule=str(d["rule"]),
        hint=d.get("hint"),
        assertion=None if assertion is None else float(assertion),
        values=None if values is None else tuple(str(v) for v in values),
    )


def parse_contract(text: str | dict[str, Any], **meta: Any) -> Contract:
    """Parse one contract document. `assertion` may be a number or quoted number."""
    d = json.loads(text) if isinstance(text, str) else text
    fields = tuple(
        Field(
            name=f["name"],
            type=str(f["type"]).upper(),
            nullable=bool(f.get("nullable", True)),
            doc=f.get("doc"),
            rules=tuple(_rule(r) for r in f.get("rules") or ()),
        )
        for f in d["schema"]["fields"]
    )
    part = d.get("table_partition")
    partition = (
        Partition(
            source_column=part["source_column"],
            partition_column=part["partition_column"],
            partition_type=str(part.get("partition_type") or "DAY").upper(),
            partition_filter_required=bool(part.get("partition_filter_required", False)),
        )
        if part
        else None
    )
    return Contract(
        table_name=d["table_name"],
        source_type=str(d["source_type"]).upper(),
        fields=fields,
        constraint_keys=tuple(d.get("constraint_keys") or ()),
        partition=partition,
        clustered_columns=tuple(d.get("clustered_columns") or ()),
        raw=d,
        **meta,
    )


def load_contracts(contracts: DataFrame, as_of: datetime | str | None = None) -> dict[str, Contract]:
    """Latest contract version per table, optionally as effective on `as_of`.

    `contracts` has the columns of the contract table: table_name, source_type,
    topic, version, effective_from, contract. Returns {table_name: Contract}.
    """
    df = contracts
    if as_of is not None:
        df = df.where(F.col("effective_from") <= F.lit(as_of).cast("timestamp"))
    latest = (
        df.groupBy("table_name", "source_type")
        .agg(F.max_by(F.struct("version", "topic", "effective_from", "contract"), "version").alias("c"))
        .select("c.*")
    )
    rows = latest.collect()
    out: dict[str, Contract] = {}
    for r in rows:
        c = parse_contract(r["contract"], version=r["version"], topic=r["topic"], effective_from=r["effective_from"])
        if c.table_name in out:
            # Table names identify logs, snapshots and history rows; two sources may not share one.
            raise ValueError(f"table {c.table_name!r} has contracts from two sources")
        out[c.table_name] = c
    return out


def contract_versions(contracts: DataFrame, table_name: str) -> list[Contract]:
    """All versions of one table's contract, oldest first."""
    rows = (
        contracts.where(F.col("table_name") == table_name)
        .select("version", "topic", "effective_from", "contract")
        .collect()
    )
    return sorted(
        (parse_contract(r["contract"], version=r["version"], topic=r["topic"], effective_from=r["effective_from"]) for r in rows),
        key=lambda c: c.version,
    )
