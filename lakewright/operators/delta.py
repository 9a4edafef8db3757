"""What changed between two snapshots of a table, and what each change altered in a row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from lakewright.contracts import Contract
from lakewright.operators.decode import accepted, decode_table
from lakewright.session import cut_lineage


def _digest(columns: list[str]) -> Column:
    """128 bits that tell rows apart; NULL is told from any value."""
    nulls = F.concat(*(F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns))
    return F.struct(*(F.xxhash64(F.lit(seed), nulls, *columns).alias(f"h{seed}") for seed in (1, 2)))


def row_key(keys: list[str], row: str = "") -> Column:
    """The key of a row as text, its values joined by a slash."""
    return F.array_join(F.array(*(F.coalesce(F.col(f"{row}{k}").cast("string"), F.lit("null")) for k in keys)), "/")


def snapshot_delta(old: DataFrame, new: DataFrame, contract: Contract) -> DataFrame:
    """Rows that differ: the complete new row, `_change` and `_changed_columns`.

    `_change` is added, removed (only the key is filled), deleted, restored or updated. NULL equals
    NULL. Only keys and digests of all rows are compared by a shuffle; whole rows are read again for the keys
    that differ.
    """
    keys, columns = list(contract.constraint_keys), [*contract.field_names, "_is_deleted"]
    key = F.struct(*keys).alias("_key")  # a struct with NULL in it equals another, so NULL keys meet
    a, b = old.select(key, _digest(columns).alias("_old")), new.select(key, _digest(columns).alias("_new"))
    touched = cut_lineage(a.join(b, "_key", "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new"))).select("_key"))
    before, after = (df.select(key, F.struct(*contract.snapshot_columns).alias(n)).join(touched, "_key") for df, n in ((old, "old"), (new, "new")))
    rows = before.join(after, "_key", "full_outer")
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    differing = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(columns))))
    was, now = F.col("old._is_deleted"), F.col("new._is_deleted")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~was & now, "deleted").when(was & ~now, "restored").otherwise("updated")
    values = [F.col("_key")[c].alias(c) if c in keys else F.col("new")[c].alias(c) for c in contract.snapshot_columns]
    found = rows.select(*values, change.alias("_change"), F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("_changed_columns"))
    return found.where((F.size("_changed_columns") > 0) | F.col("_change").isin("added", "removed"))


def apply_delta(old: DataFrame, delta: DataFrame, contract: Contract) -> DataFrame:
    """The new snapshot, from the old one and the delta between them."""
    key = F.struct(*contract.constraint_keys)
    kept = old.withColumn("_key", key).join(delta.select(key.alias("_key")), "_key", "left_anti")
    return kept.select(*contract.snapshot_columns).unionByName(delta.where("_change <> 'removed'").select(*contract.snapshot_columns))


def altered_fields(messages: DataFrame, contract: Contract, contracts: Mapping[str, Contract]) -> DataFrame:
    """What each update altered: one row per message and field whose value differs between its two images.

    Sources that send no earlier image give no rows. Fields need not be in the contract. An absent field is
    NULL. Objects are compared whatever the order of their fields, and a text differs from a number.
    """
    updates = accepted(decode_table(messages, contract, contracts)).where("_op_lc = 'u'").select("partition", "offset", "_before", "_after").distinct()
    images = {}
    for name, image in (("before", F.col("_before")), ("after", F.col("_after"))):
        images[name] = F.try_variant_get(F.try_parse_json(image), "$", "map<string,variant>")
        images[f"{name}_text"] = F.from_json(image, "map<string,string>")
    parsed = updates.select("partition", "offset", F.inline(F.array(F.struct(*(v.alias(k) for k, v in images.items()))))).where("before is not null and after is not null")
    fields = parsed.select("*", F.explode(F.array_union(F.map_keys("before"), F.map_keys("after"))).alias("field"))

    def value(image: str) -> Column:
        found = F.try_element_at(F.col(image), F.col("field"))
        return F.when(~F.is_variant_null(found), F.to_json(found))

    def text(image: str) -> Column:
        return F.when(value(image).isNotNull(), F.try_element_at(F.col(f"{image}_text"), F.col("field")))

    altered = fields.where(~value("before").eqNullSafe(value("after")))
    return altered.select(F.lit(contract.table_name).alias("table_name"), "partition", "offset", "field", text("before").alias("old_value"), text("after").alias("new_value"))
