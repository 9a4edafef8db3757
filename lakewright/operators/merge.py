"""Net change per key, and the daily snapshot merge (upsert).

Top-1 per key is an aggregate, not a window: ``max(struct(order..., row...))``
is combined map-side before the shuffle, so a hot key (one id holding a large
share of all changes) is reduced inside each map task and never lands whole
on one reducer. MongoDB tables fold column by column instead: each field takes
its last non-null value, again as one partial/final aggregate.

The merge never shuffles the snapshot when the day's changed keys are few:
the net changes are computed from the changes alone, checkpointed, counted,
and, below a size bound, broadcast as the key set that splits the snapshot into
unchanged rows (map-side anti join) and changed rows. Above the bound the same
plan runs with shuffle joins.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, functions as F

from lakewright.contracts import Contract
from lakewright.dialects import Dialect, dialect_of
from lakewright.session import cut_lineage

# Changed-key sets estimated up to this size are broadcast to the snapshot scan.
BROADCAST_KEY_BYTES = 128 * 1024 * 1024


def _key_bytes(df: DataFrame, keys: list[str]) -> int:
    """Rough bytes per key row in a broadcast hash relation."""
    widths = {"bigint": 8, "int": 4, "double": 8, "boolean": 1, "timestamp": 8, "date": 4}
    types = dict(df.dtypes)
    # A null-safe join keeps rows in a general hash table: pointers and headers besides the key.
    return 64 + sum(widths.get(types[k], 64) for k in keys)


def _bounded_broadcast(key_set: DataFrame, keys: list[str], limit_bytes: int) -> DataFrame:
    """Broadcast the key set only when its counted size is within `limit_bytes`.

    `key_set` is checkpointed, so counting it reads stored rows only. Above the
    bound the joins that use it shuffle instead.
    """
    if key_set.count() * _key_bytes(key_set, keys) <= limit_bytes:
        return F.broadcast(key_set)
    return key_set


def _key_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Semi or anti join on keys where NULL equals NULL, as in the top-1 grouping.

    Spark plans null-safe equality as ordinary hash-join keys.
    """
    r = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    cond = [left[k].eqNullSafe(r[f"_k_{k}"]) for k in keys]
    return left.join(r, cond, how)


def _order(dialect: Dialect, time_col: str, rank: Column | None = None) -> list[Column]:
    lead = [rank] if rank is not None else [F.lit(1)]
    return lead + [F.col(time_col)] + dialect.order_columns()


def latest_per_key(
    changes: DataFrame,
    keys: list[str] | tuple[str, ...],
    columns: list[str],
    dialect: Dialect,
    time_col: str = "_ts_ms",
    rank_col: str | None = None,
) -> DataFrame:
    """Each key's row with the greatest (rank, time, positions...); returns `columns`.

    Rows tied on the whole order are copies of one change; the greater row
    value then decides, so the result is deterministic.
    """
    rank = F.col(rank_col) if rank_col else None
    order = _order(dialect, time_col, rank)
    values = [c for c in columns if c not in keys]
    packed = F.struct(
        F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)]).alias("o"),
        F.struct(*[F.col(c) for c in values]).alias("v"),
    )
    best = changes.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best.v")[c].alias(c) for c in values]).select(*columns)


def fold_per_key(
    changes: DataFrame,
    keys: list[str] | tuple[str, ...],
    columns: list[str],
    dialect: Dialect,
    time_col: str = "_ts_ms",
    rank_col: str | None = None,
    last_value_columns: tuple[str, ...] = ("_is_deleted",),
) -> DataFrame:
    """Per key and column, the value of the last row where it is not NULL.

    Columns in `last_value_columns` take the last row's value even when NULL.
    """
    rank = F.col(rank_col) if rank_col else None
    order = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(_order(dialect, time_col, rank))])
    aggs = []
    for c in columns:
        if c in keys:
            continue
        if c in last_value_columns:
            aggs.append(F.max(F.struct(order.alias("o"), F.col(c).alias("v")))["v"].alias(c))
        else:
            aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c))
    return changes.groupBy(*keys).agg(*aggs).select(*columns)


def net_changes(changes: DataFrame, contract: Contract, time_col: str = "_ts_ms") -> DataFrame:
    """The day's net change per key: whole last row, or a column fold for MongoDB."""
    d = dialect_of(contract.source_type)
    cols = contract.snapshot_columns
    fn = fold_per_key if d.fold else latest_per_key
    return fn(changes, list(contract.constraint_keys), cols, d, time_col=time_col)


def _ranked_changes(changes: DataFrame, contract: Contract, time_col: str) -> DataFrame:
    d = dialect_of(contract.source_type)
    ts = F.col(time_col)
    if dict(changes.dtypes).get(time_col) == "timestamp":
        ts = F.unix_micros(ts)
    return changes.select(
        *contract.snapshot_columns,
        ts.alias(time_col),
        *d.position_columns,
        F.lit(1).alias("_rank"),
    )


def overlay(
    snapshot: DataFrame,
    changes: DataFrame,
    contract: Contract,
    time_col: str = "_ts_ms",
    broadcast_key_bytes: int = BROADCAST_KEY_BYTES,
    prepare_changed: Callable[[DataFrame], DataFrame] | None = None,
    lazy: bool = False,
) -> DataFrame:
    """Snapshot overlaid with changes: one row per key, any change beating the snapshot.

    Whole-row dialects take each changed key's last change; MongoDB folds the
    changes, and fields that none of them set keep their snapshot value. Keys without
    changes pass through unchanged, in the snapshot's own layout. Deleted rows
    stay, flagged. `prepare_changed` is applied to the changed rows only (for
    example to group them by the day they are written to). With `lazy`, nothing runs until
    the result is read, and Spark chooses the joins by the sizes it then finds.
    """
    keep = (lambda df: df) if lazy else cut_lineage
    bounded = (lambda df, *_: df) if lazy else _bounded_broadcast
    prep = prepare_changed or (lambda df: df)
    d = dialect_of(contract.source_type)
    keys = list(contract.constraint_keys)
    cols = contract.snapshot_columns
    ranked = _ranked_changes(changes, contract, time_col)

    if not d.fold:
        changed = keep(latest_per_key(ranked, keys, cols, d, time_col=time_col, rank_col="_rank"))
        key_set = bounded(changed.select(*keys), keys, broadcast_key_bytes)
        unchanged = _key_join(snapshot.select(*cols), key_set, keys, "left_anti")
        return unchanged.unionByName(prep(changed))

    changed = keep(fold_per_key(ranked, keys, cols, d, time_col=time_col, rank_col="_rank"))
    key_set = bounded(changed.select(*keys), keys, broadcast_key_bytes)
    base = snapshot.select(*cols)
    unchanged = _key_join(base, key_set, keys, "left_anti")
    # What no change set keeps its value of the snapshot.
    before = _key_join(base, key_set, keys, "left_semi").select(*(F.col(c).alias(f"_was_{c}") for c in cols))
    same = reduce(and_, (changed[k].eqNullSafe(before[f"_was_{k}"]) for k in keys))
    folded = changed.join(before, same, "left").select(*(F.col(c) if c in (*keys, "_is_deleted") else F.coalesce(c, f"_was_{c}").alias(c) for c in cols))
    return unchanged.unionByName(prep(folded))


def snapshot_merge(
    snapshot: DataFrame | None,
    changes: DataFrame | None,
    contract: Contract,
    bootstrap: bool = False,
    broadcast_key_bytes: int = BROADCAST_KEY_BYTES,
    prepare_changed: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Upsert: yesterday's snapshot plus the day's typed changes gives today's snapshot.

    With no changes the snapshot passes through unchanged. With no snapshot
    the merge runs only when `bootstrap` is set (a first run); otherwise it
    refuses, so a missing snapshot is never mistaken for an empty table.
    """
    if snapshot is None:
        if not bootstrap:
            raise FileNotFoundError(
                f"no snapshot for {contract.table_name}; pass bootstrap=True for a first run"
            )
        if changes is None:
            raise ValueError("a bootstrap run needs changes")
        merged = net_changes(changes, contract)
        return prepare_changed(merged) if prepare_changed else merged
    if changes is None:
        return snapshot.select(*contract.snapshot_columns)
    return overlay(
        snapshot, changes, contract, broadcast_key_bytes=broadcast_key_bytes, prepare_changed=prepare_changed
    )
