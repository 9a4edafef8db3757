"""Reports that follow rows of several tables along time.

Like :mod:`lakewright.plans.jobs`, each is a function of (spark, folder) -> DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakewright.operators.merge import snapshot_merge
from lakewright.operators.temporal import as_of_join, valid_together
from lakewright.plans import jobs, reference_sql
from lakewright.plans.reports import orders_version_history, version_history
from lakewright.session import cut_lineage


def payment_order_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment with its order as it stood when the payment was made."""
    c = jobs._contracts(spark, folder)[jobs.PAYMENTS]
    merged = snapshot_merge(jobs._snapshot(spark, folder, c), jobs.curate_payments_changes(spark, folder), c)
    payments = merged.select("_id", "order_id", "fee", "created_at", "_is_deleted")
    orders = orders_version_history(spark, folder).select(F.col("id").alias("order_id"), "version", "status", "amount", "_is_deleted", "valid_from_ms")
    found = as_of_join(payments, orders, ["order_id"], "created_at", "valid_from_ms", "version")
    order = [F.col("as_of")[c].alias(n) for c, n in (("version", "order_version"), ("status", "order_status"), ("amount", "order_amount"), ("_is_deleted", "order_deleted"))]
    return found.select(*payments.columns, *order)


def deliveries_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every delivery: the snapshot's, then one for each change."""
    snapshot = jobs._snapshot(spark, folder, jobs._contracts(spark, folder)[jobs.DELIVERIES])
    changes = jobs.curate_deliveries_changes(spark, folder).withColumn("_sequence_number", F.col("_sequence_number").try_cast("decimal(38,0)"))
    return version_history(snapshot, changes, ["id", "order_id"], ["_ts_ms", "_shard_id", "_sequence_number"])


def order_delivery_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Which state each delivery was in while its order was in which state."""
    kept = ["version", "status", "_is_deleted", "valid_from_ms", "valid_to_ms"]
    orders = cut_lineage(orders_version_history(spark, folder).select(F.col("id").alias("order_id"), *kept))
    deliveries = cut_lineage(deliveries_version_history(spark, folder).select("order_id", "id", *kept))
    pairs = valid_together(orders, deliveries, ["order_id"], ["id"])
    return pairs.select(
        "left.order_id",
        F.col("left.version").alias("order_version"),
        F.col("right.id").alias("delivery_id"),
        F.col("right.version").alias("delivery_version"),
        F.col("left.status").alias("order_status"),
        F.col("left._is_deleted").alias("order_deleted"),
        F.col("right.status").alias("delivery_status"),
        F.col("right._is_deleted").alias("delivery_deleted"),
        "from_ms",
        "to_ms",
    )


PAYMENT_ORDER_STATE_SQL = f"""
with payments as ({reference_sql.ORACLE_SQL["merge_payments_snapshot"].replace(f"WHERE {reference_sql._IN_DAY}", "")}),
versions as ({reference_sql.ORDER_VERSIONS_SQL})
select p._id, p.order_id, p.fee, p.created_at, p._is_deleted, v.version as order_version, v.status as order_status,
  v.amount as order_amount, v._is_deleted as order_deleted
from payments p left join versions v on v.id = p.order_id and (v.valid_from_ms is null or v.valid_from_ms <= p.created_at) and p.created_at is not null
qualify row_number() over (partition by p._id order by v.version desc nulls last) = 1
"""

ORDER_DELIVERY_TIMELINE_SQL = f"""
with orders as ({reference_sql.ORDER_VERSIONS_SQL}),
changes as ({reference_sql.ORACLE_SQL["curate_deliveries_changes"]}),
versions as (
  select id, order_id, status, _is_deleted, null::bigint as ms, null::varchar as shard, null::decimal(38,0) as seq, 0 as later from daily_deliveries
  union all
  select distinct id, order_id, status, _is_deleted, _ts_ms, _shard_id, try_cast(_sequence_number as decimal(38,0)), 1
  from changes where id is not null and order_id is not null
),
deliveries as (
  select *, row_number() over w as version, lead(ms) over w as until from versions
  window w as (partition by id, order_id order by later, ms, shard nulls first, seq nulls first)
)
select o.id as order_id, o.version as order_version, d.id as delivery_id, d.version as delivery_version, o.status as order_status,
  o._is_deleted as order_deleted, d.status as delivery_status, d._is_deleted as delivery_deleted,
  greatest(o.valid_from_ms, d.ms) as from_ms, least(o.valid_to_ms, d.until) as to_ms
from orders o join deliveries d on d.order_id = o.id
where coalesce(greatest(o.valid_from_ms, d.ms), -9223372036854775808) < coalesce(least(o.valid_to_ms, d.until), 9223372036854775807)
"""

TIMELINE_SQL = {"payment_order_state": PAYMENT_ORDER_STATE_SQL, "order_delivery_timeline": ORDER_DELIVERY_TIMELINE_SQL}
