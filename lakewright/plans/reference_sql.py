"""DuckDB SQL stating what some jobs return, computed straight from the base tables.

The statements parse the messages with DuckDB's own JSON functions and rank
changes with window functions, sharing no code with the Spark jobs, so the
two can be compared row for row. Tables are expected as views under their
names (change_messages, table_contracts, daily_orders, ...). Parameters are
those of the jobs' defaults: run date 2026-03-14, group bronze-daily,
validation date 2026-03-15.
"""

from __future__ import annotations

# A JSON-style number, as text.
_NUMERIC = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _int(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({text}), '{_NUMERIC}') "
        f"THEN CAST(trunc(CAST(trim({text}) AS DOUBLE)) AS BIGINT) END"
    )


def _dbl(text: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({text}), '{_NUMERIC}') THEN CAST(trim({text}) AS DOUBLE) END"


def _bool(text: str) -> str:
    return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"


def _field(img: str, name: str, kind: str) -> str:
    text = f"json_extract_string({img}, '$.\"{name}\"')"
    if kind == "INTEGER":
        return _int(text)
    if kind == "DOUBLE":
        return _dbl(text)
    if kind == "BOOLEAN":
        return _bool(text)
    return text


# Every message once, routed, with its first rejection reason (NULL when accepted).
CLASSIFIED_MESSAGES = f"""
msg AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_messages
),
routed AS (
  SELECT *, string_split(topic, '.') AS parts FROM msg
),
src AS (
  SELECT *,
    CASE WHEN len(parts) = 3 THEN
      CASE WHEN contains(parts[1], 'mysql') THEN 'MYSQL'
           WHEN contains(parts[1], 'postgresql') THEN 'POSTGRESQL'
           WHEN contains(parts[1], 'mongodb') THEN 'MONGODB'
           WHEN contains(parts[1], 'dynamodb') THEN 'DYNAMODB' END END AS source_kind,
    CASE WHEN len(parts) = 3 THEN parts[2] || '_' || parts[3] END AS tname,
    CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v
  FROM routed
),
env AS (
  SELECT *,
    json_extract_string(v, '$.payload.op') AS op_sent,
    lower(json_extract_string(v, '$.payload.op')) AS op,
    json_extract_string(v, '$.payload.source.ts_ms') AS ts_text,
    CASE WHEN lower(json_extract_string(v, '$.payload.op')) = 'd'
         THEN json_extract(v, '$.payload.before') ELSE json_extract(v, '$.payload.after') END AS img_bd
  FROM src
),
cls AS (
  SELECT *,
    CASE
      WHEN source_kind IS NULL THEN 'bad_topic'
      WHEN NOT EXISTS (SELECT 1 FROM table_contracts c
                       WHERE c.table_name = env.tname AND c.source_type = env.source_kind) THEN 'unknown_table'
      WHEN key IS NULL THEN 'null_key'
      WHEN value IS NULL THEN 'null_value'
      WHEN v IS NULL THEN 'bad_json'
      WHEN json_type(v, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
      WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'bad_op'
      WHEN NOT coalesce(regexp_full_match(trim(ts_text), '-?[0-9]+'), false) THEN 'bad_time'
      WHEN tname = 'shopdb_orders' AND source_kind = 'MYSQL'
           AND json_extract_string(img_bd, '$.created_at') IS NOT NULL
           AND NOT regexp_full_match(trim(json_extract_string(img_bd, '$.created_at')), '{_NUMERIC}')
        THEN 'bad_partition'
    END AS reason
  FROM env
)
"""

_IN_DAY = (
    "\"timestamp\" >= TIMESTAMPTZ '2026-03-14 00:00:00+00' "
    "AND \"timestamp\" < TIMESTAMPTZ '2026-03-15 00:15:00+00'"
)

ORDERS_FIELDS = [
    ("id", "INTEGER"),
    ("customer_id", "INTEGER"),
    ("amount", "DOUBLE"),
    ("status", "STRING"),
    ("is_expired", "BOOLEAN"),
    ("created_at", "INTEGER"),
    ("updated_at", "INTEGER"),
    ("coupon_code", "STRING"),
]
MEMBERS_FIELDS = [
    ("id", "INTEGER"),
    ("email", "STRING"),
    ("full_name", "STRING"),
    ("tier", "STRING"),
    ("country", "STRING"),
    ("created_at", "INTEGER"),
    ("updated_at", "INTEGER"),
]
DELIVERIES_FIELDS = [
    ("id", "INTEGER"),
    ("order_id", "INTEGER"),
    ("member_id", "INTEGER"),
    ("carrier", "STRING"),
    ("status", "STRING"),
    ("weight_kg", "DOUBLE"),
    ("address", "STRING"),
    ("notes", "STRING"),
    ("created_at", "INTEGER"),
    ("updated_at", "INTEGER"),
]


def _names(fields) -> str:
    return ", ".join(n for n, _ in fields)


def _typed(img: str, fields) -> str:
    return ",\n    ".join(f"{_field(img, n, k)} AS {n}" for n, k in fields)


_TS = _int("json_extract_string(v, '$.payload.source.ts_ms')")

CURATED_ORDERS = f"""
{CLASSIFIED_MESSAGES},
curated AS (
  SELECT "partition", "offset", "timestamp",
    {_typed('img_bd', ORDERS_FIELDS)},
    op = 'd' AS _is_deleted,
    {_TS} AS _ts_ms,
    json_extract_string(v, '$.payload.source.file') AS _file,
    {_int("json_extract_string(v, '$.payload.source.pos')")} AS _pos
  FROM cls WHERE reason IS NULL AND tname = 'shopdb_orders' AND source_kind = 'MYSQL'
),
curated_orders AS (
  SELECT *, to_timestamp(floor(created_at / 1000)) AS order_timestamp FROM curated
)
"""

_PG_IMG = (
    "CASE WHEN op = 'd' THEN CASE WHEN json_type(key, '$.payload') = 'OBJECT' "
    "THEN json_extract(key, '$.payload') ELSE CAST(key AS JSON) END "
    "ELSE json_extract(v, '$.payload.after') END"
)

CURATED_MEMBERS = f"""
{CLASSIFIED_MESSAGES},
curated_members AS (
  SELECT "partition", "offset", "timestamp",
    {_typed(_PG_IMG, MEMBERS_FIELDS)},
    op = 'd' AS _is_deleted,
    {_TS} AS _ts_ms,
    {_int("json_extract_string(v, '$.payload.source.lsn')")} AS _lsn
  FROM cls WHERE reason IS NULL AND tname = 'public_members' AND source_kind = 'POSTGRESQL'
)
"""

CURATED_DELIVERIES = f"""
{CLASSIFIED_MESSAGES},
curated_deliveries AS (
  SELECT "partition", "offset", "timestamp",
    {_typed('img_bd', DELIVERIES_FIELDS)},
    op = 'd' AS _is_deleted,
    {_TS} AS _ts_ms,
    json_extract_string(v, '$.payload.source.shard_id') AS _shard_id,
    json_extract_string(v, '$.payload.source.sequence_number') AS _sequence_number
  FROM cls WHERE reason IS NULL AND tname = 'logistics_deliveries' AND source_kind = 'DYNAMODB'
)
"""

_ORDERS_OUT = _names(ORDERS_FIELDS) + ", order_timestamp, _is_deleted"
_MEMBERS_OUT = _names(MEMBERS_FIELDS) + ", _is_deleted"
_DELIVERIES_OUT = _names(DELIVERIES_FIELDS) + ", _is_deleted"
_SEQ = "CAST(_sequence_number AS DECIMAL(38,0))"

change_range_scan = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp"
FROM change_messages
WHERE topic = 'mysql-shop.shopdb.orders'
  AND "timestamp" >= TIMESTAMPTZ '2026-03-14 00:00:00+00'
  AND "timestamp" < TIMESTAMPTZ '2026-03-15 00:15:00+00'
"""

topic_routing = f"""
WITH t AS (SELECT DISTINCT topic FROM change_messages),
p AS (SELECT topic, string_split(topic, '.') AS parts FROM t),
r AS (
  SELECT topic,
    CASE WHEN len(parts) = 3 THEN parts[1] END AS cluster,
    CASE WHEN len(parts) = 3 THEN parts[2] END AS database_name,
    CASE WHEN len(parts) = 3 THEN parts[3] END AS table_part
  FROM p
),
s AS (
  SELECT *,
    CASE WHEN contains(cluster, 'mysql') THEN 'MYSQL'
         WHEN contains(cluster, 'postgresql') THEN 'POSTGRESQL'
         WHEN contains(cluster, 'mongodb') THEN 'MONGODB'
         WHEN contains(cluster, 'dynamodb') THEN 'DYNAMODB' END AS source
  FROM r
),
n AS (
  SELECT *, CASE WHEN source IS NOT NULL THEN database_name || '_' || table_part END AS table_name FROM s
)
SELECT topic, cluster, database_name, table_part, source, table_name,
  EXISTS (SELECT 1 FROM table_contracts c WHERE c.table_name = n.table_name AND c.source_type = n.source) AS has_contract,
  CASE WHEN EXISTS (SELECT 1 FROM table_contracts c WHERE c.table_name = n.table_name AND c.source_type = n.source) THEN NULL
       WHEN source IS NULL THEN 'bad_topic' ELSE 'unknown_table' END AS error
FROM n
"""

bad_message_quarantine = f"""
WITH {CLASSIFIED_MESSAGES}
SELECT topic, "partition", "offset", reason FROM cls WHERE reason IS NOT NULL
"""

curate_orders_changes = f"""
WITH {CURATED_ORDERS}
SELECT "partition", "offset", {_ORDERS_OUT}, _ts_ms, _file, _pos FROM curated_orders
"""

curate_members_changes = f"""
WITH {CURATED_MEMBERS}
SELECT "partition", "offset", {_MEMBERS_OUT}, _ts_ms, _lsn FROM curated_members
"""

curate_deliveries_changes = f"""
WITH {CURATED_DELIVERIES}
SELECT "partition", "offset", {_DELIVERIES_OUT}, _ts_ms, _shard_id, _sequence_number FROM curated_deliveries
"""

latest_orders_change = f"""
WITH {CURATED_ORDERS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _ts_ms DESC NULLS LAST, _file DESC NULLS LAST,
                                 _pos DESC NULLS LAST) AS rn
  FROM curated_orders WHERE {_IN_DAY}
)
SELECT {_ORDERS_OUT} FROM ranked WHERE rn = 1
"""

latest_members_change = f"""
WITH {CURATED_MEMBERS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _ts_ms DESC NULLS LAST, _lsn DESC NULLS LAST) AS rn
  FROM curated_members WHERE {_IN_DAY}
)
SELECT {_MEMBERS_OUT} FROM ranked WHERE rn = 1
"""

latest_deliveries_change = f"""
WITH {CURATED_DELIVERIES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, order_id ORDER BY _ts_ms DESC NULLS LAST,
                                 _shard_id DESC NULLS LAST, {_SEQ} DESC NULLS LAST) AS rn
  FROM curated_deliveries WHERE {_IN_DAY}
)
SELECT {_DELIVERIES_OUT} FROM ranked WHERE rn = 1
"""

bootstrap_orders_snapshot = latest_orders_change

merge_orders_snapshot = f"""
WITH {CURATED_ORDERS},
u AS (
  SELECT {_ORDERS_OUT}, 1 AS rk, _ts_ms, _file, _pos FROM curated_orders WHERE {_IN_DAY}
  UNION ALL
  SELECT id, customer_id, amount, status, is_expired, created_at, updated_at, CAST(NULL AS VARCHAR) AS coupon_code,
         order_timestamp, _is_deleted, 0, NULL, NULL, NULL
  FROM daily_orders
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY rk DESC, _ts_ms DESC NULLS LAST, _file DESC NULLS LAST,
                                 _pos DESC NULLS LAST) AS rn
  FROM u
)
SELECT {_ORDERS_OUT} FROM ranked WHERE rn = 1
"""

merge_members_snapshot = f"""
WITH {CURATED_MEMBERS},
u AS (
  SELECT {_MEMBERS_OUT}, 1 AS rk, _ts_ms, _lsn FROM curated_members WHERE {_IN_DAY}
  UNION ALL
  SELECT {_MEMBERS_OUT}, 0, NULL, NULL FROM daily_members
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY rk DESC, _ts_ms DESC NULLS LAST, _lsn DESC NULLS LAST) AS rn
  FROM u
)
SELECT {_MEMBERS_OUT} FROM ranked WHERE rn = 1
"""

merge_deliveries_snapshot = f"""
WITH {CURATED_DELIVERIES},
u AS (
  SELECT {_DELIVERIES_OUT}, 1 AS rk, _ts_ms, _shard_id, _sequence_number FROM curated_deliveries WHERE {_IN_DAY}
  UNION ALL
  SELECT {_DELIVERIES_OUT}, 0, NULL, NULL, NULL FROM daily_deliveries
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, order_id ORDER BY rk DESC, _ts_ms DESC NULLS LAST,
                                 _shard_id DESC NULLS LAST, {_SEQ} DESC NULLS LAST) AS rn
  FROM u
)
SELECT {_DELIVERIES_OUT} FROM ranked WHERE rn = 1
"""

live_order_status_totals = f"""
WITH merged AS ({merge_orders_snapshot})
SELECT status, count(*) AS live_orders, sum(amount) AS total_amount
FROM merged WHERE NOT _is_deleted GROUP BY status
"""

snapshot_read_current_contract = f"""
SELECT id, customer_id, amount, status, is_expired, created_at, updated_at, CAST(NULL AS VARCHAR) AS coupon_code,
       order_timestamp, _is_deleted
FROM daily_orders
"""

change_volume_by_hour = f"""
WITH {CLASSIFIED_MESSAGES}
SELECT tname AS table_name,
  strftime(make_timestamp(CAST(trim(ts_text) AS BIGINT) * 1000), '%Y-%m-%dT%H:00:00') AS _datetime_partition,
  op, count(*) AS changes
FROM cls
WHERE reason IS NULL AND {_IN_DAY}
GROUP BY ALL
"""

pending_jobs = """
WITH listed AS (SELECT DISTINCT table_name FROM table_contracts),
runs AS (
  SELECT * FROM job_history
  WHERE group_name = 'bronze-daily'
    AND CAST(timezone('UTC', scheduled_timestamp) AS DATE) = DATE '2026-03-14'
),
latest AS (
  SELECT table_name, max(end_timestamp) AS last_end FROM runs GROUP BY table_name
),
done AS (
  SELECT r.table_name FROM runs r JOIN latest l ON r.table_name = l.table_name
  WHERE r.end_timestamp IS NOT DISTINCT FROM l.last_end
  GROUP BY r.table_name HAVING bool_and(r.is_success)
)
SELECT table_name FROM listed WHERE table_name NOT IN (SELECT table_name FROM done)
"""

failed_jobs_report = """
SELECT table_name, start_timestamp, message FROM (
  SELECT DISTINCT * FROM job_history
  WHERE group_name = 'bronze-daily'
    AND CAST(timezone('UTC', scheduled_timestamp) AS DATE) = DATE '2026-03-14'
    AND NOT is_success
)
"""

pending_validations = """
WITH listed AS (SELECT DISTINCT table_name FROM table_contracts),
done AS (
  SELECT DISTINCT table_name FROM quality_summary
  WHERE group_name = 'bronze-daily' AND validation_date = 1773532800000 AND is_valid
    AND "timestamp" >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
)
SELECT table_name FROM listed WHERE table_name NOT IN (SELECT table_name FROM done)
"""

quality_failure_report = """
SELECT table_name, message FROM (
  SELECT DISTINCT * FROM quality_summary
  WHERE group_name = 'bronze-daily' AND validation_date = 1773532800000 AND NOT is_valid
    AND "timestamp" >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
)
"""


check_has_completeness = """
SELECT 'daily_orders' AS table_name, 'amount' AS column_name, 'Completeness' AS metric, v AS value,
       coalesce(v >= 0.85, false) AS passed
FROM (SELECT CAST(count(amount) AS DOUBLE) / NULLIF(count(*), 0) AS v FROM daily_orders)
"""

check_is_complete = """
SELECT 'daily_orders' AS table_name, 'created_at' AS column_name, 'Completeness' AS metric, v AS value,
       coalesce(v = 1, false) AS passed
FROM (SELECT CAST(count(created_at) AS DOUBLE) / NULLIF(count(*), 0) AS v FROM daily_orders)
"""

check_is_contained_in = """
SELECT 'daily_orders' AS table_name, 'status' AS column_name, 'Compliance' AS metric, v AS value,
       coalesce(v = 1, false) AS passed
FROM (SELECT CAST(count(*) FILTER (WHERE status IS NULL OR status IN ('PAID', 'CANCELLED', 'REMITTED', 'PENDING'))
             AS DOUBLE) / NULLIF(count(*), 0) AS v FROM daily_orders)
"""

check_is_non_negative = """
SELECT 'daily_payments' AS table_name, 'fee' AS column_name, 'Compliance' AS metric, v AS value,
       coalesce(v = 1, false) AS passed
FROM (SELECT CAST(count(*) FILTER (WHERE fee IS NULL OR fee >= 0) AS DOUBLE) / NULLIF(count(*), 0) AS v
      FROM daily_payments)
"""

check_is_unique = """
WITH c AS (SELECT email, count(*) AS n FROM daily_members WHERE email IS NOT NULL GROUP BY email),
u AS (SELECT CAST(count(*) FILTER (WHERE n = 1) AS DOUBLE) / NULLIF(sum(n), 0) AS v FROM c)
SELECT 'daily_members' AS table_name, 'email' AS column_name, 'Uniqueness' AS metric, v AS value,
       coalesce(v = 1, false) AS passed
FROM u
"""

check_is_primary_key = """
WITH c AS (SELECT id, count(*) AS n FROM daily_deliveries WHERE id IS NOT NULL GROUP BY id),
u AS (SELECT CAST(count(*) FILTER (WHERE n = 1) AS DOUBLE) / NULLIF(sum(n), 0) AS v FROM c),
k AS (SELECT CAST(count(id) AS DOUBLE) / NULLIF(count(*), 0) AS v FROM daily_deliveries),
both_ AS (SELECT u.v AS uv, k.v AS kv FROM u, k)
SELECT 'daily_deliveries' AS table_name, 'id' AS column_name, 'Uniqueness' AS metric, uv AS value,
       coalesce(uv = 1 AND kv = 1, false) AS passed FROM both_
UNION ALL
SELECT 'daily_deliveries', 'id', 'Completeness', kv, coalesce(uv = 1 AND kv = 1, false) FROM both_
"""

suggest_complete = """
SELECT column_name, 'IS_COMPLETE' AS rule FROM (
  UNPIVOT (SELECT
      count(*) = count(id) AS id, count(*) = count(customer_id) AS customer_id,
      count(*) = count(amount) AS amount, count(*) = count(status) AS status,
      count(*) = count(is_expired) AS is_expired, count(*) = count(created_at) AS created_at,
      count(*) = count(updated_at) AS updated_at, count(*) = count(legacy_channel) AS legacy_channel,
      count(*) = count(order_timestamp) AS order_timestamp, count(*) = count(_is_deleted) AS _is_deleted,
      count(*) > 0 AS nonempty
    FROM daily_orders)
  ON id, customer_id, amount, status, is_expired, created_at, updated_at, legacy_channel, order_timestamp,
     _is_deleted
  INTO NAME column_name VALUE complete
) WHERE complete AND nonempty
"""

suggest_non_negative = """
SELECT column_name, 'IS_NON_NEGATIVE' AS rule FROM (
  UNPIVOT (SELECT
      min(id) >= 0 AS id, min(customer_id) >= 0 AS customer_id, min(amount) >= 0 AS amount,
      min(created_at) >= 0 AS created_at, min(updated_at) >= 0 AS updated_at
    FROM daily_orders)
  ON id, customer_id, amount, created_at, updated_at
  INTO NAME column_name VALUE ok
) WHERE ok
"""


# --- MongoDB payments: flattened patches, extended JSON, fold -------------------------

PAYMENTS_FIELDS = [
    ("_id", "STRING"),
    ("member_id", "INTEGER"),
    ("order_id", "INTEGER"),
    ("fee", "DOUBLE"),
    ("notes", "STRING"),
    ("created_at", "INTEGER"),
    ("updated_at", "INTEGER"),
]


def _unwrapped(doc: str, name: str) -> str:
    text = f"json_extract_string({doc}, '$.\"{name}\"')"
    obj = f"CASE WHEN json_valid({text}) AND json_type({text}) = 'OBJECT' THEN {text} END"
    inner = ", ".join(
        f"json_extract_string({obj}, '$.\"{k}\"')" for k in ("$date", "$numberInt", "$numberLong", "$numberDecimal")
    )
    return f"coalesce({inner}, {text})"


def _typed_mongo(doc: str) -> str:
    out = []
    for n, k in PAYMENTS_FIELDS:
        v = _unwrapped(doc, n)
        expr = _int(v) if k == "INTEGER" else _dbl(v) if k == "DOUBLE" else v
        out.append(f"{expr} AS {n}")
    return ",\n    ".join(out)


CURATED_PAYMENTS = f"""
{CLASSIFIED_MESSAGES},
pay AS (
  SELECT *,
    json_extract_string(key, '$.payload.id') AS id_text,
    CASE WHEN json_valid(json_extract_string(v, '$.payload.patch'))
         THEN json_extract_string(v, '$.payload.patch') END AS p
  FROM cls WHERE reason IS NULL AND tname = 'billing_payments' AND source_kind = 'MONGODB'
),
parts AS (
  SELECT *,
    CASE WHEN json_type(p, '$."$set"') = 'OBJECT' THEN json_extract(p, '$."$set"') END AS set_obj,
    CASE WHEN json_type(p, '$.diff.u') = 'OBJECT' THEN json_extract(p, '$.diff.u') END AS u_obj,
    CASE WHEN json_type(p, '$.diff.i') = 'OBJECT' THEN json_extract(p, '$.diff.i') END AS i_obj
  FROM pay
),
docs AS (
  SELECT *,
    CASE
      WHEN op IN ('r', 'c') THEN json_extract_string(v, '$.payload.after')
      WHEN op = 'u' THEN CAST(json_merge_patch(json_merge_patch(
          CASE WHEN set_obj IS NOT NULL THEN set_obj
               WHEN u_obj IS NOT NULL AND i_obj IS NOT NULL THEN json_merge_patch(u_obj, i_obj)
               WHEN u_obj IS NOT NULL THEN u_obj
               WHEN i_obj IS NOT NULL THEN i_obj
               WHEN json_type(p) = 'OBJECT' THEN CAST(p AS JSON)
               ELSE CAST('{{}}' AS JSON) END,
          CAST('{{"_id":null}}' AS JSON)), json_object('_id', json(id_text))) AS VARCHAR)
      WHEN op = 'd' THEN CAST(json_object('_id', json(id_text)) AS VARCHAR)
    END AS doc
  FROM parts
),
curated_payments AS (
  SELECT "partition", "offset", "timestamp",
    {_typed_mongo('doc')},
    op = 'd' AS _is_deleted,
    {_TS} AS _ts_ms,
    {_int("json_extract_string(v, '$.payload.source.ord')")} AS _ord
  FROM docs
)
"""

_PAY_VALUES = [n for n, _ in PAYMENTS_FIELDS if n != "_id"]
_PAY_OUT = ", ".join(n for n, _ in PAYMENTS_FIELDS) + ", _is_deleted"


def _fold(order: str) -> str:
    cols = ",\n  ".join(f"arg_max({n}, {order}) FILTER (WHERE {n} IS NOT NULL) AS {n}" for n in _PAY_VALUES)
    return f"{cols},\n  arg_max(_is_deleted, {order}) AS _is_deleted"


curate_payments_changes = f"""
WITH {CURATED_PAYMENTS}
SELECT "partition", "offset", {_PAY_OUT}, _ts_ms, _ord FROM curated_payments
"""

fold_payments_changes = f"""
WITH {CURATED_PAYMENTS}
SELECT _id,
  {_fold("{'t': _ts_ms, 'o': coalesce(_ord, -9223372036854775807)}")}
FROM curated_payments WHERE {_IN_DAY}
GROUP BY _id
"""

merge_payments_snapshot = f"""
WITH {CURATED_PAYMENTS},
u AS (
  SELECT {_PAY_OUT}, 1 AS rk, _ts_ms, _ord FROM curated_payments WHERE {_IN_DAY}
  UNION ALL
  SELECT {_PAY_OUT}, 0, 0, 0 FROM daily_payments
)
SELECT _id,
  {_fold("{'r': rk, 't': _ts_ms, 'o': coalesce(_ord, -9223372036854775807)}")}
FROM u GROUP BY _id
"""

# --- Change logs as the stream keeps them, and the real-time views over them ---------

# Changes at or before UTC midnight of (2026-03-16 09:30 - 2 days) expire.
_KEPT = "_ts_ms > 1773446400000"
_SECOND = "floor(_ts_ms / 1000)"

stream_rejection_counts = f"""
WITH {CLASSIFIED_MESSAGES}
SELECT '*' AS table_name, reason AS kind, count(*) AS "rows" FROM cls WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT tname, 'expired', count(*) FROM cls
WHERE reason IS NULL AND CAST(trim(ts_text) AS BIGINT) <= 1773446400000 GROUP BY tname
"""

stream_ingest_run = f"""
WITH {CLASSIFIED_MESSAGES}
SELECT tname AS _table_name, source_kind AS _source, op AS _op, op = 'd' AS _is_deleted,
  to_timestamp(floor(CAST(trim(ts_text) AS BIGINT) / 1000)) AS _ts_partition, topic, "partition", "offset"
FROM cls
WHERE reason IS NULL AND CAST(trim(ts_text) AS BIGINT) > 1773446400000
"""

_LOG_IDS = f"(SELECT id FROM curated_orders WHERE {_KEPT} AND id IS NOT NULL)"

unchanged_snapshot_rows = f"""
WITH {CURATED_ORDERS}
SELECT id, customer_id, amount, status, is_expired, created_at, updated_at, CAST(NULL AS VARCHAR) AS coupon_code,
       order_timestamp, _is_deleted
FROM daily_orders WHERE id NOT IN {_LOG_IDS}
"""

changed_snapshot_rows = f"""
WITH {CURATED_ORDERS}
SELECT id, customer_id, amount, status, is_expired, created_at, updated_at, CAST(NULL AS VARCHAR) AS coupon_code,
       order_timestamp, _is_deleted
FROM daily_orders WHERE id IN {_LOG_IDS}
"""

realtime_orders_view = f"""
WITH {CURATED_ORDERS},
u AS (
  SELECT {_ORDERS_OUT}, 1 AS rk, {_SECOND} AS sec, _file, _pos FROM curated_orders WHERE {_KEPT}
  UNION ALL
  SELECT id, customer_id, amount, status, is_expired, created_at, updated_at, CAST(NULL AS VARCHAR),
         order_timestamp, _is_deleted, 0, NULL, NULL, NULL
  FROM daily_orders
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY rk DESC, sec DESC NULLS LAST, _file DESC NULLS LAST,
                                 _pos DESC NULLS LAST) AS rn
  FROM u
)
SELECT {_ORDERS_OUT} FROM ranked WHERE rn = 1
"""

realtime_members_view = f"""
WITH {CURATED_MEMBERS},
u AS (
  SELECT {_MEMBERS_OUT}, 1 AS rk, {_SECOND} AS sec, _lsn FROM curated_members WHERE {_KEPT}
  UNION ALL
  SELECT {_MEMBERS_OUT}, 0, NULL, NULL FROM daily_members
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY rk DESC, sec DESC NULLS LAST, _lsn DESC NULLS LAST) AS rn
  FROM u
)
SELECT {_MEMBERS_OUT} FROM ranked WHERE rn = 1
"""

realtime_deliveries_view = f"""
WITH {CURATED_DELIVERIES},
u AS (
  SELECT {_DELIVERIES_OUT}, 1 AS rk, {_SECOND} AS sec, _shard_id, _sequence_number
  FROM curated_deliveries WHERE {_KEPT}
  UNION ALL
  SELECT {_DELIVERIES_OUT}, 0, NULL, NULL, NULL FROM daily_deliveries
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, order_id ORDER BY rk DESC, sec DESC NULLS LAST,
                                 _shard_id DESC NULLS LAST, {_SEQ} DESC NULLS LAST) AS rn
  FROM u
)
SELECT {_DELIVERIES_OUT} FROM ranked WHERE rn = 1
"""

realtime_payments_view = f"""
WITH {CURATED_PAYMENTS},
u AS (
  SELECT {_PAY_OUT}, 1 AS rk, {_SECOND} AS sec, _ord FROM curated_payments WHERE {_KEPT}
  UNION ALL
  SELECT {_PAY_OUT}, 0, 0, 0 FROM daily_payments
)
SELECT _id,
  {_fold("{'r': rk, 's': sec, 'o': coalesce(_ord, -9223372036854775807)}")}
FROM u GROUP BY _id
"""

# --- Contract rules on the daily tables ------------------------------------------------


def _ratio(num: str) -> str:
    return f"CAST({num} AS DOUBLE) / NULLIF(count(*), 0)"


def _uniq(table: str, col: str) -> str:
    return (
        f"(SELECT CAST(count(*) FILTER (WHERE n = 1) AS DOUBLE) / NULLIF(sum(n), 0) "
        f"FROM (SELECT {col}, count(*) AS n FROM {table} WHERE {col} IS NOT NULL GROUP BY {col}))"
    )


def _rule_rows(table: str, contract_table: str, rules: list[tuple[str, str, str]]) -> str:
    parts = []
    for col, rule, arg in rules:
        if rule == "IS_PRIMARY_KEY":
            u = _uniq(table, col)
            c = f"(SELECT {_ratio(f'count({col})')} FROM {table})"
            value = f"least({u}, {c})"
            passed = f"coalesce({u} = 1 AND {c} = 1, false)"
        elif rule == "IS_UNIQUE":
            value = _uniq(table, col)
            passed = f"coalesce({value} = 1, false)"
        elif rule == "IS_COMPLETE":
            value = f"(SELECT {_ratio(f'count({col})')} FROM {table})"
            passed = f"coalesce({value} = 1, false)"
        elif rule == "HAS_COMPLETENESS":
            value = f"(SELECT {_ratio(f'count({col})')} FROM {table})"
            passed = f"coalesce({value} >= {arg}, false)"
        elif rule == "IS_NON_NEGATIVE":
            value = f"(SELECT {_ratio(f'count(*) FILTER (WHERE {col} IS NULL OR {col} >= 0)')} FROM {table})"
            passed = f"coalesce({value} = 1, false)"
        else:
            value = f"(SELECT {_ratio(f'count(*) FILTER (WHERE {col} IS NULL OR {col} IN ({arg}))')} FROM {table})"
            passed = f"coalesce({value} = 1, false)"
        parts.append(
            f"SELECT '{contract_table}' AS table_name, '{col}' AS column_name, '{rule}' AS rule, "
            f"CAST({value} AS DOUBLE) AS value, {passed} AS passed"
        )
    return "\nUNION ALL\n".join(parts)


# The rules of the latest contract versions, per table.
verify_contract_rules = "\nUNION ALL\n".join(
    [
        _rule_rows("daily_orders", "shopdb_orders", [
            ("id", "IS_PRIMARY_KEY", ""), ("amount", "IS_NON_NEGATIVE", ""), ("amount", "HAS_COMPLETENESS", "0.85"),
            ("status", "IS_CONTAINED_IN", "'PAID', 'CANCELLED', 'REMITTED', 'PENDING'"),
            ("created_at", "IS_COMPLETE", "")]),
        _rule_rows("daily_members", "public_members", [
            ("id", "IS_PRIMARY_KEY", ""), ("email", "IS_UNIQUE", ""),
            ("tier", "IS_CONTAINED_IN", "'basic', 'silver', 'gold', 'platinum'")]),
        _rule_rows("daily_payments", "billing_payments", [
            ("_id", "IS_PRIMARY_KEY", ""), ("fee", "IS_NON_NEGATIVE", ""), ("fee", "HAS_COMPLETENESS", "0.95")]),
        _rule_rows("daily_deliveries", "logistics_deliveries", [
            ("id", "IS_PRIMARY_KEY", ""), ("order_id", "IS_COMPLETE", ""),
            ("status", "IS_CONTAINED_IN", "'CREATED', 'PICKED', 'IN_TRANSIT', 'DELIVERED', 'RETURNED'"),
            ("weight_kg", "HAS_COMPLETENESS", "0.9"), ("weight_kg", "IS_NON_NEGATIVE", "")]),
    ]
)

suggest_completeness_bound = """
WITH n AS (SELECT count(*) AS rows_ FROM daily_orders),
c AS (
  UNPIVOT (SELECT
      CAST(count(id) AS DOUBLE) / count(*) AS id, CAST(count(customer_id) AS DOUBLE) / count(*) AS customer_id,
      CAST(count(amount) AS DOUBLE) / count(*) AS amount, CAST(count(status) AS DOUBLE) / count(*) AS status,
      CAST(count(is_expired) AS DOUBLE) / count(*) AS is_expired,
      CAST(count(created_at) AS DOUBLE) / count(*) AS created_at,
      CAST(count(updated_at) AS DOUBLE) / count(*) AS updated_at,
      CAST(count(legacy_channel) AS DOUBLE) / count(*) AS legacy_channel,
      CAST(count(order_timestamp) AS DOUBLE) / count(*) AS order_timestamp,
      CAST(count(_is_deleted) AS DOUBLE) / count(*) AS _is_deleted
    FROM daily_orders)
  ON id, customer_id, amount, status, is_expired, created_at, updated_at, legacy_channel, order_timestamp,
     _is_deleted
  INTO NAME column_name VALUE p
)
SELECT column_name, 'HAS_COMPLETENESS' AS rule,
  greatest(0.0, floor(100 * (p - 1.96 * sqrt(p * (1 - p) / rows_))) / 100) AS assertion
FROM c, n WHERE p > 0.2 AND p < 1
"""


# --- Raw-lake rows (JSON text kept as sent) ---------------------------------------------

_WHOLE = "CASE WHEN regexp_full_match(trim({x}), '-?[0-9]+') THEN CAST(trim({x}) AS BIGINT) END"


def _raw(table: str, source: str, before: str, after: str) -> str:
    conn = _WHOLE.format(x="json_extract_string(v, '$.payload.ts_ms')")
    event = _WHOLE.format(x="ts_text")
    return f"""
WITH {CLASSIFIED_MESSAGES}
SELECT {conn} AS ts_ms, op_sent AS op, {before} AS before, {after} AS after,
  json_extract_string(v, '$.payload.source') AS source,
  strftime(make_timestamp({event} * 1000), '%Y-%m-%dT%H:00:00') AS _datetime_partition,
  "partition", "offset"
FROM cls WHERE reason IS NULL AND tname = '{table}' AND source_kind = '{source}'
"""


raw_mysql_changes = _raw(
    "shopdb_orders", "MYSQL", "json_extract_string(v, '$.payload.before')", "json_extract_string(v, '$.payload.after')"
)
raw_dynamodb_changes = _raw(
    "logistics_deliveries", "DYNAMODB",
    "json_extract_string(v, '$.payload.before')", "json_extract_string(v, '$.payload.after')",
)
raw_postgresql_changes = _raw(
    "public_members", "POSTGRESQL", "CAST(NULL AS VARCHAR)",
    "CASE WHEN op = 'd' THEN CASE WHEN json_type(key, '$.payload') = 'OBJECT' "
    "THEN json_extract_string(key, '$.payload') ELSE key END "
    "ELSE json_extract_string(v, '$.payload.after') END",
)


# The orders log after expiring days before 2026-03-15 (clock 2026-03-17 06:00, two days).
stream_log_retention = f"""
WITH {CURATED_ORDERS}
SELECT "partition", "offset", id, to_timestamp(floor(_ts_ms / 1000)) AS _ts_partition,
  op AS _op, _is_deleted
FROM (SELECT c.*, e.op FROM curated_orders c JOIN (SELECT "partition" AS p2, "offset" AS o2, op FROM cls
      WHERE tname = 'shopdb_orders' AND source_kind = 'MYSQL' AND reason IS NULL) e
      ON c."partition" = e.p2 AND c."offset" = e.o2)
WHERE {_KEPT} AND _ts_ms >= 1773532800000
"""


_RECON_COLS = sorted(n for n in _ORDERS_OUT.replace(" ", "").split(",") if n != "id")

snapshot_view_reconciliation = f"""
WITH {CURATED_ORDERS},
a_u AS (
  SELECT {_ORDERS_OUT}, 1 AS rk, _ts_ms AS t, _file, _pos FROM curated_orders WHERE {_IN_DAY}
  UNION ALL
  SELECT id, customer_id, amount, status, is_expired, created_at, updated_at, CAST(NULL AS VARCHAR),
         order_timestamp, _is_deleted, 0, NULL, NULL, NULL FROM daily_orders
),
a AS (
  SELECT * FROM a_u QUALIFY row_number() OVER (PARTITION BY id ORDER BY rk DESC, t DESC NULLS LAST,
                                               _file DESC NULLS LAST, _pos DESC NULLS LAST) = 1
),
b_u AS (
  SELECT {_ORDERS_OUT}, 1 AS rk, {_SECOND} AS t, _file, _pos FROM curated_orders
  WHERE {_KEPT} AND "timestamp" < TIMESTAMPTZ '2026-03-15 00:15:00+00'
  UNION ALL
  SELECT id, customer_id, amount, status, is_expired, created_at, updated_at, CAST(NULL AS VARCHAR),
         order_timestamp, _is_deleted, 0, NULL, NULL, NULL FROM daily_orders
),
b AS (
  SELECT * FROM b_u QUALIFY row_number() OVER (PARTITION BY id ORDER BY rk DESC, t DESC NULLS LAST,
                                               _file DESC NULLS LAST, _pos DESC NULLS LAST) = 1
),
j AS (
  SELECT coalesce(a.id, b.id) AS id, a.id IS NOT NULL AS in_snapshot, b.id IS NOT NULL AS in_view,
    CASE WHEN a.id IS NOT NULL AND b.id IS NOT NULL THEN concat_ws(',', {", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _RECON_COLS)}) ELSE '' END AS differing_columns
  FROM a FULL OUTER JOIN b ON a.id = b.id
)
SELECT * FROM j WHERE NOT in_snapshot OR NOT in_view OR differing_columns <> ''
"""


# --- Suggestions for the text columns of daily_orders ---------------------------------

_TEXT_VALUES = """
v AS (
  UNPIVOT (SELECT status, legacy_channel FROM daily_orders)
  ON status, legacy_channel INTO NAME column_name VALUE value
),
c AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY column_name, value)
"""

suggest_categories = f"""
WITH {_TEXT_VALUES},
d AS (
  SELECT column_name, count(*) AS distinct_, count(*) FILTER (WHERE n = 1) AS once,
         list(value ORDER BY value) AS vals
  FROM c GROUP BY column_name
)
SELECT column_name, 'IS_CONTAINED_IN' AS rule, vals AS allowed_values
FROM d WHERE distinct_ <= 120 AND once <= 0.1 * distinct_
"""

suggest_frequent_categories = f"""
WITH {_TEXT_VALUES},
r AS (
  SELECT column_name, value, n,
    row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk,
    sum(n) OVER (PARTITION BY column_name ORDER BY n DESC, value
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_,
    sum(n) OVER (PARTITION BY column_name) AS total,
    count(*) OVER (PARTITION BY column_name) AS distinct_
  FROM c
),
p AS (SELECT * FROM r WHERE coalesce(before_, 0) < 0.9 * total AND distinct_ <= 120)
SELECT column_name, 'IS_CONTAINED_IN' AS rule, list(value ORDER BY rk) AS frequent_values,
  CAST(sum(n) AS DOUBLE) / any_value(total) AS coverage
FROM p GROUP BY column_name HAVING count(*) < any_value(distinct_)
"""

suggest_column_type = f"""
WITH {_TEXT_VALUES},
t AS (
  SELECT column_name, count(*) AS nn,
    count(*) FILTER (WHERE regexp_full_match(value, '[+-]?[0-9]+')) AS ti,
    count(*) FILTER (WHERE regexp_full_match(value, '[+-]?[0-9]+')
                     OR regexp_full_match(value, '[+-]?([0-9]+\\.[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')) AS tf,
    count(*) FILTER (WHERE value IN ('true', 'false')) AS tb
  FROM v GROUP BY column_name
)
SELECT column_name, 'TYPE' AS rule,
  CASE WHEN ti = nn THEN 'Integral' WHEN tf = nn THEN 'Fractional' ELSE 'Boolean' END AS suggested_type
FROM t WHERE ti = nn OR tf = nn OR tb = nn
"""


# --- Change-log columns of the first and the latest contract version ---------------------

stream_schema_evolve = """
WITH v AS (
  SELECT table_name, source_type, contract,
    row_number() OVER (PARTITION BY table_name ORDER BY version) = 1 AS is_first,
    row_number() OVER (PARTITION BY table_name ORDER BY version DESC) = 1 AS is_last
  FROM table_contracts
),
f AS (
  SELECT table_name, is_first, is_last,
    unnest(from_json(json_extract(contract, '$.schema.fields'), '[{"name":"VARCHAR","type":"VARCHAR"}]')) AS fld
  FROM v
),
cols AS (
  SELECT table_name, fld.name AS column_name,
    CASE fld.type WHEN 'INTEGER' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'STRING' THEN 'string'
                  WHEN 'BOOLEAN' THEN 'boolean' END AS data_type, is_first, is_last
  FROM f
  UNION ALL
  SELECT table_name, json_extract_string(contract, '$.table_partition.partition_column'), 'timestamp',
    is_first, is_last
  FROM v WHERE json_extract_string(contract, '$.table_partition.partition_column') IS NOT NULL
  UNION ALL
  SELECT v.table_name, l.column_name, l.data_type, is_first, is_last
  FROM v JOIN (VALUES
      ('*', '_is_deleted', 'boolean'), ('MYSQL', '_file', 'string'), ('MYSQL', '_pos', 'bigint'),
      ('POSTGRESQL', '_lsn', 'bigint'), ('MONGODB', '_ord', 'bigint'),
      ('DYNAMODB', '_shard_id', 'string'), ('DYNAMODB', '_sequence_number', 'string'),
      ('*', '_op', 'string'), ('*', '_ts_partition', 'timestamp'), ('*', '_table_name', 'string'),
      ('*', '_source', 'string'), ('*', '_audit_write_time', 'timestamp')
    ) AS l(source, column_name, data_type) ON l.source IN ('*', v.source_type)
)
SELECT table_name, column_name, any_value(data_type) AS data_type,
  CASE WHEN bool_or(is_first) AND bool_or(is_last) THEN 'kept' WHEN bool_or(is_last) THEN 'added'
       ELSE 'dropped' END AS action
FROM cols GROUP BY table_name, column_name
"""


# Three daily runs in order: each id ends with its greatest change in the last day's window
# that has one (a later day's change beats an earlier result, however old), else its snapshot row.
daily_snapshot_backfill = f"""
WITH {CURATED_ORDERS},
windows(w, lo, hi) AS (VALUES
  (1, TIMESTAMPTZ '2026-03-14 00:00:00+00', TIMESTAMPTZ '2026-03-15 00:15:00+00'),
  (2, TIMESTAMPTZ '2026-03-15 00:00:00+00', TIMESTAMPTZ '2026-03-16 00:15:00+00'),
  (3, TIMESTAMPTZ '2026-03-16 00:00:00+00', TIMESTAMPTZ '2026-03-17 00:15:00+00')),
u AS (
  SELECT {_ORDERS_OUT}, w, _ts_ms, _file, _pos
  FROM curated_orders JOIN windows ON "timestamp" >= lo AND "timestamp" < hi
  UNION ALL
  SELECT id, customer_id, amount, status, is_expired, created_at, updated_at, CAST(NULL AS VARCHAR),
         order_timestamp, _is_deleted, 0, NULL, NULL, NULL
  FROM daily_orders
)
SELECT {_ORDERS_OUT} FROM u
QUALIFY row_number() OVER (PARTITION BY id ORDER BY w DESC, _ts_ms DESC NULLS LAST, _file DESC NULLS LAST,
                                                 _pos DESC NULLS LAST) = 1
"""

ORACLE_SQL: dict[str, str] = {
    "change_range_scan": change_range_scan,
    "topic_routing": topic_routing,
    "bad_message_quarantine": bad_message_quarantine,
    "curate_orders_changes": curate_orders_changes,
    "curate_members_changes": curate_members_changes,
    "curate_deliveries_changes": curate_deliveries_changes,
    "latest_orders_change": latest_orders_change,
    "latest_members_change": latest_members_change,
    "latest_deliveries_change": latest_deliveries_change,
    "bootstrap_orders_snapshot": bootstrap_orders_snapshot,
    "merge_orders_snapshot": merge_orders_snapshot,
    "merge_members_snapshot": merge_members_snapshot,
    "merge_deliveries_snapshot": merge_deliveries_snapshot,
    "live_order_status_totals": live_order_status_totals,
    "snapshot_read_current_contract": snapshot_read_current_contract,
    "change_volume_by_hour": change_volume_by_hour,
    "pending_jobs": pending_jobs,
    "failed_jobs_report": failed_jobs_report,
    "pending_validations": pending_validations,
    "quality_failure_report": quality_failure_report,
    "check_has_completeness": check_has_completeness,
    "check_is_complete": check_is_complete,
    "check_is_contained_in": check_is_contained_in,
    "check_is_non_negative": check_is_non_negative,
    "check_is_unique": check_is_unique,
    "check_is_primary_key": check_is_primary_key,
    "suggest_complete": suggest_complete,
    "suggest_non_negative": suggest_non_negative,
    "suggest_completeness_bound": suggest_completeness_bound,
    "curate_payments_changes": curate_payments_changes,
    "fold_payments_changes": fold_payments_changes,
    "merge_payments_snapshot": merge_payments_snapshot,
    "stream_ingest_run": stream_ingest_run,
    "stream_rejection_counts": stream_rejection_counts,
    "unchanged_snapshot_rows": unchanged_snapshot_rows,
    "changed_snapshot_rows": changed_snapshot_rows,
    "realtime_orders_view": realtime_orders_view,
    "realtime_members_view": realtime_members_view,
    "realtime_deliveries_view": realtime_deliveries_view,
    "realtime_payments_view": realtime_payments_view,
    "verify_contract_rules": verify_contract_rules,
    "raw_mysql_changes": raw_mysql_changes,
    "raw_postgresql_changes": raw_postgresql_changes,
    "raw_dynamodb_changes": raw_dynamodb_changes,
    "stream_log_retention": stream_log_retention,
    "snapshot_view_reconciliation": snapshot_view_reconciliation,
    "suggest_categories": suggest_categories,
    "suggest_frequent_categories": suggest_frequent_categories,
    "suggest_column_type": suggest_column_type,
    "stream_schema_evolve": stream_schema_evolve,
    "daily_snapshot_backfill": daily_snapshot_backfill,
}

# --- Reports: each builds on the SQL of the jobs it reads ---

ORDER_VERSIONS_SQL = f"""
with versions as (
  select s.*, null::bigint as ms, null::varchar as file, null::bigint as pos, 0 as later
  from ({ORACLE_SQL["snapshot_read_current_contract"]}) s
  union all
  select distinct id, customer_id, amount, status, is_expired, created_at, updated_at, coupon_code, order_timestamp,
    _is_deleted, _ts_ms, _file, _pos, 1
  from ({ORACLE_SQL["curate_orders_changes"]}) where id is not null
)
select id, row_number() over w as version, customer_id, amount, status, is_expired, created_at, updated_at, coupon_code,
  order_timestamp, _is_deleted, ms as valid_from_ms, lead(ms) over w as valid_to_ms, lead(ms) over w is null as is_current
from versions
window w as (partition by id order by later, ms, file nulls first, pos nulls first)
"""

BROKEN_REFERENCES_SQL = f"""
with orders as ({ORACLE_SQL["merge_orders_snapshot"]}), members as ({ORACLE_SQL["merge_members_snapshot"]}),
payments as ({ORACLE_SQL["merge_payments_snapshot"]}), deliveries as ({ORACLE_SQL["merge_deliveries_snapshot"]}),
used as (
  select 'shopdb_orders' as table_name, 'customer_id' as column_name, customer_id as referenced_id from orders where not _is_deleted
  union all select 'billing_payments', 'member_id', member_id from payments where not _is_deleted
  union all select 'billing_payments', 'order_id', order_id from payments where not _is_deleted
  union all select 'logistics_deliveries', 'member_id', member_id from deliveries where not _is_deleted
  union all select 'logistics_deliveries', 'order_id', order_id from deliveries where not _is_deleted
),
known as (select true as is_order, id, _is_deleted from orders union all select false, id, _is_deleted from members)
select table_name, column_name, referenced_id, case when any_value(k.id) is null then 'missing' else 'deleted' end as problem,
  count(*) as live_rows
from used left join known k on k.id = referenced_id and k.is_order = (column_name = 'order_id')
where referenced_id is not null and coalesce(k._is_deleted, true)
group by 1, 2, 3
"""

REPORT_SQL = {}
