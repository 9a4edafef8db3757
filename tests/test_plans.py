"""Physical plans: no Python UDF, no nested-loop join, pushed filters, no snapshot shuffle."""

from __future__ import annotations

import pytest

from lakewright.operators.quarantine import rejected_messages
from lakewright.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["curate_orders_changes", "curate_payments_changes", "rejected messages", jobs.ORDERS,
     jobs.PAYMENTS, "verify_contract_rules", "profile_columns", "live_order_status_totals"],
)
def test_no_python_udf_or_nested_loop(spark, sf001, name):
    # Merges and quarantine are looked at before they are written.
    if name == "rejected messages":
        rows = rejected_messages(jobs._messages(spark, sf001), jobs._contracts(spark, sf001))
    else:
        rows = jobs.merged(spark, sf001, name) if name in jobs.DAILY_TABLES else getattr(jobs, name)(spark, sf001)
    plan = _plan(rows)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan


def test_message_scan_prunes_and_pushes(spark, sf001):
    df = jobs.latest_orders_change(spark, sf001)
    text = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "StringEndsWith(topic,.shopdb.orders)" in text
    assert "LessThan(timestamp" in text and "GreaterThanOrEqual(timestamp" in text
    assert "partial_max" in text  # top-1 is combined before the shuffle


def test_merge_does_not_shuffle_the_snapshot(spark, sf001):
    plan = _plan(jobs.merged(spark, sf001, jobs.ORDERS))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    # the only scan of the snapshot feeds the broadcast join directly, without an exchange
    snapshot_side = plan.split("BroadcastHashJoin")[1]
    before_build = snapshot_side.split("BroadcastExchange")[0]
    assert "Exchange" not in before_build.replace("BroadcastExchange", "")
