"""Reports over time and across sources, the lake replay, and strict typing of messages.

Messages are made up for the tests.
"""

from __future__ import annotations

import pytest

from lakewright.operators.decode import curate, decode_table
from lakewright.operators.merge import snapshot_merge
from lakewright.plans import jobs
from lakewright.sources.messages import in_broker_range

TOPIC, KEY = "mysql-shop.shopdb.orders", '{"id":1}'


def test_lake_replay_equals_one_merge_of_all_messages(spark, sf0001):
    cs = jobs._contracts(spark, sf0001)
    c = cs[jobs.ORDERS]
    messages = in_broker_range(jobs._messages(spark, sf0001), "2026-03-14T00:00:00+00:00", "2026-03-17T00:15:00+00:00")
    want = snapshot_merge(jobs._snapshot(spark, sf0001, c), curate(decode_table(messages, c, cs), c), c)
    got = jobs.lake_replay_orders(spark, sf0001)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.select(got.columns).collect()))
