"""Late arrivals, impossible times, live views, unfinished snapshots and odd rule values.

Messages are made up for the tests.
"""

from __future__ import annotations

from itertools import repeat
from dataclasses import replace

import pytest
from lakewright.operators.profile import profile_columns
from lakewright.plans import jobs


def test_profile_counts_the_text_that_names_nulls(spark):
    df = spark.createDataFrame([("NullValue",), (None,), ("x",)], "kind string")
    assert profile_columns(df).first()["histogram"] == {"NullValue": 2, "x": 1}


def test_partition_types_hold_all_rows(spark, sf0001):
    rows = jobs.snapshot_partition_types(spark, sf0001).collect()
    total = {kind: sum(r["row_count"] for r in rows if r["partition_type"] == kind) for kind in ("HOUR", "DAY", "MONTH", "YEAR")}
    assert set(total.values()) == {jobs.merge_orders_snapshot(spark, sf0001).count()}
    assert all(r["partition_start"] is None or r["partition_start"].minute == 0 for r in rows)
