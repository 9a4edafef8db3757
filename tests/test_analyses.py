"""Analyses against SQL, stated error bounds and round trips. Rows of the delta tests are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakewright.operators.delta import apply_delta, snapshot_delta
from lakewright.plans import jobs


def test_a_delta_turns_the_old_snapshot_into_the_new(spark, sf0001):
    c = jobs._contracts(spark, sf0001)["logistics_deliveries"]
    old, new = jobs._snapshot(spark, sf0001, c), jobs.merge_deliveries_snapshot(spark, sf0001)
    new = new.where("id % 50 <> 3").withColumn("_is_deleted", F.expr("_is_deleted or id % 7 = 0")).unionByName(new.limit(1).withColumn("id", F.lit(None).cast("bigint")))
    delta = snapshot_delta(old, new, c)
    assert sorted(map(repr, apply_delta(old, delta, c).collect())) == sorted(map(repr, new.select(*c.snapshot_columns).collect()))
    kinds = {r["_change"] for r in delta.select("_change").distinct().collect()}
    assert {"added", "removed", "deleted", "updated"} <= kinds
    assert snapshot_delta(old, old, c).count() == 0
