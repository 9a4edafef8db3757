"""Joins along time against SQL and brute force; rows of the brute-force tests are made up."""

from __future__ import annotations

import random

import pytest

from lakewright.operators.temporal import as_of_join, valid_together
from lakewright.plans import timelines

from rowcompare import assert_same

VERSIONS = "k bigint, r bigint, version int, valid_from_ms bigint, valid_to_ms bigint"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(timelines.TIMELINE_SQL))
def test_timelines_match_reference_sql(spark, data_root, name, folder):
    folder = f"{data_root}/{folder}"
    assert_same(getattr(timelines, name)(spark, folder), folder, timelines.TIMELINE_SQL[name])


def _versions(rng, keys, rows, most):
    out = []
    for k in keys:
        for r in rows:
            starts = sorted(rng.choices(range(40), k=rng.randint(1, most * (5 if k == 1 else 1))))
            starts[0] = rng.choice([None, starts[0]])
            out += [(k, r, i + 1, a, b) for i, (a, b) in enumerate(zip(starts, [*starts[1:], None], strict=True))]
    return out


@pytest.mark.parametrize("slice_ms", [1, 7, 1000])
def test_state_at_a_time(spark, slice_ms):
    rng = random.Random(slice_ms)
    versions = _versions(rng, range(6), [0], 8)
    events = [(i, rng.choice([None, *range(8)]), rng.choice([None, *range(-3, 45)])) for i in range(300)]
    found = as_of_join(spark.createDataFrame(events, "e bigint, k bigint, at bigint"), spark.createDataFrame(versions, VERSIONS), ["k"], "at", "valid_from_ms", "version", slice_ms)
    fits = lambda k, at: max([n for key, _, n, start, _ in versions if key == k and at is not None and (start is None or start <= at)], default=None)
    assert {(r["e"], r["as_of"] and r["as_of"]["version"]) for r in found.collect()} == {(e, fits(k, at)) for e, k, at in events}


def test_versions_valid_together(spark):
    rng = random.Random(3)
    left, right = _versions(rng, range(7), [0], 6), _versions(rng, range(1, 9), range(3), 6)
    found = valid_together(spark.createDataFrame(left, VERSIONS).drop("r"), spark.createDataFrame(right, VERSIONS), ["k"], ["r"]).collect()
    want = []
    for k, _, n, a, b in left:
        for j, r, m, c, d in right:
            start, end = max((x for x in (a, c) if x is not None), default=None), min((x for x in (b, d) if x is not None), default=None)
            if j == k and (start is None or end is None or start < end):
                want.append((k, n, r, m, start, end))
    assert sorted(map(repr, ((x["left"]["k"], x["left"]["version"], x["right"]["r"], x["right"]["version"], x["from_ms"], x["to_ms"]) for x in found))) == sorted(map(repr, want))
