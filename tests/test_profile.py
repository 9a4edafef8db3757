"""Profiles and suggested rules against brute-force computations on small made-up tables."""

from __future__ import annotations

import json
import math
import random
from collections import Counter

import pytest

from lakewright.operators import profile as prof

SCHEMA = "n bigint, x double, s string, t string, b boolean, num_text string, empty string"


def _table(seed):
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        rows.append((
            i if rng.random() > 0.1 else None,
            rng.choice([None, -1.5, 0.0, 2.25, 7.0]),
            rng.choice(["a", "b", "c", "a", "a", None]),
            f"u{i}" if i % 7 else "dup",
            rng.choice([True, False, None]),
            rng.choice(["1", "22", "-3", None]),
            None,
        ))
    return rows


@pytest.fixture(scope="module")
def table(spark):
    rows = _table(11)
    return rows, spark.createDataFrame(rows, SCHEMA)


def _col(rows, i):
    return [r[i] for r in rows]


def test_profile_columns_matches_brute_force(table):
    rows, df = table
    got = {r["column_name"]: r for r in prof.profile_columns(df).collect()}
    names = ["n", "x", "s", "t", "b", "num_text", "empty"]
    for i, name in enumerate(names):
        vals = _col(rows, i)
        nn = [v for v in vals if v is not None]
        g = got[name]
        assert g["completeness"] == pytest.approx(len(nn) / len(vals))
        exact = len(set(nn))
        assert abs(g["approx_distinct"] - exact) <= 0.1 * max(exact, 1)
        if name in ("n", "x"):
            assert g["minimum"] == min(nn) and g["maximum"] == max(nn)
            mean = sum(nn) / len(nn)
            assert g["mean"] == pytest.approx(mean)
            assert g["std_dev"] == pytest.approx(math.sqrt(sum((v - mean) ** 2 for v in nn) / len(nn)))
        if exact <= 120:
            expected = Counter("NullValue" if v is None else str(v).lower() if isinstance(v, bool) else str(v)
                               for v in vals)
            assert dict(g["histogram"]) == dict(expected)
        else:
            assert g["histogram"] is None
    assert got["num_text"]["data_type"] == "Integral"
    assert got["s"]["data_type"] == "String"
    assert got["n"]["data_type"] == "Integral" and got["x"]["data_type"] == "Fractional"
    assert got["b"]["data_type"] == "Boolean"


def test_suggestions_follow_the_rules(table):
    rows, df = table
    stats = prof._column_stats(df)
    complete = {r["column_name"] for r in prof.suggest_complete(stats).collect()}
    assert complete == {"t"}
    bounds = {r["column_name"]: r["assertion"] for r in prof.suggest_completeness_bound(stats).collect()}
    n = len(rows)
    for i, name in enumerate(["n", "x", "s", "t", "b", "num_text", "empty"]):
        p = sum(v is not None for v in _col(rows, i)) / n
        if 0.2 < p < 1:
            assert bounds[name] == pytest.approx(prof.completeness_bound(p, n))
        else:
            assert name not in bounds
    types = {r["column_name"]: r["suggested_type"] for r in prof.suggest_column_type(stats).collect()}
    assert types == {"num_text": "Integral"}
    nonneg = {r["column_name"] for r in prof.suggest_non_negative(stats).collect()}
    assert nonneg == {"n"}

    cats = prof.exact_categories(df, stats)
    allowed = {r["column_name"]: r["allowed_values"] for r in prof.suggest_categories(cats).collect()}
    assert allowed == {"s": ["a", "b", "c"], "num_text": ["-3", "1", "22"]}
    freq = {r["column_name"]: (r["frequent_values"], r["coverage"])
            for r in prof.suggest_frequent_categories(cats).collect()}
    for name, i in (("s", 2), ("num_text", 5)):
        counts = Counter(v for v in _col(rows, i) if v is not None)
        ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        total, acc, taken = sum(counts.values()), 0, []
        for v, c in ordered:
            if acc >= 0.9 * total:
                break
            taken.append(v)
            acc += c
        if len(taken) < len(counts):
            assert freq[name] == (taken, pytest.approx(acc / total))
        else:
            assert name not in freq


def test_decimals_are_profiled_like_other_numbers(spark):
    df = spark.sql("select cast(id as decimal(12, 2)) / 4 as price, cast(-id as decimal(38, 0)) as debt from range(1, 301)")
    got = {r["column_name"]: r for r in prof.profile_columns(df).collect()}
    assert {r["data_type"] for r in got.values()} == {"Fractional"}
    assert (got["price"]["minimum"], got["price"]["maximum"], got["debt"]["sum"]) == (0.25, 75.0, -45150.0)
    assert [r["column_name"] for r in prof.suggest_non_negative(prof._column_stats(df)).collect()] == ["price"]


def test_rule_suggestion_report_is_json(table):
    _, df = table
    rows = prof.suggestions(df).collect()
    keys = [(r["column_name"], r["suggested_by"]) for r in rows]
    assert len(keys) == len(set(keys))
    for r in rows:
        rule = json.loads(r["rule_json"])
        assert rule["rule"] == r["rule"] and "hint" in rule
