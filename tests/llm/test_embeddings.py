"""Embedding near-duplicates against comparing all pairs; vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lakewright.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<double>, id string"


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((60, 16))
    x = np.concatenate([centres, centres[:20] + 0.1 * rng.standard_normal((20, 16)), centres[:1] + 0.05 * rng.standard_normal((700, 16)), centres[:2]])
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [None, *[1.0] * 15], [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate([*x.tolist(), *odd])]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in neighbours.near_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    root = np.arange(len(x))
    for _ in range(10):
        root = np.array([root[row].min() for row in near])
    want = {i: (int(near[i].sum()) - 1, int(root[i])) for i in range(len(x))} | {len(x) + i: (0, len(x) + i) for i in range(len(odd))}
    assert got == want


def test_empty_table(spark):
    assert neighbours.near_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_large_group_does_not_hide_missed_pairs(spark):
    rng = np.random.default_rng(2)
    pairs = np.repeat(rng.standard_normal((40, 32)), 2, axis=0)
    x = np.concatenate([np.repeat(rng.standard_normal((1, 32)), 300, axis=0), pairs]) + 0.01 * rng.standard_normal((380, 32))
    units = neighbours.unit_vectors(spark.createDataFrame([(i, v, "x") for i, v in enumerate(x.tolist())], SCHEMA), "vec_id", "embedding")
    whole = [(i, 0) for i in range(300)] + [(i, i - i % 2) for i in range(300, 380)]
    assert neighbours._recall(units, spark.createDataFrame(whole, "node bigint, root bigint"), 0.9) == pytest.approx(1)
    half = spark.createDataFrame(whole[:340], "node bigint, root bigint")
    assert neighbours._recall(units, half, 0.9) == pytest.approx(0.5, abs=0.02)


def test_too_few_links_raise_an_error(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TRIES", 1)
    monkeypatch.setattr(neighbours, "_recall", lambda *_: 0.5)
    with pytest.raises(RuntimeError, match="50.0%"):
        neighbours.near_embeddings(spark.createDataFrame([(1, [1.0, 0.0], "x"), (2, [1.0, 0.1], "x")], SCHEMA))


def test_one_pair_links_two_dense_groups(spark):
    degrees = np.concatenate([[0], -1 - 0.05 * np.arange(19), [25.5], 26.5 + 0.05 * np.arange(19), 120 + 0.05 * np.arange(20)])
    x = np.column_stack([np.cos(np.radians(degrees)), np.sin(np.radians(degrees))])
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in neighbours.near_embeddings(spark.createDataFrame([(i, v, "x") for i, v in enumerate(x.tolist())], SCHEMA)).collect()}
    assert got == {i: (20 if i in (0, 20) else 19, 0 if i < 40 else 40) for i in range(60)}


def test_rare_links_are_audited(spark, monkeypatch):
    """One pair among many vectors: the sample grows until the pair is in it."""
    monkeypatch.setattr(neighbours, "AUDIT", 50)
    x = np.random.default_rng(4).standard_normal((800, 64))
    x[1] = x[0] + 0.01
    units = neighbours.unit_vectors(spark.createDataFrame([(i, v, "x") for i, v in enumerate(x.tolist())], SCHEMA), "vec_id", "embedding")
    none = spark.createDataFrame([], "node bigint, root bigint")
    assert neighbours._recall(units, none, 0.9) == 0
