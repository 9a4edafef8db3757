"""Typing JSON values onto contract types, against a plain Python statement of the rules."""

from __future__ import annotations

import json
import math
import re

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from lakewright.functions.coerce import coerce_text

NUMERIC = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def expected(text, kind):
    if text is None:
        return None
    if kind == "STRING":
        return text
    if kind == "BOOLEAN":
        return {"true": True, "false": False}.get(text)
    if not NUMERIC.match(text):
        return None
    v = float(text)
    if kind == "DOUBLE":
        return v
    plain = re.match(r"^\s*([+-]?)([0-9]*)(\.[0-9]*)?\s*$", text)
    if plain:
        whole = int(plain.group(1) + (plain.group(2) or "0"))
    elif math.isinf(v):
        return None
    else:
        whole = int(v)  # toward zero
    return whole if -(2**63) <= whole < 2**63 else None


values = st.one_of(
    st.none(),
    st.integers(min_value=-(10**15), max_value=10**15).map(str),
    st.floats(min_value=-1e12, max_value=1e12, allow_nan=False).map(lambda f: f"{f:.4f}"),
    st.sampled_from(["79.9999999999", "-79.99999999999", "9223372036854775807", "9223372036854775808",
                     "1e400", "2.5E3", "+3", "-", ".", "true", "false", "True", "", " 7 ", "1e3", "-0.5", ".5", "5.",
                     "NaN", "Infinity", "abc",
                     '{"a":1}', "[1,2]", "0x10", "1,000"]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(values, min_size=1, max_size=40))
def test_typing_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    out = df.select(
        "v",
        coerce_text(F.col("v"), "INTEGER").alias("i"),
        coerce_text(F.col("v"), "DOUBLE").alias("d"),
        coerce_text(F.col("v"), "BOOLEAN").alias("b"),
        coerce_text(F.col("v"), "STRING").alias("s"),
    ).collect()
    for r in out:
        assert r["i"] == expected(r["v"], "INTEGER"), r
        exp_d = expected(r["v"], "DOUBLE")
        assert (r["d"] is None and exp_d is None) or math.isclose(r["d"], exp_d, rel_tol=1e-12), r
        assert r["b"] == expected(r["v"], "BOOLEAN"), r
        assert r["s"] == r["v"]


def test_objects_and_arrays_stay_json_text(spark):
    doc = {"a": [1, {"b": None}], "c": "x"}
    r = spark.createDataFrame([(json.dumps(doc, separators=(",", ":")),)], "v string").select(
        coerce_text(F.col("v"), "STRING").alias("s"), coerce_text(F.col("v"), "INTEGER").alias("i")
    ).collect()[0]
    assert json.loads(r["s"]) == doc and r["i"] is None
