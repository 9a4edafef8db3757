"""Computing expensive columns once per row.

Catalyst pushes a filter through a projection by inlining the projected
expressions into the filter condition. For a column parsed from JSON, a
filter on one of its fields would then parse the message again (once for
every use), and the projection parses it once more. Columns produced by a
generator are not inlined: a filter that uses them stays above the generator.
So each parsing step emits its results through ``inline(array(struct(...)))``,
a one-row generator that runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """`df` plus the given columns, each evaluated exactly once per row."""
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
