"""Column profiles and the quality rules they suggest.

One aggregate over one scan gives, per column, completeness, an approximate
distinct count (HyperLogLog, fixed memory), type detection for text columns
and numeric statistics. Value counts are then computed only for columns with
few distinct values: rows are unpivoted to (column, value) and counted with a
map-side combined aggregate, so no column's values are ever gathered whole.

Suggestions read the profile: complete columns, a completeness lower bound,
a narrower type for text columns, allowed values for categorical text
columns, the frequent values covering most rows, and non-negative numbers.
"""

from __future__ import annotations

import json
import math
from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F, types as T

# Columns with at most this many distinct values get value counts.
LOW_CARDINALITY = 120
# HyperLogLog relative standard deviation of the approximate distinct count.
APPROX_RSD = 0.02
# Candidate columns for exact value counts: approximate count up to this many.
# Below a few hundred values the sketch is all but exact, so no column with at
# most LOW_CARDINALITY values is missed.
CANDIDATE_BOUND = 2 * LOW_CARDINALITY

INTEGRAL_TEXT = r"^[+-]?[0-9]+$"
FRACTIONAL_TEXT = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BOOLEAN_TEXT = r"^(true|false)$"

NULL_KEY = "NullValue"

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("completeness", T.DoubleType()),
        T.StructField("approx_distinct", T.LongType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("minimum", T.DoubleType()),
        T.StructField("maximum", T.DoubleType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("sum", T.DoubleType()),
        T.StructField("std_dev", T.DoubleType()),
        T.StructField("histogram", T.MapType(T.StringType(), T.LongType())),
    ]
)

_NUMERIC = ("bigint", "int", "smallint", "tinyint", "double", "float")


def _q(name: str):
    return F.col(f"`{name}`")


def _is_numeric(dtype: str) -> bool:
    return dtype in _NUMERIC or dtype.startswith("decimal")


def _column_stats(df: DataFrame) -> DataFrame:
    """One row per column with the single-scan statistics."""
    entries = []
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, (name, dtype) in enumerate(df.dtypes):
        c = _q(name)
        aggs += [F.count(c).alias(f"nn{i}"), F.approx_count_distinct(c, APPROX_RSD).alias(f"ad{i}")]
        if _is_numeric(dtype):
            d = c.cast("double")
            aggs += [
                F.min(d).alias(f"mn{i}"),
                F.max(d).alias(f"mx{i}"),
                F.avg(d).alias(f"av{i}"),
                F.sum(d).alias(f"sm{i}"),
                F.stddev_pop(d).alias(f"sd{i}"),
            ]
        if dtype == "string":
            aggs += [
                F.count_if(c.rlike(INTEGRAL_TEXT)).alias(f"ti{i}"),
                F.count_if(c.rlike(INTEGRAL_TEXT) | c.rlike(FRACTIONAL_TEXT)).alias(f"tf{i}"),
                F.count_if(c.rlike(BOOLEAN_TEXT)).alias(f"tb{i}"),
            ]
        entries.append((i, name, dtype))
    stats = df.agg(*aggs)

    rows = []
    none = F.lit(None).cast("double")
    for i, name, dtype in entries:
        nn = F.col(f"nn{i}")
        if dtype in ("bigint", "int", "smallint", "tinyint"):
            dt = F.lit("Integral")
        elif _is_numeric(dtype):
            dt = F.lit("Fractional")
        elif dtype == "boolean":
            dt = F.lit("Boolean")
        elif dtype == "string":
            dt = (
                F.when(nn == 0, F.lit("String"))
                .when(F.col(f"ti{i}") == nn, F.lit("Integral"))
                .when(F.col(f"tf{i}") == nn, F.lit("Fractional"))
                .when(F.col(f"tb{i}") == nn, F.lit("Boolean"))
                .otherwise(F.lit("String"))
            )
        else:
            dt = F.lit("Unknown")
        numeric = _is_numeric(dtype)
        rows.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(dtype).alias("spark_type"),
                F.try_divide(nn.cast("double"), F.col("_n").cast("double")).alias("completeness"),
                F.col(f"ad{i}").alias("approx_distinct"),
                dt.alias("data_type"),
                (F.col(f"mn{i}") if numeric else none).alias("minimum"),
                (F.col(f"mx{i}") if numeric else none).alias("maximum"),
                (F.col(f"av{i}") if numeric else none).alias("mean"),
                (F.col(f"sm{i}") if numeric else none).alias("sum"),
                (F.col(f"sd{i}") if numeric else none).alias("std_dev"),
                F.col("_n").alias("rows"),
                nn.alias("non_null"),
            )
        )
    return stats.select(F.inline(F.array(*rows)))


def _value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """column_name, value (text, NULL kept), count for the given columns."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, value string, count bigint")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("value")) for c in columns])
    return df.select(F.inline(pairs)).groupBy("column_name", "value").count()


def _candidates(stats: DataFrame, string_only: bool = False) -> list[str]:
    """Columns whose approximate distinct count makes them low-cardinality candidates.

    The profile has one row per column, so collecting it is bounded by the width
    of the table, not its length.
    """
    cond = F.col("approx_distinct") <= CANDIDATE_BOUND
    if string_only:
        cond = cond & (F.col("spark_type") == "string")
    return [r["column_name"] for r in stats.where(cond).select("column_name").collect()]


def profile(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(column statistics, exact value counts of low-cardinality candidate columns)."""
    stats = _column_stats(df)
    stats = stats.cache()
    counts = _value_counts(df, _candidates(stats))
    return stats, counts


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: completeness, approximate distinct count, type, numeric stats, histogram."""
    stats, counts = profile(df)
    distinct = counts.where(F.col("value").isNotNull()).groupBy("column_name").agg(F.count(F.lit(1)).alias("_d"))
    hist = (
        counts.groupBy("column_name", F.coalesce("value", F.lit(NULL_KEY)).alias("value"))
        .agg(F.sum("count").alias("count"))
        .groupBy("column_name")
        .agg(F.map_from_entries(F.collect_list(F.struct("value", "count"))).alias("histogram"))
        .join(distinct, "column_name", "left")
        .where(F.coalesce(F.col("_d"), F.lit(0)) <= LOW_CARDINALITY)
        .select("column_name", "histogram")
    )
    return stats.join(hist, "column_name", "left").select(*PROFILE_SCHEMA.fieldNames())


def exact_categories(df: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Low-cardinality text columns: column_name, exact non-NULL value counts as rows."""
    stats = stats if stats is not None else _column_stats(df)
    counts = _value_counts(df, _candidates(stats, string_only=True)).where(F.col("value").isNotNull())
    w = Window.partitionBy("column_name")
    return (
        counts.withColumn("_distinct", F.count(F.lit(1)).over(w))
        .where(F.col("_distinct") <= LOW_CARDINALITY)
        .withColumn("_total", F.sum("count").over(w))
    )


# --- Suggestions -------------------------------------------------------------------

def suggest_complete(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("completeness") == 1.0).select("column_name", F.lit("IS_COMPLETE").alias("rule"))


def completeness_bound(p: float, n: int) -> float:
    """Lower bound of a 95% interval on completeness, floored to two places and at 0."""
    return max(0.0, math.floor(100 * (p - 1.96 * math.sqrt(p * (1 - p) / n))) / 100)


def suggest_completeness_bound(stats: DataFrame) -> DataFrame:
    p = F.col("completeness")
    n = F.col("rows").cast("double")
    bound = F.greatest(F.lit(0.0), F.floor(F.lit(100.0) * (p - F.lit(1.96) * F.sqrt(p * (1 - p) / n))) / 100.0)
    return stats.where((p > 0.2) & (p < 1.0)).select(
        "column_name", F.lit("HAS_COMPLETENESS").alias("rule"), bound.cast("double").alias("assertion")
    )


def suggest_column_type(stats: DataFrame) -> DataFrame:
    return stats.where(
        (F.col("spark_type") == "string") & F.col("data_type").isin("Integral", "Fractional", "Boolean")
    ).select("column_name", F.lit("TYPE").alias("rule"), F.col("data_type").alias("suggested_type"))


def suggest_non_negative(stats: DataFrame) -> DataFrame:
    numeric = F.col("spark_type").isin(*_NUMERIC) | F.col("spark_type").startswith("decimal")
    return stats.where(numeric & (F.col("non_null") > 0) & (F.col("minimum") >= 0)).select("column_name", F.lit("IS_NON_NEGATIVE").alias("rule"))


def suggest_categories(categories: DataFrame) -> DataFrame:
    """Allowed values when at most 10% of a column's distinct values occur once."""
    agg = categories.groupBy("column_name").agg(
        F.sort_array(F.collect_list("value")).alias("allowed_values"),
        F.count(F.lit(1)).alias("_d"),
        F.count_if(F.col("count") == 1).alias("_once"),
    )
    return agg.where(F.col("_once") <= F.lit(0.1) * F.col("_d")).select(
        "column_name", F.lit("IS_CONTAINED_IN").alias("rule"), "allowed_values"
    )


def suggest_frequent_categories(categories: DataFrame, coverage: float = 0.9) -> DataFrame:
    """The most frequent values that together cover `coverage` of non-NULL rows."""
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    ranked = categories.withColumn("_rank", F.row_number().over(w)).withColumn(
        "_before", F.sum("count").over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    prefix = ranked.where(F.coalesce(F.col("_before"), F.lit(0)) < F.lit(coverage) * F.col("_total"))
    agg = prefix.groupBy("column_name").agg(
        F.sort_array(F.collect_list(F.struct("_rank", "value"))).alias("_vals"),
        F.sum("count").alias("_covered"),
        F.first("_total").alias("_total"),
        F.first("_distinct").alias("_distinct"),
        F.count(F.lit(1)).alias("_taken"),
    )
    return agg.where(F.col("_taken") < F.col("_distinct")).select(
        "column_name",
        F.lit("IS_CONTAINED_IN").alias("rule"),
        F.transform("_vals", lambda s: s["value"]).alias("frequent_values"),
        (F.col("_covered") / F.col("_total")).cast("double").alias("coverage"),
    )


def rule_json(rule: str, hint: str, assertion=None, values=None) -> str:
    d = {"rule": rule, "hint": hint}
    if assertion is not None:
        d["assertion"] = assertion
    if values is not None:
        d["values"] = list(values)
    return json.dumps(d)


def suggestions(df: DataFrame) -> DataFrame:
    """Every suggestion as column_name, suggested_by, rule, description, rule_json.

    A column can get two lists of values: all of them, and the frequent ones.
    """
    stats = _column_stats(df).cache()
    cats = exact_categories(df, stats).cache()

    def obj(*kv):
        return F.to_json(F.struct(*kv))

    complete = suggest_complete(stats).select(
        "column_name",
        "rule",
        F.concat(F.lit("'"), F.col("column_name"), F.lit("' has no NULL values")).alias("description"),
        obj(F.col("rule").alias("rule"), F.lit("Must not be NULL").alias("hint")).alias("rule_json"),
    )
    bound = suggest_completeness_bound(stats).select(
        "column_name",
        "rule",
        F.concat(F.lit("'"), F.col("column_name"), F.lit("' has at least "), F.col("assertion").cast("string"),
                 F.lit(" non-NULL values")).alias("description"),
        obj(F.col("rule").alias("rule"), F.lit("Mostly filled").alias("hint"), F.col("assertion").alias("assertion")).alias("rule_json"),
    )
    typed = suggest_column_type(stats).select(
        "column_name",
        "rule",
        F.concat(F.lit("'"), F.col("column_name"), F.lit("' only holds "), F.col("suggested_type"), F.lit(" values")).alias("description"),
        obj(F.col("rule").alias("rule"), F.concat(F.lit("Values read as "), F.col("suggested_type")).alias("hint"),
            F.col("suggested_type").alias("type")).alias("rule_json"),
    )
    nonneg = suggest_non_negative(stats).select(
        "column_name",
        "rule",
        F.concat(F.lit("'"), F.col("column_name"), F.lit("' has no negative values")).alias("description"),
        obj(F.col("rule").alias("rule"), F.lit("Must be at least zero").alias("hint")).alias("rule_json"),
    )
    allowed = suggest_categories(cats).select(
        "column_name",
        "rule",
        F.concat(F.lit("'"), F.col("column_name"), F.lit("' takes values in "), F.array_join("allowed_values", ", ")).alias("description"),
        obj(F.col("rule").alias("rule"), F.lit("Known values only").alias("hint"), F.col("allowed_values").alias("values")).alias("rule_json"),
    )
    frequent = suggest_frequent_categories(cats).select(
        "column_name",
        F.lit("IS_CONTAINED_IN").alias("rule"),
        F.concat(F.lit("'"), F.col("column_name"), F.lit("' mostly takes values in "), F.array_join("frequent_values", ", "),
                 F.lit(" (coverage "), F.format_number("coverage", 4), F.lit(")")).alias("description"),
        obj(F.lit("IS_CONTAINED_IN").alias("rule"), F.lit("Frequent values").alias("hint"), F.col("frequent_values").alias("values")).alias("rule_json"),
    )
    found = {
        "suggest_complete": complete,
        "suggest_completeness_bound": bound,
        "suggest_column_type": typed,
        "suggest_non_negative": nonneg,
        "suggest_categories": allowed,
        "suggest_frequent_categories": frequent,
    }
    named = [rows.select("column_name", F.lit(name).alias("suggested_by"), "rule", "description", "rule_json") for name, rows in found.items()]
    return reduce(DataFrame.unionByName, named)
