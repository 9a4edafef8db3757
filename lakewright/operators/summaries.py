"""Column profiles of any span of days, from one small summary of each day and column.

Summaries hold exact counts and extremes, and sketches of the distinct values (HyperLogLog) and of
their order (KLL). Sketches merge without loss, so the errors don't grow with the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lakewright.contracts import Contract

NUMBERS = ("INTEGER", "DOUBLE")
# Sizes of the sketches: about 1 % error for distinct values, and 0.3 % of the rows for ranks.
DISTINCT_BITS, RANK_SIZE = 14, 1000


def daily_summaries(rows: DataFrame, contract: Contract, day: str) -> DataFrame:
    """One row per day and contract field, in one pass over `rows`."""

    def summary(name: str, kind: str):
        c = F.col(name)
        number = c.cast("double") if kind in NUMBERS else F.lit(None).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(c.isNull()).alias("null_count"),
            F.hll_sketch_agg(c.cast("string"), DISTINCT_BITS).alias("distinct"),
            F.min(number).alias("minimum"),
            F.max(number).alias("maximum"),
            F.kll_sketch_agg_double(number, RANK_SIZE).alias("ranks"),
        )

    daily = rows.groupBy(F.col(day).alias("day")).agg(*(summary(f.name, f.type).alias(f"s{i}") for i, f in enumerate(contract.fields)))
    return daily.select("day", F.inline(F.array(*(f"s{i}" for i in range(len(contract.fields))))))


def profile_spans(summaries: DataFrame) -> DataFrame:
    """The profile of every span of days that begins and ends on a day with a summary."""
    days = summaries.agg(F.collect_set("day")).scalar()
    from_day = F.explode(F.filter(F.col("days"), lambda d: d <= F.col("day"))).alias("from_day")
    to_day = F.explode(F.filter(F.col("days"), lambda d: d >= F.col("day"))).alias("to_day")
    each = summaries.withColumn("days", days).select("*", from_day).select("*", to_day)
    merged = each.groupBy("from_day", "to_day", "column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("approx_distinct"),
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
        F.kll_merge_agg_double("ranks").alias("ranks"),
    )
    # A sketch leaves out NaN, so it can be empty though there is a minimum.
    median = F.when(F.kll_sketch_get_n_double("ranks") > 0, F.kll_sketch_get_quantile_double("ranks", F.lit(0.5)))
    return merged.withColumn("approx_median", median).drop("ranks")
