"""Joins along time: the state of a row when something happened, and states valid together.

Versions of a row follow each other without a gap, as `version_history` gives them: each is
valid from its own time, NULL meaning always, until the next one begins. Times are epoch
milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from lakewright.functions.timefmt import HOUR_MS

# Before every time: where versions begin that have always been valid.
ALWAYS = -(1 << 63)


def as_of_join(events: DataFrame, versions: DataFrame, keys: list[str], time: str, valid_from: str, order: str, slice_ms: int = HOUR_MS) -> DataFrame:
    """`events` with the version of their key that was valid at `time`, as the struct `as_of`.

    versions: `keys`, `valid_from`, `order` (rises with time; the last of versions that begin together
    counts) and more columns. `as_of` is NULL for an event before the first version, without a time or
    with a NULL key.

    Both timelines are merged and the last version is carried forward, first within slices of
    time, then from slice to slice. So a key with very many events or versions is spread
    over tasks, and no pair of rows is formed that is not returned.
    """
    began = F.coalesce(F.col(valid_from), F.lit(ALWAYS))
    carried = versions.select(*keys, began.alias("_at"), F.struct(F.col(order).alias("_order"), F.struct(*versions.columns).alias("v")).alias("_version"))
    known = F.col(time).isNotNull()
    for k in keys:
        known = known & F.col(k).isNotNull()
    asked = events.where(known).select(*keys, F.col(time).alias("_at"), F.struct(*events.columns).alias("_event"))
    slices = F.floor(F.col("_at") / slice_ms).alias("_slice")
    both = carried.unionByName(asked, allowMissingColumns=True).select("*", slices)

    within = Window.partitionBy(*keys, "_slice").orderBy("_at", F.col("_event").isNotNull(), "_version._order").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_last", F.last("_version", ignorenulls=True).over(within)).where("_event is not null")
    ends = both.groupBy(*keys, "_slice").agg(F.max(F.when(F.col("_version").isNotNull(), F.struct("_at", "_version._order", "_version"))).getField("_version").alias("_end"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ends.withColumn("_earlier", F.last("_end", ignorenulls=True).over(before)).drop("_end")
    joined = found.join(earlier, [*keys, "_slice"], "left").select("_event.*", F.coalesce("_last", "_earlier")["v"].alias("as_of"))
    return joined.unionByName(events.where(~F.coalesce(known, F.lit(False))), allowMissingColumns=True)


def valid_together(left: DataFrame, right: DataFrame, keys: list[str], row: list[str], valid_from: str = "valid_from_ms", valid_to: str = "valid_to_ms", order: str = "version") -> DataFrame:
    """Pairs of versions that were valid at the same time, as the structs `left` and `right`.

    keys: what left and right rows have in common; a key has one left row, whose versions `left`
    holds. row: what tells the right rows of a key apart. `from_ms` and `to_ms` bound the time that the two
    have in common, NULL where it has no bound; versions of no length have none.

    The later of the two beginnings lies within the other version. So each pair is found once: where the left
    version begins, or where the right one does and the left one began before.
    """
    lasting = F.col(valid_to).isNull() | (F.coalesce(valid_from, F.lit(ALWAYS)) < F.col(valid_to))
    start = F.coalesce(valid_from, F.lit(ALWAYS)).alias("_start")

    def packed(versions: DataFrame, name: str, *more: str) -> DataFrame:
        return versions.where(lasting).select(*keys, *more, start, F.struct(*versions.columns).alias(name))

    each = right.select(*keys, *row).distinct()
    begun_left = as_of_join(packed(left, "left").join(each, keys), right, [*keys, *row], "_start", valid_from, order)
    begun_right = as_of_join(packed(right, "right", *row), left, keys, "_start", valid_from, order)
    earlier = F.coalesce(F.col(f"as_of.{valid_from}"), F.lit(ALWAYS)) < F.col("_start")
    pairs = begun_left.where("as_of is not null").select("left", F.col("as_of").alias("right"), F.col(f"left.{valid_from}").alias("from_ms")).unionByName(
        begun_right.where(F.col("as_of").isNotNull() & earlier).select(F.col("as_of").alias("left"), "right", F.col(f"right.{valid_from}").alias("from_ms"))
    )
    return pairs.withColumn("to_ms", F.least(f"left.{valid_to}", f"right.{valid_to}"))
