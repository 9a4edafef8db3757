"""Mix sources to target weights by weighted sampling without replacement.

Each document draws an exponential key, divided by its quality weight; taking the smallest
keys first samples by weight. A source whose target exceeds its size is taken whole as often
as it fits, and sampled for the rest. Sums over slices of the key range give each slice's
place in its source's order, so no task ever orders a whole source.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Slices of the key range, at least, and documents in one; a task orders one slice of one source.
SLICES, SLICE_ROWS = 1024, 20_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add `target` to a table of one row for each `source` and its `source_size`.

    Sources in code-point order (NULL last) get the weights in turn, and by them divide
    `share` times all sizes. No target exceeds `most` times its source; what a full source
    leaves goes to the others by weight. Sources fill up in the order of their room per
    weight, so the level at which the rest settle follows from running sums.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.select("source", "source_size", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int")).alias("w"))
    room = weighted.withColumn("room", F.col("source_size") * F.lit(float(most)))
    by_level = Window.orderBy(F.col("room") / F.col("w"), F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = room.withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(min(share, most))) - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("w").over(after))
    settled = F.max(F.when(F.col("level") * F.col("w") <= F.col("room"), F.col("level"))).over(everything)
    return level.select("source", "source_size", F.least("room", F.coalesce(settled * F.col("w"), F.col("room"))).alias("target"))


def mix_sources(
    docs: DataFrame,
    quality: DataFrame | None = None,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mixture takes each document.

    quality: optional table of `id_col` (unique) and `weight` above 0, 1 where missing; documents of
    higher weight are likelier in the sampled part. Sizes are words between ASCII white
    space. Returns for every row of `docs`: `id_col`, `source`, `size`, `source_size`,
    `target` (both of its source) and `copies`. The same input gives the same mixture.
    NULL and empty texts have size 0; documents without a source form a source of their
    own. No rows give no rows. Other columns are ignored.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"))
    if quality is None:
        sized = sized.withColumn("weight", F.lit(1.0))
    else:
        known = quality.select(F.col(id_col).alias("known"), F.col("weight").cast("double").alias("weight"))
        sized = sized.join(known, F.col("id") == F.col("known"), "left").drop("known").fillna(1.0, ["weight"])
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    key = -F.log(chance) / F.greatest("weight", F.lit(1e-9))
    # How the keys are spread follows from the weights, here rounded to powers of two, so slices hold about equal numbers.
    kinds = sized.groupBy(F.round(F.log2(F.greatest("weight", F.lit(1e-9)))).alias("power")).count().collect()
    rows = sum(r["count"] for r in kinds)
    slices = max(SLICES, rows // SLICE_ROWS)
    above = reduce(add, (F.exp(F.col("key") * F.lit(-(2.0 ** r["power"]))) * F.lit(r["count"] / rows) for r in kinds), F.lit(0.0))
    keyed = sized.withColumn("key", key).withColumn("slice", F.greatest(F.least(F.floor((1 - above) * slices), F.lit(slices - 1)), F.lit(0)))
    sums = keyed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    placed = sums.select("source", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("before"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, share, most)
    plan = placed.alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source"))).select(F.col("p.source").alias("plan_source"), F.col("slice").alias("plan_slice"), "before", "source_size", "target")
    in_slice = Window.partitionBy("source", "slice").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ordered = keyed.withColumn("inside", F.coalesce(F.sum("size").over(in_slice), F.lit(0)))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    sampled = F.col("before") + F.col("inside") + F.col("size") / 2 <= rest
    joined = ordered.join(plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("slice") == F.col("plan_slice"))).withColumn("whole", whole)
    return joined.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", (F.col("whole") + F.when((F.col("size") > 0) & sampled, 1).otherwise(0)).cast("bigint").alias("copies"))


def take_mixture(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that the mixture takes, with all their columns and `copies`.

    `copies` says how often to train on a row; it replaces a column of that name. Rows that
    share an id get the same number. See :func:`mix_sources` for the options.
    """
    taken = mix_sources(docs, id_col=id_col, **options).groupBy(F.col(id_col).alias("taken id")).agg(F.max("copies").alias("taken copies")).where(F.col("taken copies") > 0)
    return docs.join(taken, docs[id_col].eqNullSafe(taken["taken id"])).drop("taken id").withColumn("copies", F.col("taken copies")).drop("taken copies")
