"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared without trying all pairs: the popcounts of a fingerprint's
segments form a point on a grid, and flipping one bit moves the point by one step. So the
Manhattan distance of two points is never above the number of differing bits, and only
fingerprints whose points are near each other are verified bit by bit.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.llm.components import connected
from lakewright.llm.text import per_text
from lakewright.session import cut_lineage

#: Segments of a fingerprint, of 4 bits each; a popcount takes 3 bits of a grid point.
SEGMENTS = 16


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles: a bit is set if over half of the shingles' hashes set it.

    ASCII letters are lower-cased, words end at ASCII white space. A text of fewer words
    is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    ends = ends[-n:]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, n, 1 << 16):
        part = [digest(joined[a:b], seed) for a, b in zip(starts[i : min(n, i + (1 << 16))].tolist(), ends[i : i + (1 << 16)].tolist(), strict=True)]
        bits = np.unpackbits(np.array(part, ">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col` and `bits`, the fingerprint as a signed 64-bit number, for every row."""

    def score(texts):
        return {"bits": np.array([fingerprint(t, shingle) for t in texts.to_pylist()], np.uint64).view(np.int64)}

    return per_text(docs, score, "bits bigint", id_col, text_col)


def _midpoints(prints: DataFrame, most: int) -> DataFrame:
    """Each fingerprint at its grid point and, for each single step away from it, there too.

    Two points at a distance of two or less share one of these places. `step` is 0 at the
    point itself, else the signed place value of the step.
    """
    point = sum((F.bit_count(F.shiftrightunsigned("bits", 4 * s).bitwiseAND(F.lit(15))).cast("bigint") * (1 << 3 * s) for s in range(SEGMENTS)), F.lit(0).cast("bigint"))
    steps = [0] + [sign * (1 << 3 * s) for s in range(SEGMENTS) for sign in (1, -1)] * (most > 0)
    return prints.select("bits", point.alias("point")).select("bits", "point", F.explode(F.array(*(F.lit(s).cast("bigint") for s in steps))).alias("step")).select("bits", "step", (F.col("point") + F.col("step")).alias("place"))


def near_pairs(prints: DataFrame, most: int = 2) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints, a < b, that differ in at most `most` (0 to 2) bits.

    A pair meets at several places; the conditions on the steps keep one of them.
    """
    if not 0 <= most <= 2:
        raise ValueError("the grid covers distances up to 2 bits")
    placed = _midpoints(prints, most)
    a, b = placed.alias("a"), placed.alias("b")
    s, t = F.col("a.step"), F.col("b.step")
    once = (s == 0) | ((t != 0) & (s != t) & (s >= -t))
    near = (F.col("a.place") == F.col("b.place")) & (F.col("a.bits") < F.col("b.bits")) & once
    return a.join(b, near & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= most)).select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, most: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most `most` differing bits.

    Returns one row per row of `docs`: `id_col`, `fingerprint` (16 hex digits) and
    `component_id`, the smallest id in the group. NULL and empty texts have fingerprint 0
    and are grouped like any other. A NULL id is returned, but never names a group unless
    all ids of the group are NULL. No rows give no rows. Other columns are ignored.
    """
    marked = cut_lineage(fingerprints(docs, shingle, id_col, text_col))
    groups = cut_lineage(marked.groupBy("bits").agg(F.min(id_col).alias("least")))
    linked = connected(near_pairs(groups.select("bits"), most))
    named = groups.join(linked.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    names = named.select("bits", "root").join(least, "root").select("bits", "component_id")
    return marked.join(names, "bits").select(id_col, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, most: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each group, the one with the smallest id, with all its columns.

    Rows without an id are kept.
    """
    others = near_duplicates(docs, shingle, most, id_col, text_col).where(F.col(id_col) != F.col("component_id"))
    return docs.join(others.select(id_col).distinct(), id_col, "left_anti").select(docs.columns)
