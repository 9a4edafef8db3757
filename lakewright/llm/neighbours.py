"""Near-duplicate embeddings by NN-descent.

A first neighbour graph comes from sorting the vectors by the sides of random planes on which
they lie, and comparing those that stand close in the order. The graph then improves
itself: neighbours of neighbours are compared, until hardly any new link turns up. A
sample of vectors compared with all others audits what was found; if it misses links, more
orders are added. Neighbour lists have room for few links, so groups whose vectors may have
filled theirs are compared with other such groups near them. The lists of a group that is
linked together are enlarged to the whole group at the end, and compared block by block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewright.llm.components import connected
from lakewright.session import cut_lineage

#: Vectors compared at once, neighbours in a list, orders added at a time.
BLOCK, LIST, ORDERS = 512, 6, 12
#: Groups in a tile, of which two are compared at once.
TILE = 1024
#: Vectors in an audit, the share of their links to find, and how often to add orders for it.
AUDIT, RECALL, TRIES = 1000, 0.98, 20
#: Vectors with links that an audit needs, and how many times AUDIT it takes for them at most.
LINKED, ROUNDS = 100, 64


def _matrix(column) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.float64).reshape(len(values), -1)


def unit_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """`id` and `unit` (doubles of length 1, as bytes) of the vectors that can link.

    Vectors of another length than most are left out like those with a NULL or non-finite part.
    """
    usual = vectors.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("n")).count().orderBy(F.desc("count"), "n").first()

    def run(batches):
        for batch in batches:
            x = np.array(batch["vector"].flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(batch), -1)
            with np.errstate(all="ignore"):
                x = x / np.abs(x).max(1, keepdims=True, initial=0)
                x = x / np.sqrt((x * x).sum(1, keepdims=True))
            good = np.isfinite(x).all(1)
            yield pa.RecordBatch.from_arrays([batch["id"].filter(pa.array(good)), pa.array([row.tobytes() for row in x[good]], pa.binary())], names=["id", "unit"])

    whole = F.col(id_col).isNotNull() & (F.size(vector_col) == (usual["n"] if usual else -1)) & F.forall(vector_col, lambda v: v.isNotNull())
    return vectors.where(whole).select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).mapInArrow(run, "id bigint, unit binary")


def _seed_links(units: DataFrame, least: float, seed: int) -> DataFrame:
    """Links (a, b, cosine) among vectors that stand close in orders by random planes."""

    def sides(batches):
        for batch in batches:
            x = _matrix(batch["unit"])
            planes = np.random.default_rng(seed).standard_normal((ORDERS, x.shape[1], 40)) if len(x) else ()
            for i, plane in enumerate(planes):
                code = (x @ plane > 0) @ (1 << np.arange(40, dtype=np.int64)[::-1])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), i, np.int32)), pa.array(code), batch["id"], batch["unit"]], names=["turn", "code", "id", "unit"])

    def compare(batches):
        for batch in batches:
            for i in range(0, len(batch), BLOCK):
                part = batch.slice(i, BLOCK)
                ids, x = np.array(part["id"]), _matrix(part["unit"])
                cosine = np.where(np.eye(len(x), dtype=bool), -2, x @ x.T)
                best = np.argsort(-cosine, axis=1)[:, :LIST]
                a, b = np.repeat(np.arange(len(x)), best.shape[1]), best.ravel()
                keep = cosine[a, b] >= least
                yield pa.RecordBatch.from_arrays([pa.array(ids[a[keep]]), pa.array(ids[b[keep]]), pa.array(cosine[a, b][keep])], names=["a", "b", "cosine"])

    salt = F.xxhash64("id")
    ordered = units.mapInArrow(sides, "turn int, code bigint, id bigint, unit binary").repartitionByRange("turn", "code", salt).sortWithinPartitions("turn", "code", salt)
    return ordered.mapInArrow(compare, "a bigint, b bigint, cosine double")


def _lists(links: DataFrame) -> DataFrame:
    """The closest LIST neighbours of each vector, links taken both ways."""
    both = links.select("a", "b", "cosine").union(links.select("b", "a", "cosine")).distinct()
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), F.xxhash64("a", "b")))
    return both.withColumn("rank", rank).where(F.col("rank") <= LIST).drop("rank")


def _descend(lists: DataFrame, units: DataFrame, least: float) -> DataFrame:
    """Links between neighbours of neighbours that are not in the lists yet."""

    def cosines(batches):
        for batch in batches:
            cosine = np.einsum("ij,ij->i", _matrix(batch["x"]), _matrix(batch["y"])) if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(cosine)], names=["a", "b", "cosine"]).filter(pa.array(cosine >= least))

    via = lists.select(F.col("a").alias("via"), F.col("b").alias("end"))
    pairs = via.select("via", F.col("end").alias("a")).join(via.select("via", F.col("end").alias("b")), "via").where("a < b").select("a", "b").distinct()
    new = pairs.join(lists.select("a", "b"), ["a", "b"], "left_anti")
    left, right = units.select(F.col("id").alias("a"), F.col("unit").alias("x")), units.select(F.col("id").alias("b"), F.col("unit").alias("y"))
    return new.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(cosines, "a bigint, b bigint, cosine double")


def _near_groups(hubs: DataFrame, least: float) -> DataFrame:
    """Pairs of groups (p, q) that are close enough for a link, with the blocks of each.

    hubs: `root`, `blocks`, `unit` of one vector of the group, `low`, its least cosine to the others.
    """
    tiles = F.lit(-(-hubs.count() // TILE))
    own = F.pmod(F.xxhash64("root"), tiles)
    placed = hubs.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), tiles.cast("bigint") - 1)))

    def compare(table: pa.Table) -> pa.Table:
        own = np.array(table["own"])
        one, two = (table.filter(pa.array(own == table[side][0].as_py())) for side in ("low_tile", "high_tile"))
        (p, q), (r, s) = ([np.array(t["root"]) for t in (one, two)], [np.arccos(np.clip(np.array(t["low"]), -1, 1)) for t in (one, two)])
        apart = np.arccos(np.clip(_matrix(one["unit"]) @ _matrix(two["unit"]).T, -1, 1)) if len(p) and len(q) else np.zeros((len(p), len(q)))
        near = apart <= np.arccos(min(least, 1.0)) + r[:, None] + s[None] + 1e-6
        if table["low_tile"][0].as_py() == table["high_tile"][0].as_py():
            near &= p[:, None] < q[None]
        a, b = np.nonzero(near)
        return pa.table({"p": p[a], "q": q[b], "p_blocks": np.array(one["blocks"])[a], "q_blocks": np.array(two["blocks"])[b]})

    dealt = placed.select(F.least("own", "other").alias("low_tile"), F.greatest("own", "other").alias("high_tile"), "own", "root", "blocks", "unit", "low")
    return dealt.groupBy("low_tile", "high_tile").applyInArrow(compare, "p bigint, q bigint, p_blocks bigint, q_blocks bigint")


def _tie_groups(groups: DataFrame, units: DataFrame, least: float) -> DataFrame:
    """`groups` (node, root), with those tied together that a link joins which no list had room for.

    Only a vector with LIST closer neighbours can leave a link out, so groups of more than LIST
    vectors are compared with each other, block by block, unless they are too far apart.
    """
    sizes = groups.groupBy("root").agg(F.count("*").alias("size")).where(F.col("size") > LIST)
    heads = sizes.join(units.select(F.col("id").alias("root"), F.col("unit").alias("head")), "root").withColumn("blocks", F.ceil(F.col("size") / BLOCK))

    def spread(batches):
        for batch in batches:
            cosine = np.einsum("ij,ij->i", _matrix(batch["unit"]), _matrix(batch["head"])) if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch["root"], batch["blocks"], batch["own"], batch["unit"], pa.array(cosine)], names=["root", "blocks", "own", "unit", "cosine"])

    members = groups.join(heads, "root").join(units, F.col("node") == F.col("id")).select("root", "blocks", F.pmod(F.xxhash64("id"), "blocks").alias("own"), "unit", "head")
    members = cut_lineage(members.mapInArrow(spread, "root bigint, blocks bigint, own bigint, unit binary, cosine double"))
    hubs = cut_lineage(members.groupBy("root", "blocks").agg(F.min("cosine").alias("low")).join(units.withColumnRenamed("id", "root"), "root").select("root", "blocks", "unit", "low"))
    if hubs.isEmpty():
        return groups
    each = _near_groups(hubs, least).withColumn("i", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("p_blocks") - 1)))
    each = cut_lineage(each.withColumn("j", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("q_blocks") - 1))).select("p", "q", "i", "j", F.monotonically_increasing_id().alias("pair")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("pair").combine_chunks()
        pair, p, q, root = (np.array(table[c]) for c in ("pair", "p", "q", "root"))
        x, edges = _matrix(table["unit"]), [*np.flatnonzero(np.diff(pair, prepend=-1)), len(pair)]
        tied = [i for i, j in zip(edges, edges[1:], strict=False) if (x[i:j][root[i:j] == p[i]] @ x[i:j][root[i:j] == q[i]].T >= least).any()]
        return pa.table({"a": p[tied], "b": q[tied]}) if tied else pa.table({"a": p[:0], "b": q[:0]})

    sides = each.select("pair", "p", "q", F.col("p").alias("root"), F.col("i").alias("own")).union(each.select("pair", "p", "q", "q", "j"))
    bucket = F.xxhash64("pair") % max(1, each.count() // 16)
    ties = cut_lineage(sides.join(members.select("root", "own", "unit"), ["root", "own"]).groupBy(bucket.alias("bucket")).applyInArrow(compare, "a bigint, b bigint"))
    return groups if ties.isEmpty() else connected(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(ties))


def _count_links(grouped: DataFrame, least: float) -> DataFrame:
    """`id` and `n_links`: how many vectors of its group each vector is linked to.

    grouped: `root`, `id`, `unit`, `copies`. A large group is cut into blocks, and each pair of
    blocks is compared on its own.
    """
    sizes = grouped.groupBy("root").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("id"), blocks)
    placed = grouped.join(sizes, "root").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    bucket = F.pmod(F.xxhash64("root"), F.lit(max(1, grouped.count() // BLOCK)))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("root").combine_chunks()
        root, own, copies = (np.array(table[c]) for c in ("root", "own", "copies"))
        x, links = _matrix(table["unit"]), np.zeros(len(table), np.int64)
        edges = [*np.flatnonzero(np.diff(root, prepend=root[0] - 1)), len(root)]
        for i, j in zip(edges, edges[1:], strict=False):
            near = x[i:j] @ x[i:j].T >= least
            if table["low"][0].as_py() != table["high"][0].as_py():
                near &= own[i:j, None] != own[None, i:j]
            else:
                np.fill_diagonal(near, False)
            links[i:j] = near @ copies[i:j]
        return pa.table({"id": table["id"], "n_links": links})

    dealt = placed.select(bucket.alias("bucket"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "root", "own", "id", "unit", "copies")
    return dealt.groupBy("bucket", "low", "high").applyInArrow(compare, "id bigint, n_links bigint").groupBy("id").agg(F.sum("n_links").alias("n_links"))


def _recall(units: DataFrame, linked: DataFrame, least: float) -> float:
    """The share of links found, for a sample of vectors compared with all.

    Where few vectors have links, the sample grows until LINKED of them are in it, all vectors are, or it has
    ROUNDS times AUDIT vectors; the table then has fewer links than one in so many vectors.
    A vector weighs less the more links it has, so that each group counts about the same and
    a large one does not hide pairs that were missed.
    """
    placed = units.join(linked.select(F.col("node").alias("id"), "root"), "id", "left").select("id", F.coalesce("root", "id").alias("root"), "unit")
    taken, size, found = 0, AUDIT, []
    while taken < AUDIT * ROUNDS and len(found) < LINKED:
        sample = placed.orderBy(F.xxhash64(F.lit(3), "id"), "id").offset(taken).limit(size).toPandas()
        if sample.empty:
            break
        found += _true_links(placed, sample, least)
        taken, size = taken + len(sample), 3 * (taken + len(sample))
    weight = sum(1 / (n + 1) for n, _ in found)
    return sum(same / n / (n + 1) for n, same in found) / weight if found else 1.0


def _true_links(placed: DataFrame, sample, least: float) -> list[tuple[int, int]]:
    """For each sampled vector that has links: how many, and how many within its group."""
    ids, roots, x = sample["id"].to_numpy(), sample["root"].to_numpy(), _matrix(pa.array(sample["unit"]))

    def count(batches):
        for batch in batches:
            all_ids, all_roots, y = np.array(batch["id"]), np.array(batch["root"]), _matrix(batch["unit"]).T
            for i in range(0, len(ids), AUDIT):
                part = slice(i, i + AUDIT)
                near = (x[part] @ y >= least) & (ids[part, None] != all_ids[None])
                some = near.any(1)
                same = near & (roots[part, None] == all_roots[None])
                yield pa.RecordBatch.from_arrays([pa.array(ids[part][some]), pa.array(near.sum(1)[some]), pa.array(same.sum(1)[some])], names=["id", "n", "same"])

    true = placed.mapInArrow(count, "id bigint, n bigint, same bigint").groupBy("id").agg(F.sum("n").alias("n"), F.sum("same").alias("same"))
    return [(r["n"], r["same"]) for r in true.collect()]


def near_embeddings(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is `least` or more, and group what is linked.

    Returns one row per row of `vectors`: `id_col`, `n_links` (other vectors linked
    directly) and `component_id` (the smallest id reachable, its own included). Vectors that
    are NULL, empty, zero, of another length than most, or hold NULL or non-finite parts link
    with nothing, nor do rows without an id. Identical vectors link and are compared once.
    No rows give no rows. Other columns are ignored. Links found are exact; AUDIT and RECALL
    say how the search checks that it misses few, and an error is raised if it still does after TRIES.
    """
    each = cut_lineage(unit_vectors(vectors, id_col, vector_col))
    units = cut_lineage(each.groupBy("unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    wide = float(np.cos(min(2 * np.arccos(min(least, 1.0)), np.pi)))  # what two links in a row can span
    links = None
    for seed in range(TRIES):
        fresh = _seed_links(units, wide, seed)
        links = cut_lineage(fresh if links is None else links.union(fresh))
        size = links.count()
        while size:
            new = cut_lineage(_descend(_lists(links), units, wide).join(links.select("a", "b"), ["a", "b"], "left_anti"))
            found = new.count()
            links = links.union(new)
            if found <= size // 100:
                break
            size += found
        groups = _tie_groups(connected(links.where(F.col("cosine") >= least)), units, least)
        recall = _recall(units, groups, least)
        if recall >= RECALL:
            break
    else:
        raise RuntimeError(f"only {recall:.1%} of the links were found after {TRIES * ORDERS} orders; {RECALL:.0%} are asked for")
    grouped = groups.join(units, F.col("node") == F.col("id")).select("root", "id", "unit", "copies")
    counted = groups.withColumnRenamed("node", "id").join(_count_links(cut_lineage(grouped), least), "id")
    named = units.join(counted, "id", "left").select("unit", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    known = each.join(named, "unit").groupBy(F.col("id").alias("known")).agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return vectors.select(id_col).join(known, F.col(id_col) == F.col("known"), "left").select(id_col, F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", id_col).cast("bigint").alias("component_id"))
