"""Look up facts about millions of keys for blocks of documents.

Documents are dealt into blocks of bounded size. Each block asks about its distinct 64-bit
keys once, however often they occur, in one packed row for each range of keys; each range
answers all blocks. So a very frequent key travels once per block, no group exceeds a
block's or a range's bounded size, and texts are shuffled by block only.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.session import cut_lineage

#: Bytes of text in a block, on average.
BLOCK_BYTES = 8 << 20
#: Borders between blocks that an id is compared with at a time.
BORDERS = 64


def _borders(sizes: DataFrame) -> list[int]:
    """Ids that cut `sizes` (id, bytes) into blocks of about equal bytes."""
    total, n, low, high = sizes.agg(F.sum("bytes"), F.count("*"), F.min("id"), F.max("id")).first()
    count = -(-(total or 0) // BLOCK_BYTES)
    if count < 2:
        return []
    # Quantiles are taken as doubles, which are exact for small numbers only.
    base = low if high - low < 1 << 63 else 0
    weight = F.ceil(F.col("bytes") * (4 * n / total)).cast("int")
    weighed = sizes.select((F.col("id") - F.lit(base)).alias("id"), F.explode(F.array_repeat(F.lit(0), weight)))
    return [min(base + e, high) for e in weighed.agg(F.percentile_approx("id", [i / count for i in range(1, count)], max(20_000, 20 * count))).first()[0]]


def in_blocks(docs: DataFrame, id_col: str, text_col: str, **more: Column) -> tuple[DataFrame, int]:
    """`block`, `id`, `text` and `more`, and a count that all block numbers are below.

    Blocks follow the order of integer ids and are cut at about equal bytes. Rows without an
    integer id are in the first blocks. Rows that share an id are dealt over several blocks if they
    are too large for one; only then are the texts checkpointed, so that each row keeps its block.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint") + 1
    sizes = cut_lineage(docs.groupBy(F.col(id_col).try_cast("bigint").alias("id")).agg(F.sum(size).alias("bytes"), F.count("*").alias("n")))
    alone = F.col("id").isNull() | (F.col("n") > 1) & (F.col("bytes") > BLOCK_BYTES)
    shared = {r["id"]: -(-r["bytes"] // BLOCK_BYTES) for r in sizes.where(alone).collect()}
    without = shared.pop(None, 0)
    edges = sorted({*_borders(sizes.where(~alone)), *shared, *(i + 1 for i in shared if i + 1 < 1 << 63)})
    parts = [1, *(shared.get(e, 1) for e in edges)]
    starts = np.cumsum([without, *parts]).tolist()
    key, borders, heads = F.col(id_col).try_cast("bigint"), *(F.lit(e).cast("array<bigint>") for e in (edges, edges[::BORDERS]))
    before = F.greatest(F.size(F.filter(heads, lambda e: e <= key)) - 1, F.lit(0)) * BORDERS
    place = before + F.size(F.filter(F.slice(borders, before + 1, BORDERS), lambda e: e <= key))
    block, dealt = place + without, without > 1 or bool(shared)
    if dealt:
        turn = F.monotonically_increasing_id()
        block = F.get(F.lit(starts), place) + turn % F.get(F.lit(parts), place)
        block = F.when(key.isNull(), turn % max(without, 1)).otherwise(block)
    elif without:
        block = F.coalesce(F.when(key.isNotNull(), block), F.lit(0))
    blocked = docs.select(block.cast("int").alias("block"), F.col(id_col).alias("id"), F.col(text_col).alias("text"), *(c.alias(n) for n, c in more.items()))
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    return cut_lineage(blocked) if dealt else blocked, max(starts[-1], -(-total // BLOCK_BYTES))


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers as planes of bytes, so that compression removes high bytes that are zero."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as differences."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def ranges(keys: np.ndarray, count: int) -> np.ndarray:
    """Where each of `count` equal ranges of the key space begins and ends in sorted keys."""
    borders = np.array([(i << 64) // count for i in range(1, count)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, borders), [len(keys)]])


def ask(blocked: DataFrame, count: int, names: list[str], questions: Callable[[pa.Table], dict], answer: Callable[[list[dict]], list[dict]], reply: str) -> DataFrame:
    """Questions of each block about its keys, answered by range; one row for each block and range.

    questions: for a block, under each of `names`, a pair of sorted distinct keys and, or None, a number for each.
    answer: gets the questions of all blocks about one range, in the order of the blocks
    and with the number of each as `block`, and returns what each gets back, as the columns of `reply`.
    """

    def put(block: pa.Table) -> pa.Table:
        asked = questions(block)
        cuts = {name: ranges(keys, count) for name, (keys, _) in asked.items()}
        rows = [
            {"block": block["block"][0].as_py(), "range": i}
            | {name: pack_keys(keys[cuts[name][i] : cuts[name][i + 1]]) for name, (keys, _) in asked.items()}
            | {f"{name}_n": b"" if n is None else pack(n[cuts[name][i] : cuts[name][i + 1]]) for name, (_, n) in asked.items()}
            for i in range(count)
        ]
        return pa.Table.from_pylist(rows, schema)

    def give(asked: pa.Table) -> pa.Table:
        rows = sorted(asked.to_pylist(), key=lambda r: r["block"])
        back = answer([{"block": r["block"]} | {n: (unpack_keys(r[n]), unpack(r[f"{n}_n"])) for n in names} for r in rows])
        places = pa.table({c: pa.array([r[c] for r in rows], pa.int32()) for c in ("block", "range")})
        for name in back[0]:
            places = places.append_column(name, pa.array([b[name] for b in back]))
        return places

    columns = [*names, *(f"{n}_n" for n in names)]
    schema = pa.schema([("block", pa.int32()), ("range", pa.int32()), *((c, pa.binary()) for c in columns)])
    asked = blocked.groupBy("block").applyInArrow(put, "block int, range int, " + ", ".join(f"{c} binary" for c in columns))
    return asked.groupBy("range").applyInArrow(give, f"block int, range int, {reply}")
