"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Tasks hand whole Arrow batches to these functions; words and word sequences become
64-bit hashes without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = b" \t\n\x0b\x0c\r"
#: Bytes or words hashed by one pass of prefix sums; bounds the working memory.
PIECE = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _symbols(lower: bool) -> np.ndarray:
    """A random-looking 64-bit value for each byte; A-Z get those of a-z if `lower`."""
    byte = np.arange(256, dtype=np.uint64)
    if lower:
        byte[65:91] += np.uint64(32)
    return mix((byte + np.uint64(1)) * np.uint64(_BASE))


def _powers(n: int, known: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse; kept while a task runs."""
    if n not in known:
        up = np.full(n, _BASE, np.uint64)
        down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        known[n] = np.cumprod(up), np.cumprod(down)
    return known[n]


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, symbols: np.ndarray | None = None) -> np.ndarray:
    """Hash of values[s:e] for each span, from differences of prefix sums.

    Equal content gives equal hashes wherever it stands. Both ends must not decrease.
    With `symbols`, values are bytes that stand for these 64-bit symbols.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + PIECE, "right")))
        part = values[base : ends[j - 1]]
        size = 1 << max(8, int(len(part)).bit_length())
        up, down = _powers(size)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part if symbols is None else symbols[part]) * up[: len(part)], out=sums[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        out[i:j] = mix((sums[b] - sums[a]) * down[np.minimum(a, size - 1)] + (b - a).astype(np.uint64))
        i = j
    return out


class Words:
    """The words of a column of texts: hashes, byte spans, and where each text's words begin.

    texts: an Arrow string column; NULL has no words.
    letters: 256 flags, which bytes belong to words. lower: hash A-Z like a-z.
    """

    def __init__(self, texts, letters: np.ndarray, lower: bool = False):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, at, data = texts.buffers()
        at = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        self.data = (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8))[at[0] : at[-1]]
        self.offsets = at - at[0]
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = letters[self.data]
        cut = np.zeros(len(self.data) + 1, bool)
        cut[self.offsets] = True
        self.starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
        self.ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
        self.hashes = hash_spans(self.data, self.starts, self.ends, _symbols(lower))
        self.first = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        """For each word, the row of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def letters(keep: Callable[[int], bool]) -> np.ndarray:
    return np.array([keep(b) for b in range(256)])


#: Words are runs of anything but ASCII white space.
UNSPACED = letters(lambda b: b not in SPACE)
#: Words are runs of digits, ASCII letters and all characters beyond ASCII.
ALPHANUMERIC = letters(lambda b: b >= 128 or chr(b).isalnum())


def small_batches(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about `most` bytes of text, or one longer text."""
    for batch in batches:
        size = np.array(pa.compute.binary_length(batch[column]).fill_null(0), np.int64)
        group = (np.cumsum(size) - size) // most
        edges = [*np.flatnonzero(np.diff(group, prepend=-1)), len(group)]
        for a, b in zip(edges, edges[1:], strict=False):
            yield batch.slice(a, b - a)


def per_text(docs: DataFrame, score: Callable[[pa.Array], dict], schema: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, and what `score` finds for a batch of whole texts.

    score: takes an Arrow string column, returns the columns named in `schema`.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in small_batches(batches, "text"):
            found = score(batch["text"])
            yield pa.RecordBatch.from_arrays([batch[id_col], *(pa.array(x) for x in found.values())], names=[id_col, *found])

    return docs.select(F.col(id_col), F.col(text_col).alias("text")).mapInArrow(run, f"`{id_col}` {kind}, {schema}")


def keep_texts(docs: DataFrame, keep: Callable[[pa.Array], np.ndarray], text_col: str = "text") -> DataFrame:
    """The rows whose text `keep` accepts, with all their columns, without a shuffle."""

    def run(batches):
        for batch in small_batches(batches, text_col):
            yield batch.filter(pa.array(keep(batch[text_col])))

    return docs.mapInArrow(run, docs.schema)


def sample_groups(rows: DataFrame, group: str, most: int, id_col: str = "doc_id", seed: int = 0) -> DataFrame:
    """About `most` rows of each value of `group`, chosen by a hash of their id; smaller groups whole.

    Each row is judged on its own after one count, so that no task gathers a group. Rows
    without a group or an id are left out. `turn` is added, a number to split the sample by.
    """
    sizes = rows.where(F.col(group).isNotNull()).groupBy(F.col(group).alias("size of")).agg(F.count("*").alias("size"))
    turn = F.xxhash64(F.lit(seed), id_col)
    chosen = F.shiftrightunsigned(turn, 11) < F.lit(float(1 << 53)) * most / F.col("size")
    return rows.join(F.broadcast(sizes), F.col(group) == F.col("size of")).where(F.col(id_col).isNotNull() & chosen).drop("size of", "size").withColumn("turn", turn)
