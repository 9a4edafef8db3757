"""Remove long passages that already stand elsewhere in the corpus.

Every sequence of `window` words is an edge between the two sequences it overlaps in a
de Bruijn graph of the corpus. An edge is repeated where the same sequence starts earlier:
in a smaller document id, or in the same document further ahead. Repeated edges that follow
each other in a document, and that the same earlier block holds, form one path. Its words are
sent to where they stand earlier and compared there; only words that agree are removed.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakewright.llm.blocks import ask, in_blocks
from lakewright.llm.text import UNSPACED, Words, hash_spans


class Edges:
    """The word sequences of some texts: where each starts, and the distinct ones by hash.

    keys: sorted hashes. first: for each key, the earliest sequence. which: each sequence's key.
    before: the sequence before it with the same key, or -1.
    """

    def __init__(self, texts: list[bytes], window: int):
        # One blank after each word, so that equal sequences are equal bytes.
        self.words = Words(pa.array([b" ".join(t.split()) + b" " for t in texts], pa.large_binary()), UNSPACED)
        end = np.repeat(self.words.first[1:], self.words.counts)
        starts = np.arange(len(self.words))
        self.starts = starts[starts + window <= end]
        self.window = window
        hashes = hash_spans(self.words.hashes, self.starts, self.starts + window)
        order = np.argsort(hashes, kind="stable")
        new = np.diff(hashes[order], prepend=np.uint64(0)) != 0
        new[:1] = True
        self.keys, self.first = hashes[order][new], order[new]
        self.which, self.before = np.empty((2, len(order)), np.int64)
        self.which[order] = np.cumsum(new) - 1
        self.before[order] = np.where(new, -1, np.roll(order, 1))

    def text(self, i: int, j: int) -> bytes:
        """The words of sequences i to j, which follow each other."""
        return self.words.data[self.words.starts[self.starts[i]] : self.words.ends[self.starts[j] + self.window - 1]].tobytes()


def _in_order(block: pa.Table) -> tuple[pa.ChunkedArray, list[bytes]]:
    """Ids and texts of a block, in the order that decides what is earlier."""
    block = block.sort_by([("id", "ascending"), ("text", "ascending")])
    return block["id"], [(t or "").encode() for t in block["text"].to_pylist()]


def _runs(*counters: np.ndarray) -> list[tuple[int, int]]:
    """First and last index of each run in which all counters go up by one."""
    if not len(counters[0]):
        return []
    cuts = np.flatnonzero(np.any([np.diff(c) != 1 for c in counters], axis=0)) + 1
    return list(zip([0, *cuts.tolist()], [*(cuts - 1).tolist(), len(counters[0]) - 1], strict=True))


def _agree(one: Edges, a: np.ndarray, other: Edges, b: np.ndarray) -> np.ndarray:
    """Whether sequences a of `one` have the same words as sequences b of `other`, pair by pair."""
    same = np.zeros(len(a), bool)
    for i, j in _runs(a, b, one.starts[a], other.starts[b]):
        if one.text(a[i], a[j]) == other.text(b[i], b[j]):
            same[i : j + 1] = True
        else:
            same[i : j + 1] = [one.text(x, x) == other.text(y, y) for x, y in zip(a[i : j + 1], b[i : j + 1], strict=True)]
    return same


def _earlier_blocks(asked: list[dict]) -> list[dict]:
    """For each block's keys, whether an earlier block has them, as bits, and the nearest such block."""
    keys = np.concatenate([r["edge"][0] for r in asked])
    sizes = [len(r["edge"][0]) for r in asked]
    owner = np.repeat(np.array([r["block"] for r in asked], np.int32), sizes)
    order = np.argsort(keys, kind="stable")
    before = np.full(len(keys), -1, np.int32)
    before[order[1:]] = np.where(keys[order[1:]] == keys[order[:-1]], owner[order[:-1]], -1)
    return [{"earlier": np.packbits(part >= 0).tobytes(), "n": len(part), "source": part[part >= 0].tobytes()} for part in np.split(before, np.cumsum(sizes)[:-1])]


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word inside a sequence of `window` words that also starts earlier.

    Sequences are judged on the input, not on what is left. Returns one row per row of
    `docs`: `id_col`, `text` (the kept words, joined by one blank), `n_words` and
    `n_removed`. Words end at ASCII white space. NULL and empty texts have no words and
    give an empty text. Of rows that share an id, one counts as earlier. Rows without an id
    come first. No rows give no rows. Other columns are ignored.

    Candidates are found by 64-bit hashes and compared word by word with the nearest earlier
    place of the same hash, so no passage is removed by a collision. Each block is asked about
    a sequence by one later block at most, however often the sequence occurs.
    """
    blocked, count = in_blocks(docs, id_col, text_col)
    answers = ask(blocked, count, ["edge"], lambda block: {"edge": (Edges(_in_order(block)[1], window).keys, None)}, _earlier_blocks, "earlier binary, n bigint, source binary")

    def claim(block: pa.Table, answers: pa.Table) -> pa.Table:
        edges, told = Edges(_in_order(block)[1], window), answers.sort_by("range")
        source = np.full(len(edges.keys), -1, np.int64)
        earlier = [np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool) for bits, n in zip(told["earlier"].to_pylist(), told["n"].to_pylist(), strict=True)]
        if earlier:
            source[np.concatenate(earlier)] = np.frombuffer(b"".join(told["source"].to_pylist()), np.int32)
        claimed = np.sort(edges.first[source >= 0])
        target = source[edges.which[claimed]]
        # Adding a multiple of the target's number breaks runs where the target changes.
        runs = _runs(edges.starts[claimed], claimed + target * (len(edges.starts) + 2))
        return pa.table({
            "source": pa.array([target[i] for i, _ in runs], pa.int32()),
            "block": pa.array([block["block"][0].as_py()] * len(runs), pa.int32()),
            "at": pa.array([claimed[i] for i, _ in runs], pa.int64()),
            "words": pa.array([edges.text(claimed[i], claimed[j]) for i, j in runs], pa.binary()),
        })

    def verify(block: pa.Table, claims: pa.Table) -> pa.Table:
        if not claims.num_rows:
            return claims.select(["block", "at"]).append_column("same", pa.array([], pa.binary())).append_column("n", pa.array([], pa.int64()))
        here, there = Edges(_in_order(block)[1], window), Edges(claims["words"].to_pylist(), window)
        place = here.first[np.searchsorted(here.keys, there.keys)][there.which]
        same = _agree(there, np.arange(len(there.starts)), here, place)
        parts = np.split(same, np.cumsum(there.words.counts - window + 1)[:-1])
        return claims.select(["block", "at"]).append_column("same", pa.array([np.packbits(p).tobytes() for p in parts], pa.binary())).append_column("n", pa.array([len(p) for p in parts], pa.int64()))

    def cut(block: pa.Table, verdicts: pa.Table) -> pa.Table:
        ids, texts = _in_order(block)
        edges = Edges(texts, window)
        words = edges.words
        known = np.zeros(len(edges.keys), bool)
        for at, same, n in zip(*(verdicts[c].to_pylist() for c in ("at", "same", "n")), strict=True):
            known[edges.which[at : at + n]] = np.unpackbits(np.frombuffer(same, np.uint8), count=n)
        later = np.flatnonzero(edges.before >= 0)
        again = known[edges.which]
        again[later] = _agree(edges, later, edges, edges.before[later])
        change = np.zeros(len(words) + 1, np.int64)
        change[edges.starts[again]] += 1
        change[edges.starts[again] + window] -= 1
        keep = np.cumsum(change)[:-1] == 0
        removed = np.diff(np.concatenate([[0], np.cumsum(~keep)])[words.first])
        left = [b" ".join(compress(t.split(), keep[a:b]) if n else t.split()) for t, a, b, n in zip(texts, words.first, words.first[1:], removed, strict=False)]
        return pa.table({id_col: ids, "text": pa.array(left, pa.binary()).cast(pa.string()), "n_words": words.counts, "n_removed": removed})

    kind, texts = docs.schema[id_col].dataType.simpleString(), blocked.groupBy("block")
    claims = texts.cogroup(answers.groupBy("block")).applyInArrow(claim, "source int, block int, at bigint, words binary")
    verdicts = texts.cogroup(claims.groupBy("source")).applyInArrow(verify, "block int, at bigint, same binary, n bigint")
    return texts.cogroup(verdicts.groupBy("block")).applyInArrow(cut, f"`{id_col}` {kind}, text string, n_words bigint, n_removed bigint")
