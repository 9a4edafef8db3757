"""Benchmark decontamination: passages of test items found in training documents.

A generalised suffix automaton holds every word sequence of the test items. Each document's
words stream through it, which gives at every word the longest stretch ending there that
also stands in some item.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewright.llm.text import ALPHANUMERIC, Words, small_batches
from lakewright.session import cut_lineage

#: Bytes of test items in one automaton, which travels to every task; more items are searched for in turns.
PART_BYTES = 4 << 20


@dataclass
class Passages:
    """Suffix automaton over the words of test items.

    A window is `window` consecutive words of an item; a shorter item is one window.
    Repeated items count as found together; an item without words is never found.
    """

    window: int = 13
    next: list[dict] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    size: list[int] = field(default_factory=lambda: [0])
    #: Items that hold the window which ends in a state, and short items that end in one.
    holders: dict[int, set] = field(default_factory=dict)
    short: dict[int, list] = field(default_factory=dict)
    words: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    least: int = 0
    #: Where a state leads if only one word goes on from it, and that word.
    only: array = field(default_factory=lambda: array("Q"))
    then: array = field(default_factory=lambda: array("i"))
    #: The state that stands for the last `window` words of a longer sequence.
    home: array = field(default_factory=lambda: array("i"))
    #: The longest end of a sequence that is the last word of a short item; 0 if none is.
    ends: array = field(default_factory=lambda: array("i"))
    order: list[int] = field(default_factory=list)

    @classmethod
    def build(cls, items: list[tuple], window: int = 13) -> Passages:
        """items: pairs of id and text."""
        self = cls(window)
        words = Words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, lower=True)
        lists = [words.hashes[a:b].tolist() for a, b in zip(words.first, words.first[1:], strict=False)]
        for words_ in lists:
            last = 0
            for w in words_:
                last = self._extend(last, w)
        self._compact()
        for (name, _), words_ in zip(items, lists, strict=True):
            if 0 < len(words_) < window:
                at = 0
                for w in words_:
                    at = self._after(at, w)
                self.short.setdefault(at, []).append((len(words_), name))
            for at, _ in self._windows(words_):
                self.holders.setdefault(at, set()).add(name)
        self.ends = array("i", bytes(4 * len(self.size)))
        for at in self.order:
            self.ends[at] = at if at in self.short else self.ends[self.link[at]]
        self.order = []
        shared = {}  # neighbouring windows have the same holders
        self.holders = {at: shared.setdefault(held := frozenset(names), held) for at, names in self.holders.items()}
        self.words = np.unique(words.hashes)
        self.least = min([window, *(len(x) for x in lists if x)])
        return self

    def _compact(self) -> None:
        """Most states lead to one other: arrays hold those, and only the others keep a dictionary."""
        self.only, self.then = array("Q", bytes(8 * len(self.next))), array("i", [-1]) * len(self.next)
        for at, after in enumerate(self.next):
            if len(after) == 1:
                ((self.only[at], self.then[at]),) = after.items()
        self.next = {at: after for at, after in enumerate(self.next) if len(after) > 1}
        self.link, self.size = array("i", self.link), array("i", self.size)
        self.home = array("i", range(len(self.size)))
        self.order = sorted(range(1, len(self.size)), key=self.size.__getitem__)
        for at in self.order:
            if self.size[self.link[at]] >= self.window:
                self.home[at] = self.home[self.link[at]]

    def _after(self, at: int, word: int) -> int:
        """The state that a word leads to, or -1."""
        if at in self.next:
            return self.next[at].get(word, -1)
        return self.then[at] if self.only[at] == word else -1

    def _copy(self, of: int, size: int) -> int:
        self.next.append(dict(self.next[of]))
        self.link.append(self.link[of])
        self.size.append(size)
        self.link[of] = len(self.next) - 1
        return self.link[of]

    def _redirect(self, at: int, word: int, old: int, new: int) -> None:
        while at >= 0 and self.next[at].get(word) == old:
            self.next[at][word] = new
            at = self.link[at]

    def _extend(self, last: int, word: int) -> int:
        """Add a word after state `last`; returns the state of the longer sequence."""
        size = self.size[last] + 1
        if (known := self.next[last].get(word)) is not None:
            if self.size[known] == size:
                return known
            self._redirect(last, word, known, copy := self._copy(known, size))
            return copy
        new, at = len(self.next), last
        self.next.append({})
        self.link.append(0)
        self.size.append(size)
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            known = self.next[at][word]
            if self.size[known] != self.size[at] + 1:
                self._redirect(at, word, known, known := self._copy(known, self.size[at] + 1))
            self.link[new] = known
        return new

    def _matches(self, words: list[int]):
        """After each word: its position, the state and the length of the longest match."""
        at = length = 0
        for i, w in enumerate(words):
            while (after := self._after(at, w)) < 0 and at:
                at = self.link[at]
                length = self.size[at]
            if after >= 0:
                at, length = after, length + 1
            yield i, at, length

    def _windows(self, words: list[int]):
        """The state of each window found, and the position after it."""
        for i, at, length in self._matches(words):
            if length >= self.window:
                yield self.home[at], i + 1

    def find(self, words: list[int]) -> tuple[list[tuple[int, int]], set]:
        """Spans of words inside windows of items, and the items whose windows occur."""
        spans, items = [], set()
        for at, end in self._windows(words):
            spans.append((end - self.window, end))
            items |= self.holders[at]
        if self.short:
            for i, at, length in self._matches(words):
                while (at := self.ends[at]) > 0:
                    for n, name in self.short[at]:
                        if n <= length:
                            spans.append((i + 1 - n, i + 1))
                            items.add(name)
                    at = self.link[at]
        return spans, items

    def search(self, texts: pa.Array) -> tuple[Words, np.ndarray, list[set]]:
        """The words, whether each is inside a window, and the items found in each text."""
        words = Words(texts, ALPHANUMERIC, lower=True)
        row, hit, items = words.row, np.zeros(len(words) + 1, np.int64), [set() for _ in range(len(texts))]
        if len(self.words) and len(words):
            # Only stretches of words that all occur in items can match; others are passed over.
            known = self.words[np.minimum(np.searchsorted(self.words, words.hashes), len(self.words) - 1)] == words.hashes
            edge = np.flatnonzero(np.diff(known, prepend=False, append=False) | np.isin(np.arange(len(words) + 1), words.first))
            for a, b in zip(edge, edge[1:], strict=False):
                if known[a] and b - a >= self.least:
                    spans, found = self.find(words.hashes[a:b].tolist())
                    items[row[a]] |= found
                    for s, e in spans:
                        hit[a + s] += 1
                        hit[a + e] -= 1
        return words, np.cumsum(hit)[:-1] > 0, items


def _parts(items: DataFrame, window: int, id_col: str = "item_id", text_col: str = "text") -> Iterator[tuple[Passages, bool]]:
    """Automata that hold all test items between them, and whether more follow."""
    named = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    count = max(1, -(-(named.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES))
    for i in range(count):
        part = named.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == i)
        yield Passages.build([tuple(r) for r in part.collect()], window), i + 1 < count


def _spans(words: Words, inside: np.ndarray) -> pa.ListArray:
    """Begin and end of each stretch of words inside windows, counted within its text."""
    at = np.arange(len(words)) + words.row  # a gap between texts keeps their stretches apart
    flags = np.zeros(len(words) + len(words.first), bool)
    flags[at] = inside
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    begin = words.first[:-1] + np.arange(len(words.first) - 1)
    row = np.searchsorted(begin, edges[::2], "right") - 1
    ends = (edges.reshape(-1, 2) - begin[row][:, None]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(2 * np.searchsorted(row, np.arange(len(words.first))).astype(np.int32)), pa.array(ends.ravel()))


def _add_spans(words: Words, inside: np.ndarray, spans: pa.ListArray) -> np.ndarray:
    """Words inside windows, or inside the spans found before."""
    change = np.zeros(len(words) + 1, np.int64)
    begin = np.repeat(words.first[:-1], np.array(spans.value_lengths(), np.int64))
    edges = (np.array(spans.flatten(), np.int64) + begin).reshape(-1, 2)
    np.add.at(change, edges[:, 0], 1)
    np.add.at(change, edges[:, 1], -1)
    return inside | (np.cumsum(change)[:-1] > 0)


def _search(docs: DataFrame, passages: DataFrame, window: int, text_col: str, finish: Callable, schema: str | T.StructType) -> DataFrame:
    """Search all texts for all test items.

    finish: makes the result from a batch of rows, their words, spans (first word, and word after the last, in
    turns, of each stretch of words inside occurring windows) and item ids. One pass does both, so a task needs
    one Python process.
    """
    marked = docs.select("*", F.array().cast("array<int>").alias("_spans"), F.array().cast("array<string>").alias("_items"))
    for automaton, more in _parts(passages, window):

        def run(batches, automaton=automaton, more=more):
            for batch in small_batches(batches, text_col):
                words, inside, items = automaton.search(batch[text_col])
                spans = _spans(words, _add_spans(words, inside, batch["_spans"]))
                names = pa.array([sorted((new - {None}) | set(old)) for new, old in zip(items, batch["_items"].to_pylist(), strict=True)], pa.list_(pa.string()))
                if more:
                    yield pa.RecordBatch.from_arrays([*batch.columns[:-2], spans, names], names=batch.schema.names)
                else:
                    yield finish(batch, words, spans, names)

        marked = cut_lineage(marked.mapInArrow(run, marked.schema)) if more else marked.mapInArrow(run, schema)
    return marked


def _n_hit(spans: pa.ListArray) -> np.ndarray:
    """Words in all spans of each text."""
    edges = np.array(spans.flatten(), np.int64).reshape(-1, 2)
    ends = np.concatenate([[0], np.cumsum(edges[:, 1] - edges[:, 0])])
    return np.diff(ends[np.array(spans.offsets, np.int64) // 2])


def contamination(docs: DataFrame, passages: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How much of each document stands in test items.

    Returns for every row of `docs`: `id_col`, `n_words`, `n_hit` (words inside an occurring window),
    `item_ids` (items with occurring windows, as sorted strings) and `spans` (the first word, and the word after the
    last, in turns, of each stretch of such words). Words are runs of digits, ASCII letters (case
    ignored) and characters beyond ASCII. NULL and empty texts have no words; an item without
    an id marks words but is not listed. No rows give no rows. Other columns are ignored.
    """

    def finish(batch, words, spans, names):
        columns = [batch["_id"], pa.array(words.counts), pa.array(_n_hit(spans)), names, spans]
        return pa.RecordBatch.from_arrays(columns, names=["_id", "n_words", "n_hit", "item_ids", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"_id {kind}, n_words bigint, n_hit bigint, item_ids array<string>, spans array<int>"
    return _search(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), passages, window, "_text", finish, schema).withColumnRenamed("_id", id_col)


def is_contaminated(n_words, n_hit, share: int = 20):
    """At least one word in `share` stands in test items. Takes columns or arrays."""
    return (n_hit > 0) & (n_hit * share >= n_words)


def _without_spans(texts: pa.Array, words: Words, spans: pa.ListArray) -> pa.Array:
    """Texts without the words in the spans, and what stands between those."""
    out = texts.to_pylist()
    for i in np.flatnonzero(np.array(spans.value_lengths())):
        data, first, kept, at = out[i].encode(), words.first[i], [], 0
        cuts = spans[i].as_py()
        for a, b in zip(cuts[::2], cuts[1::2], strict=True):
            kept.append(data[at : words.starts[first + a] - words.offsets[i]])
            at = words.ends[first + b - 1] - words.offsets[i]
        out[i] = b"".join([*kept, data[at:]]).decode()
    return pa.array(out, texts.type)


def decontaminate(docs: DataFrame, passages: DataFrame, window: int = 13, text_col: str = "text") -> DataFrame:
    """The documents that are not contaminated, with all their columns; passages of test items are cut from their texts."""
    columns = docs.columns

    def finish(batch, words, spans, names):
        texts = _without_spans(batch[text_col], words, spans)
        rows = pa.RecordBatch.from_arrays([texts if c == text_col else batch[c] for c in columns], names=columns)
        return rows.filter(pa.array(~is_contaminated(words.counts, _n_hit(spans))))

    return _search(docs, passages, window, text_col, finish, docs.schema)
