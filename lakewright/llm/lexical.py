"""Ranked lexical search: the documents that fit each of many short texts best.

No index of the documents is kept. The terms of all texts searched for form one automaton
(Aho-Corasick), with a space as guard on both sides of each term, so that only whole terms match. It
reads every document twice: once to learn how common each term is, once to score. A task
keeps the best documents of each item, and only those are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewright.llm.text import small_batches

#: Terms are runs of digits, ASCII letters and characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes of items searched for at once; more items are searched for in turns.
ITEM_BYTES = 32 << 20
#: Pairs of a document's term and an item that are scored at once.
PAIRS = 1 << 20

#: Every byte that ends a term becomes a space, and A-Z become a-z.
_GUARDED = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class Search:
    """Items, their distinct terms, and which items each term occurs in.

    rows: (item, term, times the term occurs in the item).
    """

    def __init__(self, rows: list[tuple[object, str, int]]):
        names = dict.fromkeys(item for item, *_ in rows)
        numbers, terms = {item: i for i, item in enumerate(names)}, sorted({term for _, term, _ in rows})
        place = {term: i for i, term in enumerate(terms)}
        held = sorted((place[term], numbers[item], times) for item, term, times in rows)
        self.names, self.terms = list(names), terms
        of, self.items, self.times = np.array(held, np.int64).reshape(-1, 3).T.copy()
        self.first = np.searchsorted(of, np.arange(len(terms) + 1))
        self.weights = np.zeros(len(terms), np.int64)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            found.add_word(f" {term.encode().decode('latin-1')} ", i)
        found.make_automaton()
        return found


def _terms(automaton: ahocorasick.Automaton, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How many terms each text has; and text, known term and count of each pair that occurs."""
    sizes, rows, known = np.zeros(len(texts), np.int64), [], []
    for i, text in enumerate(texts.cast(pa.large_binary())):
        if not text.is_valid:
            continue
        guarded = b" %b " % text.as_buffer().to_pybytes().translate(_GUARDED)
        inside = np.frombuffer(guarded, np.uint8) != 32
        sizes[i] = np.count_nonzero(inside[1:] & ~inside[:-1])
        found = np.fromiter(map(itemgetter(1), automaton.iter(guarded.decode("latin-1"))), np.int64)
        term, count = np.unique(found, return_counts=True)
        known.append((term, count))
        rows.append(np.full(len(term), i))
    if not known:
        return sizes, *(np.zeros(0, np.int64) for _ in range(3))
    return sizes, np.concatenate(rows), np.concatenate([t for t, _ in known]), np.concatenate([n for _, n in known])


def _statistics(texts: DataFrame, search: Search) -> tuple[int, int]:
    """Set the weight of each term; return how many documents have terms, and how many terms they have."""
    size = len(search.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, total = search.automaton(), np.zeros(size + 2, np.int64)
        for batch in small_batches(batches, "text"):
            sizes, _, term, _ = _terms(automaton, batch["text"])
            total += np.bincount(term, minlength=size + 2)
            total[size:] += np.count_nonzero(sizes), sizes.sum()
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["term", "n"])

    known = np.zeros(size + 2, np.int64)
    for term, n in texts.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect():
        known[term] = n
    n_docs, n_terms = int(known[size]), int(known[size + 1])
    search.weights[:] = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in known[:size]]
    return n_docs, n_terms


class _Best:
    """The highest-scoring documents of each item so far; equal scores by smaller id."""

    def __init__(self, items: int, top: int):
        self.top, self.items = top, items
        self.item, self.score, self.id = np.zeros(0, np.int64), np.zeros(0, np.int64), None
        self.least, self.last = np.zeros(items, np.int64), None

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """scores: documents in rows, items in columns."""
        if self.id is None:
            self.id, self.last = ids[:0], np.full(self.items, ids[0], ids.dtype)
        row, item = np.nonzero(scores > self.least)
        tied_row, tied = np.nonzero((scores == self.least) & (scores > 0) & (ids[:, None] < self.last))
        row, item = np.concatenate([row, tied_row]), np.concatenate([item, tied])
        if not len(row):
            return
        item, score, name = np.concatenate([self.item, item]), np.concatenate([self.score, scores[row, item]]), np.concatenate([self.id, ids[row]])
        order = np.lexsort([name, -score, item])
        item, score, name = item[order], score[order], name[order]
        turn = np.arange(len(item)) - np.searchsorted(item, item)
        kept = turn < self.top
        self.item, self.score, self.id, turn = item[kept], score[kept], name[kept], turn[kept]
        full = turn == self.top - 1
        self.least[self.item[full]], self.last[self.item[full]] = self.score[full], self.id[full]


def _scored(texts: DataFrame, search: Search, n_docs: int, n_terms: int, top: int, item_kind: str) -> DataFrame:
    """The best documents of each item, from each task."""
    kind = texts.schema["id"].dataType.simpleString()
    width = len(search.names)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, best, held = search.automaton(), _Best(width, top), np.diff(search.first)
        for batch in small_batches(batches, "text"):
            sizes, row, term, count = _terms(automaton, batch["text"])
            ids = batch["id"].to_numpy(zero_copy_only=False)
            length = np.array([25 + 75 * int(n) * n_docs // n_terms for n in sizes], np.int64)
            value = search.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length[row]))
            pairs = np.concatenate([[0], np.cumsum(held[term])])
            begin = np.searchsorted(row, np.arange(len(sizes) + 1))
            a = 0
            while a < len(sizes):  # as many documents as have few enough pairs, one at least
                most = min(np.searchsorted(pairs[begin], pairs[begin[a]] + PAIRS, "right") - 1, a + PAIRS // width)
                b = min(max(a + 1, int(most)), len(sizes))
                part = slice(begin[a], begin[b])
                n = held[term[part]]
                at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - search.first[term[part]], n)
                scores = np.zeros((b - a) * width, np.int64)
                np.add.at(scores, np.repeat(row[part] - a, n) * width + search.items[at], np.repeat(value[part], n) * search.times[at])
                best.add(scores.reshape(b - a, width), ids[a:b])
                a = b
        if len(best.item):
            names = pa.array([search.names[i] for i in best.item], batch_type)
            yield pa.RecordBatch.from_arrays([names, pa.array(best.id), pa.array(best.score)], names=["item", "id", "score"])

    batch_type = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}[item_kind]
    return texts.where("id is not null").mapInArrow(score, f"item {item_kind}, id {kind}, score bigint")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The `top` documents that fit each item best, with scores above 0.

    Returns `item_col`, `rank` (from 1, highest score first, equal scores by smaller `id_col`), `id_col`
    and `score`. A document scores for each term of the item: more for a rare term, and for one that is
    frequent in a short document. Only A-Z are read like a-z.

    Rows of `items` that share an id are one item; equal rows count once. Items and documents
    without terms (NULL, empty) give no rows. Documents without an id count in all statistics
    but can't be listed; repeated rows are listed each time. Ids are whole numbers or strings. Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    given = items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where("text is not null").distinct()
    kind = given.schema["item"].dataType.simpleString()
    turns = -(-(given.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES)
    term = F.translate("term", ascii_uppercase, ascii_lowercase).alias("term")
    held = given.select("item", F.explode(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))).alias("term")).groupBy("item", term).count()
    best = None
    for turn in range(turns):
        rows = held.where(F.pmod(F.xxhash64("item"), F.lit(turns)) == turn).collect()
        search = Search([tuple(r) for r in rows])
        n_docs, n_terms = _statistics(texts, search) if rows else (0, 0)
        if n_terms:
            found = _scored(texts, search, n_docs, n_terms, top, kind)
            best = found if best is None else best.unionByName(found)
    if best is None:
        best = texts.where("false").select(F.lit(None).cast(kind).alias("item"), "id", F.lit(0).cast("bigint").alias("score"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
