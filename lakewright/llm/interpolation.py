"""Score text with a bigram language model smoothed by deleted interpolation.

A word's probability mixes three estimates: how often it follows the word before it, how
often it occurs at all, and an equal share for every word. How far to trust each depends on
how often the word before occurred: contexts of similar frequency share weights. Expectation-
maximisation finds the weights on counts from which the occurrence being predicted is
deleted, so each training word acts once as held-out text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.llm.blocks import ask, in_blocks, pack, unpack
from lakewright.llm.text import UNSPACED, Words, mix

#: Stand for the end of a text in place of a word; the end also precedes the first word.
END = np.uint64(0x5BF0363546A59D1B)
#: Classes of context frequency, by powers of two, and steps of expectation-maximisation.
CLASSES, STEPS = 24, 40
#: Cells for each factor of ten, and factors of ten, in which similar estimates are summed up.
CELLS, TENS = 4, 12


def _tokens(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words with an end after each text; each one's context; where texts begin."""
    words = Words(block["text"], UNSPACED, lower=True)
    first = words.first + np.arange(len(words.first))
    tokens = np.full(first[-1], END, np.uint64)
    tokens[np.arange(len(words)) + words.row] = words.hashes
    before = np.concatenate([[END], tokens[:-1]]) if len(tokens) else tokens
    return tokens, before, first


def _pairs(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(3) + mix(tokens))


def _questions(block: pa.Table) -> dict:
    tokens, before, first = _tokens(block)
    trains = np.repeat(np.array(block["trains"].to_pylist(), float), np.diff(first))

    def counted(keys):
        kinds, which = np.unique(keys, return_inverse=True)
        return kinds, np.bincount(which, trains, len(kinds))

    return {"word": counted(tokens), "pair": counted(_pairs(before, tokens))}


def _totals(asked: list[dict]) -> list[dict]:
    """Counts over all blocks, for each key of each block; also all words and distinct words of the range."""
    out: list[dict] = [{} for _ in asked]
    for name in ("word", "pair"):
        kinds, which = np.unique(np.concatenate([r[name][0] for r in asked]), return_inverse=True)
        total = np.bincount(which, np.concatenate([r[name][1] for r in asked]), len(kinds))
        for back, part in zip(out, np.split(total[which], np.cumsum([len(r[name][0]) for r in asked])[:-1]), strict=True):
            back[name] = pack(part)
            if name == "word":
                back |= {"tokens": int(total.sum()), "types": int((total > 0).sum())}
    return out


class _Counts:
    """A block's tokens with their counts over the whole training corpus."""

    def __init__(self, block: pa.Table, answers: pa.Table):
        told = answers.sort_by("range")
        self.tokens, before, self.first = _tokens(block)
        self.all, self.types = sum(told["tokens"].to_pylist()), sum(told["types"].to_pylist())

        def looked_up(name, keys):
            kinds, which = np.unique(keys, return_inverse=True)
            counts = np.concatenate([np.zeros(0, np.uint64), *map(unpack, told[name].to_pylist())]).astype(float)
            return kinds, counts, counts[which]

        kinds, counts, self.word = looked_up("word", self.tokens)
        self.context = counts[np.searchsorted(kinds, before)] if len(kinds) else self.word
        self.pair = looked_up("pair", _pairs(before, self.tokens))[2]

    def estimates(self, deleted: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """After the word before, and at all; `deleted` occurrences are taken off every count."""
        after = np.maximum(self.pair - deleted, 0) / np.maximum(self.context - deleted, 1)
        return after, np.maximum(self.word - deleted, 0) / max(self.all - deleted, 1)

    @property
    def frequency(self) -> np.ndarray:
        """The class of each context: 0 if never seen, else by powers of two."""
        return np.minimum(np.frexp(self.context)[1], CLASSES - 1)


def _cell(p: np.ndarray) -> np.ndarray:
    return np.where(p > 0, 1 + np.clip(np.floor(-np.log10(np.maximum(p, 1e-300)) * CELLS), 0, CELLS * TENS - 1), 0).astype(np.int64)


def _summary(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Sums of similar held-out estimates, for each class of contexts."""
    found = _Counts(block, answers)
    trains = np.repeat(np.array(block["trains"].to_pylist(), bool), np.diff(found.first))
    after, alone = (p[trains] for p in found.estimates(deleted=1))
    width = CELLS * TENS + 1
    cells, which = np.unique((found.frequency[trains] * width + _cell(after)) * width + _cell(alone), return_inverse=True)
    sums = [np.bincount(which, w, len(cells)).astype(float) for w in (None, after, alone)]
    return pa.table({"frequency": (cells // width**2).astype(np.int32), "cell": cells, "n": sums[0], "after": sums[1], "alone": sums[2], "types": np.full(len(cells), found.types)})


def _maximise(cells: pa.Table) -> pa.Table:
    """Weights of the three estimates for one class of contexts."""
    n = cells["n"].to_numpy()
    each = np.column_stack([cells["after"].to_numpy() / n, cells["alone"].to_numpy() / n, np.full(len(n), 1 / (cells["types"][0].as_py() + 1))])
    weights = np.full(3, 1 / 3)
    for _ in range(STEPS):
        share = each * weights
        weights = (share / share.sum(1, keepdims=True) * n[:, None]).sum(0) / n.sum()
    weights = (weights + 1e-6) / (1 + 3e-6)
    return pa.table({"frequency": cells["frequency"][:1], "weights": pa.array([weights.tolist()])})


def score_texts(docs: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every document's whole text under a model of the training rows.

    trains: which rows to learn from. Returns one row per row of `docs`: `id_col`, `trains`,
    `n_tokens` (words between ASCII white space, A-Z as a-z, and one end), `n_known` (those
    that occur in training), `train_tokens`, `base_score` (single words, one added to each
    count) and `score`. NULL and empty texts have only their end. Without training rows
    every word is equally unlikely. No rows give no rows. Other columns are ignored.
    """
    blocked, count = in_blocks(docs, id_col, text_col, trains=F.coalesce(trains, F.lit(False)))
    answers = ask(blocked, count, ["word", "pair"], _questions, _totals, "word binary, pair binary, tokens bigint, types bigint")
    cells = blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_summary, "frequency int, cell bigint, n double, after double, alone double, types bigint")
    summed = cells.groupBy("frequency", "cell").agg(*(F.sum(c).alias(c) for c in ("n", "after", "alone")), F.max("types").alias("types"))
    learned = summed.groupBy("frequency").applyInArrow(_maximise, "frequency int, weights array<double>")
    told = answers.withColumn("weights", F.lit(None).cast("array<double>")).unionByName(
        learned.select(F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("block"), (-1 - F.col("frequency")).alias("range"), "weights"), allowMissingColumns=True
    )

    def score(block: pa.Table, told: pa.Table) -> pa.Table:
        ranges = np.array(told["range"])
        found = _Counts(block, told.filter(pa.array(ranges >= 0)))
        weights = np.tile([0.0, 0.5, 0.5], (CLASSES, 1))
        for r, w in zip(ranges, told["weights"].to_pylist(), strict=True):
            if r < 0:
                weights[-1 - r] = w
        after, alone = found.estimates()
        mine = weights[found.frequency]
        even = np.where(found.all > 0, mine[:, 2], 1.0) / (found.types + 1)
        logs = np.log10(mine[:, 0] * after + mine[:, 1] * alone + even)
        base = np.log10((found.word + 1) / (found.all + found.types + 1))
        sums = {name: np.add.reduceat(x, found.first[:-1]) for name, x in (("n_known", (found.word > 0).astype(np.int64)), ("base_score", base), ("score", logs))}
        size = np.diff(found.first)
        return pa.table({id_col: block["id"], "trains": block["trains"], "n_tokens": size, "n_known": sums["n_known"], "train_tokens": np.full(len(size), found.all), "base_score": sums["base_score"], "score": sums["score"]})

    kind = docs.schema[id_col].dataType.simpleString()
    return blocked.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(score, f"`{id_col}` {kind}, trains boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
