"""Toxicity by two Kneser-Ney models: one of toxic text, one of ordinary text.

Both models give each word a likelihood after the word before it. Word pairs are counted by
documents, each count is discounted, and the freed mass goes to the single words. These count in how
many different pairs they stand, are discounted too, and hand their freed mass to such counts over both
classes, which the models share. So a rare expression gets nearly the same likelihood from both and
says little, while an expression of one class alone says much. Pairs of few documents are left to the
single words: by chance, many of them stand in one class only. A text is judged by its most toxic
stretch of `span` words, by log-likelihoods per word: an insult in a long text isn't diluted.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.llm.text import ALPHANUMERIC, Words, keep_texts, mix, per_text, sample_groups, small_batches

DISCOUNT = 0.75
#: Word pairs of fewer documents have no likelihood of their own.
LEAST_DOCUMENTS = 12


def _before(words: Words) -> np.ndarray:
    """For each word, the hash of the word before it; 0 for the first of a text."""
    before = np.concatenate([np.zeros(1, np.uint64), words.hashes])[:-1]
    before[words.first[:-1][words.counts > 0]] = 0
    return before


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before + np.uint64(1)) ^ word


@dataclass
class Ratios:
    """Log-likelihood toxic minus ordinary by hash, in the order of the hashes."""

    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    values: np.ndarray = field(default_factory=lambda: np.zeros(0))

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Ratios:
        order = np.argsort(keys)
        return cls(keys[order], values[order])

    def find(self, keys: np.ndarray, missing: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), missing)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], missing)


@dataclass
class ToxicityModel:
    """words, pairs: what they say where they stand; backoff: what a word says if it forms no known pair with the next."""

    words: Ratios = field(default_factory=Ratios)
    pairs: Ratios = field(default_factory=Ratios)
    backoff: Ratios = field(default_factory=Ratios)
    unseen: float = 0.0
    span: int = 1
    slope: float = 1.0
    middle: float = 0.0

    @classmethod
    def from_counts(cls, words: pd.DataFrame, pairs: pd.DataFrame, span: int = 1) -> ToxicityModel:
        """words: in how many different pairs each `word` stands, in `toxic`, `ordinary` and `all` texts.

        pairs: the number of `toxic` and `ordinary` documents that hold `word` after `before`, and those of all
        pairs with that `before` (`toxic_before`, `ordinary_before`).
        """
        # Half of the shared mass is spread evenly: with few examples, chance words would say too much.
        shared = ((words["all"].to_numpy(float) + 1) / (words["all"].sum() + len(words) + 1) + 1 / (len(words) + 1)) / 2
        place = pd.Index(words["word"]).get_indexer(pairs["word"])
        first, group = np.unique(pairs["before"].to_numpy(np.int64), return_inverse=True)
        single, double, rest, unseen = [], [], [], []
        for kind in ("toxic", "ordinary"):
            n = words[kind].to_numpy(float)
            free = (np.minimum(n, DISCOUNT).sum() + 1) / (n.sum() + 1)
            likelihood = np.maximum(n - DISCOUNT, 0) / (n.sum() + 1) + free * shared
            kept, total = np.maximum(pairs[kind].to_numpy(float) - DISCOUNT, 0), pairs[f"{kind}_before"].to_numpy(float) + 1
            share = kept / total
            left = 1 - np.bincount(group, share, len(first))
            single.append(np.log(likelihood))
            double.append(np.log(share + left[group] * likelihood[place]))
            rest.append(np.log(left))
            unseen.append(np.log(free))
        hashes = {c: pairs[c].to_numpy(np.int64).view(np.uint64) for c in ("before", "word")}
        return cls(
            Ratios.of(words["word"].to_numpy(np.int64).view(np.uint64), single[0] - single[1]),
            Ratios.of(_pair(hashes["before"], hashes["word"]), double[0] - double[1]),
            Ratios.of(first.view(np.uint64), rest[0] - rest[1]),
            float(unseen[0] - unseen[1]),
            span,
        )

    def evidence(self, texts) -> np.ndarray:
        """For each text, the largest mean log-likelihood ratio of `span` words in a row."""
        words = Words(texts, ALPHANUMERIC, lower=True)
        before = _before(words)
        alone = self.words.find(words.hashes, self.unseen) + self.backoff.find(before, 0.0)
        value = self.pairs.find(_pair(before, words.hashes), np.nan)
        value = np.where(np.isnan(value), alone, value)
        sums = np.concatenate([[0], np.cumsum(value)])
        first, last = words.first[words.row], words.first[words.row + 1]
        end = np.minimum(np.arange(len(words)) + self.span, last)
        start = np.maximum(end - self.span, first)
        mean = (sums[end] - sums[start]) / np.maximum(end - start, 1)
        out = np.full(len(words.counts), self.unseen)
        full = words.counts > 0
        if full.any():
            out[full] = np.maximum.reduceat(mean, words.first[:-1][full])
        return out

    def score(self, texts) -> np.ndarray:
        """Probability of being toxic, from 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(self.slope * (self.evidence(texts) - self.middle), -500, 500)))

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Fit slope and middle by logistic regression with a weak prior, on other texts than the counts."""
        if not len(toxic) or toxic.all() or not toxic.any():
            self.middle = float(np.max(evidence, initial=0.0)) + 1.0
            return
        centre, scale = evidence.mean(), evidence.std() + 1e-9
        x, w = np.column_stack([(evidence - centre) / scale, np.ones(len(evidence))]), np.zeros(2)
        prior = np.array([0.1, 1e-6])

        def loss(w):
            return np.logaddexp(0, x @ w).sum() - toxic @ (x @ w) + prior @ (w * w) / 2

        for _ in range(100):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
            slope = x.T @ (p - toxic) + prior * w
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(prior), slope)
            while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
                step /= 2
            w = w - step
            if np.abs(step).max() <= 1e-6:
                break
        self.slope = float(max(w[0], 1e-6) / scale)
        self.middle = float(centre - w[1] / max(w[0], 1e-6) * scale)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 12_000, span: int = 1, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from labelled documents (label 1 toxic, 0 ordinary; others are ignored).

    most: about how many labelled documents of each class are used, chosen by a hash of
    their id; this bounds the model. Two thirds give the counts, the others calibrate the
    probability. Without toxic examples nothing is predicted toxic.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    chosen = sample_groups(marked, "toxic", most, "id", seed=7)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").selectExpr("text", "toxic", "pmod(turn, 3) = 0 as calibrates")

    def count(batches):
        import pyarrow as pa

        for batch in small_batches(batches, "text"):
            words, toxic = Words(batch["text"], ALPHANUMERIC, lower=True), np.array(batch["toxic"], np.int64)
            before = _before(words)
            # Each pair of words once for each text; the first place of a word counts its texts.
            row, first = mix(words.row.astype(np.uint64)), np.zeros(len(words), np.int64)
            first[np.unique(mix(words.hashes + row), return_index=True)[1]] = 1
            _, once, pair = np.unique(mix(_pair(before, words.hashes) + row), return_index=True, return_inverse=True)
            texts_of = np.bincount(pair, first, len(once)).astype(np.int64)
            columns = before.view(np.int64)[once], words.hashes.view(np.int64)[once], toxic[words.row][once], texts_of
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["before", "word", "toxic", "first"])

    counted = texts.where("not calibrates").select("text", "toxic").mapInArrow(count, "before bigint, word bigint, toxic bigint, first bigint")
    pairs = counted.groupBy("before", "word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"), F.sum("first").alias("first")).persist()
    try:
        words = pairs.groupBy("word").agg(F.count_if(F.col("toxic") > 0).alias("toxic"), F.count_if(F.col("ordinary") > 0).alias("ordinary"), F.count("*").alias("all"), F.sum("first").alias("documents"))
        common = pairs.where(F.col("toxic") + F.col("ordinary") >= LEAST_DOCUMENTS)
        totals = pairs.groupBy("before").agg(F.sum("toxic").alias("toxic_before"), F.sum("ordinary").alias("ordinary_before"))
        model = ToxicityModel.from_counts(words.where("documents > 1").toPandas(), common.join(totals, "before").toPandas(), span)
    finally:
        pairs.unpersist()

    def weigh(batches):
        import pyarrow as pa

        for batch in small_batches(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(model.evidence(batch["text"])), batch["toxic"]], names=["evidence", "toxic"])

    others = texts.where("calibrates").select("text", "toxic").mapInArrow(weigh, "evidence double, toxic int").toPandas()
    model.calibrate(others["evidence"].to_numpy(float), others["toxic"].to_numpy(float))
    return model


def toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col` and `score` (0 to 1, higher: likelier toxic) of every row's whole text.

    NULL and empty texts get the score of a text that says nothing. No rows give no rows.
    Other columns are ignored.
    """
    return per_text(docs, lambda texts: {"score": model.score(texts)}, "score double", id_col, text_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents that score below `least`, unchanged, with all their columns."""
    return keep_texts(docs, lambda texts: model.score(texts) < least, text_col)
