"""Language identification by a Bloom filter whose slots hold a bit for each language.

One lookup of a letter sequence returns all languages that contain it. A text's language is
the one that contains most of its sequences, after taking off what false positives add.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.llm.text import ALPHANUMERIC, Words, mix, per_text, sample_groups, small_batches

#: Bytes of a letter sequence. Words are followed by a blank, shorter ones fill up with blanks.
GRAM = 5
#: Slots of the filter, as a power of two, and slots set for each sequence.
SLOTS, HASHES = 21, 3


def grams(texts) -> tuple[np.ndarray, np.ndarray]:
    """The letter sequences of all words, exact as numbers, and the row of each."""
    words = Words(texts, ALPHANUMERIC, lower=True)
    data = np.concatenate([words.data, np.zeros(GRAM, np.uint8)]).astype(np.uint64)
    data[65 <= data] |= np.where(data[65 <= data] <= 90, np.uint64(32), np.uint64(0))
    n = np.maximum(words.ends - words.starts + 2 - GRAM, 1)
    first = np.cumsum(n) - n
    at = np.repeat(words.starts - first, n) + np.arange(n.sum())
    left = np.repeat(words.ends, n) - at
    key = np.zeros(len(at), np.uint64)
    for i in range(GRAM):
        key = key << np.uint64(8) | np.where(i < left, data[at + i], np.uint64(0))
    return key, np.repeat(words.row, n)


def _slots(keys: np.ndarray) -> list[np.ndarray]:
    h = mix(keys + np.uint64(1))
    return [(h >> np.uint64(21 * i)) & np.uint64((1 << SLOTS) - 1) for i in range(HASHES)]


@dataclass
class LanguageFilter:
    """names: languages, the most frequent first. masks: the filter's slots, 64 languages to a row."""

    names: list[str]
    masks: np.ndarray
    wrong: np.ndarray

    @classmethod
    def build(cls, names: list[str], keys: np.ndarray, which: np.ndarray) -> LanguageFilter:
        """keys: letter sequences; which: the language of each, as an index into `names`."""
        masks = np.zeros((-(-len(names) // 64), 1 << SLOTS), np.uint64)
        for slot in _slots(keys):
            np.bitwise_or.at(masks, (which // 64, slot), np.uint64(1) << (which % 64).astype(np.uint64))
        fill = np.array([cls._has(masks, i).mean() for i in range(len(names))])
        return cls(names, masks, fill**HASHES)

    @staticmethod
    def _has(masks: np.ndarray, i: int) -> np.ndarray:
        """Whether each slot holds language number i, as 0 or 1."""
        return (masks[i // 64] >> np.uint64(i % 64)) & np.uint64(1)

    def identify(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """The language of each text, and that language's share of all evidence (0 to 1)."""
        if not self.names:
            return np.full(len(texts), "und", object), np.zeros(len(texts))
        keys, row = grams(texts)
        found = np.bitwise_and.reduce([self.masks[:, s] for s in _slots(keys)])
        total = np.bincount(row, minlength=len(texts))
        hits = np.array([np.bincount(row, self._has(found, i).astype(float), len(texts)) for i in range(len(self.names))])
        share = np.maximum(hits / np.maximum(total, 1) - self.wrong[:, None], 0) / (1 - self.wrong[:, None] + 1e-9)
        best, each = share.argmax(0), share.sum(0)
        score = np.where(each > 0, share.max(0) / np.maximum(each, 1e-9), 0.0)
        lettered = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)
        return np.where(lettered, np.array(self.names, object)[best], "und"), np.where(lettered, np.clip(score, 0, 1), 0.0)


def fit_languages(docs: DataFrame, most: int = 3000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageFilter:
    """Learn which letter sequences each language has, from documents of known language.

    most: about how many documents of each language are used, chosen by a hash of their id;
    this bounds the filter's content. Sequences of a single document are left out, unless a
    language has few documents. Without documents of known language, every text will be `und`.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sizes = {r["lang"]: r["n"] for r in known.where("lang is not null").groupBy("lang").agg(F.count("*").alias("n")).collect()}
    names = sorted(sizes, key=lambda x: (-sizes[x], x))
    if not names:
        return LanguageFilter.build([], np.zeros(0, np.uint64), np.zeros(0, np.int64))

    def count(batches):
        for batch in small_batches(batches, "text"):
            keys, row = grams(batch["text"])
            once = np.unique(np.column_stack([row.astype(np.uint64), keys]), axis=0) if len(keys) else np.zeros((0, 2), np.uint64)
            yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(once[:, 0].astype(np.int64))), pa.array(once[:, 1].astype(np.int64))], names=["lang", "gram"])

    texts = sample_groups(known, "lang", most, "id", seed=8).select("lang", "text")
    kept = texts.mapInArrow(count, "lang string, gram bigint").groupBy("lang", "gram").agg(F.count("*").alias("n"))
    few = [x for x in names if sizes[x] < 50]
    table = kept.where((F.col("n") > 1) | F.col("lang").isin(few)).select("lang", "gram").toPandas()
    return LanguageFilter.build(names, table["gram"].to_numpy(np.int64).view(np.uint64), table["lang"].map({x: i for i, x in enumerate(names)}).to_numpy(np.int64))


def languages(docs: DataFrame, known: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col`, `lang_pred` and `score` (0 to 1) of every row's whole text.

    NULL texts and texts without a letter get `und` and score 0; a text that shares nothing
    with any language gets the most frequent one and score 0. A filter that learned no language answers
    `und`. No rows give no rows. Other
    columns are ignored.
    """

    def score(texts):
        name, share = known.identify(texts)
        return {"lang_pred": pa.array(name, pa.string()), "score": share}

    return per_text(docs, score, "lang_pred string, score double", id_col, text_col)
