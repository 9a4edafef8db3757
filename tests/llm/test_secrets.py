"""Secret spans against a plain version, and texts of extreme shape. All keys are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from lakewright.llm import credentials

SCHEMA = "doc_id bigint, text string, spans string"


def _spans(text):
    out = []
    for rank, (kind, pattern, group, least) in enumerate(credentials.FORMATS):
        out += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    w = credentials.WINDOW
    for m in re.finditer(credentials.CANDIDATE, text):
        need = next(bits for p, bits in credentials.CLASSES if re.search(p, m[0]))
        random = []
        for i in range(len(m[0]) - w + 1):
            window = m[0][i : i + w]
            entropy = -sum(n / w * math.log2(n / w) for n in Counter(window).values())
            if entropy >= need - 1e-9 and re.search(credentials.UNLIKE_WORDS, window) and not re.search(credentials.ALLOWED, window):
                random.append(i)
        if random:
            out.append((m.start() + random[0], len(credentials.FORMATS), m.start() + random[-1] + w, "entropy"))
    return sorted(out)


def _masked(text):
    hidden = [False] * (len(text) + 1)
    for start, _, end, _ in _spans(text):
        hidden[start:end] = [True] * (end - start)
    return re.sub("\x01+", credentials.MASK, "".join("\x01" if h else c for c, h in zip(text, hidden, strict=False)))


def _texts():
    rng = np.random.default_rng(6)
    parts = ["secret", "Token", "api_key", "=", ": ", '"', "AKIA", " ", "é", "𝄞", "docs/example/", "hyphen-ated-words-are-fine", "0000", "\n", "Some/Path-Of/Words"]
    alphabets = ["0123456789abcdef", "ABCDEFGHIJKLMNOP0123456789", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/"]
    for _ in range(250):
        made = []
        for _ in range(rng.integers(1, 14)):
            letters = list(alphabets[rng.integers(3)])
            made.append(parts[rng.integers(len(parts))] if rng.random() < 0.6 else "".join(rng.choice(letters, rng.integers(1, 60))))
        yield "".join(made)
    yield "".join(rng.choice(list(alphabets[2]), 1500))


def test_all_spans_and_masks_match_a_plain_version(spark):
    texts = list(_texts())
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in credentials.find_secrets(docs).collect()}
    assert found == {i: _spans(t) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["text"] for r in credentials.mask_secrets(docs).collect()} == {i: _masked(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("kind", ["joined", "base64", "checksums", "spaces"])
def test_texts_of_extreme_shape(spark, kind):
    rng = np.random.default_rng(7)
    text = {
        "joined": lambda: "a-" * 100_000,
        "base64": lambda: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/"), 1_000_000)),
        "checksums": lambda: "\n".join(rng.bytes(16).hex() for _ in range(50_000)),
        "spaces": lambda: ("secret" + " " * 1000) * 500,
    }[kind]()
    row = credentials.find_secrets(spark.createDataFrame([(1, text, "x")], SCHEMA)).first()
    masked = credentials.mask_secrets(spark.createDataFrame([(1, text, "x")], SCHEMA)).first()["text"]
    if kind == "checksums":
        assert sum(s["kind"] == "hex" for s in row["spans"]) == 50_000 and masked == "\n".join([credentials.MASK] * 50_000)
    elif kind == "base64":
        assert max(s["end"] - s["start"] for s in row["spans"]) > 999_000 and len(masked) < 1000
    else:
        assert row["spans"] == [] and masked == text
