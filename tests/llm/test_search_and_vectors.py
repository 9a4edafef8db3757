"""Whitening, lexical search and the URL filter against plain versions; all rows are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from lakewright.llm import lexical, urls, whitening

VECTORS = "vec_id bigint, embedding array<double>, n string, x string"


def _rows(vectors, start=0):
    return [(start + i, v, "x", "y") for i, v in enumerate(vectors)]


def test_whitened_components_match_a_full_decomposition(spark):
    rng = np.random.default_rng(3)
    given = rng.standard_normal((400, 12)) * 0.9 ** np.arange(12) + 0.3
    odd = [None, [], [math.nan] * 12, [math.inf] * 12, [None, *[1.0] * 11], [1.0, 2.0]]
    rows = _rows([*given.tolist(), given[0].tolist()]) + _rows(odd, 1000)
    found = sorted(whitening.whiten(spark.createDataFrame(rows, VECTORS), components=5).collect())
    x = np.floor(64 * np.vstack([given, given[:1]])).astype(int) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - x.mean(0)) @ axes[:, :5] / np.sqrt(values[:5])
    got = np.array([r["whitened"] for r in found])
    assert [r["vec_id"] for r in found] == list(range(401))
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-9
    assert np.abs(got.T @ got / 401 - np.eye(5)).max() < 1e-12
    assert [int(r["deviation"]) for r in found] == ((401 * x - x.sum(0)) ** 2).sum(1).tolist()
    assert np.allclose(found[0]["explained"], values[:5] / values.sum())
    assert found[0]["identity_error"] < 1e-12


def test_large_entries_keep_exact_deviations(spark):
    given = [[1e12, 0.0], [-1e12, 1.0], [3.0, 5.0]]
    found = sorted(whitening.whiten(spark.createDataFrame(_rows(given), VECTORS)).collect())
    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in given]
    sums = [sum(v) for v in zip(*x, strict=True)]
    assert [int(r["deviation"]) for r in found] == [sum((3 * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for v in x]


def test_vectors_without_variance_have_no_components(spark):
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0
    assert [r["whitened"] for r in whitening.whiten(spark.createDataFrame(_rows([[1.0, 2.0]] * 3), VECTORS)).collect()] == [[]] * 3
    found = whitening.whiten(spark.createDataFrame(_rows([[float(i), 2.0] for i in range(4)]), VECTORS)).first()
    assert len(found["whitened"]) == 1 and found["explained"] == pytest.approx([1.0])


@pytest.mark.parametrize("count", [1, 7, 40])
def test_eigenvectors_of_close_eigenvalues(count):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((500, 150))
    x[:, :10] *= 3
    matrix = x.T @ x / 500
    values, axes = whitening.leading_eigenvectors(lambda b: matrix @ b, 150, count)
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1][:count]).max() < 1e-12 * values[0]
    assert np.linalg.norm(matrix @ axes - axes * values, axis=0).max() < 1e-11


def _ranked(docs, items, top):
    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    held = [(i, terms(t)) for i, t, *_ in docs]
    n_docs, n_terms = sum(bool(t) for _, t in held), sum(sum(t.values()) for _, t in held)
    df = Counter(t for _, ts in held for t in ts)
    out = []
    for item in dict.fromkeys(i for i, _ in items):
        scored = []
        for i, ts in held:
            m = 25 + 75 * sum(ts.values()) * n_docs // n_terms
            asked = sum((terms(t) for j, t in dict.fromkeys(items) if j == item), Counter())
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * ts[t] // (1000 * ts[t] + 8 * m)) for t, n in asked.items() if t in ts)
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:top], 1)]
    return out


@pytest.mark.parametrize("ids", [int, str])
def test_ranking_matches_scoring_every_pair(spark, monkeypatch, ids):
    monkeypatch.setattr(lexical, "PAIRS", 50)
    rng = np.random.default_rng(5)
    words = ["Der", "der", "äpfel", "Äpfel", "x1", "a", "ab", "b", "İ", "日本", "zz", "q"]
    texts = [" ,.\n"[rng.integers(4)].join(rng.choice(words, rng.integers(1, 30))) for _ in range(60)]
    texts += [texts[0]] * 15 + ["", None, "...", "a-b_a", "AB" * 3, "a " * 5000]
    docs = [(ids(i), t, "x") for i, t in enumerate(texts)] + [(ids(3), texts[3], "x"), (None, "der x1", "x")]
    items = [("m", "der Äpfel, der x1"), ("n", "ab"), ("n", "ab"), ("n", "zz q"), ("o", None), ("p", "unseen"), ("q", ""), (None, "b İ")]
    kind = {int: "bigint", str: "string"}[ids]
    found = lexical.ranked_documents(spark.createDataFrame(docs, f"doc_id {kind}, text string, score string"), spark.createDataFrame(items, "item_id string, text string"), top=8)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, _ranked(docs, items, 8)))


def test_many_items_are_searched_for_in_turns(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"w{i} w{i + 1} common") for i in range(30)], "doc_id bigint, text string")
    items = spark.createDataFrame([(i, f"w{i} common") for i in range(20)], "item_id bigint, text string")
    whole = sorted(lexical.ranked_documents(docs, items).collect())
    monkeypatch.setattr(lexical, "ITEM_BYTES", 40)
    assert sorted(lexical.ranked_documents(docs, items).collect()) == whole and len(whole) == 200


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert lexical.ranked_documents(docs.where("false"), items).count() == 0
    assert lexical.ranked_documents(docs, items.where("false")).count() == 0


PAGES = "page_id bigint, url string, host string, rule string"


def test_listed_urls(spark):
    given = {
        "http://x.net/a": ("x.net", "/a", "net/", "block"),
        "HTTP://WWW.Example.NET/en/1?q#f": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://badexample.com/de/1": ("badexample.com", "/de/1", None, "allow"),
        "http://x.net": ("x.net", "", None, "allow"),
        "http://x.net?/a": ("x.net", "", None, "allow"),
        "a://b.org/fr/://c": ("b.org", "/fr/://c", "org/fr/", "allow"),
        "http://ÄB.org/\nfr": ("Äb.org", "/\nfr", None, "allow"),
        "http://x.com/" + "a/" * 50_000: ("x.com", "/" + "a/" * 50_000, None, "allow"),
        "http:///fr/": ("", "/fr/", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, u, "x", "y") for i, u in enumerate(given)] * 2
    found = urls.judge_urls(spark.createDataFrame(rows, PAGES)).collect()
    assert len(found) == len(rows)
    assert {r["page_id"]: tuple(r)[1:5] for r in found} == dict(enumerate(given.values()))
    assert urls.judge_urls(spark.createDataFrame([], PAGES)).count() == 0


def test_templates_spread_verdicts_to_pages_like_the_listed_ones(spark):
    rules = tuple(("shop.com", f"/{kind}/{i}", "block") for kind in ("win", "bet") for i in range(10)) + (("shop.com", "/news/1", "allow"), ("ok.com", "/", "allow"))
    paths = [f"/{kind}/{i}" for kind in ("win", "bet", "news", "help") for i in range(20, 60)] + [f"/{kind}/{i}/" for kind in ("win", "bet") for i in range(10)] + [f"/news/{i}" for i in range(1, 20)]
    rows = [(i, f"http://shop.com{p}", "x", "y") for i, p in enumerate(paths)] + [(1000 + i, f"http://ok.com/{i}", "x", "y") for i in range(30)]
    rows += [(2000 + i, f"http://shop.com/{kind}/{i}", "x", "y") for i in range(10) for kind in ("win", "bet")]
    found = {r["path"]: r["verdict"] for r in urls.judge_urls(spark.createDataFrame(rows, PAGES), rules).collect() if r["host"] == "shop.com"}
    assert {p.split("/")[1]: v for p, v in found.items() if len(p.split("/")) == 3 and p.split("/")[2] > "2"} == {"win": "block", "bet": "block", "news": "allow", "help": "allow"}
