"""Document operators against brute force, on small tables with odd rows.

All texts, labels and credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from lakewright.llm import blocks, contamination, credentials, interpolation, language, mixture, repeats, simhash, tokens, toxicity

SCHEMA = "doc_id bigint, text string, source string, bits string, copies string"


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    """Many small blocks, so that documents meet across them."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 500)


def table(spark, texts, first=0):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(first + 3 * i, t, f"s{i % 3}" if i % 5 else None, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def odd_texts(seed=1, letters="abc"):
    rng = random.Random(seed)
    words = [" ".join(rng.choice(letters) for _ in range(rng.randint(1, 40))) for _ in range(30)]
    return [None, "", " \t\n", "é 日本 \x00", words[0], words[0], *words, "a b c " * 5000]


OPERATORS = {
    "simhash": lambda d: simhash.near_duplicates(d),
    "repeats": lambda d: repeats.remove_repeats(d),
    "scores": lambda d: interpolation.score_texts(d, F.col("doc_id") % 2 == 0),
    "secrets": lambda d: credentials.find_secrets(d),
    "mixture": lambda d: mixture.mix_sources(d),
    "tokens": lambda d: tokens.token_counts(d),
    "toxicity": lambda d: toxicity.toxicity(d, toxicity.fit_toxicity(d, d.select("doc_id", F.lit(0).alias("toxic")))),
    "languages": lambda d: language.languages(d, language.fit_languages(d.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en")))),
    "contamination": lambda d: contamination.contamination(d, d.select(F.col("doc_id").alias("item_id"), "text")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_document(spark, name):
    docs = table(spark, odd_texts())
    docs = docs.union(docs.limit(3)).union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("bigint")))
    assert OPERATORS[name](docs).count() == docs.count()
    assert OPERATORS[name](docs.where("false")).count() == 0


def test_fingerprints_and_groups(spark):
    def brute(text):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    texts = odd_texts(2, "aB") + ["A b c", "É b"]
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = {3 * i: brute(t) for i, t in enumerate(texts)}
    assert {i: int(r["fingerprint"], 16) for i, r in rows.items()} == prints
    root = dict(zip(prints, prints, strict=True))
    for _ in prints:
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {i: r["component_id"] for i, r in rows.items()} == root


def test_near_pairs_are_complete(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for _ in range(200):
        prints.add(rng.choice(sorted(prints)) ^ (1 << rng.randrange(64)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    pairs = [tuple(r) for r in simhash.near_pairs(spark.createDataFrame([(p,) for p in signed], "bits bigint")).collect()]
    assert sorted(pairs) == sorted((a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2)


def test_repeats_match_brute_force(spark):
    texts, seen, want = odd_texts(4), set(), {}
    for i, text in enumerate(texts):
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for a in range(len(words) - 4):
            if (edge := tuple(words[a : a + 5])) in seen:
                gone |= set(range(a, a + 5))
            seen.add(edge)
        want[3 * i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    got = repeats.remove_repeats(table(spark, texts), window=5).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got} == want


def test_colliding_hashes_remove_nothing(spark, monkeypatch):
    exact = repeats.hash_spans
    monkeypatch.setattr(repeats, "hash_spans", lambda *spans: exact(*spans) & np.uint64(63))
    texts = [" ".join(f"w{i}.{j}" for j in range(60)) for i in range(20)]
    assert repeats.remove_repeats(table(spark, texts), window=5).agg(F.sum("n_removed")).first()[0] == 0


def test_model_beats_single_words_on_held_out_text(spark):
    rng = random.Random(5)
    texts = [" ".join(w + " " + w.upper() + "x" for w in rng.choices("abcdefgh", k=30)) for _ in range(60)]
    total = interpolation.score_texts(table(spark, texts), F.col("doc_id") % 4 != 0).where("not trains").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[1] < total[0] < 0


def test_blocks_hold_similar_bytes(spark):
    rows = [(i, "x" * (100 if 300 <= i < 340 else 5)) for i in range(600)] + [(None, "same")] * 500 + [(700, "same")] * 500 + [(2**62, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    blocked, count = blocks.in_blocks(docs, "doc_id", "text")
    found = blocked.groupBy("block").agg(F.sum(F.octet_length("text") + 1).alias("bytes"), F.min("id").alias("low"), F.max("id").alias("high")).orderBy("block").collect()
    assert sum(r["bytes"] for r in found) == sum(len(t) + 1 for _, t in rows)
    assert max(r["bytes"] for r in found) <= 2 * blocks.BLOCK_BYTES and found[-1]["block"] < count
    ids = [i for r in found for i in (r["low"], r["high"]) if i is not None]
    assert ids == sorted(ids) and found[0]["low"] is None


def test_scores_do_not_depend_on_blocks(spark, monkeypatch):
    rng = random.Random(6)
    docs = table(spark, [" ".join(w + " " + w.upper() + "x" for w in rng.choices("abcdefgh", k=30)) for _ in range(60)])

    def scores():
        return [r["score"] for r in interpolation.score_texts(docs, F.col("doc_id") % 4 != 0).orderBy("doc_id").collect()]

    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1 << 20)
    whole = scores()
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(blocks, "BORDERS", 4)
    assert scores() == pytest.approx(whole)


def test_secrets_are_found_and_masked(spark):
    key = "AKIA" + "Q1W2E3R4T5Y6U7I8"
    texts = [f"é {key} and Api_Key = 'abcdef' token:short secret=ab", "0123456789abcdef01234567", "k9Xz+Q2mLr7/Tn4VbW8sJd3F", "documentationgenerationsystem", None]
    docs = table(spark, texts)
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in credentials.find_secrets(docs).collect()}
    assert [s for s in spans[0] if s[0] != "entropy"] == [("access", 2, 22), ("assign", 27, 44)]
    assert ("hex", 0, 24) in spans[3] and [s[0] for s in spans[6]] == ["entropy"] and spans[9] == spans[12] == []
    masked = credentials.mask_secrets(docs)
    assert masked.columns == docs.columns and masked.where("doc_id = 0").first()["text"].startswith("é <redacted> and <redacted>' token:short")
    assert not any(r["spans"] for r in credentials.find_secrets(masked).collect())


def test_mixture_meets_targets(spark):
    docs = table(spark, ["w " * (1 + i % 7) for i in range(600)])
    rows = mixture.mix_sources(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixture.mix_sources(docs.repartition(5)).collect())) if all(r["source"] for r in rows) else True
    size = sum(r["size"] for r in rows)
    sources = {r["source"]: (r["source_size"], r["target"]) for r in rows}
    assert sum(t for _, t in sources.values()) == pytest.approx(1.5 * size) and all(t <= 2 * s for s, t in sources.values())
    for source, (_, target) in sources.items():
        assert sum(r["size"] * r["copies"] for r in rows if r["source"] == source) == pytest.approx(target, abs=7)
    taken = mixture.take_mixture(docs)
    assert sorted(taken.columns) == sorted(docs.columns) and taken.count() == sum(r["copies"] > 0 for r in rows)


def test_tokens_match_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(6)
    texts = [*odd_texts(), "<|endoftext|>It's İ ΣΑΣ 123 ﬁ", *("".join(rng.choices("abdeinrst'!é1 \n", k=30)) for _ in range(2000))]
    with open(path, encoding="utf-8") as f:
        got = tokens.Transducer(f.read()).count(pa.array(texts, pa.string()))
    assert got.tolist() == [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_passages_match_brute_force():
    rng = random.Random(7)
    for _ in range(100):
        letters = "abc"[: rng.randint(1, 3)]
        items = [(str(i), " ".join(rng.choices(letters, k=rng.randint(0, 9)))) for i in range(rng.randint(0, 4))]
        texts = [" ".join(rng.choices(letters + "z", k=rng.randint(0, 30))) for _ in range(5)]
        read, within, names_found = contamination.Passages.build(items, 4).search(pa.array(texts))
        hits = [int(within[a:b].sum()) for a, b in zip(read.first, read.first[1:], strict=False)]
        for text, n, hit, found in zip(texts, read.counts, hits, names_found, strict=True):
            words, inside, names = text.split(), set(), set()
            for name, item in items:
                item = item.split()
                for window in [item] if len(item) < 4 else [item[i : i + 4] for i in range(len(item) - 3)]:
                    for i in range(len(words) - len(window) + 1) if window else ():
                        if words[i : i + len(window)] == window:
                            inside |= set(range(i, i + len(window)))
                            names.add(name)
            assert (n, hit, found) == (len(words), len(inside), names)


def test_passages_are_cut_out(spark, monkeypatch):
    """Many automata find what one does; the documents that stay hold no passage."""
    rng = random.Random(10)
    items = spark.createDataFrame([(f"i{i}", " ".join(f"w{i}.{j}" for j in range(8))) for i in range(6)], "item_id string, text string")
    texts = [None, "", "é, w2-0", *(" ".join(rng.choice([f"w{i}.{a} w{i}.{a + 1}  w{i}.{a + 2}, W{i}.{a + 3};", "é x, y\nz " * 9]) for i, a in zip(rng.choices(range(6), k=5), rng.choices(range(5), k=5))) for _ in range(40))]
    docs = table(spark, texts)
    want = sorted(map(repr, contamination.contamination(docs, items, 6).collect()))
    monkeypatch.setattr(contamination, "PART_BYTES", 100)
    assert sorted(map(repr, contamination.contamination(docs, items, 6).collect())) == want
    monkeypatch.undo()
    kept = contamination.decontaminate(docs, items, 6)
    left = {r["doc_id"]: r["text"] for r in kept.collect()}
    rows = {r["doc_id"]: r for r in contamination.contamination(docs, items, 6).collect()}
    assert set(left) == {i for i, r in rows.items() if not (r["n_hit"] and 20 * r["n_hit"] >= r["n_words"])}
    assert all(left[i] == texts[i // 3] for i in left if not rows[i]["n_hit"])
    assert contamination.contamination(kept, items, 6).where("n_hit > 0").count() == 0


def test_classifiers_hold_on_unseen_documents(spark):
    rng = random.Random(8)
    plain = {"en": ["the", "of", "and", "thing"], "de": ["der", "und", "nicht", "schon"]}
    rows = []
    for i in range(400):
        lang, toxic = rng.choice(["en", "de"]), int(i % 4 == 0)
        rows.append((i, " ".join(rng.choices(plain[lang], k=30) + ["blorg"] * toxic), lang, toxic))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int").cache()
    seen = docs.where("doc_id % 5 != 0")
    scores = toxicity.toxicity(docs, toxicity.fit_toxicity(docs, seen.select("doc_id", "toxic")))
    assert scores.join(docs, "doc_id").where("(score >= 0.5) != (toxic = 1)").count() == 0
    named = language.languages(docs, language.fit_languages(seen)).withColumnRenamed("score", "share")
    assert named.join(docs, "doc_id").where("lang_pred != lang").count() == 0


def test_words_are_toxic_in_pairs(spark):
    """Made-up texts: both words are ordinary, and toxic only where one follows the other."""
    rng = random.Random(6)
    rows = []
    for i in range(900):
        words, toxic = rng.choices([f"w{n}" for n in range(40)], k=20), int(i % 3 == 0)
        words[5:5] = ["blue", "frog"] if toxic else ["frog", "blue"]
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    scores = toxicity.toxicity(docs, toxicity.fit_toxicity(docs, docs.where("doc_id % 5 != 0").select("doc_id", "toxic")))
    assert scores.join(docs, "doc_id").where("(score >= 0.5) != (toxic = 1)").count() == 0


@pytest.mark.parametrize("low, high", [(3.7, 5.2), (0.1, 0.2), (50.0, 90.0)])
def test_calibration_falls_between_the_classes(low, high):
    rng = np.random.default_rng(9)
    evidence = np.concatenate([rng.uniform(low - 0.9 * low, low, 4000), rng.uniform(high, 1.5 * high, 2800)])
    model = toxicity.ToxicityModel()
    model.calibrate(evidence, np.repeat([0.0, 1.0], [4000, 2800]))
    assert low < model.middle < high and model.slope > 0


def test_unlabelled_documents_have_no_language(spark):
    docs = table(spark, ["a b", None]).withColumn("lang", F.lit(None).cast("string"))
    assert {tuple(r)[1:] for r in language.languages(docs, language.fit_languages(docs)).collect()} == {("und", 0.0)}


def test_a_hundred_languages_match_exact_sets(spark):
    """With a filter this empty, the shares of known sequences are those of exact sets."""
    rng = random.Random(9)
    words = {f"l{i:02}": ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(12)] for i in range(100)}
    rows = [(i * 10 + j, " ".join(rng.choices(w, k=40)), name) for i, (name, w) in enumerate(words.items()) for j in range(4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in language.languages(docs, language.fit_languages(docs)).collect()}
    known = {name: {g for i, t, lang in rows if lang == name for w in t.split() for g in (w[:5], w[1:6], w[2:6] + " ")} for name in words}
    shares = {i: {name: sum(g in grams for w in t.split() for g in (w[:5], w[1:6], w[2:6] + " ")) for name, grams in known.items()} for i, t, _ in rows}
    assert found == {i: max(s, key=s.get) for i, s in shares.items()}
